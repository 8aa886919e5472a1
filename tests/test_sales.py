"""Per-sale reduction, neighbour means and the transaction checks; rows here are made up for the tests."""

import math

import pytest
from pyspark.sql import functions as F

from territoria.plans import geography, sales
from territoria.operators.neighbours import nearest_neighbour_mean
from tests import rows as R


@pytest.fixture(scope="module")
def commune_ref(spark):
    communes = R.communes(spark, [{"code": "75101", "nom": "Paris 1er", "departement": "75", "region": "11",
                                   "arrondissement": "751", "population": 100}])
    admin = R.admin_units(spark, [{"code": "75", "level": "departement", "nom": "Paris", "region": "11"},
                                  {"code": "11", "level": "region", "nom": "Ile"}])
    empty_postal = R.postal_codes(spark, [])
    empty_bounds = R.boundaries(spark, [])
    return geography.commune_reference(communes, admin, empty_postal, empty_bounds)


def sale_rows(spark):
    def row(i, nature, typ, surface, price, **kw):
        return {"id_mutation": i, "nature_mutation": nature, "type_local": typ, "surface_reelle_bati": surface,
                "valeur_fonciere": price, "code_commune": kw.get("commune", "75101"),
                "code_postal": kw.get("cp", "75001"), "longitude": kw.get("x", "2.3"), "latitude": kw.get("y", "48.8")}
    return R.mutations(spark, [
        row("m1", "Vente", "Appartement", "120", "300000"), row("m1", "Vente", "Maison", "80", "300000"),
        row("m1", "Vente", "Dépendance", None, "300000"),
        row("m2", "Vente", "Maison", "50", "100000"), row("m2", "Echange", "Maison", "50", "100000"),
        row("m3", "Vente", "Dépendance", None, "20000"),
        row("m4", None, "Appartement", "30", "90000"),
        row("m5", "Vente", "Maison", None, "200000", commune="75101"),
        row("m5", "Vente", "Maison", "100", "200000", commune="75102"),
        row("m6", "Vente", "Maison", "0", "50000"),
        row(None, "Vente", "Maison", "10", "1000"),
        row("m7", "Vente", "Appartement", "40", "80000", cp="1400"),
        row("m7", "Vente", "Appartement", "40", "80000", cp="1400"),
    ])


def test_sale_rules(spark, commune_ref):
    out = {r["id_mutation"]: r for r in sales.property_sales(sale_rows(spark), commune_ref).collect()}
    assert set(out) == {"m1", "m4", "m5", "m6", "m7"}
    assert out["m1"]["type_local"] == "Maison" and float(out["m1"]["total_surface"]) == 200
    assert out["m1"]["prix_m2"] == pytest.approx(1500)
    assert out["m4"]["prix_m2"] == pytest.approx(3000)
    assert out["m5"]["code_commune"] == "75101" and out["m5"]["prix_m2"] == pytest.approx(2000)
    assert out["m6"]["prix_m2"] is None
    assert float(out["m7"]["total_surface"]) == 80 and out["m7"]["code_postal"] == "01400"
    assert out["m1"]["nom_departement"] == "Paris" and out["m5"]["nom_commune"] == "Paris 1er"
    assert out["m1"]["millesime"].isoformat() == "2024-01-01"
    assert out["m1"]["geopoint"]["srid"] == 4326 and out["m1"]["geopoint"]["x"] == pytest.approx(2.3)


def test_window_and_group_forms_agree(spark, sf01):
    """The per-sale table equals a window-based reduction of the same rows."""
    from pyspark.sql import Window
    from territoria.sources.raw import read_raw
    m = read_raw(spark, sf01, "property_mutations")
    got = sales.reduce_sales(m).select("id_mutation", "millesime", "valeur_fonciere", "type_local", "code_commune")
    typed = (m.where(F.col("id_mutation").isNotNull())
             .withColumn("s", F.expr("try_cast(surface_reelle_bati AS DECIMAL(38,2))"))
             .withColumn("v", F.expr("try_cast(valeur_fonciere AS DOUBLE)")))
    w = Window.partitionBy("millesime", "id_mutation")
    order = w.orderBy(F.when(F.col("type_local") == "Maison", 0).when(F.col("type_local") == "Appartement", 1)
                      .otherwise(2), F.col("s").desc_nulls_first(), F.col("v").asc_nulls_last(),
                      F.col("code_commune").asc_nulls_last(), F.col("code_postal").asc_nulls_last(),
                      F.expr("try_cast(longitude AS DOUBLE)").asc_nulls_last(),
                      F.expr("try_cast(latitude AS DOUBLE)").asc_nulls_last())
    ok = (F.max(F.col("type_local").isin("Maison", "Appartement")).over(w)
          & ~F.coalesce(F.max(F.col("nature_mutation").isNotNull() & (F.col("nature_mutation") != "Vente")).over(w),
                        F.lit(False)))
    want = (typed.withColumn("rn", F.row_number().over(order)).withColumn("ok", ok)
            .where((F.col("rn") == 1) & F.col("ok"))
            .select("id_mutation", F.make_date("millesime", F.lit(1), F.lit(1)).alias("millesime"),
                    F.col("v").alias("valeur_fonciere"), "type_local", "code_commune"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_knn_golden(spark):
    pts = spark.createDataFrame(
        [("1", 43.7, 3.832, 100.0), ("2", 43.7, 3.831, 300.0), ("3", 43.7, 3.830, 200.0),
         ("4", 43.7, 3.839, 400.0), ("6", 43.7, 3.838, 500.0),
         ("alone", 1.0, 1.0, 7.0), ("p", 5.0, 5.0, None), ("q", 5.0, 5.1, 10.0)],
        "id string, x double, y double, v double").withColumn(
        "g", F.when(F.col("id") == "alone", "2023").when(F.col("id").isin("p", "q"), "2022").otherwise("2024"))
    out = {r["id"]: r["knn"] for r in nearest_neighbour_mean(pts, "id", ["g"], "x", "y", "v", 2, "knn").collect()}
    assert out == {"1": 250.0, "2": 150.0, "3": 200.0, "4": 300.0, "6": 250.0, "p": 10.0, "q": None}


def test_knn_matches_brute_force_on_odd_rows(spark, odd):
    import numpy as np
    per_sale = sales.run_property_sales(spark, odd).cache()
    got = {(r["id_mutation"], r["millesime"]): r["prix_m2_knn_2"]
           for r in sales.sale_price_knn_mean(per_sale).collect()}
    pts = per_sale.where("geopoint IS NOT NULL").select(
        "id_mutation", "millesime", "geopoint.x", "geopoint.y", "prix_m2").toPandas()
    want = {}
    for m, g in pts.groupby("millesime"):
        ids, x, y, v = g.id_mutation.to_numpy(), g.x.to_numpy(), g.y.to_numpy(), g.prix_m2.to_numpy()
        for i in range(len(g)):
            d = np.sqrt((x - x[i]) ** 2 + (y - y[i]) ** 2)
            nb = sorted((j for j in range(len(g)) if ids[j] != ids[i]), key=lambda j: (d[j], ids[j]))[:2]
            if nb:
                vals = [v[j] for j in nb if v[j] is not None and not math.isnan(v[j])]
                want[(ids[i], m)] = float(np.mean(vals)) if vals else None
    assert set(got) == set(want)
    for k, v in want.items():
        assert (got[k] is None and v is None) or got[k] == pytest.approx(v)


def test_price_and_duplicate_checks(spark):
    rows = R.mutations(spark, [
        {"id_mutation": "a", "valeur_fonciere": "1000"}, {"id_mutation": "a", "valeur_fonciere": "1000.0"},
        {"id_mutation": "b", "valeur_fonciere": "1000"}, {"id_mutation": "b", "valeur_fonciere": "1200"},
        {"id_mutation": None, "valeur_fonciere": "5"}, {"id_mutation": None, "valeur_fonciere": "6"},
        {"id_mutation": "c", "valeur_fonciere": "7"}, {"id_mutation": "c", "valeur_fonciere": "7"},
        {"id_mutation": "c", "valeur_fonciere": "7"}])
    prices = {r["id_mutation"]: r["n_prices"] for r in sales.mutation_price_conflicts(rows).collect()}
    assert prices == {"b": 2, None: 2}
    dups = {r["id_mutation"]: r["extra_rows"] for r in sales.duplicate_mutation_rows(rows).collect()}
    assert dups == {"c": 2}


def test_vintage_upsert_is_idempotent(spark, sf01, tmp_path):
    from territoria.sources.raw import read_raw
    from tests.compare import mismatches, spark_rows
    m = read_raw(spark, sf01, "property_mutations")
    ref = geography.load_commune_reference(spark, sf01)
    table = str(tmp_path / "sales")
    stored = spark_rows(sales.run_property_sales_vintage_upsert(spark, sf01, table))
    sales.upsert_vintage(m, ref, 2016, table)
    again = spark_rows(sales.read_sales_table(spark, table))
    want = spark_rows(sales.property_sales(m, ref))
    assert not mismatches(stored, want)
    assert not mismatches(again, want)
