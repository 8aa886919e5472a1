"""Postal rules, tie-breaks, planning areas and interior points on rows made up for the tests."""

import pytest
from pyspark.sql import functions as F

from territoria.functions.codes import pad_code, postal_department
from territoria.functions.geo import interior_point_sql, lambert93_from_degrees, lambert93_inverse_sql
from territoria.operators.spatial import contains, distance_to_outline
from territoria.plans import geography, places
from tests import rows as R


def test_postal_department_rule(spark):
    df = spark.createDataFrame([(c,) for c in ["1000", "20137", "20200", "97133", "97150", "98799", "97400", None]],
                               "cp string")
    got = [r[0] for r in df.select(postal_department(pad_code("cp", 5))).collect()]
    assert got == ["01", "2A", "2B", "977", "978", "989", "974", None]


def test_pad_keeps_longer_codes(spark):
    df = spark.createDataFrame([("1",), ("C100",), ("12345",)], "c string")
    assert [r[0] for r in df.select(pad_code("c", 3)).collect()] == ["001", "C100", "12345"]


def test_place_parts_and_tags(spark):
    rows = R.table(spark, ["uri_id_du_poi", "nom_du_poi", "categories_de_poi", "latitude", "longitude",
                           "adresse_postale", "code_postal_et_commune", "createur_de_la_donnee", "sit_diffuseur",
                           "date_de_mise_a_jour", "contacts_du_poi", "classements_du_poi", "description"], [
        {"uri_id_du_poi": "u1", "nom_du_poi": "A", "categories_de_poi": "http://a/b#Z|http://s/A|x/A",
         "code_postal_et_commune": "34000#Montpellier", "latitude": "43.6", "longitude": "3.9",
         "date_de_mise_a_jour": "2024-02-29"},
        {"uri_id_du_poi": "u2", "nom_du_poi": "B", "categories_de_poi": None, "code_postal_et_commune": "34000",
         "latitude": None, "longitude": "3.9"}])
    out = {r["uri_id_du_poi"]: r for r in places.tourism_places_clean(rows).collect()}
    assert out["u1"]["categories"] == ["A", "Z"] and out["u2"]["categories"] is None
    assert (out["u1"]["code_postal"], out["u1"]["commune"]) == ("34000", "Montpellier")
    assert (out["u2"]["code_postal"], out["u2"]["commune"]) == ("34000", None)
    assert out["u2"]["geopoint"] is None and out["u1"]["date_de_mise_a_jour"].isoformat() == "2024-02-29"
    counts = {(r["code_departement"], r["category"]): r["n_places"]
              for r in places.tourism_counts_by_department(places.tourism_places_clean(rows)).collect()}
    assert counts == {("34", "A"): 1, ("34", "Z"): 1}


def _geo(spark, communes):
    admin = R.admin_units(spark, [{"code": "A", "level": "departement", "nom": "Dep A", "region": "R"},
                                  {"code": "B", "level": "departement", "nom": "Dep B", "region": "R"},
                                  {"code": "R", "level": "region", "nom": "Reg"}])
    return admin


def test_central_commune_ties_go_to_population(spark):
    communes = R.communes(spark, [
        {"code": "00001", "nom": "small", "departement": "A", "region": "R", "population": 900},
        {"code": "00002", "nom": "large", "departement": "A", "region": "R", "population": 1000}])
    postal = R.postal_codes(spark, [
        {"code_commune_insee": "00001", "code_postal": "01000", "_geopoint": "45.0,4.0"},
        {"code_commune_insee": "00002", "code_postal": "01000", "_geopoint": "45.0,4.2"}])
    admin = _geo(spark, communes)
    ref = geography.commune_reference(communes, admin, postal, R.boundaries(spark, []))
    row = geography.postal_code_central_commune(postal, ref, admin).collect()[0]
    assert row["code_commune_centrale"] == "00002" and row["nom_departement"] == "Dep A"
    assert row["longitude_centrale_code_postal"] == pytest.approx(4.1)


def test_scot_dominant_department(spark):
    communes = R.communes(spark, [
        {"code": "00001", "departement": "A", "region": "R", "population": 40, "nom": "a1"},
        {"code": "00002", "departement": "A", "region": "R", "population": 40, "nom": "a2"},
        {"code": "00003", "departement": "B", "region": "R", "population": 70, "nom": "b1"}])
    admin = _geo(spark, communes)
    ref = geography.commune_reference(communes, admin, R.postal_codes(spark, []), R.boundaries(spark, []))
    members = R.table(spark, ["id_scot", "scot", "siren_epci", "insee_commune"], [
        {"id_scot": "S", "scot": "S1", "siren_epci": "1", "insee_commune": c} for c in ("1", "2", "3")])
    row = geography.scot_summary(members, ref, admin).collect()[0]
    assert (row["code_departement"], row["main_departement"], row["multi_dpt"]) == ("A", "Dep A", True)
    assert (row["population"], row["number_of_communes"], row["nom_region"]) == (150, 3, "Reg")


def test_interior_point_of_a_u_shape(spark):
    u = R.polygon([(0, 0), (3, 0), (3, 3), (2, 3), (2, 1), (1, 1), (1, 3), (0, 3), (0, 0)])
    df = R.boundaries(spark, [{"code": "u", "layer": "iris", "geometry": u}])
    p = df.select(F.expr(interior_point_sql("geometry")).alias("p"), "geometry").select(
        "p.x", "p.y", "geometry")
    row = p.select("x", "y", contains("x", "y", "geometry").alias("inside"),
                   distance_to_outline("x", "y", "geometry").alias("d")).collect()[0]
    assert row["inside"] and row["d"] > 0


def test_interior_point_of_two_islands_one_above_the_other(spark):
    islands = {"srid": 2154, "parts": R.square(0, 0)["parts"] + R.square(0, 5, 2)["parts"]}
    df = R.boundaries(spark, [{"code": "i", "layer": "iris", "geometry": islands}])
    assert df.select(F.expr(interior_point_sql("geometry")).alias("p")).select("p.*").collect() == [(1.0, 6.0)]


def test_commune_with_several_positions_keeps_one_row_with_all_columns(spark):
    communes = R.communes(spark, [{"code": c, "nom": c, "departement": "A", "region": "R"} for c in ("1", "2")])
    postal = R.postal_codes(spark, [{"code_commune_insee": "1", "code_postal": "1000", "_geopoint": p}
                                    for p in ("46.5, 3.0", "46.1, 3.0")])
    ref = geography.commune_reference(communes, _geo(spark, communes), postal, R.boundaries(spark, []))
    assert ref.count() == 3
    kept = geography.commune_rows(ref)
    assert kept.columns == ref.columns
    assert sorted((r["code_commune"], r["commune_latitude"]) for r in kept.collect()) == [("00001", 46.1), ("00002", None)]


def test_lambert_round_trip(spark):
    df = spark.createDataFrame([(3.0, 46.5), (2.35, 48.85), (-4.5, 48.4), (7.7, 43.7)], "lon double, lat double")
    x, y = lambert93_from_degrees(F.col("lon"), F.col("lat"))
    back = df.select("lon", "lat", x.alias("x"), y.alias("y")).select(
        "lon", "lat", "x", "y", F.expr(lambert93_inverse_sql("x", "y")).alias("b")).collect()
    for r in back:
        assert r["b"]["lon"] == pytest.approx(r["lon"], abs=1e-9)
        assert r["b"]["lat"] == pytest.approx(r["lat"], abs=1e-9)
    origin = [r for r in back if r["lon"] == 3.0][0]
    assert (origin["x"], origin["y"]) == (pytest.approx(700000.0), pytest.approx(6600000.0))
