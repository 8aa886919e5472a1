"""Quality operators, loaders, resumable loads and builds, streams with a restart.
Files and rows here are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from territoria.operators.quality import (compare_stored_tables, compare_tables, duplicate_keys, missing_values, several_values,
                                          unexpected_count, values_per_key)
from territoria.plans import ingest, sales
from territoria.sources.delimited import read_delimited
from territoria.sources.raw import read_raw
from territoria.sources.sink import is_complete
from tests.compare import mismatches, spark_rows


def test_quality_operators_pass_and_fail(spark):
    df = spark.createDataFrame([("a", "1", " "), ("a", "2", "x"), ("b", "1", None), (None, "1", "y"), (None, "1", "z")],
                               "k string, v string, w string")
    assert {(r["k"], r["n"]) for r in duplicate_keys(df, ["k"], "n").collect()} == {("a", 2), (None, 2)}
    assert duplicate_keys(df.where("k = 'b'"), ["k"]).count() == 0
    assert [r["k"] for r in several_values(df, ["k"], "v", "n").collect()] == ["a"]
    assert several_values(df.where("k = 'b'"), ["k"], "v", "n").count() == 0
    m = {r["column_name"]: (r["n_missing"], r["n_rows"]) for r in missing_values(df, "t", ["k", "w"]).collect()}
    assert m == {"k": (2, 5), "w": (2, 5)}
    assert unexpected_count(df, "k", 2).count() == 0 and unexpected_count(df, "k", 3).count() == 1
    profile = {r["v"]: r["ks"] for r in values_per_key(df, "v", "k", "ks", "n").collect()}
    assert profile == {"1": ["a", "b"]}


def test_compare_tables(spark):
    a = spark.createDataFrame([("k1", 1.0), ("k2", 2.0), ("k3", None)], "k string, v double")
    b = spark.createDataFrame([("k1", 1.0), ("k2", 2.5), ("k4", 4.0), ("k3", None)], "k string, v double")
    got = {(r["k"], r["status"]) for r in compare_tables(a, b, ["k"]).collect()}
    assert got == {("k2", "different"), ("k4", "missing_in_actual")}
    assert compare_tables(a, a, ["k"]).count() == 0


def test_stored_tables_compare_like_small_ones(spark):
    """Three buckets hold all 60 keys, so most rows share theirs with a difference;
    a NULL that moves to the next column or into a struct counts as one."""
    columns = "k int, v string, w string, at timestamp, p struct<x:int,y:int>"
    rows = [(i if i else None, "a", None, dt.datetime(2024, 1, 1, 0, 0, 0, i), (1, None)) for i in range(60)]
    changed = {3: (3, None, "a", *rows[3][3:]), 4: (*rows[4][:4], (None, 1)),
               5: (*rows[5][:3], dt.datetime(2024, 1, 1, 0, 0, 0, 999), rows[5][4]), 0: (None, "b", *rows[0][2:])}
    a = spark.createDataFrame(rows, columns)
    b = spark.createDataFrame([changed.get(i, r) for i, r in enumerate(rows) if i != 7] + [(99, *rows[1][1:])], columns)
    want = {(3, "different", "v,w"), (4, "different", "p"), (5, "different", "at"), (None, "different", "v"),
            (7, "missing_in_expected", ""), (99, "missing_in_actual", "")}
    for buckets in (3, 1 << 16):
        got = compare_stored_tables(a, b, ["k"], buckets=buckets).collect()
        assert len(got) == len(want) and {(r["k"], r["status"], ",".join(r["columns"])) for r in got} == want
        assert compare_stored_tables(a, a, ["k"], buckets=buckets).count() == 0
    assert compare_stored_tables(a.limit(0), a, ["k"]).count() == 60


def test_delimited_loader_keeps_text_and_nulls(spark, tmp_path):
    postal = tmp_path / "postal.csv"
    postal.write_text('code_commune_insee,nom_de_la_commune,code_postal,libelle_d_acheminement,ligne_5,_geopoint\n'
                      '71999,VILLE NEUVE,71990,VILLENEUVE,,"46.5,4.25"\n'
                      '02998,"PRE, LE HAUT",02990,PRE,"",\n')
    rows = read_delimited(spark, str(postal)).collect()
    assert rows[0].asDict() == {"code_commune_insee": "71999", "nom_de_la_commune": "VILLE NEUVE", "code_postal": "71990",
                                "libelle_d_acheminement": "VILLENEUVE", "ligne_5": None, "_geopoint": "46.5,4.25"}
    assert rows[1]["code_commune_insee"] == "02998" and rows[1]["ligne_5"] == "" and rows[1]["_geopoint"] is None
    income = tmp_path / "income.csv"
    income.write_text("CODGEO;PIMP21;TP60AGE621;PIMPOT21\n02998;61,5;s;-9,2\n")
    from territoria.functions.numbers import masked_decimal
    df = read_delimited(spark, str(income), sep=";")
    row = df.collect()[0]
    assert (row["CODGEO"], row["PIMP21"], row["TP60AGE621"], row["PIMPOT21"]) == ("02998", "61,5", "s", "-9,2")
    clean = df.select(*[masked_decimal(c).alias(c) for c in ("PIMP21", "TP60AGE621", "PIMPOT21")]).collect()[0]
    assert (float(clean[0]), clean[1], float(clean[2])) == (61.5, None, -9.2)


def test_masked_decimal_rejects_junk(spark):
    from territoria.functions.numbers import masked_decimal
    df = spark.createDataFrame([("abc",)], "v string")
    with pytest.raises(Exception):
        df.select(masked_decimal("v")).collect()


def test_raw_ingest_is_resumable(spark, sf01, tmp_path):
    manifest = [ingest.Source("postal_codes", os.path.join(sf01, "postal_codes.parquet")),
                ingest.Source("communes", os.path.join(sf01, "communes.parquet"), production_only=True)]
    layer = str(tmp_path / "raw")
    first = {r["table_name"]: (r["status"], r["n_rows"]) for r in ingest.ingest_sources(spark, manifest, layer).collect()}
    assert first == {"postal_codes": ("loaded", 544), "communes": ("loaded", 412)}
    second = {r["table_name"]: r["status"] for r in ingest.ingest_sources(spark, manifest, layer).collect()}
    assert second == {"postal_codes": "skipped", "communes": "skipped"}
    os.remove(os.path.join(layer, "communes", "_SUCCESS"))
    assert not is_complete(spark, os.path.join(layer, "communes"))
    third = {r["table_name"]: r["status"] for r in ingest.ingest_sources(spark, manifest, layer).collect()}
    assert third == {"postal_codes": "skipped", "communes": "loaded"}
    dev = {r["table_name"]: r["status"] for r in ingest.ingest_sources(spark, manifest, layer, production=False).collect()}
    assert dev == {"postal_codes": "loaded", "communes": "skipped"}
    assert read_raw(spark, sf01, "postal_codes").exceptAll(spark.read.parquet(os.path.join(layer, "postal_codes"))).count() == 0


def test_build_resumes_and_counts(spark, tmp_path):
    from tests.conftest import DATA_DIR
    sf = os.path.join(DATA_DIR, "sf0.001")
    out = str(tmp_path / "prepared")
    builder = ingest.Builder(spark, sf, out)
    builder.build(["commune_reference", "department_reference"])
    marker = os.path.join(out, "commune_reference", "_SUCCESS")
    stamp = os.path.getmtime(marker)
    report = {r["table_name"]: r["n_rows"] for r in ingest.build_all_tables(spark, sf, out, wide_tables=False).collect()}
    assert os.path.getmtime(marker) == stamp
    assert list(report) == ingest.BUILD_ORDER
    assert report["property_sales"] == sales.run_property_sales(spark, sf).count()
    assert report["commune_reference"] == spark.read.parquet(os.path.join(out, "commune_reference")).count()


def _split_files(spark, sf, out, n):
    rows = read_raw(spark, sf, "property_mutations")
    bucket = F.pmod(F.xxhash64(*rows.columns), F.lit(n))
    parts = []
    for i in range(n):
        path = os.path.join(out, f"part{i}")
        rows.where(bucket == i).coalesce(1).write.parquet(path)
        parts.append(path)
    return rows.schema, parts


def test_sales_stream_restarts_and_retracts(spark, tmp_path):
    import shutil
    from territoria.plans.geography import load_commune_reference
    from territoria.streaming.sales_stream import run_sales_stream
    from tests.conftest import DATA_DIR
    sf = os.path.join(DATA_DIR, "sf0.001")
    schema, parts = _split_files(spark, sf, str(tmp_path / "parts"), 4)
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    ref = load_commune_reference(spark, sf)
    state = str(tmp_path / "state")
    for i, part in enumerate(parts[:2]):
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(part, f), incoming / f"{i}-{f}")
    run_sales_stream(spark, str(incoming), schema, ref, state)
    for i, part in enumerate(parts[2:], start=2):
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(part, f), incoming / f"{i}-{f}")
    final = run_sales_stream(spark, str(incoming), schema, ref, state)
    batch = sales.run_property_sales(spark, sf)
    assert not mismatches(spark_rows(final.select(*batch.columns)), spark_rows(batch))


def test_monthly_counts_stream(spark, tmp_path):
    from territoria.streaming.monthly_counts import run_monthly_counts_stream
    from tests.conftest import DATA_DIR
    sf = os.path.join(DATA_DIR, "sf0.001")
    schema, parts = _split_files(spark, sf, str(tmp_path / "parts"), 3)
    import shutil
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    for i, part in enumerate(parts):
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(part, f), incoming / f"{i}-{f}")
    got = run_monthly_counts_stream(spark, str(incoming), schema, str(tmp_path / "state"))
    rows = read_raw(spark, sf, "property_mutations")
    month = F.trunc(F.expr("try_to_date(date_mutation, 'yyyy-MM-dd')"), "month")
    want = (rows.withColumn("month", month).where("month IS NOT NULL").groupBy("code_departement", "month")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct(F.when(F.col("id_mutation").isNotNull(),
                                        F.struct("millesime", "id_mutation"))).alias("n_sales")))
    assert not mismatches(spark_rows(got.select(*want.columns)), spark_rows(want))


def test_command_line_check(spark, tmp_path, capsys):
    from territoria.__main__ import main
    from tests.conftest import DATA_DIR
    assert main(["check", "--raw", os.path.join(DATA_DIR, "sf0.001"), "--keep", str(tmp_path / "q")]) == 0
    assert "check_missing_keys" in capsys.readouterr().out
    assert is_complete(spark, str(tmp_path / "q" / "check_missing_keys"))


def test_pivot_refuses_names_equal_up_to_case(spark):
    from territoria.plans.labour import pivot_wide
    long = spark.createDataFrame([("d", "Nurse", 1), ("d", "nurse", 2)], "dep string, job string, n bigint")
    with pytest.raises(ValueError):
        pivot_wide(long, ["dep"], "job", ["Nurse", "nurse"], {"n": "n - "})
    wide = pivot_wide(long, ["dep"], "job", ["Nurse"], {"n": "n - "}).collect()[0]
    assert wide["n - Nurse"] == 1


def test_long_running_sales_stream(spark, tmp_path):
    import shutil
    from territoria.plans.geography import load_commune_reference
    from territoria.streaming.sales_stream import current_sales, start_sales_stream
    from tests.conftest import DATA_DIR
    sf = os.path.join(DATA_DIR, "sf0.001")
    schema, parts = _split_files(spark, sf, str(tmp_path / "parts"), 2)
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    query = start_sales_stream(spark, str(incoming), schema, str(tmp_path / "state"), processing_time="1 second")
    try:
        for i, part in enumerate(parts):
            for f in os.listdir(part):
                if f.endswith(".parquet"):
                    shutil.copy(os.path.join(part, f), incoming / f"{i}-{f}")
        query.processAllAvailable()
    finally:
        query.stop()
    batch = sales.run_property_sales(spark, sf)
    now = current_sales(spark, str(tmp_path / "state"), load_commune_reference(spark, sf))
    assert not mismatches(spark_rows(now.select(*batch.columns)), spark_rows(batch))


def test_stream_retracts_a_sale_made_ineligible(spark, tmp_path):
    from territoria.plans.geography import commune_reference
    from territoria.streaming.sales_stream import run_sales_stream
    from tests import rows as R
    first = R.mutations(spark, [
        {"id_mutation": "x", "nature_mutation": "Vente", "type_local": "Maison", "surface_reelle_bati": "80",
         "valeur_fonciere": "160000", "code_commune": "00001"},
        {"id_mutation": "y", "nature_mutation": "Vente", "type_local": "Appartement", "surface_reelle_bati": "40",
         "valeur_fonciere": "100000", "code_commune": "00001"}])
    later = R.mutations(spark, [
        {"id_mutation": "x", "nature_mutation": "Echange", "type_local": None, "surface_reelle_bati": None,
         "valeur_fonciere": "160000", "code_commune": "00001"},
        {"id_mutation": "y", "nature_mutation": "Vente", "type_local": "Dépendance", "surface_reelle_bati": "10",
         "valeur_fonciere": "100000", "code_commune": "00001"}])
    incoming = str(tmp_path / "incoming")
    first.coalesce(1).write.parquet(incoming + "/a")
    ref = commune_reference(R.communes(spark, [{"code": "00001", "nom": "n", "departement": "01", "region": "84"}]),
                            R.admin_units(spark, []), R.postal_codes(spark, []), R.boundaries(spark, []))
    state = str(tmp_path / "state")
    source = str(tmp_path / "source")
    import shutil
    os.makedirs(source)
    for f in os.listdir(incoming + "/a"):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(incoming, "a", f), os.path.join(source, "1-" + f))
    after_first = {r["id_mutation"]: r for r in run_sales_stream(spark, source, first.schema, ref, state).collect()}
    assert set(after_first) == {"x", "y"}
    later.coalesce(1).write.parquet(incoming + "/b")
    for f in os.listdir(incoming + "/b"):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(incoming, "b", f), os.path.join(source, "2-" + f))
    final = {r["id_mutation"]: r for r in run_sales_stream(spark, source, first.schema, ref, state).collect()}
    assert set(final) == {"y"}
    assert float(final["y"]["total_surface"]) == 50 and final["y"]["prix_m2"] == pytest.approx(2000)
