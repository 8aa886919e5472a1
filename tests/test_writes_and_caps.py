"""Writes replace what they promise, and wide inputs meet no cap; rows are made up for the tests."""

from pyspark.sql import functions as F

from territoria.plans import labour, outlines, sales
from territoria.plans.geography import run_commune_reference
from territoria.sources.raw import read_raw
from territoria.sources.sink import write_table


def test_write_table_replaces_every_partition(spark, tmp_path):
    path = str(tmp_path / "t")
    write_table(spark.range(4).withColumn("p", F.col("id") % 2), path, ["p"])
    write_table(spark.range(1).withColumn("p", F.lit(7)), path, ["p"])
    assert [(r["id"], r["p"]) for r in spark.read.parquet(path).collect()] == [(0, 7)]


def test_emptied_vintage_loses_its_rows(spark, sf01, tmp_path):
    mutations, ref = read_raw(spark, sf01, "property_mutations"), run_commune_reference(spark, sf01)
    table = str(tmp_path / "sales")
    for vintage in (2018, 2019):
        sales.upsert_vintage(mutations, ref, vintage, table)
    years = lambda: {r[0] for r in sales.read_sales_table(spark, table).select(F.year("millesime")).distinct().collect()}
    assert years() == {2018, 2019}
    sales.upsert_vintage(mutations.where("millesime <> 2019"), ref, 2019, table)
    assert years() == {2018}


def test_pivot_takes_thousands_of_values(spark):
    rows = spark.range(2001).select(F.lit("01").alias("dep"), F.col("id").cast("string").alias("job"), F.lit(2).alias("n"))
    rows = rows.unionByName(spark.createDataFrame([("02", "5", None)], "dep string, job string, n int"))
    got = {(r["dep"], r["job"]): r["n"] for r in labour.pivot_long(rows, ["dep"], "job", {"n": "n"}, "job").collect()}
    assert len(got) == 4002 and got["01", "2000"] == 2 and got["02", "1"] == 0 and got["02", "5"] is None


def test_planning_areas_without_siren_have_outlines(spark, odd):
    got = outlines.run_scot_outline_dissolve(spark, odd)
    assert got.count() == 26
