"""Physical plan shapes: one shuffle of the fact rows, partial aggregation
before it, pushed filters and pruned columns, and no Cartesian products."""

import re

from pyspark.sql import functions as F

from territoria.operators.spatial import locate_points, shared_borders
from territoria.plans import census, sales
from territoria.sources.raw import read_raw
from tests import rows as R


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sales_reduction_shuffles_the_fact_rows_once(spark, sf01):
    text = plan(sales.reduce_sales(read_raw(spark, sf01, "property_mutations")))
    assert len(re.findall(r"Exchange hashpartitioning\(millesime", text)) == 1
    assert "partial_" in text
    scan = sales.reduce_sales(read_raw(spark, sf01, "property_mutations"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "adresse_nom_voie" not in scan.split("FileScan")[1].split("]")[0]


def test_census_crosstab_is_one_aggregate(spark, sf01):
    dwellings = read_raw(spark, sf01, "dwellings")
    d = census.Dictionary(read_raw(spark, sf01, "census_dictionary"), census.coded_columns(dwellings))
    text = plan(census.crosstab_wide(census.decode_dwellings(dwellings, d), d, "code_commune_insee"))
    assert len(re.findall(r"Exchange hashpartitioning", text)) == 1
    assert "partial_sum" in text


def test_filters_reach_the_scan(spark, sf01):
    text = plan(sales.dev_sample(read_raw(spark, sf01, "property_mutations"), "30"))
    assert "PushedFilters: [IsNotNull(code_departement), EqualTo(code_departement,30)]" in text


def test_grid_joins_are_equi_joins(spark):
    pts = spark.createDataFrame([("a", 1.0, 1.0, 1.0, 10.0), ("b", 1.5, 1.0, 2.0, 10.0)],
                                "_id string, _x double, _y double, _v double, _ext double")
    polys = R.table(spark, ["code", "geometry"], [{"code": "s", "geometry": R.square(0, 0, 2)}],
                    {"geometry": R.GEOMETRY})
    located = plan(locate_points(pts.select("_id", "_x", "_y"), "_x", "_y", polys, "code", "geometry", 1.0))
    borders = plan(shared_borders(polys, "code", "geometry"))
    for text in (located, borders):
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
