"""Property checks on generated inputs: neighbours equal brute force, results
do not depend on partitioning, roll-ups preserve totals."""

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from territoria.operators.neighbours import nearest_neighbour_mean
from territoria.plans import census, geography, sales

points = st.lists(
    st.tuples(st.sampled_from(["g1", "g2"]),
              st.sampled_from([0.0, 0.001, 0.002, 5.0, 5.5, 40.0]),
              st.sampled_from([0.0, 0.001, 3.0, 3.0001, 90.0]),
              st.one_of(st.none(), st.floats(1, 1000))),
    min_size=1, max_size=40)


def brute(rows, k):
    out = {}
    for i, (g, x, y, _) in enumerate(rows):
        others = sorted((math.hypot(x2 - x, y2 - y), f"{j:03d}", v)
                        for j, (g2, x2, y2, v) in enumerate(rows) if g2 == g and j != i)[:k]
        if others:
            vals = [v for _, _, v in others if v is not None]
            out[f"{i:03d}"] = sum(vals) / len(vals) if vals else None
    return out


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=points, k=st.integers(1, 3))
def test_neighbours_equal_brute_force(spark, rows, k):
    df = spark.createDataFrame([(f"{i:03d}", g, x, y, v) for i, (g, x, y, v) in enumerate(rows)],
                               "id string, g string, x double, y double, v double")
    got = {r["id"]: r["m"] for r in nearest_neighbour_mean(df, "id", ["g"], "x", "y", "v", k, "m").collect()}
    want = brute(rows, k)
    assert got.keys() == want.keys()
    for key, value in want.items():
        assert (got[key] is None and value is None) or got[key] == pytest.approx(value)


def test_sales_survive_repartitioning(spark, sf01):
    from territoria.sources.raw import read_raw
    from tests.compare import mismatches, spark_rows
    m = read_raw(spark, sf01, "property_mutations")
    ref = geography.load_commune_reference(spark, sf01)
    a = spark_rows(sales.property_sales(m, ref))
    b = spark_rows(sales.property_sales(m.repartition(13, "code_commune"), ref.repartition(3)))
    assert not mismatches(a, b)


def test_department_rollup_preserves_totals(spark, sf01):
    decoded, _ = census.load_decoded(spark, sf01)
    ref = geography.load_commune_reference(spark, sf01)
    occ = census.census_occupancy(decoded, ref)
    deps = occ.where("level = 'departement'").agg(F.sum("n_total")).first()[0]
    known = (occ.where("level = 'commune'")
             .join(geography.commune_lookup(ref).where("code_departement IS NOT NULL")
                   .select(F.col("code_commune").alias("area_code")), "area_code")
             .agg(F.sum("n_total")).first()[0])
    assert deps == known
    for r in occ.collect():
        assert r["n_total"] >= r["n_main"] + r["n_occasional"] + r["n_secondary"] + r["n_vacant"]


cells = st.sets(st.tuples(st.integers(0, 4), st.integers(0, 4)), min_size=1, max_size=14)


def components(filled):
    seen, count = set(), 0
    for c in filled:
        if c in seen:
            continue
        count += 1
        stack = [c]
        while stack:
            x, y = stack.pop()
            if (x, y) in seen or (x, y) not in filled:
                continue
            seen.add((x, y))
            stack += [(x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)]
    return count


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(filled=cells)
def test_dissolve_unit_squares(spark, filled):
    from territoria.operators.spatial import dissolve
    from tests import rows as R
    df = R.table(spark, ["g", "code", "geometry"],
                 [{"g": "g", "code": f"{x}-{y}", "geometry": R.square(x, y)} for x, y in sorted(filled)],
                 {"geometry": R.GEOMETRY})
    out = dissolve(df, ["g"], "geometry", 2154).collect()[0]
    perimeter = sum(1 for x, y in filled for n in ((x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)) if n not in filled)
    assert out["area"] == pytest.approx(len(filled))
    assert out["perimeter"] == pytest.approx(perimeter)
    assert out["n_parts"] == components(set(filled))


def test_dissolve_counts_repeated_members_once(spark):
    from territoria.operators.spatial import dissolve
    from tests import rows as R
    df = R.table(spark, ["g", "code", "geometry"],
                 [{"g": "g", "code": "a", "geometry": R.square(0, 0)}, {"g": "g", "code": "b", "geometry": R.square(0, 0)}],
                 {"geometry": R.GEOMETRY})
    (row,) = dissolve(df, ["g"], "geometry", 2154).collect()
    (part,) = row["geometry"]["parts"]
    (ring,) = part
    assert {(p["x"], p["y"]) for p in ring} == {(0, 0), (0, 1), (1, 1), (1, 0)}
