"""Outline-based queries against plain Python geometry; rows made up for the
tests unless read from the tables."""

import math

import pytest
from pyspark.sql import functions as F

from territoria.functions.geo import lambert93_from_degrees
from territoria.plans import census, outlines, sales
from territoria.sources.raw import read_raw
from tests import rows as R


def ring_area(ring):
    return abs(sum(a["x"] * b["y"] - b["x"] * a["y"] for a, b in zip(ring, ring[1:]))) / 2


def poly_area(geom):
    return sum(ring_area(p[0]) - sum(ring_area(h) for h in p[1:]) for p in geom["parts"])


def inside(px, py, geom):
    hit = False
    for part in geom["parts"]:
        for ring in part:
            for a, b in zip(ring, ring[1:]):
                if (a["y"] > py) != (b["y"] > py) and px < a["x"] + (py - a["y"]) * (b["x"] - a["x"]) / (b["y"] - a["y"]):
                    hit = not hit
    return hit


def test_population_density(spark, sf01):
    from territoria.plans.geography import load_commune_reference
    got = {r["code_commune"]: r for r in outlines.population_density(load_commune_reference(spark, sf01)).collect()}
    b = read_raw(spark, sf01, "boundaries").where("layer IN ('commune', 'arrondissement_municipal')").collect()
    assert len(got) == len(b)
    for r in b:
        g = got[r["code"]]
        area = poly_area(r["geometry"].asDict(recursive=True)) / 1e6
        assert g["area_km2"] == pytest.approx(area)


def test_iris_density(spark, sf01):
    got = {r["code_iris"]: r for r in census.run_iris_dwelling_density(spark, sf01).collect()}
    areas = {r["code"]: poly_area(r["geometry"].asDict(recursive=True)) / 1e6
             for r in read_raw(spark, sf01, "boundaries").where("layer = 'iris'").collect()}
    for code, r in got.items():
        assert r["area_km2"] == pytest.approx(areas[code])
        assert r["dwellings_per_km2"] == pytest.approx(r["n_total"] / areas[code])


def test_price_by_iris_matches_point_scan(spark, sf01):
    per_sale = sales.run_property_sales(spark, sf01).where("geopoint IS NOT NULL AND prix_m2 IS NOT NULL")
    x, y = lambert93_from_degrees(F.col("geopoint.x"), F.col("geopoint.y"))
    pts = per_sale.select(x.alias("x"), y.alias("y"), F.year("millesime").alias("year"), "prix_m2").collect()
    iris = [(r["code"], r["geometry"].asDict(recursive=True))
            for r in read_raw(spark, sf01, "boundaries").where("layer = 'iris'").collect()]
    want = {}
    for p in pts:
        codes = sorted(c for c, g in iris if inside(p["x"], p["y"], g))
        if codes:
            n, s = want.get((codes[0], p["year"]), (0, 0.0))
            want[(codes[0], p["year"])] = (n + 1, s + p["prix_m2"])
    got = {(r["code_iris"], r["year"]): (r["n_sales"], r["mean_prix_m2"])
           for r in outlines.run_price_m2_by_iris(spark, sf01).collect()}
    assert got.keys() == want.keys()
    for k, (n, s) in want.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(s / n)


def test_outside_checks_on_made_up_points(spark):
    lon0, lat0 = 3.0, 46.5      # projects to (700000, 6600000)
    square = R.polygon([(699000, 6599000), (701000, 6599000), (701000, 6601000), (699000, 6601000),
                        (699000, 6599000)])
    other = R.polygon([(701000, 6599000), (703000, 6599000), (703000, 6601000), (701000, 6601000),
                       (701000, 6599000)])
    bounds = R.boundaries(spark, [{"code": "00001", "layer": "commune", "insee_com": "00001", "geometry": square},
                                  {"code": "00002", "layer": "commune", "insee_com": "00002", "geometry": other}])
    east = 3.0 + 1500 / (111320 * math.cos(math.radians(46.5)))
    sold = spark.createDataFrame([
        ("in", "00001", lon0, lat0), ("east", "00001", east, lat0), ("far", "00002", 10.0, 40.0),
        ("nolayer", "00009", lon0, lat0)], "id_mutation string, code_commune string, lon double, lat double")
    sold = sold.select("id_mutation", F.make_date(F.lit(2024), F.lit(1), F.lit(1)).alias("millesime"),
                       "code_commune", F.struct(F.col("lon").alias("x"), F.col("lat").alias("y"),
                                                F.lit(4326).alias("srid")).alias("geopoint"))
    got = {r["id_mutation"]: r for r in outlines.sales_outside_commune(sold, bounds).collect()}
    assert set(got) == {"east", "far", "nolayer"}
    assert got["east"]["found_commune"] == "00002" and got["east"]["distance_m"] == pytest.approx(500, rel=0.05)
    assert got["far"]["found_commune"] is None and got["far"]["distance_m"] > 1e5
    assert got["nolayer"]["found_commune"] == "00001" and got["nolayer"]["distance_m"] is None


def test_iris_points_are_strictly_inside(spark, sf01):
    from territoria.operators.spatial import contains, distance_to_outline
    from territoria.plans import geography
    iris = geography.run_iris_reference(spark, sf01)
    checked = iris.select(contains("iris_centre_geopoint.x", "iris_centre_geopoint.y", "contour_iris").alias("inside"),
                          distance_to_outline("iris_centre_geopoint.x", "iris_centre_geopoint.y",
                                              "contour_iris").alias("d"),
                          "iris_longitude", "iris_latitude")
    rows = checked.collect()
    assert rows and all(r["inside"] and r["d"] > 0 for r in rows)
    assert all(-180 <= r["iris_longitude"] <= 180 and -90 <= r["iris_latitude"] <= 90 for r in rows)
