"""Territory comparisons and map layers against brute force.  Sites, sales and
profiles are made up for the tests unless read from the tables."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from territoria.operators import profiles
from territoria.operators.profiles import nearest_profiles
from territoria.operators.spatial import near_polygons, within_distance
from territoria.plans import map_layers, territory
from territoria.plans.geography import load_commune_reference
from territoria.plans.outlines import project
from territoria.plans.places import tourism_places_clean
from territoria.sources.raw import read_raw
from tests import rows as R


def test_nearest_profiles_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(profiles, "CELL_VECTORS", 30)
    rng = np.random.default_rng(8)
    centres = rng.random((12, 20))
    vectors = centres[rng.integers(0, 12, 500)] + rng.normal(0, 0.02, (500, 20))
    vectors[100:130] = vectors[0]
    table = spark.createDataFrame([(f"{k:03d}", v.tolist()) for k, v in enumerate(vectors)], "id string, vector array<double>")
    got = {(r["id"], r["rank"]): (r["other"], r["distance"]) for r in nearest_profiles(table, 5).collect()}
    assert len(got) == 2500
    for k in range(500):
        apart = np.round(np.sqrt(((vectors - vectors[k]) ** 2).sum(axis=1)), 9)
        order = [o for o in np.lexsort((np.arange(500), apart)) if o != k][:5]
        for rank, o in enumerate(order, 1):
            assert got[f"{k:03d}", rank] == (f"{o:03d}", pytest.approx(apart[o], abs=2e-9))
    assert not nearest_profiles(table.limit(0), 5).count()
    assert nearest_profiles(table.limit(3), 5).count() == 6


def test_similar_communes_compare_shares(spark):
    weights = {"a": (1, 1, 2), "b": (10, 10, 20), "c": (3, 1, 4), "d": (0, 0, 5), "e": (9, 0, 1)}
    rows = [(c, "t", v, label, w) for c, ws in weights.items()
            for (v, label), w in zip([("V", "x"), ("V", "y"), ("W", "x")], ws)]
    table = spark.createDataFrame(rows, "code_commune_insee string, theme string, variable string, label string, weight long")
    got = {(r["code_commune"], r["rank"]): (r["similar_commune"], r["distance"]) for r in territory.similar_communes(table).collect()}
    assert len(got) == 12 and not any(c == "d" for c, _ in got)
    assert got["a", 1] == ("b", 0.0) and got["a", 2] == ("c", round(0.125 ** 0.5, 9)) and got["e", 1][0] == "c"


def test_points_and_polygons_within_a_distance(spark):
    rng = np.random.default_rng(9)
    xy, sites = rng.random((300, 2)) * 10, rng.random((40, 2)) * 10
    points = spark.createDataFrame([(k, *map(float, p)) for k, p in enumerate(xy)], "id int, x double, y double")
    near = spark.createDataFrame([(k, *map(float, p)) for k, p in enumerate(sites)], "site int, x double, y double")
    got = {(r["id"], r["site"]) for r in within_distance(points, near, 1.5).collect()}
    apart = np.hypot(*(xy[:, None] - sites).transpose(2, 0, 1))
    assert got == {(int(a), int(b)) for a, b in zip(*np.nonzero(apart <= 1.5))}
    square = R.table(spark, ["code", "geometry"], [{"code": "s", "geometry": R.square(2, 2, 4)}], {"geometry": R.GEOMETRY})
    got = {r["site"] for r in near_polygons(near, square, "code", "geometry", 1.0).collect()}
    gap = np.maximum(np.maximum(2 - sites, sites - 6), 0)
    assert got == set(np.flatnonzero(np.hypot(*gap.T) <= 1.0).tolist())


def test_hazard_exposure_counts_each_home_once_per_tier(spark):
    # About 78 m east-west and 111 m north-south per thousandth of a degree here.
    sites = spark.createDataFrame([("high", 3.0, 45.0), ("high", 3.001, 45.0), ("low", 3.0, 45.01), ("low", None, None)],
                                  "nom_seuil string, x double, y double")
    sites = sites.select("nom_seuil", F.when(F.col("x").isNotNull(), F.struct("x", "y")).alias("point"))
    sales = spark.createDataFrame([("01", 3.0, 45.001), ("01", 3.0, 45.001), ("01", 3.0, 45.2), ("02", 3.0, 45.009)],
                                  "code_commune string, x double, y double").select("code_commune", F.struct("x", "y").alias("geopoint"))
    zones = R.table(spark, ["code_iris", "code_commune", "geometry"], [
        {"code_iris": "i", "code_commune": "01", "geometry": R.square(699_000, 6_433_000, 2000)},
        {"code_iris": "j", "code_commune": "03", "geometry": R.square(0, 0, 2000)}], {"geometry": R.GEOMETRY})
    dwellings = spark.createDataFrame([("i", 7), ("j", 9)], "code_iris string, n_total long")
    names = spark.createDataFrame([], "code_commune string, nom_commune string, code_departement string, code_arrondissement string, "
                                  "code_region string, nom_arrondissement string, nom_departement string, nom_region string, population long")
    got = {(r["code_commune"], r["hazard_tier"]): (r["n_dwellings"], r["n_sales"], r["mean_distance_m"])
           for r in territory.hazard_exposure(sites, sales, dwellings, zones, names, radius=500.0).collect()}
    # The zone holds the sites of both tiers.
    assert got == {("01", "high"): (7, 2, pytest.approx(111, abs=1)), ("01", "low"): (7, 0, None),
                   ("02", "low"): (0, 1, pytest.approx(111, abs=1))}


def test_commune_profile_keeps_communes_and_counts_places(spark, odd):
    profile = territory.run_commune_profile(spark, odd)
    ref = load_commune_reference(spark, odd)
    keys = ["code_commune", "nom_commune", "code_departement", "code_region", "population"]
    assert profile.count() == ref.select(*keys).distinct().count()
    got = {r["code_commune"]: r["n_places"] for r in profile.collect()}
    places = project(tourism_places_clean(read_raw(spark, odd, "tourism_places")).where("geopoint is not null")
                     .select(F.col("geopoint.x").alias("lon"), F.col("geopoint.y").alias("lat")), "lon", "lat").toPandas()
    want = dict.fromkeys(got, 0)
    for r in ref.where("commune_contour is not null").dropDuplicates(["code_commune"]).select("code_commune", "commune_contour").collect():
        inside = np.zeros(len(places), bool)
        for ring in (ring for part in r["commune_contour"]["parts"] for ring in part):
            for a, b in zip(ring, ring[1:]):
                crosses = (a["y"] > places["_py"]) != (b["y"] > places["_py"])
                x = a["x"] + (places["_py"] - a["y"]) * (b["x"] - a["x"]) / ((b["y"] - a["y"]) or 1)
                inside ^= (crosses & (places["_px"] < x)).to_numpy()
        want[r["code_commune"]] = int(inside.sum())
    assert got == want and sum(got.values()) > 10


def test_map_layers_keep_parts_holes_and_positions(spark, odd, tmp_path):
    layers = map_layers.run_map_layers(spark, odd, str(tmp_path / "geojson")).collect()
    shapes = {(r["layer"], r["code"]): r["geometry"] for r in read_raw(spark, odd, "boundaries").collect()}
    assert {r["layer"] for r in layers} == {"departement", "scot"} | {layer for layer, _ in shapes}
    back = []
    for r in layers:
        shape = json.loads(r["feature"])
        assert shape["properties"] == {k: r[k] for k in ("layer", "code", "name", "siren")}
        parts = shape["geometry"]["coordinates"]
        assert all(ring[0] == ring[-1] for part in parts for ring in part)
        xs, ys = zip(*(v for part in parts for ring in part for v in ring))
        assert r["min_longitude"] <= min(xs) + 1e-6 and max(ys) <= r["max_latitude"] + 1e-6
        if (r["layer"], r["code"]) in shapes:
            given = shapes[r["layer"], r["code"]]["parts"]
            assert [[len(ring) for ring in part] for part in parts] == [[len(ring) for ring in part] for part in given]
            first = given[0][0][0]
            back.append((*map(float, parts[0][0][0]), first["x"], first["y"]))
    for r in project(spark.createDataFrame(back, "lon double, lat double, x double, y double"), "lon", "lat").collect():
        assert abs(r["_px"] - r["x"]) < 0.1 and abs(r["_py"] - r["y"]) < 0.1
    assert spark.read.text(str(tmp_path / "geojson")).count() == len(layers)
