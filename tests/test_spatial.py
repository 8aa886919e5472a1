"""Dissolve, shared borders, point location and graph components against
brute force; polygons here are made up for the tests unless read from the tables."""

import collections

import numpy as np
import pytest
from pyspark.sql import functions as F

from territoria.operators import graph
from territoria.operators.graph import connected_components
from territoria.operators.overlay import union_outline
from territoria.operators.spatial import dissolve, locate_points, shared_borders
from territoria.plans import outlines
from territoria.sources.raw import read_raw
from tests import rows as R


def test_dissolve_ring_with_hole_and_touching_squares(spark):
    ring = [{"g": "ring", "code": f"{i}{j}", "geometry": R.square(i, j)}
            for i in range(3) for j in range(3) if (i, j) != (1, 1)]
    corner = [{"g": "corner", "code": "a", "geometry": R.square(0, 0)},
              {"g": "corner", "code": "b", "geometry": R.square(1, 1)}]
    df = R.table(spark, ["g", "code", "geometry"], ring + corner, {"geometry": R.GEOMETRY})
    out = {r["g"]: r for r in dissolve(df, ["g"], "geometry", 2154).collect()}
    assert (out["ring"]["area"], out["ring"]["n_parts"], out["ring"]["n_holes"]) == (8.0, 1, 1)
    assert out["ring"]["perimeter"] == pytest.approx(16.0)
    assert (out["corner"]["area"], out["corner"]["n_parts"], out["corner"]["n_holes"]) == (2.0, 2, 0)


def test_dissolve_counts_holes_that_touch(spark):
    # Missing squares: one whose corner lies on the outline, and two that meet at a corner.
    outline = [(0, 0), (2, 0), (2, 1), (3, 1), (3, 3), (0, 3), (0, 0)]
    on_outline = R.polygon(outline, [(1, 1), (1, 2), (2, 1), (1, 1)])
    meeting = [R.square(i, j) for i in range(4) for j in range(4) if (i, j) not in ((1, 1), (2, 2))]
    rows = [{"g": "outline", "geometry": on_outline}] + [{"g": "meeting", "geometry": s} for s in meeting]
    out = {r["g"]: r for r in dissolve(R.table(spark, ["g", "geometry"], rows, {"geometry": R.GEOMETRY}),
                                       ["g"], "geometry", 2154).collect()}
    assert (out["outline"]["area"], out["outline"]["n_parts"], out["outline"]["n_holes"]) == (7.5, 1, 1)
    assert (out["meeting"]["area"], out["meeting"]["n_parts"], out["meeting"]["n_holes"]) == (14.0, 1, 2)


def test_dissolve_cuts_edges_where_members_meet(spark):
    big = R.polygon([(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)])
    shapes = {
        "overlap": [R.square(0, 0), R.square(0.5, 0.5)],
        "extra vertex": [R.polygon([(0, 0), (1, 0), (1, 0.3), (1, 1), (0, 1), (0, 0)]), R.square(1, 0)],
        "nested": [big, R.square(1, 1)],
        "equal": [R.square(0, 0), R.square(0, 0), R.square(1, 0)],
        "filled hole": [R.polygon([(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)], [(1, 1), (3, 1), (3, 3), (1, 3), (1, 1)]),
                        R.polygon([(0.5, 0.5), (2, 0.5), (2, 3.5), (0.5, 3.5), (0.5, 0.5)])],
        "cross": [R.polygon([(0, 1), (3, 1), (3, 2), (0, 2), (0, 1)]), R.polygon([(1, 0), (2, 0), (2, 3), (1, 3), (1, 0)])],
    }
    rows = [{"g": g, "geometry": s} for g, members in shapes.items() for s in members]
    out = dissolve(R.table(spark, ["g", "geometry"], rows, {"geometry": R.GEOMETRY}), ["g"], "geometry", 2154)
    got = {r["g"]: (round(r["area"], 9), round(r["perimeter"], 9), r["n_parts"], r["n_holes"]) for r in out.collect()}
    assert got == {"overlap": (1.75, 6, 1, 0), "extra vertex": (2, 6, 1, 0), "nested": (16, 16, 1, 0),
                   "equal": (2, 6, 1, 0), "filled hole": (14, 22, 1, 1), "cross": (5, 12, 1, 0)}


def test_union_of_random_triangles_covers_their_points():
    rng = np.random.default_rng(4)
    corners = rng.random((60, 3, 2)) * 10 + np.array([6.5e5, 6.8e6])
    u, v = corners[:, 1] - corners[:, 0], corners[:, 2] - corners[:, 0]
    clockwise = u[:, 0] * v[:, 1] - u[:, 1] * v[:, 0] < 0
    corners[clockwise] = corners[clockwise][:, ::-1]
    edges = np.concatenate([np.hstack([corners[:, k], corners[:, (k + 1) % 3]]) for k in range(3)])

    def inside(edges, x, y):
        a, b = edges[:, :2], edges[:, 2:]
        crossed = (a[:, 1] > y) != (b[:, 1] > y)
        at = a[crossed, 0] + (y - a[crossed, 1]) * (b[crossed, 0] - a[crossed, 0]) / (b[crossed, 1] - a[crossed, 1])
        return (at > x).sum() % 2 == 1

    outline = union_outline(edges, np.ones(len(edges)))
    points = rng.random((3000, 2)) * 12 - 1 + np.array([6.5e5, 6.8e6])
    for x, y in points:
        assert inside(outline, x, y) == any(inside(edges[k::60], x, y) for k in range(60))


def test_borders_with_other_vertices_are_shared(spark):
    rows = [{"code": "a", "geometry": R.polygon([(0, 0), (1, 0), (1, 0.3), (1, 1), (0, 1), (0, 0)])},
            {"code": "b", "geometry": R.polygon([(1, 0), (9, 0), (9, 8), (1, 8), (1, 0)])},
            {"code": "c", "geometry": R.polygon([(0, 1), (1, 1), (1, 6.5), (0, 1)])},
            {"code": "d", "geometry": R.polygon([(9, 8), (10, 8), (10, 9), (9, 8)])},
            {"code": "e", "geometry": R.polygon([(0.25, -0.25), (0.75, 0.25), (0.75, -0.25), (0.25, -0.25)])}]
    table = R.table(spark, ["code", "geometry"], rows, {"geometry": R.GEOMETRY})
    got = {(r["code_a"], r["code_b"]): round(r["shared_length"], 9) for r in shared_borders(table, "code", "geometry").collect()}
    assert got == {("a", "b"): 1, ("a", "c"): 1, ("b", "c"): 5.5}


def test_dissolve_area_is_sum_of_members(spark, sf01):
    from territoria.functions.geo import polygon_area_sql
    from territoria.plans.geography import load_commune_reference
    ref = load_commune_reference(spark, sf01)
    merged = outlines.department_outlines(read_raw(spark, sf01, "communes"), ref)
    members = (ref.where("commune_contour IS NOT NULL AND code_departement IS NOT NULL")
               .join(read_raw(spark, sf01, "communes").where("type = 'commune-actuelle'")
                     .select(F.col("code").alias("code_commune")), "code_commune", "left_semi")
               .dropDuplicates(["code_commune"])
               .groupBy("code_departement").agg(F.sum(F.expr(polygon_area_sql("commune_contour"))).alias("s")))
    got = {r["code_departement"]: r["area"] for r in merged.collect()}
    want = {r["code_departement"]: r["s"] for r in members.collect()}
    assert got.keys() == want.keys()
    for k in got:
        assert got[k] == pytest.approx(want[k], rel=1e-9)


def _edges(geom):
    out = []
    for part in geom["parts"]:
        for ring in part:
            pts = [(p["x"], p["y"]) for p in ring]
            out += [tuple(sorted((a, b))) for a, b in zip(pts, pts[1:]) if a != b]
    return out


def test_shared_borders_match_brute_force(spark, sf01):
    b = read_raw(spark, sf01, "boundaries").where("layer = 'commune'")
    got = {(r["code_a"], r["code_b"]): r["shared_length"] for r in outlines.commune_neighbours(
        read_raw(spark, sf01, "boundaries")).collect()}
    users = collections.defaultdict(set)
    for r in b.collect():
        for e in _edges(r["geometry"].asDict(recursive=True)):
            users[e].add(r["code"])
    want = collections.Counter()
    for (a, c), codes in users.items():
        codes = sorted(codes)
        for i in range(len(codes)):
            for j in range(i + 1, len(codes)):
                want[(codes[i], codes[j])] += ((a[0] - c[0]) ** 2 + (a[1] - c[1]) ** 2) ** 0.5
    assert got.keys() == want.keys()
    for k in got:
        assert got[k] == pytest.approx(want[k])


def test_locate_points_matches_brute_force(spark):
    polys = R.table(spark, ["code", "geometry"], [
        {"code": "left", "geometry": R.polygon([(0, 0), (10, 0), (10, 10), (0, 10), (0, 0)],
                                               [(2, 2), (4, 2), (4, 4), (2, 4), (2, 2)])},
        {"code": "right", "geometry": R.square(10, 0, 10)}], {"geometry": R.GEOMETRY})
    pts = spark.createDataFrame([("in", 1.0, 1.0), ("hole", 3.0, 3.0), ("r", 15.0, 5.0), ("out", 30.0, 30.0)],
                                "id string, x double, y double")
    got = {r["id"]: r["code"] for r in locate_points(pts, "x", "y", polys, "code", "geometry", 3.0).collect()}
    assert got == {"in": "left", "r": "right"}


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = collections.defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("c", "a")] + [(f"n{i}", f"n{i+1}") for i in range(40)]
    nodes = sorted({x for e in edges for x in e} | {"lonely"})
    v = spark.createDataFrame([(n,) for n in nodes], "node string")
    e = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["component"] for r in connected_components(v, e).collect()}
    assert got == _union_find(edges, nodes)


def test_postal_clusters_match_union_find(spark, odd):
    from territoria.functions.codes import pad_code
    pc = read_raw(spark, odd, "postal_codes").select(pad_code("code_commune_insee", 5).alias("c"),
                                                     pad_code("code_postal", 5).alias("p")).collect()
    communes = sorted({r["c"] for r in pc if r["c"] is not None})
    pairs = [("c" + r["c"], "p" + r["p"]) for r in pc if r["c"] is not None and r["p"] is not None]
    nodes = sorted({"c" + c for c in communes} | {b for _, b in pairs})
    labels = _union_find(pairs, nodes)
    got = {r["code_commune"]: (r["cluster_id"], r["cluster_size"])
           for r in outlines.postal_clusters(read_raw(spark, odd, "postal_codes")).collect()}
    sizes = collections.Counter(labels["c" + c] for c in communes)
    want = {c: (labels["c" + c][1:], sizes[labels["c" + c]]) for c in communes}
    assert got == want


def test_components_of_a_long_shuffled_path_need_few_rounds(spark, monkeypatch):
    rng = np.random.default_rng(3)
    order = rng.permutation(5000).tolist()
    e = spark.createDataFrame(list(zip(order[:-1], order[1:])), "src long, dst long")
    v = spark.range(5002).withColumnRenamed("id", "node")
    rounds = []
    fingerprint = graph._fingerprint
    monkeypatch.setattr(graph, "_fingerprint", lambda df: rounds.append(1) or fingerprint(df))
    got = {r["node"]: r["component"] for r in connected_components(v, e).collect()}
    assert len(rounds) < 30
    assert got == {n: 0 if n < 5000 else n for n in range(5002)}
