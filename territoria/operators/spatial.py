"""Spatial table operators on plain coordinate columns and polygon structs.

* ``locate_points``: point-in-polygon join through a grid index of polygon
  bounding boxes.
* ``polygon_edges`` / ``dissolve``: union of polygons, by cancelling opposite
  directed edges, cutting the others where they meet and assembling the rings.
* ``shared_borders``: pairs of polygons with a common border of positive length.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from territoria.functions.geo import (boundary_distance_sql, contains_point_sql,
                                      polygon_edges_sql, ring_signed_area_sql)
from territoria.operators.overlay import TOLERANCE, union_outline

# ---------------------------------------------------------------------------
# Polygons


def polygon_edges(polygons: DataFrame, keys: list[str], geom_col: str,
                  oriented: bool = False) -> DataFrame:
    """One row per ring edge: keys, ax, ay, bx, by.

    With `oriented`, outer rings are turned counter-clockwise and holes
    clockwise first, so the interior is always on the left of an edge.
    """
    if oriented:
        ring = (f"IF(i = 0, IF({ring_signed_area_sql('r')} < 0, reverse(r), r), "
                f"IF({ring_signed_area_sql('r')} > 0, reverse(r), r))")
        geom = (f"named_struct('parts', transform({geom_col}.parts, part -> "
                f"transform(part, (r, i) -> {ring})))")
        src = polygons.select(*keys, F.expr(geom).alias("_g"))
        g = "_g"
    else:
        src = polygons.select(*keys, F.col(geom_col).alias("_g"))
        g = "_g"
    return (src.select(*keys, F.explode(F.expr(polygon_edges_sql(g))).alias("_e"))
            .select(*keys, "_e.ax", "_e.ay", "_e.bx", "_e.by")
            .where((F.col("ax") != F.col("bx")) | (F.col("ay") != F.col("by"))))


def _canonical(edges: DataFrame) -> DataFrame:
    """Edge with its endpoints in a fixed order and the direction as +1 / -1."""
    fwd = (F.col("ax") < F.col("bx")) | ((F.col("ax") == F.col("bx")) & (F.col("ay") < F.col("by")))
    return edges.select(
        "*",
        F.when(fwd, F.col("ax")).otherwise(F.col("bx")).alias("px"),
        F.when(fwd, F.col("ay")).otherwise(F.col("by")).alias("py"),
        F.when(fwd, F.col("bx")).otherwise(F.col("ax")).alias("qx"),
        F.when(fwd, F.col("by")).otherwise(F.col("ay")).alias("qy"),
        F.when(fwd, F.lit(1)).otherwise(F.lit(-1)).alias("dir"))


def _segment_length(ax, ay, bx, by):
    return F.sqrt(F.pow(bx - ax, 2) + F.pow(by - ay, 2))


def union_boundary(polygons: DataFrame, group_cols: list[str], geom_col: str) -> DataFrame:
    """Directed edges that remain of each group's polygons, with how often each does.

    Edges shared by two members run in opposite directions once rings are
    oriented, and cancel.  For members that do not overlap and share the vertices
    of common borders, what remains is the outline of the union.
    """
    edges = _canonical(polygon_edges(polygons, group_cols, geom_col, oriented=True))
    net = (edges.groupBy(*group_cols, "px", "py", "qx", "qy")
           .agg(F.sum("dir").alias("net"))
           .where(F.col("net") != 0))
    return net.select(
        *group_cols, F.abs("net").alias("multiplicity"),
        F.when(F.col("net") > 0, F.col("px")).otherwise(F.col("qx")).alias("ax"),
        F.when(F.col("net") > 0, F.col("py")).otherwise(F.col("qy")).alias("ay"),
        F.when(F.col("net") > 0, F.col("qx")).otherwise(F.col("px")).alias("bx"),
        F.when(F.col("net") > 0, F.col("qy")).otherwise(F.col("py")).alias("by"))


def _turn(dx_in: float, dy_in: float, dx_out: float, dy_out: float) -> float:
    """Signed turning angle in (-pi, pi]; positive turns left."""
    d = math.atan2(dy_out, dx_out) - math.atan2(dy_in, dx_in)
    while d <= -math.pi:
        d += 2 * math.pi
    while d > math.pi:
        d -= 2 * math.pi
    return d


def _simple_rings(ring: list[tuple[float, float]]) -> list[list[tuple[float, float]]]:
    """Split a closed ring wherever it returns to a vertex, so that holes which
    touch the outline or each other at a corner become rings of their own."""
    rings, path, place = [], [], {}
    for vertex in ring:
        if vertex in place:
            start = place[vertex]
            rings.append(path[start:] + [vertex])
            for passed in path[start + 1:]:
                del place[passed]
            del path[start + 1:]
        else:
            place[vertex] = len(path)
            path.append(vertex)
    return rings


def _assemble_rings(edges: np.ndarray) -> list[list[tuple[float, float]]]:
    """Chain directed edges into closed rings that pass no vertex twice.  Where
    several rings touch, the leftmost turn keeps each around its own interior."""
    ax, ay, bx, by = edges.T
    outgoing: dict[tuple[float, float], list[int]] = {}
    for i in range(len(ax)):
        outgoing.setdefault((ax[i], ay[i]), []).append(i)
    used = np.zeros(len(ax), dtype=bool)
    rings = []
    for start in range(len(ax)):
        if used[start]:
            continue
        origin = (ax[start], ay[start])
        ring = [origin]
        cur = start
        while True:
            used[cur] = True
            end = (bx[cur], by[cur])
            ring.append(end)
            if end == origin:
                break
            options = [j for j in outgoing.get(end, []) if not used[j]]
            if not options:
                break
            dx, dy = bx[cur] - ax[cur], by[cur] - ay[cur]
            cur = max(options, key=lambda j: _turn(dx, dy, bx[j] - ax[j], by[j] - ay[j]))
        rings.extend(_simple_rings(ring))
    return rings


def _ring_area(ring: list[tuple[float, float]]) -> float:
    if len(ring) < 4:
        return 0.0
    x0, y0 = ring[0]
    s = 0.0
    for (xa, ya), (xb, yb) in zip(ring, ring[1:]):
        s += (xa - x0) * (yb - y0) - (xb - x0) * (ya - y0)
    return s / 2


def _inside_ring(pt: tuple[float, float], ring: list[tuple[float, float]]) -> bool:
    px, py = pt
    inside = False
    for (xa, ya), (xb, yb) in zip(ring, ring[1:]):
        if (ya > py) != (yb > py) and px < xa + (py - ya) * (xb - xa) / (yb - ya):
            inside = not inside
    return inside


DISSOLVE_FIELDS = ("area double, perimeter double, n_parts int, n_holes int, "
                   "geometry struct<srid:int,parts:array<array<array<struct<x:double,y:double>>>>>")


def dissolve(polygons: DataFrame, group_cols: list[str], geom_col: str,
             srid: int) -> DataFrame:
    """Union of each group's polygons with its area, perimeter, parts and holes.

    Shared borders cancel inside Spark; only the edges left over go to a grouped
    pandas step.  It cuts them where members overlap or meet between vertices,
    keeps the outline, chains it into rings and assigns holes to the outer ring
    that contains them.  What remains of one group is bounded by the geometry of
    that group, not by the size of any fact table.
    """
    boundary = union_boundary(polygons, group_cols, geom_col)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in
                       polygons.select(*group_cols).schema.fields) + ", " + DISSOLVE_FIELDS

    def assemble(pdf: pd.DataFrame) -> pd.DataFrame:
        outline = union_outline(pdf[["ax", "ay", "bx", "by"]].to_numpy(), pdf["multiplicity"].to_numpy())
        rings = _assemble_rings(outline)
        areas = [_ring_area(r) for r in rings]
        outers = [(r, a) for r, a in zip(rings, areas) if a > 0]
        holes = [r for r, a in zip(rings, areas) if a < 0]
        parts = [[r] for r, _ in outers]
        by_size = sorted(range(len(outers)), key=lambda i: outers[i][1])
        for hole in holes:
            probe = ((hole[0][0] + hole[1][0]) / 2, (hole[0][1] + hole[1][1]) / 2)
            host = next((i for i in by_size if _inside_ring(probe, outers[i][0])), None)
            if host is None:
                parts.append([hole])
            else:
                parts[host].append(hole)
        perimeter = float(np.hypot(outline[:, 2] - outline[:, 0], outline[:, 3] - outline[:, 1]).sum())
        geometry = {"srid": srid, "parts": [[[{"x": float(x), "y": float(y)} for x, y in ring]
                                             for ring in part] for part in parts]}
        row = {c: pdf[c].iloc[0] for c in group_cols}
        row.update(area=float(sum(areas)), perimeter=perimeter, n_parts=len(outers),
                   n_holes=len(holes), geometry=geometry)
        return pd.DataFrame([row])

    return boundary.groupBy(*group_cols).applyInPandas(assemble, schema)


def _crossed_cells(edges: DataFrame, cell: float) -> DataFrame:
    """A row per grid cell that an edge (px, py, qx, qy, with px <= qx) runs through."""
    steep = F.when(F.col("qx") > F.col("px"), (F.col("qy") - F.col("py")) / (F.col("qx") - F.col("px")))

    def height(x):
        inside = F.least(F.greatest(x, F.col("px")), F.col("qx"))
        return F.col("py") + (inside - F.col("px")) * F.col("_steep")

    def column(x):
        return F.floor(x / cell)

    enter = F.when(F.col("_steep").isNull(), F.col("py")).otherwise(height(F.col("_cx") * cell - TOLERANCE))
    leave = F.when(F.col("_steep").isNull(), F.col("qy")).otherwise(height((F.col("_cx") + 1) * cell + TOLERANCE))
    return (edges.withColumn("_steep", steep)
            .withColumn("_cx", F.explode(F.sequence(column(F.col("px") - TOLERANCE), column(F.col("qx") + TOLERANCE))))
            .withColumn("_cy", F.explode(F.sequence(column(F.least(enter, leave) - TOLERANCE),
                                                    column(F.greatest(enter, leave) + TOLERANCE))))
            .drop("_steep"))


def shared_borders(polygons: DataFrame, code_col: str, geom_col: str) -> DataFrame:
    """Pairs (code_a < code_b) whose outlines run along each other, with the shared length.

    Edges meet in the grid cells they run through, and count for as far as they
    coincide, whichever vertices either outline has there.  Rows of one code are
    treated as one shape: edges between them are not borders with anybody else.
    """
    edges = _canonical(polygon_edges(polygons, [code_col], geom_col)).select(code_col, "px", "py", "qx", "qy").distinct()
    length = _segment_length(F.col("px"), F.col("py"), F.col("qx"), F.col("qy"))
    # Equal edges are one segment with all its codes: most borders need no comparison.
    segments = edges.groupBy("px", "py", "qx", "qy").agg(F.array_sort(F.collect_set(code_col)).alias("codes"))
    mean = edges.agg(F.avg(length)).first()[0]
    cell = 2 * mean if mean else 1.0
    cells = _crossed_cells(segments, cell)
    others = cells.select("_cx", "_cy", *[F.col(c).alias("o" + c) for c in segments.columns])
    dx, dy = F.col("qx") - F.col("px"), F.col("qy") - F.col("py")
    size = F.sqrt(dx * dx + dy * dy)

    def off(x, y):
        return F.abs((F.col(y) - F.col("py")) * dx - (F.col(x) - F.col("px")) * dy) / size

    def place(x, y):
        return ((F.col(x) - F.col("px")) * dx + (F.col(y) - F.col("py")) * dy) / size

    later = place("opx", "opy") > 0
    start_x, start_y = (F.when(later, F.col("o" + c)).otherwise(F.col(c)) for c in ("px", "py"))
    shared = F.least(size, place("oqx", "oqy")) - F.greatest(F.lit(0.0), place("opx", "opy"))
    order = F.struct("px", "py", "qx", "qy") < F.struct("opx", "opy", "oqx", "oqy")
    along = (cells.join(others, ["_cx", "_cy"]).where(
        order & (off("opx", "opy") <= TOLERANCE) & (off("oqx", "oqy") <= TOLERANCE) & (shared > TOLERANCE)
        # Of several common cells, the one where the common part starts counts.
        & (F.floor(start_x / cell) == F.col("_cx")) & (F.floor(start_y / cell) == F.col("_cy")))
        .select(shared.alias("len"), F.explode("codes").alias("x"), "ocodes")
        .select("len", "x", F.explode("ocodes").alias("y")))
    equal = segments.where(F.size("codes") >= 2).select(
        length.alias("len"), F.explode("codes").alias("x"), "codes").select("len", "x", F.explode("codes").alias("y")).where("x < y")
    return (along.where("x <> y").select("len", F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y"))
            .unionByName(equal).groupBy(F.col("x").alias("code_a"), F.col("y").alias("code_b"))
            .agg(F.sum("len").alias("shared_length")).where(F.col("shared_length") > 0))


# ---------------------------------------------------------------------------
# Point in polygon


def locate_points(points: DataFrame, px: str, py: str, polygons: DataFrame,
                  poly_key: str, geom_col: str, cell: float) -> DataFrame:
    """Join each point to the polygons containing it (even-odd rule).

    A light index holds (polygon, grid cell) for the cells each polygon's
    bounding box covers; points meet candidate polygons through an equi-join
    on their cell, and only then are the candidates joined to the polygon
    geometry (once per polygon key) for the exact ray test.  Returns the
    point columns plus `poly_key`.
    """
    xs = F.expr(f"transform(flatten(flatten({geom_col}.parts)), v -> v.x)")
    ys = F.expr(f"transform(flatten(flatten({geom_col}.parts)), v -> v.y)")
    index = (polygons.select(poly_key,
                             F.floor(F.array_min(xs) / cell).alias("_x0"), F.floor(F.array_max(xs) / cell).alias("_x1"),
                             F.floor(F.array_min(ys) / cell).alias("_y0"), F.floor(F.array_max(ys) / cell).alias("_y1"))
             .select(poly_key, F.explode(F.sequence("_x0", "_x1")).alias("_cx"), "_y0", "_y1")
             .select(poly_key, "_cx", F.explode(F.sequence("_y0", "_y1")).alias("_cy")))
    shapes = polygons.select(poly_key, F.expr(polygon_edges_sql(geom_col)).alias("_edges"))
    candidates = (points.withColumn("_cx", F.floor(F.col(px) / cell))
                  .withColumn("_cy", F.floor(F.col(py) / cell))
                  .join(index, ["_cx", "_cy"])
                  .drop("_cx", "_cy"))
    return (candidates.join(shapes, poly_key)
            .where(F.expr(contains_point_sql("_edges", px, py)))
            .drop("_edges"))


def within_distance(points: DataFrame, sites: DataFrame, radius: float) -> DataFrame:
    """Every pair of a point and a site (both with x, y) at most `radius` apart: the
    columns of both but the site's position, and their distance.  Sites meet the
    points of the nine grid cells around them."""
    side = F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1)))
    around = (sites.withColumn("_i", side).withColumn("_j", side)
              .withColumn("_cx", F.floor(F.col("x") / radius) + F.col("_i"))
              .withColumn("_cy", F.floor(F.col("y") / radius) + F.col("_j"))
              .withColumnsRenamed({"x": "_sx", "y": "_sy"}).drop("_i", "_j"))
    distance = F.sqrt(F.pow(F.col("x") - F.col("_sx"), 2) + F.pow(F.col("y") - F.col("_sy"), 2))
    return (points.withColumn("_cx", F.floor(F.col("x") / radius)).withColumn("_cy", F.floor(F.col("y") / radius))
            .join(around, ["_cx", "_cy"]).withColumn("distance", distance)
            .where(F.col("distance") <= radius).drop("_cx", "_cy", "_sx", "_sy"))


def near_polygons(points: DataFrame, polygons: DataFrame, key: str, geom_col: str, radius: float) -> DataFrame:
    """The points (with x, y) inside each polygon or at most `radius` from its
    outline, with the polygon's `key`.  Both meet in a grid over the polygons' boxes."""
    cell = 5 * radius

    def covered(axis: str):
        at = F.expr(f"transform(flatten(flatten({geom_col}.parts)), v -> v.{axis})")
        return F.explode(F.sequence(F.floor((F.array_min(at) - radius) / cell), F.floor((F.array_max(at) + radius) / cell)))

    cells = polygons.withColumn("_cx", covered("x")).withColumn("_cy", covered("y")).select(key, "_cx", "_cy")
    found = (points.withColumn("_cx", F.floor(F.col("x") / cell)).withColumn("_cy", F.floor(F.col("y") / cell))
             .join(cells, ["_cx", "_cy"]).drop("_cx", "_cy").join(polygons.select(key, geom_col), key))
    return found.where(contains("x", "y", geom_col) | (distance_to_outline("x", "y", geom_col) <= radius)).drop(geom_col)


def distance_to_outline(px: str, py: str, geom_col: str):
    """Column: planar distance from a point to the nearest edge of a polygon."""
    return F.expr(boundary_distance_sql(polygon_edges_sql(geom_col), px, py))


def contains(px: str, py: str, geom_col: str):
    """Column: the polygon contains the point (even-odd rule)."""
    return F.expr(contains_point_sql(polygon_edges_sql(geom_col), px, py))
