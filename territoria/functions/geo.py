"""Geometry as plain Spark structs, with measures written as SQL expressions.

Points are ``struct<x:double, y:double, srid:int>``.  Polygons are
``struct<srid:int, parts:array<array<array<struct<x:double,y:double>>>>>``:
parts, each a list of closed rings, the first ring outer.  All measures are
higher-order SQL expressions, so they run inside the JVM with code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

WGS84 = 4326
LAMBERT93 = 2154

POINT_TYPE = "struct<x:double,y:double,srid:int>"


def make_point(x: Column, y: Column, srid: int = WGS84) -> Column:
    """A point, NULL when a coordinate is NULL."""
    return F.when(x.isNotNull() & y.isNotNull(),
                  F.struct(x.alias("x"), y.alias("y"), F.lit(srid).alias("srid")))


# Lambert-93: conformal conic on the GRS80 ellipsoid, standard parallels
# 44N and 49N, origin 46.5N 3E, false easting 700000 m, false northing 6600000 m.
_A = 6378137.0
_FLAT = 1 / 298.257222101
_E2 = _FLAT * (2 - _FLAT)
_E = math.sqrt(_E2)
_PHI1, _PHI2, _PHI0, _LAM0 = (math.radians(v) for v in (44.0, 49.0, 46.5, 3.0))
_X0, _Y0 = 700000.0, 6600000.0


def _m(phi: float) -> float:
    return math.cos(phi) / math.sqrt(1 - _E2 * math.sin(phi) ** 2)


def _t(phi: float) -> float:
    s = math.sin(phi)
    return math.tan(math.pi / 4 - phi / 2) / ((1 - _E * s) / (1 + _E * s)) ** (_E / 2)


_N = (math.log(_m(_PHI1)) - math.log(_m(_PHI2))) / (math.log(_t(_PHI1)) - math.log(_t(_PHI2)))
_F = _m(_PHI1) / (_N * _t(_PHI1) ** _N)
_RHO0 = _A * _F * _t(_PHI0) ** _N


def lambert93_from_degrees(lon: Column, lat: Column) -> tuple[Column, Column]:
    """Forward projection of longitude/latitude in degrees to Lambert-93 metres."""
    phi = F.radians(lat)
    s = F.sin(phi)
    t = F.tan(F.lit(math.pi / 4) - phi / 2) / F.pow((1 - _E * s) / (1 + _E * s), _E / 2)
    rho = F.lit(_A * _F) * F.pow(t, _N)
    theta = F.lit(_N) * (F.radians(lon) - F.lit(_LAM0))
    return F.lit(_X0) + rho * F.sin(theta), F.lit(_Y0 + _RHO0) - rho * F.cos(theta)


# ---------------------------------------------------------------------------
# Polygon measures as SQL text.  `g` is the SQL name of a polygon column.

def _ring_cross_sum(ring: str) -> str:
    """Twice the signed area of a closed ring (shoelace, relative to its first vertex)."""
    n = f"greatest(size({ring}) - 1, 0)"
    return (f"aggregate(zip_with(slice({ring}, 1, {n}), slice({ring}, 2, {n}), "
            f"(a, b) -> (a.x - {ring}[0].x) * (b.y - {ring}[0].y) - (b.x - {ring}[0].x) * (a.y - {ring}[0].y)), "
            f"0D, (acc, v) -> acc + v)")


def ring_signed_area_sql(ring: str) -> str:
    return f"({_ring_cross_sum(ring)}) / 2"


def polygon_area_sql(g: str) -> str:
    """Area: outer rings count positive, holes negative, whatever their orientation."""
    return (f"aggregate({g}.parts, 0D, (acc, part) -> acc + aggregate("
            f"transform(part, (r, i) -> IF(i = 0, 1D, -1D) * abs({ring_signed_area_sql('r')})), "
            f"0D, (s, v) -> s + v))")


def polygon_perimeter_sql(g: str) -> str:
    """Total length of all rings."""
    ring_len = ("aggregate(zip_with(slice(r, 1, greatest(size(r) - 1, 0)), slice(r, 2, greatest(size(r) - 1, 0)), "
                "(a, b) -> sqrt((b.x - a.x) * (b.x - a.x) + (b.y - a.y) * (b.y - a.y))), 0D, (s, v) -> s + v)")
    return (f"aggregate(flatten({g}.parts), 0D, (acc, r) -> acc + {ring_len})")


def polygon_edges_sql(g: str) -> str:
    """All ring edges as an array of struct<ax, ay, bx, by>."""
    return (f"flatten(transform(flatten({g}.parts), r -> zip_with("
            f"slice(r, 1, greatest(size(r) - 1, 0)), slice(r, 2, greatest(size(r) - 1, 0)), "
            f"(a, b) -> named_struct('ax', a.x, 'ay', a.y, 'bx', b.x, 'by', b.y))))")


def contains_point_sql(edges: str, px: str, py: str) -> str:
    """Even-odd ray test over an edge array: true when the point is inside."""
    return (f"(size(filter({edges}, e -> ((e.ay > {py}) != (e.by > {py})) AND "
            f"({px} < e.ax + ({py} - e.ay) * (e.bx - e.ax) / (e.by - e.ay)))) % 2 = 1)")


def boundary_distance_sql(edges: str, px: str, py: str) -> str:
    """Planar distance from a point to the nearest edge."""
    seg = (f"e -> sqrt(pow({px} - (e.ax + t_(e) * (e.bx - e.ax)), 2) + "
           f"pow({py} - (e.ay + t_(e) * (e.by - e.ay)), 2))")
    t = (f"least(1D, greatest(0D, IF((e.bx - e.ax) * (e.bx - e.ax) + (e.by - e.ay) * (e.by - e.ay) = 0, 0D, "
         f"(({px} - e.ax) * (e.bx - e.ax) + ({py} - e.ay) * (e.by - e.ay)) / "
         f"((e.bx - e.ax) * (e.bx - e.ax) + (e.by - e.ay) * (e.by - e.ay)))))")
    return f"array_min(transform({edges}, {seg.replace('t_(e)', '(' + t + ')')}))"


def let_sql(name: str, value: str, body: str) -> str:
    """Evaluate `value` once, bind it to the lambda variable `name` and return `body`."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def lambert93_inverse_sql(x: str, y: str, iterations: int = 8) -> str:
    """SQL struct<lon, lat> in degrees of Lambert-93 metres (x, y)."""
    body = let_sql(
        "l93_d", f"named_struct('dx', ({x}) - {_X0!r}, 'dy', {_RHO0!r} - (({y}) - {_Y0!r}))",
        let_sql("l93_t", f"pow(sqrt(l93_d.dx * l93_d.dx + l93_d.dy * l93_d.dy) / {_A * _F!r}, {1 / _N!r})",
                f"named_struct('lon', degrees(atan2(l93_d.dx, l93_d.dy) / {_N!r} + {_LAM0!r}), "
                f"'lat', degrees(aggregate(sequence(1, {iterations}), {math.pi / 2!r} - 2 * atan(l93_t), "
                f"(phi, i) -> {math.pi / 2!r} - 2 * atan(l93_t * pow((1 - {_E!r} * sin(phi)) / "
                f"(1 + {_E!r} * sin(phi)), {_E / 2!r})))))"))
    return body


def interior_point_sql(g: str) -> str:
    """SQL struct<x, y> of a point strictly inside polygon `g` (NULL if degenerate).

    The point lies in the part with the largest outer ring.  A horizontal line half-way between the two distinct vertex heights that
    bracket mid-height meets no vertex; its edge crossings, sorted and paired,
    bound the spans inside the polygon, and the middle of the widest span is
    strictly inside.  Each intermediate is bound once, so the generated code
    stays small.
    """
    largest = (f"aggregate(transform({g}.parts, part -> named_struct('area', abs({ring_signed_area_sql('part[0]')}), "
               "'part', part)), named_struct('area', -1D, 'part', CAST(NULL AS array<array<struct<x:double,y:double>>>)), "
               "(acc, p) -> IF(p.area > acc.area, p, acc), acc -> named_struct('parts', array(acc.part)))")
    ys = "array_sort(array_distinct(transform(flatten(flatten(ip_g.parts)), v -> v.y)))"
    y0 = ("(element_at(filter(ip_ys, y -> y <= (element_at(ip_ys, 1) + element_at(ip_ys, -1)) / 2), -1) + "
          "element_at(filter(ip_ys, y -> y > (element_at(ip_ys, 1) + element_at(ip_ys, -1)) / 2), 1)) / 2")
    xs = (f"array_sort(transform(filter({polygon_edges_sql('ip_g')}, e -> (e.ay > ip_y0) != (e.by > ip_y0)), "
          f"e -> e.ax + (ip_y0 - e.ay) * (e.bx - e.ax) / (e.by - e.ay)))")
    span = ("IF(size(ip_xs) >= 2, aggregate(transform(sequence(0, CAST(size(ip_xs) / 2 AS INT) - 1), "
            "i -> named_struct('w', ip_xs[2 * i + 1] - ip_xs[2 * i], 'm', (ip_xs[2 * i] + ip_xs[2 * i + 1]) / 2)), "
            "named_struct('w', -1D, 'm', CAST(NULL AS DOUBLE)), (acc, s) -> IF(s.w > acc.w, s, acc)), NULL)")
    point = "IF(ip_span.m IS NULL, NULL, named_struct('x', ip_span.m, 'y', ip_y0))"
    inner = let_sql("ip_ys", ys, let_sql("ip_y0", y0, let_sql("ip_xs", xs, let_sql("ip_span", span, point))))
    return let_sql("ip_g", largest, inner)
