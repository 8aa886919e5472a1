"""Exact k nearest neighbours inside groups, by cells of equal load.

Median splits of a bounded sample cut the plane of each group into cells that hold
a similar number of points, small where points are dense and large where they are
sparse.  Each point is first compared with its own cell.  Only where the circle
around it up to its k-th neighbour leaves the cell, the other cells that the circle
reaches are searched as well.  A far-off point costs no more than any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from territoria.sources.sink import stored_table

CELL_POINTS = 256
# Points from which the splits are taken, over all groups, and how many of them a cell needs.
SAMPLE = 2_000_000
SAMPLE_PER_CELL = 16
COMPARED = 1 << 22


class Cells:
    """Cuts space at medians of `points`, a row per axis, into about `count` cells."""

    def __init__(self, points: np.ndarray, count: float):
        self.nodes: list[list] = []  # axis, cut and both halves; axis -1: the number of a cell
        self.count = 0
        todo = [(np.arange(points.shape[1]), count, None, 0)]
        while todo:
            rows, count, parent, half = todo.pop()
            if parent:
                parent[half] = len(self.nodes)
            inside = points[:, rows]
            axis = int(np.argmax(np.ptp(inside, axis=1))) if len(rows) else 0
            cut = np.median(inside[axis]) if len(rows) else 0.0
            lower = inside[axis] < cut
            if count < 2 or not lower.any():
                self.nodes.append([-1, 0.0, self.count, 0])
                self.count += 1
                continue
            node = [axis, float(cut), 0, 0]
            self.nodes.append(node)
            todo += [(rows[lower], count / 2, node, 2), (rows[~lower], count / 2, node, 3)]

    def home(self, points: np.ndarray) -> np.ndarray:
        """The cell that each point lies in."""
        axis, cut, low, high = (np.array(column) for column in zip(*self.nodes))
        at = np.zeros(points.shape[1], np.int64)
        while len(rows := np.flatnonzero(axis[at] >= 0)):
            node = at[rows]
            at[rows] = np.where(points[axis[node], rows] < cut[node], low[node], high[node])
        return low[at]

    def reached(self, points: np.ndarray, reach: np.ndarray, order: float = 2) -> tuple[np.ndarray, np.ndarray]:
        """Point and cell, for every cell within `reach` of a point by the norm of
        this `order`; its own cell is one of them."""
        found, cells = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        todo = [(0, np.arange(points.shape[1]), np.zeros(points.shape))]
        while todo:
            node, rows, gap = todo.pop()
            axis, cut, low, high = self.nodes[node]
            if axis < 0:
                found.append(rows)
                cells.append(np.full(len(rows), low))
                continue
            at = points[axis, rows]
            for child, beyond in ((low, at >= cut), (high, at < cut)):
                # `gap` is how far the half lies from the point along each axis.
                apart = gap.copy()
                apart[axis, beyond] = np.abs(at - cut)[beyond]
                near = ~beyond | (np.linalg.norm(apart, order, axis=0) <= reach[rows] * (1 + 1e-12))
                if near.any():
                    todo.append((child, rows[near], apart[:, near]))
        return np.concatenate(found), np.concatenate(cells)


def nearest(x: np.ndarray, y: np.ndarray, own: np.ndarray, to_x: np.ndarray, to_y: np.ndarray, k: int,
            reach: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, neighbour and distance of each point's k nearest others within its
    reach, nearest first; ties go to the earlier neighbour.  `own` is the point's
    own place among the others (-1: none)."""
    parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for rows in np.array_split(np.arange(len(x)), 1 + len(x) * len(to_x) // COMPARED):
        apart = np.sqrt((to_x - x[rows, None]) ** 2 + (to_y - y[rows, None]) ** 2)
        itself = np.flatnonzero(own[rows] >= 0)
        apart[itself, own[rows][itself]] = np.inf
        limit = reach[rows]
        if len(to_x) > k:
            limit = np.minimum(limit, np.partition(apart, k - 1, axis=1)[:, k - 1])
        row, other = np.nonzero((apart <= limit[:, None]) & np.isfinite(apart))
        distance = apart[row, other]
        order = np.lexsort((other, distance, row))
        row, other, distance = row[order], other[order], distance[order]
        first = np.searchsorted(row, row)
        kept = np.arange(len(row)) - first < k
        parts.append((rows[row[kept]], other[kept], distance[kept]))
    return tuple(np.concatenate(p) for p in zip(*parts))


def _columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table.column("_x").to_numpy(), table.column("_y").to_numpy()


def _by_point(count: int, row: np.ndarray, values: pa.Array) -> pa.Array:
    """One list per point of the `values`, which come in ascending order of their point's `row`."""
    ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=count))])
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values)


def _neighbours(count: int, others: pa.Table, row: np.ndarray, other: np.ndarray, distance: np.ndarray) -> pa.Array:
    ids, values = (others.column(name).combine_chunks().take(pa.array(other)) for name in ("_id", "_v"))
    return _by_point(count, row, pa.StructArray.from_arrays([pa.array(distance), ids, values], ["_d", "_nid", "_nv"]))


def nearest_neighbour_mean(points: DataFrame, id_col: str, group_cols: list[str], x_col: str, y_col: str,
                           value_col: str, k: int, out_col: str) -> DataFrame:
    """Mean of `value_col` over the k nearest other points of the same group.

    Distance is planar; equal distances go to the smaller id.  A NULL value takes
    a neighbour slot but is not averaged.  Points without a position, and those
    with no other point in their group, are omitted.

    Only the k + 1 lowest ids of a position can be anybody's neighbour.  All
    others at that position (flats of one building) have the lowest k as their
    neighbours and take no part in the search.
    """
    keys = list(group_cols)
    pts = stored_table(points.where(F.col(x_col).isNotNull() & F.col(y_col).isNotNull()).select(
        *keys, F.col(id_col).alias("_id"), F.col(x_col).cast("double").alias("_x"),
        F.col(y_col).cast("double").alias("_y"), F.col(value_col).cast("double").alias("_v")), "positions")
    here = [*keys, "_x", "_y"]
    lowest = stored_table(
        pts.withColumn("_r", F.row_number().over(Window.partitionBy(*here).orderBy("_id"))).where(F.col("_r") <= k + 1)
        .withColumn("_g", F.xxhash64(*keys) if keys else F.lit(0).cast("long")), "lowest_ids")

    full = lowest.where(F.col("_r") == k + 1).select(*here)
    stacked = lowest.join(full, here, "left_semi").groupBy(*here).agg(
        F.max("_id").alias("_last"), F.sort_array(F.collect_list(F.struct("_id", "_v"))).alias("_all"))
    same_place = (pts.join(stacked, here).where(F.col("_id") > F.col("_last"))
                  .select(*keys, "_id", F.slice("_all", 1, k)["_v"].alias("_values")))

    sizes = {r["_g"]: r["count"] for r in lowest.groupBy("_g").count().where(F.col("count") > CELL_POINTS).collect()}
    every = max(1, sum(sizes.values()) // SAMPLE)
    cells = {}
    if sizes:
        drawn = lowest.where(F.pmod(F.xxhash64("_id"), F.lit(every)) == 0).select("_g", "_x", "_y").toArrow()
        group, places = drawn.column("_g").to_numpy(), np.stack(_columns(drawn))
        for g, n in sizes.items():
            own = places[:, group == g]
            if own.size:
                cells[g] = Cells(own, min(n / CELL_POINTS, own.shape[1] / SAMPLE_PER_CELL))
    whole = Cells(np.zeros((2, 0)), 1)

    def settle(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            group, (x, y) = table.column("_g").to_numpy(), _columns(table)
            home = np.zeros(len(x), np.int32)
            for g in np.unique(group):
                own = np.flatnonzero(group == g)
                home[own] = cells.get(g, whole).home(np.stack([x[own], y[own]]))
            yield from table.append_column("_cell", pa.array(home)).to_batches()

    def at_home(cell: pa.Table) -> pa.Table:
        cell = cell.take(pc.sort_indices(cell, sort_keys=[("_id", "ascending")]))
        x, y = _columns(cell)
        row, other, distance = nearest(x, y, np.arange(len(x)), x, y, k, np.full(len(x), np.inf))
        reach = np.full(len(x), np.inf)
        full = np.flatnonzero(np.bincount(row, minlength=len(x)) == k)
        reach[full] = distance[np.searchsorted(row, full, side="right") - 1]
        asking, away = cells.get(cell.column("_g")[0].as_py(), whole).reached(np.stack([x, y]), reach)
        beyond = np.flatnonzero(away != cell.column("_cell")[0].as_py())
        beyond = beyond[np.argsort(asking[beyond], kind="stable")]
        return (cell.drop_columns(["_v", "_cell"]).append_column("_reach", pa.array(reach))
                .append_column("_near", _neighbours(len(x), cell, row, other, distance))
                .append_column("_away", _by_point(len(x), asking[beyond], pa.array(away[beyond].astype(np.int32)))))

    def elsewhere(asking: pa.Table, cell: pa.Table) -> pa.Table:
        cell = cell.take(pc.sort_indices(cell, sort_keys=[("_id", "ascending")]))
        found = nearest(*_columns(asking), np.full(len(asking), -1), *_columns(cell), k, asking.column("_reach").to_numpy())
        return asking.select([*keys, "_id"]).append_column("_near", _neighbours(len(asking), cell, *found))

    types = dict((f.name, f.dataType.simpleString()) for f in lowest.schema)

    def schema(*names: str) -> str:
        known = types | {"_cell": "int", "_reach": "double", "_away": "array<int>",
                         "_near": f"array<struct<_d: double, _nid: {types['_id']}, _nv: double>>"}
        return ", ".join(f"`{n}` {known[n]}" for n in names)

    base = [*keys, "_id", "_x", "_y"]
    homes = stored_table(lowest.select(*base, "_v", "_g").mapInArrow(
        settle, schema(*base, "_v", "_g", "_cell")), "cells")
    found = stored_table(homes.groupBy("_g", "_cell").applyInArrow(
        at_home, schema(*base, "_g", "_reach", "_near", "_away")), "cell_neighbours")
    # Most points have all their neighbours in their own cell and are done.
    unsure = found.where(F.size("_away") > 0)
    far = (unsure.select(*base, "_g", "_reach", F.explode("_away").alias("_cell")).groupBy("_g", "_cell")
           .cogroup(homes.select("_id", "_x", "_y", "_v", "_g", "_cell").groupBy("_g", "_cell"))
           .applyInArrow(elsewhere, schema(*keys, "_id", "_near")))
    merged = (unsure.select(*keys, "_id", "_near").unionByName(far).groupBy(*keys, "_id")
              .agg(F.slice(F.sort_array(F.flatten(F.collect_list("_near"))), 1, k).alias("_near")))
    near = (found.where(F.size("_away") == 0).select(*keys, "_id", "_near").unionByName(merged)
            .where(F.size("_near") > 0).select(*keys, "_id", F.col("_near")["_nv"].alias("_values")))
    total = F.aggregate("_values", F.lit(0.0), lambda s, v: s + F.coalesce(v, F.lit(0.0)))
    present = F.size(F.filter("_values", lambda v: v.isNotNull()))
    return near.unionByName(same_place).select(
        F.col("_id").alias(id_col), *keys, F.when(present > 0, total / present).alias(out_col))
