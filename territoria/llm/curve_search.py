"""Approximate nearest neighbours on shifted space-filling curves.

Unit vectors are projected to a few dimensions, placed on a shifted grid and
put in the order of a Hilbert curve through it; several such orders are made.
Vectors near each other stand near each other in some of them, so each query
is compared, in full, with the window around it in every order, and the best of
all windows are merged.

The window is a share of all vectors.  With the default settings the nearest
five are found in over 90 percent of cases even among vectors without any
structure, the hardest case; clustered vectors do with smaller windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from territoria.llm.tables import number_within, read_table
from territoria.llm.vectors import answers, distinct_points, matrix, usable_vectors

CURVES = 12
DIMENSIONS = 8
BITS = 2
WINDOW = 0.1
# Vectors from which each grid's centre and width are taken.
SAMPLE = 10_000
LARGEST_BLOCK = 1 << 16
SEED = 20
# Decimals of the cosine that count.
DIGITS = 12


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of grid cells (rows of `bits`-bit integers)."""
    axes = [a.copy() for a in cells.T.astype(np.int64)]
    for bit in range(bits - 1, 0, -1):
        top, low = 1 << bit, (1 << bit) - 1
        for k, axis in enumerate(axes):
            swap = np.where(axis & top, 0, (axes[0] ^ axis) & low)
            flip = np.where(axis & top, low, 0)
            axis ^= swap
            axes[0] ^= (swap if k else 0) | flip
    for k in range(1, len(axes)):
        axes[k] ^= axes[k - 1]
    turn = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    key = np.zeros_like(turn)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | ((axis ^ turn) >> bit & 1)
    return key


class Curve:
    """One projection with its shifted grid, fitted on a sample of unit vectors."""

    def __init__(self, sample: np.ndarray, seed: int):
        rng = np.random.default_rng(seed)
        width = sample.shape[1]
        self.axes = np.linalg.qr(rng.normal(size=(width, min(DIMENSIONS, width))))[0]
        placed = sample @ self.axes
        self.spread = 4 * placed.std(axis=0) + 1e-12
        self.origin = placed.mean(axis=0) - self.spread * rng.random(self.axes.shape[1]) / 4 - 3 * self.spread / 8

    def keys(self, units: np.ndarray) -> np.ndarray:
        cells = np.floor((units @ self.axes - self.origin) / self.spread * (1 << BITS))
        return hilbert_keys(np.clip(cells, 0, (1 << BITS) - 1), BITS)


def _units(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / largest
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _orders(points: DataFrame) -> DataFrame:
    """Rank of every point along every curve."""
    sample = points.select("vector").limit(SAMPLE).toArrow()
    if not len(sample):
        return points.select(F.lit(0).alias("curve"), "point", "asked", F.lit(0).cast("long").alias("rank"))
    units = _units(matrix(sample.column(0)))
    curves = [Curve(units, SEED + c) for c in range(CURVES)]

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                units = _units(matrix(pa.chunked_array([batch.column("vector")])))
                for c, curve in enumerate(curves):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(units), c, np.int32)), pa.array(curve.keys(units)),
                         batch.column("point"), batch.column("asked")], ["curve", "key", "point", "asked"])

    placed = points.select("vector", "point", "asked").mapInArrow(
        run, "curve int, key long, point long, asked boolean")
    order = ["curve", "key", "point"]
    return number_within(placed.repartitionByRange(*order).sortWithinPartitions(*order), ["curve"], "rank").drop("key")


def _compare(k: int):
    def run(asking: pa.Table, near: pa.Table) -> pa.Table:
        names, kept = near.column("point").to_numpy(), min(k, len(near))
        if not len(asking) or not kept:
            return pa.table({"asker": pa.array([], pa.int64()), "point": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        order = np.argsort(names)
        names, units = names[order], _units(matrix(near.column("vector")))[order]
        rows, scores = [], []
        for part in np.array_split(_units(matrix(asking.column("query"))), -(-len(asking) * len(near) // 4_000_000)):
            # Equal directions must tie whatever the last bits of their products are.
            cosines = np.round(part @ units.T, DIGITS)
            least = -np.partition(-cosines, kept - 1, axis=1)[:, kept - 1:kept]
            row, near = np.nonzero(cosines >= least)
            score = cosines[row, near]
            order = np.lexsort((near, -score, row))
            top = order[np.arange(len(row)) - np.searchsorted(row, row) < kept]
            rows.append(names[near[top]])
            scores.append(score[top])
        return pa.table({"asker": np.repeat(asking.column("asker").to_numpy(), kept),
                         "point": np.concatenate(rows), "score": np.concatenate(scores)})
    return run


def nearest_by_cosine(table: DataFrame, k: int = 5, window: float = WINDOW) -> DataFrame:
    """For each row of `table` (vec_id, embedding) whose vec_id is divisible by
    50, its k nearest other rows by cosine: query_id, rank, vec_id, score.

    Zero vectors and those `usable_vectors` leaves out take no part; ties go to
    the smaller vec_id, and of a repeated vec_id each different vector counts.
    """
    vectors = usable_vectors(table).where(F.exists("vector", lambda x: x != 0))
    points, queries = distinct_points(vectors, k)
    total = points.count()
    asked = points.where("asked").count()
    reach = int(total * window / 2) + 1
    block = min(LARGEST_BLOCK, max(1024, reach))
    # Queries that meet a block are dealt over enough groups to keep each small.
    groups = 1 + int(asked * (window + 2 * block / max(total, 1)) / LARGEST_BLOCK)
    ranked = _orders(points)
    vector = points.select("point", "vector")
    near = (ranked.select("curve", F.floor(F.col("rank") / block).alias("block"), "point",
                          F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group")).join(vector, "point"))
    first = F.floor(F.greatest(F.lit(0), F.col("rank") - reach) / block)
    last = F.floor(F.least(F.lit(total - 1), F.col("rank") + reach) / block)
    asking = (ranked.where("asked").select(
        F.col("curve").alias("curve"), F.explode(F.sequence(first, last)).alias("block"),
        F.col("point").alias("asker"), F.pmod(F.xxhash64("point"), F.lit(groups)).cast("int").alias("group"))
        .join(points.select(F.col("point").alias("asker"), F.col("vector").alias("query")), "asker"))
    by = ["curve", "block", "group"]
    found = (asking.groupBy(*by).cogroup(near.groupBy(*by))
             .applyInArrow(_compare(k + 1), "asker long, point long, score double")
             .groupBy("asker", "point").agg(F.max("score").alias("score")))
    return answers(found, points, queries, k)


def run_nearest_by_cosine(spark: SparkSession, folder: str) -> DataFrame:
    return nearest_by_cosine(read_table(spark, folder, "embeddings"))
