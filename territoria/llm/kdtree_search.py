"""Exact top-k search by inner product, with a KD-tree in every shard.

Vectors are turned into integers, so scores are exact.  Each shard splits its
points at medians into leaves with tight bounding boxes.  A box bounds the
inner product of a query with everything inside it, so a query visits the
leaves from the best bound down and stops when no bound reaches its k-th best
score.  Queries first search their own shard; the k-th score found there
travels with them to all others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from territoria.llm.tables import read_table, stored
from territoria.llm.vectors import answers, best, distinct_points, matrix, usable_vectors

SCALE = 256
SHARD_POINTS = 8192
QUERY_BLOCK = 4096
LEAF = 256


def median_leaves(points: np.ndarray, leaf: int = LEAF) -> list[np.ndarray]:
    """Row numbers of the leaves: halves at the median of the widest side, until small."""
    leaves, open_nodes = [], [np.arange(len(points))]
    while open_nodes:
        rows = open_nodes.pop()
        inside = points[rows]
        side = np.argmax(inside.max(axis=0) - inside.min(axis=0)) if len(rows) > leaf else 0
        if len(rows) <= leaf:
            leaves.append(rows)
        else:
            order = np.argpartition(inside[:, side], len(rows) // 2)
            open_nodes += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return leaves


def search_tree(queries: np.ndarray, floor: np.ndarray, points: np.ndarray, names: np.ndarray,
                k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query row, name and score of each query's k best points that score at
    least `floor`; ties go to smaller names."""
    largest = float(np.abs(queries).max()) * float(np.abs(points).max()) * queries.shape[1]
    dtype = np.float64 if largest < 2 ** 53 else np.int64
    queries, points = queries.astype(dtype), points.astype(dtype)
    leaves = median_leaves(points)
    low = np.stack([points[r].min(axis=0) for r in leaves])
    high = np.stack([points[r].max(axis=0) for r in leaves])
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1)
    kth = floor.astype(dtype)
    asker, name, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, dtype)
    for visit in range(len(leaves)):
        leaf = order[:, visit]
        active = np.flatnonzero(bounds[np.arange(len(queries)), leaf] >= kth)
        if not len(active):
            break
        parts = [(asker, name, score)]
        active = active[np.argsort(leaf[active], kind="stable")]
        for group in np.split(active, np.flatnonzero(np.diff(leaf[active])) + 1):
            rows = leaves[leaf[group[0]]]
            scores = queries[group] @ points[rows].T
            q, p = np.nonzero(scores >= kth[group, None])
            parts.append((group[q], names[rows[p]], scores[q, p]))
        asker, name, score = (np.concatenate(x) for x in zip(*parts))
        by = np.lexsort((name, -score, asker))
        asker, name, score = asker[by], name[by], score[by]
        first = np.flatnonzero(np.diff(asker, prepend=-1))
        nth = np.arange(len(asker)) - np.repeat(first, np.diff(np.append(first, len(asker))))
        full = nth == k - 1
        kth[asker[full]] = np.maximum(kth[asker[full]], score[full])
        kept = nth < k
        asker, name, score = asker[kept], name[kept], score[kept]
    return asker, name, score


def _search(k: int):
    def run(asking: pa.Table, shard: pa.Table) -> pa.Table:
        columns = [np.zeros(0, np.int64)] * 3
        if len(asking) and len(shard):
            row, name, score = search_tree(
                matrix(asking.column("query"), np.int64), asking.column("floor").to_numpy(),
                matrix(shard.column("vector"), np.int64), shard.column("point").to_numpy(), k)
            columns = [asking.column("asker").to_numpy()[row], name, score.astype(np.int64)]
        return pa.table(dict(zip(("asker", "point", "score"), columns)))
    return run


def top_by_inner_product(table: DataFrame, k: int = 5, scale: int = SCALE) -> DataFrame:
    """For each row of `table` (vec_id, embedding) whose vec_id is divisible by
    50, its k best other rows by the inner product of floor(scale * x):
    query_id, rank, vec_id, score.

    Vectors that `usable_vectors` leaves out take no part; ties go to the
    smaller vec_id, and of a repeated vec_id each different vector counts.
    """
    whole = usable_vectors(table).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale)))
    points, queries = distinct_points(whole, k)
    shards = 1 + points.count() // SHARD_POINTS
    blocks = 1 + points.where("asked").count() // QUERY_BLOCK
    points = points.withColumn("shard", F.pmod(F.xxhash64("point"), F.lit(shards)).cast("int"))
    asking = points.where("asked").select(F.col("point").alias("asker"), F.col("vector").alias("query"),
                                          F.col("shard").alias("home"),
                                          F.pmod(F.hash("point"), F.lit(blocks)).alias("block"))

    def search(asking: DataFrame, blocks: int) -> DataFrame:
        copies = points.select("shard", "point", "vector",
                               F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
        return (asking.groupBy("shard", "block").cogroup(copies.groupBy("shard", "block"))
                .applyInArrow(_search(k + 1), "asker long, point long, score long"))

    lowest = F.lit(-2 ** 62)
    at_home = stored(search(asking.select("asker", "query", F.col("home").alias("shard"), F.lit(0).alias("block"),
                                          lowest.alias("floor")), 1), "home_scores")
    kth = (best(at_home, [F.desc("score"), "point"], "asker", k + 1).where(F.col("rank") == k + 1)
           .select("asker", F.col("score").alias("floor")))
    away = (asking.join(kth, "asker", "left").withColumn("floor", F.coalesce("floor", lowest))
            .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("shard <> home"))
    return answers(at_home.unionByName(search(away, blocks)), points, queries, k)


def run_top_by_inner_product(spark: SparkSession, folder: str) -> DataFrame:
    return top_by_inner_product(read_table(spark, folder, "embeddings"))
