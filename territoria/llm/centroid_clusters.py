"""Exact k-means over vectors that are cut into blocks of dimensions.

Every task holds one block of dimensions of some vectors and only that slice of
the centroids.  It returns the exact squared distances within its block; added
up per vector they give the nearest centroid.  Sums per cluster and block then
move each slice of the centroids.  All numbers are integers, so the result does
not depend on how Spark deals out the rows.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from territoria.llm.tables import light_side, read_table, stored
from territoria.llm.vectors import matrix

WIDTH = 64
CLUSTERS = 40
ROUNDS = 5
SCALE = 256
BLOCK = 32
SEED = 2
# Components are held within this size, which keeps every squared distance a long.
LARGEST = 2 ** 27


def dimension_slices(table: DataFrame, width: int = WIDTH, scale: int = SCALE, block: int = BLOCK) -> DataFrame:
    """A row per vector and block of dimensions: row, vec_id, block, part (integers).

    `row` tells apart rows that share a vec_id.  Only vectors with exactly
    `width` components, none of them null or non-finite, are kept.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = (table.select(F.col("vec_id").cast("long"), vector.alias("vector"))
            .where((F.size("vector") == width)
                   & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
            .select(F.monotonically_increasing_id().alias("row"), "vec_id",
                    F.transform("vector", lambda x: F.greatest(F.lit(-LARGEST), F.least(
                        F.lit(LARGEST), F.floor(x * scale)))).alias("vector")))
    starts = F.explode(F.array(*[F.lit(k) for k in range(0, width, block)])).alias("start")
    return stored(rows.select("*", starts).select("row", "vec_id", (F.col("start") / block).cast("int").alias("block"),
                                                  F.slice("vector", F.col("start") + 1, F.lit(block)).alias("part")),
                  "vector_slices")


def first_centroids(slices: DataFrame, clusters: int, seed: int) -> dict[int, np.ndarray]:
    """Per block, the slices of the vectors with the smallest hash of `seed`:vec_id."""
    drawn = F.sha2(F.concat_ws(":", F.lit(seed).cast("string"), F.col("vec_id").cast("string")), 256)
    heads = slices.where("block = 0").select("row", drawn.alias("drawn")).orderBy("drawn", "row").limit(clusters)
    place = {r["row"]: k for k, r in enumerate(heads.collect())}
    centroids: dict[int, dict[int, list[int]]] = {}
    for r in slices.where(F.col("row").isin(list(place))).collect():
        centroids.setdefault(r["block"], {})[place[r["row"]]] = r["part"]
    return {b: np.array([parts[k] for k in range(len(place))], np.int64) for b, parts in centroids.items()}


def nearest(slices: DataFrame, centroids: dict[int, np.ndarray]) -> DataFrame:
    """The nearest centroid of every vector: row, vec_id, cluster, distance."""
    count = len(centroids[0])

    def within_blocks(batches):
        for batch in batches:
            part, block = batch.column("part"), batch.column("block").to_numpy()
            partial = np.empty((len(part), count), np.int64)
            for b in np.unique(block):
                own, centre = matrix(pa.chunked_array([part.filter(pa.array(block == b))]), np.int64), centroids[b]
                for k in range(count):
                    apart = own - centre[k]
                    partial[block == b, k] = np.einsum("ij,ij->i", apart, apart)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("vec_id"),
                 pa.ListArray.from_arrays(np.arange(0, partial.size + 1, count, np.int32), partial.ravel())],
                ["row", "vec_id", "partial"])

    partial = slices.mapInArrow(within_blocks, "row long, vec_id long, partial array<long>")
    whole = F.array(*[F.sum(F.col("partial")[k]) for k in range(count)])
    return (partial.groupBy("row", "vec_id").agg(whole.alias("whole"))
            .select("row", "vec_id", F.array_min("whole").alias("distance"),
                    (F.array_position("whole", F.array_min("whole")) - 1).cast("int").alias("cluster")))


def moved(slices: DataFrame, assigned: DataFrame, centroids: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """The centroids at floor(sum / count) of their vectors; empty ones stay."""
    width = max(c.shape[1] for c in centroids.values())
    sums = (slices.join(light_side(assigned.select("row", "cluster")), "row").groupBy("block", "cluster")
            .agg(F.count("*").alias("size"), F.array(*[F.sum(F.get("part", F.lit(k))) for k in range(width)]).alias("sum")))
    after = {b: c.copy() for b, c in centroids.items()}
    for r in sums.collect():
        own = after[r["block"]]
        own[r["cluster"]] = [s // r["size"] for s in r["sum"][:own.shape[1]]]
    return after


def cluster_vectors(table: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, width: int = WIDTH,
                    scale: int = SCALE, block: int = BLOCK, seed: int = SEED) -> DataFrame:
    """Cluster the embeddings of `table` (vec_id, embedding) after turning each
    component x into floor(scale * x): vec_id, cluster, distance (squared, to the
    final centroid), cluster_inertia, inertia and centroid_sha256.

    Null embeddings, other lengths than `width` and null or non-finite
    components leave a vector out.  Rows with a repeated or null vec_id are
    clustered one by one.  Equal distances go to the smaller cluster.  With fewer
    vectors than `clusters`, each starts a cluster; an empty table gives no rows.
    """
    slices = dimension_slices(table, width, scale, block)
    centroids = first_centroids(slices, clusters, seed)
    if not centroids:
        return slices.select("vec_id", F.lit(0).alias("cluster"), *[F.lit(0).cast("long").alias(name) for name in (
            "distance", "cluster_inertia", "inertia")], F.lit("").alias("centroid_sha256"))
    for _ in range(rounds):
        centroids = moved(slices, stored(nearest(slices, centroids), "vector_clusters"), centroids)
    assigned = stored(nearest(slices, centroids), "vector_clusters")
    inertia = {r["cluster"]: r["sum"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()}
    whole = np.concatenate([centroids[b] for b in sorted(centroids)], axis=1)
    about = assigned.sparkSession.createDataFrame(
        [(k, total, sum(inertia.values()), sha256(",".join(map(str, whole[k].tolist())).encode()).hexdigest())
         for k, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (assigned.join(F.broadcast(about), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def run_vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return cluster_vectors(read_table(spark, folder, "embeddings"))
