"""What both vector searches share: which vectors take part, equal vectors
searched once, and answers per query."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from territoria.llm.tables import stored

QUERY_EVERY = 50


def usable_vectors(table: DataFrame) -> DataFrame:
    """vec_id and the embedding as doubles.

    Rows without an id, null or empty vectors, vectors holding null or
    non-finite components, and those of another length than most are left out.
    """
    vectors = (table.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
               .where(F.col("vec_id").isNotNull() & (F.size("vector") > 0)
                      & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))))
    length = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return vectors.where(F.size("vector") == (length["n"] if length else 0))


def distinct_points(vectors: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Equal vectors as one point, named by its smallest vec_id.

    Returns the points (point, vector, ids, asked) and the queries (query_id,
    point).  `ids` holds the k + 1 smallest ids of the point: no answer can
    contain a later one.  However often a vector occurs, no task sees all its rows.
    """
    first = Window.partitionBy("vector").orderBy("vec_id")
    lowest = (vectors.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= k + 1)
              .groupBy("vector").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")))
    points = lowest.select(F.element_at("ids", 1).alias("point"), "vector", "ids")
    queries = (vectors.where(F.col("vec_id") % QUERY_EVERY == 0).select(F.col("vec_id").alias("query_id"), "vector")
               .join(points.select("point", "vector"), "vector").select("query_id", "point").distinct())
    queries = stored(queries, "vector_queries")
    asked = queries.select("point").distinct().withColumn("asked", F.lit(True))
    points = points.join(asked, "point", "left").withColumn("asked", F.coalesce("asked", F.lit(False)))
    return stored(points, "vector_points"), queries


def best(found: DataFrame, by: list[str | Column], per: str, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(per).orderBy(*by))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def answers(found: DataFrame, points: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k best rows of each query from its point's k + 1 best points
    (`asker`, `point`, `score`), ties to smaller ids, never the query itself."""
    near = best(found, [F.desc("score"), "point"], "asker", k + 1).drop("rank")
    rows = (near.join(points.select("point", "ids"), "point")
            .join(queries.select("query_id", F.col("point").alias("asker")), "asker")
            .select("query_id", "score", F.explode("ids").alias("vec_id")).where("vec_id <> query_id"))
    return best(rows, [F.desc("score"), "vec_id"], "query_id", k).select("query_id", "rank", "vec_id", "score")


def matrix(column: pa.ChunkedArray, dtype: type = np.float64) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False)
    return flat.reshape(len(column), -1)
