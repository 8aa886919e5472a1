"""Connected components of a graph held as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64(*edges.columns))).first())


def connected_components(vertices: DataFrame, edges: DataFrame,
                         group_cols: list[str] | None = None) -> DataFrame:
    """Label every vertex with the smallest vertex of its component.

    `vertices` has ``group_cols + ['node']``, `edges` ``group_cols + ['src', 'dst']``;
    components never cross groups.  Edges are rewired until each component is
    a star around its smallest vertex: a first half-round links every larger
    neighbour of a vertex to the smallest one it sees, a second half-round
    links its smaller neighbours to each other through that minimum.  The
    number of rounds grows with the logarithm of the longest path.  Minima are
    taken by a ``groupBy`` with map-side partial results, so a hub costs one
    row per task; edges are checkpointed every round to keep the lineage short.
    """
    g = list(group_cols or [])
    links = (edges.where(F.col("src") != F.col("dst"))
             .select(*g, F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
             .distinct().checkpoint())
    before = None
    while (state := _fingerprint(links)) != before:
        before = state
        ends = (links.select(*g, F.col("high").alias("node"), F.col("low").alias("near"))
                .unionByName(links.select(*g, F.col("low").alias("node"), F.col("low").alias("near"))))
        lowest = ends.groupBy(*g, F.col("node").alias("low")).agg(F.min("near").alias("to"))
        outer = links.join(lowest, g + ["low"]).select(*g, "high", F.col("to").alias("low")).distinct()
        inner = outer.groupBy(*g, "high").agg(F.min("low").alias("to"))
        links = (outer.join(inner, g + ["high"])
                 .select(*g, F.explode(F.array("high", "low")).alias("high"), F.col("to").alias("low"))
                 .where(F.col("high") != F.col("low")).distinct().checkpoint())
    labels = links.select(*g, F.col("high").alias("node"), F.col("low").alias("component"))
    return (vertices.select(*g, "node").distinct().join(labels, g + ["node"], "left")
            .select(*g, "node", F.coalesce("component", "node").alias("component")))
