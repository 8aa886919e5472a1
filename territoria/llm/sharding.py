"""Assigns documents to shards of equal size by vector bin packing.

Every group of equal texts has a size in bytes, words and rows.  Groups go, the
largest first, to the shard where the dot product of their size with the
residual capacity, in which bytes weigh most, is highest.  All three come out
balanced, and the bytes near equal.  Small groups are bundled by size class and hash before they
are placed, which bounds the number of things to place whatever the corpus
holds; copies of a text stay in one shard unless they outweigh what a shard
can balance, in which case the group is dealt over several.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from territoria.llm.tables import number_within, read_table, stored

SHARDS = 16
# A group larger than this share of a shard, by any measure, is placed by itself.
OWN_PLACE = 1 / 64
# A group larger than this share of a shard is dealt over several places.
SPLIT_ABOVE = 1 / 4
BUNDLES = 256
_MEASURES = ["bytes", "words", "rows"]
# Bytes must come out near equal; words and rows as far as that allows.
WEIGHTS = np.array([8.0, 1.0, 1.0])


def place_units(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each unit; `sizes` has a row per unit and a column per measure."""
    fair = np.maximum(sizes.sum(axis=0), 1) / shards
    units = sizes / fair
    left = np.ones((shards, sizes.shape[1]))
    shard = np.empty(len(units), np.int64)
    for k in np.lexsort((np.arange(len(units)), -units.max(axis=1))):
        shard[k] = np.argmax(left @ (WEIGHTS * units[k]))
        left[shard[k]] -= units[k]
    return shard


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, size, text_crc32, shard and
    slot, a gapless number within the shard.

    The size is the UTF-8 length plus one for the end of the record; null texts
    count as empty ones but form a group of their own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        (F.length(text) - F.length(F.translate(text, " ", "")) + 1).cast("long").alias("words"),
        F.xxhash64("text", F.col("text").isNull()).alias("group")), "document_sizes")
    measures = [F.sum("size").alias("bytes"), F.sum("words").alias("words"), F.count("*").alias("rows")]
    total = rows.agg(*measures).first()
    if not total["rows"]:
        return rows.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    share = F.greatest(*[F.col(m) * shards / total[m] for m in _MEASURES])
    large = (rows.groupBy("group").agg(*measures).withColumn("share", share).where(F.col("share") > OWN_PLACE)
             .select("group", F.when(F.col("share") > SPLIT_ABOVE, F.ceil(F.col("share") / OWN_PLACE))
                     .otherwise(1).alias("parts")))
    bundle = F.concat_ws("-", F.floor(F.log2("size")), F.pmod("group", F.lit(BUNDLES)))
    part = F.concat_ws("/", "group", F.pmod(F.xxhash64("doc_id"), "parts"))
    rows = rows.join(F.broadcast(large), "group", "left").withColumn(
        "unit", F.when(F.col("parts").isNull(), bundle).otherwise(part))
    units = rows.groupBy("unit").agg(*measures).orderBy("unit").collect()
    shard = place_units(np.array([[u[m] for m in _MEASURES] for u in units], np.float64), shards)
    placed = rows.sparkSession.createDataFrame([(u["unit"], int(s)) for u, s in zip(units, shard)],
                                               "unit string, shard int")
    rows = rows.join(F.broadcast(placed), "unit").select("doc_id", "size", "text_crc32", "shard")
    return number_within(rows, ["shard"], "slot")


def run_sharding(spark: SparkSession, folder: str) -> DataFrame:
    return (assign_shards(read_table(spark, folder, "documents"))
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
