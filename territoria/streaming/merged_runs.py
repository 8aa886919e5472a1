"""Mergeable partial results of a stream, kept as a few runs.

Every batch writes one run with its own partial results and reads nothing
older.  Each tenth batch also merges the last ten runs into one of the next
level, each hundredth the last ten of those, and so on.  A partial result is
thus rewritten once a level, and a reader merges at most ten runs of each.

A run's folder is named by its level and last batch, so a batch that is run
again after a failure rewrites the same folders: with the stream's checkpoint
every row counts exactly once.  Runs that a complete run of a higher level
covers are no longer read, and a storage rule may expire them.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from territoria.sources.sink import is_complete

FAN_IN = 10
LEVELS = 7


def _run(folder: str, level: int, last_batch: int) -> str:
    return os.path.join(folder, f"level{level}", f"until{last_batch}")


def add_batch(partials: DataFrame, batch_id: int, folder: str, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Store the partial results of one batch; `merge` turns the partial results
    of several runs into one row per key, with the same columns."""
    partials.write.mode("overwrite").parquet(_run(folder, 0, batch_id))
    for level in range(1, LEVELS):
        if (batch_id + 1) % FAN_IN ** level:
            break
        parts = [_run(folder, level - 1, batch_id - k * FAN_IN ** (level - 1)) for k in range(FAN_IN)]
        merged = merge(partials.sparkSession.read.schema(partials.schema).parquet(*parts))
        merged.write.mode("overwrite").parquet(_run(folder, level, batch_id))


def covering_runs(spark: SparkSession, folder: str) -> list[str]:
    """The fewest complete runs that hold every batch once."""
    runs, last = [], -1
    for level in reversed(range(LEVELS)):
        while is_complete(spark, _run(folder, level, last + FAN_IN ** level)):
            last += FAN_IN ** level
            runs.append(_run(folder, level, last))
    return runs


def read_partials(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The partial results of all batches so far, for the caller to merge."""
    runs = covering_runs(spark, folder)
    return spark.read.schema(schema).parquet(*runs) if runs else spark.createDataFrame([], schema)
