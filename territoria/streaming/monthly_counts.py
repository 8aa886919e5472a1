"""Streaming count of transaction rows and distinct sales per department and
month of the transaction date.

Late rows (dates years older than rows already seen) simply add to their
month: nothing is dropped for lateness, so no watermark is used.  Each
micro-batch stores its row counts per department, month and sale (see
:mod:`territoria.streaming.merged_runs`) and reads no earlier ones; a sale that
several batches know becomes one key when their counts are merged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from territoria.streaming.merged_runs import add_batch, read_partials

KEYS = ["code_departement", "month", "millesime", "id_mutation"]
PARTIALS = "code_departement string, month date, millesime int, id_mutation string, n_rows bigint"


def sale_month_rows(rows: DataFrame) -> DataFrame:
    """Rows per department, month and sale; rows without a valid date don't count."""
    month = F.trunc(F.expr("try_to_date(date_mutation, 'yyyy-MM-dd')"), "month")
    return (rows.withColumn("month", month).where(F.col("month").isNotNull())
            .groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_rows")))


def merged_rows(partials: DataFrame) -> DataFrame:
    return partials.groupBy(*KEYS).agg(F.sum("n_rows").alias("n_rows"))


def _partials_dir(state_dir: str) -> str:
    return os.path.join(state_dir, "partials")


def monthly_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The counts over all batches so far; rows without a transaction id count as
    rows, not as sales."""
    partials = read_partials(spark, _partials_dir(state_dir), spark.createDataFrame([], PARTIALS).schema)
    return (merged_rows(partials).groupBy("code_departement", "month")
            .agg(F.sum("n_rows").alias("n_rows"), F.count("id_mutation").alias("n_sales")))


def _stream(spark: SparkSession, source_dir: str, schema, state_dir: str, files_per_batch: int):
    def handle(batch: DataFrame, batch_id: int) -> None:
        add_batch(sale_month_rows(batch), batch_id, _partials_dir(state_dir), merged_rows)

    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir).writeStream.foreachBatch(handle)
            .option("checkpointLocation", os.path.join(state_dir, "checkpoint")))


def start_monthly_counts_stream(spark: SparkSession, source_dir: str, schema, state_dir: str,
                                processing_time: str = "1 minute", files_per_batch: int = 100):
    """Keep the counts current as files arrive; returns the running query.

    Read the counts at any time with :func:`monthly_counts`.
    """
    return _stream(spark, source_dir, schema, state_dir, files_per_batch).trigger(
        processingTime=processing_time).start()


def run_monthly_counts_stream(spark: SparkSession, source_dir: str, schema, state_dir: str,
                              files_per_batch: int = 1) -> DataFrame:
    """Process every file present in `source_dir` and return the counts."""
    _stream(spark, source_dir, schema, state_dir, files_per_batch).trigger(
        availableNow=True).start().awaitTermination()
    return monthly_counts(spark, state_dir)
