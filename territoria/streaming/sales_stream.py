"""Keep the per-sale table current while raw transaction files arrive.

Rows of one transaction may come in different files, and a late row can
change a sale's main row, totals or eligibility.  All of these follow from
sums, minima and maxima, so each micro-batch stores such partial results of
its own rows only (see :mod:`territoria.streaming.merged_runs`) and never reads
earlier ones.  The table is the merged partial results: a late row thereby
updates its sale, or retracts it when the transaction no longer is a sale.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from territoria.plans.sales import finished_sales, merged_sales, partial_sales, with_hierarchy
from territoria.streaming.merged_runs import add_batch, read_partials

SOURCE_COLUMNS = ("millesime int, id_mutation string, nature_mutation string, type_local string, "
                  "valeur_fonciere string, surface_reelle_bati string, nombre_pieces_principales string, "
                  "code_commune string, code_postal string, longitude string, latitude string")


def _partials_dir(state_dir: str) -> str:
    return os.path.join(state_dir, "partials")


def current_sales(spark: SparkSession, state_dir: str, commune_ref: DataFrame) -> DataFrame:
    """The per-sale table over all batches so far, with today's commune hierarchy."""
    schema = partial_sales(spark.createDataFrame([], SOURCE_COLUMNS)).schema
    partials = read_partials(spark, _partials_dir(state_dir), schema)
    return with_hierarchy(finished_sales(merged_sales(partials)), commune_ref)


def _stream(spark: SparkSession, source_dir: str, schema, state_dir: str, files_per_batch: int):
    def handle(batch: DataFrame, batch_id: int) -> None:
        add_batch(partial_sales(batch), batch_id, _partials_dir(state_dir), merged_sales)

    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir).writeStream.foreachBatch(handle)
            .option("checkpointLocation", os.path.join(state_dir, "checkpoint")))


def start_sales_stream(spark: SparkSession, source_dir: str, schema, state_dir: str,
                       processing_time: str = "1 minute", files_per_batch: int = 100):
    """Keep the per-sale table current as files arrive; returns the running query.

    Read the table at any time with :func:`current_sales`.
    """
    return _stream(spark, source_dir, schema, state_dir, files_per_batch).trigger(
        processingTime=processing_time).start()


def run_sales_stream(spark: SparkSession, source_dir: str, schema, commune_ref: DataFrame,
                     state_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Process every file present in `source_dir` and return the current table.

    The query restarts from its checkpoint in `state_dir`; files already
    processed are not read again.
    """
    _stream(spark, source_dir, schema, state_dir, files_per_batch).trigger(
        availableNow=True).start().awaitTermination()
    return current_sales(spark, state_dir, commune_ref)
