"""Turns raw documents into packed training sequences.

The stages run in order; each is written as Parquet and read again as the
documents of the next, so a run that stops loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from territoria.llm.language_id import drop_unknown_languages
from territoria.llm.ngram_join import keep_one_of_each_group
from territoria.llm.packing import pack_documents
from territoria.llm.secret_scan import redact_secrets
from territoria.llm.tables import read_table, stored
from territoria.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no known language."""
    return drop_unknown_languages(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts."""
    return redact_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences; a row per piece, with its ids."""
    return pack_documents(docs)


STAGES = [("toxicity", toxicity), ("language", language), ("near_duplicates", near_duplicates),
          ("secrets", secrets), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage_{name}")
    return docs
