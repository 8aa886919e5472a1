"""Bring the commune codes of every source to today's communes, so that sources
of different years can be joined."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from territoria.functions.codes import pad_code
from territoria.session import work_dir
from territoria.sources.raw import read_raw
from territoria.sources.sink import write_table

# The column of each source that names a commune.
COMMUNE_COLUMNS = {
    "property_mutations": "code_commune", "dwellings": "commune", "dwellings_2015": "commune",
    "income_communes": "codgeo", "postal_codes": "code_commune_insee", "scot_members": "insee_commune",
}
CURRENT_TYPES = ("commune-actuelle", "arrondissement-municipal")
ADDED = ["current_commune", "commune_status"]


def commune_successors(communes: DataFrame) -> DataFrame:
    """Per known code its `current_commune` and `commune_status`: 'current' for a
    commune of today, 'former' for one that is now part of another."""
    codes = communes.select(pad_code("code", 5).alias("code"), "type", pad_code("chef_lieu", 5).alias("chef_lieu"))
    current = codes.where(F.col("type").isin(*CURRENT_TYPES)).select("code").distinct()
    former = (codes.join(current, "code", "left_anti")
              .join(current.withColumnRenamed("code", "chef_lieu"), "chef_lieu", "left_semi")
              .groupBy("code").agg(F.min("chef_lieu").alias("current_commune")))
    return (current.select("code", F.col("code").alias("current_commune"), F.lit("current").alias("commune_status"))
            .unionByName(former.withColumn("commune_status", F.lit("former"))))


def with_current_commune(source: DataFrame, column: str, successors: DataFrame) -> DataFrame:
    """The source's rows, each with the current commune of the code in `column`;
    codes that fit none, and missing ones, have the status 'unknown'."""
    return (source.join(successors, pad_code(source[column], 5) == successors["code"], "left")
            .select(*[source[c] for c in source.columns], "current_commune",
                    F.coalesce("commune_status", F.lit("unknown")).alias("commune_status")))


def sources_in_current_communes(sources: dict[str, DataFrame], communes: DataFrame, out_dir: str) -> DataFrame:
    """Write every source with its current communes to `out_dir` and count the rows
    of each code found in it."""
    successors = commune_successors(communes)
    counts = []
    for name, source in sources.items():
        column, path = COMMUNE_COLUMNS[name], os.path.join(out_dir, name)
        write_table(with_current_commune(source, column, successors), path)
        written = source.sparkSession.read.parquet(path)
        counts.append(written.groupBy(pad_code(column, 5).alias("source_code"), *ADDED)
                      .agg(F.count(F.lit(1)).alias("n_rows"))
                      .select(F.lit(name).alias("table_name"), "source_code",
                              F.col("current_commune").alias("code_commune"),
                              F.col("commune_status").alias("status"), "n_rows"))
    return reduce(DataFrame.unionByName, counts)


def run_sources_in_current_communes(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    sources = {name: read_raw(spark, raw_dir, name) for name in COMMUNE_COLUMNS}
    return sources_in_current_communes(sources, read_raw(spark, raw_dir, "communes"),
                                       out_dir or work_dir(spark, "current_communes", fresh=True))
