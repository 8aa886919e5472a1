"""Access to the raw layer: one Parquet table per source, all text as delivered."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The twelve raw sources of the workload.
RAW_TABLES = (
    "admin_units", "boundaries", "census_dictionary", "communes", "dwellings",
    "health_workforce", "hiring_needs", "income_communes", "postal_codes",
    "property_mutations", "scot_members", "tourism_places",
)


def read_raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Read the raw table `name` stored under `raw_dir`."""
    return spark.read.parquet(os.path.join(raw_dir, f"{name}.parquet"))


def dev_name(name: str) -> str:
    """Name of the development sample of a source."""
    return f"{name}_dev"


def read_source(spark: SparkSession, raw_dir: str, name: str,
                production: bool = True) -> DataFrame:
    """Read a source, or its development sample outside production."""
    if production:
        return read_raw(spark, raw_dir, name)
    path = os.path.join(raw_dir, dev_name(name))
    return spark.read.parquet(path)
