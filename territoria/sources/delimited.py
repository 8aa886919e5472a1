"""Comma- or semicolon-delimited source files read as all-text tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A character that never occurs in the files: with it as the NULL marker, an
# empty unquoted field reads as NULL and a quoted empty field as ''.
_NO_NULL_MARKER = "\u0000"


def read_delimited(spark: SparkSession, path: str, sep: str = ",", multi_line: bool = False,
                   lowercase_names: bool = False, encoding: str = "UTF-8") -> DataFrame:
    """Header names, every value as text (codes keep their leading zeros).

    Malformed lines stop the load instead of being dropped.
    """
    df = (spark.read.option("header", True).option("sep", sep).option("quote", '"')
          .option("escape", '"').option("nullValue", _NO_NULL_MARKER).option("mode", "FAILFAST")
          .option("inferSchema", False).option("multiLine", multi_line).option("encoding", encoding)
          .csv(path))
    if lowercase_names:
        df = df.select(*[F.col(f"`{c}`").alias(normalise_name(c)) for c in df.columns])
    return df


def normalise_name(name: str) -> str:
    """Lower-case column name with runs of non-alphanumerics turned into '_'."""
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")
