"""JSON code-list documents (an array of records per file) as raw tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from territoria.sources.delimited import normalise_name


def read_json_documents(spark: SparkSession, path: str, snake_case: bool = False) -> DataFrame:
    """Scalars stay verbatim text (no number parsing, so codes keep their
    zeros); lists stay arrays.  With `snake_case`, camelCase keys such as
    ``codesPostaux`` become ``codes_postaux``.  Folders are read with all
    documents below them, each in one task."""
    df = spark.read.option("multiLine", True).option("primitivesAsString", True).option("recursiveFileLookup", True).json(path)
    if snake_case:
        df = df.select(*[F.col(f"`{c}`").alias(normalise_name(re.sub(r"(?<=[a-z0-9])([A-Z])", r"_\1", c)))
                         for c in df.columns])
    return df
