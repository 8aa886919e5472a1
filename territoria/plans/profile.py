"""Profile of every column of the raw sources, for the data catalogue."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from territoria.sources.raw import RAW_TABLES, read_raw

PROFILED_TABLES = (*RAW_TABLES, "dwellings_2015")
# Sketches of 2^14 registers: distinct counts err by less than one percent as a rule.
SKETCH_SIZE = 14


def _plain(value: Column, kind: T.DataType) -> Column:
    """A value as text; floating-point numbers without an exponent."""
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return F.regexp_replace(value.cast("decimal(38,12)").cast("string"), r"\.?0+$", "")
    return value.cast("string")


def _distinct(value: Column) -> Column:
    """Estimated number of distinct values; the prefix makes the empty text count."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), value.cast("string")), SKETCH_SIZE))


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column of `table`, from one scan and one global aggregate."""
    def measures(field: T.StructField) -> Column:
        col = F.col(f"`{field.name}`")
        nested = isinstance(field.dataType, (T.ArrayType, T.StructType, T.MapType))
        text = isinstance(field.dataType, T.StringType)
        return F.struct(
            F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"), F.count(F.lit(1)).alias("n_rows"),
            F.count_if(col.isNull()).alias("n_null"),
            (F.count_if(col.rlike(r"(?U)^\s*$")) if text else F.lit(0)).cast("bigint").alias("n_blank"),
            (F.lit(None) if nested else _distinct(col)).cast("bigint")
            .alias("approx_distinct"),
            (F.lit(None).cast("string") if nested else _plain(F.min(col), field.dataType)).alias("min_value"),
            (F.lit(None).cast("string") if nested else _plain(F.max(col), field.dataType)).alias("max_value"))

    return table.agg(F.array(*[measures(f) for f in table.schema.fields]).alias("_c")).select(F.inline("_c"))


def run_source_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reduce(DataFrame.unionByName, [column_profile(read_raw(spark, raw_dir, t), t) for t in PROFILED_TABLES])
