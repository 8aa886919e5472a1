"""Data-quality checks.  Each returns the offending rows; empty means passed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPARED_BUCKETS = 1 << 16


def duplicate_keys(df: DataFrame, keys: list[str], count_name: str = "n_rows") -> DataFrame:
    """Keys seen on more than one row, NULL keys grouped together."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def several_values(df: DataFrame, keys: list[str], value, count_name: str) -> DataFrame:
    """Keys with more than one distinct non-NULL value (a broken functional dependency)."""
    return (df.groupBy(*keys).agg(F.countDistinct(value).alias(count_name))
            .where(F.col(count_name) > 1))


def missing_values(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """Per required column: rows where it is NULL, empty or blank, and all rows."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in columns:
        blank = F.col(c).isNull() | F.col(c).rlike(r"^\s*$")
        aggs.append(F.sum(F.when(blank, 1).otherwise(0)).alias(f"m_{c}"))
    counts = df.agg(*aggs)
    rows = [counts.select(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                          F.col(f"m_{c}").cast("bigint").alias("n_missing"), "n_rows")
            for c in columns]
    return reduce(DataFrame.unionByName, rows)


def unexpected_count(df: DataFrame, column: str, expected: int,
                     count_name: str = "count") -> DataFrame:
    """One row (count, expected) when the distinct non-NULL count differs."""
    return (df.agg(F.countDistinct(column).alias(count_name))
            .withColumn("expected", F.lit(expected).cast("bigint"))
            .where(F.col(count_name) != F.col("expected")))


def values_per_key(df: DataFrame, key: str, value: str, list_name: str,
                   count_name: str) -> DataFrame:
    """Keys linked to several distinct values, with the sorted value list."""
    return (df.groupBy(key)
            .agg(F.array_sort(F.collect_set(value)).alias(list_name))
            .withColumn(count_name, F.size(list_name))
            .where(F.col(count_name) > 1)
            .select(key, count_name, list_name))


def compare_tables(actual: DataFrame, expected: DataFrame, keys: list[str],
                   values: list[str] | None = None) -> DataFrame:
    """Keys whose values differ between two tables, or that only one side has.

    Values are compared NULL-safely; doubles must match exactly, so round
    them first where a tolerance is wanted.  Output: keys, status
    ('missing_in_actual', 'missing_in_expected', 'different') and the names
    of the differing columns.
    """
    if values is None:
        values = [c for c in expected.columns if c not in keys]
    a = actual.select(*[F.col(k).alias(f"ak_{i}") for i, k in enumerate(keys)],
                      *[F.col(v).alias(f"a_{v}") for v in values], F.lit(True).alias("_a"))
    e = expected.select(*[F.col(k).alias(f"ek_{i}") for i, k in enumerate(keys)],
                        *[F.col(v).alias(f"e_{v}") for v in values], F.lit(True).alias("_e"))
    cond = [F.col(f"ak_{i}").eqNullSafe(F.col(f"ek_{i}")) for i in range(len(keys))]
    joined = a.join(e, cond, "full_outer").select(
        *[F.coalesce(F.col(f"ak_{i}"), F.col(f"ek_{i}")).alias(k) for i, k in enumerate(keys)],
        *[F.col(f"a_{v}") for v in values], *[F.col(f"e_{v}") for v in values], "_a", "_e")
    diff = F.filter(F.array(*[F.when(~F.col(f"a_{v}").eqNullSafe(F.col(f"e_{v}")), F.lit(v))
                              for v in values]), lambda x: x.isNotNull())
    status = (F.when(F.col("_a").isNull(), "missing_in_actual")
              .when(F.col("_e").isNull(), "missing_in_expected")
              .when(F.size(diff) > 0, "different"))
    return (joined.select(*keys, status.alias("status"),
                          F.when(F.col("_a").isNotNull() & F.col("_e").isNotNull(), diff)
                          .otherwise(F.array().cast("array<string>")).alias("columns"))
            .where(F.col("status").isNotNull()))


def _text(columns: list[str]) -> Column:
    """The values as one text, in which NULL differs from any value."""
    stamp = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false", "timestampFormat": stamp,
                                          "timestampNTZFormat": stamp})


def compare_stored_tables(actual: DataFrame, expected: DataFrame, keys: list[str],
                          values: list[str] | None = None, buckets: int = COMPARED_BUCKETS) -> DataFrame:
    """The result of :func:`compare_tables` for large stored tables that mostly agree.

    Rows are dealt into buckets by key.  A first pass over each table sums up
    two hashes of every row per bucket, which sends only these sums between
    tasks.  The second pass joins just the rows of buckets whose sums differ;
    their list, of at most `buckets` numbers, goes to every task.
    """
    if values is None:
        values = [c for c in expected.columns if c not in keys]
    bucket = F.pmod(F.xxhash64(_text(keys)), F.lit(buckets))

    def sums(table: DataFrame, sign: int) -> DataFrame:
        text = _text([*keys, *values])
        return (table.select(bucket.alias("bucket"), F.hash(text).cast("bigint").alias("h1"),
                             F.shiftright(F.xxhash64(text), 32).alias("h2"))
                .groupBy("bucket").agg(*[(F.sum(c) * sign).alias(c) for c in ("h1", "h2")],
                                       (F.count(F.lit(1)) * sign).alias("n")))

    differing = (sums(actual, 1).unionByName(sums(expected, -1)).groupBy("bucket")
                 .agg(*[F.sum(c).alias(c) for c in ("h1", "h2", "n")])
                 .where("h1 <> 0 or h2 <> 0 or n <> 0").select("bucket"))

    def suspects(table: DataFrame) -> DataFrame:
        rows = table.select(*keys, *values, bucket.alias("bucket"))
        return rows.join(F.broadcast(differing), "bucket", "left_semi").drop("bucket")

    return compare_tables(suspects(actual), suspects(expected), keys, values)
