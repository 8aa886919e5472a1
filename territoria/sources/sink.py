"""Writing tables to a layer, with completion markers for resumable runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from territoria.session import work_dir

SUCCESS_MARKER = "_SUCCESS"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when the output folder holds the commit marker of a successful write.

    An empty, partial or failed output has no marker and counts as absent.
    """
    fs, p = _fs_path(spark, path)
    jvm = spark.sparkContext._jvm
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(p, SUCCESS_MARKER)))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the whole table; the commit marker appears only once the job succeeded."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if partition_by:
        fs, folder = _fs_path(df.sparkSession, path)
        if not any(status.isDirectory() for status in fs.listStatus(folder)):
            # Without a partition there is no file that tells the columns.
            df.limit(0).write.mode("overwrite").parquet(path)


def stored_table(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder of the shared work space and read it back, so that
    several later steps share its work."""
    path = work_dir(df.sparkSession, name, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def count_rows(spark: SparkSession, path: str) -> int:
    """Row count of a stored Parquet table (read from file metadata)."""
    return spark.read.parquet(path).count()
