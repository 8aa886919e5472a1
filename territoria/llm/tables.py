"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from territoria.session import work_dir

SLICE_BYTES = 4 << 20
BROADCAST_ROWS = 1_000_000
BATCH_ROWS = 1_500
ROW_GROUP_BYTES = 16 << 20
SCAN_ROWS = 512


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of `folder`.  Texts are long, so from here on the session hands fewer
    rows at a time to Python, reads fewer at once from a file, and writes smaller
    row groups, each of which a task holds in memory until it is full."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    spark.conf.set("parquet.block.size", ROW_GROUP_BYTES)
    spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", SCAN_ROWS)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new table in the shared work folder and read it back:
    later steps neither repeat its work nor depend on any executor's disk."""
    path = work_dir(df.sparkSession, name, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def light_side(ids: DataFrame) -> DataFrame:
    """A stored table of a few numbers per row, for one side of a join: sent to
    every executor if it has at most `BROADCAST_ROWS` rows, else left to Spark."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


def without_texts(docs: DataFrame, rejected: Column) -> DataFrame:
    """The rows of `docs` whose text is not `rejected`, which must depend on the
    text alone.  The texts are judged first, by themselves, so that no task
    holds whole rows, a Python worker's data and an output file at once."""
    hashes = {free_name(docs, "h1"): F.xxhash64("text"), free_name(docs, "h2"): F.hash("text")}
    judged = stored(docs.select(*[h.alias(n) for n, h in hashes.items()], rejected.alias("rejected")), "judged_texts")
    gone = stored(judged.where("rejected").drop("rejected").distinct(), "rejected_texts")
    return docs.withColumns(hashes).join(light_side(gone), list(hashes), "left_anti").select(*docs.columns)


def free_name(df: DataFrame, name: str) -> str:
    """`name`, or a longer one that `df` has no column of."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column of texts into runs of about `most` bytes (at least one text
    each), so that working arrays stay small whatever the batch holds."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    sizes = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(sizes.buffers()[1], np.int64, len(sizes) + 1 + sizes.offset)[sizes.offset:]
    start = 0
    while start < len(sizes):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + most, side="right")) - 1)
        yield start, sizes.slice(start, stop - start)
        start = stop


def number_within(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Add the column `name`: a gapless number from 0 within each value of `keys`.

    Every task numbers its own rows with running counters and the table is
    stored; the counts per task and key, a small table, then say where each
    task's numbers begin.  No key's rows ever meet in one task.
    """
    schema = T.StructType([*df.schema.fields, T.StructField("_task", T.IntegerType()),
                           T.StructField("_nth", T.LongType())])

    def count(frames):
        task, seen = TaskContext.get().partitionId(), {}
        for frame in frames:
            groups = frame.groupby(keys, dropna=False, sort=False)
            code, nth = groups.ngroup().to_numpy(), groups.cumcount().to_numpy()
            first = frame.drop_duplicates(keys)[keys].itertuples(index=False, name=None)
            totals = np.bincount(code) if len(code) else []
            base = np.empty(len(totals), np.int64)
            for k, (key, total) in enumerate(zip(first, totals)):
                base[k] = seen.get(key, 0)
                seen[key] = base[k] + int(total)
            yield frame.assign(_task=np.int32(task), _nth=nth + base[code])

    rows = stored(df.mapInPandas(count, schema), "numbered")
    before = Window.partitionBy(*keys).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    bases = (rows.groupBy(*keys, "_task").agg(F.count("*").alias("_rows"))
             .select(*keys, "_task", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_base")))
    return (rows.join(bases, [*keys, "_task"])
            .select(*[c for c in df.columns], (F.col("_base") + F.col("_nth")).alias(name)))


def gather_runs(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Concatenate the runs ``flat[starts[c]:starts[c] + lengths[c]]`` for every code c."""
    sizes = lengths[codes]
    ends = np.cumsum(sizes)
    shift = np.repeat(starts[codes] - ends + sizes, sizes)
    return flat[shift + np.arange(len(shift))]
