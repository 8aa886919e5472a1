"""A compressed store of token ids, in blocks that can be read at any place.

Documents are kept in ascending doc_id order.  Each block is compressed by
Re-Pair: the most frequent pairs of neighbouring ids are replaced by new
symbols, again and again, until replacing no longer pays.  A block keeps its
rules and how many ids each rule stands for, so a reader finds any token by
adding lengths and expands only the symbols it needs.

Blocks are rows of a Parquet table: Spark commits, locates and retries them as
any other table, on any storage it can write.

| column | content |
|---|---|
| shard, block | order of the blocks |
| shard_start | ids before the block within its shard |
| doc_ids, doc_ends | the block's documents, and where each one's ids end |
| base | the first symbol that names a rule |
| rules | little-endian uint32 pairs, rule k defining symbol base + k |
| rule_lengths | little-endian uint32, ids that each rule stands for |
| symbols | the compressed ids, little-endian uint32 |

Null texts count as empty and store only their end id; rows with a null doc_id
are left out; rows that repeat a doc_id follow each other.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from territoria.llm.tables import gather_runs, read_table, text_slices
from territoria.llm.tokens import text_encoder, with_end
from territoria.session import work_dir

BLOCK_IDS = 1 << 20
LEAST_COUNT = 12
LEAST_GAIN = 0.02
_SLOTS = 16
_COUNTED_SLOTS = 20

COLUMNS = ("shard int, block int, shard_start long, doc_ids array<long>, doc_ends array<long>, base long, "
           "rules binary, rule_lengths binary, symbols binary")


def _slot(pairs: np.ndarray, bits: int = _SLOTS) -> np.ndarray:
    return (pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)


def compress(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Symbols, rules, rule lengths and the first rule's symbol of a run of ids.

    Each pass replaces, from left to right, all pairs that occur at least
    `LEAST_COUNT` times (one pair for each hash slot, the more frequent one
    first); the last pass is the one that shortens the run by under 2 percent.
    """
    symbols = ids.astype(np.uint64)
    base = nxt = int(ids.max()) + 1 if len(ids) else 0
    rules, lengths = [np.zeros((0, 2), np.uint32)], np.ones(base, np.uint32)
    while len(symbols) > 1:
        pairs = (symbols[:-1] << np.uint64(32)) | symbols[1:]
        # Only pairs whose hash slot is full enough can be frequent; the others need no sorting.
        counted = _slot(pairs, _COUNTED_SLOTS)
        full = np.bincount(counted.view(np.int64), minlength=1 << _COUNTED_SLOTS) >= LEAST_COUNT
        found, counts = np.unique(pairs[full[counted]], return_counts=True)
        often = counts >= LEAST_COUNT
        found = found[often][np.argsort(counts[often], kind="stable")]
        table = np.zeros(1 << _SLOTS, np.uint64)
        table[_slot(found)] = found
        found = found[table[_slot(found)] == found]
        names = np.zeros(1 << _SLOTS, np.uint64)
        names[_slot(found)] = np.arange(nxt, nxt + len(found), dtype=np.uint64)
        slots = _slot(pairs)
        at = np.flatnonzero((table[slots] == pairs) & (names[slots] > 0))
        runs = np.flatnonzero(np.diff(at, prepend=-2) > 1)
        nth = np.arange(len(at)) - np.repeat(runs, np.diff(np.append(runs, len(at))))
        at = at[nth % 2 == 0]
        if not len(at):
            break
        symbols[at] = names[slots[at]]
        symbols = np.delete(symbols, at + 1)
        new = np.stack([found >> np.uint64(32), found & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32)
        rules.append(new)
        lengths = np.append(lengths, lengths[new[:, 0]] + lengths[new[:, 1]])
        nxt += len(found)
        if len(at) < LEAST_GAIN * len(symbols):
            break
    return symbols.astype(np.uint32), np.concatenate(rules), lengths[base:], base


def expand(symbols: np.ndarray, rules: np.ndarray, rule_lengths: np.ndarray, base: int,
           start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from `start` to `stop` of a compressed run."""
    lengths = np.concatenate([np.ones(base, np.int64), rule_lengths.astype(np.int64)])
    if start or stop is not None:
        ends = np.cumsum(lengths[symbols])
        stop = int(ends[-1]) if stop is None else stop
        first, last = np.searchsorted(ends, [start, stop - 1], side="right")
        start -= int(ends[first - 1]) if first else 0
        stop = start + stop - (start + (int(ends[first - 1]) if first else 0))
        symbols = symbols[first:last + 1]
    flat = np.arange(base + len(rules), dtype=np.uint32)
    while (ruled := flat >= base).any():
        at = np.flatnonzero(ruled)
        left, right = rules[flat[at] - base].T
        flat[at] = left
        flat = np.insert(flat, at + 1, right)
    return gather_runs(flat, np.cumsum(lengths) - lengths, lengths, symbols)[start:stop]


def write_store(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode `docs` (doc_id, text), each followed by `end_id`, and store them at `path`."""
    def run(batches):
        encoder, shard, block, before = text_encoder(tokenizer), TaskContext.get().partitionId(), 0, 0
        held, waiting = [], 0

        def row():
            ids = np.concatenate([i for _, i, _ in held])
            sizes = np.concatenate([np.diff(e, prepend=0) for _, _, e in held])
            symbols, rules, lengths, base = compress(ids)
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "block": block, "shard_start": before,
                "doc_ids": pa.concat_arrays([d for d, _, _ in held]).to_pylist(),
                "doc_ends": np.cumsum(sizes).tolist(), "base": base, "rules": rules.tobytes(),
                "rule_lengths": lengths.tobytes(), "symbols": symbols.tobytes()}], schema)

        for batch in batches:
            for start, texts in text_slices(batch.column("text")):
                ids, ends = with_end(*encoder.encode(texts), end_id)
                held.append((batch.column("doc_id").slice(start, len(texts)), ids, ends))
                waiting += len(ids)
                if waiting >= BLOCK_IDS:
                    yield row()
                    block, before, held, waiting = block + 1, before + waiting, [], 0
        if held:
            yield row()

    schema = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("shard_start", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("doc_ends", pa.list_(pa.int64())), ("base", pa.int64()),
                        ("rules", pa.binary()), ("rule_lengths", pa.binary()), ("symbols", pa.binary())])
    rows = (docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
            .where("doc_id is not null").repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    rows.mapInArrow(run, COLUMNS).write.option("compression", "zstd").parquet(path)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Per document: doc_id, `start` (ids of all documents before it) and `ids`
    (little-endian uint32)."""
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = expand(np.frombuffer(row["symbols"], np.uint32),
                             np.frombuffer(row["rules"], np.uint32).reshape(-1, 2),
                             np.frombuffer(row["rule_lengths"], np.uint32), row["base"])
                ends = np.array(row["doc_ends"], np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                offsets = np.concatenate([[0], ends * 4]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()),
                     pa.array(np.full(len(ends), row["shard"], np.int32)), pa.array(starts + row["shard_start"]),
                     pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])],
                    ["doc_id", "shard", "start", "ids"])

    blocks = spark.read.schema(COLUMNS).parquet(path)
    sizes = blocks.groupBy("shard").agg(F.max(F.col("shard_start") + F.element_at("doc_ends", -1)).alias("n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = sizes.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (blocks.mapInArrow(run, "doc_id long, shard int, start long, ids binary").join(shards, "shard")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "ids"))


def run_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Store all documents, read them back and describe each one's ids."""
    path = work_dir(spark, "token_store", fresh=True)
    write_store(read_table(spark, folder, "documents"), path,
                os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_store(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
