"""Packs tokenized documents into training sequences of fixed length.

Best fit by minimum bin slack: the largest piece left opens a sequence, and a
subset-sum over the lengths still available finds what fills the rest best.
Only the lengths matter for that, and a sequence length of L allows L of them,
so the plan is made from the histogram of lengths: a combination found once is
used for as many sequences as the counts allow.  Spark numbers the pieces of
each length and looks up their place in the plan; neither step grows with the
number of pieces on the driver, nor brings equal lengths together in a task.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from territoria.llm.tables import number_within, read_table, text_slices
from territoria.llm.tokens import text_encoder, with_end

SEQUENCE_LENGTH = 2048


def fullest_fill(counts: Mapping[int, int], room: int) -> list[int]:
    """Lengths, each used at most `counts` times, with the largest sum up to `room`.

    Bit s of a bitset says that a sum s can be reached; long lengths come
    first, and the search stops as soon as the room can be filled completely.
    """
    reach, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length in sorted(counts, reverse=True):
        copies, take = min(counts[length], room // length), 1
        while copies > 0 and not reach >> room & 1:
            take = min(take, copies)
            steps.append((length, take, reach))
            reach |= (reach << (length * take)) & mask
            copies, take = copies - take, take * 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, []
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * take
            total -= length * take
    return chosen


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for `counts[length]` pieces of each length.

    Each row (length, first, sequences, sequence, offset) places the pieces
    number `first` to ``first + sequences - 1`` of a length at `offset` in the
    sequences from `sequence` on.
    """
    left, used, plan, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    while left:
        largest = max(left)
        rest = {k: v - (k == largest) for k, v in left.items() if v > (k == largest)}
        chosen = [largest, *fullest_fill(rest, capacity - largest)]
        times = min(left[k] // chosen.count(k) for k in set(chosen))
        offset = 0
        for length in chosen:
            plan.append((length, used[length], times, sequence, offset))
            used[length] += times
            left[length] -= times
            offset += length
        left = {k: v for k, v in left.items() if v}
        sequence += times
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add `sequence_id` and `offset` to `pieces`, which have a `length` from 1
    to `capacity`.  All their columns stay."""
    own = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    numbered = number_within(pieces.select(*own), ["length"], "_number")
    counts = {r["length"]: r["count"] for r in numbered.groupBy("length").count().collect()}
    plan = np.array(sorted(plan_sequences(counts, capacity)), np.int64).reshape(-1, 5)
    keys = plan[:, 0].astype(np.float64) * 2.0 ** 40 + plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        row = np.searchsorted(keys, length.to_numpy() * 2.0 ** 40 + number.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": plan[row, 3] + number.to_numpy() - plan[row, 1], "offset": plan[row, 4]})

    return (numbered.withColumn("_place", place("length", "_number"))
            .select(*own, "_place.sequence_id", "_place.offset"))


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_LENGTH, end_id: int = 0) -> DataFrame:
    """Encode `docs` (doc_id, text), put `end_id` after each, and cut those longer
    than `capacity` into full pieces, of which the first may be shorter.

    Returns doc_id, piece, start, length and `ids` (little-endian uint32).
    Null texts count as empty and consist of their end id.
    """
    def run(batches):
        encoder = text_encoder(tokenizer)
        for batch in batches:
            for at, texts in text_slices(batch.column("text")):
                ids, ends = with_end(*encoder.encode(texts), end_id)
                sizes = np.diff(ends, prepend=0)
                number = -(-sizes // capacity)
                owner = np.repeat(np.arange(len(sizes)), number)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
                stop = sizes[owner] - (number[owner] - 1 - piece) * capacity
                start = np.maximum(stop - capacity, 0)
                offsets = np.concatenate([[0], np.cumsum(stop - start) * 4]).astype(np.int32)
                doc_ids = batch.column("doc_id").slice(at, len(texts)).take(pa.array(owner))
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(piece.astype(np.int32)), pa.array(start), pa.array(stop - start),
                     pa.Array.from_buffers(pa.binary(), len(owner), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])],
                    ["doc_id", "piece", "start", "length", "ids"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return rows.mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The token pieces of `docs`, ids included, with their place in the packed sequences."""
    return pack_pieces(token_pieces(docs, tokenizer or default_tokenizer()))


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of all documents goes, with a checksum of its ids."""
    pieces = token_pieces(read_table(spark, folder, "documents"), default_tokenizer())
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
