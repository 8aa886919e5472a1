"""Exact join of documents whose sets of word n-grams are similar.

Two texts link when the Jaccard similarity of their sets of five-word shingles
reaches a threshold.  The universe of shingles is partitioned by hash into
segments; two similar sets differ in few shingles, so by the pigeonhole
principle some segment differs in at most one.  Each set therefore indexes
every segment's content and its one-deletion neighbourhood, except segments
that many sets share, which it may leave out as long as enough others remain.
Sets whose shingles fall into too few segments for that have further entries,
so no similar pair is missed.

The job, in order:

1. Fingerprint every text; texts with equal sets form one class.
2. Set aside the classes with too many shingles of their own to be similar to
   anything.  Counting a hash slice of the shingles proves that for most, and
   counting all shingles of the rest for most others.
3. Index the segments of the rest.  In each of a few rounds, compare every set
   with one member of the largest component it shares an entry with, and
   connect what is similar.
4. Compare all members of an entry that remain unconnected with each other,
   unless their shingles found nowhere else, or a few bits of both, prove them
   dissimilar.
5. Every document gets the smallest id it can reach.

Shingles are 64-bit hashes; set sizes and similarities are counted exactly on
them.  Texts without a word have an empty set and link with nothing, texts of
fewer words than a shingle count as one shingle.  Rows with a null id are
ignored, repeated ids count once, and further columns are not looked at.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from territoria.llm.tables import light_side, read_table, stored, text_slices
from territoria.operators.graph import connected_components

WORDS = 5
PERCENT = 80
# An index entry with more sets than this is left out by sets that can afford it.
CROWDED = 48
# Rounds in which a set is compared with one other, before the rest is compared in full.
ROUNDS = 2
PARITY_WORDS = 16
# Text whose shingles a Python worker holds at once.
SLICE_BYTES = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, words: int = WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text, with A-Z lower-cased."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    flat, ends = split.flatten(), np.asarray(split.offsets, np.int64)
    ends = ends - ends[0]
    kept = np.asarray(pc.not_equal(flat, ""), bool)
    coded = flat.dictionary_encode()
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()], np.uint64)
    hashes = hashes[np.asarray(coded.indices)[kept]] if len(hashes) else np.zeros(0, np.uint64)
    ends = np.concatenate([[0], np.cumsum(kept)])[ends]
    powers = _mix(_STEP * np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        runs += hashes[k:len(hashes) - words + 1 + k] * powers[k] if len(runs) else 0
    runs = _mix(runs)
    sets = []
    for a, b in zip(ends[:-1], ends[1:]):
        if b - a >= words:
            sets.append(np.unique(runs[a:b - words + 1]))
        else:
            whole = (hashes[a:b] * powers[:b - a]).sum(dtype=np.uint64, keepdims=True)
            sets.append(_mix(whole + np.uint64(b - a)) if b > a else hashes[:0])
    return sets


def _slice_bound(size: float) -> np.uint64:
    """Shingles hashed below this are counted for sets of that size.  The share
    exceeds what a similar set may lack by some standard deviations, and shrinks
    as sets grow, so a larger partner counts no shingle the smaller one skips."""
    return np.uint64(int(min(0.999, 0.2 + 1.3 / max(size, 1) ** 0.5) * 2.0 ** 64))


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    flat = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))


def fingerprints(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """Per document: set size, a 128-bit digest of the set (`d1`, `d2`) and the
    counted slice of its shingles; `sure` of them are counted by every set that
    could be similar."""
    def run(batches):
        for batch in batches:
            for start, texts in text_slices(batch.column("text"), SLICE_BYTES):
                sets = shingle_sets(texts, words)
                digests = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
                halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
                sizes = np.array([len(s) for s in sets], np.int64)
                own = [s[:np.searchsorted(s, _slice_bound(len(s)))] for s in sets]
                sure = [np.searchsorted(s, _slice_bound(1.25 * len(s) + 1)) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, len(texts)), pa.array(sizes),
                     pa.array(halves[:, 0]), pa.array(halves[:, 1]),
                     pa.array(np.array(sure, np.int64)), _lists(own)],
                    ["doc_id", "n_shingles", "d1", "d2", "sure", "slice"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    return rows.mapInArrow(run, "doc_id long, n_shingles long, d1 long, d2 long, sure long, slice array<long>")


def _can_be_similar(prints: DataFrame, classes: DataFrame) -> DataFrame:
    """Classes whose own shingles (found in no other class) are few enough.

    A class is known by half its digest; the lowest bit says whether the shingle
    counts for it."""
    mark = F.col("d1").bitwiseAND(F.lit(-2))
    shingles = (prints.where("n_shingles > 0").select("d1", "sure", F.posexplode("slice").alias("k", "shingle"))
                .select("shingle", (mark + (F.col("k") < F.col("sure")).cast("long")).alias("owner")))
    own = (shingles.groupBy("shingle").agg(F.min("owner").alias("owner"), F.max("owner").alias("other"))
           .where("owner = other and owner % 2 <> 0")
           .groupBy((F.col("owner") - 1).alias("mark")).agg(F.count("*").alias("own")))
    return (classes.where("n_shingles > 0").withColumn("mark", mark).join(own, "mark", "left")
            .where(_few("own", "n_shingles")).select(F.col("rep").alias("doc_id")))


def _few(own: str, size: str) -> Column:
    return F.coalesce(own, F.lit(0)) * 100 <= F.col(size) * (100 - PERCENT)


def _segments(size: int | np.ndarray) -> int | np.ndarray:
    """Segments that a set of this size uses.  Similar sets, the smaller with
    `size` shingles, differ in at most size / 4; at two differences a segment,
    half as many segments must hold one that differs less.  The rest are spare."""
    return size // 8 + 3 + size // 24


@functools.lru_cache(1 << 16)
def spare_room(size: int) -> int:
    """What a set may miss, counting 2 for a segment left out and 1 for an
    empty one, so that any similar partner missing as much is still found."""
    smaller = np.arange(-(-size * PERCENT // 100), size + 1)
    as_larger = 2 * (smaller // 8 + 3 + smaller // 24) - (smaller + size) // 9
    as_smaller = 2 * _segments(size) - size // 4
    return (min(int(as_larger.min()), as_smaller) - 1) // 2


@functools.lru_cache(1 << 16)
def _partners(size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each size that a similar set can have: the segments that both use,
    and the most shingles in which the two differ."""
    sizes = np.arange(-(-size * PERCENT // 100), size * 100 // PERCENT + 1)
    return _segments(np.minimum(sizes, size)), (sizes + size) // 9


def index_entries(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Index entries of one set, the segment of each, and the room left for
    leaving segments out; it is negative for sets that must keep them all.

    Size bands double; a set also joins the band below while a partner there
    could be similar.  Within a band all sets use the same partition, smaller
    ones only its first segments.  An entry is a hash of a segment's content,
    or of the content without one shingle.

    A partner shares no entry of a segment only if it differs there in two
    shingles, or in the only one.  If a similar set could differ that much in all
    segments used, the set uses the whole partition; if it still could, the set
    also has entries for single shingles, the smallest fifth and one more, of
    which similar sets share one.  Both conditions hold for both sets of a pair
    that would be missed.
    """
    size = len(tokens)
    if not size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), 0
    band = size.bit_length() - 1
    shared, differing = _partners(size)
    entries, segments, room, scattered = [], [], spare_room(size), True
    for b in [band] + [band - 1] * (4 * size < 5 << band and band > 0):
        parts = _segments((5 << (b + 1)) // 4)
        segment = ((tokens & np.uint64(0xFFFFFFFF)) * np.uint64(parts)) >> np.uint64(32)
        filled = np.bincount(segment.astype(np.int64), minlength=parts)
        needed = np.cumsum(np.minimum(filled, 2))
        spare = int((needed[shared - 1] - differing).min())
        room = min(room, spare_room(size) - int((filled[:_segments(size)] == 0).sum()), spare - 1)
        scattered &= bool(needed[-1] > differing.max())
        used = segment < (_segments(size) if spare > 0 else parts)
        segment, values = segment[used], _mix(tokens[used] + _STEP)
        order = np.argsort(segment, kind="stable")
        segment, values = segment[order], values[order]
        first = np.flatnonzero(np.diff(segment, prepend=np.uint64(parts)))
        salt = _mix((segment + np.uint64((b + 1) << 32)) * _STEP)
        content = np.add.reduceat(values, first)
        lengths = np.diff(np.append(first, len(segment)))
        several = np.repeat(lengths, lengths) > 1
        fewer = (np.repeat(content, lengths) - values)[several]
        entries += [_mix(content + salt[first]), _mix(fewer + salt[several])]
        number = segment.astype(np.int64) + (b << 32)
        segments += [number[first], number[several]]
    if not scattered:
        single = np.sort(tokens)[:size * (100 - PERCENT) // 100 + 1]
        entries.append(_mix(single))
        segments.append(np.full(len(single), -1))
    return np.concatenate(entries), np.concatenate(segments), room


def parity_bits(tokens: np.ndarray) -> np.ndarray:
    """`PARITY_WORDS` words of bits, each telling whether an odd number of shingles
    fell on it.  Two sets differ in at least as many shingles as bits."""
    odd = np.bincount((tokens % np.uint64(64 * PARITY_WORDS)).astype(np.int64), minlength=64 * PARITY_WORDS) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _candidate_sets(docs: DataFrame, chosen: DataFrame, words: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            for start, texts in text_slices(batch.column("text"), SLICE_BYTES):
                sets = shingle_sets(texts, words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, len(texts)), _lists(sets),
                     _lists([parity_bits(s) for s in sets])], ["doc_id", "shingles", "parity"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return (rows.join(light_side(chosen), "doc_id", "left_semi")
            .mapInArrow(run, "doc_id long, shingles array<long>, parity array<long>")
            .withColumn("size", F.size("shingles")))


def _index(sets: DataFrame) -> DataFrame:
    def run(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for doc_id, tokens in zip(ids, batch.column("shingles")):
                entries, segments, room = index_entries(tokens.values.to_numpy().view(np.uint64))
                n = len(entries)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, doc_id)), pa.array(entries.view(np.int64)), pa.array(segments),
                     pa.array(np.full(n, room, np.int64))],
                    ["doc_id", "entry", "segment", "room"])

    return sets.select("doc_id", "shingles").mapInArrow(
        run, "doc_id long, entry long, segment long, room long")


def _shared_entries(index: DataFrame) -> DataFrame:
    """Entries of several sets with their members (`entry`, `doc_id`) and the
    smallest of these, `head`.  Crowded ones keep only the sets that cannot
    spare them.  Of entries with the same members, such as a segment's content
    and its deletions among exact copies of it, one is enough."""
    members = ["sets", "head", "sum1", "sum2"]
    several = (index.groupBy("entry")
               .agg(F.count("*").alias("sets"), F.min("doc_id").alias("head"),
                    F.sum(F.hash("doc_id").cast("long")).alias("sum1"),
                    F.sum(F.crc32(F.col("doc_id").cast("string").cast("binary"))).alias("sum2"))
               .where("sets > 1")
               .withColumn("first", F.min("entry").over(Window.partitionBy(*members)) == F.col("entry"))
               .drop("sum1", "sum2"))
    shared = stored(index.join(several, "entry").withColumn("crowded", F.col("sets") > CROWDED), "shared_entries")
    bound = (shared.where("crowded").groupBy("doc_id")
             .agg((2 * F.count_distinct("segment") > F.min("room")).alias("bound"))
             .where("bound").select("doc_id"))
    columns = ["entry", "doc_id", "head"]
    kept = shared.where("first and crowded").join(light_side(stored(bound, "bound_sets")), "doc_id", "left_semi")
    return shared.where("first and not crowded").select(*columns).unionByName(kept.select(*columns))


def _similar(size_a, size_b, overlap):
    return 100 * overlap >= PERCENT * (size_a + size_b - overlap)


def _may_lack(own: str, size: str, other_size: str) -> Column:
    """Whether a set with `own` shingles that no other set has can be similar to
    one of `other_size`, which lacks them."""
    return F.col(own) * (100 + PERCENT) <= 100 * F.col(size) - PERCENT * F.col(other_size)


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (`head`, `doc_id`) that are similar, as edges."""
    heads = sets.select(F.col("doc_id").alias("head"), F.col("shingles").alias("others"),
                        F.col("size").alias("head_size"))
    overlap = F.size(F.array_intersect("shingles", "others"))
    return (pairs.join(sets, "doc_id").join(heads, "head")
            .where(_similar(F.col("size"), F.col("head_size"), overlap))
            .select(F.col("head").alias("src"), F.col("doc_id").alias("dst")))


def _open_entries(members: DataFrame, labels: DataFrame) -> DataFrame:
    """The members of those entries whose sets are not all connected, with their
    `component` and the entry's largest one, `main`.  Members with too many
    shingles of their own to be similar to even the smallest other are left out."""
    parts = (members.select("entry", "doc_id")
             .join(light_side(labels.withColumnRenamed("node", "doc_id")), "doc_id"))
    mains = (parts.groupBy("entry", "component").agg(F.count("*").alias("n"), F.min("doc_id").alias("head"),
                                                     F.min("size").alias("least"))
             .groupBy("entry").agg(F.count("*").alias("components"), F.min("least").alias("least"),
                                   F.max(F.struct("n", "component", "head")).alias("top"))
             .where("components > 1")
             .select("entry", "least", F.col("top.component").alias("main"), F.col("top.head").alias("head")))
    return parts.join(mains, "entry").where(_may_lack("own", "size", "least")).drop("least", "size", "own")


def _nearest_heads(entries: DataFrame) -> DataFrame:
    """For each set the one head that most of its entries have."""
    return (entries.groupBy("doc_id", "head").agg(F.count("*").alias("n"))
            .groupBy("doc_id").agg(F.max_by("head", F.struct("n", "head")).alias("head")))


def _unconnected_pairs(entries: DataFrame, sets: DataFrame) -> DataFrame:
    """All pairs of sets that share an entry but no component, except those
    whose sizes, own shingles and parity bits prove them dissimilar."""
    members = light_side(stored(entries.select("doc_id").distinct(), "open_sets"))
    bits = light_side(stored(sets.select("doc_id", "size", "own", "parity").join(members, "doc_id", "left_semi"), "set_bits"))
    rows = entries.select("entry", "doc_id", "component", "main").join(bits, "doc_id")
    others = rows.select("entry", F.col("doc_id").alias("head"), F.col("size").alias("head_size"), F.col("own").alias("head_own"),
                         F.col("parity").alias("head_parity"), F.col("component").alias("other"))
    differing = sum((F.bit_count(F.col("parity")[k].bitwiseXOR(F.col("head_parity")[k])) for k in range(PARITY_WORDS)),
                    F.lit(0))
    both = F.col("size") + F.col("head_size")
    return (rows.where("component <> main").join(others, "entry")
            .where("component <> other and (other = main or doc_id > head)")
            .where(_similar(F.col("size"), F.col("head_size"), F.least("size", "head_size")))
            .where(_may_lack("own", "size", "head_size") & _may_lack("head_own", "head_size", "size"))
            .where(differing * (100 + PERCENT) <= both * (100 - PERCENT))
            .select(F.greatest("doc_id", "head").alias("doc_id"), F.least("doc_id", "head").alias("head"))
            .distinct())


def _connect(sets: DataFrame) -> DataFrame:
    """Label each set (`node`) with the smallest id of its `component`.

    Every set is first compared with one other a round, and what is similar is
    connected before the next round, so that a large group of copies costs one
    comparison a member.  The few sets that then share an entry without being
    connected are compared with each other."""
    nodes = sets.select(F.col("doc_id").alias("node"))
    owners = stored(sets.select(F.col("doc_id").alias("node"), "size", "own"), "set_sizes")

    entries = stored(_shared_entries(_index(sets)), "kept_entries")
    labels = connected_components(nodes, _links(_nearest_heads(entries.where("doc_id <> head")), sets))
    for last in [False] * (ROUNDS - 1) + [True]:
        labels = stored(labels, "connected_sets")
        known = labels.join(light_side(owners), "node")
        entries = stored(_open_entries(entries, known), "open_entries")
        pairs = _unconnected_pairs(entries, sets) if last else _nearest_heads(entries.where("component <> main"))
        edges = labels.select(F.col("component").alias("src"), F.col("node").alias("dst"))
        labels = connected_components(nodes, edges.unionByName(_links(pairs, sets)))
    return labels


def similar_documents(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """Per document of `docs` (doc_id, text): `n_shingles`, and `component_id`,
    the smallest doc_id reachable over links of 80 percent similarity."""
    prints = stored(fingerprints(docs, words), "shingle_prints")
    classes = prints.groupBy("d1", "d2").agg(F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n_shingles"))
    chosen = stored(_can_be_similar(prints, classes), "candidate_ids")
    sets = stored(_candidate_sets(docs, chosen, words), "candidate_sets")
    own = stored(sets.select("doc_id", F.explode("shingles").alias("shingle"))
                 .groupBy("shingle").agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("other"))
                 .where("doc_id = other").groupBy("doc_id").agg(F.count("*").alias("own")), "own_shingles")
    sets = stored(sets.join(light_side(own), "doc_id", "left").where(_few("own", "size"))
                  .withColumn("own", F.coalesce("own", F.lit(0))), "shingle_sets")
    labels = _connect(sets)
    found = (classes.join(labels.withColumnRenamed("node", "rep"), "rep", "left")
             .select("d1", "d2", F.coalesce("component", "rep").alias("class_id")))
    return (prints.join(found, ["d1", "d2"])
            .groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"), F.min(
                F.when(F.col("n_shingles") > 0, F.col("class_id")).otherwise(F.col("doc_id"))).alias("component_id")))


def run_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    return similar_documents(read_table(spark, folder, "documents"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of `docs` without near duplicates: of each group of connected
    documents the one with the smallest doc_id stays, whole and unchanged.

    Rows without a doc_id can't be told apart and all stay.  Rows that share a
    doc_id stay or go together.
    """
    groups = similar_documents(docs.where("doc_id is not null"))
    return docs.join(groups.where("component_id <> doc_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
