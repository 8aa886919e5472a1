"""Groups spelling variants: words that differ by one letter.

A word's letter counts are a point.  Inserting, deleting or replacing one letter
adds at most one letter and takes away at most one, so the points of near words
lie at an L1 distance of at most two.  For each length, a k-d tree over a sample
cuts the points into cells; every word visits the cells of its own length and of
the next one that its change of one letter can reach.  Inside a cell, a tree with
tight boxes leaves few words to compare, and those are verified letter by letter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from territoria.llm.tables import read_table, stored

SHORTEST = 5
FEWEST = 3
# A form must be at least this many times as frequent as the word.
DOMINANCE = 2
# One occurrence in so many loses a letter.
DAMAGED = 97
CELL_WORDS = 4096
# Words of a length from which the cuts between its cells are taken.
SAMPLE = 20_000
LEAF_WORDS = 128
COMPARED = 1 << 22
LETTERS = 26 + 16
LEVELS = 3


def damaged(doc_id: Column, word: Column) -> Column:
    """The word as it stands in the document, or without one letter: a hash of
    both picks the occurrences and the letter."""
    drawn = F.crc32(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"), word).cast("binary"))
    at = (drawn % F.length(word)).cast("int")
    return F.when(drawn % DAMAGED == 0, F.concat(word.substr(F.lit(1), at), word.substr(at + 2, F.length(word)))
                  ).otherwise(word)


def vocabulary(docs: DataFrame) -> DataFrame:
    """Words of at least five letters that occur three times or more: word, n."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit("[a-zÀ-ÿ]+"), F.lit(0))).alias("run"))
    return (runs.select(damaged(F.col("doc_id"), F.col("run")).alias("word")).where(F.length("word") >= SHORTEST)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= FEWEST))


def letters(words: list[str]) -> np.ndarray:
    """Words of one length as rows of letter codes."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """Occurrences of each letter; accented letters share 16 places, which can
    only bring two words closer."""
    place = np.where(codes < 128, codes.astype(np.int64) - ord("a"), 26 + codes % 16)
    cell = place + np.arange(len(codes))[:, None] * LETTERS
    counts = np.bincount(cell.ravel(), minlength=len(codes) * LETTERS).reshape(len(codes), LETTERS)
    return np.minimum(counts, 127).astype(np.int8)


def halves(counts: np.ndarray) -> tuple[int, int] | None:
    """The letter whose counts vary most, and the count from which the upper half starts."""
    spread = counts.var(axis=0, dtype=np.float32)
    letter = int(np.argmax(spread))
    if not spread[letter]:
        return None
    column = counts[:, letter]
    return letter, int(max(np.partition(column, len(column) // 2)[len(column) // 2], column.min() + 1))


def in_reach(counts: np.ndarray, low: np.ndarray, high: np.ndarray, added: int, removed: int) -> np.ndarray:
    """Whether adding and removing so many letters can bring a word into the box."""
    missing = np.maximum(low - counts, 0).sum(axis=1, dtype=np.int32)
    surplus = np.maximum(counts - high, 0).sum(axis=1, dtype=np.int32)
    return (missing <= added) & (surplus <= removed)


class Cells:
    """Cuts the words of one length into cells of similar size."""

    def __init__(self, sample: np.ndarray, cells: float):
        self.boxes: list[tuple[np.ndarray, np.ndarray]] = []
        box = np.zeros(LETTERS, np.int8), np.full(LETTERS, 127, np.int8)
        todo = [(sample, cells, *box)]
        while todo:
            counts, cells, low, high = todo.pop()
            cut = halves(counts) if cells > 1 and len(counts) > 1 else None
            if cut is None:
                self.boxes.append((low, high))
                continue
            letter, start = cut
            upper = counts[:, letter] >= start
            below, above = high.copy(), low.copy()
            below[letter], above[letter] = start - 1, start
            share = cells / len(counts)
            todo += [(counts[~upper], share * (~upper).sum(), low, below), (counts[upper], share * upper.sum(), above, high)]

    def visits(self, counts: np.ndarray, added: int, removed: int) -> tuple[np.ndarray, np.ndarray]:
        """Row and cell of every visit."""
        rows = [np.flatnonzero(in_reach(counts, low, high, added, removed)) for low, high in self.boxes]
        return np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])


ONLY_CELL = Cells(np.zeros((1, LETTERS), np.int8), 1)


def plan_cells(words: DataFrame) -> dict[int, Cells]:
    """Cells of the lengths that need more than one."""
    lengths = {r["length"]: r["count"] for r in words.groupBy("length").count().where(
        F.col("count") > CELL_WORDS).collect()}
    if not lengths:
        return {}
    count = F.create_map(*[F.lit(x) for pair in lengths.items() for x in pair])[F.col("length")]
    sample: dict[int, list[str]] = {}
    for r in words.where(F.pmod(F.xxhash64("word"), count) < SAMPLE).select("length", "word").toLocalIterator():
        sample.setdefault(r["length"], []).append(r["word"])
    return {length: Cells(letter_counts(letters(found)), lengths[length] / CELL_WORDS)
            for length, found in sample.items()}


MEMBER, VISITOR, SHORTER = 0, 1, 2


def _deal(cells: dict[int, Cells]):
    """Send every word to its own cell, and as a visitor to all others in reach."""
    def run(batches):
        for batch in batches:
            word, length = batch.column("word"), batch.column("length").to_numpy()
            parts = [(np.zeros(0, np.int64),) * 4]
            for size in np.unique(length):
                rows = np.flatnonzero(length == size)
                counts = letter_counts(letters(word.take(pa.array(rows)).to_pylist()))
                own, longer = cells.get(size, ONLY_CELL), cells.get(size + 1, ONLY_CELL)
                at, home = own.visits(counts, 0, 0)
                where = np.empty(len(rows), np.int64)
                where[at] = home
                near, cell = own.visits(counts, 1, 1)
                near, cell = near[cell != where[near]], cell[cell != where[near]]
                under, above = longer.visits(counts, 1, 0)
                for row, target, step, kind in ((at, home, 0, MEMBER), (near, cell, 0, VISITOR), (under, above, 1, SHORTER)):
                    parts.append((rows[row], np.full(len(row), size + step), target, np.full(len(row), kind)))
            row, target, cell, kind = (np.concatenate(x) for x in zip(*parts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(target.astype(np.int32)), pa.array(cell.astype(np.int32)), pa.array(kind.astype(np.int32)),
                 word.take(pa.array(row)), batch.column("n").take(pa.array(row))], ["length", "cell", "kind", "word", "n"])
    return run


def one_letter_apart(codes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Per row, whether two words differ by one replaced letter or, where `codes`
    is one letter shorter, by one inserted letter."""
    if codes.shape[1] == others.shape[1]:
        return (codes != others).sum(axis=1) == 1
    before = np.logical_and.accumulate(codes == others[:, :-1], axis=1).sum(axis=1)
    after = np.logical_and.accumulate((codes == others[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return before + after >= codes.shape[1]


def near_words(members: np.ndarray, asking: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of `asking` and `members` that are one letter apart: all of one
    length, `asking` of the same or one letter less."""
    tree, queries = letter_counts(members), letter_counts(asking)
    removed = 1 if members.shape[1] == asking.shape[1] else 0
    found = [(np.zeros(0, np.int64),) * 2]
    todo = [(np.arange(len(members)), np.arange(len(asking)))]
    while todo:
        rows, visitors = todo.pop()
        inside = tree[rows]
        visitors = visitors[in_reach(queries[visitors], inside.min(axis=0), inside.max(axis=0), 1, removed)]
        if not len(visitors):
            continue
        cut = halves(inside) if len(rows) > LEAF_WORDS else None
        if cut is not None:
            upper = inside[:, cut[0]] >= cut[1]
            todo += [(rows[~upper], visitors), (rows[upper], visitors)]
            continue
        steps = _steps(inside)
        for some in np.array_split(visitors, -(-len(visitors) * len(rows) // COMPARED)):
            own = _steps(queries[some])
            apart = own.sum(axis=1)[:, None] + steps.sum(axis=1) - 2 * (own @ steps.T)
            a, b = np.nonzero(apart <= 1 + removed)
            real = one_letter_apart(asking[some[a]], members[rows[b]])
            found.append((some[a[real]], rows[b[real]]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _steps(counts: np.ndarray) -> np.ndarray:
    """One column per letter and count up to `LEVELS`: the L1 distance as a matrix product."""
    return np.concatenate([counts >= level for level in range(1, LEVELS + 1)], axis=1).astype(np.float32)


def _best(word: np.ndarray, near: np.ndarray, n: np.ndarray) -> pa.Table:
    """Per word, how many near words there are and the most frequent of them."""
    order = np.lexsort((near, -n, word))
    word, near, n = word[order], near[order], n[order]
    first = np.flatnonzero(np.append(True, word[1:] != word[:-1])) if len(word) else np.zeros(0, np.int64)
    return pa.table({"word": _text(word[first]), "near": _text(near[first]), "near_n": pa.array(n[first], pa.int64()),
                     "n_near": pa.array(np.diff(np.append(first, len(word))), pa.int64())})


def _text(words: np.ndarray) -> pa.Array:
    return pa.array([w.decode("latin-1") for w in words.tolist()], pa.string())


def _search(cell: pa.Table) -> pa.Table:
    kind, n = cell.column("kind").to_numpy(), cell.column("n").to_numpy()
    words = np.array([w.encode("latin-1") for w in cell.column("word").to_pylist()])
    member = np.flatnonzero(kind == MEMBER)
    parts = [_best(words[:0], words[:0], n[:0])]
    if len(member):
        codes = letters(cell.column("word").take(pa.array(member)).to_pylist())
        for chosen in (kind != SHORTER, kind == SHORTER):
            asking = np.flatnonzero(chosen)
            if not len(asking):
                continue
            a, b = near_words(codes, letters(cell.column("word").take(pa.array(asking)).to_pylist()))
            a, b = asking[a], member[b]
            parts.append(_best(words[a], words[b], n[b]))
            if kind[asking[0]] == SHORTER:
                parts.append(_best(words[b], words[a], n[a]))
    return pa.concat_tables(parts)


def near_counts(words: DataFrame) -> DataFrame:
    """Per word with near words: n_near, and the most frequent one with its count
    (near, near_n), the first in code-point order of several."""
    words = words.withColumn("length", F.length("word"))
    found = (words.mapInArrow(_deal(plan_cells(words)), "length int, cell int, kind int, word string, n long")
             .groupBy("length", "cell").applyInArrow(_search, "word string, near string, near_n long, n_near long"))
    top = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("top")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), top).select(
        "word", "n_near", F.col("top.near").alias("near"), (-F.col("top.order")).alias("near_n"))


def follow(links: DataFrame) -> DataFrame:
    """The end of every chain of `links` (word, next): word, root.  Each pass
    doubles the steps taken."""
    ends = stored(links.select("word", F.col("next").alias("root")), "word_roots")
    while True:
        onward = ends.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ends = stored(ends.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word_roots")
        if not ends.where("moved").head(1):
            return ends.select("word", "root")
        ends = ends.drop("moved")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every word of `docs` (doc_id, text) with the frequent word it is probably a
    variant of: word, form, root, n, n_near, form_n.

    Words are runs of letters, with only A-Z lower-cased; null and empty texts
    have none.  A null doc_id counts as an empty one, and repeated rows count each
    time.  `form` is the most frequent word one letter apart, if at least twice as
    frequent (else null), the first in code-point order of several; `root` is
    where following the forms ends.
    """
    words = stored(vocabulary(docs), "vocabulary")
    near = words.join(near_counts(words), "word", "left")
    kept = F.col("near_n") >= DOMINANCE * F.col("n")
    forms = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(kept, F.col("near")).alias("form"),
                               F.when(kept, F.col("near_n")).alias("form_n")), "word_forms")
    roots = follow(forms.where("form is not null").select("word", F.col("form").alias("next")))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def run_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    return spelling_variants(read_table(spark, folder, "documents"))
