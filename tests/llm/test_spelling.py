"""Spelling variants against a comparison of all pairs of words."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from territoria.llm import spelling

SCHEMA = "doc_id long, text string, word string, n int, length int"


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def counted(texts):
    count = Counter()
    for doc_id, text in texts:
        for run in "".join(c if "a" <= c.lower() <= "z" or "À" <= c <= "ÿ" else " " for c in text or "").split():
            word = "".join(c.lower() if c.isascii() else c for c in run)
            drawn = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if drawn % 97 == 0:
                word = word[:drawn % len(word)] + word[drawn % len(word) + 1:]
            count[word] += len(word) >= 5
    return {w: n for w, n in count.items() if n >= 3}


def texts():
    rng, words = random.Random(5), []
    for _ in range(60):
        word = "".join(rng.choice("abcdeéÉ") for _ in range(rng.randrange(4, 12)))
        for n in (40, 15, 6, 3):
            words += [word] * n
            at = rng.randrange(len(word))
            word = rng.choice([word[:at] + word[at + 1:], word[:at] + "c" + word[at:], word[:at] + "e" + word[at + 1:]])
    rng.shuffle(words)
    rows = [(k, " ".join(words[k::50]).title()) for k in range(50)]
    return rows + [(None, None), (50, ""), (51, "1234 5"), (52, "ÀÉÎõü ÀÉÎõü ÀÉÎõü ÀÉÎõû ab" + "c" * 5000), rows[0], rows[0]]


@pytest.mark.parametrize("cell_words, leaf_words", [(4096, 128), (10, 4)])
def test_variants_match_brute_force(spark, monkeypatch, cell_words, leaf_words):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
    monkeypatch.setattr(spelling, "LEAF_WORDS", leaf_words)
    rows = texts()
    n = counted(rows)
    near = {w: [v for v in n if one_edit(v, w)] for w in n}
    form = {}
    for word, others in near.items():
        top = min(others, key=lambda v: (-n[v], v), default=None)
        if top and n[top] >= 2 * n[word]:
            form[word] = top
    want = {}
    for word in n:
        root = word
        while root in form:
            root = form[root]
        want[word] = (form.get(word), root, n[word], len(near[word]), n.get(form.get(word)))
    table = spark.createDataFrame([(*r, "x", 1, 1) for r in rows], SCHEMA)
    got = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(table).collect()}
    assert got == want
    assert len(form) > 50 and any(form.get(f) for f in form.values())


def test_no_words(spark):
    assert not spelling.spelling_variants(spark.createDataFrame([], SCHEMA)).count()
    assert not spelling.spelling_variants(spark.createDataFrame([(1, "too few words", "x", 1, 1)], SCHEMA)).count()


def test_every_word_has_one_cell_and_is_found_from_near_ones():
    rng = np.random.default_rng(1)
    codes = rng.integers(97, 105, size=(3000, 8)).astype(np.uint8)
    counts = spelling.letter_counts(codes)
    cells = spelling.Cells(counts[:500], 30)
    row, home = cells.visits(counts, 0, 0)
    assert len(cells.boxes) > 20 and sorted(row) == list(range(3000))
    changed = codes.copy()
    changed[np.arange(3000), rng.integers(0, 8, 3000)] = 110
    visits = set(zip(*(x.tolist() for x in cells.visits(spelling.letter_counts(changed), 1, 1))))
    assert set(zip(row.tolist(), home.tolist())) <= visits
