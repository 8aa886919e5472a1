"""Corpus operators against brute force, exact round trips and held-out labels.
All texts, labels and credentials here are made up for the tests."""

import itertools
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from territoria.llm import (language_id, ngram_join, packing, piece_model, secret_scan, sharding, token_store, tokens,
                            toxicity)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, length int"
BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [None, "", " ", "one", "  two  spaces \n and\t more ", "é ü 日本 😀", "a", "a", "x " * 4000]


def documents(spark, texts, lang="en"):
    """Rows with further columns whose names the operators also use."""
    return spark.createDataFrame([(k, t, lang, "s", len(t or ""), 0.5, 1) for k, t in enumerate(texts)], DOCS)


def words(rng, n):
    return [f"w{rng.randrange(100_000)}" for _ in range(n)]


def test_parity_bits_never_differ_more_than_the_sets():
    rng = np.random.default_rng(3)
    for size in (0, 1, 5, 60, 900):
        base = rng.integers(0, 2 ** 63, size + 40).astype(np.uint64)
        a, b = base[:size], base[size // 5:size + size // 7]
        differing = sum(int(x).bit_count() for x in ngram_join.parity_bits(a) ^ ngram_join.parity_bits(b))
        assert differing <= len(np.setxor1d(a, b))


def test_similar_documents_match_brute_force(spark):
    rng, texts = random.Random(1), list(ODD)
    for size in (6, 12, 40, 90, 200, 400):
        base = words(rng, size)
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(1 + size // 20)):
                copy[rng.randrange(size)] = "edit" + str(rng.randrange(10 ** 6))
            texts.append(" ".join(copy[:size - rng.randrange(1 + size // 10)]))
    rng.shuffle(texts)
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b in range(a):
                if x and 100 * len(x & sets[b]) >= 80 * len(x | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
        if all(label[label[k]] == label[k] for k in range(len(label))):
            break
    rows = ngram_join.similar_documents(documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {
        k: (len(s), label[k]) for k, s in enumerate(sets)}
    assert len(set(label)) < len(texts) - 20


def test_sets_around_a_large_group_are_not_compared_with_its_members(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2 ** 62, 396).astype(np.uint64)
    rows, entries = [], []
    for k in range(60):
        own = 0 if k < 40 else 30 if k < 42 else 60
        tokens = np.concatenate([base[own:], rng.integers(0, 2 ** 62, own).astype(np.uint64)])
        parity = ngram_join.parity_bits(tokens).view(np.int64).tolist()
        rows.append((k, tokens.view(np.int64).tolist(), parity, len(tokens), own))
        entries += [(entry, k, max(0, k - 39), 0, 0) for entry in range(3)]
    sets = spark.createDataFrame(rows, "doc_id long, shingles array<long>, parity array<long>, size int, own long")
    members = spark.createDataFrame(entries, "entry long, doc_id long, component long, main long, head long")
    pairs = {(r.head, r.doc_id) for r in ngram_join._unconnected_pairs(members, sets).collect()}
    assert pairs == {(a, b) for b in (40, 41) for a in range(b)}


def test_short_near_copies_all_link(spark):
    rng, texts = random.Random(8), []
    for k in range(6000):
        base = words(rng, 8 + k % 2 * rng.randrange(4))
        texts += [" ".join(base), " ".join(base + ["more"])]
    rows = ngram_join.similar_documents(documents(spark, texts)).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == {k: k - k % 2 for k in range(len(texts))}


def test_similar_sets_share_an_index_entry_however_their_hashes_fall():
    rng = np.random.default_rng(9)
    for size in (1, 4, 5, 7, 8, 12, 20, 40, 90):
        for _ in range(200):
            low = rng.choice(rng.integers(0, 1 << 32, rng.integers(1, 6), np.uint64), size + size // 4)
            larger = low | rng.integers(0, 1 << 32, len(low), np.uint64) << np.uint64(32)
            a, b = (ngram_join.index_entries(np.sort(s))[0] for s in (larger[:size], larger))
            assert np.intersect1d(a, b).size


def test_encoder_agrees_with_the_library():
    rng = random.Random(2)
    texts = ["".join(rng.choice("ab é'sl7.,\n\t  ") for _ in range(rng.randrange(60))) for _ in range(2000)]
    texts += [t for t in ODD if t is not None] + ["x  y", "<|endoftext|> z"]
    ids, ends = tokens.TextEncoder(BYTE_BPE).encode(pa.array(texts, pa.large_string()))
    library = Tokenizer.from_file(BYTE_BPE)
    library.encode_special_tokens = True
    want = [c.ids for c in library.encode_batch(texts, add_special_tokens=False)]
    assert [run.tolist() for run in np.split(ids, ends[:-1])] == want


def test_piece_model_agrees_with_sentencepiece(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert piece_model.differing_texts(path, [t for t in ODD if t is not None] + ["▁ a ▁b", " lead"]) == []
    got = piece_model.encode_pieces(documents(spark, ODD), path).collect()
    assert {r["doc_id"]: r["decoded"] for r in got} == {k: t or "" for k, t in enumerate(ODD)}


def test_compression_round_trip_and_random_access():
    rng = np.random.default_rng(3)
    for ids in (np.zeros(0, np.uint32), np.full(999, 7, np.uint32), rng.integers(0, 5, 5000).astype(np.uint32)):
        packed = token_store.compress(ids)
        assert (token_store.expand(*packed) == ids).all()
        assert len(ids) < 900 or len(packed[0]) <= len(ids) / 2
        for start in range(0, len(ids) - 50, 333):
            assert (token_store.expand(*packed, start, start + 41) == ids[start:start + 41]).all()


def test_store_and_packing_hold_all_ids(spark, tmp_path):
    docs, library = documents(spark, ODD), Tokenizer.from_file(BYTE_BPE)
    want = {k: library.encode(t or "", add_special_tokens=False).ids + [0] for k, t in enumerate(ODD)}
    token_store.write_store(docs, str(tmp_path / "store"), BYTE_BPE)
    before = 0
    for r in token_store.read_store(spark, str(tmp_path / "store")).orderBy("doc_id").collect():
        assert (r["start"], np.frombuffer(r["ids"], np.uint32).tolist()) == (before, want[r["doc_id"]])
        before += len(want[r["doc_id"]])
    sequences = {}
    for r in packing.pack_documents(docs, BYTE_BPE).collect():
        ids = np.frombuffer(r["ids"], np.uint32).tolist()
        assert ids == want[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert sum(n for s in sequences.values() for _, n in s) == before
    for pieces in sequences.values():
        assert [o for o, _ in sorted(pieces)] == [sum(n for p, n in pieces if p < o) for o, _ in sorted(pieces)]
    assert len(sequences) == -(-before // packing.SEQUENCE_LENGTH)


def test_fullest_fill_is_optimal():
    rng = random.Random(4)
    for _ in range(200):
        counts, room = {rng.randrange(1, 30): rng.randrange(1, 4) for _ in range(5)}, rng.randrange(60)
        sums = {0}
        for length, n in counts.items():
            sums = {s + k * length for s in sums for k in range(n + 1)}
        chosen = packing.fullest_fill(counts, room)
        assert sum(chosen) == max(s for s in sums if s <= room)
        assert all(chosen.count(k) <= counts[k] for k in set(chosen))


def test_secrets_are_found_and_replaced(spark):
    texts = ODD + ['😀 Password = "abc123def" ok', "token:abc", "AKIA" + "Z9" * 10 + " " + "0af" * 9, "api_key=" + "f0" * 13]
    docs = documents(spark, texts)
    found = secret_scan.find_secrets(docs.drop("length")).select("doc_id", secret_scan.span_text("base_spans").alias("s"))
    got = {r["doc_id"]: r["s"] for r in found.collect() if r["s"]}
    n = len(ODD)
    assert got == {n: "assign:2:23", n + 2: "access:0:24,hex:25:52", n + 3: "assign:0:34,hex:8:34"}
    clean = {r["doc_id"]: r["text"] for r in secret_scan.redact_secrets(docs).collect()}
    assert clean == dict(enumerate(ODD)) | {n: '😀 [secret]" ok', n + 1: "token:abc", n + 2: "[secret] [secret]",
                                           n + 3: "[secret]"}


def test_copies_do_not_use_up_the_training_sample(spark, monkeypatch):
    monkeypatch.setattr(secret_scan, "SAMPLE", 30)
    names = ["reader" + a + b + "counter" for a in "abcde" for b in "abcdef"]
    docs = documents(spark, [f"{n} " * 50 + f"AKIA{k:016d} " * 50 for k, n in enumerate(names)])
    rows = [(r["string"], r["secret"]) for r in secret_scan.labelled_samples(docs).collect()]
    assert sorted(rows) == sorted([(n, False) for n in names] + [(f"AKIA{k:016d}", True) for k in range(30)])


def test_markov_models_tell_random_strings_from_words(spark):
    rng = random.Random(5)
    key = lambda: "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(32))
    name = lambda: "".join(rng.choice(["time", "value", "count", "reader", "table", "index"]) for _ in range(6))
    samples = [(key(), True) for _ in range(800)] + [(name(), False) for _ in range(800)]
    ratios = secret_scan.fit_ratios(spark.createDataFrame(samples, "string string, secret boolean"))
    docs = documents(spark, [f"see {key()} now" for _ in range(40)] + [f"see {name()} now" for _ in range(40)])
    hits = {r["doc_id"] for r in secret_scan.find_secrets(docs, ratios).where(F.size("all_spans") > 0).collect()}
    assert len(hits & set(range(40))) >= 38 and not hits & set(range(40, 80))


def test_shards_are_balanced_and_gapless(spark):
    rng = random.Random(6)
    texts = ODD + ["copy"] * 900 + [" ".join(words(rng, rng.randrange(1, 60))) for _ in range(3000)]
    rows = sharding.assign_shards(documents(spark, texts), 4).collect()
    assert {r["doc_id"]: r["size"] for r in rows} == {k: len((t or "").encode()) + 1 for k, t in enumerate(texts)}
    shards = {s: [r for r in rows if r["shard"] == s] for s in range(4)}
    sizes = [sum(r["size"] for r in s) for s in shards.values()]
    assert max(sizes) < 1.05 * min(sizes)
    assert all(sorted(r["slot"] for r in s) == list(range(len(s))) for s in shards.values())


def test_every_telling_stem_is_learned(spark):
    insults = ["".join(c) for c in itertools.islice(itertools.product("bdgkmoruvz", repeat=4), 6000)]
    rows = [("plain words " + " ".join(insults), 1)] * 20 + [("plain words only", 0)] * 200
    assert toxicity.learn_stems(spark.createDataFrame(rows, "text string, toxic int")) == insults


def test_toxicity_and_language_on_held_out_documents(spark):
    rng, texts, langs, toxic = random.Random(7), [], [], []
    speech = {"en": "the and ing that with shou", "fr": "eau les ment que oux tion", "de": "sch und ung keit ein ber"}
    for k in range(900):
        lang, bad = rng.choice(sorted(speech)), k % 6 == 0
        text = ["".join(rng.choices(speech[lang].split(), k=2)) for _ in range(40)]
        for _ in range(5 * bad):
            text[rng.randrange(40)] = rng.choice(["idiots", "grolvak" + rng.choice("xyz"), "worthless"])
        texts.append(" ".join(text)), langs.append(lang), toxic.append(int(bad))
    rows = [(k, *r) for k, r in enumerate(zip(texts, langs))] + [(900, None, None), (901, "", "en"), (902, "12 !", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame(list(enumerate(toxic)) + [(901, None)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, labels).collect()}
    assert all(r["held_out"] == (zlib.crc32(str(k).encode()) % 5 == 0) for k, r in scores.items())
    assert np.mean([scores[k]["predicted"] == t for k, t in enumerate(toxic) if scores[k]["held_out"]]) > 0.95
    assert not any(scores[k]["predicted"] for k in (900, 901, 902))
    found = {r["doc_id"]: r for r in language_id.identify_languages(docs).collect()}
    assert np.mean([found[k]["lang_pred"] == v for k, v in enumerate(langs) if found[k]["held_out"]]) > 0.97
    assert [found[k]["lang_pred"] for k in (900, 901, 902)] == ["und"] * 3


def test_texts_without_ngrams_do_not_keep_unknown_languages(spark):
    rng = random.Random(10)
    speech = lambda parts: " ".join("".join(rng.choices(parts.split(), k=2)) for _ in range(30))
    texts = ["OK"] * 60 + [speech("the and ing that with shou") for _ in range(200)]
    model = language_id.fit_languages(documents(spark, texts))
    odd = ["", "a", "ab", "é", "1é", " 1a", "  a", "a 1", " ab", "日", "12 !"]
    rows = spark.createDataFrame([(t,) for t in [speech("привет мир как дела"), *texts[-50:], *odd]], "text string")
    got = rows.select("text", model.predict(F.col("text"))["rejected"].alias("rejected"),
                      language_id._has_grams(F.col("text")).alias("grams")).collect()
    assert [r["rejected"] for r in got[:51]] == [True] + [False] * 50
    found = language_id.gram_counts(pa.array([r["text"] for r in got], pa.large_string())).any(axis=1)
    assert [r["grams"] for r in got] == found.tolist()


@pytest.mark.parametrize("texts", [[], ODD])
def test_every_stage_takes_empty_and_odd_tables(spark, tmp_path, texts):
    docs = documents(spark, texts)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns, name
    # Texts without a letter and the second copy go; the long text fills two pieces.
    kept = [(r["doc_id"], r["piece"]) for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert sorted(kept) == ([(3, 0), (4, 0), (5, 0), (6, 0), (8, 0), (8, 1)] if texts else [])
    assert sharding.assign_shards(docs).count() == len(texts)
