"""What the corpus operators must not lose or change.  All texts are made up."""

import re
import time

import numpy as np
from pyspark.sql import functions as F

from territoria.llm import curve_search, language_id, ngram_join, secret_scan, toxicity

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, base_spans string, all_spans string, "
          "votes string, found string")
TEXT = "these are plain words that say nothing much about anything at all but are long enough"

OTHER = "nobody has seen the old garden behind the house since the family moved to another town in spring"


def rows(*texts):
    return [(k, t, "en", "s", len(t or ""), "b", "a", "v", "f") for k, t in texts]


def test_filters_keep_all_columns_and_rows_without_an_id(spark):
    docs = spark.createDataFrame(rows((1, TEXT), (2, TEXT), (None, TEXT), (None, "another text of five words"), (3, OTHER)), SCHEMA)
    kept = ngram_join.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == sorted(
        [(1, TEXT), (0, TEXT), (0, "another text of five words"), (3, OTHER)])
    labels = spark.createDataFrame([(1, 0, 0)], "doc_id long, quality int, toxic int")
    plain = docs.where(F.col("text") == TEXT)
    for left in (language_id.drop_unknown_languages(plain), toxicity.drop_toxic(plain, labels)):
        assert left.columns == docs.columns and left.where("votes = 'v' and found = 'f'").count() == 3


def test_redaction_changes_the_text_only(spark):
    docs = spark.createDataFrame(rows((1, "password: hunter22 and more"), (2, None), (None, "nothing here")), SCHEMA)
    clean = {r["doc_id"]: r for r in secret_scan.redact_secrets(docs).collect()}
    assert clean[1]["text"] == "[secret] and more" and clean[1]["n_chars"] == len(clean[1]["text"])
    assert all((r["base_spans"], r["all_spans"], r["votes"]) == ("b", "a", "v") for r in clean.values())


def test_a_long_key_takes_linear_time(spark):
    rng = np.random.default_rng(3)
    key = "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+"), 1_000_000))
    docs = spark.createDataFrame([(1, f"image {key} end")], "doc_id long, text string")
    ratios = [1.0] * secret_scan._CHARS ** 2
    started = time.time()
    spans = secret_scan.find_secrets(docs, ratios).select("all_spans").first()[0]
    assert time.time() - started < 60
    assert (spans[-1]["start"], spans[-1]["end"]) == (6, 6 + len(key))


def test_base_patterns_match_python(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text")
    assign = re.compile(r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]"""
                        r"""|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for r in docs.withColumn("found", secret_scan.span_text(secret_scan.pattern_spans(F.coalesce("text", F.lit(""))))).collect():
        spans = [(m.start(), 0, "assign", m.end(1)) for m in assign.finditer(r["text"] or "") if m.end(1) - m.start(1) >= 6]
        spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", r["text"] or "") if m.end() - m.start() >= 20]
        spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", r["text"] or "") if m.end() - m.start() >= 24]
        assert r["found"] == ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))


def test_equal_directions_tie_by_id(spark):
    rng = np.random.default_rng(4)
    way = rng.normal(size=24)
    vectors = [(k, (way * rng.uniform(0.1, 9)).tolist()) for k in range(40)] + [(k, rng.normal(size=24).tolist()) for k in range(40, 90)]
    found = curve_search.nearest_by_cosine(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"))
    assert [r["vec_id"] for r in found.where("query_id = 0").orderBy("rank").collect()] == [1, 2, 3, 4, 5]
