"""Language of a text, by the nearest of several centroids per language.

A text becomes a vector of hashed letter bigrams and trigrams, weighted by
TF-IDF and normalised.  Document frequencies are counted over all documents
that may be learned from; the centroids of a language are clusters of a bounded
sample of its documents.  A text takes the language of the centroid with the
largest cosine, and is rejected if even that one is much further away than
nearly all texts of that language are.

Null texts and texts without a letter are `und` with score 0, and rejected.
Texts too short for an n-gram say nothing about their language: they have score
0, are not rejected and, like documents without a language, not learned from.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from territoria.llm.tables import held_out, read_table, text_slices, without_texts

FEATURES = 1 << 12
CENTROIDS = 3
# Documents of each language that its centroids are fitted on.
SAMPLE = 400
# Share of a language's texts that may lie further away than its usual distance,
# and the part of that cosine below which a text is rejected.
OUTLIERS = 0.01
REJECT_BELOW = 0.5
# Bytes of text at a time; their n-grams take some fifty times as much memory.
SLICE_BYTES = 1 << 18

# Bytes of letters as lower case; everything else in ASCII is one separator.
_LETTER = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256)], np.uint32)


def gram_counts(texts: pa.Array) -> np.ndarray:
    """Number of times each hashed letter n-gram occurs in each text."""
    ends = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1 + texts.offset)[texts.offset:]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    letter = np.concatenate([_LETTER[data], np.full(2, 32, np.uint32)])
    pair = letter[:-2] * np.uint32(256) + letter[1:-1]
    triple = pair * np.uint32(256) + letter[2:]
    shift = np.uint32(32 - FEATURES.bit_length() + 1)
    grams = np.stack([pair * np.uint32(2654435769) >> shift, triple * np.uint32(2246822519) >> shift])
    gap = letter[:-2] == 32
    grams[:, gap & (letter[1:-1] == 32)] = FEATURES
    counts = np.zeros((len(texts), FEATURES), np.float32)
    for k, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
        # The last n-gram that lies within the text starts before its end.
        counts[k] = np.bincount(grams[:, a:max(a, b - 2)].ravel(), minlength=FEATURES + 1)[:FEATURES]
    return counts


def _has_grams(text: Column) -> Column:
    """Whether `gram_counts` finds anything: a letter that is not the last of three or more bytes."""
    return (F.octet_length(text) > 2) & text.rlike(r"(?s)[A-Za-z].|[^\x00-\x7F]")


def _normalised(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def gram_vectors(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    return _normalised(np.log1p(gram_counts(texts)) * idf)


def _inverse_frequencies(texts: DataFrame) -> np.ndarray:
    def run(batches):
        seen, total = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for _, part in text_slices(batch.column(0), SLICE_BYTES):
                seen += (gram_counts(part) > 0).sum(axis=0)
                total += len(part)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, FEATURES)), pa.array(np.append(total, seen))],
                                         ["feature", "texts"])

    rows = texts.mapInArrow(run, "feature long, texts long").groupBy("feature").agg(F.sum("texts").alias("n")).collect()
    counts = np.zeros(FEATURES + 1)
    for r in rows:
        counts[r["feature"]] = r["n"]
    return np.log((1 + counts[-1]) / (1 + counts[:-1])).astype(np.float32) + np.float32(0.05)


def cluster_centres(vectors: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means; each further centre starts at the vector least like the others."""
    centres = _normalised(vectors.mean(axis=0, keepdims=True))
    while len(centres) < min(count, len(vectors)):
        centres = np.vstack([centres, vectors[np.argmin((vectors @ centres.T).max(axis=1))]])
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        centres = _normalised(np.stack([vectors[nearest == k].mean(axis=0) if (nearest == k).any() else centres[k]
                                        for k in range(len(centres))]))
    return centres


class LanguageModel:
    def __init__(self, idf: np.ndarray, languages: list[str], centres: np.ndarray, least: np.ndarray):
        self.idf, self.languages, self.centres, self.least = idf, languages, centres, least

    def predict(self, text: Column) -> Column:
        """A struct of lang_pred, score (the cosine) and rejected."""
        model = self

        @F.pandas_udf("lang_pred string, score double, rejected boolean")
        def run(texts: pd.Series) -> pd.DataFrame:
            best, score, judged = [], [], []
            for _, part in text_slices(pa.array(texts, pa.string(), from_pandas=True), SLICE_BYTES):
                vectors = gram_vectors(part, model.idf)
                cosines = vectors @ model.centres.T
                judged.append(vectors.any(axis=1))
                best.append(np.argmax(cosines, axis=1))
                score.append(cosines.max(axis=1))
            best, score = np.concatenate(best or [[]]).astype(int), np.concatenate(score or [[]]).astype(float)
            return pd.DataFrame({"lang_pred": np.array(model.languages, object)[best],
                                 "score": np.clip(score, 0, 1), "rejected": (score < model.least[best]) & np.concatenate(judged or [[]]).astype(bool)})

        unknown = F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
        if not self.languages:
            return unknown
        return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), run(text)).otherwise(unknown)


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Learn from the texts and languages of `docs` (doc_id, text, lang) not held out."""
    known = (docs.select("doc_id", "text", "lang")
             .where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
                    & _has_grams(F.col("text"))))
    idf = _inverse_frequencies(known.select("text"))

    def first_of_each(rows: DataFrame) -> DataFrame:
        order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
        return rows.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= SAMPLE).drop("nth")

    # Chosen by id first, so that only the sample's texts are sorted and moved.
    ids = first_of_each(known.select("lang", "doc_id"))
    chosen = first_of_each(known.join(F.broadcast(ids), ["lang", "doc_id"], "left_semi"))

    def centres(group: pa.Table) -> pa.Table:
        vectors = np.concatenate([gram_vectors(t, idf) for _, t in text_slices(group.column("text"), SLICE_BYTES)])
        found = cluster_centres(vectors, CENTROIDS)
        least = float(np.quantile((vectors @ found.T).max(axis=1), OUTLIERS))
        return pa.table({"lang": [group.column("lang")[0].as_py()] * len(found),
                         "centre": pa.array(list(found.astype(np.float32)), pa.list_(pa.float32())),
                         "least": [least * REJECT_BELOW] * len(found)})

    rows = (chosen.select("lang", "text").groupBy("lang")
            .applyInArrow(centres, "lang string, centre array<float>, least double").orderBy("lang").collect())
    return LanguageModel(idf, [r["lang"] for r in rows], np.array([r["centre"] for r in rows], np.float32),
                         np.array([r["least"] for r in rows]))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Per row of `docs`: doc_id, held_out, lang_pred, score, rejected."""
    found = fit_languages(docs).predict(F.col("text"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", "found.*"))


def drop_unknown_languages(docs: DataFrame) -> DataFrame:
    """The rows of `docs` written in a known language, unchanged."""
    return without_texts(docs, fit_languages(docs).predict(F.col("text"))["rejected"])


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    return identify_languages(read_table(spark, folder, "documents"))
