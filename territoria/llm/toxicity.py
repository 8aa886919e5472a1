"""Toxicity scores learned from many weak voters.

A voter fires on a text that holds one of its word stems, or many of them.
Some voters carry fixed word lists; others share out stems found in documents
labelled toxic and hardly anywhere else, so that insults of any language count.

No voter is trusted by itself.  A generative label model looks at how often
each combination of voters fires over all documents and estimates how accurate
each one is and which ones repeat each other.  Its posterior labels train a
linear classifier on the votes, and that gives the score.  Both need only the
count of each combination, a bounded table whatever the size of the corpus.

Texts that are null, empty or without any stem get the score of no votes, which
is low.  Labels that are null are ignored; without labels the fixed lists remain.
"""

from __future__ import annotations

import functools
import re
import zlib

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from territoria.llm.tables import held_out, light_side, read_table, stored, without_texts

# Stems of common insults, by kind.
WORD_LISTS = {
    "stupidity": "idiot moron stupid imbecile cretin dumbass dummkopf imbécile idiota estúpid",
    "contempt": "loser pathetic worthless clown disgusting despicable verlierer erbärmlich minable patétic",
    "filth": "scum trash vermin garbage scumbag abschaum ordure basura",
    "profanity": "fuck shit bitch bastard asshole arschloch scheiß connard salope mierda cabrón puta",
    "threat": "strangle slaughter exterminate",
}
LEARNED_VOTERS = 8
STEM_LENGTHS = (4, 5, 6)
# A learned stem is in at least so many toxic texts, with this much evidence and
# this many times the share of the other texts.
LEAST_TEXTS = 3
LEAST_EVIDENCE = 20.0
LEAST_RATIO = 50.0
_WORD = re.compile(r"[^\W\d_]+")

FIXED = {stem: k for k, words in enumerate(WORD_LISTS.values()) for stem in words.split()}
_FIRST_LEARNED = len(WORD_LISTS)
# Pattern voters: stems of two kinds, stems in two places, stems in four places.
_PATTERNS = _FIRST_LEARNED + LEARNED_VOTERS
VOTERS = _PATTERNS + 3


def _stems(text: str) -> set[str]:
    return {w[:n] for w in set(_WORD.findall(text.lower())) for n in STEM_LENGTHS if len(w) >= n}


def learn_stems(labelled: DataFrame) -> list[str]:
    """Stems that mark toxic texts in `labelled` (text, toxic).

    Stems are counted in the texts of both classes.  Every one is kept that is
    far more frequent in toxic texts and whose likelihood ratio leaves no doubt,
    given how many stems there are to choose from.
    """
    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return []

    def count(frames):
        for frame in frames:
            found: tuple[dict[str, int], dict[str, int]] = {}, {}
            for text, label in zip(frame["text"], frame["toxic"]):
                for stem in _stems(text):
                    found[label][stem] = found[label].get(stem, 0) + 1
            for label, texts in enumerate(found):
                if texts:
                    yield pd.DataFrame({"stem": list(texts), "toxic": label, "texts": list(texts.values())})

    def total(label: int) -> Column:
        return F.sum(F.when(F.col("toxic") == label, F.col("texts")).otherwise(0))

    n, m = F.col("n"), F.col("m")
    share = (n + m) / (toxic + clean)
    evidence = 2 * (n * F.log(n / toxic / share) + F.when(m > 0, m * F.log(m / clean / share)).otherwise(0))
    telling = (labelled.where("toxic in (0, 1)").select("text", "toxic")
               .mapInPandas(count, "stem string, toxic int, texts long")
               .groupBy("stem").agg(total(1).alias("n"), total(0).alias("m"))
               .where((n >= LEAST_TEXTS) & (evidence >= LEAST_EVIDENCE) & (n / toxic >= LEAST_RATIO * m / clean)))
    return sorted(r["stem"] for r in telling.select("stem").collect())


@functools.lru_cache(4)
def _automaton(stems: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for stem in stems:
        found.add_word(stem, (len(stem), _FIRST_LEARNED + zlib.crc32(stem[:4].encode()) % LEARNED_VOTERS, stem[:4]))
    for stem, voter in FIXED.items():
        found.add_word(stem, (len(stem), voter, stem[:4]))
    found.make_automaton()
    return found


def count_votes(text: str | None, stems: tuple[str, ...]) -> int:
    """Bit k is set if voter k fires on the text."""
    low, votes, places, kinds = (text or "").lower(), 0, set(), set()
    for end, (length, voter, kind) in _automaton(stems).iter(low):
        start = end - length + 1
        if not start or not low[start - 1].isalpha():
            votes |= 1 << voter
            places.add(start)
            kinds.add(kind)
    patterns = (len(kinds) > 1) | (len(places) > 1) << 1 | (len(places) > 3) << 2
    return votes | patterns << _PATTERNS


def votes(text: Column, stems: list[str]) -> Column:
    fixed = tuple(stems)

    @F.pandas_udf("int")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([count_votes(t, fixed) for t in texts], dtype="int32")

    return run(text)


def label_model(bits: np.ndarray, counts: np.ndarray, known: np.ndarray, rounds: int = 40) -> np.ndarray:
    """Posterior probability of the positive class for each combination of votes.

    Expectation maximisation over how often each voter fires in either class;
    combinations counted on labelled documents keep their label (`known`, else
    NaN).  Voters that agree within a class beyond chance repeat each other, so
    in the end each one's say is divided by one plus its mean correlation with
    the others that fire.
    """
    posterior = np.where(np.isnan(known), np.clip(bits.sum(axis=1) / 6, 0.001, 0.999), known)

    def classes():
        for q in (posterior, 1 - posterior):
            mass = q * counts
            yield (mass @ bits + 0.01) / (mass.sum() + 1), mass

    def update(weight: np.ndarray) -> np.ndarray:
        (yes, yes_mass), (no, no_mass) = classes()
        on, off = np.log(yes / no) * weight, np.log((1 - yes) / (1 - no)) * weight
        logit = np.log((yes_mass.sum() + 1) / (no_mass.sum() + 1)) + bits @ on + (1 - bits) @ off
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))

    for _ in range(rounds):
        posterior = np.where(np.isnan(known), update(np.ones(bits.shape[1])), known)
    related = np.zeros((bits.shape[1], bits.shape[1]))
    for rate, mass in classes():
        centred = bits - rate
        spread = (centred * mass[:, None]).T @ centred / (mass.sum() + 1e-9)
        scale = np.sqrt(np.diag(spread)) + 1e-6
        related += np.clip(spread / np.outer(scale, scale), 0, 1) / 2
    np.fill_diagonal(related, 0)
    return update(1 / (1 + related.mean(axis=1)))


def fit_linear(bits: np.ndarray, target: np.ndarray, counts: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Logistic regression of the posterior labels on the votes (Newton's method);
    the last weight is the constant."""
    x = np.hstack([bits, np.ones((len(bits), 1))])
    share, w = counts / counts.sum(), np.zeros(x.shape[1])
    penalty = np.append(np.full(bits.shape[1], 1e-5), 1e-9)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (share * (p - target)) + penalty * w
        curve = (x * (share * p * (1 - p) + 1e-12)[:, None]).T @ x + np.diag(penalty)
        w -= np.clip(np.linalg.solve(curve, slope), -4, 4)
    return w


class ToxicityModel:
    def __init__(self, stems: list[str], weights: np.ndarray):
        self.stems, self.weights = stems, weights

    def score_votes(self, mask: Column) -> Column:
        """Score from 0 to 1 of a combination of votes."""
        total = F.lit(float(self.weights[-1]))
        for k, w in enumerate(self.weights[:-1]):
            total = total + F.when(F.getbit(mask, F.lit(k)) == 1, float(w)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit_toxicity(votes_cast: DataFrame, labels: DataFrame, stems: list[str]) -> ToxicityModel:
    """The model for `stems`, from the combination of `votes` of every doc_id."""
    counted = (votes_cast.select("doc_id", "votes").join(_known_labels(labels), "doc_id", "left")
               .groupBy("votes", F.when(~held_out(F.col("doc_id")), F.col("toxic")).alias("toxic")).count())
    rows = [(r["votes"], r["count"], r["toxic"]) for r in counted.collect()] + [(0, 1, None)]
    masks, counts, known = (np.array(c, t) for c, t in zip(zip(*rows), (np.int64, np.float64, np.float64)))
    bits = (masks[:, None] >> np.arange(VOTERS) & 1).astype(np.float64)
    return ToxicityModel(stems, fit_linear(bits, label_model(bits, counts, known), counts))


def _known_labels(labels: DataFrame) -> DataFrame:
    return labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))


def training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with a toxicity label, without those held out."""
    return (docs.select("doc_id", "text").where(~held_out(F.col("doc_id")) & F.col("text").isNotNull())
            .join(light_side(stored(_known_labels(labels), "toxicity_labels")), "doc_id").select("text", "toxic"))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of `docs`: doc_id, held_out, score, predicted."""
    stems = learn_stems(training_rows(docs, labels))
    voted = stored(docs.select("doc_id", votes(F.col("text"), stems).alias("votes")), "toxicity_votes")
    model = fit_toxicity(voted, labels, stems)
    return (voted.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         model.score_votes(F.col("votes")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs` that are not toxic, unchanged."""
    stems = learn_stems(training_rows(docs, labels))
    cast = votes(F.col("text"), stems)
    model = fit_toxicity(docs.select("doc_id", cast.alias("votes")), labels, stems)
    return without_texts(docs, model.score_votes(cast) >= 0.5)


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
