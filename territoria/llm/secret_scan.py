"""Finds secrets in texts, with SQL expressions only.

Three patterns find assignments to names like `password`, access keys and long
hexadecimal strings.  Two Markov models of neighbouring characters, one of
random strings and one of ordinary identifiers, then judge every other long
run of key characters: it is reported as `random` if the first model explains
it much better.  Both models are trained on labelled samples: strings that the
patterns found, and long words of the same documents.

Positions count code points; null texts count as empty.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from territoria.llm.tables import free_name, read_table

KINDS = ("assign", "access", "hex", "random")
ASSIGN = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"(AKIA[A-Z0-9]{16,})"
HEX = r"([0-9a-f]{24,})"
# Runs that the models judge, and the words they learn ordinary identifiers from.
KEY_RUN = r"([A-Za-z0-9+/_=-]{20,})"
LONG_WORD = r"([A-Za-z][A-Za-z0-9_]{11,})"
# Labelled strings of each kind that the models are trained on.
SAMPLE = 20_000
# Least mean log-likelihood ratio of a pair of neighbouring characters.
LEAST_RATIO = 1.0

_SPANS = "array<struct<start:int,kind:int,end:int>>"
_FIRST, _CHARS = 32, 95


def _spans(text: Column, pattern: str, kind: int, value_group: int = 1, least: int = 1) -> Column:
    """Matches of `pattern` whose group `value_group` has at least `least` characters.

    The pieces between the matches tell where each one starts."""
    found = F.zip_with(
        F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern),
                   lambda match, gap: F.struct(F.length(gap).alias("gap"), F.length(match).alias("size"))),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)),
        lambda place, value: F.struct(place["gap"].alias("gap"), place["size"].alias("size"),
                                      F.length(value).alias("value")))

    def step(state: Column, match: Column) -> Column:
        start = state["at"] + match["gap"]
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), (start + match["size"]).alias("end")))
        return F.struct((start + F.coalesce(match["size"], F.lit(0))).alias("at"),
                        F.when(match["value"] >= least, F.concat(state["spans"], span)).otherwise(state["spans"])
                        .alias("spans"))

    none = F.array().cast(_SPANS)
    placed = F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])
    return F.when(text.rlike(pattern), placed).otherwise(none)


def pattern_spans(text: Column) -> Column:
    """Spans of the three patterns, by start and then by kind."""
    return F.array_sort(F.concat(_spans(text, ASSIGN, 0, 2, 6), _spans(text, ACCESS, 1), _spans(text, HEX, 2)))


def labelled_samples(docs: DataFrame) -> DataFrame:
    """Strings from `docs` with `secret` true (values the patterns find) or false
    (long words without a digit or a second capital): a bounded number of different
    strings of each, however often they occur."""
    text = F.col("text")
    values = F.concat(*[F.when(text.rlike(p), F.regexp_extract_all(text, F.lit(p), F.lit(g))).otherwise(F.array())
                        for p, g in ((ASSIGN, 2), (ACCESS, 1), (HEX, 1))])
    secrets = docs.select(F.explode(values).alias("string")).where(F.length("string") >= 16)
    words = (docs.select(F.explode(F.regexp_extract_all(text, F.lit(LONG_WORD), F.lit(1))).alias("string"))
             .where(~F.col("string").rlike("[0-9]|.[A-Z].*[a-z]")))

    def some(rows: DataFrame, secret: bool) -> DataFrame:
        return (rows.distinct().orderBy(F.xxhash64("string"), "string").limit(SAMPLE)
                .select("string", F.lit(secret).alias("secret")))
    return some(secrets, True).unionByName(some(words, False))


def fit_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random against ordinary, of each pair of neighbouring
    printable characters; all zero unless `samples` has strings of both kinds."""
    pairs = (samples.select("secret", "string", F.explode(F.sequence(F.lit(1), F.length("string") - 1)).alias("k"))
             .select("secret", F.ascii(F.substring("string", F.col("k"), F.lit(1))).alias("a"),
                     F.ascii(F.substring("string", F.col("k") + 1, F.lit(1))).alias("b"))
             .groupBy("a", "b").agg(F.count_if("secret").alias("random"), F.count_if(~F.col("secret")).alias("ordinary"))
             .where(F.col("a").between(_FIRST, 126) & F.col("b").between(_FIRST, 126)))
    counts = {(r["a"], r["b"]): (r["random"], r["ordinary"]) for r in pairs.collect()}
    chars = range(_FIRST, _FIRST + _CHARS)
    models = []
    for k in (0, 1):
        table = [[counts.get((a, b), (0, 0))[k] for b in chars] for a in chars]
        total = sum(map(sum, table))
        if not total:
            return [0.0] * _CHARS ** 2
        # Rare pairs fall back on how frequent their second character is at all.
        common = [(sum(column) + 0.5) / (total + _CHARS / 2) for column in zip(*table)]
        models.append([math.log((n + 8 * share) / (sum(row) + 8)) for row in table for n, share in zip(row, common)])
    return [random - ordinary for random, ordinary in zip(*models)]


def _random_spans(text: Column, ratios: list[float], known: Column) -> Column:
    """Key runs outside the `known` spans that look random by the mean ratio."""
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")

    def looks_random(span: Column) -> Column:
        pairs = span["end"] - span["start"] - 1
        run = F.split(F.substring(text, span["start"] + 1, pairs + 1), "")

        def mean_ratio(codes: Column) -> Column:
            each = F.zip_with(F.slice(codes, F.lit(1), pairs), F.slice(codes, F.lit(2), pairs),
                              lambda a, b: F.get(table, a * _CHARS + b))
            return F.aggregate(each, F.lit(0.0), lambda sum_, ratio: sum_ + ratio) / pairs
        # The run is cut into characters once, as the one element that is transformed.
        codes = F.array(F.transform(run, lambda c: F.ascii(c) - _FIRST))
        return F.get(F.transform(codes, mean_ratio), F.lit(0)) >= LEAST_RATIO

    free = F.filter(_spans(text, KEY_RUN, 3),
                    lambda s: ~F.exists(known, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return F.filter(free, looks_random)


def find_secrets(docs: DataFrame, ratios: list[float] | None = None) -> DataFrame:
    """`docs` with two more columns: `base_spans`, found by the patterns, and
    `all_spans`, with those of the models; each span has start, kind (a number
    in `KINDS`) and end.  The models are trained on `docs` unless given."""
    ratios = fit_ratios(labelled_samples(docs)) if ratios is None else ratios
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.withColumn("base_spans", pattern_spans(text))
    return found.withColumn("all_spans", F.array_sort(
        F.concat("base_spans", _random_spans(text, ratios, F.col("base_spans")))))


def span_text(spans: str) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The rows of `docs` with every secret in `text` replaced by `mark`; n_chars
    follows, and all other columns stay as they are."""
    text = F.col("text")
    aside = {c: free_name(docs, c) for c in docs.columns if c.lower() in ("base_spans", "all_spans")}
    columns, types, docs = docs.columns, docs.schema, docs.withColumnsRenamed(aside)

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["end"] > state["at"], F.concat(state["done"], gap, F.lit(mark)))
                        .otherwise(state["done"]).alias("done"))

    clean = F.aggregate("all_spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("done")), step,
                        lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.length(text))))
    found = find_secrets(docs).withColumn("text", F.when(F.size("all_spans") > 0, clean).otherwise(text))
    if "n_chars" in columns:
        found = found.withColumn("n_chars", F.when(F.size("all_spans") > 0, F.length("text"))
                                 .otherwise(F.col("n_chars")).cast(types["n_chars"].dataType))
    return found.select(*[F.col(aside.get(c, c)).alias(c) for c in columns])


def run_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    def count(kind: int) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long")

    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(span_text("base_spans").cast("binary"), 256).alias("base_sha256"), span_text("all_spans").alias("spans"))
