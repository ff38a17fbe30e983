"""Quality rules: surface statistics of a text, and how much it resembles trusted documents.

The verdict compares two multinomials over hashed word n-grams: one counted on trusted documents,
one on the whole corpus. A document's score is the mean log-likelihood ratio of its n-grams, so
that long and short texts share one threshold, and every document gets the same verdict on every
run. Everything runs as built-in column expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
NOT_WHITE_SPACE = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"

BUCKETS = 1 << 18
LONGEST = 2  # words; pairs tell a text from the same words in another order
TRUSTED_DOCUMENTS = 20_000
MIN_SCORE = -0.25
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and hand it to `use`, which may refer to it many times."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column) -> Column:
    """Words covered by windows of three words that occur at least twice in the text."""

    def covered(starts: Column) -> Column:
        last = F.size(starts) - 1
        return F.aggregate(
            F.sequence(F.lit(0), last),
            F.lit(0).cast("long"),
            lambda total, i: total
            + F.when(i == last, F.lit(3)).otherwise(F.least(F.lit(3), F.get(starts, i + 1) - F.get(starts, i))),
        )

    def repeated_starts(ordered: Column) -> Column:
        def repeated(x: Column, i: Column) -> Column:
            after, before = F.get(ordered, i + 1)["window"], F.get(ordered, i - 1)["window"]
            return F.coalesce(x["window"] == after, F.lit(False)) | F.coalesce(x["window"] == before, F.lit(False))

        return F.sort_array(F.filter(ordered, repeated)["start"])

    def count(windows: Column) -> Column:
        placed = F.transform(windows, lambda w, i: F.struct(w.alias("window"), i.alias("start")))
        return F.when(
            F.size(F.array_distinct(windows)) < F.size(windows),
            _let(_let(F.sort_array(placed), repeated_starts), covered),
        ).otherwise(F.lit(0).cast("long"))

    def windows(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - 3)
        hashed = F.transform(starts, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
        return F.when(F.size(words) >= 3, _let(hashed, count)).otherwise(F.lit(0).cast("long"))

    return _let(words, windows)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def surface_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the word, symbol, repeated-line and repeated-word counts of each text, and `words`.

    Words are runs without white space. `n_dup_lines` counts lines that hold a word and equal an
    earlier line; `n_repeat_words` counts the words inside three-word windows found at least
    twice. A null text has no words and no lines.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(NOT_WHITE_SPACE))
    return (
        docs.withColumn("words", _words(F.col(text)))
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("words", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count(whole, F.lit(SYMBOLS)).cast("long"))
        .withColumn("n_dup_lines", _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"))
        .withColumn("n_repeat_words", _repeated_words(F.col("words")))
    )


def _ngram_buckets(words: Column, longest: int, buckets: int) -> Column:
    """The bucket of every run of 1 to `longest` neighbouring words."""
    def run(length: int) -> Callable[[Column, Column], Column]:
        return lambda w, i: F.pmod(F.xxhash64(w, *(F.get(words, i + k) for k in range(1, length))), F.lit(buckets)).cast("int")

    runs = [F.transform(F.slice(words, 1, F.greatest(F.size(words) - n + 1, F.lit(0))), run(n)) for n in range(1, longest + 1)]
    return F.concat(*runs)


def fit_log_ratios(docs: DataFrame, trusted: DataFrame, text: str = "text", key: str = "doc_id",
                   longest: int = LONGEST, buckets: int = BUCKETS) -> list[float]:
    """Log ratio of trusted to raw probability for every n-gram bucket.

    `trusted` names the trusted documents in its column `key`; it is broadcast, so it must be a
    bounded sample. The raw side counts every document. Counts are summed before the shuffle,
    and one row per bucket reaches the driver. The trusted counts start from one count per bucket,
    dealt out like the corpus, so a few trusted documents say little. An empty table or no trusted
    document gives ratios of zero.
    """
    marks = trusted.select(F.col(key).alias("_trusted")).distinct()
    words = docs.select(F.col(key).alias("_key"), _words(F.col(text)).alias("_words"))
    counted = (
        words.join(F.broadcast(marks), F.col("_key") == F.col("_trusted"), "left")
        .select(F.col("_trusted").isNotNull().alias("trusted"), F.explode(_ngram_buckets(F.col("_words"), longest, buckets)).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("raw"), F.count_if("trusted").alias("trusted"))
        .collect()
    )
    all_raw, all_trusted = sum(r["raw"] for r in counted), sum(r["trusted"] for r in counted)
    ratios = [0.0] * buckets
    for row in counted if all_trusted else []:
        share = row["raw"] / all_raw
        # Four places are enough, and keep the query plan that holds the table short.
        ratios[row["bucket"]] = round(math.log((row["trusted"] + buckets * share) / (all_trusted + buckets) / share), 4)
    return ratios


def _likelihood_score(words: Column, log_ratios: list[float], longest: int) -> Column:
    """Mean log-likelihood ratio of the n-grams; zero where there are none."""
    table = F.split(F.lit(",".join(map(repr, log_ratios))), ",").cast("array<double>")

    def mean(ngrams: Column) -> Column:
        total = F.aggregate(ngrams, F.lit(0.0), lambda acc, bucket: acc + F.get(table, bucket))
        return F.when(F.size(ngrams) > 0, total / F.size(ngrams)).otherwise(F.lit(0.0))

    # The words are bound once: a filter on the score would otherwise split the text again for every word.
    return _let(words, lambda w: _let(_ngram_buckets(w, longest, len(log_ratios)), mean))


def apply_quality_rules(docs: DataFrame, trusted: DataFrame, text: str = "text", key: str = "doc_id",
                        min_score: float = MIN_SCORE, longest: int = LONGEST, buckets: int = BUCKETS) -> DataFrame:
    """Every input row with its statistics, `score`, `base_failed` and `kept`.

    A text fails the base rules if it has under 50 words or over half of its words lie in
    repeated three-word windows; otherwise it is kept when its score reaches `min_score`. Null and
    empty texts fail the base rules. Repeated rows get equal verdicts, further columns pass
    through, and columns named like a result are replaced.
    """
    ratios = fit_log_ratios(docs, trusted, text, key, longest, buckets)
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (
        surface_statistics(docs, text)
        .withColumn("score", _likelihood_score(F.col("words"), ratios, longest))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score))
        .drop("words")
    )
