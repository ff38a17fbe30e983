"""URL filters: explicit rules first, then a classifier that reads the words in a URL.

Host names run words together. They are split by a unigram model: of all ways to cut a name, the
one with the most probable words wins, found by Viterbi search. A multinomial naive Bayes model then
scores the words of host and path.

Both models learn from what the pages say. Word frequencies are those of the pages' texts. A page whose
text keeps using words of a short list is an unwanted one, and teaches the classifier which words
stand in the URLs of such pages; the list itself never judges a URL. Names, words and weights stay in
Spark tables with one row each, so no word is too rare to count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words that tell an unwanted page when its text keeps using them.
UNWANTED = ("adult", "bet", "betting", "casino", "escort", "gambling", "jackpot", "pills", "poker", "porn",
            "sex", "slots", "spam", "torrent", "viagra", "warez", "xxx")
LEAST_UNWANTED = 3  # such words that an unwanted page has at least,
UNWANTED_PERCENT = 2  # and their least share of all its words
LONGEST_WORD = 24
CUTS_AT_ONCE = 100_000
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty for a null URL or one without `://`."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, LETTERS, LETTERS.lower()), F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (host, then path) that fits the host or a domain above it, and the path's start."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, start = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def page_words(html: Column) -> Column:
    """The words of a page's text in lower case; empty ones may stand at its ends."""
    return F.split(F.lower(F.regexp_replace(html, r"<[^>]*>", " ")), r"[^\p{L}]+")


def is_unwanted(html: Column) -> Column:
    """Whether a page's text keeps using listed words; null if it has no words, so that it teaches nothing."""
    return F.aggregate(
        page_words(html), F.struct(F.lit(0).alias("words"), F.lit(0).alias("listed")),
        lambda seen, word: F.struct((seen["words"] + (word != "").cast("int")).alias("words"),
                                    (seen["listed"] + word.isin(*UNWANTED).cast("int")).alias("listed")),
        lambda seen: F.when(seen["words"] > 0, (seen["listed"] >= LEAST_UNWANTED) & (100 * seen["listed"] >= UNWANTED_PERCENT * seen["words"])))


def url_names(host: Column, path: Column) -> Column:
    """Runs of letters in the host, without its top-level domain, and in the path; numbers all read `0`."""
    def names(text: Column, in_path: bool) -> Column:
        return F.transform(F.regexp_extract_all(text, F.lit(r"\p{L}+|\p{N}+"), F.lit(0)),
                           lambda name: F.struct(F.when(name.rlike(r"^\p{N}"), "0").otherwise(name).alias("name"), F.lit(in_path).alias("in_path")))

    return F.concat(names(F.regexp_replace(host, r"(^|\.)[^.]*$", ""), False), names(F.lower(path), True))


def best_words(name: str, costs: dict[str, float], unknown: float) -> list[str]:
    """The cut with the lowest sum of costs. A character outside all known words costs `unknown`."""
    best, start = [0.0], [0]
    for end in range(1, len(name) + 1):
        cost, at = min((best[at] + costs.get(name[at:end], unknown * (end - at)), at) for at in range(max(0, end - LONGEST_WORD), end))
        best.append(cost)
        start.append(at)
    words, end = [], len(name)
    while end:
        words.append(name[start[end] : end])
        end = start[end]
    return words[::-1]


def _cuts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every text that could be a word of a name, in batches of bounded size."""
    def batch(keys: list[str], words: list[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"id": pa.array(keys, pa.string()), "word": pa.array(words, pa.string())})

    keys, words = [], []
    for key, name in ((k.as_py(), n.as_py()) for b in batches for k, n in zip(b.column("id"), b.column("name"), strict=True)):
        for at in range(len(name)):
            ends = range(at + 2, min(at + LONGEST_WORD, len(name)) + 1)
            words += [name[at:end] for end in ends]
            keys += [key] * len(ends)
            if len(words) >= CUTS_AT_ONCE:
                yield batch(keys, words)
                keys, words = [], []
    yield batch(keys, words)


def split_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """(name, words) for distinct rows of `name`, by word frequencies in rows of (word, n)."""
    total = math.log((counts.agg(F.sum("n")).first()[0] or 0) + 1)

    @F.pandas_udf("array<string>")
    def cut(name: pd.Series, words: pd.Series, costs: pd.Series) -> pd.Series:
        return pd.Series([best_words(n, {} if w is None else dict(zip(w, c, strict=True)), total + 1)
                          for n, w, c in zip(name, words, costs, strict=True)], dtype=object)

    keyed = names.select(F.md5("name").alias("id"), "name")
    known = (
        keyed.mapInArrow(_cuts, "id string, word string").distinct().join(counts, "word").groupBy("id")
        .agg(F.collect_list(F.struct("word", (total - F.log("n")).alias("cost"))).alias("known"))
    )
    return keyed.join(known, "id", "left").select("name", cut("name", "known.word", "known.cost").alias("words"))


def token_weights(tokens: DataFrame) -> DataFrame:
    """(token, weight): naive Bayes log-odds of an unwanted page, from rows of (token, bad, good).

    Every token is taken as seen once more, in the classes' own proportion. So a token that nobody saw in
    a page of known kind says nothing, however unequal the classes are.
    """
    bad, good = tokens.agg(F.coalesce(F.sum("bad"), F.lit(0)), F.coalesce(F.sum("good"), F.lit(0))).first()
    share = (bad + 1) / (bad + good + 2)
    odds = (F.col("bad") + share) / (F.col("good") + 1 - share)
    return tokens.select("token", (F.log(odds) - math.log(share / (1 - share))).alias("weight"))


def judge_urls(pages: DataFrame, rules: dict[str, str], key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """(key, host, path, rule, score, verdict) of every row.

    A rule maps a host and path, like `example.com/en/`, to `allow` or `block`. Where no rule fits,
    the verdict is `block` if the log-odds `score` are positive. A URL without words, such as a null
    one, has the prior odds. Repeated rows are judged alike. Each different URL is scored once.
    """
    host, path = split_url(F.col(url))
    parsed = pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"), is_unwanted(F.col(html)).alias("bad")).checkpoint()
    counts = (
        pages.select(F.explode(page_words(F.col(html))).alias("word")).where(F.length("word").between(2, LONGEST_WORD))
        .groupBy("word").agg(F.count("*").alias("n")).checkpoint()
    )
    urls = parsed.groupBy("host", "path").agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good"))
    in_urls = urls.select("host", "path", "bad", "good", F.explode(url_names(F.col("host"), F.col("path"))).alias("at")).select("*", "at.*").drop("at")
    names = in_urls.groupBy("name", "in_path").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).checkpoint()
    words = names.join(split_names(names.select("name").distinct(), counts), "name").select(
        "name", "in_path", "bad", "good", F.explode("words").alias("word"))
    # Words of a path count apart from those of a host.
    tokens = words.withColumn("token", F.concat(F.when(F.col("in_path"), "/").otherwise(""), "word")).checkpoint()
    weights = token_weights(tokens.groupBy("token").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")))
    of_names = tokens.join(weights, "token").groupBy("name", "in_path").agg(F.sum("weight").alias("weight"))
    of_urls = in_urls.join(of_names, ["name", "in_path"]).groupBy("host", "path").agg(F.sum("weight").alias("weight"))

    bad_pages, good_pages = parsed.agg(F.count_if("bad"), F.count_if(~F.col("bad"))).first()
    prior = math.log((bad_pages + 1) / (good_pages + 1))
    # Rounded, as sums of fractions depend on their order.
    judged = (
        parsed.join(of_urls, ["host", "path"], "left")
        .withColumn("score", F.round(prior + F.coalesce("weight", F.lit(0.0)), 9))
        .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    )
    by_rule = reduce(lambda rest, rule: F.when(F.col("rule") == rule, F.lit(rules[rule])).otherwise(rest), rules,
                     F.when(F.col("score") > 0, F.lit("block")).otherwise(F.lit("allow")))
    return judged.select(F.col("key").alias(key), "host", "path", "rule", "score", by_rule.alias("verdict"))
