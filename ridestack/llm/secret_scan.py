"""Secret scans: find credentials, and tell live-looking ones from examples that everyone copies.

Each text is scanned for credential shapes. Every finding is then looked up in a corpus-wide table
of its value: how many owners hold it, and in how many of their repositories. A value that many
owners share is a documentation example; a value that stays with one or few owners looks live.
Loose shapes (long mixed tokens) are reported only when ownership says they look live.
"""

from __future__ import annotations

import hashlib
import re
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestack.llm.texts import map_texts

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
# Tokens that mix lower case, upper case and digits, at least 24 characters long.
MIXED = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[A-Z0-9+/_-]*[a-z])(?=[a-z0-9+/_-]*[A-Z])"
                   r"[A-Za-z0-9+/_-]{24,}")
KINDS = ("assign", "access", "hex", "mixed")  # the order of findings that start together
LOOSE = ("mixed",)
MIN_ASSIGNED = 12
EXAMPLE_OWNERS = 5

_FOUND = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("value", pa.string())]))


def find_candidates(text: str | None) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, value) of each candidate, ordered; positions count code points.

    Findings of one kind don't overlap. An assignment covers its keyword, and its value is what
    is assigned.
    """
    if not text:
        return []
    found = [(m.start(), 1, m.end(), m.group()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m.group()) for m in HEX.finditer(text)]
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end(), m.group(2)) for m in ASSIGN.finditer(text) if len(m.group(2)) >= MIN_ASSIGNED]
    found += [(m.start(), 3, m.end(), m.group()) for m in MIXED.finditer(text)]
    return sorted(found)


def _scan(texts: list[str | None]) -> dict[str, list]:
    return {"found": [
        [(start, kind, end, hashlib.sha256(value.encode()).hexdigest()) for start, kind, end, value in find_candidates(text)]
        for text in texts
    ]}


def ownership(found: DataFrame) -> DataFrame:
    """How many owners, and repositories within them, hold each value.

    Copies are reduced to one row for each value, owner and repository before anything is counted,
    so one value that fills the corpus costs no more than its distinct holders. A missing owner or
    repository counts as one holder of its own.
    """
    return (
        found.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one"))
        .groupBy("value", "owner").agg(F.count("*").alias("repositories"))
        .groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", owner: str = "source",
                 repository: str = "doc_id", example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """One row per input row: the key, and `secrets`, an ordered array of findings.

    A finding holds start, kind (a place in `KINDS`), end, value (a SHA-256 digest, so the secret
    itself is not copied), owners, repositories and live. `live` is true when fewer than
    `example_owners` owners hold the value. Texts without findings, null and empty ones included,
    have an empty array; repeated rows stay separate rows with equal findings.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(owner).cast("string").alias("owner"),
                       F.col(repository).cast("string").alias("repository"), F.col(text).alias("text"))
    # The row number is stored with the findings, so it stays the same if a later step runs again.
    scanned = map_texts(rows, "text", _scan, {"found": _FOUND}).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    found = scanned.select("row", "owner", "repository", F.inline("found"))
    holders = ownership(found)
    live = F.col("owners") < example_owners
    loose = F.col("kind").isin([KINDS.index(k) for k in LOOSE])
    judged = (
        found.join(holders.withColumnRenamed("repositories", "held_in"), "value")
        .where(~loose | live)
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct(
            "start", "kind", "end", "value", "owners", F.col("held_in").alias("repositories"), live.alias("live"),
        ))).alias("secrets"))
    )
    empty = F.array().cast("array<struct<start:int,kind:int,end:int,value:string,owners:bigint,repositories:bigint,live:boolean>>")
    return scanned.select("row", F.col("key").alias(key)).join(judged, "row", "left").select(
        key, F.coalesce("secrets", empty).alias("secrets"))


def describe_spans(secrets, kinds: tuple[str, ...]):
    """kind:start:end of each finding of the given kinds, comma-joined in order."""
    names = F.array(*map(F.lit, KINDS))
    chosen = F.filter(secrets, lambda s: F.get(names, s["kind"]).isin(*kinds))
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(text, secrets, mark: str = "<secret>"):
    """The text with every live-looking finding replaced by `mark`; overlapping findings are
    replaced together. A null text stays null."""
    live = F.filter(secrets, lambda s: s["live"])
    # Walk the findings in order: `at` is where the copied text ends so far.
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(acc, s):
        fresh = s["start"] >= acc["at"]
        out = F.when(fresh, F.concat(acc["out"], F.substr(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mark)))
        return F.struct(out.otherwise(acc["out"]).alias("out"), F.greatest(acc["at"], s["end"]).alias("at"))

    return F.when(text.isNotNull(), F.aggregate(live, start, step, lambda acc: F.concat(acc["out"], F.substr(text, acc["at"] + 1))))
