"""The prefix trie against a plain walk over all conversations."""

import hashlib
import random
import re

import numpy as np
import pytest

from ridestack.llm import prefix_trie as trie


def _plain(turns, extra=()):
    talks = {c: [] for c in extra}
    for c, t, role, text in sorted((r for r in turns if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        talks.setdefault(c, []).append((role or "", text or ""))
    members = {}
    for c, said in talks.items():
        for d in range(len(said) + 1):
            members.setdefault(tuple(said[:d]), []).append(c)
    rows = []
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        childless = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in members)]
        saved = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        ends = ",".join(map(str, sorted(c for c in convs if len(talks[c]) == len(path))))
        rows.append((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
                     sum(len(p) == len(path) + 1 for p in below), len(childless), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def _found(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("few", [2, 3, 256])
def test_nodes_equal_a_plain_walk(spark, monkeypatch, few):
    monkeypatch.setattr(trie, "FEW", few)
    monkeypatch.setattr(trie, "SHARD_NODES", 7)
    monkeypatch.setattr(trie, "STRETCH_BITS", 1)
    monkeypatch.setattr(trie, "IDS_AT_ONCE_BITS", 3)
    rng = random.Random(few)
    # Made-up turns of few words, so that many conversations share openings.
    turns = [(c, t, rng.choice(["user", None]), rng.choice(["", "a b", None])) for c in range(60) for t in range(rng.randrange(1, 7))]
    turns += [(100 + c, t, "user", f"same {t}") for c in range(30) for t in range(5 + (c == 7))]
    turns += [(200, None, "user", "first"), (200, -5, "user", "next"), (None, 1, "user", "lost"), (201, 3, None, None)]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    assert _found(trie.prefix_trie(rows.withColumn("node", rows["text"]))) == _plain(turns)
    everyone = spark.createDataFrame([(c,) for c in [*range(60), *range(100, 130), 200, 201, 300, 301]], "conv_id long")
    assert _found(trie.prefix_trie(rows, everyone)) == _plain(turns, [300, 301])


def test_no_conversations_and_only_silent_ones(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert trie.prefix_trie(none).isEmpty()
    assert _found(trie.prefix_trie(none, spark.createDataFrame([(4,), (12,)], "conv_id long"))) == _plain([], [4, 12])


def test_closing_parentheses_of_deep_and_wide_forests():
    rng = np.random.default_rng(1)
    for parents in (np.arange(9000) - 1, np.zeros(5000, int) - 1, np.array([-1, *(rng.integers(0, i) for i in range(1, 6000))])):
        forest = trie.Parentheses(parents)
        waiting, want = [], {}
        for place, bit in enumerate(forest.bits.tolist()):
            if bit > 0:
                waiting.append(place)
            else:
                want[waiting.pop()] = place
        assert {at: forest.find_close(at) for at in forest.opens.tolist()} == want
