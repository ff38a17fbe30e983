"""MinHash near duplicates against a comparison of all sets."""

import random

import numpy as np
import pytest

from ridestack.llm import minhash_dedup as minhash


def _plain(rows, shingle, percent):
    """component of every row, from the sets of all texts."""
    sets = []
    for _, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets.append({tuple(words[i : i + shingle]) for i in range(max(len(words) - shingle + 1, min(len(words), 1)))})
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group[top(i)] = top(j)
    lowest = {}
    for i, (key, _) in enumerate(rows):
        if key is not None:
            lowest[top(i)] = min(lowest.get(top(i), key), key)
    return [(key, len(s), lowest.get(top(i))) for i, ((key, _), s) in enumerate(zip(rows, sets, strict=True))]


@pytest.mark.parametrize(("shingle", "percent", "block"), [(3, 85, 1 << 18), (5, 80, 300)])
def test_groups_equal_a_comparison_of_all_sets(spark, monkeypatch, shingle, percent, block):
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", block)
    rng = random.Random(percent)
    # Odd texts made up for the test: empty, short, repeated, and chains of ever more changed copies.
    texts = [None, "", " \n", "one", "One", "one two", "ONE two", "a b c", "a b c a b c", "x " * 3000, None]
    for size in (12, 40, 150, 600):
        for _ in range(4):
            words = [str(rng.randrange(10**6)) for _ in range(size)]
            for _ in range(12):
                texts += [" ".join(words)] * rng.randrange(1, 3)
                for _ in range(max(1, size // 60)):
                    words[rng.randrange(size)] = str(rng.random())
    rows = [(500 - i, t) for i, t in enumerate(texts)] + [(None, texts[20]), (499, texts[30]), (None, "alone without key")]
    docs = spark.createDataFrame(rows, "doc_id long, body string")
    got = minhash.group_similar_documents(docs.withColumn("size", docs["body"]), shingle, percent, text="body").collect()
    assert sorted(map(tuple, got), key=str) == sorted(_plain(rows, shingle, percent), key=str)
    assert minhash.group_similar_documents(docs.limit(0), text="body").isEmpty()


def test_copies_that_only_a_third_one_links_are_found(spark):
    # Each copy is close to the first text, but not to the other copies.
    words = [str(i * i) for i in range(200)]
    texts = []
    for i in range(60):
        copy = list(words)
        for k in range(5):
            copy[(i * 3 + k * 37) % 200] = f"new{i}-{k}"
        texts.append(" ".join(copy))
    rows = list(enumerate([*texts, " ".join(words)], start=1))
    got = minhash.group_similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    assert sorted(map(tuple, got)) == _plain(rows, 3, 85)


def test_sketches_fill_up_and_estimate_the_similarity():
    rng = np.random.default_rng(2)
    for size in (1, 2, 10, 300, 5000):
        values = rng.integers(0, 2**63, 2 * size, dtype=np.uint64)
        shared = size - size // 4
        one = minhash.sketch(values[:size], 1000)
        two = minhash.sketch(values[size - shared : 2 * size - shared], 1000)
        assert (one < 2**64 - 1).all()
        true = shared / (2 * size - shared) if size > 1 else 1.0
        assert abs((one == two).mean() - true) < 0.1


def test_texts_that_share_much_but_too_little_stay_apart(spark, monkeypatch):
    # Half of each text is common to all, so they meet in many buckets; a few are copies with one new word.
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", 2000)
    rng = random.Random(4)
    common = [str(i) for i in range(70)]
    texts = [[*common, *(str(rng.random()) for _ in range(25))] for _ in range(80)]
    texts += [[*text[:-1], "new"] for text in texts[::9]]
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    got = minhash.group_similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    assert sorted(map(tuple, got)) == _plain(rows, 3, 85)
