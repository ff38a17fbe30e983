"""Operators that compare documents with each other, against brute force; and the whole pipeline."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ridestack.llm import exact_topk, simhash_dedup
from ridestack.llm.components import connected_components


@pytest.mark.parametrize("edges", [
    [(i, i + 1) for i in range(60)], [(0, i) for i in range(1, 50)], [(5, 3), (3, 5), (9, 9), (8, 7), (3, 1), (2, 7)], []])
def test_components_have_their_smallest_member(spark, edges):
    parent = {n: n for e in edges if e[0] != e[1] for n in e}
    for _ in parent:
        for a, b in edges:
            if a != b:
                parent[a] = parent[b] = min(parent[a], parent[b])
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted((r["node"], r["component"]) for r in got) == sorted(parent.items())


def test_groups_equal_a_comparison_of_all_fingerprints(spark):
    rng = random.Random(6)
    texts = [None, "", " \n", "one", "One", "two words"]
    for _ in range(12):
        words = [str(rng.randrange(10**6)) for _ in range(200)]
        for _ in range(8):
            near = list(words)
            near[rng.randrange(200)] = "changed"
            texts += [" ".join(near)] * rng.randrange(1, 3)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("text", "body")
    got = {r["doc_id"]: r for r in simhash_dedup.group_near_duplicates(docs, 3, 2, text="body").collect()}
    codes = [simhash_dedup.fingerprint(t, 3) for t in texts]
    group = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i in range(len(texts)):
            for j in range(i):
                if (codes[i] ^ codes[j]).bit_count() <= 2 and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    assert [got[i]["component_id"] for i in range(len(texts))] == group
    assert [int(got[i]["fingerprint"], 16) for i in range(len(texts))] == codes


def test_top_k_equals_a_full_scan_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(7)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 6) / 8]) for i in range(300)]
    rows += [(300, None), (301, [1.0, None]), (302, [math.nan] * 6), (303, [math.inf] * 6), (304, [0.0] * 6), (305, [0.5])]
    vectors = spark.createDataFrame(rows, "id long, embedding array<double>")
    vectors = vectors.select("id", exact_topk.quantize(vectors["embedding"]).alias("vector"))
    got = exact_topk.top_k(vectors.where("id % 50 = 4 OR id = 302"), vectors, 5, block_rows=70).collect()
    whole = {i: [math.floor(256 * x) for x in v] + [0] * (6 - len(v)) for i, v in rows if i < 300 or i in (304, 305)}
    want = []
    for q in (i for i in whole if i % 50 == 4):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])]
    assert sorted(map(tuple, got)) == sorted(want)


@pytest.mark.parametrize("large", [2.0**26, 2.0**46])
def test_large_components_are_searched_exactly(spark, large):
    # With the small components, single scores fit 64 bits, although those of other pairs may not.
    rows = [(0, [0.5, 0.25]), (1, [large, -large]), (2, [large, -large + 256]), (3, [large + 1, -large]), (4, [1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "id long, embedding array<double>")
    vectors = vectors.select("id", exact_topk.quantize(vectors["embedding"]).alias("vector"))
    got = exact_topk.top_k(vectors.where("id = 0"), vectors, 5).collect()
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    scores = sorted((-sum(a * b for a, b in zip(whole[0], v, strict=True)), i) for i, v in whole.items() if i)
    assert [tuple(r) for r in sorted(got)] == [(0, n + 1, i, -s) for n, (s, i) in enumerate(scores)]


def test_pipeline_keeps_whole_documents(spark, data_root):
    docs = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    assert docs.count() > 50 and docs.where("NOT restored").isEmpty()


def test_stages_accept_an_empty_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_stages_keep_columns_that_are_named_like_their_results(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    names = ["words", "score", "n_words", "secrets", "digest", "_count", "_order", "_copy", "document"]
    odd = docs.withColumns({name: F.lit(name) for name in names})
    for _, stage in corpus_pipeline.STAGES[:4]:
        odd = stage(spark, odd, folder)
        assert odd.columns == [*docs.columns, *names]
        assert not odd.isEmpty() and odd.where(" OR ".join(f"{n} <> '{n}'" for n in names)).isEmpty()


def test_credentials_of_documents_without_an_id_are_redacted(spark, data_root):
    # Credentials made up for the test.
    rows = [(None, "password = 'hunter2hunter2'", "a", 0), (None, "nothing here", "a", 0), (1, "token = abcdefabcdef99", "b", 0), (1, None, "b", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    texts = [r["text"] for r in corpus_pipeline.redact_secrets(spark, docs, data_root).collect()]
    assert sorted(map(str, texts)) == ["<secret>", "<secret>'", "None", "nothing here"]
