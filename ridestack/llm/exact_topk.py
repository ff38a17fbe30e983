"""Exact top-k search by inner product, with the threshold algorithm.

Vectors are dealt into blocks. In a block, every dimension has a list of the vectors sorted by that
component. A query reads the lists in step, each from the end that suits the sign of its own
component, and scores every vector it meets in full. No vector further down can score more than
the sum of the components at the current depth; once that bound is below the k-th best score, the
block is done. The best of all blocks are then merged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
FIRST_DEPTH = 16
LONG_END = float(1 << 63)


def quantize(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component; null for a vector that is null or holds a null, a NaN
    or an infinity. A result beyond 64 bits is an error."""
    def whole_number(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < LONG_END, F.floor(scaled)).otherwise(F.raise_error(F.lit("a component needs more than 64 bits")))

    whole = F.transform(vector, whole_number)
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(math.inf), F.lit(False)))
    return F.when(finite, whole)


def _matrix(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows; shorter ones are filled up with zeros."""
    sizes = vectors.map(len)
    out = np.zeros((len(vectors), sizes.max()), np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def threshold_search(query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, order: np.ndarray, k: int) -> list[tuple[int, int]]:
    """The k best (score, place) of the vectors, equal scores by id. `order[:, d]` sorts dimension d."""
    rows = len(ids)
    dims = np.flatnonzero(query)
    weights = query[dims]
    down = weights > 0
    seen = np.zeros(rows, bool)
    best_score, best_place = np.zeros(0, vectors.dtype), np.zeros(0, np.int64)
    depth, step = 0, FIRST_DEPTH
    while depth < rows:
        end = min(depth + step, rows)
        if len(dims):
            depths = np.arange(depth, end)[:, None]
            met = order[np.where(down, rows - 1 - depths, depths), dims]
            fresh = np.zeros(rows, bool)
            fresh[met] = True
            places = np.flatnonzero(fresh & ~seen)
            seen |= fresh
            last = met[-1]
            bound = (vectors[last, dims] * weights).sum()
        else:  # every score is zero
            end, places, bound = rows, np.arange(rows), 0
        score = np.concatenate([best_score, vectors[places] @ query])
        place = np.concatenate([best_place, places])
        if len(score) > k:
            near = np.flatnonzero(score >= np.partition(score, -k)[-k])
            score, place = score[near], place[near]
        first = np.lexsort((ids[place], -score))[:k]
        best_score, best_place = score[first], place[first]
        depth, step = end, 2 * step
        if len(best_score) == k and best_score[-1] > bound:
            break
    return list(zip(best_score.tolist(), best_place.tolist(), strict=True))


def top_k(queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): the k candidates with the highest inner product.

    Both inputs have `id` and a `vector` of whole numbers. Rows where either is null take no part,
    and a query doesn't find its own id. Equal scores are ranked by id. Fewer candidates give fewer
    rows; repeated rows are found once for each copy. A score beyond 64 bits is an error. Every block of queries meets every block of
    candidates once, and a block's size is fixed, so memory doesn't depend on the input.
    """
    usable = "id IS NOT NULL AND vector IS NOT NULL"
    queries, candidates = queries.where(usable).select("id", "vector"), candidates.where(usable).select("id", "vector")
    blocks = max(1, -(-candidates.count() // block_rows))
    query_blocks = max(1, -(-queries.count() // block_rows))

    def dealt(rows: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(count))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    def search(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(block):
            both = _matrix(pd.concat([asked["vector"], block["vector"]]))
            # Doubles multiply fastest, and hold small whole numbers exactly; Python's own integers hold any.
            largest = both.shape[1] * float(max(both.max(initial=0), -float(both.min(initial=0)))) ** 2
            if largest < 2**53:
                both = both.astype(np.float64)
            elif largest >= 2**62:
                both = both.astype(object)
            vectors, ids = both[len(asked) :], block["id"].to_numpy()
            order = np.argsort(vectors, axis=0)
            for query_id, query in zip(asked["id"], both[: len(asked)], strict=True):
                best = threshold_search(query, ids, vectors, order, k + int((ids == query_id).sum()))
                found += [(query_id, ids[place], int(score)) for score, place in best if ids[place] != query_id]
            if any(abs(score) >= LONG_END for _, _, score in found):
                raise OverflowError("the score of a nearest vector needs more than 64 bits")
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = ["block", "query_block"]
    found = (
        dealt(queries, "query_block", query_blocks, "block", blocks).groupBy(*keys)
        .cogroup(dealt(candidates, "block", blocks, "query_block", query_blocks).groupBy(*keys))
        .applyInPandas(search, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
