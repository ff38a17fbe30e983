"""Near duplicates by SimHash, found in a Gray-order hierarchical index.

A text's fingerprint has a bit for each position that is set in over half of its shingle hashes.
Fingerprints within a few bits of each other are linked, and linked documents form a group.

To find the links, the 64 bits are cut into blocks. Two fingerprints that differ in at most d bits
agree on all but d blocks, so each fingerprint is filed under every choice of all but d blocks: that
shared bit pattern is an upper node of the index. A node holds at most as many fingerprints as the
left-out bits allow, whatever the data. Below it, the fingerprints are sorted by Gray rank, which
puts close ones side by side, and grouped by the bits they share; pairs of groups are compared
from the top down, and dropped with all their members once they differ in too many bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ridestack.llm.components import connected_components
from ridestack.llm.texts import map_texts

BITS = 64
SEED = 42
WORDS_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text's word shingles; repeated shingles count each time.

    Words are runs without white space, A-Z in lower case. A text with fewer words than a shingle
    is one shingle; one without words has fingerprint zero.
    """
    # On bytes, lower() and split() know ASCII letters and white space only.
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    count = max(len(words) - shingle + 1, 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, count, WORDS_AT_ONCE):
        part = words[start : start + WORDS_AT_ONCE + shingle - 1]
        shingles = [b" ".join(part)] if count == 1 else map(b" ".join, zip(*(part[i:] for i in range(shingle)), strict=False))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def _blocks(max_distance: int) -> list[int]:
    """Masks of equal blocks; enough of them that few fingerprints share an upper node by chance."""
    count = max_distance + 6
    cuts = [BITS * i // count for i in range(count + 1)]
    return [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(cuts, cuts[1:], strict=False)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def _runs(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs that begin where `first` is true."""
    starts = np.flatnonzero(first)
    return starts, np.diff(np.append(starts, len(first)))


def _spread(left: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each left value with every number from its begin up to its end."""
    counts = end - begin
    offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(left, counts), np.repeat(begin, counts) + offset


def close_pairs(node: np.ndarray, codes: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of codes under the same upper node that differ in at most `max_distance` bits.

    Rows must be sorted by node and Gray rank. Each level of the index covers eight more bits of
    the rank, from the top; neighbours that agree on them are one group with one pattern. Groups that
    are too far apart on the bits so far are dropped, so their members are never compared.
    """
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(codes):
        return none
    top = np.append(True, node[1:] != node[:-1])
    starts, lengths = _runs(top)
    parent_first = top
    # Begin with each upper node against itself.
    left = right = np.arange(len(starts))[lengths > 1]
    for bits in range(8, BITS + 1, 8):
        pattern = codes >> np.uint64(BITS - bits)
        first = parent_first | np.append(True, pattern[1:] != pattern[:-1])
        group_starts, _ = _runs(first)
        # Children of each group on the level above are neighbours too.
        child = np.searchsorted(group_starts, np.flatnonzero(parent_first))
        child_end = np.append(child[1:], len(group_starts))
        a, place = _spread(np.arange(len(left)), child[left], child_end[left])
        pair, other = _spread(np.arange(len(a)), child[right][a], child_end[right][a])
        left, right = place[pair], other
        near = np.bitwise_count(pattern[group_starts[left]] ^ pattern[group_starts[right]]) <= max_distance
        near &= left <= right
        left, right, parent_first = left[near], right[near], first
    distinct = left < right
    starts = np.flatnonzero(parent_first)
    return starts[left[distinct]], starts[right[distinct]]


def _links(index: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) between fingerprints under a shared upper node."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None  # the last upper node of a batch may go on in the next one
        for batch in _with_end(batches):
            table = rest if batch is None else pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch])
            if table is None or not table.num_rows:
                continue
            mask, key = table["mask"].to_numpy(), table["pattern"].to_numpy()
            node = np.cumsum(np.append(True, (mask[1:] != mask[:-1]) | (key[1:] != key[:-1])))
            whole = table.num_rows if batch is None else int(np.searchsorted(node, node[-1]))
            rest = None if batch is None else table.slice(whole)
            codes = table["code"].to_numpy()[:whole]
            order = np.lexsort((_gray_rank(codes.view(np.uint64)), node[:whole]))
            i, j = close_pairs(node[:whole][order], codes.view(np.uint64)[order], max_distance)
            yield pa.RecordBatch.from_arrays([pa.array(codes[order][i]), pa.array(codes[order][j])], names=["a", "b"])

    return index.mapInArrow(search, "a long, b long")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def group_near_duplicates(docs: DataFrame, shingle: int, max_distance: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint, component_id) for every input row.

    `fingerprint` has 16 hexadecimal digits. `component_id` is the smallest key among the documents
    that can be reached over links of at most `max_distance` bits; it is the own key if there is no
    other. Texts without words share fingerprint zero and are linked like any other. Rows with equal
    texts have equal results. Rows with a null key are reached but name no group; a group of them
    alone has a null id.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    coded = map_texts(
        rows, "text", lambda texts: {"code": [_signed(fingerprint(t, shingle)) for t in texts]}, {"code": pa.int64()}
    ).checkpoint()
    # Exact copies are one entry of the index.
    codes = coded.groupBy("code").agg(F.min("key").alias("lowest")).checkpoint()
    blocks = _blocks(max_distance)
    masks = [_signed(sum(kept)) for kept in combinations(blocks, len(blocks) - max_distance)]
    index = (
        codes.select("code", F.posexplode(F.array(*(F.col("code").bitwiseAND(F.lit(m)) for m in masks))).alias("mask", "pattern"))
        .repartition("mask", "pattern").sortWithinPartitions("mask", "pattern")
    )
    reached = connected_components(_links(index, max_distance))
    placed = codes.join(reached, F.col("code") == F.col("node"), "left").select(
        "code", "lowest", F.coalesce("component", "code").alias("component"))
    names = placed.groupBy("component").agg(F.min("lowest").alias("component_id"))
    groups = placed.join(names, "component").select(F.col("code").alias("own"), "component_id").checkpoint()
    return coded.join(groups, F.col("code") == F.col("own")).select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
