"""Vector compression: each vector becomes one codebook index for each of its parts.

A codebook is learned by k-means, one for each part position. To spare most distance computations,
every part keeps a short ordered list of its closest entries with lower bounds of their distances, and
one outer bound for all other entries. When the entries move, the bounds shrink by the way they moved.
A part whose own entry is closer than all bounds stays where it is. Otherwise the listed entries that
may be closer are compared in whole numbers, and only where the outer bound fails too is the whole
codebook searched. The lists get shorter while few parts need them.

Vectors hold whole numbers, so sums, distances and codebooks don't depend on the order of rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

LISTED = 8  # closest entries listed at first, besides the own one
FEWEST_LISTED = 2
SHARE_SETTLED = 0.95  # the list stays long enough for this share of the parts that need it
ROUNDING = 1e-6  # relative; bounds give way by it, so that rounding can't hide a closer entry

_STATE = {"vector": pa.binary(), "near": pa.binary(), "bounds": pa.binary(), "needed": pa.int32()}


def whole_numbers(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component; null for a vector that is null or holds a null, a NaN
    or an infinity."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(math.inf), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


class Compressed(NamedTuple):
    rows: DataFrame
    codebooks: list[np.ndarray]


class Part:
    """The parts of a batch of vectors at one position: closest entries, best first, and lower bounds.

    `near[:, 0]` is the own entry. `bounds[:, j]` belongs to `near[:, j + 1]`; the last bound holds
    for all entries that aren't listed.
    """

    def __init__(self, values: np.ndarray, near: np.ndarray, bounds: np.ndarray):
        self.values, self.near, self.bounds = values, near, bounds
        self.needed = np.zeros(len(values), np.int64)

    @classmethod
    def searched(cls, values: np.ndarray, book: np.ndarray, listed: int) -> Part:
        """Search the whole codebook for each part."""
        part = cls(values, np.zeros((len(values), listed + 1), np.uint8), np.zeros((len(values), listed + 1), np.float32))
        part._search(np.arange(len(values)), book)
        return part

    def _search(self, rows: np.ndarray, book: np.ndarray) -> None:
        x = self.values[rows]
        largest = max(np.abs(x).max(initial=0), np.abs(book).max(initial=0))
        if 4 * x.shape[1] * float(largest) ** 2 < 2**53:  # doubles hold these whole numbers, and multiply faster
            x, book = x.astype(np.float64), book.astype(np.float64)
        distance = (x * x).sum(axis=1)[:, None] - 2 * (x @ book.T) + (book * book).sum(axis=1)
        every = np.arange(len(rows))
        distance[every, distance.argmin(axis=1)] = -1  # the first of equal ones comes first
        listed = self.near.shape[1]
        if listed < len(book):
            closest = np.argpartition(distance, listed, axis=1)[:, : listed + 1]
        else:
            closest = np.tile(np.arange(len(book)), (len(rows), 1))
        order = np.argsort(distance[every[:, None], closest], axis=1, kind="stable")
        closest = np.take_along_axis(closest, order, axis=1)
        bounds = np.full((len(rows), listed), np.inf)
        others = np.sqrt(distance[every[:, None], closest[:, 1:]].astype(np.float64))
        bounds[:, : others.shape[1]] = others
        self.near[rows], self.bounds[rows] = closest[:, :listed], _lowered(bounds)

    def distances(self, book: np.ndarray) -> np.ndarray:
        """Squared distance of each part to its own entry."""
        return ((self.values - book[self.near[:, 0]]) ** 2).sum(axis=1)

    def follow(self, book: np.ndarray, moved: np.ndarray) -> None:
        """Find the closest entries again after the entries have moved by the distances `moved`."""
        bounds = self.bounds - np.concatenate([moved[self.near[:, 1:]], np.full((len(self.near), 1), moved.max())], axis=1)
        self.bounds = _lowered(bounds)
        own = np.sqrt(self.distances(book).astype(np.float64)) * (1 + ROUNDING)
        # From place j on, no entry is closer than ahead[:, j].
        ahead = np.minimum.accumulate(self.bounds[:, ::-1], axis=1)[:, ::-1]
        settled = own[:, None] < ahead
        self.needed = np.where(settled.any(axis=1), settled.argmax(axis=1), self.bounds.shape[1])
        self._compare(np.flatnonzero((self.needed > 0) & settled.any(axis=1)), book)
        self._search(np.flatnonzero(~settled.any(axis=1)), book)

    def _compare(self, rows: np.ndarray, book: np.ndarray) -> None:
        """Order the listed entries of these parts by their exact distance, equal ones by index."""
        near = self.near[rows]
        distance = ((self.values[rows, None, :] - book[near]) ** 2).sum(axis=2)
        order = np.lexsort((near, distance), axis=1)
        self.near[rows] = np.take_along_axis(near, order, axis=1)
        others = np.take_along_axis(distance, order, axis=1)[:, 1:]
        self.bounds[rows, :-1] = _lowered(np.sqrt(others.astype(np.float64)))

    def shorten(self, listed: int) -> None:
        """Keep fewer entries; the outer bound then also holds for those left out."""
        outer = self.bounds[:, listed:].min(axis=1, keepdims=True)
        self.near, self.bounds = self.near[:, : listed + 1], np.concatenate([self.bounds[:, :listed], outer], axis=1)


def _lowered(bounds: np.ndarray) -> np.ndarray:
    """Bounds as 32-bit numbers that are never above the given ones."""
    return (bounds - np.abs(np.where(np.isfinite(bounds), bounds, 0)) * ROUNDING).astype(np.float32)


def _blocks(column: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _packed(blocks: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in np.ascontiguousarray(blocks)], pa.binary())


def _parts(batch: pa.RecordBatch, count: int, kind: type) -> list[Part]:
    """The state of a batch, cut into part positions. `kind` is how components are stored."""
    blocks = (_blocks(batch["vector"], kind).astype(np.int64), _blocks(batch["near"], np.uint8).copy(),
              _blocks(batch["bounds"], np.float32).copy())
    return [Part(*part) for part in zip(*(np.split(b, count, axis=1) for b in blocks), strict=True)]


def _map(rows: DataFrame, function, fields: dict[str, pa.DataType]) -> DataFrame:
    """Keep the column `row`, and replace the others by what `function` makes of each batch."""
    schema = to_arrow_schema(rows.select("row").schema)
    for name, kind in fields.items():
        schema = schema.append(pa.field(name, kind))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch["row"], *function(batch)], names=schema.names)

    return rows.mapInArrow(run, from_arrow_schema(schema))


def _state(parts: list[Part], kind: type) -> list[pa.Array]:
    values, near, bounds = (np.concatenate([getattr(p, name) for p in parts], axis=1) for name in ("values", "near", "bounds"))
    return [_packed(values.astype(kind)), _packed(near), _packed(bounds), pa.array(np.max([p.needed for p in parts], axis=0), pa.int32())]


def _totals(state: DataFrame, count: int, entries: int, kind: type) -> tuple[list[np.ndarray], np.ndarray, dict[int, int]]:
    """Sum and number of the parts at each entry, and how many vectors needed how many listed entries.

    Each task adds up its own rows first, so as many rows reach the driver as the codebooks have numbers.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, used, needed = None, np.zeros((count, entries), np.int64), {}
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = _parts(batch, count, kind)
            if sums is None:
                sums = np.zeros((count, entries, parts[0].values.shape[1]), np.int64)
            for number, part in enumerate(parts):
                np.add.at(sums[number], part.near[:, 0], part.values)
                used[number] += np.bincount(part.near[:, 0], minlength=entries)
            for depth, n in zip(*np.unique(batch["needed"].to_numpy(), return_counts=True), strict=True):
                needed[int(depth)] = needed.get(int(depth), 0) + int(n)
        if sums is not None:
            at = np.argwhere(used > 0)
            rows = [(int(p), int(e), int(used[p, e]), sums[p, e].tolist()) for p, e in at]
            rows += [(-1, depth, n, [0]) for depth, n in needed.items()]
            columns = zip(*rows, strict=True)
            kinds = (pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             names=["part", "entry", "n", "sums"])

    added = state.mapInArrow(add, "part int, entry int, n long, sums array<long>")
    found = (
        added.select("part", "entry", "n", F.posexplode("sums").alias("at", "value"))
        .groupBy("part", "entry", "at").agg(F.sum("n").alias("n"), F.sum(F.col("value").cast("decimal(38,0)")).alias("total"))
        .collect()
    )
    width = 1 + max((r["at"] for r in found), default=0)
    sums = [np.zeros((entries, width), object) for _ in range(count)]
    used, needed = np.zeros((count, entries), object), {}
    for r in found:
        if r["part"] < 0:
            needed[r["entry"]] = r["n"]
        else:
            sums[r["part"]][r["entry"], r["at"]] = int(r["total"])
            used[r["part"], r["entry"]] = r["n"]
    return sums, used, needed


def _list_length(needed: dict[int, int], listed: int) -> int:
    """The shortest list that would have served most vectors whose own entry wasn't certain."""
    uncertain = sum(n for depth, n in needed.items() if depth)
    seen = 0
    for depth in sorted(d for d in needed if d):
        seen += needed[depth]
        if seen >= SHARE_SETTLED * uncertain:
            return min(max(depth, FEWEST_LISTED), listed)
    return min(FEWEST_LISTED, listed)


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> Compressed:
    """The code of every vector, and the codebooks.

    `vectors` has a column `id` and a column `vector` of whole numbers; rows without a vector are left
    out. The result has the input's other columns, `code` (one byte for each part: the index of its
    entry) and `error` (the squared distance between the vector and its entries).

    Codebooks start with the parts of the vectors with the smallest ids; fewer vectors give fewer entries.
    Each round assigns every part to its nearest entry, the first of equal ones, then moves each entry to
    the mean of its parts, rounded down; an entry without parts stays. Shorter vectors are filled up
    with zeros, also to a length that `parts` divides. Rows that repeat an id count each time. An empty
    table gives no rows and no codebooks. Components so large that distances wouldn't fit 64 bits are refused.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte for each part, so a codebook has 1 to 256 entries")
    others = [c for c in vectors.columns if c != "vector"]
    rows = vectors.where("vector IS NOT NULL").select(F.struct(*others).alias("row"), F.col("vector").cast("array<long>").alias("vector"))
    length, high, low = rows.agg(F.max(F.size("vector")), F.max(F.array_max("vector")), F.min(F.array_min("vector"))).first()
    if length is None:
        empty = rows.select("row.*", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error"))
        return Compressed(empty, [])
    width = -(-max(length, 1) // parts) * parts
    largest = max(high or 0, -(low or 0))
    if 4 * width * largest**2 >= 2**63:
        raise ValueError("the components are too large: squared distances must fit 64 bits")
    kind = np.int16 if largest < 2**15 else np.int64

    first = rows.orderBy(F.asc_nulls_last("row.id"), "vector").limit(entries).select("vector").collect()
    start = np.zeros((len(first), width), np.int64)
    for number, r in enumerate(first):
        start[number, : len(r["vector"])] = r["vector"]
    books = np.split(start, parts, axis=1)
    listed = min(LISTED, len(first) - 1)

    def begin(batch: pa.RecordBatch) -> list[pa.Array]:
        whole = np.zeros((batch.num_rows, width), np.int64)
        for number, vector in enumerate(batch["vector"]):
            whole[number, : len(vector)] = vector.values.to_numpy(zero_copy_only=False)
        return _state([Part.searched(v, b, listed) for v, b in zip(np.split(whole, parts, axis=1), books, strict=True)], kind)

    state = _map(rows, begin, _STATE).checkpoint()
    for number in range(rounds):
        sums, used, needed = _totals(state, parts, len(first), kind)
        before, books = books, [
            np.where(n[:, None] > 0, s // np.maximum(n, 1)[:, None], book).astype(np.int64)
            for s, n, book in zip(sums, used, books, strict=True)]
        moved = [np.sqrt(((b - a) ** 2).sum(axis=1).astype(np.float64)) * (1 + ROUNDING) for a, b in zip(before, books, strict=True)]
        keep = _list_length(needed, listed) if number else listed
        step = _follower(parts, books, moved, keep, kind)
        listed = keep
        if number < rounds - 1:
            state = _map(state, lambda batch, step=step: _state(step(batch), kind), _STATE).checkpoint()

    def finish(batch: pa.RecordBatch) -> list[pa.Array]:
        found = step(batch) if rounds else _parts(batch, parts, kind)
        code = np.concatenate([p.near[:, :1] for p in found], axis=1)
        return [_packed(code), pa.array(sum(p.distances(b) for p, b in zip(found, books, strict=True)), pa.int64())]

    coded = _map(state, finish, {"code": pa.binary(), "error": pa.int64()})
    return Compressed(coded.select("row.*", "code", "error"), books)


def _follower(count: int, books: list[np.ndarray], moved: list[np.ndarray], listed: int, kind: type):
    """The step that takes a batch of the state from the last codebooks to these."""

    def step(batch: pa.RecordBatch) -> list[Part]:
        parts = _parts(batch, count, kind)
        for part, book, way in zip(parts, books, moved, strict=True):
            if listed < part.near.shape[1] - 1:
                part.shorten(listed)
            part.follow(book, way)
        return parts

    return step
