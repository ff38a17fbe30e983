"""The trie of conversation prefixes: which openings conversations share, and what sharing them saves.

A node is a distinct sequence of first turns. It is named by a digest of its turns, which every
conversation finds on its own, so nodes that conversations share are found by grouping. What lies
below a node is then summed up from the bottom. Nodes are split by how many conversations pass through
them, so that no part of the trie is larger than one task can hold. Each task encodes its part as
balanced parentheses: a node's subtree ends at its closing parenthesis, which an index of block minima
finds; leaves in between are counted by rank, and savings read off a running total. Parts then hand the
totals of their uppermost nodes to the spines that they hang on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROOT = "0-0"
WORD = r"[^\x20\x09-\x0D]+"
STRETCH_BITS = 10  # turns are numbered in stretches of 1,024, so that a very long conversation is split
FEW = 256  # nodes are grouped by the power of this number that their conversations reach
SHARD_NODES = 2048
BLOCK = 64
IDS_AT_ONCE_BITS = 16


# ------------------------------------------------------------------------------ ordered turns


def _running(rows: DataFrame, stretch: Column, order: Sequence[str], measures: dict[str, Column], total, join) -> DataFrame:
    """Add running totals within each conversation, computed stretch by stretch.

    `total` aggregates a measure, and `join` puts two totals together. Only conversations of more than
    one stretch get anything from the second step.
    """
    known = rows.withColumn("_stretch", stretch).withColumns(measures)
    inside = Window.partitionBy("conv_id", "_stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("conv_id").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = known.groupBy("conv_id", "_stretch").agg(*(total(m).alias(m) for m in measures))
    carried = stretches.select("conv_id", "_stretch", *(total(m).over(earlier).alias(f"_{m}") for m in measures))
    summed = known.withColumns({m: total(m).over(inside) for m in measures})
    joined = summed.join(carried.where(f"_{next(iter(measures))} IS NOT NULL"), ["conv_id", "_stretch"], "left")
    return joined.select(*rows.columns, *(join(F.col(m), F.coalesce(f"_{m}", F.lit(0))).alias(m) for m in measures))


def number_turns(turns: DataFrame, ties: Sequence[str]) -> DataFrame:
    """Add `position`: the place of each turn in its conversation, from 1.

    Turns are ordered by `turn`, null first; the columns `ties` order those that share a number.
    Rows without a conversation are left out.
    """
    stretch = F.coalesce(F.shiftright("turn", STRETCH_BITS), F.lit(-(1 << 62)))
    named = turns.where("conv_id IS NOT NULL")
    return _running(named, stretch, ["turn", *ties], {"position": F.lit(1).cast("long")}, F.sum, lambda a, b: a + b)


# ------------------------------------------------------------------------------ balanced parentheses


class Parentheses:
    """A forest as balanced parentheses, with the minimum excess of every block, of every block of blocks, and so on."""

    def __init__(self, parents: np.ndarray):
        """`parents[i]` is the place of i's parent, or negative for a root."""
        children = [[] for _ in parents]
        waiting = []
        for child, parent in enumerate(parents.tolist()):
            (waiting if parent < 0 else children[parent]).append(child)
        bits, order = [], []
        while waiting:
            node = waiting.pop()
            if node < 0:
                bits.append(-1)
                continue
            bits.append(1)
            order.append(node)
            waiting.append(-1)
            waiting += children[node]
        self.order = np.array(order, np.int64)  # nodes as they open
        self.bits = np.array(bits, np.int8)
        self.opens = np.flatnonzero(self.bits > 0)
        self.minima = [np.cumsum(self.bits, dtype=np.int64)]
        while len(self.minima[-1]) > BLOCK:
            self.minima.append(np.minimum.reduceat(self.minima[-1], np.arange(0, len(self.minima[-1]), BLOCK)))

    def find_close(self, at: int) -> int:
        """The place where the parenthesis opened at `at` closes: the first later one with less excess."""
        excess = self.minima[0][at]
        level, place = 0, at + 1
        while True:
            end = (place // BLOCK + 1) * BLOCK
            found = self.minima[level][place:end] < excess
            if found.any():
                place += int(found.argmax())
                break
            level, place = level + 1, end // BLOCK
        while level:
            level -= 1
            place *= BLOCK
            place += int((self.minima[level][place : place + BLOCK] < excess).argmax())
        return place

    def leaves_before(self) -> np.ndarray:
        """How many pairs `()` open before each place."""
        pairs = (self.bits[:-1] > 0) & (self.bits[1:] < 0)
        return np.concatenate([[0], np.cumsum(pairs), [pairs.sum()]])


def sum_subtrees(shard: pd.DataFrame) -> pd.DataFrame:
    """Set children, leaves and savings of each node from its own part of the trie.

    On entry, `n_children`, `n_leaves` and `saved` hold what hangs on a node in other parts.
    """
    parents = pd.Index(shard["node"]).get_indexer(shard["parent"])
    trie = Parentheses(parents)
    inside = np.bincount(parents[parents >= 0], minlength=len(shard))
    outside = shard["n_children"].to_numpy()
    # A pair () is no leaf if the node has children in another part.
    leaves = shard["n_leaves"].to_numpy() - ((inside == 0) & (outside > 0))
    saved = shard["saved"].to_numpy() + (shard["n_convs"].to_numpy() - 1) * shard["words"].to_numpy()
    closes = np.array([trie.find_close(at) for at in trie.opens.tolist()], np.int64)
    first = np.arange(len(shard))
    last = np.searchsorted(trie.opens, closes)

    def below(values: np.ndarray) -> np.ndarray:
        running = np.concatenate([[0], np.cumsum(values[trie.order])])
        return running[last] - running[first]

    pairs = trie.leaves_before()
    out = shard.iloc[trie.order].copy()
    out["n_children"] = (inside + outside)[trie.order]
    out["n_leaves"] = pairs[closes] - pairs[trie.opens] + below(leaves)
    out["saved"] = below(saved)
    return out


# ------------------------------------------------------------------------------ the trie


def _end_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): the digest of the ids that end at a node, ascending and comma-joined.

    Ids are joined in ranges first, and the ranges run through the digest one after the other, so no
    node needs all its ids in memory.
    """
    ranges = (
        ends.groupBy("node", F.shiftright("conv_id", IDS_AT_ONCE_BITS).alias("range"))
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
        .repartition("node").sortWithinPartitions("node", "range").select("node", "ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state, names, digests = None, None, [], []
        for batch in batches:
            for name, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if name == node:
                    state.update(b",")
                else:
                    if node is not None:
                        names.append(node)
                        digests.append(state.hexdigest())
                    node, state = name, hashlib.sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(digests, pa.string())], names=["node", "ends_sha256"])
            names, digests = [], []
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([state.hexdigest()])], names=["node", "ends_sha256"])

    return ranges.mapInArrow(digest, "node string, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node: conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256.

    `turns` has the columns conv_id, turn, role and text; `conversations`, if given, has the conv_id of
    every conversation, so that those without turns count too. A node is known by its depth and `conv_id`,
    the smallest conversation that starts with it. `saved_tokens` is what its subtree saves if the last
    turn of every node is stored, or computed, once instead of once for each conversation. `ends_sha256`
    stands for the conversations that end at the node.

    Turns are ordered by `turn`, null first, then by content. A null role or text is empty. Repeated rows
    are repeated turns. Rows without a conversation are left out; no conversation gives no node.
    Further columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digested = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.xxhash64(F.lit(1), role, text).alias("one"), F.xxhash64(F.lit(2), role, text).alias("two"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    placed = number_turns(digested, ["one", "two"]).select(
        "conv_id", "position", "words", F.xxhash64(F.lit(1), "position", "one", "two").alias("a"),
        F.xxhash64(F.lit(2), "position", "one", "two").alias("b")).checkpoint()
    summed = _running(placed, F.shiftright("position", STRETCH_BITS), ["position"], {"all_a": F.col("a"), "all_b": F.col("b")},
                      F.bit_xor, lambda x, y: x.bitwiseXOR(y))

    def name(a: Column, b: Column) -> Column:
        return F.concat_ws("-", F.hex(a), F.hex(b))

    steps = summed.select(
        "conv_id", F.col("position").alias("depth"), "words", name(F.col("all_a"), F.col("all_b")).alias("node"),
        name(F.col("all_a").bitwiseXOR(F.col("a")), F.col("all_b").bitwiseXOR(F.col("b"))).alias("parent")).checkpoint()

    known = steps.select("conv_id") if conversations is None else conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"))
    ends = (
        known.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("node"))
        .union(steps.select("conv_id", "depth", "node"))
        .groupBy("conv_id").agg(F.max_by("node", "depth").alias("node")).checkpoint()
    )
    lowest, count = ends.agg(F.min("conv_id"), F.count("*")).first()
    nodes = steps.groupBy("node").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("words").alias("words"),
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).checkpoint()

    shared = _shared_totals(steps, nodes)
    none = F.lit(0).cast("long")
    alone = nodes.where("n_convs = 1").select("node", "parent", "depth", "conv_id", "n_convs", F.lit(None).cast("long").alias("n_children"),
                                              F.lit(1).cast("long").alias("n_leaves"), none.alias("saved"))
    below = alone.union(shared.select(alone.columns))
    top = below.where(F.col("parent") == ROOT).agg(
        F.lit(ROOT).alias("node"), F.lit(None).cast("string").alias("parent"), none.alias("depth"), F.lit(lowest).cast("long").alias("conv_id"),
        F.lit(count).cast("long").alias("n_convs"), F.count("*").alias("n_children"), F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"),
        F.coalesce(F.sum("saved"), none).alias("saved")).where("n_convs > 0")

    # The parent of a node that several conversations share has a smallest conversation of its own; others
    # have that of the node itself. All nodes of depth 1 have the same parent, which needs no lookup.
    lows = shared.select(F.col("node").alias("above"), F.col("conv_id").alias("above_conv_id"))
    upper = F.when(F.col("depth") == 1, F.lit(lowest)).when(F.col("depth") > 1, F.coalesce("above_conv_id", "conv_id"))
    return (
        below.union(top)
        .join(lows, F.when(F.col("depth") > 1, F.col("parent")) == F.col("above"), "left")
        .join(_end_digests(ends), "node", "left")
        .select(
            "conv_id", "depth", upper.cast("long").alias("parent_conv_id"), "n_convs",
            # A conversation that is alone at a node goes on below it unless it ends there.
            F.coalesce("n_children", F.col("ends_sha256").isNull().cast("long")).alias("n_children"),
            "n_leaves", F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    )


def _shared_totals(steps: DataFrame, nodes: DataFrame) -> DataFrame:
    """The nodes that several conversations share, with children, leaves and savings.

    A node's level is the power of `FEW` that its conversations reach, so it never grows on the way
    down. Connected nodes of one level form a piece; a piece has few nodes of each depth. Pieces are
    dealt to shards, lower levels first, and each level takes in what the lower ones hand up.
    """
    level = sum(((F.col("n_convs") >= FEW**power).cast("int") for power in range(1, 8)), F.lit(0))
    several = nodes.where("n_convs > 1").withColumn("level", level)
    # Where each conversation enters a level, the piece begins.
    entered = (
        steps.select(F.col("conv_id").alias("member"), "depth", "node").join(several.select("node", "level"), "node")
        .groupBy("member", "level").agg(F.min_by("node", "depth").alias("piece"))
        .withColumnRenamed("level", "entered_level")
    )
    pieces = several.join(entered, (F.col("conv_id") == F.col("member")) & (F.col("level") == F.col("entered_level"))).drop(
        "member", "entered_level").checkpoint()
    handed = nodes.where("n_convs = 1").groupBy("parent").agg(
        F.count("*").alias("n_children"), F.count("*").alias("n_leaves"), F.lit(0).cast("long").alias("saved"))
    zero = F.lit(0).cast("long")
    done = pieces.limit(0).select("*", zero.alias("n_children"), zero.alias("n_leaves"), zero.alias("saved"))
    for number, size in sorted(pieces.groupBy("level").count().collect()):
        got = handed.withColumnRenamed("parent", "above").groupBy("above").agg(*(F.sum(c).alias(c) for c in handed.columns[1:]))
        here = pieces.where(F.col("level") == number).join(got, F.col("node") == F.col("above"), "left").drop("above").fillna(
            0, ["n_children", "n_leaves", "saved"])
        shard = F.pmod(F.xxhash64("piece"), F.lit(-(-size // SHARD_NODES)))
        totals = here.groupBy(shard.alias("shard")).applyInPandas(sum_subtrees, here.schema).checkpoint()
        handed = handed.union(totals.where("node = piece").select("parent", F.lit(1).cast("long"), "n_leaves", "saved"))
        done = done.union(totals)
    return done
