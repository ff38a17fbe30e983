"""Near duplicates by MinHash: documents whose sets of word shingles are nearly equal.

A set is summed up by a sketch of fixed size. In each round every shingle falls into one place of the
sketch with a random value, and a place keeps the smallest value of the first round that reached it. The
rounds go on until no place is empty; if chance leaves some empty, last rounds fill them one by one. Two
sketches agree in about the share of places that their sets have in common, and stay close to it.

Documents that agree on a whole band of places meet in a bucket. There, one of them is compared with all
others on the full sets. Buckets whose documents have all ended up in one group are done, so a large group
of copies costs few comparisons. In the others, every two documents of different groups are compared, block
by block within a task, and only the links that join two groups leave it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from ridestack.llm.components import connected_components
from ridestack.llm.texts import map_texts
from ridestack.llm.written import written

BAND_PLACES = 5
MISSED = 1e-8  # chance that two documents just at the limit meet in no bucket
BLOCK_SHINGLES = 1 << 18  # about how many shingles one block of a large bucket holds
PACK_SHINGLES = 1 << 16  # about how many shingles of small buckets are compared in one go

_SEED = np.uint64(0x9E3779B97F4A7C15)  # the golden ratio in 64 bits
_EMPTY = np.uint64(2**64 - 1)


def shingle_set(text: str | None, shingle: int) -> np.ndarray:
    """The distinct shingles of a text, as ascending 64-bit hashes.

    Words are runs without white space, A-Z in lower case. A text with fewer words than a shingle is
    one shingle; one without words has none.
    """
    # On bytes, lower() and split() know ASCII letters and white space only.
    words = (text or "").encode().lower().split()
    if len(words) < shingle:
        return np.fromiter((xxh64_intdigest(b" ".join(words)) for _ in words[:1]), np.uint64)
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    count = len(words) - shingle + 1
    mixed = np.zeros(count, np.uint64)
    for place in range(shingle):
        mixed = _scrambled(mixed + hashes[place : place + count])
    return np.unique(mixed)


def _scrambled(x: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit numbers in which each bit depends on all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def sketch(hashes: np.ndarray, places: int) -> np.ndarray:
    """One number for each place: the round that filled it, then the smallest value of that round."""
    out = np.full(places, _EMPTY)
    done = 0
    # Several rounds at once; later ones have larger numbers, so they can't replace earlier ones.
    at_once = max(1, 6 * places // len(hashes))
    while done < places and (out == _EMPTY).any():
        rounds = np.arange(done, min(done + at_once, places), dtype=np.uint64)[:, None]
        values = _scrambled(hashes + (rounds + np.uint64(1)) * _SEED)
        np.minimum.at(out, (values % np.uint64(places)).astype(np.int64).ravel(), ((rounds << np.uint64(48)) | (values >> np.uint64(16))).ravel())
        done += at_once
    for place in np.flatnonzero(out == _EMPTY):
        number = np.array([places + place], np.uint64)
        values = _scrambled(hashes + (number + np.uint64(1)) * _SEED)
        out[place] = ((number << np.uint64(48)) | (values >> np.uint64(16))).min()
    return out


def band_count(percent: int) -> int:
    """Bands that let two documents with this similarity meet, but for a chance of `MISSED`."""
    alike = (percent / 100) ** BAND_PLACES
    return 1 if alike == 1 else math.ceil(math.log(MISSED) / math.log1p(-alike))


def _described(texts: list[str | None], shingle: int, bands: int) -> dict[str, list]:
    """Size, digest and buckets of each text's set; a set without shingles has no digest and no buckets."""
    sizes, digests, buckets = [], [], []
    for text in texts:
        hashes = shingle_set(text, shingle)
        sizes.append(len(hashes))
        digests.append(xxh3_128_digest(hashes.tobytes()) if len(hashes) else None)
        found = np.zeros(0, np.uint64)
        if len(hashes):
            found = np.arange(bands, dtype=np.uint64)
            for column in sketch(hashes, bands * BAND_PLACES).reshape(bands, BAND_PLACES).T:
                found = _scrambled(found + column)
        buckets.append(found.view(np.int64))
    return {"size": sizes, "node": digests, "buckets": buckets}


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    one, two = (sets.select(F.col("node").alias(f"{s}_node"), F.col("shingles").alias(f"{s}_set")) for s in "ab")
    both = F.size(F.array_intersect("a_set", "b_set"))
    return (
        pairs.join(one, F.col("a") == F.col("a_node")).join(two, F.col("b") == F.col("b_node"))
        .where(100 * both >= percent * (F.size("a_set") + F.size("b_set") - both)).select("a", "b")
    )


def links_in_bucket(nodes: np.ndarray, components: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between sets of different components. Components that are linked several times are joined once."""
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    numbered = np.unique(np.concatenate(sets), return_inverse=True)[1]
    held = np.zeros(len(numbered), bool)
    components, links = components.copy(), []
    for i, (start, size) in enumerate(zip(starts[:-1], sizes[:-1], strict=True)):
        later = components[i + 1 :]
        if (later == components[i]).all():
            continue
        own, rest = numbered[start : start + size], starts[i + 1]
        held[own] = True
        both = np.add.reduceat(held[numbered[rest:]], starts[i + 1 :] - rest, dtype=np.int64)
        held[own] = False
        close = np.flatnonzero((100 * both >= percent * (size + sizes[i + 1 :] - both)) & (later != components[i]))
        joined, first = np.unique(later[close], return_index=True)
        links += [(int(nodes[i]), int(nodes[i + 1 + close[at]])) for at in first]
        components[np.isin(components, joined)] = components[i]
    return links


def _compared_in_blocks(rest: DataFrame, total: int, percent: int) -> DataFrame:
    """The links (a, b) within buckets, from rows of (bucket, node, component, shingles, blocks).

    Small buckets are packed together. A large one is cut into blocks, and every two blocks meet in one
    task, so a set is copied once for each block and not once for each other set.
    """
    block = F.pmod(F.xxhash64("node"), "blocks")
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: (other != F.col("block")) | (F.col("blocks") == 1))
    pack = F.when(F.col("blocks") > 1, F.col("bucket")).otherwise(F.pmod(F.xxhash64("bucket"), F.lit(total // PACK_SHINGLES + 1)))
    dealt = rest.withColumn("block", block).withColumn("other", F.explode(others)).select(
        "bucket", "node", "component", "shingles", pack.alias("pack"), F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("bucket").combine_chunks()
        buckets, nodes, components = (rows[name].to_numpy() for name in ("bucket", "node", "component"))
        sets = [s.values.to_numpy() for s in rows["shingles"]]
        ends = [*(np.flatnonzero(np.diff(buckets)) + 1).tolist(), len(buckets)]
        links, start = [], 0
        for end in ends:
            links += links_in_bucket(nodes[start:end], components[start:end], sets[start:end], percent)
            start = end
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return dealt.groupBy("pack", "low", "high").applyInArrow(compare, "a long, b long")


def _groups(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(node, component) of the linked sets among the members (bucket, node, size)."""
    first = members.groupBy(F.col("bucket").alias("in")).agg(F.min_by(F.struct("node", "size"), F.xxhash64("node")).alias("first"))
    smaller, larger = F.least("size", "first.size"), F.greatest("size", "first.size")
    pairs = (
        members.join(first, F.col("bucket") == F.col("in"))
        .where((F.col("node") != F.col("first.node")) & (100 * smaller >= percent * larger))
        .select(F.least("node", "first.node").alias("a"), F.greatest("node", "first.node").alias("b")).distinct()
    )
    links = written(_confirmed(pairs, sets, percent))
    reached = written(connected_components(links)).withColumnRenamed("node", "known").withColumnRenamed("component", "found")
    placed = members.join(reached, F.col("node") == F.col("known"), "left").select(
        "bucket", "node", "size", F.coalesce("found", "node").alias("component"))
    # The two of a pair have been compared already.
    unsettled = written(
        placed.groupBy(F.col("bucket").alias("open")).agg(
            F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"), F.max("size").alias("most"))
        .where("low < high AND n > 2").select("open", (F.col("n") * F.col("most")).alias("shingles_in")))
    total = unsettled.agg(F.sum("shingles_in")).first()[0]
    if total is None:
        return reached.toDF("node", "component")
    blocks = F.ceil(F.col("shingles_in") / BLOCK_SHINGLES)
    rest = placed.join(unsettled, F.col("bucket") == F.col("open")).join(sets.withColumnRenamed("node", "of"), F.col("node") == F.col("of"))
    more = written(_compared_in_blocks(rest.select("bucket", "node", "component", "shingles", blocks.alias("blocks")), total, percent))
    return connected_components(links.union(more))


def group_similar_documents(docs: DataFrame, shingle: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id) for every input row.

    Documents are linked if the shingles they share are at least `percent` of all that either has.
    `component_id` is the smallest key that can be reached over links, the own one included. Null and empty
    texts have no shingles and are linked with nothing, not even with each other. Rows with equal texts
    have equal results, also if they repeat a key. Rows with a null key are reached but name no group; a
    group of them alone has a null id. Further columns are ignored.
    """
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    bands = band_count(percent)
    described = map_texts(rows, "text", lambda texts: _described(texts, shingle, bands),
                          {"size": pa.int64(), "node": pa.binary(), "buckets": pa.list_(pa.int64())}).checkpoint()
    # Equal sets are one node, however many documents have them.
    nodes = described.where("size > 0").withColumnRenamed("node", "digest").groupBy("digest").agg(
        F.min("key").alias("lowest"), F.min("text_hash").alias("text_hash"), F.min("size").alias("size"), F.min("buckets").alias("buckets"),
    ).withColumn("node", F.monotonically_increasing_id()).checkpoint()
    index = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    shared = index.groupBy(F.col("bucket").alias("shared")).agg(F.count("*").alias("n")).where("n > 1")
    members = index.join(shared, F.col("bucket") == F.col("shared")).select("bucket", "node", "size")

    members = written(members)

    # The full sets are made again, from one text each, for those documents that met another.
    met = nodes.join(members.select("node").distinct(), "node").select("node", F.col("text_hash").alias("wanted"))
    texts = rows.join(met, F.col("text_hash") == F.col("wanted")).groupBy("node").agg(F.first("text").alias("text"))
    sets = map_texts(texts, "text", lambda texts: {"shingles": [shingle_set(t, shingle).view(np.int64) for t in texts]},
                     {"shingles": pa.list_(pa.int64())}).checkpoint()
    reached = _groups(members, sets, percent)
    placed = nodes.join(reached.withColumnRenamed("node", "known"), F.col("node") == F.col("known"), "left").withColumn(
        "component", F.coalesce("component", "node"))
    names = placed.groupBy("component").agg(F.min("lowest").alias("component_id"))
    groups = placed.select("digest", "component").join(names, "component").select(F.col("digest").alias("own"), "component_id")
    return described.join(groups, F.col("node") == F.col("own"), "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id"))
