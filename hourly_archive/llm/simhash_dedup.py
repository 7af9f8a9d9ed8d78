"""Groups of documents whose SimHash fingerprints differ in a few bits.

Vantage-point trees find the close pairs.  A node of a tree holds a vantage
point and a distance; fingerprints up to that distance go one way and the
others the other way.  By the triangle inequality a pair that the node parts
lies close to the boundary on both sides, so fingerprints near the boundary go
both ways, and each close pair meets whole in some leaf.  The leaves are shards,
which are compared apart from each other.

Whole fingerprints of unlike texts are all about half their bits apart, so most
would lie near every boundary.  Each tree therefore measures distance on one half
of the bits only: two fingerprints that differ in at most `max_bits` bits differ
in at most half as many on one of the halves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourly_archive.llm.components import connected
from hourly_archive.llm.storage import stored
from hourly_archive.llm.text_arrays import in_parts, text_bytes

SEED = 42
HALVES = (np.uint64(0xFFFFFFFF), np.uint64(0xFFFFFFFF << 32))
SHARD_ROWS = 1024
SAMPLE_ROWS = 100_000
BLOCK_ROWS = 512
TASK_SHARDS = 8
Tree = int | tuple  # a shard, or (vantage point, distance, near side, far side)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a text's shingles; 0 for a text without words."""
    words = text.lower().split()  # ASCII letters and white space only, as these are bytes
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle_words, len(words))
    starts = [0, *(ends[: len(words) - width] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[width - 1 :].tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        block = hashes[i : i + (1 << 16)]
        ones += np.unpackbits(block.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of each document."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            values = np.array([fingerprint(t, shingle_words) for t in text_bytes(batch.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id long, fingerprint long")


def sides(points: np.ndarray, half: np.ndarray, vantage: np.uint64, distance: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Which points belong on the near and on the far side of a node."""
    away = np.bitwise_count((points ^ vantage) & half)
    return away <= distance, away > distance - reach


def split(points: np.ndarray, half: np.ndarray, reach: int) -> tuple[np.uint64, int] | None:
    """A vantage point and distance that part the points about evenly."""
    for vantage in points[:: max(1, len(points) // 4)]:
        distance = int(np.median(np.bitwise_count((points ^ vantage) & half)))
        near, far = sides(points, half, vantage, distance, reach)
        if max(near.sum(), far.sum()) < 0.9 * len(points):
            return vantage, distance
    return None


def grown(sample: np.ndarray, half: np.ndarray, reach: int, leaf_rows: float, shards: list[int]) -> Tree:
    """A tree over the sample whose leaves hold about leaf_rows of it."""
    node = split(sample, half, reach) if len(sample) > leaf_rows else None
    if node is None:
        shards.append(len(shards))
        return shards[-1]
    near, far = sides(sample, half, *node, reach)
    return *node, grown(sample[near], half, reach, leaf_rows, shards), grown(sample[far], half, reach, leaf_rows, shards)


def placed(points: np.ndarray, tree: Tree, half: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard with the points that belong in it."""
    if isinstance(tree, int):
        yield tree, points
        return
    vantage, distance, *below = tree
    for side, child in zip(sides(points, half, vantage, distance, reach), below):
        if side.any():
            yield from placed(points[side], child, half, reach)


def links(points: np.ndarray, half: np.ndarray, reach: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs at most max_bits apart that connect all that are connected in a shard.
    A large shard is split further; a block is searched from point to point,
    and each point is found once."""
    node = split(points, half, reach) if len(points) > BLOCK_ROWS else None
    if node is not None:
        for side in sides(points, half, *node, reach):
            yield from links(points[side], half, reach, max_bits)
        return
    while len(points):
        waiting, points = [points[:1]], points[1:]
        while waiting and len(points):
            group = waiting.pop()
            for i, point in enumerate(group):
                close = np.bitwise_count(points ^ point) <= max_bits
                if close.any():
                    found, points = points[close], points[~close]
                    yield np.full(len(found), point), found
                    waiting.append(found)


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints, enough to connect every two
    that a chain of steps of at most max_bits connects."""
    reach = max_bits // len(HALVES)
    rows = prints.count()
    sample = prints.select("fingerprint").sample(min(1.0, SAMPLE_ROWS / max(rows, 1)), seed=SEED).toPandas()["fingerprint"]
    sample = np.sort(sample.to_numpy(np.int64).view(np.uint64))
    sample = np.random.default_rng(SEED).permutation(sample)
    leaf_rows = max(16, SHARD_ROWS * len(sample) / max(rows, 1))
    trees = []
    for half in HALVES:
        shards: list[int] = []
        trees.append((grown(sample, half, reach, leaf_rows, shards), len(shards)))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column(0).to_numpy().view(np.uint64)
            for number, (half, (tree, _)) in enumerate(zip(HALVES, trees)):
                for shard, some in placed(points, tree, half, reach):
                    yield pa.RecordBatch.from_pydict({"tree": pa.array(np.full(len(some), number, np.int32)), "shard": pa.array(np.full(len(some), shard, np.int32)), "fingerprint": pa.array(some.view(np.int64))})

    def linked(table: pa.Table) -> pa.Table:
        points = table.column("fingerprint").to_numpy().view(np.uint64)
        found = list(links(points, HALVES[table.column("tree")[0].as_py()], reach, max_bits))
        a, b = (np.concatenate(x) for x in zip(*found)) if found else (points[:0], points[:0])
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    # Shards are small for the work they take, so their number decides that of the tasks.
    tasks = -(-sum(shards for _, shards in trees) // TASK_SHARDS)
    shards = prints.select("fingerprint").mapInArrow(dealt, "tree int, shard int, fingerprint long")
    return shards.repartition(tasks, "tree", "shard").groupBy("tree", "shard").applyInArrow(linked, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Fingerprint and group of each document.

    Takes doc_id and text.  Words are runs of characters other than space and
    \\x09-\\x0D, with A-Z in lower case; a fingerprint takes shingles of
    `shingle_words` words (a shorter text is one shingle) and has a bit set where
    more than half of the shingles' XXH64 hashes have it.  Fingerprints at most
    max_bits apart are linked.  component_id is the smallest doc_id that links lead
    to.  A text that is null or has no words has fingerprint 0 and is linked like
    any other.  A row with a null doc_id gets its group's id, null if no other has one."""
    hashed = stored(fingerprints(docs, shingle_words), "fingerprints")
    prints = stored(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    groups = connected(close_pairs(prints, max_bits)).withColumnsRenamed({"node": "fingerprint"})
    named = prints.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    named = stored(named, "fingerprint-groups")
    smallest = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    by_print = named.join(smallest, "component").select("fingerprint", "component_id")
    return hashed.join(by_print, "fingerprint").select("doc_id", "fingerprint", "component_id")
