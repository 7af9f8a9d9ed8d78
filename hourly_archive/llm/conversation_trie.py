"""The prefix trie of conversations: which openings are shared, and what a model that
keeps the state of a shared opening saves.

A node is a distinct sequence of first turns.  The trie is peeled from its deepest shared
level: nodes that survived from the level below meet the conversations that end at this
one, every group of equal sequences becomes a node with all its sums, loses its last turn
and is grouped again.  Below the deepest shared level each sequence is alone, so its
nodes are read off its own row.  A turn is carried as a digest and a word count; texts
don't travel.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourly_archive.llm.storage import stored
from hourly_archive.sources.workspace import new_folder

WORD = r"[^\x20\x09-\x0D]+"
ROOT = b""
#: What a surviving node carries: its path of digests, one for each turn, and the words
#: up to each turn (with a zero in front).
LEVEL = "path array<binary>, words array<long>, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
PATHS = "conv_id long, path array<binary>, words array<long>"


class Trie(NamedTuple):
    """nodes: node (digest of its turns), parent, depth, conv_id (the smallest member),
    n_convs, n_children, n_leaves, saved_tokens.  ended: conv_id and the node at which
    it ends."""

    nodes: DataFrame
    ended: DataFrame


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id, path and words of each conversation; a path's digests each stand for all
    turns so far."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct("turn", digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    told = turns.select("conv_id", turn.alias("told")).groupBy("conv_id").agg(F.sort_array(F.collect_list("told")).alias("told"))
    if conversations is not None:
        told = conversations.select("conv_id").distinct().join(told, "conv_id", "left")

    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            path, words = [], []
            for conversation in batch.column("told").to_pylist():
                so_far, total = ROOT, 0
                path.append([])
                words.append([0])
                for told in conversation or []:
                    so_far = hashlib.md5(so_far + told["digest"]).digest()
                    total += told["words"]
                    path[-1].append(so_far)
                    words[-1].append(total)
            columns = [batch.column("conv_id"), pa.array(path, pa.list_(pa.binary())), pa.array(words, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "path", "words"])

    return told.select(F.col("conv_id").cast("long"), "told").mapInArrow(chained, PATHS)


def last_of(path: str) -> Column:
    """The node that a path leads to."""
    return F.coalesce(F.try_element_at(path, F.lit(-1)), F.lit(ROOT))


def deepest_shared(sequences: DataFrame) -> int:
    """The greatest depth at which two different conversations are still equal."""
    openings = sequences.select(F.posexplode("path").alias("above", "node")).groupBy("above", "node").count()
    return (openings.where("count > 1").agg(F.max("above")).first()[0] or 0) + 1


def grouped(rows: DataFrame, depth: int) -> DataFrame:
    """Nodes at `depth` from the surviving nodes one level below and the conversations
    that end here, all with their paths cut to this depth."""
    own_words = F.try_element_at("words", F.lit(depth + 1)) - F.try_element_at("words", F.lit(depth)) if depth else F.lit(0)
    return (
        rows.groupBy(last_of("path").alias("node"))
        .agg(
            F.any_value("path").alias("path"),
            F.any_value("words").alias("words"),
            F.min("conv_id").alias("conv_id"),
            F.sum("n_convs").alias("n_convs"),
            F.sum("n_children").alias("n_children"),
            F.sum("n_leaves").alias("n_leaves"),
            F.sum("saved_tokens").alias("saved_tokens"),
        )
        .withColumn("n_leaves", F.greatest("n_leaves", F.lit(1)))
        .withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * own_words)
        .drop("node")
    )


def cut(depth: int) -> list[Column]:
    return [F.slice("path", 1, depth).alias("path"), F.slice("words", 1, depth + 1).alias("words")]


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of all conversations.

    `turns` has conv_id, turn, role and text; null roles and texts count as empty, a null
    turn comes first, and turns of equal number follow each other by their digests.
    Repeated rows are turns of their own.  `conversations` (conv_id) adds conversations
    without turns; they end at the root.  Without any conversation there are no nodes."""
    spark = turns.sparkSession
    told = stored(paths(turns, conversations), "paths")
    # Equal conversations first become one sequence, however many there are.
    sequences = stored(
        told.groupBy(last_of("path").alias("node")).agg(
            F.any_value("path").alias("path"), F.any_value("words").alias("words"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")
        ),
        "sequences",
    )
    shared = deepest_shared(sequences)
    length = F.size("path")
    alone = sequences.where(length > shared).drop("node")
    saved_from = lambda turn: (F.col("n_convs") - 1) * (F.element_at("words", -1) - F.element_at("words", turn))
    tails = alone.select("*", length.alias("length"), F.posexplode("path").alias("above", "node")).where(F.col("above") >= shared)
    nodes = tails.select(
        "node",
        F.element_at("path", F.col("above")).alias("parent"),
        (F.col("above") + 1).alias("depth"),
        "conv_id",
        "n_convs",
        (F.col("above") + 1 < F.col("length")).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"),
        saved_from(F.col("above") + 1).alias("saved_tokens"),
    )

    counted = lambda children, leaves, saved: [
        "conv_id", "n_convs", F.lit(children).cast("long").alias("n_children"), F.lit(leaves).cast("long").alias("n_leaves"), saved.alias("saved_tokens")
    ]
    survivors = alone.select(*cut(shared), *counted(1, 1, saved_from(F.lit(shared + 1))))
    levels = new_folder(spark, "trie-levels")
    for depth in range(shared, -1, -1):
        ending = sequences.where(length == depth).select("path", "words", *counted(0, 0, F.lit(0).cast("long")))
        level = f"{levels}/depth={depth}"
        grouped(survivors.union(ending), depth).write.parquet(level)
        below = spark.read.schema(LEVEL).parquet(level)
        survivors = below.select(*cut(max(depth - 1, 0)), "conv_id", "n_convs", F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved_tokens")

    peeled = spark.read.schema(f"{LEVEL}, depth int").parquet(levels)
    top = peeled.select(
        last_of("path").alias("node"),
        F.when(F.col("depth") > 1, F.try_element_at("path", F.lit(-2))).otherwise(F.when(F.col("depth") == 1, F.lit(ROOT))).alias("parent"),
        "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
    )
    return Trie(top.union(nodes), told.select("conv_id", last_of("path").alias("node")))


def with_parents(nodes: DataFrame) -> DataFrame:
    """Adds parent_conv_id, the smallest member of each node's parent (null for the root)."""
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left")


def ends_digests(ended: DataFrame) -> DataFrame:
    """node and ends_sha256: the SHA-256 of the ids that end at a node, ascending and
    joined by commas.  Ids stream through in order, so a node may have any number."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = digest = None
        for batch in batches:
            found = []
            for next_node, conv_id in zip(*(batch.column(name).to_pylist() for name in ("node", "conv_id"))):
                if next_node == node:
                    digest.update(b",%d" % conv_id)
                else:
                    if digest:
                        found.append((node, digest.hexdigest()))
                    node, digest = next_node, hashlib.sha256(b"%d" % conv_id)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["node", "ends_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    rows = ended.repartition("node").sortWithinPartitions("node", "conv_id")
    return rows.select("node", "conv_id").mapInArrow(digests, "node binary, ends_sha256 string")
