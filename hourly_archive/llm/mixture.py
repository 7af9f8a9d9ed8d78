"""Mixing the sources of a corpus to target weights.

Each source should give a share of the mix in proportion to its weight.  A small
source would have to repeat too often for that, so it is clamped at a number of
epochs, and what it cannot give goes to the others by weight until none is above
its limit.  That is water-filling: clamped sources give all they may, and one
level times the weight is what each other source gives.

A source's documents all come as often as its target holds the whole source.
The rest of the target is taken from its documents in a seeded random order; the
document in which it ends comes with its first words only.  One row for each
source says where its order ends, so no source is ever sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourly_archive.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]*"
SLOTS = 4096
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def repeating_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Adds `weight` to a table of sources: the given weights in turn, by code point
    of the source with null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    return sources.withColumn("weight", F.get(F.lit(list(weights)), F.pmod(place, F.lit(len(weights)))).cast("double"))


def targets(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Adds `target` to sources with `source_size` and `weight`.  In ascending order
    of limit by weight, a source is clamped if its part of what the sources before it
    leave over reaches its limit."""
    limit = F.col("source_size") * max_epochs
    order = Window.orderBy(limit / F.col("weight"), F.col("source").isNull(), "source")
    before, after, everything = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    return (
        sources.withColumn("level", F.greatest(left, F.lit(0.0)) / F.sum("weight").over(after))
        .withColumn("clamped", F.col("level") * F.col("weight") >= limit)
        .withColumn("level", F.min(F.when(~F.col("clamped"), F.struct(limit / F.col("weight"), "level"))).over(everything)["level"])
        .withColumn("target", F.when(F.col("clamped"), limit).otherwise(F.col("level") * F.col("weight")))
        .drop("level", "clamped")
    )


def place(seed: int) -> Column:
    """A document's place in its source's random order."""
    return F.xxhash64(F.lit(seed), "doc_id")


def mixing_plan(docs: DataFrame, weights: tuple[float, ...], max_epochs: float, seed: int) -> DataFrame:
    """One row for each source: source, source_size, target, whole (times that all of
    it comes), last (the place in its order where the rest ends) and rest (words
    taken there)."""
    sized = stored(docs.select("source", place(seed).alias("place"), word_count(F.col("text")).alias("size")), "sizes")
    slot = F.pmod(F.shiftrightunsigned("place", 32), F.lit(SLOTS))
    slots = stored(sized.groupBy("source", slot.alias("slot")).agg(F.sum("size").alias("size")), "slots")
    sources = repeating_weights(slots.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = targets(sources, max_epochs).withColumn("whole", whole.cast("long"))
    sources = stored(sources.withColumn("rest", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long")), "sources")

    def ends(rows: DataFrame, order: str) -> DataFrame:
        """The row of each source in which `rest` ends, with what is left for it."""
        before = Window.partitionBy("source").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        rows = rows.withColumn("left", F.col("rest") - F.coalesce(F.sum("size").over(before), F.lit(0)))
        return rows.where("left > 0 AND left <= size")

    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    last_slot = ends(slots.join(sources.select(F.col("source").alias("of"), "rest"), F.col("source").eqNullSafe(F.col("of"))), "slot")
    last_slot = last_slot.select(F.col("source").alias("of"), F.col("slot").alias("last_slot"), F.col("left").alias("rest"))
    inside = sized.join(last_slot, F.col("source").eqNullSafe(F.col("of")) & (slot == F.col("last_slot")))
    inside = inside.groupBy("source", "place", "last_slot", "rest").agg(F.sum("size").alias("size"))
    last = ends(inside, "place").select(F.col("source").alias("of"), "last_slot", F.col("place").alias("last"), F.col("left").alias("last_words"))
    return stored(sources.join(last, F.col("source").eqNullSafe(F.col("of")), "left").drop("of", "rest", "weight"), "plan")


def counted(docs: DataFrame, weights: tuple[float, ...], max_epochs: float, seed: int) -> DataFrame:
    """Adds what `mixed` describes to doc_id, source, text and any column `others`."""
    plan = mixing_plan(docs, weights, max_epochs, seed).withColumnRenamed("source", "plan_source")
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    key, slots = place(seed), F.pmod(F.shiftrightunsigned(place(seed), 32), F.lit(SLOTS))
    before_last = (slots < F.col("last_slot")) | ((slots == F.col("last_slot")) & (key < F.col("last")))
    part = F.when(before_last, F.col("size")).when(key == F.col("last"), F.least("size", "last_words")).otherwise(0)
    return (
        docs.withColumn("size", word_count(F.col("text")))
        .join(plan, F.col("source").eqNullSafe(F.col("plan_source")))
        .withColumn("part", F.coalesce(part, F.lit(0)).cast("long"))
        .withColumn("taken", F.col("whole") * F.col("size") + F.col("part"))
        .drop("plan_source", "last_slot", "last", "last_words")
    )


def mixed(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: float = 3, seed: int = 42) -> DataFrame:
    """doc_id and source of each document with size (words), source_size, target (of its
    source), whole (times it comes in full), part (words of one more copy) and taken
    (words in all).

    Takes doc_id, source and text.  Documents without a source form one source.
    Documents without words, null texts included, come as often as their source does
    in full, and add nothing.  Rows that are equal in doc_id share a place in their
    source's order; if it ends there, each may give as many words as are left."""
    return counted(docs.select("doc_id", "source", "text"), weights, max_epochs, seed).drop("text")


def repeated(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: float = 3, seed: int = 42) -> DataFrame:
    """The mix itself: the rows of `docs`, each as often as `mixed` says.  A copy that is
    shorter than its document is its text up to the end of a word, white space included."""
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("others")
    mix = counted(docs.select("doc_id", "source", "text", others), weights, max_epochs, seed)
    in_full = F.col("part") >= F.greatest("size", F.lit(1))
    copies = F.array_repeat("text", (F.col("whole") + in_full.cast("long")).cast("int"))
    first_words = F.slice(F.regexp_extract_all("text", F.lit(SPACE + WORD), F.lit(0)), F.lit(1), F.col("part").cast("int"))
    shorter = F.concat(copies, F.array(F.array_join(first_words, "")))
    copies = F.when((F.col("part") > 0) & ~in_full, shorter).otherwise(copies)
    return mix.select("others", F.explode(copies).alias("text")).select(*(c if c == "text" else f"others.{c}" for c in docs.columns))
