"""Grouping spelling variants of the words of a corpus.

Words that differ by one letter are found with two tries, one of the words and one of
the reversed words.  Each node has a number.  A word is a pair of nodes at every place:
the one its first letters lead to and the one its last letters lead to.  Two words with a
letter left out between the same pair differ by that letter alone, and a word that
has the pair with nothing left out is the other without its letter.  So equal pairs of
integers give exactly the neighbours, and no word is compared with any other.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourly_archive.llm.storage import stored
from hourly_archive.llm.text_arrays import in_parts, text_bytes

#: Lower-case a-z and all letters from U+00C0 to U+00FF.
LETTER = "[a-zÀ-ÿ]"
#: Nodes this near to a root are numbered by their letters, one byte each.
SHALLOW = 7
#: Distinct words that a task holds before it hands their counts on.
WORDS_HELD = 300_000


def word_counts(docs: DataFrame, min_letters: int) -> DataFrame:
    """word and n of every run of letters of at least `min_letters`.  Only A-Z are lower-cased."""
    pattern = re.compile(f"{LETTER}{{{min_letters},}}")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def told() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in in_parts(batches):
            for raw in text_bytes(batch.column("text")):
                counts.update(pattern.findall(raw.lower().decode()))
            if len(counts) > WORDS_HELD:
                yield told()
                counts.clear()
        yield told()

    return docs.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def deep_paths(word: str) -> Iterator[tuple[int, bytes]]:
    """Depth and digest of the path of each of a word's nodes below SHALLOW, for the
    reversed trie with negative depths."""
    for sign, letters in ((1, word), (-1, word[::-1])):
        path = hashlib.blake2b(letters[:SHALLOW].encode(), digest_size=16, person=b"%d" % sign)
        for depth in range(SHALLOW, len(letters)):
            path.update(letters[depth].encode())
            yield sign * (depth + 1), path.digest()


def numbered_nodes(words: DataFrame) -> DataFrame:
    """Adds nodes to rows of id and word: the numbers of the word's nodes below SHALLOW,
    by depth.  Each distinct path is one node with one number."""

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, words = batch.column("id").to_pylist(), batch.column("word").to_pylist()
            rows = [(i, *node) for i, word in zip(ids, words) for node in deep_paths(word)]
            if rows:
                types = (pa.int64(), pa.int32(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["id", "depth", "path"])

    deep = stored(words.select("id", "word").mapInArrow(spelled, "id long, depth int, path binary"), "paths")
    numbers = stored(deep.select("path").distinct().withColumn("node", -1 - F.monotonically_increasing_id()), "nodes")
    by_word = deep.join(numbers, "path").groupBy("id").agg(F.collect_list(F.struct("depth", "node")).alias("nodes"))
    return words.join(by_word, "id", "left")


def node_pairs(word: str, deep: dict[int, int]) -> Iterator[tuple[int, int, bool, bool]]:
    """The pairs of nodes around each letter left out, and around each gap between letters:
    forward node, backward node, whether the pair holds the whole word, and whether a
    left-out letter differs from the one before it (leaving out either of two equal
    letters gives the same word, which must count once)."""

    def node(depth: int, letters: str) -> int:
        return deep[depth] if abs(depth) > SHALLOW else int.from_bytes(b"\1" + letters.encode("latin-1"), "big")

    size = len(word)
    forward = [node(i, word[:i] if i <= SHALLOW else "") for i in range(size + 1)]
    backward = [node(i - size, word[i:] if size - i <= SHALLOW else "") for i in range(size + 1)]
    for i in range(size + 1):
        yield forward[i], backward[i], True, True
        if i < size:
            yield forward[i], backward[i + 1], False, i == 0 or word[i] != word[i - 1]


def near_words(words: DataFrame) -> DataFrame:
    """id, n_near and best of each word that has neighbours: how many, and the least id
    among them.  `words` has id and word.

    The words with one pair of nodes differ in a single letter, so there are at most as
    many as letters exist."""

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[] for _ in range(5)]
            for i, word, nodes in zip(*(batch.column(name).to_pylist() for name in ("id", "word", "nodes"))):
                pairs = list(node_pairs(word, {x["depth"]: x["node"] for x in nodes or ()}))
                for column, values in zip(columns, zip(*pairs)):
                    column.extend(values)
                columns[-1].extend([i] * len(pairs))
            types = (pa.int64(), pa.int64(), pa.bool_(), pa.bool_(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["first", "last", "whole", "once", "id"])

    pairs = numbered_nodes(words).select("id", "word", "nodes").mapInArrow(paired, "first long, last long, whole boolean, once boolean, id long")
    groups = pairs.groupBy("first", "last").agg(F.collect_list(F.struct("id", "whole", "once")).alias("words")).where(F.size("words") > 1)

    def near(me: Column, other: Column) -> Column:
        replaced = ~me["whole"] & ~other["whole"] & (me["id"] != other["id"])
        return replaced | (me["whole"] & ~other["whole"] & other["once"]) | (other["whole"] & ~me["whole"] & me["once"])

    found = groups.select("words", F.explode("words").alias("me")).select(
        F.col("me.id").alias("id"), F.filter("words", lambda other: near(F.col("me"), other)).alias("near")
    )
    return (
        found.where(F.size("near") > 0)
        .groupBy("id")
        .agg(F.sum(F.size("near")).alias("n_near"), F.min(F.array_min(F.transform("near", lambda x: x["id"]))).alias("best"))
    )


def ends_of(ways: DataFrame) -> DataFrame:
    """Where the ways (id, next) lead in the end: id and root of every id that has a way.

    Each step doubles the part of the way that is known, so few steps reach the end."""
    known = stored(ways.select("id", F.col("next").alias("root")), "ways")
    while True:
        further = known.select(F.col("id").alias("root"), F.col("root").alias("next"))
        moved = stored(known.join(further, "root", "left").select("id", "root", "next"), "ways")
        if moved.where(F.col("next").isNotNull()).isEmpty():
            return known
        known = moved.select("id", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, min_letters: int = 5, min_count: int = 3, dominance: int = 2) -> DataFrame:
    """Each word of the texts with the more usual spelling it is a variant of.

    Words are runs of at least `min_letters` letters that occur `min_count` times or more.
    Columns: word, n, n_near (words one letter away), form (the most frequent of them, of
    equal ones the first in code-point order, if at least `dominance` times as frequent as
    the word, else null), form_n, root (the word that the forms lead to; the word itself
    without a form).  Null and empty texts have no words, and repeated rows count again."""
    counts = word_counts(docs, min_letters).where(F.col("n") >= min_count)
    # Ids follow frequency and then code points, so the least id is the preferred form.
    words = stored(counts.orderBy(F.desc("n"), "word").withColumn("id", F.monotonically_increasing_id()), "words")
    named = lambda i, *names: words.select(F.col("id").alias(i), *[F.col(old).alias(new) for old, new in names])
    found = words.join(near_words(words), "id", "left").join(named("best", ("word", "form"), ("n", "form_n")), "best", "left")
    usual = F.col("form_n") >= dominance * F.col("n")
    chosen = {name: F.when(usual, F.col(name)) for name in ("best", "form", "form_n")}
    forms = stored(found.withColumns(chosen), "forms")
    roots = ends_of(forms.where(F.col("best").isNotNull()).select("id", F.col("best").alias("next")))
    return forms.join(roots.join(named("root", ("word", "root_word")), "root").select("id", "root_word"), "id", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form", "form_n", F.coalesce("root_word", "word").alias("root")
    )
