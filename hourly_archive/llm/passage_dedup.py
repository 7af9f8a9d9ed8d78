"""Removal of word sequences that an earlier document already has.

The suffix tree of a corpus, whose suffixes start at words, has an internal
node `words` deep for each passage of that many words that occurs twice.  Three
passes find these nodes without building the rest of the tree:

1. Suffixes that cannot reach such a node are pruned.  A repeated passage holds
   only repeated strings of PROBE_WORDS words; a sample of those strings, at
   least one from each passage, is counted over the corpus.
2. The other suffixes are split into groups by a prefix.  Prefixes are counted
   over the whole corpus, on a sample of the nodes, and frequent ones are extended
   by more words, so a group's size does not follow its first words.  The counts
   decide where a suffix goes, never whether it counts.
3. Each group is one subtree.  Its nodes at the given depth are runs of equal
   suffixes, and the smallest document of a node keeps its copy.

Overlapping removed passages join, so what goes are the maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourly_archive.llm.exchange import Distinct, answered, bucket_count, documents_of, earlier_answer, in_order, packed
from hourly_archive.llm.storage import stored
from hourly_archive.llm.text_arrays import Texts, first_of_run, least_of_windows, windows_led_by

PROBE_WORDS = 5
PREFIX_WORDS = (1, 2, 3, 5, 8)


class Suffixes:
    """The word suffixes of a chunk that have at least `words` words."""

    def __init__(self, docs: bytes, words: int):
        self.ids, self.order, texts = documents_of(docs)
        self.split = [t.split() for t in texts]
        self.texts = Texts([b" ".join(w) for w in self.split])
        self.start, self.end, doc = self.texts.words()
        self.doc, self.words = self.order[doc], words
        self.first_word = np.searchsorted(doc, np.arange(len(texts) + 1))
        n = max(0, len(doc) - words + 1)
        self.inside = doc[:n] == doc[len(doc) - n :]

    def hashes(self, at: np.ndarray, words: int) -> np.ndarray:
        """Of the first `words` words of the suffixes `at`."""
        return self.texts.hashes(self.start[at], self.end[at + words - 1])

    def probes(self) -> tuple[np.ndarray, np.ndarray]:
        """Where the sampled strings start, and their hashes."""
        if not len(self.inside):
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        self.strings = self.hashes(np.arange(len(self.doc) - PROBE_WORDS + 1), PROBE_WORDS)
        at = least_of_windows(self.strings, self.inside)
        return at, self.strings[at]

    def surviving(self, at: np.ndarray) -> np.ndarray:
        """Suffixes whose own sampled string, the least of their first `words`
        words, is among those that start `at`."""
        if not len(self.inside):
            return at
        return windows_led_by(at, self.strings, self.inside)


def frequent_prefixes(prefixes: DataFrame, buckets: int) -> dict[int, np.ndarray]:
    """Prefixes that start more than a quarter of a group's share of the sampled nodes,
    by their number of words.  There are at most four for each group and length.

    Takes words (of the prefix), prefix (its hash) and n, the nodes of one chunk."""
    counts = stored(prefixes.groupBy("words", "prefix").agg(F.sum("n").alias("n")), "prefixes")
    total = counts.where(F.col("words") == PREFIX_WORDS[0]).agg(F.sum("n")).first()[0] or 0
    often = counts.where(F.col("n") > total / buckets / 4).toArrow()
    length, prefix = often["words"].to_numpy(), often["prefix"].to_numpy().view(np.uint64)
    return {p: np.sort(prefix[length == p]) for p in PREFIX_WORDS}


def shared_answer(key: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether a key has more than one document."""
    order = np.lexsort((doc, key))
    starts = np.flatnonzero(first_of_run(key[order]))
    out = np.empty(len(order), bool)
    if len(starts):
        d = doc[order]
        several = np.minimum.reduceat(d, starts) < np.maximum.reduceat(d, starts)
        out[order] = np.repeat(several, np.diff(starts, append=len(d)))
    return out


def remove_passages(docs: DataFrame, words: int = 13) -> DataFrame:
    """Removes every word covered by a sequence of `words` words that also starts
    in a document with a smaller doc_id, judged on the texts as given.

    Words are runs of characters other than space and \\x09-\\x0D.  Takes doc_id and
    text and gives one row for each document: doc_id, n_words, removed (the maximal
    removed runs, as start and end in words) and kept (the other words joined by
    one space).  A null text has no words.  A null doc_id counts as the largest;
    documents with equal ids don't count as earlier than each other."""

    def ask_probes(docs: bytes) -> tuple[np.ndarray, ...]:
        s = Suffixes(docs, words)
        at, keys = s.probes()
        probes = Distinct(keys, s.doc[at])
        return probes.keys, probes.doc

    def tree(docs: bytes, counted: list | None) -> tuple[Suffixes, np.ndarray, Distinct]:
        """The suffixes left after pruning, and their nodes in this chunk."""
        s = Suffixes(docs, words)
        at, keys = s.probes()
        probes = Distinct(keys, s.doc[at])
        shared = in_order(counted, probes.keys, buckets, bool)
        shared[probes.entry[probes.later]] = True
        left = s.surviving(at[shared[probes.entry]])
        return s, left, Distinct(s.hashes(left, words), s.doc[left])

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many of a chunk's nodes start with each prefix, on one node in 256."""
        for batch in batches:
            for row in batch.to_pylist():
                s, left, nodes = tree(row["docs"], row["probes"])
                some = left[nodes.first[nodes.keys >> np.uint64(56) == 0]]
                for p in PREFIX_WORDS:
                    prefix, n = np.unique(s.hashes(some, p), return_counts=True)
                    yield pa.RecordBatch.from_pydict({"words": np.full(len(n), p), "prefix": prefix.view(np.int64), "n": n})

    def routed(s: Suffixes, at: np.ndarray, path: np.ndarray) -> np.ndarray:
        """The hash of each suffix's path; its lowest bits are those of its prefix."""
        group, longer = path.copy(), np.ones(len(at), bool)
        for p in PREFIX_WORDS:
            some = np.flatnonzero(longer)
            prefix = s.hashes(at[some], p)
            longer[some] = np.isin(prefix, frequent[p])
            group[some[~longer[some]]] = prefix[~longer[some]]
        return path & ~low | group & low

    def ask_nodes(docs: bytes, counted: list | None) -> tuple[np.ndarray, ...]:
        s, left, nodes = tree(docs, counted)
        return routed(s, left[nodes.first], nodes.keys), nodes.doc, (nodes.keys & low).astype(np.uint16 if buckets <= 1 << 16 else np.uint32)

    def without_passages(docs: bytes, counted: list | None, known: list | None) -> pa.RecordBatch:
        s, left, nodes = tree(docs, counted)
        earlier = in_order(known, routed(s, left[nodes.first], nodes.keys), buckets, bool)
        start = left[earlier[nodes.entry] | nodes.later]
        depth = np.zeros(len(s.doc) + 1, np.int64)
        depth[start] += 1
        depth[start + words] -= 1
        gone = np.cumsum(depth[:-1]) > 0
        removed, kept = [], []
        for a, b, split in zip(s.first_word[:-1], s.first_word[1:], s.split):
            edges = np.flatnonzero(np.diff(gone[a:b], prepend=False, append=False)).tolist()
            removed.append([{"start": x, "end": y} for x, y in zip(edges[::2], edges[1::2])])
            cuts = [0, *edges, b - a]
            kept.append(b" ".join(w for x, y in zip(cuts[::2], cuts[1::2]) for w in split[x:y]))
        spans = pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
        return pa.RecordBatch.from_arrays([s.ids, pa.array(np.diff(s.first_word)), spans, pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "removed", "kept"])

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield without_passages(row["docs"], row["probes"], row["nodes"])

    chunks = packed(docs)
    buckets = bucket_count(chunks)
    low = np.uint64(max(buckets, 1 << 16) - 1)
    chunks = answered(chunks, ask_probes, shared_answer, buckets, "probes")
    counts = chunks.select("docs", "probes").mapInArrow(prefixes, "words long, prefix long, n long")
    frequent = frequent_prefixes(counts, buckets)
    chunks = answered(chunks, ask_nodes, earlier_answer, buckets, "nodes")
    return chunks.mapInArrow(removed, "doc_id long, n_words long, removed array<struct<start: long, end: long>>, kept string")
