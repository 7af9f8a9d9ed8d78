"""Removal of byte strings that an earlier document already has.

Rolling-hash triggers mark places in each text, the same ones wherever a passage lies, and
every string of `length` bytes holds a trigger.  A phrase is a trigger with the bytes around
it that such a string can reach into.

All documents look their phrases up by hash, which tells the first document that has each.
A later document's copy of a phrase is a repeat without a look at its strings.  Only for
phrases that share a trigger but differ, which are those at the borders of repeats, is each
string of `length` bytes looked up, under its own hash: however many documents go on
differently after a passage that they share, their strings spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hourly_archive.llm.exchange import Distinct, answered, bucket_count, documents_of, earlier_answer, in_order, packed, runs
from hourly_archive.llm.text_arrays import Texts, first_of_run, least_of_windows, windows_led_by

TRIGGER_BYTES = 20
CROWD = 4  # phrases of one trigger that a chunk looks up
REPEATED, OPEN = 1, 2  # the dictionary's answers


def trigger_hashes(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all strings of TRIGGER_BYTES, and whether the string of `length`
    bytes from each place on lies inside one document.  The least hash in such a
    string is its trigger."""
    n = len(texts.bytes)
    if n < length:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    hashes = texts.hashes(slice(0, n - TRIGGER_BYTES + 1), slice(TRIGGER_BYTES, n + 1))
    inside = np.ones(n - length + 1, bool)
    across = texts.end[:, None] - np.arange(length)
    inside[across[(across >= 0) & (across < len(inside))]] = False
    return hashes, inside


class Phrases:
    """The phrases of a chunk, and its dictionary: each distinct phrase with the
    chunk's first document that has it.  Where more than CROWD phrases share a
    trigger, two are looked up, which shows the others' chunks that phrases of this
    trigger differ; all of them count as open."""

    def __init__(self, docs: bytes, length: int):
        self.ids, self.order, texts = documents_of(docs)
        self.texts, self.length = Texts(texts), length
        self.hashes, self.inside = trigger_hashes(self.texts, length)
        self.at = least_of_windows(self.hashes, self.inside) if len(self.hashes) else np.zeros(0, np.int64)
        trigger = self.hashes[self.at]
        doc = np.searchsorted(self.texts.end, self.at, side="right")
        self.start = np.maximum(self.texts.start[doc], self.at - (length - TRIGGER_BYTES))
        self.end = np.minimum(self.texts.end[doc], self.at + length)
        content = self.texts.hashes(self.start, self.end)
        self.doc = self.order[doc]
        by_phrase = np.lexsort((self.doc, content, trigger))
        new = first_of_run(trigger[by_phrase], content[by_phrase])
        self.first = by_phrase[new]
        self.entry = np.empty(len(by_phrase), np.int64)
        self.entry[by_phrase] = np.cumsum(new) - 1
        self.trigger, self.content = trigger[self.first], content[self.first]
        same = runs(self.trigger)
        self.crowded = np.bincount(same, minlength=len(same))[same] > CROWD
        self.asked = np.flatnonzero(~self.crowded | (np.arange(len(same)) - same < 2))

    def answers(self, known: list | None, buckets: int) -> np.ndarray:
        """What the dictionary says of each phrase."""
        out = np.zeros(len(self.first), np.uint8)
        out[self.asked] = in_order(known, self.trigger[self.asked], buckets, np.uint8)
        out[self.crowded & (out != REPEATED)] = OPEN
        return out

    def strings(self, answers: np.ndarray) -> tuple[np.ndarray, Distinct]:
        """Where the strings of `length` bytes start whose trigger is that of an open
        phrase, and the distinct ones among them."""
        if not len(self.hashes):
            return self.at, Distinct(self.hashes, self.at)
        start = windows_led_by(self.at[(answers == OPEN)[self.entry]], self.hashes, self.inside)
        doc = self.order[np.searchsorted(self.texts.end, start, side="right")]
        return start, Distinct(self.texts.hashes(start, start + self.length), doc)


def dictionary_answer(trigger: np.ndarray, doc: np.ndarray, content: np.ndarray) -> np.ndarray:
    """REPEATED where a smaller document has the phrase; OPEN for the first copy
    of a phrase whose trigger also stands in another phrase."""
    order = np.lexsort((doc, content, trigger))
    t, d, c = trigger[order], doc[order], content[order]
    repeated = d > d[runs(t, c)]
    starts = np.flatnonzero(first_of_run(t))
    if not len(starts):
        return np.zeros(0, np.uint8)
    varied = np.minimum.reduceat(c, starts) < np.maximum.reduceat(c, starts)
    out = np.empty(len(order), np.uint8)
    out[order] = np.where(repeated, REPEATED, np.where(np.repeat(varied, np.diff(starts, append=len(t))), OPEN, 0))
    return out


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Removes every byte covered by a string of `length` bytes that also starts
    in a document with a smaller doc_id, judged on the texts as given.

    Takes doc_id and text and gives one row for each document: doc_id, n_bytes,
    removed (the maximal removed runs, as start and end in bytes) and kept (the
    other bytes, which need not be whole characters).  A null text counts as
    empty.  A null doc_id counts as the largest; documents with equal ids don't
    count as earlier than each other.  `length` is 32 or more."""

    def ask_dictionary(docs: bytes) -> tuple[np.ndarray, ...]:
        p = Phrases(docs, length)
        return p.trigger[p.asked], p.doc[p.first[p.asked]], p.content[p.asked]

    def ask_strings(docs: bytes, known: list | None) -> tuple[np.ndarray, ...]:
        p = Phrases(docs, length)
        strings = p.strings(p.answers(known, buckets))[1]
        return strings.keys, strings.doc, strings.keys.astype(np.uint16)

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield without_repeats(row["docs"], row["phrases"], row["strings"])

    def without_repeats(docs: bytes, known: list | None, found: list | None) -> pa.RecordBatch:
        p = Phrases(docs, length)
        answers = p.answers(known, buckets)
        whole = (answers == REPEATED)[p.entry] | (p.doc > p.doc[p.first][p.entry])
        depth = np.zeros(len(p.texts.bytes) + 1, np.int32)
        np.add.at(depth, p.start[whole], 1)
        np.add.at(depth, p.end[whole], -1)
        start, strings = p.strings(answers)
        start = start[in_order(found, strings.keys, buckets, bool)[strings.entry] | strings.later]
        depth[start] += 1
        depth[start + length] -= 1
        gone = np.cumsum(depth[:-1]) > 0
        edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
        start, end = edges[::2], edges[1::2]
        doc = np.searchsorted(p.texts.end, start, side="right")
        kept, size = [], p.texts.end - p.texts.start
        for a, b in zip(p.texts.start, p.texts.end):
            kept.append(p.texts.bytes[a:b][~gone[a:b]].tobytes())
        spans = pa.StructArray.from_arrays([pa.array(start - p.texts.start[doc]), pa.array(end - p.texts.start[doc])], ["start", "end"])
        offsets = pa.array(np.searchsorted(doc, np.arange(len(size) + 1)), pa.int32())
        return pa.RecordBatch.from_arrays([p.ids, pa.array(size), pa.ListArray.from_arrays(offsets, spans), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])

    chunks = packed(docs)
    buckets = bucket_count(chunks)
    chunks = answered(chunks, ask_dictionary, dictionary_answer, buckets, "phrases")
    chunks = answered(chunks, ask_strings, earlier_answer, buckets, "strings")
    return chunks.mapInArrow(removed, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
