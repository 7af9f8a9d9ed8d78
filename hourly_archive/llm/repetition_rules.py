"""Quality rules on the repetition inside a text.

A suffix array over the words of a text puts equal passages next to each other.
Its longest-common-prefix intervals are the maximal repeated passages; their
union says how much of the text is repetition, and the largest value how long one
repeat is.  Texts are sorted many at a time: a suffix first compares by its
document, so documents never meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourly_archive.llm.text_arrays import Texts, in_parts, text_bytes

SPACE = b" \t\n\x0b\x0c\r"
CONTINUATION = bytes(range(0x80, 0xC0))  # bytes that continue a character in UTF-8
SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_long_repeat_words", "longest_repeat")


def suffix_order(words: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of each suffix in sorted order, and how many words it shares with the
    suffix before it.  Sorts by one word, then by twice as many each time; only
    suffixes that are still equal to another take part."""
    n = len(words)
    by_word = np.lexsort((words, doc))
    new = np.append(True, (np.diff(words[by_word]) != 0) | (np.diff(doc[by_word]) != 0))
    rank = np.empty(n + 1, np.int64)
    rank[by_word] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank[n] = -1
    levels, span = [rank.copy()], 1
    while True:
        tied = np.flatnonzero(np.bincount(rank[:n], minlength=n)[rank[:n]] > 1)
        if not len(tied):
            break
        after = np.minimum(tied + span, n)
        after = np.where(doc[np.minimum(after, n - 1)] == doc[tied], rank[after], -1)
        order = np.lexsort((after, rank[tied]))
        tied, after = tied[order], after[order]
        group = rank[tied]
        place = np.arange(len(tied))
        start = np.maximum.accumulate(np.where(np.append(True, np.diff(group) != 0), place, 0))
        new = np.append(True, (np.diff(group) != 0) | (np.diff(after) != 0))
        rank[tied] = group + np.maximum.accumulate(np.where(new, place, 0)) - start
        levels.append(rank.copy())
        span *= 2
    order = np.argsort(rank[:n])
    a, b, shared = order[:-1].copy(), order[1:].copy(), np.zeros(n, np.int64)
    for level in range(len(levels) - 1, -1, -1):
        same = np.flatnonzero((levels[level][a] == levels[level][b]) & (a < n) & (b < n))
        shared[same + 1] += 1 << level
        a[same] = np.minimum(a[same] + (1 << level), n)
        b[same] = np.minimum(b[same] + (1 << level), n)
    return order, shared


def covered(start: np.ndarray, length: np.ndarray, least: int, n: int) -> np.ndarray:
    """Marks the words of repeats that have at least `least` words."""
    long = length >= least
    depth = np.zeros(n + 1, np.int64)
    np.add.at(depth, start[long], 1)
    np.add.at(depth, (start + length)[long], -1)
    return np.cumsum(depth[:-1]) > 0


def repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def counted(texts: list[bytes], long_words: int) -> dict[str, np.ndarray]:
    """The COUNTS of each text."""
    t = Texts(texts)
    start, end, doc = t.words()
    total = {name: np.zeros(len(texts), np.int64) for name in COUNTS}
    total["n_words"] = np.bincount(doc, minlength=len(texts))
    total["word_chars"] = np.array([len(x.translate(None, SPACE + CONTINUATION)) for x in texts])
    total["n_symbols"] = np.array([len(x) - len(x.translate(None, SYMBOLS)) for x in texts])
    total["n_dup_lines"] = np.array([repeated_lines(x) for x in texts])
    if len(doc):
        order, shared = suffix_order(np.unique(t.hashes(start, end), return_inverse=True)[1], doc)
        length = np.maximum(shared, np.append(shared[1:], 0))
        for name, least in (("n_repeat_words", WINDOW_WORDS), ("n_long_repeat_words", long_words)):
            total[name] = np.bincount(doc[covered(order, length, least, len(doc))], minlength=len(texts))
        np.maximum.at(total["longest_repeat"], doc[order], length)
    return total


def repetition(docs: DataFrame, long_words: int = 10, max_long_share: float = 0.15, max_repeat: int = 50) -> DataFrame:
    """COUNTS, base_failed and kept for each row.

    base_failed: fewer than 10 words, or more than a fifth of them in passages of 5
    words that the text has twice.  kept: not base_failed, at most max_long_share of
    the words in repeats of at least long_words words, and no repeat longer than
    max_repeat words.  Words are runs of characters other than space and \\x09-\\x0D.
    A null text has no words and fails."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            counts = counted(text_bytes(batch.column("text")), long_words)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(counts[c]) for c in COUNTS)], ["doc_id", *COUNTS])

    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measured, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    fine = (F.col("n_long_repeat_words") <= max_long_share * F.col("n_words")) & (F.col("longest_repeat") <= max_repeat)
    return rows.withColumn("base_failed", failed).withColumn("kept", ~failed & fine)
