"""Byte-level byte-pair encoding, and decoding.

A word's merges depend on its bytes alone, so each distinct word is encoded once
and a text's ids are those of its words in turn.  Encoding folds the ranked merges
over the word's bytes: the neighbours whose joined bytes have the lowest rank are
joined, until no neighbours have one.  The words of a batch are folded together, one
join in each of them at a time.  Decoding joins the bytes of the ids.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourly_archive.llm.text_arrays import in_parts, with_binary
from hourly_archive.llm.text_pieces import pieces

#: Splits a text into the words that merges stay inside.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_PIECES = 250_000
LONG_WORD = 48  # bytes; longer words are folded one by one
NO_RANK = np.iinfo(np.int64).max


def load_ranks(path: str) -> dict[bytes, int]:
    """Ranks of byte strings, from a file with one base64 string and rank in a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merged(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one word.  Takes n log n steps for n bytes."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    end = list(range(1, size + 1))  # of the token that starts at each byte
    before = list(range(-1, size))  # start of the token before each one
    pairs = [(ranks[word[i : i + 2]], i, i + 1, i + 2) for i in range(size - 1) if word[i : i + 2] in ranks]
    heapq.heapify(pairs)
    while pairs:
        _, start, middle, stop = heapq.heappop(pairs)
        if end[start] != middle or end[middle] != stop:
            continue  # one of the two has been joined to another
        end[start], end[middle], before[stop] = stop, 0, start
        if start and (rank := ranks.get(word[before[start] : stop])) is not None:
            heapq.heappush(pairs, (rank, before[start], start, stop))
        if stop < size and (rank := ranks.get(word[start : end[stop]])) is not None:
            heapq.heappush(pairs, (rank, start, stop, end[stop]))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[word[start : end[start]]])
        start = end[start]
    return ids


def joining_pairs(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of tokens that joins to a token, as one sorted number each, and the
    ranks they join to."""
    found = [
        (ranks[token[:i]] << 32 | ranks[token[i:]], rank)
        for token, rank in ranks.items()
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    pairs, joined = np.array(sorted(found) + [(NO_RANK, NO_RANK)], "i8").T.copy()
    return pairs, joined


def merged_together(words: list[bytes], ranks: dict[bytes, int], joining: tuple[np.ndarray, np.ndarray]) -> list[bytes]:
    """The ids of each word as little-endian 32-bit integers.  Holds a table as wide as
    the longest word."""
    pairs, joined = joining

    def rank(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 32 | right
        at = np.searchsorted(pairs, pair)
        return np.where(pairs[at] == pair, joined[at], NO_RANK)

    size = np.fromiter(map(len, words), "i8", len(words))
    width = int(size.max(initial=0))
    single = np.array([ranks[bytes([b])] for b in range(256)], "i8")
    text = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), "u1").reshape(len(words), width)
    # A column without a token on either side spares the tests for a word's ends.
    token = np.full((len(words), width + 2), -1, "i8")
    token[:, 1:-1] = np.where(np.arange(width) < size[:, None], single[text], -1)
    low = np.full(token.shape, NO_RANK)
    low[:, :-1] = rank(token[:, :-1], token[:, 1:])
    before, after = (np.tile(np.arange(width + 2, dtype="i2") + step, (len(words), 1)) for step in (-1, 1))
    rows = np.arange(len(words))
    while rows.size:
        start = low[rows].argmin(axis=1)
        new = low[rows, start]
        found = new < NO_RANK
        rows, start, new = rows[found], start[found], new[found]
        gone, previous = after[rows, start], before[rows, start]
        following = after[rows, gone]
        token[rows, start], token[rows, gone], low[rows, gone] = new, -1, NO_RANK
        after[rows, start], before[rows, following] = following, start
        low[rows, start] = rank(new, token[rows, following])
        low[rows, previous] = rank(token[rows, previous], new)
    ids = token[token >= 0].astype("<i4").tobytes()
    ends = np.cumsum((token >= 0).sum(axis=1)) * 4
    return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """doc_id and ids (array of int) of each row's whole text; a null text has none.
    `ranks` must hold every single byte."""
    split = regex.compile(PATTERN)
    joining = joining_pairs(ranks)

    def add(new: set[str], known: dict[str, bytes]) -> None:
        cut = {piece: [word.encode() for word in split.findall(piece)] for piece in new}
        words = set().union(*cut.values())
        short = [word for word in words if len(word) <= LONG_WORD and word not in ranks]
        ids = dict(zip(short, merged_together(short, ranks, joining)))
        for word in words.difference(ids):
            ids[word] = np.array(merged(word, ranks), "<i4").tobytes()
        known.update((piece, b"".join(map(ids.__getitem__, found))) for piece, found in cut.items())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, bytes] = {}
        for batch in in_parts(batches):
            if len(known) > KNOWN_PIECES:
                known.clear()
            cut = [pieces(t or "") for t in batch.column("text").to_pylist()]
            add(set().union(*cut).difference(known), known)
            found = [b"".join(map(known.__getitem__, c)) for c in cut]
            offsets = np.cumsum([0, *(len(f) // 4 for f in found)])
            ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encoded, "doc_id long, ids array<int>")


def decode(rows: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Adds `decoded` to rows with `ids`: the bytes of all ids, joined."""
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            texts = [b"".join(map(tokens.__getitem__, row.values.to_numpy().tolist())) if row.is_valid else b"" for row in ids]
            yield batch.append_column("decoded", pa.array(texts, pa.binary()))

    return rows.mapInArrow(joined, with_binary(rows.schema, "decoded"))
