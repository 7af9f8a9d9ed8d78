"""Questions that chunks of documents ask the whole corpus.

A row for every substring of a corpus would be many times the corpus.  Here
documents are packed into compressed chunks of a few megabytes.  A chunk asks
about its substrings in arrays, one array for each bucket of keys; the task
that holds a bucket sees that bucket's keys from all chunks and answers each
array with an array of the same length.  A chunk asks about a key once,
however often it has it, so a passage that fills the corpus costs a bucket one
entry for each chunk.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourly_archive.llm.storage import stored
from hourly_archive.llm.text_arrays import first_of_run, text_bytes, text_lengths

CHUNK_BYTES = 2 << 20
BUCKET_BYTES = 8 << 20
LAST_ID = np.iinfo(np.int64).max

Arrays = tuple[np.ndarray, ...]


def packed(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Packs (doc_id, text) into a stored table of chunks: chunk, n_bytes and
    `docs`, a compressed Arrow stream.  A longer text makes a chunk of its own size."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, waiting, size = TaskContext.get().partitionId() << 32, [], 0

        def closed() -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            table = pa.Table.from_batches(waiting)
            with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_table(table.combine_chunks())
            return pa.RecordBatch.from_pydict({"chunk": [chunk], "n_bytes": [size], "docs": [sink.getvalue().to_pybytes()]})

        for batch in batches:
            lengths = text_lengths(batch)
            start = 0
            while start < len(lengths):
                fits = np.searchsorted(np.cumsum(lengths[start:]), chunk_bytes - size, side="right")
                stop = min(len(lengths), start + fits + 1)
                waiting.append(batch.slice(start, stop - start))
                size += int(lengths[start:stop].sum())
                start = stop
                if size >= chunk_bytes:
                    yield closed()
                    chunk, waiting, size = chunk + 1, [], 0
        if waiting:
            yield closed()

    columns = docs.select(F.col("doc_id").cast("long"), "text")
    return stored(columns.mapInArrow(pack, "chunk long, n_bytes long, docs binary"), "chunks")


def documents_of(packed_docs: bytes) -> tuple[pa.Array, np.ndarray, list[bytes]]:
    """The ids of a chunk's documents, the same for comparison (a null is the
    largest), and their texts, in ascending order of id."""
    table = pa.ipc.open_stream(packed_docs).read_all()
    table = table.sort_by("doc_id")  # nulls last
    ids = table.column("doc_id").combine_chunks()
    return ids, ids.fill_null(LAST_ID).to_numpy(zero_copy_only=False), text_bytes(table.column("text"))


def bucket_count(chunks: DataFrame) -> int:
    """Buckets of keys, in proportion to the corpus and a power of two."""
    total = chunks.agg(F.sum("n_bytes")).first()[0] or 0
    return 1 << max(6, int(total // BUCKET_BYTES).bit_length())


def by_bucket(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that brings keys of one bucket together, and where each bucket
    begins in it.  The bucket is the key's lowest bits."""
    bucket = (keys & np.uint64(buckets - 1)).astype(np.int64)
    return np.argsort(bucket, kind="stable"), np.searchsorted(np.sort(bucket), np.arange(buckets + 1))


def answered(
    chunks: DataFrame,
    ask: Callable[..., Arrays],
    answer: Callable[..., np.ndarray],
    buckets: int,
    name: str,
) -> DataFrame:
    """Adds the column `name` to `chunks`: the answers to what each chunk asks.

    ask(docs, *answers so far) gives (keys, doc, *more), arrays of one length
    with each key once for each document or less often; `keys` are 64-bit hashes.
    answer(keys, doc, *more) gets the rows of one bucket of keys from all chunks,
    with 48 bits left of each key, and gives one number for each row.  Read an
    answer with `in_order`."""
    earlier = [c for c in chunks.columns if c not in ("chunk", "n_bytes", "docs")]

    def questions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, *more = ask(row["docs"], *(row[c] for c in earlier))
                order, starts = by_bucket(keys, buckets)
                columns = [c[order] for c in (keys, *more)]
                full = np.flatnonzero(np.diff(starts))
                parts = [narrow(*(c[starts[b] : starts[b + 1]] for c in columns)) for b in full]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(full, pa.int32()), pa.array([row["chunk"]] * len(full), pa.int64()), pa.array(parts, pa.binary())],
                    ["bucket", "chunk", "asked"],
                )

    def answers(table: pa.Table) -> pa.Table:
        parts = [widened(x) for x in table.column("asked").to_pylist()]
        given = answer(*(np.concatenate(c) for c in zip(*parts)))
        cuts = np.cumsum([len(p[0]) for p in parts])[:-1]
        given = pa.array([x.tobytes() for x in np.split(given, cuts)], pa.binary())
        return pa.table({"chunk": table.column("chunk"), "bucket": table.column("bucket"), "given": given})

    given = (
        chunks.select("chunk", "docs", *earlier)
        .mapInArrow(questions, "bucket int, chunk long, asked binary")
        .groupBy("bucket")
        .applyInArrow(answers, "chunk long, bucket int, given binary")
        .groupBy("chunk")
        .agg(F.sort_array(F.collect_list(F.struct("bucket", "given"))).alias(name))
    )
    return chunks.join(stored(given, name), "chunk", "left")


def narrow(keys: np.ndarray, doc: np.ndarray, *more: np.ndarray) -> bytes:
    """One bucket's part of a question in few bytes: keys without the 16 lowest
    bits, of which the bucket holds some, and each document id once."""
    ids, index = np.unique(doc, return_inverse=True)
    index = index.astype(np.uint16 if len(ids) < 1 << 16 else np.uint32)
    high, low = (keys >> np.uint64(32)).astype(np.uint32), (keys >> np.uint64(16)).astype(np.uint16)
    return pickle.dumps((high, low, ids, index, *more), protocol=5)


def widened(part: bytes) -> Arrays:
    high, low, ids, index, *more = pickle.loads(part)
    return high.astype(np.uint64) << np.uint64(16) | low, ids[index], *more


def in_order(given: list[dict] | None, keys: np.ndarray, buckets: int, dtype: type) -> np.ndarray:
    """A chunk's answers, in the order in which it asked."""
    out = np.empty(len(keys), dtype)
    out[by_bucket(keys, buckets)[0]] = np.frombuffer(b"".join(x["given"] for x in given or []), dtype)
    return out


class Distinct:
    """Distinct keys of a chunk with the first document of each."""

    def __init__(self, keys: np.ndarray, doc: np.ndarray):
        order = np.lexsort((doc, keys))
        new = first_of_run(keys[order])
        self.first = order[new]
        self.entry = np.empty(len(order), np.int64)
        self.entry[order] = np.cumsum(new) - 1
        self.keys, self.doc = keys[self.first], doc[self.first]
        self.later = doc > self.doc[self.entry]


def earlier_answer(key: np.ndarray, doc: np.ndarray, more_key: np.ndarray) -> np.ndarray:
    """Whether a smaller document has the same key.  `more_key` holds the bits that
    `key` has lost on its way."""
    order = np.lexsort((doc, more_key, key))
    d = doc[order]
    out = np.empty(len(order), bool)
    out[order] = d > d[runs(key[order], more_key[order])]
    return out


def runs(*columns: np.ndarray) -> np.ndarray:
    """For each row of sorted columns, the place of the first row equal to it."""
    new = first_of_run(*columns)
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
