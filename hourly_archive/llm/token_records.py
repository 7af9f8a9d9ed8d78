"""Token ids in files of length-delimited binary records, with an offset index.

A record is one document: the length of its data (8 bytes), a masked checksum of
those 8 bytes (4), the data (ids of 2 bytes, or 4 for vocabularies that need it) and
a masked checksum of the data (4); all numbers are little-endian.  The checksum is
CRC-32C, masked by rotation and an offset so that data which hold checksums stay
safe.  This is the framing of TFRecord files, so their readers can read these too.  The
index is a Parquet table beside the files: a reader can shuffle its rows and fetch
records in any order.  A file that the index doesn't name is left over from a task that
was repeated.
"""

from __future__ import annotations

import os
import struct
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourly_archive.llm.checksums import crc32c
from hourly_archive.llm.storage import stored
from hourly_archive.llm.text_arrays import in_parts, with_binary
from hourly_archive.llm.text_pieces import pieces
from hourly_archive.sources.workspace import new_folder

MASK_OFFSET = np.uint32(0xA282EAD8)
READ_ROWS = 256
CACHED_PIECES = 700_000
LENGTH, CHECKSUM = struct.Struct("<Q"), struct.Struct("<I")
HEADER_BYTES = LENGTH.size + CHECKSUM.size
RECORD_EXTRA = HEADER_BYTES + CHECKSUM.size
INDEX = "doc_id long, shard int, file string, offset long, id_bytes int, before long, n_tokens long"
INDEX_SCHEMA = pa.schema([("doc_id", pa.int64()), ("shard", pa.int32()), ("file", pa.string()), ("offset", pa.int64()), ("id_bytes", pa.int32()), ("before", pa.int64()), ("n_tokens", pa.int64())])

_encoders: dict[str, Encoder] = {}


def checksums(parts: list[bytes]) -> list[bytes]:
    """The masked checksum of each part, as it stands in a record."""
    crc = crc32c(parts)
    masked = (crc >> np.uint32(15) | crc << np.uint32(17)) + MASK_OFFSET
    return [CHECKSUM.pack(m) for m in masked.tolist()]


def framed(data: list[bytes]) -> list[bytes]:
    """The record of each document's data."""
    lengths = [LENGTH.pack(len(d)) for d in data]
    return [b"".join(parts) for parts in zip(lengths, checksums(lengths), data, checksums(data))]


def unframed(records: list[bytes]) -> list[bytes]:
    """The data of each record; raises ValueError if a checksum or length is wrong."""
    data = [r[HEADER_BYTES : -CHECKSUM.size] for r in records]
    if framed(data) != records:
        raise ValueError("damaged record")
    return data


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: its own
    character where that is printable, or else the next one from code point 256 on."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in own)
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(others)}


class Encoder(dict):
    """Ids, as bytes, of each piece of text, by a tokenizer file.  Pieces are encoded
    when they are first asked for, and kept."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are text
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.model, self.letters = self.tokenizer.model, byte_letters()

    def __missing__(self, piece: str) -> bytes:
        if piece[piece[:1] == " " :].isalpha():  # one word, which needs no splitting
            ids = [t.id for t in self.model.tokenize(piece.encode().decode("latin-1").translate(self.letters))]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        self[piece] = found = array(self.dtype.char, ids).tobytes()
        return found

    @classmethod
    def of(cls, path: str) -> Encoder:
        """One encoder for each file in a Python process."""
        return _encoders.get(path) or _encoders.setdefault(path, cls(path))

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self) > CACHED_PIECES:
            self.clear()
        return [b"".join(map(self.__getitem__, pieces(t))) for t in texts]


def write_records(docs: DataFrame, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Writes the ids of every text, with end_id after each, in ascending order of
    doc_id, to a new folder of the session's checkpoint folder; returns the index.

    Takes doc_id and text.  A null text is empty.  Null ids come first; rows with equal
    ids follow each other in no set order."""
    folder = new_folder(docs.sparkSession, "records")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.of(tokenizer)
        end = np.array([end_id], encoder.dtype).tobytes()
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        shard = TaskContext.get().partitionId()
        name = f"part-{shard:05d}-{uuid.uuid4().hex}.records"
        offset = before = 0
        with system.open_output_stream(f"{root}/{name}") as out:
            for batch in in_parts(batches):
                data = [ids + end for ids in encoder.encode([t or "" for t in batch.column("text").to_pylist()])]
                out.write(b"".join(framed(data)))
                sizes = np.array([len(d) for d in data])
                n = sizes // encoder.dtype.itemsize
                offsets, starts = offset + np.cumsum(sizes + RECORD_EXTRA), before + np.cumsum(n)
                columns = [shard, name, offsets - sizes - RECORD_EXTRA, encoder.dtype.itemsize, starts - n, n]
                columns = [pa.array(c) if isinstance(c, np.ndarray) else pa.repeat(c, len(n)) for c in columns]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], INDEX_SCHEMA.names).cast(INDEX_SCHEMA)
                offset, before = int(offsets[-1]), int(starts[-1])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    index = stored(ordered.mapInArrow(written, INDEX), "records-index")
    return index.withColumn("file", F.concat(F.lit(f"{folder}/"), "file"))


def with_starts(index: DataFrame) -> DataFrame:
    """Adds `start` to an index: the ids of all documents before each one.  Only the
    sums of the files, one row for each, are added up in order."""
    files = index.groupBy("shard").agg(F.sum("n_tokens").alias("in_shard"))
    earlier = F.sum("in_shard").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("shard", F.coalesce(earlier, F.lit(0)).alias("in_earlier"))
    return index.join(files, "shard").withColumn("start", F.col("before") + F.col("in_earlier")).drop("in_earlier")


def read_records(index: DataFrame) -> DataFrame:
    """Adds `ids` to rows of an index, in whatever order they come: the record's ids as
    little-endian unsigned 32-bit integers.  Raises ValueError for damaged records."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_name, file = None, None
        for batch in (b.slice(i, READ_ROWS) for b in batches for i in range(0, b.num_rows, READ_ROWS)):
            records, widths = [], batch.column("id_bytes").to_pylist()
            for name, offset, width, n in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "id_bytes", "n_tokens"))):
                if name != open_name:
                    system, path = fs.FileSystem.from_uri(name)
                    open_name, file = name, system.open_input_file(path)
                records.append(file.read_at(n * width + RECORD_EXTRA, offset))
            ids = [np.frombuffer(data, f"<u{width}").astype("<u4").tobytes() for data, width in zip(unframed(records), widths)]
            yield batch.append_column("ids", pa.array(ids, pa.binary()))

    return index.mapInArrow(read, with_binary(index.schema, "ids"))
