"""The operators applied to the tables of one folder.

Each function takes (spark, folder) and returns one compact row for each
document, vector or query, with digests in place of texts."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourly_archive.llm.byte_pairs import decode, encode, load_ranks
from hourly_archive.llm.license_notices import find_notices
from hourly_archive.llm.mixture import mixed
from hourly_archive.llm.passage_dedup import remove_passages
from hourly_archive.llm.personal_data import ALONE, find_personal_data
from hourly_archive.llm.quality_classifier import learn, scored
from hourly_archive.llm.repetition_rules import repetition
from hourly_archive.llm.simhash_dedup import near_duplicates
from hourly_archive.llm.suffix_dedup import remove_repeats
from hourly_archive.llm.token_records import read_records, with_starts, write_records
from hourly_archive.llm.vector_search import nearest
from hourly_archive.sources.tables import read_table

GOOD = 0.7  # least score of a good text


def total_length(spans: str) -> Column:
    """Summed lengths of an array of start and end."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of each document that repeat 50 bytes of an earlier one."""
    out = remove_repeats(read_table(spark, folder, "documents"), length=50)
    return out.select(
        "doc_id",
        "n_bytes",
        total_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat 13 words of an earlier one."""
    out = remove_passages(read_table(spark, folder, "documents"), words=13)
    return out.select("doc_id", "n_words", total_length("removed").alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    out = near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, max_bits=3)
    return out.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts by kind, a digest of the kinds that
    stand alone, and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    alone = F.filter("spans", lambda s: s["kind"].isin(*ALONE))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in ALONE]
    return found.select("doc_id", *counts, F.sha2(listed(alone), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def repetition_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of words, symbols and repetition of each document, and whether it stays."""
    return repetition(read_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix by source weights takes from each document."""
    out = mixed(read_table(spark, folder, "documents"), weights=(5, 2, 1), max_epochs=3)
    return out.select("doc_id", "size", "source_size", "target", "taken", "source")


def tokenizer_file(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's token ids start in the written corpus, and a checksum of
    them as read back."""
    index = write_records(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return read_records(with_starts(index)).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    ranks = load_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    ids = encode(read_table(spark, folder, "documents"), ranks)
    return decode(ids, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors nearest to every hundredth one."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def held_out() -> Column:
    """Whether a document is kept from learning, to measure the model on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of each document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = learn(docs.where(~held_out()), read_table(spark, folder, "labels"))
    return scored(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of each document: how many phrases, the places of the
    first and the last, and the labels of the phrases alone and of everything found."""
    found = find_notices(read_table(spark, folder, "documents"))
    phrases = F.filter("found", lambda x: x["phrase"])
    of = lambda spans, field: F.transform(spans, lambda x: x[field])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(of(spans, "label"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(of(phrases, "word")).alias("first_word"),
        F.array_max(of(phrases, "word")).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(of("found", "score")), F.lit(0.0)).alias("score"),
    )
