"""Prepares a corpus for training: rejects poor texts, keeps one of each group of
near-duplicates, masks personal data, mixes the sources to target weights and
encodes the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourly_archive.llm.byte_pairs import decode, encode, load_ranks
from hourly_archive.llm.mixture import repeated
from hourly_archive.llm.personal_data import mask_personal_data
from hourly_archive.llm.quality_classifier import good_only, learn
from hourly_archive.llm.queries import GOOD, tokenizer_file
from hourly_archive.llm.simhash_dedup import near_duplicates
from hourly_archive.llm.storage import stored
from hourly_archive.sources.tables import read_table


def good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts; `labels` has the trusted ones."""
    return good_only(docs, learn(docs, read_table(spark, folder, "labels")), GOOD)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are the first of their near-duplicates, and those without an id.
    Rows with equal ids stay or go together."""
    copies = near_duplicates(docs, shingle_words=3, max_bits=3).where("doc_id > component_id")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mask_personal_data(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix; a document comes as often as the weights ask for, or not at all."""
    return repeated(docs, weights=(5, 2, 1), max_epochs=3)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, the text's token ids, and the text as they decode."""
    ranks = load_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return decode(encode(docs, ranks), ranks).selectExpr("doc_id", "ids", "CAST(decoded AS string) AS text")


STAGES = [
    ("quality_classifier", good_texts),
    ("near_duplicates", one_of_each_group),
    ("personal_data", without_personal_data),
    ("source_mixture", mixed_sources),
    ("byte_pair_encoding", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies the stages to `documents` of a folder, each to the stored result of the
    one before."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
