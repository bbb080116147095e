"""The text operators applied, with production settings, to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from attendance.llm import (bpe, decontaminate, exact_dedup, language_id, order_minhash, pseudo_likelihood, quality,
                            token_alignment, toxicity, url_filter, warc)
from attendance.llm.shared import read_documents

URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]
BLOCKED_HOST_TERMS = ["bet", "bets", "casino", "gambling", "loan", "loans", "pill", "pills", "porn", "poker", "viagra"]


CAPTURED_AT = "timestamp'2024-01-01 00:00:00'"   # the pages come without a time of capture


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A file in the folder that TOKENIZER_DIR names, the word-level BPE file by default."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's url."""
    return url_filter.url_verdicts(read_documents(spark, data_dir, "pages"), URL_RULES, BLOCKED_HOST_TERMS)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document."""
    return quality.quality_scores(read_documents(spark, data_dir), read_documents(spark, data_dir, "labels"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies each document belongs to."""
    return order_minhash.near_duplicates(read_documents(spark, data_dir)).drop("print")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    return toxicity.toxicity_scores(read_documents(spark, data_dir), read_documents(spark, data_dir, "labels"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document."""
    return language_id.languages(read_documents(spark, data_dir))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The masked pseudo-likelihood of every document."""
    return pseudo_likelihood.masked_scores(read_documents(spark, data_dir))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stays of its equal texts.

    The older half of the ids is the snapshot and the newer half the batch.
    """
    return exact_dedup.duplicate_groups(*exact_dedup.split_by_age(read_documents(spark, data_dir)))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's encoding and decoding."""
    return bpe.encoded_digests(read_documents(spark, data_dir), tokenizer_file())


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return decontaminate.contaminated_passages(read_documents(spark, data_dir),
                                               read_documents(spark, data_dir, "benchmark"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record, written to an archive and read back through the merged capture index."""
    return warc.archived_pages(read_documents(spark, data_dir, "pages"), CAPTURED_AT).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    return token_alignment.token_alignments(read_documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"),
                                            tokenizer_file("piece_bpe_32k.model"))
