"""Queries of the corpus operators: each reads its table under ``tables_dir`` and applies one operator to all of it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (
    html_text, mixing, packing, quality, simhash, token_files, toxicity, urls, vectors)
from tarmac.llm.shared import table
from tarmac.session import run_folder


def tokenizer_path() -> str:
    """The word-level merge vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of at most 4096 tokens."""
    pieces = packing.token_pieces(table(spark, tables_dir, "documents"), tokenizer_path())
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text figures and quality verdict of every document."""
    return quality.judged(table(spark, tables_dir, "documents")).drop("removed_lines")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents"))


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to compressed files and describe each document as read back."""
    path = run_folder(spark, "token-files")
    token_files.write_token_files(table(spark, tables_dir, "documents"), path, tokenizer_path())
    return (token_files.read_token_files(spark, path)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 5, 2 and 1 takes."""
    return mixing.mix(table(spark, tables_dir, "documents")).drop("source")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine of at least 0.95."""
    return vectors.near_vectors(table(spark, tables_dir, "embeddings"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return urls.judge_urls(table(spark, tables_dir, "pages"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.toxicity(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page as plain text."""
    return html_text.page_texts(table(spark, tables_dir, "pages"))
