"""The corpus jobs over a folder of tables: each function takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablediff.llm import byte_bpe, embedding_dups, language_id, ngram_join, packing, piece_bpe, quality_classifier, quality_rules, secret_scan, web_archive
from tablediff.llm.rows import held_out
from tablediff.sources.fs import join, work_folder


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join(tables_dir, f"{name}.parquet"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learnt from labels of documents that are not held out."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality_classifier.fit_quality(docs, table(spark, tables_dir, "labels"))
    return quality_classifier.score_quality(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= quality_classifier.ACCEPTED).cast("int").alias("predicted"))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, then read the records back."""
    folder = join(work_folder(spark, "web-archive"), "archive")
    web_archive.write_archive(table(spark, tables_dir, "pages"), folder)
    return web_archive.read_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of near duplicates and its number of links."""
    return ngram_join.near_duplicates(table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document."""
    return secret_scan.scan_secrets(table(spark, tables_dir, "documents"), keep=["doc_id"])


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents tokenised and packed into training sequences."""
    return packing.pack_documents(table(spark, tables_dir, "documents"), packing.tokenizer_file())


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from those that are not held out."""
    return language_id.identify_held_out(table(spark, tables_dir, "documents"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality rules' statistics and verdict on every document."""
    return quality_rules.judge(table(spark, tables_dir, "documents"), keep=["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def embedding_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's class of near duplicates within its label."""
    return embedding_dups.near_vectors(table(spark, tables_dir, "embeddings"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded by the byte-level vocabulary, as digests."""
    return byte_bpe.token_digests(table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded by the sentencepiece vocabulary, as digests."""
    return piece_bpe.token_digests(table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
