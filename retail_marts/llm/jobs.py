"""Runs each text operator over a whole stored table, as (spark, source_dir) functions.

`source_dir` holds the tables documents, labels, pages and conversations as
`<name>.parquet`. Vocabulary files lie in the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.llm import (bpe, exact_dedup, neighbour_quality, packing, quality_rules, simhash, site_lines,
                             suffix_dedup, toxicity, warc)
from retail_marts.llm.common import new_shared_folder


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and which one of each stays."""
    return exact_dedup.exact_groups(table(spark, source_dir, "documents"))


def byte_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded with a byte-level vocabulary."""
    return bpe.round_trip_digests(table(spark, source_dir, "documents"), vocabulary("byte_bpe_50k.json"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 2048 tokens."""
    return packing.pack(table(spark, source_dir, "documents"), vocabulary("word_bpe_49k.json"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics of every document and the verdict of quality rules learned from the labels."""
    return quality_rules.judge_quality(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))


def near_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates it belongs to."""
    return simhash.near_groups(table(spark, source_dir, "documents"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats passages of earlier ones, and a digest of what stays."""
    kept = suffix_dedup.repeated_passages(table(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document, by a lexicon learned from labels that are not held out."""
    docs = table(spark, source_dir, "documents")
    return toxicity.toxicity_scores(docs, toxicity.learn_lexicon(docs, table(spark, source_dir, "labels")))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes all pages to WARC archives and reports what reading them back gives."""
    pages = table(spark, source_dir, "pages")
    path = new_shared_folder(pages, "archives")
    warc.write_archives(pages, path)
    return warc.read_pages(spark, path).drop("payload")


def page_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text of every page without the boilerplate lines of its site."""
    return site_lines.without_boilerplate(table(spark, source_dir, "pages"))


def neighbour_votes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, voted by its nearest labelled neighbours that are not held out."""
    docs, labels = table(spark, source_dir, "documents"), table(spark, source_dir, "labels")
    voters = neighbour_quality.learn_voters(docs, labels.where(~toxicity.held_out()))
    return neighbour_quality.quality_scores(docs, voters).select(
        "doc_id", toxicity.held_out().alias("held_out"), "score",
        (F.col("score") >= neighbour_quality.GOOD_FROM).cast("int").alias("predicted"))
