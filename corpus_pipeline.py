"""Prepares a text corpus for training, from raw documents to packed sequences.

Each stage takes (spark, docs, source_dir) and works on all documents that the
stage before it kept. All but the last return the columns of `documents`.
Texts go to Python BATCH_ROWS at a time, which bounds the memory of a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_marts.llm import exact_dedup, jobs, packing, simhash, suffix_dedup, toxicity
from retail_marts.llm.common import new_shared_folder
from retail_marts.sources.loads import remove_own

BATCH_ROWS = 1000


def _use_small_batches(spark: SparkSession) -> None:
    """Holds for the rest of the session, as Spark reads the setting when a stage runs."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def without_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that are predicted to be toxic."""
    _use_small_batches(spark)
    return toxicity.drop_toxic(docs, jobs.table(spark, source_dir, "labels"))


def without_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one of all documents that are equal but for white space."""
    return exact_dedup.drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of every group with close fingerprints."""
    _use_small_batches(spark)
    return simhash.drop_near_copies(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cuts out passages that an earlier document has too."""
    _use_small_batches(spark)
    return suffix_dedup.without_repeats(docs)


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Places the tokens of all documents in training sequences."""
    _use_small_batches(spark)
    return packing.pack(docs, jobs.vocabulary("word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("simhash_dedup", without_near_copies),
    ("suffix_dedup", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to the documents; each result is written and read again for the next stage.

    A stage's folder goes once the stage after it is written.
    """
    docs = jobs.table(spark, source_dir, "documents")
    folder = new_shared_folder(docs, "corpus")
    done = None
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        if done:
            remove_own(spark, done)
        done = f"{folder}/{name}"
    return docs
