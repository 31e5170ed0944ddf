"""Exact duplicates: a Bloom filter picks the documents worth shuffling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_marts.llm.common import (MAX_CELLS, SPACE, key_filter, stored, text_or_empty, with_group_facts,
                                     with_hit)

EXACT_GROUPS_SQL = r"""
WITH d AS (
  SELECT doc_id, length(coalesce(text, '')) AS chars,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER w AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER w AS kept,
       text_sha256
FROM d WINDOW w AS (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id)
"""


def exact_groups(docs: DataFrame, max_cells: int = MAX_CELLS) -> DataFrame:
    """Which documents are equal once white space is deleted, and which one of each group stays.

    Of equal texts the longest original stays, then the smallest doc_id. A
    null text counts as empty, and all empty texts are equal. Returns one row
    per document: doc_id, keep_id, group_size, kept, text_sha256.

    The first pass counts digests in the cells of a Bloom filter of at most
    `max_cells` cells a probe. In the second pass a document whose cells were
    hit once is unique and goes straight to the result; only the others are
    grouped by digest. A full filter sends more rows through the grouping but
    changes no result.
    """
    digests = stored(docs.select(
        "doc_id",
        _digest().alias("digest"),
        F.char_length(text_or_empty()).alias("chars")))
    total = digests.count()
    maybe_repeated = with_hit(digests, "digest", key_filter(digests, "digest", total, 2, max_cells), "repeated")
    unique = maybe_repeated.where(~F.col("repeated")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest")
    repeated = maybe_repeated.where("repeated").select("doc_id", "digest", "chars")
    groups = stored(repeated.groupBy("digest").agg(
        F.count("*").alias("group_size"),
        F.max(F.struct("chars", (-F.col("doc_id")).alias("minus_id"))).alias("best"),
    ).select("digest", "group_size", (-F.col("best.minus_id")).alias("keep_id")))
    grouped = with_group_facts(repeated, groups, "digest", "group_size", total)
    return unique.unionByName(grouped.select("doc_id", "keep_id", "group_size", "digest")).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def _digest() -> Column:
    return F.unhex(F.sha2(F.regexp_replace(text_or_empty(), SPACE + "+", ""), 256))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns; a row that is given several times stays once.

    Only members of groups, and a few rows that the filter can't tell from
    them, are shuffled.
    """
    groups = stored(exact_groups(docs).where("group_size > 1").groupBy("doc_id", F.unhex("text_sha256").alias("digest"))
                    .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("times")).where("times > 1 OR NOT kept"))
    suspected = with_hit(docs, "doc_id", key_filter(groups, "doc_id", groups.count()), "_copied")
    members = (suspected.where("_copied").select(F.struct(*docs.columns).alias("row"), "doc_id", _digest().alias("digest"),
                                                 F.char_length(text_or_empty()).alias("chars"))
               .join(groups, ["doc_id", "digest"], "left").where("kept IS NULL OR kept"))
    merged = members.where("times > 1").groupBy("doc_id", "digest").agg(F.max_by("row", "chars").alias("row"))
    return (suspected.where("NOT _copied").select(*docs.columns)
            .unionByName(members.where("times IS NULL").select("row.*")).unionByName(merged.select("row.*")))
