"""Boilerplate lines: what stands on a large share of a site's pages goes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_marts.llm.common import stored, with_group_facts

MAX_SHARE = 0.1
MIN_PAGES = 3

# Elements without text of their own, and tags that end a line.
HIDDEN = r"(?is)<!--.*?-->|<(script|style|template|noscript)\b.*?</\1\s*>"
BREAKS = r"(?i)</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|figure|footer|form|h[1-6]|head|header|hr|" \
         r"html|li|main|nav|ol|option|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>"


def page_lines(html: Column) -> Column:
    """Visible text of a page as an array of trimmed lines that are not empty."""
    text = F.regexp_replace(F.regexp_replace(F.regexp_replace(html, HIDDEN, ""), BREAKS, "\n"), "<[^>]*>", "")
    return F.filter(F.transform(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\r"))), lambda line: line != "")


def without_boilerplate(pages: DataFrame, max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """Page texts without the lines that more than `max_share` of the pages of their host hold.

    A line must stand on `min_pages` pages at least, so small sites keep their
    text. A line counts once per page, whatever its number of copies there.
    Pages whose url has no host form one site. Null pages have no lines.
    Returns page_id, host, n_lines, n_dropped and text, the kept lines.

    A host has at most (mean lines per page) / max_share such lines, so each
    host's list stays small however many pages it has.
    """
    host = F.lower(F.coalesce(F.try_parse_url("url", F.lit("HOST")), F.lit("")))
    lines = pages.select("page_id", host.alias("host"), page_lines(F.coalesce("html", F.lit(""))).alias("lines"))
    hashed = stored(lines.select("host", F.array_distinct(F.transform("lines", lambda x: F.xxhash64(x))).alias("hashes")))
    sites = stored(hashed.groupBy("host").agg(F.count("*").alias("pages")))
    total = hashed.count()
    counts = (hashed.select("host", F.explode("hashes").alias("hash")).groupBy("host", "hash").count()
              .where(F.col("count") >= min_pages))
    common = (with_group_facts(counts, sites, "host", "pages", total)
              .where(F.col("count") > max_share * F.col("pages"))
              .groupBy("host").agg(F.collect_set("hash").alias("common")))
    facts = stored(sites.join(common, "host", "left").select(
        "host", "pages", F.coalesce("common", F.array().cast("array<bigint>")).alias("common")))
    judged = with_group_facts(lines, facts, "host", "pages", total).withColumn("dropped", F.array_intersect(
        F.transform("lines", lambda x: F.xxhash64(x)), "common"))
    kept = judged.withColumn("kept", F.filter("lines", lambda x: ~F.array_contains("dropped", F.xxhash64(x))))
    return kept.select("page_id", "host", F.size("lines").cast("long").alias("n_lines"),
                       (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
                       F.array_join("kept", "\n").alias("text"))
