"""Helpers shared by the text operators."""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Java and Python patterns for the six ASCII white-space characters.
SPACE = r"[\x20\x09-\x0D]"

# A group holding more than one part in HOT_PARTS of all rows counts as hot.
HOT_PARTS = 1000

CELLS_PER_KEY = 8
PROBES = 2
MAX_CELLS = 1 << 30  # at most 128 MB for each probe, enough for some hundred million keys


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def stored(df: DataFrame) -> DataFrame:
    """Compute `df` once and keep it in the shared folder that spark.checkpoint.dir names.

    Later steps read the stored rows, so they survive the loss of executors
    and nothing upstream runs twice.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        context.setCheckpointDir(folder)
    return df.checkpoint()


def with_group_facts(rows: DataFrame, facts: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Inner join of `rows` with one row of `facts` per `key`, safe when few keys hold most rows.

    `size` is the column of `facts` with the number of rows of the key, and
    `total` the number of all rows. Fewer than HOT_PARTS keys can hold more
    than total / HOT_PARTS rows each, so the facts of those keys are broadcast
    and their rows stay where they are; only the rest is shuffled.
    """
    hot = facts.where(F.col(size) * HOT_PARTS > total)
    cold = facts.where(F.col(size) * HOT_PARTS <= total)
    return rows.join(F.broadcast(hot), key).unionByName(
        rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(cold, key))


@dataclass(frozen=True)
class Filter:
    """Bitmaps that tell for sure which keys were not counted; `pages` is small enough to broadcast."""

    pages: DataFrame
    cells: int


def _cell(key: str, probe: int, cells: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(probe)), F.lit(cells)) + probe * cells + 1


def key_filter(keys: DataFrame, key: str, total: int, times: int = 1, max_cells: int = MAX_CELLS) -> Filter:
    """A Bloom filter over `total` keys that remembers those seen `times` times or more.

    It grows with the number of keys up to `max_cells` cells for each probe, an
    eighth of that in bytes. Beyond, it lets more keys through, but never
    misses one.
    """
    cells = 1 << 15
    while cells < min(max_cells, CELLS_PER_KEY * total):
        cells *= 2
    hits = (keys.select(F.explode(F.array(*[_cell(key, p, cells) for p in range(PROBES)])).alias("cell"))
            .groupBy("cell").count().where(F.col("count") >= times))
    return Filter(stored(hits.groupBy(F.bitmap_bucket_number("cell").alias("page"))
                         .agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits"))), cells)


def with_hit(rows: DataFrame, key: str, seen: Filter, name: str) -> DataFrame:
    """Adds the column `name`: false only where the filter proves that the key was not seen."""
    columns, pages = rows.columns, F.broadcast(seen.pages.select(F.col("page").alias(f"{name}_page"),
                                                                 F.col("bits").alias(f"{name}_bits")))
    hit = F.lit(True)
    for probe in range(PROBES):
        cell = _cell(key, probe, seen.cells)
        place = F.bitmap_bit_position(cell)
        byte = F.conv(F.hex(F.substring(F.col(f"{name}_bits"), (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10)
        found = byte.cast("int").bitwiseAND(F.pow(F.lit(2), place % 8).cast("int")) > 0
        rows = rows.withColumn(f"{name}_page", F.bitmap_bucket_number(cell)).join(pages, f"{name}_page", "left")
        hit = (F.col(name) if probe else hit) & F.coalesce(found, F.lit(False))
        rows = rows.withColumn(name, hit).select(*columns, name)
    return rows


def without_ids(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of `docs` whose doc_id is not in `dropped`.

    Only rows that a filter suspects are shuffled; all others stay where they are.
    """
    dropped = stored(dropped.select("doc_id"))
    suspected = with_hit(docs, "doc_id", key_filter(dropped, "doc_id", dropped.count()), "_dropped")
    rest = suspected.where("_dropped").join(dropped, "doc_id", "left_anti")
    return suspected.where("NOT _dropped").select(*docs.columns).unionByName(rest.select(*docs.columns))


def new_shared_folder(df: DataFrame, name: str) -> str:
    """Path of a folder that does not exist yet, in the shared folder that spark.checkpoint.dir names."""
    return f"{df.sparkSession.conf.get('spark.checkpoint.dir').rstrip('/')}/{name}-{uuid4()}"
