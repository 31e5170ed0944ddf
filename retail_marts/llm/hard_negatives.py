"""Hard negatives: rows of another label that score nearly as high as a positive one.

Scores are exact. Components are whole numbers, and the matrices are multiplied
as float32 residues of several small primes, where no sum is ever rounded. The
Chinese remainder theorem gives back the signed products.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_marts.llm.common import stored

SCALE = 256
POSITIVES = NEGATIVES = 5
NEAR_PERCENT = 80         # least share of the positive's score that a negative must reach

ANCHORS = 8192            # anchors that are compared with all rows in one pass; bounds what is broadcast
ANCHOR_BLOCK, ROW_BLOCK = 512, 1024
ROWS_PER_TASK = 50_000
SLICE = 1024              # components whose products are summed at once
EXACT = 1 << 24           # float32 holds all whole numbers up to here
MAX_SCORE = 1 << 50
NONE = -(1 << 62)         # stands for the score of a missing row

BEST_SCHEMA = "anchor_id long, place int, score long, vec_id long"


def primes_for(components: int, largest: int) -> list[int]:
    """Primes whose residues can be multiplied exactly, enough to tell scores from -largest to largest apart."""
    half = math.isqrt(EXACT // max(1, min(components, SLICE)))
    primes, product = [], 1
    for p in range(2 * half + 1, 2, -2):
        if all(p % d for d in range(3, math.isqrt(p) + 1, 2)):
            primes.append(p)
            product *= p
            if product > 2 * largest:
                return primes
    raise ValueError("scores are too large")


def residues(matrix: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """The matrix modulo each prime, as float32 numbers around zero."""
    return [((matrix + p // 2) % p - p // 2).astype(np.float32) for p in primes]


def exact_products(a: list[np.ndarray], b: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Inner products of all rows of `a` with all rows of `b`, from the residues of both."""
    score, product = np.zeros((len(a[0]), len(b[0])), np.int64), 1
    for x, y, p in zip(a, b, primes):
        rest = sum((x[:, at:at + SLICE] @ y[:, at:at + SLICE].T).astype(np.int64) for at in range(0, x.shape[1], SLICE))
        digit = (rest - score) * pow(product, -1, p) % p if product > 1 else rest % p
        score += digit * product
        product *= p
    return np.where(score > product // 2, score - product, score)


class Best:
    """The best `k` rows seen so far for each of many lists, by score, then smaller id."""

    def __init__(self, lists: int, k: int):
        self.k = k
        self.scores = np.full((lists, k), NONE)
        self.ids = np.zeros((lists, k), np.int64)

    def add(self, lists: slice, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        """Offers a row of `scores` to each of the `lists`; `ids` must ascend."""
        n = len(ids)
        rank = np.where(allowed, scores * n + np.arange(n - 1, -1, -1), NONE)
        if n > self.k:
            rank = np.partition(rank, n - self.k, axis=1)[:, n - self.k:]
        found = rank > NONE
        scores = np.concatenate([self.scores[lists], np.where(found, rank // n, NONE)], axis=1)
        ids = np.concatenate([self.ids[lists], np.where(found, ids[n - 1 - rank % n], 0)], axis=1)
        order = np.lexsort((ids, -scores), axis=1)[:, :self.k]
        self.scores[lists], self.ids[lists] = (np.take_along_axis(x, order, axis=1) for x in (scores, ids))

    def rows(self, anchors: np.ndarray, place: int = 0) -> pa.RecordBatch:
        """All rows kept for the anchors, whose lists belong to their positive at `place`."""
        at = self.scores > NONE
        lists = np.nonzero(at)[0]
        return pa.RecordBatch.from_arrays(
            [pa.array(anchors[lists]), pa.array(np.full(len(lists), place, np.int32)), pa.array(self.scores[at]),
             pa.array(self.ids[at])], ["anchor_id", "place", "score", "vec_id"])


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id, label and the vector in whole numbers, floor(scale * x); one row per vec_id.

    Rows without a vec_id or label, and those whose vector is null or has a
    null or non-finite component, take no part. Of rows with one vec_id the
    least by label and vector stays. Shorter vectors count as padded by zeros.
    """
    tasks = max(vectors.sparkSession.sparkContext.defaultParallelism, math.ceil(vectors.count() / ROWS_PER_TASK))
    fine = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (vectors.select("vec_id", "label", "embedding")
            .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & fine)
            .select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), F.transform(
                "embedding", lambda x: F.floor(scale * x.cast("double"))).alias("vector")).alias("row"))
            .repartition(tasks, "vec_id").groupBy("vec_id").agg(F.min("row").alias("row"))
            .select("vec_id", "row.label", "row.vector"))


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Positives and hard negatives of every anchor, compared with all rows.

    An anchor's positives are the POSITIVES other rows of its label with the
    highest score. The negatives of each are the NEGATIVES best rows of other
    labels that reach NEAR_PERCENT of the positive's score but don't exceed
    it. Ties go to the smaller vec_id. Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score; an anchor or positive
    without partners has no rows.

    Anchors are taken ANCHORS at a time. A task keeps only the best few rows
    per anchor while it reads its share of the table, so what is shuffled
    grows with anchors and tasks, not with pairs.
    """
    rows = stored(whole_vectors(vectors))
    facts = rows.agg(F.count_if(is_anchor), F.max(F.size("vector")), F.max(F.aggregate(
        "vector", F.lit(0.0), lambda total, x: total + x * x.cast("double")))).first()
    passes, width = math.ceil(facts[0] / ANCHORS), facts[1] or 0
    largest = int((facts[2] or 0) * 1.000001) + 1
    if largest > MAX_SCORE:
        raise ValueError("scores are too large to be told apart")
    primes = primes_for(width, largest)
    found = None
    for number in range(passes):
        anchors = rows.where(is_anchor & (F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == number))
        part = stored(_negatives_of(rows, anchors.toArrow(), width, primes))
        found = part if found is None else found.unionByName(part)
    return found if found is not None else rows.sparkSession.createDataFrame(
        [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")


def _negatives_of(rows: DataFrame, anchors: pa.Table, width: int, primes: list[int]) -> DataFrame:
    ids, labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    parts = residues(_matrix(anchors["vector"].combine_chunks(), width), primes)
    blocks = [slice(at, at + ANCHOR_BLOCK) for at in range(0, len(ids), ANCHOR_BLOCK)]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Blocks of anchors and rows with all their scores."""
        for batch in batches:
            for at in range(0, batch.num_rows, ROW_BLOCK):
                part = batch.slice(at, ROW_BLOCK)
                part = part.take(pa.array(np.argsort(part["vec_id"].to_numpy())))
                theirs = residues(_matrix(part["vector"], width), primes)
                for block in blocks:
                    yield (block, part["vec_id"].to_numpy(), labels[block, None] == part["label"].to_numpy(),
                           exact_products([p[block] for p in parts], theirs, primes))

    def positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(ids), POSITIVES)
        for block, others, same, scores in scored(batches):
            best.add(block, scores, same & (ids[block, None] != others), others)
        yield best.rows(ids)

    chosen = _first(rows.mapInArrow(positives, BEST_SCHEMA), POSITIVES)
    chosen = chosen.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("vec_id").alias("positive_id"),
                           F.col("score").alias("positive_score")).toArrow()
    limits = np.full((len(ids), POSITIVES), NONE)
    order = np.argsort(ids)
    limits[order[np.searchsorted(ids, chosen["anchor_id"].to_numpy(), sorter=order)],
           chosen["place"].to_numpy()] = chosen["positive_score"].to_numpy()

    def negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(len(ids), NEGATIVES) for _ in range(POSITIVES)]
        for block, others, same, scores in scored(batches):
            for place, own in enumerate(best):
                most = limits[block, place, None]
                near = ~same & (scores <= most) & (100 * scores >= NEAR_PERCENT * np.maximum(most, -MAX_SCORE))
                if near.any():
                    own.add(block, scores, near, others)
        for place, own in enumerate(best):
            yield own.rows(ids, place)

    partners = rows.sparkSession.createDataFrame(chosen)
    return _first(rows.mapInArrow(negatives, BEST_SCHEMA), NEGATIVES).join(
        F.broadcast(partners), ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def _first(best: DataFrame, n: int) -> DataFrame:
    """The first `n` of what all tasks found for each anchor and place, with their rank."""
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Lists of whole numbers as the rows of a matrix, padded by zeros."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
