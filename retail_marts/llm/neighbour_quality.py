"""Text quality by nearest-neighbour voting among labelled documents in a latent-semantic space."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.llm.common import stored, text_or_empty

MAX_LABELS = 4096        # labelled documents of each label to vote, at most; with DIMENSIONS it bounds the broadcast
DIMENSIONS = 32
NEIGHBOURS = 15
GOOD_FROM = 0.5

SHAPES, WORDS = 1024, 1023
TERMS = SHAPES + WORDS + 1
PART_BYTES = 1 << 20     # longer texts are counted in parts, for bounded memory
BLOCK = 512              # documents that are compared with all voters at once

# Kinds of bytes: blanks, line breaks, small letters (and all beyond ASCII), capitals, digits, and every sign by itself.
KINDS = np.array([0 if chr(b) in " \t\r\v\f" else 1 if b == 10 else 2 if b > 127 or chr(b).islower() else
                  3 if chr(b).isupper() else 4 if chr(b).isdigit() else b + 5 for b in range(256)], np.uint64)
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
FACTORS = np.random.default_rng(1).integers(1, 1 << 63, (5, 256), np.uint64) | np.uint64(1)


def term_counts(text: str | None) -> np.ndarray:
    """How often each hashed term occurs in a text.

    Terms are the shapes of three neighbouring runs of letters, digits, signs
    or blanks, the words themselves, and the repetition of a word right after
    itself. Words on the seam of two parts of a very long text count in both.
    """
    raw = np.frombuffer(f"\n{text or ''}\n".encode(), np.uint8)
    counts = np.zeros(TERMS, np.float32)
    for at in range(0, len(raw), PART_BYTES):
        part = raw[at:at + PART_BYTES]
        kinds = KINDS[part]
        begins = np.concatenate(([True], (kinds[1:] != kinds[:-1]) | (kinds[1:] > 4)))
        runs = np.concatenate(([1], kinds[begins], [1])).astype(np.uint64)
        shapes = sum(FACTORS[i, 0] * runs[i:len(runs) - 2 + i] for i in range(3))
        counts[:SHAPES] += np.bincount(_mixed(shapes) % np.uint64(SHAPES), minlength=SHAPES)
        blank = SPACES[part]
        starts = np.flatnonzero(~blank & np.concatenate(([True], blank[:-1])))
        if len(starts):
            part, blank, starts = part[starts[0]:], blank[starts[0]:], starts - starts[0]
            place = np.arange(len(part)) - np.repeat(starts, np.diff(np.append(starts, len(part))))
            letters = np.where(blank, np.uint64(0), FACTORS[3, part] * FACTORS[4, place & 255])
            words = _mixed(np.add.reduceat(letters, starts))
            counts[SHAPES:-1] += np.bincount(words % np.uint64(WORDS), minlength=WORDS)
            counts[-1] += np.count_nonzero(words[1:] == words[:-1])
    return counts


def _mixed(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ codes >> np.uint64(31)) * FACTORS[3, 0]
    return codes ^ codes >> np.uint64(29)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class Voters:
    """Labelled documents as unit vectors, and the projection that places other documents among them.

    `weights` make up for labels of which only a part was drawn; `share` of
    label 1 is the score of a text that resembles no voter.
    """

    projection: np.ndarray
    vectors: np.ndarray
    good: np.ndarray
    weights: np.ndarray
    share: float

    def vectors_of(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.sqrt(counts) @ self.projection)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest voters of each row, weighted by cosine similarity."""
        if not len(self.vectors):
            return np.full(len(counts), self.share)
        likeness = self.vectors_of(counts) @ self.vectors.T
        k = min(NEIGHBOURS, likeness.shape[1])
        nearest = np.argpartition(likeness, -k, axis=1)[:, -k:]
        votes = np.maximum(np.take_along_axis(likeness, nearest, axis=1), 0) * self.weights[nearest]
        total = votes.sum(axis=1)
        return np.where(total > 1e-6, (votes * self.good[nearest]).sum(axis=1) / np.maximum(total, 1e-6), self.share)


def learn_voters(docs: DataFrame, labels: DataFrame) -> Voters:
    """Places up to MAX_LABELS documents of each label in a latent-semantic space.

    `labels` has doc_id and quality (0 or 1); others take no part. The space
    spans the strongest singular vectors of the weighted term counts.
    """
    usable = labels.where("quality IN (0, 1)").select("doc_id", F.col("quality").alias("good"))
    total = {r["good"]: r["count"] for r in usable.groupBy("good").count().collect()}
    chosen = [usable.where(F.col("good") == good).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELS)
              for good in (0, 1)]
    sample = F.broadcast(stored(chosen[0].unionByName(chosen[1])))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [term_counts(text.as_py()) for text in batch["text"]]
            terms = [np.flatnonzero(c) for c in counts]
            yield pa.RecordBatch.from_arrays(
                [batch["good"], pa.array(terms, pa.list_(pa.int32())),
                 pa.array([c[t] for c, t in zip(counts, terms)], pa.list_(pa.float32()))], ["good", "terms", "counts"])

    rows = docs.select("doc_id", text_or_empty().alias("text")).join(sample, "doc_id").mapInArrow(
        count, "good int, terms array<int>, counts array<float>").toArrow()
    good = rows["good"].to_numpy().astype(np.float64)
    counts = np.zeros((len(good), TERMS), np.float32)
    for row, terms, n in zip(counts, rows["terms"], rows["counts"]):
        row[terms.values.to_numpy()] = n.values.to_numpy()
    share = total.get(1, 0) / max(1, sum(total.values())) if total else 0.5
    rarity = np.log((1 + len(good)) / (1 + np.count_nonzero(counts, axis=0))) + 0.1
    weighted = _unit(np.sqrt(counts) * rarity)
    strongest = np.linalg.eigh(weighted.T @ weighted)[1][:, :-DIMENSIONS - 1:-1]
    projection = (rarity[:, None] * strongest).astype(np.float32)
    drawn = {g: max(1, np.count_nonzero(good == g)) for g in (0, 1)}
    weights = np.where(good == 1, total.get(1, 0) / drawn[1], total.get(0, 0) / drawn[0])
    return Voters(projection, _unit(np.sqrt(counts) @ projection).astype(np.float32), good, weights, share)


def quality_scores(docs: DataFrame, voters: Voters) -> DataFrame:
    """doc_id and score (0 to 1, higher: label 1 likelier), one row per row of `docs`.

    Every document is compared with every voter, in blocks. A null text counts
    as empty. A text that resembles no voter scores the share of label 1.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                block = batch.slice(at, BLOCK)
                scores = voters.scores(np.stack([term_counts(text.as_py()) for text in block["text"]]))
                yield pa.RecordBatch.from_arrays([block["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
