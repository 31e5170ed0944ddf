"""Packing of tokenised documents into sequences of fixed length, from length patterns."""

from __future__ import annotations

import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retail_marts.llm.common import stored

SEQUENCE_TOKENS = 2048
END_ID = 0

# Lengths are rounded up to this many steps of a sequence when patterns are enumerated.
STEPS = 256

# Pieces of one length are ranked in this many parts, so that no task ranks them all.
RANK_PARTS = 1024

MAX_REMEMBERED = 600_000

# How the vocabulary splits a text in small Latin letters, and what makes a text need the tokenizer's whole way.
_LATIN = sorted({letter for i in range(0x250) for letter in chr(i) + chr(i).lower()})
_LETTERS, _NUMBERS = ("".join(filter(kind, _LATIN)) for kind in (str.isalpha, str.isnumeric))
LETTERS_OR_SIGNS = re.compile(rf"[{_LETTERS}]+|'(?:s|t|re|ve|m|ll|d)|[{_NUMBERS}]|[^\s{_LETTERS}{_NUMBERS}]+")
NOT_PLAIN = re.compile("<\\||[^\t-\r -~\u00a1-\u00ac\u00ae-\u024f]")
# Byte-level vocabularies write bytes without a visible character as the letters from U+0100 on.
VISIBLE = {b: 256 + i for i, b in enumerate(b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 255 and b != 173))}
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLAN_SCHEMA = "length long, first long, n long, first_sequence long, offset long"


class WordIds(dict):
    """Maps pieces of text to their token ids, as the bytes of 32-bit integers.

    For vocabularies that drop white space, never merge across it and split
    the rest into LETTERS_OR_SIGNS. Texts in Latin letters are split that way
    here. Other scripts may change in form first, so their words take the
    tokenizer's whole way. Of a full memory the pieces used least recently are
    forgotten.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenize = self.tokenizer.model.tokenize
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        if len(self) > MAX_REMEMBERED // 2:
            self.older = dict(self)
            self.clear()
        found = self.older.get(piece)
        if found is None:
            visible = piece if piece.isascii() else piece.encode().decode("latin-1").translate(VISIBLE)
            found = array("I", [token.id for token in self.tokenize(visible)]).tobytes()
        self[piece] = found
        return found

    def encode(self, text: str) -> bytes:
        if not NOT_PLAIN.search(text):
            return b"".join(map(self.__getitem__, LETTERS_OR_SIGNS.findall(text.lower())))
        return b"".join(map(self._word, text.replace("\n", " ").split(" ")))

    def _word(self, word: str) -> bytes:
        if not NOT_PLAIN.search(word):
            return b"".join(map(self.__getitem__, LETTERS_OR_SIGNS.findall(word.lower())))
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def token_pieces(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """The pieces to pack: doc_id, piece, start, length, ids_crc32 and, if wanted, ids.

    A document is its token ids and one end id; only longer ones than a
    sequence are cut. A null text is the end id alone.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, end = word_ids(vocabulary), np.uint32(END_ID).tobytes()
        for batch in batches:
            rows, ids = [], []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                whole = coder.encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(whole), 4 * size)):
                    part = whole[at:at + 4 * size]
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
                    if with_ids:
                        ids.append(np.frombuffer(part, np.int32))
            columns = [pa.array(c, t) for c, t in zip(
                zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            if rows:
                yield pa.RecordBatch.from_arrays(columns + ([pa.array(ids, pa.list_(pa.int32()))] if with_ids else []),
                                                 ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids)

    return docs.select("doc_id", "text").mapInArrow(run, PIECE_SCHEMA + ", ids array<int>" * with_ids)


def pack(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Places every piece of every document: the columns of the pieces, sequence_id and offset.

    Only the histogram of lengths reaches the driver, which plans from it. The
    plan says for each length which ranks go to which sequences, so pieces of
    equal length are interchangeable and each finds its place by its rank.
    """
    pieces = stored(token_pieces(docs, vocabulary, size)).withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), F.lit(RANK_PARTS)))
    counts = stored(pieces.groupBy("length", "part").count())
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = docs.sparkSession.createDataFrame(plan_packing(histogram, size), PLAN_SCHEMA)
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    ranked = pieces.withColumn("row", F.row_number().over(within) - 1).join(
        counts.select("length", "part", before.alias("before")), ["length", "part"])
    ranked = ranked.withColumn("rank", F.col("before") + F.col("row"))
    placed = ranked.join(F.broadcast(plan), (ranked["length"] == plan["length"]) & (F.col("rank") >= F.col("first"))
                         & (F.col("rank") < F.col("first") + F.col("n"))).drop(plan["length"])
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32",
                         (F.col("first_sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset")


def packed_sequences(docs: DataFrame, placed: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The packed sequences themselves: sequence_id and ids, from the result of `pack`."""
    pieces = token_pieces(docs, vocabulary, size, with_ids=True).select("doc_id", "piece", "ids")
    parts = pieces.join(placed.select("doc_id", "piece", "sequence_id", "offset"), ["doc_id", "piece"])
    return parts.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")).select(
        "sequence_id", F.flatten("parts.ids").alias("ids"))


def length_patterns(steps: int = STEPS) -> np.ndarray:
    """All choices of one to three lengths that fill a sequence, in steps; 0 marks an unused place."""
    a, b = np.meshgrid(np.arange(steps + 1), np.arange(steps + 1), indexing="ij")
    c = steps - a - b
    keep = (a <= b) & (b <= c)
    return np.stack([a[keep], b[keep], c[keep]], axis=1)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-negative repeats of each pattern that fit the counts of each length best, in least squares.

    Adds the pattern that lowers the error most, solves for the patterns in
    use, and drops those that would turn negative, until no pattern helps.
    """
    repeats = np.zeros(len(patterns))
    columns = np.zeros((len(counts), len(patterns)))
    for place in range(patterns.shape[1]):
        np.add.at(columns, (patterns[:, place], np.arange(len(patterns))), 1.0)
    columns[0] = 0
    used: list[int] = []
    for _ in range(4 * len(counts)):
        slope = columns.T @ (counts - columns[:, used] @ repeats[used])
        slope[used] = 0
        best = int(slope.argmax())
        if slope[best] <= 1e-6 * max(1.0, counts.max()):
            break
        used.append(best)
        while used:
            solved = np.linalg.lstsq(columns[:, used], counts, rcond=None)[0]
            if solved.min() > 0:
                repeats[:] = 0
                repeats[used] = solved
                break
            now = repeats[used]
            sinking = solved <= 0
            step = (now[sinking] / np.maximum(now[sinking] - solved[sinking], 1e-12)).min()
            moved = now + step * (solved - now)
            repeats[used] = moved
            used = [u for u, m in zip(used, moved) if m > 1e-9]
            repeats[[u for u in range(len(repeats)) if repeats[u] <= 1e-9]] = 0
    return repeats


def plan_packing(histogram: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Where pieces go, as runs (length, first rank, n, first sequence, offset).

    Piece `first rank + i` of a length lies at `offset` in sequence `first
    sequence + i`. Whole repeats of the fitted patterns come first; the last
    place of a pattern takes the longest piece that still fits, which undoes
    the rounding. What they leave is packed from long to short, each length
    into the tightest gap.
    """
    step = -(-size // STEPS)
    steps = -(-size // step)
    left = np.zeros(size + 1, np.int64)
    left[list(histogram)] = list(histogram.values())
    total = left.copy()
    counts = np.bincount(-(-np.arange(size + 1) // step), weights=left, minlength=steps + 1)
    patterns = length_patterns(steps)
    repeats = np.floor(fit_repeats(patterns, counts) + 1e-6).astype(np.int64)
    plan: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by free tokens: (first sequence, n)
    sequences = 0

    def place(length: int, n: int, target: int, free: int) -> None:
        plan.append((length, int(total[length] - left[length]), n, target, size - free))
        left[length] -= n

    for k in np.flatnonzero(repeats):
        wanted, n = [int(b) for b in patterns[k][::-1] if b], int(repeats[k])
        while n:
            chosen: list[int] = []
            for i, b in enumerate(wanted):
                free = size - sum(chosen)
                most = free if i == len(wanted) - 1 else min(free, b * step)
                length = next((x for x in range(most, (b - 1) * step, -1) if left[x] > chosen.count(x)), None)
                if length is None:
                    break
                chosen.append(length)
            if len(chosen) < len(wanted):
                break
            share = min(n, *(int(left[x]) // chosen.count(x) for x in chosen))
            free = size
            for length in chosen:
                place(length, share, sequences, free)
                free -= length
            if free:
                gaps[free].append((sequences, share))
            sequences += share
            n -= share
    for length in np.flatnonzero(left)[::-1].tolist():
        while left[length]:
            n, each = int(left[length]), size // length
            free = min((g for g, places in gaps.items() if g >= length and places), default=None)
            if free is None:  # new sequences, full of this length but for the last
                opened = max(1, n // each)
                for i in range(min(n, each)):
                    place(length, opened, sequences, size - i * length)
                free, target, n = size - min(n, each) * length, sequences, opened
                sequences += opened
            else:
                target, places = gaps[free].pop()
                n = min(n, places)
                if places > n:
                    gaps[free].append((target + n, places - n))
                place(length, n, target, free)
                free -= length
            if free:
                gaps[free].append((target, n))
    return plan
