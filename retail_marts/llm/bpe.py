"""Byte-level BPE: a backtracking encoder that needs no merge loop, and an offset-table decoder."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How byte-level vocabularies split a text before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The same for texts of ASCII characters only, which the standard library splits in half the time.
ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")

# Encoded words that a worker remembers at most; beyond that it starts afresh.
MAX_REMEMBERED = 400_000

# Up to this many bytes, cutting a word down to a token is faster than finding all tokens in it.
SHORT_WORD = 24

# Documents in one batch of results.
BATCH = 256

NEVER = 1 << 62


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs(dict):
    """Maps each word to its token ids, as the bytes of 32-bit integers; words are encoded when first asked for.

    Tokens are handled as Latin-1 strings, one character per byte.
    """

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        letters = {c: chr(b) for c, b in byte_characters().items()}
        plain = {token: "".join(map(letters.get, token)) for token in data["model"]["vocab"]
                 if all(c in letters for c in token)}
        special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.special = special
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.ids = {plain[t]: i for t, i in data["model"]["vocab"].items() if t in plain and t not in special}
        self.merged: dict[tuple[str, str], int] = {}
        self.parts: dict[str, tuple[str, str]] = {}
        self.rank = {chr(b): -1 for b in range(256)}
        for rank, pair in enumerate(data["model"]["merges"]):
            left, right = (plain[p] for p in (pair if isinstance(pair, list) else pair.split(" ")))
            self.merged[left, right] = rank
            if left + right not in self.parts:
                self.parts[left + right], self.rank[left + right] = (left, right), rank
        self.compatible: dict[tuple[str, str], bool] = {}
        self.shorter: dict[str, str | None] = {}
        self.automaton = ahocorasick.Automaton()
        self.tokens = {chr(b) for b in range(256)}
        for token, (left, right) in self.parts.items():  # some tokens are never the outcome of merging
            if left in self.tokens and right in self.tokens and self._apart(left, right, self.rank[token]):
                self.tokens.add(token)
        for token in self.tokens:
            self.automaton.add_word(token, token)
        self.automaton.make_automaton()
        contents = [b""] * (1 + max([*self.ids.values(), *special.values()]))
        for token, i in self.ids.items():
            contents[i] = token.encode("latin-1")
        for token, i in special.items():
            contents[i] = token.encode()
        self.offsets = np.cumsum([0, *map(len, contents)])
        self.contents = np.frombuffer(b"".join(contents), np.uint8)

    def _apart(self, left: str, right: str, before: int = NEVER) -> bool:
        """Whether no merge of a rank below `before` joins bytes across the border of two tokens.

        At any time the border lies between some part on the right edge of
        `left` and some part on the left edge of `right`. Those two merge if
        their pair comes before the merges that swallow either of them; at
        equal rank the merge further left goes first.
        """
        a, swallows_a = left, before
        while True:
            b, swallows_b = right, before
            while True:
                rank = self.merged.get((a, b))
                if rank is not None and rank < before and rank < swallows_a and rank <= swallows_b:
                    return False
                if b not in self.parts:
                    break
                swallows_b, b = self.rank[b], self.parts[b][0]
            if a not in self.parts:
                return True
            swallows_a, a = self.rank[a], self.parts[a][1]

    def _fits(self, left: str, right: str) -> bool:
        pair = (left, right)
        if pair not in self.compatible:
            if len(self.compatible) > MAX_REMEMBERED:
                self.compatible.clear()
            self.compatible[pair] = self._apart(left, right)
        return self.compatible[pair]

    def _next_shorter(self, token: str) -> str | None:
        if token not in self.shorter:
            self.shorter[token] = next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self.tokens), None)
        return self.shorter[token]

    def _longest(self, word: str, at: int) -> str | None:
        """The longest token that starts at a place of a short word."""
        if at == len(word):
            return None
        token = word[at:]
        while token not in self.tokens:
            token = token[:-1]
        return token

    def encode_word(self, word: str) -> list[str]:
        """The tokens of one word, each of which fits the one before it.

        Starts from the longest token at each place and backtracks where no
        token fits; a place that led nowhere is not entered again, which keeps
        the time linear.
        """
        if word in self.tokens:
            return [word]
        if len(word) > SHORT_WORD:
            longest = {end - len(token) + 1: token for end, token in self.automaton.iter(word)}.get
        else:
            longest = partial(self._longest, word)
        out: list[str] = []
        at, token, dead = 0, longest(0), set()
        while at < len(word):
            while token is not None and (at + len(token) in dead or out and not self._fits(out[-1], token)):
                token = self._next_shorter(token)
            if token is None:
                dead.add(at)
                last = out.pop()
                at -= len(last)
                token = self._next_shorter(last)
            else:
                out.append(token)
                at += len(token)
                token = longest(at)
        return out

    def __missing__(self, word: str) -> bytes:
        ids = [self.ids[t] for t in self.encode_word(word.encode().decode("latin-1"))]
        if len(self) > MAX_REMEMBERED:
            self.clear()
        self[word] = found = array("i", ids).tobytes()
        return found

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; the strings of special tokens become those tokens."""
        parts = self.split_special.split(text) if self.split_special else [text]
        out = []
        for i, part in enumerate(parts):
            if i % 2:
                out.append(np.int32(self.special[part]).tobytes())
            else:
                out.extend(map(self.__getitem__, (ASCII_WORDS if part.isascii() else WORDS).findall(part)))
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Copies the bytes of all tokens at once by their places in the offset table."""
        starts, lengths = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        places = np.repeat(starts - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths) + np.arange(lengths.sum())
        return self.contents[places].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    return BytePairs(path)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id and ids (array of int) for the vocabulary file at path `vocabulary`. Null texts have no ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pairs(vocabulary)
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH):
                batch = whole.slice(at, BATCH)
                ids = [coder.encode(t.as_py() or "") for t in batch["text"]]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                arrays = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([batch["doc_id"], arrays], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Adds `text` to rows of doc_id and ids. Null ids give an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pairs(vocabulary)
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH):
                batch = whole.slice(at, BATCH)
                texts = [coder.decode(np.asarray(i.values if i.is_valid else [], np.int32)) for i in batch["ids"]]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(texts, pa.string())],
                                                 ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def round_trip_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encodes and decodes every text and reports the token count and digests of both results."""
    decoded = decode_documents(encode_documents(docs, vocabulary), vocabulary)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))
