"""Near duplicates by SimHash fingerprints, found with an index of fingerprint bytes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.llm.common import stored, with_group_facts, without_ids
from retail_marts.operators.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
BYTES = 8

# Runs of the index up to this length are compared pair by pair, longer ones by growing clusters.
SHORT_RUN = 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text: a bit is set if it is set in over half of the shingle hashes.

    ASCII letters count as lower case, and ASCII white space separates words.
    A text with fewer words than a shingle has one shingle, and a text without
    words has fingerprint 0.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    stops = ends[min(words, len(found)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    total, n = np.zeros(64, np.int64), len(stops)
    for at in range(0, n, 65536):  # long texts in parts, for bounded memory
        hashes = np.array([digest(joined[a:b], HASH_SEED)
                           for a, b in zip(starts[at:at + 65536], stops[at:at + 65536])], dtype=">u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > n).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and `print`, the fingerprint as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), words) for t in batch["text"]), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "print"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, print long")


def near_groups(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    Documents whose fingerprints differ in at most `max_bits` bits are linked;
    component_id is the smallest doc_id that a document can reach over links,
    itself included. Equal fingerprints are one node, so exact copies cost
    nothing more.
    """
    prints = stored(fingerprints(docs, words))
    nodes = stored(prints.groupBy("print").agg(F.min("doc_id").alias("node"), F.count("*").alias("size")))
    roots = connected_components(similar_prints(nodes, max_bits))
    facts = stored(nodes.join(roots, "node", "left").select(
        "print", "size", F.coalesce("root", "node").alias("component_id")))
    return with_group_facts(prints, facts, "print", "size", prints.count()).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def similar_prints(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges (a, b) that connect all nodes whose fingerprints differ in at most `max_bits` bits.

    `max_bits` differing bits touch that many of the eight bytes at most, so
    a similar pair shares at least 8 - max_bits bytes at the same positions.
    The index lists each fingerprint under every choice of that many
    positions with their bytes. Within a list the shared bytes of a pair are
    tallied, pairs below the minimum fall out, and the bit distance decides.
    A pair is kept only under its first choice of shared bytes.
    """
    if not 0 < max_bits < BYTES:
        raise ValueError("max_bits must lie between 1 and 7")
    choices = list(combinations(range(BYTES), BYTES - max_bits))
    masks = [sum(255 << (8 * p) for p in chosen) for chosen in choices]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in masks]
    entries = nodes.select("node", "print", F.posexplode(F.array(*[F.lit(m).cast("long") for m in signed]))
                           .alias("choice", "mask")).select(
        F.xxhash64("choice", F.col("print").bitwiseAND(F.col("mask"))).alias("entry"), "choice", "print", "node")
    index = entries.repartition("entry").sortWithinPartitions("entry", "choice", "print")
    first = np.array([next((i for i, c in enumerate(choices) if all(m >> p & 1 for p in c)), -1) for m in range(256)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried = None
        for batch in batches:
            part = [batch[name].to_numpy() for name in ("entry", "choice", "print", "node")]
            if carried is not None:
                part = [np.concatenate(pair) for pair in zip(carried, part)]
            last = int(np.searchsorted(part[0], part[0][-1]))  # the last list may go on in the next batch
            carried = [column[last:] for column in part]
            if last:
                yield _links([column[:last] for column in part], first, max_bits)
        if carried is not None:
            yield _links(carried, first, max_bits)

    return index.mapInArrow(run, "a long, b long").distinct()


def _links(lists: list[np.ndarray], first: np.ndarray, max_bits: int) -> pa.RecordBatch:
    entry, choice, prints, node = lists
    prints = prints.view(np.uint64)
    starts = np.flatnonzero(np.concatenate(([True], entry[1:] != entry[:-1])))
    lengths = np.diff(np.append(starts, len(entry)))
    a, b = [], []
    short = np.repeat(lengths <= SHORT_RUN, lengths)
    for step in range(1, SHORT_RUN):
        left = np.flatnonzero((entry[step:] == entry[:-step]) & short[step:])
        if not len(left):
            break
        differing = prints[left] ^ prints[left + step]
        equal_bytes = np.packbits(differing.view(np.uint8).reshape(-1, BYTES) == 0, axis=1, bitorder="little")[:, 0]
        near = (first[equal_bytes] == choice[left]) & (np.bitwise_count(differing) <= max_bits)
        a.append(node[left[near]])
        b.append(node[left[near] + step])
    for start, length in zip(starts[lengths > SHORT_RUN], lengths[lengths > SHORT_RUN]):
        _grow_clusters(prints[start:start + length], node[start:start + length], max_bits, a, b)
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x) if x else np.empty(0, np.int64)) for x in (a, b)],
                                      ["a", "b"])


def _grow_clusters(prints: np.ndarray, node: np.ndarray, max_bits: int, a: list, b: list) -> None:
    """Links a long list as spanning trees, one edge per member, not as all its pairs."""
    while len(prints):
        queue = [(prints[0], node[0])]
        prints, node = prints[1:], node[1:]
        while queue and len(prints):
            own, own_node = queue.pop()
            near = np.bitwise_count(prints ^ own) <= max_bits
            if near.any():
                a.append(np.full(int(near.sum()), own_node))
                b.append(node[near])
                queue.extend(zip(prints[near], node[near]))
                prints, node = prints[~near], node[~near]


def drop_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The document with the smallest doc_id of each group, with all its columns.

    Rows that share this doc_id all stay.
    """
    return without_ids(docs, near_groups(docs, words, max_bits).where("doc_id <> component_id"))
