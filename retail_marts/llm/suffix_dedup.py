"""Removal of passages that repeat across documents, wherever they start.

Documents are stored in compressed blocks. Three exchanges between blocks and
buckets, dealt by anchor hash, find the repeats:

1. Each block sends its anchors once, five bytes each. A bucket answers with
   one bit per anchor: whether a second document has it too.
2. Each block sends the fragments around those anchors, every different one
   once. A bucket builds its suffix array over them and answers with the
   maximal repeats in each fragment.
3. Each block spreads the answers over all its occurrences.

A passage that a third of all documents share is sent once per block, so no
bucket grows with the number of its copies.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from retail_marts.llm.common import stored
from retail_marts.llm.repeats import GRAM, Fragments, find_fragments, fragment_codes, fragment_rows, maximal_repeats

REPEAT_BYTES = 50
BLOCK_BYTES = 8_000_000
BUCKET_BYTES = 24_000_000

BLOCK_SCHEMA = "block long, doc_ids binary, ends binary, text binary, others binary, n_bytes long"
MESSAGE_SCHEMA = "bucket int, block long, message binary"


def pack_arrays(*arrays: np.ndarray) -> bytes:
    out = io.BytesIO()
    for array in arrays:
        np.save(out, array, allow_pickle=False)
    return zstandard.compress(out.getvalue(), 1)


def unpack_arrays(data: bytes) -> list[np.ndarray]:
    raw = zstandard.decompress(data)
    file, out = io.BytesIO(raw), []
    while file.tell() < len(raw):
        out.append(np.load(file, allow_pickle=False))
    return out


def text_blocks(docs: DataFrame) -> DataFrame:
    """Documents in rows of up to BLOCK_BYTES of joined text; a longer document has a row of its own.

    `others` holds all further columns of `docs`.
    """
    further = [name for name in docs.columns if name not in ("doc_id", "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids: list[int] = []
        texts: list[bytes] = []
        others: list[pa.RecordBatch] = []

        def block() -> pa.RecordBatch:
            ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
            row = [[number], [np.array(ids, np.int64).tobytes()], [ends.tobytes()],
                   [zstandard.compress(b"".join(texts), 3)], [_packed_columns(others) if further else b""], [int(ends[-1])]]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(row, (
                pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.binary(), pa.int64()))],
                ["block", "doc_ids", "ends", "text", "others", "n_bytes"])

        held = 0
        for batch in batches:
            rest, begin = batch.select(further), 0
            for i, (doc, text) in enumerate(zip(batch["doc_id"].to_pylist(), batch["text"])):
                raw = (text.as_py() or "").encode()
                if ids and held + len(raw) > BLOCK_BYTES:
                    others.append(rest.slice(begin, i - begin))
                    yield block()
                    number, held, begin = number + 1, 0, i
                    for kept in (ids, texts, others):
                        kept.clear()
                ids.append(doc)
                texts.append(raw)
                held += len(raw)
            others.append(rest.slice(begin))
        if ids:
            yield block()

    return docs.select("doc_id", "text", *further).mapInArrow(run, BLOCK_SCHEMA)


def _packed_columns(batches: list[pa.RecordBatch]) -> bytes:
    out = io.BytesIO()
    with pa.ipc.new_stream(out, batches[0].schema) as stream:
        for batch in batches:
            stream.write_batch(batch)
    return zstandard.compress(out.getvalue(), 3)


class Block:
    """One block in a task, with what earlier answers say about it."""

    def __init__(self, row: dict, buckets: int, size: int):
        self.number, self.buckets, self.size, self.others = row["block"], buckets, size, row["others"]
        self.doc_ids = np.frombuffer(row["doc_ids"], np.int64)
        self.ends = np.frombuffer(row["ends"], np.int64)
        self.text = np.frombuffer(zstandard.decompress(row["text"]) if row["n_bytes"] else b"", np.uint8)
        self.found = find_fragments(self.text, self.ends, size)
        self.bucket = (self.found.hash % np.uint64(buckets)).astype(np.int32)

    def documents(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.ends, places, side="right")

    def anchors(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each bucket: its different anchors, whether several documents here have them, and its fragments."""
        order = np.argsort(self.bucket, kind="stable")
        used, begins = np.unique(self.bucket[order], return_index=True)
        for bucket, own in zip(used.tolist(), np.split(order, begins[1:])):
            different, which = np.unique(self.found.hash[own], return_inverse=True)
            document = self.documents(self.found.anchor[own])
            low, high = np.full(len(different), len(self.ends)), np.full(len(different), -1)
            np.minimum.at(low, which, document)
            np.maximum.at(high, which, document)
            yield bucket, different, low != high, own

    def shared(self, answers: dict[int, bytes]) -> Iterator[tuple[int, np.ndarray, tuple]]:
        """For each bucket: the fragments around shared anchors, and each different one with its lowest doc_id."""
        for bucket, different, _, own in self.anchors():
            bits = np.unpackbits(np.frombuffer(answers[bucket], np.uint8), count=len(different)).astype(bool)
            own = own[bits[np.searchsorted(different, self.found.hash[own])]]
            if not len(own):
                continue
            found = Fragments(*(column[own] for column in self.found))
            rows = fragment_rows(self.text, found, self.size)
            _, at, which, n = np.unique(fragment_codes(rows, found.first, found.last), return_index=True, return_inverse=True, return_counts=True)
            lowest = np.full(len(at), np.iinfo(np.int64).max)
            np.minimum.at(lowest, which, self.doc_ids[self.documents(found.anchor)])
            yield bucket, own, which, (rows[at], found.first[at].astype(np.uint8), found.last[at].astype(np.uint8), lowest, n > 1)


def repeated_passages(docs: DataFrame, size: int = REPEAT_BYTES) -> DataFrame:
    """What stays of every document without the passages that a document with a smaller doc_id has too.

    Texts are UTF-8 bytes. A byte goes if some string of `size` bytes over it
    also starts in a document with a smaller doc_id; overlaps count, and all is
    judged on the input. Returns doc_id, n_bytes, spans (start and length of
    the removed runs) and kept (binary). Null and short texts stay as they are.
    """
    return _exchange(docs.select("doc_id", "text"), size, _kept_texts,
                     "doc_id long, n_bytes long, spans array<struct<start:bigint,length:bigint>>, kept binary", every=False)


def _kept_texts(block: Block, repeats: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """The result of `repeated_passages` for one block, in the order of its documents."""
    starts, stops = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for start, length, document, lowest, _ in repeats:
        later = lowest < block.doc_ids[document]
        starts.append(start[later])
        stops.append((start + length)[later])
    start, stop = np.concatenate(starts), np.concatenate(stops)
    order = np.argsort(start, kind="stable")
    start, stop = start[order], np.maximum.accumulate(stop[order])
    document = block.documents(start)
    new = np.concatenate(([True], (start[1:] > stop[:-1]) | (document[1:] != document[:-1])))[:len(start)]
    first = np.flatnonzero(new)
    start, stop = start[first], stop[np.append(first[1:], len(stop)) - 1] if len(first) else stop
    borders = np.searchsorted(document[first], np.arange(len(block.ends) + 1))
    text, begin = block.text.tobytes(), 0
    rows: list[tuple] = []
    for i, end in enumerate(block.ends.tolist()):
        at, kept, spans = begin, [], []
        for a, b in zip(start[borders[i]:borders[i + 1]].tolist(), stop[borders[i]:borders[i + 1]].tolist()):
            kept.append(text[at:a])
            spans.append({"start": a - begin, "length": b - a})
            at = b
        rows.append((int(block.doc_ids[i]), end - begin, spans, b"".join([*kept, text[at:end]])))
        begin = end
        if len(rows) == 1000 or i == len(block.ends) - 1:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])),
                pa.binary()))], ["doc_id", "n_bytes", "spans", "kept"])
            rows = []


def repeat_groups(docs: DataFrame, size: int = REPEAT_BYTES) -> DataFrame:
    """All occurrences of all repeats of at least `size` bytes: repeat_id, doc_id, start and length in bytes.

    A repeat is as long as its occurrences agree within the reach of one
    anchor. Longer passages come as several repeats that overlap by `size` - 1
    bytes, and repeats within one document count too if another document
    shares their anchor or they recur in one block.
    """
    def result(block: Block, repeats: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        for start, length, document, _, group in repeats:
            begin = np.concatenate(([0], block.ends))[document]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (
                group, block.doc_ids[document], start - begin, length)], ["repeat_id", "doc_id", "start", "length"])

    return _exchange(docs.select("doc_id", "text"), size, result, "repeat_id long, doc_id long, start long, length long", every=True)


def _exchange(docs: DataFrame, size: int, result, schema: str | StructType, every: bool) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema) if isinstance(schema, str) else schema)
    blocks = stored(text_blocks(docs))
    total = blocks.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0]
    buckets = int(total // BUCKET_BYTES) + 8

    def send_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = Block(row, buckets, size)
            for bucket, different, several, _ in block.anchors():
                codes = (different >> np.uint64(25) << np.uint64(1)) | several
                yield _message(bucket, block.number, codes.view(np.uint8).reshape(-1, 8)[:, :5].tobytes())

    def find_shared(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, codes = [], []
        for row in _rows(batches):
            raw = np.frombuffer(row["message"], np.uint8).reshape(-1, 5)
            numbers.append(row["block"])
            codes.append(np.pad(raw, ((0, 0), (0, 3))).view(np.uint64)[:, 0])
        whole = np.concatenate(codes)
        _, which, n = np.unique(whole >> np.uint64(1), return_inverse=True, return_counts=True)
        shared = n > 1
        shared[which[(whole & np.uint64(1)).astype(bool)]] = True
        at = 0
        for number, own in zip(numbers, codes):
            yield _message(key[0].as_py(), number, np.packbits(shared[which[at:at + len(own)]]).tobytes())
            at += len(own)

    def send_fragments(block_rows: pa.Table, answers: pa.Table) -> pa.Table:
        out = []
        for row in block_rows.to_pylist():
            block = Block(row, buckets, size)
            for bucket, _, _, sent in block.shared(_by_bucket(answers)):
                out.append(_message(bucket, block.number, pack_arrays(*sent)))
        return pa.Table.from_batches(out, _message(0, 0, b"").schema)

    def find_repeats(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, sent = [], []
        for row in _rows(batches):
            numbers.append(row["block"])
            sent.append(unpack_arrays(row["message"]))
        borders = np.cumsum([0, *(len(s[0]) for s in sent)])
        rows, first, last, lowest, several = map(np.concatenate, zip(*sent))
        first, last = first.astype(np.int64), last.astype(np.int64)
        _, at, which, n = np.unique(fragment_codes(rows, first, last), return_index=True, return_inverse=True,
                                        return_counts=True)
        least = np.full(len(at), np.iinfo(np.int64).max)
        np.minimum.at(least, which, lowest)
        repeated = n > 1
        repeated[which[several]] = True
        found = maximal_repeats(rows[at], first[at], last[at], least, repeated, size)
        by_fragment = np.argsort(which, kind="stable")  # back to every fragment as it was sent
        begins = np.searchsorted(which[by_fragment], np.arange(len(at)))
        copies = n[found.fragment]
        take = np.repeat(np.arange(len(copies)), copies)
        fragment = by_fragment[np.repeat(begins[found.fragment] - np.cumsum(copies) + copies, copies)
                               + np.arange(copies.sum())]
        wanted = every | several[fragment] | (found.lowest[take] < lowest[fragment])
        take, fragment = take[wanted], fragment[wanted]
        order = np.argsort(fragment, kind="stable")
        take, fragment = take[order], fragment[order]
        for i, number in enumerate(numbers):
            a, b = np.searchsorted(fragment, borders[i:i + 2])
            own = take[a:b]
            yield _message(key[0].as_py(), number, pack_arrays(
                (fragment[a:b] - borders[i]).astype(np.int32), found.window[own].astype(np.uint8),
                found.length[own].astype(np.uint8), found.lowest[own],
                found.group[own] * buckets + key[0].as_py() if every else found.group[:0]))

    def spread(block_rows: pa.Table, answers: pa.Table) -> pa.Table:
        kinds = answers.column("kind").to_numpy()
        shared, repeats = (_by_bucket(answers.filter(pa.array(kinds == kind))) for kind in (1, 2))

        def occurrences(block: Block) -> Iterator[tuple]:
            for bucket, own, which, _ in block.shared(shared):
                fragment, window, length, lowest, group = unpack_arrays(repeats[bucket])
                by_fragment = np.argsort(which, kind="stable")
                begins = np.searchsorted(which[by_fragment], np.arange(which.max() + 2))
                n = (begins[1:] - begins[:-1])[fragment]
                take = np.repeat(np.arange(len(n)), n)
                places = own[by_fragment[np.repeat(begins[fragment] - np.cumsum(n) + n, n) + np.arange(n.sum())]]
                anchor = block.found.anchor[places]
                yield (anchor - (size - GRAM) + window[take], length[take].astype(np.int64),
                       block.documents(anchor), lowest[take], group[take] if every else group)

        blocks_here = [Block(row, buckets, size) for row in block_rows.to_pylist()]
        return pa.Table.from_batches([batch for block in blocks_here for batch in result(block, occurrences(block))],
                                     arrow_schema)

    shared = stored(blocks.mapInArrow(send_anchors, MESSAGE_SCHEMA).groupBy("bucket").applyInArrow(
        find_shared, MESSAGE_SCHEMA))
    sent = blocks.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(send_fragments, MESSAGE_SCHEMA)
    repeats = sent.groupBy("bucket").applyInArrow(find_repeats, MESSAGE_SCHEMA)
    answers = shared.withColumn("kind", F.lit(1)).unionByName(repeats.withColumn("kind", F.lit(2)))
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(spread, schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _message(bucket: int, block: int, message: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), pa.array([block], pa.int64()),
                                       pa.array([message], pa.binary())], ["bucket", "block", "message"])


def _by_bucket(answers: pa.Table) -> dict[int, bytes]:
    return dict(zip(answers.column("bucket").to_pylist(), answers.column("message").to_pylist()))


def without_repeats(docs: DataFrame, size: int = REPEAT_BYTES) -> DataFrame:
    """The documents with repeated passages cut out of `text`; `n_chars` follows where it exists.

    A character that loses some of its bytes goes as a whole. All other columns travel with the texts.
    """
    schema = to_arrow_schema(docs.schema)

    def result(block: Block, repeats: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        others = pa.ipc.open_stream(zstandard.decompress(block.others)).read_all() if block.others else None
        at = 0
        for batch in _kept_texts(block, repeats):
            texts = [t.as_py().decode("utf-8", "ignore") for t in batch["kept"]]
            made = {"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string()),
                    "n_chars": pa.array([len(t) for t in texts], pa.int64())}
            columns = [made[f.name] if f.name in made else others[f.name].slice(at, len(texts)).combine_chunks()
                       for f in schema]
            at += len(texts)
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, schema)], schema=schema)

    return _exchange(docs, size, result, docs.schema, every=False)
