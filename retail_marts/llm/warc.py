"""WARC archives: pages written as records, and records put together again from their segments."""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.llm.common import stored

SEGMENT_BYTES = 64 * 1024    # longer blocks continue in further records
CHUNK_BYTES = 16 * 1024      # of the chunked transfer coding
RECORDS_PER_FILE = 4000      # so an archive fits in the memory of one task
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CRAWLED = "2025-01-01T00:00:00Z"
BREAK = b"\r\n"

SEGMENT_SCHEMA = ("page_id long, url string, record_type string, refers_to long, digest string, segment int, "
                  "total_length long, block binary")
PAGE_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
               "payload_bytes long, payload binary, complete boolean")


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Writes one response or revisit per page (page_id, url, html) to gzip-compressed archives in folder `path`.

    Of equal payloads of at least `min_bytes`, the page with the smallest
    page_id keeps its payload and the others refer to it. A null page is an
    empty payload.
    """
    hashed = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "digest", F.unhex(F.sha1("html")))
    repeated = stored(hashed.where(F.octet_length("html") >= min_bytes).groupBy("digest")
                      .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    known = hashed.join(repeated, "digest", "left").select("page_id", "url", "html", F.when(
        F.col("page_id") != F.col("first"), F.col("first")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                records = [r for row in batch.slice(at, 256).to_pylist() for r in page_records(**row)]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    # A record ends with two line breaks, which the text writer puts after every row.
    (known.mapInArrow(run, "record binary").select(F.col("record").cast("string"))
     .write.option("maxRecordsPerFile", RECORDS_PER_FILE).text(path, compression="gzip", lineSep="\r\n\r\n"))


def page_records(page_id: int, url: str | None, html: str, refers_to: int | None) -> Iterator[bytes]:
    payload = html.encode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    about = {"WARC-Type": "response", "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": CRAWLED,
             "WARC-Target-URI": quote(url or "", safe=":/?#[]@!$&'()*+,;=%-._~"),
             "WARC-Payload-Digest": "sha1:" + base32_sha1(payload),
             "Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        about |= {"WARC-Type": "revisit", "WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}
        yield record(about, http + b"Content-Length: %d\r\n\r\n" % len(payload))
        return
    parts = [http, b"Transfer-Encoding: chunked\r\n\r\n"]
    for at in range(0, len(payload), CHUNK_BYTES):
        chunk = payload[at:at + CHUNK_BYTES]
        parts += [b"%x\r\n" % len(chunk), chunk, BREAK]
    block = b"".join([*parts, b"0\r\n\r\n"])
    if len(block) <= SEGMENT_BYTES:
        yield record(about, block)
        return
    for number, at in enumerate(range(0, len(block), SEGMENT_BYTES), 1):
        if number > 1:
            about = {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{page_id}:{number}>",
                     "WARC-Date": CRAWLED, "WARC-Segment-Origin-ID": f"<urn:page:{page_id}>"}
        if at + SEGMENT_BYTES >= len(block):
            about["WARC-Segment-Total-Length"] = str(len(block))
        yield record(about | {"WARC-Segment-Number": str(number)}, block[at:at + SEGMENT_BYTES])


def record(about: dict[str, str], block: bytes) -> bytes:
    """A record without the two line breaks that end it."""
    head = "".join(f"{k}: {v}\r\n" for k, v in (about | {"Content-Length": str(len(block))}).items())
    return b"WARC/1.1\r\n" + head.encode() + BREAK + block


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, by lower-case name, and block of every record. Blocks are found by their stated length."""
    at = 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        lines = archive[at:end].decode().split("\r\n")[1:]
        about = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        start = end + 4
        stop = start + int(about["content-length"])
        yield about, archive[start:stop]
        at = stop + 4


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """The pages in the archives of folder `path`, with payloads checked against their digests.

    Records in one piece are decoded where they are read. Only segments are
    shuffled, to meet by the record where they began. `complete` is false if
    segments are missing, the total length differs or the digest is wrong. A
    revisit has no payload of its own but states size and digest of the full one.
    """
    def segments(pieces: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for content in batch["content"]:
                    rows = []
                    for about, block in read_records(gzip.decompress(content.as_py())):
                        if ("warc-segment-number" in about) == pieces:
                            rows.append(_segment(about, block))
                        if len(rows) == 256:
                            yield _batch(rows if pieces else [_page([r]) for r in rows], pieces)
                            rows = []
                    if rows:
                        yield _batch(rows if pieces else [_page([r]) for r in rows], pieces)
        return run

    def join(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_batch([_page(sorted(table.to_pylist(), key=lambda r: r["segment"]))], False)])

    files = spark.read.format("binaryFile").load(path).select("content")
    joined = files.mapInArrow(segments(True), SEGMENT_SCHEMA).groupBy("page_id").applyInArrow(join, PAGE_SCHEMA)
    return files.mapInArrow(segments(False), PAGE_SCHEMA).unionByName(joined)


def _segment(about: dict[str, str], block: bytes) -> dict:
    def number(name: str) -> int | None:
        return int(about[name].strip("<>").split(":")[2]) if name in about else None

    total = about.get("warc-segment-total-length")
    return {"page_id": number("warc-segment-origin-id") if "warc-segment-origin-id" in about else number("warc-record-id"),
            "url": about.get("warc-target-uri"), "record_type": about["warc-type"], "refers_to": number("warc-refers-to"),
            "digest": about.get("warc-payload-digest", "").removeprefix("sha1:"),
            "segment": int(about.get("warc-segment-number", 1)), "total_length": int(total) if total else None,
            "block": block}


def _page(segments: list[dict]) -> dict:
    """One page from all segments of its record, in order."""
    first, block = segments[0], b"".join(s["block"] for s in segments)
    whole = [s["segment"] for s in segments] == list(range(1, len(segments) + 1))
    if len(segments) > 1 or first["total_length"]:
        whole = whole and segments[-1]["total_length"] == len(block)
    head, _, body = block.partition(b"\r\n\r\n")
    fields = dict(line.lower().split(b": ", 1) for line in head.split(BREAK)[1:] if b": " in line)
    out = {name: first[name] for name in ("page_id", "url", "record_type", "refers_to")}
    if first["record_type"] == "revisit":
        return out | {"payload_digest": first["digest"], "payload_bytes": int(fields[b"content-length"]),
                      "payload": None, "complete": whole}
    payload = decode_chunks(body) if fields.get(b"transfer-encoding") == b"chunked" else body
    digest = base32_sha1(payload)
    return out | {"payload_digest": digest, "payload_bytes": len(payload), "payload": payload,
                  "complete": whole and digest == first["digest"]}


def decode_chunks(body: bytes) -> bytes:
    """Payload of a chunked body; of a body cut short, what is there."""
    parts, at = [], 0
    while (end := body.find(BREAK, at)) >= 0:
        size = int(body[at:end].partition(b";")[0] or b"0", 16)
        if not size:
            break
        parts.append(body[end + 2:end + 2 + size])
        at = end + 2 + size + 2
    return b"".join(parts)


def _batch(rows: list[dict], pieces: bool) -> pa.RecordBatch:
    small = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64()}
    rest = {"digest": pa.string(), "segment": pa.int32(), "total_length": pa.int64(), "block": pa.binary()} if pieces else {
        "payload_digest": pa.string(), "payload_bytes": pa.int64(), "payload": pa.binary(), "complete": pa.bool_()}
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema(small | rest))
