"""Deduplication operators against brute force, on made-up texts with odd rows."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import duckdb
import numpy as np
import pytest
import xxhash

from retail_marts.llm import common, exact_dedup, simhash, suffix_dedup
from retail_marts.llm.exact_dedup import EXACT_GROUPS_SQL
from retail_marts.operators import components

SCHEMA = "doc_id long, text string"
WORDS = "the quick brown fox jumps over a lazy dog while seven wizards brew dark tea".split()


def texts(n: int, seed: int = 1) -> list[tuple[int, str | None]]:
    """Invented documents: copies, near copies, nulls, empty, short and long texts."""
    rng = random.Random(seed)
    long = [" ".join(rng.choices(WORDS, k=300)) for _ in range(4)]
    out: list[tuple[int, str | None]] = [(0, None), (1, ""), (2, " \t\n"), (3, "Fox"), (4, "fox  "), (5, "é" * 200)]
    for i in range(6, n):
        words = rng.choice(long).split()
        for _ in range(rng.choice([0, 0, 1, 3, 40])):
            words[rng.randrange(len(words))] = rng.choice(WORDS).upper()
        out.append((i, rng.choice([" ", "\n"]).join(words)))
    return out


def test_exact_groups_match_sql(spark):
    rows = texts(120)
    got = sorted(map(tuple, exact_dedup.exact_groups(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()))
    con = duckdb.connect()
    con.execute("CREATE TABLE documents(doc_id BIGINT, text VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?)", rows)
    assert got == sorted(con.execute(EXACT_GROUPS_SQL).fetchall())


def test_exact_groups_with_a_full_filter(spark, monkeypatch):
    docs = spark.createDataFrame(texts(60), SCHEMA)
    want = sorted(exact_dedup.exact_groups(docs).collect())
    monkeypatch.setattr(common, "CELLS_PER_KEY", 0)
    assert sorted(exact_dedup.exact_groups(docs).collect()) == want


def test_without_ids_drops_exactly_those(spark, monkeypatch):
    docs = spark.createDataFrame([(i % 500, str(i)) for i in range(900)] + [(None, "x")], SCHEMA)
    gone = spark.createDataFrame([(i,) for i in range(0, 700, 7)] * 2, "doc_id long")
    for cells in (0, 8):
        monkeypatch.setattr(common, "CELLS_PER_KEY", cells)
        assert sorted(r["text"] for r in common.without_ids(docs, gone).collect()) == sorted(
            [str(i) for i in range(900) if i % 500 % 7] + ["x"])


def test_dropping_copies_keeps_all_columns(spark):
    docs = spark.createDataFrame([(1, "a b", 5), (2, "ab ", 6), (3, None, None)], SCHEMA + ", kept int")
    assert sorted(exact_dedup.drop_exact_copies(docs).collect()) == [(1, "a b", 5), (3, None, None)]


def test_a_row_given_twice(spark):
    rows = [(1, "a b", 5), (1, "a b", 5), (2, "ab ", 6), (2, "ab ", 6), (3, None, 7), (3, None, 7), (4, "c", 8)]
    docs = spark.createDataFrame(rows, SCHEMA + ", size int")
    assert sorted(exact_dedup.drop_exact_copies(docs).collect()) == [(1, "a b", 5), (3, None, 7), (4, "c", 8)]
    assert sorted(r["doc_id"] for r in suffix_dedup.without_repeats(docs).collect()) == [1, 1, 2, 2, 3, 3, 4]


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(ids: list[int], linked) -> dict[int, int]:
    root = {i: i for i in ids}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i in ids}


def test_near_groups_match_brute_force(spark):
    rows = texts(150, 3)
    prints = {i: plain_fingerprint(t) for i, t in rows}
    roots = reachable([i for i, _ in rows], lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    got = simhash.near_groups(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == {
        i: (f"{prints[i]:016x}", roots[i]) for i, _ in rows}


def test_long_index_lists_link_all_members(spark):
    """Fingerprints that share five bytes: one long list of the index, with clusters and loners."""
    rng = np.random.default_rng(5)
    base = int(rng.integers(1 << 62))
    prints = {base ^ int(sum(1 << int(b) for b in rng.choice(24, k, replace=False))) for k in (0, 1, 2, 6, 9) for _ in range(25)}
    nodes = [(i, p) for i, p in enumerate(sorted(prints))]
    edges = simhash.similar_prints(spark.createDataFrame(nodes, "node long, print long"))
    got = {r["node"]: r["root"] for r in components.connected_components(edges).collect()}
    by = dict(nodes)
    want = reachable(list(by), lambda a, b: (by[a] ^ by[b]).bit_count() <= 4)
    assert {i: got.get(i, i) for i in by} == want


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(100)] + [(300, 200), (7, 7)], "a long, b long")
    got = {r["node"]: r["root"] for r in components.connected_components(edges).collect()}
    assert got == {i: 0 for i in range(1, 101)} | {300: 200} or got == {i: 0 for i in range(101)} | {200: 200, 300: 200}


def without_repeats(rows: list[tuple[int, str | None]], size: int = 50) -> dict[int, tuple[int, bytes]]:
    first: dict[bytes, int] = {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        raw = (text or "").encode()
        for i in range(len(raw) - size + 1):
            first.setdefault(raw[i:i + size], doc)
    out = {}
    for doc, text in rows:
        raw = (text or "").encode()
        gone: set[int] = set()
        for i in range(len(raw) - size + 1):
            if first[raw[i:i + size]] < doc:
                gone.update(range(i, i + size))
        runs = sum(i - 1 not in gone for i in gone)
        out[doc] = (runs, bytes(b for i, b in enumerate(raw) if i not in gone))
    return out


@pytest.fixture()
def passages():
    """Invented texts over few letters, cut from shared passages, so that many repeats nest and overlap."""
    rng = random.Random(2)
    pool = ["".join(rng.choices("ab", k=200)) for _ in range(5)] + ["a" * 300, "ab" * 200, "é" * 90, "\0" * 100]
    rows: list[tuple[int, str | None]] = [(0, None), (1, "")]
    for doc in range(2, 200):
        parts = []
        for _ in range(rng.randint(0, 5)):
            source, at = rng.choice(pool), rng.randrange(90)
            parts += [source[at:at + rng.randint(1, 150)], rng.choice(["", "x", "yz", "\n"])]
        rows.append((doc, "".join(parts)))
    return rows


def test_repeated_passages_match_brute_force(spark, passages, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(suffix_dedup, "BUCKET_BYTES", 2000)
    got = suffix_dedup.repeated_passages(spark.createDataFrame(passages, SCHEMA).repartition(5)).collect()
    assert {r["doc_id"]: (len(r["spans"]), bytes(r["kept"])) for r in got} == without_repeats(passages)


def test_all_occurrences_of_a_repeat_are_equal(spark, passages):
    raw = {doc: (text or "").encode() for doc, text in passages}
    found = defaultdict(set)
    for r in suffix_dedup.repeat_groups(spark.createDataFrame(passages, SCHEMA)).collect():
        assert r["length"] >= 50
        found[r["repeat_id"]].add(raw[r["doc_id"]][r["start"]:r["start"] + r["length"]])
    assert found and all(len(strings) == 1 for strings in found.values())


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for operator in (exact_dedup.exact_groups, simhash.near_groups, suffix_dedup.repeated_passages):
        assert operator(none).collect() == []
