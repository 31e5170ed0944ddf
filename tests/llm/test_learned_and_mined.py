"""Neighbour voting, hard negatives and conversation repair, against plain versions. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from retail_marts.llm import dialogue_repair, hard_negatives, neighbour_quality

VECTORS = "vec_id long, label int, embedding array<float>"
TURNS = "conv_id long, turn long, role string, text string"


def plain_negatives(rows, every):
    """The definition of hard negatives, anchor by anchor in Python integers."""
    whole = {}
    for i, label, vector in rows:
        if i is not None and label is not None and vector is not None and all(
                x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
            whole[i] = min(whole.get(i, row), row)
    found = set()
    for anchor in (i for i in whole if i % every == 0):
        label, own = whole[anchor]
        scores = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, (_, v) in whole.items() if i != anchor)
        for high, positive in [(s, i) for s, i in scores if whole[i][0] == label][:5]:
            near = [(s, i) for s, i in scores if whole[i][0] != label and 80 * -high <= 100 * -s <= 100 * -high][:5]
            found |= {(anchor, positive, rank + 1, i, -high, -s) for rank, (s, i) in enumerate(near)}
    return found


@pytest.mark.parametrize("components", [3, 64, 1500])
def test_hard_negatives_equal_the_plain_definition(spark, monkeypatch, components):
    rng = np.random.default_rng(components)
    centres = rng.normal(size=(3, components))
    rows = [(i, int(i % 4), (centres[i % 3] + 0.4 * rng.normal(size=components)).astype(np.float32).tolist())
            for i in range(300)]
    rows += [(300 + i, int(i % 4), rows[5][2]) for i in range(40)]                    # ties
    rows += [rows[7], (7, 9, rows[8][2]), (400, None, rows[0][2]), (401, 1, None), (None, 1, rows[0][2]),
             (410, 1, [float("nan")] * components), (420, 1, [None] * components), (430, 1, [])]
    monkeypatch.setattr(hard_negatives, "ANCHORS", 12)                                # several passes
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", 64)
    vectors = spark.createDataFrame(rows, VECTORS).withColumn("anchor_id", F.lit("clash"))
    got = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in got} == plain_negatives(rows, 10) and len(got) == len(set(got)) > 0


def test_hard_negatives_of_an_empty_table(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], VECTORS), F.col("vec_id") % 10 == 0).count() == 0


def test_residue_products_are_exact():
    rng = np.random.default_rng(0)
    for width, top in ((1, 10**7), (64, 10**6), (3000, 10**4)):
        a, b = rng.integers(-top, top + 1, (7, width)), rng.integers(-top, top + 1, (9, width))
        primes = hard_negatives.primes_for(width, width * top * top)
        assert (hard_negatives.exact_products(
            hard_negatives.residues(a, primes), hard_negatives.residues(b, primes), primes) == a @ b.T).all()


def plain_repair(rows):
    """Cheapest repair by trying every choice of edits, with up to two inserted turns in each gap."""
    faults, seen = [], set()
    for role, text in rows:
        bare = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else
                      "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    choices = []
    for (role, text), fault in zip(rows, faults):
        cut = 3 if fault == "truncated" else 0
        own = [(4, "D", ())]
        if fault not in ("blank", "duplicate"):
            own += [(cut, "K", ((role, text),))] + [(cut + 3, "R", ((r, text),)) for r in ("user", "assistant")]
        choices.append(own)
    gap = [(3 * n, "I" * n, tuple((r, "") for r in roles)) for n in range(3)
           for roles in itertools.product(("user", "assistant"), repeat=n)]
    best = None
    for parts in itertools.product(gap, *itertools.chain.from_iterable((c, gap) for c in choices)):
        turns = [t for part in parts for t in part[2]]
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in turns)):
            found = (sum(p[0] for p in parts), "".join(p[1] for p in parts), "\n".join(":".join(t) for t in turns))
            best = min(best or found, found)
    return faults, best


def test_repairs_equal_trying_all_edits(spark, monkeypatch):
    rng = random.Random(3)
    talks = {i: [(rng.choice(["user", "assistant", "system", "tool", " "]),
                  rng.choice(["Yes.", "No!", "cut off", "", " \n", "Why? \t"])) for _ in range(rng.randint(1, 3))]
             for i in range(60)}
    monkeypatch.setattr(dialogue_repair, "SEGMENT_BITS", 1)                           # many segments
    rows = [(i, 2 * t + 1, role, text) for i, talk in talks.items() for t, (role, text) in enumerate(talk)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in [*talks, 999, 0]], "conv_id long")
    got = {r["conv_id"]: r for r in dialogue_repair.repair_report(spark.createDataFrame(rows, TURNS), ids).collect()}
    assert got.keys() == {*talks, 999}
    for i, talk in talks.items():
        faults, (cost, audit, text) = plain_repair(talk)
        assert (got[i]["cost"], got[i]["audit"]) == (cost, audit), talk
        assert got[i]["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert [got[i][f] for f in ("blank", "duplicate", "truncated")] == [
            faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert got[i]["gaps"] == len(talk) - 1
        assert got[i]["illegal"] == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(talk, talk[1:]))
    assert list(got[999])[1:] == [0] * 6 + ["", hashlib.sha256(b"").hexdigest()]


def test_repair_of_odd_rows(spark):
    rows = [(1, None, "user", "Hi."), (1, None, "assistant", None), (1, 3, None, "Well."), (1, 3, None, "Well."),
            (2, None, None, None), (None, 1, "user", "Lost."), (3, 0, "user", "x. " * 50_000), (3, 1, "assistant", "So.")]
    rows += [(4, t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(2000)]
    turns = spark.createDataFrame(rows, TURNS).withColumn("position", F.lit("clash"))
    got = {r["conv_id"]: r for r in dialogue_repair.repair_report(turns, turns.select("conv_id")).collect()}
    assert {i: (r["gaps"], r["cost"], r["audit"]) for i, r in got.items() if i != 4} == {
        1: (0, 11, "DKRD"), 2: (0, 4, "D"), 3: (0, 0, "KK")}
    assert got[4]["audit"] == "K" * 2000 and got[4]["cost"] == 0
    assert got[4]["repaired_sha256"] == hashlib.sha256("\n".join(
        f"{('user', 'assistant')[t % 2]}:Turn {t}." for t in range(2000)).encode()).hexdigest()


def test_neighbours_vote_on_held_out_texts(spark):
    rng = random.Random(5)

    def text(good):
        words = ["".join(rng.choices("abcdeilnorst", k=rng.randint(2, 8))) for _ in range(rng.randint(8, 60))]
        return " ".join(words).capitalize() + "." if good else " ".join(w.upper() + "$$" for w in words)

    docs = [(i, text(i % 3 > 0)) for i in range(600)]
    labels = [(i, int(i % 3 > 0)) for i in range(400)] + [(5000, 1), (1, None)]
    odd = [(700, None), (701, ""), (702, "good words " * 200_000), (1, docs[1][1])]
    table = spark.createDataFrame(docs + odd, "doc_id long, text string").withColumn("good", F.lit("clash"))
    voters = neighbour_quality.learn_voters(table, spark.createDataFrame(labels, "doc_id long, quality int"))
    got = neighbour_quality.quality_scores(table, voters).collect()
    assert len(got) == 604 and all(0 <= r["score"] <= 1 for r in got)
    right = [(r["score"] >= 0.5) == (r["doc_id"] % 3 > 0) for r in got if 400 <= r["doc_id"] < 600]
    assert sum(right) / len(right) > 0.97


def test_votes_without_labels(spark):
    docs = spark.createDataFrame([(1, "Some text."), (2, None)], "doc_id long, text string")
    voters = neighbour_quality.learn_voters(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r["score"] for r in neighbour_quality.quality_scores(docs, voters).collect()} == {0.5}
    assert neighbour_quality.quality_scores(docs.limit(0), voters).count() == 0
