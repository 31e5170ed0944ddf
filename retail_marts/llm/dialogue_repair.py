"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A sound conversation is an optional system turn and then pairs of a user and
an assistant turn. The cheapest edits that lead there are found as a lightest
derivation. An item says that a part of a conversation is repaired up to some
row and which turn may follow. Two items, or an item and an edit, derive the
next one. Items leave the agenda in the order of their weight, (cost, audit),
so each is final when it is popped. This holds because a longer derivation is
never lighter than its parts.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_marts.llm.common import stored, with_group_facts

SEGMENT_BITS = 8          # a segment holds up to 2^8 rows that follow each other in one conversation
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

# What may follow: 0 at the start, 1 after a system turn, 2 after a user turn, 3 after an assistant turn.
START, GOALS = 0, (0, 3)
FOLLOWS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
ROLES = {"u": "user", "a": "assistant"}

PLAN_SCHEMA = ("conv_id long, segment int, first long, edits array<string>, starts array<long>, turns long, gaps long, "
               "blank long, duplicate long, truncated long, illegal long, cost long, audit string")
PLAN = pa.schema([
    ("conv_id", pa.int64()), ("segment", pa.int32()), ("first", pa.int64()), ("edits", pa.list_(pa.string())),
    ("starts", pa.list_(pa.int64())), *[(name, pa.int64()) for name in (
        "turns", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string())])

Weight = tuple[int, str]
Moves = list[tuple[int, int, Weight]]  # (from, to, weight)


def row_moves(code: str) -> Moves:
    """Edits of one row. Its code is the role's initial (? if unfit), a capital one or ! if cut off, or x if it must go."""
    moves = [(state, state, (DELETE, "D")) for state in range(4)]
    if code != "x":
        initial, extra = code.lower(), CUT_OFF if code.isupper() or code == "!" else 0
        for (state, letter), after in FOLLOWS.items():
            if letter == initial:
                moves.append((state, after, (extra, "K")))
            elif letter in ROLES:
                moves.append((state, after, (extra + REROLE, "R")))
    return moves


INSERTS: Moves = [(state, after, (INSERT, "I")) for (state, letter), after in FOLLOWS.items() if letter in ROLES]


def lightest(parts: list[Moves], entry: int, inserts: Moves, goals: tuple[int, ...] = ()) -> dict[int, Weight]:
    """Lightest derivations of the items that end behind all parts, by state.

    With `goals`, the agenda stops at the first item in one of these states.
    """
    agenda: list[tuple[int, str, int, int]] = [(0, "", 0, entry)]
    final: set[tuple[int, int]] = set()
    ends: dict[int, Weight] = {}
    while agenda:
        cost, audit, done, state = heapq.heappop(agenda)
        if (done, state) in final:
            continue
        final.add((done, state))
        if done == len(parts):
            ends[state] = cost, audit
            if state in goals:
                return {state: ends[state]}
        for step, moves in ((0, inserts), (1, parts[done] if done < len(parts) else [])):
            for before, after, (more, letters) in moves:
                if before == state and (done + step, after) not in final:
                    heapq.heappush(agenda, (cost + more, audit + letters, done + step, after))
    return ends


@lru_cache(maxsize=10_000)
def segment_moves(codes: str) -> Moves:
    """Lightest derivation across a whole segment, from each state to each."""
    rows = [row_moves(code) for code in codes]
    return [(entry, state, weight) for entry in range(4) for state, weight in lightest(rows, entry, INSERTS).items()]


def best_edits(segments: list[str]) -> tuple[int, list[str]]:
    """Least cost for a conversation, given the codes of its segments, and the edits in each of them."""
    (cost, audit), = lightest([segment_moves(codes) for codes in segments], START, [], GOALS).values()
    edits, at = [], 0
    for codes in segments:
        begin = at
        for _ in codes:
            while audit[at] == "I":
                at += 1
            at += 1
        edits.append(audit[begin:at])
    edits[-1] += audit[at:]
    return cost, edits


def ordered_turns(turns: DataFrame) -> DataFrame:
    """All rows with `position`, their place in the order of conversation and turn, null turns first.

    Rows of one turn are ordered by role and a digest of the text. A null role
    or text counts as one space. The last sort key spreads copies of one row
    over tasks. Rows without conv_id belong to no conversation and are left out.
    """
    order = ["conv_id", "turn", "role", F.xxhash64("text"), "copy"]
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"), F.monotonically_increasing_id().alias("copy"))
    return stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("copy")
                  .withColumn("position", F.monotonically_increasing_id()))


def with_faults(rows: DataFrame) -> DataFrame:
    """The first fault of each row: blank, duplicate, truncated or none. Texts are left out."""
    last = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    same = F.md5(F.concat_ws(":", "conv_id", F.length("role"), F.concat("role", "text")).cast("binary"))
    brief = rows.select("conv_id", "turn", "position", F.left("role", F.lit(1)).alias("initial"), last.alias("last"),
                        F.unhex(same).alias("same"))
    firsts = stored(brief.groupBy("same").agg(F.min("position").alias("first"), F.count("*").alias("copies")))
    fault = (F.when(F.col("last") == "", "blank").when(F.col("position") > F.col("first"), "duplicate")
             .when(~F.col("last").isin(".", "!", "?"), "truncated"))
    return with_group_facts(brief, firsts, "same", "copies", rows.count()).select(
        "conv_id", "turn", "position", "initial", fault.alias("fault"))


def _code() -> Column:
    """One letter for each row, as `row_moves` reads it."""
    unfit = ~F.col("initial").isin("s", "u", "a")
    return (F.when(F.col("fault").isin("blank", "duplicate"), "x")
            .when(F.col("fault") == "truncated", F.when(unfit, "!").otherwise(F.upper("initial")))
            .otherwise(F.when(unfit, "?").otherwise(F.col("initial"))))


def repair_plan(rows: DataFrame) -> DataFrame:
    """Diagnosis and cheapest repair of each conversation, for the result of `ordered_turns`.

    One row per segment: conv_id, segment, `first` (position of its first row),
    `edits` and `starts` (for each of its rows the letters of its edits and the
    number of turns before them), and for the whole conversation `turns` (how
    many the repair leaves), gaps, blank, duplicate, truncated, illegal, cost
    and audit. A long conversation is solved segment by segment on many
    tasks; then only its segments' edits meet, a few letters for each row.
    """
    segments = with_faults(rows).groupBy("conv_id", F.shiftright("position", SEGMENT_BITS).alias("segment")).agg(
        F.min("position").alias("first"), F.min("turn").alias("low"), F.max("turn").alias("high"),
        F.size(F.collect_set("turn")).alias("distinct"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        F.sort_array(F.collect_list(F.struct("position", _code().alias("code"), "initial"))).alias("rows"))
    brief = segments.withColumns({
        "codes": F.array_join("rows.code", ""),
        "initials": F.array_join(F.transform("rows.initial", lambda i: F.when(i == "", "?").otherwise(i)), "")})
    whole = brief.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "segment", "first", "low", "high", "distinct", "blank", "duplicate", "truncated", "codes", "initials"))).alias(
        "segments"))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [row for conversation, segments in zip(batch["conv_id"], batch["segments"])
                 for row in _plan_rows(conversation.as_py(), segments.as_py())], PLAN)

    return whole.mapInArrow(solve, PLAN_SCHEMA)


def _plan_rows(conversation: int, segments: list[dict]) -> list[dict]:
    cost, edits = best_edits([segment["codes"] for segment in segments])
    initials = "".join(segment["initials"] for segment in segments)
    dated = [segment for segment in segments if segment["distinct"]]
    distinct = sum(segment["distinct"] for segment in dated) - sum(a["high"] == b["low"] for a, b in zip(dated, dated[1:]))
    facts = {
        "conv_id": conversation, "cost": cost,
        "gaps": dated[-1]["high"] - dated[0]["low"] + 1 - distinct if dated else 0,
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "turns": sum(len(part) - part.count("D") for part in edits),
        **{fault: sum(segment[fault] for segment in segments) for fault in ("blank", "duplicate", "truncated")}}
    rows, turn = [], 0
    for number, (segment, part) in enumerate(zip(segments, edits)):
        own, starts = re.findall(r"I*[KRD](?:I+$)?", part), []
        for letters in own:
            starts.append(turn)
            turn += len(letters) - letters.count("D")
        rows.append({**facts, "segment": number, "first": segment["first"], "edits": own, "starts": starts,
                     "audit": "" if number else "".join(edits)})
    return rows


def repaired_turns(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, turn (from 0), role and text."""
    edits = plan.select("first", "turns", F.posexplode(F.arrays_zip("edits", "starts")).alias("at", "edit")).select(
        (F.col("first") + F.col("at")).alias("position"), "turns", "edit.edits", "edit.starts")
    letters = F.split(F.replace("edits", F.lit("D"), F.lit("")), "")

    def turn(letter: Column, i: Column) -> Column:
        number = F.col("starts") + i
        due = F.when((number - F.col("turns")) % 2 == 0, ROLES["u"]).otherwise(ROLES["a"])
        return F.struct(number.alias("turn"), F.when(letter == "K", F.col("role")).otherwise(due).alias("role"),
                        F.when(letter == "I", "").otherwise(F.col("text")).alias("text"))

    made = F.filter(F.transform(letters, lambda letter, i: F.when(letter != "", turn(letter, i))), F.isnotnull)
    return rows.select("position", "conv_id", "role", "text").join(edits, "position").select(
        "conv_id", F.explode(made).alias("made")).select("conv_id", "made.*")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of all its turns in order, each as role:text on its own line.

    A task reads turns one after another and keeps only the state of the digest.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, hashlib.sha256()
        for batch in batches:
            done: list[tuple[int, str]] = []
            for conversation, line in zip(batch["conv_id"].to_pylist(), batch["line"]):
                if conversation == current:
                    digest.update(b"\n")
                else:
                    if current is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = conversation, hashlib.sha256()
                digest.update(line.as_py().encode())
            yield _digest_rows(done)
        if current is not None:
            yield _digest_rows([(current, digest.hexdigest())])

    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn").select(
        "conv_id", F.concat("role", F.lit(":"), "text").alias("line")).mapInArrow(run, "conv_id long, sha256 string")


def _digest_rows(rows: list[tuple[int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())],
                                      ["conv_id", "sha256"])


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation, its cheapest repair and a digest of the repaired turns.

    `conversations` names all conv_ids; one without any row in `turns` gets zeros and the digest of an empty text.
    """
    rows = ordered_turns(turns)
    plan = stored(repair_plan(rows))
    digests = conversation_digests(repaired_turns(rows, plan))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
            .join(plan.where("segment = 0").select("conv_id", *counts, "audit"), "conv_id", "left")
            .join(digests, "conv_id", "left")
            .select("conv_id", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts],
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
