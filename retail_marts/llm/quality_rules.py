"""Quality rules: a decision list learned from labelled text statistics."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_marts.llm.common import SPACE, stored, text_or_empty

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# What rules may test, each from the counts of `text_statistics`.
FEATURES = {
    "words": "double(n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_lines": "double(n_dup_lines)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    cut: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.cut if self.above else value <= self.cut


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts per document: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words.

    Words are runs of characters other than ASCII white space. A repeated
    line holds a word and equals an earlier line; repeated words lie in a
    three-word window that occurs at least twice in the text. A null text has
    no words.
    """
    text = F.col("text")
    words = docs.select("doc_id", text_or_empty().alias("text")).select(
        "doc_id",
        F.filter(F.split(text, SPACE + "+"), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        (F.char_length(text) - F.char_length(F.regexp_replace(text, "[#*$%&|<>]+", ""))).alias("n_symbols"))
    word = F.col("words")
    windows = F.when(F.size(word) > 2, F.transform(
        F.sequence(F.lit(0), F.size(word) - 3),
        lambda i: F.struct(F.xxhash64(F.get(word, i), F.get(word, i + 1), F.get(word, i + 2)).alias("hash"),
                           i.alias("at"))))
    sorted_windows = words.select(
        "doc_id", F.size(word).alias("n_words"), F.char_length(F.array_join(word, "")).alias("word_chars"),
        "n_symbols", (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.sort_array(F.coalesce(windows, F.array().cast("array<struct<hash:bigint,at:int>>"))).alias("windows"))
    window = F.col("windows")

    def same(x: Column, neighbour: Column) -> Column:
        return F.coalesce(x["hash"] == F.get(window, neighbour)["hash"], F.lit(False))

    repeated = F.filter(window, lambda x, i: same(x, i - 1) | same(x, i + 1))
    covered = F.flatten(F.transform(repeated, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))
    counts = sorted_windows.withColumn("n_repeat_words", F.size(F.array_distinct(covered)))
    return counts.select("doc_id", *[F.col(c).cast("long").alias(c) for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")])


def learn_rules(labelled: DataFrame, max_conditions: int = 3, cuts: int = 20,
                min_precision: float = 0.95, min_rows: int = 20) -> list[list[Condition]]:
    """Rules that recognise bad documents, by sequential covering.

    `labelled` holds the text statistics and `quality` (1 good, 0 bad; null
    rows are ignored). Each rule grows one threshold condition at a time on
    two thirds of the rows, is pruned back to the prefix that does best on the
    other third, and then takes the rows that it covers out of the running.
    This ends when no further rule is found; each covers `min_rows` bad rows.
    Only counts per feature and threshold interval, a fixed number of them,
    reach the driver. Without usable labels the list is empty.
    """
    names = list(FEATURES)
    rows = labelled.where("quality IS NOT NULL").select(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.col("quality") == 0).alias("bad"), (F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) > 0).alias("grow"))
    rows = stored(rows)
    shares = [(i + 1) / (cuts + 1) for i in range(cuts)]
    found = rows.agg(*[F.percentile_approx(F.expr(FEATURES[n]), shares, 1000).alias(n) for n in names]).first()
    edges = {n: sorted(set(found[n] or [])) for n in names}
    rules: list[list[Condition]] = []
    left = rows
    while rule := _grow(left, edges, max_conditions, min_precision, min_rows):
        rules.append(rule)
        left = left.where(~_all(rule))
    return rules


def _grow(rows: DataFrame, edges: dict[str, list[float]], max_conditions: int, min_precision: float,
          min_rows: int) -> list[Condition]:
    rule: list[Condition] = []
    best_prefix, best_worth = 0, 0.0
    for _ in range(max_conditions):
        covered = rows.where(_all(rule)) if rule else rows
        choices = _counts(covered, edges)
        bad, good = choices.pop(None, {}).get(True, (0, 0))
        if not bad or not good:
            break
        base = math.log2(bad / (bad + good))

        def gain(counts: dict[bool, tuple[int, int]]) -> float:
            p, n = counts.get(True, (0, 0))
            return p * (math.log2(p / (p + n)) - base) if p >= min_rows else 0.0

        condition = max(choices, key=lambda c: (gain(choices[c]), c.feature, c.above, c.cut), default=None)
        if condition is None or gain(choices[condition]) <= 0:
            break
        rule.append(condition)
        grown, pruned = (choices[condition].get(part, (0, 0)) for part in (True, False))
        precision = min(p / max(p + n, 1) for p, n in (grown, pruned))
        worth = precision * pruned[0] / (pruned[0] + 1)
        if precision >= min_precision and worth > best_worth:
            best_prefix, best_worth = len(rule), worth
    return rule[:best_prefix]


def _counts(rows: DataFrame, edges: dict[str, list[float]]) -> dict:
    """Bad and good rows on each side of each threshold, for growing (True) and pruning (False)."""
    intervals = F.array(*[
        sum(((F.expr(FEATURES[name]) > cut).cast("int") for cut in cuts), F.lit(0)) for name, cuts in edges.items()])
    table = (rows.select("bad", "grow", F.posexplode(intervals).alias("feature", "interval"))
             .groupBy("feature", "interval", "grow").agg(F.count_if("bad").alias("b"), F.count_if(~F.col("bad")).alias("g"))
             .collect())
    out: dict = {}

    def add(key, row) -> None:
        bad, good = out.setdefault(key, {}).get(row["grow"], (0, 0))
        out[key][row["grow"]] = (bad + row["b"], good + row["g"])

    names = list(edges)
    for row in table:
        name = names[row["feature"]]
        if row["feature"] == 0:
            add(None, row)
        for i, cut in enumerate(edges[name]):
            add(Condition(name, row["interval"] > i, cut), row)
    return out


def _all(rule: list[Condition]) -> Column:
    out = rule[0].column()
    for condition in rule[1:]:
        out = out & condition.column()
    return out


def verdict(rules: list[list[Condition]]) -> Column:
    """The decision list as one conditional expression: the first rule that holds rejects the row."""
    out = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        out = out.when(_all(rule), F.lit(False))
    return out.otherwise(F.lit(True))


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics per document, `base_failed` and `kept`.

    A document fails at once with fewer than 50 words or with more than half
    of its words repeated; the learned decision list judges the others.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    statistics = stored(text_statistics(docs)).withColumn("base_failed", failed)
    rules = learn_rules(statistics.where("NOT base_failed").join(labels.select("doc_id", "quality"), "doc_id"))
    return statistics.withColumn("kept", ~F.col("base_failed") & verdict(rules))
