"""Toxicity: abusive terms and their misspellings, weighed by the words around them."""

from __future__ import annotations

import math
import re
from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_marts.llm.common import stored, text_or_empty

MAX_LABELS = 20_000      # labelled documents to learn from, at most
MIN_CONTEXTS = 3         # different surroundings in which a term must have been seen in toxic documents
MIN_ODDS = 20.0          # how much likelier a term must be in toxic documents
STEM_LENGTHS = (4, 5, 6, 7, 8)
DOUBT = 100.0             # odds at which one term makes a text as likely toxic as not
TOXIC_FROM = 0.7

EDITS = 1
MISSPELLED_FROM = 5      # shorter words are too close to harmless ones
WINDOW = 6               # words on either side of a term
QUOTED, MISSPELLED, MISSPELLED_ALONE = 0.3, 0.75, 0.15
# A straight mark opens a quotation unless it ends a word or sentence, as in 5", and closes one unless a word follows.
QUOTATION = re.compile(r'''(?<![\w.,;:!?])"[^"]*"(?!\w)|“[^“”]*”|„[^„“”]*[“”]|(?<!\S)”[^“”]*”|«[^«»]*»|»[^«»]*«''')
MAX_REMEMBERED = 100_000


@dataclass(frozen=True)
class Lexicon:
    """Terms with their weight: how likely a text is abusive for that one word.

    A term that ends in `*` is a stem and stands for all words that begin
    with it. `ordinary` words look like terms but occur in clean documents.
    `misspelled` has the terms whose misspellings tell something even where
    they stand alone, with the weight of such a word.
    """

    terms: dict[str, float]
    ordinary: frozenset[str]
    misspelled: dict[str, float] = field(default_factory=dict)


def held_out() -> Column:
    """One third of all documents, by doc_id; their labels are never learned from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1


def learn_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Learns terms from at most MAX_LABELS labelled documents that are not held out.

    A term counts once per different pair of neighbours, so copies of one
    toxic document don't turn its harmless words into terms.

    A misspelling weighs as much as its term, unless new harmless words are
    likely to look like it. Their share is judged by the words close to the
    term that only one clean document has: each was new to all the others.
    """
    usable = labels.where("toxic IS NOT NULL").where(~held_out()).select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    sample = F.broadcast(stored(usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELS)))
    words = stored(docs.select("doc_id", "text").join(sample, "doc_id").select(
        "doc_id", "toxic", F.filter(F.split(F.lower(text_or_empty()), r"[^\p{L}\p{N}]*\s+[^\p{L}\p{N}]*"),
                                    lambda w: w != "").alias("words")))

    def terms_of(word: Column) -> Column:
        stems = [F.when(F.char_length(word) > n, F.concat(F.substring(word, 1, n), F.lit("*"))) for n in STEM_LENGTHS]
        return F.array(word, *stems)

    around = F.transform("words", lambda w, i: F.struct(w.alias("word"), F.xxhash64(
        F.get("words", i - 1), F.get("words", i + 1)).alias("context")))
    seen = (words.where("toxic").select("doc_id", F.explode(around).alias("at"))
            .select("doc_id", "at.context", F.explode(terms_of(F.col("at.word"))).alias("term"))
            .where("char_length(term) > 3")
            .groupBy("term").agg(F.approx_count_distinct("context").alias("contexts"),
                                 F.approx_count_distinct("doc_id").alias("toxic_docs"))
            .where(F.col("contexts") >= MIN_CONTEXTS))
    of_document = F.array_distinct(F.flatten(F.transform(F.array_distinct("words"), terms_of)))
    clean = (words.where("NOT toxic").select(F.explode(of_document).alias("term")).where("char_length(term) > 3")
             .groupBy("term").agg(F.count("*").alias("clean_docs")))
    n = {r["toxic"]: r["count"] for r in words.groupBy("toxic").count().collect()}
    share = (F.least("toxic_docs", "contexts") + 0.5) / (n.get(True, 0) + 1)
    odds = F.col("share") / ((F.coalesce("clean_docs", F.lit(0)) + 0.5) / (n.get(False, 0) + 1))
    chosen = (seen.join(clean, "term", "left").withColumn("share", share).withColumn("odds", odds)
              .where(F.col("odds") >= MIN_ODDS).collect())
    terms_found = {r["term"]: r["odds"] / (DOUBT + r["odds"]) for r in chosen}
    matcher = Matcher(Lexicon(terms_found, frozenset()))

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = [(w, matcher.close_terms(w) if new else []) for w, new in zip(
                batch["word"].to_pylist(), batch["new"].to_pylist()) if matcher[w] and not matcher[w][1]]
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in close], pa.string()), pa.array(
                [terms for _, terms in close], pa.list_(pa.string()))], ["word", "terms"])

    # Copies of a document repeat its words between the same neighbours.
    new = (F.min("doc_id") == F.max("doc_id")) | (F.min("at.context") == F.max("at.context"))
    ordinary = (words.where("NOT toxic").select("doc_id", F.explode(around).alias("at")).groupBy("at.word")
                .agg(new.alias("new")).mapInArrow(alike, "word string, terms array<string>").collect())
    new_words = Counter(term for r in ordinary for term in r["terms"])
    misspelled = {r["term"]: r["share"] * (n.get(False, 0) + 1) / (new_words[r["term"]] + 0.5) for r in chosen}
    return Lexicon(terms_found, frozenset(r["word"] for r in ordinary),
                   {term: odds / (DOUBT + odds) for term, odds in misspelled.items() if odds >= MIN_ODDS})


class Node:
    """A place in the trie of all terms, with the weight of a word or stem that ends there."""

    __slots__ = ("letters", "children", "word", "stem")

    def __init__(self, letters: str = ""):
        self.letters = letters
        self.children: dict[str, Node] = {}
        self.word = self.stem = 0.0


class Reached(dict):
    """State of the Levenshtein automaton run over the trie; maps the next letter of a word to the state after it.

    `places` are the trie nodes that the letters so far lead to, each with the
    edits still allowed. `swapped` are nodes behind two letters in the wrong
    order, of which the word has brought one and owes the other. States after
    a letter are built when first asked for.
    """

    def __init__(self, places: set[tuple[Node, int]], swapped: set[tuple[Node, int, str]] = frozenset()):
        super().__init__()
        open_places = list(places)
        while open_places:  # letters that the word leaves out
            node, edits = open_places.pop()
            if edits:
                skipped = {(child, edits - 1) for child in node.children.values()} - places
                places |= skipped
                open_places += skipped
        self.places, self.swapped = places, swapped
        self.word = max((node.word for node, _ in places), default=0.0)
        self.late_stem = max((node.stem for node, _ in places), default=0.0)
        self.stem = max((node.stem for node, edits in places if not edits), default=0.0)

    def __missing__(self, letter: str) -> Reached | None:
        places = {(node, edits) for node, edits, owed in self.swapped if owed == letter}
        swapped = set()
        for node, edits in self.places:
            if child := node.children.get(letter):
                places.add((child, edits))
            if edits:
                places.add((node, edits - 1))
                for own, child in node.children.items():
                    if own != letter:
                        places.add((child, edits - 1))
                        if behind := child.children.get(letter):
                            swapped.add((behind, edits - 1, own))
        self[letter] = after = Reached(places, swapped) if places or swapped else None
        return after


def without_marks(word: str) -> str:
    """The word without the punctuation around it."""
    return word if word.isalnum() else word.strip("".join({c for c in word if not c.isalnum()}))


def quoted_words(text: str) -> set[int]:
    """Positions, among all words of the text, of those that begin in a quotation with both of its marks."""
    quoted: set[int] = set()
    quotations = QUOTATION.finditer(text)
    quotation = next(quotations, None)
    if quotation:
        for i, word in enumerate(re.finditer(r"\S+", text)):
            begin = word.start() + word[0].find(without_marks(word[0]))
            while quotation and quotation.end() <= begin:
                quotation = next(quotations, None)
            if not quotation:
                break
            if quotation.start() < begin:
                quoted.add(i)
    return quoted


class Matcher(dict):
    """Maps a word to (weight, exact) if it is a term or a misspelled one, else to None.

    A Levenshtein automaton runs over the word and the trie of all terms at
    once, and stops at the first letter after which no term is close enough.
    """

    def __init__(self, lexicon: Lexicon):
        super().__init__()
        self.ordinary = lexicon.ordinary
        self.trie = Node()
        self.longest = 0
        self.misspelled = Matcher(Lexicon(lexicon.misspelled, lexicon.ordinary)) if lexicon.misspelled else None
        for term, weight in lexicon.terms.items():
            node = self.trie
            for letter in term.rstrip("*"):
                node = node.children.setdefault(letter, Node(node.letters + letter))
            if term.endswith("*"):
                node.stem = weight
            else:
                node.word = weight
            self.longest = max(self.longest, len(term))
        self._forget()

    def _forget(self) -> None:
        self.clear()
        self.exact, self.close = Reached({(self.trie, 0)}), Reached({(self.trie, EDITS)})

    def __missing__(self, word: str) -> tuple[float, bool] | None:
        if len(self) > MAX_REMEMBERED:
            self._forget()
        bare = without_marks(word)
        found = None
        if weight := self._match(self.exact, bare):
            found = (weight, True)
        elif MISSPELLED_FROM <= len(bare) <= self.longest + EDITS and bare not in self.ordinary:
            if weight := self._match(self.close, bare):
                found = (weight, False)
        self[word] = found
        return found

    def _match(self, state: Reached, word: str) -> float:
        """Highest weight of a term that the word reaches from the start `state`.

        A stem counts once an edit has been spent, or from MISSPELLED_FROM letters on.
        """
        best = 0.0
        for at, letter in enumerate(word):
            if state.late_stem:
                best = max(best, state.late_stem if at >= MISSPELLED_FROM else state.stem)
            state = state[letter]
            if state is None:
                return best
        return max(best, state.word, state.late_stem if len(word) >= MISSPELLED_FROM else state.stem)

    def close_terms(self, word: str) -> list[str]:
        """All terms that a misspelled word may stand for."""
        found, state = set(), self.close
        for at, letter in enumerate(word):
            found.update(node.letters + "*" for node, edits in state.places
                         if node.stem and (at >= MISSPELLED_FROM or not edits))
            state = state[letter]
            if state is None:
                return sorted(found)
        found.update(node.letters + "*" for node, _ in state.places if node.stem)
        found.update(node.letters for node, _ in state.places if node.word)
        return sorted(found)

    def score(self, text: str) -> float:
        """Probability that a text is abusive; 0 without any term.

        A word counts once, where it weighs most. A term in a quotation counts little. A misspelled one counts
        next to a term spelled right, or if harmless words hardly ever look
        like it. Any other misspelled word gives a low score, and adds nothing to a higher one.
        """
        text = text.lower()
        hits = [(i, word, hit) for i, word in enumerate(text.split()) if (hit := self[word])]
        quoted = quoted_words(text) if hits else set()
        spelled_right = [i for i, _, (_, exact) in hits if exact]
        weights: dict[str, float] = defaultdict(float)
        alone = 0.0
        for i, word, (weight, exact) in hits:
            context = QUOTED if i in quoted else 1
            if not exact:
                next_one = bisect(spelled_right, i)
                if any(abs(i - at) <= WINDOW for at in spelled_right[max(0, next_one - 1):next_one + 1]):
                    weight *= MISSPELLED
                elif self.misspelled is not None and (telling := self.misspelled[word]):
                    weight = telling[0] * MISSPELLED
                else:
                    alone = max(alone, weight * context * MISSPELLED_ALONE)
                    continue
            bare = without_marks(word)
            weights[bare] = max(weights[bare], weight * context)
        return max(1 - math.prod(1 - weight for weight in weights.values()), alone)


def toxicity_scores(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from a score of 0.7). Null and empty texts score 0."""
    matcher = Matcher(lexicon)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.fromiter((matcher.score(t.as_py() or "") for t in batch["text"]), np.float64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows that are not predicted to be toxic, with all their columns, filtered where they are read."""
    matcher = Matcher(learn_lexicon(docs, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([matcher.score(t.as_py() or "") < TOXIC_FROM for t in batch["text"]], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
