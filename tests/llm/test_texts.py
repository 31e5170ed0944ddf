"""Tokens, packing, chat formatting, quality, toxicity, archives and site lines, on made-up rows."""

from __future__ import annotations

import os
import random
import unicodedata
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retail_marts.llm import bpe, packing, quality_rules, reply_trees, site_lines, toxicity, warc

SCHEMA = "doc_id long, text string"
ODD = [None, "", " ", "a" * 3000, "-" * 2001, "  \n\n x", "don't <|endoftext|> I'LL", "é中文🙂\x00\x85", "12345 !!...", "İstanbul ΣΑΣ."]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixed_texts(n: int) -> list[tuple[int, str | None]]:
    rng = random.Random(4)
    parts = ["a", "aa", "  ", "\n", "the", " ", "'s", "é", "中", "🙂", "0", "!!", "=", "\t", "ing", "Word.", "<|endoftext|>"]
    return list(enumerate(ODD + ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(n)]))


def test_ascii_texts_split_like_others():
    """Made-up texts of every ASCII character, with many spaces and shortened words."""
    rng, signs = random.Random(8), [*map(chr, range(128)), *" \t\n" * 15, "'s", "'ll", " 's", "'re"]
    for _ in range(3000):
        text = "".join(rng.choices(signs, k=30))
        assert bpe.ASCII_WORDS.findall(text) == bpe.WORDS.findall(text)


def test_short_and_long_words_have_the_ids_of_the_tokenizer():
    """Made-up words around the length from which all tokens in a word are searched for at once."""
    rng, coder, whole = random.Random(9), bpe.byte_pairs(path("byte_bpe_50k.json")), Tokenizer.from_file(path("byte_bpe_50k.json"))
    for n in range(1, 2 * bpe.SHORT_WORD):
        for letters in ("etaoinsr", "abc\u00e9\u4e2d", "a"):
            word = "".join(rng.choices(letters, k=n))
            assert coder.encode(word).tolist() == whole.encode(word, add_special_tokens=False).ids


def test_byte_pairs_equal_the_tokenizer(spark):
    rows, whole = mixed_texts(400), Tokenizer.from_file(path("byte_bpe_50k.json"))
    encoded = bpe.encode_documents(spark.createDataFrame(rows, SCHEMA), path("byte_bpe_50k.json"))
    got = {r["doc_id"]: (r["ids"], r["text"]) for r in bpe.decode_documents(encoded, path("byte_bpe_50k.json")).collect()}
    assert got == {i: (whole.encode(t or "", add_special_tokens=False).ids, t or "") for i, t in rows}


def test_packing_places_every_token_once(spark):
    rows, whole = mixed_texts(300), Tokenizer.from_file(path("word_bpe_49k.json"))
    docs = spark.createDataFrame(rows, SCHEMA)
    placed = packing.pack(docs, path("word_bpe_49k.json"), 256)
    want = {}
    for i, text in rows:
        ids = whole.encode(text or "", add_special_tokens=False).ids + [0]
        for piece, at in enumerate(range(0, len(ids), 256)):
            part = np.array(ids[at:at + 256], "<u4")
            want[i, piece] = (at, len(part), zlib.crc32(part.tobytes()))
    got = placed.collect()
    assert {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"]) for r in got} == want
    sequences = defaultdict(list)
    for r in got:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(places)])
        assert [at for at, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 256
    made = packing.packed_sequences(docs, placed, path("word_bpe_49k.json"), 256)
    assert sum(len(r["ids"]) for r in made.collect()) == sum(n for _, n, _ in want.values())


def test_word_ids_equal_the_tokenizer():
    """Random words, and all letters that turn into a letter and a mark, next to punctuation."""
    coder, rng = packing.WordIds(path("word_bpe_49k.json")), random.Random(1)
    pool = [*map(chr, range(32, 0x260)), *"ſKé’\n\t中🙂", "́", "<|endoftext|>", "'s", "'LL", *"abcdefghij" * 20]
    texts = ["".join(rng.choices(pool, k=rng.randint(0, 12))) for _ in range(5000)]
    split = [c for c in map(chr, range(0x30000)) if c.isalpha() and len(unicodedata.normalize("NFC", c)) > 1]
    for text in texts + [c + mark for c in split for mark in ",."]:
        assert coder.encode(text) == np.array(coder.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@pytest.mark.parametrize("histogram", [{}, {2048: 5}, {1: 5000}, {1000: 1000, 1025: 3}, None])
def test_plan_uses_few_sequences(histogram):
    if histogram is None:
        lengths = np.random.default_rng(0).lognormal(6.2, 0.9, 20000).astype(int).clip(1, 2048)
        histogram = dict(Counter(lengths.tolist()))
    placed, filled = Counter(), Counter()
    for length, _, n, first, _ in packing.plan_packing(histogram):
        placed[length] += n
        for i in range(n):
            filled[first + i] += length
    assert placed == Counter(histogram) and max(filled.values(), default=0) <= 2048
    large = sum(n for length, n in histogram.items() if length > 1024)
    least = max(-(-sum(k * n for k, n in histogram.items()) // 2048), large, histogram.get(1000, 0) // 2)
    assert len(filled) <= 1.002 * least + 3


def test_text_statistics_match_plain_counts(spark):
    """Symbols, repeated lines and repeated words of invented junk."""
    rows = [(0, None), (1, "a b c a b c\n\na b c\n x#$ |"), (2, "one\ntwo\none\n \n "), (3, "z " * 60)]
    got = {r[0]: tuple(r)[1:] for r in quality_rules.text_statistics(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {0: (0, 0, 0, 0, 0), 1: (11, 13, 3, 0, 9), 2: (3, 9, 0, 1, 0), 3: (60, 60, 0, 0, 60)}


def test_rules_find_the_planted_fault(spark):
    """Invented labels: texts with many symbols are bad."""
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choice(["ab", "cde", "f"]) + str(rng.randrange(999)) + "#" * (3 * (i % 4 == 0)) for _ in range(80)))
            for i in range(600)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = docs.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    judged = quality_rules.judge_quality(docs, labels).collect()
    assert all(r["kept"] == (r["doc_id"] % 4 != 0) for r in judged)
    assert all(r["kept"] for r in quality_rules.judge_quality(docs, labels.limit(0)).collect())


def test_every_kind_of_junk_gets_a_rule(spark):
    """Invented statistics: good texts are alike, and six kinds of bad ones differ in one count each."""
    usual = {"n_words": 100, "word_chars": 500, "n_symbols": 0, "n_dup_lines": 0, "n_repeat_words": 0}
    kinds = [{"n_words": 900, "word_chars": 4500}, {"word_chars": 2000}, {"word_chars": 100}, {"n_symbols": 90},
             {"n_dup_lines": 9}, {"n_repeat_words": 40}]
    rows = [(i, int(i % 12 >= 6), *(usual | (kinds[i % 12] if i % 12 < 6 else {})).values()) for i in range(1800)]
    labelled = spark.createDataFrame(rows, "doc_id long, quality int, " + ", ".join(f"{name} long" for name in usual))
    judged = labelled.withColumn("kept", quality_rules.verdict(quality_rules.learn_rules(labelled)))
    assert judged.where("kept != (quality = 1)").count() == 0


def test_best_path_of_a_reply_tree(spark):
    rows = [(1, 1, None, "user", "hi", 0.0), (1, 2, 1, "assistant", "bad", 1.0), (1, 3, 1, "assistant", "good", 5.0),
            (1, 4, 3, "user", None, 5.0), (2, 1, None, None, "<|end|>\n\\", None)]
    trees = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    made = reply_trees.format_conversations(trees).select("tree", reply_trees.read_turns(F.col("formatted")).alias("turns"),
                                                         reply_trees.read_learned(F.col("formatted"), F.col("loss_spans")))
    assert sorted(map(tuple, made.collect())) == [
        (1, [("user", "hi"), ("assistant", "good"), ("user", "")], "good"), (2, [("", "<|end|>\n\\")], "")]
    assert reply_trees.best_paths(trees, keep=2).select("tree", "leaf").distinct().count() == 3


def test_linked_replies_in_a_ring_are_refused(spark):
    ring = spark.createDataFrame([(1, 1, 2, 0.0), (1, 2, 1, 0.0)], "tree long, node long, parent long, score double")
    reply_trees_limit = reply_trees.MAX_DOUBLINGS
    reply_trees.MAX_DOUBLINGS = 3
    try:
        with pytest.raises(ValueError, match="cycle"):
            reply_trees.best_paths(ring)
    finally:
        reply_trees.MAX_DOUBLINGS = reply_trees_limit


def test_misspelled_and_quoted_terms():
    """Made-up insults stand for real ones."""
    matcher = toxicity.Matcher(toxicity.Lexicon({"blorghead": 0.9, "snarf*": 0.9}, frozenset({"blorgheat"})))
    assert matcher["blorghead!"] == (0.9, True) and matcher["snarfing"] == (0.9, True)
    assert matcher["blorghaed"] == matcher["bl0rghead"] == (0.9, False) and matcher["blorgheat"] is None and matcher["lamp"] is None
    assert matcher.score("you blorghead") > 0.7 > matcher.score('he wrote "you blorghead" once')
    assert matcher.score("a bl0rghead lamp") < 0.2 and matcher.score("") == 0


def test_a_term_counts_where_it_weighs_most():
    """Made-up insults, once in a harmful place and once in a harmless one, in both orders."""
    matcher = toxicity.Matcher(toxicity.Lexicon({"blorghead": 0.9, "snarfling": 0.5}, frozenset()))
    gap = " lamp" * 9 + " "
    for parts in (("you blorghead", 'he wrote "you blorghead again" once'), ("snarfling bl0rghead", "a bl0rghead lamp")):
        assert matcher.score(gap.join(parts)) == matcher.score(gap.join(parts[::-1])) > 0.7
    assert matcher.score("snarfling, snarfling!") == 0.5


@pytest.mark.parametrize("text, quoted", [
    ('"Fine," she said. You blorghead! "Leave."', False), ('a 5" lamp, you blorghead, and a 6" one', False),
    ("“Fine.” You blorghead! “Leave.”", False), ('"You never closed this, blorghead', False),
    ('"Fine," she said. "You blorghead!"', True), ('he wrote " you blorghead " once', True),
    ("„Du blorghead“, sagte er", True), ("« blorghead », dit-elle", True)])
def test_only_terms_inside_a_quotation_are_quoted(text, quoted):
    """A made-up insult in and between quotations."""
    matcher = toxicity.Matcher(toxicity.Lexicon({"blorghead": 0.9}, frozenset()))
    assert matcher.score(text) == pytest.approx(0.27 if quoted else 0.9)


def edits(a: str, b: str) -> int:
    """Least number of letters to add, leave out, replace or swap with their neighbour."""
    rows = [list(range(len(b) + 1))]
    for i, x in enumerate(a, 1):
        rows.append([i])
        for j, y in enumerate(b, 1):
            least = min(rows[i - 1][j] + 1, rows[i][j - 1] + 1, rows[i - 1][j - 1] + (x != y))
            if i > 1 and j > 1 and (x, a[i - 2]) == (b[j - 2], y):
                least = min(least, rows[i - 2][j - 2] + 1)
            rows[i].append(least)
    return rows[-1][-1]


def test_misspelled_words_match_brute_force():
    """Random words over few letters, so that many lie one edit from a term."""
    rng = random.Random(9)
    terms = {"".join(rng.choices("abc", k=rng.randint(4, 8))): rng.random() for _ in range(40)}
    matcher = toxicity.Matcher(toxicity.Lexicon(terms, frozenset()))
    for _ in range(3000):
        word = "".join(rng.choices("abc", k=rng.randint(1, 9)))
        near = [weight for term, weight in terms.items() if edits(term, word) <= 1] if len(word) >= 5 else []
        assert matcher[word] == ((terms[word], True) if word in terms else (max(near), False) if near else None)


def test_lexicon_scores_held_out_documents(spark):
    """Invented toxic documents hold two made-up insults among ordinary words."""
    rng = random.Random(6)
    words = ["lamp", "river", "stone", "paper", "garden", "window", "music", "bread", "cloud", "train"]
    rows = []
    for i in range(900):
        text = rng.choices(words, k=60)
        if i % 5 == 0:
            for insult in ("blorghead", "snarfling"):
                text.insert(rng.randrange(60), insult)
        rows.append((i, " ".join(text) if i % 100 != 1 else None))
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = docs.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    scores = toxicity.toxicity_scores(docs, toxicity.learn_lexicon(docs, labels)).collect()
    assert len(scores) == 900 and all(r["predicted"] == (r["doc_id"] % 5 == 0) for r in scores)
    assert toxicity.drop_toxic(docs, labels.limit(0)).count() == 900


def test_misspelled_insults_reject_a_text_on_their_own(spark):
    """Invented labels and made-up insults; the last texts hold only misspelled ones and have no label."""
    rng = random.Random(7)
    words = ["lamp", "river", "stone", "paper", "garden", "window", "music", "bread", "cloud", "train"]
    rows = []
    for i in range(900):
        text = rng.choices(words, k=60)
        for insult in ("blorghead", "snarfling") * (i % 5 == 0):
            text.insert(rng.randrange(60), insult)
        rows.append((i, " ".join(text)))
    rows += [(900, "lamp bl0rghead river stone paper garden window music bread snarfl1ng"), (901, "lamp rivr gardem windwo")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("toxic", F.lit("clash"))
    labels = docs.where("doc_id < 900").select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    kept = {r["doc_id"] for r in toxicity.drop_toxic(docs, labels).collect()}
    assert kept == {i for i in range(900) if i % 5} | {901}


def test_a_large_vocabulary_is_learned_whole(spark):
    """Invented toxic documents with 1,500 random words that no clean one has."""
    rng = random.Random(8)
    insults = sorted({"".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(1500)})
    rows = [(i, " ".join(rng.sample(insults, 300) if i % 4 == 0 else rng.choices(["lamp", "river", "stone"], k=20)))
            for i in range(800)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    assert set(insults) <= set(toxicity.learn_lexicon(docs, labels).terms)


def test_archives_round_trip(spark, scratch_dir):
    """Pages with repeated, empty and long payloads and a url with control characters."""
    rng = random.Random(8)
    long = "".join(rng.choices("abcé\r\n", k=200_000))
    html = {1: "<p>WARC/1.1\r\n\r\n", 2: None, 3: long, 4: "", 5: long, 6: "0\r\n\r\n", 7: "<p>WARC/1.1\r\n\r\n"}
    pages = spark.createDataFrame([(i, "http://a.example/\r\nx y" if i % 2 else None, h) for i, h in html.items()],
                                  "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch_dir}/archives")
    got = {r["page_id"]: r for r in warc.read_pages(spark, f"{scratch_dir}/archives").collect()}
    assert set(got) == set(html) and all(r["complete"] for r in got.values())
    assert {i: r["refers_to"] for i, r in got.items()} == {1: None, 2: None, 3: None, 4: 2, 5: 3, 6: None, 7: 1}
    for i, r in got.items():
        raw = (html[i] or "").encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(raw), warc.base32_sha1(raw))
        assert r["refers_to"] is not None or bytes(r["payload"]) == raw


def test_boilerplate_is_relative_to_the_site(spark):
    rows = [(i, f"https://{'big' if i < 40 else 'small'}.example/{i}", f"<nav>Menu</nav><p>Text {i}<p>Now" +
             "<script>x</script>" + "<li>Rare" * (i in (1, 2, 3))) for i in range(42)]
    rows += [(90, None, "<p>Menu"), (91, "not a url", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r for r in site_lines.without_boilerplate(pages).collect()}
    assert len(got) == 44 and got[1]["text"] == "Text 1\nRare" and got[1]["n_dropped"] == 2
    assert got[41]["text"] == "Menu\nText 41\nNow" and got[90]["text"] == "Menu" and got[91]["n_lines"] == 0
