"""The whole corpus pipeline against plain Python, on invented documents with made-up insults."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.test_dedup import plain_fingerprint, reachable, without_repeats


def invented_documents() -> list[tuple[int, str | None]]:
    rng = random.Random(11)
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 9))) for _ in range(800)]
    passage = " ".join(rng.choices(words, k=60))
    rows: list[tuple[int, str | None]] = []
    for i in range(400):
        text = rng.choices(words, k=rng.randint(80, 200))
        if i % 8 == 0:
            for insult in ("blorghead", "snarfling"):
                text.insert(rng.randrange(60), insult)
        if i % 9 == 1:
            text.insert(30, passage)
        rows.append((i, " ".join(text)))
    for i in range(400, 460):
        text = rows[rng.randrange(1, 400)][1].split()
        if i % 2:
            text[len(text) // 2] = "changed"
        rows.append((i, "  ".join(text)))
    return rows + [(500, None), (501, ""), (502, " "), (503, "short one")]


def test_pipeline_equals_plain_python(spark, scratch_dir):
    rows = invented_documents()
    spark.createDataFrame([(i, text, "en", "made up", len(text or "")) for i, text in rows],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch_dir}/documents.parquet")
    toxic = {i for i, text in rows if "blorghead" in (text or "")}
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch_dir}/labels.parquet")
    placed = corpus_pipeline.run(spark, scratch_dir).collect()

    clean = [row for row in rows if row[0] not in toxic]
    groups = defaultdict(list)
    for i, text in clean:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i, text))
    different = sorted(min(group)[1:] for group in groups.values())
    prints = {i: plain_fingerprint(text) for i, text in different}
    roots = reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    kept = without_repeats([(i, text) for i, text in different if roots[i] == i])
    coder, want = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), {}
    for i, (_, raw) in kept.items():
        ids = coder.encode(raw.decode("utf-8", "ignore"), add_special_tokens=False).ids + [0]
        want[i, 0] = zlib.crc32(np.array(ids, "<u4").tobytes())
    assert {(r["doc_id"], r["piece"]): r["ids_crc32"] for r in placed} == want
    assert len(placed) == len(want) < len(different) < len(clean)
