"""The whole pipeline against its stages done by brute force, on a small made-up corpus."""

from __future__ import annotations

import itertools
import random
import re

from tokenizers import Tokenizer

import corpus_pipeline
from millrace.llm.packing import default_tokenizer

WORD, ALNUM = re.compile(r"[^\x20\x09-\x0D]+"), re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def corpus() -> tuple[dict[int, str | None], str]:
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdefghé", k=rng.randint(2, 6))) for _ in range(4000)]

    def prose(n: int) -> list[str]:
        return rng.choices(words, k=n)

    passage, item = prose(70), prose(30)
    texts = [prose(rng.randint(60, 200)) for _ in range(12)]
    texts += [passage + prose(90), prose(80) + passage, prose(60) + passage + prose(60), prose(40) + item + prose(40), prose(1500) + item]
    copy = list(texts[0])
    copy[5] = "changed"
    texts += [texts[3], copy, prose(20), prose(4) * 40, prose(5000)]
    return {i: " ".join(t) for i, t in enumerate(texts)} | {90: None, 91: "", 92: " \n"}, " ".join(item)


def test_every_stage_matches_brute_force(spark, scratch):
    texts, item = corpus()
    rows = [(i, text, "en", "web", len(text or "")) for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("b1", item), ("b2", None)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")

    left = {i: WORD.findall(text or "") for i, text in texts.items()}
    for i, words in list(left.items()):
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        twice = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)} if len(words) < 1000 else set()
        if len(words) < 50 or 100 * len(twice) > 50 * len(words):
            del left[i]
    assert 20 not in left and 19 not in left and 90 not in left
    sets = {i: {tuple(words[k : k + 5]) for k in range(len(words) - 4)} for i, words in left.items()}
    for a, b in itertools.combinations(sorted(sets), 2):
        if a in left and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
            left.pop(b, None)
    first: dict = {}
    for i in sorted(left):
        for k in range(len(left[i]) - 49):
            first.setdefault(tuple(left[i][k : k + 50]), i)
    cut = {
        i: {k + j for k in range(len(words) - 49) if first[tuple(words[k : k + 50])] < i for j in range(50)} for i, words in left.items()
    }
    assert sum(map(len, cut.values())) == 140
    left = {i: [w for k, w in enumerate(words) if k not in cut[i]] for i, words in left.items()}
    tests = {tuple(ALNUM.findall(item)[k : k + 13]) for k in range(18)}
    for i, words in list(left.items()):
        words = ALNUM.findall(" ".join(words).lower())
        hit = {k + j for k in range(len(words) - 12) if tuple(words[k : k + 13]) in tests for j in range(13)}
        if hit and 20 * len(hit) >= len(words):
            del left[i]
    assert 15 not in left and 16 in left

    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, scratch).cache()
        assert docs.columns == before.columns
    assert {r.doc_id: WORD.findall(r.text) for r in docs.collect()} == left

    packed = corpus_pipeline.run(spark, scratch).collect()
    lengths: dict[int, int] = {}
    for piece in packed:
        lengths[piece.doc_id] = lengths.get(piece.doc_id, 0) + piece.length
    tokenizer = Tokenizer.from_file(default_tokenizer())
    assert lengths == {r.doc_id: len(tokenizer.encode(r.text, add_special_tokens=False).ids) + 1 for r in docs.collect()}
