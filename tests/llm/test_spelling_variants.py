"""Spelling variants against all pairs of words; the words are made up for the test."""

from __future__ import annotations

import collections
import random
import re

import pytest

from millrace.llm import spelling_variants as variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def texts() -> list[str | None]:
    rng = random.Random(4)
    stems = ["".join(rng.choices("abéÿ", k=rng.randint(5, 9))) for _ in range(40)] + ["x" * 300, "x" * 299 + "y", "x" * 299]
    words = []
    for stem in stems:
        words += [stem] * rng.choice([5, 6, 30, 200])
        for _ in range(6):
            place = rng.randrange(len(stem))
            changed = stem[:place] + rng.choice(["", "a", "b", "ab"]) + stem[place + 1 :]
            words += [changed] * rng.choice([4, 5, 6, 25])
    words += ["chaina"] * 5 + ["chainab"] * 30 + ["chainabb"] * 160 + ["chainabbé"] * 900
    rng.shuffle(words)
    rows = [rng.choice(" -×0\n漢œ").replace("×", "1").join(words[i : i + 50]).capitalize() for i in range(0, len(words), 50)]
    return [*rows, None, "", "1 2 3", "Ünïcode ÀÉ"]


@pytest.mark.parametrize(("block", "tiles"), [(1 << 15, 1 << 20), (40, 300)])
def test_variants_match_all_pairs(spark, monkeypatch, block, tiles):
    monkeypatch.setattr(variants, "BLOCK_POINTS", block)
    monkeypatch.setattr(variants, "TILES_POINTS", tiles)
    rows = texts()
    counts = collections.Counter(
        word for text in rows for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")
        for word in [re.sub("[A-Z]", lambda m: m[0].lower(), run)] if len(word) >= 6
    )
    counts = {word: n for word, n in counts.items() if n >= 5}
    near = {a: [b for b in counts if a != b and abs(len(a) - len(b)) < 2 and one_edit(a, b)] for a in counts}
    best = {a: min(found, key=lambda b: (-counts[b], b)) for a, found in near.items() if found}
    form = {a: b for a, b in best.items() if counts[b] >= 5 * counts[a]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    documents = spark.createDataFrame([(i, text, 1) for i, text in enumerate(rows)], "doc_id long, text string, word int").repartition(3)
    got = {tuple(row) for row in variants.spelling_variants(documents).collect()}
    assert got == {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    assert len(form) > 20 and any(form[w] in form for w in form)


def test_no_text_has_no_words(spark):
    assert variants.spelling_variants(spark.createDataFrame([(1, None)], "doc_id long, text string")).count() == 0
