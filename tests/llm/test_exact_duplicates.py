"""Exact duplicates against grouping by text; the texts are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from millrace.llm import exact_duplicates

ROWS = [(i, random.Random(i).choice(["Same Text", "same text", "SAME TEXT é", "same text É", None, "", " ", f"own {i}"]), 0) for i in range(400)]
ROWS += [(500, "long " * 300_000, 0), (501, "LONG " * 300_000, 0), (502, "ÄB", 0), (503, "äb", 0), (7, ROWS[7][1], 0), (None, "same text", 0), (None, "no id", 0)]


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize(("run", "fan"), [(1 << 17, 8), (10, 2), (7, 3)])
@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_every_text_keeps_one_document(spark, monkeypatch, run, fan, keep):
    monkeypatch.setattr(exact_duplicates, "RUN_ENTRIES", run)
    monkeypatch.setattr(exact_duplicates, "FAN", fan)
    groups: dict = {}
    for key, text, _ in ROWS:
        groups.setdefault(lower(text), []).append(key)
    chosen = {t: (min if keep == "smallest" else max)((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    documents = spark.createDataFrame(ROWS, "doc_id long, text string, digest int").repartition(5)
    got = exact_duplicates.exact_duplicates(documents, keep).collect()
    want = [
        (key, chosen[lower(text)], len(groups[lower(text)]), key == chosen[lower(text)], hashlib.sha256(lower(text).encode()).hexdigest())
        for key, text, _ in ROWS
    ]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_copies_go_and_columns_stay(spark):
    documents = spark.createDataFrame([("b", "X", 1), ("a", "x", 2), ("c", "y", 3), (None, "x", 4)], "doc_id string, text string, copy_id int")
    kept = exact_duplicates.drop_exact_duplicates(documents)
    assert kept.columns == documents.columns and sorted(r.copy_id for r in kept.collect()) == [2, 3, 4]
    assert exact_duplicates.exact_duplicates(documents.limit(0)).count() == 0
