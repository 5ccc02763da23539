"""Corpus operators on empty tables, NULLs, very long texts, repeated rows and clashing column names; all texts are made up."""

from __future__ import annotations

import re

from millrace.llm import decontamination, html_text, license_scan, quality_rules, web_archive

LONG = "many different words " * 60_000


def test_quality_counts_match_plain_python(spark):
    texts = [None, "", "a b a b a b\n\na b a b a b\n a #<x>", LONG, "# $ %\n# $ %\n \n# $ %", "é" * 70 + " x"]
    rows = [(i, text, "old", True) for i, text in enumerate(texts)] + [(0, None, "old", True)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_words string, Kept boolean")
    judged, names = quality_rules.judge(documents, None)
    assert judged.columns[:4] == documents.columns and len({n.lower() for n in judged.columns}) == len(judged.columns)
    got = judged.collect()
    assert len(got) == 7
    for row in got:
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        seen = {w: windows.count(w) for w in set(windows)}
        repeated = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert tuple(row[n] for n in names[:7]) == (*want, failed, not failed), text[:30]
    assert quality_rules.judge(documents.limit(0), None)[0].count() == 0


def test_matches_and_archives_of_odd_tables(spark, scratch):
    documents = spark.createDataFrame([(1, LONG), (1, LONG), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([("i", "many different words " * 5)], "item_id string, text string")
    assert [r.doc_id for r in decontamination.decontaminate(documents, items).collect()] == [2]
    assert decontamination.decontaminate(documents.limit(0), items).count() == 0
    pages = spark.createDataFrame([(1, "http://a", LONG), (1, "http://a", LONG), (2, None, None)], "page_id long, url string, html string")
    for name, table in (("some", pages), ("none", pages.limit(0))):
        web_archive.write_archive(table, f"{scratch}/{name}")
        sizes = [r.payload_bytes for r in web_archive.read_index(spark, f"{scratch}/{name}").collect()]
        assert sorted(sizes) == ([0, len(LONG), len(LONG)] if name == "some" else [])
    texts = html_text.extract_text(pages).collect()
    assert sorted(len(r.text) for r in texts) == [0, len(LONG) - 1, len(LONG) - 1]
    assert [r.n_words for r in license_scan.scan_licenses(documents).orderBy("doc_id").collect()] == [180_000, 180_000, 0]
