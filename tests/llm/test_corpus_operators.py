"""Corpus operators against brute force on small invented texts, odd rows included."""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millrace.llm import (
    decontamination,
    html_text,
    license_scan,
    maximal_repeats,
    near_duplicates,
    packing,
    quality_rules,
    substring_dedup,
    url_filter,
    web_archive,
)
from millrace.llm.anchors import group_windows
from millrace.llm.boosting import fit
from millrace.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, version string, n_words int, matches string"


def corpus() -> list[tuple]:
    """Invented texts with copies, shared passages, long runs of one word, and rows without text or id."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 4))) for _ in range(300)]

    def prose(n: int) -> str:
        return " ".join(rng.choices(words, k=n))

    passage, base = prose(70), prose(150)
    texts = [prose(120) + "\n" + passage + " " + prose(20), passage, prose(30) + "  " + passage + "\t" + prose(90), base]
    for edits in range(12):
        copy = base.split(" ")
        for _ in range(edits):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy))
    texts += [base, base.upper(), "ha " * 200, "ha " * 130, "ab cd " * 90, None, "", " \n ", "x", prose(9000), "\x00\x1f ñ 漢字"]
    rows = [(i * 3, text) for i, text in enumerate(texts)]
    rows += [rows[0], rows[3], (None, base), (None, None)]
    return [(*row, "v", 1, "m") for row in rows]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(corpus(), COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def known() -> dict[int, str]:
    return {row[0]: row[1] or "" for row in corpus() if row[0] is not None}


def repeated_places(sequences: dict, width: int, within: bool) -> dict[int, set]:
    """Places in windows that also start in an earlier sequence, or earlier in the same one."""
    first, found = {}, {key: set() for key in sequences}
    for key in sorted(sequences):
        for i in range(len(sequences[key]) - width + 1):
            first.setdefault(tuple(sequences[key][i : i + width]), (key, i))
    for key, items in sequences.items():
        for i in range(len(items) - width + 1):
            earliest = first[tuple(items[i : i + width])]
            if earliest < (key, i) and (within or earliest[0] < key):
                found[key].update(range(i, i + width))
    return found


def test_repeated_passages_go_and_the_rest_stays(documents, known):
    words = {key: WORD.findall(text) for key, text in known.items()}
    gone = repeated_places(words, 50, within=False)
    result = substring_dedup.remove_repeated_passages(documents)
    assert result.columns == documents.columns and result.count() == documents.count()
    for row in result.where("doc_id is not null").collect():
        assert WORD.findall(row.text or "") == [w for i, w in enumerate(words[row.doc_id]) if i not in gone[row.doc_id]]
    assert sum(map(len, gone.values())) > 300


@pytest.mark.parametrize("groups", [1, 32_000])
def test_repeated_bytes_match_brute_force(documents, known, groups, monkeypatch):
    monkeypatch.setattr(maximal_repeats, "ANCHOR_GROUPS", groups)
    data = {key: text.encode() for key, text in known.items()}
    gone = repeated_places(data, 100, within=True)
    for row in maximal_repeats.remove_repeated_bytes(documents).where("doc_id is not null").collect():
        assert bytes(row.kept) == bytes(b for i, b in enumerate(data[row.doc_id]) if i not in gone[row.doc_id])


def test_byte_dedup_reports_every_document(spark, tiny):
    data = {row.doc_id: (row.text or "").encode() for row in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    first, want = {}, {}
    for key in sorted(data):
        text, gone = data[key], bytearray(len(data[key]))
        for i in range(len(text) - 99):
            if first.setdefault(hashlib.md5(text[i : i + 100]).digest(), (key, i)) != (key, i):
                gone[i : i + 100] = b"\1" * 100
        kept = bytes(itertools.compress(text, (not flag for flag in gone)))
        want[key] = (len(text), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    got = {row.doc_id: tuple(row)[1:] for row in maximal_repeats.byte_dedup(spark, tiny).collect()}
    assert got == want and sum(row[2] for row in want.values()) > 10


def test_repeat_groups_have_all_places(documents, known):
    data = {key: text.encode() for key, text in known.items()}
    places = {}
    for key, text in data.items():
        for i in range(len(text) - 99):
            places.setdefault(text[i : i + 100], set()).add((key, i))
    groups = {}
    for row in maximal_repeats.repeat_groups(documents).collect():
        groups.setdefault((row.repeat, row.length), set()).add((row.doc_id, row.place))
    complete = set()
    for (_, length), found in groups.items():
        texts = {data[key][i : i + length] for key, i in found}
        assert len(texts) == 1 and len(found) > 1
        text = texts.pop()
        assert len(text) == length >= 100
        for i in range(length - 99):
            window = text[i : i + 100]
            if {(key, place + i) for key, place in found} == places[window]:
                complete.add(window)
    assert complete == {window for window, found in places.items() if len(found) > 1} and len(complete) > 100


def test_a_copied_string_is_a_repeat_by_itself():
    found = maximal_repeats.maximal_repeats([b"abcd", b"xabcy", b"abcd", b"qrst"], 3, np.array([True, False, False, True]))
    assert {(n, frozenset(zip(o.tolist(), p.tolist()))) for n, o, p in found} == {
        (4, frozenset({(0, 0), (2, 0)})),
        (3, frozenset({(0, 0), (1, 1), (2, 0)})),
        (4, frozenset({(3, 0)})),
    }


def test_windows_between_two_repeats_stay_open():
    texts = [b"abcd", b"efgh", b"abcdefgh"]
    table = pa.table(
        {
            "anchor": [1, 1, 1],
            "part": pa.array([0, 0, 0], pa.int32()),
            "content": pa.nulls(3, pa.int64()),
            "doc_id": [0, 1, 2],
            "version": pa.array([0, 0, 0], pa.int16()),
            "place": [0, 0, 10],
            "bytes": pa.array(texts, pa.binary()),
        }
    )
    rows = maximal_repeats._repeats_in_bucket(4)(table).to_pylist()
    assert {(r["doc_id"], r["place"], r["length"]) for r in rows if r["content"] is None} == {(2, 10, 8)}
    assert {(r["doc_id"], r["place"]) for r in rows if r["content"] is not None} == {(0, 0), (1, 0), (2, 11), (2, 12), (2, 13)}


def test_anchors_beyond_the_first_16_million_places():
    size, width = (1 << 24) + 64, 8
    places = np.arange(size)
    rank = np.random.default_rng(3).integers(0, 1 << 63, size, dtype=np.uint64)
    far = group_windows(np.array([0, size]), width, places, places + 1, rank)
    near = group_windows(np.array([0, 40]), width, places[:40], places[:40] + 1, rank[-40:])
    last = far.first > size - 40
    assert (far.lo[last] - size + 40).tolist()[1:] == near.lo[near.first > 0].tolist()[-last.sum() + 1 :]


def test_maximal_repeats_list_all_places():
    found = {(n, tuple(zip(o.tolist(), p.tolist()))) for n, o, p in maximal_repeats.maximal_repeats([b"xabcdy", b"zabcdw", b"abcq"], 3)}
    assert {(n, frozenset(places)) for n, places in found} == {
        (4, frozenset({(0, 1), (1, 1)})),
        (3, frozenset({(0, 1), (1, 1), (2, 0)})),
    }


def test_near_duplicates_match_all_pairs(documents, known):
    sets = {}
    for key, text in known.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[key] = {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    least = {key: key for key in sets}
    for _ in sets:
        for a, b in itertools.permutations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                least[a] = min(least[a], least[b])
    got = near_duplicates.near_duplicates(documents, 3, 85).where("doc_id is not null").collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(k, len(sets[k]), least[k]) for k in sets}
    assert len(got) == len(sets) + 2


def test_components_follow_long_chains(spark):
    links = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = components(links.union(spark.createDataFrame([(100, 101), (101, 100), (7, 7)], "a long, b long"))).collect()
    assert {(r.node, r.component) for r in found} == {*((i, 0) for i in range(1, 61)), (101, 100)}


def test_contaminated_documents_go(spark, documents, known, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 20)
    item = " ".join(WORD.findall(known[0])[10:40])
    items = [("a", item), ("b", item + " more"), ("c", None), (None, "x"), ("d", ""), ("e", "no such words here at all")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    kept = decontamination.decontaminate(documents, benchmark)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in documents.select("doc_id").exceptAll(kept.select("doc_id")).collect()} == {0}
    matches = decontamination.with_matches(documents.where("doc_id = 0").drop("matches"), benchmark, "found").first().found
    assert {(m.item_id, m.place, m.words) for m in matches} == {("a", 10, 30), ("b", 10, 30)}
    assert decontamination.decontaminate(documents, benchmark.limit(0)).count() == documents.count()


def test_trees_keep_their_directions_and_learn():
    rng = np.random.default_rng(1)
    x = rng.random((4000, 3))
    y = (x[:, 0] + 0.3 * rng.random(4000) < 0.6).astype(float)
    trees = fit(x[:2000], y[:2000], np.array([-1, 1, 0]))
    assert ((trees.probability(x[2000:]) > 0.5) == y[2000:]).mean() > 0.85
    line = np.tile(x[:50], (40, 1, 1))
    for feature, sign in ((0, -1), (1, 1)):
        moved = line.copy()
        moved[:, :, feature] = np.linspace(0, 1, 40)[:, None]
        scores = trees.probability(moved.reshape(-1, 3)).reshape(40, 50)
        assert (sign * np.diff(scores, axis=0) >= -1e-12).all()


def test_quality_verdicts_on_labelled_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null")
    trees = quality_rules.train(documents, labels.where("doc_id % 2 = 0"))
    judged, names = quality_rules.judge(documents, trees)
    held_out = judged.join(labels.where("doc_id % 2 = 1"), "doc_id").where(~F.col(names[5])).collect()
    assert np.mean([(r[names[6]] is True) == (r.quality == 1) for r in held_out]) > 0.95
    assert quality_rules.train(documents, labels.limit(0)) is None


def test_packing_is_gapless_and_tight(documents):
    pieces = packing.pack_documents(documents, length=64).collect()
    sequences: dict = {}
    for piece in pieces:
        sequences.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    for parts in sequences.values():
        parts.sort()
        assert [offset for offset, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 64
    assert len(sequences) <= -(-sum(p.length for p in pieces) // 64) + 4


def test_packing_mixes_lengths_of_a_sorted_corpus(spark):
    length = F.when(F.col("id") < 4096, 1100).otherwise(900).cast("long").alias("length")
    pieces = spark.range(0, 8192, numPartitions=2).select(F.col("id").alias("doc_id"), F.lit(0).alias("piece"), length)
    assert packing.pack(pieces).select("sequence_id").distinct().count() <= 4096 * 1.02


def test_word_parts_tokenize_like_whole_texts():
    tokens = packing.WordTokens(packing.default_tokenizer())
    texts = ["don't l'été x2y3 a.b'c 5's É.à ×÷ b×c", "≠ é. e.́ …. 's's", "Σας ß İx", "x\x85y\xa0z", "", "1½²", "a<|endoftext|>b"]
    for chosen in (texts[:-1], texts):
        ids, bounds = tokens(pa.array(chosen))
        for text, a, b in zip(chosen, bounds[:-1], bounds[1:]):
            assert ids[a:b].tolist() == [*tokens.tokenizer.encode(text, add_special_tokens=False).ids, 0]


def test_main_text_of_marked_up_pages(spark):
    page = (
        "<html><header>Site</header><div id='cookie-notice'>Cookies</div><form><main><article><header><h1>Ti&amp;tle</h1>"
        "</header><p>One <i>t</i>wo<p>three&nbsp;four<br>five</p><ul><li>a<li>b</ul><div class=share>Share</div>"
        "<div class='comments'><article>nice</article></div></article></main></form><footer>f</footer>"
    )
    assert html_text.main_text(page, set()) == "Ti&tle One two three four five a b"
    rows = [(i, f"http://h.x/{i}", f"<div><div>Menu of the site</div><p>Story {i}</p></div>", "t") for i in range(8)]
    rows += [(8, None, None, "t"), (9, "http://other.x", "<div>Menu of the site</div>", "t")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: r.text_ for r in html_text.extract_text(pages).collect()}
    assert got == {**{i: f"Story {i}" for i in range(8)}, 8: "", 9: "Menu of the site"}


def test_templates_within_the_main_text_go_and_copied_articles_stay(spark):
    box = "<div>Read this too</div><div>All prices in euros</div>"
    rows = [(f"http://h.x/{i}", f"<main>{box}<p>Story {i}</p></main>") for i in range(8)]
    rows += [(f"http://h.x/copy{i}", f"<p>{i}</p><article><h1>Title</h1><p>Printed often</p></article>") for i in range(8)]
    texts = html_text.extract_text(spark.createDataFrame(rows, "url string, html string"))
    assert sorted(r.text for r in texts.collect()) == sorted([f"Story {i}" for i in range(8)] + ["Title Printed often"] * 8)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<div class='layout has-sidebar'><main><p>Story</p></main><div class=sidebar>Links</div></div>", "Story"),
        ("<div class='sidebar wrapper'><nav>Menu</nav><main><p>Story</p></main></div>", "Story"),
        ("<article class='post comments-open'><p>Story</p><div class=comments><article>Nice</article></div></article>", "Story"),
        ("<article>A long story</article><div id=comments><article class=comment>Nice</article></div>", "A long story"),
        ("<article><p>One</p><section class='related-work'><p>Two</p></section><div class='related-posts'>More</div></article>", "One Two"),
        ("<p>The body of the page is out here</p><article>Teaser</article>", "The body of the page is out here Teaser"),
        ("<p>Stray</p><main>Story</main>", "Story"),
        ("<main><nav>Menu</nav><article><header><h1>Title</h1></header>Story</article><footer>End</footer></main>", "Title Story"),
    ],
)
def test_articles_survive_common_layouts(page, text):
    assert html_text.main_text(page, set()) == text


def test_headings_and_cells_that_articles_share_stay(spark):
    rows = [
        (f"http://h.x/{i}", f"<article><div><h2>Ingredients</h2></div><table><tr><td>Salt</td></tr></table><p>Dish {i}</p><div>Buy <b>now</b></div></article>")
        for i in range(8)
    ]
    texts = html_text.extract_text(spark.createDataFrame(rows, "url string, html string"))
    assert {r.text for r in texts.collect()} == {f"Ingredients Salt Dish {i}" for i in range(8)}


def test_menus_of_one_section_go_on_large_hosts(spark):
    rows = [(f"http://h.x/news/{i}", f"<div>News menu</div><p>Story {i}</p>") for i in range(8)]
    rows += [(f"http://h.x/{i}", f"<p>Page {i}</p>") for i in range(32)]
    texts = html_text.extract_text(spark.createDataFrame(rows, "url string, html string"))
    assert {r.text for r in texts.collect()} == {f"Story {i}" for i in range(8)} | {f"Page {i}" for i in range(32)}


def test_url_rules_and_host_reputation(spark):
    urls = [f"https://bad.example.com/de/{i}" for i in range(60)] + [f"https://good.test.com/fr/{i}" for i in range(60)]
    urls += ["https://BAD.example.com/en/1?x", "https://good.test.com/en/1", "http://example.org/en/12", "no url", None, "http://a.org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(pages).collect()}
    assert got[120] == ("bad.example.com", "/en/1", None, "block") and got[121][2:] == (None, "allow")
    assert got[122][2:] == ("example.org/en/1", "block") and got[123][:3] == got[124][:3] == ("", "", None)
    assert got[125][:3] == ("a.org", "", None)


def test_sites_under_a_suffix_of_two_labels_are_apart(spark):
    rows = [("a.bad.co.uk", 1)] * 30 + [("a.good.co.uk", 0)] * 30 + [("new.bad.co.uk", None), ("new.good.co.uk", None)]
    bounds = dict(url_filter.host_reputation(spark.createDataFrame(rows, "host string, bad int")).collect())
    assert bounds["new.bad.co.uk"] > bounds["new.good.co.uk"]


def test_archived_records_come_back(spark, scratch):
    pages = [(1, "http://a/\r\nX: y", "<p>é</p>"), (2, "http://b", "<p>é</p>"), (3, None, None), (4, "u", "")]
    web_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/archive")
    index = {r.page_id: r for r in web_archive.read_index(spark, f"{scratch}/archive").collect()}
    digest = base64.b32encode(hashlib.sha1("<p>é</p>".encode()).digest()).decode()
    assert tuple(index[1]) == (1, 9, digest, "revisit", 2) and tuple(index[2]) == (2, 9, digest, "response", None)
    assert index[3].refers_to == 4 and index[4].payload_bytes == 0
    records = {r.page_id: bytes(r.record) for r in web_archive.read_records(spark, f"{scratch}/archive").collect()}
    head, body = records[2].split(b"\r\n\r\n", 1)
    assert int(re.search(rb"Content-Length: (\d+)", head)[1]) == len(body) - 4 and b"\r\nX: y" not in records[1]
    assert spark.read.parquet(f"{scratch}/archive/payloads").count() == 2


def test_licence_phrases_and_notices(spark):
    texts = ["Under the MIT License, under the mit license.", "x\nThis is licensed under the GNU General Public License, version 3", "under the mit\tlicence", None]
    got = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert tuple(got[0])[1:7] == (8, 2, 0, 4, "mit", "mit")
    assert (got[1].n_base, got[1].first_word, got[1].base_labels, got[1].labels, got[1].score) == (0, None, "", "gpl-3", 1.0)
    assert got[2].labels == "" and tuple(got[3])[1:] == (0, 0, None, None, "", "", 0.0)


def test_wrapped_licence_notices_are_found(spark):
    texts = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated files",
        "bsd": "# Redistribution and use in source and binary forms, with or without\n#\n# modification, are permitted provided that",
        "mpl-2": "x\nThis Source Code Form is subject to the terms of the Mozilla Public\r\nLicense, v. 2.0. If a copy",
        "gpl-3": "licensed\nunder\nthe\nGNU\nGeneral\nPublic\nLicense\nversion\n3",
        "": "licensed under the GNU General Public\n" + "word " * 30 + "\nLicense version 3",
    }
    rows = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    assert {r.doc_id: r.labels for r in license_scan.scan_licenses(rows).collect()} == {label: label for label in texts}


def test_scattered_words_are_no_notice(spark):
    texts = [
        "She was released in May, had studied at MIT under the new director, and has no driving license.",
        "released under the new MIT license",
        "licensed under the GNU General Public License version 4",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in license_scan.scan_licenses(rows).collect()} == {0: "", 1: "mit", 2: ""}


def test_notices_match_a_comparison_of_all_windows(spark):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(30)] + ["1", "2", "ü"]
    templates = tuple((f"t{i}", " ".join(rng.choices(words, k=rng.randint(1, 12)))) for i in range(100))
    texts = []
    for _ in range(80):
        text = rng.choices(words, k=rng.randint(0, 40))
        notice = rng.choice(templates)[1].split()
        rng.shuffle(notice)
        texts.append("\n".join(text[:9] + notice[rng.randint(0, 1) :] + text[9:]))
    want = {}
    for i, text in enumerate(texts):
        found, score, text = set(), 0.0, text.split()
        for label, template in templates:
            wanted, width = set(template.split()), -(-11 * len(template.split()) // 10)
            for start in range(len(text)):
                shared = wanted & set(text[start : start + width])
                if 10 * len(shared) >= 9 * len(wanted) and all(w in shared for w in wanted if w.isdigit()):
                    found.add(label)
                    score = max(score, len(shared) / len(wanted))
        want[i] = (",".join(sorted(found)), score)
    rows = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string").repartition(2)
    got = license_scan.scan_licenses(rows, {}, templates).collect()
    assert {r.doc_id: (r.labels, r.score) for r in got} == want and len(got) == 81


def test_empty_tables_give_empty_results(spark):
    documents, pages = (spark.createDataFrame([], f"{key} long, url string, {text} string") for key, text in (("doc_id", "text"), ("page_id", "html")))
    assert substring_dedup.remove_repeated_passages(documents).count() == 0
    assert maximal_repeats.remove_repeated_bytes(documents).count() == 0
    assert near_duplicates.drop_near_duplicates(documents).count() == 0
    assert packing.pack_documents(documents).count() == 0
    assert license_scan.scan_licenses(documents).count() == 0
    assert html_text.extract_text(pages).count() == 0 and url_filter.filter_urls(pages).count() == 0
