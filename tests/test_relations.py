"""Sensor times, climate shifts and misspellings against brute force on rows made up for the tests."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import random
import re

import numpy as np
import pytest

from millrace.operators import climate, misspellings, search_index, sensor_times

LONG = 2**63 - 1


def test_temperatures_hold_until_the_next_one(spark):
    hour = 3_600_000
    rows = [
        ("Temp", 0, "5"), ("temp", 0, " 6 "), ("temp", -3 * hour - 1, "1"), ("TEMP", 9 * hour, "x"), ("temp", 9 * hour + 1, "7"),
        ("a", -4 * hour, ""), ("a", -3 * hour - 1, ""), ("a", -1, ""), ("a", 0, ""), ("a", 0, ""), ("b", 9 * hour, ""), ("b", LONG, ""), (" temp", 5, ""),
    ]
    records = spark.createDataFrame(
        [("f", i, kind, str(ms), "on", value, "") for i, (kind, ms, value) in enumerate(rows)] + [("f", 99, "a", "x", "on", "", "")],
        "path string, byte_offset long, sensor_type string, timestamp string, status string, value1 string, value2 string",
    ).repartition(4)
    got = {r.byte_offset: (r.ts, r.temperature, r.temperature_ts) for r in sensor_times.with_temperature(records).collect()}
    early = -3 * hour - 1
    assert got == {
        5: (-4 * hour, None, None), 6: (early, 1, early), 7: (-1, 1, early), 8: (0, 6, 0), 9: (0, 6, 0),
        10: (9 * hour, 6, 0), 11: (LONG, 7, 9 * hour + 1), 12: (5, 6, 0),
    }


def test_overlaps_match_all_pairs_of_periods(spark):
    rng = random.Random(2)
    rows = [("whole", -LONG - 1, LONG), ("half", -5, LONG), ("x", 65_536, 131_072), ("y", 131_072, 131_073), ("x", 7, 7)]
    for i in range(150):
        start = rng.choice([0, -(10**9), 65_536 * 16]) + rng.randint(-(10**6), 10**6)
        rows.append((f"t{i % 9}", start, start + rng.choice([1, 1000, 65_536, 10**6, 10**10])))
    want = collections.Counter()
    for (a, s1, e1), (b, s2, e2) in itertools.combinations(rows, 2):
        if a != b and max(s1, s2) < min(e1, e2):
            want[(min(a, b), max(a, b), max(s1, s2), min(e1, e2))] += 1
    found = sensor_times.overlaps(spark.createDataFrame(rows, "owner string, start long, stop long"))
    assert collections.Counter(tuple(r) for r in found.collect()) == want


def cheapest_division(values: np.ndarray, least: int) -> list[int]:
    """The best first places of periods, from all divisions."""
    n, price = len(values), 3 * np.mean(np.diff(values) ** 2) / 2 * np.log(len(values))
    best = {0: (0.0, 0, [])}
    for stop in range(least, n + 1):
        options = [
            (best[start][0] + ((values[start:stop] - values[start:stop].mean()) ** 2).sum() + price, best[start][1] + 1, [*best[start][2], start])
            for start in best if stop - start >= least
        ]
        best[stop] = min(options, key=lambda option: (round(option[0], 9), option[1]))
    return best[n][2]


@pytest.mark.parametrize("seed", range(12))
def test_change_points_match_all_divisions(seed):
    rng = np.random.default_rng(seed)
    steps = rng.choice([0, 0.5, 2, 5], 6)
    values = np.concatenate([rng.normal(step, 1, rng.integers(3, 60)) for step in steps])
    assert climate.change_points(values, least=10) == cheapest_division(values, 10)


def test_planted_shifts_are_found_and_steady_series_have_none(spark):
    rng = np.random.default_rng(1)
    first = dt.date(2001, 1, 1)
    rows = []
    for i in range(1461):  # four years, two of them before the shift
        day = first + dt.timedelta(days=i)
        season = 10 * np.sin(day.month)
        rows += [("moved", day, float(season + rng.normal(3 * (i >= 730), 1))), ("steady", day, float(season + rng.normal(0, 1)))]
        rows.append(("constant", day, 4.0))
    rows += [("short", first, 1.0), ("short", first + dt.timedelta(days=3), None), ("silent", first, None)]
    found = collections.defaultdict(list)
    for r in climate.climate_shifts(spark.createDataFrame(rows, "station string, date date, t_max double")).orderBy("first_date").collect():
        found[r.station].append(r)
    assert {name: len(periods) for name, periods in found.items()} == {"moved": 2, "steady": 1, "constant": 1, "short": 1}
    assert abs((found["moved"][1].first_date - first).days - 730) < 5 and found["moved"][1].deviation > found["moved"][0].deviation + 2
    assert sum(r.readings for r in found["moved"]) == 1461


def test_misspellings_match_all_pairs(spark):
    rng = random.Random(6)
    stems = ["".join(rng.choices("abcдé漢", k=rng.randint(1, 7))) for _ in range(25)]
    counts = collections.Counter()
    for stem in stems:
        counts[stem] += rng.choice([1, 100, 300, 999])
        for _ in range(6):
            place = rng.randrange(len(stem) + 1)
            counts[stem[:place] + rng.choice(["", "a", "xд"]) + stem[place + rng.randint(0, 1) :]] += rng.choice([1, 2, 3])
    counts.pop("", None)

    def one_edit(a: str, b: str) -> bool:
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    want = set()
    for word, n in counts.items():
        better = [(-m, other.encode(), other) for other, m in counts.items() if m >= 100 * n and one_edit(word, other)]
        if better:
            want.add((word, n, min(better)[2], -min(better)[0]))
    rows = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {tuple(r) for r in misspellings.likely_misspellings(rows).collect()} == want and len(want) > 20


def test_letter_words_are_runs_of_letters_and_marks(spark):
    lines = ["Don't STRASSE straße_2x", "étude ÉTUDE ΟΔΟΣ οδος", None, ""]
    got = {r.word: r.n for r in misspellings.letter_word_counts(spark.createDataFrame([(x,) for x in lines], "line string")).collect()}
    want = collections.Counter(w.casefold() for line in lines for w in re.findall(r"[^\W\d_́]+(?:́[^\W\d_]*)*", line or ""))
    assert got == want


def test_search_index_finds_words_in_any_case(spark, scratch):
    files = {"/a": ["Don't STOP, stop! Straße", "", "stop 2x"], "/b": ["STRASSE e\u0301té Ⅻ", "stop"]}
    rows = [(path, i * 100, line) for path, lines in files.items() for i, line in enumerate(lines)] + [("/c", 0, None)]
    index = search_index.build_index(spark.createDataFrame(rows, "path string, byte_offset long, line string").repartition(3))
    search_index.write_index(index, f"{scratch}/index")
    found = {word: {(r.path, r.n, tuple(r.lines)) for r in search_index.look_up(spark, f"{scratch}/index", word).collect()} for word in ("Stop", "straße", "2X", "E\u0301TÉ", "don", "ⅻ", "!")}
    assert found == {
        "Stop": {("/a", 3, (0, 200)), ("/b", 1, (100,))}, "straße": {("/a", 1, (0,)), ("/b", 1, (0,))},
        "2X": {("/a", 1, (200,))}, "E\u0301TÉ": {("/b", 1, (0,))}, "don": {("/a", 1, (0,))}, "ⅻ": {("/b", 1, (0,))}, "!": set(),
    }


def test_search_index_moves_each_word_of_a_file_once(spark):
    rows = [("/a", 7, "b a b"), ("/a", 7, "b a b"), ("/a", 7, "c B"), ("/a", 3, "b"), ("/a", None, "b d"), (None, 5, "a"), ("/b", 0, None), ("/b", 1, " ")]
    index = search_index.build_index(spark.createDataFrame(rows, "path string, byte_offset long, line string").repartition(3))
    assert index._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {(r.word, r.path, r.n, tuple(r.lines)) for r in index.collect()} == {
        ("a", "/a", 2, (7,)), ("b", "/a", 7, (3, 7)), ("c", "/a", 1, (7,)), ("d", "/a", 1, ()), ("a", None, 1, (5,)),
    }
