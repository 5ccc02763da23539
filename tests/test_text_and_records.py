"""Word counts, key/value sums, year maxima, counters and lookups on small built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from millrace.functions import case_fold
from millrace.operators import lookup, records, words


def lines_df(spark, texts, path="/f/a.txt"):
    rows, offset = [], 0
    for text in texts:
        rows.append((path, offset, text))
        offset += len(text.encode("utf-8")) + 1
    return spark.createDataFrame(rows, "path string, byte_offset bigint, line string")


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_word_count_keeps_case_and_punctuation(spark):
    got = as_dict(words.word_count(lines_df(spark, ["Oak oak  oak,\toak"])), "word", "n")
    assert got == {"Oak": 1, "oak": 2, "oak,": 1}


def test_word_count_separators_and_token_characters(spark):
    # Vertical tab and no-break space belong to tokens; CR and form feed separate them.
    texts = ["a\x0bb c d", "e\rf\x0cg", "", "   ", "holiday sunday sunday"]
    got = as_dict(words.word_count(lines_df(spark, texts)), "word", "n")
    assert got == {"a\x0bb": 1, "c d": 1, "e": 1, "f": 1, "g": 1, "holiday": 1, "sunday": 2}


def test_word_count_total_equals_token_total(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    total = words.word_count(lines).agg(F.sum("n")).first()[0]
    tokens = lines.select(F.sum(F.size(words.tokens(F.col("line"))))).first()[0]
    assert total == tokens


def test_word_count_does_not_depend_on_partitioning(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet").select("line")
    one = sorted(words.word_count(lines.coalesce(1)).collect())
    many = sorted(words.word_count(lines.repartition(13)).collect())
    assert one == many


def test_initial_buckets(spark):
    got = words.word_count_by_initial(lines_df(spark, ["Elm 7up #tag école"])).collect()
    assert {r.word: r.bucket for r in got} == {"Elm": 0, "7up": 1, "#tag": 2, "école": 2}


def test_keyword_buckets(spark):
    got = words.word_count_by_keyword(lines_df(spark, ["Oak oak elm ash"]), keywords=("oak", "elm")).collect()
    assert {r.word: (r.bucket, r.n) for r in got} == {"Oak": (0, 1), "oak": (0, 1), "elm": (1, 1), "ash": (2, 1)}


def test_keyword_buckets_default_keywords(spark):
    got = words.word_count_by_keyword(lines_df(spark, ["Data data data, HADOOP hadoops"])).collect()
    assert {r.word: r.bucket for r in got} == {"Data": 1, "data": 1, "data,": 2, "HADOOP": 0, "hadoops": 2}


def test_chained_word_count_merges_words_and_counts(spark):
    got = as_dict(words.chained_word_count(lines_df(spark, ["oak oak elm 2"])), "word", "n")
    assert got == {"oak": 1, "elm": 1, "1": 2, "2": 2}


def test_top_words_ranks_ties_by_byte_order(spark):
    got = words.top_words(lines_df(spark, ["b a c a b Z é"]), k=4).orderBy("place").collect()
    assert [(r.place, r.word, r.n) for r in got] == [(1, "a", 2), (2, "b", 2), (3, "Z", 1), (4, "c", 1)]


def test_case_folded_word_count_matches_python_casefold(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet").select("line")
    expected: dict[str, int] = {}
    for row in words.word_count(lines).collect():
        folded = row.word.casefold()
        expected[folded] = expected.get(folded, 0) + row.n
    assert as_dict(words.case_folded_word_count(lines), "word", "n") == expected


def test_every_character_folds_like_python(spark):
    characters = [chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000 and chr(i).casefold() != chr(i)]
    texts = ["ΟΔΟΣ", "οδοσ", "οδος", "Straße", "STRASSE", "STRAẞE", "ı", "İ", "", "a😀ß😀B", *characters]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", case_fold(F.col("t")).alias("f")).collect()
    assert [r.f for r in rows] == [r.t.casefold() for r in rows]


def test_case_folding_keeps_decomposed_accents_apart(spark):
    composed, decomposed = "\u00c9t\u00e9", "E\u0301te\u0301"
    got = as_dict(words.case_folded_word_count(lines_df(spark, [composed, composed.lower(), decomposed])), "word", "n")
    assert got == {"\u00e9t\u00e9": 2, "e\u0301te\u0301": 1}


def test_approx_distinct_words_within_two_percent(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet").select("line")
    exact = words.word_count(lines).count()
    estimate = words.approx_distinct_words(lines).first()[0]
    assert abs(estimate - exact) <= 0.02 * exact


def test_approx_top_words_meets_error_bounds(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet").select("line").repartition(5)
    exact = {r.word: r.n for r in words.word_count(lines).collect()}
    total = sum(exact.values())
    f100 = sorted(exact.values(), reverse=True)[99]
    got = {r.word: r.est_n for r in words.approx_top_words(lines, k=100).collect()}
    assert len(got) == 100
    for word, est in got.items():
        assert abs(est - exact[word]) <= 0.001 * total
        assert exact[word] >= f100 - 0.002 * total
    for word, n in exact.items():
        if n > f100 + 0.002 * total:
            assert word in got


def test_file_line_stats_byte_law(spark):
    df = lines_df(spark, ["ab c", "", "  ", "é"])
    row = words.file_line_stats(df).first()
    assert (row.lines, row.blank_lines, row.tokens) == (4, 2, 3)
    last = df.orderBy(F.col("byte_offset").desc()).first()
    assert row.bytes == last.byte_offset + len(last.line.encode("utf-8")) + 1


def test_key_value_sums_use_64_bits(spark):
    df = lines_df(spark, ["x 4", "x  -1", "y 2147483647", "y 1", "z n/a", "z", "w\t5", "v +7", "v 1.5"])
    pairs = records.parse_key_values(df)
    assert as_dict(records.key_value_sums(pairs), "key", "total") == {"x": 3, "y": 2147483648, "v": 7}
    stats = {r.key: (r.n, r.bad) for r in records.key_value_stats(pairs).collect()}
    assert stats == {"x": (2, 0), "y": (2, 0), "z": (0, 2), "w\t5": (0, 1), "v": (1, 1)}


def test_yearly_max_reads_whole_temperatures(spark):
    df = lines_df(spark, ["1990 7", "1990 100", "1991 -10", "1992", "1993 ", "199x 5", "1994\t+0021\r", "1995 1.5"])
    temps = records.parse_year_temps(df)
    assert as_dict(records.yearly_max(temps), "year", "max_temp") == {
        "1990": 100,
        "1991": -10,
        "199x": 5,
        "1994": 21,
    }


def test_weighted_counters_across_new_year_in_utc(spark):
    df = lines_df(spark, ["a,1577836799999\r", "b,1577836800000\r", "c,12.5\r", ",\r"])
    got = as_dict(records.weighted_month_counters(records.parse_timed_events(df)), "counter", "value")
    assert got == {"DEC": 10, "JAN": 20, "FEB": 0}


def test_weighted_counters_on_no_input(spark):
    got = as_dict(records.weighted_month_counters(records.parse_timed_events(lines_df(spark, []))), "counter", "value")
    assert got == {"DEC": 0, "JAN": 0, "FEB": 0}


def test_lookup_join_keeps_misses_and_picks_newest_code(spark):
    codes = lines_df(spark, ["n\tNorth", "s\tSouth", "n\tNorthern", ""], path="/lookup/a.tsv")
    facts = lines_df(spark, ["n\t5", "N\t5", "s\t7\textra", "q"], path="/facts/b.tsv")
    got = {(r.line, r.name) for r in lookup.lookup_join(facts, codes).collect()}
    assert got == {("n\t5", "Northern"), ("N\t5", None), ("s\t7\textra", "South"), ("q", None)}


def test_lookup_join_fails_on_empty_lookup(spark):
    codes = lines_df(spark, ["", "no-tab-here"])
    facts = lines_df(spark, ["n\t5"])
    with pytest.raises(lookup.EmptyLookupError):
        lookup.lookup_join(facts, codes)


def test_area_totals_and_unmatched_codes(spark):
    codes = lines_df(spark, ["n\tNorth", "s\tSouth"], path="/lookup/a.tsv")
    facts = lines_df(spark, ["n\t5", "n\t12k", "s\t7", "zz\t1", "S\t2", "n\t"], path="/facts/b.tsv")
    totals = {r.name: (r.lines, r.invalid, r.total) for r in lookup.totals_by_name(facts, codes).collect()}
    assert totals == {"North": (3, 2, 5), "South": (1, 0, 7), None: (2, 0, 3)}
    assert as_dict(lookup.unmatched_codes(facts, codes), "code", "lines") == {"zz": 1, "S": 1}


def test_lookup_conflicts(spark):
    codes = lines_df(spark, ["n\tNorth", "n\tNorth", "s\tSouth", "s\tSud"], path="/lookup/a.tsv")
    got = {r.code: (r.lines, r.names, r.winner) for r in lookup.lookup_conflicts(codes).collect()}
    assert got == {"n": (2, 1, "North"), "s": (2, 2, "Sud")}


def test_chained_count_totals_twice_the_first_stage_words(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet").select("line")
    distinct_words = words.word_count(lines).count()
    assert words.chained_word_count(lines).agg(F.sum("n")).first()[0] == 2 * distinct_words


def test_approx_top_words_rejects_too_few_counters(spark):
    with pytest.raises(ValueError):
        words.approx_top_words(lines_df(spark, ["a"]), k=100, counters=10)
