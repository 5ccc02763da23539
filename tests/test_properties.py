"""Property checks: tokenizer and strict parsers against plain-Python definitions.

Each example is a batch of random strings evaluated in one Spark job.
"""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.functions import control_trim, parse_amount, parse_int32, parse_reading, tokens

# Characters that matter to the rules: the five separators, vertical tab,
# no-break space, signs, digits, dots, letters and a few non-ASCII letters.
ALPHABET = " \t\n\r\x0c\x0b +-.0123456789aZé́ΣN/"

texts = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=60)


def python_tokens(text: str) -> list[str]:
    return re.findall(r"[^ \t\n\r\x0c]+", text)


def python_trim(text: str) -> str:
    start, end = 0, len(text)
    while start < end and ord(text[start]) <= 0x20:
        start += 1
    while end > start and ord(text[end - 1]) <= 0x20:
        end -= 1
    return text[start:end]


def python_int32(text: str):
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    value = int(text)
    return value if -(2**31) <= value < 2**31 else None


def python_amount(text: str):
    from decimal import Decimal

    return Decimal(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", text) else None


def python_reading(text: str):
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text):
        return None
    value = float(text)
    return None if value == -9999.0 else value


def evaluate(spark, values, *columns):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [tuple(r)[1:] for r in df.select("i", *columns).orderBy("i").collect()]


@settings(max_examples=8, deadline=None, derandomize=True)
@given(texts)
def test_tokens_match_python(spark, values):
    got = evaluate(spark, values, tokens(F.col("v")))
    assert [list(r[0]) for r in got] == [python_tokens(v) for v in values]


@settings(max_examples=8, deadline=None, derandomize=True)
@given(texts)
def test_trim_and_integer_parse_match_python(spark, values):
    got = evaluate(spark, values, control_trim(F.col("v")), parse_int32(control_trim(F.col("v"))))
    assert [r[0] for r in got] == [python_trim(v) for v in values]
    assert [r[1] for r in got] == [python_int32(python_trim(v)) for v in values]


@settings(max_examples=8, deadline=None, derandomize=True)
@given(texts)
def test_amount_and_reading_parse_match_python(spark, values):
    got = evaluate(spark, values, parse_amount(F.col("v")), parse_reading(F.col("v")))
    assert [r[0] for r in got] == [python_amount(v) for v in values]
    assert [r[1] for r in got] == [python_reading(v) for v in values]


def test_integer_parse_edges(spark):
    values = ["2147483647", "2147483648", "-2147483648", "-2147483649", "+0021", "1.0", " 5", "5\r", "", "+", "007"]
    got = [r[0] for r in evaluate(spark, values, parse_int32(F.col("v")))]
    assert got == [2147483647, None, -2147483648, None, 21, None, None, None, None, None, 7]


rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["k1", "k2", "k3"]),
        st.one_of(st.none(), st.integers(min_value=0, max_value=3)),
        st.sampled_from(["/a", "/b", "/c"]),
        st.integers(min_value=0, max_value=5),
        st.one_of(st.none(), st.integers(min_value=-5, max_value=5)),
    ),
    min_size=1,
    max_size=40,
    unique_by=lambda r: (r[2], r[3]),
)


def python_pick(rows, newest):
    best = {}
    for key, rank, path, offset, value in rows:
        # NULL sorts first, as in Spark's ascending struct order.
        order = (rank is not None, rank if rank is not None else 0, path, offset)
        if key not in best or (order > best[key][0] if newest else order < best[key][0]):
            best[key] = (order, (key, rank, path, offset, value))
    return sorted(v for _, v in best.values())


@settings(max_examples=8, deadline=None, derandomize=True)
@given(rows_strategy)
def test_newest_and_first_per_key_match_python(spark, rows):
    from millrace.operators.latest import first_per_key, latest_per_key

    df = spark.createDataFrame(rows, "key string, rank int, path string, byte_offset int, value int")
    order = ["rank", "path", "byte_offset"]
    newest = sorted(tuple(r) for r in latest_per_key(df, ["key"], order).select(*df.columns).collect())
    first = sorted(tuple(r) for r in first_per_key(df, ["key"], order).select(*df.columns).collect())
    assert newest == python_pick(rows, newest=True)
    assert first == python_pick(rows, newest=False)


@settings(max_examples=6, deadline=None, derandomize=True)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "hot"]), st.sampled_from(["9", "10", "1", ""])), min_size=1, max_size=80))
def test_global_positions_match_a_python_sort(spark, pairs):
    from millrace.operators.ordering import with_global_position

    rows = [(k, t, f"/p{i % 4}", i) for i, (k, t) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "k string, t string, path string, byte_offset int")
    placed = with_global_position(df, ["k", "t"], tie_break=["path", "byte_offset"], partitions=3).collect()
    got = [(r.k, r.t, r.path, r.byte_offset) for r in sorted(placed, key=lambda r: r.place)]
    assert [r.place for r in sorted(placed, key=lambda r: r.place)] == list(range(1, len(rows) + 1))
    assert got == sorted(rows, key=lambda r: (r[0].encode(), r[1].encode(), r[2].encode(), r[3]))


@settings(max_examples=6, deadline=None, derandomize=True)
@given(st.sets(st.integers(min_value=0, max_value=60), min_size=1, max_size=40), st.sets(st.integers(min_value=0, max_value=60)))
def test_hot_day_streaks_match_a_python_scan(spark, hot, cool):
    import datetime as dt

    from millrace.operators import weather
    from tests.test_domains import weather_line
    from tests.test_text_and_records import lines_df

    start = dt.date(2020, 1, 1)
    days = {d: "45.0" for d in hot} | {d: "20.0" for d in cool - hot}
    lines = [weather_line((start + dt.timedelta(days=d)).strftime("%Y%m%d"), t, "5.0") for d, t in sorted(days.items())]
    (row,) = weather.hot_day_streaks(weather.current_readings(lines_df(spark, lines))).collect()
    best, best_start, run, run_start = 0, None, 0, None
    for d in range(0, 62):
        if d in hot:
            run, run_start = run + 1, run_start if run else d
            if run > best:
                best, best_start = run, run_start
        else:
            run = 0
    assert (row.longest, row.streak_start, row.hot_days) == (best, start + dt.timedelta(days=best_start), len(hot))


def python_date(text: str):
    import datetime as dt

    if not re.fullmatch(r"[0-9]{2}-[0-9]{2}-[0-9]{4}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%m-%d-%Y").date()
    except ValueError:
        return None


dates = st.lists(
    st.builds(
        lambda m, d, y, sep: f"{m:02d}{sep}{d:02d}{sep}{y:04d}",
        st.integers(min_value=0, max_value=13),
        st.integers(min_value=0, max_value=32),
        st.integers(min_value=1, max_value=2100),
        st.sampled_from(["-", "-", "-", "/"]),
    )
    | st.text(alphabet="0123456789-", max_size=11),
    min_size=1,
    max_size=60,
)


@settings(max_examples=8, deadline=None, derandomize=True)
@given(dates)
def test_strict_dates_match_python(spark, values):
    from millrace.functions import parse_date

    got = [r[0] for r in evaluate(spark, values, parse_date(F.col("v"), "MM-dd-yyyy"))]
    assert got == [python_date(v) for v in values]
