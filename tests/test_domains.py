"""Transactions, weather, sensors, patients and binary files on small built rows."""

from __future__ import annotations

import hashlib
import math
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from millrace.operators import images, patients, sensors, transactions, weather
from millrace.operators.ordering import with_global_position
from tests.test_text_and_records import as_dict, lines_df

# A made-up 16-byte key for the tests, not a real secret.
TEST_KEY = "0123456789abcdef"


def multi_file_lines(spark, files):
    """``files`` maps a path to its list of lines."""
    rows = []
    for path, texts in files.items():
        offset = 0
        for text in texts:
            rows.append((path, offset, text))
            offset += len(text.encode("utf-8")) + 1
    return spark.createDataFrame(rows, "path string, byte_offset bigint, line string")


# Transactions ----------------------------------------------------------------


def test_customer_totals_full_outer_without_multiplying(spark):
    customers = lines_df(spark, ["1,Ada,X,30,Clerk\r", "1,Bo,X,30,Clerk\r", "2,Ada,Y,40,Chef", "", "3"])
    txns = lines_df(spark, ["t1,01-01-2020,1,010.10", "t2,01-01-2020,1,000.20", "t3,01-01-2020,9,005.00", "t4,x,1,N/A"])
    got = {r.cust_id: (r.name, r.txn_count, r.total) for r in transactions.customer_totals(customers, txns).collect()}
    assert got == {
        "1": ("Ada", 2, Decimal("10.30")),
        "2": ("Ada", 0, Decimal("0.00")),
        "9": ("", 1, Decimal("5.00")),
    }


def test_transaction_validation_reasons(spark):
    good = "00000000000001,02-28-2020,4000000000001,040.33,Cat,Prod,City ,ST,credit"
    rows = [
        good,
        good.replace("02-28-2020", "02-30-2020"),
        good.replace("02-28-2020", "13-01-2020"),
        good.replace("040.33", "N/A"),
        good.replace("040.33", "1.234"),
        good.replace("040.33", "-12.5") + "\r",
        "00000000000002,02-28-2020,4000000000001,040.33,Cat,Prod",
        "0000000000000x,02-28-2020,4000000000001,040.33,Cat,Prod,City,ST,cash",
    ]
    parsed = transactions.parse_transactions(lines_df(spark, rows)).orderBy("byte_offset").collect()
    assert [r.reason is None for r in parsed] == [True, False, False, False, False, True, False, False]
    assert parsed[5].amount == Decimal("-12.50") and parsed[5].payment == "credit"
    assert parsed[0].city == "City "


def test_current_transaction_prefers_newest_delivery(spark):
    line = "00000000000001,01-01-2020,7,{amount},Cat,Prod,City,ST,cash"
    txns = multi_file_lines(
        spark,
        {
            "/txns/delivery=2020-01-05/txns-000.csv": [line.format(amount="010.00")],
            "/txns/delivery=2020-03-01/txns-000.csv": [line.format(amount="011.00")],
            "/txns/delivery=2020-02-01/txns-009.csv": [line.format(amount="012.00")],
        },
    )
    current = transactions.current_transactions(txns).collect()
    assert len(current) == 1 and current[0].amount == Decimal("11.00")


def test_payment_mix_shares_sum_to_one(spark, sf001):
    from millrace.plans import transactions as plans

    rows = plans.payment_method_mix(spark, sf001).collect()
    assert abs(sum(r.share for r in rows) - 1.0) < 1e-9
    assert all(r.payment == r.payment.strip().lower() for r in rows)


def test_approx_customers_per_state_within_five_percent(spark, sf001):
    from millrace.sources.tables import read_line_table

    valid = transactions.valid_transactions(read_line_table(spark, sf001, "txn_lines"))
    exact = {r.state: r.n for r in valid.groupBy("state").agg(F.countDistinct("cust_id").alias("n")).collect()}
    estimated = as_dict(transactions.approx_customers_per_state(valid), "state", "customers")
    assert estimated.keys() == exact.keys()
    for state, n in exact.items():
        assert abs(estimated[state] - n) <= 0.05 * n


# Weather ---------------------------------------------------------------------


def weather_line(date: str, t_max: str, t_min: str, station: str = "10000") -> str:
    line = [" "] * 216
    line[0:5] = station.rjust(5)
    line[6:14] = date
    line[38:45] = t_max.rjust(7)
    line[46:53] = t_min.rjust(7)
    return "".join(line)


CASES = [
    ("20200101", "40.0", "10.0"),
    ("20200102", "41.5", "9.5"),
    ("20200102", "43.0", "12.0"),
    ("20210115", "-9999.0", "-3.0"),
    ("20200201", "-5.0", "-9999.0"),
    ("20200301", "-9999.0", "-9999.0"),
    ("20200401", "n/a", "NaN"),
]


def test_hot_cold_days_thresholds_are_strict(spark):
    read = weather.readings(lines_df(spark, [weather_line(*c) for c in CASES]))
    got = {(r.label, r.date.strftime("%Y%m%d"), r.temp) for r in weather.hot_cold_days(read).collect()}
    assert got == {("Cold Day", "20200102", 9.5), ("Hot Day", "20200102", 43.0), ("Cold Day", "20210115", -3.0)}


def test_monthly_extremes_and_maximum_skip_missing(spark):
    read = weather.readings(lines_df(spark, [weather_line(*c) for c in CASES]))
    extremes = {r.month: (r.max_value, r.min_value) for r in weather.monthly_extremes(read).collect()}
    assert extremes == {"01": (43.0, -3.0), "02": (-5.0, None), "03": (None, None), "04": (None, None)}
    assert as_dict(weather.monthly_max(read), "month", "max_value") == {"01": 43.0, "02": -5.0}


def test_weather_rejects_short_lines_and_impossible_dates(spark):
    rows = [weather_line("20190631", "1.0", "0.0"), weather_line("20190630", "1.0", "0.0")[:50], ""]
    parsed = weather.parse_weather(lines_df(spark, rows)).orderBy("byte_offset").collect()
    assert [r.reason for r in parsed] == ["invalid date", "shorter than 53 characters", "shorter than 53 characters"]


def test_daily_upsert_later_delivery_wins_even_when_null(spark):
    lines = multi_file_lines(
        spark,
        {
            "/weather/delivery=2020-02-01/st10000.txt": [weather_line("20200105", "5.0", "1.0")],
            "/weather/delivery=2020-06-01/corrections-001.txt": [weather_line("20200105", "-9999.0", "2.0")],
            "/weather/delivery=2020-04-01/corrections-000.txt": [weather_line("20200105", "7.0", "3.0")],
        },
    )
    (row,) = weather.current_readings(lines).collect()
    assert (row.t_max, row.t_min) == (None, 2.0) and "corrections-001" in row.path


def test_hot_day_streaks_picks_earliest_longest_run(spark):
    dates = ["20200101", "20200102", "20200104", "20200105", "20200107"]
    rows = [weather_line(d, "45.0", "20.0") for d in dates] + [weather_line("20200103", "39.0", "20.0")]
    current = weather.current_readings(lines_df(spark, rows))
    (row,) = weather.hot_day_streaks(current).collect()
    assert (row.longest, row.streak_start.isoformat(), row.hot_days) == (2, "2020-01-01", 5)


def test_anomaly_flags_match_pandas(spark, sf001):
    from millrace.sources.tables import read_line_table

    current = weather.current_readings(read_line_table(spark, sf001, "weather_lines"))
    frame = current.where(F.col("t_max").isNotNull()).select("station", "date", "t_max").toPandas()
    frame["month"] = pd.to_datetime(frame["date"]).dt.month
    grouped = frame.groupby(["station", "month"])["t_max"]
    frame["mean"], frame["sd"] = grouped.transform("mean"), grouped.transform(lambda s: s.std(ddof=0))
    flagged = frame[(frame["sd"] > 0) & ((frame["t_max"] - frame["mean"]).abs() > 3 * frame["sd"])]
    got = {(r.station, r.date): r.z for r in weather.anomaly_flags(current).collect()}
    want = {(r.station, r.date): (r.t_max - r.mean) / r.sd for r in flagged.itertuples()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in got)


def test_monthly_quantiles_within_rank_bounds(spark, sf001):
    from millrace.sources.tables import read_line_table

    read = weather.readings(read_line_table(spark, sf001, "weather_lines"))
    values = read.where(F.col("t_max").isNotNull()).select(F.date_format("date", "MM").alias("m"), "t_max").toPandas()
    for row in weather.monthly_quantiles(read).collect():
        ordered = sorted(values[values.m == row.month]["t_max"])
        n = len(ordered)
        assert row.n == n
        for q, got in ((0.5, row.p50), (0.9, row.p90)):
            low = min(n, max(1, math.floor((q - 0.01) * n)))
            high = min(n, max(1, math.ceil((q + 0.01) * n)))
            assert ordered[low - 1] <= got <= ordered[high - 1]


def test_clusters_assign_every_station_once(spark):
    rows = []
    for station, base in (("11111", 30.0), ("22222", 31.0), ("33333", -5.0), ("44444", -6.0)):
        for month in range(1, 13):
            rows.append(weather_line(f"2020{month:02d}15", str(base + month), str(base - 10), station))
    current = weather.current_readings(lines_df(spark, rows))
    got = {r.station: r.cluster for r in weather.temperature_clusters(current, k=2).collect()}
    assert set(got) == {"11111", "22222", "33333", "44444"}
    assert got["11111"] == got["22222"] and got["33333"] == got["44444"] and got["11111"] != got["33333"]


# Sensors ---------------------------------------------------------------------


def test_sensor_filter_keeps_case_insensitive_untrimmed_type(spark):
    rows = ["a\t1\ton\t10\t11\r", "A\t2\ton\t12\t13\textra\r", "ab\t3\ton\t1\t1", " a\t4\ton\t1\t1", "b\t5\ton\t1\t1", "a\t6\ton\t7"]
    records = sensors.sensor_records(lines_df(spark, rows))
    got = sorted(tuple(r) for r in sensors.filter_sensor_type(records).collect())
    assert got == [("10", "11"), ("12", "13")]


def test_global_positions_compare_text_and_split_repeated_keys(spark):
    rows = [("a", "9"), ("a", "10")] + [("b", "1")] * 50 + [("c", "0")]
    df = spark.createDataFrame([(k, t, f"/p{i % 3}", i) for i, (k, t) in enumerate(rows)], "k string, t string, path string, byte_offset bigint")
    placed = with_global_position(df, ["k", "t"], tie_break=["path", "byte_offset"], partitions=4).collect()
    ordered = [(r.k, r.t) for r in sorted(placed, key=lambda r: r.place)]
    assert [r.place for r in sorted(placed, key=lambda r: r.place)] == list(range(1, len(rows) + 1))
    assert ordered[:2] == [("a", "10"), ("a", "9")] and ordered[-1] == ("c", "0")


def test_latest_status_uses_numeric_time(spark):
    rows = ["t\t9\toff\t1\t1", "t\t10\ton\t1\t1", "t\tx\tfault\t1\t1", "u\t5\t\t1\t1"]
    got = {r.sensor_type: r.status for r in sensors.latest_status(sensors.sensor_records(lines_df(spark, rows))).collect()}
    assert got == {"t": "on", "u": ""}


# Patients --------------------------------------------------------------------


def test_known_ciphertexts_and_no_line_breaks(spark):
    # Made-up patient values for the test; the key is the published test key.
    df = spark.createDataFrame([("Ada",), ("",), (None,), ("x" * 48,)], "v string")
    got = [r.e for r in df.select(patients.encrypt_field(F.col("v"), TEST_KEY).alias("e")).collect()]
    assert got[:3] == ["a64sDwL5SljU6Q2IgADGag==", "N3Ii4GGpJMWRzZwn6hY+1A==", None]
    assert "\n" not in got[3] and "\r" not in got[3]


def test_empty_field_does_not_shift_encryption(spark):
    # Made-up patient line for the test.
    line = "P000000000001,Ada Test,1990-01-01,,ada@example.test,000-00-0000,F,Flu,60"
    split = patients.split_patients(lines_df(spark, [line, "P2,only,six,fields,here,x"]))
    rows = patients.deidentify(split, TEST_KEY).orderBy("byte_offset").collect()
    assert rows[0].phone == "N3Ii4GGpJMWRzZwn6hY+1A==" and rows[0].gender == "F" and rows[0].weight == "60"
    assert rows[0].disease != "Flu" and rows[1].disease is None and rows[1].gender is None
    back = patients.reidentify(patients.deidentify(split, TEST_KEY), TEST_KEY).orderBy("byte_offset").collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in split.orderBy("byte_offset").collect()]


def test_disease_counts_equal_plaintext_counts(spark, sf001):
    from millrace.sources.tables import read_line_table

    split = patients.split_patients(read_line_table(spark, sf001, "patient_lines"))
    plain = sorted(
        (r.lines, r.patients)
        for r in split.where(F.col("disease").isNotNull())
        .groupBy("disease")
        .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("patient_id").alias("patients"))
        .collect()
    )
    hidden = sorted((r.lines, r.patients) for r in patients.disease_counts(split, TEST_KEY).collect())
    assert plain == hidden


def test_wrong_key_length_is_rejected():
    with pytest.raises(ValueError):
        patients.encrypt_field(F.col("v"), "short")


# Binary files ----------------------------------------------------------------


def binary_files(spark):
    rows = [("a", b"abc"), ("b", b"abc"), ("c", b"abc\x00"), ("e", b"")]
    return spark.createDataFrame(rows, "path string, content binary")


def test_unique_contents_keep_smallest_path(spark):
    got = {r.path: r.digest for r in images.unique_contents(binary_files(spark)).collect()}
    assert got == {
        "a": "900150983cd24fb0d6963f7d28e17f72",
        "c": "147a664a2ca9410911e61986d3f0d52a",
        "e": "d41d8cd98f00b204e9800998ecf8427e",
    }


def test_duplicate_groups_and_index(spark):
    groups = {r.path: (r.survivor, r.copies) for r in images.duplicate_groups(binary_files(spark)).collect()}
    assert groups == {"a": ("a", 2), "b": ("a", 2)}
    index = {r.path: (r.length, r.digest) for r in images.digest_index(binary_files(spark)).collect()}
    assert index["c"] == (4, hashlib.md5(b"abc\x00").hexdigest()) and index["e"][0] == 0


def test_station_summaries_match_pandas(spark, sf001):
    from millrace.sources.tables import read_line_table

    current = weather.current_readings(read_line_table(spark, sf001, "weather_lines"))
    frame = current.toPandas()
    frame["year"] = pd.to_datetime(frame["date"]).dt.year
    frame["month"] = pd.to_datetime(frame["date"]).dt.month
    monthly = frame.groupby(["station", "year", "month"]).agg(
        days=("date", "size"), max_t_max=("t_max", "max"), min_t_min=("t_min", "min"), mean_t_max=("t_max", "mean")
    )
    got = {(r.station, r.year, r.month): r for r in weather.station_monthly_extremes(current).collect()}
    assert set(got) == set(monthly.index)
    for key, want in monthly.iterrows():
        row = got[key]
        assert row.days == want.days
        for name in ("max_t_max", "min_t_min", "mean_t_max"):
            a, b = getattr(row, name), want[name]
            assert (a is None and pd.isna(b)) or abs(a - b) < 1e-9
    yearly = frame.groupby(["station", "year"]).agg(
        days=("date", "size"),
        missing_max=("t_max", lambda s: int(s.isna().sum())),
        missing_min=("t_min", lambda s: int(s.isna().sum())),
        mean_t_min=("t_min", "mean"),
    )
    got = {(r.station, r.year): r for r in weather.station_yearly_summary(current).collect()}
    for key, want in yearly.iterrows():
        row = got[key]
        assert (row.days, row.missing_max, row.missing_min) == (want.days, want.missing_max, want.missing_min)
        assert abs(row.mean_t_min - want.mean_t_min) < 1e-9


def test_null_lines_are_rejected_by_every_parser(spark):
    rows = spark.createDataFrame([("/x", 0, None)], "path string, byte_offset bigint, line string")
    assert transactions.parse_transactions(rows).first().reason == "missing line"
    assert transactions.parse_customers(rows).first().reason == "missing line"
    assert weather.parse_weather(rows).first().reason == "missing line"
    assert sensors.parse_sensor_lines(rows).first().reason == "missing line"
    assert patients.check_patient_layout(rows).first().reason == "missing line"


def test_heavy_key_split_join_equals_plain_join(spark):
    from millrace.operators.skew import join_splitting_heavy_keys

    # One key holds a third of the rows.
    rows = spark.createDataFrame([(i, "hot" if i % 3 == 0 else f"k{i % 50}") for i in range(3000)], "id int, k string")
    per_key = rows.groupBy("k").agg(F.count(F.lit(1)).alias("w"), F.min("id").alias("first"))
    split = join_splitting_heavy_keys(rows, per_key, "k", "w", share=0.05)
    plain = rows.join(per_key, "k")
    assert sorted(map(tuple, split.select(*plain.columns).collect())) == sorted(map(tuple, plain.collect()))
    plan = split._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_duplicate_groups_with_one_heavy_group(spark):
    rows = [(f"p{i:04d}", b"same") for i in range(300)] + [(f"q{i:04d}", bytes([i % 7])) for i in range(600)]
    files = spark.createDataFrame(rows, "path string, content binary")
    got = images.duplicate_groups(files, heavy_share=0.1).collect()
    heavy = [r for r in got if r.survivor == "p0000"]
    assert len(heavy) == 300 and all(r.copies == 300 for r in heavy)
    assert len(got) == 900 and {r.copies for r in got if r.survivor != "p0000"} <= {85, 86}


def test_operators_accept_empty_input(spark):
    from millrace.operators import lookup, records, words

    empty_lines = spark.createDataFrame([], "path string, byte_offset bigint, line string")
    empty_files = spark.createDataFrame([], "path string, content binary")
    assert words.word_count(empty_lines).count() == 0
    assert words.top_words(empty_lines).count() == 0
    assert words.approx_top_words(empty_lines).count() == 0
    assert words.approx_distinct_words(empty_lines).first()[0] == 0.0
    assert words.file_line_stats(empty_lines).count() == 0
    assert transactions.customer_totals(empty_lines, empty_lines).count() == 0
    assert transactions.payment_method_mix(transactions.current_transactions(empty_lines)).count() == 0
    assert records.key_value_sums(records.parse_key_values(empty_lines)).count() == 0
    current = weather.current_readings(empty_lines)
    assert weather.monthly_extremes(weather.readings(empty_lines)).count() == 0
    assert weather.hot_day_streaks(current).count() == 0
    assert weather.anomaly_flags(current).count() == 0
    assert weather.temperature_clusters(current).count() == 0
    records_df = sensors.sensor_records(empty_lines)
    assert with_global_position(records_df, list(sensors.RECORD_FIELDS)).count() == 0
    assert images.unique_contents(empty_files).count() == 0
    assert images.duplicate_groups(empty_files).count() == 0
    assert lookup.unmatched_codes(empty_lines, empty_lines).count() == 0


def test_customer_totals_round_only_the_exact_sum(spark):
    amounts = {"a": ["1.005", "2.50", "0.0004"], "b": ["-0.005"], "c": ["0.001"] * 5, "d": ["0.00499999999999999999"], "e": ["x", ""]}
    txns = lines_df(spark, [f"1,,{who},{amount}\r" for who, texts in amounts.items() for amount in texts])
    names = lines_df(spark, ["e,Eve"])
    got = {r.cust_id: (r.txn_count, str(r.total)) for r in transactions.customer_totals(names, txns).collect()}
    assert got == {"a": (3, "3.51"), "b": (1, "-0.01"), "c": (5, "0.01"), "d": (1, "0.00"), "e": (0, "0.00")}


def test_customer_totals_conserve_money(spark, sf001):
    from millrace.sources.tables import read_line_table

    customers = read_line_table(spark, sf001, "customer_lines").select("line")
    txns = read_line_table(spark, sf001, "txn_lines").select("line")
    totals = transactions.customer_totals(customers, txns).agg(F.sum("total"), F.sum("txn_count")).first()
    lines = transactions.counted_transactions(txns).agg(F.sum("amount"), F.count(F.lit(1))).first()
    assert totals[0] == lines[0] and totals[1] == lines[1]


def test_newest_versions_do_not_depend_on_partitioning(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/txn_lines.parquet").select("path", "byte_offset", "line")
    one = sorted(map(tuple, transactions.current_transactions(raw.coalesce(1)).collect()))
    many = sorted(map(tuple, transactions.current_transactions(raw.repartition(11, "line")).collect()))
    assert one == many
