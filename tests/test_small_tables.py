"""Jobs over a folder of tiny tables, with results worked out by hand. All people and readings are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from millrace.plans import patients, records, sensors, transactions, weather, words


def reading(station: str, day: str, highest: str, lowest: str) -> str:
    return f"{station:<5} {day}".ljust(38) + f"{highest:>7} {lowest:>7}"


FIRST, SECOND = "/in/delivery=2020-01-05/x", "/in/delivery=2020-02-10/x"
TABLES = {
    "text_lines": {"/a": ["a b  a", "", "\t"], "/b": ["a c\tB"]},
    "customer_lines": {"/c": ["1,Ann,Lee,30,Pilot\r", "1,Abe,Lee,x,pilot", "2,Bob,Ray,41, Nurse ", "3,Cy,Poe,,", "s,line", "", "x4,Dee,Fox,5,Cook"]},
    "txn_lines": {
        FIRST: [
            "01,01-03-2020,1,010.00,Toys,Ball,Akron ,Ohio,cash",
            "02,01-04-2020,1,-02.50,Toys,Ball,AKRON,Ohio,credit\r",
            "03,01-05-2020,9,005.00,Food,Pie,Ames,Iowa,cash",
            "04,13-05-2020,2,005.00,Food,Pie,Ames,Iowa,cash",
            "05,01-05-2020,2,N/A,Food,Pie,Ames,Iowa,cash",
        ],
        SECOND: [
            "01,01-03-2020,1,012.00,Toys,Ball,Akron ,Ohio,cash",
            "03,01-05-2020,9,005.00,Food,Pie,Ames,Iowa,cash",
            "06,02-01-2020,1,001.00,Food,Pie,Akron,Ohio,cash",
        ],
    },
    "weather_lines": {
        FIRST: [
            reading("S1", "20200101", "41.0", "5.0"),
            reading("S1", "20200102", "-9999.0", "9.9"),
            reading("S1", "20200105", "40.0", "10.0"),
            reading("S2", "20200110", "-9999.0", "NaN"),
            reading("S3", "20200230", "1.0", "1.0"),
            "S4    20200101",
        ],
        SECOND: [reading("S1", "20200101", "39.0", "-9999.0"), reading("S1", "20200106", "1.0", "2.0")],
    },
    "sensor_lines": {"/s": ["a\t0\ton\t5\t-1\r", "a\t1000\ton\tx\t7\textra", "a\t86400000\toff\t+3\t", "a\t5\ton"]},
    "year_temps": {"/y": ["1950 +0021", "1950\t-5 ", "1951 x", "199x 7", "195"]},
    "kv_lines": {"/k": ["k 5", "K 6", "k 7", "m 1", "m bad"]},
    "patient_lines": {"/p": ["P1,Al,1980-01-01,555,a@x,123,M,flu,70\r", "P2,,1980-01-01,555,a@x"]},
}


def day(month: int, number: int) -> dt.date:
    return dt.date(2020, month, number)


def money(text: str) -> Decimal:
    return Decimal(text)


CASES = [
    (words.word_count_by_file, {("/a", "a", 2), ("/a", "b", 1), ("/b", "a", 1), ("/b", "c", 1), ("/b", "B", 1)}),
    (words.word_document_frequency, {("a", 2, 3), ("b", 1, 1), ("c", 1, 1), ("B", 1, 1)}),
    (
        transactions.customer_parse_validate,
        {
            ("/c", 0, "1", "Ann", "Lee", 30, "Pilot"), ("/c", 20, "1", "Abe", "Lee", None, "pilot"),
            ("/c", 38, "2", "Bob", "Ray", 41, " Nurse "), ("/c", 59, "3", "Cy", "Poe", None, ""),
        },
    ),
    (transactions.customer_category_totals, {("1", "Toys", 2, money("9.50")), ("1", "Food", 1, money("1")), ("9", "Food", 1, money("5"))}),
    (transactions.state_city_totals, {("Ohio", "akron", 3, money("10.50")), ("Iowa", "ames", 1, money("5"))}),
    (transactions.monthly_revenue, {(2020, 1, 3, money("14.50"), money("-2.50")), (2020, 2, 1, money("1"), money("0"))}),
    (transactions.top_customers_by_spend, {(1, "1", money("10.50"), 3), (2, "9", money("5"), 1)}),
    (transactions.unknown_customer_txns, {("03", "9", day(1, 5), money("5"))}),
    (transactions.customers_without_txns, {("3", "Cy"), ("s", "line"), ("x4", "Dee")}),
    (transactions.totals_by_profession, {("pilot", 1, 3, money("10.50")), (None, 1, 1, money("5"))}),
    (transactions.customer_activity_span, {("1", day(1, 3), day(2, 1), 29, 2, 3), ("9", day(1, 5), day(1, 5), 0, 1, 1)}),
    (transactions.txn_delivery_lag, {(lag, 1) for lag in (0, 1, 2, 9, 36, 38)}),
    (transactions.txn_corrections, {("01", 2, 2, money("10"), money("12"))}),
    (records.yearly_temperature_range, {("1950", 2, -5, 21), ("199x", 1, 7, 7)}),
    (records.kv_case_variants, {("k", 2, 3)}),
    (records.kv_top_keys, {(1, "k", 12), (2, "K", 6), (3, "m", 1)}),
    (sensors.sensor_status_summary, {("a", "on", 2, 5, 5), ("a", "off", 1, 3, 3)}),
    (sensors.sensor_daily_summary, {("a", dt.date(1970, 1, 1), 2, 5, 5, -1, 7), ("a", dt.date(1970, 1, 2), 1, 3, 3, None, None)}),
    (weather.hot_cold_day_counts, {("S1", 2020, 4, 0, 2), ("S2", 2020, 1, 0, 0)}),
    (weather.weather_missing_report, {("S1", day(1, 1), day(1, 6), 4, 2, 1, 1, 0), ("S2", day(1, 10), day(1, 10), 1, 0, 1, 1, 1)}),
    (weather.inconsistent_readings, {("S1", day(1, 6), 1.0, 2.0)}),
    (weather.first_reading_per_station, {("S1", day(1, 1), 41.0, 5.0, FIRST, 0), ("S2", day(1, 10), None, None, FIRST, 162)}),
    (weather.weather_correction_changes, {("S1", day(1, 1), 2, 2, 41.0, 5.0, 39.0, None)}),
    (weather.weather_station_coverage_by_month, {("S1", 2020, 1, 4, 31, 4 / 31), ("S2", 2020, 1, 1, 31, 1 / 31)}),
    (
        patients.patient_field_completeness,
        {
            *((name, 2, 2, 0, 0) for name in ("patient_id", "dob", "phone", "email")), ("name", 2, 1, 1, 0),
            *((name, 2, 1, 0, 1) for name in ("ssn", "gender", "disease", "weight")),
        },
    ),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("tables")
    for name, files in TABLES.items():
        rows = []
        for file, lines in files.items():
            offset = 0
            for line in lines:
                rows.append({"path": file, "byte_offset": offset, "line": line})
                offset += len(line.encode()) + 1
        pq.write_table(pa.Table.from_pylist(rows), f"{path}/{name}.parquet")
    return str(path)


@pytest.mark.parametrize(("job", "expected"), CASES, ids=[job.__name__ for job, _ in CASES])
def test_results_worked_out_by_hand(spark, folder, job, expected):
    rows = [tuple(row) for row in job(spark, folder).collect()]
    assert len(rows) == len(expected) and set(rows) == expected
