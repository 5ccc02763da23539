"""Reports over time and between files, on small hand-made lines."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import math
import random
from decimal import Decimal

import pytest

from millrace.operators import sales_history, sensors, transactions, words

DAY = 86_400_000


def lines(spark, rows):
    placed = [(path, i, text) for i, (path, text) in enumerate(rows)]
    return spark.createDataFrame(placed, "path string, byte_offset long, line string")


def sales(spark):
    """Invented transactions: a correction, a late sale, a repeat and a refund."""
    rows = [
        ("2020-01-31", "1,01-05-2020,ann,10.00,c,tea,x,y,cash"),
        ("2020-01-31", "2,01-06-2020,bob,5.00,c,tea,x,y,cash"),
        ("2020-01-31", "3,01-07-2020,ann,1.50,c,cup,x,y,cash"),
        ("2020-01-31", "3,01-07-2020,ann,1.50,c,cup,x,y,cash"),
        ("2020-03-02", "1,01-05-2020,ann,12.00,c,tea,x,y,cash"),
        ("2020-03-02", "4,03-01-2020,ann,-2.00,c,pot,x,y,cash"),
        ("2020-03-02", "5,03-01-2020,cid,7,c,cup,x,y,cash\r"),
        ("2020-03-02", "6,13-01-2020,cid,7,c,cup,x,y,cash"),
    ]
    return lines(spark, [(f"in/delivery={day}/f", text) for day, text in rows])


def month(number):
    return dt.date(2020, number, 1)


def test_cohorts_follow_customers_from_their_first_month(spark):
    found = sales_history.customer_cohorts(transactions.current_transactions(sales(spark))).collect()
    assert {tuple(r) for r in found} == {
        (month(1), 0, 2, 2, Decimal("18.50")),
        (month(1), 2, 2, 1, Decimal("-2.00")),
        (month(3), 0, 1, 1, Decimal("7.00")),
    }


def test_products_pair_up_by_customer(spark):
    found = sales_history.products_bought_together(transactions.current_transactions(sales(spark))).collect()
    assert {tuple(r) for r in found} == {
        ("cup", "pot", 1, 3 / 2),
        ("cup", "tea", 1, 3 / 4),
        ("pot", "tea", 1, 3 / 2),
    }


@pytest.mark.parametrize("block", [1, 3, 100])
def test_products_pair_up_in_baskets_of_any_size(spark, monkeypatch, block):
    monkeypatch.setattr(sales_history, "BLOCK", block)
    rng = random.Random(5)
    bought = [(f"c{rng.randrange(12)}", f"p{rng.randrange(9)}") for _ in range(60)]
    bought += [("all", f"p{i}") for i in range(9)] * 2 + [(None, "p1"), (None, "p2"), ("", ""), ("", "é"), ("none", None), ("c1", None), ("one", "p1")]
    baskets = collections.defaultdict(set)
    for customer, product in bought:
        baskets[customer] |= {product} - {None}
    sold = collections.Counter(p for basket in baskets.values() for p in basket)
    common = collections.Counter(pair for basket in baskets.values() for pair in itertools.combinations(sorted(basket), 2))
    found = sales_history.products_bought_together(spark.createDataFrame(bought, "cust_id string, product string"))
    # The parts of a basket are spread before they are paired, not one by one for each product.
    assert "REPARTITION" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(tuple(r) for r in found.collect()) == sorted(
        (a, b, n, n * len(baskets) / (sold[a] * sold[b])) for (a, b), n in common.items()
    )


def test_reports_show_what_was_known_at_each_month_end(spark):
    found = sales_history.revenue_as_reported(transactions.valid_transactions(sales(spark))).collect()
    assert {tuple(r) for r in found} == {
        (month(1), month(1), 3, Decimal("16.50")),
        (month(1), month(2), 3, Decimal("16.50")),
        (month(1), month(3), 3, Decimal("18.50")),
        (month(3), month(3), 2, Decimal("5.00")),
    }


def test_status_runs_go_on_over_midnight(spark):
    times = [(0, "on"), (10, "on"), (20, "off"), (30, "on"), (DAY + 5, "on"), (3 * DAY, "on"), (3 * DAY + 1, "off"), (4 * DAY, "")]
    rows = [("f", f"a\t{ms}\t{status}\t1\t2") for ms, status in times]
    rows += [("e", "a\t20\ton\t1\t2"), ("f", "b\tx\ton\t1\t2"), ("f", f"c\t{-(2**63)}\ton\t1\t2"), ("f", f"c\t{2**63 - 1}\ton\t1\t2")]
    found = sensors.status_durations(sensors.sensor_records(lines(spark, rows))).collect()
    assert {(r[0], r[1], r[2], int(r[3]), int(r[4])) for r in found} == {
        ("a", "on", 2, 20 + 3 * DAY + 1 - 30, 3 * DAY + 1 - 30),
        ("a", "off", 2, 10 + DAY - 1, DAY - 1),
        ("a", "", 1, 0, 0),
        ("c", "on", 1, 2**64 - 1, 2**64 - 1),
    }


def test_keywords_tell_files_apart(spark):
    rows = [("p", "the cat the cat"), ("p", "a sat"), ("q", "the dog"), ("r", "the cat"), ("s", " ")]
    found = words.file_keywords(lines(spark, rows), 3).orderBy("path", "place").collect()
    once, twice = round(math.log(3), 9), round(2 * math.log(3 / 2), 9)
    assert [tuple(r) for r in found] == [
        ("p", 1, "a", 1, 1, once),
        ("p", 2, "sat", 1, 1, once),
        ("p", 3, "cat", 2, 2, twice),
        ("q", 1, "dog", 1, 1, once),
        ("q", 2, "the", 1, 3, 0.0),
        ("r", 1, "cat", 1, 2, round(math.log(3 / 2), 9)),
        ("r", 2, "the", 1, 3, 0.0),
    ]


def test_keywords_are_scored_without_moving_common_words(spark):
    vocabulary = [f"w{i:04}" for i in range(2000)]
    rows = [(path, " ".join(vocabulary)) for path in "pqr"] + [("p", "w0007 w0007"), (None, "w0001 w0001"), ("s", None)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = words.file_keywords(lines(spark, rows), 2)
        got = {tuple(r) for r in found.collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # A missing path isn't a file of its own, but its words count.
    want = {(path, place, word, 1, 3, 0.0) for path in "pqr" for place, word in ((1, "w0000"), (2, "w0002"))}
    assert got == want | {(None, 1, "w0001", 2, 4, round(2 * math.log(3 / 4), 9))}
    ran = found._jdf.queryExecution().executedPlan().toString().split("\n+- == Initial Plan ==")[0]
    assert "hashpartitioning(path" in ran and "hashpartitioning(word" not in ran
