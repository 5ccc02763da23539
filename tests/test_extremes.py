"""Far-off times, missing readings, heavy keys and half-written stream batches."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from millrace.operators import records, sensors, transactions, weather
from millrace.operators.skew import join_splitting_heavy_keys
from millrace.plans import words as word_plans
from millrace.streaming import jobs as streams
from millrace.streaming.incremental import BATCH_COLUMN, compact, current_rows, run_until_caught_up, start_update_log

LEAST, MOST = -(2**63), 2**63 - 1
NANOSECONDS = 1_700_000_000_000_000_000


def lines(spark, texts):
    rows = [("f", i, text) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "path string, byte_offset long, line string")


def test_event_reports_take_every_64_bit_time(spark):
    texts = [f"a,{LEAST}", f"a,{MOST}", f"b,{NANOSECONDS}", "b,1575158400000", "b,-1"]
    events = records.parse_timed_events(lines(spark, texts))
    months = {(r.year, r.month): r.events for r in records.monthly_event_counts(events).collect()}
    assert months[(2019, 12)] == 1 and months[(1969, 12)] == 1 and sum(months.values()) == 5
    assert (292278994, 8) in months and (-292275055, 5) in months
    counters = {r[0]: r[1] for r in records.weighted_month_counters(events).collect()}
    assert counters["DEC"] == 20
    labels = {r.label: r for r in records.event_label_counts(events).collect()}
    assert labels["a"].events == 2 and labels["a"].first_ts is None and labels["b"].first_ts is not None


def test_sensor_reports_take_every_64_bit_time(spark):
    texts = [f"a\t{time}\ton\t1\t2" for time in (LEAST, MOST, NANOSECONDS, 0)]
    read = sensors.sensor_records(lines(spark, texts))
    assert sum(r.records for r in sensors.daily_summary(read).collect()) >= 1
    assert sensors.latest_status(read).first().ts is None


def test_stations_without_minimum_readings_get_a_cluster(spark):
    rows = [(s, f"2020-0{m}-01", 10.0 * i + m, None if s == "b" else 1.0 * m) for i, s in enumerate("abc") for m in (1, 2)]
    current = spark.createDataFrame([*rows, ("d", "2020-01-01", None, None)], "station string, date string, t_max double, t_min double")
    found = weather.temperature_clusters(current.withColumn("date", F.to_date("date")), k=2).collect()
    assert sorted(r.station for r in found) == ["a", "b", "c", "d"]


def test_rows_of_heavy_keys_are_not_shuffled(spark):
    rows = spark.createDataFrame([("hot", i) for i in range(90)] + [(f"k{i}", i) for i in range(10)], "key string, v int")
    facts = rows.groupBy("key").count()
    joined = join_splitting_heavy_keys(rows, facts, "key", "count", 0.5)
    assert joined.count() == 100 and joined.where("key = 'hot'").select("count").distinct().first()[0] == 90
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan


def test_long_keys_are_broadcast_only_with_many_rows(spark):
    rows = spark.createDataFrame([(letter * 1000, i) for letter in "abc" for i in range(6)] + [(None, 1)], "key string, v int")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for share, broadcast in ((0.1, False), (0.01, True)):
            joined = join_splitting_heavy_keys(rows, rows.groupBy("key").count(), "key", "count", share)
            assert sorted(r.v for r in joined.where("count = 6").collect()) == sorted([*range(6)] * 3)
            assert len(joined.collect()) == 18
            ran = joined._jdf.queryExecution().executedPlan().toString().split("\n+- == Initial Plan ==")[0]
            assert ("BroadcastHashJoin" in ran) == broadcast
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_word_count_reads_one_column_and_shuffles_once(spark, tiny):
    plan = word_plans.word_count(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "ReadSchema: struct<line:string>" in plan


def test_compaction_leaves_a_half_written_batch_alone(spark, scratch):
    source, sink, checkpoint = (os.path.join(scratch, name) for name in ("in", "out", "chk"))
    os.makedirs(source)
    spark.createDataFrame([("f", 0, "a a b")], "path string, byte_offset long, line string").write.mode("append").parquet(source)
    run_until_caught_up(start_update_log(streams.word_count_updates(streams.line_stream(spark, source)), sink, checkpoint))

    def write(word, n):  # what a running batch has written so far
        rows = spark.createDataFrame([(word, n, 7)], f"{streams.WORD_COUNT_SCHEMA}, {BATCH_COLUMN} bigint")
        rows.write.mode("append").partitionBy(BATCH_COLUMN).parquet(sink)

    write("b", 5)
    assert compact(spark, sink, checkpoint, streams.WORD_COUNT_SCHEMA, ["word"]) < 7
    write("c", 7)
    assert sorted(map(tuple, current_rows(spark, sink, streams.WORD_COUNT_SCHEMA, ["word"]).collect())) == [("a", 2), ("b", 5), ("c", 7)]


def test_an_empty_customer_id_counts_as_one(spark):
    rows = spark.createDataFrame([("Ohio", ""), ("Utah", "1"), ("Utah", "")], "state string, cust_id string")
    found = {r.state: round(r.customers) for r in transactions.approx_customers_per_state(rows).collect()}
    assert found == {"Ohio": 1, "Utah": 2}
