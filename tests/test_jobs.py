"""Jobs with side effects: text sinks, quarantine, upserts, containers, streams and plan shapes."""

from __future__ import annotations

import glob
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from millrace.operators import lookup, patients, sensors, words
from millrace.plans import images as image_plans
from millrace.plans import patients as patient_plans
from millrace.plans import records as record_plans
from millrace.plans import sensors as sensor_plans
from millrace.plans import transactions as txn_plans
from millrace.plans import weather as weather_plans
from millrace.plans import words as word_plans
from millrace.plans.upsert import completed_versions, merge_in_place, read_current
from millrace.sources.container import read_container, write_container
from millrace.sources.files import read_binary_files, read_binary_manifest, read_lines
from millrace.sources.sinks import write_routed, write_text
from millrace.streaming import jobs as streams
from millrace.streaming.incremental import current_rows, run_until_caught_up, start_update_log
from tests.test_domains import weather_line
from tests.test_text_and_records import lines_df


def read_text_output(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8", newline="") as handle:
            text = handle.read()
        # Tokens may hold vertical tabs or U+2028, so split at LF only.
        out.append(text.split("\n")[:-1] if text else [])
    return out


def test_write_text_keeps_null_fields_in_place(spark, scratch):
    df = spark.createDataFrame([("a", None, 1), ("b", "x", None)], "k string, v string, n int")
    write_text(df.coalesce(1), os.path.join(scratch, "out"), ["k", "v", "n"])
    assert sorted(sum(read_text_output(os.path.join(scratch, "out")), [])) == ["a\t\t1", "b\tx\t"]
    with pytest.raises(Exception):
        write_text(df, os.path.join(scratch, "out"), ["k"])


def test_routed_word_count_writes_one_sorted_file_per_bucket(spark, scratch):
    counts = words.word_count_by_initial(lines_df(spark, ["b a 7 é Z 1 #x a"]))
    out = os.path.join(scratch, "routed")
    write_routed(counts, out, "bucket", 3, ["word", "n"], ["word"])
    files = read_text_output(out)
    assert files == [["Z\t1", "a\t2", "b\t1"], ["1\t1", "7\t1"], ["#x\t1", "é\t1"]]


def test_word_count_job_refuses_to_overwrite(spark, tiny, scratch):
    out = os.path.join(scratch, "wc")
    word_plans.write_word_count(spark, tiny, out)
    lines = sum(read_text_output(out), [])
    assert len(lines) == word_plans.word_count(spark, tiny).count()
    with pytest.raises(Exception):
        word_plans.write_word_count(spark, tiny, out)


def test_validation_counts_and_quarantine(spark, tiny, scratch):
    counts = txn_plans.write_txn_validation(spark, tiny, os.path.join(scratch, "t"), os.path.join(scratch, "q"))
    table = spark.read.parquet(os.path.join(scratch, "t"))
    quarantine = spark.read.parquet(os.path.join(scratch, "q"))
    total = spark.read.parquet(f"{tiny}/txn_lines.parquet").count()
    assert counts["accepted"] == table.count() and counts["rejected"] == quarantine.count()
    assert counts["accepted"] + counts["rejected"] == total
    assert quarantine.where(F.col("reason").isNull()).count() == 0


def test_patient_quarantine_holds_no_content(spark, tiny, scratch):
    counts = patient_plans.write_patient_validation(spark, tiny, os.path.join(scratch, "t"), os.path.join(scratch, "q"))
    quarantine = spark.read.parquet(os.path.join(scratch, "q"))
    assert quarantine.columns == ["path", "byte_offset", "reason"] and counts["rejected"] == quarantine.count()


def test_counters_are_reported_as_metrics(spark, tiny, scratch):
    metrics = record_plans.write_weighted_month_counters(spark, tiny, os.path.join(scratch, "c"))
    result = {r.counter: r.value for r in record_plans.weighted_month_counters(spark, tiny).collect()}
    assert metrics == result


def test_upsert_rerun_leaves_table_unchanged(spark, tiny, scratch):
    table = os.path.join(scratch, "daily")
    first = sorted(tuple(r) for r in weather_plans.upsert_daily_readings(spark, tiny, table).collect())
    second = sorted(tuple(r) for r in weather_plans.upsert_daily_readings(spark, tiny, table).collect())
    assert first == second and completed_versions(spark, table) == [1, 2]
    assert sorted(tuple(r) for r in read_current(spark, table).collect()) == first


def test_transaction_upsert_is_idempotent(spark, tiny, scratch):
    table = os.path.join(scratch, "txns")
    first = txn_plans.upsert_transactions(spark, tiny, table).count()
    assert txn_plans.upsert_transactions(spark, tiny, table).count() == first
    assert first == txn_plans.txn_dedup(spark, tiny).count()


@pytest.mark.parametrize("upsert", [txn_plans.upsert_transactions, weather_plans.upsert_daily_readings])
def test_upsert_in_place_leaves_one_plain_table(spark, tiny, scratch, upsert):
    table = os.path.join(scratch, "table")
    first = sorted(tuple(r) for r in upsert(spark, tiny, table, mode="overwrite").collect())
    files = {name: os.stat(name).st_mtime_ns for name in glob.glob(f"{table}/*/*")}
    again = upsert(spark, tiny, table, mode="overwrite")
    assert sorted(tuple(r) for r in again.collect()) == first
    assert files == {name: os.stat(name).st_mtime_ns for name in glob.glob(f"{table}/*/*")}
    assert spark.read.parquet(table).count() == len(first) > 0


def test_merge_in_place_replaces_only_changed_buckets(spark, scratch):
    table = os.path.join(scratch, "table")

    def merge(*rows):
        new = spark.createDataFrame([(k, v, f"/delivery=2024-01-{d:02}/f", 0) for k, v, d in rows], "k int, v string, path string, byte_offset long")
        return {r.k: r.v for r in merge_in_place(spark, new, table, ["k"], buckets=8).collect()}

    start = {k: "old" for k in range(100)}
    assert merge(*[(k, "old", 5) for k in start]) == start
    files = set(glob.glob(f"{table}/*/*.parquet"))
    assert merge((7, "new", 6), (7, "older", 4)) == start | {7: "new"}
    kept = files & set(glob.glob(f"{table}/*/*.parquet"))
    assert {os.path.dirname(f) for f in files - kept} == {os.path.dirname(f) for f in set(glob.glob(f"{table}/*/*.parquet")) - kept}
    assert len({os.path.dirname(f) for f in files - kept}) == 1
    assert merge((7, "late", 5), (200, "added", 1)) == start | {7: "new", 200: "added"}
    plain = os.path.join(scratch, "plain")
    spark.range(1).write.parquet(plain)
    with pytest.raises(ValueError):
        merge_in_place(spark, spark.read.parquet(table), plain, ["k"])


@pytest.mark.parametrize("fmt", ["parquet", "sequencefile"])
def test_container_round_trip_is_byte_exact(spark, scratch, fmt):
    rows = [("a b.PNG", b"\x89PNG\x00\x01"), ("empty", b""), ("big", bytes(range(256)) * 100)]
    files = spark.createDataFrame(rows, "path string, content binary")
    out = os.path.join(scratch, f"packed-{fmt}")
    write_container(files, out, fmt=fmt)
    back = {r.path: bytes(r.content) for r in read_container(spark, out, fmt=fmt).collect()}
    assert back == dict(rows)


def test_pack_image_files_reads_back_every_file(spark, tiny):
    packed = image_plans.pack_image_files(spark, tiny)
    source = spark.read.parquet(f"{tiny}/image_files.parquet").select("path", "content")
    assert packed.exceptAll(source).count() == 0 and source.exceptAll(packed).count() == 0


def test_binary_manifest_and_folder_readers(spark, scratch):
    folder = os.path.join(scratch, "files")
    os.makedirs(folder)
    for name, data in (("x.bin", b"abc"), ("y.bin", b"")):
        with open(os.path.join(folder, name), "wb") as handle:
            handle.write(data)
    manifest = spark.createDataFrame([(os.path.join(folder, "x.bin"),), (os.path.join(folder, "y.bin"),)], "path string")
    got = {os.path.basename(r.path): bytes(r.content) for r in read_binary_manifest(manifest).collect()}
    assert got == {"x.bin": b"abc", "y.bin": b""}
    assert read_binary_files(spark, folder).where(F.col("length") == 3).count() == 1
    missing = spark.createDataFrame([(os.path.join(folder, "nope.bin"),)], "path string")
    with pytest.raises(Exception):
        read_binary_manifest(missing).collect()


def test_read_lines_keeps_blank_lines_and_drops_crlf(spark, scratch):
    path = os.path.join(scratch, "t.txt")
    with open(path, "wb") as handle:
        handle.write(b"a b\r\n\r\nc\n")
    assert [r.line for r in read_lines(spark, path).collect()] == ["a b", "", "c"]


# Streaming -------------------------------------------------------------------


def write_line_files(folder, batches):
    os.makedirs(folder, exist_ok=True)
    for name, texts in batches.items():
        offsets, offset = [], 0
        for text in texts:
            offsets.append(offset)
            offset += len(text.encode("utf-8")) + 1
        table = pa.table({"path": [f"/{name}"] * len(texts), "byte_offset": offsets, "line": texts})
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def test_streaming_word_count_survives_restart(spark, scratch):
    source, sink, checkpoint = (os.path.join(scratch, n) for n in ("in", "out", "chk"))
    write_line_files(source, {"f1": ["a b a", ""], "f2": ["b c"]})
    run_until_caught_up(start_update_log(streams.word_count_updates(streams.line_stream(spark, source, 1)), sink, checkpoint))
    write_line_files(source, {"f3": ["a d", "\x0bz"], "f4": ["c c"]})
    run_until_caught_up(start_update_log(streams.word_count_updates(streams.line_stream(spark, source, 1)), sink, checkpoint))
    got = {r.word: r.n for r in current_rows(spark, sink, streams.WORD_COUNT_SCHEMA, ["word"]).collect()}
    batch = {r.word: r.n for r in words.word_count(spark.read.parquet(source)).collect()}
    assert got == batch == {"a": 3, "b": 2, "c": 3, "d": 1, "\x0bz": 1}


def test_streaming_upsert_ignores_late_older_delivery(spark, scratch):
    source, sink, checkpoint = (os.path.join(scratch, n) for n in ("in", "out", "chk"))
    newer = weather_line("20200105", "9.0", "1.0")
    older = weather_line("20200105", "5.0", "0.0")
    os.makedirs(source)
    table = pa.table({"path": ["/weather/delivery=2020-03-01/st10000.txt"], "byte_offset": [0], "line": [newer]})
    pq.write_table(table, os.path.join(source, "a.parquet"))
    run_until_caught_up(start_update_log(streams.daily_reading_updates(streams.line_stream(spark, source)), sink, checkpoint))
    table = pa.table({"path": ["/weather/delivery=2020-02-01/st10000.txt"], "byte_offset": [0], "line": [older]})
    pq.write_table(table, os.path.join(source, "b.parquet"))
    run_until_caught_up(start_update_log(streams.daily_reading_updates(streams.line_stream(spark, source)), sink, checkpoint))
    (row,) = current_rows(spark, sink, streams.DAILY_READING_SCHEMA, ["station", "date"]).collect()
    assert row.t_max == 9.0 and "2020-03-01" in row.path


def test_streaming_queries_equal_batch_results(spark, tiny):
    pairs = [
        (streams.streaming_word_count, word_plans.word_count),
        (streams.streaming_customer_totals, txn_plans.customer_totals),
        (streams.streaming_weighted_counters, record_plans.weighted_month_counters),
        (streams.streaming_monthly_extremes, weather_plans.monthly_temperature_extremes),
        (streams.streaming_weather_upsert, weather_plans.weather_daily_upsert),
        (streams.streaming_image_dedup, image_plans.image_duplicates),
        (streams.streaming_sensor_filter, sensor_plans.sensor_type_filter),
    ]
    for streamed, batch in pairs:
        want = batch(spark, tiny)
        got = streamed(spark, tiny).select(*want.columns)
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr), streamed.__name__


# Plan shapes -----------------------------------------------------------------


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_join_broadcasts_a_lookup_measured_small(spark):
    codes = lines_df(spark, ["n\tNorth"], path="/lookup/a.tsv")
    facts = lines_df(spark, ["n\t5"], path="/facts/b.tsv")
    joined = lookup.lookup_join(facts, codes)
    joined.collect()  # Spark settles the join once it has measured both sides
    assert "BroadcastHashJoin" in plan_text(joined)


def test_map_only_jobs_do_not_shuffle(spark, tiny):
    lines = spark.read.parquet(f"{tiny}/sensor_lines.parquet")
    assert "Exchange" not in plan_text(sensors.filter_sensor_type(sensors.sensor_records(lines)))
    split = patients.split_patients(spark.read.parquet(f"{tiny}/patient_lines.parquet"))
    # A made-up key for the test.
    assert "Exchange" not in plan_text(patients.deidentify(split, "0123456789abcdef"))


def test_word_count_aggregates_before_the_shuffle(spark, tiny):
    plan = plan_text(words.word_count(spark.read.parquet(f"{tiny}/text_lines.parquet")))
    assert "partial_count" in plan and "PythonUDF" not in plan and "ArrowEval" not in plan


def test_scans_read_only_needed_columns(spark, tiny):
    df = word_plans.word_count(spark, tiny)
    scan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<path:string,byte_offset:bigint,line:string>" in scan or "struct<line:string>" in scan


def test_customer_totals_output_is_replaced_on_request(spark, tiny, scratch):
    out = os.path.join(scratch, "totals")
    txn_plans.write_customer_totals(spark, tiny, out)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        txn_plans.write_customer_totals(spark, tiny, out)
    txn_plans.write_customer_totals(spark, tiny, out, mode="overwrite")
    lines = sum(read_text_output(out), [])
    assert len(spark.read.text(out).collect()) == len(lines)
    assert len(lines) == txn_plans.customer_totals(spark, tiny).count()
    assert all(len(line.split("\t")) == 3 and len(line.split("\t")[2].split(".")[1]) == 6 for line in lines)


# Raw-file readers --------------------------------------------------------------


def write_text_file(folder, name, data: bytes) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "wb") as handle:
        handle.write(data)
    return path


def test_read_key_value_cuts_at_first_separator(spark, scratch):
    from millrace.sources.readers import read_key_value

    path = write_text_file(scratch, "kv.txt", b"x 4\nx  -1\nlonely\n\n")
    got = [(r.key, r.value) for r in read_key_value(spark, path).collect()]
    assert got == [("x", "4"), ("x", " -1"), ("lonely", ""), ("", "")]


def test_read_delimited_on_bad_modes(spark, scratch):
    from millrace.sources.readers import read_delimited

    path = write_text_file(scratch, "c.csv", b"1,Ada,30\r\n2,Bo,\r\n3,Cy,old\r\n4\r\n5,Di,40,extra\n")
    schema = "id long, name string, age int"
    kept = read_delimited(spark, path, schema, on_bad="drop").orderBy("id").collect()
    assert [(r.id, r.name, r.age) for r in kept] == [(1, "Ada", 30), (2, "Bo", None), (5, "Di", 40)]
    flagged = read_delimited(spark, path, schema, on_bad="keep").where(F.col("_bad").isNotNull()).count()
    assert flagged == 2
    with pytest.raises(Exception):
        read_delimited(spark, path, schema, on_bad="fail").collect()


def test_read_fixed_width_weather_layout(spark, scratch):
    from millrace.sources.readers import DAILY_WEATHER_LAYOUT, read_fixed_width

    text = "\n".join([weather_line("20200102", "41.5", "-9999.0"), weather_line("20200230", "1.0", "1.0"), "short"]) + "\n"
    path = write_text_file(scratch, "w.txt", text.encode())
    rows = read_fixed_width(spark, path, DAILY_WEATHER_LAYOUT, null_values=("-9999.0",), on_bad="drop").collect()
    assert [(r.station, r.date.isoformat(), r.t_max, r.t_min) for r in rows] == [("10000", "2020-01-02", 41.5, None)]


def test_read_sensor_records_builds_key_and_value(spark, scratch):
    from millrace.sources.readers import read_sensor_records

    path = write_text_file(scratch, "s.tsv", b"a\t10\ton\t22\t23\r\nb\t9\toff\r\n")
    (row,) = read_sensor_records(spark, path).collect()
    assert tuple(row.key) == ("a", "10", "on") and tuple(row.value) == ("22", "23")


def test_lookup_join_can_fail_on_missing_code(spark):
    codes = lines_df(spark, ["n\tNorth"], path="/lookup/a.tsv")
    facts = lines_df(spark, ["n\t5", "N\t5"], path="/facts/b.tsv")
    with pytest.raises(Exception):
        lookup.lookup_join(facts, codes, on_missing="error").collect()
    assert lookup.lookup_join(facts.limit(1), codes, on_missing="error").count() == 1


def test_drop_unparsable_and_sort_by_key(spark):
    from millrace.operators.records import drop_unparsable, rekey, sort_by_key

    df = spark.createDataFrame([("b", "10"), ("a", "x"), ("c", "9"), ("a", "-2")], "k string, v string")
    kept = drop_unparsable(df, "v", "int")
    assert sorted(tuple(r) for r in kept.collect()) == [("a", -2), ("b", 10), ("c", 9)]
    assert [tuple(r) for r in sort_by_key(df, ["v"]).collect()][:2] == [("a", "-2"), ("b", "10")]
    assert tuple(rekey(spark.createDataFrame([("3", "monday")], "n string, day string"), "day", "n").first()) == ("monday", 3)


# Output layouts ----------------------------------------------------------------


def all_lines(folder):
    return sum(read_text_output(folder), [])


def test_deidentified_text_has_nine_fields_and_no_plaintext(spark, tiny, scratch):
    # A made-up key for the test.
    out = os.path.join(scratch, "deid")
    patient_plans.write_deidentified(spark, tiny, "0123456789abcdef", out)
    lines = all_lines(out)
    plain = spark.read.parquet(f"{tiny}/patient_lines.parquet").count()
    assert len(lines) == plain and all(len(line.split(",")) == 9 for line in lines)
    names = {r.name for r in patient_plans.patient_parse_validate(spark, tiny).collect() if r.name}
    assert not any(line.split(",")[1] in names for line in lines)


def test_key_value_sums_output_and_skipped_count(spark, tiny, scratch):
    out = os.path.join(scratch, "kv")
    skipped = record_plans.write_key_value_sums(spark, tiny, out)
    pairs = record_plans.parse_key_values(spark, tiny)
    assert skipped == pairs.where(F.col("value").isNull()).count()
    assert len(all_lines(out)) == record_plans.key_value_sums(spark, tiny).count()


def test_sensor_filter_output_and_short_line_count(spark, tiny, scratch):
    out = os.path.join(scratch, "sensors")
    skipped = sensor_plans.write_sensor_type_filter(spark, tiny, out)
    lines = spark.read.parquet(f"{tiny}/sensor_lines.parquet")
    short = lines.where(F.size(F.split(F.regexp_replace("line", "\\r\\z", ""), "\t", -1)) < 5).count()
    assert skipped == short
    assert len(all_lines(out)) == sensor_plans.sensor_type_filter(spark, tiny).count()


def test_weather_text_layouts(spark, tiny, scratch):
    weather_plans.write_monthly_extremes(spark, tiny, os.path.join(scratch, "ext"))
    extremes = all_lines(os.path.join(scratch, "ext"))
    assert extremes and all(len(line.split("\t")[0]) == 2 and " ," in line for line in extremes)
    weather_plans.write_hot_cold_days(spark, tiny, os.path.join(scratch, "hc"))
    days = all_lines(os.path.join(scratch, "hc"))
    assert days and all(line.startswith(("Hot Day ", "Cold Day ")) and len(line.split("\t")[0].split(" ")[2]) == 8 for line in days)


def test_duplicate_list_output(spark, tiny, scratch):
    image_plans.write_image_duplicates(spark, tiny, os.path.join(scratch, "dups"))
    lines = all_lines(os.path.join(scratch, "dups"))
    assert len(lines) == image_plans.image_duplicates(spark, tiny).count()
    assert all(len(line.split("\t")[1]) == 32 for line in lines)


def test_remaining_writers_produce_their_rows(spark, tiny, scratch):
    def out(name):
        return os.path.join(scratch, name)

    record_plans.write_area_lookup_join(spark, tiny, out("area"))
    assert len(all_lines(out("area"))) == record_plans.area_lookup_join(spark, tiny).count()
    record_plans.write_yearly_max(spark, tiny, out("years"))
    assert len(all_lines(out("years"))) == record_plans.yearly_max_temperature(spark, tiny).count()
    word_plans.write_chained_word_count(spark, tiny, out("chain"))
    assert len(all_lines(out("chain"))) == word_plans.chained_word_count(spark, tiny).count()
    word_plans.write_word_count_by_initial(spark, tiny, out("initial"))
    assert len(read_text_output(out("initial"))) == 3
    word_plans.write_word_count_by_keyword(spark, tiny, out("keyword"))
    assert len(all_lines(out("keyword"))) == word_plans.word_count(spark, tiny).count()
    weather_plans.write_monthly_max(spark, tiny, out("mmax"))
    assert len(all_lines(out("mmax"))) == weather_plans.monthly_max_temperature(spark, tiny).count()
    for writer, table in (
        (txn_plans.write_customer_validation, "customer_lines"),
        (sensor_plans.write_sensor_validation, "sensor_lines"),
        (weather_plans.write_weather_validation, "weather_lines"),
    ):
        counts = writer(spark, tiny, out(f"{table}-ok"), out(f"{table}-bad"))
        assert counts["accepted"] + counts["rejected"] == spark.read.parquet(f"{tiny}/{table}.parquet").count()
        assert spark.read.parquet(out(f"{table}-ok")).count() == counts["accepted"]


def test_compaction_keeps_current_rows_exact(spark, scratch):
    from millrace.streaming.incremental import compact, snapshot_root

    source, sink, checkpoint = (os.path.join(scratch, n) for n in ("in", "out", "chk"))

    def run():
        updates = streams.word_count_updates(streams.line_stream(spark, source, 1))
        run_until_caught_up(start_update_log(updates, sink, checkpoint))

    write_line_files(source, {"f1": ["a b a"], "f2": ["b c"]})
    run()
    covered = compact(spark, sink, checkpoint, streams.WORD_COUNT_SCHEMA, ["word"])
    assert covered is not None and os.path.isdir(snapshot_root(sink))
    write_line_files(source, {"f3": ["a d"]})
    run()
    got = {r.word: r.n for r in current_rows(spark, sink, streams.WORD_COUNT_SCHEMA, ["word"]).collect()}
    assert got == {"a": 3, "b": 2, "c": 1, "d": 1}
    assert compact(spark, sink, checkpoint, streams.WORD_COUNT_SCHEMA, ["word"]) > covered
    again = {r.word: r.n for r in current_rows(spark, sink, streams.WORD_COUNT_SCHEMA, ["word"]).collect()}
    assert again == got


def test_upsert_skips_a_version_left_by_an_interrupted_write(spark, tiny, scratch):
    table = os.path.join(scratch, "daily")
    weather_plans.upsert_daily_readings(spark, tiny, table)
    os.makedirs(os.path.join(table, "v=00000002"))  # an interrupted write: no _SUCCESS marker
    weather_plans.upsert_daily_readings(spark, tiny, table)
    assert completed_versions(spark, table) == [1, 3]


def test_routed_sink_with_bucket_folders_keeps_global_order(spark, scratch):
    counts = words.word_count_by_initial(lines_df(spark, ["b a 7 é Z 1 #x a c d e f"]))
    out = os.path.join(scratch, "routed-folders")
    write_routed(counts, out, "bucket", 3, ["word", "n"], ["word"], one_file_per_bucket=False)
    for bucket, expected in ((0, ["Z\t1", "a\t2", "b\t1", "c\t1", "d\t1", "e\t1", "f\t1"]), (1, ["1\t1", "7\t1"])):
        folder = os.path.join(out, f"bucket={bucket}")
        assert all_lines(folder) == expected


def test_read_line_files_gives_exact_byte_offsets_across_splits(spark, scratch):
    from millrace.sources.files import read_line_files

    folder = os.path.join(scratch, "raw")
    os.makedirs(folder)
    # Made-up text for the test: CRLF lines, blank lines, multi-byte characters, no final LF.
    contents = {
        "a.txt": ("alpha beta\r\n\r\nécole 7up\n" + "x" * 300 + "\nlast line without end").encode("utf-8"),
        "b.txt": "".join(f"line {i} Ω\n" for i in range(200)).encode("utf-8"),
    }
    expected = set()
    for name, data in contents.items():
        with open(os.path.join(folder, name), "wb") as handle:
            handle.write(data)
        offset = 0
        for piece in data.split(b"\n"):
            expected.add((name, offset, piece.decode("utf-8")))
            offset += len(piece) + 1
        if data.endswith(b"\n"):
            expected.discard((name, len(data), ""))
    previous = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        table = read_line_files(spark, folder)
        assert table.rdd.getNumPartitions() > 4
        got = {(os.path.basename(r.path), r.byte_offset, r.line) for r in table.collect()}
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
    assert got == expected


@pytest.mark.parametrize("table", ["text_lines", "customer_lines"])
def test_read_line_files_round_trips_a_line_table(spark, sf001, scratch, table):
    from millrace.sources.files import read_line_files

    rows = spark.read.parquet(f"{sf001}/{table}.parquet").collect()
    by_path = {}
    for row in rows:
        by_path.setdefault(row.path, []).append((row.byte_offset, row.line))
    for path, lines in by_path.items():
        target = os.path.join(scratch, path.lstrip("/"))
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as handle:
            for _, line in sorted(lines):
                handle.write(line.encode("utf-8") + b"\n")
    got = read_line_files(spark, os.path.join(scratch, path.lstrip("/").split("/")[0]))
    rebuilt = {(r.path.split(scratch, 1)[1], r.byte_offset, r.line) for r in got.collect()}
    assert rebuilt == {(r.path, r.byte_offset, r.line) for r in rows}


def test_streaming_word_count_over_raw_text_files(spark, scratch):
    from millrace.sources.files import stream_line_files

    source, sink, checkpoint = (os.path.join(scratch, n) for n in ("raw", "out", "chk"))
    write_text_file(source, "one.txt", b"a b\r\nb c\n")

    def run():
        lines = stream_line_files(spark, source, files_per_batch=1)
        run_until_caught_up(start_update_log(streams.word_count_updates(lines), sink, checkpoint))

    run()
    write_text_file(source, "two.txt", b"c d\n\na\n")
    run()
    got = {r.word: r.n for r in current_rows(spark, sink, streams.WORD_COUNT_SCHEMA, ["word"]).collect()}
    assert got == {"a": 2, "b": 2, "c": 2, "d": 1}


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_newest_version_is_chosen_partially_before_the_shuffle(spark, tiny):
    plan = executed_plan(txn_plans.txn_dedup(spark, tiny))
    assert "partial_max" in plan and "hashpartitioning(txn_id" in plan


def test_unknown_customers_never_shuffle_transactions_by_customer(spark, tiny):
    plan = executed_plan(txn_plans.unknown_customer_txns(spark, tiny))
    join = next(line for line in plan.split("\n") if "LeftAnti" in line)
    # Transactions stream through the join; only the known ids are shipped.
    assert "BroadcastHashJoin" in join and "BuildRight" in join


def test_heavy_duplicate_groups_join_through_a_broadcast(spark, tiny):
    plan = executed_plan(image_plans.image_duplicate_groups(spark, tiny))
    assert "BroadcastHashJoin" in plan


def test_top_words_uses_a_per_partition_top_k(spark, tiny):
    plan = executed_plan(word_plans.top_words(spark, tiny))
    assert "TakeOrderedAndProject" in plan


def test_read_line_files_counts_decompressed_bytes_of_gzip_files(spark, scratch):
    import gzip

    from millrace.sources.files import read_line_files

    folder = os.path.join(scratch, "gz")
    os.makedirs(folder)
    with gzip.open(os.path.join(folder, "a.txt.gz"), "wb") as handle:
        handle.write("ab\r\n\nécole\n".encode("utf-8"))
    got = sorted((r.byte_offset, r.line) for r in read_line_files(spark, folder).collect())
    assert got == [(0, "ab\r"), (4, ""), (5, "école")]


def test_jobs_on_raw_files_equal_jobs_on_the_line_table(spark, sf001, scratch):
    from millrace.operators import transactions as txn
    from millrace.sources.files import read_line_files

    table = spark.read.parquet(f"{sf001}/txn_lines.parquet")
    by_path = {}
    for row in table.collect():
        by_path.setdefault(row.path, []).append((row.byte_offset, row.line))
    for path, lines in by_path.items():
        target = os.path.join(scratch, path.lstrip("/"))
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as handle:
            handle.write(b"".join(line.encode("utf-8") + b"\n" for _, line in sorted(lines)))
    raw = read_line_files(spark, os.path.join(scratch, "txns"))
    raw = raw.withColumn("path", F.element_at(F.split("path", scratch, 2), 2))
    from_files = sorted(map(tuple, txn.current_transactions(raw).collect()))
    from_table = sorted(map(tuple, txn.current_transactions(table.select("path", "byte_offset", "line")).collect()))
    assert from_files == from_table and len(from_table) > 0


def test_routed_files_on_real_text_are_sorted_and_pure(spark, sf001, scratch):
    import re as regex

    out = os.path.join(scratch, "routed-real")
    word_plans.write_word_count_by_initial(spark, sf001, out)
    files = read_text_output(out)
    assert len(files) == 3
    patterns = [regex.compile(r"[A-Za-z]"), regex.compile(r"[0-9]"), None]
    total = 0
    for bucket, lines in enumerate(files):
        words_in_file = [line.split("\t")[0] for line in lines]
        assert words_in_file == sorted(words_in_file, key=lambda w: w.encode("utf-8"))
        for word in words_in_file:
            first = word[:1]
            expected = 0 if patterns[0].fullmatch(first) else 1 if patterns[1].fullmatch(first) else 2
            assert expected == bucket
        total += len(lines)
    assert total == word_plans.word_count(spark, sf001).count()


def test_replayed_batch_leaves_the_maintained_table_unchanged(spark, scratch):
    from millrace.streaming.incremental import BATCH_COLUMN, read_update_log

    source, sink, checkpoint = (os.path.join(scratch, n) for n in ("in", "out", "chk"))
    write_line_files(source, {"f1": ["a b a"], "f2": ["b c c c"]})
    run_until_caught_up(start_update_log(streams.word_count_updates(streams.line_stream(spark, source, 1)), sink, checkpoint))
    before = sorted(map(tuple, current_rows(spark, sink, streams.WORD_COUNT_SCHEMA, ["word"]).collect()))
    log = read_update_log(spark, sink, streams.WORD_COUNT_SCHEMA)
    last = log.agg(F.max(BATCH_COLUMN)).first()[0]
    # What a replay after a failure does: the same batch id appends the same rows again.
    log.where(F.col(BATCH_COLUMN) == last).write.mode("append").partitionBy(BATCH_COLUMN).parquet(sink)
    after = sorted(map(tuple, current_rows(spark, sink, streams.WORD_COUNT_SCHEMA, ["word"]).collect()))
    assert after == before == [("a", 2), ("b", 2), ("c", 3)]


def test_compacting_an_empty_log_writes_nothing(spark, scratch):
    from millrace.streaming.incremental import compact, snapshot_root

    sink, checkpoint = os.path.join(scratch, "never-written"), os.path.join(scratch, "no-checkpoint")
    assert compact(spark, sink, checkpoint, streams.WORD_COUNT_SCHEMA, ["word"]) is None
    assert not os.path.exists(snapshot_root(sink))
    assert current_rows(spark, sink, streams.WORD_COUNT_SCHEMA, ["word"]).count() == 0
