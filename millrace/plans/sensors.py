"""Sensor record jobs over ``sensor_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from millrace.operators import sensor_times
from millrace.operators import sensors as ops
from millrace.operators.ordering import with_global_position
from millrace.plans.outputs import write_validated
from millrace.sources.sinks import write_text
from millrace.sources.tables import read_line_table

SENSORS = "sensor_lines"

_RECORDS_SQL = r"""
WITH split AS (
  SELECT path, byte_offset, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f FROM sensor_lines
), records AS (
  SELECT path, byte_offset, f[1] AS sensor_type, f[2] AS timestamp, f[3] AS status, f[4] AS value1, f[5] AS value2
  FROM split WHERE len(f) >= 5
)
"""

# Reference SQL: values of type-'a' records.
SENSOR_TYPE_FILTER_SQL = _RECORDS_SQL + "SELECT value1, value2 FROM records WHERE lower(sensor_type) = 'a'"

# Reference SQL: records and integer range of value1 per type and status.
SENSOR_STATUS_SUMMARY_SQL = _RECORDS_SQL + """
SELECT sensor_type, status, count(*) AS records,
       min(CASE WHEN regexp_matches(value1, '^[+-]?[0-9]+$') THEN TRY_CAST(value1 AS BIGINT) END) AS min_value1,
       max(CASE WHEN regexp_matches(value1, '^[+-]?[0-9]+$') THEN TRY_CAST(value1 AS BIGINT) END) AS max_value1
FROM records GROUP BY ALL
"""

# Reference SQL: the newest integer-timestamped record per type.
SENSOR_LATEST_STATUS_SQL = _RECORDS_SQL + """
, timed AS (
  SELECT *, CASE WHEN regexp_matches(timestamp, '^[+-]?[0-9]+$') THEN TRY_CAST(timestamp AS BIGINT) END AS millis
  FROM records
)
SELECT sensor_type, epoch_ms(millis) AS ts, status, path, byte_offset FROM timed WHERE millis IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sensor_type ORDER BY millis DESC, path DESC, byte_offset DESC) = 1
"""

# Reference SQL: records in composite-key order with their places.
SORTED_SENSOR_RECORDS_SQL = _RECORDS_SQL + """
SELECT row_number() OVER (ORDER BY sensor_type, timestamp, status, value1, value2, path, byte_offset) AS place,
       sensor_type, timestamp, status, value1, value2
FROM records
"""

# Reference SQL: records as composite key and value structs.
SENSOR_PARSE_VALIDATE_SQL = _RECORDS_SQL + """
SELECT path, byte_offset,
       struct_pack(sensor_type := sensor_type, timestamp := timestamp, status := status) AS key,
       struct_pack(value1 := value1, value2 := value2) AS value
FROM records
"""

# Reference SQL: records and integer value ranges per sensor type and UTC day.
SENSOR_DAILY_SUMMARY_SQL = _RECORDS_SQL + """
, dated AS (
  SELECT sensor_type,
         CAST(epoch_ms(CASE WHEN regexp_matches(timestamp, '^[+-]?[0-9]+$') THEN TRY_CAST(timestamp AS BIGINT) END) AS DATE) AS day,
         CASE WHEN regexp_matches(value1, '^[+-]?[0-9]+$') THEN TRY_CAST(value1 AS BIGINT) END AS v1,
         CASE WHEN regexp_matches(value2, '^[+-]?[0-9]+$') THEN TRY_CAST(value2 AS BIGINT) END AS v2
  FROM records
)
SELECT sensor_type, day, count(*) AS records, min(v1) AS min_value1, max(v1) AS max_value1,
       min(v2) AS min_value2, max(v2) AS max_value2
FROM dated WHERE day IS NOT NULL GROUP BY sensor_type, day
"""

# Reference SQL: unbroken periods, total and longest time per sensor type and status.
SENSOR_STATUS_DURATIONS_SQL = _RECORDS_SQL + """
, timed AS (
  SELECT sensor_type, status, path, byte_offset,
         CASE WHEN regexp_matches(timestamp, '^[+-]?[0-9]+$') THEN TRY_CAST(timestamp AS BIGINT) END AS ms
  FROM records
), single AS (
  SELECT * FROM timed WHERE ms IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sensor_type, ms ORDER BY path DESC, byte_offset DESC) = 1
), steps AS (
  SELECT *, coalesce(lead(ms) OVER w, ms)::HUGEINT - ms AS lasted,
         row_number() OVER w - row_number() OVER (PARTITION BY sensor_type, status ORDER BY ms) AS run
  FROM single WINDOW w AS (PARTITION BY sensor_type ORDER BY ms)
), runs AS (SELECT sensor_type, status, sum(lasted) AS lasted FROM steps GROUP BY sensor_type, status, run)
SELECT sensor_type, status, count(*) AS periods, CAST(sum(lasted) AS DECIMAL(20,0)) AS millis,
       CAST(max(lasted) AS DECIMAL(20,0)) AS longest
FROM runs GROUP BY sensor_type, status
"""

# Reference SQL: every record with the latest temperature at or before it.
SENSOR_RECORDS_WITH_TEMPERATURE_SQL = _RECORDS_SQL + r"""
, timed AS (
  SELECT *, CASE WHEN regexp_matches(timestamp, '^[+-]?[0-9]+$') THEN TRY_CAST(timestamp AS BIGINT) END AS ms,
         regexp_replace(value1, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS v
  FROM records
), temps AS (
  SELECT ms, TRY_CAST(v AS BIGINT) AS temperature FROM timed
  WHERE ms IS NOT NULL AND lower(sensor_type) = 'temp' AND regexp_matches(v, '^[+-]?[0-9]+$') AND TRY_CAST(v AS BIGINT) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ms ORDER BY path DESC, byte_offset DESC) = 1
)
SELECT r.path, r.byte_offset, r.sensor_type, r.ms AS ts, t.temperature, t.ms AS temperature_ts
FROM (SELECT * FROM timed WHERE ms IS NOT NULL AND lower(sensor_type) <> 'temp') r ASOF LEFT JOIN temps t ON r.ms >= t.ms
"""

# Reference SQL: time that pairs of types were at fault together, by comparing all fault periods.
SENSOR_FAULTS_TOGETHER_SQL = _RECORDS_SQL + """
, timed AS (
  SELECT sensor_type, status, path, byte_offset,
         CASE WHEN regexp_matches(timestamp, '^[+-]?[0-9]+$') THEN TRY_CAST(timestamp AS BIGINT) END AS ms
  FROM records
), single AS (
  SELECT * FROM timed WHERE ms IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sensor_type, ms ORDER BY path DESC, byte_offset DESC) = 1
), steps AS (
  SELECT sensor_type, status, ms, coalesce(lead(ms) OVER w, ms) AS until,
         row_number() OVER w - row_number() OVER (PARTITION BY sensor_type, status ORDER BY ms) AS run
  FROM single WINDOW w AS (PARTITION BY sensor_type ORDER BY ms)
), faults AS (
  SELECT sensor_type, min(ms) AS a, max(until) AS z FROM steps WHERE status = 'fault' GROUP BY sensor_type, run
), both_at AS (
  SELECT x.sensor_type AS type_a, y.sensor_type AS type_b, least(x.z, y.z)::HUGEINT - greatest(x.a, y.a) AS lasted
  FROM faults x JOIN faults y ON x.sensor_type < y.sensor_type AND x.a < y.z AND y.a < x.z
)
SELECT type_a, type_b, count(*) AS overlaps, CAST(sum(lasted) AS DECIMAL(20,0)) AS millis, CAST(max(lasted) AS DECIMAL(20,0)) AS longest
FROM both_at WHERE lasted > 0 GROUP BY ALL
"""


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return ops.sensor_records(read_line_table(spark, folder, SENSORS))


def sensor_type_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Both values of every record of type 'a', ignoring case."""
    return ops.filter_sensor_type(_records(spark, folder), "a")


def sorted_sensor_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with its 1-based place in composite-key text order."""
    records = _records(spark, folder)
    placed = with_global_position(records, list(ops.RECORD_FIELDS), tie_break=["path", "byte_offset"])
    return placed.select("place", *ops.RECORD_FIELDS)


def sensor_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Records and integer range of value1 per type and status."""
    return ops.status_summary(_records(spark, folder))


def sensor_latest_status(spark: SparkSession, folder: str) -> DataFrame:
    """The newest record of each sensor type."""
    return ops.latest_status(_records(spark, folder))


def sensor_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Records and integer value ranges per sensor type and UTC day."""
    return ops.daily_summary(_records(spark, folder))


def sensor_status_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Unbroken periods, total and longest time per sensor type and status."""
    return ops.status_durations(_records(spark, folder))


def sensor_records_with_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Every record but temperatures with the temperature last measured when it was taken."""
    return sensor_times.with_temperature(_records(spark, folder))


def sensor_faults_together(spark: SparkSession, folder: str) -> DataFrame:
    """How often and how long each two sensor types were at fault at the same time."""
    return sensor_times.faults_together(_records(spark, folder))


def sensor_parse_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Records as composite key and value structs."""
    return ops.keyed_records(_records(spark, folder))


def write_sensor_type_filter(spark: SparkSession, folder: str, out: str, mode: str = "errorifexists") -> int:
    """Write ``value1<TAB>value2`` lines of type-'a' records; returns the number of skipped short lines."""
    parsed = ops.parse_sensor_lines(read_line_table(spark, folder, SENSORS))
    seen = Observation("short_lines")
    observed = parsed.observe(seen, F.count(F.when(F.col("reason").isNotNull(), F.lit(1))).alias("skipped"))
    kept = ops.filter_sensor_type(observed.where(F.col("reason").isNull()), "a")
    write_text(kept, out, ["value1", "value2"], mode=mode)
    return int(seen.get["skipped"])


def write_sensor_validation(spark: SparkSession, folder: str, table: str, quarantine: str) -> dict[str, int]:
    """Write keyed records and quarantined short lines; returns accepted and rejected counts."""
    parsed = ops.parse_sensor_lines(read_line_table(spark, folder, SENSORS))
    keyed = parsed.select(
        "path",
        "byte_offset",
        F.struct(*ops.KEY_FIELDS).alias("key"),
        F.struct(*ops.VALUE_FIELDS).alias("value"),
        "line",
        "reason",
    )
    return write_validated(keyed, ["path", "byte_offset", "key", "value"], table, quarantine)
