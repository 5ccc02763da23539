"""Weather jobs over the fixed-width ``weather_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import climate, stations
from millrace.operators import weather as ops
from millrace.plans.outputs import write_validated
from millrace.plans.upsert import merge_in_place, merge_latest
from millrace.sources.sinks import write_text
from millrace.sources.tables import read_line_table

WEATHER = "weather_lines"

# Shared steps of the reference SQL: typed, well-formed and current readings.
_READINGS_SQL = r"""
WITH typed AS (
  SELECT path, byte_offset, length(line) AS len,
         regexp_replace(substr(line, 1, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS station,
         CASE WHEN regexp_matches(substr(line, 7, 8), '^[0-9]{8}$')
              THEN CAST(TRY_STRPTIME(substr(line, 7, 8), '%Y%m%d') AS DATE) END AS date,
         regexp_replace(substr(line, 39, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS max_text,
         regexp_replace(substr(line, 47, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS min_text
  FROM weather_lines
), readings AS (
  SELECT path, byte_offset, station, date,
         CASE WHEN regexp_matches(max_text, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') AND TRY_CAST(max_text AS DOUBLE) <> -9999.0
              THEN TRY_CAST(max_text AS DOUBLE) END AS t_max,
         CASE WHEN regexp_matches(min_text, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') AND TRY_CAST(min_text AS DOUBLE) <> -9999.0
              THEN TRY_CAST(min_text AS DOUBLE) END AS t_min
  FROM typed WHERE len >= 53 AND date IS NOT NULL
), current AS (
  SELECT station, date, t_max, t_min, path, byte_offset FROM readings
  QUALIFY row_number() OVER (
    PARTITION BY station, date
    ORDER BY TRY_STRPTIME(regexp_extract(path, 'delivery=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d') DESC NULLS LAST,
             path DESC, byte_offset DESC) = 1
)
"""

# Reference SQL: each station's days, with missing maxima estimated from all stations within 100 km.
FILL_STATION_GAPS_SQL = r"""
WITH typed AS (
  SELECT path, byte_offset, regexp_replace(substr(line, 1, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS station,
         CAST(TRY_STRPTIME(substr(line, 7, 8), '%Y%m%d') AS DATE) AS date,
         nullif(TRY_CAST(trim(substr(line, 22, 8)) AS DOUBLE), -9999) AS lon,
         nullif(TRY_CAST(trim(substr(line, 30, 8)) AS DOUBLE), -9999) AS lat,
         nullif(TRY_CAST(trim(substr(line, 39, 7)) AS DOUBLE), -9999) AS t
  FROM network_lines WHERE length(line) >= 53
), current AS (
  SELECT station, date, CASE WHEN NOT isnan(lon) THEN radians(lon) END AS lon,
         CASE WHEN NOT isnan(lat) THEN radians(lat) END AS lat, CASE WHEN NOT isnan(t) THEN t END AS t
  FROM typed WHERE date IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY station, date ORDER BY regexp_extract(path, 'delivery=([0-9-]+)', 1) DESC, path DESC, byte_offset DESC) = 1
), places AS (
  SELECT station, lon, lat FROM current QUALIFY row_number() OVER (PARTITION BY station ORDER BY date DESC) = 1
), near AS (
  SELECT a.station, b.station AS other FROM places a JOIN places b ON a.station <> b.station
  WHERE 2 * 6371 * asin(sqrt(pow(sin((a.lat - b.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2))) <= 100
), days AS (
  SELECT station, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM current GROUP BY station
)
SELECT d.station, d.date, any_value(c.t) AS measured, count(o.t) AS nearby, coalesce(any_value(c.t), avg(o.t)) AS t_max
FROM days d LEFT JOIN current c USING (station, date) LEFT JOIN near n ON n.station = d.station
LEFT JOIN current o ON o.station = n.other AND o.date = d.date
GROUP BY d.station, d.date
"""

# Reference SQL: typed readings of every well-formed line.
WEATHER_PARSE_VALIDATE_SQL = _READINGS_SQL + "SELECT path, byte_offset, station, date, t_max, t_min FROM readings"

# Reference SQL: monthly extremes over all well-formed lines.
MONTHLY_TEMPERATURE_EXTREMES_SQL = _READINGS_SQL + """
SELECT strftime(date, '%m') AS month, max(t_max) AS max_value, min(t_min) AS min_value FROM readings GROUP BY ALL
"""

# Reference SQL: monthly maximum of numeric maxima.
MONTHLY_MAX_TEMPERATURE_SQL = _READINGS_SQL + """
SELECT strftime(date, '%m') AS month, max(t_max) AS max_value FROM readings WHERE t_max IS NOT NULL GROUP BY ALL
"""

# Reference SQL: hot and cold days across stations.
HOT_COLD_DAYS_SQL = _READINGS_SQL + """
SELECT 'Hot Day' AS label, date, max(t_max) AS temp FROM readings WHERE t_max > 40.0 GROUP BY date
UNION ALL
SELECT 'Cold Day' AS label, date, min(t_min) AS temp FROM readings WHERE t_min < 10.0 GROUP BY date
"""

# Reference SQL: the current reading per station and day.
WEATHER_DAILY_UPSERT_SQL = _READINGS_SQL + "SELECT * FROM current"

# Reference SQL: hot and cold day counts per station and year.
HOT_COLD_DAY_COUNTS_SQL = _READINGS_SQL + """
SELECT station, CAST(year(date) AS INTEGER) AS year, count(*) AS days,
       count(*) FILTER (WHERE t_max > 40.0) AS hot_days, count(*) FILTER (WHERE t_min < 10.0) AS cold_days
FROM current GROUP BY ALL
"""

# Reference SQL: coverage gaps and missing readings per station.
WEATHER_MISSING_REPORT_SQL = _READINGS_SQL + """
SELECT station, min(date) AS first_date, max(date) AS last_date, count(*) AS days,
       CAST(datediff('day', min(date), max(date)) + 1 - count(*) AS BIGINT) AS gap_days,
       count(*) FILTER (WHERE t_max IS NULL) AS missing_max, count(*) FILTER (WHERE t_min IS NULL) AS missing_min,
       count(*) FILTER (WHERE t_max IS NULL AND t_min IS NULL) AS missing_both
FROM current GROUP BY station
"""

# Reference SQL: current station-days with the maximum below the minimum.
INCONSISTENT_READINGS_SQL = _READINGS_SQL + "SELECT station, date, t_max, t_min FROM current WHERE t_max < t_min"

# Reference SQL: the earliest well-formed line per station.
FIRST_READING_PER_STATION_SQL = _READINGS_SQL + """
SELECT station, date, t_max, t_min, path, byte_offset FROM readings
QUALIFY row_number() OVER (PARTITION BY station ORDER BY date, path, byte_offset) = 1
"""

# Reference SQL: longest run of consecutive hot days per station.
HOT_DAY_STREAKS_SQL = _READINGS_SQL + """
, hot AS (
  SELECT station, date, date - CAST(row_number() OVER (PARTITION BY station ORDER BY date) AS INTEGER) AS run
  FROM current WHERE t_max > 40.0
), runs AS (
  SELECT station, run, count(*) AS length, min(date) AS start FROM hot GROUP BY station, run
)
SELECT station, CAST(arg_max(length, (length, -epoch(start))) AS INTEGER) AS longest,
       arg_max(start, (length, -epoch(start))) AS streak_start, CAST(sum(length) AS BIGINT) AS hot_days
FROM runs GROUP BY station
"""

# Reference SQL: station-days delivered more than once with different readings.
WEATHER_CORRECTION_CHANGES_SQL = _READINGS_SQL + """
, ordered AS (
  SELECT *, TRY_STRPTIME(regexp_extract(path, 'delivery=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d') AS delivered
  FROM readings
), per_day AS (
  SELECT station, date, count(*) AS versions, count(DISTINCT (t_max, t_min)) AS variants,
         arg_min((t_max, t_min), (delivered, path, byte_offset)) AS first_pair,
         arg_max((t_max, t_min), (delivered, path, byte_offset)) AS current_pair
  FROM ordered GROUP BY station, date
)
SELECT station, date, versions, variants, first_pair[1] AS first_t_max, first_pair[2] AS first_t_min,
       current_pair[1] AS current_t_max, current_pair[2] AS current_t_min
FROM per_day WHERE variants > 1
"""

# Reference SQL: days with a current reading against days in the month.
WEATHER_STATION_COVERAGE_BY_MONTH_SQL = _READINGS_SQL + """
SELECT station, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, count(*) AS days,
       CAST(day(last_day(min(date))) AS INTEGER) AS days_in_month,
       count(*) / CAST(day(last_day(min(date))) AS DOUBLE) AS coverage
FROM current GROUP BY ALL
"""


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_line_table(spark, folder, WEATHER)


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return ops.readings(_lines(spark, folder))


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return ops.current_readings(_lines(spark, folder))


def weather_parse_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings of every well-formed line."""
    return _readings(spark, folder)


def monthly_temperature_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Highest maximum and lowest minimum per calendar month over all lines."""
    return ops.monthly_extremes(_readings(spark, folder))


def monthly_max_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Highest numeric maximum per calendar month."""
    return ops.monthly_max(_readings(spark, folder))


def hot_cold_days(spark: SparkSession, folder: str) -> DataFrame:
    """Hot days (max above 40) and cold days (min below 10) across stations."""
    return ops.hot_cold_days(_readings(spark, folder))


def weather_daily_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The current reading of every station and day."""
    return _current(spark, folder)


def station_monthly_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Extremes and mean maximum per station and month of each year."""
    return ops.station_monthly_extremes(_current(spark, folder))


def station_yearly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Days, missing readings, extremes and means per station and year."""
    return ops.station_yearly_summary(_current(spark, folder))


def hot_cold_day_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hot and cold days per station and year."""
    return ops.hot_cold_day_counts(_current(spark, folder))


def weather_missing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage gaps and missing readings per station."""
    return ops.missing_report(_current(spark, folder))


def inconsistent_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Current station-days whose maximum is below the minimum."""
    return ops.inconsistent_readings(_current(spark, folder))


def first_reading_per_station(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest well-formed line of each station."""
    return ops.first_reading_per_station(_readings(spark, folder))


def hot_day_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Longest run of consecutive hot days per station."""
    return ops.hot_day_streaks(_current(spark, folder))


def approx_monthly_temperature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of daily maxima per calendar month."""
    return ops.monthly_quantiles(_readings(spark, folder))


def temperature_anomaly_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Station-days more than three standard deviations from their calendar-month norm."""
    return ops.anomaly_flags(_current(spark, folder))


def station_temperature_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Stations grouped by k-means over their monthly temperature profiles."""
    return ops.temperature_clusters(_current(spark, folder))


def weather_correction_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Station-days whose repeated deliveries disagree, with first and current readings."""
    return ops.correction_changes(_readings(spark, folder))


def weather_station_coverage_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and month, days with a current reading against the days in the month."""
    return ops.monthly_coverage(_current(spark, folder))


def write_monthly_extremes(spark: SparkSession, folder: str, out: str, mode: str = "errorifexists") -> None:
    """Write ``MM<TAB>max ,min`` lines (a space before the comma)."""
    result = monthly_temperature_extremes(spark, folder)
    write_text(result.select("month", F.concat_ws(" ,", F.coalesce(F.col("max_value").cast("string"), F.lit("")), F.coalesce(F.col("min_value").cast("string"), F.lit(""))).alias("v")), out, ["month", "v"], mode=mode)


def write_monthly_max(spark: SparkSession, folder: str, out: str, mode: str = "errorifexists") -> None:
    """Write ``MM<TAB>max`` lines."""
    write_text(monthly_max_temperature(spark, folder), out, ["month", "max_value"], mode=mode)


def write_hot_cold_days(spark: SparkSession, folder: str, out: str, mode: str = "errorifexists") -> None:
    """Write ``<label> yyyyMMdd<TAB>temp`` lines."""
    days = hot_cold_days(spark, folder)
    keyed = days.select(F.concat_ws(" ", "label", F.date_format("date", "yyyyMMdd")).alias("k"), "temp")
    write_text(keyed, out, ["k", "temp"], mode=mode)


def write_weather_validation(spark: SparkSession, folder: str, table: str, quarantine: str) -> dict[str, int]:
    """Write typed readings and quarantined lines; returns accepted and rejected counts."""
    parsed = ops.parse_weather(_lines(spark, folder))
    typed = ["path", "byte_offset", "station", "date", "t_max", "t_min"]
    return write_validated(parsed, typed, table, quarantine)


def upsert_daily_readings(spark: SparkSession, folder: str, table: str, mode: str = "errorifexists") -> DataFrame:
    """Merge the current readings into the daily table at ``table``, keyed by station and date.

    By default each merge writes a new version of the table beside the old
    one. With ``mode="overwrite"`` the table is one plain Parquet folder, in
    which changed parts are replaced.
    """
    merge = merge_in_place if mode == "overwrite" else merge_latest
    return merge(spark, _current(spark, folder), table, ["station", "date"])


def fill_station_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Daily maxima of every station of a network, missing ones estimated from stations within 100 km."""
    return stations.fill_gaps(stations.current_located_readings(read_line_table(spark, folder, "network_lines")))


def station_climate_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Periods between lasting shifts in each station's daily maxima."""
    return climate.climate_shifts(ops.current_readings(read_line_table(spark, folder, WEATHER)))
