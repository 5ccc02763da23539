"""Jobs over key/value lines, year/temperature lines, timed events and area lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from millrace.operators import lookup as lookup_ops
from millrace.operators import records as ops
from millrace.sources.sinks import write_text
from millrace.sources.tables import read_line_table

# Shared step of the reference SQL: key/value lines cut at the first space.
_KV_SQL = r"""
WITH cut AS (
  SELECT path, byte_offset,
         CASE WHEN strpos(line, ' ') > 0 THEN substr(line, 1, strpos(line, ' ') - 1) ELSE line END AS key,
         CASE WHEN strpos(line, ' ') > 0
              THEN regexp_replace(substr(line, strpos(line, ' ') + 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS rest
  FROM kv_lines
), pairs AS (
  SELECT path, byte_offset, key,
         CASE WHEN regexp_matches(rest, '^[+-]?[0-9]+$') THEN TRY_CAST(rest AS INTEGER) END AS value
  FROM cut
)
"""

# Reference SQL: every key/value line as a typed pair.
PARSE_KEY_VALUES_SQL = _KV_SQL + "SELECT path, byte_offset, key, value FROM pairs"

# Reference SQL: 64-bit sums of valid values per key.
KEY_VALUE_SUMS_SQL = _KV_SQL + """
SELECT key, CAST(sum(value) AS BIGINT) AS total FROM pairs WHERE value IS NOT NULL GROUP BY key
"""

# Reference SQL: count, sum, range and bad lines per key.
KEY_VALUE_STATS_SQL = _KV_SQL + """
SELECT key, count(value) AS n, CAST(sum(value) AS BIGINT) AS total, min(value) AS min_value,
       max(value) AS max_value, count(*) FILTER (WHERE value IS NULL) AS bad
FROM pairs GROUP BY key
"""

# Reference SQL: the 100 keys with the largest totals.
KV_TOP_KEYS_SQL = _KV_SQL + """
, totals AS (SELECT key, CAST(sum(value) AS BIGINT) AS total FROM pairs WHERE value IS NOT NULL GROUP BY key)
SELECT CAST(row_number() OVER (ORDER BY total DESC, key) AS INTEGER) AS place, key, total
FROM totals ORDER BY total DESC, key LIMIT 100
"""

# Reference SQL: keys that differ only in case.
KV_CASE_VARIANTS_SQL = _KV_SQL + """
SELECT lower(key) AS folded_key, count(DISTINCT key) AS variants, count(*) AS lines
FROM pairs GROUP BY lower(key) HAVING count(DISTINCT key) >= 2
"""

_YEAR_SQL = r"""
WITH kept AS (
  SELECT substr(line, 1, 4) AS year,
         CASE WHEN regexp_matches(regexp_replace(substr(line, 6), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+$')
              THEN TRY_CAST(regexp_replace(substr(line, 6), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS temp
  FROM year_temps WHERE length(line) >= 6
)
"""

# Reference SQL: highest temperature per year.
YEARLY_MAX_TEMPERATURE_SQL = _YEAR_SQL + "SELECT year, max(temp) AS max_temp FROM kept WHERE temp IS NOT NULL GROUP BY year"

# Reference SQL: readings and range per year.
YEARLY_TEMPERATURE_RANGE_SQL = _YEAR_SQL + """
SELECT year, count(*) AS readings, min(temp) AS min_temp, max(temp) AS max_temp
FROM kept WHERE temp IS NOT NULL GROUP BY year
"""

_TIMED_SQL = r"""
WITH split AS (
  SELECT string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM timed_lines
), events AS (
  SELECT f[1] AS label,
         CASE WHEN regexp_matches(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+$')
              THEN TRY_CAST(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS millis
  FROM split
), valid AS (
  SELECT label, millis, CAST(epoch_ms(millis) AS DATE) AS day FROM events WHERE millis IS NOT NULL
)
"""

# Reference SQL: weighted DEC, JAN and FEB counters.
WEIGHTED_MONTH_COUNTERS_SQL = _TIMED_SQL + """
SELECT 'DEC' AS counter, CAST(10 * count(*) FILTER (WHERE month(day) = 12) AS BIGINT) AS value FROM valid
UNION ALL SELECT 'JAN', CAST(20 * count(*) FILTER (WHERE month(day) = 1) AS BIGINT) FROM valid
UNION ALL SELECT 'FEB', CAST(30 * count(*) FILTER (WHERE month(day) = 2) AS BIGINT) FROM valid
"""

# Reference SQL: events and distinct labels per UTC month.
MONTHLY_EVENT_COUNTS_SQL = _TIMED_SQL + """
SELECT CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
       count(*) AS events, count(DISTINCT label) AS labels
FROM valid GROUP BY ALL
"""

# Reference SQL: events and first and last time per label.
EVENT_LABEL_COUNTS_SQL = _TIMED_SQL + """
SELECT label, count(*) AS events, epoch_ms(min(millis)) AS first_ts, epoch_ms(max(millis)) AS last_ts
FROM valid GROUP BY label
"""

_AREA_SQL = r"""
WITH entries AS (
  SELECT f[1] AS code, f[2] AS name, path, byte_offset
  FROM (SELECT string_split(line, chr(9)) AS f, path, byte_offset FROM area_codes) WHERE len(f) >= 2
), lookup AS (
  SELECT code, name FROM entries QUALIFY row_number() OVER (PARTITION BY code ORDER BY path DESC, byte_offset DESC) = 1
), facts AS (
  SELECT path, byte_offset, line,
         CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END AS code,
         CASE WHEN regexp_matches(regexp_replace(string_split(line, chr(9))[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+$')
              THEN TRY_CAST(regexp_replace(string_split(line, chr(9))[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS cnt
  FROM area_counts
), facts_checked AS (
  SELECT path, byte_offset, line, code, CASE WHEN cnt >= 0 THEN cnt END AS cnt FROM facts
)
"""

# Reference SQL: every fact line with its area name.
AREA_LOOKUP_JOIN_SQL = _AREA_SQL + """
SELECT l.name, f.path, f.byte_offset, f.line FROM facts_checked f LEFT JOIN lookup l ON f.code = l.code
"""

# Reference SQL: lines, invalid lines and total per area name.
AREA_TOTALS_SQL = _AREA_SQL + """
SELECT l.name, count(*) AS lines, count(*) FILTER (WHERE f.cnt IS NULL) AS invalid,
       CAST(coalesce(sum(f.cnt), 0) AS BIGINT) AS total
FROM facts_checked f LEFT JOIN lookup l ON f.code = l.code GROUP BY l.name
"""

# Reference SQL: fact codes missing from the lookup.
UNMATCHED_AREA_CODES_SQL = _AREA_SQL + """
SELECT code, count(*) AS lines FROM facts_checked WHERE code NOT IN (SELECT code FROM lookup) GROUP BY code
"""

# Reference SQL: lookup codes on more than one line.
LOOKUP_CONFLICTS_SQL = _AREA_SQL + """
SELECT code, count(*) AS lines, count(DISTINCT name) AS names,
       arg_max(name, (path, byte_offset)) AS winner
FROM entries GROUP BY code HAVING count(*) >= 2
"""


def _lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_line_table(spark, folder, name)


def parse_key_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each key/value line as a typed pair; the value is NULL when unparsable."""
    return ops.parse_key_values(_lines(spark, folder, "kv_lines"))


def key_value_sums(spark: SparkSession, folder: str) -> DataFrame:
    """64-bit sums of the valid values per key."""
    return ops.key_value_sums(ops.parse_key_values(_lines(spark, folder, "kv_lines")))


def key_value_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, sum, range and unparsable lines per key."""
    return ops.key_value_stats(ops.parse_key_values(_lines(spark, folder, "kv_lines")))


def kv_top_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 keys with the largest 64-bit totals, ranked."""
    return ops.top_keys(ops.parse_key_values(_lines(spark, folder, "kv_lines")), k=100)


def kv_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of the key/value lines that differ only in case, with their line counts."""
    return ops.case_variants(ops.parse_key_values(_lines(spark, folder, "kv_lines")))


def yearly_max_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Highest temperature per year."""
    return ops.yearly_max(ops.parse_year_temps(_lines(spark, folder, "year_temps").select("line")))


def yearly_temperature_range(spark: SparkSession, folder: str) -> DataFrame:
    """Readings, lowest and highest temperature per year."""
    return ops.yearly_range(ops.parse_year_temps(_lines(spark, folder, "year_temps").select("line")))


def _timed(spark: SparkSession, folder: str) -> DataFrame:
    return ops.parse_timed_events(_lines(spark, folder, "timed_lines").select("line"))


def weighted_month_counters(spark: SparkSession, folder: str) -> DataFrame:
    """DEC, JAN and FEB counters weighted 10, 20 and 30 per event."""
    return ops.weighted_month_counters(_timed(spark, folder))


def monthly_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events and distinct labels per UTC calendar month."""
    return ops.monthly_event_counts(_timed(spark, folder))


def event_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events and first and last time per label."""
    return ops.event_label_counts(_timed(spark, folder))


def area_lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every fact line with the name of its area code (NULL when unknown)."""
    return lookup_ops.lookup_join(_lines(spark, folder, "area_counts"), _lines(spark, folder, "area_codes"))


def area_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, invalid lines and total count per area name."""
    return lookup_ops.totals_by_name(_lines(spark, folder, "area_counts"), _lines(spark, folder, "area_codes"))


def unmatched_area_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Fact codes missing from the lookup, with their line counts."""
    return lookup_ops.unmatched_codes(_lines(spark, folder, "area_counts"), _lines(spark, folder, "area_codes"))


def lookup_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup codes that occur on more than one line."""
    return lookup_ops.lookup_conflicts(_lines(spark, folder, "area_codes"))


def write_key_value_sums(spark: SparkSession, folder: str, out: str, mode: str = "errorifexists") -> int:
    """Write ``key<TAB>total`` lines; returns the number of skipped (unparsable) lines."""
    pairs = ops.parse_key_values(_lines(spark, folder, "kv_lines"))
    seen = Observation("skipped")
    observed = pairs.observe(seen, F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("skipped"))
    write_text(ops.key_value_sums(observed), out, ["key", "total"], mode=mode)
    return int(seen.get["skipped"])


def write_yearly_max(spark: SparkSession, folder: str, out: str, mode: str = "errorifexists") -> None:
    """Write ``year<TAB>max`` lines."""
    write_text(yearly_max_temperature(spark, folder), out, ["year", "max_temp"], mode=mode)


def write_weighted_month_counters(spark: SparkSession, folder: str, out: str, mode: str = "errorifexists") -> dict:
    """Write ``NAME<TAB>value`` lines and return the counters, collected as job metrics."""
    events = _timed(spark, folder)
    month = F.col("month")
    seen = Observation("counters")
    observed = events.observe(
        seen,
        *[
            F.coalesce(F.sum(F.when(month == m, F.lit(w).cast("bigint"))), F.lit(0).cast("bigint")).alias(name)
            for name, m, w in ops.MONTH_COUNTER_WEIGHTS
        ],
    )
    write_text(ops.weighted_month_counters(observed), out, ["counter", "value"], mode=mode)
    return {name: int(seen.get[name]) for name, _, _ in ops.MONTH_COUNTER_WEIGHTS}


def write_area_lookup_join(spark: SparkSession, folder: str, out: str, mode: str = "errorifexists") -> None:
    """Write ``name<TAB>original line`` lines; fails when the lookup holds no valid row."""
    write_text(area_lookup_join(spark, folder), out, ["name", "line"], mode=mode)
