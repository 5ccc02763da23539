"""Daily station weather readings in a fixed-width layout.

Positions are 1-based characters: station 1-5, date ``yyyyMMdd`` 7-14,
daily maximum 39-45 and minimum 47-53. ``-9999.0``, ``NaN`` and non-numbers
are missing readings (NULL). A line is well-formed when it has at least 53
characters and a valid date.

Monthly files arrive in ``delivery=<date>`` folders and late corrections
repeat some station-days; the *current* reading of a station-day is the one
from the newest delivery (ties to the greater path, then byte offset).

Per-station windows below run over current readings, which hold at most one
row per station and calendar day, so a window partition is bounded by the
calendar (about 36,600 rows per century) whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions import control_trim, parse_date, parse_reading
from millrace.operators.staging import parsed_once
from millrace.operators.latest import delivery_date, first_per_key, latest_delivery_per_key

# Fixed-width layout: (first character, length), 1-based.
STATION = (1, 5)
DATE = (7, 8)
T_MAX = (39, 7)
T_MIN = (47, 7)
MIN_LENGTH = 53

# Strict thresholds, in degrees Celsius: a hot day's maximum is above 40, a
# cold day's minimum below 10.
HOT_ABOVE = 40.0
COLD_BELOW = 10.0


def _slice(pos: tuple[int, int]):
    return F.col("line").substr(pos[0], pos[1])


def parse_weather(lines: DataFrame) -> DataFrame:
    """Typed readings plus ``line`` and ``reason`` (NULL for a well-formed line)."""
    typed = lines.select(
        "path",
        "byte_offset",
        control_trim(_slice(STATION)).alias("station"),
        parse_date(_slice(DATE), "yyyyMMdd").alias("date"),
        parse_reading(control_trim(_slice(T_MAX))).alias("t_max"),
        parse_reading(control_trim(_slice(T_MIN))).alias("t_min"),
        "line",
        F.length("line").alias("_len"),
    )
    reason = (
        F.when(F.col("line").isNull(), F.lit("missing line"))
        .when(F.col("_len") < MIN_LENGTH, F.lit("shorter than 53 characters"))
        .when(F.col("date").isNull(), F.lit("invalid date"))
    )
    return parsed_once(typed.select(*[c for c in typed.columns if c != "_len"], reason.alias("reason")))


def readings(lines: DataFrame) -> DataFrame:
    """``path, byte_offset, station, date, t_max, t_min`` of every well-formed line."""
    return parse_weather(lines).where(F.col("reason").isNull()).drop("line", "reason")


def current_readings(lines: DataFrame) -> DataFrame:
    """One current reading per station and date (the daily upsert)."""
    return latest_delivery_per_key(readings(lines), ["station", "date"]).select(
        "station", "date", "t_max", "t_min", "path", "byte_offset"
    )


def _month_text(date_col: str = "date"):
    return F.date_format(F.col(date_col), "MM")


def monthly_extremes(read: DataFrame) -> DataFrame:
    """``month, max_value, min_value`` pooling all stations and years; NULL when a month has none."""
    return read.groupBy(_month_text().alias("month")).agg(
        F.max("t_max").alias("max_value"), F.min("t_min").alias("min_value")
    )


def monthly_max(read: DataFrame) -> DataFrame:
    """``month, max_value`` for months with at least one numeric maximum."""
    return (
        read.where(F.col("t_max").isNotNull())
        .groupBy(_month_text().alias("month"))
        .agg(F.max("t_max").alias("max_value"))
    )


def hot_cold_days(read: DataFrame, hot: float = HOT_ABOVE, cold: float = COLD_BELOW) -> DataFrame:
    """``label, date, temp``: the hottest maximum above ``hot`` and coldest minimum below ``cold`` per date.

    One scan emits up to two tagged candidates per reading; a single grouped
    ``max`` then serves both labels (the cold side is negated so its minimum
    becomes a maximum).
    """
    hot_row = F.when(F.col("t_max") > F.lit(hot), F.struct(F.lit("Hot Day").alias("label"), F.col("t_max").alias("v")))
    cold_row = F.when(
        F.col("t_min") < F.lit(cold), F.struct(F.lit("Cold Day").alias("label"), (-F.col("t_min")).alias("v"))
    )
    tagged = read.select("date", F.explode(F.array(hot_row, cold_row)).alias("c")).where(F.col("c").isNotNull())
    best = tagged.groupBy(F.col("c.label").alias("label"), "date").agg(F.max("c.v").alias("v"))
    temp = F.when(F.col("label") == "Hot Day", F.col("v")).otherwise(-F.col("v"))
    return best.select("label", "date", temp.alias("temp"))


def correction_changes(read: DataFrame) -> DataFrame:
    """Station-days delivered more than once with different readings.

    ``station, date, versions, variants, first_t_max, first_t_min,
    current_t_max, current_t_min``: ``versions`` counts the well-formed
    lines of the station-day, ``variants`` the distinct (max, min) pairs
    among them (a missing reading counts as a value); first and current come
    from the oldest and newest delivery. One grouped pass with map-side
    partial aggregation.
    """
    order = F.struct(delivery_date(F.col("path")), F.col("path"), F.col("byte_offset"))
    pair = F.struct("t_max", "t_min")
    per_day = read.groupBy("station", "date").agg(
        F.count(F.lit(1)).alias("versions"),
        F.countDistinct(pair).alias("variants"),
        F.min_by(pair, order).alias("first"),
        F.max_by(pair, order).alias("current"),
    )
    return per_day.where(F.col("variants") > 1).select(
        "station",
        "date",
        "versions",
        "variants",
        F.col("first.t_max").alias("first_t_max"),
        F.col("first.t_min").alias("first_t_min"),
        F.col("current.t_max").alias("current_t_max"),
        F.col("current.t_min").alias("current_t_min"),
    )


def station_monthly_extremes(current: DataFrame) -> DataFrame:
    """``station, year, month, days, max_t_max, min_t_min, mean_t_max``."""
    return current.groupBy(
        "station", F.year("date").cast("int").alias("year"), F.month("date").cast("int").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("days"),
        F.max("t_max").alias("max_t_max"),
        F.min("t_min").alias("min_t_min"),
        F.avg("t_max").alias("mean_t_max"),
    )


def station_yearly_summary(current: DataFrame) -> DataFrame:
    """``station, year, days, missing_max, missing_min, max_t_max, min_t_min, mean_t_max, mean_t_min``."""
    return current.groupBy("station", F.year("date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("days"),
        F.count(F.when(F.col("t_max").isNull(), F.lit(1))).alias("missing_max"),
        F.count(F.when(F.col("t_min").isNull(), F.lit(1))).alias("missing_min"),
        F.max("t_max").alias("max_t_max"),
        F.min("t_min").alias("min_t_min"),
        F.avg("t_max").alias("mean_t_max"),
        F.avg("t_min").alias("mean_t_min"),
    )


def hot_cold_day_counts(current: DataFrame, hot: float = HOT_ABOVE, cold: float = COLD_BELOW) -> DataFrame:
    """``station, year, days, hot_days, cold_days`` with strict thresholds."""
    return current.groupBy("station", F.year("date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("days"),
        F.count(F.when(F.col("t_max") > F.lit(hot), F.lit(1))).alias("hot_days"),
        F.count(F.when(F.col("t_min") < F.lit(cold), F.lit(1))).alias("cold_days"),
    )


def missing_report(current: DataFrame) -> DataFrame:
    """``station, first_date, last_date, days, gap_days, missing_max, missing_min, missing_both``."""
    null_max, null_min = F.col("t_max").isNull(), F.col("t_min").isNull()
    per_station = current.groupBy("station").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("days"),
        F.count(F.when(null_max, F.lit(1))).alias("missing_max"),
        F.count(F.when(null_min, F.lit(1))).alias("missing_min"),
        F.count(F.when(null_max & null_min, F.lit(1))).alias("missing_both"),
    )
    span = F.datediff("last_date", "first_date") + F.lit(1)
    return per_station.select(
        "station",
        "first_date",
        "last_date",
        "days",
        (span - F.col("days")).cast("bigint").alias("gap_days"),
        "missing_max",
        "missing_min",
        "missing_both",
    )


def monthly_coverage(current: DataFrame) -> DataFrame:
    """``station, year, month, days, days_in_month, coverage`` of current readings.

    ``coverage`` is the share of the month's calendar days with a reading,
    so partial deliveries stand out.
    """
    per_month = current.groupBy(
        "station", F.year("date").cast("int").alias("year"), F.month("date").cast("int").alias("month")
    ).agg(F.count(F.lit(1)).alias("days"), F.min("date").alias("_any_day"))
    days_in_month = F.dayofmonth(F.last_day("_any_day")).cast("int")
    return per_month.select(
        "station",
        "year",
        "month",
        "days",
        days_in_month.alias("days_in_month"),
        (F.col("days") / days_in_month).alias("coverage"),
    )


def inconsistent_readings(current: DataFrame) -> DataFrame:
    """``station, date, t_max, t_min`` where the maximum is below the minimum."""
    return current.where(F.col("t_max") < F.col("t_min")).select("station", "date", "t_max", "t_min")


def first_reading_per_station(read: DataFrame) -> DataFrame:
    """Each station's smallest well-formed line by ``(date, path, byte_offset)``."""
    return first_per_key(read, ["station"], ["date", "path", "byte_offset"]).select(
        "station", "date", "t_max", "t_min", "path", "byte_offset"
    )


def hot_day_streaks(current: DataFrame, hot: float = HOT_ABOVE) -> DataFrame:
    """``station, longest, streak_start, hot_days``: the longest run of consecutive hot days.

    Consecutive hot days share ``day number - rank among hot days``, so each
    run is one group; the earliest of equally long runs wins.
    """
    hot_days = current.where(F.col("t_max") > F.lit(hot)).select("station", "date")
    rank = F.row_number().over(Window.partitionBy("station").orderBy("date"))
    runs = hot_days.select("station", "date", (F.unix_date("date") - rank).alias("run"))
    per_run = runs.groupBy("station", "run").agg(F.count(F.lit(1)).alias("length"), F.min("date").alias("start"))
    best = per_run.groupBy("station").agg(
        F.max(F.struct(F.col("length"), (-F.unix_date("start")).alias("neg_start"))).alias("best"),
        F.sum("length").cast("bigint").alias("hot_days"),
    )
    return best.select(
        "station",
        F.col("best.length").cast("int").alias("longest"),
        F.date_from_unix_date(-F.col("best.neg_start")).alias("streak_start"),
        "hot_days",
    )


def anomaly_flags(current: DataFrame, threshold: float = 3.0) -> DataFrame:
    """``station, date, t_max, mean, sd, z`` for maxima more than ``threshold`` population SDs from the norm.

    The norm is the station's calendar month over all years, computed as a
    window over that (calendar-bounded) partition, so readings are not joined
    back to their group statistics.
    """
    known = current.where(F.col("t_max").isNotNull()).select("station", "date", "t_max")
    norm = Window.partitionBy("station", F.month("date"))
    stats = known.select(
        "station",
        "date",
        "t_max",
        F.avg("t_max").over(norm).alias("mean"),
        F.stddev_pop("t_max").over(norm).alias("sd"),
    )
    flagged = stats.where((F.col("sd") > 0) & (F.abs(F.col("t_max") - F.col("mean")) > F.lit(threshold) * F.col("sd")))
    return flagged.select("station", "date", "t_max", "mean", "sd", ((F.col("t_max") - F.col("mean")) / F.col("sd")).alias("z"))


def monthly_quantiles(read: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``month, n, p50, p90`` of daily maxima: exact counts, approximate quantiles.

    ``percentile_approx`` keeps a bounded summary per group; with the default
    accuracy the rank error is at most 0.01% of the group size.
    """
    known = read.where(F.col("t_max").isNotNull())
    return known.groupBy(_month_text().alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("t_max", [0.5, 0.9], accuracy).alias("q"),
    ).select("month", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def monthly_profiles(current: DataFrame) -> DataFrame:
    """``station, features``: twelve calendar-month mean maxima and twelve mean minima.

    A month a station never reported takes that station's overall mean. A
    station without any maximum, or any minimum, takes the mean of all
    stations for it, so every station has a complete profile.
    """
    month = F.month("date")
    stats = current.groupBy("station").agg(
        *[F.avg(F.when(month == m, F.col("t_max"))).alias(f"max_{m:02d}") for m in range(1, 13)],
        *[F.avg(F.when(month == m, F.col("t_min"))).alias(f"min_{m:02d}") for m in range(1, 13)],
        F.avg("t_max").alias("all_max"),
        F.avg("t_min").alias("all_min"),
    )
    usual = current.agg(F.avg("t_max"), F.avg("t_min")).first()
    filled = [
        F.coalesce(F.col(f"{side}_{m:02d}"), F.col(f"all_{side}"), F.lit(mean), F.lit(0.0))
        for side, mean in zip(("max", "min"), usual)
        for m in range(1, 13)
    ]
    from pyspark.ml.functions import array_to_vector

    return stats.select("station", array_to_vector(F.array(*filled)).alias("features"))


def temperature_clusters(current: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """``station, cluster, distance``: k-means over monthly temperature profiles.

    The profiles (one row per station) are materialized once in the shared
    checkpoint folder, then Spark ML's k-means refines the centres
    iteratively over them. ``k`` is capped by the number of stations; a
    single station forms cluster 0. ``distance`` is the Euclidean distance
    to the station's centre.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import vector_to_array

    from millrace.session import cut_lineage

    profiles = cut_lineage(monthly_profiles(current))
    stations = profiles.count()
    clusters = min(k, stations)
    if clusters < 2:
        return profiles.select("station", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
    model = KMeans(k=clusters, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(profiles)
    centres = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in model.clusterCenters()])
    assigned = model.transform(profiles)
    squares = F.zip_with(
        vector_to_array("features"), F.element_at(centres, F.col("cluster") + 1), lambda a, b: (a - b) * (a - b)
    )
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda acc, x: acc + x))
    return assigned.select("station", F.col("cluster").cast("int").alias("cluster"), distance.alias("distance"))
