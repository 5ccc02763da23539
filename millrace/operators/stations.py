"""Networks of weather stations: who is nearby, and readings estimated from neighbours.

Stations are compared as points in space, not by degrees. The space is divided
into cubes as wide as the distance limit, so two stations within the limit lie in
the same or in adjoining cubes. Neither the poles nor the 180th meridian
need special care, and no station is compared with the whole network.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import control_trim, parse_reading
from millrace.operators.latest import latest_delivery_per_key
from millrace.operators.weather import parse_weather

EARTH_RADIUS_KM = 6371.0
# Fixed-width layout: (first character, length), 1-based.
LONGITUDE = (22, 8)
LATITUDE = (30, 8)


def current_located_readings(lines: DataFrame) -> DataFrame:
    """``station, date, t_max, longitude, latitude``: one current reading per station and date."""
    parsed = parse_weather(lines).where(F.col("reason").isNull())
    place = [
        parse_reading(control_trim(F.col("line").substr(*at))).alias(name)
        for name, at in (("longitude", LONGITUDE), ("latitude", LATITUDE))
    ]
    located = parsed.select("path", "byte_offset", "station", "date", "t_max", *place)
    return latest_delivery_per_key(located, ["station", "date"]).drop("path", "byte_offset")


def _point(longitude: Column, latitude: Column) -> list[Column]:
    """Coordinates on a sphere of radius 1."""
    lon, lat = F.radians(longitude), F.radians(latitude)
    return [(F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")]


def nearby_stations(positions: DataFrame, limit_km: float) -> DataFrame:
    """``station, other, km``: all pairs at most ``limit_km`` apart on a great circle, in both directions.

    ``positions`` has one row per ``station`` with ``longitude`` and
    ``latitude`` in degrees; stations without both are near nobody.
    """
    # The straight line between points that far apart, a little longer against rounding.
    width = 2 * math.sin(min(limit_km / EARTH_RADIUS_KM, math.pi) / 2) * (1 + 1e-9) + 1e-12
    points = positions.where("longitude is not null and latitude is not null").select(
        "station", *_point(F.col("longitude"), F.col("latitude"))
    )
    cell = [F.floor(F.col(axis) / width) for axis in "xyz"]
    around = F.array(*[F.lit(step) for step in (-1, 0, 1)])
    near = points.select("*", *[c.alias(f"c{axis}") for axis, c in zip("xyz", cell)])
    reach = near
    for axis in "xyz":
        reach = reach.withColumn("step", F.explode(around)).withColumn(f"c{axis}", F.col(f"c{axis}") + F.col("step")).drop("step")
    cells = ["cx", "cy", "cz"]
    others = near.select(*cells, F.col("station").alias("other"), *[F.col(axis).alias(f"other_{axis}") for axis in "xyz"])
    squared = sum((F.col(axis) - F.col(f"other_{axis}")) ** 2 for axis in "xyz")
    km = 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(squared) / 2, F.lit(1.0)))
    pairs = reach.join(others, cells).where("station <> other").select("station", "other", km.alias("km"))
    return pairs.where(F.col("km") <= limit_km)


def fill_gaps(current: DataFrame, limit_km: float = 100.0) -> DataFrame:
    """Every station's calendar days with measured or estimated maxima.

    ``station, date, measured, nearby, t_max`` for each day from a station's
    first to its last reading: ``nearby`` counts the other stations within
    ``limit_km`` that measured a maximum that day, and their mean stands in for
    a missing one. A station stands where its latest reading says.
    """
    spans = current.groupBy("station").agg(
        F.min("date").alias("first"),
        F.max("date").alias("last"),
        F.max_by(F.struct("longitude", "latitude"), "date").alias("place"),
    )
    days = spans.select("station", F.explode(F.sequence("first", "last")).alias("date"))
    measured = current.where(F.col("t_max").isNotNull()).select("station", "date", F.col("t_max").alias("measured"))
    pairs = nearby_stations(spans.select("station", "place.*"), limit_km).select(F.col("station").alias("for"), F.col("other").alias("station"))
    estimates = (
        measured.join(pairs, "station")
        .groupBy(F.col("for").alias("station"), "date")
        .agg(F.count(F.lit(1)).alias("nearby"), F.avg("measured").alias("estimate"))
    )
    filled = days.join(measured, ["station", "date"], "left").join(estimates, ["station", "date"], "left")
    return filled.select(
        "station",
        "date",
        "measured",
        F.coalesce("nearby", F.lit(0)).alias("nearby"),
        F.coalesce("measured", "estimate").alias("t_max"),
    )
