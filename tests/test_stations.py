"""Station networks and listed files on small rows built for the tests."""

from __future__ import annotations

import itertools
import math
import os
import random

import pytest

from millrace.operators import stations
from millrace.plans import images


def distance(a: tuple, b: tuple) -> float:
    (lon1, lat1), (lon2, lat2) = ((math.radians(x) for x in p) for p in (a, b))
    h = math.sin((lat1 - lat2) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


@pytest.mark.parametrize("limit", [100.0, 3000.0, 25_000.0])
def test_nearby_stations_match_all_pairs(spark, limit):
    rng = random.Random(3)
    centres = [(179.9, 10.0), (0.0, 89.9), (30.0, -90.0), (12.0, 50.0)]
    places = {f"s{i}": (lon + rng.uniform(-1.5, 1.5), max(-90.0, min(90.0, lat + rng.uniform(-1, 1)))) for i, (lon, lat) in enumerate(centres * 12)}
    places = {name: ((lon + 180) % 360 - 180, lat) for name, (lon, lat) in places.items()} | {"twin": places["s0"], "lost": (None, 5.0)}
    rows = spark.createDataFrame([(name, *place) for name, place in places.items()], "station string, longitude double, latitude double")
    got = {(r.station, r.other) for r in stations.nearby_stations(rows, limit).collect()}
    want = {(a, b) for a, b in itertools.permutations(places, 2) if "lost" not in (a, b) and distance(places[a], places[b]) <= limit}
    assert got == want and len(want) > 50


def test_gaps_are_filled_from_the_day_s_neighbours(spark):
    rows = [
        ("a", "2020-01-01", 1.0, 179.9, 0.0), ("a", "2020-01-04", None, 179.9, 0.0),
        ("b", "2020-01-02", 4.0, -179.9, 0.0), ("b", "2020-01-03", None, -179.9, 0.0), ("b", "2020-01-04", 6.0, -179.9, 0.0),
        ("c", "2020-01-04", 8.0, 179.9, 0.1), ("d", "2020-01-02", 99.0, None, 0.0), ("d", "2020-01-03", None, None, 0.0),
    ]
    current = spark.createDataFrame(rows, "station string, date string, t_max double, longitude double, latitude double")
    got = {(r.station, r.date.day): (r.measured, r.nearby, r.t_max) for r in stations.fill_gaps(current.withColumn("date", current.date.cast("date"))).collect()}
    assert got == {
        ("a", 1): (1.0, 0, 1.0), ("a", 2): (None, 1, 4.0), ("a", 3): (None, 0, None), ("a", 4): (None, 2, 7.0),
        ("b", 2): (4.0, 0, 4.0), ("b", 3): (None, 0, None), ("b", 4): (6.0, 1, 6.0),
        ("c", 4): (8.0, 1, 8.0), ("d", 2): (99.0, 0, 99.0), ("d", 3): (None, 0, None),
    }


def test_listed_files_are_packed_and_indexed(spark, scratch):
    files = {"b/one 1%20.PNG": b"\x00x", "b/two.gif": b"\x00x", "a/three.gz": b"\x1f\x8b plain", "empty": b"", "a/unlisted": b"\x00x"}
    for name, content in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/in/{name}"), exist_ok=True)
        with open(f"{scratch}/in/{name}", "wb") as handle:
            handle.write(content)
    lines = ["/b/one 1%20.PNG\r", "/b/two.gif", "", "\r", "/b/two.gif\r", "/a/three.gz", "/empty"]
    lists = spark.createDataFrame([(line,) for line in lines], "line string")
    index = images.pack_listed_files(spark, lists, f"{scratch}/in", f"{scratch}/out")
    got = {r.path: (r.times, r.length, r.survivor) for r in index.collect()}
    assert got == {
        "/b/one 1%20.PNG": (1, 2, "/b/one 1%20.PNG"), "/b/two.gif": (2, 2, "/b/one 1%20.PNG"),
        "/a/three.gz": (1, 8, "/a/three.gz"), "/empty": (1, 0, "/empty"),
    }
    packed = {r.path: bytes(r.content) for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert packed == {path: files[path[1:]] for path in got}
    images.write_survivors(index, f"{scratch}/survivors")
    assert spark.read.text(f"{scratch}/survivors").count() == 3
    missing = spark.createDataFrame([("/a/missing",)], "line string")
    with pytest.raises(Exception, match="missing"):
        images.pack_listed_files(spark, missing, f"{scratch}/in", f"{scratch}/never").count()
