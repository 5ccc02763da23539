"""Research releases of patient data keep their promises. All patients are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest

from millrace.operators import anonymity
from millrace.plans import patients as plans
from tests.compare import duck

PATIENT = "gender string, born int, weight long, disease string"


def check_release(people: list[tuple], released: list, least: int = 5) -> None:
    """Compare a release with the people it was made from, each a ``(gender, born, weight, disease)``."""
    groups = defaultdict(Counter)
    for row in released:
        groups[row[:5]][row.disease] += row.patients
    members = defaultdict(list)
    sizes = Counter(gender for gender, *_ in people)
    for person in people:
        gender, born, weight, _ = person
        fits = [g for g in groups if g[0] == gender and g[1] <= born <= g[2] and g[3] <= weight <= g[4]]
        assert len(fits) == (sizes[gender] >= least)
        if fits:
            members[fits[0]].append(person)
    assert set(members) == set(groups)
    for group, inside in members.items():
        assert len(inside) >= least and groups[group] == Counter(disease for *_, disease in inside)
        for values, span in (([p[1] for p in inside], group[1:3]), ([p[2] for p in inside], group[3:5])):
            assert (min(values), max(values)) == span
            assert not any(least <= sum(v <= cut for v in values) <= len(values) - least for cut in values)


@pytest.mark.parametrize("cells", [50_000, 50])
def test_groups_are_as_small_as_allowed(spark, monkeypatch, cells):
    monkeypatch.setattr(anonymity, "TASK_CELLS", cells)
    rng = random.Random(7)
    people = [(g, rng.randint(1930, 2010), int(rng.gauss(70, 15)), rng.choice("abc")) for g in "MF" for _ in range(400)]
    people += [("F", 1950, rng.randint(0, 10**6), "a") for _ in range(300)]  # one year, all weights
    people += [("", 1980, 70, "")] * 11 + [("x", 1980, 70, "a")] * 4 + [("y", 1900 + i, -(2**63), None) for i in range(9)]
    rows = spark.createDataFrame([*people, (None, 1980, 70, "a"), ("M", None, 70, "a"), ("M", 1980, None, "a")], PATIENT)
    check_release(people, anonymity.anonymous_groups(rows).collect())


def test_no_patients_no_groups(spark):
    assert anonymity.anonymous_groups(spark.createDataFrame([], PATIENT)).count() == 0


# The patients that a release is made from: the last usable line of each.
PEOPLE_SQL = r"""
WITH split AS (SELECT path, byte_offset, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM patient_lines),
usable AS (
    SELECT path, byte_offset, f[1] AS id, f[7] AS gender, f[8] AS disease, try_cast(f[9] AS BIGINT) AS weight,
           year(coalesce(CASE WHEN regexp_full_match(f[3], '\d{4}-\d\d-\d\d') THEN try_strptime(f[3], '%Y-%m-%d') END,
                         CASE WHEN regexp_full_match(f[3], '\d\d/\d\d/\d{4}') THEN try_strptime(f[3], '%d/%m/%Y') END)) AS born
    FROM split WHERE len(f) = 9 AND f[1] <> '' AND regexp_full_match(f[9], '[+-]?\d+')
)
SELECT gender, born, weight, disease FROM usable WHERE born IS NOT NULL AND weight IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY path DESC, byte_offset DESC) = 1
"""


@pytest.mark.parametrize("folder_name", ["tiny", "odd"])
def test_release_of_the_patient_table(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    people = duck(folder).sql(PEOPLE_SQL).fetchall()
    check_release(people, plans.patient_research_release(spark, folder).collect())


def test_written_release_names_no_rejected_patient(spark, tiny, scratch):
    out, quarantine = os.path.join(scratch, "release"), os.path.join(scratch, "quarantine")
    plans.write_research_release(spark, tiny, out, quarantine)
    rejected = spark.read.parquet(quarantine)
    assert rejected.columns == ["path", "byte_offset", "reason"]
    reasons = {row.reason for row in rejected.select("reason").distinct().collect()}
    assert {"expected 9 fields", "invalid date of birth", "invalid weight"} >= reasons and reasons
    assert spark.read.parquet(out).count() == plans.patient_research_release(spark, tiny).count() > 0
