"""Groups of people that age, gender and weight can't narrow down any further.

People of one gender are cut in two at a birth year or weight, and the parts
again, as long as both sides keep enough people. Only counts take part in
this: one row per gender, birth year and weight, however many people share
them. A gender with too many such rows for one task is first cut by Spark,
near the middle, until every part fits.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.session import cut_lineage

# Distinct pairs of birth year and weight that one task divides: a few MB.
TASK_CELLS = 50_000


def _best_cut(values: np.ndarray, people: np.ndarray) -> tuple[int, int]:
    """People on the smaller side of the most even cut, and the greatest value below that cut."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    below = np.cumsum(people[order])
    ends = np.flatnonzero(values[1:] != values[:-1])
    if not len(ends):
        return 0, 0
    smaller = np.minimum(below[ends], below[-1] - below[ends])
    best = int(smaller.argmax())
    return int(smaller[best]), int(values[ends[best]])


def divide(born: np.ndarray, weight: np.ndarray, people: np.ndarray, least: int) -> list[np.ndarray]:
    """Rows of each group, none of which a cut would leave with ``least`` people on both sides."""
    groups, undecided = [], [np.arange(len(born))]
    while undecided:
        rows = undecided.pop()
        cuts = [(*_best_cut(values[rows], people[rows]), values) for values in (born, weight)]
        smaller, highest, values = max(cuts, key=lambda cut: cut[0])
        if smaller < least:
            groups.append(rows)
        else:
            low = values[rows] <= highest
            undecided += [rows[low], rows[~low]]
    return groups


def _halve_large_parts(cells: DataFrame) -> DataFrame:
    """Add ``part``: a gender's cells in pieces of at most :data:`TASK_CELLS`, cut at a year or weight.

    Cells of one year differ in weight. So one of the two medians always
    leaves about a quarter of the cells or more on either side.
    """
    part = ["gender", "part"]
    cells = cells.withColumn("part", F.lit(""))
    while True:
        cells = cut_lineage(cells)
        large = cells.groupBy(part).agg(
            F.count("*").alias("size"),
            F.percentile_approx("born", 0.5).alias("year"),
            F.percentile_approx("weight", 0.5).alias("middle"),
        )
        large = cut_lineage(large.where(F.col("size") > TASK_CELLS))
        if large.isEmpty():
            return cells
        sides = [
            F.col("born") < F.col("year"),
            F.col("born") <= F.col("year"),
            F.col("weight") < F.col("middle"),
            F.col("weight") <= F.col("middle"),
        ]
        counts = [F.count_if(side) for side in sides]
        evenness = [F.struct(F.least(n, F.first("size") - n), F.lit(i).alias("cut")) for i, n in enumerate(counts)]
        cuts = cells.join(large, part).groupBy(part).agg(F.array_max(F.array(*evenness))["cut"].alias("cut"))
        low = F.element_at(F.array(*sides), F.col("cut") + 1)
        side = F.when(low, "0").when(~low, "1").otherwise("")
        cells = cells.join(large.join(cuts, part), part, "left").select(
            "gender", "born", "weight", "people", F.concat("part", side).alias("part")
        )


def anonymous_groups(patients: DataFrame, least: int = 5) -> DataFrame:
    """Patients per disease in groups of at least ``least`` people with one gender and near ages and weights.

    Takes one row per patient with ``gender``, ``born`` (a year), ``weight``
    (an integer) and ``disease``. Returns ``gender, born_from, born_to,
    weight_from, weight_to, disease, patients``. A group spans exactly its
    people's years and weights, nobody fits two groups, and no group could be
    cut once more. Genders with fewer than ``least`` people are withheld, and
    so are rows without a gender, year or weight. Counts without any
    identifier are kept in the checkpoint folder while the job runs.
    """
    cell = ["gender", "born", "weight"]
    diseases = cut_lineage(patients.dropna(subset=cell).groupBy(*cell, "disease").agg(F.count("*").alias("patients")))
    cells = _halve_large_parts(diseases.groupBy(cell).agg(F.sum("patients").alias("people")))

    def grouped(part: pd.DataFrame) -> pd.DataFrame:
        born, weight, people = (part[name].to_numpy() for name in ("born", "weight", "people"))
        spans = np.zeros((len(part), 4), np.int64)
        size = np.zeros(len(part), np.int64)
        for rows in divide(born, weight, people, least):
            spans[rows] = born[rows].min(), born[rows].max(), weight[rows].min(), weight[rows].max()
            size[rows] = people[rows].sum()
        spanned = part[cell].assign(**dict(zip(("born_from", "born_to", "weight_from", "weight_to"), spans.T)))
        return spanned[size >= least]

    spans = cells.groupBy("gender", "part").applyInPandas(
        grouped, "gender string, born int, weight long, born_from int, born_to int, weight_from long, weight_to long"
    )
    group = ["gender", "born_from", "born_to", "weight_from", "weight_to"]
    return diseases.join(spans, cell).groupBy(*group, "disease").agg(F.sum("patients").alias("patients"))
