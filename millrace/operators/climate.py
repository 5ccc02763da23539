"""Lasting shifts in a station's temperatures, found by pruned dynamic programming."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Values in a period at least, and the penalty per period in variances and logarithms of the series' length.
LEAST_VALUES = 30
PENALTY = 3.0


def change_points(values: np.ndarray, least: int = LEAST_VALUES, penalty: float = PENALTY) -> list[int]:
    """First places of the periods that divide ``values`` best.

    Minimizes the squared deviations from the periods' means plus ``penalty *
    v * ln(n)`` per period, with ``v`` half the mean squared difference of
    successive values; ties go to fewer periods. A beginning that is
    worse than a later one, even without the later one's penalty, can't become
    better again, so it is dropped once a period may begin at the later one.
    """
    n = len(values)
    variance = float(np.mean(np.diff(values) ** 2)) / 2 if n > 1 else 0.0
    if n < 2 * least or variance == 0:
        return [0]
    sums = np.concatenate(([0.0], np.cumsum(values)))
    squares = np.concatenate(([0.0], np.cumsum(values**2)))
    price = penalty * variance * np.log(n)
    best, periods, back = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    starts = np.array([0])
    worse: dict[int, np.ndarray] = {}
    for stop in range(least, n + 1):
        if stop - least >= least:
            starts = np.append(starts, stop - least)
        if stop in worse:
            starts = starts[~np.isin(starts, worse.pop(stop))]
        within = squares[stop] - squares[starts] - (sums[stop] - sums[starts]) ** 2 / (stop - starts)
        costs = best[starts] + within
        least_cost = costs.min()
        ties = np.flatnonzero(costs <= least_cost + 1e-9 * variance)
        chosen = ties[np.argmin(periods[starts[ties]])]
        best[stop], periods[stop], back[stop] = costs[chosen] + price, periods[starts[chosen]] + 1, starts[chosen]
        dropped = starts[costs > best[stop] + 1e-6 * variance]
        if len(dropped):
            worse[stop + least] = dropped
    found, stop = [], n
    while stop:
        stop = int(back[stop])
        found.append(stop)
    return found[::-1]


def _periods(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("date")
    values = series["t_max"].to_numpy(np.float64)
    values = values - series.groupby(series["date"].map(lambda day: day.month))["t_max"].transform("mean").to_numpy()
    bounds = [*change_points(values), len(values)]
    dates = series["date"].to_numpy()
    return pd.DataFrame(
        {
            "station": series["station"].iloc[0],
            "first_date": dates[bounds[:-1]],
            "last_date": dates[[stop - 1 for stop in bounds[1:]]],
            "readings": np.diff(bounds),
            "deviation": [round(float(values[a:b].mean()), 6) + 0.0 for a, b in zip(bounds, bounds[1:])],
        }
    )


def climate_shifts(current: DataFrame) -> DataFrame:
    """``station, first_date, last_date, readings, deviation``: periods of unlike temperature per station.

    Takes current readings, at most one per station and day, so a station's
    series is bounded by the calendar. Each maximum counts as its difference
    from the station's mean for the calendar month.
    """
    measured = current.where(F.col("t_max").isNotNull()).select("station", "date", "t_max")
    schema = "station string, first_date date, last_date date, readings bigint, deviation double"
    return measured.groupBy("station").applyInPandas(_periods, schema)
