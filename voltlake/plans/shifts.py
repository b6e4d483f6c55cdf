"""When the load level of a substation shifted for good."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.operators.cleanse import dedup_exact
from voltlake.sources.tables import load

#: Costs that differ by less than this part of the series' spread are equal.
_EQUAL = 1e-11


def best_levels(values: np.ndarray) -> list[int]:
    """Where each level starts in the division of ``values`` that costs least.

    The cost is the squared distance of all values from the mean of their level, plus
    2 * v * ln(n) for each level after the first, where v is half the mean squared difference
    of neighbours.  Of equally good divisions, one with the fewest levels is taken.

    The best division up to a value extends the best one up to an earlier value.  Starts that
    can't be part of a best division any more are dropped on the way.
    """
    n = len(values)
    if n < 2:
        return [0]
    values = values - values.mean()
    penalty = float((np.diff(values) ** 2).sum() / (n - 1) * np.log(n))
    slack = _EQUAL * float((values**2).sum())
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (values, values**2))
    cost, levels, begin = np.zeros(n + 1), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    cost[0] = -penalty
    starts = np.array([0])
    for end in range(1, n + 1):
        total = sums[end] - sums[starts]
        without = cost[starts] + squares[end] - squares[starts] - total**2 / (end - starts)
        costs = without + penalty
        equal = np.flatnonzero(costs <= costs.min() + slack)
        best = equal[np.argmin(levels[starts[equal]])]
        cost[end], levels[end], begin[end] = costs[best], levels[starts[best]] + 1, starts[best]
        starts = np.append(starts[without <= cost[end] + slack], end)
    found, end = [], n
    while end:
        end = int(begin[end])
        found.append(end)
    return found[::-1]


def load_levels(grid: DataFrame) -> DataFrame:
    """One row for each level of a substation's load, from its mean load on each reading date.

    A task holds the series of one substation at a time: one number for each date, however many
    rows report it.
    """
    known = dedup_exact(grid).where(F.col("active_load_mw").isNotNull() & ~F.isnan("active_load_mw"))
    series = known.groupBy("substation_id", "reading_date").agg(F.avg("active_load_mw").alias("load"))

    def divide(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("reading_date")
        loads, dates = rows["load"].to_numpy(), rows["reading_date"].to_numpy()
        starts = best_levels(loads)
        ends = [*starts[1:], len(loads)]
        means = np.array([loads[a:b].mean() for a, b in zip(starts, ends)])
        return pd.DataFrame({
            "substation_id": rows["substation_id"].iloc[0],
            "level": range(1, len(starts) + 1),
            "from_date": [dates[a] for a in starts],
            "to_date": [dates[b - 1] for b in ends],
            "cycles": np.diff([*starts, len(loads)]),
            "avg_load_mw": means,
            "shift_mw": [None, *np.diff(means)],
        })

    return series.groupBy("substation_id").applyInPandas(
        divide, "substation_id string, level int, from_date date, to_date date, cycles long, avg_load_mw double, shift_mw double"
    )


def substation_load_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_levels(load(spark, source_dir, "grid_readings"))
