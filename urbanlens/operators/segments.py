"""When a monthly series changed course: straight lines over the best division into segments."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST = 24
PENALTY = 4
LEAST_ERROR = 1e-9
_ROUNDING = 1e-12


def line_errors(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared error of the least-squares line over rows i to j - 1, for every i < j."""
    x, y = x - x.mean(), y - y.mean()
    sums = [np.append(0.0, np.cumsum(v)) for v in (np.ones(len(x)), x, y, x * x, x * y, y * y)]
    n, sx, sy, sxx, sxy, syy = (s[None, :] - s[:, None] for s in sums)
    n = np.maximum(n, 1)
    vx, vxy, vy = sxx - sx * sx / n, sxy - sx * sy / n, syy - sy * sy / n
    return np.maximum(vy - np.divide(vxy * vxy, vx, out=np.zeros_like(vx), where=vx > _ROUNDING), 0)


def best_cuts(x: np.ndarray, y: np.ndarray, shortest: int = SHORTEST, penalty: float = PENALTY) -> list[int]:
    """The first rows of the segments after the first one.

    Of all divisions into s segments, each of ``shortest`` rows or more if s > 1, the one with the smallest
    n ln(max(error / n, 1e-9)) + penalty s ln(n). On ties, the fewest segments and then the earliest cuts.
    """
    n = len(x)
    errors = line_errors(x, y)
    allowed = np.where(np.subtract.outer(np.arange(n + 1), np.arange(n + 1)).T >= shortest, errors, np.inf)
    rest = [None, allowed[:, n]]
    floor = LEAST_ERROR * n

    def cost(error: float, segments: int) -> float:
        return n * math.log(max(error, floor) / n) + penalty * segments * math.log(n)

    best, lowest = 1, cost(errors[0, n], 1)
    for s in range(2, n // shortest + 1):
        rest.append((allowed + rest[-1][None, :]).min(axis=1))
        if cost(rest[s][0], s) < lowest - 1e-9:
            best, lowest = s, cost(rest[s][0], s)
    cuts, at, budget = [], 0, max(rest[best][0], floor) + _ROUNDING
    for s in range(best - 1, 0, -1):
        cut = int(np.flatnonzero(allowed[at] + rest[s] <= budget)[0])
        budget -= allowed[at, cut]
        cuts.append(cut)
        at = cut
    return cuts


def trend_segments(monthly: DataFrame, value: str, by: Sequence[str], shortest: int = SHORTEST) -> DataFrame:
    """The segments of every group's monthly series of ``value``, one row each.

    ``trend`` is the slope per calendar month (null for a single row) and
    ``level_change`` how far the segment's line starts from where the line before it had come. A group
    has one row per month, so it is as small as its history is short. Rows without a month or value are left out.
    """
    columns = [*by, "segment", "first_month", "last_month", "months", "trend", "level_change"]
    types = ", ".join(f"`{c}` {monthly.schema[c].dataType.simpleString()}" for c in by)

    def divide(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("month")
        month = pd.to_datetime(group["month"])
        x = (month.dt.year * 12 + month.dt.month).to_numpy(float)
        y = group["value"].to_numpy(float)
        firsts = [0, *best_cuts(x, y, shortest)]
        found, line = [], None
        for k, (a, b) in enumerate(zip(firsts, [*firsts[1:], len(x)])):
            slope, level = 0.0, y[a:b].mean()
            if b - a > 1:
                apart = x[a:b] - x[a:b].mean()
                slope = float(apart @ y[a:b] / (apart @ apart))
                level -= slope * (x[a:b].mean() - x[a])
            change = None if line is None else level - (line[1] + line[0] * (x[a] - line[2]))
            line = slope, level, x[a]
            found.append((*group[list(by)].iloc[0], k + 1, group["month"].iloc[a], group["month"].iloc[b - 1], b - a,
                          slope if b - a > 1 else None, change))
        return pd.DataFrame(found, columns=columns)

    rows = monthly.select(*by, "month", F.col(value).cast("double").alias("value")).where("month is not null and value is not null")
    return rows.groupBy(*by).applyInPandas(
        divide, f"{types}, segment int, first_month date, last_month date, months long, trend double, level_change double")
