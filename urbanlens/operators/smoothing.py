"""Additive damped-trend exponential smoothing for many short series at once.

Each series is one row holding its observed points as a sorted array of
(year, value); gaps are years missing from the array. With level l, trend b,
smoothing alpha, trend smoothing beta and damping phi, every year of the span
computes

    f = l + phi b      e = y - f (0 in a gap)      l = f + alpha e      b = phi b + alpha beta e

and the h-step forecast is l + (phi + ... + phi^h) b.

Fixed parameters run as a JVM ``aggregate`` fold over the array, so no row
leaves the JVM. The optimised fit runs a vectorised NumPy grid search in
``mapInPandas`` over the series rows, then ever finer ones around each series'
best point; at each grid point the best starting state is a 2x2 least-squares
solve, because the errors are affine in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLAT_STD = 1e-6
FIXED = {"alpha": 0.4, "beta": 0.2, "phi": 0.9}


def _year(points: Column, i: int | Column) -> Column:
    return F.element_at(points, i)["year"]


def _value(points: Column, i: int | Column) -> Column:
    return F.element_at(points, i)["value"]


def array_std_pop(values: Column) -> Column:
    """Population standard deviation of a non-empty double array."""
    n = F.size(values).cast("double")
    mean = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x) / n
    ss = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    return F.sqrt(ss / n)


def fixed_state(points: Column, alpha: float = 0.4, beta: float = 0.2, phi: float = 0.9) -> Column:
    """Final (l, b) after smoothing the span of ``points`` with fixed parameters.

    The level starts at the first value and the trend at the slope per year
    between the first two observed values.
    """
    first, last = F.element_at(points, 1), F.element_at(points, -1)
    values = F.map_from_entries(points)
    slope = (_value(points, 2) - _value(points, 1)) / (_year(points, 2) - _year(points, 1))
    init = F.struct(first["value"].alias("l"), slope.alias("b"))

    def step(acc: Column, year: Column) -> Column:
        f = acc["l"] + F.lit(phi) * acc["b"]
        e = F.coalesce(F.try_element_at(values, year) - f, F.lit(0.0))
        return F.struct((f + F.lit(alpha) * e).alias("l"),
                        (F.lit(phi) * acc["b"] + F.lit(alpha * beta) * e).alias("b"))

    return F.aggregate(F.sequence(first["year"], last["year"]), init, step)


def damping_sum(phi: Column | float, h: Column) -> Column:
    """phi + phi^2 + ... + phi^h."""
    p = phi if isinstance(phi, Column) else F.lit(float(phi))
    return p * (F.lit(1.0) - F.pow(p, h)) / (F.lit(1.0) - p)


def forecast_value(level: Column, trend: Column, phi: Column | float, h: Column, flat: Column,
                   last_value: Column) -> Column:
    """h-step forecast, the last value for flat series, floored at 0."""
    raw = F.when(flat, last_value).otherwise(level + damping_sum(phi, h) * trend)
    return F.when(raw < 0, F.lit(0.0)).otherwise(raw)


def is_flat(points: Column) -> Column:
    """Observed values with population standard deviation below 1e-6."""
    return array_std_pop(F.transform(points, lambda p: p["value"])) < FLAT_STD


# Grid of smoothing parameters searched by the optimised fit: level smoothing
# alpha, trend smoothing beta (kept no larger than alpha) and damping phi.
ALPHAS = [0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]
BETAS = [0.0, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.7, 1.0]
PHIS = [0.8, 0.85, 0.9, 0.95, 0.98, 0.995]
# First steps around the best grid point, about half the grid's spacing; each refinement halves them.
STEPS = np.array([0.05, 0.05, 0.02])
REFINEMENTS = 8


def parameter_grid(beta_up_to_alpha: bool = True) -> np.ndarray:
    """(G, 3) array of (alpha, beta, phi) grid points in a fixed order.

    Beta is no larger than alpha, unless ``beta_up_to_alpha`` is off; then alpha may also be 0.
    """
    alphas = ALPHAS if beta_up_to_alpha else [0.0, *ALPHAS]
    pts = [(a, b, p) for a in alphas for b in BETAS if b <= a or not beta_up_to_alpha for p in PHIS]
    return np.array(pts, dtype=float)


def _run(y: np.ndarray, obs: np.ndarray, l0: np.ndarray, b0: np.ndarray, a: np.ndarray,
         ab: np.ndarray, phi: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Smooth (G, S, T) data; returns errors (G, S, T) and the final l, b (G, S)."""
    g, s, t = y.shape
    lev, tr = np.broadcast_to(l0, (g, s)).copy(), np.broadcast_to(b0, (g, s)).copy()
    errs = np.zeros((g, s, t))
    for k in range(t):
        f = lev + phi * tr
        e = np.where(obs[None, :, k], y[:, :, k] - f, 0.0)
        errs[:, :, k] = e
        lev = f + a * e
        tr = phi * tr + ab * e
    return errs, lev, tr


def fit_grid(values: np.ndarray, obs: np.ndarray, grid: np.ndarray) -> dict[str, np.ndarray]:
    """Best grid point and least-squares starting state for S series of one span.

    ``values`` (S, T) holds the series on their regular grid (anything in
    gaps), ``obs`` (S, T) marks observed years. ``grid`` holds (alpha, beta,
    phi) points, (G, 3) for all series or (G, S, 3) for each its own.
    Returns per-series arrays.
    """
    s, t = values.shape
    grid = np.broadcast_to(grid if grid.ndim == 3 else grid[:, None], (len(grid), s, 3))
    a, phi = grid[..., 0], grid[..., 2]
    ab = a * grid[..., 1]
    y = np.where(obs, values, 0.0)[None, :, :].repeat(len(grid), axis=0)
    zeros = np.zeros_like(y)
    c, lc, bc = _run(y, obs, np.zeros(1), np.zeros(1), a, ab, phi)
    u, lu, bu = _run(zeros, obs, np.ones(1), np.zeros(1), a, ab, phi)
    v, lv, bv = _run(zeros, obs, np.zeros(1), np.ones(1), a, ab, phi)
    suu, svv, suv = (u * u).sum(2), (v * v).sum(2), (u * v).sum(2)
    suc, svc = (u * c).sum(2), (v * c).sum(2)
    det = suu * svv - suv * suv
    ok = np.abs(det) > 1e-12 * np.maximum(suu * svv, 1e-300)
    safe = np.where(ok, det, 1.0)
    l0 = np.where(ok, (-suc * svv + svc * suv) / safe, 0.0)
    b0 = np.where(ok, (-svc * suu + suc * suv) / safe, 0.0)
    # Without a unique least-squares start, fall back to the first value and first slope.
    first = values[:, 0]
    j = np.argmax(obs[:, 1:], axis=1) + 1
    slope = (values[np.arange(s), j] - first) / j
    l0 = np.where(ok, l0, first[None, :])
    b0 = np.where(ok, b0, slope[None, :])
    e = c + l0[:, :, None] * u + b0[:, :, None] * v
    sse = np.round((np.where(obs[None], e, 0.0) ** 2).sum(2), 9)
    best = np.argmin(sse, axis=0)
    idx = np.arange(s)
    lev = lc + l0 * lu + b0 * lv
    tr = bc + l0 * bu + b0 * bv
    return {"alpha": grid[best, idx, 0], "beta": grid[best, idx, 1], "phi": grid[best, idx, 2],
            "initial_level": l0[best, idx], "initial_trend": b0[best, idx], "sse": sse[best, idx],
            "level": lev[best, idx], "trend": tr[best, idx]}


def refine(values: np.ndarray, obs: np.ndarray, found: dict[str, np.ndarray],
           beta_up_to_alpha: bool = True) -> dict[str, np.ndarray]:
    """Search around each series' best point in halving steps, within the grid's bounds.

    The best point so far is always among those tried, so the error sum of squares never rises.
    """
    low, high = np.array([[min(c), max(c)] for c in (ALPHAS, BETAS, PHIS)]).T
    if not beta_up_to_alpha:
        low[0] = 0
    # the centre comes first, so that a tie keeps it
    around = np.array([(0, 0, 0), *(d for d in product((-1, 0, 1), repeat=3) if any(d))])
    for k in range(REFINEMENTS):
        centre = np.stack([found["alpha"], found["beta"], found["phi"]], axis=1)
        near = np.clip(centre + (around * STEPS / 2**k)[:, None], low, high)
        if beta_up_to_alpha:
            near[..., 1] = np.minimum(near[..., 1], near[..., 0])
        found = fit_grid(values, obs, near)
    return found


def best_fit(values: np.ndarray, obs: np.ndarray, beta_up_to_alpha: bool = True) -> dict[str, np.ndarray]:
    """The best parameters and start of each series.

    With ``beta_up_to_alpha`` off, the search has more room and more than one
    valley, so it is refined from the best grid point of every damping and level smoothing band.
    """
    grid = parameter_grid(beta_up_to_alpha)
    if beta_up_to_alpha:
        return refine(values, obs, fit_grid(values, obs, grid))
    best = None
    for phi in PHIS:
        for band in (grid[:, 0] <= 0.3, grid[:, 0] > 0.3):
            found = fit_grid(values, obs, grid[(grid[:, 2] == phi) & band])
            for _ in range(2):
                found = refine(values, obs, found, beta_up_to_alpha=False)
            better = found["sse"] < best["sse"] if best else None
            best = {f: np.where(better, found[f], best[f]) for f in found} if best else found
    return best


FIT_FIELDS = ["alpha", "beta", "phi", "initial_level", "initial_trend", "sse", "level", "trend"]


def fit_series(points: DataFrame, key: str, points_col: str = "points", beta_up_to_alpha: bool = True) -> DataFrame:
    """Optimised damped-trend fit per series row.

    Input rows carry a key and an array of (year, value) observed points with
    at least two points. Output: key and the fitted parameters, starting
    state, error sum of squares and final level and trend.
    """
    key_field = points.schema[key]
    schema = T.StructType([key_field] + [T.StructField(f, T.DoubleType()) for f in FIT_FIELDS])
    packed = points.select(key, F.transform(points_col, lambda p: p["year"]).alias("_years"),
                           F.transform(points_col, lambda p: p["value"]).alias("_values"))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            years = [np.asarray(v, dtype=np.int64) for v in pdf["_years"]]
            vals = [np.asarray(v, dtype=float) for v in pdf["_values"]]
            spans = np.array([yr[-1] - yr[0] + 1 for yr in years])
            out = {f: np.zeros(len(pdf)) for f in FIT_FIELDS}
            for span in np.unique(spans):
                for rows in _chunks(np.nonzero(spans == span)[0]):
                    _fit_rows(rows, span, years, vals, beta_up_to_alpha, out)
            frame = pd.DataFrame({key: pdf[key].to_numpy()})
            for f in FIT_FIELDS:
                frame[f] = out[f]
            yield frame

    # a fixed number of partitions: adaptive execution would merge these few bytes, and their long search, into one
    tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return packed.repartition(tasks, key).mapInPandas(fit, schema)


CHUNK = 256


def _chunks(rows: np.ndarray) -> Iterator[np.ndarray]:
    """Series are fitted a few hundred at a time to bound the grid arrays' memory."""
    for i in range(0, len(rows), CHUNK):
        yield rows[i:i + CHUNK]


def _fit_rows(rows: np.ndarray, span: int, years: list, vals: list, beta_up_to_alpha: bool,
              out: dict[str, np.ndarray]) -> None:
    """Place series of one span on their yearly grid and fit them together."""
    grid_vals = np.zeros((len(rows), span))
    obs = np.zeros((len(rows), span), dtype=bool)
    for r, i in enumerate(rows):
        pos = years[i] - years[i][0]
        grid_vals[r, pos] = vals[i]
        obs[r, pos] = True
    res = best_fit(grid_vals, obs, beta_up_to_alpha)
    for f in FIT_FIELDS:
        out[f][rows] = res[f]
