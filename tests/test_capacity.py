"""Capacity-planning jobs against their SQL statements, plus worked examples."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from urbanlens.operators import capacity as C
from urbanlens.operators import smoothing as S
from urbanlens.plans import capacity as P
from urbanlens.plans import capacity_sql as Q

CASES = [
    (P.population_long, Q.POPULATION_LONG_SQL, None),
    (P.population_ingest, Q.POPULATION_INGEST_SQL, None),
    (P.cohort_demand, Q.COHORT_DEMAND_SQL, None),
    (P.area_demand_rollup, Q.AREA_DEMAND_ROLLUP_SQL, ["planning_area", "year"]),
    (P.demand_series, Q.DEMAND_SERIES_SQL, ["subzone", "year"]),
    (P.regular_series, Q.REGULAR_SERIES_SQL, ["subzone", "year"]),
    (P.series_coverage, Q.SERIES_COVERAGE_SQL, ["subzone"]),
    (P.latest_baseline, Q.LATEST_BASELINE_SQL, ["subzone"]),
    (P.forecast_fixed, Q.FORECAST_FIXED_SQL, ["subzone", "step"]),
    (P.history_with_forecast, Q.HISTORY_WITH_FORECAST_SQL, ["subzone", "year"]),
    (P.backtest_fixed, Q.BACKTEST_FIXED_SQL, ["subzone"]),
    (P.error_summary, Q.ERROR_SUMMARY_SQL, None),
    (P.error_histogram, Q.ERROR_HISTOGRAM_SQL, ["bin"]),
    (P.best_backtests, Q.BEST_BACKTESTS_SQL, ["rank"]),
    (P.project_uplift, Q.PROJECT_UPLIFT_SQL, ["subzone", "year"]),
    (P.adjusted_forecast, Q.ADJUSTED_FORECAST_SQL, ["subzone", "year"]),
    (P.capacity_gap, Q.CAPACITY_GAP_SQL, ["subzone"]),
    (P.cumulative_uplift_plan, Q.CUMULATIVE_UPLIFT_PLAN_SQL, ["subzone"]),
    (P.priority_table, Q.PRIORITY_TABLE_SQL, ["rank"]),
    (P.capacity_plan_fixed, Q.CAPACITY_PLAN_FIXED_SQL, ["subzone"]),
    (P.planning_update_grid, Q.PLANNING_UPDATE_GRID_SQL, ["subzone"]),
    (P.housing_projects_check, Q.HOUSING_PROJECTS_CHECK_SQL, ["project_name"]),
    (P.backtest_by_origin, Q.BACKTEST_BY_ORIGIN_SQL, ["subzone", "origin_year"]),
    (P.capacity_plan_range, Q.CAPACITY_PLAN_RANGE_SQL, ["subzone", "year"]),
    (P.housing_effect_on_plan, Q.HOUSING_EFFECT_ON_PLAN_SQL, ["subzone"]),
    (P.housing_delivery_check, Q.HOUSING_DELIVERY_CHECK_SQL, ["subzone", "year"]),
    (P.fertility_trend, Q.FERTILITY_TREND_SQL, ["data_series", "year"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, duck, compare, job, sql, keys, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    compare(job(spark, folder), duck(folder), sql, keys, rel=1e-8)


def _points_df(spark, series: dict[str, list[tuple[int, float]]]):
    rows = [(k, y, v) for k, pts in series.items() for y, v in pts]
    df = spark.createDataFrame(rows, "subzone string, year int, demand_children double")
    return C.with_last_year(C.series_points(df), df)


def test_fixed_smoothing_example(spark):
    vals = [10, 12, 15, 14, 18, 21, 20, 24]
    pts = _points_df(spark, {"s": [(2013 + i, float(v)) for i, v in enumerate(vals)]})
    fc = {r.step: r for r in C.fixed_forecasts(pts).collect()}
    assert fc[1].demand_children_fc == pytest.approx(23.499020, abs=1e-6)
    assert fc[1].year == 2021


def test_least_squares_start_example():
    vals = np.array([[10, 12, 15, 14, 18, 21, 20, 24]], float)
    obs = np.ones_like(vals, dtype=bool)
    g = np.array([[0.4, 0.2, 0.9]])
    r = S.fit_grid(vals, obs, g)
    assert r["initial_level"][0] == pytest.approx(6.857913, abs=1e-6)
    assert r["initial_trend"][0] == pytest.approx(3.025206, abs=1e-6)
    assert r["sse"][0] == pytest.approx(17.472593, abs=1e-6)
    assert r["level"][0] + 0.9 * r["trend"][0] == pytest.approx(24.135416, abs=1e-6)
    obs[0, 2] = False
    r = S.fit_grid(vals, obs, g)
    assert (r["initial_level"][0], r["initial_trend"][0]) == (pytest.approx(6.708685, abs=1e-6),
                                                             pytest.approx(2.973480, abs=1e-6))
    assert r["sse"][0] == pytest.approx(16.230837, abs=1e-6)
    assert r["level"][0] + 0.9 * r["trend"][0] == pytest.approx(24.130291, abs=1e-6)


def test_fitted_is_no_worse_than_fixed_grid_point(spark):
    rng = np.random.default_rng(5)
    series = {f"s{k}": [(2000 + i, float(100 + 3 * i + rng.normal(0, 4))) for i in range(21) if (i + k) % 7]
              for k in range(12)}
    pts = _points_df(spark, series)
    fits = {r.subzone: r for r in S.fit_series(pts.select("subzone", "points"), "subzone").collect()}
    for k, p in series.items():
        years = np.array([y for y, _ in p])
        v = np.array([x for _, x in p])
        span = years[-1] - years[0] + 1
        grid = np.zeros((1, span))
        obs = np.zeros((1, span), dtype=bool)
        grid[0, years - years[0]] = v
        obs[0, years - years[0]] = True
        fixed = S.fit_grid(grid, obs, np.array([[0.4, 0.2, 0.9]]))
        assert fits[k].sse <= fixed["sse"][0] + 1e-9
        coarse = S.fit_grid(grid, obs, S.parameter_grid())
        assert fits[k].sse <= coarse["sse"][0]
        assert 0.05 <= fits[k].alpha <= 1 and 0 <= fits[k].beta <= fits[k].alpha and 0.8 <= fits[k].phi <= 0.995


def test_refined_fit_is_never_worse_than_the_grid():
    # made up for the test: random walks, whose best parameters seldom lie on the grid
    rng = np.random.default_rng(1)
    values = 500 + np.cumsum(0.3 * np.cumsum(rng.normal(0, 2, (200, 21)), 1) + rng.normal(0, 5, (200, 21)), 1)
    obs = np.ones_like(values, dtype=bool)
    coarse = S.fit_grid(values, obs, S.parameter_grid())
    fine = S.refine(values, obs, coarse)
    assert (fine["sse"] <= coarse["sse"]).all() and (fine["sse"] < 0.95 * coarse["sse"]).any()
    for k in range(0, 200, 40):
        own = S.fit_grid(values[k:k + 1], obs[k:k + 1], np.array([[fine[f][k] for f in ("alpha", "beta", "phi")]]))
        assert own["sse"][0] == pytest.approx(fine["sse"][k]) and own["level"][0] == pytest.approx(fine["level"][k])


def test_capacity_examples(spark):
    # Invented subzone: ages 2-6 total 1,000 and age 1 is 200 each year 2013-2020.
    rows = [("A", "Z", str(age), "Total", y, 200 if age < 6 and age >= 2 else (200 if age == 1 else 0))
            for y in range(2013, 2021) for age in range(0, 7)]
    pop = spark.createDataFrame(rows, "planning_area string, subzone string, age string, sex string, "
                                      "year int, value long").select(
        "planning_area", "subzone", "age", "sex", "year", F.col("value").cast("string").alias("value"))
    pop = pop.withColumn("value", F.when(F.col("age") == "6", F.lit("200")).otherwise(F.col("value")))
    series = C.demand_series(C.cohort_demand(C.clean_population(pop)))
    assert all(r.demand_children == pytest.approx(715.0) for r in series.collect())
    points = C.with_last_year(C.series_points(series), series)
    fc = C.fixed_forecasts(points)

    def plan(year, cumulative=False):
        projects = spark.createDataFrame([("P1", "Z", str(year), "600")],
                                         "project_name string, subzone string, estimated_completion_year string, "
                                         "total_units string")
        uplift = P._uplift(projects, series)
        return P.plan_table(points, fc, uplift, cumulative=cumulative).collect()[0]

    r = plan(2025)
    assert (r.required_centres_hist, r.required_centres_plan, r.delta_centres_5y) == (8, 9, 1)
    assert r.bto_demand_uplift == pytest.approx(97.5)
    assert plan(2024).delta_centres_5y == 0
    assert plan(2024, cumulative=True).delta_centres_5y == 1


def test_short_and_stale_series(spark):
    pts = _points_df(spark, {"short": [(y, 100.0 + y % 3) for y in range(2014, 2021)],
                             "stale": [(y, 50.0 + 2 * (y % 4)) for y in range(2010, 2019)]})
    fc = C.fixed_forecasts(pts).collect()
    assert {r.subzone for r in fc} == {"stale"}
    assert sorted(r.year for r in fc) == [2021, 2022, 2023, 2024, 2025]
    base = {r.subzone: r for r in C.latest_baseline(pts).collect()}
    assert base["stale"].baseline_method == "backfilled_last_observed"
    assert base["stale"].demand_children == 50.0 + 2 * (2018 % 4)
    assert base["short"].baseline_method == "observed"


def test_flat_series_repeats_last_value(spark):
    pts = _points_df(spark, {"flat": [(y, 42.0) for y in range(2005, 2021)]})
    assert {r.demand_children_fc for r in C.fixed_forecasts(pts).collect()} == {42.0}


def test_hindcast_equals_a_plan_made_then(spark):
    # made-up subzones: one keeps growing, one stalls, one ends early and one starts too late to be planned
    years = range(2000, 2021)
    series = {"grows": [(y, 300.0 + 40 * (y - 2000)) for y in years], "stalls": [(y, 900.0 + (y % 2)) for y in years],
              "ends": [(y, 500.0 + y % 3) for y in range(2000, 2018)], "late": [(y, 100.0 + y % 3) for y in range(2012, 2021)]}
    rows = [(k, y, v) for k, points in series.items() for y, v in points]
    df = spark.createDataFrame(rows, "subzone string, year int, demand_children double")
    projects = spark.createDataFrame(
        [("a", "stalls", "2020", "4000", "2015-12"), ("b", "stalls", "2020", "4000", "2016-01"), ("c", "grows", "2021", "4000", "2014-01")],
        "project_name string, subzone string, estimated_completion_year string, total_units string, launch_month string")
    got = {r["subzone"]: r for r in P.hindcast(df, projects, k=1).collect()}
    past = df.where("year <= 2015")
    points = P._points(past)
    plan = {r["subzone"]: r for r in P.plan_table(points, C.fixed_forecasts(points), P._uplift(projects.where("project_name = 'a'"), past)).collect()}
    assert set(got) == {"grows", "stalls"} and set(plan) == {"grows", "stalls", "ends"}
    for k, r in got.items():
        assert (r["required_centres_plan"], r["planned_delta"]) == (plan[k]["required_centres_plan"], plan[k]["delta_centres_5y"])
    assert (got["grows"]["required_centres_actual"], got["grows"]["actual_delta"]) == (11, 2)
    assert [got["stalls"][c] for c in ("planned_rank", "actual_rank", "hit")] == [1, 2, False]


def test_best_fit_is_near_the_smallest_error():
    # made up for the test: random walks of several kinds, some with a gap
    rng = np.random.default_rng(8)
    steps = rng.normal(0, 1, (40, 21)) * rng.choice([1, 5, 20], (40, 1))
    values = 500 + np.cumsum(steps, 1) + np.cumsum(np.cumsum(rng.normal(0, 1, (40, 21)), 1), 1) * rng.choice([0, 1], (40, 1))
    obs = np.ones_like(values, dtype=bool)
    obs[::4, 9] = False
    found = S.best_fit(values, obs, beta_up_to_alpha=False)
    tried = np.column_stack([rng.uniform(0, 1, 20000), rng.uniform(0, 1, 20000), rng.uniform(0.8, 0.995, 20000)])
    smallest = np.min([S.fit_grid(values, obs, part)["sse"] for part in np.split(tried, 20)], axis=0)
    assert (found["sse"] <= smallest * 1.01 + 1e-6 * (np.where(obs, values, 0) ** 2).sum(1)).all()
    assert (found["sse"] <= smallest * 1.01).mean() > 0.95
    for k in range(0, 40, 8):
        level, trend, total = found["initial_level"][k], found["initial_trend"][k], 0.0
        for y, seen in zip(values[k], obs[k]):
            f = level + found["phi"][k] * trend
            e = y - f if seen else 0.0
            level, trend, total = f + found["alpha"][k] * e, found["phi"][k] * trend + found["alpha"][k] * found["beta"][k] * e, total + e * e
        assert total == pytest.approx(found["sse"][k], rel=1e-6)


def test_smoothing_fit_names_flat_series(spark):
    pts = _points_df(spark, {"flat": [(y, 42.0) for y in range(2005, 2021)], "short": [(y, 1.0 * y) for y in range(2015, 2021)],
                             "moves": [(y, 100.0 + y % 5) for y in range(2005, 2021)]})
    got = {r["subzone"]: r for r in C.best_fits(pts).collect()}
    assert set(got) == {"flat", "moves"} and got["flat"]["method"] == "flat" and got["flat"]["sse"] is None
    assert got["moves"]["method"] == "damped" and got["moves"]["sse"] > 0


def test_too_few_misses_give_no_range(spark):
    # 19 misses of a step, made up by as many subzones, are just enough to leave out one in 20
    series = {f"z{k}": [(2000 + t, 100.0 + k * (t % 3)) for t in range(13)] for k in range(19)}
    enough = {r["step"]: r["miss"] for r in C.usual_misses(_points_df(spark, series)).collect()}
    assert sorted(enough) == [1, 2, 3, 4, 5] and min(enough.values()) > 0
    del series["z3"]
    assert C.usual_misses(_points_df(spark, series)).count() == 0


def test_reconciled_forecasts_equal_the_matrix_formula(spark):
    rng = np.random.default_rng(6)
    parts = [("A", "a"), ("A", "b"), ("B", "c"), ("B", "d"), ("B", "e"), ("C", "f")]
    series = [("subzone", *p) for p in parts] + [("area", a, "All") for a in "ABC"] + [("total", "All", "All")]
    sums = np.array([[level == "total" or (level == "area" and area == a) or (area, zone) == (a, z) for a, z in parts]
                     for level, area, zone in series], float)
    base = rng.uniform(0, 50, len(series))
    base[0] = 0.0
    weight = np.diag(1 / np.maximum(base, 1))
    want = sums @ np.linalg.solve(sums.T @ weight @ sums, sums.T @ weight @ base)
    agreed = sums @ np.arange(1.0, 7)
    rows = [(*s, 2025, float(v)) for s, v in zip(series, base)] + [(*s, 2026, float(v)) for s, v in zip(series, agreed)]
    got = C.reconciled(spark.createDataFrame(rows, "level string, planning_area string, subzone string, year int, base_forecast double"))
    found = {(r[0], r[1], r[2], r[3]): r["demand_children_fc"] for r in got.collect()}
    assert [found[(*s, 2025)] for s in series] == pytest.approx(want) and [found[(*s, 2026)] for s in series] == pytest.approx(agreed)


def test_parts_are_filled_and_reach_the_last_year(spark):
    rows = [("A", "a", 2010, 4.0), ("A", "a", 2013, 10.0), ("A", "a", 2020, 3.0), ("A", "gone", 2010, 1.0), ("A", "gone", 2019, 1.0),
            ("A", "new", 2014, 1.0), ("A", "new", 2020, 1.0), ("A", "just", 2013, 2.0), ("A", "just", 2020, 2.0)]
    got = C.filled_parts(spark.createDataFrame(rows, "planning_area string, subzone string, year int, demand_children double"))
    values = {(r["subzone"], r["year"]): r["demand_children"] for r in got.collect()}
    assert {z for z, _ in values} == {"a", "just"} and len(values) == 11 + 8
    assert [values["a", y] for y in (2010, 2011, 2012, 2013, 2014, 2020)] == pytest.approx([4, 6, 8, 10, 9, 3])


def test_reconciled_forecast_adds_up(spark, mid_dir):
    got = P.reconciled_forecast(spark, mid_dir).toPandas()
    level = {name: rows for name, rows in got.groupby("level")}
    areas = level["area"].set_index(["planning_area", "year"])["demand_children_fc"]
    total = level["total"].set_index("year")["demand_children_fc"]
    assert not got.duplicated(["level", "planning_area", "subzone", "year"]).any() and len(total) == 5
    assert level["subzone"].groupby(["planning_area", "year"])["demand_children_fc"].sum().to_dict() == pytest.approx(areas.to_dict())
    assert areas.groupby("year").sum().to_dict() == pytest.approx(total.to_dict())


def _smoothed(series, alpha, beta, phi, level, trend, steps=5):
    """Errors and forecasts of one series, year by year."""
    values, errors = dict(series), []
    for year in range(series[0][0], series[-1][0] + 1):
        expected = level + phi * trend
        error = values.get(year, expected) - expected
        if year in values:
            errors.append(error)
        level, trend = expected + alpha * error, phi * trend + alpha * beta * error
    return np.array(errors), [max(0.0, level + sum(phi ** k for k in range(1, h + 1)) * trend) for h in range(1, steps + 1)]


def _histories(spark, folder):
    rows = P.demand_series(spark, folder).toPandas().sort_values("year")
    return {name: list(zip(group["year"], group["demand_children"])) for name, group in rows.groupby("subzone")}


def test_fitted_forecasts_and_plan_equal_a_plain_loop(spark, mid_dir):
    series = _histories(spark, mid_dir)
    last = max(year for points in series.values() for year, _ in points)
    found = P.forecast_fitted(spark, mid_dir).toPandas()
    ahead = {}
    for name, rows in found.groupby("subzone"):
        points, fit = series[name], rows.iloc[0]
        flat = np.std([v for _, v in points]) < 1e-6
        errors, want = _smoothed(points, fit["alpha"], fit["beta"], fit["phi"], fit["initial_level"], fit["initial_trend"])
        want = [points[-1][1]] * 5 if flat else want
        assert rows.sort_values("step")["demand_children_fc"].tolist() == pytest.approx(want, rel=1e-6, abs=1e-6)
        assert flat or fit["sse"] == pytest.approx(float(errors @ errors), rel=1e-6, abs=1e-6)
        ahead[name] = want[-1]
    assert ahead.keys() == {name for name, points in series.items() if points[-1][0] - points[0][0] >= 7}

    uplift = {(r["subzone"], r["year"]): r["bto_demand_uplift"] for r in P.project_uplift(spark, mid_dir).collect()}
    centres = lambda demand: int(np.ceil(round(demand / 100, 9)))
    plan = {name: (demand + uplift.get((name, last + 5), 0.0), centres(series[name][-1][1])) for name, demand in ahead.items()}
    order = sorted(plan, key=lambda name: (plan[name][1] - centres(plan[name][0]), -centres(plan[name][0]), name))
    got = {r["subzone"]: r for r in P.capacity_plan(spark, mid_dir).collect()}
    assert got.keys() == plan.keys()
    for rank, name in enumerate(order, 1):
        row = got[name]
        assert row["demand_children_plan"] == pytest.approx(plan[name][0], rel=1e-6, abs=1e-6)
        assert (row["priority_rank"], row["required_centres_plan"], row["required_centres_hist"]) == (
            rank, centres(plan[name][0]), plan[name][1])


def test_fitted_backtest_equals_a_plain_loop(spark, mid_dir):
    series = _histories(spark, mid_dir)
    got = P.backtest_fitted(spark, mid_dir).collect()
    assert {r["subzone"] for r in got} == {name for name, points in series.items() if len(points) >= 13}
    for r in got:
        points = series[r["subzone"]]
        train, test = points[:-5], [v for _, v in points[-5:]]
        parameters = r["alpha"], r["beta"], r["phi"]
        # errors are affine in the starting level and trend
        at = [_smoothed(train, *parameters, *start)[0] for start in ((0, 0), (1, 0), (0, 1))]
        start = np.linalg.lstsq(np.stack([at[1] - at[0], at[2] - at[0]], axis=1), -at[0], rcond=None)[0]
        ahead = _smoothed(train, *parameters, *start)[1]
        if np.std([v for _, v in train]) < 1e-6:
            ahead = [train[-1][1]] * 5
        assert r["mape"] == pytest.approx(np.mean([abs(a - f) / max(1, abs(a)) for a, f in zip(test, ahead)]), rel=1e-5, abs=1e-6)
