"""Childcare capacity-planning operators.

Resident counts by age become a demand proxy per subzone and year. Each
subzone's history is then one row holding its observed (year, value) points
as a sorted array, a few dozen entries whatever the population size, so
forecasting, backtesting and baselines are row-wise expressions on that
array. Housing projects add demand in their completion year, and the plan
turns demand into whole centres.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanlens.functions.numbers import to_count, to_number, to_whole, units_required
from urbanlens.functions.periods import parse_year_month
from urbanlens.functions.text import WHITESPACE_CLASS, strip_or_null, strip_ws
from urbanlens.operators import smoothing as S
from urbanlens.operators.stats import attach_row, ranked_value_counts, value_counts
from urbanlens.session import checkpointed
from urbanlens.sources.tables import POPULATION_LABELS
from urbanlens.sources.wide import stack_extracts

TAKE_UP = 0.65
CENTRE_SIZE = 100
HORIZON = 5
HOLDOUT = 5
MIN_SPAN = 8
MIN_BACKTEST = HOLDOUT + 8
CHILDREN_PER_UNIT = 0.25
FULL_AGES = (2, 3, 4, 5, 6)
HALF_AGES = (1,)
PLACEHOLDER = f"^Subzone{WHITESPACE_CLASS}+[0-9]+$"


def population_long(extracts: Sequence[DataFrame]) -> DataFrame:
    """Every cell of the wide extracts as (labels..., year, value text); labels stripped."""
    return stack_extracts(extracts, POPULATION_LABELS, "value")


def clean_population(long: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
    """Resident counts by area, subzone, age and year.

    Drops placeholder subzones and rows without area or subzone, keeps sex
    'Total' and whole-number ages; unreadable counts become 0 and counts are
    truncated to whole numbers.
    """
    keep = (F.col("planning_area").isNotNull() & F.col("subzone").isNotNull()
            & ~F.coalesce(F.col("subzone").rlike(placeholder), F.lit(False))
            & (F.col("sex") == "Total") & to_whole("age").try_cast("int").isNotNull())
    return long.where(keep).select(
        "planning_area", "subzone", to_whole("age").try_cast("int").alias("age"), "year",
        to_count("value").alias("pop"))


def cohort_demand(pop: DataFrame, take_up: float = TAKE_UP, full_ages: Sequence[int] = FULL_AGES,
                  half_ages: Sequence[int] = HALF_AGES) -> DataFrame:
    """Demand proxy per (area, subzone, year): (ages 2-6 + half of age 1) x take-up.

    A key with no row at the full ages is absent.
    """
    full = F.col("age").isin(list(full_ages))
    half = F.col("age").isin(list(half_ages))
    g = pop.where(full | half).groupBy("planning_area", "subzone", "year").agg(
        F.sum(F.when(full, F.col("pop"))).alias("pop_age2to6"),
        F.coalesce(F.sum(F.when(half, F.col("pop"))), F.lit(0)).alias("pop_age1"),
        F.count(F.when(full, 1)).alias("_full_rows"))
    g = g.where(F.col("_full_rows") > 0)
    cohort = F.col("pop_age2to6") + F.lit(0.5) * F.col("pop_age1")
    return g.select("planning_area", "subzone", "year", F.col("pop_age2to6").cast("long"),
                    F.col("pop_age1").cast("long"), cohort.alias("pop_18m_to_6y"),
                    (cohort * F.lit(float(take_up))).alias("demand_children"))


def demand_series(cohort: DataFrame) -> DataFrame:
    """Demand per (subzone, year), summed over areas sharing the subzone name."""
    return cohort.groupBy("subzone", "year").agg(F.sum("demand_children").alias("demand_children"))


def area_rollup(cohort: DataFrame) -> DataFrame:
    """Demand proxy per (planning area, year)."""
    return cohort.groupBy("planning_area", "year").agg(
        F.count_distinct("subzone").alias("subzones"),
        F.sum("pop_18m_to_6y").alias("pop_18m_to_6y"),
        F.sum("demand_children").alias("demand_children"))


def series_points(series: DataFrame) -> DataFrame:
    """One row per subzone: its observed points sorted by year and their summary."""
    pt = F.struct(F.col("year").cast("int").alias("year"), F.col("demand_children").cast("double").alias("value"))
    g = series.groupBy("subzone").agg(F.sort_array(F.collect_list(pt)).alias("points"))
    return g.select("subzone", "points",
                    F.element_at("points", 1)["year"].alias("first_year"),
                    F.element_at("points", -1)["year"].alias("last_year"),
                    F.size("points").alias("observed"))


def with_last_year(df: DataFrame, series: DataFrame) -> DataFrame:
    """Attach L, the last year over all series, as column last_year_all."""
    return attach_row(df, series.agg(F.max("year").cast("int").alias("last_year_all")))


def regular_series(points: DataFrame) -> DataFrame:
    """Each subzone's span on a yearly grid; gaps are null and marked unobserved."""
    years = F.explode(F.sequence(F.col("first_year"), F.col("last_year"))).alias("year")
    df = points.select("subzone", F.map_from_entries("points").alias("_m"), years)
    v = F.try_element_at(F.col("_m"), F.col("year"))
    return df.select("subzone", "year", v.alias("demand_children"), v.isNotNull().alias("observed"))


def _span(points: Column) -> Column:
    return F.element_at(points, -1)["year"] - F.element_at(points, 1)["year"] + 1


def fixed_forecasts(points: DataFrame, horizon: int = HORIZON, min_span: int = MIN_SPAN,
                    params: dict | None = None) -> DataFrame:
    """(subzone, step, year, demand_children_fc) from fixed-parameter smoothing.

    Series spanning fewer than ``min_span`` years are skipped; years are the
    global last year plus the step, even for series that ended earlier.
    Input rows need points and last_year_all.
    """
    p = {**S.FIXED, **(params or {})}
    df = points.where(_span(F.col("points")) >= min_span).select(
        "subzone", "last_year_all", "points",
        S.fixed_state(F.col("points"), p["alpha"], p["beta"], p["phi"]).alias("_s"),
        S.is_flat(F.col("points")).alias("_flat"))
    df = df.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    fc = S.forecast_value(F.col("_s.l"), F.col("_s.b"), p["phi"], F.col("step"), F.col("_flat"),
                          F.element_at("points", -1)["value"])
    return df.select("subzone", F.col("step").cast("int"),
                     (F.col("last_year_all") + F.col("step")).cast("int").alias("year"),
                     fc.alias("demand_children_fc"))


def fitted_forecasts(points: DataFrame, horizon: int = HORIZON, min_span: int = MIN_SPAN) -> DataFrame:
    """Forecasts from smoothing with parameters and start optimised per series."""
    eligible = points.where(_span(F.col("points")) >= min_span)
    fits = S.fit_series(eligible.select("subzone", "points"), "subzone")
    df = eligible.join(fits, "subzone").select(
        "*", S.is_flat(F.col("points")).alias("_flat"),
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    fc = S.forecast_value(F.col("level"), F.col("trend"), F.col("phi"), F.col("step"), F.col("_flat"),
                          F.element_at("points", -1)["value"])
    return df.select("subzone", F.col("step").cast("int"),
                     (F.col("last_year_all") + F.col("step")).cast("int").alias("year"),
                     fc.alias("demand_children_fc"), "alpha", "beta", "phi", "initial_level",
                     "initial_trend", "sse")


def _split_points(points: DataFrame, holdout: int, min_rows: int) -> DataFrame:
    n = F.size("points")
    return points.where(n >= min_rows).select(
        "subzone", F.slice("points", 1, n - holdout).alias("train"),
        F.slice("points", n - holdout + 1, holdout).alias("test"))


def _scores(df: DataFrame, forecasts: Column, holdout: int, keys: Sequence[str] = ("subzone",)) -> DataFrame:
    actual = F.transform("test", lambda p: p["value"])
    pairs = F.arrays_zip(actual.alias("a"), forecasts.alias("f"))
    err = F.aggregate(pairs, F.lit(0.0),
                      lambda acc, p: acc + F.abs(p["a"] - p["f"]) / F.greatest(F.lit(1.0), F.abs(p["a"])))
    mean_a = F.aggregate(actual, F.lit(0.0), lambda acc, x: acc + x) / holdout
    mean_f = F.aggregate(forecasts, F.lit(0.0), lambda acc, x: acc + x) / holdout
    return df.select(*keys, (err / holdout).alias("mape"), mean_a.alias("avg_demand_test"),
                     mean_f.alias("avg_demand_fc"))


def backtest_fixed(points: DataFrame, holdout: int = HOLDOUT, min_rows: int = MIN_BACKTEST,
                   params: dict | None = None) -> DataFrame:
    """Holdout accuracy of the fixed-parameter forecast per subzone.

    The last ``holdout`` observed rows are the test set; step h pairs with
    the h-th test row by position.
    """
    return _fixed_scores(_split_points(points, holdout, min_rows), holdout, ["subzone"], params)


def _fixed_values(split: DataFrame, holdout: int, keys: Sequence[str], params: dict | None = None) -> DataFrame:
    """(keys..., test, forecasts): what fixed parameters forecast from each ``train``, step by step."""
    p = {**S.FIXED, **(params or {})}
    df = split.select(
        *keys, "test", S.fixed_state(F.col("train"), p["alpha"], p["beta"], p["phi"]).alias("_s"),
        S.is_flat(F.col("train")).alias("_flat"), F.element_at("train", -1)["value"].alias("_last"))
    fcs = F.transform(F.sequence(F.lit(1), F.lit(holdout)), lambda h: S.forecast_value(
        F.col("_s.l"), F.col("_s.b"), p["phi"], h, F.col("_flat"), F.col("_last")))
    return df.select(*keys, "test", fcs.alias("forecasts"))


def _fixed_scores(split: DataFrame, holdout: int, keys: Sequence[str], params: dict | None = None) -> DataFrame:
    return _scores(_fixed_values(split, holdout, keys, params), F.col("forecasts"), holdout, keys)


def _origins(points: DataFrame, holdout: int, min_train: int) -> DataFrame:
    """Every way to part a subzone's rows into ``min_train`` or more to learn from and ``holdout`` to test."""
    n = F.size("points")
    origins = points.where(n >= min_train + holdout).select(
        "subzone", "points", F.explode(F.sequence(F.lit(min_train), n - holdout)).alias("train_rows"))
    return origins.select(
        "subzone", F.element_at("points", F.col("train_rows"))["year"].alias("origin_year"), "train_rows",
        F.slice("points", 1, F.col("train_rows")).alias("train"),
        F.slice("points", F.col("train_rows") + 1, holdout).alias("test"))


def backtest_by_origin(points: DataFrame, holdout: int = HOLDOUT, min_train: int = MIN_SPAN) -> DataFrame:
    """Accuracy of the fixed-parameter forecast from every origin that leaves enough rows on both sides.

    One row per subzone and origin: the first ``train_rows`` observed rows are
    learned from, the next ``holdout`` are forecast. The latest origin equals ``backtest_fixed``.
    """
    return _fixed_scores(_origins(points, holdout, min_train), holdout, ["subzone", "origin_year", "train_rows"])


def usual_misses(points: DataFrame, holdout: int = HOLDOUT, min_train: int = MIN_SPAN, outside: int = 20) -> DataFrame:
    """How far past forecasts missed at each step, all but one in ``outside`` of them: (step, miss).

    A miss is relative to the forecast, or absolute where that is below 1. Misses of all
    subzones and origins count alike. The bound also covers the next, unseen miss at that rate (split
    conformal prediction); a step with too few misses for that has no row.
    """
    tested = _fixed_values(_origins(points, holdout, min_train), holdout, ["subzone"])
    pairs = tested.select(F.posexplode(F.arrays_zip(F.transform("test", lambda p: p["value"]).alias("a"), F.col("forecasts").alias("f"))))
    misses = pairs.select((F.col("pos") + 1).alias("step"),
                          (F.abs(F.col("col.a") - F.col("col.f")) / F.greatest(F.lit(1.0), "col.f")).alias("miss"))
    ranked = ranked_value_counts(checkpointed(value_counts(misses, ["step"], "miss")), ["step"], "miss")
    last = F.expr(f"_n - (_n + 1) div {outside}")
    return ranked.where((F.col("_lo") <= last) & (last < F.col("_hi"))).select("step", "miss")


def demand_range(adjusted: DataFrame, misses: DataFrame, last_year: DataFrame, baseline: DataFrame, size: int = CENTRE_SIZE) -> DataFrame:
    """Each forecast year's demand and centres with the range that the usual misses leave.

    ``adjusted`` holds forecasts and the uplift from housing, which is taken as certain. Steps without a usual miss have no range.
    """
    rows = (attach_row(adjusted, last_year).withColumn("step", F.col("year") - F.col("last_year_all"))
            .join(F.broadcast(misses), "step", "left"))
    fc, up, off = F.col("demand_children_fc"), F.col("bto_demand_uplift"), F.col("miss") * F.greatest(F.lit(1.0), "demand_children_fc")
    ends = {"low": F.when(off.isNotNull(), F.greatest(fc - off, F.lit(0.0)) + up), "plan": fc + up, "high": fc + off + up}
    now = baseline.select("subzone", F.col("required_centres_hist").alias("centres_now"))
    return (rows.select("subzone", "year", *[c.alias(f"demand_{name}") for name, c in ends.items()]).join(now, "subzone", "left")
            .select("subzone", "year", *[f"demand_{name}" for name in ends], "centres_now",
                    *[units_required(F.col(f"demand_{name}"), size).alias(f"centres_{name}") for name in ends]))


def filled_parts(cohort: DataFrame, least_history: int = MIN_SPAN) -> DataFrame:
    """Demand per (planning_area, subzone, year) without gaps, for pairs that reach from long enough ago to the last year.

    Missing years lie on the straight line between the years around them.
    """
    part = Window.partitionBy("planning_area", "subzone")
    rows = attach_row(cohort, cohort.agg(F.max("year").alias("_last"))).select(
        "planning_area", "subzone", F.col("year").cast("int").alias("year"), F.col("demand_children").alias("v"),
        F.lead("year").over(part.orderBy("year")).alias("_next"), F.lead("demand_children").over(part.orderBy("year")).alias("_v"),
        (F.max("year").over(part) == F.col("_last")) & (F.min("year").over(part) <= F.col("_last") - least_history + 1)).toDF(
        "planning_area", "subzone", "year", "v", "_next", "_v", "_kept")
    share = (F.col("_year") - F.col("year")) / (F.col("_next") - F.col("year"))
    return (rows.where("_kept").withColumn("_year", F.explode(F.expr("sequence(year, greatest(year, int(coalesce(_next, year)) - 1))")))
            .select("planning_area", "subzone", F.col("_year").alias("year"),
                    F.when(F.col("_year") == F.col("year"), F.col("v")).otherwise(F.col("v") + share * (F.col("_v") - F.col("v")))
                    .alias("demand_children")))


def reconciled(base: DataFrame) -> DataFrame:
    """Forecasts of subzones, areas and the whole that add up, as near to ``base_forecast`` as can be.

    ``base`` holds (level, planning_area, subzone, year, base_forecast). Squared changes are weighed by
    1 / max(1, base_forecast). The least-squares solution of such a tree takes three sums: what the subzones of an area
    exceed it by is shared between them and the area, and what the areas exceed the total by is shared likewise.
    """
    b, w = F.col("base_forecast"), F.greatest(F.lit(1.0), "base_forecast")
    area, year = Window.partitionBy("planning_area", "year"), Window.partitionBy("year")
    of = lambda level, value: F.when(F.col("level") == level, value)
    rows = base.select("*", w.alias("_w"), F.sum(of("subzone", b)).over(area).alias("_parts"), F.sum(of("subzone", w)).over(area).alias("_s"),
                       F.sum(of("area", b)).over(area).alias("_area"), F.sum(of("area", w)).over(area).alias("_wa"))
    give = F.col("_wa") / (F.col("_wa") + F.col("_s"))
    met = F.col("_area") + give * (F.col("_parts") - F.col("_area"))
    total = lambda value: F.sum(value).over(year)
    rows = rows.withColumn("_top", (total(of("area", met)) - total(of("total", b))) / (
        total(of("total", F.col("_w"))) + total(of("area", give * F.col("_s")))))
    apart = (F.col("_parts") - F.col("_area") - F.col("_s") * F.col("_top")) / (F.col("_wa") + F.col("_s"))
    change = of("subzone", -(apart + F.col("_top"))).when(F.col("level") == "area", apart).otherwise(F.col("_top"))
    return rows.select(*base.columns, (b + F.col("_w") * change).alias("demand_children_fc"))


def best_fits(points: DataFrame, min_span: int = MIN_SPAN) -> DataFrame:
    """The damped trend that fits each subzone's history best; flat histories have no parameters."""
    eligible = points.where(_span(F.col("points")) >= min_span).withColumn("_flat", S.is_flat(F.col("points")))
    fits = S.fit_series(eligible.where(~F.col("_flat")).select("subzone", "points"), "subzone", beta_up_to_alpha=False)
    return eligible.select("subzone", F.when(F.col("_flat"), "flat").otherwise("damped").alias("method")).join(
        fits, "subzone", "left").select("subzone", "method", "alpha", "beta", "phi", F.col("initial_level").alias("level0"),
                                        F.col("initial_trend").alias("trend0"), "sse")


def backtest_fitted(points: DataFrame, holdout: int = HOLDOUT, min_rows: int = MIN_BACKTEST) -> DataFrame:
    """Holdout accuracy of the optimised forecast per subzone."""
    split = _split_points(points, holdout, min_rows)
    fits = S.fit_series(split.select("subzone", F.col("train").alias("points")), "subzone")
    df = split.join(fits, "subzone").select(
        "subzone", "test", "level", "trend", "phi", S.is_flat(F.col("train")).alias("_flat"),
        F.element_at("train", -1)["value"].alias("_last"), "alpha", "beta")
    fcs = F.transform(F.sequence(F.lit(1), F.lit(holdout)), lambda h: S.forecast_value(
        F.col("level"), F.col("trend"), F.col("phi"), h, F.col("_flat"), F.col("_last")))
    scored = _scores(df, fcs, holdout)
    return scored.join(df.select("subzone", "alpha", "beta", "phi"), "subzone")


def project_years(projects: DataFrame) -> DataFrame:
    """Housing projects with cleaned subzone, completion year and unit count."""
    return projects.select(
        "project_name", strip_or_null("subzone").alias("subzone_clean"),
        to_whole("estimated_completion_year").try_cast("int").alias("completion_year"),
        to_number("total_units").alias("units"))


def project_uplift(projects: DataFrame, last_year: Column | int, horizon: int = HORIZON,
                   children_per_unit: float = CHILDREN_PER_UNIT, take_up: float = TAKE_UP,
                   ) -> DataFrame:
    """Extra demand per (subzone, completion year) inside the horizon.

    units x children per unit x take-up, summed; a missing unit count adds 0.
    ``projects`` must carry last_year_all when ``last_year`` is a column.
    """
    p = project_years(projects).withColumnRenamed("completion_year", "year")
    lo = last_year + 1 if isinstance(last_year, int) else F.col("last_year_all") + 1
    hi = last_year + horizon if isinstance(last_year, int) else F.col("last_year_all") + horizon
    kept = p.where(F.col("subzone_clean").isNotNull() & F.col("year").between(lo, hi))
    per_unit = float(children_per_unit) * float(take_up)
    return kept.groupBy(F.col("subzone_clean").alias("subzone"), "year").agg(
        F.coalesce(F.sum(F.col("units") * F.lit(per_unit)), F.lit(0.0)).alias("bto_demand_uplift"))


def delivered_uplift(outcomes: DataFrame, projects: DataFrame, children_per_unit: float = CHILDREN_PER_UNIT,
                     take_up: float = TAKE_UP) -> DataFrame:
    """Demand from homes handed over, per (subzone, completion year).

    An outcome lies in the subzone of the project of exactly its name; without
    one, or without a readable month, it is left out. A missing unit count adds 0.
    """
    places = projects.where("project_name is not null").groupBy("project_name").agg(F.min(strip_or_null("subzone")).alias("subzone"))
    rows = outcomes.join(places, "project_name").select(
        "subzone", completion_month("actual_completion_month").alias("_m"), to_number("delivered_units").alias("_u"))
    per_unit = float(children_per_unit) * float(take_up)
    return rows.where("subzone is not null and _m is not null").groupBy("subzone", F.year("_m").alias("year")).agg(
        F.coalesce(F.sum(F.col("_u") * F.lit(per_unit)), F.lit(0.0)).alias("delivered_uplift"))


def completion_month(text: str) -> Column:
    """The month of a handover, white space around it ignored."""
    return parse_year_month(strip_ws(text))


def adjust(forecasts: DataFrame, uplift: DataFrame) -> DataFrame:
    """Add each year's uplift to the forecast; uplift without a forecast drops."""
    df = forecasts.join(uplift, ["subzone", "year"], "left")
    u = F.coalesce(F.col("bto_demand_uplift"), F.lit(0.0))
    return df.select("subzone", "year", "demand_children_fc", u.alias("bto_demand_uplift"),
                     (F.col("demand_children_fc") + u).alias("demand_children_fc_adj"))


def latest_baseline(points: DataFrame, size: int = CENTRE_SIZE) -> DataFrame:
    """Current demand per subzone: the value for L, else the last earlier value.

    Input rows need points and last_year_all.
    """
    last = F.element_at("points", -1)
    observed = last["year"] == F.col("last_year_all")
    return points.select(
        "subzone", F.col("last_year_all").cast("int").alias("year"), last["year"].cast("int").alias("source_year"),
        last["value"].alias("demand_children"),
        F.when(observed, "observed").otherwise("backfilled_last_observed").alias("baseline_method"),
        units_required(last["value"], size).alias("required_centres_hist"))


def capacity_gap(plan_rows: DataFrame, baseline: DataFrame, size: int = CENTRE_SIZE,
                 delta_name: str = "delta_centres_5y") -> DataFrame:
    """Centres needed now and in the plan year, and their difference.

    ``plan_rows`` holds one row per subzone with demand_children_plan. A
    subzone without a baseline counts 0 centres today.
    """
    df = plan_rows.join(baseline.select("subzone", "demand_children", "baseline_method"), "subzone", "left")
    hist = units_required(F.col("demand_children"), size)
    plan = units_required(F.col("demand_children_plan"), size)
    return df.select("*", plan.alias("required_centres_plan"), hist.alias("required_centres_hist")).withColumn(
        delta_name, F.col("required_centres_plan") - F.coalesce(F.col("required_centres_hist"), F.lit(0)))


def priority_order(delta: str = "delta_centres_5y") -> list[Column]:
    """Most additional centres first, then most planned centres, then by name."""
    return [F.desc(delta), F.desc("required_centres_plan"), F.asc("subzone")]


def top_priorities(gap: DataFrame, k: int = 20, delta: str = "delta_centres_5y") -> DataFrame:
    """The k subzones needing most additional centres, ranked 1..k."""
    top = gap.orderBy(*priority_order(delta)).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*priority_order(delta))).cast("int"))
