"""Capacity-planning jobs: which subzones need more childcare centres in five years?

The jobs read the four wide population extracts (and, for the plan, the
housing projects), build the childcare demand proxy per subzone and year,
forecast it by damped-trend smoothing, add housing uplift and turn demand
into whole centres ranked by growth.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanlens.functions.numbers import to_number, units_required
from urbanlens.functions.periods import parse_year_month
from urbanlens.operators import capacity as C
from urbanlens.operators.ranking import global_rank
from urbanlens.operators.stats import attach_row, describe, histogram
from urbanlens.session import checkpointed, run_dir
from urbanlens.sources.tables import POPULATION_EXTRACTS, SCHEMAS, read_if_present, read_table
from urbanlens.sources.wide import unpivot_years

PLAN_COLUMNS = ["subzone", "baseline_method", "demand_children", "required_centres_hist",
                "demand_children_plan", "required_centres_plan", "delta_centres_5y"]


def _extracts(spark: SparkSession, root: str) -> list[DataFrame]:
    return [read_table(spark, root, name) for name in POPULATION_EXTRACTS]


def _projects(spark: SparkSession, root: str) -> DataFrame:
    """The announced housing projects; none if the feed is absent."""
    found = read_if_present(lambda: read_table(spark, root, "housing_projects"))
    return spark.createDataFrame([], SCHEMAS["housing_projects"]) if found is None else found


def demand_from_extracts(extracts: Sequence[DataFrame], take_up: float = C.TAKE_UP) -> DataFrame:
    """Cohort demand per (area, subzone, year) from the raw extracts."""
    return C.cohort_demand(C.clean_population(C.population_long(extracts)), take_up)


def _series(spark: SparkSession, root: str) -> DataFrame:
    """Annual demand per subzone, computed once for all the steps that read it."""
    return checkpointed(C.demand_series(demand_from_extracts(_extracts(spark, root))))


def _points(series: DataFrame) -> DataFrame:
    return C.with_last_year(C.series_points(series), series)


def population_long(spark: SparkSession, root: str) -> DataFrame:
    """Every cell of the four extracts as one long table of raw text."""
    return C.population_long(_extracts(spark, root))


def run_population_ingest(spark: SparkSession, extracts: Sequence[DataFrame], out_dir: str) -> str:
    """Write the cleaned long population table; returns its path."""
    path = os.path.join(out_dir, "population")
    C.clean_population(C.population_long(extracts)).write.mode("overwrite").parquet(path)
    return path


def population_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned long resident counts by area, subzone, age and year."""
    path = run_population_ingest(spark, _extracts(spark, root), run_dir(spark, "population_ingest"))
    return spark.read.parquet(path)


def cohort_demand(spark: SparkSession, root: str) -> DataFrame:
    """Childcare demand proxy per area, subzone and year."""
    return demand_from_extracts(_extracts(spark, root))


def area_demand_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Demand proxy per planning area and year."""
    return C.area_rollup(demand_from_extracts(_extracts(spark, root)))


def demand_series(spark: SparkSession, root: str) -> DataFrame:
    """Annual demand per subzone, summed over areas."""
    return _series(spark, root)


def regular_series(spark: SparkSession, root: str) -> DataFrame:
    """Each subzone's demand on a yearly grid with gaps marked."""
    return C.regular_series(C.series_points(_series(spark, root)))


def series_coverage(spark: SparkSession, root: str) -> DataFrame:
    """History length, gaps and planning-step eligibility per subzone."""
    series = _series(spark, root)
    p = checkpointed(_points(series))
    base = C.latest_baseline(p).select("subzone", "baseline_method")
    span = (F.col("last_year") - F.col("first_year") + 1).cast("int")
    return p.join(base, "subzone").select(
        "subzone", F.col("first_year").cast("int"), F.col("last_year").cast("int"), span.alias("span"),
        F.col("observed").cast("int"), (span - F.col("observed")).cast("int").alias("gaps"),
        (span >= C.MIN_SPAN).alias("forecastable"), (F.col("observed") >= C.MIN_BACKTEST).alias("backtestable"),
        "baseline_method")


def forecast_fixed(spark: SparkSession, root: str) -> DataFrame:
    """Five-year fixed-parameter forecast per subzone."""
    return C.fixed_forecasts(_points(_series(spark, root)))


def forecast_fitted(spark: SparkSession, root: str) -> DataFrame:
    """Five-year forecast per subzone with parameters and start optimised per series."""
    return C.fitted_forecasts(_points(_series(spark, root)))


def history_beside_forecast(series: DataFrame, forecasts: DataFrame) -> DataFrame:
    """History and forecast as two columns on one (subzone, year) timeline."""
    h = series.select("subzone", F.col("year").cast("int").alias("year"),
                      F.col("demand_children").alias("demand_children_hist"))
    f = forecasts.select("subzone", "year", "demand_children_fc")
    return h.join(f, ["subzone", "year"], "full")


def history_with_forecast(spark: SparkSession, root: str) -> DataFrame:
    """History and fixed-parameter forecast side by side."""
    series = _series(spark, root)
    return history_beside_forecast(series, C.fixed_forecasts(_points(series)))


def backtest_fixed(spark: SparkSession, root: str) -> DataFrame:
    """Five-year holdout accuracy of the fixed-parameter forecast."""
    return C.backtest_fixed(C.series_points(_series(spark, root)))


def backtest_fitted(spark: SparkSession, root: str) -> DataFrame:
    """Five-year holdout accuracy of the optimised forecast."""
    return C.backtest_fitted(C.series_points(_series(spark, root)))


def backtest_by_origin(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of the fixed-parameter forecast from every possible origin year."""
    return C.backtest_by_origin(C.series_points(_series(spark, root)))


def smoothing_fit(spark: SparkSession, root: str) -> DataFrame:
    """The damped-trend parameters that fit each subzone's history best, and their squared error."""
    return C.best_fits(C.series_points(_series(spark, root)))


def error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of backtest errors."""
    # One error per subzone: bounded by geography, so one window suffices.
    return describe(C.backtest_fixed(C.series_points(_series(spark, root))), "mape", split=False)


def error_histogram(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    """Thirty equal-width bins of backtest errors."""
    return histogram(C.backtest_fixed(C.series_points(_series(spark, root))), "mape", bins)


def best_backtests(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k subzones whose fixed-parameter forecast backtested best."""
    bt = C.backtest_fixed(C.series_points(_series(spark, root)))
    order = [F.asc("mape"), F.asc("subzone")]
    top = bt.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "subzone", "mape", "avg_demand_test", "avg_demand_fc")


def _uplift(projects: DataFrame | None, series: DataFrame, horizon: int = C.HORIZON,
            take_up: float = C.TAKE_UP) -> DataFrame:
    if projects is None:
        projects = series.sparkSession.createDataFrame([], SCHEMAS["housing_projects"])
    last = series.agg(F.max("year").cast("int").alias("last_year_all"))
    return C.project_uplift(attach_row(projects, last), F.col("last_year_all"), horizon, take_up=take_up)


def project_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Extra demand from housing projects completing inside the horizon."""
    return _uplift(_projects(spark, root), _series(spark, root))


def adjusted_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Fixed-parameter forecast plus same-year housing uplift."""
    series = _series(spark, root)
    return C.adjust(C.fixed_forecasts(_points(series)), _uplift(_projects(spark, root), series))


def latest_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Current demand per subzone, backfilled from the last earlier year when missing."""
    return C.latest_baseline(_points(_series(spark, root)))


def capacity_plan_range(spark: SparkSession, root: str) -> DataFrame:
    """Each subzone's yearly need for centres, with a range from how far past forecasts missed."""
    series = _series(spark, root)
    points = checkpointed(_points(series))
    last = series.agg(F.max("year").cast("int").alias("last_year_all"))
    plan = C.adjust(C.fixed_forecasts(points), _uplift(_projects(spark, root), series))
    return C.demand_range(plan, C.usual_misses(points), last, C.latest_baseline(points))


def reconciled_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Demand forecasts of subzones, planning areas and the whole country that add up."""
    parts = checkpointed(C.filled_parts(checkpointed(cohort_demand(spark, root))))
    every = F.lit("All")
    names = {"subzone": (F.col("planning_area"), F.col("subzone")), "area": (F.col("planning_area"), every), "total": (every, every)}
    level = F.explode(F.array(*[F.struct(F.lit(k).alias("level"), a.alias("planning_area"), z.alias("subzone")) for k, (a, z) in names.items()]))
    # the forecasts' key is a whole series here, whatever its level
    series = parts.select(level.alias("subzone"), "year", "demand_children").groupBy("subzone", "year").agg(
        F.sum("demand_children").alias("demand_children"))
    base = C.fixed_forecasts(_points(checkpointed(series)))
    return C.reconciled(base.select("subzone.level", "subzone.planning_area", "subzone.subzone", "year",
                                    F.col("demand_children_fc").alias("base_forecast")))


def plan_table(points: DataFrame, forecasts: DataFrame, uplift: DataFrame, horizon: int = C.HORIZON,
               size: int = C.CENTRE_SIZE, cumulative: bool = False) -> DataFrame:
    """Plan-year demand, centres now and then and their difference per forecast subzone.

    With ``cumulative`` every project completing by the plan year adds demand;
    otherwise only those completing in it.
    """
    fc = forecasts.where(F.col("step") == horizon)
    if cumulative:
        up = uplift.groupBy("subzone").agg(F.sum("bto_demand_uplift").alias("bto_demand_uplift"))
        rows = fc.join(up, "subzone", "left")
    else:
        rows = fc.join(uplift, ["subzone", "year"], "left")
    rows = rows.select("subzone", "year", "demand_children_fc",
                       F.coalesce(F.col("bto_demand_uplift"), F.lit(0.0)).alias("bto_demand_uplift"))
    rows = rows.withColumn("demand_children_plan", F.col("demand_children_fc") + F.col("bto_demand_uplift"))
    return C.capacity_gap(rows, C.latest_baseline(points, size), size)


def _fixed_plan(spark: SparkSession, root: str, cumulative: bool = False) -> DataFrame:
    series = _series(spark, root)
    points = _points(series)
    return plan_table(points, C.fixed_forecasts(points), _uplift(_projects(spark, root), series),
                      cumulative=cumulative)


def capacity_gap(spark: SparkSession, root: str) -> DataFrame:
    """Centres needed now and in the plan year per forecast subzone."""
    return _fixed_plan(spark, root).select(
        "subzone", "demand_children_plan", "required_centres_plan", "demand_children", "baseline_method",
        "required_centres_hist", "delta_centres_5y")


def priority_table(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k subzones needing most additional centres over five years."""
    top = C.top_priorities(_fixed_plan(spark, root), k)
    return top.select("rank", *PLAN_COLUMNS)


def cumulative_uplift_plan(spark: SparkSession, root: str) -> DataFrame:
    """Capacity gap with every project completing by the plan year adding demand."""
    return _fixed_plan(spark, root, cumulative=True).select(
        "subzone", F.col("bto_demand_uplift").alias("cumulative_uplift"), "demand_children_plan",
        "required_centres_plan", "demand_children", "baseline_method", "required_centres_hist", "delta_centres_5y")


def ranked_plan(plan: DataFrame) -> DataFrame:
    """Every plan row with its priority rank (1 = most additional centres)."""
    return global_rank(plan, C.priority_order(), "priority_rank")


RANKED_PLAN_COLUMNS = ["priority_rank", "subzone", "year", "demand_children_fc", "bto_demand_uplift",
                       "demand_children_plan", "required_centres_plan", "demand_children",
                       "required_centres_hist", "baseline_method", "delta_centres_5y"]


def run_capacity_plan(spark: SparkSession, extracts: Sequence[DataFrame], projects: DataFrame | None, out_dir: str,
                      fitted: bool = False) -> dict[str, str]:
    """Write the cleaned population, history beside forecasts and the ranked plan.

    The population table is written once and the demand history and
    forecasts derive from it. Without ``projects`` no demand is added to the
    forecasts. Returns the table paths.
    """
    paths = {k: os.path.join(out_dir, k) for k in ("population", "history_with_forecast", "plan")}
    C.clean_population(C.population_long(extracts)).write.mode("overwrite").parquet(paths["population"])
    series = checkpointed(C.demand_series(C.cohort_demand(spark.read.parquet(paths["population"]))))
    points = _points(series)
    fc = C.fitted_forecasts(points) if fitted else C.fixed_forecasts(points)
    fc = fc.checkpoint(eager=True)
    history_beside_forecast(series, fc).write.mode("overwrite").parquet(paths["history_with_forecast"])
    plan = plan_table(points, fc, _uplift(projects, series))
    ranked_plan(plan).select(*RANKED_PLAN_COLUMNS).write.mode("overwrite").parquet(paths["plan"])
    return paths


def capacity_plan_fixed(spark: SparkSession, root: str) -> DataFrame:
    """The ranked plan with fixed smoothing parameters."""
    paths = run_capacity_plan(spark, _extracts(spark, root), _projects(spark, root),
                              run_dir(spark, "capacity_plan_fixed"))
    return spark.read.parquet(paths["plan"])


def capacity_plan(spark: SparkSession, root: str) -> DataFrame:
    """The ranked plan with smoothing optimised per subzone."""
    paths = run_capacity_plan(spark, _extracts(spark, root), _projects(spark, root),
                              run_dir(spark, "capacity_plan"), fitted=True)
    return spark.read.parquet(paths["plan"])


def housing_effect(series: DataFrame, projects: DataFrame | None) -> DataFrame:
    """Each subzone in the plan with announced housing and in the one without any."""
    points = _points(series)
    forecasts = checkpointed(C.fixed_forecasts(points))
    columns = ["demand_children_plan", "required_centres_plan", "priority_rank"]
    with_housing, without = (ranked_plan(plan_table(points, forecasts, _uplift(p, series))).select("subzone", *columns)
                             for p in (projects, None))
    base = without.toDF("subzone", "demand_children_base", "required_centres_base", "base_rank")
    return with_housing.join(base, "subzone").withColumn(
        "extra_centres", F.col("required_centres_plan") - F.col("required_centres_base"))


def housing_effect_on_plan(spark: SparkSession, root: str) -> DataFrame:
    """How much of each subzone's planned need comes from announced housing."""
    return housing_effect(_series(spark, root), _projects(spark, root))


def hindcast(series: DataFrame, projects: DataFrame | None, years: int = C.HORIZON, k: int = 20) -> DataFrame:
    """The plan as it would have been made ``years`` ago, beside the need that came.

    Demand after that year, and projects launched after it, are unknown to the
    plan. ``hit`` marks subzones among the ``k`` first by planned and by actual growth.
    """
    last = series.agg(F.max("year").cast("int").alias("_last"))
    dated = checkpointed(attach_row(series, last))
    past = dated.where(F.col("year") <= F.col("_last") - years).drop("_last")
    then = last.select((F.col("_last") - years).alias("last_year_all"))
    if projects is None:
        projects = series.sparkSession.createDataFrame([], SCHEMAS["housing_projects"])
    known = attach_row(projects, then).where(F.year(parse_year_month("launch_month")) <= F.col("last_year_all"))
    points = attach_row(C.series_points(past), then)
    plan = plan_table(points, C.fixed_forecasts(points, years), C.project_uplift(known, F.col("last_year_all"), years), years)
    actual = dated.where(F.col("year") == F.col("_last")).select("subzone", F.col("demand_children").alias("demand_children_actual"))
    rows = plan.select("subzone", "required_centres_hist", "required_centres_plan",
                       F.col("delta_centres_5y").alias("planned_delta")).join(actual, "subzone")
    rows = rows.withColumn("required_centres_actual", units_required("demand_children_actual", C.CENTRE_SIZE)).withColumn(
        "actual_delta", F.col("required_centres_actual") - F.col("required_centres_hist"))
    for kind in ("planned", "actual"):
        centres = "required_centres_plan" if kind == "planned" else "required_centres_actual"
        rows = global_rank(rows, [F.desc(f"{kind}_delta"), F.desc(centres), F.asc("subzone")], f"{kind}_rank")
    return rows.select("subzone", "required_centres_hist", "required_centres_plan", "planned_delta", "demand_children_actual",
                       "required_centres_actual", "actual_delta", "planned_rank", "actual_rank",
                       (F.greatest("planned_rank", "actual_rank") <= k).alias("hit"))


def priority_hindcast(spark: SparkSession, root: str) -> DataFrame:
    """Whether the plan of five years ago found the subzones whose need really grew."""
    return hindcast(_series(spark, root), _projects(spark, root))


def run_delivery_check(outcomes: DataFrame, projects: DataFrame, series: DataFrame, out_dir: str,
                       horizon: int = C.HORIZON) -> dict[str, str]:
    """Write planned beside delivered housing uplift, and the outcomes that no announced project matches.

    Years run from the first after the demand history to the latest handover, ``horizon`` years at most.
    """
    spark = series.sparkSession
    paths = {k: os.path.join(out_dir, k) for k in ("uplift", "unmatched")}
    outcomes.join(projects.select("project_name").distinct(), "project_name", "left_anti").write.parquet(paths["unmatched"])
    both = C.delivered_uplift(outcomes, projects).join(_uplift(projects, series, horizon), ["subzone", "year"], "full")
    last = series.agg(F.max("year").cast("int").alias("_last"))
    latest = outcomes.agg(F.max(F.year(C.completion_month("actual_completion_month"))).alias("_latest"))
    rows = attach_row(attach_row(both, last), latest).where(
        (F.col("year") > F.col("_last")) & (F.col("year") <= F.least(F.col("_latest"), F.col("_last") + horizon)))
    planned, delivered = (F.coalesce(c, F.lit(0.0)) for c in ("bto_demand_uplift", "delivered_uplift"))
    rows.where("_latest is not null").select(
        "subzone", F.col("year").cast("int").alias("year"), planned.alias("planned_uplift"), delivered.alias("delivered_uplift"),
        (delivered - planned).alias("difference")).write.parquet(paths["uplift"])
    return paths


def housing_delivery_check(spark: SparkSession, root: str) -> DataFrame:
    """The plan's housing uplift against the homes actually handed over."""
    paths = run_delivery_check(read_table(spark, root, "housing_outcomes"), _projects(spark, root), _series(spark, root),
                               run_dir(spark, "housing_delivery_check"))
    return spark.read.parquet(paths["uplift"])


DEFAULT_SETTINGS = ((C.TAKE_UP, C.CENTRE_SIZE, C.HORIZON),)


def plan_grid(points: DataFrame, projects: DataFrame | None, series: DataFrame,
              settings: Sequence[tuple[float, int, int]] = DEFAULT_SETTINGS) -> DataFrame:
    """The fixed-smoothing plan for each (take_up_rate, cap_per_centre, horizon_years).

    Take-up changes only the housing uplift; baseline demand already carries
    its own rate. Forecasts run once to the longest horizon. A setting that is
    given twice has its rows twice. Without ``projects`` there is no uplift.
    """
    longest = max(int(h) for _, _, h in settings)
    if projects is None:
        projects = series.sparkSession.createDataFrame([], SCHEMAS["housing_projects"])
    fc = C.fixed_forecasts(points, horizon=longest)
    per_unit = C.project_uplift(attach_row(projects, series.agg(F.max("year").cast("int").alias("last_year_all"))),
                                F.col("last_year_all"), longest, take_up=1.0)
    setting = F.explode(F.array(*[F.struct(F.lit(float(t)).alias("take_up_rate"),
                                           F.lit(int(c)).cast("long").alias("cap_per_centre"),
                                           F.lit(int(h)).alias("horizon_years"))
                                  for t, c, h in dict.fromkeys((float(t), int(c), int(h)) for t, c, h in settings)])).alias("s")
    times = Counter((float(t), int(c), int(h)) for t, c, h in settings)
    rows = fc.select("*", setting).select("*", "s.*").drop("s").where(F.col("step") == F.col("horizon_years"))
    rows = rows.join(per_unit, ["subzone", "year"], "left").select(
        "take_up_rate", "cap_per_centre", "horizon_years", "subzone", "year", "demand_children_fc",
        (F.coalesce(F.col("bto_demand_uplift"), F.lit(0.0)) * F.col("take_up_rate")).alias("bto_demand_uplift"))
    rows = rows.withColumn("demand_children_plan", F.col("demand_children_fc") + F.col("bto_demand_uplift"))
    base = C.latest_baseline(points).select("subzone", "demand_children", "baseline_method")
    rows = rows.join(base, "subzone", "left")
    hist = F.ceil(F.round(F.col("demand_children") / F.col("cap_per_centre").cast("double"), 9)).cast("long")
    plan = F.ceil(F.round(F.col("demand_children_plan") / F.col("cap_per_centre").cast("double"), 9)).cast("long")
    rows = rows.withColumns({"required_centres_plan": plan, "required_centres_hist": hist})
    rows = rows.withColumn("delta_centres",
                           F.col("required_centres_plan") - F.coalesce(F.col("required_centres_hist"), F.lit(0)))
    keys = ["take_up_rate", "cap_per_centre", "horizon_years"]
    ranked = global_rank(rows, [*[F.asc(k) for k in keys], *C.priority_order("delta_centres")], "_r")
    first = ranked.groupBy(*keys).agg(F.min("_r").alias("_first"))
    # One row per setting: a short parameter list, broadcast to the plan rows.
    ranked = ranked.join(F.broadcast(first), keys)
    for (t, c, h), n in times.items():
        if n > 1:
            same = (F.col(keys[0]) == t) & (F.col(keys[1]) == c) & (F.col(keys[2]) == h)
            ranked = ranked.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.when(same, n).otherwise(1)))).drop("_copy")
    return ranked.select(*keys, (F.col("_r") - F.col("_first") + 1).cast("int").alias("priority_rank"),
                         "subzone", "year", "demand_children_plan", "required_centres_plan", "demand_children",
                         "required_centres_hist", "baseline_method", "delta_centres")


def run_planning_grid(spark: SparkSession, extracts: Sequence[DataFrame], projects: DataFrame | None, out_dir: str,
                      settings: Sequence[tuple[float, int, int]] = DEFAULT_SETTINGS) -> str:
    """Write one plan per setting, partitioned by the setting values."""
    path = os.path.join(out_dir, "plans")
    series = checkpointed(C.demand_series(C.cohort_demand(C.clean_population(C.population_long(extracts)))))
    keys = ["take_up_rate", "cap_per_centre", "horizon_years"]
    plans = plan_grid(_points(series), projects, series, settings).hint("rebalance", *keys)
    plans.write.mode("overwrite").partitionBy(*keys).parquet(path)
    return path


def planning_update_grid(spark: SparkSession, root: str,
                         settings: Sequence[tuple[float, int, int]] = DEFAULT_SETTINGS) -> DataFrame:
    """The fixed-smoothing plan re-run for each planning setting."""
    path = run_planning_grid(spark, _extracts(spark, root), _projects(spark, root),
                             run_dir(spark, "planning_update_grid"), settings)
    df = spark.read.parquet(path)
    return df.select(F.col("take_up_rate").cast("double"), F.col("cap_per_centre").cast("long"),
                     F.col("horizon_years").cast("int"), "priority_rank", "subzone", "year",
                     "demand_children_plan", "required_centres_plan", "demand_children", "required_centres_hist",
                     "baseline_method", "delta_centres")


def project_check(projects: DataFrame, series: DataFrame) -> DataFrame:
    """Each project's cleaned fields and the first issue that would drop it from the plan."""
    p = C.project_years(projects)
    known = series.select(F.col("subzone").alias("_known")).distinct()
    j = p.join(known, p["subzone_clean"] == known["_known"], "left")
    issue = (F.when(F.col("subzone_clean").isNull(), "no_subzone")
             .when(F.col("completion_year").isNull(), "bad_year")
             .when(F.col("units").isNull(), "bad_units")
             .when(F.col("_known").isNull(), "unknown_subzone"))
    return j.select("project_name", "subzone_clean", "completion_year", "units", issue.alias("issue"))


def run_project_check(spark: SparkSession, projects: DataFrame, series: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the checked projects and the flagged ones to a quarantine table."""
    paths = {k: os.path.join(out_dir, k) for k in ("checked", "quarantine")}
    project_check(projects, series).write.mode("overwrite").parquet(paths["checked"])
    spark.read.parquet(paths["checked"]).where(F.col("issue").isNotNull()) \
        .write.mode("overwrite").parquet(paths["quarantine"])
    return paths


def housing_projects_check(spark: SparkSession, root: str) -> DataFrame:
    """Validation of housing projects before planning."""
    paths = run_project_check(spark, _projects(spark, root), _series(spark, root),
                              run_dir(spark, "housing_projects_check"))
    return spark.read.parquet(paths["checked"])


def tfr_series(indicators: DataFrame, pattern: str = "Total Fertility Rate") -> DataFrame:
    """Long yearly series of indicator rows whose label contains ``pattern``."""
    kept = indicators.where(F.coalesce(F.col("data_series").contains(pattern), F.lit(False)))
    long = unpivot_years(kept, ["data_series"], "_v")
    return long.select("data_series", "year", to_number("_v").alias("tfr"))


def fertility_trend(spark: SparkSession, root: str) -> DataFrame:
    """Total fertility rate as a long yearly series."""
    return tfr_series(read_table(spark, root, "fertility_indicators"))
