"""SQL (DuckDB dialect) stating what the capacity-planning jobs return.

Fixed-parameter smoothing is stated as a recursive query that walks each
series year by year; the optimised fit has no SQL here.
"""

from urbanlens.plans.elasticity_sql import number_sql
from urbanlens.plans.market_sql import WS, histogram_sql, strip_sql, year_month_sql

EXTRACTS = ["residents_2000", "residents_2001_2010", "residents_2011_2019", "residents_2020"]
ALPHA, BETA, PHI = "0.4::DOUBLE", "0.2::DOUBLE", "0.9::DOUBLE"


def _unpivot(table: str) -> str:
    return (f"SELECT planning_area, subzone, age, sex, CAST(substr(yname, 2) AS INT) AS year, value "
            f"FROM (FROM {table} UNPIVOT INCLUDE NULLS (value FOR yname IN (COLUMNS('^y[0-9]{{4}}$'))))")


POPULATION_LONG_SQL = f"""
SELECT {strip_sql('planning_area')} AS planning_area, {strip_sql('subzone')} AS subzone,
       {strip_sql('age')} AS age, {strip_sql('sex')} AS sex, year, CAST(value AS VARCHAR) AS value
FROM ({' UNION ALL '.join(_unpivot(t) for t in EXTRACTS)})
"""

POPULATION_INGEST_SQL = f"""
SELECT planning_area, subzone, CAST(age AS INT) AS age, year,
       coalesce(CAST(trunc({number_sql('value')}) AS BIGINT), 0) AS pop
FROM ({POPULATION_LONG_SQL})
WHERE planning_area IS NOT NULL AND subzone IS NOT NULL
  AND NOT regexp_full_match(subzone, 'Subzone{WS}+[0-9]+')
  AND sex = 'Total' AND regexp_full_match(age, '[+-]?[0-9]+')
"""

COHORT_DEMAND_SQL = f"""
SELECT planning_area, subzone, year,
       sum(pop) FILTER (WHERE age BETWEEN 2 AND 6)::BIGINT AS pop_age2to6,
       coalesce(sum(pop) FILTER (WHERE age = 1), 0)::BIGINT AS pop_age1,
       (sum(pop) FILTER (WHERE age BETWEEN 2 AND 6) + 0.5 * coalesce(sum(pop) FILTER (WHERE age = 1), 0))::DOUBLE
           AS pop_18m_to_6y,
       (sum(pop) FILTER (WHERE age BETWEEN 2 AND 6) + 0.5 * coalesce(sum(pop) FILTER (WHERE age = 1), 0))::DOUBLE
           * 0.65::DOUBLE AS demand_children
FROM ({POPULATION_INGEST_SQL})
GROUP BY 1, 2, 3 HAVING count(*) FILTER (WHERE age BETWEEN 2 AND 6) > 0
"""

AREA_DEMAND_ROLLUP_SQL = f"""
SELECT planning_area, year, count(DISTINCT subzone)::BIGINT AS subzones, sum(pop_18m_to_6y) AS pop_18m_to_6y,
       sum(demand_children) AS demand_children
FROM ({COHORT_DEMAND_SQL}) GROUP BY 1, 2
"""

DEMAND_SERIES_SQL = f"""
SELECT subzone, year, sum(demand_children) AS demand_children FROM ({COHORT_DEMAND_SQL}) GROUP BY 1, 2
"""

_META = f"""
SELECT subzone, min(year) AS first_year, max(year) AS last_year, count(*) AS observed,
       stddev_pop(demand_children) AS sd, arg_max(demand_children, year) AS last_value,
       (SELECT max(year) FROM ({DEMAND_SERIES_SQL})) AS last_all
FROM ({DEMAND_SERIES_SQL}) GROUP BY 1
"""

REGULAR_SERIES_SQL = f"""
WITH m AS ({_META}), g AS (SELECT subzone, unnest(range(first_year, last_year + 1)) AS year FROM m)
SELECT g.subzone, CAST(g.year AS INT) AS year, d.demand_children, d.demand_children IS NOT NULL AS observed
FROM g LEFT JOIN ({DEMAND_SERIES_SQL}) d ON d.subzone = g.subzone AND d.year = g.year
"""

LATEST_BASELINE_SQL = f"""
SELECT subzone, CAST(last_all AS INT) AS year, CAST(last_year AS INT) AS source_year,
       last_value AS demand_children,
       CASE WHEN last_year = last_all THEN 'observed' ELSE 'backfilled_last_observed' END AS baseline_method,
       CAST(ceil(round(last_value / 100.0, 9)) AS BIGINT) AS required_centres_hist
FROM ({_META})
"""

SERIES_COVERAGE_SQL = f"""
SELECT m.subzone, CAST(first_year AS INT) AS first_year, CAST(last_year AS INT) AS last_year,
       CAST(last_year - first_year + 1 AS INT) AS span, CAST(observed AS INT) AS observed,
       CAST(last_year - first_year + 1 - observed AS INT) AS gaps,
       last_year - first_year + 1 >= 8 AS forecastable, observed >= 13 AS backtestable, b.baseline_method
FROM ({_META}) m JOIN ({LATEST_BASELINE_SQL}) b USING (subzone)
"""


def smoothing_sql(points_sql: str) -> str:
    """Final fixed-parameter state per series of a (subzone, year, v) query.

    Output: subzone, l, b, flat, last_value, span.
    """
    return f"""
WITH RECURSIVE p AS ({points_sql}),
r AS (SELECT *, row_number() OVER (PARTITION BY subzone ORDER BY year) AS rn FROM p),
m AS (
  SELECT subzone, min(year) AS fy, max(year) AS ly, stddev_pop(v) < 1e-6 AS flat, arg_max(v, year) AS last_value,
         max(v) FILTER (WHERE rn = 1) AS v1, max(v) FILTER (WHERE rn = 2) AS v2,
         max(year) FILTER (WHERE rn = 1) AS y1, max(year) FILTER (WHERE rn = 2) AS y2
  FROM r GROUP BY 1
),
fold(subzone, yr, l, b) AS (
  SELECT subzone, fy - 1, v1, (v2 - v1) / (y2 - y1) FROM m
  UNION ALL
  SELECT f.subzone, f.yr + 1,
         (f.l + {PHI} * f.b) + {ALPHA} * coalesce(d.v - (f.l + {PHI} * f.b), 0),
         {PHI} * f.b + ({ALPHA} * {BETA}) * coalesce(d.v - (f.l + {PHI} * f.b), 0)
  FROM fold f JOIN m ON m.subzone = f.subzone
  LEFT JOIN p d ON d.subzone = f.subzone AND d.year = f.yr + 1
  WHERE f.yr < m.ly
)
SELECT m.subzone, f.l, f.b, m.flat, m.last_value, m.ly - m.fy + 1 AS span
FROM m JOIN fold f ON f.subzone = m.subzone AND f.yr = m.ly
"""


def _fc(h: str) -> str:
    raw = f"CASE WHEN flat THEN last_value ELSE l + ({PHI} * (1 - pow({PHI}, {h})) / (1 - {PHI})) * b END"
    return f"CASE WHEN {raw} < 0 THEN 0.0 ELSE {raw} END"


FORECAST_FIXED_SQL = f"""
WITH s AS ({smoothing_sql(f"SELECT subzone, year, demand_children AS v FROM ({DEMAND_SERIES_SQL})")}),
h AS (SELECT unnest(range(1, 6)) AS step)
SELECT s.subzone, CAST(h.step AS INT) AS step,
       CAST((SELECT max(year) FROM ({DEMAND_SERIES_SQL})) + h.step AS INT) AS year,
       {_fc('h.step')} AS demand_children_fc
FROM s, h WHERE s.span >= 8
"""

HISTORY_WITH_FORECAST_SQL = f"""
SELECT coalesce(d.subzone, f.subzone) AS subzone, CAST(coalesce(d.year, f.year) AS INT) AS year,
       d.demand_children AS demand_children_hist, f.demand_children_fc
FROM ({DEMAND_SERIES_SQL}) d FULL JOIN ({FORECAST_FIXED_SQL}) f ON d.subzone = f.subzone AND d.year = f.year
"""

_RANKED = f"""
SELECT subzone, year, demand_children AS v, row_number() OVER (PARTITION BY subzone ORDER BY year) AS rn,
       count(*) OVER (PARTITION BY subzone) AS n
FROM ({DEMAND_SERIES_SQL})
"""

BACKTEST_FIXED_SQL = f"""
WITH t AS (SELECT * FROM ({_RANKED}) WHERE n >= 13),
s AS ({smoothing_sql("SELECT subzone, year, v FROM (" + _RANKED + ") WHERE n >= 13 AND rn <= n - 5")}),
pairs AS (
  SELECT t.subzone, t.v AS a, {_fc('(t.rn - (t.n - 5))')} AS f
  FROM t JOIN s USING (subzone) WHERE t.rn > t.n - 5
)
SELECT subzone, avg(abs(a - f) / greatest(1.0, abs(a))) AS mape, avg(a) AS avg_demand_test,
       avg(f) AS avg_demand_fc
FROM pairs GROUP BY 1
"""

ERROR_SUMMARY_SQL = f"""
SELECT count(mape)::BIGINT AS count, avg(mape) AS mean, stddev_samp(mape) AS std, min(mape) AS min,
       quantile_cont(mape, 0.25) AS p25, quantile_cont(mape, 0.5) AS p50, quantile_cont(mape, 0.75) AS p75,
       max(mape) AS max
FROM ({BACKTEST_FIXED_SQL})
"""

ERROR_HISTOGRAM_SQL = histogram_sql(f"SELECT mape AS v FROM ({BACKTEST_FIXED_SQL})")

BEST_BACKTESTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY mape, subzone) AS INT) AS rank, subzone, mape, avg_demand_test,
       avg_demand_fc
FROM ({BACKTEST_FIXED_SQL}) QUALIFY rank <= 10
"""

_PROJECTS = f"""
SELECT project_name, nullif({strip_sql('subzone')}, '') AS subzone_clean,
       CASE WHEN regexp_full_match({strip_sql('estimated_completion_year')}, '[+-]?[0-9]+')
            THEN CAST({strip_sql('estimated_completion_year')} AS INT) END AS completion_year,
       {number_sql('total_units')} AS units
FROM housing_projects
"""

PROJECT_UPLIFT_SQL = f"""
SELECT subzone_clean AS subzone, completion_year AS year,
       coalesce(sum(units * (0.25::DOUBLE * 0.65::DOUBLE)), 0.0) AS bto_demand_uplift
FROM ({_PROJECTS})
WHERE subzone_clean IS NOT NULL
  AND completion_year BETWEEN (SELECT max(year) FROM ({DEMAND_SERIES_SQL})) + 1
                          AND (SELECT max(year) FROM ({DEMAND_SERIES_SQL})) + 5
GROUP BY 1, 2
"""

ADJUSTED_FORECAST_SQL = f"""
SELECT f.subzone, f.year, f.demand_children_fc, coalesce(u.bto_demand_uplift, 0.0) AS bto_demand_uplift,
       f.demand_children_fc + coalesce(u.bto_demand_uplift, 0.0) AS demand_children_fc_adj
FROM ({FORECAST_FIXED_SQL}) f LEFT JOIN ({PROJECT_UPLIFT_SQL}) u ON u.subzone = f.subzone AND u.year = f.year
"""


def _plan(cumulative: bool) -> str:
    if cumulative:
        up = f"(SELECT subzone, sum(bto_demand_uplift) AS u FROM ({PROJECT_UPLIFT_SQL}) GROUP BY 1) u " \
             f"ON u.subzone = f.subzone"
    else:
        up = f"(SELECT subzone, year, bto_demand_uplift AS u FROM ({PROJECT_UPLIFT_SQL})) u " \
             f"ON u.subzone = f.subzone AND u.year = f.year"
    return f"""
SELECT f.subzone, f.year, f.demand_children_fc, coalesce(u.u, 0.0) AS bto_demand_uplift,
       f.demand_children_fc + coalesce(u.u, 0.0) AS demand_children_plan,
       CAST(ceil(round((f.demand_children_fc + coalesce(u.u, 0.0)) / 100.0, 9)) AS BIGINT) AS required_centres_plan,
       b.demand_children, b.baseline_method, b.required_centres_hist,
       CAST(ceil(round((f.demand_children_fc + coalesce(u.u, 0.0)) / 100.0, 9)) AS BIGINT)
           - coalesce(b.required_centres_hist, 0) AS delta_centres_5y
FROM (SELECT * FROM ({FORECAST_FIXED_SQL}) WHERE step = 5) f
LEFT JOIN {up}
LEFT JOIN ({LATEST_BASELINE_SQL}) b ON b.subzone = f.subzone
"""


CAPACITY_GAP_SQL = f"""
SELECT subzone, demand_children_plan, required_centres_plan, demand_children, baseline_method,
       required_centres_hist, delta_centres_5y
FROM ({_plan(False)})
"""

CUMULATIVE_UPLIFT_PLAN_SQL = f"""
SELECT subzone, bto_demand_uplift AS cumulative_uplift, demand_children_plan, required_centres_plan,
       demand_children, baseline_method, required_centres_hist, delta_centres_5y
FROM ({_plan(True)})
"""

CAPACITY_PLAN_FIXED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY delta_centres_5y DESC, required_centres_plan DESC, subzone) AS INT)
           AS priority_rank,
       subzone, year, demand_children_fc, bto_demand_uplift, demand_children_plan, required_centres_plan,
       demand_children, required_centres_hist, baseline_method, delta_centres_5y
FROM ({_plan(False)})
"""

PRIORITY_TABLE_SQL = f"""
SELECT priority_rank AS rank, subzone, baseline_method, demand_children, required_centres_hist,
       demand_children_plan, required_centres_plan, delta_centres_5y
FROM ({CAPACITY_PLAN_FIXED_SQL}) WHERE priority_rank <= 20
"""

PLANNING_UPDATE_GRID_SQL = f"""
SELECT 0.65::DOUBLE AS take_up_rate, 100::BIGINT AS cap_per_centre, 5::INT AS horizon_years, priority_rank,
       subzone, year, demand_children_plan, required_centres_plan, demand_children, required_centres_hist,
       baseline_method, delta_centres_5y AS delta_centres
FROM ({CAPACITY_PLAN_FIXED_SQL})
"""

HOUSING_PROJECTS_CHECK_SQL = f"""
SELECT p.project_name, p.subzone_clean, p.completion_year, p.units,
       CASE WHEN p.subzone_clean IS NULL THEN 'no_subzone' WHEN p.completion_year IS NULL THEN 'bad_year'
            WHEN p.units IS NULL THEN 'bad_units'
            WHEN p.subzone_clean NOT IN (SELECT subzone FROM ({DEMAND_SERIES_SQL})) THEN 'unknown_subzone' END AS issue
FROM ({_PROJECTS}) p
"""

FERTILITY_TREND_SQL = f"""
SELECT data_series, CAST(substr(yname, 2) AS INT) AS year, {number_sql('value')} AS tfr
FROM (FROM (SELECT * FROM fertility_indicators WHERE contains(data_series, 'Total Fertility Rate'))
      UNPIVOT INCLUDE NULLS (value FOR yname IN (COLUMNS('^y[0-9]{{4}}$'))))
"""

_ORIGINS = f"""
SELECT subzone, n, CAST(unnest(range(8, n - 4)) AS INT) AS k FROM (SELECT DISTINCT subzone, n FROM ({_RANKED})) WHERE n >= 13
"""

_ORIGIN_POINTS = f"""
SELECT o.subzone || '/' || o.k AS subzone, r.year, r.v FROM ({_ORIGINS}) o JOIN ({_RANKED}) r ON r.subzone = o.subzone AND r.rn <= o.k
"""

_ORIGIN_PAIRS = f"""
WITH o AS ({_ORIGINS}), t AS ({_RANKED}), s AS ({smoothing_sql(_ORIGIN_POINTS)})
SELECT o.subzone, o.k, t.rn - o.k AS step, t.v AS a, {_fc('(t.rn - o.k)')} AS f
FROM o JOIN t ON t.subzone = o.subzone AND t.rn BETWEEN o.k + 1 AND o.k + 5 JOIN s ON s.subzone = o.subzone || '/' || o.k
"""

BACKTEST_BY_ORIGIN_SQL = f"""
SELECT p.subzone, CAST(any_value(t.year) AS INT) AS origin_year, k AS train_rows,
       avg(abs(a - f) / greatest(1.0, abs(a))) AS mape, avg(a) AS avg_demand_test, avg(f) AS avg_demand_fc
FROM ({_ORIGIN_PAIRS}) p JOIN ({_RANKED}) t ON t.subzone = p.subzone AND t.rn = p.k GROUP BY p.subzone, k
"""

_CENTRES = "CAST(ceil(round({} / 100.0, 9)) AS BIGINT)"

CAPACITY_PLAN_RANGE_SQL = f"""
WITH m AS (SELECT step, abs(a - f) / greatest(1.0, f) AS miss FROM ({_ORIGIN_PAIRS})),
r AS (SELECT *, row_number() OVER (PARTITION BY step ORDER BY miss) AS rn, count(*) OVER (PARTITION BY step) AS n FROM m),
q AS (SELECT step, min(miss) AS q FROM r WHERE 20 * rn >= 19 * (n + 1) GROUP BY step),
d AS (
  SELECT a.subzone, a.year, demand_children_fc + bto_demand_uplift AS demand_plan,
         CASE WHEN q IS NOT NULL THEN greatest(demand_children_fc - q * greatest(1.0, demand_children_fc), 0.0) + bto_demand_uplift END AS demand_low,
         demand_children_fc + q * greatest(1.0, demand_children_fc) + bto_demand_uplift AS demand_high
  FROM ({ADJUSTED_FORECAST_SQL}) a LEFT JOIN q ON q.step = a.year - (SELECT max(year) FROM ({DEMAND_SERIES_SQL}))
)
SELECT d.*, l.required_centres_hist AS centres_now, {_CENTRES.format('demand_low')} AS centres_low,
       {_CENTRES.format('demand_plan')} AS centres_plan, {_CENTRES.format('demand_high')} AS centres_high
FROM d LEFT JOIN ({LATEST_BASELINE_SQL}) l ON l.subzone = d.subzone
"""

HOUSING_EFFECT_ON_PLAN_SQL = f"""
WITH b AS (
  SELECT f.subzone, f.demand_children_fc AS d, CAST(ceil(round(f.demand_children_fc / 100.0, 9)) AS BIGINT) AS c,
         coalesce(l.required_centres_hist, 0) AS h
  FROM ({FORECAST_FIXED_SQL}) f LEFT JOIN ({LATEST_BASELINE_SQL}) l USING (subzone) WHERE f.step = 5
),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY c - h DESC, c DESC, subzone) AS INT) AS base_rank FROM b)
SELECT p.subzone, p.demand_children_plan, p.required_centres_plan, p.priority_rank, r.d AS demand_children_base,
       r.c AS required_centres_base, r.base_rank, p.required_centres_plan - r.c AS extra_centres
FROM ({CAPACITY_PLAN_FIXED_SQL}) p JOIN r USING (subzone)
"""

_LAST_YEAR = f"(SELECT max(year) FROM ({DEMAND_SERIES_SQL}))"
_COMPLETED = f"year({year_month_sql(strip_sql('actual_completion_month'))})"

HOUSING_DELIVERY_CHECK_SQL = f"""
WITH places AS (SELECT project_name, min(subzone_clean) AS subzone FROM ({_PROJECTS}) GROUP BY 1),
d AS (
  SELECT subzone, {_COMPLETED} AS year, coalesce(sum({number_sql('delivered_units')} * (0.25::DOUBLE * 0.65::DOUBLE)), 0.0) AS delivered
  FROM housing_outcomes JOIN places USING (project_name) WHERE subzone IS NOT NULL AND {_COMPLETED} IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(d.subzone, p.subzone) AS subzone, CAST(coalesce(d.year, p.year) AS INT) AS year,
       coalesce(p.bto_demand_uplift, 0.0) AS planned_uplift, coalesce(d.delivered, 0.0) AS delivered_uplift,
       coalesce(d.delivered, 0.0) - coalesce(p.bto_demand_uplift, 0.0) AS difference
FROM d FULL JOIN ({PROJECT_UPLIFT_SQL}) p ON p.subzone = d.subzone AND p.year = d.year
WHERE coalesce(d.year, p.year) BETWEEN {_LAST_YEAR} + 1
      AND least((SELECT max({_COMPLETED}) FROM housing_outcomes), {_LAST_YEAR} + 5)
"""
