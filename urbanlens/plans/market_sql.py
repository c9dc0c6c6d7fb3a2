"""SQL (DuckDB dialect) stating what the market-impact jobs return.

Each constant is one SELECT over the raw feeds registered as views under
their table names; tests run it next to the Spark job and compare results.
"""

# White space as Python's str.strip removes it, for RE2 patterns.
WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def strip_sql(expr: str) -> str:
    """SQL that strips surrounding white space of any kind."""
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def year_month_sql(expr: str) -> str:
    """SQL for a strict 'yyyy-MM' text as the first day of the month."""
    return (f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-(0[1-9]|1[0-2])') "
            f"THEN make_date(CAST(substr({expr}, 1, 4) AS INT), CAST(substr({expr}, 6, 2) AS INT), 1) END")


_MONTHS = "['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC']"


def month_abbrev_sql(upper: str) -> str:
    """SQL for a stripped upper-case 'MMM-yyyy' text as the first day of the month."""
    return (f"CASE WHEN regexp_full_match({upper}, '[A-Z]{{3}}-[0-9]{{4}}') AND list_position({_MONTHS}, substr({upper}, 1, 3)) > 0 "
            f"THEN make_date(CAST(substr({upper}, 5, 4) AS INT), list_position({_MONTHS}, substr({upper}, 1, 3)), 1) END")


ENGAGEMENT_CLEAN_SQL = f"""
WITH r AS (
  SELECT *, upper({strip_sql('transaction_date')}) AS _u
  FROM agent_records
  WHERE upper(property_type) = 'HDB' AND upper(transaction_type) = 'RESALE'
)
SELECT salesperson_name, salesperson_reg_num, town, represented,
       {month_abbrev_sql('_u')} AS month
FROM r
"""

ENGAGEMENT_CLEAN_COLUMNS_SQL = f"""
SELECT salesperson_name, salesperson_reg_num, town, month FROM ({ENGAGEMENT_CLEAN_SQL})
"""

MONTHLY_TRANSACTIONS_SQL = f"""
SELECT {year_month_sql('month')} AS month, count(*)::BIGINT AS total_resales,
       quantile_cont(resale_price, 0.5) AS median_price, avg(resale_price) AS mean_price
FROM resale_flats GROUP BY 1
"""

MONTHLY_ENGAGEMENTS_SQL = f"""
SELECT month, count(*)::BIGINT AS agent_engagements,
       count(DISTINCT salesperson_reg_num)::BIGINT AS active_agents
FROM ({ENGAGEMENT_CLEAN_SQL}) WHERE month IS NOT NULL GROUP BY month
"""

MONTHLY_PARTICIPATION_SQL = f"""
WITH t AS ({MONTHLY_TRANSACTIONS_SQL}), e AS ({MONTHLY_ENGAGEMENTS_SQL}),
m AS (
  SELECT t.month, t.total_resales, t.median_price, t.mean_price,
         coalesce(e.agent_engagements, 0)::BIGINT AS agent_engagements,
         coalesce(e.active_agents, 0)::BIGINT AS active_agents
  FROM t LEFT JOIN e ON t.month = e.month
)
SELECT *, agent_engagements / nullif(total_resales, 0)::DOUBLE AS engagements_per_resale,
       agent_engagements / nullif(2 * total_resales, 0)::DOUBLE AS side_representation_rate,
       CASE WHEN agent_engagements / nullif(2 * total_resales, 0)::DOUBLE > 1 THEN 1.0
            ELSE agent_engagements / nullif(2 * total_resales, 0)::DOUBLE END AS side_representation_rate_capped,
       agent_engagements / nullif(active_agents, 0)::DOUBLE AS engagements_per_agent
FROM m
"""

SMOOTHED_PARTICIPATION_SQL = f"""
SELECT month, total_resales, agent_engagements, active_agents, side_representation_rate_capped,
       engagements_per_agent,
       avg(total_resales) OVER w AS total_resales_roll3,
       avg(agent_engagements) OVER w AS agent_engagements_roll3,
       avg(active_agents) OVER w AS active_agents_roll3,
       avg(side_representation_rate_capped) OVER w AS side_representation_rate_capped_roll3,
       avg(engagements_per_agent) OVER w AS engagements_per_agent_roll3
FROM ({MONTHLY_PARTICIPATION_SQL})
WINDOW w AS (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

YEARLY_PARTICIPATION_SQL = f"""
WITH y AS (
  SELECT CAST(year(month) AS INT) AS year, sum(total_resales)::BIGINT AS total_resales,
         sum(agent_engagements)::BIGINT AS agent_engagements, avg(active_agents) AS active_agents,
         quantile_cont(median_price, 0.5) AS median_price
  FROM ({MONTHLY_PARTICIPATION_SQL}) GROUP BY 1
)
SELECT *, agent_engagements / nullif(2 * total_resales, 0)::DOUBLE AS side_representation_rate,
       least(agent_engagements / nullif(2 * total_resales, 0)::DOUBLE, 1.0) AS side_representation_rate_capped,
       agent_engagements / nullif(active_agents, 0) AS engagements_per_agent
FROM y
"""

SELF_SERVICE_ESTIMATE_SQL = f"""
SELECT year, total_resales, agent_engagements,
       greatest(agent_engagements / 2.0, 0)::DOUBLE AS est_agent_assisted_txn,
       greatest(total_resales - greatest(agent_engagements / 2.0, 0), 0)::DOUBLE AS est_diy_txn
FROM ({YEARLY_PARTICIPATION_SQL})
"""

FOREGONE_COMMISSION_SQL = f"""
SELECT s.year, s.est_diy_txn, y.median_price,
       s.est_diy_txn * y.median_price * 0.01::DOUBLE AS est_commission_foregone_1pct_SGD,
       s.est_diy_txn * y.median_price * 0.02::DOUBLE AS est_commission_foregone_2pct_SGD
FROM ({SELF_SERVICE_ESTIMATE_SQL}) s JOIN ({YEARLY_PARTICIPATION_SQL}) y USING (year)
"""

MARKET_IMPACT_REPORT_SQL = f"""
WITH y AS ({YEARLY_PARTICIPATION_SQL}),
s AS (
  SELECT *, agent_engagements / 2.0 AS assisted,
         greatest(total_resales - agent_engagements / 2.0, 0) AS diy
  FROM y
)
SELECT year, total_resales, agent_engagements AS agent_engagements_records,
       round_even(side_representation_rate_capped * 100.0, 1) AS side_representation_rate_pct,
       CAST(round_even(active_agents, 0) AS BIGINT) AS avg_monthly_active_agents,
       round_even(engagements_per_agent, 2) AS engagements_per_agent,
       CAST(round_even(median_price, 0) AS BIGINT) AS median_resale_price_SGD,
       CAST(round_even(assisted, 0) AS BIGINT) AS est_agent_assisted_txn,
       CAST(round_even(diy, 0) AS BIGINT) AS est_diy_txn,
       CAST(round_even(diy * median_price * 0.01::DOUBLE, 0) AS BIGINT) AS est_commission_foregone_1pct_SGD,
       CAST(round_even(diy * median_price * 0.02::DOUBLE, 0) AS BIGINT) AS est_commission_foregone_2pct_SGD
FROM s
"""

MARKET_BEFORE_AFTER_SQL = f"""
SELECT CASE WHEN year < 2018 THEN 'Pre-Portal (2017)' ELSE 'Post-Portal (2018+)' END AS period,
       count(year)::BIGINT AS years, avg(total_resales) AS avg_resales,
       avg(agent_engagements_records) AS avg_agent_engagements,
       avg(side_representation_rate_pct) AS avg_side_rep_rate_pct,
       avg(avg_monthly_active_agents) AS avg_active_agents,
       avg(engagements_per_agent) AS avg_engagements_per_agent,
       avg(est_diy_txn) AS avg_est_DIY_txn,
       avg(est_commission_foregone_1pct_SGD) AS avg_comm_foregone_1pct,
       avg(est_commission_foregone_2pct_SGD) AS avg_comm_foregone_2pct
FROM ({MARKET_IMPACT_REPORT_SQL}) GROUP BY 1
"""

PARTICIPATION_BY_TOWN_SQL = f"""
WITH t AS (
  SELECT town, {year_month_sql('month')} AS month, count(*)::BIGINT AS total_resales
  FROM resale_flats GROUP BY 1, 2
), e AS (
  SELECT town, month, count(*)::BIGINT AS agent_engagements,
         count(DISTINCT salesperson_reg_num)::BIGINT AS active_agents
  FROM ({ENGAGEMENT_CLEAN_SQL}) WHERE month IS NOT NULL GROUP BY 1, 2
), m AS (
  SELECT t.town, t.month, t.total_resales, coalesce(e.agent_engagements, 0)::BIGINT AS agent_engagements,
         coalesce(e.active_agents, 0)::BIGINT AS active_agents
  FROM t LEFT JOIN e ON t.town = e.town AND t.month = e.month
)
SELECT town, month, total_resales, agent_engagements, active_agents,
       least(agent_engagements / nullif(2 * total_resales, 0)::DOUBLE, 1.0) AS side_representation_rate_capped,
       agent_engagements / nullif(active_agents, 0)::DOUBLE AS engagements_per_agent
FROM m
"""

_NAMED = f"SELECT * FROM ({ENGAGEMENT_CLEAN_SQL}) WHERE month IS NOT NULL AND salesperson_reg_num IS NOT NULL"

TOP_AGENTS_BY_YEAR_SQL = f"""
WITH c AS (
  SELECT CAST(year(month) AS INT) AS year, salesperson_reg_num, count(*)::BIGINT AS engagements
  FROM ({_NAMED}) GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY engagements DESC,
                 salesperson_reg_num COLLATE "binary" ASC) AS INT) AS rank FROM c
)
SELECT year, rank, salesperson_reg_num, engagements FROM r WHERE rank <= 10
"""

AGENT_YEARLY_ACTIVITY_SQL = f"""
SELECT CAST(year(month) AS INT) AS year, salesperson_reg_num, count(*)::BIGINT AS engagements,
       count(DISTINCT month)::BIGINT AS active_months, min(month) AS first_month, max(month) AS last_month,
       count(*) FILTER (WHERE represented = 'BUYER')::BIGINT AS buyer_side,
       count(*) FILTER (WHERE represented = 'SELLER')::BIGINT AS seller_side
FROM ({_NAMED}) GROUP BY 1, 2
"""

MARKET_CONCENTRATION_SQL = f"""
WITH a AS (
  SELECT town, CAST(year(month) AS INT) AS year, salesperson_reg_num, count(*) AS c
  FROM ({_NAMED}) GROUP BY 1, 2, 3
)
SELECT town, year, sum(c)::BIGINT AS engagements, count(*)::BIGINT AS active_agents,
       max(c) / sum(c)::DOUBLE AS top_agent_share,
       sum(c * c)::DOUBLE / (sum(c)::DOUBLE * sum(c)::DOUBLE) AS hhi
FROM a GROUP BY 1, 2
"""

RESALE_MONTHLY_BY_SEGMENT_SQL = f"""
SELECT town, flat_type, {year_month_sql('month')} AS month, count(*)::BIGINT AS total_resales,
       quantile_cont(resale_price, 0.5) AS median_price, avg(resale_price) AS mean_price
FROM resale_flats GROUP BY 1, 2, 3
"""


def histogram_sql(values_sql: str, bins: int = 30) -> str:
    """Equal-width histogram over a one-column query of values named v."""
    return f"""
WITH v AS (SELECT CAST(v AS DOUBLE) AS v FROM ({values_sql}) WHERE v IS NOT NULL),
b0 AS (SELECT min(v) AS mn, max(v) AS mx FROM v HAVING count(*) > 0),
b AS (SELECT CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
             CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi FROM b0),
g AS (SELECT CAST(i AS INT) AS bin, lo + (i - 1) * ((hi - lo) / {bins}.0) AS bin_start,
             lo + i * ((hi - lo) / {bins}.0) AS bin_end, hi FROM b, range(1, {bins + 1}) t(i))
SELECT bin, bin_start, bin_end,
       (SELECT count(*) FROM v WHERE v.v >= g.bin_start AND (v.v < g.bin_end OR (g.bin = {bins} AND v.v = g.hi)))::BIGINT AS count
FROM g
"""


RESALE_PRICE_HISTOGRAM_SQL = histogram_sql("SELECT resale_price AS v FROM resale_flats")

RESALE_PRICE_SUMMARY_SQL = """
SELECT flat_type, count(resale_price)::BIGINT AS count, avg(resale_price) AS mean,
       stddev_samp(resale_price) AS std, min(resale_price) AS min,
       quantile_cont(resale_price, 0.25) AS p25, quantile_cont(resale_price, 0.5) AS p50,
       quantile_cont(resale_price, 0.75) AS p75, max(resale_price) AS max
FROM resale_flats GROUP BY flat_type
"""

RESALE_PRICE_PERCENTILES_SQL = """
SELECT town, CAST(substr(month, 1, 4) AS INT) AS year, count(resale_price)::BIGINT AS n,
       quantile_cont(resale_price, 0.1) AS p10, quantile_cont(resale_price, 0.25) AS p25,
       quantile_cont(resale_price, 0.5) AS p50, quantile_cont(resale_price, 0.75) AS p75,
       quantile_cont(resale_price, 0.9) AS p90
FROM resale_flats WHERE resale_price IS NOT NULL GROUP BY 1, 2
"""

MEDIAN_PRICE_CHANGE_SQL = f"""
WITH m AS (
  SELECT town, {year_month_sql('month')} AS month, quantile_cont(resale_price, 0.5) AS median_price
  FROM resale_flats GROUP BY 1, 2
), p AS (
  SELECT *, lag(median_price) OVER (PARTITION BY town ORDER BY month) AS previous_median FROM m
)
SELECT town, month, median_price, previous_median,
       (median_price - previous_median) / greatest(previous_median, 1.0) AS change
FROM p
"""

REPEATED_AGENT_RECORDS_SQL = """
SELECT salesperson_name, transaction_date, salesperson_reg_num, property_type, transaction_type,
       represented, town, district, general_location, count(*)::BIGINT AS copies
FROM agent_records GROUP BY ALL HAVING count(*) > 1
"""

AGENT_RECORD_QUALITY_SQL = f"""
WITH flat AS ({ENGAGEMENT_CLEAN_SQL}),
months AS (SELECT DISTINCT {year_month_sql('month')} AS month FROM resale_flats),
loose AS (
  SELECT count(*) AS n FROM agent_records
  WHERE NOT coalesce(upper(property_type) = 'HDB' AND upper(transaction_type) = 'RESALE', false)
    AND upper({strip_sql('property_type')}) = 'HDB' AND upper({strip_sql('transaction_type')}) = 'RESALE'
)
SELECT (SELECT count(*) FROM agent_records)::BIGINT AS total_rows,
       ((SELECT count(*) FROM agent_records) - (SELECT count(*) FROM (SELECT DISTINCT * FROM agent_records)))::BIGINT AS repeat_rows,
       (SELECT count(*) FROM flat)::BIGINT AS flat_resale_rows,
       (SELECT n FROM loose)::BIGINT AS loose_match_rows,
       (SELECT count(*) FROM flat WHERE salesperson_reg_num IS NULL)::BIGINT AS null_reg_rows,
       (SELECT count(*) FROM flat WHERE month IS NULL)::BIGINT AS bad_date_rows,
       (SELECT count(*) FROM flat WHERE month IS NULL OR month NOT IN (SELECT month FROM months))::BIGINT AS out_of_span_rows
"""

STREAM_AGENT_ACTIVITY_SQL = f"""
SELECT month, salesperson_reg_num, count(*)::BIGINT AS engagements FROM ({_NAMED}) GROUP BY 1, 2
"""

AGENT_COHORT_RETENTION_SQL = f"""
WITH e AS (
  SELECT salesperson_reg_num AS agent, CAST(year(month) AS INT) AS year FROM ({ENGAGEMENT_CLEAN_SQL})
  WHERE salesperson_reg_num IS NOT NULL AND month IN (SELECT {year_month_sql('month')} FROM resale_flats)
),
f AS (SELECT agent, min(year) AS cohort_year FROM e GROUP BY 1),
c AS (SELECT cohort_year, count(*) AS cohort_agents FROM f GROUP BY 1),
g AS (SELECT cohort_year, cohort_agents, CAST(unnest(range(cohort_year, (SELECT max(year) FROM e) + 1)) AS INT) AS year FROM c),
a AS (SELECT cohort_year, year, count(DISTINCT agent) AS active_agents, count(*) AS engagements
      FROM e JOIN f USING (agent) GROUP BY 1, 2)
SELECT g.cohort_year, g.year, cohort_agents, coalesce(active_agents, 0) AS active_agents,
       coalesce(active_agents, 0) / cohort_agents AS retention, coalesce(engagements, 0)::BIGINT AS engagements,
       engagements / active_agents AS engagements_per_active_agent
FROM g LEFT JOIN a ON a.cohort_year = g.cohort_year AND a.year = g.year
"""

AGENT_SURVIVAL_SQL = f"""
WITH e AS (
  SELECT salesperson_reg_num AS agent, year(month) * 12 + month(month) AS m, year(month) AS year FROM ({ENGAGEMENT_CLEAN_SQL})
  WHERE salesperson_reg_num IS NOT NULL AND month IN (SELECT {year_month_sql('month')} FROM resale_flats)
),
a AS (SELECT agent, min(m) AS start, max(m) AS stop, min(year) AS year FROM e GROUP BY 1),
b AS (SELECT min(m) AS first, max(m) - 12 AS last FROM e),
t AS (SELECT CASE WHEN start - first < 12 THEN 'established' WHEN year < 2018 THEN 'before portal' ELSE 'after portal' END AS entry_group,
             least(stop, last) - start AS t, stop <= last AS gone
      FROM a, b WHERE start <= last),
g AS (SELECT entry_group, CAST(unnest(range(0, max(t) + 1)) AS INT) AS months_since_start FROM t GROUP BY 1),
c AS (SELECT g.entry_group, months_since_start, count(*) FILTER (WHERE t >= months_since_start) AS at_risk,
             count(*) FILTER (WHERE gone AND t = months_since_start) AS exits
      FROM g JOIN t ON t.entry_group = g.entry_group GROUP BY 1, 2)
SELECT *, product(1 - exits / at_risk) OVER (PARTITION BY entry_group ORDER BY months_since_start) AS survival FROM c
"""

PORTAL_EFFECT_BY_TOWN_SQL = f"""
WITH p AS (SELECT town, side_representation_rate_capped AS y, (year(month) - 2018) * 12 + month(month) - 1 AS x
           FROM ({PARTICIPATION_BY_TOWN_SQL})),
f AS (SELECT town, count(*) FILTER (WHERE x < 0) AS months_before, count(*) FILTER (WHERE x >= 0) AS months_after,
             regr_slope(y, x) FILTER (WHERE x < 0) AS trend_before, regr_slope(y, x) FILTER (WHERE x >= 0) AS trend_after,
             regr_intercept(y, x) FILTER (WHERE x < 0) AS at_before, regr_intercept(y, x) FILTER (WHERE x >= 0) AS at_after
      FROM p GROUP BY 1)
SELECT town, months_before, months_after, trend_before, trend_after, at_after - at_before AS level_change,
       trend_after - trend_before AS trend_change
FROM f
"""

RESALE_PRICE_BY_LEASE_BAND_SQL = f"""
WITH r AS (SELECT town, CAST(year({year_month_sql('month')}) AS INT) AS year, resale_price,
                  try_cast(regexp_extract(lower({strip_sql('remaining_lease')}), '^([0-9]+)\\s*years?\\b', 1) AS INT) AS y
           FROM resale_flats)
SELECT town, year, CAST(y - y % 10 AS INT) AS lease_band, count(*) AS total_resales,
       quantile_cont(resale_price, 0.5) AS median_price
FROM r GROUP BY 1, 2, 3
"""
