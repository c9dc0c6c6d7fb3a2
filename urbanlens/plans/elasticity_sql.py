"""SQL (DuckDB dialect) stating what the deterministic auction jobs return.

The ridge fits and the bootstrap have no SQL here; tests check them against
a direct NumPy solve instead.
"""

from urbanlens.plans.market_sql import strip_sql, year_month_sql


def number_sql(expr: str) -> str:
    """A text cell read as a decimal number after trimming, else NULL."""
    s = strip_sql(expr)
    return (f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN CAST({s} AS DOUBLE) END")


def consolidated_sql(class_filter: str = "") -> str:
    """Consolidated rounds of valid raw rows, optionally limited to classes."""
    where = f"AND vehicle_class IN {class_filter}" if class_filter else ""
    return f"""
SELECT month, bidding_no, vehicle_class,
       coalesce(sum(quota), 0)::DOUBLE AS quota, coalesce(sum(bids_success), 0)::DOUBLE AS bids_success,
       coalesce(sum(bids_received), 0)::DOUBLE AS bids_received,
       CASE WHEN coalesce(sum(quota), 0) <> 0 THEN coalesce(sum(premium * quota), 0) / sum(quota) END AS premium
FROM (
  SELECT {year_month_sql('month')} AS month, bidding_no, vehicle_class,
         {number_sql('quota')} AS quota, {number_sql('bids_success')} AS bids_success,
         {number_sql('bids_received')} AS bids_received, {number_sql('premium')} AS premium
  FROM auction_results
  WHERE {year_month_sql('month')} IS NOT NULL AND bidding_no IS NOT NULL {where}
) GROUP BY 1, 2, 3
"""


AUCTION_ROUNDS_SQL = consolidated_sql("('Category A', 'Category B')")
AUCTION_RESULTS_INGEST_SQL = consolidated_sql()

_FEATURES = f"""
SELECT month, bidding_no, vehicle_class, CAST(year(month) AS INT) AS year,
       CAST(month(month) AS INT) AS month_num,
       CAST(year(month) AS VARCHAR) || 'Q' || CAST(quarter(month) AS VARCHAR) AS quarter,
       CAST((year(month) - (SELECT min(year(month)) FROM ({AUCTION_ROUNDS_SQL}))) * 12 + month(month) - 1 AS INT)
           AS time_index,
       quota, bids_success, bids_received, premium,
       bids_received / greatest(quota, 1.0) AS bid_pressure
FROM ({AUCTION_ROUNDS_SQL})
"""

ROUND_FEATURES_SQL = f"""
SELECT month, bidding_no, vehicle_class, year, month_num, quarter, time_index, quota, premium, bid_pressure
FROM ({_FEATURES})
"""

_SUPPLY = f"""
WITH f AS ({_FEATURES}),
q AS (SELECT vehicle_class, quarter, sum(quota) AS quarter_quota_total FROM f GROUP BY 1, 2),
p AS (SELECT *, lag(quarter_quota_total) OVER (PARTITION BY vehicle_class ORDER BY quarter) AS previous_quarter_quota
      FROM q)
SELECT f.*, p.quarter_quota_total, p.previous_quarter_quota,
       (p.quarter_quota_total - p.previous_quarter_quota) / greatest(p.previous_quarter_quota, 1.0)
           AS quarter_quota_change_pct
FROM f JOIN p USING (vehicle_class, quarter)
"""

QUARTERLY_SUPPLY_SQL = f"""
SELECT month, bidding_no, vehicle_class, quarter, quarter_quota_total, previous_quarter_quota,
       quarter_quota_change_pct
FROM ({_SUPPLY})
"""

AUCTION_COVERAGE_SQL = f"""
SELECT vehicle_class, min(month) AS start_month, max(month) AS end_month, count(*)::BIGINT AS observations,
       avg(quota) AS avg_quota, avg(quarter_quota_total) AS avg_quarter_quota, avg(premium) AS avg_price,
       avg(bid_pressure) AS avg_bid_pressure
FROM ({_SUPPLY}) GROUP BY 1
"""

MONTHLY_PRICE_SUPPLY_SQL = f"""
WITH m AS (
  SELECT vehicle_class, month, avg(premium) AS premium, sum(quota) AS quota, avg(bid_pressure) AS bid_pressure
  FROM ({_FEATURES}) GROUP BY 1, 2
)
SELECT *, CASE WHEN count(premium) OVER w = 3 THEN avg(premium) OVER w END AS premium_sm,
          CASE WHEN count(quota) OVER w = 3 THEN avg(quota) OVER w END AS quota_sm
FROM m WINDOW w AS (PARTITION BY vehicle_class ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def _ln(expr: str) -> str:
    return f"ln(greatest({expr}, 1e-9))"


_MONTH_DUMMIES = ",\n       ".join(
    f"CASE WHEN month_num = {k} AND min_month <> {k} THEN 1.0 ELSE 0.0 END AS month_{k}" for k in range(2, 13))

MODEL_MATRIX_SQL = f"""
WITH s AS (
  SELECT *, lag(premium, 1) OVER (PARTITION BY vehicle_class, bidding_no ORDER BY month) AS lag1,
            lag(premium, 2) OVER (PARTITION BY vehicle_class, bidding_no ORDER BY month) AS lag2,
            min(month_num) OVER (PARTITION BY vehicle_class) AS min_month,
            min(bidding_no) OVER (PARTITION BY vehicle_class) AS min_round
  FROM ({_SUPPLY})
)
SELECT month, bidding_no, vehicle_class, quarter, premium, {_ln('premium')} AS log_price,
       {_ln('quarter_quota_total')} AS log_quarter_quota,
       coalesce(quarter_quota_change_pct, 0.0) AS quarter_quota_change_pct_filled,
       {_ln('bids_received')} AS log_bids_received, {_ln('lag1')} AS log_price_lag_1,
       {_ln('lag2')} AS log_price_lag_2, time_index,
       {_MONTH_DUMMIES},
       CASE WHEN bidding_no = 2 AND min_round <> 2 THEN 1.0 ELSE 0.0 END AS round_2
FROM s
WHERE lag1 IS NOT NULL AND lag2 IS NOT NULL AND quarter_quota_total IS NOT NULL AND premium IS NOT NULL
"""

TIME_SPLIT_SQL = f"""
SELECT month, bidding_no, vehicle_class,
       CASE WHEN month >= max(month) OVER (PARTITION BY vehicle_class) - INTERVAL 11 MONTH
            THEN 'test' ELSE 'train' END AS split
FROM ({MODEL_MATRIX_SQL})
"""

RECENT_BASELINE_SQL = f"""
WITH f AS ({_FEATURES}),
r AS (SELECT * FROM f WHERE month >= (SELECT max(month) FROM f) - INTERVAL 5 MONTH),
q AS (SELECT vehicle_class, quarter, sum(quota) AS qq FROM r GROUP BY 1, 2)
SELECT vehicle_class, avg(premium) AS baseline_price,
       (SELECT avg(qq) FROM q WHERE q.vehicle_class = r.vehicle_class) AS baseline_quarter_quota
FROM r GROUP BY 1
"""

PREMIUM_PERCENTILES_BY_CLASS_SQL = f"""
SELECT vehicle_class, CAST(year(month) AS INT) AS year, count(premium)::BIGINT AS rounds,
       quantile_cont(premium, 0.05) AS p05, quantile_cont(premium, 0.25) AS p25,
       quantile_cont(premium, 0.5) AS p50, quantile_cont(premium, 0.75) AS p75,
       quantile_cont(premium, 0.95) AS p95
FROM ({AUCTION_RESULTS_INGEST_SQL}) WHERE premium IS NOT NULL GROUP BY 1, 2
"""

AUCTION_FEED_QUALITY_SQL = f"""
WITH whole AS (
  SELECT (SELECT count(*) FROM auction_results) AS rows,
         (SELECT count(*) FROM (SELECT month, bidding_no, vehicle_class FROM auction_results
                                GROUP BY ALL HAVING count(*) > 1)) AS split_keys,
         (SELECT count(*) FROM auction_results) - (SELECT count(*) FROM (SELECT DISTINCT * FROM auction_results))
             AS repeat_rows,
         (SELECT coalesce(sum(n), 0) FROM (
             SELECT count(*) AS n FROM (SELECT DISTINCT vehicle_class FROM auction_results
                                        WHERE vehicle_class IS NOT NULL)
             GROUP BY lower({strip_sql('vehicle_class')}) HAVING count(*) > 1)) AS variant_classes
), cells AS (
  SELECT 'quota' AS "column", count(*) FILTER (WHERE {number_sql('quota')} IS NULL) AS missing_cells FROM auction_results
  UNION ALL SELECT 'bids_success', count(*) FILTER (WHERE {number_sql('bids_success')} IS NULL) FROM auction_results
  UNION ALL SELECT 'bids_received', count(*) FILTER (WHERE {number_sql('bids_received')} IS NULL) FROM auction_results
  UNION ALL SELECT 'premium', count(*) FILTER (WHERE {number_sql('premium')} IS NULL) FROM auction_results
)
SELECT "column", rows::BIGINT AS rows, missing_cells::BIGINT AS missing_cells, split_keys::BIGINT AS split_keys,
       repeat_rows::BIGINT AS repeat_rows, variant_classes::BIGINT AS variant_classes
FROM cells, whole
"""
