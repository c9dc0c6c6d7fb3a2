"""Market-impact jobs against their SQL statements, plus worked examples."""

from __future__ import annotations

import datetime as dt
import math
import os
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from urbanlens.operators import market as M
from urbanlens.operators import resale as R
from urbanlens.operators import segments
from urbanlens.operators.stats import histogram
from urbanlens.plans import market as P
from urbanlens.plans import market_sql as Q

CASES = [
    (P.engagement_clean, Q.ENGAGEMENT_CLEAN_COLUMNS_SQL, None),
    (P.monthly_transactions, Q.MONTHLY_TRANSACTIONS_SQL, ["month"]),
    (P.monthly_engagements, Q.MONTHLY_ENGAGEMENTS_SQL, ["month"]),
    (P.monthly_participation, Q.MONTHLY_PARTICIPATION_SQL, ["month"]),
    (P.smoothed_participation, Q.SMOOTHED_PARTICIPATION_SQL, ["month"]),
    (P.yearly_participation, Q.YEARLY_PARTICIPATION_SQL, ["year"]),
    (P.self_service_estimate, Q.SELF_SERVICE_ESTIMATE_SQL, ["year"]),
    (P.foregone_commission, Q.FOREGONE_COMMISSION_SQL, ["year"]),
    (P.market_impact_report, Q.MARKET_IMPACT_REPORT_SQL, ["year"]),
    (P.market_before_after, Q.MARKET_BEFORE_AFTER_SQL, ["period"]),
    (P.participation_by_town, Q.PARTICIPATION_BY_TOWN_SQL, ["town", "month"]),
    (P.top_agents_by_year, Q.TOP_AGENTS_BY_YEAR_SQL, ["year", "rank"]),
    (P.agent_yearly_activity, Q.AGENT_YEARLY_ACTIVITY_SQL, ["year", "salesperson_reg_num"]),
    (P.market_concentration, Q.MARKET_CONCENTRATION_SQL, ["town", "year"]),
    (P.resale_monthly_by_segment, Q.RESALE_MONTHLY_BY_SEGMENT_SQL, ["town", "flat_type", "month"]),
    (P.resale_price_histogram, Q.RESALE_PRICE_HISTOGRAM_SQL, ["bin"]),
    (P.resale_price_summary, Q.RESALE_PRICE_SUMMARY_SQL, ["flat_type"]),
    (P.resale_price_percentiles, Q.RESALE_PRICE_PERCENTILES_SQL, ["town", "year"]),
    (P.median_price_change, Q.MEDIAN_PRICE_CHANGE_SQL, ["town", "month"]),
    (P.repeated_agent_records, Q.REPEATED_AGENT_RECORDS_SQL, None),
    (P.agent_record_quality, Q.AGENT_RECORD_QUALITY_SQL, None),
    (P.agent_cohort_retention, Q.AGENT_COHORT_RETENTION_SQL, ["cohort_year", "year"]),
    (P.agent_survival, Q.AGENT_SURVIVAL_SQL, ["entry_group", "months_since_start"]),
    (P.portal_effect_by_town, Q.PORTAL_EFFECT_BY_TOWN_SQL, ["town"]),
    (P.resale_price_by_lease_band, Q.RESALE_PRICE_BY_LEASE_BAND_SQL, ["town", "year", "lease_band"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, duck, compare, job, sql, keys, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    compare(job(spark, folder), duck(folder), sql, keys)


def test_approximations_within_bounds(spark, mid_dir, duck):
    con = duck(mid_dir)
    exact = {r[0]: r[1] for r in con.execute(
        "SELECT " + Q.year_month_sql("month") + ", median(resale_price) FROM resale_flats "
        "WHERE resale_price IS NOT NULL GROUP BY 1").fetchall()}
    for r in P.approx_monthly_median_price(spark, mid_dir).collect():
        assert abs(r.approx_median_price - exact[r.month]) <= 0.01 * abs(exact[r.month])
    agents = {r[0]: r[1] for r in con.execute(
        f"SELECT month, count(DISTINCT salesperson_reg_num) FROM ({Q.ENGAGEMENT_CLEAN_SQL}) "
        "WHERE month IS NOT NULL GROUP BY 1").fetchall()}
    for r in P.approx_active_agents(spark, mid_dir).collect():
        assert abs(r.active_agents_estimate - agents[r.month]) <= 0.05 * agents[r.month]


def test_approx_deciles_rank_bound(spark, mid_dir, duck):
    con = duck(mid_dir)
    got = P.approx_price_quantiles_by_town(spark, mid_dir).collect()
    prices = con.execute("SELECT town, CAST(substr(month,1,4) AS INT), resale_price FROM resale_flats "
                         "WHERE resale_price IS NOT NULL").fetchall()
    groups: dict = {}
    for t, y, p in prices:
        groups.setdefault((t, y), []).append(p)
    for r in got:
        vals = sorted(groups[(r.town, r.year)])
        n = len(vals)
        assert r.n == n
        prev = None
        for i in range(1, 10):
            d = getattr(r, f"d{i}")
            ranks = [k + 1 for k, v in enumerate(vals) if v == d]
            assert ranks, "decile must be one of the prices"
            assert min(abs(k - i / 10 * n) for k in ranks) <= 0.01 * n + 1
            assert prev is None or d >= prev
            prev = d


def _month(y, m):
    return dt.date(y, m, 1)


def test_worked_example_monthly_and_yearly(spark):
    # Invented rows for the test: three months of prices and agent records.
    resales = spark.createDataFrame(
        [("2017-11", 100.0), ("2017-11", 300.0), ("2017-12", 500.0),
         ("2018-01", 200.0), ("2018-01", 400.0), ("2018-01", 900.0), ("2018-01", 1000.0)],
        "month string, resale_price double")
    agents = spark.createDataFrame(
        [("NOV-2017", "a"), ("NOV-2017", "a"), ("NOV-2017", "b"), ("NOV-2017", "b"), ("NOV-2017", "c"),
         ("JAN-2018", "a"), ("JAN-2018", "b")], "transaction_date string, salesperson_reg_num string"
    ).withColumn("property_type", F.lit("HDB")).withColumn("transaction_type", F.lit("RESALE"))
    monthly = M.participation(M.monthly_transactions(resales),
                              M.monthly_engagements(M.flat_resale_records(agents)))
    sm = {r.month: r for r in M.smooth(monthly).collect()}
    mo = {r.month: r for r in monthly.collect()}
    assert mo[_month(2017, 11)].median_price == 200
    assert mo[_month(2017, 11)].side_representation_rate_capped == 1.0
    assert mo[_month(2017, 12)].side_representation_rate_capped == 0.0
    assert mo[_month(2017, 12)].engagements_per_agent is None
    assert mo[_month(2018, 1)].median_price == 650
    assert mo[_month(2018, 1)].side_representation_rate_capped == 0.25
    assert sm[_month(2017, 12)].engagements_per_agent_roll3 == pytest.approx(5 / 3)
    assert sm[_month(2018, 1)].engagements_per_agent_roll3 == pytest.approx(4 / 3)
    rep = {r.year: r for r in M.report(M.yearly(monthly)).collect()}
    r17, r18 = rep[2017], rep[2018]
    assert (r17.total_resales, r17.agent_engagements_records, r17.side_representation_rate_pct) == (3, 5, 83.3)
    assert (r17.avg_monthly_active_agents, r17.engagements_per_agent, r17.median_resale_price_SGD) == (2, 3.33, 350)
    assert (r17.est_agent_assisted_txn, r17.est_diy_txn) == (2, 0)
    assert (r17.est_commission_foregone_1pct_SGD, r17.est_commission_foregone_2pct_SGD) == (2, 4)
    assert (r18.total_resales, r18.side_representation_rate_pct, r18.median_resale_price_SGD) == (4, 25.0, 650)
    assert (r18.est_agent_assisted_txn, r18.est_diy_txn) == (1, 3)
    assert (r18.est_commission_foregone_1pct_SGD, r18.est_commission_foregone_2pct_SGD) == (20, 39)


def test_colliding_commission_rates_rejected(spark):
    df = spark.createDataFrame([(2017, 1.0, 1.0)], "year int, est_diy_txn double, median_price double")
    with pytest.raises(ValueError):
        M.foregone_commission(df, [0.01, 0.015])


def test_histogram_example(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    got = [r["count"] for r in histogram(df, "v", 5).orderBy("bin").collect()]
    assert got == [2, 2, 0, 0, 1]
    one = histogram(spark.createDataFrame([(4.0,), (4.0,)], "v double"), "v", 3).orderBy("bin").collect()
    assert [r["count"] for r in one] == [0, 2, 0] and one[0].bin_start == 3.5
    assert histogram(spark.createDataFrame([(None,)], "v double"), "v", 3).count() == 0


def test_month_parsing_edges(spark):
    # Invented transaction dates covering every dirty form of the feed.
    texts = [("JAN-2017",), ("jan-2017",), (" Feb-2018\t",), ("MAR-2019 ",), ("2017-01",), ("-",),
             ("",), (None,), ("JANUARY-2017",), ("XYZ-2017",)]
    from urbanlens.functions.periods import parse_month_abbrev
    got = [r[0] for r in spark.createDataFrame(texts, "t string").select(parse_month_abbrev("t")).collect()]
    assert got[:4] == [_month(2017, 1), _month(2017, 1), _month(2018, 2), _month(2019, 3)]
    assert got[4:] == [None] * 6


def test_price_index_equals_a_direct_fit(spark):
    # made-up sales: prices follow a known level per month, a town effect and the flat's size
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(400):
        month, town, kind = int(rng.integers(1, 7)), str(rng.choice(["A", "B", "C"])), str(rng.choice(["3 ROOM", "4 ROOM"]))
        area, low, lease = float(rng.integers(50, 120)), int(rng.integers(1, 20)), int(rng.integers(600, 1100))
        price = float(np.exp(8 + 0.02 * month + 0.1 * (town == "A") + 0.9 * np.log(area) + rng.normal(0, 0.05)))
        rows.append((f"2020-{month:02d}", town, kind, f"{low:02d} TO {low + 2:02d}", area, f"{lease // 12} years {lease % 12:02d} months", price))
    odd = [("2020-01", "A", "3 ROOM", "?", 60.0, "60 years", 1.0), ("2020-01", "A", "3 ROOM", "01 TO 03", 60.0, None, 1.0),
           ("2020-01", "A", "3 ROOM", "01 TO 03", 0.0, "60 years", 1.0), ("junk", "A", "3 ROOM", "01 TO 03", 60.0, "60 years", 1.0)]
    schema = "month string, town string, flat_type string, storey_range string, floor_area_sqm double, remaining_lease string, resale_price double"
    got = {r["month"].month: r for r in R.price_index(spark.createDataFrame(rows + odd, schema)).collect()}
    months = [int(r[0][5:]) for r in rows]
    level = np.array([[m == k for k in range(1, 7)] for m in months], float)
    x = np.array([[r[1] == "A", r[1] == "B", r[1] == "C", r[2] == "3 ROOM", r[2] == "4 ROOM", np.log(r[4]), int(r[3][:2]),
                   int(r[5].split()[0]) + int(r[5].split()[2]) / 12] for r in rows], float)
    both = np.column_stack([level, x])
    penalty = np.diag([0.0] * 6 + [1.0] * 8)
    fit = np.linalg.solve(both.T @ both + penalty, both.T @ np.log([r[6] for r in rows]))[:6]
    for k in range(1, 7):
        assert got[k]["sales"] == months.count(k)
        assert got[k]["price_index"] == pytest.approx(100 * np.exp(fit[k - 1] - fit[0]), rel=1e-7)
    assert R.price_index(spark.createDataFrame([], schema)).count() == 0


def test_resales_from_csv(spark, tmp_path):
    # made-up rows with columns in another order, separators, quotes and a line break inside cells
    source = tmp_path / "resales.csv"
    source.write_text("town,month,flat_type,block,street_name,storey_range,floor_area_sqm,flat_model,lease_commence_date,remaining_lease,resale_price\n"
                      "\" A, B\",2020-03 ,3 ROOM,1,\"x\"\"y\nz\",04 TO 06,67.5,\"\",1985, 61 Year 04 month,250000\n"
                      "C,2020-04,,2,s,4-6,?,m,1985.5,soon,\"1,000\"\n"
                      "C,March 2020,3 ROOM,2,s,04 TO 06,1,m,1985,61 years,oops\n")
    paths = P.run_resale_ingest(spark, str(source), str(tmp_path / "out"))
    a, b = spark.read.parquet(paths["resales"]).orderBy("month").collect()
    assert tuple(a) == (dt.date(2020, 3, 1), " A, B", "3 ROOM", "1", 'x"y\nz', 4, 6, 67.5, None, 1985, 61 * 12 + 4, 250000.0)
    assert tuple(b) == (dt.date(2020, 4, 1), "C", None, "2", "s", None, None, None, "m", None, None, None)
    bad = spark.read.parquet(paths["quarantine"]).collect()
    assert [(r["month"], r["resale_price"]) for r in bad] == [("March 2020", "oops")]


def test_median_of_rows_without_a_key(spark):
    rows = [(None, 1.0), (None, 3.0), ("A", 5.0), ("A", None)]
    got = {r["town"]: (r["total_resales"], r["median_price"]) for r in
           M.price_summary(spark.createDataFrame(rows, "town string, resale_price double"), ["town"]).collect()}
    assert got == {None: (2, 2.0), "A": (2, 5.0)}


def test_best_cuts_equal_exhaustive_search():
    rng = np.random.default_rng(4)
    for n in range(1, 14):
        for kind in range(6):
            x = np.sort(rng.choice(30, n, replace=False)).astype(float)
            y = np.where(x < 12, 0.5, 0.5 + kind * 0.1) + rng.normal(0, 0.02 * (kind % 3), n)

            def cost(cuts):
                error = 0
                for a, b in zip((0, *cuts), (*cuts, n)):
                    line = np.polyfit(x[a:b], y[a:b], 1) if b - a > 1 else [0, y[a]]
                    error += ((y[a:b] - np.polyval(line, x[a:b])) ** 2).sum()
                return n * math.log(max(error / n, 1e-9)) + 4 * (len(cuts) + 1) * math.log(n)

            options = [cuts for s in range(n) for cuts in combinations(range(1, n), s)
                       if not s or min(np.diff((0, *cuts, n))) >= 3]
            # the costs of ties differ by rounding alone
            want = min(options, key=lambda cuts: (round(cost(cuts), 6), len(cuts), cuts))
            assert segments.best_cuts(x, y, shortest=3) == list(want)


def test_trend_segments_of_a_broken_line(spark):
    # a made-up series that falls by 0.01 a month, jumps by 0.3 and stays there
    months = [dt.date(2015 + k // 12, k % 12 + 1, 1) for k in range(60)]
    rows = [("A", m, 0.9 - 0.01 * k if k < 30 else 0.9) for k, m in enumerate(months)] + [("B", months[0], 0.5), ("B", None, 0.1), (None, months[0], None)]
    got = segments.trend_segments(spark.createDataFrame(rows, "town string, month date, v double"), "v", ["town"]).orderBy("town", "segment").collect()
    assert [tuple(r)[:5] for r in got] == [("A", 1, months[0], months[29], 30), ("A", 2, months[30], months[59], 30), ("B", 1, months[0], months[0], 1)]
    assert [r["trend"] for r in got] == [pytest.approx(-0.01), pytest.approx(0), None]
    assert [r["level_change"] for r in got] == [None, pytest.approx(0.3), None]


def test_survival_of_known_agents(spark):
    # made-up agents; records run from 2015-01 to 2020-12, so agents silent in 2020 have left
    def span(agent, *months):
        return [(dt.date(*m, 1), agent) for m in months]

    rows = (span("first", (2015, 1), (2020, 12)) + span("a", (2016, 1), (2016, 3)) + span("b", (2016, 2), (2016, 4), (2016, 7))
            + span("c", (2017, 12), (2018, 2), (2020, 6)) + span("late", (2020, 2)) + span("d", (2019, 12), (2020, 1)) + span(None, (2016, 1)))
    records = spark.createDataFrame(rows, "month date, salesperson_reg_num string")
    got = {(r[0], r[1]): tuple(r)[2:] for r in M.agent_survival(records, records).collect()}
    assert got["established", 59] == (1, 0, 1.0) and got["after portal", 0] == (1, 0, 1.0) and ("after portal", 1) not in got
    assert [got["before portal", t] for t in (0, 2, 3, 5, 24)] == [
        (3, 0, 1.0), (3, 1, pytest.approx(2 / 3)), (2, 0, pytest.approx(2 / 3)), (2, 1, pytest.approx(1 / 3)), (1, 0, pytest.approx(1 / 3))]


def test_repeat_sales_index_equals_a_dense_fit(spark):
    # made-up flats that are sold one to four times; some twice in a month
    rng = np.random.default_rng(8)
    rows = []
    for block in range(60):
        for month in rng.integers(1, 10, rng.integers(1, 5)):
            rows.append((f"2020-{month:02d}", str(block), float(np.exp(12 + 0.03 * month + 0.1 * block + rng.normal(0, 0.05))), 1.0))
    rows += [("2020-11", "x", 10.0, 1.0), ("2020-12", "x", 20.0, 1.0), ("junk", "x", 9.0, 1.0), ("2020-10", "x", 9.0, 0.0)]
    got = R.repeat_sales_index(spark.createDataFrame(rows, "month string, block string, resale_price double, floor_area_sqm double"), ["block"]).orderBy("month").collect()
    sales = {}
    for month, block, price, _ in rows[:-4]:
        sales.setdefault(block, {}).setdefault(int(month[5:]), []).append(np.log(price))
    design, moves = [], []
    for found in sales.values():
        for a, b in zip(sorted(found), sorted(found)[1:]):
            design.append([(m == b) - (m == a) for m in range(1, 10)])
            moves.append(np.mean(found[b]) - np.mean(found[a]))
    first = min(m for m in range(1, 10) if any(row[m - 1] for row in design))
    level = np.linalg.lstsq(np.array(design)[:, first:], np.array(moves), rcond=None)[0]
    assert [r["price_index"] for r in got[1:-2]] == pytest.approx(100 * np.exp(level)) and got[0]["price_index"] == 100
    assert [r["pairs"] for r in got] == [*np.abs(design).sum(axis=0)[first - 1:], 1, 1]
    assert [r["price_index"] for r in got[-2:]] == [None, None]
    assert R.repeat_sales_index(spark.createDataFrame([], "month string, block string, resale_price double, floor_area_sqm double"), ["block"]).count() == 0


def test_merged_sketches_within_bounds(spark, mid_dir, duck):
    con = duck(mid_dir)
    got = P.market_activity_by_period(spark, mid_dir).collect()
    sold, handled = {}, {}
    for month, price in con.execute("SELECT " + Q.year_month_sql("month") + ", resale_price FROM resale_flats").fetchall():
        sold.setdefault(month, []).append(price)
    for month, agent in con.execute(f"SELECT month, salesperson_reg_num FROM ({Q.ENGAGEMENT_CLEAN_SQL})").fetchall():
        handled.setdefault(month, []).append(agent)
    months = {m for m in (*sold, *handled) if m}
    size = {"month": 1, "quarter": 3, "year": 12}
    starts = {(p, m.replace(month=(m.month - 1) // n * n + 1)) for p, n in size.items() for m in months}
    assert {(r.period, r.period_start) for r in got} == starts and len(got) == len(starts)
    for r in got:
        own = [m for m in months if m.year == r.period_start.year and 0 <= m.month - r.period_start.month < size[r.period]]
        prices = [p for m in own for p in sold.get(m, [])]
        agents = [a for m in own for a in handled.get(m, [])]
        assert (r.resales, r.agent_engagements) == (len(prices), len(agents))
        exact = len({a for a in agents if a is not None})
        assert abs(r.active_agents - exact) <= 0.04 * exact
        known = sorted(p for p in prices if p is not None)
        for q, value in ((0.1, r.price_p10), (0.5, r.price_p50), (0.9, r.price_p90)):
            if known:
                below, upto = np.searchsorted(known, value, "left"), np.searchsorted(known, value, "right")
                assert below - 1 <= (q + 0.015) * len(known) and upto + 1 >= (q - 0.015) * len(known)
            else:
                assert value is None
