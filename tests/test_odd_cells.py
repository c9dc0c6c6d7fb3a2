"""Cells beyond a type's range, custom parameters and absent feeds follow the documented rules."""

from __future__ import annotations

import os

import duckdb
import pytest

from urbanlens.functions.numbers import to_count
from urbanlens.operators import capacity as C
from urbanlens.operators import market as M
from urbanlens.plans import capacity, market


def test_oversized_numbers_count_as_junk(spark):
    # made up for the test: numbers no column type can hold
    counts = spark.createDataFrame([("1e30",), ("12",), ("-",)], "c string").select(to_count("c"))
    assert [r[0] for r in counts.collect()] == [0, 12, 0]
    projects = spark.createDataFrame([("p", "s", "20262027202", "10")],
                                     "project_name string, subzone string, estimated_completion_year string, total_units string")
    assert C.project_years(projects).first()["completion_year"] is None


def test_commission_columns_keep_their_whole_percentage():
    assert M.commission_column(0.29) == "est_commission_foregone_29pct_SGD"
    assert M.commission_column(0.015) == "est_commission_foregone_1pct_SGD"


def test_market_impact_with_another_rate(spark, small_dir, tmp_path):
    feeds = [spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("resale_flats", "agent_records")]
    paths = market.run_market_impact(spark, *feeds, str(tmp_path), rates=(0.03,))
    assert "avg_comm_foregone_3pct" in spark.read.parquet(paths["before_after"]).columns


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_approximate_median_is_within_one_percent(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    want = dict(duckdb.sql(f"SELECT month, median(resale_price) FROM '{folder}/resale_flats.parquet' "
                           "WHERE resale_price IS NOT NULL GROUP BY month").fetchall())
    for row in market.approx_monthly_median_price(spark, folder).collect():
        assert row["approx_median_price"] == pytest.approx(want[f"{row['month']:%Y-%m}"], rel=0.01)


def test_planning_without_projects_and_with_repeated_settings(spark, small_dir):
    series = capacity.demand_series(spark, small_dir)
    points = capacity._points(series)
    once = capacity.plan_grid(points, None, series, [(0.65, 100, 5)]).collect()
    twice = capacity.plan_grid(points, None, series, [(0.65, 100, 5), (0.65, 100, 5)]).collect()
    assert once and sorted(map(str, twice)) == sorted(map(str, once + once))


def test_feeds_are_found_as_csv(spark, tmp_path):
    # made up for the test
    (tmp_path / "housing_projects.csv").write_text('project_name,town,planning_area,subzone,estimated_completion_year,'
                                                   'total_units,launch_month\np,t,a,s,2026,"1,200",2024-01\n')
    assert capacity._projects(spark, str(tmp_path)).first()["total_units"] == "1,200"
    assert capacity._projects(spark, str(tmp_path / "none")).count() == 0
