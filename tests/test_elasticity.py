"""Auction jobs against their SQL statements; ridge and bootstrap against NumPy."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from urbanlens.operators import auction as A
from urbanlens.operators import bootstrap as B
from urbanlens.operators import ridge as R
from urbanlens.plans import elasticity as P
from urbanlens.plans import elasticity_sql as Q
from urbanlens.sources.tables import read_text_table

CASES = [
    (P.auction_rounds, Q.AUCTION_ROUNDS_SQL, None),
    (P.auction_results_ingest, Q.AUCTION_RESULTS_INGEST_SQL, None),
    (P.round_features, Q.ROUND_FEATURES_SQL, None),
    (P.quarterly_supply, Q.QUARTERLY_SUPPLY_SQL, None),
    (P.auction_coverage, Q.AUCTION_COVERAGE_SQL, None),
    (P.monthly_price_supply, Q.MONTHLY_PRICE_SUPPLY_SQL, ["vehicle_class", "month"]),
    (P.model_matrix, Q.MODEL_MATRIX_SQL, ["month", "bidding_no", "vehicle_class"]),
    (P.time_split, Q.TIME_SPLIT_SQL, None),
    (P.recent_baseline, Q.RECENT_BASELINE_SQL, None),
    (P.premium_percentiles_by_class, Q.PREMIUM_PERCENTILES_BY_CLASS_SQL, ["vehicle_class", "year"]),
    (P.auction_feed_quality, Q.AUCTION_FEED_QUALITY_SQL, ["column"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, duck, compare, job, sql, keys, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    compare(job(spark, folder), duck(folder), sql, keys, rel=1e-9)


def _numpy_ridge(x: np.ndarray, y: np.ndarray, alpha: float, w: np.ndarray | None = None):
    w = np.ones(len(y)) if w is None else w
    xm = (w[:, None] * x).sum(0) / w.sum()
    ym = (w * y).sum() / w.sum()
    xc, yc = x - xm, y - ym
    a = (xc * w[:, None]).T @ xc + alpha * np.eye(x.shape[1])
    b = np.linalg.solve(a, (xc * w[:, None]).T @ yc)
    return ym - xm @ b, b


def test_ridge_matches_numpy(spark, duck, mid_dir):
    con = duck(mid_dir)
    rows = con.execute(f"SELECT m.*, s.split FROM ({Q.MODEL_MATRIX_SQL}) m JOIN ({Q.TIME_SPLIT_SQL}) s "
                       "USING (month, bidding_no, vehicle_class)").df()
    got = {(r.vehicle_class, r.feature): r.coefficient for r in P.ridge_coefficients(spark, mid_dir).collect()}
    el = {r.vehicle_class: r.elasticity for r in P.quota_elasticity(spark, mid_dir).collect()}
    assert set(el) == {"Category A", "Category B"}
    predicted = {(str(r.month), r.bidding_no, r.vehicle_class): r.predicted_price
                 for r in P.ridge_predictions(spark, mid_dir).collect()}
    assert len(predicted) == len(rows)
    metrics = {r.vehicle_class: r for r in P.ridge_metrics(spark, mid_dir).collect()}
    for cls, g in rows.groupby("vehicle_class"):
        train = g[g["split"] == "train"]
        b0, b = _numpy_ridge(train[A.FEATURES].to_numpy(float), train["log_price"].to_numpy(float), 1.0)
        for f, v in zip(A.FEATURES, b):
            if (cls, f) in got:
                assert got[(cls, f)] == pytest.approx(v, rel=1e-7, abs=1e-9)
            else:
                assert f not in A.NUMERIC_FEATURES and (g[f] == 0).all()
        assert el[cls] == pytest.approx(b[0], rel=1e-7)
        want = np.exp(b0 + g[A.FEATURES].to_numpy(float) @ b)
        got_prices = [predicted[(str(m)[:10], n, cls)] for m, n in zip(g["month"], g["bidding_no"])]
        assert got_prices == pytest.approx(want, rel=1e-6)
        late = (g["split"] == "test").to_numpy()
        price = g["premium"].to_numpy(float)[late]
        assert metrics[cls].MAPE_test == pytest.approx(np.mean(np.abs(price - want[late]) / np.maximum(np.abs(price), P.EPS)), rel=1e-6)
        assert metrics[cls].RMSE_test == pytest.approx(np.sqrt(np.mean((price - want[late]) ** 2)), rel=1e-6)


def test_worked_ridge_example(spark):
    df = spark.createDataFrame([("g", 1.0, 2.0), ("g", 2.0, 4.0), ("g", 3.0, 6.0)], "k string, x double, y double")
    m = R.fit_ridge(df, ["k"], ["x"], "y", 1.0).collect()[0]
    assert m.coefficients[0] == pytest.approx(4 / 3)
    assert m.intercept == pytest.approx(4 / 3)


def test_weighted_premium_example(spark):
    # Made-up auction rows for the test, with split keys and unreadable cells on purpose.
    raw = spark.createDataFrame(
        [("2020-01", 1, "X", "100", "1", "1", "10"), ("2020-01", 1, "X", "300", "1", "1", "20"),
         ("2020-02", 1, "X", "100", "1", "1", "10"), ("2020-02", 1, "X", "300", "1", "1", None),
         ("2020-03", 1, "X", "0", "1", "1", "10"), ("2020-04", 1, "X", "1,234", " 5", "-", "")],
        "month string, bidding_no long, vehicle_class string, quota string, bids_success string, "
        "bids_received string, premium string")
    got = {r.month.month: r for r in A.consolidate_rounds(raw, ["X"]).collect()}
    assert got[1].premium == pytest.approx(17.5)
    assert got[2].premium == pytest.approx(2.5)
    assert got[3].premium is None
    assert (got[4].quota, got[4].bids_success, got[4].bids_received) == (0.0, 5.0, 0.0)


def test_scenario_example(spark):
    base = spark.createDataFrame([("X", 100.0, 400.0)], "vehicle_class string, baseline_price double, "
                                                       "baseline_quarter_quota double")
    el = spark.createDataFrame([("X", -0.5)], "vehicle_class string, elasticity double")
    got = {r.additional_quota: r.predicted_price for r in A.supply_scenarios(base, el, [0, 500]).collect()}
    assert got[500] == pytest.approx(66.666667, abs=1e-6)
    assert got[0] == 100.0


def test_block_weights_sum_and_determinism(spark):
    blocks = spark.createDataFrame([("A", f"20{i:02d}Q1") for i in range(10)] + [("B", "2001Q1"), ("B", "2001Q2")],
                                   "vehicle_class string, quarter string")
    numbered = B.number_blocks(blocks, ["vehicle_class"], "quarter")
    w1 = B.block_weights(numbered, ["vehicle_class"], replicates=50, seed=7)
    totals = w1.groupBy("vehicle_class", "replicate").agg(F.sum("weight").alias("t")).collect()
    assert {(r.vehicle_class, r.t) for r in totals} == {("A", 10), ("B", 2)}
    w2 = B.block_weights(numbered.repartition(5), ["vehicle_class"], replicates=50, seed=7)
    assert sorted(map(tuple, w1.collect())) == sorted(map(tuple, w2.collect()))


def test_bootstrap_replicate_equals_refit_on_copied_rows(spark, duck, mid_dir):
    m = P.split_matrix(P._raw(spark, mid_dir)).where(F.col("vehicle_class") == "Category A").cache()
    numbered, weights = P.resample_weights(m, replicates=3, seed=11)
    train = m.where(F.col("split") == "train")
    blocks = R.gram_sums(train, ["vehicle_class", "quarter"], A.FEATURES, A.TARGET).join(
        numbered.select("vehicle_class", "quarter", "block_index"), ["vehicle_class", "quarter"])
    sums = B.replicate_sums(blocks, weights, ["vehicle_class"], R.sum_columns(len(A.FEATURES)))
    fits = {r.replicate: r for r in R.fit_from_sums(sums, ["vehicle_class", "replicate"], len(A.FEATURES)).collect()}
    pdf = train.join(numbered, ["vehicle_class", "quarter"]).toPandas()
    wpdf = weights.toPandas()
    for rep, fit in fits.items():
        wmap = dict(zip(wpdf[wpdf.replicate == rep].block_index, wpdf[wpdf.replicate == rep].weight))
        w = pdf["block_index"].map(wmap).fillna(0).to_numpy(float)
        keep = w > 0
        b0, b = _numpy_ridge(pdf[A.FEATURES].to_numpy(float)[keep], pdf["log_price"].to_numpy(float)[keep], 1.0,
                             w[keep])
        assert np.allclose(fit.coefficients, b, rtol=1e-6, atol=1e-8)


def test_all_classes_independent(spark, mid_dir):
    every = {r.vehicle_class: r for r in P.quota_elasticity_all_classes(spark, mid_dir).collect()}
    two = {r.vehicle_class: r.elasticity for r in P.quota_elasticity(spark, mid_dir).collect()}
    assert len(every) > 2
    for cls in two:
        # The time index base year is shared by all classes, which shifts
        # only the intercept, so the slopes agree.
        assert every[cls].elasticity == pytest.approx(two[cls], rel=1e-6)


def test_rolling_elasticity_equals_fits_on_each_window(spark, mid_dir):
    matrix = P.split_matrix(P._raw(spark, mid_dir))
    got = P.rolling_elasticity(matrix).toPandas()
    rows = matrix.toPandas()
    rows["at"] = [m.year * 12 + m.month for m in rows["month"]]
    wanted = 0
    for name, own in rows.groupby("vehicle_class"):
        ends = sorted(set(own["at"]))
        ends = [e for e in ends if e >= ends[0] + 59]
        wanted += len(ends)
        found = {w.year * 12 + w.month: (n, e) for _, w, n, e in got[got["vehicle_class"] == name].itertuples(index=False)}
        for end in (ends[0], ends[len(ends) // 2], ends[-1]):
            part = own[(own["at"] > end - 60) & (own["at"] <= end)]
            _, b = _numpy_ridge(part[A.FEATURES].to_numpy(float), part[A.TARGET].to_numpy(float), 1.0)
            assert found[end] == (len(part), pytest.approx(b[A.FEATURES.index("log_quarter_quota")], rel=1e-6, abs=1e-8))
    assert len(got) == wanted > 0


def test_interval_ends_are_percentiles_of_refits(spark, mid_dir):
    matrix = P.split_matrix(P._raw(spark, mid_dir))
    numbered, weights = P.resample_weights(matrix, 40, 23)
    drawn = weights.join(numbered, ["vehicle_class", "block_index"]).select("vehicle_class", "replicate", "quarter", "weight").toPandas()
    rows = matrix.where("split = 'train'").toPandas()
    at = A.FEATURES.index("log_quarter_quota")
    for r in P.bootstrap_elasticity(matrix, replicates=40).collect():
        own = rows[rows["vehicle_class"] == r["vehicle_class"]]
        refits = []
        for _, part in drawn[drawn["vehicle_class"] == r["vehicle_class"]].groupby("replicate"):
            w = own["quarter"].map(dict(zip(part["quarter"], part["weight"]))).fillna(0).to_numpy(float)
            refits.append(_numpy_ridge(own[A.FEATURES].to_numpy(float), own[A.TARGET].to_numpy(float), 1.0, w)[1][at])
        assert len(refits) == 40
        assert [r["ci_low"], r["ci_high"]] == pytest.approx(np.quantile(refits, [0.025, 0.975]), rel=1e-6, abs=1e-8)


def test_ingest_keeps_unreadable_rounds_as_given(spark, tmp_path):
    # made-up feed with a round and a month that can't be read
    (tmp_path / "auction_results.csv").write_text(
        "month,bidding_no,vehicle_class,quota,bids_success,bids_received,premium\n"
        "2020-01,1,A,10,9,12,100\n2020-01,first,A,10,9,12,100\nJan 2020,2,A,10,9,12,100\n")
    paths = P.run_ingest(spark, read_text_table(spark, str(tmp_path), "auction_results"), str(tmp_path / "out"))
    bad = {(r["month"], r["bidding_no"]) for r in spark.read.parquet(paths["quarantine"]).collect()}
    assert bad == {("2020-01", "first"), ("Jan 2020", "2")}
    assert [r["bidding_no"] for r in spark.read.parquet(paths["rounds"]).collect()] == [1]


def test_blind_forecast_equals_a_plain_loop(spark, mid_dir):
    raw = spark.read.parquet(f"{mid_dir}/auction_results.parquet")
    rounds = A.consolidate_rounds(raw, None).where("quota > 0 and bids_received > 0 and premium > 0")
    matrix = A.time_split(A.model_matrix(A.quarterly_supply(A.round_features(rounds))))
    rows = matrix.toPandas().sort_values("month")
    models = {m["vehicle_class"]: (m["intercept"], np.array(m["coefficients"])) for m in P.fit_models(matrix).collect()}
    premiums = {k: list(zip(g["month"], g["premium"])) for k, g in
                rounds.toPandas().sort_values("month").groupby(["vehicle_class", "bidding_no"])}
    want = {}
    for (name, number), group in rows.groupby(["vehicle_class", "bidding_no"]):
        train = group[group["split"] == "train"]
        if not len(train):
            continue
        base, prices = train.iloc[-1], dict(premiums[name, number])
        for _, row in group[group["split"] == "test"].iterrows():
            before = [m for m, _ in premiums[name, number] if m < row["month"]]
            row = row.copy()
            row["log_price_lag_1"], row["log_price_lag_2"] = np.log(prices[before[-1]]), np.log(prices[before[-2]])
            row["log_bids_received"] = base["log_bids_received"]
            b0, b = models[name]
            prices[row["month"]] = float(np.exp(b0 + row[A.FEATURES].to_numpy(float) @ b))
            want[name, number, row["month"]] = (row["premium"], prices[row["month"]], base["premium"])
    got = {(r["vehicle_class"], r["bidding_no"], r["month"]): tuple(r)[3:] for r in P.blind_price_forecast(spark, mid_dir).collect()}
    assert got.keys() == want.keys() and len(got) > 20
    for key, values in got.items():
        assert values == pytest.approx(want[key], rel=1e-6)


def test_blind_forecast_ignores_prices_and_bids_of_the_test_period(spark, mid_dir):
    raw = spark.read.parquet(f"{mid_dir}/auction_results.parquet")
    rounds = A.consolidate_rounds(raw).where("quota > 0 and bids_received > 0 and premium > 0")

    def forecast(table):
        matrix = A.time_split(A.model_matrix(A.quarterly_supply(A.round_features(table))))
        return {tuple(r)[:3]: r["predicted_price"] for r in P.blind_forecast(matrix, P.fit_models(matrix)).collect()}

    late = F.col("month") >= F.lit("2024-01-01").cast("date")
    other = rounds.withColumns({c: F.when(late, F.col(c) * 3 + F.month("month")).otherwise(F.col(c)) for c in ("premium", "bids_received")})
    assert forecast(rounds) == pytest.approx(forecast(other), rel=1e-9)


def test_resistant_fit_equals_direct_minimum(spark):
    # Made-up rows on a line, some of them far off; one group lies on its line exactly.
    rng = np.random.default_rng(4)
    x = rng.normal(size=(200, 2))
    y = 1 + x @ [2.0, -1.0] + rng.normal(scale=0.1, size=200)
    y[:20] += 30
    rows = [("a", *map(float, r), float(v)) for r, v in zip(x, y)] + [("b", float(k), 0.0, 3.0) for k in range(9)]
    df = spark.createDataFrame(rows, "g string, x1 double, x2 double, y double")
    got = {r["g"]: r for r in R.fit_resistant(df, ["g"], ["x1", "x2"], "y").collect()}
    b0, b = _numpy_ridge(x, y, 1.0)
    limit = 1.345 * 1.4826 * np.median(np.abs(y - b0 - x @ b))
    # at the minimum of the loss its gradient is zero
    r = np.clip(y - got["a"]["intercept"] - x @ got["a"]["coefficients"], -limit, limit)
    assert abs(r.sum()) < 1e-5 and np.abs(x.T @ r - got["a"]["coefficients"]).max() < 1e-5
    assert got["a"]["n"] == 200 and got["a"]["unusual"] >= 20
    assert np.abs(np.array(got["a"]["coefficients"]) - [2, -1]).max() < np.abs(b - [2, -1]).max()
    assert got["b"]["coefficients"] == pytest.approx([0, 0]) and got["b"]["intercept"] == pytest.approx(3)


def test_one_wild_price_moves_the_resistant_elasticity_less(spark, mid_dir):
    matrix = P.split_matrix(P._raw(spark, mid_dir))
    first = matrix.agg(F.min("month")).first()[0]
    wild = matrix.withColumn("log_price", F.col("log_price") + F.when(F.col("month") == first, 8.0).otherwise(0.0))
    plain, pulled = ({r["vehicle_class"]: r for r in P.resistant_elasticities(m).collect()} for m in (matrix, wild))
    assert set(plain) == {"Category A", "Category B"}
    for name, row in plain.items():
        assert 0 < row["unusual_rounds"] < row["train_rows"] / 2
        moved = [abs(pulled[name][c] - row[c]) for c in ("resistant_elasticity", "elasticity")]
        assert moved[0] < moved[1] / 2
