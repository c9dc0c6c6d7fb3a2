"""Price-elasticity jobs over the raw auction feed.

How do certificate auction prices respond to quota? The jobs consolidate the
raw rounds, build a log-price model per vehicle class, fit it by ridge
regression, score it on the last twelve months, estimate the quota elasticity
with a block bootstrap over training quarters and price supply scenarios.
Every per-class loop of a notebook becomes a grouping key, so one job fits
any number of classes.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlens.functions.numbers import clip, to_whole
from urbanlens.functions.text import strip_ws
from urbanlens.operators import auction as A
from urbanlens.operators import bootstrap as B
from urbanlens.operators import ridge as R
from urbanlens.operators.copies import count_copies
from urbanlens.operators.stats import exact_quantiles
from urbanlens.session import checkpointed, run_dir
from urbanlens.sources.tables import read_table, read_text_table

BY = ["vehicle_class"]
EPS = 2.220446049250313e-16
RAW_COLUMNS = ["month", "bidding_no", "vehicle_class", "quota", "bids_success", "bids_received", "premium"]


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "auction_results")


def supply_table(raw: DataFrame, classes: Sequence[str] | None = A.DEFAULT_CLASSES) -> DataFrame:
    """Consolidated rounds with features and quarter supply attached."""
    return A.quarterly_supply(checkpointed(A.round_features(A.consolidate_rounds(raw, classes))))


def split_matrix(raw: DataFrame, classes: Sequence[str] | None = A.DEFAULT_CLASSES,
                 test_months: int = 12) -> DataFrame:
    """Model rows with their train/test label, computed once for all the steps that read them."""
    return checkpointed(A.time_split(A.model_matrix(supply_table(raw, classes)), test_months))


def fit_models(matrix: DataFrame, alpha: float = 1.0) -> DataFrame:
    """One ridge model per class on its training rows."""
    train = matrix.where(F.col("split") == "train")
    return R.fit_ridge(train, BY, A.FEATURES, A.TARGET, alpha)


def coefficients(models: DataFrame, supply: DataFrame) -> DataFrame:
    """(class, feature, coefficient), omitting dummies of absent or dropped levels."""
    present = A.present_levels(supply)
    dummies = [f for f in A.FEATURES if f not in A.NUMERIC_FEATURES]
    keep = F.array(*[F.lit(True) for _ in A.NUMERIC_FEATURES], *[F.col(d) == 1 for d in dummies])
    names = F.array(*[F.lit(f) for f in A.FEATURES])
    m = models.join(present, BY)
    z = F.arrays_zip(names.alias("feature"), F.col("coefficients").alias("coefficient"), keep.alias("keep"))
    return (m.select(*BY, F.inline(z)).where("keep").select(*BY, "feature", "coefficient"))


def predictions(matrix: DataFrame, models: DataFrame) -> DataFrame:
    """Price-scale predictions for every model row; no bias correction.

    Test rows use actual lags and the whole quarter's quota, so these are
    in-sample style scores, not true forecasts.
    """
    m = matrix.join(models.select(*BY, "intercept", "coefficients"), BY)
    pred = F.exp(R.linear_prediction(A.FEATURES))
    return m.select(*A.KEYS, "split", "premium", pred.alias("predicted_price")).withColumn(
        "residual", F.col("premium") - F.col("predicted_price"))


def test_metrics(preds: DataFrame) -> DataFrame:
    """MAPE (a fraction) and RMSE on the price scale over test rows per class."""
    err = F.col("premium") - F.col("predicted_price")
    return preds.where(F.col("split") == "test").groupBy(*BY).agg(
        F.avg(F.abs(err) / clip(F.abs(F.col("premium")), lo=EPS)).alias("MAPE_test"),
        F.sqrt(F.avg(err * err)).alias("RMSE_test"))


def elasticities(models: DataFrame) -> DataFrame:
    """The coefficient of log quarter quota per class."""
    idx = A.FEATURES.index("log_quarter_quota")
    return models.select(*BY, F.col("coefficients")[idx].alias("elasticity"))


def resample_weights(matrix: DataFrame, replicates: int = 300, seed: int = 23) -> tuple[DataFrame, DataFrame]:
    """Numbered training quarters and the bootstrap weights drawn over them."""
    train = matrix.where(F.col("split") == "train")
    numbered = B.number_blocks(train, BY, "quarter")
    return numbered, B.block_weights(numbered, BY, replicates, seed)


def bootstrap_elasticity(matrix: DataFrame, replicates: int = 300, seed: int = 23,
                         alpha: float = 1.0, level: float = 0.95) -> DataFrame:
    """Base elasticity with a percentile interval from block-bootstrap refits.

    Each class's training rows are reduced once to cross-product sums per
    quarter. The base fit uses their total, a replicate's fit a weighted one.
    """
    train = matrix.where(F.col("split") == "train")
    columns = R.sum_columns(len(A.FEATURES))
    quarters = checkpointed(R.gram_sums(train, [*BY, "quarter"], A.FEATURES, A.TARGET))
    numbered = B.number_blocks(quarters, BY, "quarter")
    blocks = quarters.join(numbered.select(*BY, "quarter", "block_index"), [*BY, "quarter"])
    sums = B.replicate_sums(blocks, B.block_weights(numbered, BY, replicates, seed), BY, columns)
    fits = R.fit_from_sums(sums, [*BY, "replicate"], len(A.FEATURES), alpha)
    idx = A.FEATURES.index("log_quarter_quota")
    draws = fits.select(*BY, "replicate", F.col("coefficients")[idx].alias("e"))
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    # ``replicates`` draws per class: bounded by construction.
    ci = exact_quantiles(draws, BY, "e", [lo, hi], ["ci_low", "ci_high"], count_name="replicates", split=False)
    whole = quarters.groupBy(*BY).agg(*[F.sum(c).alias(c) for c in columns])
    base = elasticities(R.fit_from_sums(whole, BY, len(A.FEATURES), alpha))
    return base.join(ci, BY, "left").select(*BY, "elasticity", "ci_low", "ci_high",
                                             F.col("replicates").cast("long"))


def resistant_elasticities(matrix: DataFrame, alpha: float = 1.0) -> DataFrame:
    """Each class's quota elasticity beside one that unusual rounds can't pull along.

    ``unusual_rounds`` counts the training rounds that the second fit gives less than full weight.
    """
    resistant = R.fit_resistant(matrix.where("split = 'train'"), BY, A.FEATURES, A.TARGET, alpha)
    at = A.FEATURES.index("log_quarter_quota")
    return elasticities(fit_models(matrix, alpha)).join(resistant, BY).select(
        *BY, F.col("n").cast("long").alias("train_rows"), F.col("unusual").alias("unusual_rounds"), "elasticity",
        F.col("coefficients")[at].alias("resistant_elasticity"))


def blind_forecast(matrix: DataFrame, models: DataFrame) -> DataFrame:
    """Test-period prices forecast without the prices and bids of that period.

    Each forecast takes the place of its round's price in the later rounds' lags, and bids stay at those of the
    base row, the latest training row with the same round number. Classes and round numbers without one have no
    forecast. ``carried_price`` is the base row's price. A test period is a few rounds, folded one by one.
    """
    chain = [*BY, "bidding_no"]
    log_lags = ["log_price_lag_1", "log_price_lag_2"]
    base = matrix.where("split = 'train'").groupBy(*chain).agg(F.max_by(F.struct(
        F.col("premium").alias("carried_price"), F.col("log_bids_received"), F.col("log_price").alias("_lag1"),
        F.col("log_price_lag_1").alias("_lag2")), "month").alias("base"))
    tests = (matrix.where("split = 'test'").drop("log_bids_received", *log_lags).join(base, chain).select("*", "base.*")
             .join(models.select(*BY, "intercept", "coefficients"), BY)
             .withColumns({c: F.lit(0.0) for c in log_lags}))
    known = F.struct("month", "premium", R.linear_prediction(A.FEATURES).alias("known"))
    runs = tests.groupBy(*chain).agg(F.sort_array(F.collect_list(known)).alias("rounds"),
                                     *[F.first(c).alias(c) for c in ("carried_price", "_lag1", "_lag2", "coefficients")])
    weight = [F.col("coefficients")[A.FEATURES.index(c)] for c in log_lags]

    def step(state: Column, row: Column) -> Column:
        price = row["known"] + weight[0] * state["lag1"] + weight[1] * state["lag2"]
        one = F.struct(row["month"].alias("month"), row["premium"].alias("premium"), F.exp(price).alias("predicted_price"))
        return F.struct(A.safe_log(F.exp(price)).alias("lag1"), state["lag1"].alias("lag2"),
                        F.concat(state["found"], F.array(one)).alias("found"))

    none = F.array().cast("array<struct<month: date, premium: double, predicted_price: double>>")
    start = F.struct(F.col("_lag1").alias("lag1"), F.col("_lag2").alias("lag2"), none.alias("found"))
    return (runs.select(*chain, "carried_price", F.inline(F.aggregate("rounds", start, step, lambda state: state["found"])))
            .select(*A.KEYS, "premium", "predicted_price", "carried_price"))


def rolling_elasticity(matrix: DataFrame, months: int = 60, alpha: float = 1.0) -> DataFrame:
    """Each class's quota elasticity refitted on every window of ``months`` calendar months.

    A window ends in each month that has rows and lies late enough for a whole
    window. Rows are reduced to sums per month once; a window's fit adds those of its months.
    """
    sums = checkpointed(R.gram_sums(matrix, [*BY, "month"], A.FEATURES, A.TARGET))
    first = sums.groupBy(*BY).agg(F.min("month").alias("_first"))
    ends = sums.join(first, BY).where(F.col("month") >= F.add_months("_first", months - 1)).select(*BY, F.col("month").alias("window_end"))
    reach = F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda k: F.add_months(F.col("month"), k)))
    columns = R.sum_columns(len(A.FEATURES))
    windows = (sums.select(*BY, *columns, reach.alias("window_end")).join(ends, [*BY, "window_end"])
               .groupBy(*BY, "window_end").agg(*[F.sum(c).alias(c) for c in columns]))
    fits = R.fit_from_sums(windows, [*BY, "window_end"], len(A.FEATURES), alpha)
    return fits.select(*BY, "window_end", F.round("n").cast("long").alias("rounds"),
                       F.col("coefficients")[A.FEATURES.index("log_quarter_quota")].alias("elasticity"))


# Jobs: each reads the raw feed from a folder and returns one table.

def auction_rounds(spark: SparkSession, root: str, classes: Sequence[str] = A.DEFAULT_CLASSES) -> DataFrame:
    """One consolidated row per month, round and class of the studied classes."""
    return A.consolidate_rounds(_raw(spark, root), classes)


def round_features(spark: SparkSession, root: str) -> DataFrame:
    """Consolidated rounds with calendar parts, time index and bid pressure."""
    f = A.round_features(A.consolidate_rounds(_raw(spark, root)))
    return f.select(*A.KEYS, "year", "month_num", "quarter", "time_index", "quota", "premium", "bid_pressure")


def quarterly_supply(spark: SparkSession, root: str) -> DataFrame:
    """Quarter quota totals and their change, attached to every round."""
    return supply_table(_raw(spark, root)).select(
        *A.KEYS, "quarter", "quarter_quota_total", "previous_quarter_quota", "quarter_quota_change_pct")


def auction_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Span, rounds and average quota, price and pressure per class."""
    return A.coverage(supply_table(_raw(spark, root)))


def monthly_price_supply(spark: SparkSession, root: str) -> DataFrame:
    """Monthly premium, quota and pressure per class with strict trailing means."""
    return A.monthly_price_supply(A.round_features(A.consolidate_rounds(_raw(spark, root))))


def model_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Target and eighteen features per round."""
    return A.model_matrix(supply_table(_raw(spark, root)))


def time_split(spark: SparkSession, root: str) -> DataFrame:
    """Train or test label of each model row."""
    return split_matrix(_raw(spark, root)).select(*A.KEYS, "split")


def ridge_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Ridge coefficients per class and feature."""
    raw = _raw(spark, root)
    return coefficients(fit_models(split_matrix(raw)), supply_table(raw))


def ridge_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Price-scale prediction and residual of every model row."""
    m = split_matrix(_raw(spark, root))
    return predictions(m, fit_models(m))


def ridge_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Test MAPE and RMSE per class."""
    m = split_matrix(_raw(spark, root))
    return test_metrics(predictions(m, fit_models(m)))


def quota_elasticity(spark: SparkSession, root: str) -> DataFrame:
    """Elasticity of price to quarter quota per class."""
    return elasticities(fit_models(split_matrix(_raw(spark, root))))


def quota_elasticity_rolling(spark: SparkSession, root: str) -> DataFrame:
    """Each class's quota elasticity on a rolling five-year window."""
    return rolling_elasticity(split_matrix(_raw(spark, root)))


def quota_elasticity_resistant(spark: SparkSession, root: str) -> DataFrame:
    """Every class's quota elasticity with and without the pull of unusual rounds."""
    return resistant_elasticities(split_matrix(_raw(spark, root), classes=None))


def blind_price_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each class's last twelve months of prices, forecast without looking at them."""
    rounds = A.consolidate_rounds(_raw(spark, root), classes=None).where("quota > 0 and bids_received > 0 and premium > 0")
    matrix = checkpointed(A.time_split(A.model_matrix(A.quarterly_supply(checkpointed(A.round_features(rounds))))))
    return blind_forecast(matrix, fit_models(matrix))


def block_resample(spark: SparkSession, root: str, replicates: int = 300, seed: int = 23) -> DataFrame:
    """Bootstrap weights: times each training quarter is drawn per class and replicate."""
    numbered, weights = resample_weights(split_matrix(_raw(spark, root)), replicates, seed)
    return weights.join(numbered, [*BY, "block_index"]).select(
        *BY, "replicate", "quarter", "block_index", F.col("weight").cast("long"), F.col("blocks").cast("long"))


def elasticity_ci(spark: SparkSession, root: str, replicates: int = 300, seed: int = 23) -> DataFrame:
    """Base elasticity per class with a 95% block-bootstrap interval."""
    return bootstrap_elasticity(split_matrix(_raw(spark, root)), replicates, seed)


def recent_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Recent mean price and mean quarterly quota per class."""
    return A.recent_baseline(A.round_features(A.consolidate_rounds(_raw(spark, root))))


def supply_scenarios(spark: SparkSession, root: str,
                     additions: Sequence[int] = (50, 100, 200, 500)) -> DataFrame:
    """Predicted price per class for each added quarterly quota."""
    rounds = checkpointed(A.round_features(A.consolidate_rounds(_raw(spark, root))))
    matrix = A.time_split(A.model_matrix(A.quarterly_supply(rounds)))
    return A.supply_scenarios(A.recent_baseline(rounds), elasticities(fit_models(matrix)), additions)


def quota_elasticity_all_classes(spark: SparkSession, root: str) -> DataFrame:
    """Elasticity and test error for every class of the feed, fitted at once."""
    m = split_matrix(_raw(spark, root), classes=None)
    models = fit_models(m)
    counts = m.groupBy(*BY).agg(F.count(F.when(F.col("split") == "train", 1)).alias("train_rows"),
                                F.count(F.when(F.col("split") == "test", 1)).alias("test_rows"))
    metrics = test_metrics(predictions(m, models))
    return (counts.where(F.col("train_rows") > 0).join(elasticities(models), BY)
            .join(metrics, BY, "left")
            .select(*BY, "train_rows", "test_rows", "elasticity", "MAPE_test", "RMSE_test"))


def premium_percentiles_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Yearly spread of consolidated round premiums for every class."""
    rounds = A.consolidate_rounds(_raw(spark, root), classes=None).withColumn(
        "year", F.year("month").cast("int"))
    # A few dozen consolidated rounds per class and year: one window per group.
    q = exact_quantiles(rounds, [*BY, "year"], "premium", [0.05, 0.25, 0.5, 0.75, 0.95],
                        ["p05", "p25", "p50", "p75", "p95"], count_name="rounds", split=False)
    return q.select(*BY, "year", F.col("rounds").cast("long"), "p05", "p25", "p50", "p75", "p95")


def feed_quality(raw: DataFrame) -> DataFrame:
    """Validation report on the raw feed, one row per numeric column."""
    spark = raw.sparkSession
    totals = raw.agg(F.count(F.lit(1)).alias("rows"), *A.feed_missing_cells(raw))
    split_keys = (raw.groupBy("month", "bidding_no", "vehicle_class").count()
                  .where(F.col("count") > 1).agg(F.count(F.lit(1)).alias("split_keys")))
    distinct = count_copies(raw, RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_distinct"))
    classes = raw.select("vehicle_class").where(F.col("vehicle_class").isNotNull()).distinct()
    variants = (classes.groupBy(F.lower(strip_ws("vehicle_class")).alias("_norm"))
                .agg(F.count(F.lit(1)).alias("_texts")).where(F.col("_texts") > 1)
                .agg(F.coalesce(F.sum("_texts"), F.lit(0)).alias("variant_classes")))
    key = "_k"
    one = totals.withColumn(key, F.lit(0))
    for part in (split_keys, distinct, variants):
        one = one.join(F.broadcast(part.withColumn(key, F.lit(0))), key)
    cols = spark.createDataFrame([(c, i) for i, c in enumerate(A.NUMERIC)], "column string, _i int")
    missing = F.element_at(F.array(*[F.col(c) for c in A.NUMERIC]), F.col("_i") + 1)
    return (cols.withColumn(key, F.lit(0)).join(F.broadcast(one), key).select(
        "column", F.col("rows").cast("long"), missing.cast("long").alias("missing_cells"),
        F.col("split_keys").cast("long"), (F.col("rows") - F.col("_distinct")).cast("long").alias("repeat_rows"),
        F.col("variant_classes").cast("long")))


def auction_feed_quality(spark: SparkSession, root: str) -> DataFrame:
    """Unreadable cells, split keys, repeated rows and class-name variants of the feed."""
    out = os.path.join(run_dir(spark, "auction_feed_quality"), "report")
    feed_quality(_raw(spark, root)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def run_ingest(spark: SparkSession, text: DataFrame, out_dir: str) -> dict[str, str]:
    """Quarantine unreadable rows, report missing cells and write consolidated rounds.

    ``text`` holds every cell as text, so the quarantine shows unreadable months
    and rounds as they were given. Returns the paths of the quarantine, report and round tables.
    """
    paths = {k: os.path.join(out_dir, k) for k in ("quarantine", "missing_cells", "rounds")}
    raw = text.withColumn("_given", F.col("bidding_no")).withColumn("bidding_no", to_whole("bidding_no"))
    raw.where(~A.valid_rows(raw)).withColumn("bidding_no", F.col("_given")).select(*text.columns) \
        .write.mode("overwrite").parquet(paths["quarantine"])
    valid = raw.where(A.valid_rows(raw))
    report = valid.agg(*A.feed_missing_cells(valid))
    report.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("long").alias("missing_cells"))
                                      for c in A.NUMERIC])).alias("r")).select("r.*") \
        .write.mode("overwrite").parquet(paths["missing_cells"])
    A.consolidate_rounds(raw, classes=None).write.mode("overwrite").parquet(paths["rounds"])
    return paths


def auction_results_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed, consolidated round table of every class, from the raw feed."""
    text = read_text_table(spark, root, "auction_results")
    paths = run_ingest(spark, text, run_dir(spark, "auction_results_ingest"))
    return spark.read.parquet(paths["rounds"])


def run_study(spark: SparkSession, raw: DataFrame, out_dir: str,
              classes: Sequence[str] = A.DEFAULT_CLASSES, replicates: int = 300, seed: int = 23,
              additions: Sequence[int] = (50, 100, 200, 500)) -> dict[str, str]:
    """The whole study: write model rows, coefficients, predictions, metrics,
    elasticity intervals and scenarios. The consolidated model rows are
    written once and every later table reads them back.
    """
    names = ("model_rows", "rounds", "coefficients", "predictions", "metrics", "elasticity", "scenarios")
    paths = {k: os.path.join(out_dir, k) for k in names}
    rounds = A.round_features(A.consolidate_rounds(raw, classes))
    rounds.write.mode("overwrite").parquet(paths["rounds"])
    rounds = spark.read.parquet(paths["rounds"])
    supply = A.quarterly_supply(rounds)
    A.time_split(A.model_matrix(supply)).write.mode("overwrite").parquet(paths["model_rows"])
    matrix = spark.read.parquet(paths["model_rows"])
    models = checkpointed(fit_models(matrix))
    coefficients(models, supply).write.mode("overwrite").parquet(paths["coefficients"])
    predictions(matrix, models).write.mode("overwrite").parquet(paths["predictions"])
    test_metrics(spark.read.parquet(paths["predictions"])).write.mode("overwrite").parquet(paths["metrics"])
    bootstrap_elasticity(matrix, replicates, seed).write.mode("overwrite").parquet(paths["elasticity"])
    el = spark.read.parquet(paths["elasticity"])
    A.supply_scenarios(A.recent_baseline(rounds), el, additions).write.mode("overwrite").parquet(paths["scenarios"])
    return paths


def price_elasticity_study(spark: SparkSession, root: str) -> DataFrame:
    """Per class and added quota: elasticity with its interval, test error and scenario price."""
    paths = run_study(spark, _raw(spark, root), run_dir(spark, "price_elasticity_study"))
    el = spark.read.parquet(paths["elasticity"])
    met = spark.read.parquet(paths["metrics"])
    sc = spark.read.parquet(paths["scenarios"])
    return (el.join(met, BY, "left").join(sc, BY, "left")
            .select(*BY, "elasticity", "ci_low", "ci_high", "MAPE_test", "RMSE_test",
                    "additional_quota", "baseline_price", "predicted_price"))
