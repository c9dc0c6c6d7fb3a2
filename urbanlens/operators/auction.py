"""Auction operators: consolidate raw rounds and derive the model's features.

The raw feed can publish one (month, round, class) key as several rows with a
split quota. Consolidation sums the counts and takes a quota-weighted
premium. After consolidation every later step is keyed by vehicle class, and
the windows use partitionings that the class partitioning already satisfies,
so the rounds shuffle once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanlens.functions.numbers import clip, safe_log, safe_ratio, to_number
from urbanlens.functions.periods import parse_year_month, quarter_label

KEYS = ["month", "bidding_no", "vehicle_class"]
NUMERIC = ["quota", "bids_success", "bids_received", "premium"]
DEFAULT_CLASSES = ("Category A", "Category B")
NUMERIC_FEATURES = ["log_quarter_quota", "quarter_quota_change_pct_filled", "log_bids_received",
                    "log_price_lag_1", "log_price_lag_2", "time_index"]
MONTH_LEVELS = list(range(2, 13))
ROUND_LEVELS = [2]
FEATURES = NUMERIC_FEATURES + [f"month_{k}" for k in MONTH_LEVELS] + [f"round_{k}" for k in ROUND_LEVELS]
TARGET = "log_price"


def valid_rows(raw: DataFrame) -> Column:
    """A raw row can be consolidated: a 'yyyy-MM' month and a whole round number."""
    return parse_year_month("month").isNotNull() & F.col("bidding_no").isNotNull()


def consolidate_rounds(raw: DataFrame, classes: Sequence[str] | None = DEFAULT_CLASSES) -> DataFrame:
    """One row per (month, bidding_no, vehicle_class) of valid raw rows.

    Counts are summed with missing cells adding 0. premium is the sum of
    premium x quota over rows with both present, divided by the key's whole
    quota sum, and null when that sum is 0. ``classes`` keeps those exact
    class texts; None keeps every class.
    """
    df = raw
    if classes is not None:
        df = df.where(F.col("vehicle_class").isin(list(classes)))
    df = df.where(valid_rows(df)).select(
        parse_year_month("month").alias("month"), "bidding_no", "vehicle_class",
        *[to_number(c).alias(c) for c in NUMERIC])
    g = df.groupBy(*KEYS).agg(
        F.coalesce(F.sum("quota"), F.lit(0.0)).alias("quota"),
        F.coalesce(F.sum("bids_success"), F.lit(0.0)).alias("bids_success"),
        F.coalesce(F.sum("bids_received"), F.lit(0.0)).alias("bids_received"),
        F.sum(F.col("premium") * F.col("quota")).alias("_pq"))
    return g.select(*KEYS, "quota", "bids_success", "bids_received",
                    F.when(F.col("quota") != 0, F.coalesce(F.col("_pq"), F.lit(0.0)) / F.col("quota")).alias("premium"))


def round_features(rounds: DataFrame) -> DataFrame:
    """Calendar parts, a linear time index and bid pressure per round.

    time_index counts months from January of the smallest year over all
    rows. That minimum is a one-row global aggregate, broadcast to the rounds
    instead of an unpartitioned window over all of them.
    """
    base = rounds.agg(F.min(F.year("month")).alias("_y0")).withColumn("_k", F.lit(0))
    df = rounds.withColumn("_k", F.lit(0)).join(F.broadcast(base), "_k").drop("_k")
    return df.select(
        *KEYS, F.year("month").cast("int").alias("year"), F.month("month").cast("int").alias("month_num"),
        quarter_label("month").alias("quarter"),
        ((F.year("month") - F.col("_y0")) * 12 + F.month("month") - 1).cast("int").alias("time_index"),
        "quota", "bids_success", "bids_received", "premium",
        (F.col("bids_received") / clip("quota", lo=1.0)).alias("bid_pressure"))


def _quarter_number(quarter: Column) -> Column:
    return F.substring(quarter, 1, 4).cast("int") * 4 + F.substring(quarter, 6, 1).cast("int")


def quarterly_supply(features: DataFrame) -> DataFrame:
    """Attach each round's quarter quota total, the previous quarter's total and
    the relative change, per class.

    The previous quarter is the latest earlier quarter that has rounds. Both
    figures are window aggregates over the class, so no join is needed.
    """
    q = _quarter_number(F.col("quarter"))
    in_quarter = Window.partitionBy("vehicle_class", "quarter")
    earlier = (Window.partitionBy("vehicle_class").orderBy(q)
               .rangeBetween(Window.unboundedPreceding, -1))
    df = features.withColumn("quarter_quota_total", F.sum("quota").over(in_quarter))
    df = df.withColumn("previous_quarter_quota", F.last("quarter_quota_total", ignorenulls=True).over(earlier))
    return df.withColumn(
        "quarter_quota_change_pct",
        (F.col("quarter_quota_total") - F.col("previous_quarter_quota")) / clip("previous_quarter_quota", lo=1.0))


def model_matrix(supply: DataFrame) -> DataFrame:
    """Target and eighteen features of the log-price model per round.

    Price lags are within (class, round number) by month. Dummy levels come
    from the class's rows before filtering; the smallest present level is the
    dropped one. Rows lacking a lag, the quarter total or the premium drop.
    """
    by_round = Window.partitionBy("vehicle_class", "bidding_no").orderBy("month")
    by_class = Window.partitionBy("vehicle_class")
    df = supply.withColumns({
        "_lag1": F.lag("premium", 1).over(by_round),
        "_lag2": F.lag("premium", 2).over(by_round),
        "_min_month": F.min("month_num").over(by_class),
        "_min_round": F.min("bidding_no").over(by_class),
    })
    dummies = [((F.col("month_num") == k) & (F.col("_min_month") != k)).cast("double").alias(f"month_{k}")
               for k in MONTH_LEVELS]
    dummies += [((F.col("bidding_no") == k) & (F.col("_min_round") != k)).cast("double").alias(f"round_{k}")
                for k in ROUND_LEVELS]
    keep = (F.col("_lag1").isNotNull() & F.col("_lag2").isNotNull()
            & F.col("quarter_quota_total").isNotNull() & F.col("premium").isNotNull())
    return df.where(keep).select(
        *KEYS, "quarter", "premium",
        safe_log("premium").alias("log_price"),
        safe_log("quarter_quota_total").alias("log_quarter_quota"),
        F.coalesce(F.col("quarter_quota_change_pct"), F.lit(0.0)).alias("quarter_quota_change_pct_filled"),
        safe_log("bids_received").alias("log_bids_received"),
        safe_log("_lag1").alias("log_price_lag_1"),
        safe_log("_lag2").alias("log_price_lag_2"),
        "time_index", *dummies)


def present_levels(features: DataFrame) -> DataFrame:
    """Per class, which dummy features are non-zero on some row before filtering."""
    by_class = Window.partitionBy("vehicle_class")
    df = features.withColumns({"_min_month": F.min("month_num").over(by_class),
                               "_min_round": F.min("bidding_no").over(by_class)})
    flags = [F.max(((F.col("month_num") == k) & (F.col("_min_month") != k)).cast("int")).alias(f"month_{k}")
             for k in MONTH_LEVELS]
    flags += [F.max(((F.col("bidding_no") == k) & (F.col("_min_round") != k)).cast("int")).alias(f"round_{k}")
              for k in ROUND_LEVELS]
    return df.groupBy("vehicle_class").agg(*flags)


def time_split(matrix: DataFrame, months: int = 12) -> DataFrame:
    """Label rows 'test' from the class's last month minus (months - 1), else 'train'."""
    last = F.max("month").over(Window.partitionBy("vehicle_class"))
    split = F.when(F.col("month") >= F.add_months(last, 1 - months), "test").otherwise("train")
    return matrix.withColumn("split", split)


def coverage(supply: DataFrame) -> DataFrame:
    """Span, round count and mean quota, quarter quota, price and pressure per class."""
    return supply.groupBy("vehicle_class").agg(
        F.min("month").alias("start_month"), F.max("month").alias("end_month"),
        F.count(F.lit(1)).alias("observations"), F.avg("quota").alias("avg_quota"),
        F.avg("quarter_quota_total").alias("avg_quarter_quota"), F.avg("premium").alias("avg_price"),
        F.avg("bid_pressure").alias("avg_bid_pressure"))


def monthly_price_supply(features: DataFrame, rows: int = 3) -> DataFrame:
    """Monthly mean premium, quota sum and mean pressure with strict trailing means.

    The trailing means need all ``rows`` values present; otherwise they are null.
    """
    m = features.groupBy("vehicle_class", "month").agg(
        F.avg("premium").alias("premium"), F.sum("quota").alias("quota"),
        F.avg("bid_pressure").alias("bid_pressure"))
    w = Window.partitionBy("vehicle_class").orderBy("month").rowsBetween(-(rows - 1), Window.currentRow)

    def strict(c: str) -> Column:
        return F.when(F.count(c).over(w) == rows, F.avg(c).over(w))

    return m.select("vehicle_class", "month", "premium", "quota", "bid_pressure",
                    strict("premium").alias("premium_sm"), strict("quota").alias("quota_sm"))


def recent_baseline(features: DataFrame, months: int = 6) -> DataFrame:
    """Mean premium and mean per-quarter quota over the last ``months`` months.

    The window ends at the latest month over all classes together; quarters
    only partly inside the window count like whole ones.
    """
    last = features.agg(F.max("month").alias("_last")).withColumn("_k", F.lit(0))
    df = features.withColumn("_k", F.lit(0)).join(F.broadcast(last), "_k").drop("_k")
    recent = df.where(F.col("month") >= F.add_months(F.col("_last"), 1 - months))
    price = recent.groupBy("vehicle_class").agg(F.avg("premium").alias("baseline_price"))
    quarters = (recent.groupBy("vehicle_class", "quarter").agg(F.sum("quota").alias("_q"))
                .groupBy("vehicle_class").agg(F.avg("_q").alias("baseline_quarter_quota")))
    return price.join(quarters, "vehicle_class")


def supply_scenarios(baseline: DataFrame, elasticity: DataFrame,
                     additions: Sequence[int] = (50, 100, 200, 500)) -> DataFrame:
    """Predicted price per class for each added quarterly quota.

    price = baseline_price x (1 + addition / baseline_quarter_quota) ^ elasticity.
    """
    adds = F.explode(F.array(*[F.lit(int(a)).cast("long") for a in additions]))
    df = baseline.join(elasticity.select("vehicle_class", "elasticity"), "vehicle_class")
    df = df.select("vehicle_class", "baseline_price", "baseline_quarter_quota", "elasticity",
                   adds.alias("additional_quota"))
    growth = 1.0 + safe_ratio(F.col("additional_quota").cast("double"), F.col("baseline_quarter_quota"))
    return df.select("vehicle_class", "additional_quota", "baseline_price",
                     (F.col("baseline_price") * F.pow(growth, F.col("elasticity"))).alias("predicted_price"))


def feed_missing_cells(raw: DataFrame) -> list[Column]:
    """Per numeric column, the count of cells that do not read as a number."""
    return [F.count(F.when(to_number(c).isNull(), 1)).alias(c) for c in NUMERIC]
