"""Market-impact jobs over the resale and agent-record feeds.

How did a self-service resale portal change agents' business? Each job reads
the raw feeds from a folder and returns one table; the report job also
writes its monthly, yearly and before/after tables.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanlens.operators import market as M
from urbanlens.operators import resale as R
from urbanlens.operators import sketches as S
from urbanlens.operators.copies import count_copies
from urbanlens.operators.segments import trend_segments
from urbanlens.operators.stats import describe, exact_quantiles, histogram
from urbanlens.functions.periods import parse_month_abbrev, parse_year_month
from urbanlens.functions.text import strip_ws
from urbanlens.session import run_dir
from urbanlens.sources.tables import RESALE_FLATS, read_csv_text, read_table

AGENT_COLUMNS = ["salesperson_name", "transaction_date", "salesperson_reg_num", "property_type",
                 "transaction_type", "represented", "town", "district", "general_location"]


def _feeds(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "resale_flats"), read_table(spark, root, "agent_records")


def _monthly(resales: DataFrame, agents: DataFrame) -> DataFrame:
    records = M.flat_resale_records(agents)
    return M.participation(M.monthly_transactions(resales), M.monthly_engagements(records))


def engagement_clean(spark: SparkSession, root: str) -> DataFrame:
    """Flat-resale agent records with their parsed month."""
    rec = M.flat_resale_records(read_table(spark, root, "agent_records"))
    return rec.select("salesperson_name", "salesperson_reg_num", "town", "month")


def monthly_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Resales per month with exact median and mean price."""
    return M.monthly_transactions(read_table(spark, root, "resale_flats"))


def monthly_engagements(spark: SparkSession, root: str) -> DataFrame:
    """Agent engagements and distinct active agents per month."""
    return M.monthly_engagements(M.flat_resale_records(read_table(spark, root, "agent_records")))


def monthly_participation(spark: SparkSession, root: str) -> DataFrame:
    """Monthly engagements per resale, side-representation rates and engagements per agent."""
    return _monthly(*_feeds(spark, root))


def smoothed_participation(spark: SparkSession, root: str) -> DataFrame:
    """Monthly participation with three-row trailing means."""
    return M.smooth(_monthly(*_feeds(spark, root)))


def yearly_participation(spark: SparkSession, root: str) -> DataFrame:
    """Monthly participation rolled up to calendar years."""
    return M.yearly(_monthly(*_feeds(spark, root)))


def self_service_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Agent-assisted and self-service resale estimates per year."""
    y = M.self_service(M.yearly(_monthly(*_feeds(spark, root))))
    return y.select("year", "total_resales", "agent_engagements", "est_agent_assisted_txn", "est_diy_txn")


def foregone_commission(spark: SparkSession, root: str,
                        rates: Sequence[float] = M.DEFAULT_RATES) -> DataFrame:
    """Commission forgone on self-service resales at each assumed rate."""
    y = M.foregone_commission(M.self_service(M.yearly(_monthly(*_feeds(spark, root)))), rates)
    return y.select("year", "est_diy_txn", "median_price", *[M.commission_column(r) for r in rates])


def run_market_impact(spark: SparkSession, resales: DataFrame, agents: DataFrame, out_dir: str,
                      rates: Sequence[float] = M.DEFAULT_RATES,
                      event_year: int = M.EVENT_YEAR) -> dict[str, str]:
    """Write the monthly participation, yearly report and before/after tables.

    The monthly table is written first and the later tables read it back, so
    the feeds are scanned once and each table's lineage is cut at the write.
    Returns the paths of the written tables.
    """
    paths = {k: os.path.join(out_dir, k) for k in ("monthly_participation", "yearly_report", "before_after")}
    _monthly(resales, agents).write.mode("overwrite").parquet(paths["monthly_participation"])
    monthly = spark.read.parquet(paths["monthly_participation"])
    M.report(M.yearly(monthly), rates).write.mode("overwrite").parquet(paths["yearly_report"])
    rep = spark.read.parquet(paths["yearly_report"])
    M.before_after(rep, event_year).write.mode("overwrite").parquet(paths["before_after"])
    return paths


def market_impact_report(spark: SparkSession, root: str) -> DataFrame:
    """Yearly participation, self-service and commission report from the raw feeds."""
    paths = run_market_impact(spark, *_feeds(spark, root), run_dir(spark, "market_impact_report"))
    return spark.read.parquet(paths["yearly_report"])


def market_before_after(spark: SparkSession, root: str) -> DataFrame:
    """Average yearly figures before and from the portal's launch year."""
    paths = run_market_impact(spark, *_feeds(spark, root), run_dir(spark, "market_before_after"))
    return spark.read.parquet(paths["before_after"])


def participation_by_town(spark: SparkSession, root: str) -> DataFrame:
    """Monthly agent participation for every town."""
    resales, agents = _feeds(spark, root)
    txn = M.monthly_transactions(resales, by=["town"])
    eng = M.monthly_engagements(M.flat_resale_records(agents), by=["town"])
    return M.participation(txn, eng, by=["town"]).select(
        "town", "month", "total_resales", "agent_engagements", "active_agents",
        "side_representation_rate_capped", "engagements_per_agent")


def _named_records(agents: DataFrame) -> DataFrame:
    return (M.flat_resale_records(agents)
            .where(F.col("month").isNotNull() & F.col("salesperson_reg_num").isNotNull()))


def top_agents_by_year(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k agents with most resale engagements per year, ties by registration."""
    rec = _named_records(read_table(spark, root, "agent_records"))
    counts = rec.groupBy(F.year("month").alias("year"), "salesperson_reg_num").agg(
        F.count(F.lit(1)).alias("engagements"))
    w = Window.partitionBy("year").orderBy(F.desc("engagements"), F.asc("salesperson_reg_num"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("year", F.col("rank").cast("int"), "salesperson_reg_num", "engagements")


def market_concentration(spark: SparkSession, root: str) -> DataFrame:
    """How concentrated agent business is per town and year.

    Per (town, year) of named flat-resale engagements: engagements, active
    agents, the busiest agent's share and the Herfindahl index (the sum of
    squared agent shares; 1 means one agent took every engagement). The index
    is sum(c^2) / (sum c)^2 over per-agent counts c, so it is one aggregation
    over those counts with no join or window, whatever the town's size.
    """
    rec = _named_records(read_table(spark, root, "agent_records"))
    per_agent = rec.groupBy("town", F.year("month").cast("int").alias("year"), "salesperson_reg_num").agg(
        F.count(F.lit(1)).alias("_c"))
    g = per_agent.groupBy("town", "year").agg(
        F.sum("_c").alias("engagements"), F.count(F.lit(1)).alias("active_agents"),
        F.max("_c").alias("_top"), F.sum(F.col("_c") * F.col("_c")).alias("_sq"))
    total = F.col("engagements").cast("double")
    return g.select("town", "year", F.col("engagements").cast("long"), F.col("active_agents").cast("long"),
                    (F.col("_top") / total).alias("top_agent_share"),
                    (F.col("_sq").cast("double") / (total * total)).alias("hhi"))


def agent_yearly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per agent and year: engagements, active months, span and sides taken."""
    rec = _named_records(read_table(spark, root, "agent_records"))
    return rec.groupBy(F.year("month").cast("int").alias("year"), "salesperson_reg_num").agg(
        F.count(F.lit(1)).alias("engagements"),
        F.count_distinct("month").alias("active_months"),
        F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.count(F.when(F.col("represented") == "BUYER", 1)).alias("buyer_side"),
        F.count(F.when(F.col("represented") == "SELLER", 1)).alias("seller_side"))


def agent_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many agents of each starting year stay active, and how much business they keep."""
    resales, agents = _feeds(spark, root)
    return M.cohort_retention(M.flat_resale_records(agents), resales.select(parse_year_month("month").alias("month")))


def portal_effect_by_town(spark: SparkSession, root: str) -> DataFrame:
    """How the portal's launch shifted each town's agent participation, beyond the trend it already had."""
    return M.event_effect(participation_by_town(spark, root), "side_representation_rate_capped", ["town"])


def participation_shifts(spark: SparkSession, root: str) -> DataFrame:
    """When each town's agent participation changed course, wherever in its history that was."""
    return trend_segments(participation_by_town(spark, root), "side_representation_rate_capped", ["town"])


def agent_survival(spark: SparkSession, root: str) -> DataFrame:
    """How long agents stay in business, by whether they entered before or after the portal's launch."""
    resales, agents = _feeds(spark, root)
    return M.agent_survival(M.flat_resale_records(agents), resales.select(parse_year_month("month").alias("month")))


def resale_price_by_lease_band(spark: SparkSession, root: str, band_years: int = R.BAND_YEARS) -> DataFrame:
    """Yearly resales and median prices per town and band of remaining lease."""
    return R.price_by_lease_band(read_table(spark, root, "resale_flats"), band_years)


def resale_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Monthly price index that doesn't move with the mix of flats sold."""
    return R.price_index(read_table(spark, root, "resale_flats"))


def repeat_sales_index(spark: SparkSession, root: str) -> DataFrame:
    """Monthly price index from successive sales of alike flats in the same development."""
    return R.repeat_sales_index(read_table(spark, root, "resale_flats"))


def run_resale_ingest(spark: SparkSession, csv_path: str, out_dir: str) -> dict[str, str]:
    """Load headed CSV files of resales: write typed rows, and apart those without a readable month, as given.

    Returns the paths of the resale and quarantine tables.
    """
    paths = {k: os.path.join(out_dir, k) for k in ("resales", "quarantine")}
    text = read_csv_text(spark, csv_path).select(*RESALE_FLATS.fieldNames())
    readable = parse_year_month(strip_ws("month")).isNotNull()
    text.where(~readable).write.parquet(paths["quarantine"])
    R.typed_resales(text.where(readable)).write.parquet(paths["resales"])
    return paths


def resale_monthly_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Monthly resale counts and prices per town and flat type."""
    return M.monthly_transactions(read_table(spark, root, "resale_flats"), by=["town", "flat_type"])


def resale_price_histogram(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    """Thirty equal-width bins of resale prices, empty bins kept."""
    return histogram(read_table(spark, root, "resale_flats"), "resale_price", bins)


def resale_price_summary(spark: SparkSession, root: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of prices per flat type."""
    return describe(read_table(spark, root, "resale_flats"), "resale_price", by=["flat_type"])


def resale_price_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact price percentiles per town and year."""
    df = read_table(spark, root, "resale_flats").withColumn(
        "year", F.year(parse_year_month("month")).cast("int"))
    probs = [0.1, 0.25, 0.5, 0.75, 0.9]
    q = exact_quantiles(df, ["town", "year"], "resale_price", probs,
                        ["p10", "p25", "p50", "p75", "p90"], count_name="n")
    return q.select("town", "year", F.col("n").cast("long"), "p10", "p25", "p50", "p75", "p90")


def median_price_change(spark: SparkSession, root: str) -> DataFrame:
    """Month-on-month relative change of each town's median price."""
    monthly = M.monthly_transactions(read_table(spark, root, "resale_flats"), by=["town"])
    w = Window.partitionBy("town").orderBy("month")
    prev = F.lag("median_price").over(w)
    out = monthly.select("town", "month", "median_price", prev.alias("previous_median"))
    floor_one = F.when(F.col("previous_median") < 1.0, F.lit(1.0)).otherwise(F.col("previous_median"))
    return out.withColumn("change", (F.col("median_price") - F.col("previous_median")) / floor_one)


def approx_monthly_median_price(spark: SparkSession, root: str) -> DataFrame:
    """Approximate monthly median price from a bounded-memory quantile sketch.

    The sketch gives the lower middle price; the one of the negated prices
    gives the upper. Their mean is the median of even and odd counts alike.
    """
    lower = F.percentile_approx("resale_price", 0.5, 20000)
    upper = -F.percentile_approx(-F.col("resale_price"), 0.5, 20000)
    df = read_table(spark, root, "resale_flats").withColumn("month", parse_year_month("month"))
    return (df.where(F.col("resale_price").isNotNull()).groupBy("month").agg(
        F.count(F.lit(1)).alias("n"),
        ((lower + upper) / 2).alias("approx_median_price")))


def approx_price_quantiles_by_town(spark: SparkSession, root: str) -> DataFrame:
    """Approximate price deciles per town and year from quantile sketches."""
    df = read_table(spark, root, "resale_flats").withColumn(
        "year", F.year(parse_year_month("month")).cast("int"))
    probs = [i / 10 for i in range(1, 10)]
    g = df.where(F.col("resale_price").isNotNull()).groupBy("town", "year").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("resale_price", probs, 10000).alias("_d"))
    return g.select("town", "year", "n", *[F.col("_d")[i].cast("double").alias(f"d{i + 1}") for i in range(9)])


def approx_active_agents(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct active agents per month from HyperLogLog sketches."""
    rec = M.flat_resale_records(read_table(spark, root, "agent_records")).where(F.col("month").isNotNull())
    return rec.groupBy("month").agg(
        F.count(F.lit(1)).alias("agent_engagements"),
        F.approx_count_distinct("salesperson_reg_num", 0.01).cast("double").alias("active_agents_estimate"))


def market_activity_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Resales, price quantiles and distinct agents per month, quarter and year, merged from stored monthly sketches."""
    resales, agents = _feeds(spark, root)
    out = os.path.join(run_dir(spark, "market_activity_by_period"), "monthly_sketches")
    S.monthly_sketches(resales.withColumn("month", parse_year_month("month")), M.flat_resale_records(agents)).write.parquet(out)
    return S.by_period(spark.read.parquet(out))


def repeated_agent_records(spark: SparkSession, root: str) -> DataFrame:
    """Agent records present more than once, with their number of copies."""
    agents = read_table(spark, root, "agent_records")
    return count_copies(agents, AGENT_COLUMNS).where(F.col("copies") > 1)


def agent_record_quality_report(resales: DataFrame, agents: DataFrame) -> DataFrame:
    """One-row validation report on the agent-record feed."""
    strict = (F.upper("property_type") == "HDB") & (F.upper("transaction_type") == "RESALE")
    loose = ((F.upper(strip_ws("property_type")) == "HDB") & (F.upper(strip_ws("transaction_type")) == "RESALE"))
    months = M.monthly_transactions(resales).select("month", F.lit(True).alias("_in_span"))
    rec = agents.withColumn("_strict", F.coalesce(strict, F.lit(False))).withColumn(
        "_loose", F.coalesce(loose, F.lit(False))).withColumn(
        "_month", F.when(F.col("_strict"), parse_month_abbrev("transaction_date")))
    # The months of the resale feed are a small table (one row per month).
    rec = rec.join(F.broadcast(months), rec["_month"] == months["month"], "left")
    flat = F.col("_strict")
    totals = rec.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(flat, 1)).alias("flat_resale_rows"),
        F.count(F.when(~flat & F.col("_loose"), 1)).alias("loose_match_rows"),
        F.count(F.when(flat & F.col("salesperson_reg_num").isNull(), 1)).alias("null_reg_rows"),
        F.count(F.when(flat & F.col("_month").isNull(), 1)).alias("bad_date_rows"),
        F.count(F.when(flat & F.col("_in_span").isNull(), 1)).alias("out_of_span_rows"))
    distinct_rows = count_copies(agents, AGENT_COLUMNS).agg(F.count(F.lit(1)).alias("_distinct"))
    key = "_k"
    out = totals.withColumn(key, F.lit(0)).join(
        F.broadcast(distinct_rows.withColumn(key, F.lit(0))), key).drop(key)
    return out.select("total_rows", (F.col("total_rows") - F.col("_distinct")).alias("repeat_rows"),
                      "flat_resale_rows", "loose_match_rows", "null_reg_rows", "bad_date_rows",
                      "out_of_span_rows")


def run_agent_record_quality(spark: SparkSession, resales: DataFrame, agents: DataFrame, out_dir: str) -> str:
    """Write the validation report; fail when the feed has no flat-resale rows."""
    path = os.path.join(out_dir, "agent_record_quality")
    agent_record_quality_report(resales, agents).write.mode("overwrite").parquet(path)
    flat = spark.read.parquet(path).select("flat_resale_rows").first()[0]
    if not flat:
        raise ValueError("the agent-record feed has no flat-resale rows")
    return path


def agent_record_quality(spark: SparkSession, root: str) -> DataFrame:
    """Validation report on the raw agent-record feed."""
    path = run_agent_record_quality(spark, *_feeds(spark, root), run_dir(spark, "agent_record_quality"))
    return spark.read.parquet(path)
