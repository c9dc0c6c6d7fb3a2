"""Market-participation operators: how much of the resale market agents serve.

Inputs are a resale transaction table and an agent-record table that share
only the month (and, per town, the town). Both are reduced to monthly
aggregates before they meet, so the join is between small tables whatever
the feed sizes.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanlens.functions.numbers import clip, round_half_even, safe_ratio
from urbanlens.functions.periods import parse_month_abbrev, parse_year_month
from urbanlens.operators.stats import attach_row, exact_quantiles, join_null_safe, quantile_aggs, ranked_value_counts, finish_quantiles
from urbanlens.session import checkpointed

SIDES = 2
DEFAULT_RATES = (0.01, 0.02)
EVENT_YEAR = 2018
PRE_LABEL = "Pre-Portal (2017)"
POST_LABEL = "Post-Portal (2018+)"
ROLLED = ["total_resales", "agent_engagements", "active_agents",
          "side_representation_rate_capped", "engagements_per_agent"]


def flat_resale_records(agents: DataFrame) -> DataFrame:
    """Agent records of flat resales, each with the month it reports.

    property_type and transaction_type are upper-cased but not trimmed, so
    ' HDB' and 'resale ' do not match. An unreadable transaction_date gives a
    null month; such rows are kept.
    """
    keep = ((F.upper("property_type") == "HDB") & (F.upper("transaction_type") == "RESALE"))
    return agents.where(keep).withColumn("month", parse_month_abbrev("transaction_date"))


def price_summary(resales: DataFrame, keys: Sequence[str], price: str = "resale_price") -> DataFrame:
    """Per key: total_resales (all rows), exact median_price and mean_price.

    Rows collapse first to (key, price, count) with map-side combining; the
    median then comes from running counts over the distinct prices, so the
    cost of a hot key is its number of distinct prices, not its rows.
    """
    counts = resales.groupBy(*keys, price).agg(F.count(F.lit(1)).alias("_c"))
    return summary_from_counts(counts, keys, price, "_c")


def summary_from_counts(counts: DataFrame, keys: Sequence[str], price: str = "resale_price",
                        count: str = "_c") -> DataFrame:
    """price_summary from (key, price, count) rows; null prices count as resales.

    Rows of the same (key, price) may repeat (partial counts from several
    batches); they are summed first.
    """
    keys = list(keys)
    counts = checkpointed(counts.groupBy(*keys, price).agg(F.sum(count).alias("_c")))
    totals = counts.groupBy(*keys).agg(F.sum("_c").alias("total_resales"))
    ranked = ranked_value_counts(counts.where(F.col(price).isNotNull()), keys, price)
    stats = ranked.groupBy(*keys).agg(
        *quantile_aggs(price, [0.5], ["median_price"]),
        (F.sum(F.col(price) * F.col("_c")) / F.sum("_c")).alias("mean_price"))
    stats = finish_quantiles(stats, [0.5], ["median_price"]).drop("_n")
    return (join_null_safe(totals, stats, keys, "left")
            .select(*keys, F.col("total_resales").cast("long").alias("total_resales"),
                    "median_price", "mean_price"))


def monthly_transactions(resales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Resale count, median and mean price per month (and optional keys)."""
    df = resales.withColumn("month", parse_year_month("month"))
    return price_summary(df, [*by, "month"])


def engagements_from_counts(counts: DataFrame, by: Sequence[str] = (), count: str = "_c") -> DataFrame:
    """monthly_engagements from (by..., month, salesperson_reg_num, count) rows."""
    per_agent = counts.groupBy(*by, "month", "salesperson_reg_num").agg(F.sum(count).alias("_c"))
    return per_agent.groupBy(*by, "month").agg(
        F.sum("_c").cast("long").alias("agent_engagements"),
        F.count("salesperson_reg_num").cast("long").alias("active_agents"))


def monthly_engagements(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """agent_engagements (rows) and active_agents (distinct registrations) per month."""
    return (records.where(F.col("month").isNotNull())
            .groupBy(*by, "month")
            .agg(F.count(F.lit(1)).alias("agent_engagements"),
                 F.count_distinct("salesperson_reg_num").alias("active_agents")))


def participation(txn: DataFrame, eng: DataFrame, by: Sequence[str] = (), sides: int = SIDES) -> DataFrame:
    """Relate engagements E, resales T and agents A per month of ``txn``.

    Months found only in ``eng`` drop out; months without engagements get
    zero. engagements_per_agent is null when A is 0.
    """
    keys = [*by, "month"]
    m = txn.join(eng, keys, "left")
    e = F.coalesce(F.col("agent_engagements"), F.lit(0)).cast("long")
    a = F.coalesce(F.col("active_agents"), F.lit(0)).cast("long")
    m = m.select(*keys, "total_resales", "median_price", "mean_price",
                 e.alias("agent_engagements"), a.alias("active_agents"))
    t = F.col("total_resales").cast("double")
    rate = safe_ratio(F.col("agent_engagements"), t * sides)
    return m.select(
        "*",
        safe_ratio(F.col("agent_engagements"), t).alias("engagements_per_resale"),
        rate.alias("side_representation_rate"),
        clip(rate, hi=1.0).alias("side_representation_rate_capped"),
        safe_ratio(F.col("agent_engagements"), F.col("active_agents")).alias("engagements_per_agent"))


def smooth(monthly: DataFrame, cols: Sequence[str] = ROLLED, rows: int = 3,
           by: Sequence[str] = ()) -> DataFrame:
    """Add X_roll3: mean of the non-null X in this row and the rows before it.

    Rows, not calendar months, count. The window runs over monthly aggregates,
    a handful of rows per key.
    """
    w = (Window.partitionBy(*by).orderBy("month") if by else Window.orderBy("month"))
    w = w.rowsBetween(-(rows - 1), Window.currentRow)
    return monthly.select(*by, "month", *cols,
                          *[F.avg(c).over(w).alias(f"{c}_roll{rows}") for c in cols])


def yearly(monthly: DataFrame, sides: int = SIDES) -> DataFrame:
    """Roll monthly participation up to calendar years.

    Sums T and E, averages the monthly A and takes the median of the monthly
    medians, then recomputes the rates from those yearly values.
    """
    m = monthly.withColumn("year", F.year("month"))
    sums = m.groupBy("year").agg(
        F.sum("total_resales").alias("total_resales"),
        F.sum("agent_engagements").alias("agent_engagements"),
        F.avg("active_agents").alias("active_agents"))
    # At most twelve monthly medians per year.
    med = exact_quantiles(m, ["year"], "median_price", [0.5], ["median_price"], split=False)
    y = sums.join(med, "year", "left")
    rate = safe_ratio(F.col("agent_engagements"), F.col("total_resales").cast("double") * sides)
    return y.select(
        F.col("year").cast("int").alias("year"), "total_resales", "agent_engagements",
        "active_agents", "median_price",
        rate.alias("side_representation_rate"),
        clip(rate, hi=1.0).alias("side_representation_rate_capped"),
        safe_ratio(F.col("agent_engagements"), F.col("active_agents")).alias("engagements_per_agent"))


def self_service(year_rows: DataFrame, sides: int = SIDES) -> DataFrame:
    """Estimated agent-assisted and self-service resales per year."""
    assisted = clip(F.col("agent_engagements") / float(sides), lo=0.0)
    return year_rows.withColumn("est_agent_assisted_txn", assisted).withColumn(
        "est_diy_txn", clip(F.col("total_resales") - F.col("est_agent_assisted_txn"), lo=0.0))


def commission_column(rate: float) -> str:
    """Column name for a commission rate: the whole part of its percentage, taken from its decimal digits."""
    return f"est_commission_foregone_{int(Decimal(str(rate)).scaleb(2))}pct_SGD"


def foregone_commission(year_rows: DataFrame, rates: Sequence[float] = DEFAULT_RATES) -> DataFrame:
    """Add est_diy_txn x median_price x rate for each commission rate.

    Rates whose column names would collide (0.01 and 0.015) are rejected.
    """
    names = [commission_column(r) for r in rates]
    if len(set(names)) != len(names):
        raise ValueError(f"commission rates {list(rates)} give colliding column names")
    return year_rows.withColumns(
        {n: F.col("est_diy_txn") * F.col("median_price") * F.lit(float(r)) for n, r in zip(names, rates)})


def _whole(c: str) -> Column:
    return round_half_even(c).cast("long")


def report(year_rows: DataFrame, rates: Sequence[float] = DEFAULT_RATES) -> DataFrame:
    """The yearly report: renamed columns, rounded half to even for reading."""
    y = foregone_commission(self_service(year_rows), rates)
    return y.select(
        "year", "total_resales",
        F.col("agent_engagements").alias("agent_engagements_records"),
        round_half_even(F.col("side_representation_rate_capped") * 100.0, 1).alias("side_representation_rate_pct"),
        _whole("active_agents").alias("avg_monthly_active_agents"),
        round_half_even("engagements_per_agent", 2).alias("engagements_per_agent"),
        _whole("median_price").alias("median_resale_price_SGD"),
        _whole("est_agent_assisted_txn").alias("est_agent_assisted_txn"),
        _whole("est_diy_txn").alias("est_diy_txn"),
        *[_whole(commission_column(r)).alias(commission_column(r)) for r in rates])


def cohort_retention(records: DataFrame, months: DataFrame) -> DataFrame:
    """Activity of agents per calendar year, by the year of their first record.

    ``records`` holds (month, salesperson_reg_num); only rows whose month is in
    ``months`` count. Every cohort has a row for each year up to the last one, also
    those in which none of its agents was active. Rows are reduced to one per
    agent and year first, so each agent's first year is found among a few rows.
    """
    rows = records.where("salesperson_reg_num is not null").join(F.broadcast(months.select("month").distinct()), "month")
    active = rows.groupBy("salesperson_reg_num", F.year("month").alias("year")).agg(F.count(F.lit(1)).alias("_c"))
    first = F.min("year").over(Window.partitionBy("salesperson_reg_num"))
    found = checkpointed(active.withColumn("cohort_year", first).groupBy("cohort_year", "year").agg(
        F.count(F.lit(1)).alias("active_agents"), F.sum("_c").alias("engagements")))
    cohorts = found.where("year = cohort_year").select("cohort_year", F.col("active_agents").alias("cohort_agents"))
    grid = attach_row(cohorts, found.agg(F.max("year").alias("_last"))).select(
        "cohort_year", "cohort_agents", F.explode(F.sequence("cohort_year", "_last")).alias("year"))
    out = grid.join(found, ["cohort_year", "year"], "left").fillna(0, ["active_agents", "engagements"])
    return out.select("cohort_year", "year", "cohort_agents", "active_agents",
                      (F.col("active_agents") / F.col("cohort_agents")).alias("retention"), "engagements",
                      safe_ratio("engagements", "active_agents").alias("engagements_per_active_agent"))


def agent_survival(records: DataFrame, months: DataFrame, event_year: int = EVENT_YEAR, silence: int = 12) -> DataFrame:
    """The share of agents still in business, by months since their first record (Kaplan-Meier).

    ``records`` holds (month, salesperson_reg_num); only rows whose month is in ``months`` count. An agent
    without a record in the last ``silence`` months has left at their last record. Others are watched
    up to the start of these months; agents who began within them say nothing yet. Agents whose
    first record lies in the first ``silence`` months may have begun earlier and form the group 'established'.
    """
    rows = records.where("salesperson_reg_num is not null").join(F.broadcast(months.select("month").distinct()), "month")
    spans = checkpointed(rows.groupBy("salesperson_reg_num").agg(F.min("month").alias("start"), F.max("month").alias("end")))
    spans = attach_row(spans, spans.agg(F.min("start").alias("_first"), F.add_months(F.max("end"), -silence).alias("_last")))
    apart = lambda a, b: F.months_between(b, a).cast("int")
    group = (F.when(apart("_first", "start") < silence, "established")
             .when(F.year("start") < event_year, "before portal").otherwise("after portal"))
    left = F.col("end") <= F.col("_last")
    counts = (spans.where("start <= _last")
              .groupBy(group.alias("entry_group"), apart("start", F.least("end", "_last")).alias("months_since_start"))
              .agg(F.count(F.lit(1)).alias("_n"), F.count_if(left).alias("exits")))
    grid = (counts.groupBy("entry_group").agg(F.max("months_since_start").alias("_to"))
            .select("entry_group", F.explode(F.sequence(F.lit(0), "_to")).alias("months_since_start")))
    later = Window.partitionBy("entry_group").orderBy(F.desc("months_since_start"))
    earlier = Window.partitionBy("entry_group").orderBy("months_since_start")
    return (grid.join(counts, ["entry_group", "months_since_start"], "left").fillna(0, ["_n", "exits"])
            .withColumn("at_risk", F.sum("_n").over(later))
            .select("entry_group", "months_since_start", "at_risk", "exits",
                    F.product(1 - F.col("exits") / F.col("at_risk")).over(earlier).alias("survival")))


def event_effect(monthly: DataFrame, value: str, by: Sequence[str], event_year: int = EVENT_YEAR) -> DataFrame:
    """How ``value`` shifted at the start of the event year, against the trend that each group had.

    One least-squares line per group runs over the months before the event and
    one over those from it on. A side with fewer than two months has no line, so
    its trend and both changes are null.
    """
    x = ((F.year("month") - event_year) * 12 + F.month("month") - 1).cast("double")
    rows = monthly.where("month is not null").withColumn("_x", x)
    aggs = []
    for side, own in (("before", F.col("_x") < 0), ("after", F.col("_x") >= 0)):
        line = F.when(own, F.col("_x"))
        aggs += [F.count(line).alias(f"months_{side}"), F.regr_slope(value, line).alias(f"trend_{side}"),
                 F.regr_intercept(value, line).alias(f"_at_{side}")]
    return rows.groupBy(*by).agg(*aggs).select(
        *by, "months_before", "months_after", "trend_before", "trend_after",
        (F.col("_at_after") - F.col("_at_before")).alias("level_change"),
        (F.col("trend_after") - F.col("trend_before")).alias("trend_change"))


def before_after(rep: DataFrame, event_year: int = EVENT_YEAR,
                 pre_label: str = PRE_LABEL, post_label: str = POST_LABEL) -> DataFrame:
    """Average rounded yearly figures before and from the event year, with every commission rate of the report."""
    commissions = [c for c in rep.columns if c.startswith("est_commission_foregone_")]
    period = F.when(F.col("year") < event_year, pre_label).otherwise(post_label)
    return rep.withColumn("period", period).groupBy("period").agg(
        F.count("year").alias("years"),
        F.avg("total_resales").alias("avg_resales"),
        F.avg("agent_engagements_records").alias("avg_agent_engagements"),
        F.avg("side_representation_rate_pct").alias("avg_side_rep_rate_pct"),
        F.avg("avg_monthly_active_agents").alias("avg_active_agents"),
        F.avg("engagements_per_agent").alias("avg_engagements_per_agent"),
        F.avg("est_diy_txn").alias("avg_est_DIY_txn"),
        *[F.avg(c).alias(c.replace("est_commission", "avg_comm").removesuffix("_SGD")) for c in commissions])
