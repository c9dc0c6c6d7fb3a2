"""Monthly sketches of the market that merge into any longer period.

Distinct agents and price quantiles don't add up over months: a year's active
agents are fewer than the sum of its months'. Sketches do merge, so the feeds
are read once, each month is kept as a few kilobytes, and quarters and years
come from those alone, however many records a month has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRICE_DETAIL = 800
AGENT_DETAIL = 14
PERIODS = ("month", "quarter", "year")
QUANTILES = (0.1, 0.5, 0.9)


def monthly_sketches(resales: DataFrame, records: DataFrame) -> DataFrame:
    """One row per month of either table: counts, a sketch of resale prices and one of agents.

    ``resales`` has ``month`` and ``resale_price``; ``records`` has ``month`` and ``salesperson_reg_num``.
    Rows without a month are left out, and null prices and agents are counted but not sketched.
    """
    sold = resales.where("month is not null").groupBy("month").agg(
        F.count("*").alias("resales"), F.kll_sketch_agg_double(F.col("resale_price").cast("double"), PRICE_DETAIL).alias("prices"))
    handled = records.where("month is not null").groupBy("month").agg(
        F.count("*").alias("agent_engagements"), F.hll_sketch_agg("salesperson_reg_num", AGENT_DETAIL).alias("agents"))
    return sold.join(handled, "month", "full")


def by_period(sketches: DataFrame, periods: Sequence[str] = PERIODS) -> DataFrame:
    """Counts, price quantiles and distinct agents per period, merged from monthly sketches.

    ``period`` names the length and ``period_start`` is its first day. Ranks of the
    quantiles are off by about 0.4 % of the sales, numbers of agents by about 1 %. A
    period without sales has no prices, one without records no agents.
    """
    starts = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("month", p).alias("period_start")) for p in periods])
    merged = sketches.select("*", F.inline(starts)).groupBy("period", "period_start").agg(
        F.coalesce(F.sum("resales"), F.lit(0)).alias("resales"),
        F.coalesce(F.sum("agent_engagements"), F.lit(0)).alias("agent_engagements"),
        F.kll_merge_agg_double("prices").alias("prices"), F.hll_union_agg("agents").alias("agents"))
    priced = F.kll_sketch_get_n_double("prices") > 0
    quantiles = [F.when(priced, F.kll_sketch_get_quantile_double("prices", F.lit(q))).alias(f"price_p{round(100 * q)}") for q in QUANTILES]
    return merged.select("period", "period_start", "resales", *quantiles, "agent_engagements",
                         F.coalesce(F.hll_sketch_estimate("agents"), F.lit(0)).alias("active_agents"))
