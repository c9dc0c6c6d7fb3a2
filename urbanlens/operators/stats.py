"""Grouped statistics that stay exact at any group size.

Exact quantiles are computed from value counts: rows are first collapsed to
(group, value, count) with map-side partial aggregation, then running counts
over the sorted distinct values locate the order statistics. No task ever
holds a group's raw values.

The running counts can be split so that no task sorts a whole group either:
each distinct value falls into an order-preserving bucket computed from the
value alone (its binary exponent and leading fraction bits), bucket totals
per group give each bucket its offset, and the running count inside a bucket
is a window over (group, bucket). A month or town holding a third of all rows
is thus spread over many tasks. Inputs bounded by construction (bootstrap
draws, monthly medians) use one window per group, which needs fewer stages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanlens.session import checkpointed


def value_counts(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """(by..., value, _c) with the number of rows holding each non-null value."""
    return (df.where(F.col(value).isNotNull())
            .groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c")))


# Leading fraction bits per binary exponent in the value bucket, and the
# exponent below which values share the bucket of zero.
FRACTION_STEPS = 64
_MIN_EXPONENT = -1000
_OFFSET = 1100
_TOP = (_OFFSET + 1100) * FRACTION_STEPS
_INF = float("inf")


def value_bucket(value: Column, steps: int = FRACTION_STEPS) -> Column:
    """An int bucket of a double that never decreases as the value grows.

    For |v| in [2^e, 2^(e+1)) the magnitude key is e * steps plus the first
    log2(steps) fraction bits; dividing by a power of two and flooring are
    exact, so an exponent estimate off by one still gives the same key.
    Negative values mirror the key; values with |v| < 2^-1000 (and zero)
    share bucket 0; infinities and NaN take the outermost buckets.
    """
    a = F.abs(value)
    e = F.floor(F.log2(a))
    frac = a / F.pow(F.lit(2.0), e) - F.lit(1.0)
    mag = ((e + F.lit(_OFFSET)) * F.lit(steps) + F.floor(frac * F.lit(float(steps))) + F.lit(1)).cast("int")
    signed = F.when(value > 0, mag).otherwise(-mag)
    return (F.when(F.isnan(value), F.lit(_TOP + 1))
            .when(value == F.lit(_INF), F.lit(_TOP))
            .when(value == F.lit(-_INF), F.lit(-_TOP))
            .when(a < F.lit(2.0 ** _MIN_EXPONENT), F.lit(0))
            .otherwise(signed))


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where null keys match each other, as grouping does; the keys of ``left`` stay."""
    renamed = right.select(*[F.col(k).alias(f"_r{i}") for i, k in enumerate(keys)],
                           *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_r{i}"]) for i, k in enumerate(keys)]
    return left.join(renamed, cond, how).drop(*[f"_r{i}" for i in range(len(keys))])


def ranked_value_counts(counts: DataFrame, by: Sequence[str], value: str, split: bool = True) -> DataFrame:
    """Add each distinct value's 0-based rank range [_lo, _hi) and the group size _n.

    ``counts`` holds one row per (by..., value) with its count _c. With
    ``split`` the running counts are spread over value buckets; without it
    each group is one window.
    """
    by = list(by)
    if not split:
        w = Window.partitionBy(*by).orderBy(value) if by else Window.orderBy(value)
        return (counts
                .withColumn("_hi", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
                .withColumn("_n", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding,
                                                                 Window.unboundedFollowing)))
                .withColumn("_lo", F.col("_hi") - F.col("_c")))
    placed = counts.withColumn("_b", value_bucket(F.col(value).cast("double")))
    seg = placed.groupBy(*by, "_b").agg(F.sum("_c").alias("_seg"))
    # A few hundred buckets per group at most, so ordering them per group is cheap.
    w = Window.partitionBy(*by).orderBy("_b") if by else Window.orderBy("_b")
    seg = seg.select(
        *by, "_b",
        (F.sum("_seg").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("_seg")).alias("_off"),
        F.sum("_seg").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_n"))
    joined = join_null_safe(placed, seg, [*by, "_b"])
    inside = Window.partitionBy(*by, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding,
                                                                      Window.currentRow)
    return (joined.withColumn("_hi", F.col("_off") + F.sum("_c").over(inside))
            .withColumn("_lo", F.col("_hi") - F.col("_c"))
            .drop("_b", "_off"))


def _at_rank(value: str, k: Column) -> Column:
    return F.max(F.when((F.col("_lo") <= k) & (k < F.col("_hi")), F.col(value)))


def quantile_aggs(value: str, probs: Sequence[float], names: Sequence[str]) -> list[Column]:
    """Aggregates over ranked value counts giving the two order statistics that
    bracket each quantile position q(n - 1)."""
    aggs: list[Column] = [F.max("_n").alias("_n")]
    for q, name in zip(probs, names):
        pos = (F.col("_n") - 1) * F.lit(float(q))
        aggs.append(_at_rank(value, F.floor(pos)).alias(f"_{name}_a"))
        aggs.append(_at_rank(value, F.ceil(pos)).alias(f"_{name}_b"))
    return aggs


def finish_quantiles(df: DataFrame, probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Interpolate linearly between the bracketing order statistics."""
    cols = []
    for q, name in zip(probs, names):
        pos = (F.col("_n") - 1) * F.lit(float(q))
        a, b = F.col(f"_{name}_a"), F.col(f"_{name}_b")
        cols.append((a + (pos - F.floor(pos)) * (b - a)).alias(name))
    keep = [c for c in df.columns if not (c.startswith("_") and c.endswith(("_a", "_b")))]
    return df.select(*keep, *cols)


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str,
                    probs: Sequence[float], names: Sequence[str],
                    count_name: str | None = None, split: bool = True) -> DataFrame:
    """Exact quantiles by linear interpolation at position q(n - 1) per group.

    One row per group with at least one non-null value. With ``count_name``
    the number of non-null values is returned under that name.
    """
    counts = value_counts(df, by, value)
    ranked = ranked_value_counts(checkpointed(counts) if split else counts, by, value, split)
    grouped = ranked.groupBy(*by).agg(*quantile_aggs(value, probs, names))
    out = finish_quantiles(grouped, probs, names)
    if count_name:
        out = out.withColumnRenamed("_n", count_name)
    else:
        out = out.drop("_n")
    return out


def median(df: DataFrame, by: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Exact interpolated median per group (mean of the two middle values)."""
    return exact_quantiles(df, by, value, [0.5], [name])


def describe(df: DataFrame, value: str, by: Sequence[str] = (), split: bool = True) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of the non-null values.

    Without groups there is always one row; with no values the count is 0 and
    the other figures are null. All of them come from the counts of distinct values, so ``df`` is read once.
    ``split`` is passed to the quantiles.
    """
    by = list(by)
    counts = checkpointed(df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c")))
    known = counts.where(F.col(value).isNotNull())
    v, c = F.col(value), F.when(F.col(value).isNotNull(), F.col("_c"))
    moments = counts.groupBy(*by).agg(F.coalesce(F.sum(c), F.lit(0)).alias("count"), (F.sum(v * c) / F.sum(c)).alias("mean"),
                                      F.min(v).alias("min"), F.max(v).alias("max"))
    # deviations are summed around the mean, as sums of squares would lose digits
    mean = moments.select(*by, F.col("mean").alias("_mean"))
    around = join_null_safe(known, mean, by) if by else attach_row(known, mean)
    spread = around.groupBy(*by).agg(F.sqrt(F.sum(F.col("_c") * (v - F.col("_mean")) ** 2) / F.nullif(F.sum("_c") - 1, F.lit(0))).alias("std"))
    ranked = ranked_value_counts(known, by, value, split)
    names, probs = ["p25", "p50", "p75"], [0.25, 0.5, 0.75]
    qs = finish_quantiles(ranked.groupBy(*by).agg(*quantile_aggs(value, probs, names)), probs, names).drop("_n")
    qs = join_null_safe(qs, spread, by) if by else attach_row(qs, spread)
    if by:
        out = join_null_safe(moments, qs, by, "left")
    else:
        # Both sides hold at most one row.
        key = "_attach_key"
        out = (moments.withColumn(key, F.lit(0))
               .join(F.broadcast(qs.withColumn(key, F.lit(0))), key, "left").drop(key))
    return out.select(*by, F.col("count").cast("long").alias("count"), "mean",
                      F.when(F.col("count") >= 2, F.col("std")).alias("std"),
                      "min", "p25", "p50", "p75", "max")


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a single-row aggregate to every row of ``df``.

    The right side is the result of a global aggregate, so it has at most one
    row and is broadcast; an empty right side gives no rows.
    """
    key = "_attach_key"
    right = one_row.withColumn(key, F.lit(0))
    return df.withColumn(key, F.lit(0)).join(F.broadcast(right), key).drop(key)


def _bin_start(k: Column) -> Column:
    return F.col("lo") + (k - 1) * F.col("w")


def histogram(df: DataFrame, value: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of the non-null values from their min to max.

    One row per bin 1..bins, empty bins kept: bin_start = lo + (b - 1) w,
    bin_end = lo + b w, counting bin_start <= v < bin_end, the last bin also
    holding the maximum. When min equals max the range is widened by 0.5 on
    each side. No values give no rows.
    """
    values = df.select(F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    bounds = values.agg(F.min("v").alias("mn"), F.max("v").alias("mx"))
    bounds = bounds.where(F.col("mn").isNotNull()).select(
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"))
    bounds = bounds.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    guess = F.floor((F.col("v") - F.col("lo")) / F.col("w")).cast("int") + 1
    placed = attach_row(values, bounds).withColumn("g", guess)
    # Correct the estimate so each value lands where the stated bounds say.
    placed = placed.withColumn(
        "g", F.when(F.col("v") < _bin_start(F.col("g")), F.col("g") - 1)
        .when(F.col("v") >= _bin_start(F.col("g") + 1), F.col("g") + 1).otherwise(F.col("g")))
    placed = placed.withColumn("g", F.greatest(F.lit(1), F.least(F.lit(bins), F.col("g"))))
    counts = placed.groupBy("g").agg(F.count(F.lit(1)).alias("count"))
    grid = attach_row(
        df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")), bounds)
    out = grid.join(counts, grid["bin"] == counts["g"], "left")
    return out.select(
        "bin", _bin_start(F.col("bin")).alias("bin_start"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_end"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
