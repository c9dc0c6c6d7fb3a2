"""Fields of resale records that the feed publishes as text, and a price index at constant quality."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanlens.functions.numbers import to_number, to_whole
from urbanlens.functions.periods import parse_year_month
from urbanlens.functions.text import strip_ws
from urbanlens.operators.market import price_summary
from urbanlens.operators.stats import attach_row
from urbanlens.session import checkpointed

BAND_YEARS = 10
# the feed has no unit numbers: flats of one type, built in one year on one street, are taken for alike
DEVELOPMENT = ["town", "street_name", "lease_commence_date", "flat_type"]
_STOREYS = "^([0-9]+) TO ([0-9]+)$"
_LEASE = "(?i)^([0-9]+) +years?( +([0-9]+) +months?)?$"
_LEASE_YEARS = r"(?i)^([0-9]+)\s*years?\b"


def _group(text: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(text, pattern, group).try_cast("int")


def storeys(text: Column | str) -> tuple[Column, Column]:
    """The lowest and highest storey of a range like '04 TO 06'; null for other texts."""
    s = strip_ws(text)
    return _group(s, _STOREYS, 1), _group(s, _STOREYS, 2)


def lease_months(text: Column | str) -> Column:
    """Months of a lease like '61 years 04 months' or '61 years', in any letter case; null for other texts."""
    s = strip_ws(text)
    months = F.when(F.regexp_extract(s, _LEASE, 2) == "", 0).otherwise(_group(s, _LEASE, 3))
    return _group(s, _LEASE, 1) * 12 + months


def typed_resales(text: DataFrame) -> DataFrame:
    """Resale rows of text cells as typed columns; a cell that can't be read is null, empty text too."""
    low, high = storeys("storey_range")
    label = lambda c: F.nullif(F.col(c), F.lit("")).alias(c)
    return text.select(
        parse_year_month(strip_ws("month")).alias("month"), label("town"), label("flat_type"), label("block"), label("street_name"),
        low.alias("storey_low"), high.alias("storey_high"), to_number("floor_area_sqm").alias("floor_area_sqm"), label("flat_model"),
        to_whole("lease_commence_date").alias("lease_commence_date"), lease_months("remaining_lease").alias("remaining_lease_months"),
        to_number("resale_price").alias("resale_price"))


def price_by_lease_band(resales: DataFrame, band_years: int = BAND_YEARS) -> DataFrame:
    """Resales and median price per town, year and band of remaining lease years.

    A band is named by its lowest year; rows without readable lease years form a band of their own, null.
    """
    years = _group(strip_ws("remaining_lease"), _LEASE_YEARS, 1)
    rows = resales.select("town", F.year(parse_year_month("month")).cast("int").alias("year"),
                          (years - years % band_years).cast("int").alias("lease_band"), "resale_price")
    return price_summary(rows, ["town", "year", "lease_band"]).drop("mean_price")


def level_effects(rows: DataFrame, level: str, target: str, categories: Sequence[str], numbers: Sequence[str],
                  alpha: float = 1.0) -> DataFrame:
    """Levels of ``target`` at constant features: (level, n, effect), one row per value of ``level``.

    Fits target = effect of the level + x.b by least squares plus alpha |b|^2,
    the effects unpenalised. x has one 0/1 feature per text found in each
    category (none for null) and the numbers as they are.

    Rows are reduced to sums per level and combination of categories. Only sums
    per level and pair of features reach the driver, whose number depends on
    the distinct levels and texts, not on the rows.
    """
    values = [*numbers, target]
    products = [(a, b) for i, a in enumerate(values) for b in values[i:]]
    cells = checkpointed(rows.groupBy(level, *categories).agg(
        F.count("*").cast("double").alias("_n"), *[F.sum(v).alias(f"_s_{v}") for v in values],
        *[F.sum(F.col(a) * F.col(b)).alias(f"_p_{a}_{b}") for a, b in products]))
    text = lambda c: F.concat(F.lit(f"{c}="), F.col(c))
    entry = lambda a, b, total: F.struct(a.alias("a"), b.alias("b"), total.alias("total"))
    pairs = [entry(text(a), text(b), F.col("_n")) for i, a in enumerate(categories) for b in categories[i:]]
    pairs += [entry(text(c), F.lit(v), F.col(f"_s_{v}")) for c in categories for v in values]
    pairs += [entry(F.lit(a), F.lit(b), F.col(f"_p_{a}_{b}")) for a, b in products]
    gram = (cells.select(F.inline(F.array(*pairs))).where("a is not null and b is not null")
            .groupBy("a", "b").agg(F.sum("total").alias("total")).toPandas())
    one = F.lit(None).cast("string")
    sums = [entry(text(c), one, F.col("_n")) for c in categories] + [entry(F.lit(v), one, F.col(f"_s_{v}")) for v in values]
    by_level = (cells.select(level, F.inline(F.array(*sums, entry(F.lit(""), one, F.col("_n"))))).where("a is not null")
                .groupBy(level, "a").agg(F.sum("total").alias("total")).toPandas())
    schema = f"{level} {rows.schema[level].dataType.simpleString()}, n long, effect double"
    if by_level.empty:
        return rows.sparkSession.createDataFrame([], schema)

    table = by_level.pivot(index=level, columns="a", values="total").fillna(0.0)
    n = table.pop("").to_numpy()
    features = [c for c in table.columns if c != target] + [target]
    place = {name: k for k, name in enumerate(features)}
    sums_of = table[features].to_numpy()
    whole = np.zeros((len(features), len(features)))
    rows_at, columns_at = gram["a"].map(place), gram["b"].map(place)
    whole[rows_at, columns_at] = whole[columns_at, rows_at] = gram["total"]
    within = whole - sums_of.T @ (sums_of / n[:, None])
    slopes = np.linalg.solve(within[:-1, :-1] + alpha * np.eye(len(features) - 1), within[:-1, -1])
    effects = (sums_of[:, -1] - sums_of[:, :-1] @ slopes) / n
    return rows.sparkSession.createDataFrame(
        [(at, int(count), float(effect)) for at, count, effect in zip(table.index, n, effects)], schema)


def price_index(resales: DataFrame, alpha: float = 1.0) -> DataFrame:
    """Monthly price index at constant town, flat type, size, storey and lease; the first month is 100.

    Rows without a positive price and area, or a readable month, storey or lease, are left out.
    """
    rows = resales.select(
        parse_year_month("month").alias("month"), "town", "flat_type", F.col("resale_price").alias("price"),
        F.col("floor_area_sqm").alias("area"), storeys("storey_range")[0].cast("double").alias("storey"),
        (lease_months("remaining_lease") / 12).alias("lease"))
    rows = rows.where("price > 0 and area > 0 and storey is not null and lease is not null and month is not null")
    levels = level_effects(rows.withColumns({"price": F.log("price"), "area": F.log("area")}), "month", "price",
                           ["town", "flat_type"], ["area", "storey", "lease"], alpha)
    first = levels.agg(F.min_by("effect", "month").alias("base"))
    return attach_row(levels, first).select(
        "month", F.col("n").alias("sales"), (100 * F.exp(F.col("effect") - F.col("base"))).alias("price_index"))


def repeat_sales_index(resales: DataFrame, alike: Sequence[str] = DEVELOPMENT) -> DataFrame:
    """Monthly index of prices per square metre from successive sales of alike flats; the first month with one is 100.

    Alike flats' sales of one month count as one at their mean log price. Each pair of successive sales says how
    far the price level moved between two months, and the index is the least-squares fit to all pairs. These are
    summed per pair of months before the fit, so its size depends on the length of the history alone.
    Returns month, ``pairs``, the pairs with a sale in that month, and ``price_index``,
    null where no chain of pairs leads to the first month.
    """
    sales = (resales.where("resale_price > 0 and floor_area_sqm > 0").select(*alike, parse_year_month("month").alias("month"), F.log(F.col("resale_price") / F.col("floor_area_sqm")).alias("price"))
             .where("price is not null and month is not null").groupBy(*alike, "month").agg(F.avg("price").alias("price")))
    before = Window.partitionBy(*alike).orderBy("month")
    moves = (sales.select(F.lag("month").over(before).alias("bought"), F.col("month").alias("sold"),
                          (F.col("price") - F.lag("price").over(before)).alias("change")).where("bought is not null")
             .groupBy("bought", "sold").agg(F.count("*").alias("n"), F.sum("change").alias("change")).toPandas())
    months = np.unique(np.append(moves["bought"], moves["sold"]))
    bought, sold = np.searchsorted(months, moves["bought"]), np.searchsorted(months, moves["sold"])
    n = moves["n"].to_numpy(float)
    links, change = np.zeros((len(months),) * 2), np.zeros(len(months))
    np.add.at(links, (bought, sold), n)
    links += links.T
    np.add.at(change, sold, moves["change"])
    np.subtract.at(change, bought, moves["change"])
    reached, known = np.arange(len(months)) == 0, 0
    while reached.sum() > known:
        known = reached.sum()
        reached |= links[reached].any(axis=0)
    level = np.full(len(months), np.nan)
    inner = np.flatnonzero(reached)[1:]
    level[:1] = 0
    level[inner] = np.linalg.solve((np.diag(links.sum(axis=0)) - links)[np.ix_(inner, inner)], change[inner])
    return resales.sparkSession.createDataFrame(
        [(m, int(k), None if np.isnan(v) else float(v)) for m, k, v in zip(months, links.sum(axis=0), 100 * np.exp(level))],
        "month date, pairs long, price_index double")
