"""Exact quantiles against NumPy on built inputs with a hot group spanning many
value buckets, a null group key, repeated values, zeros, negatives, tiny
values and infinities; and the value bucket's order against sorting."""

from __future__ import annotations

import math

import numpy as np
import pytest

from urbanlens.operators.stats import exact_quantiles

PROBS = [0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0]
NAMES = ["q0", "q05", "q25", "q50", "q75", "q95", "q100"]


def _rows(extreme: bool):
    rng = np.random.default_rng(7)
    rows = []
    # A hot group with many repeated and spread values.
    for v in rng.integers(0, 500, size=3000):
        rows.append(("hot", float(v)))
    for v in rng.normal(0, 1000, size=40):
        rows.append(("cold", float(v)))
    rows += [(None, 3.0), (None, 1.0), (None, 1.0), ("single", 42.0), ("empty", None),
             ("neg", -5.0), ("neg", -5.0)]
    rows += [("tiny", 0.0), ("tiny", 1e-310), ("tiny", -1e-310), ("tiny", 2.0 ** -1000), ("tiny", -3.0)]
    if extreme:
        rows += [("neg", -1e300), ("neg", 1e300), ("neg", 0.5)]
    return rows


def _expected(rows):
    groups: dict = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    return {g: [float(np.quantile(np.array(vs), q)) for q in PROBS] for g, vs in groups.items()}


@pytest.mark.parametrize("extreme", [False, True])
@pytest.mark.parametrize("split", [True, False])
def test_grouped_quantiles_match_numpy(spark, split, extreme):
    rows = _rows(extreme)
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", PROBS, NAMES, count_name="n",
                                                   split=split).collect()}
    want = _expected(rows)
    assert set(got) == set(want)
    for g, qs in want.items():
        assert got[g]["n"] == sum(1 for k, v in rows if k == g and v is not None)
        for name, q in zip(NAMES, qs):
            assert math.isclose(got[g][name], q, rel_tol=1e-12, abs_tol=1e-9), (g, name, got[g][name], q)


def test_ungrouped_quantiles_with_infinity(spark):
    vals = [1.0, 2.0, 2.0, 10.0, float("inf")]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    row = exact_quantiles(df, [], "v", [0.0, 0.5, 0.75], ["a", "b", "c"]).first()
    assert (row["a"], row["b"], row["c"]) == (1.0, 2.0, 10.0)


def test_value_bucket_never_decreases(spark):
    from pyspark.sql import functions as F

    from urbanlens.operators.stats import value_bucket
    rng = np.random.default_rng(3)
    vals = sorted(set(
        [0.0, -0.0, 1.0, 2.0, 4.0, 0.5, -1.0, -2.0, float("inf"), -float("inf"), 1e-310, -1e-310,
         2.0 ** -1000, 2.0 ** 1023, -(2.0 ** 1023), 3.0, 2.0 - 2 ** -52, 4.0 - 2 ** -51]
        + [float(x) for x in rng.normal(0, 1e6, 500)] + [float(np.nextafter(2.0 ** k, 0)) for k in range(-60, 60)]))
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = sorted(((r.v, r.b) for r in df.select("v", value_bucket(F.col("v")).alias("b")).collect()))
    buckets = [b for _, b in got]
    assert buckets == sorted(buckets)
