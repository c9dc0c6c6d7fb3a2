"""Whole rows are counted exactly, in tasks whose number follows the number of rows."""

from __future__ import annotations

from collections import Counter

from urbanlens.operators.copies import count_copies


def test_copies_of_rows_with_nulls_in_several_tasks(spark):
    rows = [("a", None), ("a", None), ("A", None), ("a ", None), (None, None), (None, None), (None, "a")]
    rows += [("common", "row")] * 300 + [(str(i), "x") for i in range(200)]
    found = count_copies(spark.createDataFrame(rows, "a string, b string").repartition(5), ["a", "b"], rows_per_task=50)
    assert found.rdd.getNumPartitions() == len(rows) // 50 + 1
    assert {(r.a, r.b): r.copies for r in found.collect()} == Counter(rows)
