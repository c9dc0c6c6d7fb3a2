"""Folds over long arrays that keep every step's result."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 512


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often and deep inside ``use`` it occurs."""
    return F.transform(F.array(value), use)[0]


def running(items: Column, start: Column, step: Callable[[Column, Column], tuple[Column, Column]], result: str) -> Column:
    """One result of type ``result`` per item: ``step`` gives the next state and the result from a state and an item.

    Appending to an array copies it, so results are gathered in blocks of bounded size and the
    time stays in proportion to the number of items.
    """
    none = F.array().cast(f"array<{result}>")

    def one(state: Column, item: Column) -> Column:
        after, found = step(state["at"], item)
        return F.struct(after.alias("at"), F.concat(state["found"], F.array(found)).alias("found"))

    def block(state: Column, part: Column) -> Column:
        inner = F.aggregate(part, F.struct(state["at"].alias("at"), none.alias("found")), one)
        return bound(inner, lambda r: F.struct(r["at"].alias("at"), F.concat(state["found"], F.array(r["found"])).alias("found")))

    def fold(known: Column) -> Column:
        parts = F.transform(F.sequence(F.lit(0), F.floor((F.size(known) - 1) / BLOCK).cast("int")),
                            lambda k: F.slice(known, k * BLOCK + 1, F.lit(BLOCK)))
        begin = F.struct(start.alias("at"), F.array().cast(f"array<array<{result}>>").alias("found"))
        return F.when(F.size(known) > 0, F.aggregate(parts, begin, block, lambda state: F.flatten(state["found"]))).otherwise(none)

    return bound(items, fold)
