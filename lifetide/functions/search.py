"""Solving for a whole number within a row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def least_whole(holds: Callable[[Column], Column]) -> Column:
    """The smallest whole k >= 1 for which ``holds(k)`` is true.

    k doubles until the condition holds, then the gap is halved, so it is tested about
    2 log2(k) times. Once it holds, it must hold for all larger k; it may also hold at
    k = 1 alone. Up to 2**62; null if it never holds.
    """
    def state(low: Column, high: Column, found: Column) -> Column:
        return F.struct(low.cast("bigint").alias("low"), high.cast("bigint").alias("high"), found.alias("found"))

    def step(s: Column, _: Column) -> Column:
        k = F.when(s["found"], s["low"] + F.shiftright(s["high"] - s["low"], 1)).otherwise(s["high"])
        missed = F.when(s["found"], state(k, s["high"], F.lit(True))).otherwise(state(k, F.shiftleft(k, 1), F.lit(False)))
        tried = F.when(F.coalesce(holds(k), F.lit(False)), state(s["low"], k, F.lit(True))).otherwise(missed)
        over = (s["found"] & (s["high"] - s["low"] <= 1)) | (s["high"] <= 0)
        return F.when(over, s).otherwise(tried)

    start = state(F.lit(0), F.lit(1), F.lit(False))
    return F.aggregate(F.sequence(F.lit(1), F.lit(126)), start, step, lambda s: F.when(s["found"], s["high"]))
