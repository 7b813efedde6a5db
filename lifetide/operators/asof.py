"""As-of join: for each event the latest row of a history at or before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(events: DataFrame, history: DataFrame, keys: list[str], at: str, since: str,
                  order: list[str], found: str, unit: str = "month") -> DataFrame:
    """Adds ``found`` to every event: the columns of the ``history`` row with the same keys and
    the latest time ``since`` that is not after the event's time ``at``; null if there is none.

    Among equal times the greatest ``order`` columns win. Every row moves once and is
    sorted, never paired with others. A key's rows are sorted by calendar ``unit``, so a key
    with very many rows spreads over tasks; what a unit inherits from earlier ones is found
    from one row for each unit. Keys and times are not null.
    """
    rest = [c for c in history.columns if c not in keys]
    own = [c for c in events.columns if c not in keys]
    past = F.struct(since, *order, *[c for c in rest if c not in (since, *order)])
    event = F.struct(*own)
    rows = history.select(*keys, F.col(since).alias("_time"), past.alias("_past"), F.lit(None).cast(events.select(event).schema[0].dataType).alias("_event"))
    rows = rows.unionByName(events.select(*keys, F.col(at).alias("_time"), F.lit(None).cast(rows.schema["_past"].dataType).alias("_past"), event.alias("_event")))
    rows = rows.withColumn("_unit", F.date_trunc(unit, F.col("_time")))
    # Nulls of _event sort first, so history comes before events of the same time.
    before = Window.partitionBy(*keys, "_unit").orderBy("_time", F.col("_event").isNotNull(), "_past").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = rows.withColumn("_past", F.last("_past", ignorenulls=True).over(before)).filter("_event is not null")
    earlier = Window.partitionBy(*keys).orderBy("_unit").rowsBetween(Window.unboundedPreceding, -1)
    units = rows.groupBy(*keys, "_unit").agg(F.max("_past").alias("_last"))
    inherited = units.select(*keys, "_unit", F.last("_last", ignorenulls=True).over(earlier).alias("_inherited"))
    joined = within.join(inherited, [*keys, "_unit"], "left")
    return joined.select(*keys, *[F.col(f"_event.{c}").alias(c) for c in own], F.coalesce("_past", "_inherited").alias(found)).select(*events.columns, found)
