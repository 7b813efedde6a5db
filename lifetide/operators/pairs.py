"""Counting what occurs together, and joins whose keys are very uneven."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifetide.runtime import keep

#: Rows of one key that meet the other table in one task.
PART_ROWS = 500


def join_in_parts(many: DataFrame, few: DataFrame, key: str, part_rows: int = PART_ROWS) -> DataFrame:
    """The inner join on ``key``, where some keys have very many rows in ``many``.

    Such a key's rows are dealt into parts of about ``part_rows``, and its rows of ``few``
    are repeated for each part, so no task gets all of a key's pairs. The tables share no
    column but the key. ``many`` is read twice.
    """
    # Only keys beyond part_rows are listed.
    parts = many.groupBy(key).agg(F.ceil(F.count("*") / part_rows).cast("int").alias("_parts")).filter("_parts > 1")
    count = F.coalesce("_parts", F.lit(1))
    left = many.join(parts, key, "left").withColumn("_part", F.pmod(F.xxhash64(*many.columns), count).cast("int"))
    right = few.join(parts, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), count - 1)))
    return left.drop("_parts").join(right.drop("_parts"), [key, "_part"]).drop("_part")


def pair_counts(held: DataFrame, group: str, item: str, other: str = "companion",
                together: str = "together", part_rows: int = PART_ROWS) -> DataFrame:
    """For two different items, in how many groups both occur: (item, other, together), one
    row for each direction. ``held`` has distinct (group, item) rows and should be cached.

    A group of thousands of items spreads over tasks. Its pairs are never stored: each
    task adds up the pairs it makes.
    """
    companions = held.select(group, F.col(item).alias(other))
    pairs = join_in_parts(held.select(group, item), companions, group, part_rows).filter(F.col(item) < F.col(other))
    counts = pairs.groupBy(item, other).agg(F.count(F.lit(1)).alias(together))
    directions = F.explode(F.array(F.struct(item, other), F.struct(F.col(other).alias(item), F.col(item).alias(other))))
    return counts.select(directions.alias("_pair"), together).select(f"_pair.{item}", f"_pair.{other}", together)


def distinct_items(rows: DataFrame, group: str, item: str) -> DataFrame:
    """The distinct items of each group, cached for counting."""
    return keep(rows.select(group, item).distinct())
