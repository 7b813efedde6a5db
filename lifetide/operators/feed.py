"""Change-feed semantics as batch operators.

A line is named by (invoice, line_no); its current form is its event with the
highest event_id, whatever the arrival order, and a delete removes it. Repeated
deliveries share an event_id, so taking the maximum absorbs them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifetide import LINE_COLUMNS
from lifetide.functions.timecalc import MICROS_PER_DAY, elapsed_days

EVENT_COLUMNS = ["event_id", "arrived_at", "op", "invoice", "line_no", *LINE_COLUMNS[1:]]
CURRENT_COLUMNS = ["invoice", "line_no", *LINE_COLUMNS[1:], "last_event_id"]


@dataclass(frozen=True)
class PerKey:
    """A table made from current lines, with one row for each ``key``. ``of`` is the SQL expression
    that gives a line's key, so that the rows of a few keys can be made from their lines alone."""

    rows: Callable[[DataFrame], DataFrame]
    key: str
    of: str

    def __call__(self, current: DataFrame) -> DataFrame:
        return self.rows(current)


def changed_rows(table: PerKey, log: DataFrame, changed: DataFrame) -> DataFrame:
    """The rows of the keys that the ``changed`` lines have or ever had, with ``_live`` false for keys
    that are left without a row. ``log`` holds every version of every line, ``changed`` included."""
    line = ["invoice", "line_no"]
    log = log.withColumn("_key", F.expr(table.of))
    keys = log.join(changed.select(*line), line, "left_semi").select("_key").filter("_key is not null").distinct()
    # Lines that had one of the keys at any time; their latest version tells whether they still do.
    lines = log.join(keys, "_key", "left_semi").select(*line).distinct()
    current = current_lines(log.join(lines, line, "left_semi")).withColumn("_key", F.expr(table.of))
    fresh = table(current.join(keys, "_key", "left_semi").drop("_key"))
    rest = [c for c in fresh.columns if c != table.key]
    return keys.join(fresh.withColumn("_live", F.lit(True)), F.col("_key") == F.col(table.key), "left").select(
        F.col("_key").alias(table.key), *rest, F.coalesce("_live", F.lit(False)).alias("_live"))


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id: its earliest delivered copy. Copies should agree
    apart from arrived_at; if they do not, the smallest content wins, so the
    choice never depends on arrival order within a batch."""
    rest = [c for c in EVENT_COLUMNS if c not in ("event_id", "arrived_at")]
    return events.groupBy("event_id").agg(
        F.min(F.struct("arrived_at", *rest)).alias("_e")
    ).select("event_id", *[F.col(f"_e.{c}").alias(c) for c in ["arrived_at", *rest]])


def latest_per_line(events: DataFrame) -> DataFrame:
    """Each line's event with the highest event_id (deletes kept as tombstones);
    among copies of that event the earliest arrived, then the smallest content."""
    rest = [c for c in EVENT_COLUMNS if c not in ("invoice", "line_no", "event_id", "arrived_at")]
    order = F.struct((-F.col("event_id")).alias("_k"), "arrived_at", *rest, "event_id")
    cols = ["event_id", "arrived_at", *rest]
    return events.groupBy("invoice", "line_no").agg(F.min(order).alias("_e")).select(
        "invoice", "line_no", *[F.col(f"_e.{c}").alias(c) for c in cols])


def current_lines(events: DataFrame) -> DataFrame:
    """The lines table after all events: latest event per line, deletes removed."""
    latest = latest_per_line(events)
    return latest.filter(F.col("op") != "delete").select(
        *CURRENT_COLUMNS[:-1], F.col("event_id").alias("last_event_id")
    )


def as_invoice_lines(current: DataFrame) -> DataFrame:
    """The eight invoice-line columns of the current feed lines."""
    return current.select(*LINE_COLUMNS)


def invoice_totals(current: DataFrame) -> DataFrame:
    """Per invoice with current lines: line count, quantity and revenue sums."""
    ok = F.col("quantity").isNotNull() & F.col("price").isNotNull() & ~F.isnan("price")
    return current.groupBy("invoice").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").alias("quantity"),
        F.sum(F.when(ok, F.col("quantity") * F.col("price"))).alias("revenue"),
    )


def late_arrivals(events: DataFrame, lag_days: float = 3.0) -> DataFrame:
    """Distinct non-delete events that arrived more than ``lag_days`` after
    their invoice_date, with the whole days of delay."""
    ev = distinct_events(events)
    delay = F.timestamp_diff("MICROSECOND", F.col("invoice_date"), F.col("arrived_at"))
    return ev.filter(
        (F.col("op") != "delete") & F.col("invoice_date").isNotNull()
        & (delay > F.lit(int(lag_days * MICROS_PER_DAY)))
    ).select(
        "event_id", "invoice", "line_no", "invoice_date", "arrived_at",
        elapsed_days(F.col("invoice_date"), F.col("arrived_at")).alias("late_days"),
    )
