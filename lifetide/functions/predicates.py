"""Row predicates of the cleaning rules, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lifetide import LINE_COLUMNS


def is_missing(name: str, dtype: str | None = None) -> Column:
    """True when the column is null, or NaN for a floating column."""
    col = F.col(name)
    if dtype in ("double", "float"):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def is_complete(columns: list[str] | None = None, float_columns=("price",)) -> Column:
    """True when none of the columns is null and no floating column is NaN."""
    cond = F.lit(True)
    for c in columns or LINE_COLUMNS:
        cond = cond & F.col(c).isNotNull()
        if c in float_columns:
            cond = cond & ~F.isnan(F.col(c))
    return cond


def is_cancellation(invoice: str = "invoice") -> Column:
    """True when the invoice text holds an upper-case C anywhere; null stays null."""
    return F.col(invoice).contains("C")


def not_cancellation(invoice: str = "invoice") -> Column:
    """Keeps null invoices and any text without an upper-case C."""
    return ~F.coalesce(is_cancellation(invoice), F.lit(False))


def positive(name: str) -> Column:
    """A number greater than zero. NaN, zero and negatives are false; null stays null,
    which a filter drops, so that the comparison reaches the Parquet scan."""
    col = F.col(name)
    return (col > 0) & ~F.isnan(col.cast("double"))


def is_clean_sale(columns: list[str] | None = None) -> Column:
    """Complete, not a cancellation, positive quantity and positive price."""
    return (
        is_complete(columns)
        & not_cancellation()
        & positive("quantity")
        & positive("price")
    )
