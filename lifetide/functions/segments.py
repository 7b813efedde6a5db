"""RFM code and segment naming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The ten segment patterns over the two-digit code (recency score, then
#: frequency score), tried in this order; each of the 25 codes matches one.
SEGMENT_PATTERNS = [
    (r"[1-2][1-2]", "hibernating"),
    (r"[1-2][3-4]", "at_risk"),
    (r"[1-2]5", "cant_loose"),
    (r"3[1-2]", "about_to_sleep"),
    (r"33", "need_attention"),
    (r"[3-4][4-5]", "loyal_customers"),
    (r"41", "promising"),
    (r"51", "new_customers"),
    (r"[4-5][2-3]", "potential_loyalists"),
    (r"5[4-5]", "champions"),
]


def rfm_code(recency_score: Column, frequency_score: Column) -> Column:
    return F.concat(recency_score.cast("string"), frequency_score.cast("string"))


def segment_label(code: Column) -> Column:
    """Segment name of a code; a code no pattern matches is kept as is."""
    expr = None
    for pattern, name in SEGMENT_PATTERNS:
        cond = code.rlike("^" + pattern + "$")
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(code)


def segment_from_scores(recency_score: Column, frequency_score: Column) -> Column:
    return segment_label(rfm_code(recency_score, frequency_score))
