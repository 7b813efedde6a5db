"""Exact order statistics, global rank and quantile bins without a single-task sort.

Spark's unpartitioned window and its exact ``percentile`` both end in one task.
Here the rows are split into key ranges whose boundaries come from a bounded
sample, each range is counted by an ordinary aggregate, and only the ranges that
hold a wanted position are sorted (one task per range, about ``rows_per_bucket``
rows each). A boundary value gets its own "point" range, so a value repeated in a
third of all rows is answered from the range's min and max without sorting it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lifetide.runtime import keep

#: Target rows per key range. A range that holds a wanted position is sorted in
#: one task, so this bounds the work and memory of that task.
DEFAULT_ROWS_PER_BUCKET = 2_000_000
#: Sample rows per range, so sampled boundaries split the data evenly.
OVERSAMPLE = 20
_BUCKET = "_range_bucket"


def _key(cols: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def _lit_key(df: DataFrame, cols: list[str], values) -> Column:
    types = dict(df.dtypes)
    return F.struct(*[F.lit(v).cast(types[c]).alias(c) for c, v in zip(cols, values)])


def sample_boundaries(df: DataFrame, cols: list[str], n: int,
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                      seed: int = 17) -> list[tuple]:
    """Sorted distinct range boundaries of the composite key ``cols``.

    The sample brought to the driver holds about ``OVERSAMPLE`` rows per range,
    so its size is bounded by ``OVERSAMPLE * n / rows_per_bucket``, never by n.
    """
    buckets = math.ceil(n / max(rows_per_bucket, 1))
    if buckets <= 1:
        return []
    fraction = min(1.0, OVERSAMPLE * buckets / n)
    keys = sorted(tuple(r) for r in df.select(*cols).sample(False, fraction, seed).collect())
    if not keys:
        return []
    picks = {keys[(len(keys) * i) // buckets] for i in range(1, buckets)}
    return sorted(picks)


def bucket_expr(df: DataFrame, cols: list[str], bounds: list[tuple]) -> Column:
    """Range id of each row: 2i for keys strictly between boundaries i-1 and i,
    2i+1 for keys equal to boundary i. A balanced CASE tree, log2(m) comparisons."""
    if not bounds:
        return F.lit(0)
    key = _key(cols)
    lits = [_lit_key(df, cols, b) for b in bounds]
    m = len(bounds)

    def leaf(i: int) -> Column:
        if i < m:
            return F.when(key == lits[i], F.lit(2 * i + 1)).otherwise(F.lit(2 * i))
        return F.lit(2 * i)

    def below(lo: int, hi: int) -> Column:
        if lo == hi:
            return leaf(lo)
        mid = (lo + hi) // 2
        return F.when(key > lits[mid], below(mid + 1, hi)).otherwise(below(lo, mid))

    return below(0, m)


@dataclass
class _RangeStats:
    bucket: int
    count: int
    lo: tuple
    hi: tuple
    offset: int = 0


def _range_stats(bdf: DataFrame, cols: list[str]) -> list[_RangeStats]:
    key = _key(cols)
    rows = (
        bdf.groupBy(_BUCKET)
        .agg(F.count(F.lit(1)).alias("n"), F.min(key).alias("lo"), F.max(key).alias("hi"))
        .collect()
    )
    stats = sorted(
        (_RangeStats(r[_BUCKET], r["n"], tuple(r["lo"]), tuple(r["hi"])) for r in rows),
        key=lambda s: s.bucket,
    )
    offset = 0
    for s in stats:
        s.offset = offset
        offset += s.count
    return stats


def order_statistics_many(df: DataFrame, specs: list[tuple[list[str], list[int]]],
                          n: int | None = None,
                          rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> list[dict[int, tuple]]:
    """Order statistics of several sort keys of one table.

    ``specs`` holds (cols, positions) pairs; rows with a null in ``cols`` do not
    count. ``n`` is the row count of ``df`` (computed if not given); each key's
    own count of non-null rows is taken from one aggregate.
    """
    if n is None:
        n = df.count()
    specs = [(list(c), sorted(set(p))) for c, p in specs]
    single = [i for i, (c, _) in enumerate(specs) if len(c) == 1]
    multi = [i for i, (c, _) in enumerate(specs) if len(c) > 1]
    results: list = [None] * len(specs)
    if single:
        found = _histogram_statistics(df, [(specs[i][0][0], specs[i][1]) for i in single],
                                      rows_per_bucket)
        for i, f in zip(single, found):
            results[i] = f
    if multi:
        for i in multi:
            cols, positions = specs[i]
            sub = df.select(*cols).dropna()
            results[i] = _ranged_statistics(sub, cols, positions, sub.count(), rows_per_bucket)
    return results


def _histogram_statistics(df: DataFrame, specs: list[tuple[str, list[int]]],
                          rows_per_bucket: int) -> list[dict[int, tuple]]:
    """Order statistics of single numeric columns from their value histograms.

    Each column becomes (value, count) rows, combined on the map side, so a
    value repeated in millions of rows is one row. Positions are then found
    from cumulative counts: in one window per column when the histograms are
    small, else by weighted range selection. Values come back as doubles.
    """
    parts = [F.struct(F.lit(i).alias("_s"), F.col(c).cast("double").alias("_v"))
             for i, (c, _) in enumerate(specs)]
    hist = keep(
        df.select(F.explode(F.array(*parts)).alias("_e"))
        .select("_e._s", "_e._v")
        .filter(F.col("_v").isNotNull() & ~F.isnan("_v"))
        .groupBy("_s", "_v").agg(F.count(F.lit(1)).alias("_w"))
    )
    try:
        per_spec = {r["_s"]: r["rows"] for r in
                    hist.groupBy("_s").agg(F.count(F.lit(1)).alias("rows")).collect()}
        results: list[dict[int, tuple]] = [{} for _ in specs]
        small = [i for i in range(len(specs)) if per_spec.get(i, 0) <= rows_per_bucket]
        if small:
            w = Window.partitionBy("_s").orderBy("_v").rowsBetween(
                Window.unboundedPreceding, Window.currentRow)
            cum = hist.filter(F.col("_s").isin(small)).withColumn("_c", F.sum("_w").over(w))
            cond = F.lit(False)
            for i in small:
                for p in specs[i][1]:
                    cond = cond | ((F.col("_s") == i) & (F.col("_c") - F.col("_w") <= p)
                                   & (F.col("_c") > p))
            for r in cum.filter(cond).collect():
                lo, hi = r["_c"] - r["_w"], r["_c"]
                for p in specs[r["_s"]][1]:
                    if lo <= p < hi:
                        results[r["_s"]][p] = (r["_v"],)
        for i in range(len(specs)):
            if i not in small:
                results[i] = _ranged_weighted(hist.filter(F.col("_s") == i).select("_v", "_w"),
                                              specs[i][1], per_spec[i], rows_per_bucket)
        for i, (c, positions) in enumerate(specs):
            missing = [p for p in positions if p not in results[i]]
            if missing:
                raise ValueError(f"positions {missing} outside the values of {c}")
        return results
    finally:
        hist.unpersist()


def _ranged_weighted(hist: DataFrame, positions: list[int], rows: int,
                     rows_per_bucket: int) -> dict[int, tuple]:
    """Weighted selection over a (value, count) table too large for one task."""
    bounds = sample_boundaries(hist, ["_v"], rows, rows_per_bucket)
    bdf = hist.withColumn(_BUCKET, bucket_expr(hist, ["_v"], bounds))
    stats = sorted(
        bdf.groupBy(_BUCKET).agg(F.sum("_w").alias("n")).collect(), key=lambda r: r[_BUCKET])
    spans, offset = [], 0
    for r in stats:
        spans.append((r[_BUCKET], offset, offset + r["n"]))
        offset += r["n"]
    local: dict[int, dict[int, int]] = {}
    for p in positions:
        b, start, _ = next(sp for sp in spans if sp[1] <= p < sp[2])
        local.setdefault(b, {})[p - start] = p
    w = Window.partitionBy(_BUCKET).orderBy("_v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cum = bdf.filter(F.col(_BUCKET).isin(list(local))).withColumn("_c", F.sum("_w").over(w))
    cond = F.lit(False)
    for b, idx in local.items():
        for q in idx:
            cond = cond | ((F.col(_BUCKET) == b) & (F.col("_c") - F.col("_w") <= q)
                           & (F.col("_c") > q))
    out = {}
    for r in cum.filter(cond).collect():
        for q, p in local[r[_BUCKET]].items():
            if r["_c"] - r["_w"] <= q < r["_c"]:
                out[p] = (r["_v"],)
    return out


def order_statistics(df: DataFrame, cols: list[str], positions: list[int],
                     n: int | None = None,
                     rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> dict[int, tuple]:
    """Key tuples at the given 0-based positions of ``df`` sorted by ``cols``.

    Rows with a null in ``cols`` are not counted.
    """
    return order_statistics_many(df, [(cols, positions)], n, rows_per_bucket)[0]


def _ranged_statistics(df: DataFrame, cols: list[str], positions: list[int], n: int,
                       rows_per_bucket: int) -> dict[int, tuple]:
    wanted = sorted(set(positions))
    if any(p < 0 or p >= n for p in wanted):
        raise ValueError(f"positions {wanted} outside 0..{n - 1}")
    bounds = sample_boundaries(df, cols, n, rows_per_bucket)
    bdf = df.withColumn(_BUCKET, bucket_expr(df, cols, bounds))
    stats = _range_stats(bdf, cols)
    result: dict[int, tuple] = {}
    local: dict[int, dict[int, int]] = {}
    for pos in wanted:
        s = next(s for s in stats if s.offset <= pos < s.offset + s.count)
        if s.lo == s.hi:
            result[pos] = s.lo
        else:
            local.setdefault(s.bucket, {})[pos - s.offset] = pos
    if local:
        w = Window.partitionBy(_BUCKET).orderBy(*cols)
        cond = F.lit(False)
        for b, idx in local.items():
            cond = cond | ((F.col(_BUCKET) == b) & F.col("_rn").isin(list(idx)))
        picked = (
            bdf.filter(F.col(_BUCKET).isin(list(local)))
            .withColumn("_rn", F.row_number().over(w) - 1)
            .filter(cond)
            .collect()
        )
        for r in picked:
            result[local[r[_BUCKET]][r["_rn"]]] = tuple(r[c] for c in cols)
    return result


def global_rank(df: DataFrame, cols: list[str], rank_col: str = "rank",
                rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Adds ``rank_col`` = 1..n in ascending order of ``cols`` (ties in arrival order).

    Equal to ``row_number()`` over an unpartitioned window, but each range is
    numbered in its own task and shifted by the broadcast prefix counts. For a
    repeatable result the composite key should be unique (end it with the key).
    """
    n = df.count()
    bounds = sample_boundaries(df.select(*cols), cols, n, rows_per_bucket)
    bdf = df.withColumn(_BUCKET, bucket_expr(df, cols, bounds))
    stats = _range_stats(bdf, cols)
    spark = df.sparkSession
    # One row per key range: at most 2 * boundaries + 1 rows.
    offsets = spark.createDataFrame(
        [(s.bucket, s.offset) for s in stats], f"{_BUCKET} int, _offset long"
    )
    w = Window.partitionBy(_BUCKET).orderBy(*cols)
    return (
        bdf.join(F.broadcast(offsets), _BUCKET)
        .withColumn(rank_col, (F.row_number().over(w) + F.col("_offset")).cast("bigint"))
        .drop(_BUCKET, "_offset")
    )


def _as_value(col: str) -> Column:
    """The column as a double with NaN turned into null (not a value)."""
    c = F.col(col).cast("double")
    return F.when(~F.isnan(c), c).alias(col)


def _interpolation_spots(p: float, n: int) -> tuple[int, int, float]:
    h = p * (n - 1)
    lo = math.floor(h)
    return lo, min(math.ceil(h), n - 1), h - lo


def exact_quantiles_many(df: DataFrame, columns: list[str], probs: list[float],
                         rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
                         ) -> dict[str, dict[float, float | None]]:
    """Per column, quantiles interpolated linearly at 0-based position p*(n-1)
    of its sorted non-null, non-NaN values (n counted per column). An empty
    column gives None for every p."""
    vals = df.select(*[_as_value(c) for c in columns])
    counts = vals.agg(F.count(F.lit(1)).alias("_all"),
                      *[F.count(c).alias(c) for c in columns]).first()
    specs, spots = [], {}
    for c in columns:
        n = counts[c]
        if n == 0:
            continue
        spots[c] = {p: _interpolation_spots(p, n) for p in probs}
        specs.append(([c], sorted({i for lo, hi, _ in spots[c].values() for i in (lo, hi)})))
    found = order_statistics_many(vals, specs, counts["_all"], rows_per_bucket) if specs else []
    stats = dict(zip([cols[0] for cols, _ in specs], found))
    out = {}
    for c in columns:
        if c not in stats:
            out[c] = {p: None for p in probs}
            continue
        out[c] = {}
        for p, (lo, hi, frac) in spots[c].items():
            a, b = stats[c][lo][0], stats[c][hi][0]
            out[c][p] = a + (b - a) * frac
    return out


def exact_quantiles(df: DataFrame, col: str, probs: list[float],
                    n: int | None = None,
                    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> dict[float, float | None]:
    """Quantiles of one column; see exact_quantiles_many."""
    return exact_quantiles_many(df, [col], probs, rows_per_bucket)[col]


@dataclass
class QuantileBins:
    """Edges of ``q`` equal-count bins of a sort key.

    ``edges`` are interpolated at j*(n-1)/q; ``cuts`` are the sorted keys at
    floor(j*(n-1)/q) for the inner edges. No value lies strictly between a cut
    and its edge, so comparing with the cut bins exactly like the edge does.
    """

    cols: list[str]
    q: int
    n: int
    edges: list[float | None]
    cuts: list[tuple]

    @property
    def repeated(self) -> bool:
        return any(self.edges[j] == self.edges[j + 1] for j in range(self.q))

    def bin(self, df: DataFrame) -> Column:
        """1 + number of inner edges strictly below the value."""
        key = _key(self.cols) if len(self.cols) > 1 else F.col(self.cols[0])
        expr = F.lit(1)
        for cut in self.cuts:
            bound = _lit_key(df, self.cols, cut) if len(self.cols) > 1 else F.lit(cut[0])
            expr = expr + F.when(key > bound, 1).otherwise(0)
        return expr.cast("int")


def quantile_bins_many(df: DataFrame, keys: list[list[str] | str], q: int,
                       n: int | None = None,
                       rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> list[QuantileBins]:
    """Bins of ``q`` quantiles for several sort keys of a table without nulls.

    With one column the edges are the interpolated quantiles of its values; with
    a composite key (a value then a unique id) the bins are those of the rank,
    max(1, ceil(q(k-1)/(n-1))) for rank k, and ``edges`` are the positions.
    """
    keys = [[k] if isinstance(k, str) else list(k) for k in keys]
    if n is None:
        n = df.count()
    if n == 0:
        return [QuantileBins(k, q, 0, [None] * (q + 1), []) for k in keys]
    lows = [(j * (n - 1)) // q for j in range(q + 1)]
    highs = [lo + (1 if (j * (n - 1)) % q else 0) for j, lo in enumerate(lows)]
    positions = sorted(set(lows + highs))
    found = order_statistics_many(df, [(k, positions) for k in keys], n, rows_per_bucket)
    out = []
    for cols, stat in zip(keys, found):
        if len(cols) == 1:
            edges = []
            for j in range(q + 1):
                a, b = stat[lows[j]][0], stat[highs[j]][0]
                edges.append(a + (b - a) * (((j * (n - 1)) % q) / q))
        else:
            edges = [j * (n - 1) / q for j in range(q + 1)]
        out.append(QuantileBins(cols, q, n, edges, [stat[lows[j]] for j in range(1, q)]))
    return out


def quantile_bins(df: DataFrame, cols: list[str] | str, q: int, n: int | None = None,
                  rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> QuantileBins:
    return quantile_bins_many(df, [cols], q, n, rows_per_bucket)[0]
