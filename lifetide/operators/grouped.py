"""Quantile bins computed separately within each group (country, snapshot date).

The groups are few (tens to hundreds) but a group can hold most of the rows, so
a group is never sorted as a whole. Rows are split into global key ranges (the
same sampled boundaries as the ungrouped selection); per (group, range) counts
locate every wanted position, and only the (group, range) cells holding one are
sorted. The per-group cut values come back as a small table that is broadcast
and joined to the rows by group key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifetide.runtime import in_parallel
from lifetide.operators.ordering import (
    _BUCKET,
    DEFAULT_ROWS_PER_BUCKET,
    _key,
    bucket_expr,
    sample_boundaries,
)


def _positions(n: int, q: int) -> tuple[list[int], list[int]]:
    lows = [(j * (n - 1)) // q for j in range(q + 1)]
    highs = [lo + (1 if (j * (n - 1)) % q else 0) for j, lo in enumerate(lows)]
    return lows, highs


def grouped_order_statistics(df: DataFrame, groups: list[str], cols: list[str], q: int,
                             rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> dict:
    """Per group: (n, {position: key tuple}) for the positions of ``q`` quantile
    edges (floor and ceil of j(n-1)/q). ``df`` has no nulls in ``cols``."""
    data = df.select(*groups, *cols)
    total = data.count()
    if total == 0:
        return {}
    bounds = sample_boundaries(data.select(*cols), cols, total, rows_per_bucket)
    bdf = data.withColumn(_BUCKET, bucket_expr(data, cols, bounds))
    key = _key(cols)
    # One row per (group, range): bounded by groups x ranges.
    cells = bdf.groupBy(*groups, _BUCKET).agg(
        F.count(F.lit(1)).alias("n"), F.min(key).alias("lo"), F.max(key).alias("hi")
    ).collect()
    by_group: dict = {}
    for c in cells:
        by_group.setdefault(tuple(c[g] for g in groups), []).append(c)
    result, wanted = {}, []
    for g, cs in by_group.items():
        cs.sort(key=lambda c: c[_BUCKET])
        n = sum(c["n"] for c in cs)
        lows, highs = _positions(n, q)
        found = {}
        offset = 0
        spans = []
        for c in cs:
            spans.append((offset, c))
            offset += c["n"]
        for pos in sorted(set(lows + highs)):
            start, c = next((s, c) for s, c in spans if s <= pos < s + c["n"])
            if tuple(c["lo"]) == tuple(c["hi"]):
                found[pos] = tuple(c["lo"])
            else:
                wanted.append((*g, c[_BUCKET], pos - start + 1, pos))
        result[g] = (n, found)
    if wanted:
        spark = df.sparkSession
        types = dict(data.dtypes)
        schema = ", ".join(
            [f"{g} {types[g]}" for g in groups] + [f"{_BUCKET} int", "_rn int", "_pos long"]
        )
        targets = spark.createDataFrame(wanted, schema)
        cells_df = targets.select(*groups, _BUCKET).distinct()
        w = Window.partitionBy(*groups, _BUCKET).orderBy(*cols)
        picked = (
            bdf.join(F.broadcast(cells_df), [*groups, _BUCKET])
            .withColumn("_rn", F.row_number().over(w))
            .join(F.broadcast(targets), [*groups, _BUCKET, "_rn"])
            .collect()
        )
        for r in picked:
            result[tuple(r[g] for g in groups)][1][r["_pos"]] = tuple(r[c] for c in cols)
    return result


def grouped_bins(df: DataFrame, groups: list[str], key_specs: dict[str, list[str]], q: int,
                 check: list[str], rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Cut table: one row per group that has at least two rows and no repeated
    edges in the keys named in ``check``; columns are the group keys and, per
    key name and inner edge j, the key's cut values ``{name}_cut{j}_{col}``."""
    names = list(key_specs)
    found = in_parallel(*[
        (lambda cols=key_specs[name]: grouped_order_statistics(df, groups, cols, q, rows_per_bucket))
        for name in names
    ])
    stats = dict(zip(names, found))
    group_keys = set().union(*[set(s) for s in stats.values()]) if stats else set()
    rows = []
    for g in sorted(group_keys, key=repr):
        n = next(iter(stats.values()))[g][0]
        if n < 2:
            continue
        lows, highs = _positions(n, q)
        ok = True
        for name in check:
            found = stats[name][g][1]
            edges = []
            for j in range(q + 1):
                a, b = found[lows[j]][0], found[highs[j]][0]
                edges.append(a + (b - a) * (((j * (n - 1)) % q) / q))
            if any(edges[j] == edges[j + 1] for j in range(q)):
                ok = False
        if not ok:
            continue
        row = list(g)
        for name, cols in key_specs.items():
            found = stats[name][g][1]
            for j in range(1, q):
                row += list(found[lows[j]])
        rows.append(tuple(row))
    types = dict(df.dtypes)
    fields = [f"{g} {types[g]}" for g in groups]
    for name, cols in key_specs.items():
        for j in range(1, q):
            fields += [f"{name}_cut{j}_{c} {types[c]}" for c in cols]
    return df.sparkSession.createDataFrame(rows, ", ".join(fields))


def bin_from_cuts(name: str, cols: list[str], q: int) -> F.Column:
    """1 + number of the group's inner cuts strictly below the row's key."""
    key = _key(cols) if len(cols) > 1 else F.col(cols[0])
    expr = F.lit(1)
    for j in range(1, q):
        if len(cols) > 1:
            cut = F.struct(*[F.col(f"{name}_cut{j}_{c}").alias(c) for c in cols])
        else:
            cut = F.col(f"{name}_cut{j}_{cols[0]}")
        expr = expr + F.when(key > cut, 1).otherwise(0)
    return expr.cast("int")
