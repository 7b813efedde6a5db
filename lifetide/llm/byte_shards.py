"""Shards of equal size by histogram sort.

Training reads shards in parallel, so each should hold as many bytes as the next.
Documents are ordered by (hash of the text, id), which keeps equal texts together
and yet can split a text that has more copies than a shard can take. Boundaries are
found by counting: every round counts, over all partitions, the exact bytes below a
set of probe keys and narrows each boundary to the gap between two probes that holds
it, until the error is within the tolerance. A boundary among the copies of one text
then moves to the nearer end of them, unless they are too many. Then the documents move once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifetide.llm.columns import unused
from lifetide.runtime import keep
from lifetide.sources.tables import read_table

# Keys as whole numbers: the hash above the id, both moved to start at zero.
SHIFT = 1 << 63
SPAN = 1 << 64
PROBES = 2048


@dataclass(frozen=True)
class Keys:
    """Keys in ascending order, as two columns."""

    hashes: np.ndarray
    ids: np.ndarray

    @classmethod
    def of(cls, numbers: list[int]) -> Keys:
        split = [divmod(n, SPAN) for n in numbers]
        column = lambda i: np.array([x[i] - SHIFT for x in split], np.int64)
        return cls(column(0), column(1))

    def below(self, hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """For each row, how many of these keys are less than or equal to its key."""
        first = np.searchsorted(self.hashes, hashes, "left")
        last = np.searchsorted(self.hashes, hashes, "right")
        found = last.copy()
        tied = np.flatnonzero(first < last)
        for start in np.unique(first[tied]):
            rows = tied[first[tied] == start]
            found[rows] = start + np.searchsorted(self.ids[start : last[rows[0]]], ids[rows], "right")
        return found


def counted(table: DataFrame, numbers: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and rows with keys below each of the given keys, in that order."""
    keys = Keys.of(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, len(numbers) + 1), np.int64)
        for b in batches:
            at = keys.below(b.column(0).to_numpy(), b.column(1).to_numpy())
            np.add.at(total[0], at, b.column(2).to_numpy())
            total[1] += np.bincount(at, minlength=len(numbers) + 1)
        at = np.flatnonzero(total[1])
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[0][at]), pa.array(total[1][at])], ["at", "bytes", "rows"])

    sums = table.mapInArrow(count, "at long, bytes long, rows long").groupBy("at").agg(F.sum("bytes"), F.sum("rows"))
    total = np.zeros((2, len(numbers) + 1), np.int64)
    for at, size, rows in sums.collect():  # at most one row for each probe
        total[:, at] = size, rows
    return np.cumsum(total[0])[:-1], np.cumsum(total[1])[:-1]


def boundaries(table: DataFrame, parts: int, total: int, tolerance: float) -> list[int]:
    """The keys that start parts 1 to parts-1 of nearly ``total / parts`` bytes each."""
    low = {j: 0 for j in range(1, parts)}
    high = {j: SPAN * SPAN - 1 for j in low}
    best = {j: (total, 0) for j in low}
    searching = set(low)
    while searching:
        gaps = {(low[j], high[j]) for j in searching}
        each = max(3, PROBES // len(gaps))
        probes = sorted({lo + (hi - lo) * k // each for lo, hi in gaps for k in range(each + 1)})
        sizes, _ = counted(table, probes)
        for j in sorted(searching):
            want = total * j / parts
            i = int(np.searchsorted(sizes, want, "right"))  # bytes below probes[i-1] <= want < those below probes[i]
            for k in (i - 1, i):
                if 0 <= k < len(probes):
                    best[j] = min(best[j], (abs(int(sizes[k]) - want), probes[k]))
            low[j] = max(low[j], probes[i - 1]) if i else low[j]
            high[j] = min(high[j], probes[i]) if i < len(probes) else high[j]
            if best[j][0] <= tolerance * total / parts or high[j] - low[j] <= 1:
                searching.discard(j)
    return sorted(best[j][1] for j in low)


def beside_groups(table: DataFrame, starts: list[int], limit: float) -> list[int]:
    """The keys, moved to the nearer end of equal texts of up to ``limit`` bytes that they would part."""
    around = {s: (s // SPAN * SPAN, min(s // SPAN * SPAN + SPAN, SPAN * SPAN - 1)) for s in starts}
    keys = sorted({*starts, *(k for ends in around.values() for k in ends)})
    below = dict(zip(keys, map(int, counted(table, keys)[0])))

    def moved(s: int) -> int:
        low, high = around[s]
        if below[high] - below[low] > limit:
            return s
        return low if below[s] - below[low] <= below[high] - below[s] else high

    return sorted(map(moved, starts))


def in_byte_shards(
    docs: DataFrame, shards: int = 16, id: str = "doc_id", text: str = "text",
    tolerance: float = 0.001, part_bytes: int = 32 << 20, together: float = 0.05,
) -> DataFrame:
    """Moves every document into one of ``shards`` ordered shards of nearly equal size.

    Adds ``size`` (UTF-8 bytes of the text plus one for a separator; a null text has
    none), ``shard`` and ``slot``, the place in the shard, without gaps from 0. Rows
    come back as ``shard`` and ``slot`` order them, a shard in as many partitions as
    it has ``part_bytes``. The boundaries are off by at most ``tolerance`` of such a
    part, or by one document, or by half of a group of equal texts: these stay in one
    shard if they take at most a share ``together`` of a part. Rows that agree in id and
    text always do, and null ids sort first. An empty table gives an empty one. The added names replace
    columns of the table that have them.
    """
    hashed, number, size = (unused(docs, c) for c in ("sort_hash", "sort_id", "sort_size"))
    keyed = docs.withColumns({
        hashed: F.xxhash64(F.col(text)),
        number: F.coalesce(F.col(id).cast("long"), F.lit(-SHIFT)),
        size: F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1,
    })
    table = keep(keyed.select(hashed, number, size))
    try:
        total = table.agg(F.sum(size)).first()[0] or 0
        per_shard = max(1, -(-total // (shards * part_bytes)))
        parts = shards * per_shard
        starts = beside_groups(table, boundaries(table, parts, total, tolerance), together * total / parts) if total else []
        rows_before = [0, *map(int, counted(table, starts)[1])] if starts else [0] * parts
    finally:
        table.unpersist()
    keys = Keys.of(starts)
    first_row = [rows_before[p] - rows_before[p - p % per_shard] for p in range(parts)]

    @F.arrow_udf("int")
    def part_of(hashes: pa.Array, ids: pa.Array) -> pa.Array:
        return pa.array(keys.below(hashes.to_numpy(), ids.to_numpy()).astype(np.int32))

    part, place = unused(keyed, "sort_part"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    moved = (
        keyed.withColumn(part, part_of(hashed, number))
        .repartitionById(parts, F.col(part))
        .sortWithinPartitions(hashed, number)
        .withColumn(number, place)  # the row's place in its partition
    )
    added = {"size": F.col(size), "shard": F.expr(f"int({part} div {per_shard})"),
             "slot": F.element_at(F.array(*map(F.lit, first_row)), F.col(part) + 1).cast("long") + F.col(number)}
    return moved.select(*[F.col(c) for c in docs.columns if c.lower() not in added], *[e.alias(c) for c, e in added.items()])


def document_shards(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """The shard and place of every document, with the checksum of the text that arrived there."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return in_byte_shards(docs, shards).select(
        "doc_id", "size", F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
