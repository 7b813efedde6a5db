"""Short fingerprints of texts: the more two texts share, the more bits their fingerprints share.

Every run of six bytes is a term, weighted by how often it occurs. Each term's hash votes on
every bit, and the majority sets it. Equal fingerprints and those that differ in few bits
are found through tables: the bits are cut into blocks, and for every choice of blocks a
table lists fingerprints by the chosen blocks, moved to the front. Fingerprints within the
radius agree on all blocks of some table.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from math import pi

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lifetide.llm.columns import unused
from lifetide.llm.similar_sets import FACTOR, mixed

TERM_BYTES = 6
#: Numbers of 64 bits in a fingerprint.
WORDS = 2
#: Fingerprints that share a place in a table by chance, at most, for each one that is looked up.
BY_CHANCE = 16
#: Parts of the places of a table, so that one with many fingerprints spreads over tasks.
SPREAD = 16
SEEDS = [np.uint64(FACTOR * (j + 1) % (1 << 64)) for j in range(WORDS)]
#: For each byte, 1 or -1 for each of its bits, highest first.
SIGNS = np.unpackbits(np.arange(256, dtype=np.uint8)).reshape(256, 8) * 2.0 - 1


def terms(text: bytes) -> np.ndarray:
    """Numbers of all runs of bytes, with a mark at both ends, so that every text has one."""
    marked = np.frombuffer(b"\x01" + text.lower() + b"\x02", np.uint8).astype(np.uint64)
    n = max(1, len(marked) - TERM_BYTES + 1)
    found = np.zeros(n, np.uint64)
    for k in range(min(TERM_BYTES, len(marked))):
        found = found << np.uint64(8) | marked[k : n + k]
    return found


def text_fingerprint(text: bytes) -> str:
    """32 hexadecimal digits. A term that occurs n times has weight 1 + ln(n)."""
    found = np.sort(terms(text))
    first = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
    weight = 1 + np.log(np.diff(np.append(first, len(found))))
    votes = []
    for seed in SEEDS:
        hashes = mixed(found[first] + seed).astype(">u8").view(np.uint8).reshape(-1, 8)
        votes += [np.bincount(column, weight, 256) for column in hashes.T]
    return np.packbits(np.array(votes) @ SIGNS > 0).tobytes().hex()


@F.arrow_udf(StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """The fingerprint of each text; null is as good as empty."""
    return pa.array([text_fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in text.cast(pa.binary())], pa.string())


def words(fingerprint: Column | str) -> list[Column]:
    """The fingerprint's 64-bit numbers."""
    return [F.conv(F.substring(fingerprint, 16 * k + 1, 16), 16, -10).cast("long") for k in range(WORDS)]


def distance(a: list[Column], b: list[Column]) -> Column:
    """In how many bits two fingerprints differ, given their numbers."""
    return reduce(Column.__add__, [F.bit_count(x.bitwiseXOR(y)) for x, y in zip(a, b)])


def likeness(a: Column | str, b: Column | str) -> Column:
    """How alike two texts are by their fingerprints, from 0 to 1: the cosine of their weighted terms."""
    return F.greatest(F.lit(0.0), F.cos(distance(words(a), words(b)) * pi / (64 * WORDS)))


def tables(radius: int, known: int) -> list[list[int]]:
    """Masks over the fingerprint's numbers, so that fingerprints within the radius agree under
    one. More known fingerprints take more bits in a mask, and so more tables."""
    least = radius // WORDS  # in one of the numbers, so few bits differ at most
    if least > 15:
        raise ValueError(f"a radius of {radius} is too large to search by tables")
    chosen = 1
    while chosen < 6 and known > BY_CHANCE << (64 * chosen // (least + chosen)):
        chosen += 1
    blocks = least + chosen
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [sum((1 << edges[k + 1]) - (1 << edges[k]) for k in some) for some in combinations(range(blocks), chosen)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    return [[signed(m) if w == k else 0 for w in range(WORDS)] for k in range(WORDS) for m in masks]


def within_radius(asked: DataFrame, known: DataFrame, radius: int = 7) -> DataFrame:
    """(fingerprint, found, distance): for every distinct fingerprint of ``asked`` all distinct
    ones of ``known`` that differ in ``radius`` bits or fewer, itself included.

    Both tables need a column ``fingerprint``; others and nulls are ignored.
    """
    own = lambda df, names: df.where("fingerprint is not null").select("fingerprint").distinct().select("fingerprint", *[w.alias(n) for w, n in zip(words("fingerprint"), names)])
    left, right = [f"a{k}" for k in range(WORDS)], [f"b{k}" for k in range(WORDS)]
    asked, known = own(asked, left), own(known, right).withColumnRenamed("fingerprint", "found")
    masks = tables(radius, known.count())
    masked = lambda names, mask: [F.col(n).bitwiseAND(F.lit(m)) for n, m in zip(names, mask) if m][0]

    def placed(df: DataFrame, names: list[str]) -> DataFrame:
        each = F.array(*[F.struct(F.lit(i).alias("table"), masked(names, m).alias("key")) for i, m in enumerate(masks)])
        return df.select("*", F.explode(each).alias("place")).select(*df.columns, "place.*")

    # A pair is found where it agrees first, though it may agree in several tables.
    first = F.coalesce(*[F.when(masked(left, m) == masked(right, m), i) for i, m in enumerate(masks)])
    apart = distance([F.col(c) for c in left], [F.col(c) for c in right])
    places = placed(asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))), left)
    listed = placed(known.withColumn("part", F.pmod(F.xxhash64("found"), F.lit(SPREAD)).cast("int")), right)
    # Merged, as the places outgrow the few rows that Spark would take for small enough to broadcast.
    pairs = places.join(listed.hint("merge"), ["table", "key", "part"]).where((apart <= radius) & (first == F.col("table")))
    return pairs.select("fingerprint", "found", apart.cast("int").alias("distance"))


def near_counts(docs: DataFrame, asked: Column, radius: int = 7, name: str = "n_near") -> DataFrame:
    """Adds how many other rows have a fingerprint within the radius, to rows for which ``asked``
    holds; it is null for others. ``docs`` needs a column ``fingerprint``."""
    kept, n = unused(docs, "asked"), unused(docs, name)
    docs = docs.withColumn(kept, F.coalesce(asked, F.lit(False)))
    sizes = docs.groupBy(F.col("fingerprint").alias("found")).agg(F.count("*").alias("n"))
    wanted = docs.where(kept).select("fingerprint")
    found = within_radius(wanted, docs, radius).join(sizes, "found").groupBy("fingerprint").agg((F.sum("n") - 1).alias(n))
    # Only rows that ask meet the counts.
    return docs.where(kept).join(found, "fingerprint", "left").select(*docs.columns, n).unionByName(docs.where(~F.col(kept)).withColumn(n, F.lit(None).cast("long"))).drop(kept)
