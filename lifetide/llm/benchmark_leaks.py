"""Passages of benchmarks in training documents, found despite small edits.

By the q-gram lemma a copy of a passage of m characters with at most e edits keeps at
least m - q + 1 - q*e of its runs of q characters, and keeps them in order, shifted by
at most e against each other. So the runs that a document shares with a passage are
counted in overlapping bands of such shifts; only where a band holds enough of them is
the text aligned with the passage.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifetide.llm.columns import unused
from lifetide.sources.tables import read_table

Q = 12
#: Items are searched in passages of this many characters, starting every half of it.
PASSAGE = 80
EDIT_SHARE = 0.06
BASE = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS = 22
#: Most characters of benchmark items that one call takes; more are searched in several calls.
MOST_CHARACTERS = 20_000_000
LEAKS = "array<struct<item:bigint,start:int,stop:int,edits:int>>"
LEAK_TYPE = pa.struct([("item", pa.int64()), ("start", pa.int32()), ("stop", pa.int32()), ("edits", pa.int32())])


@lru_cache(maxsize=1)
def folding() -> np.ndarray:
    """For each code point its lower case if it is a letter or digit, else a space."""
    lower = (x.lower() if (x := chr(i)).isalnum() else " " for i in range(sys.maxunicode + 1))
    return np.fromiter((ord(x[0]) for x in lower), np.uint32, sys.maxunicode + 1)


def folded(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Letters and digits in lower case, one space for all between, and their places in the text."""
    c = folding()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    held = c != 32
    held[1:] |= c[:-1] != 32
    at = np.flatnonzero(held)
    return c[at], at


def runs(c: np.ndarray) -> np.ndarray:
    """A hash of each run of Q characters."""
    if len(c) < Q:
        return np.zeros(0, np.uint64)
    power = lambda n: np.uint64(pow(int(BASE), n, 1 << 64))
    two = c[:-1] * BASE + c[1:]
    four = two[:-2] * power(2) + two[2:]
    eight = four[:-4] * power(4) + four[4:]
    return eight[:-4] * power(4) + four[8:]


def edits_in(passage: list[int], text: list[int], band: int) -> tuple[int, int]:
    """Fewest edits that turn the passage into some part of the text, and where that part
    ends. The part starts within the first ``band`` + 1 characters, and the alignment
    shifts no further than that."""
    far = len(passage) + band
    row = [0] * (band + 1)  # row[k]: passage[:i] against the text up to i + k
    for i, p in enumerate(passage):
        left, new = far, []
        for k in range(band + 1):
            j = i + k
            best = row[k] + (j >= len(text) or text[j] != p)
            if k < band and row[k + 1] + 1 < best:
                best = row[k + 1] + 1
            if left + 1 < best:
                best = left + 1
            left = best
            new.append(best)
        row = new
    least = min(row)
    return least, min(len(text), len(passage) + row.index(least))


@dataclass
class Passages:
    """The passages of all items with an index of their runs."""

    items: list[int]
    texts: list[np.ndarray]
    edits: np.ndarray
    needed: np.ndarray
    grams: np.ndarray
    firsts: np.ndarray
    passage: np.ndarray
    offset: np.ndarray
    maybe: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[int, str]]) -> Passages:
        items, texts = [], []
        for item, text in rows:
            c, _ = folded(text.strip() if text else "")
            last = max(0, len(c) - PASSAGE)
            for start in sorted({*range(0, last, PASSAGE // 2), last}):
                if len(c) >= Q:
                    items.append(item)
                    texts.append(c[start : start + PASSAGE])
        sizes = np.array([len(t) for t in texts], np.int64)
        edits = np.minimum(sizes * EDIT_SHARE, (sizes - Q) / Q).astype(np.int64)  # so that one run stays at least
        hashes = [runs(t.astype(np.uint64)) for t in texts]
        flat = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        order = np.argsort(flat, kind="stable")
        grams, firsts = np.unique(flat[order], return_index=True)
        count = [len(h) for h in hashes]
        maybe = np.zeros(1 << FILTER_BITS, bool)
        maybe[grams >> np.uint64(64 - FILTER_BITS)] = True
        return cls(
            items, texts, edits, sizes - Q + 1 - Q * edits, grams, np.append(firsts, len(flat)), np.repeat(np.arange(len(texts)), count)[order],
            np.concatenate([np.arange(n) for n in count] or [np.zeros(0, np.int64)])[order], maybe,
        )

    def find(self, text: str) -> list[dict]:
        """The parts of the text that match passages; parts of one item that touch are one."""
        c, places = folded(text)
        hashes = runs(c.astype(np.uint64))
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(64 - FILTER_BITS)])
        if not len(at) or not len(self.grams):
            return []
        gram = np.minimum(np.searchsorted(self.grams, hashes[at]), len(self.grams) - 1)
        true = self.grams[gram] == hashes[at]
        at, gram = at[true], gram[true]
        times = self.firsts[gram + 1] - self.firsts[gram]
        entry = np.repeat(self.firsts[gram] - np.cumsum(times) + times, times) + np.arange(times.sum())
        passage, shift = self.passage[entry], np.repeat(at, times) - self.offset[entry]
        # Bands start every e+1 shifts and are 2e+1 wide, so any e+1 neighbouring shifts lie in one.
        step = self.edits[passage] + 1
        band = shift // step
        overlaps = shift - band * step < step - 1
        keys = np.concatenate([np.stack([passage, band]), np.stack([passage, band - 1])[:, overlaps]], axis=1)
        if not keys.shape[1]:
            return []
        bands, shared = np.unique(keys, axis=1, return_counts=True)
        found = []
        for p, b in bands[:, shared >= self.needed[bands[0]]].T.tolist():
            e = int(self.edits[p])
            start, width = b * (e + 1) - e, 4 * e + 1
            part = [0] * -start + c[max(0, start) : max(0, start + len(self.texts[p]) + width)].tolist()
            n, stop = edits_in(self.texts[p].tolist(), part, width)
            if n <= e:
                stop += start
                found.append((self.items[p], max(0, stop - len(self.texts[p])), stop, n))
        merged: list[dict] = []
        for item, start, stop, n in sorted(found):
            start, stop = int(places[start]), int(places[stop - 1]) + 1
            if merged and merged[-1]["item"] == item and start <= merged[-1]["stop"]:
                merged[-1]["stop"] = max(stop, merged[-1]["stop"])
                merged[-1]["edits"] = max(n, merged[-1]["edits"])
            else:
                merged.append({"item": item, "start": start, "stop": stop, "edits": n})
        return merged


def with_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", into: str = "leaks", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Adds ``into``: the places in each text that repeat a passage of a benchmark item.

    Each is (item, start, stop, edits) in code points, edits the most in one passage.
    Case, punctuation and spacing do not count. An excerpt of 120 characters or more, or
    a whole shorter item, is found if at most 6 in 100 characters are edited. Items under
    12 letters and digits and null texts match nothing; of repeated items each is reported
    once by its id. The benchmark is sent to every task, so its size is checked first.
    ``into`` must not be a column of the table yet.
    """
    if into.lower() in (c.lower() for c in docs.columns):
        raise ValueError(f"the table already has a column {into}")
    items = benchmark.select(F.col(item).cast("long"), F.col(item_text)).where(F.col(item_text).isNotNull())
    size = items.agg(F.sum(F.length(items[1]))).first()[0] or 0
    if size > MOST_CHARACTERS:
        raise ValueError(f"the benchmark has {size} characters; search it in parts of at most {MOST_CHARACTERS}")
    passages = Passages.of([tuple(r) for r in items.distinct().collect()])

    @F.arrow_udf(LEAKS)
    def leaks(texts: pa.Array) -> pa.Array:
        return pa.array([passages.find(t.as_py()) if t.is_valid else [] for t in texts], pa.list_(LEAK_TYPE))

    return docs.withColumn(into, leaks(F.col(text)))


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that repeat no passage of the benchmark."""
    name = unused(docs, "leaks")
    return with_leaks(docs, benchmark, text, name).where(F.size(name) == 0).select(*docs.columns)


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every place where a document repeats a benchmark item."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = with_leaks(docs, read_table(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", F.col("leak.item").alias("item_id"), "leak.start", "leak.stop", "leak.edits")
