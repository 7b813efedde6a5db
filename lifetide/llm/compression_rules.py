"""Quality rules on repetition and compressibility.

Boilerplate and spam repeat themselves and compress far below prose; keys, dumps
and encoded binaries hardly compress at all. Each text is compressed as a whole
and in fixed chunks, and both ratios (compressed / original bytes) must lie in a
band that depends on the length, because short inputs compress worse. How well good
text compresses differs between corpora, so the bands are taken from texts known to be good.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifetide.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
WINDOW = 5

#: Smallest lengths in bytes of the classes that get bands of their own.
LENGTHS = (100, 175, 250, 350, 500, 700, 1000, 1400, 2000, 2800, 4000, 5600, 8000, 11000, 16000)
#: This share of good texts lies below the band of a class, and the same share above it.
OUTSIDE = 0.002
#: Bands are widened by this much, as the known texts do not show the whole spread.
MARGIN = 0.005
#: So many good texts, or chunks of them, give a class a band of its own.
ENOUGH = 50
#: Ratios are counted to so many decimals, so the counts stay few at any size of the table.
DECIMALS = 5

FIELDS = {
    "n_words": pa.int64(),
    "word_chars": pa.int64(),
    "n_symbols": pa.int64(),
    "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(),
    "base_failed": pa.bool_(),
    "whole_ratio": pa.float64(),
    "n_chunks": pa.int64(),
    "n_bad_chunks": pa.int64(),
    "kept": pa.bool_(),
}
SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, whole_ratio double, n_chunks long, n_bad_chunks long, kept boolean"
)


@dataclass(frozen=True)
class Limits:
    """Bounds of the rules.

    bands: (smallest length in bytes, lowest ratio, highest ratio), by length.
    A text fails if its ratio leaves the band of its length, or if more than
    ``bad_chunk_share`` of its chunks leave ``chunk_band``, by default the band of the
    chunk length. The bands given here hold for any prose in European languages and
    only catch text of repeated phrases and base64; ``learned_limits`` finds closer ones.
    """

    bands: tuple[tuple[int, float, float], ...] = (
        (0, 0.0, 9.9),
        (100, 0.25, 1.25),
        (250, 0.28, 0.90),
        (500, 0.28, 0.80),
        (1000, 0.26, 0.74),
        (4000, 0.22, 0.70),
        (16000, 0.16, 0.68),
    )
    chunk_bytes: int = 1024
    chunk_band: tuple[float, float] | None = None
    bad_chunk_share: float = 0.5
    min_words: int = 10
    max_repeat_percent: int = 20
    level: int = 3

    def fits(self, n_bytes: int, ratio: float) -> bool:
        low, high = self.band(n_bytes)
        return low <= ratio <= high

    def band(self, n_bytes: int) -> tuple[float, float]:
        return next((lo, hi) for least, lo, hi in reversed(self.bands) if n_bytes >= least)


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of five that occurs at least twice."""
    if len(words) <= WINDOW:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    windows = ids[: len(ids) - WINDOW + 1]
    for k in range(1, WINDOW):
        # Pairs (window so far, next word) as numbers, renumbered so that they stay small.
        windows = windows * len(numbers) + ids[k : len(ids) - WINDOW + 1 + k]
        if len(numbers) ** (k + 1) > 2**31 and k < WINDOW - 1:
            windows = np.unique(windows, return_inverse=True)[1]
    _, which, count = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(count[which] > 1)
    change = np.zeros(len(ids) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(change)))


def chunk_ratios(text: bytes, size: int, compressor: zstandard.ZstdCompressor) -> list[float]:
    """How well each chunk compresses; the last one reaches back to the full size. None for a text of at most one chunk."""
    if len(text) <= size:
        return []
    return [len(compressor.compress(text[at : at + size])) / size for at in (*range(0, len(text) - size, size), len(text) - size)]


def judge(text: bytes, limits: Limits, compressor: zstandard.ZstdCompressor) -> tuple:
    """The values of FIELDS for one text in UTF-8."""
    words = text.split()  # bytes.split: at space, \t, \n, \v, \f and \r only
    continuation = len(text) - len(text.translate(None, bytes(range(0x80, 0xC0))))
    word_chars = sum(map(len, words)) - continuation
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    repeats = repeated_words(words)
    failed = len(words) < limits.min_words or 100 * repeats > limits.max_repeat_percent * len(words)
    ratio = len(compressor.compress(text)) / len(text) if text else None
    chunks = chunk_ratios(text, limits.chunk_bytes, compressor)
    low, high = limits.chunk_band or limits.band(limits.chunk_bytes)
    bad = sum(not low <= r <= high for r in chunks)
    kept = not failed and limits.fits(len(text), ratio) and bad <= limits.bad_chunk_share * len(chunks)
    return (
        len(words), word_chars, len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)), repeats, failed, ratio, len(chunks), bad, kept,
    )


def with_quality(docs: DataFrame, text: str = "text", into: str = "quality", limits: Limits = Limits()) -> DataFrame:
    """Adds the struct column ``into`` (fields as in SCHEMA) for the text column.

    A null text counts as empty: no words, ``whole_ratio`` null, not kept. Every
    row is judged by itself, so repeated rows get equal results and an empty table
    gives an empty one. ``into`` must not be a column of the table yet.
    """
    if into.lower() in (c.lower() for c in docs.columns):
        raise ValueError(f"the table already has a column {into}")

    @F.arrow_udf(SCHEMA)
    def quality(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=limits.level)
        rows = [judge(x.as_buffer().to_pybytes() if x.is_valid else b"", limits, compressor) for x in texts.cast(pa.binary())]
        columns = zip(*rows) if rows else [()] * len(FIELDS)
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, FIELDS.values())], names=list(FIELDS)
        )

    return docs.withColumn(into, quality(F.col(text)))


def learned_limits(docs: DataFrame, good: DataFrame, id: str = "doc_id", text: str = "text", limits: Limits = Limits()) -> Limits:
    """``limits`` with bands between which nearly all good texts lie that pass the word rules.

    good: ids of good documents, all of which count. Lengths with fewer than ENOUGH texts
    keep the given band.
    """
    chosen = good.select(F.col(good.columns[0]).alias(id)).distinct()
    rows = docs.select(id, F.col(text).alias("text"))

    @F.arrow_udf("array<double>")
    def chunks(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=limits.level)
        return pa.array([chunk_ratios(x.as_buffer().to_pybytes(), limits.chunk_bytes, compressor) if x.is_valid else [] for x in texts.cast(pa.binary())], pa.list_(pa.float64()))

    judged = with_quality(rows, limits=limits)
    # Class 0 is for chunks; texts shorter than all classes are not measured.
    least = F.expr(f"coalesce(array_max(filter(array{LENGTHS}, n -> n <= octet_length(text))), -1)")
    whole = F.array(F.struct(least.alias("least"), F.col("quality.whole_ratio").alias("ratio")))
    parts = F.transform(chunks("text"), lambda r: F.struct(F.lit(0).alias("least"), r.alias("ratio")))
    passed = judged.select(id, F.when(~F.col("quality.base_failed"), F.concat(whole, parts)).alias("found"))
    # Texts are measured where they lie, and only ratios move to meet the ids. A semi join, or the
    # filter that inline() implies, would sink below the measuring and move texts or measure twice.
    found = (
        passed.join(chosen, id).select(F.inline_outer("found")).where("least >= 0")
        .groupBy("least", F.round("ratio", DECIMALS).alias("ratio")).agg(F.count("*").alias("times")).groupBy("least")
        .agg(F.percentile("ratio", F.array(F.lit(OUTSIDE), F.lit(1 - OUTSIDE)), F.col("times")).alias("band"), F.sum("times").alias("n"))
        .where(F.col("n") >= ENOUGH).collect()
    )
    bands = {r.least: (r.band[0] - MARGIN, r.band[1] + MARGIN) for r in found}
    chunk_band = bands.pop(0, limits.chunk_band)
    lengths = sorted({*LENGTHS, *(least for least, _, _ in limits.bands)})
    return replace(limits, chunk_band=chunk_band, bands=tuple((n, *bands.get(n, limits.band(n))) for n in lengths))


def keep_good(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The documents that pass, with their own columns."""
    name = "quality_" + "_".join(docs.columns)  # longer than, so unlike, every column name
    return with_quality(docs, into=name, limits=limits).where(F.col(name)["kept"]).select(*[docs[c] for c in docs.columns])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts and the verdict for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    good = read_table(spark, folder, "labels").where("quality = 1").select("doc_id")
    return with_quality(docs, limits=learned_limits(docs, good)).select("doc_id", "quality.*")
