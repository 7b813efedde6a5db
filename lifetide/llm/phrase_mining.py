"""Collocations: phrases whose words stand together more often than chance has it.

The corpus is cut into shards, and each shard's words get an FM-index in both directions.
A phrase is an interval in either index; extending all intervals of one length by a word
to the left or right gives every longer phrase with its count. Only counts leave a shard,
and Spark sums them. Phrases of three words and more are counted in a second pass, and
only where every pair of neighbouring words in them is frequent, which most are not.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifetide.llm.similar_sets import FACTOR, mixed, word_hashes
from lifetide.runtime import new_run_dir
from lifetide.sources.tables import read_table

#: Words of a shard. A shard may have one text more.
SHARD_WORDS = 1 << 20
#: Bytes of text that are taken apart at once.
PIECE_BYTES = 1 << 20
#: Phrases that leave a shard at once.
SENT = 100_000
#: The most bits that tell frequent pairs from others. With too few, more phrases are counted in vain.
FILTER_BITS = 1 << 26
BREAKS = r"[.,;:!?\n-\r]+"
COUNTS = "lang string, phrase string, count long"


class Direction:
    """An FM-index of word numbers below ``size``, in which 0 ends pieces.

    Suffixes are ordered by their first ``depth`` words, which is enough to find phrases
    of that many words.
    """

    def __init__(self, words: np.ndarray, size: int, depth: int):
        key, top = words.astype(np.int64), size
        for k in range(1, depth):
            if top * size >= 1 << 63:
                key = np.unique(key, return_inverse=True)[1]
                top = int(key.max()) + 1
            key = key * size + np.roll(words, -k)
            top *= size
        #: The word before each suffix, in the order of the suffixes.
        self.before = words[np.argsort(key) - 1]
        #: The place of the suffix that is longer by that word.
        self.longer = np.empty(len(words), np.int64)
        self.longer[np.argsort(self.before, kind="stable")] = np.arange(len(words))


class Phrases:
    """All phrases of some length: their words, counts, and where their intervals start in
    the index of the text (``left`` extends it) and of the reversed text (``right`` does)."""

    def __init__(self, words: np.ndarray, left: np.ndarray, right: np.ndarray, count: np.ndarray):
        self.words, self.left, self.right, self.count = words, left, right, count

    def __getitem__(self, chosen: np.ndarray | slice) -> Phrases:
        return Phrases(self.words[chosen], self.left[chosen], self.right[chosen], self.count[chosen])


class PhraseIndex:
    """The phrases of up to ``depth`` words in a sequence of word numbers, in which 0 ends pieces."""

    def __init__(self, words: np.ndarray, size: int, depth: int):
        self.sequence, self.size, self.depth = words, size, depth

    @cached_property
    def text(self) -> Direction:
        return Direction(self.sequence, self.size, self.depth)

    @cached_property
    def reversed(self) -> Direction:
        return Direction(self.sequence[::-1], self.size, self.depth)

    def single(self) -> Phrases:
        count = np.bincount(self.sequence, minlength=self.size)
        starts = np.cumsum(count) - count
        word = np.flatnonzero(count)
        word = word[word > 0]
        return Phrases(word[:, None], starts[word], starts[word], count[word])

    def extended(self, phrases: Phrases, to_left: bool) -> Phrases:
        """Every phrase that is one of these with one more word."""
        index, own, other = (self.text, phrases.left, phrases.right) if to_left else (self.reversed, phrases.right, phrases.left)
        parent = np.repeat(np.arange(len(own)), phrases.count)
        ends = np.cumsum(phrases.count)
        rows = np.arange(len(parent)) + np.repeat(own - (ends - phrases.count), phrases.count)
        key, first, count = np.unique(parent * self.size + index.before[rows], return_index=True, return_counts=True)
        parent, word = np.divmod(key, self.size)
        # In the other index, the longer phrases lie within the interval of the shorter one, ordered by the new word.
        inside = np.cumsum(count) - count - (ends - phrases.count)[parent]
        real = word > 0
        parent, word, count = parent[real], word[real], count[real]
        own, other = index.longer[rows[first[real]]], other[parent] + inside[real]
        words = phrases.words[parent]
        if to_left:
            return Phrases(np.column_stack([word, words]), own, other, count)
        return Phrases(np.column_stack([words, word]), other, own, count)


class Shard:
    """The words of one language's texts, as numbers."""

    def __init__(self, lang: str, pieces: list[pa.DictionaryArray]):
        self.lang = lang
        column = pa.chunked_array(pieces).unify_dictionaries()
        self.names = column.chunk(column.num_chunks - 1).dictionary
        numbers = np.concatenate([c.indices.to_numpy() for c in column.chunks])
        # "\n" stands between pieces and gets number 0; what lies between neighbouring blanks is no word.
        line, none = (pc.index(self.names, x).as_py() for x in ("\n", ""))
        number = np.arange(1, len(self.names) + 1, dtype=np.int32)
        number[line] = 0
        self.words = number[numbers[numbers != none]]

    def rows(self, phrases: Phrases) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(phrases.count), SENT):
            part = phrases[at : at + SENT]
            words = [self.names.take(pa.array(column - 1)) for column in part.words.T]
            yield counted(self.lang, pc.binary_join_element_wise(*words, " "), part.count)

    def frequent(self, pairs: np.ndarray, held: np.ndarray) -> np.ndarray:
        """Which of these pairs of words the filter ``held`` has."""
        own = self.hashes[pairs - 1]
        return is_held(pair_keys(self.lang, own[:, 0], own[:, 1]), held)

    @cached_property
    def hashes(self) -> np.ndarray:
        names = pc.if_else(pc.is_in(self.names, value_set=pa.array(["", "\n"])), "-", self.names)
        return word_hashes(" ".join(names.to_pylist()).encode())


def counted(lang: str, phrase: pa.Array, count: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.repeat(lang, len(phrase)), phrase, pa.array(count, pa.int64())], ["lang", "phrase", "count"])


def pair_keys(lang: str, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A number for each pair of words, given the hashes of the words."""
    return mixed(first * np.uint64(FACTOR) + second + np.uint64(xxhash.xxh3_64_intdigest(lang)))


def is_held(keys: np.ndarray, held: np.ndarray) -> np.ndarray:
    at = keys % np.uint64(64 * len(held))
    return (held[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    """Shards of (lang, text) rows, one language each."""
    held: dict[str, list[pa.DictionaryArray]] = {}
    words = 0
    for batch in batches:
        step = max(1, PIECE_BYTES * len(batch) // max(1, batch.nbytes))
        for at in range(0, len(batch), step):
            part = batch.slice(at, step)
            for lang in part.column(0).unique().to_pylist():
                text = part.column(1).filter(pc.equal(part.column(0), lang))
                text = pc.replace_substring_regex(pc.ascii_lower(text), BREAKS, " \n ")
                text = pc.binary_join_element_wise(pc.replace_substring(text, "\t", " "), "\n", " ")
                found = pc.list_flatten(pc.split_pattern(text, " "))
                # Every dictionary has the two entries that are no words.
                held.setdefault(lang, []).append(pa.concat_arrays([found, pa.array(["\n", ""])]).dictionary_encode())
                words += len(found)
            if words > SHARD_WORDS:
                yield from (Shard(*x) for x in held.items())
                held, words = {}, 0
    yield from (Shard(*x) for x in held.items())


def count_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of all words, of pairs, and of the empty phrase, which every word ends."""
    for shard in shards(batches):
        index = PhraseIndex(shard.words, len(shard.names) + 1, 2)
        single = index.single()
        yield counted(shard.lang, pa.array([""]), np.array([single.count.sum()]))
        yield from shard.rows(single)
        yield from shard.rows(index.extended(single, to_left=False))


def count_long(batches: Iterator[pa.RecordBatch], most: int, held: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Counts of phrases of 3 to ``most`` words in which every pair may be frequent."""
    for shard in shards(batches):
        index = PhraseIndex(shard.words, len(shard.names) + 1, most)
        found = index.extended(index.single(), to_left=False)
        found = found[shard.frequent(found.words, held)]
        for length in range(3, most + 1):
            to_left = length % 2 == 1
            found = index.extended(found, to_left)
            found = found[shard.frequent(found.words[:, :2] if to_left else found.words[:, -2:], held)]
            yield from shard.rows(found)


def pair_filter(pairs: DataFrame) -> np.ndarray:
    """Bits that are set for each of the (lang, phrase) pairs of words, FILTER_BITS at most."""
    bits = min(FILTER_BITS, 64 * (1 + pairs.count() // 4))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column(0).unique().to_pylist():
                own = batch.column(1).filter(pc.equal(batch.column(0), lang))
                hashes = word_hashes(" ".join(own.to_pylist()).encode())
                at = pair_keys(lang, hashes[::2], hashes[1::2]) % np.uint64(bits)
                word, bit = (at >> np.uint64(6)).view(np.int64), (np.uint64(1) << (at & np.uint64(63))).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(bit)], ["word", "bits"])

    # One row for each 64 bits at most.
    found = pairs.select("lang", "phrase").mapInArrow(places, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    held = np.zeros(bits // 64, np.uint64)
    held[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return held


def frequent_phrases(docs: DataFrame, most: int, least: int, text: str = "text", lang: str = "lang") -> DataFrame:
    """(lang, phrase, count) of all phrases of 1 to ``most`` words found ``least`` times or more.

    The empty phrase has each language's number of words, however small. Texts are
    lower-cased in A-Z. Phrases do not reach over ``. , ; : ! ?`` and line ends. Null
    languages are ``und``; null texts are empty. The counts are kept in the work folder.
    """
    spark, out = docs.sparkSession, new_run_dir(docs.sparkSession, "phrases")
    rows = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    summed = lambda counts: counts.groupBy("lang", "phrase").agg(F.sum("count").alias("count")).where(f"count >= {least} or phrase = ''")
    summed(rows.mapInArrow(count_short, COUNTS)).write.parquet(f"{out}/short")
    short = spark.read.parquet(f"{out}/short")
    if most < 3:
        return short.where("phrase not like '% %'") if most < 2 else short
    held = pair_filter(short.where("phrase like '% %'"))
    summed(rows.mapInArrow(lambda batches: count_long(batches, most, held), COUNTS)).where("phrase <> ''").write.parquet(f"{out}/long")
    return short.unionByName(spark.read.parquet(f"{out}/long"))


def collocations(
    docs: DataFrame, most: int = 3, least: int = 10, covered: int = 50, top: int | None = 2000,
    text: str = "text", lang: str = "lang",
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``top`` phrases of 2 to
    ``most`` words by score, or all.

    a: the phrase's count, ``least`` or more. It is cut in two where it holds together
    least; l and r count the two parts, and score is a million times a * a / (l * r),
    rounded down. n: the language's number of words. A phrase goes if a longer one around
    it has at least ``covered`` percent of its count. Ties go by a, then by phrase.
    """
    counts = frequent_phrases(docs, most, least, text, lang)
    words = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    phrases = counts.where("phrase like '% %'").withColumnRenamed("count", "a")
    size = F.size(words)
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, size).alias("rest"))
    for name, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(name), F.col("count").alias(count)), ["lang", name])
    exact = lambda c: F.col(c).cast("decimal(16,0)")
    cuts = cuts.select("lang", "phrase", "a", exact("a").alias("x"), exact("l").alias("y"), exact("r").alias("z"), "k", "l", "r")
    scored = cuts.select("lang", "phrase", "a", F.struct(F.expr("(x * x * 1000000BD) div (y * z)").alias("score"), "k", "l", "r").alias("cut"))
    scored = scored.groupBy("lang", "phrase", "a").agg(F.min("cut").alias("cut"))
    # Every shorter phrase within a phrase, with the highest count around it.
    inner = phrases.where(size > 2).select(
        "lang", F.explode(F.expr(
            "flatten(transform(sequence(2, size(split(phrase, ' ')) - 1), n -> transform("
            "sequence(1, size(split(phrase, ' ')) - n + 1), i -> array_join(slice(split(phrase, ' '), i, n), ' '))))"
        )).alias("phrase"), "a",
    ).groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(f"around is null or 100 * around < {covered} * a")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    ranked = kept.withColumn("rank", rank.cast("long"))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", F.col("count").alias("n"))
    return ranked.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two and three words in each language of ``documents``."""
    return collocations(read_table(spark, folder, "documents"))
