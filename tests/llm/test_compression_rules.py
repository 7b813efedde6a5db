"""Quality rules against a direct count on texts made up for the test."""

import random
import re
from collections import Counter

import pytest
import zstandard
from pyspark.sql import Row

from lifetide.llm import compression_rules


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)), len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("etaoinshrdlu", k=pick.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    some = [None, "", " \n\t ", "one", "a b c d e", "a b c d e a b c d e", "ü ß\x1fx  y\n\nü\nü", "# a\n# a\n|<>&"]
    some += [" ".join(pick.choice("abc") for _ in range(pick.randint(1, 60))) for _ in range(60)]
    some += [prose(1, 300), prose(1, 300), prose(2, 40_000), "same line again\n" * 5000]
    some += ["".join(pick.choices("".join(map(chr, range(33, 127))), k=3000))]
    return some


def test_counts_equal_a_direct_count(spark, texts):
    docs = spark.createDataFrame([Row(doc_id=i, text=t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r for r in compression_rules.with_quality(docs).select("doc_id", "quality.*").collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        assert tuple(got[i])[1:7] == counted(t), t and t[:80]
        assert not (got[i].kept and got[i].base_failed)


def test_prose_stays_and_repetition_and_noise_go(spark):
    noise = "".join(random.Random(5).choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/", k=6000))
    phrases = [prose(i, 3) for i in range(4)]
    pick = random.Random(6)
    templated = " ".join(f"{pick.choice(phrases)} {pick.randint(0, 9)}" for _ in range(900))
    rows = [(1, prose(1, 30)), (2, prose(2, 900)), (3, " ".join(noise[i : i + 60] for i in range(0, 6000, 60))), (4, templated)]
    docs = spark.createDataFrame(rows, "quality long, text string")
    kept = compression_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r.quality for r in kept.collect()) == [1, 2]


def test_learned_limits_catch_what_passes_the_word_rules(spark):
    def narrow(seed):  # made-up junk: no phrase comes twice, but few letters are used
        pick = random.Random(seed)
        return " ".join("".join(pick.choices("etaoin", k=pick.randint(4, 9))) for _ in range(320))

    rows = [(i, prose(i, 360)) for i in range(120)] + [(1000 + i, narrow(i)) for i in range(10)] + [(2000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert compression_rules.keep_good(docs).count() == 130
    limits = compression_rules.learned_limits(docs, docs.where("doc_id < 80").select("doc_id"))
    kept = {r.doc_id for r in compression_rules.keep_good(docs, limits).collect()}
    assert max(kept) < 1000 and len(kept & set(range(80, 120))) >= 36
    low, high = limits.chunk_band
    assert compression_rules.Limits().band(1024)[0] < low < high < compression_rules.Limits().band(1024)[1]
    assert limits.band(300) == compression_rules.Limits().band(300)
    nothing = compression_rules.learned_limits(docs, docs.limit(0).select("doc_id"))
    assert all(nothing.band(n) == compression_rules.Limits().band(n) for n in (0, 120, 700, 5000, 99_999))


def test_chunks_cover_the_whole_text():
    compressor = zstandard.ZstdCompressor(level=3)
    text = prose(1, 1000).encode()
    count = lambda n: len(compression_rules.chunk_ratios(text[:n], 1024, compressor))
    assert [count(n) for n in (0, 1024, 1025, 2047, 2048, 2049, 3072)] == [0, 0, 2, 2, 2, 3, 3]
    *others, last = compression_rules.chunk_ratios(text[:2048] + b"a" * 1000, 1024, compressor)
    assert len(others) == 2 and last < 0.1 < min(others)


def test_empty_table_and_taken_name(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert compression_rules.with_quality(empty).count() == 0
    with pytest.raises(ValueError):
        compression_rules.with_quality(empty, into="Text")


def test_every_good_text_counts(spark):
    # Made-up texts: very many short ones, and just enough longer ones for a band of their own.
    short = spark.range(60_000).selectExpr("id doc_id", "'too short to measure' text")
    longer = spark.createDataFrame([(100_000 + i, prose(i, 60)[:349]) for i in range(compression_rules.ENOUGH)], "doc_id long, text string")
    docs = short.unionByName(longer)
    limits = compression_rules.learned_limits(docs, docs.select("doc_id"))
    assert limits.band(300) != compression_rules.Limits().band(300)
