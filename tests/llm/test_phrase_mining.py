"""Collocations against counting every phrase in Python, on texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from lifetide.llm import phrase_mining


def direct(rows, most=3, least=10, covered=50, top=2000):
    words, f = Counter(), defaultdict(Counter)
    for text, lang in rows:
        lang = "und" if lang is None else lang
        words[lang] += 0
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall("[^ \t]+", piece)
            words[lang] += len(w)
            for n in range(1, most + 1):
                f[lang].update(tuple(w[i : i + n]) for i in range(len(w) - n + 1))
    found = []
    for lang, counts in f.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        around = Counter()
        for p, a in candidates.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    around[p[i : i + n]] = max(around[p[i : i + n]], a)
        kept = []
        for p, a in candidates.items():
            score, k = min((10**6 * a * a // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
            if p not in around or 100 * around[p] < covered * a:
                kept.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, words[lang], -score))
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(5)
    names = ["New", "york", "city", "the", "a", "of", "é", "É", "𝄞", "x" * 50, "-", " ", "of it"]
    breaks = [" ", " ", " ", " ", "  ", "\t", ", ", "\n", ".", "\r\n", " ;"]
    text = lambda n: "".join(pick.choice(names) + pick.choice(breaks) for _ in range(n))
    found = [(None, "en"), ("", "en"), (" \t", None), ("...", "xx"), ("word", "one")]
    found += [(text(pick.randint(1, 60)), pick.choice(["en", "de", None, "und", ""])) for _ in range(300)]
    return found + [("New York City " * 3000, "en"), ("to be or not to be", "rare")] + found[10:30] * 2


@pytest.mark.parametrize("most, top", [(3, 2000), (5, 7), (2, None)])
def test_collocations(spark, rows, monkeypatch, most, top):
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 phrase", "2 count").repartition(3)
    got = [tuple(r) for r in phrase_mining.collocations(docs, most=most, top=top).collect()]
    assert sorted(got) == direct(rows, most, top=top)


def test_empty_table(spark):
    assert phrase_mining.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_both_directions_find_the_same_phrases():
    pick = np.random.default_rng(1)
    words = np.append(pick.integers(0, 5, 3000), 0).astype(np.int32)
    index = phrase_mining.PhraseIndex(words, 5, 4)
    counts = {}
    for turns in ((0, 0, 0), (1, 1, 1), (0, 1, 0), (1, 0, 0)):
        found = index.single()
        for to_left in turns:
            found = index.extended(found, bool(to_left))
        counts[turns] = sorted((*w, c) for w, c in zip(found.words.tolist(), found.count.tolist()))
    want = Counter(w for i in range(len(words) - 3) if 0 not in (w := tuple(words[i : i + 4].tolist())))
    assert all(x == sorted((*w, c) for w, c in want.items()) for x in counts.values())
    # A key that outgrows 64 bits orders suffixes as well.
    large = phrase_mining.PhraseIndex(words * (1 << 18), 1 << 21, 4)
    found = large.single()
    for _ in range(3):
        found = large.extended(found, True)
    assert found.count.sum() == sum(want.values()) and len(found.count) == len(want)


def test_several_shards(rows, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(phrase_mining, "SHARD_WORDS", 100)
    batch = pa.RecordBatch.from_pydict({"lang": [l or "und" for _, l in rows], "text": [t or "" for t, _ in rows]})
    monkeypatch.setattr(phrase_mining, "PIECE_BYTES", 500)
    many = list(phrase_mining.shards([batch]))
    assert len(many) > 20
    total = Counter()
    for counts in phrase_mining.count_short([batch]):
        for row in counts.to_pylist():
            total[row["lang"], row["phrase"]] += row["count"]
    assert total["rare", "to be"] == 2 and total["rare", ""] == 6 and total["one", "word"] == 1
