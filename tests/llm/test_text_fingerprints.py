"""Fingerprints, and the search for near ones against a comparison of all pairs."""

import random

import pytest
from pyspark.sql import functions as F

from lifetide.llm import text_fingerprints as prints


def bits_apart(a, b):
    return (int(a, 16) ^ int(b, 16)).bit_count()


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(6)
    word = lambda: "".join(pick.choices("abcdefghijklmnopqrstuvwxyzé𝄞", k=pick.randint(2, 9)))
    return [" ".join(word() for _ in range(n)) for n in (1, 2, 5, 20, 60, 200, 1000, 40_000)] + ["", None, "A", "a"]


def test_likeness_follows_the_texts(spark, texts):
    halves = [t[: len(t) // 2] + t[::-1][len(t) - len(t) // 2 :] if t else "" for t in texts]
    slight = [t[:-2] + "zz" if t else "" for t in texts]
    rows = list(zip(range(len(texts)), texts, slight, halves, texts[1:] + texts[:1]))
    df = spark.createDataFrame(rows, "id int, text string, slight string, half string, other string")
    own = prints.fingerprint("text")
    got = df.select("id", own.alias("own"), *[prints.likeness(own, prints.fingerprint(c)).alias(c) for c in ("text", "slight", "half", "other")]).orderBy("id").collect()
    assert all(r["text"] == 1.0 and len(r.own) == 32 for r in got)
    for r in got[3:8]:
        assert r.slight > 0.8 > r.half > 0.3 > r.other, r
    assert got[8].own == got[9].own and got[10].own == got[11].own


@pytest.mark.parametrize("radius, known", [(7, 100), (7, 10**9), (3, 100), (0, 100), (12, 100)])
def test_every_near_fingerprint_is_found(spark, monkeypatch, radius, known):
    pick = random.Random(radius)
    found = [pick.getrandbits(128) for _ in range(40)]
    for base in found[:20]:
        for flips in (1, 2, radius, radius + 1, radius + 1, 20):
            bits = pick.sample(range(128), flips)
            found.append(base ^ sum(1 << b for b in bits))
    # Many that differ only in one number, at its edges.
    found += [found[0] ^ ((1 << radius) - 1), found[0] ^ (((1 << radius) - 1) << 121 if radius < 8 else 0), 0, (1 << 128) - 1]
    names = [f"{x:032x}" for x in found]
    plan = prints.tables(radius, known)
    monkeypatch.setattr(prints, "tables", lambda *_: plan)
    every = spark.createDataFrame([(x, 1) for x in names + names[:5] + [None]], "fingerprint string, found int")
    asked = every.where(F.col("fingerprint").isin(names[::3]))
    got = sorted(tuple(r) for r in prints.within_radius(asked, every, radius).collect())
    want = sorted((a, b, bits_apart(a, b)) for a in set(names[::3]) for b in set(names) if bits_apart(a, b) <= radius)
    assert got == want


def test_counts_of_near_rows(spark):
    a, b, c = "0" * 32, "0" * 31 + "7", "f" * 32
    rows = [(i, x) for i, x in enumerate([a, a, a, b, c, c, None])]
    docs = spark.createDataFrame(rows, "asked int, fingerprint string")
    got = {r.asked: r.n_near for r in prints.near_counts(docs, F.col("asked") % 2 == 0).collect()}
    assert got == {0: 3, 1: None, 2: 3, 3: None, 4: 1, 5: None, 6: None}
    assert prints.near_counts(docs.limit(0), F.lit(True)).count() == 0


def test_a_radius_beyond_the_tables():
    with pytest.raises(ValueError):
        prints.tables(40, 10)
