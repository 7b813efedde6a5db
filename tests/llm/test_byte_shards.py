"""Shards against a direct sort of small tables made up for the test."""

import random

import pytest

from lifetide.llm import byte_shards


def shards_of(df, n, **more):
    rows = byte_shards.in_byte_shards(df, n, **more).collect()
    found = {}
    for r in rows:
        found.setdefault(r.shard, []).append(r)
    for s in found.values():
        assert sorted(r.slot for r in s) == list(range(len(s)))
    return rows, found


@pytest.mark.parametrize("part_bytes", [1 << 30, 4000])
def test_shards_are_even_with_a_text_that_fills_a_third(spark, part_bytes):
    pick = random.Random(1)
    texts = ["copy " * 20] * 500 + [None, "", "ü" * 700] + ["x" * pick.randint(0, 200) + str(i) for i in range(1000)]
    df = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, shard string").repartition(5)
    rows, found = shards_of(df, 8, part_bytes=part_bytes)
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert all(r["text"] == texts[r.doc_id] and r["size"] == len((texts[r.doc_id] or "").encode()) + 1 for r in rows)
    sizes = [sum(r["size"] for r in s) for s in found.values()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 2 * 1500
    assert len({r.shard for r in rows if r["text"] == "copy " * 20}) < 8


def test_small_groups_of_equal_texts_stay_together(spark):
    texts = [f"text {i // 3} " * 3 for i in range(3000)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    rows, found = shards_of(df, 16)
    assert len({(r["text"], r.shard) for r in rows}) == 1000
    sizes = [sum(r["size"] for r in s) for s in found.values()]
    assert len(sizes) == 16 and max(sizes) - min(sizes) <= 3 * 40
    parted, _ = shards_of(df, 16, together=0)
    assert len({(r["text"], r.shard) for r in parted}) > 1000


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert byte_shards.in_byte_shards(spark.createDataFrame([], schema)).count() == 0
    rows, _ = shards_of(spark.createDataFrame([(None, "a"), (None, "a"), (1, None), (1, None)], schema), 3)
    assert len(rows) == 4
