"""Benchmark passages planted with edits in texts made up for the test."""

import random

import pytest

from lifetide.llm import benchmark_leaks
from lifetide.llm.benchmark_leaks import Passages, edits_in


def prose(pick, n):
    return " ".join("".join(pick.choices("etaoinshrdlu", k=pick.randint(2, 9))) for _ in range(n))


def distance(a, b):
    """Fewest edits from a to any part of b, over the whole table."""
    row = [0] * (len(b) + 1)
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j - 1] + (x != y), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_alignment():
    pick = random.Random(3)
    for _ in range(300):
        a = pick.choices("ab", k=pick.randint(1, 12))
        b = pick.choices("ab", k=pick.randint(0, 14))
        assert edits_in([ord(x) for x in a], [0] * 15 + [ord(x) for x in b], 45)[0] == distance(a, b)


def test_edited_copies_are_found_and_other_texts_are_not():
    pick = random.Random(1)
    items = [(i, prose(pick, pick.randint(12, 60))) for i in range(50)]
    passages = Passages.of(items)
    for i, text in items:
        before, after = prose(pick, pick.randint(0, 200)), prose(pick, 30)
        copy = list(text.upper().replace(" ", ",\n "))
        for at in range(20, len(copy), 50):
            copy[at] = pick.choice(["", "zq", "z"])
        found = passages.find(before + " " + "".join(copy) + " " + after)
        assert {f["item"] for f in found} == {i}
        assert len(before) - 12 < found[0]["start"] and found[-1]["stop"] < len(before) + 12 + len("".join(copy))
        assert not passages.find(before + " " + text[:40] + " " + after)
    assert not any(passages.find(prose(pick, 500)) for _ in range(30))
    part = items[0][1] if len(items[0][1]) < 130 else items[0][1][5:130]
    assert passages.find(prose(pick, 20) + " " + part)


def test_tables(spark):
    pick = random.Random(2)
    item = prose(pick, 30)
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short"), (7, item)], "item_id long, text string")
    rows = [(1, f"x {item} y", 0), (2, prose(pick, 50), 0), (3, None, 0), (4, "", 0), (1, f"x {item} y", 0), (5, "word " * 50_000 + item, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, leaks int")
    got = benchmark_leaks.with_leaks(docs, benchmark, into="found").collect()
    assert sorted((r.doc_id, [tuple(x) for x in r.found]) for r in got if r.found) == [
        (1, [(7, 2, 2 + len(item), 0)]), (1, [(7, 2, 2 + len(item), 0)]), (5, [(7, 250_000, 250_000 + len(item), 0)])]
    assert sorted(r.doc_id for r in benchmark_leaks.without_leaks(docs, benchmark).collect()) == [2, 3, 4]
    assert benchmark_leaks.without_leaks(docs, benchmark.limit(0)).count() == len(rows)
    with pytest.raises(ValueError):
        benchmark_leaks.with_leaks(docs, benchmark)
