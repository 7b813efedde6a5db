"""Pairs, offers and cancelled sales on small tables, against plain Python."""

import datetime as dt
import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from lifetide.operators.asof import latest_before
from lifetide.operators.pairs import distinct_items, join_in_parts, pair_counts
from lifetide.plans import baskets, cancellations

LINES = "invoice string, stock_code string, description string, quantity long, invoice_date timestamp_ntz, price double, customer_id long, country string"
DAY = dt.datetime(2011, 3, 31, 12)


def line(invoice, code, quantity=1, days=0.0, customer=1):
    return invoice, code, "x", quantity, DAY + dt.timedelta(days=days), 2.0, customer, "United Kingdom"


@pytest.mark.parametrize("part_rows", [3, 500])
def test_pair_counts_with_one_large_group(spark, part_rows):
    pick = random.Random(1)
    groups = {g: {pick.randrange(60) for _ in range(5)} for g in range(40)} | {99: set(range(60))}
    rows = spark.createDataFrame([(g, i) for g, items in groups.items() for i in items] * 2, "g int, item int")
    got = {(r.item, r.companion): r.together for r in pair_counts(distinct_items(rows, "g", "item"), "g", "item", part_rows=part_rows).collect()}
    assert got == Counter(p for items in groups.values() for p in permutations(items, 2))


def test_join_in_parts_spreads_a_large_key(spark):
    many = spark.range(1000).select(F.when(F.col("id") < 900, 1).otherwise(F.col("id")).alias("k"), F.col("id").alias("m"))
    few = spark.createDataFrame([(1, "a"), (1, "b"), (950, "c"), (7, "d"), (None, "e")], "k long, f string")
    got = join_in_parts(many, few, "k", 100)
    assert sorted(map(tuple, got.collect())) == sorted([(1, m, f) for m in range(900) for f in "ab"] + [(950, 950, "c")])


def test_companions_rank_and_lift(spark):
    rows = [line("1", "10001"), line("1", "10002"), line("1", "10002"), line("1", "SHIP"), line("2", "10001"), line("2", "10003"),
            line("3", "10001"), line("3", "10003"), line("4", "10004"), line("C5", "10004"), line("C5", "10001")]
    got = {(r.stock_code, r.companion_rank): (r.companion, r.invoices_together, r.confidence, r.lift) for r in baskets.bought_together(spark.createDataFrame(rows, LINES)).collect()}
    assert got[("10001", 1)] == ("10003", 2, 2 / 3, pytest.approx(4 / 3)) and got[("10001", 2)][0] == "10002"
    assert got[("10003", 1)] == ("10001", 2, 1.0, pytest.approx(4 / 3))
    assert len(got) == 4
    assert baskets.bought_together(spark.createDataFrame([], LINES)).count() == 0


def test_offers_leave_out_what_was_bought(spark):
    rows = [line("1", "10001", customer=1), line("2", "10001", customer=2), line("2", "10002", customer=2), line("2", "10003", customer=2),
            line("3", "10002", customer=3), line("3", "10003", customer=3), line("4", "10009", customer=4)]
    lines = spark.createDataFrame(rows, LINES)
    got = [tuple(r) for r in baskets.product_offers(lines, spark.createDataFrame([(1,), (2,), (4,), (8,)], "customer_id long")).orderBy("offer_rank").collect()]
    assert got == [(1, 1, "10002", pytest.approx(0.5)), (1, 2, "10003", pytest.approx(0.5))]


def test_offers_do_not_depend_on_blocks(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/invoice_lines.parquet")
    customers = lines.select("customer_id").filter("customer_id % 3 = 0").distinct()
    found = lambda **blocks: [(r.customer_id, r.offer_rank, r.stock_code, round(r.score, 8)) for r in baskets.product_offers(lines, customers, **blocks).orderBy("customer_id", "offer_rank").collect()]
    whole = found()
    assert len(whole) > 50 and whole == found(block_cells=200_000, block_customers=10)


def test_cancellation_finds_the_latest_sale(spark):
    rows = [
        line("1", "10001", 3), line("2", "10001", 4, 1), line("3", "10001", 5, 1), line("3", "10001", 6, 1), line("3", "10001", 9, 40),
        line("C4", "10001", -2, 1), line("C4", "10001", -2, 5), line("C4", "10001", -2, 5),  # at the time of two sales
        line("C5", "10001", -1, 100), line("C6", "10001", -1, -1), line("C7", "10001", -1, 30),
        line("C8", "10001", -1, 30, customer=2), line("C9", "10001", -1, 30, customer=None), line("C9", "10001", 1, 30),
    ]
    got = {r.cancel_invoice: tuple(r)[4:] for r in cancellations.cancelled_sales(spark.createDataFrame(rows, LINES)).collect()}
    at = lambda days: DAY + dt.timedelta(days=days)
    assert got == {
        "C4": (6, "3", at(1), 11), "C5": (1, "3", at(40), 20), "C6": (1, None, None, None), "C7": (1, "3", at(1), 11), "C8": (1, None, None, None),
    }


@pytest.mark.parametrize("unit", ["day", "year"])
def test_latest_before_against_a_search(spark, unit):
    pick = random.Random(2)
    time = lambda: DAY + dt.timedelta(hours=pick.randrange(2000))
    past = [(pick.randrange(3), time(), pick.choice("abc"), i) for i in range(300)]
    events = [(pick.randrange(4), time(), i) for i in range(200)]
    history = spark.createDataFrame(past, "k int, since timestamp_ntz, name string, n int")
    got = latest_before(spark.createDataFrame(events, "k int, at timestamp_ntz, i int"), history, ["k"], "at", "since", ["name", "n"], "found", unit)
    want = {i: max(((s, name, n) for key, s, name, n in past if key == k and s <= at), default=None) for k, at, i in events}
    assert {r.i: r.found and tuple(r.found) for r in got.collect()} == want
