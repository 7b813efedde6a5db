"""Database listing and the release of cached tables, on rows made up for the test."""

from __future__ import annotations

import pytest

from lifetide.plans import jobs
from lifetide.runtime import in_parallel, keep, releasing


def test_caches_are_released(spark):
    kept = keep(spark.range(3))
    with releasing():
        inner = in_parallel(lambda: keep(spark.range(4)), lambda: keep(spark.range(5)))
        assert all(df.storageLevel.useMemory for df in inner)
    assert kept.storageLevel.useMemory and not any(df.storageLevel.useMemory for df in inner)
    kept.unpersist()


def test_audiences_are_numbered_by_customer(spark, sf001, tmp_path):
    rows = jobs.loyal_audience_export(spark, sf001, out=str(tmp_path / "audience")).collect()
    members = sorted(r.customer_id for r in jobs.rfm_segments(spark, sf001).filter("segment = 'loyal_customers'").collect())
    assert sorted(map(tuple, rows)) == list(enumerate(members)) and members
