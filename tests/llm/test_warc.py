"""Archives written and read again."""

import gzip
import hashlib
import io

import pytest

from lifetide.llm import warc

HTML = ["<p>" + "same " * 50, "<p>" + "same " * 50, "<p>" + "same " * 50, "short", "short", None, "", "ü\r\n\r\n" * 90, "long " * 400_000]
URLS = ["http://a.org/1", "http://a.org/ü x\r\nWARC-Type: y", None, "", "u", "u", "u", "u", "u"]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    out = f"file://{tmp_path_factory.mktemp('warc')}/archives"
    pages = spark.createDataFrame([(9 - i, URLS[i], h) for i, h in enumerate(HTML)], "page_id long, url string, html string")
    warc.register(spark)
    warc.as_records(pages).write.format("warc").option("filebytes", 2000).mode("append").save(out)
    return out


def test_round_trip(spark, archive):
    got = {int(r.record_id): r for r in spark.read.format("warc").load(archive).collect()}
    assert len(got) == len(HTML)
    for i, h in enumerate(HTML):
        r, data = got[9 - i], (h or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", "7") if i < 2 else ("response", None))
        assert r.payload == (None if i < 2 else data)
    assert got[8].target_uri == "http://a.org/%C3%BC%20x%0D%0AWARC-Type:%20y" and got[7].target_uri is None


def test_filters_and_columns_leave_payloads_out(spark, archive, monkeypatch):
    some = spark.read.format("warc").schema("record_id string, payload_bytes long, record_type string").load(archive)
    assert sorted((r.record_id, r.payload_bytes) for r in some.where("record_type = 'revisit'").collect()) == [("8", 253), ("9", 253)]
    read = []
    monkeypatch.setattr(warc.Member, "block", lambda *a: read.append(a))
    store, folder = warc.located(archive)
    for part in warc.WarcReader(archive, None).partitions():
        with store.open_input_file(part.path) as f:
            assert all(r["payload"] is None for r in warc.records(f, store.get_file_info(part.path).size, lambda r: True, False))
    assert not read


def test_archives_of_other_writers():
    """Plain gzip members, made up for the test."""
    one = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Length: 200000\r\n\r\n" + b"x" * 200_000 + b"\r\n\r\n"
    data = gzip.compress(one) + gzip.compress(one.replace(b"resource", b"metadata"))
    got = list(warc.records(io.BytesIO(data), len(data), lambda r: r["record_type"] == "metadata", True))
    assert [(r["record_id"], r["payload_bytes"], len(r["payload"])) for r in got] == [("urn:uuid:1", 200_000, 200_000)]


def test_repeated_ids_keep_their_own_payloads(spark):
    rows = [(1, "copy " * 40), (3, "copy " * 40), (3, "other " * 40), (3, "copy " * 40), (None, "copy " * 40), (None, "none " * 40)]
    pages = spark.createDataFrame([(i, "u", h) for i, h in rows], "page_id long, url string, html string")
    got = sorted((r.record_id, r.record_type, r.refers_to or "", (r.payload or b"")[:5].decode()) for r in warc.as_records(pages).collect())
    assert got == [
        ("", "response", "", "copy "), ("", "response", "", "none "), ("1", "response", "", "copy "),
        ("3", "response", "", "other"), ("3", "revisit", "1", ""), ("3", "revisit", "1", ""),
    ]


def test_empty_table(spark, tmp_path):
    warc.register(spark)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.as_records(pages).write.format("warc").mode("append").save(f"{tmp_path}/none")
    assert spark.read.format("warc").load(f"{tmp_path}/none").count() == 0
