"""Archives: round trip of payloads, revisits of copies, and damaged files."""

from __future__ import annotations

import gzip
import hashlib
import io
import random

import pytest

from pollfacts.llm import warc
from pollfacts.sources.storage import scratch_path


def test_round_trip(spark):
    rng = random.Random(6)
    long = ["".join(rng.choices("abé<p>\r\n日 ", k=900)) for _ in range(5)]
    html = [None, "", "x", "x", "a" * 999, "a" * 999, "a" * 1000, "a" * 1000, "\r\n\r\n", "é" * 500_000, *long, *long, *long]
    urls = ["http://a/é?b=c%20 d", None, "http://a\r\nX: y", ""]
    rows = [(i - 3, urls[i % 4], h, "x", i) for i, h in enumerate(html)]
    pages = spark.createDataFrame([*rows, rows[-1]], "page_id long, url string, html string, digest string, refers_to int")
    found = warc.read_archives(warc.write_archives(pages, scratch_path(spark, "test-archives"))).collect()
    assert len(found) == len(rows) + 1
    by_id = {r.record_id: r for r in found}
    for page_id, url, text, *_ in rows:
        body = (text or "").encode()
        r = by_id[f"urn:page:{page_id}"]
        newest = max(i for i, _, h, *_ in rows if (h or "") == (text or ""))
        revisit = len(body) >= 1000 and newest != page_id
        assert (r.record_type, r.target_uri) == ("revisit" if revisit else "response", url)
        assert r.refers_to == (f"urn:page:{newest}" if revisit else None)
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
        assert (r.payload, r.digest_ok) == ((None, None) if revisit else (body, True))
    empty = warc.write_archives(pages.limit(0), scratch_path(spark, "test-archives"))
    assert warc.read_archives(empty).count() == 0


def test_damage():
    digest = hashlib.sha1(b"body").hexdigest()
    good = warc.make_record(1, "http://a", b"body", 4, digest, None, "2026-01-01T00:00:00Z")
    assert len(list(warc.members(io.BytesIO(good * 3)))) == 3
    with pytest.raises(EOFError):
        list(warc.members(io.BytesIO(good + good[:-9])))
    plain = gzip.decompress(good)
    assert warc.read_record(plain)[-1] is True
    assert warc.read_record(plain.replace(b"body", b"bodi"))[-1] is False
    with pytest.raises(ValueError, match="length"):
        warc.read_record(plain.replace(b"body", b"longer body"))


def test_ids_beside_a_null(spark, tmp_path):
    big = (1 << 60) + 1
    rows = [(big, "http://a", "x" * 2000), (big + 2, None, "x" * 2000), (None, "http://a", "x" * 2000)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = {(r.page_id, r.record_type, r.refers_to) for r in warc.archive_report(spark, str(tmp_path)).collect()}
    assert found == {(big, "revisit", big + 2), (big + 2, "response", None), (None, "response", None)}
