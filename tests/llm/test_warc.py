"""Archives read back against the records that went in."""

from __future__ import annotations

import gzip
import hashlib
import os

from qalens.llm import warc

PAGE = b"<html>" + b"page " * 40


def test_round_trip_with_odd_rows(spark, scratch):
    rows = [(5, "http://a/\r\nb c", PAGE, 1), (3, None, PAGE, 2), (9, "http://ü", PAGE, 3), (3, "x", PAGE, 4),
            (4, "y", b"short", 5), (6, "y", b"short", 6), (7, "z", None, 7), (None, "n", PAGE, 8),
            (10, "long", os.urandom(300_000), 9)]
    records = spark.createDataFrame(rows, "record_id bigint, url string, payload binary, digest int")
    manifests = [warc.write_archives(records, f"{scratch}/{i}", shard_bytes=400, file_bytes=1000) for i in (1, 2)]
    found = warc.read_archives(manifests[0], f"{scratch}/1").collect()
    assert len(found) == len(rows)
    for r in found:
        payload = next(p or b"" for i, _, p, _ in rows if i == r.record_id)
        revisit = payload == PAGE and r.record_id != 3
        assert (r.record_type, r.refers_to) == (("revisit", 3) if revisit else ("response", None))
        assert r.payload == (None if revisit else payload)
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
    assert {r.url for r in found if r.record_id == 5} == {"http://a/%0D%0Ab%20c"}

    # The same records give the same files, and only files under their final names.
    names = sorted(r.name for r in manifests[0].collect())
    assert len(names) > 2 and names == sorted(r.name for r in manifests[1].collect())
    for name in names:
        first, second = (open(f"{scratch}/{i}/{name}", "rb").read() for i in (1, 2))
        assert first == second and gzip.decompress(first).startswith(b"WARC/1.1\r\nWARC-Type: ")
    assert sorted(os.listdir(f"{scratch}/1")) == ["manifest", *names]
    empty = warc.write_archives(records.limit(0), f"{scratch}/3")
    assert warc.read_archives(empty, f"{scratch}/3").count() == 0
