import gzip
import hashlib
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spendcast.llm.warc import MANIFEST, WarcReader, archive, archived_pages, page_records, read_archive


def expected(rows):
    last = {}
    for key, html in rows:
        payload = (html or "").encode()
        if len(payload) >= 1000 and key is not None:
            last[payload] = max(key, last.get(payload, key))
    out = []
    for key, html in rows:
        payload = (html or "").encode()
        other = last.get(payload, key)
        revisit = key is not None and other != key
        out.append((key, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", other if revisit else None))
    return sorted(out, key=str)


def test_pages(spark, odd_dir):
    rows = [(r.page_id, r.html) for r in spark.read.parquet(f"{odd_dir}/pages.parquet").collect()]
    assert sorted(map(tuple, archived_pages(spark, odd_dir).collect()), key=str) == expected(rows)


def test_round_trip_and_filters(spark, tmp_path):
    long = "é🙂<p>\r\n\r\n" * 300
    rows = [(1, "http://a/", long), (2, "http://b/" + "x" * 9000, long), (3, None, None), (4, "u\r\nX: y", "short"), (5, "c", "short"), (6, "d", long + "!" * 50_000), (None, "e", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("payload", F.lit(1))
    path = f"{tmp_path}/archive"
    archive(spark, page_records(pages), path)
    found = {r.page_id: r for r in read_archive(spark, path).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items() if k != 2 and r.record_type == "revisit"} == {1: ("revisit", 2)}
    assert {k: bytes(r.payload).decode() for k, r in found.items() if r.payload is not None} == {k: h or "" for k, _, h in rows if k != 1}
    assert found[4].url == "uX: y" and found[2].url == rows[1][1]

    only = read_archive(spark, path, ["page_id", "record_type"]).where("record_type = 'revisit' and page_id < 9")
    assert [r.page_id for r in only.collect()] == [1]

    # any gzip reader sees plain records, and files outside the manifest are not read
    files = list(Path(path).rglob("*.warc.gz"))
    texts = b"".join(gzip.decompress(f.read_bytes()) for f in files)
    assert len(re.findall(rb"WARC/1\.1\r\n", texts)) == len(rows)
    (Path(path) / "left-over.warc.gz").write_bytes(files[0].read_bytes())
    assert read_archive(spark, path).count() == len(rows) and (Path(path) / MANIFEST).exists()


def test_no_pages(spark, tmp_path):
    archive(spark, page_records(spark.createDataFrame([], "page_id long, url string, html string")), f"{tmp_path}/none")
    assert read_archive(spark, f"{tmp_path}/none").count() == 0


def test_archives_of_other_writers(spark, tmp_path):
    """Made-up records as common crawlers write them: without lengths, with other ids and kinds."""
    def record(kind, block, *more):
        lines = ["WARC/1.0", f"WARC-Type: {kind}", "WARC-Record-ID: <urn:uuid:1-2>", f"Content-Length: {len(block)}", *more]
        return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")

    page = b"<p>\r\n\r\n" + bytes(range(256)) * 900
    http = ("WARC-Target-URI: http://a/", "Content-Type: application/http; msgtype=response", "WARC-Payload-Digest: sha1:ABC")
    packed = record("warcinfo", b"software: x") + record("response", b"HTTP/1.1 200 OK\r\nX: y\r\n\r\n" + page, *http) + record("metadata", b"")
    (tmp_path / "crawl.warc.gz").write_bytes(packed)
    want = [("metadata", None, None, 0, b""), ("response", "http://a/", "ABC", len(page), page), ("warcinfo", None, None, 11, b"software: x")]
    for path in (tmp_path, tmp_path / "crawl.warc.gz"):
        found = read_archive(spark, str(path)).orderBy("record_type").collect()
        assert [(r.record_type, r.url, r.payload_digest, r.payload_bytes, bytes(r.payload)) for r in found] == want


def test_truncated_archives_are_refused(spark, tmp_path):
    archive(spark, page_records(spark.createDataFrame([(1, "u", "a" * 90)], "page_id long, url string, html string")), f"{tmp_path}/own")
    (own,) = [f.read_bytes() for f in Path(tmp_path).rglob("*.warc.gz")]
    for name, whole in (("own", own), ("other", gzip.compress(gzip.decompress(own)))):
        for cut in (5, 40, len(whole) // 2, len(whole) - 3):
            path = tmp_path / f"{name}-{cut}.warc.gz"
            path.write_bytes(whole[:cut])
            reader = WarcReader(str(path), ["page_id"])
            with pytest.raises(EOFError):
                list(reader.read(reader.partitions()[0]))
