"""WARC archives: exact round trips, single members, and archives that were cut off."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
from collections import defaultdict

from convoflow.llm import jobs, web_archive

PAGES = "page_id long, url string, html string, payload string"


def digest(payload: str) -> str:
    return base64.b32encode(hashlib.sha1(payload.encode()).digest()).decode()


def expected(pages, least=0):
    same = defaultdict(list)
    for page, _, html, *_ in pages:
        same[html or ""].append(page)
    out = []
    for page, _, html, *_ in pages:
        html = html or ""
        first = max(same[html])
        again = first != page and len(html.encode()) >= least
        out.append((page, len(html.encode()), digest(html), "revisit" if again else "response", first if again else None))
    return sorted(out)


def test_round_trip_of_odd_pages(spark):
    pages = [(1, "http://a/ b\r\nX: 1", "<p>é𝔘\r\n\r\nWARC/1.1\r\n\r\n", "x"), (2, None, None, "x"), (3, "u", "", "x"), (-4, "u", "same", "x"), (5, "u", "same", "x"), (9, "u", "x" * 3_000_000, "x")]
    frame = spark.createDataFrame(pages, PAGES)
    for least in (0, 1):
        index = web_archive.normalise(spark, web_archive.write_archives(frame, least))
        records = {r["record_id"]: r for r in web_archive.read_records(index).collect()}
        assert len(records) == len(pages)
        for page, size, sha1, kind, refers in expected(pages, least):
            r = records[f"<urn:page:{page}>"]
            assert (r["payload_bytes"], r["payload_digest"], r["record_type"]) == (size, sha1, kind)
            assert r["refers_to"] == (f"<urn:page:{refers}>" if refers is not None else None)
            html = next(p[2] for p in pages if p[0] == page)
            assert r["payload"] is None if kind == "revisit" else bytes(r["payload"]).decode() == (html or "")
        assert records["<urn:page:1>"]["target_uri"] == "http://a/%20b%0D%0AX:%201"


def test_every_record_is_a_member(spark):
    pages = spark.range(40).selectExpr("id AS page_id", "'u' AS url", "repeat(cast(id AS string), 50) AS html").repartition(3)
    folder = web_archive.write_archives(pages)
    index = web_archive.normalise(spark, folder).orderBy("archive", "offset").collect()
    assert len(index) == 40 and len({r["archive"] for r in index}) == 3
    for r in index:
        with open(r["archive"].removeprefix("file:"), "rb") as f:
            f.seek(r["offset"])
            text = gzip.decompress(f.read(r["length"]))
        assert text.startswith(b"WARC/1.1\r\n") and text.endswith(b"\r\n\r\n") and r["record_id"].encode() in text


def test_archives_cut_off_keep_their_first_records(spark, tmp_path):
    record = lambda k: b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <%d>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" % k
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(record(1) + record(2)[:-6]))
    (tmp_path / "torn.warc.gz").write_bytes(gzip.compress(record(3))[:-9])
    (tmp_path / "members.warc.gz").write_bytes(gzip.compress(record(4)) + gzip.compress(record(5)))
    (tmp_path / "empty.warc.gz").write_bytes(gzip.compress(b""))
    index = web_archive.normalise(spark, str(tmp_path))
    kept = {r["record_id"]: bytes(r["payload"]) for r in web_archive.read_records(index).collect()}
    assert {"<1>", "<4>", "<5>"} <= set(kept) <= {"<1>", "<3>", "<4>", "<5>"} and set(kept.values()) == {b"abc"}
    assert {os.path.basename(r["source"]) for r in index.where("error IS NOT NULL").collect()} == {"cut.warc.gz", "torn.warc.gz"}


def test_empty_table(spark):
    index = web_archive.normalise(spark, web_archive.write_archives(spark.createDataFrame([], PAGES)))
    assert web_archive.read_records(index).collect() == []


def test_whole_table(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    pages = [tuple(r) for r in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html").collect()]
    assert sorted(tuple(r) for r in jobs.archived_pages(spark, folder).collect()) == expected(pages)
