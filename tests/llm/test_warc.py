"""Web archives written, indexed, searched and read back.  All addresses and pages are made up here."""

from __future__ import annotations

import gzip
import hashlib

import pytest

from airq.llm import warc

LONG = "<p>é</p>" * 40


def pages(spark):
    rows = [(i, f"http://www.Site{i % 7}.example.org/a/{i}?q=1#part", f"<p>{i}</p>" * 30) for i in range(60)]
    rows += [(60 + i, "https://same.example.org/", LONG) for i in range(50)]
    rows += [(200, "https://same.example.org/", "short"), (201, None, "short"), (202, "http://[broken/ a\nb", None), (203, "x" * 500, "\r\n\r\nWARC/1.1\r\n" * 20), (203, "x" * 500, "\r\n\r\nWARC/1.1\r\n" * 20)]
    return spark.createDataFrame([(*row, "clash") for row in rows], "page_id bigint, url string, html string, offset string").repartition(3)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = f"file://{tmp_path_factory.mktemp('archive')}/new"
    captures = warc.write_archives(pages(spark), folder, archive_bytes=5_000)
    return folder, captures, warc.build_index(captures, folder, block_captures=8)


def test_round_trip(spark, archive):
    folder, captures, directory = archive
    found = warc.read_captures(warc.find_captures(warc.capture_keys(pages(spark)), directory, folder), folder).collect()
    given = {row.page_id: (row.html or "").encode() for row in pages(spark).collect()}
    assert captures.select("archive").distinct().count() > 3 and directory.count() > 10
    assert sorted(row.page_id for row in found) == sorted(row.page_id for row in pages(spark).collect())
    for row in found:
        revisit = 60 < row.page_id < 110
        assert (row.record_type, row.refers_to) == (("revisit", 60) if revisit else ("response", None))
        assert row.payload_bytes == len(given[row.page_id]) and row.payload_digest == hashlib.sha256(given[row.page_id]).hexdigest()
        assert (row.payload is None) if revisit else bytes(row.payload) == given[row.page_id]


def test_search_by_address(spark, archive):
    folder, _, directory = archive
    search = lambda url: warc.read_captures(warc.find_captures(spark.createDataFrame([(warc.address_key(url),)], "key string"), directory, folder), folder)
    assert sorted(row.page_id for row in search("http://same.example.org:80").collect()) == [*range(60, 110), 200]
    assert [row.url for row in search("www.site3.example.org/a/3?q=1").collect()] == ["http://www.Site3.example.org/a/3?q=1#part"]
    assert search("http://same.example.org/other").count() == search("http://example.org/").count() == 0


def test_keys_sort_by_reversed_host():
    assert warc.address_key("https://WWW.example.org:8080/a b?x=y#z") == "org,example,www:8080)/a%20b?x=y "
    assert warc.address_key("http://user@a.example/") == "example,a)/ " and warc.address_key(None) == ")/ "
    assert warc.address_key("http://a.example", 5) < warc.address_key("http://a.example", 40) < warc.address_key("http://b.a.example", -1)


def test_files_are_plain_archives(archive):
    folder, captures, _ = archive
    row = captures.orderBy("archive", "offset").first()
    data = gzip.open(f"{folder.removeprefix('file://')}/{row.archive}").read()
    assert row.offset == 0 and data.startswith(b"WARC/1.1\r\nWARC-Type: ") and data.endswith(b"\r\n\r\n")


def test_no_pages(spark, tmp_path):
    captures = warc.write_archives(pages(spark).limit(0), f"file://{tmp_path}/none")
    directory = warc.build_index(captures, f"file://{tmp_path}/none")
    found = warc.find_captures(warc.capture_keys(pages(spark)), directory, f"file://{tmp_path}/none")
    assert warc.read_captures(found, f"file://{tmp_path}/none").count() == 0


def test_null_ids(spark, tmp_path):
    rows = spark.createDataFrame([(None, "http://a.example/", LONG), (4, "http://b.example/", LONG)], "page_id bigint, url string, html string")
    folder = f"file://{tmp_path}/nulls"
    found = warc.read_captures(warc.find_captures(warc.capture_keys(rows), warc.build_index(warc.write_archives(rows, folder), folder), folder), folder)
    assert {(row.page_id, row.record_type, row.refers_to) for row in found.collect()} == {(None, "response", None), (4, "revisit", None)}
