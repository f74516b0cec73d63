"""Test WARC round trips, record format and revisit resolution."""

import gzip
import hashlib
import zlib

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from peermart.llm import revisits, warc
from tests.support import assert_same_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def round_trip_warc(spark, folder, rows):
    conflicting_columns = {"digest": F.lit(1), "payload": F.lit(2)}
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA).withColumns(
        conflicting_columns
    )
    revisits.write_deduplicated(pages_df, str(folder))
    return warc.read_archives(spark, str(folder))


def members(path):
    data = path.read_bytes()
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        yield decompressor.decompress(data)
        data = decompressor.unused_data


def test_duplicate_payloads_refer_to_highest_page_id(spark, as_if_large, tmp_path):
    hot_payload = "<p>hot</p>" * 200
    at_threshold = "é" * 500
    below_threshold = "x" * 999
    cases = [(n, hot_payload, 299) for n in range(200, 299)] + [
        (299, hot_payload, None),
        (None, hot_payload, None),
    ]
    cases += [
        (1, at_threshold, 3),
        (1, at_threshold, 3),
        (3, at_threshold, None),
        (3, at_threshold, None),
    ]
    cases += [
        (4, below_threshold, None),
        (5, below_threshold, None),
        (6, None, None),
        (7, "", None),
    ]
    rows = [
        (page_id, f"http://example.org/{page_id}", html) for page_id, html, _ in cases
    ]
    resolved_df = revisits.resolve_revisits(
        round_trip_warc(spark, tmp_path / "out", rows)
    )
    expected = [
        (
            page_id,
            len(data),
            hashlib.sha1(data).hexdigest(),
            "revisit" if refers_to else "response",
            refers_to,
        )
        for page_id, html, refers_to in cases
        for data in [(html or "").encode()]
    ]
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert_same_rows(resolved_df.select(columns), expected)


def test_round_trip_preserves_payloads(spark, tmp_path):
    # Synthetic adversarial inputs: a forged record, blank lines and header injection in a URL.
    forged_record = (
        "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    )
    texts = [
        forged_record,
        "\r",
        "a\r\n",
        "\r\n\r",
        "\r\r\n\r\n\n",
        "\x00﻿🙂",
        "long " * 3_500_000,
    ]
    rows = [(n, None, text) for n, text in enumerate(texts)] + [
        (50, "a\r\nPage-ID: 9", None)
    ]
    records = revisits.page_records(
        round_trip_warc(spark, tmp_path / "out", rows)
    ).collect()
    assert {row.page_id: row.payload.decode() for row in records} == dict(
        enumerate(texts)
    ) | {50: ""}
    assert {row.url for row in records} == {"about:blank", "a%0D%0APage-ID: 9"}


def test_each_record_is_a_gzip_member_with_its_own_headers(spark, tmp_path):
    html = "<p>again</p>" * 100
    rows = [(1, "http://example.org/a", html), (2, "http://example.org/b", html)]
    parsed_records = round_trip_warc(spark, tmp_path / "out", rows).collect()
    headers = {record.headers["page-id"]: record.headers for record in parsed_records}
    assert headers["1"]["warc-refers-to"] == headers["2"]["warc-record-id"]
    assert headers["1"]["warc-refers-to-target-uri"] == "http://example.org/b"
    assert headers["1"]["warc-record-id"] != headers["2"]["warc-record-id"]
    raw_records = [
        record for path in tmp_path.glob("out/*.warc.gz") for record in members(path)
    ]
    assert sorted(html.encode() in record for record in raw_records) == [False, True]
    for record in raw_records:
        header, _, body = record.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and body.endswith(b"\r\n\r\n")
        assert header.endswith(b"Content-Length: %d" % (len(body) - 4))


def test_restores_and_deduplicates_across_crawls(spark, tmp_path):
    shared_html = "<p>shared</p>" * 100
    unique_html = "<p>own</p>" * 100
    crawls = [
        [(1, "a", shared_html), (2, "b", shared_html)],
        [(3, "c", shared_html), (4, "d", unique_html)],
    ]
    first_df, second_df = (
        round_trip_warc(spark, tmp_path / str(n), rows) for n, rows in enumerate(crawls)
    )
    revisits.write_deduplicated(
        revisits.restored_pages(first_df.union(second_df)), f"{tmp_path}/all"
    )
    merged_df = warc.read_archives(spark, f"{tmp_path}/all")
    references_df = revisits.resolve_revisits(merged_df).select("page_id", "refers_to")
    assert_same_rows(references_df, [(1, 3), (2, 3), (3, None), (4, None)])
    restored_df = revisits.restored_pages(merged_df).withColumn(
        "html", F.col("html").cast("string")
    )
    assert_same_rows(restored_df, crawls[0] + crawls[1])


def test_reads_third_party_archive_with_orphaned_revisit(spark, tmp_path):
    warcinfo = (
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\n\xff\xfe\r\n\r\n"
    )
    revisit = (
        b"WARC/1.0\r\nwarc-type: revisit\r\nWARC-Target-URI: folded\r\n\tvalue\r\n"
        b"WARC-Payload-Digest: sha1:GONE\r\nCONTENT-LENGTH: 0\r\n\r\n\r\n\r\n"
    )
    (tmp_path / "other.warc.gz").write_bytes(gzip.compress(warcinfo + revisit))
    records_df = warc.read_archives(spark, str(tmp_path))
    assert records_df.first().block == b"\xff\xfe"
    resolved_df = revisits.resolve_revisits(records_df).select(
        "url", "payload_bytes", "refers_to_record"
    )
    assert resolved_df.collect() == [("folded value", None, None)]


def test_truncated_record_error_includes_archive_name(spark, tmp_path):
    truncated_record = b"WARC/1.1\r\nContent-Length: 100\r\n\r\nshort"
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(truncated_record))
    with pytest.raises(PythonException, match="cut.warc.gz"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_empty_input(spark, tmp_path):
    assert (
        revisits.resolve_revisits(
            round_trip_warc(spark, tmp_path / "out", [])
        ).collect()
        == []
    )
