"""Tests that WARC archives are valid, deduplicate large payloads and round-trip every page. All pages are synthetic."""

import gzip
import hashlib
import io
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from keytrail.llm import warc, warc_records
from tests.llm.corpus import as_multiset

COMMON = "<p>WARC/1.1\r\n\r\n" + "é" * 900
JUST_ENOUGH = "é" * 500
TOO_SMALL = "x" * 999
PAGES = [
    *((n, f"https://example.org/{n}", COMMON) for n in range(100)),
    (99, "https://example.org/99", COMMON),
    (None, "https://example.org/no id\r\nWARC-Type: revisit", COMMON),
    *(
        (200 + n, None, html)
        for n, html in enumerate(
            [JUST_ENOUGH, JUST_ENOUGH, TOO_SMALL, TOO_SMALL, None, ""]
        )
    ),
    (-5, "https://example.org/long", "long " * 1_000_000),
]


def pages(spark, rows):
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return pages_df.withColumns(
        dict.fromkeys(["payload", "digest", "original", "copy"], F.lit(7))
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "crawl 1"
    manifest_df = warc.write_archives(
        pages(spark, PAGES),
        str(path),
        datetime(2031, 2, 3, tzinfo=UTC),
        archive_bytes=9000,
    )
    assert (
        sum(row.n_records for row in manifest_df.collect()) == len(PAGES)
        and manifest_df.count() > 3
    )
    return path


def test_payloads_round_trip_and_revisits_reference_max_page_id(spark, folder):
    records = warc.resolve_revisits(warc.read_records(spark, str(folder))).collect()
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in PAGES]
    assert as_multiset(
        (row.page_id, row.payload, row.payload_bytes, row.payload_digest)
        for row in records
    ) == as_multiset(
        (page_id, payload, len(payload), hashlib.sha1(payload).hexdigest())
        for page_id, payload in payloads
    )
    assert as_multiset(
        (row.page_id, row.refers_to) for row in records if row.record_type == "revisit"
    ) == as_multiset([*((n, 99) for n in range(100)), (None, 99), (200, 201)])
    assert all(
        row.refers_to is None for row in records if row.record_type == "response"
    )


def test_each_record_is_gzip_member_with_valid_headers(folder):
    records = {}
    for archive in folder.iterdir():
        remaining = archive.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            ((headers, block),) = warc_records.parse_records(
                io.BytesIO(decompressor.decompress(remaining))
            )
            records[headers["warc-record-id"]], remaining = (
                headers,
                block,
            ), decompressor.unused_data
    assert len(records) == len(PAGES)
    for headers, block in records.values():
        assert (
            headers["warc-date"] == "2031-02-03T00:00:00Z"
            and " " not in headers["warc-target-uri"]
        )
        assert (
            warc_records.hex_digest(headers["warc-block-digest"])
            == hashlib.sha1(block).hexdigest()
        )
        if headers["warc-type"] == "revisit":
            original_headers, _ = records[headers["warc-refers-to"]]
            assert (
                original_headers["warc-type"] == "response"
                and warc_records.http_payload(block) == b""
            )
            assert (
                original_headers["warc-payload-digest"]
                == headers["warc-payload-digest"]
            )
            assert (
                original_headers["warc-target-uri"]
                == headers["warc-refers-to-target-uri"]
            )


def test_reads_external_archive_with_request_record_and_dangling_revisit(
    spark, tmp_path
):
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Record-ID": "<urn:x>",
        "WARC-Payload-Digest": "SHA1:" + "AB" * 20,
    }
    records = warc_records.format_record(
        {"WARC-Type": "request"}, b"GET /"
    ) + warc_records.format_record(revisit_headers, b"")
    (tmp_path / "plain.warc").write_bytes(records)
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(records))
    result_df = warc.resolve_revisits(warc.read_records(spark, str(tmp_path)))
    assert as_multiset(
        result_df.select("payload_digest", "payload_bytes", "refers_to")
    ) == as_multiset([("ab" * 20, None, None)] * 2)


def test_truncated_record_raises():
    with pytest.raises(ValueError, match="does not end"):
        list(
            warc_records.parse_records(
                io.BytesIO(warc_records.format_record({}, b"0123456789")[:-6])
            )
        )


def test_empty_input_round_trips_and_existing_output_dir_raises(spark, tmp_path):
    assert warc.write_archives(pages(spark, []), str(tmp_path / "none")).collect() == []
    assert (
        warc.resolve_revisits(
            warc.read_records(spark, str(tmp_path / "none"))
        ).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(pages(spark, []), str(tmp_path / "none"))
