"""Test WARC round trips, compatibility with other writers and handling of synthetic corruption."""

import base64
import gzip
import hashlib
import io
import tracemalloc
from random import Random

import pytest
from pyspark.errors import PythonException

from hopscope.llm.warc import read_archives, write_archives
from hopscope.llm.warc_format import CorruptRecordError, gzip_record, read_archive
from tests.llm.corpus import sort_rows
from tests.support.building import parse_utc
from tests.support.comparing import collect_sorted_rows

PAGES = "page_id long, url string, html string, digest int, file int"


def record(block: bytes = b"body", **headers) -> bytes:
    return gzip_record({"WARC-Type": "resource", **headers}, block)


def read_payloads_or_errors(archive: bytes) -> list:
    results = (result for _, result in read_archive(io.BytesIO(archive)))
    return [
        str(result) if isinstance(result, CorruptRecordError) else result.payload
        for result in results
    ]


def test_pages_round_trip_with_duplicates_as_revisit_records(
    spark, tmp_path, either_plan
):
    at_threshold = "é" * 50
    below_threshold = "b" * 99
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x1f"
    pages = [
        (5, "http://example.com/a b\r\nWARC-Type: x", at_threshold, 3),
        *[(3, "http://example.com/é", at_threshold, None)] * 2,
        (None, None, at_threshold, 3),
        *((page_id, "", below_threshold, None) for page_id in (-1, 6)),
        *((page_id, None, None, None) for page_id in (7, None)),
        (8, "http://example.com/", warc_like_html, None),
        (9, "http://example.com/", Random(1).randbytes(500_000).hex(), None),
    ]
    input_df = spark.createDataFrame([(*page[:3], 0, 0) for page in pages], PAGES)
    write_archives(
        input_df, output_dir := f"{tmp_path}/with space", parse_utc("2024-01-02")
    )

    def make_expected_row(page_id, url, html, refers_to) -> tuple:
        payload = (html or "").encode()
        record_type, stored_payload = (
            ("response", payload) if refers_to is None else ("revisit", None)
        )
        return (
            record_type,
            page_id,
            refers_to,
            stored_payload,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
        )

    records_df = read_archives(spark, output_dir)
    actual_df = records_df.drop("file", "offset", "problem", "url")
    assert collect_sorted_rows(actual_df) == sort_rows(
        make_expected_row(*page) for page in pages
    )
    assert (
        records_df.filter("page_id = 5").first().url
        == "http://example.com/a%20b%0D%0AWARC-Type:%20x"
    )
    for file, offset in collect_sorted_rows(records_df, "file", "offset"):
        from_offset = (tmp_path / "with space" / file.rpartition("/")[2]).read_bytes()[
            offset:
        ]
        assert gzip.decompress(from_offset).startswith(b"WARC/1.1\r\nWARC-Type: re")


def test_verifies_digest_of_third_party_record():
    sha1 = hashlib.sha1(b"hello")
    uncompressed = (
        b"WARC/1.0\r\nwarc-type: response\r\nContent-Type:\r\n application/http\r\n"
        b"WARC-Payload-Digest: sha1:%s\r\nContent-Length: 24\r\n\r\n"
        b"HTTP/1.0 200 OK\r\n\r\nhello\r\n\r\n" % base64.b32encode(sha1.digest())
    )
    ((offset, parsed),) = read_archive(io.BytesIO(gzip.compress(uncompressed)))
    assert (offset, parsed.payload, parsed.payload_digest) == (
        0,
        b"hello",
        sha1.hexdigest(),
    )
    corrupted = gzip.compress(uncompressed.replace(b"hello", b"jello"))
    assert read_payloads_or_errors(corrupted) == ["warc-payload-digest doesn't match"]


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (b"junk \x1f\x8b\x08 that looks like a member", "gzip member is broken"),
        (record()[:-6] + b"\xff" * 6, "gzip member is broken"),
        (gzip.compress(b"WARC/1.1\r\nno end"), "header doesn't end"),
        (
            gzip.compress(b"HTTP/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"),
            "lacks a version",
        ),
        (
            gzip.compress(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort\r\n\r\n"),
            "Content-Length",
        ),
        (
            gzip.compress(b"WARC/1.1\r\nContent-Length: 1\r\n\r\nx\r\n\r\nmore"),
            "Content-Length",
        ),
        (record(**{"WARC-Block-Digest": f"md5:{'0' * 32}"}), "doesn't match"),
        (record(**{"WARC-Block-Digest": "rot13:abc"}), "can't be read"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reader_recovers_after_corrupt_record(damaged, problem):
    before, error, after = read_payloads_or_errors(
        record(b"before") + damaged + record(b"after")
    )
    assert (before, after) == (b"before", b"after") and problem in error


def test_detects_truncation_at_every_offset():
    member = record()
    for end in range(1, len(member)):
        assert read_payloads_or_errors(member + member[:end]) == [
            b"body",
            "the file ends within a gzip member",
        ]


def test_decompression_is_bounded_by_content_length():
    gzip_bomb = gzip.compress(
        b"WARC/1.1\r\nContent-Length: 5\r\n\r\n" + bytes(50_000_000), 1
    )
    tracemalloc.start()
    results = read_payloads_or_errors(gzip_bomb)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert "Content-Length" in results[0] and peak_bytes < 1_000_000


def test_corruption_raises_in_strict_mode_and_is_reported_otherwise(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(record() + record()[:-1])
    with pytest.raises(PythonException, match=f"cut.warc.gz at byte {len(record())}"):
        read_archives(spark, str(tmp_path)).collect()
    assert collect_sorted_rows(
        read_archives(spark, str(tmp_path), strict=False), "problem", "payload"
    ) == [
        (None, b"body"),
        ("the file ends within a gzip member", None),
    ]
