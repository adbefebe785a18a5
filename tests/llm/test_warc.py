"""Test WARC round trips and corrupt record reporting. All records are synthetic."""

import gzip
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopledger.llm import queries, warc_format
from shopledger.llm.warc_format import (
    BLANK_LINE,
    build_chunked_response,
    extract_http_payload,
    serialize_record,
)
from shopledger.llm.warc_reader import read_archives, resolve_revisits
from shopledger.llm.warc_writer import ArchiveLayout, write_archives
from tests.llm.support import (
    make_df,
    generate_text,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support import assert_rows

PAGES_SCHEMA = "page_id long, url string, html string"
FRAGMENTS = [
    b"\r",
    b"\n",
    b"\r\n",
    BLANK_LINE,
    b"0",
    b"\xff",
    b"WARC/1.1\r\nContent-Length: 0",
]
BLOCKS = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map(b"".join)
CHUNKED_RESPONSE_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding:\r\n Chunked\r\n\r\n"


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(BLOCKS, max_size=4), st.integers(1, 20))
def test_arbitrary_bytes_round_trip_through_records_and_chunked_encoding(
    blocks, chunk_bytes
):
    stream = b"".join(serialize_record({}, block) for block in blocks)
    assert [
        record.block for record in warc_format.parse_records(stream.split(BLANK_LINE))
    ] == blocks
    assert [
        extract_http_payload(build_chunked_response(block, chunk_bytes))
        for block in blocks
    ] == blocks


def test_payload_excludes_chunk_extensions_and_trailers():
    assert (
        extract_http_payload(
            CHUNKED_RESPONSE_HEADERS
            + b"2;a=b\r\nhi\r\nA \r\n0123456789\r\n0\r\nX: y\r\n\r\n"
        )
        == b"hi0123456789"
    )


@pytest.mark.parametrize(
    "body", [b"", b"5\r\nhi\r\n0\r\n\r\n", b"2\r\nhi\r\n", b"-2\r\nhi\r\n0\r\n"]
)
def test_rejects_malformed_chunk_framing(body):
    with pytest.raises(warc_format.FramingError):
        extract_http_payload(CHUNKED_RESPONSE_HEADERS + body)


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, tmp_path):
    long_html = "é漢🙂" + generate_text(0, 3_000)
    nested_record = serialize_record({"WARC-Type": "response"}, b"x").decode()
    cases = [
        (2, "http://a/2", long_html, "response", 2),
        (2, "http://a/2", long_html, "response", 2),
        (7, "http://a/é\r\nWARC-Type: forged", long_html, "revisit", 2),
        (None, None, long_html, "revisit", 2),
        (3, None, None, "response", 3),
        (4, "", "", "revisit", 3),
        (None, "http://a/", nested_record, "response", None),
        (10, "http://b/", "hot", "response", 10),
        *(
            (page_id, f"http://b/{page_id}", "hot", "revisit", 10)
            for page_id in range(11, 99)
        ),
    ]
    archive_dir = tmp_path / "archives"
    pages = with_conflicting_columns(make_df(spark, PAGES_SCHEMA, cases))
    write_archives(
        pages, str(archive_dir), ArchiveLayout(segment_bytes=101, chunk_bytes=37)
    )
    records = resolve_revisits(
        read_archives(spark, str(archive_dir)), "page_id", "payload"
    )
    assert_rows(
        records.select(
            "page_id", "stored.payload", "record_type", "stored.page_id", "problem"
        ),
        [
            (page_id, (html or "").encode(), record_type, stored_id, None)
            for page_id, _, html, record_type, stored_id in cases
        ],
    )
    for data in (path.read_bytes() for path in archive_dir.glob("*.warc.gz")):
        while data:
            decompressor = zlib.decompressobj(31)
            (record,) = warc_format.parse_records(
                decompressor.decompress(data).split(BLANK_LINE)
            )
            assert decompressor.eof and len(record.block) <= 101
            data = decompressor.unused_data


def test_reassembles_segments_across_files_and_reports_corrupt_records(spark, tmp_path):
    block = build_chunked_response(b"the payload \xff", 4)

    def make_response(record_id, content, **extra_headers):
        headers = {
            "WARC-Type": "response",
            "WARC-Record-ID": record_id,
            "Content-Type": "application/http",
        }
        return serialize_record(headers | extra_headers, content)

    def make_segment(record_id, number, total=len(block), part=None):
        part = part or [block[:50], block[50:100], block[100:]][number - 1]
        if number == 1:
            return make_response(record_id, part, **{"WARC-Segment-Number": 1})
        headers = {
            "WARC-Type": "continuation",
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": total if number == 3 else None,
        }
        return serialize_record(headers, part)

    def make_segments(record_id, *numbers, **kwargs):
        return [make_segment(record_id, number, **kwargs) for number in numbers]

    cases = {
        "whole": (make_segments("whole", 3, 2, 2, 1), None),
        "gap": (make_segments("gap", 1, 3), "missing segment"),
        "cut": (make_segments("cut", 1, 2), "missing segment"),
        "alone": (make_segments("alone", 1), "missing segment"),
        "headless": (make_segments("headless", 2, 3), "missing first segment"),
        "short": (make_segments("short", 1, 2, 3, total=5), "wrong total length"),
        "twice": (
            [*make_segments("twice", 1, 2, 3), make_segment("twice", 2, part=b"?")],
            "conflicting segments",
        ),
        "unframed": ([make_response("unframed", block[:-9])], "broken chunk framing"),
        "altered": (
            [
                make_response(
                    "altered", block, **{"WARC-Payload-Digest": "sha1:" + "A" * 32}
                )
            ],
            "wrong payload digest",
        ),
        "shrunk": (
            [make_response("shrunk", block).replace(b"200 OK", b"")],
            "wrong content length",
        ),
        "next": ([make_response("next", block)], None),
        "last": ([make_response("last", block)], None),
    }
    records = [record for case_records, _ in cases.values() for record in case_records]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records[::2])))
    (tmp_path / "b.warc").write_bytes(b"junk" + BLANK_LINE + b"".join(records[1::2]))
    expected = [
        (record_id, error, None if error else b"the payload \xff")
        for record_id, (_, error) in cases.items()
    ]
    assert_rows(
        read_archives(spark, str(tmp_path)).select("record_id", "problem", "payload"),
        [*expected, (None, "not a record", None)],
    )


def test_empty_pages_table_returns_no_records(spark, tmp_path):
    make_df(spark, PAGES_SCHEMA, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert_rows(queries.web_archive_round_trip(spark, str(tmp_path)), [])


def test_query_matches_reference_sql(spark, sample_dir):
    query = queries.web_archive_round_trip
    assert_rows(query(spark, sample_dir), run_reference_sql(query, sample_dir))
