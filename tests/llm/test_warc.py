"""The pages and deliberately corrupted records in this module are synthetic test data."""

import gzip
import hashlib

import pytest

from tests.llm.corpus import generate_text
from tests.support import assert_rows
from tillhouse.llm.warc import (
    ArchiveLayout,
    index_records,
    read_archives,
    write_archives,
)
from tillhouse.llm.warc_format import (
    HTTP_HEAD,
    MalformedRecordError,
    encode_chunked,
    extract_http_payload,
    serialize_record,
)

SCHEMA = "page_id bigint, url string, html string"
HTTP_BLOCK = HTTP_HEAD + encode_chunked(b"the whole payload", 5)


def build_segment_record(origin_id, segment_number, block, total_length=None):
    headers = {"WARC-Type": "response", "WARC-Record-ID": origin_id}
    if segment_number > 1:
        headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"{origin_id}{segment_number}",
            "WARC-Segment-Origin-ID": origin_id,
        }
    return serialize_record(
        headers
        | {
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": total_length,
        },
        block,
    )


def test_pages_round_trip_when_segments_span_files(spark, docs, tmp_path, no_broadcast):
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\n\0é" * 40
    htmls = [
        None,
        "",
        "x" * 999,
        "x" * 999,
        "é" * 500,
        "é" * 500,
        "é" * 500,
        warc_like_html,
        generate_text(0, 30_000),
    ]
    rows = [
        (n, None if n == 1 else f"http://example.org/{n} é\r\nX: y", html)
        for n, html in enumerate(htmls)
    ]
    rows.append((None, "http://example.org/", htmls[4]))
    layout = ArchiveLayout(segment_bytes=300, chunk_bytes=70, records_per_file=50)
    write_archives(docs(rows + rows[2:8], SCHEMA), str(tmp_path / "out"), layout)

    records = read_archives(spark, str(tmp_path / "out"))
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        type_and_ref = ("revisit", 6) if page_id in (4, 5) else ("response", None)
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    assert_rows(index_records(records), expected)
    assert (
        records.where("page_id = 0").first().url
        == "http://example.org/0%20%C3%A9%0D%0AX:%20y"
    )
    archives = [
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "out").glob("*.warc.gz")
    ]
    assert len(archives) > 10
    assert all(
        content.startswith(b"WARC/1.1\r\n") and content.endswith(b"\r\n\r\n")
        for content in archives
    )


def test_reports_corrupt_records_without_losing_valid_records(spark, tmp_path):
    part1 = HTTP_BLOCK[:40]
    part2 = HTTP_BLOCK[40:95]
    part3 = HTTP_BLOCK[95:]
    size = len(HTTP_BLOCK)
    first_file = [
        *(
            build_segment_record("good", 3, part3, size),
            build_segment_record("good", 2, part2),
            build_segment_record("good", 2, part2),
        ),
        *(
            build_segment_record("gap", 1, part1),
            build_segment_record("gap", 3, part3, size),
        ),
        *(
            build_segment_record("open", 1, part1),
            build_segment_record("open", 2, part2),
        ),
        *(
            build_segment_record("short", 1, part1),
            build_segment_record("short", 2, part2, size),
        ),
        *(
            build_segment_record("torn", 1, part1),
            build_segment_record("torn", 2, part2 + part3, size),
            build_segment_record("torn", 2, part3 + part2, size),
        ),
        build_segment_record("headless", 2, part2, size),
    ]
    raw_record = gzip.decompress(
        serialize_record(
            {"WARC-Type": "warcinfo", "warc-record-id": "folded\r\n\tid"}, b"info"
        )
    )
    (tmp_path / "a.warc.gz").write_bytes(b"".join(first_file))
    (tmp_path / "b.warc").write_bytes(
        gzip.decompress(build_segment_record("good", 1, part1))
        + raw_record
        + raw_record[:-7]
    )
    assert_rows(
        read_archives(spark, str(tmp_path)).select("record_id", "payload", "damage"),
        [
            ("good", b"the whole payload", None),
            ("folded id", b"info", None),
            *(
                (name, None, "missing or conflicting segments")
                for name in ("gap", "torn", "headless")
            ),
            ("open", None, "missing last segment"),
            ("short", None, "wrong total length"),
            (None, None, f"truncated record in file:{tmp_path}/b.warc"),
        ],
    )


def test_chunk_extensions_and_trailers_are_removed():
    assert (
        extract_http_payload(
            HTTP_HEAD + b"A;x=1\r\n0123456789\r\n1\r\n\n\r\n0\r\nTrailer: y\r\n\r\n"
        )
        == b"0123456789\n"
    )
    assert extract_http_payload(b"HTTP/1.1 200 OK\r\n\r\n1\r\nx") == b"1\r\nx"


@pytest.mark.parametrize("body", [b"", b"5\r\nabc", b"1\r\nab\r\n0\r\n\r\n", b"zz\r\n"])
def test_malformed_chunked_encoding_raises(body):
    with pytest.raises(MalformedRecordError):
        extract_http_payload(HTTP_HEAD + body)


def test_empty_input_returns_no_rows(spark, docs, tmp_path):
    write_archives(docs([], SCHEMA), str(tmp_path / "out"))
    assert index_records(read_archives(spark, str(tmp_path / "out"))).count() == 0
