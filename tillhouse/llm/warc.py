"""Write pages to WARC archives and read archives that may contain segmented records.

A long record is split into a first segment and continuation records, which may be in different files.
The reader groups them by origin id, sorts them by segment number and validates the total length before
decoding the chunked transfer encoding. Unsegmented records are decoded map-side, without a shuffle.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.llm.tables import null_to_empty, stored
from tillhouse.llm.warc_format import (
    HTTP_HEAD,
    MalformedRecordError,
    encode_chunked,
    extract_http_payload,
    joined_segments,
    number,
    serialize_record,
    parse_records,
)
from tillhouse.operators.joins import spread_join
from tillhouse.runtime import repartition_small_input, register_pickle_by_value, utc_now
from tillhouse.sources.folders import (
    Folder,
    escape_glob_path,
    create_success_marker_writer,
)
from tillhouse.sources.literals import as_schema

register_pickle_by_value(__name__)

_HEADERS_SCHEMA = (
    "record_id string, record_type string, page_id bigint, url string, refers_to string"
)
_CAPTURES_SCHEMA = f"{_HEADERS_SCHEMA}, payload binary, damage string"
_SEGMENTS_SCHEMA = f"{_HEADERS_SCHEMA}, origin string, number bigint, total_length bigint, block binary"
_BATCH_BYTES = 1 << 22


@dataclass(frozen=True)
class ArchiveLayout:
    """Size settings for written archives. Each archive holds at most ``records_per_file`` segments."""

    segment_bytes: int = 1 << 14
    chunk_bytes: int = 1 << 12
    records_per_file: int = 1 << 13
    min_revisit_bytes: int = 1000


def write_archives(
    pages: DataFrame,
    folder: str,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` to ``.warc.gz`` files in a new folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id
    is written as a response and the others as revisits of it. Null html becomes an empty payload, and
    long payloads are split into segments. A null url is written as ``about:blank``, and characters not
    allowed in a header are percent-encoded. A page with a null id is always a response. Duplicate rows
    are each written under the same record id. Empty input produces archives with no records.
    """
    payloads = repartition_small_input(
        pages.select(
            "page_id", "url", null_to_empty("html").cast("binary").alias("payload")
        )
    )
    is_long = F.length("payload") >= layout.min_revisit_bytes
    payloads = payloads.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    groups = (
        payloads.where(is_long)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
    )
    originals = stored(groups.where("n > 1").drop("n"), "originals")
    with_originals = spread_join(
        payloads, originals, "digest", "left", right_is_unique=True
    )

    date = f"{captured_at or utc_now():%Y-%m-%dT%H:%M:%SZ}"
    records = _flat_map(
        with_originals,
        partial(_build_page_records, layout=layout, date=date),
        "member binary",
    )
    # The text writer gives atomic, retry-safe output on any file system. It passes the bytes through
    # and appends a line separator to each row, which restores each gzip member's trailing zero byte.
    writer = create_success_marker_writer(
        records.select(F.col("member").cast("string"))
    )
    writer.option("maxRecordsPerFile", layout.records_per_file).text(
        folder, compression="none", lineSep="\0"
    )
    output_folder = Folder(pages.sparkSession, folder)
    for name in output_folder.glob("part-*.txt"):
        output_folder.move(name, name.removesuffix(".txt") + ".warc.gz")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the logical records from all ``.warc`` and ``.warc.gz`` files under a folder.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to`` (a record id),
    ``payload`` and ``damage``. Nothing is dropped silently: a record with missing or conflicting
    segments, a total length mismatch or invalid framing has a null payload and the reason in ``damage``.
    The unreadable remainder of a file is reported as one such row. Identical segments are deduplicated.
    Revisits have no payload. Each task holds one compressed archive in memory at a time.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files = reader.load(escape_glob_path(folder)).select("path", "content")
    segments = _flat_map(files, _read_segments, _SEGMENTS_SCHEMA)
    groups = segments.groupBy("origin").agg(
        F.max(
            F.when(F.col("number") == 1, F.struct(*as_schema(_HEADERS_SCHEMA).names))
        ).alias("headers"),
        F.sort_array(F.collect_set(F.struct("number", "total_length", "block"))).alias(
            "segments"
        ),
    )
    return _flat_map(files, _read_unsegmented_records, _CAPTURES_SCHEMA).unionByName(
        _flat_map(groups, _reassemble_segments, _CAPTURES_SCHEMA)
    )


def index_records(records: DataFrame) -> DataFrame:
    """Return one row per distinct record from :func:`read_archives`, with its full payload's size and SHA-1.

    A revisit inherits both from the response it references, whose ``page_id`` becomes its ``refers_to``.
    Size and SHA-1 are null if that response is missing or malformed.
    """
    size = F.length("payload").cast("bigint")
    digest = F.sha1("payload")
    metadata = F.struct(
        size.alias("payload_bytes"), digest.alias("payload_digest")
    ).alias("facts")
    index = stored(
        records.select(
            "record_id", "record_type", "page_id", "refers_to", metadata
        ).distinct(),
        "index",
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses = index.where("record_type = 'response'").selectExpr(
        "record_id AS refers_to", "page_id AS original", "facts"
    )
    revisits = spread_join(
        index.where(is_revisit).drop("facts"), responses, "refers_to", "left"
    )
    resolved = revisits.unionByName(index.where(~is_revisit), allowMissingColumns=True)
    return resolved.select(
        "page_id", "facts.*", "record_type", F.col("original").alias("refers_to")
    )


def _flat_map(
    df: DataFrame, expand_row: Callable[[dict], Iterable[dict]], schema: str
) -> DataFrame:
    """Map each row to zero or more rows, emitted in Arrow batches of bounded size."""
    arrow_schema = to_arrow_schema(as_schema(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for batch in batches:
            step = max(1, len(batch) * _BATCH_BYTES // max(batch.nbytes, 1))
            rows = (
                row
                for start in range(0, len(batch), step)
                for row in batch.slice(start, step).to_pylist()
            )
            for output_row in (
                output_row for row in rows for output_row in expand_row(row)
            ):
                buffer.append(output_row)
                buffer_size += sum(
                    len(value)
                    for value in output_row.values()
                    if isinstance(value, (bytes, str))
                )
                if buffer_size >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_batches, schema)


def _record_id(page_id: int | None, digest: bytes, segment_number: int = 1) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest.hex()}/{segment_number}').urn}>"


def _build_page_records(page: dict, layout: ArchiveLayout, date: str) -> Iterator[dict]:
    page_id, digest = page["page_id"], page["digest"]
    common_headers = {
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", string.punctuation),
    }
    response_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        **common_headers,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(page['payload']).digest()).decode()}",
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    if page_id is not None and page["original"] not in (None, page_id):
        revisit_headers = {
            "WARC-Type": "revisit",
            "WARC-Refers-To": _record_id(page["original"], digest),
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        }
        yield _build_gzip_member(response_headers | revisit_headers, HTTP_HEAD)
        return
    block = HTTP_HEAD + encode_chunked(page["payload"], layout.chunk_bytes)
    size = layout.segment_bytes
    yield _build_gzip_member(
        response_headers | {"WARC-Segment-Number": 1 if len(block) > size else None},
        block[:size],
    )
    for segment_number, start in enumerate(range(size, len(block), size), 2):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(page_id, digest, segment_number),
            **common_headers,
            "WARC-Segment-Origin-ID": response_headers["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + size >= len(block) else None
            ),
        }
        yield _build_gzip_member(continuation_headers, block[start : start + size])


def _build_gzip_member(headers: dict, block: bytes) -> dict:
    """Serialize a record without its last byte (the high byte of the gzip size), which the writer restores."""
    member = serialize_record(headers, block)
    # At 16 MiB and above that byte is nonzero, so append an empty member: it ends in zero and readers skip it.
    return {
        "member": (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]
    }


def _header_columns(headers: dict[str, str]) -> dict:
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "page_id": number(headers.get("page-id")),
        "url": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to"),
    }


def _build_capture(columns: dict, read_block: Callable[[], bytes]) -> dict:
    if columns["record_type"] == "revisit":
        return columns
    try:
        block = read_block()
        is_http = columns["record_type"] == "response" and block.startswith(b"HTTP/")
        return columns | {"payload": extract_http_payload(block) if is_http else block}
    except MalformedRecordError as error:
        return columns | {"damage": str(error)}


def _read_unsegmented_records(file: dict) -> Iterator[dict]:
    try:
        for headers, block in parse_records(file["content"]):
            if "warc-segment-number" not in headers:
                yield _build_capture(_header_columns(headers), partial(bytes, block))
    except MalformedRecordError as error:
        yield {"damage": f"{error} in {file['path']}"}


def _read_segments(file: dict) -> Iterator[dict]:
    # Truncated or corrupt files are already reported by _read_unsegmented_records.
    with suppress(MalformedRecordError):
        for headers, block in parse_records(file["content"]):
            if "warc-segment-number" in headers:
                yield _header_columns(headers) | {
                    "origin": headers.get("warc-segment-origin-id")
                    or headers.get("warc-record-id"),
                    "number": number(headers["warc-segment-number"]),
                    "total_length": number(headers.get("warc-segment-total-length")),
                    "block": block,
                }


def _reassemble_segments(group: dict) -> Iterator[dict]:
    columns = group["headers"] or {
        "record_id": group["origin"],
        "record_type": "continuation",
    }
    segments = [segment for segment, _ in groupby(group["segments"])]
    yield _build_capture(columns, partial(joined_segments, segments))
