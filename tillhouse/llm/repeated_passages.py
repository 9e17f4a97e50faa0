"""Exact substring deduplication using a suffix sort truncated at the window length.

Suffixes that still compare equal at that depth are exactly the repeated windows. The sort is partitioned
into buckets such that equal windows always share a bucket and adjacent windows usually do, so a run of
windows can be shuffled as a single text segment:

1. Shuffle only segment positions. Drop any segment that is alone in its bucket and not periodic.
2. Extract the text of the remaining segments and deduplicate them, keeping a count of each.
3. Radix sort the suffixes of each bucket. Oversized buckets go through the same three steps
   recursively with finer buckets; the finest hold a single distinct window.

Hashes are used only to assign buckets. Windows are compared for equality on their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    to_list_array,
    expand_group_indices,
    flatten_bytes,
    counts_to_offsets,
    run_start_mask,
    slice_batches,
)
from tillhouse.llm.suffix_sort import split_segments, find_matching_suffixes
from tillhouse.llm.tables import join_to_texts, row_key, stored, select_texts
from tillhouse.operators.joins import spread_join
from tillhouse.runtime import register_pickle_by_value, get_shuffle_partitions

register_pickle_by_value(__name__)

_SORT_BATCH_SUFFIXES = 1 << 16
_CLEANED_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"


def remove_repeated_passages(
    docs: DataFrame, length: int = 200, bucket_suffixes: int = 1 << 20
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    A UTF-8 byte of ``text`` is removed if it lies in a window of ``length`` bytes that also occurs at
    another position in any text, including the same one. All occurrences are removed. Spans are the
    maximal removed ranges, as zero-based ``start`` and ``end`` offsets, and may split a character.
    ``bucket_suffixes`` caps the size of the buckets a task sorts and does not affect the result.

    Null texts, empty texts and texts shorter than a window are unchanged; long texts are searched in full.
    Every row is a document, with or without an id, so all windows of a duplicate row count as repeated.
    Empty input returns no rows.
    """
    if length < 1:
        raise ValueError("a window must have at least one byte")
    texts = select_texts(docs).select(
        row_key().alias("owner"), F.col("text").cast("binary")
    )
    runs = _find_repeated_runs(texts, length, max(1, length // 3), bucket_suffixes)
    runs_by_text = runs.groupBy("owner").agg(
        F.sort_array(F.collect_set(F.struct("start", "windows"))).alias("runs")
    )
    texts_with_runs = join_to_texts(
        texts, stored(runs_by_text, "repeats"), "owner", "left"
    )
    rows = texts_with_runs.select(
        "owner.doc_id", "text", F.coalesce("runs", F.array()).alias("runs")
    )
    return rows.mapInArrow(
        partial(_remove_repeated_spans, length=length), _CLEANED_SCHEMA
    )


def _find_repeated_runs(
    texts: DataFrame, length: int, anchor: int, bucket_suffixes: int
) -> DataFrame:
    """Return ``owner``, ``start`` and ``windows`` for each run of repeated windows in (``owner``, ``text``) rows."""
    digest = F.unhex(F.sha2("text", 256))
    window_count = (F.length("text") - length + 1).alias("windows")
    segments = stored(_find_candidate_segments(texts, length, anchor), "segments")
    distinct_segments = stored(
        segments.groupBy("bucket", "text").agg(F.count("*").alias("copies")), "distinct"
    )
    distinct_segments = distinct_segments.withColumn("owner", digest)
    runs = distinct_segments.where("copies > 1").select(
        "owner", F.lit(0).alias("start"), window_count
    )

    bucket_sizes = distinct_segments.groupBy("bucket").agg(
        F.sum(window_count).alias("suffixes")
    )
    oversized_buckets = stored(
        bucket_sizes.where(F.col("suffixes") > bucket_suffixes).select("bucket"),
        "crowded",
    )
    if anchor < length and not oversized_buckets.isEmpty():
        join_oversized = partial(
            spread_join,
            distinct_segments,
            oversized_buckets,
            "bucket",
            right_is_unique=True,
        )
        next_anchor = (anchor + length + 1) // 2
        runs = runs.union(
            _find_repeated_runs(
                join_oversized("left_semi").select("owner", "text"),
                length,
                next_anchor,
                bucket_suffixes,
            )
        )
        distinct_segments = join_oversized("left_anti")
    bucketed = distinct_segments.repartition(
        get_shuffle_partitions(texts.sparkSession), "bucket"
    ).sortWithinPartitions("bucket")
    matched_runs = bucketed.mapInArrow(
        partial(_find_runs_in_buckets, length=length),
        "owner binary, start int, windows int",
    )

    segment_runs = stored(
        runs.union(matched_runs).toDF("digest", "skipped", "windows"), "tied"
    )
    occurrences = spread_join(
        segments.select("owner", "start", digest.alias("digest")),
        segment_runs,
        "digest",
    )
    return occurrences.select(
        "owner", (F.col("start") + F.col("skipped")).alias("start"), "windows"
    )


def _find_candidate_segments(texts: DataFrame, length: int, anchor: int) -> DataFrame:
    """Return ``owner``, ``start``, ``bucket`` and ``text`` for each segment that may contain a repeated window."""
    owner_type = texts.schema["owner"].dataType.simpleString()
    schema = f"owner {owner_type}, start int, windows int, bucket bigint, contested boolean, is_witness boolean"
    # Sort so that a retried task forms the same batches and picks the same representatives (``is_witness``).
    sorted_texts = texts.sortWithinPartitions("owner")
    positions = sorted_texts.mapInArrow(
        partial(_assign_segment_buckets, length=length, anchor=anchor), schema
    )
    # Each batch sends one representative to a bucket. The rest are known candidates and are salted to avoid skew.
    positions = positions.withColumn(
        "lane", F.when(~F.col("is_witness"), F.hash("owner", "start"))
    )
    shares_bucket = F.count("*").over(Window.partitionBy("bucket", "lane")) > 1
    candidates = positions.withColumn(
        "contested", F.col("contested") | shares_bucket
    ).where("contested")
    positions_by_text = candidates.groupBy("owner").agg(
        F.collect_set(F.struct("start", "windows", "bucket")).alias("places")
    )
    exploded = join_to_texts(
        texts, stored(positions_by_text, "places"), "owner", "inner"
    ).select("*", F.inline("places"))
    segment_text = F.substring(
        "text", F.col("start") + 1, F.col("windows") + length - 1
    )
    return exploded.select("owner", "start", "bucket", segment_text.alias("text"))


def _assign_segment_buckets(
    batches: Iterator[pa.RecordBatch], length: int, anchor: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text_idx, starts, window_counts, buckets, anchor_repeats = split_segments(
            *flatten_bytes(batch["text"]), length, anchor
        )
        _, first_idx, inverse, counts = np.unique(
            buckets, return_index=True, return_inverse=True, return_counts=True
        )
        yield pa.record_batch(
            {
                "owner": batch["owner"].take(text_idx),
                "start": starts.astype(np.int32),
                "windows": window_counts.astype(np.int32),
                "bucket": buckets.view(np.int64),
                "contested": (counts[inverse] > 1) | anchor_repeats,
                "is_witness": first_idx[inverse] == np.arange(len(buckets)),
            }
        )


def _rebatch_by_bucket(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Regroup segments sorted by bucket into small batches, without splitting a bucket."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        suffix_offsets = flatten_bytes(pending["text"])[1] - np.arange(
            len(pending) + 1
        ) * (length - 1)
        bucket_starts = np.flatnonzero(run_start_mask(pending["bucket"].to_numpy()))
        boundaries = bucket_starts[
            run_start_mask(suffix_offsets[bucket_starts] // _SORT_BATCH_SUFFIXES)
        ]
        yield from (
            pending.slice(start, end - start) for start, end in pairwise(boundaries)
        )
        pending = pending.slice(boundaries.max(initial=0))
    if pending is not None:
        yield pending


def _find_runs_in_buckets(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of matching suffixes in segments that occur once; duplicate segments are repeated in full."""
    for batch in _rebatch_by_bucket(batches, length):
        data, offsets = flatten_bytes(batch["text"])
        segment_idx, positions = expand_group_indices(np.diff(offsets) - length + 1)
        matches = np.sort(
            find_matching_suffixes(
                data,
                offsets[segment_idx] + positions,
                batch["bucket"].to_numpy()[segment_idx],
                length,
            )
        )
        segment_idx = np.searchsorted(offsets, matches, "right") - 1
        run_starts = np.flatnonzero(
            run_start_mask(matches - np.arange(len(matches)), segment_idx)
        )
        runs = {
            "owner": batch["owner"].take(segment_idx[run_starts]),
            "start": (matches[run_starts] - offsets[segment_idx[run_starts]]).astype(
                np.int32
            ),
            "windows": np.diff(run_starts, append=len(matches)).astype(np.int32),
        }
        yield pa.record_batch(runs).filter(
            batch["copies"].to_numpy()[segment_idx[run_starts]] == 1
        )


def _remove_repeated_spans(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Merge the sorted runs of each text into spans and keep the bytes outside them."""
    for batch in slice_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        text_idx, _ = expand_group_indices(batch["runs"].value_lengths().to_numpy())
        run_starts, window_counts = (
            field.to_numpy() for field in batch["runs"].flatten().flatten()
        )
        starts = offsets[text_idx] + run_starts
        max_ends = np.maximum.accumulate(starts + window_counts + length - 1)
        is_span_start = run_start_mask(text_idx) | (starts > np.roll(max_ends, 1))
        text_idx, starts, ends = (
            text_idx[is_span_start],
            starts[is_span_start],
            max_ends[np.roll(is_span_start, -1)],
        )

        span_offsets = np.searchsorted(text_idx, np.arange(len(batch) + 1))
        cleaned_offsets = (
            offsets - counts_to_offsets(ends - starts)[span_offsets]
        ).astype(np.int32)
        cleaned_bytes = np.concatenate(
            [data[start:end] for start, end in zip([0, *ends], [*starts, len(data)])]
        )
        spans = pa.StructArray.from_arrays(
            [starts - offsets[text_idx], ends - offsets[text_idx]], ["start", "end"]
        )
        buffers = [None, pa.py_buffer(cleaned_offsets), pa.py_buffer(cleaned_bytes)]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": to_list_array(spans, span_offsets),
                "kept": pa.Array.from_buffers(pa.binary(), len(batch), buffers),
            }
        )
