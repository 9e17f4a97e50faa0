"""Exact deduplication in three aggregation stages, each resistant to skew from heavily duplicated content.

Rows are first deduplicated within each batch of a task, then by digest and salt, and finally
by digest across salts. The digest is only a partitioning key: every stage compares the
full content. Rows identified as duplicates pass through later stages without their content.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.tables import stored, select_texts, exclude_documents
from tillhouse.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

WHITESPACE = b" \t\n\v\f\r"

_LOCAL_DEDUP_SCHEMA = (
    "digest binary, content binary, length int, keep_id bigint, members array<bigint>"
)
_ROWS_PER_BATCH = 1000


def _sha256(content: bytes) -> bytes:
    return hashlib.sha256(content).digest()


def find_exact_duplicates(
    docs: DataFrame, salts: int = 1024, digest: Callable[[bytes], bytes] = _sha256
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the content ``digest`` for each row.

    Content is the full ``text`` with ASCII whitespace removed; null, empty and blank texts form one group.
    The row with the longest original text is kept, with ties broken by smallest id, nulls last.
    Repeated rows all count towards ``group_size``, but at most one is kept. Empty input returns no rows.
    """
    # Sort so that a retried task forms the same batches and emits the same representatives.
    sorted_docs = select_texts(docs).sortWithinPartitions("doc_id", "text")
    local_groups = sorted_docs.mapInArrow(
        partial(_combine_locally, digest=digest), _LOCAL_DEDUP_SCHEMA
    )
    ranked = stored(
        _combine_globally(_combine_salted(local_groups, salts)), "duplicates"
    )
    representatives = ranked.where("wins_salt").select(
        "digest", "salt", "variant", "keep_id", "group_size"
    )
    resolved = ranked.drop("keep_id", "group_size").join(
        representatives, ["digest", "salt", "variant"]
    )
    members = resolved.select("*", F.posexplode("members").alias("place", "doc_id"))
    is_kept = F.col("wins_all") & (F.col("place") == 0)
    return members.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose id :func:`find_exact_duplicates` maps to a different ``keep_id``."""
    return exclude_documents(
        docs, find_exact_duplicates(docs).where("NOT doc_id <=> keep_id")
    )


def _combine_locally(
    batches: Iterator[pa.RecordBatch], digest: Callable[[bytes], bytes]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch by content. Each output row lists its member ids, representative first."""
    schema = pa.schema(
        {
            "digest": pa.binary(),
            "content": pa.binary(),
            "length": pa.int32(),
            "keep_id": pa.int64(),
            "members": pa.list_(pa.int64()),
        }
    )
    for batch in batches:
        texts, groups = batch["text"].cast(pa.large_binary()), defaultdict(list)
        ids, lengths = (
            batch["doc_id"].to_pylist(),
            pc.utf8_length(batch["text"]).to_pylist(),
        )
        for row in sorted(
            range(len(batch)),
            key=lambda row: (-lengths[row], ids[row] is None, ids[row]),
        ):
            groups[texts[row].as_py().translate(None, WHITESPACE)].append(row)
        representatives = [
            (
                digest(content),
                content,
                lengths[rows[0]],
                ids[rows[0]],
                [ids[row] for row in rows],
            )
            for content, rows in groups.items()
        ]
        for start in range(0, len(representatives), _ROWS_PER_BATCH):
            yield pa.record_batch(
                list(zip(*representatives[start : start + _ROWS_PER_BATCH])),
                schema=schema,
            )


def _combine_salted(local_groups: DataFrame, salts: int) -> DataFrame:
    """Flag one representative per content and salt. ``variant`` distinguishes contents whose digests collide."""
    salted = local_groups.withColumn(
        "salt", F.pmod(F.xxhash64("keep_id", F.spark_partition_id()), F.lit(salts))
    )
    variant = F.dense_rank().over(
        Window.partitionBy("digest", "salt").orderBy("content")
    )
    ranked = _rank_within_group(
        salted.withColumn("variant", variant),
        ["digest", "salt", "variant"],
        F.size("members"),
    )
    return ranked.withColumns(
        {"wins_salt": F.col("wins"), "content": F.when(F.col("wins"), F.col("content"))}
    )


def _combine_globally(salted: DataFrame) -> DataFrame:
    """Pick one row per content from the per-salt representatives. Other rows stay salted to avoid skew."""
    repartitioned = salted.withColumn(
        "lane", F.when(~F.col("wins_salt"), F.col("salt"))
    ).repartition("digest", "lane")
    ranked = _rank_within_group(
        repartitioned, ["digest", "lane", "content"], F.col("group_size")
    )
    return ranked.withColumn("wins_all", F.col("wins_salt") & F.col("wins")).drop(
        "content", "lane", "wins"
    )


def _rank_within_group(
    df: DataFrame, group_cols: list[str], member_count: Column
) -> DataFrame:
    """Flag each group's top-ranked row in ``wins``, and set its ``keep_id`` and the ``group_size`` on every row."""
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("length"), F.asc_nulls_last("keep_id")
    )
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "wins": F.row_number().over(rank_window) == 1,
            "keep_id": F.first("keep_id").over(full_window),
            "group_size": F.sum(member_count).over(full_window),
        }
    )
