"""Corpus table schemas, and helpers for materializing and joining intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import quoted
from tillhouse.runtime import repartition_small_input, session_setting, written
from tillhouse.sources.folders import escape_glob_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Maximum number of 64-bit words in a bitmap filter, which bounds its broadcast size.
SIEVE_WORDS = 1 << 20

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob_path(f"{data_dir}/{name}.parquet")
    )


def null_to_empty(name: str) -> Column:
    """Replace nulls in a string column with the empty string, keeping the column name."""
    return F.coalesce(F.col(name), F.lit("")).alias(name)


def null_safe_key(name: str) -> Column:
    """Encode a column as a non-null string join key that preserves equality and lets null match null."""
    return F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` (null as empty), repartitioning small inputs for expensive per-row work."""
    return repartition_small_input(
        docs.select(F.col("doc_id").cast("bigint"), null_to_empty("text"))
    )


def row_key() -> Column:
    """Build a join key for a row of :func:`select_texts` that works even with null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame in the shared directory and clean up its upstream shuffle files.

    Otherwise every shuffle of a multi-step job stays on the executors' disks until the job ends.
    """
    with session_setting(df.sparkSession, _RELEASE_SHUFFLES, "true"):
        return written(df, label)


def split_by_bitmap_filter(
    rows: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without shuffling them, into possible matches and definite non-matches in ``lookup``.

    The keys of the materialized ``lookup`` table are hashed into a fixed-size bitmap. The false positive
    rate grows as the bitmap fills, and filtering is skipped when there are more keys than bits.
    """
    if lookup.count() > 64 * SIEVE_WORDS:
        return rows, rows.limit(0)
    key_hash = F.xxhash64(F.col(key).cast(lookup.schema[key].dataType))
    word_idx = F.pmod(F.shiftright(key_hash, 6), F.lit(SIEVE_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = lookup.groupBy(word_idx.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    is_set = (word_idx == bitmap["word"]) & (bit_mask.bitwiseAND(bitmap["bits"]) != 0)
    return rows.join(F.broadcast(bitmap), is_set, "left_semi"), rows.join(
        F.broadcast(bitmap), is_set, "left_anti"
    )


def join_to_texts(texts: DataFrame, lookup: DataFrame, key: str, how: str) -> DataFrame:
    """Join wide text rows to a narrow materialized table on a key that identifies them.

    Only texts that pass :func:`split_by_bitmap_filter` are shuffled, and a hash join avoids sorting them.
    """
    candidates, unmatched = split_by_bitmap_filter(texts, lookup, key)
    joined = candidates.join(lookup.hint("shuffle_hash"), key, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is null or not in ``excluded``, keeping all columns."""
    excluded_ids = stored(excluded.select("doc_id"), "dropped")
    return join_to_texts(docs, excluded_ids, "doc_id", "left_anti").select(
        *map(quoted, docs.columns)
    )
