"""Report queries that run each corpus operator on a full table in a data folder, returning one row per input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import find_leaks
from tillhouse.llm.exact_duplicates import find_exact_duplicates
from tillhouse.llm.mixing import mix_sources, weights_round_robin
from tillhouse.llm.near_duplicates import find_near_duplicates
from tillhouse.llm.personal_data import (
    DISCOVERED_KIND,
    SEED_REGEXES,
    find_personal_data,
)
from tillhouse.llm.repeated_passages import remove_repeated_passages
from tillhouse.llm.tables import read_table
from tillhouse.llm.token_counts import TokenizerFile, count_tokens
from tillhouse.llm.toxicity import DEFAULT_THRESHOLD, is_held_out, score_toxicity
from tillhouse.llm.warc import index_records, read_archives, write_archives
from tillhouse.runtime import new_scratch_folder

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_COPIES = 2
TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder, then read them back and index the records."""
    archive_dir = new_scratch_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return index_records(read_archives(spark, archive_dir))


ARCHIVE_ROUND_TRIP_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
planned AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000
        THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM planned
"""


def build_standard_mix(docs: DataFrame) -> DataFrame:
    """Mix sources with a 150% word budget, round-robin weights of 3, 1 and 2, and at most two copies."""
    return mix_sources(
        docs, weights_round_robin(SOURCE_WEIGHTS), MIX_BUDGET, MAX_COPIES
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words each document contributes to the standard mix, and its source's target."""
    mix = build_standard_mix(read_table(spark, data_dir, "documents"))
    return mix.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII: seed counts by kind, a hash of the seed spans, and all spans as a string."""

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(span_strings, ",")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    seed_spans = F.filter("spans", lambda span: span["kind"] != DISCOVERED_KIND)
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, SEED_REGEXES),
        F.sha2(format_spans(seed_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster, using five-word shingles and a 0.8 similarity threshold."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its exact-duplicate group, ignoring whitespace."""
    groups = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH contents AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY content ORDER BY chars DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept,
    sha256(content) AS text_sha256
FROM contents
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matching benchmark items and maximum overlap."""
    docs = read_table(spark, data_dir, "documents")
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark")).groupBy("doc_id")
    leak_stats = leaks.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("overlap").alias("overlap"),
    )
    return docs.join(leak_stats, "doc_id", "left").select(
        "doc_id",
        F.col("overlap").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("overlap", F.lit(0.0)).alias("overlap"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, flagging those over the context limit. Uses a new cache by default."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(
        docs,
        TokenizerFile.load(TOKENIZER),
        cache_dir or new_scratch_folder(spark, "token-cache"),
    )
    return counts.drop("cached").withColumn(
        "over_limit", F.col("n_tokens") > CONTEXT_TOKENS
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte passages and report each document's removal counts and a hash of the remainder."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels, excluding the 20% holdout set."""
    return read_table(spark, data_dir, "labels").where(~is_held_out(F.col("doc_id")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score, prediction at 0.5, and rejection flag at its language's threshold."""
    scored_docs = score_toxicity(
        read_table(spark, data_dir, "documents"), training_labels(spark, data_dir)
    )
    return scored_docs.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )
