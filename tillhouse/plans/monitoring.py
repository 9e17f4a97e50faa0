"""Monitoring reports over job logs, metrics and errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import format_iso_utc
from tillhouse.functions.json_values import to_scalar_map
from tillhouse.functions.maps import put_if_absent, put_entry, drop_key
from tillhouse.monitoring.errors import send_to_outbox, with_envelope
from tillhouse.monitoring.logs import parse_log_entries, extract_numeric_fields
from tillhouse.monitoring.metrics import summarize_steps
from tillhouse.operators.documents import with_parsed_json
from tillhouse.plans.sql_parts import (
    SPACE_SQL,
    strict_timestamp,
    strict_json,
    strip_whitespace,
)
from tillhouse.runtime import repartition_small_input, new_scratch_folder
from tillhouse.sources.dataset import read_table

_LOG_TIME_SQL = rf"\d{{4}}-\d\d-\d\d{SPACE_SQL}\d\d:\d\d:\d\d,\d{{3}}"


def job_step_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate successes, failures and durations per job step, and rows loaded per job."""
    return summarize_steps(read_table(spark, data_dir, "job_metrics"))


JOB_STEP_METRICS_SQL = """
    SELECT job_name, step,
           coalesce(sum(value) FILTER (kind IN ('success', 'RunSuccess')), 0) AS successes,
           coalesce(sum(value) FILTER (kind IN ('failure', 'RunFailure')), 0) AS failures,
           avg(value) FILTER (kind = 'duration') AS avg_seconds,
           max(value) FILTER (kind = 'duration') AS max_seconds,
           sum(value) FILTER (kind = 'RowsLoaded') AS rows_loaded, max(ts) AS last_seen
    FROM (SELECT *, '(run)' AS step, metric_name AS kind FROM job_metrics
          WHERE metric_name IN ('RunSuccess', 'RunFailure', 'RowsLoaded')
          UNION ALL
          SELECT *, regexp_replace(metric_name, '_[a-z]+$', ''), string_split(metric_name, '_')[-1]
          FROM job_metrics WHERE regexp_matches(metric_name, '_(success|failure|duration)$'))
    GROUP BY ALL
"""


def log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each log entry into its timestamp, level and message."""
    return parse_log_entries(read_table(spark, data_dir, "log_lines"))


LOG_PARSE_SQL = f"""
    SELECT file_name, line_no,
           {strict_timestamp("(e.time[1:10] || ' ' || e.time[12:])", "%Y-%m-%d %H:%M:%S,%g")} AS log_time,
           e.level AS log_level, e.message
    FROM (SELECT *, regexp_extract({strip_whitespace("line")},
              '(?s)^({_LOG_TIME_SQL}) - (DEBUG|INFO|WARNING|ERROR|CRITICAL) - (.*)',
              ['time', 'level', 'message']) AS e
          FROM log_lines)
    WHERE e.level <> ''
"""


def log_pattern_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every ``name=number`` pair from the raw log lines, with the line's first timestamp."""
    return extract_numeric_fields(read_table(spark, data_dir, "log_lines"))


LOG_PATTERN_EXTRACT_SQL = f"""
    SELECT file_name, line_no, CAST(generate_subscripts(pairs, 1) AS INTEGER) AS match_no,
           split_part(unnest(pairs), '=', 1) AS field_name,
           split_part(unnest(pairs), '=', 2) AS field_value,
           nullif(regexp_extract(line, '{_LOG_TIME_SQL}'), '') AS first_time
    FROM (SELECT *, regexp_extract_all(line, '[a-z_]+=[0-9]+') AS pairs FROM log_lines)
"""


def error_envelope_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrap error events in the standard envelope, publish them to an outbox and return the messages."""
    messages = with_envelope(
        repartition_small_input(read_table(spark, data_dir, "error_events"))
    )
    send_to_outbox(messages, new_scratch_folder(spark, "outbox"))
    return messages.select(
        "message_id",
        format_iso_utc("ts").alias("raised_at"),
        "severity",
        "source",
        "error_type",
        "error_message",
        "extra_keys",
        "body",
    )


ERROR_ENVELOPE_PUBLISH_SQL = f"""
    SELECT message_id, strftime(ts, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS raised_at,
           coalesce(upper(severity), 'ERROR') AS severity, source, error_type, error_message,
           CAST(coalesce(list_unique(json_keys({strict_json("extra", "OBJECT")})), 0) AS INTEGER)
               AS extra_keys
    FROM error_events
"""


def error_extra_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each error's ``extra`` map, dropping ``host``, setting ``source`` and defaulting ``retries``."""
    errors = read_table(spark, data_dir, "error_events").select(
        "message_id", "source", "extra"
    )
    parsed = with_parsed_json(errors.distinct(), "extra").withColumn(
        "entries", to_scalar_map("document")
    )
    entries_with_source = put_entry(
        drop_key("entries", "host"), "source", F.col("source")
    )
    enriched = parsed.withColumn("entries", entries_with_source).withColumn(
        "entries", put_if_absent("entries", "retries", F.lit("0"))
    )
    return enriched.select(
        "message_id",
        F.explode("entries").alias("entry_key", "entry_value"),
        F.size("entries").alias("entry_count"),
    )


ERROR_EXTRA_ENTRIES_SQL = f"""
    WITH errors AS (
        SELECT DISTINCT message_id, source, {strict_json("extra", "OBJECT")} AS extra FROM error_events
    ), offers (message_id, entry_key, entry_value, priority) AS (
        SELECT message_id, 'source', source, 1 FROM errors
        UNION ALL
        SELECT message_id, entry.key, entry.value ->> '$', 2 FROM errors, json_each(extra) entry
        WHERE entry.type IN ('VARCHAR', 'BOOLEAN', 'BIGINT', 'UBIGINT') AND entry.key <> 'host'
        UNION ALL
        SELECT message_id, 'retries', '0', 3 FROM errors
    )
    SELECT message_id, entry_key, arg_min(entry_value, priority) AS entry_value,
           CAST(count(*) OVER (PARTITION BY message_id) AS INTEGER) AS entry_count
    FROM offers GROUP BY message_id, entry_key
"""
