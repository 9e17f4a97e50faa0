"""The standard JSON error message, and the outbox table that a relay publishes to a message queue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import format_iso_utc
from tillhouse.operators.documents import with_parsed_json
from tillhouse.sources.stored_tables import StoredTable

DEFAULT_SEVERITY = "ERROR"

OUTBOX_SCHEMA = (
    "deduplication_id string, group_id string,"
    " attributes struct<severity: string, source: string>, body string"
)


def normalize_severity() -> Column:
    """Return ``severity`` in upper case, or the default if it is null."""
    return F.coalesce(F.upper("severity"), F.lit(DEFAULT_SEVERITY))


def message_body(extra: Column) -> Column:
    """Serialize an error row as JSON, nesting ``extra`` as an object and keeping null fields.

    Requires the columns ``message_id``, ``ts``, ``severity``, ``source``, ``error_type`` and
    ``error_message``.
    """
    message = F.struct(
        "message_id",
        format_iso_utc("ts").alias("timestamp"),
        normalize_severity().alias("severity"),
        "source",
        "error_type",
        "error_message",
        extra.alias("extra"),
    )
    return F.to_json(message, {"ignoreNullFields": "false"})


def with_envelope(errors: DataFrame) -> DataFrame:
    """Add the message ``body`` and the ``extra_keys`` count; an unparseable ``extra`` is treated as ``{}``."""
    extra = F.coalesce("document", F.parse_json(F.lit("{}")))
    key_count = F.size(F.try_variant_get(extra, "$", "map<string,variant>"))
    messages = with_parsed_json(errors, "extra").withColumns(
        {
            "severity": normalize_severity(),
            "extra_keys": key_count,
            "body": message_body(extra),
        }
    )
    return messages.drop("document")


def outbox(spark: SparkSession, path: str) -> StoredTable:
    """Return the outbox table of messages waiting to be published to a queue."""
    return StoredTable(spark, path, OUTBOX_SCHEMA)


def send_to_outbox(messages: DataFrame, path: str, label: str = "") -> DataFrame:
    """Append error messages to the outbox, keyed so that a queue can order them per source and deduplicate."""
    entries = messages.select(
        F.col("message_id").alias("deduplication_id"),
        F.col("source").alias("group_id"),
        F.struct("severity", "source").alias("attributes"),
        "body",
    )
    return outbox(messages.sparkSession, path).append(entries, label)
