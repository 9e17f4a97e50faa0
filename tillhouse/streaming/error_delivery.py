"""Deduplicate a stream of error messages so that each is delivered once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import ntz_to_timestamp
from tillhouse.monitoring.errors import normalize_severity
from tillhouse.operators.sets import drop_local_duplicates
from tillhouse.sources.literals import as_schema
from tillhouse.streaming.runner import run_stream

DELIVERY_SCHEMA = (
    "message_id string, ts timestamp_ntz, source string, severity string, error_type string,"
    " error_message string"
)


class ErrorDelivery:
    """Deduplicates messages by ``message_id`` and appends them to a sink partitioned by source.

    By default ids stay in state indefinitely, so late messages are never lost or duplicated.
    Setting ``horizon`` to a watermark delay such as ``7 days`` bounds the state, and messages
    that are older than the watermark on arrival are dropped.
    """

    def __init__(
        self, spark: SparkSession, output: str, horizon: str | None = None
    ) -> None:
        self._spark = spark
        self._output = output
        self._horizon = horizon
        self._path = f"{output}/delivered"
        self._schema = as_schema(DELIVERY_SCHEMA)

    def run(self, errors: DataFrame, every: str | None = None) -> None:
        """Process a stream of error events, resuming from the checkpointed deduplication state."""
        locally_deduplicated = drop_local_duplicates(errors.select(*self._schema.names))
        messages = locally_deduplicated.withColumn("severity", normalize_severity())
        if self._horizon is None:
            deduplicated = messages.dropDuplicates(["message_id"])
        else:
            with_event_time = messages.withColumn("_raised", ntz_to_timestamp("ts"))
            watermarked = with_event_time.withWatermark("_raised", self._horizon)
            deduplicated = watermarked.dropDuplicatesWithinWatermark(
                ["message_id"]
            ).drop("_raised")
        writer = (
            deduplicated.writeStream.format("parquet")
            .partitionBy("source")
            .option("path", self._path)
        )
        run_stream(writer, self._output, every)

    def delivered(self) -> DataFrame:
        """Return the messages from all committed micro-batches."""
        messages = self._spark.read.schema(self._schema).parquet(self._path)
        # Source is never null, but an empty partition value is read back as null.
        return messages.fillna({"source": ""}).select(*self._schema.names)
