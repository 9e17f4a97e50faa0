"""Start a streaming query from its checkpoint and wait for it to terminate."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql.streaming import DataStreamWriter

log = logging.getLogger(__name__)

MAINTENANCE_INTERVAL_SECONDS = 30


def run_stream(
    writer: DataStreamWriter,
    output: str,
    every: str | None = None,
    maintenance_callback: Callable[[], None] | None = None,
) -> None:
    """Process the available data and return, or keep running at the trigger interval ``every``, e.g. ``1 minute``.

    If given, ``maintenance_callback`` is called every ``MAINTENANCE_INTERVAL_SECONDS`` while the query runs.
    """
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    query = (
        writer.option("checkpointLocation", f"{output}/progress")
        .trigger(**trigger)
        .start()
    )
    log.info("stream into %s started", output)
    try:
        while not query.awaitTermination(MAINTENANCE_INTERVAL_SECONDS):
            if maintenance_callback is not None:
                maintenance_callback()
    finally:
        query.stop()
        log.info("stream into %s ended", output)


def batch_label(batch_id: int) -> str:
    """Return a deterministic storage label for a batch, so that a replay overwrites its earlier output."""
    return f"batch-{batch_id}"
