"""Clients for a multi-site web API that returns JSON arrays.

A client processes a whole DataFrame of requests, so calls are distributed across executors.
A request is a ``site_id`` and an ``arg``, such as a page number or a parent ID. Its result is
the first response with status 200 whose body is a valid JSON array.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http import HTTPStatus
from http.client import HTTPException
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.json_values import extract_array
from tillhouse.operators.documents import with_parsed_json
from tillhouse.runtime import register_pickle_by_value, written

register_pickle_by_value(__name__)

MAX_ATTEMPTS = 3
REQUEST_KEY = ["site_id", "arg"]

Fetch = Callable[[int, str, int], tuple[int, str]]


class ApiClient(Protocol):
    """Interface for clients that fetch responses for a DataFrame of requests."""

    def send(self, endpoint: str, requests: DataFrame) -> DataFrame:
        """Return ``site_id``, ``arg`` and ``elements`` (null on failure) for each of the distinct requests."""


@dataclass(frozen=True)
class RecordedApi:
    """Client that serves responses from a table of recorded attempts, for replays and offline use."""

    responses: DataFrame
    tries: int = MAX_ATTEMPTS

    def requests(self, endpoint: str) -> DataFrame:
        """Return the distinct requests recorded for an endpoint."""
        return (
            self.responses.where(F.col("endpoint") == endpoint)
            .select(*REQUEST_KEY)
            .distinct()
        )

    def sites(self) -> DataFrame:
        """Return the distinct ``site_id`` values in the recording."""
        return self.responses.select("site_id").distinct()

    def send(self, endpoint: str, requests: DataFrame) -> DataFrame:
        """See :meth:`ApiClient.send`."""
        return self._first_valid(
            requests.join(self._replies(endpoint), REQUEST_KEY, "left")
        )

    def stored(self, endpoint: str) -> StoredResponses:
        """Validate and parse an endpoint's responses once, and return a client that reuses them across batches."""
        return StoredResponses(
            endpoint, written(self._first_valid(self._replies(endpoint)), "api-answers")
        )

    def _replies(self, endpoint: str) -> DataFrame:
        return self.responses.where(
            (F.col("endpoint") == endpoint)
            & F.col("attempt").between(1, self.tries)
            & (F.col("status_code") == HTTPStatus.OK.value)
        )

    def _first_valid(self, responses: DataFrame) -> DataFrame:
        parsed_df = with_parsed_json(responses, "body", kind="array")
        valid_attempt = F.when(F.isnotnull("document"), F.col("attempt"))
        first_valid_document = F.min_by("document", valid_attempt)
        return parsed_df.groupBy(*REQUEST_KEY).agg(
            extract_array(first_valid_document).alias("elements")
        )


@dataclass(frozen=True)
class StoredResponses:
    """Materialized responses for one recorded endpoint. See :meth:`RecordedApi.stored`."""

    endpoint: str
    answers: DataFrame

    def send(self, endpoint: str, requests: DataFrame) -> DataFrame:
        """See :meth:`ApiClient.send`."""
        if endpoint != self.endpoint:
            raise ValueError(
                f"these are the answers of {self.endpoint}, not of {endpoint}"
            )
        return requests.select(*REQUEST_KEY).join(self.answers, REQUEST_KEY, "left")


@dataclass(frozen=True)
class LiveApi:
    """Client that calls ``fetch(site_id, endpoint, arg)``, which returns a status code and a body.

    At most ``tasks * calls_per_task`` calls are in flight. Failed attempts, including timeouts
    and connection errors, are retried with exponential backoff.
    """

    fetch: Fetch
    tries: int = MAX_ATTEMPTS
    pause_seconds: float = 1.0
    tasks: int = 16
    calls_per_task: int = 4

    def send(self, endpoint: str, requests: DataFrame) -> DataFrame:
        """See :meth:`ApiClient.send`. The API is called each time the result is evaluated."""
        fetch = self.fetch
        max_attempts = self.tries
        backoff = self.pause_seconds
        num_threads = self.calls_per_task

        def fetch_body(site_id: int, arg: int) -> str | None:
            return _fetch_with_retries(
                lambda: fetch(site_id, endpoint, arg), max_attempts, backoff
            )

        def fetch_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with ThreadPoolExecutor(num_threads) as pool:
                for batch in batches:
                    bodies = pool.map(
                        fetch_body, *(column.to_pylist() for column in batch.columns)
                    )
                    yield batch.append_column(
                        "body", pa.array(list(bodies), pa.string())
                    )

        typed_requests = requests.select(
            *(F.col(name).cast("bigint") for name in REQUEST_KEY)
        )
        responses = typed_requests.repartition(self.tasks, *REQUEST_KEY).mapInArrow(
            fetch_batches, "site_id bigint, arg bigint, body string"
        )
        parsed_df = with_parsed_json(responses, "body", kind="array")
        return parsed_df.select(
            *REQUEST_KEY, extract_array("document").alias("elements")
        )


def http_get(
    build_url: Callable[[int, str, int], str], timeout_seconds: float = 10.0
) -> Fetch:
    """Return a ``fetch`` function for :class:`LiveApi` that requests ``build_url(site_id, endpoint, arg)``."""

    def fetch(site_id: int, endpoint: str, arg: int) -> tuple[int, str]:
        url = build_url(site_id, endpoint, arg)
        try:
            with urllib.request.urlopen(url, timeout=timeout_seconds) as response:
                return response.status or HTTPStatus.OK, response.read().decode(
                    errors="replace"
                )
        except urllib.error.HTTPError as error:
            return error.code, ""

    return fetch


def _fetch_with_retries(
    fetch: Callable[[], tuple[int, str]], max_attempts: int, backoff: float
) -> str | None:
    for attempt in range(max_attempts):
        if attempt:
            time.sleep(backoff * 2 ** (attempt - 1))
        try:
            status, body = fetch()
        except (OSError, HTTPException):
            continue
        if status == HTTPStatus.OK and _is_json_array(body):
            return body
    return None


def _is_json_array(body: str | None) -> bool:
    try:
        # json.loads accepts NaN and Infinity, which are not valid JSON; parse_constant=int rejects them.
        return isinstance(json.loads(body or "", parse_constant=int), list)
    except ValueError:
        return False
