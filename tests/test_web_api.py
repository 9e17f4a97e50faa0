"""Tests for API ingestion against fake services that return synthetic responses."""

import json
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, get_test_data_dir, write_files
from tillhouse.jobs.api_ingest import PAGE_SIZE, ApiIngest
from tillhouse.plans.web_api import api_paged_posts
from tillhouse.sources.api_clients import (
    LiveApi,
    RecordedApi,
    StoredResponses,
    http_get,
)
from tillhouse.sources.api_paging import fetch_pages


@pytest.fixture
def calls(tmp_path):
    """Count the requests the service received per site, endpoint and argument."""
    (tmp_path / "calls").mkdir()
    return lambda: Counter(entry.stem for entry in (tmp_path / "calls").iterdir())


@pytest.fixture
def service(tmp_path, calls):
    """Fake an API where site 1 has five posts, site 2 has two and needs three attempts, and site 3 fails on page 2."""
    calls_dir = tmp_path / "calls"

    def fetch(site, endpoint, arg):
        request = f"{site} {endpoint[1:]} {arg}"
        previous_attempts = len(list(calls_dir.glob(f"{request}.*")))
        (calls_dir / f"{request}.{uuid.uuid4().hex}").touch()
        if site == 2 and previous_attempts == 0:
            raise TimeoutError
        if site == 2 and previous_attempts == 1:
            return 200, "[NaN]"
        if site == 3 and arg == 2:
            return 503, "[]"
        if endpoint == "/comments":
            return 200, json.dumps([{"id": 100 + arg}])
        post_ids = {1: [1, 2, 2, 3, 4], 2: [1, 2], 3: [1, 3, 5, 7, 9]}[site]
        return 200, json.dumps(
            [{"id": post_id} for post_id in post_ids[2 * arg - 2 : 2 * arg]]
        )

    return LiveApi(fetch, pause_seconds=0, tasks=2)


def test_fetches_pages_and_child_resources_with_bounded_retries(
    spark, service, calls, tmp_path
):
    ingest = ApiIngest(service, str(tmp_path / "out"), page_size=2)
    posts_df = ingest.posts(spark.range(1, 4).toDF("site_id"))
    comments_df = ingest.comments(posts_df)

    expected = [(1, 1), (1, 2), (1, 3), (1, 4), (2, 1), (2, 2), (3, 1), (3, 3)]
    assert_rows(posts_df.select("site_id", "post_id"), [*expected, (1, 2)])
    assert_rows(comments_df.select("site_id", F.col("comment_id") - 100), expected)
    assert_rows(spark.read.parquet(str(tmp_path / "out/unanswered/posts")), [(3, 2)])
    for request, count in calls().items():
        assert count == (3 if request.startswith("2 ") or request == "3 posts 2" else 1)


def test_single_page_batches_stop_at_last_page(spark, service, calls):
    fetch_pages(
        service, "/posts", spark.range(1, 2).toDF("site_id"), 2, first_wave=1, growth=1
    ).collect()
    assert sorted(calls()) == ["1 posts 1", "1 posts 2", "1 posts 3"]


def test_report_requests_at_most_twice_the_required_pages_per_site(spark, monkeypatch):
    request_counts = Counter()
    original_send = StoredResponses.send

    def count_and_send(client, endpoint, requests):
        request_counts.update(row.site_id for row in requests.collect())
        return original_send(client, endpoint, requests)

    monkeypatch.setattr(StoredResponses, "send", count_and_send)
    posts_df = api_paged_posts(spark, get_test_data_dir("sf0.01"))
    full_page_counts = Counter(
        row.site_id for row in posts_df.where(F.col("position") == PAGE_SIZE).collect()
    )
    assert max(full_page_counts.values()) > 10
    assert request_counts and all(
        count <= 2 * (full_page_counts[site] + 1)
        for site, count in request_counts.items()
    )


def test_pagination_handles_thousands_of_pages(spark):
    recorded_df = spark.range(1, 6000).selectExpr(
        "7L AS site_id",
        "'/posts' AS endpoint",
        "id AS arg",
        "1 AS attempt",
        "200 AS status_code",
        "if(id = 5000, '[]', '[0]') AS body",
    )
    api = RecordedApi(recorded_df)
    responses_df = fetch_pages(api, "/posts", api.sites(), 1, first_wave=60, growth=100)
    assert_rows(responses_df.select("arg"), [(page,) for page in range(1, 5001)])


def test_fetches_urls_and_skips_missing_resources(table, tmp_path):
    site_dir = write_files(
        tmp_path / "site", {"1/users/0": ['[{"id": 5, "address": {"city": "Åby"}}]']}
    )
    client = LiveApi(
        http_get(
            lambda site, endpoint, arg: f"file://{site_dir}/{site}{endpoint}/{arg}"
        ),
        2,
        0,
        1,
    )
    users_df = ApiIngest(client, str(tmp_path / "out")).users(
        table([(1, 0), (2, 0)], "site_id int, arg int")
    )
    assert_rows(users_df.select("site_id", "id", "address_city"), [(1, 5, "Åby")])
