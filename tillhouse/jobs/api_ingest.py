"""Ingest users, posts and comments for multiple sites from a web API."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.json_values import extract_fields, integer_at
from tillhouse.operators.cleaning import flatten_structs
from tillhouse.runtime import tidy_scratch, written
from tillhouse.sources.api_clients import ApiClient
from tillhouse.sources.api_paging import (
    explode_responses,
    fetch_pages,
    get_failed_requests,
)
from tillhouse.sources.parquet_files import publish_all

USERS = "/users"
POSTS = "/posts"
COMMENTS = "/comments"
PAGE_SIZE = 10

USER_SCHEMA = (
    "id bigint, name string, username string, email string, phone string,"
    " address struct<city: string>, company struct<name: string>"
)


def parse_users(responses_df: DataFrame) -> DataFrame:
    """Parse API responses into one row per user, flattening nested objects into ``parent_child`` columns."""
    users_df = explode_responses(responses_df).select(
        "site_id", "arg", "position", *extract_fields("element", USER_SCHEMA)
    )
    return flatten_structs(users_df)


@dataclass(frozen=True)
class ApiIngest:
    """Writes each resource as a table under ``output``, and its failed requests under ``unanswered``.

    ``first_wave`` and ``growth`` size the batches of page requests. Larger batches mean fewer sequential
    rounds but more requests past a site's last page; see :func:`tillhouse.sources.api_paging.fetch_pages`.
    """

    client: ApiClient
    output: str
    page_size: int = PAGE_SIZE
    first_wave: int = 2
    growth: int = 2

    @tidy_scratch()
    def users(self, requests_df: DataFrame) -> DataFrame:
        """Ingest users for each (``site_id``, ``arg``) request."""
        responses_df = written(self.client.send(USERS, requests_df), "api-users")
        return self._publish("users", parse_users(responses_df), responses_df)

    @tidy_scratch()
    def posts(self, sites_df: DataFrame) -> DataFrame:
        """Ingest all pages of posts for each ``site_id``."""
        responses_df = fetch_pages(
            self.client, POSTS, sites_df, self.page_size, self.first_wave, self.growth
        )
        posts_df = explode_responses(responses_df).select(
            "site_id",
            F.col("arg").alias("page"),
            "position",
            integer_at("element", "$.id").alias("post_id"),
            integer_at("element", "$.userId").alias("user_id"),
            *extract_fields("element", "title string, body string"),
        )
        return self._publish("posts", posts_df, responses_df)

    @tidy_scratch()
    def comments(self, posts_df: DataFrame) -> DataFrame:
        """Ingest comments, sending one request per distinct (``site_id``, ``post_id``)."""
        requests_df = (
            posts_df.select("site_id", F.col("post_id").alias("arg"))
            .dropna()
            .distinct()
        )
        responses_df = written(self.client.send(COMMENTS, requests_df), "api-comments")
        comments_df = explode_responses(responses_df).select(
            "site_id",
            F.col("arg").alias("post_id"),
            "position",
            integer_at("element", "$.id").alias("comment_id"),
            *extract_fields("element", "name string, email string, body string"),
        )
        return self._publish("comments", comments_df, responses_df)

    def _publish(
        self, table_name: str, df: DataFrame, responses_df: DataFrame
    ) -> DataFrame:
        tables = {
            table_name: df,
            f"unanswered/{table_name}": get_failed_requests(responses_df),
        }
        return publish_all(df.sparkSession, tables, self.output)[table_name]
