"""Reports that ingest web API resources from recorded responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.api_ingest import PAGE_SIZE, POSTS, USERS, ApiIngest, parse_users
from tillhouse.plans.sql_parts import json_integer, json_text, strict_json
from tillhouse.runtime import new_scratch_folder
from tillhouse.sources.api_clients import RecordedApi
from tillhouse.sources.api_paging import fetch_pages, get_failed_requests
from tillhouse.sources.dataset import read_table

_ANSWERS_SQL = f"""
    answers AS (
        SELECT site_id, endpoint, arg, json_extract(arg_min(reply, attempt), '$[*]') AS items
        FROM (SELECT *, {strict_json("body", "ARRAY")} AS reply FROM api_responses
              WHERE attempt BETWEEN 1 AND 3 AND status_code = 200)
        WHERE reply IS NOT NULL GROUP BY ALL
    ), elements AS (
        SELECT site_id, endpoint, arg, CAST(generate_subscripts(items, 1) AS INTEGER) AS position,
               unnest(items) AS e
        FROM answers
    )
"""


def api_users_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every site's users and flatten their nested objects into columns."""
    api = RecordedApi(read_table(spark, data_dir, "api_responses"))
    return parse_users(api.send(USERS, api.requests(USERS)))


API_USERS_FLATTEN_SQL = f"""
    WITH {_ANSWERS_SQL}
    SELECT site_id, arg, position, {json_integer("e", "$.id")} AS id, {json_text("e", "$.name")} AS name,
           {json_text("e", "$.username")} AS username, {json_text("e", "$.email")} AS email,
           {json_text("e", "$.phone")} AS phone, {json_text("e", "$.address.city")} AS address_city,
           {json_text("e", "$.company.name")} AS company_name
    FROM elements WHERE endpoint = '/users'
"""


def api_paged_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every site's posts, paginating until a partial page or a failed request."""
    api = RecordedApi(read_table(spark, data_dir, "api_responses"))
    return ApiIngest(api.stored(POSTS), new_scratch_folder(spark, "api")).posts(
        api.sites()
    )


API_PAGED_POSTS_SQL = f"""
    WITH {_ANSWERS_SQL}
    SELECT site_id, arg AS page, position, {json_integer("e", "$.id")} AS post_id,
           {json_integer("e", "$.userId")} AS user_id, {json_text("e", "$.title")} AS title,
           {json_text("e", "$.body")} AS body
    FROM elements post
    WHERE endpoint = '/posts' AND arg - 1 = (
        SELECT count(*) FROM answers
        WHERE endpoint = '/posts' AND site_id = post.site_id AND arg BETWEEN 1 AND post.arg - 1
          AND len(items) >= 10)
"""


def api_failed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sites whose posts may be incomplete, each with the page whose request failed."""
    api = RecordedApi(read_table(spark, data_dir, "api_responses"))
    responses = fetch_pages(api.stored(POSTS), POSTS, api.sites(), PAGE_SIZE)
    return get_failed_requests(responses).withColumnRenamed("arg", "page")


API_UNANSWERED_PAGES_SQL = f"""
    WITH RECURSIVE {_ANSWERS_SQL}, pages AS (FROM answers WHERE endpoint = '/posts'), asked AS (
        SELECT DISTINCT site_id, CAST(1 AS BIGINT) AS arg FROM api_responses
        UNION ALL
        SELECT site_id, arg + 1 FROM asked JOIN pages USING (site_id, arg) WHERE len(items) >= 10
    )
    SELECT site_id, arg AS page FROM asked ANTI JOIN pages USING (site_id, arg)
"""


def api_post_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the comments for every post retrieved through pagination."""
    api = RecordedApi(read_table(spark, data_dir, "api_responses"))
    return ApiIngest(api, new_scratch_folder(spark, "api")).comments(
        api_paged_posts(spark, data_dir)
    )


API_POST_COMMENTS_SQL = f"""
    WITH {_ANSWERS_SQL}
    SELECT site_id, arg AS post_id, position, {json_integer("e", "$.id")} AS comment_id,
           {json_text("e", "$.name")} AS name, {json_text("e", "$.email")} AS email,
           {json_text("e", "$.body")} AS body
    FROM elements
    SEMI JOIN (SELECT site_id, post_id AS arg FROM ({API_PAGED_POSTS_SQL})) USING (site_id, arg)
    WHERE endpoint = '/comments'
"""
