"""Parallel API pagination across sites with unknown page counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.documents import explode_with_position
from tillhouse.operators.joins import spread_join
from tillhouse.operators.sets import union_by_name
from tillhouse.runtime import materialize_for_stats, get_shuffle_partitions, written
from tillhouse.sources.api_clients import REQUEST_KEY, ApiClient

_PAGES_PER_CHUNK = 1024


def fetch_pages(
    client: ApiClient,
    endpoint: str,
    sites_df: DataFrame,
    page_size: int,
    first_wave: int = 2,
    growth: int = 2,
) -> DataFrame:
    """Fetch each site's responses from page 1 through its first partial or failed page.

    Pages are requested in batches (waves), each ``growth`` times the size of the previous one, for
    sites that have returned only full pages. A site with n pages takes about log(n) waves, and
    requests within a wave run in parallel. The trade-off is that the last wave over-fetches: by at
    most n pages with the defaults, and not at all when ``first_wave`` and ``growth`` are both 1.
    Each wave is materialized so that no page is requested again.
    """
    if min(page_size, first_wave, growth) < 1:
        raise ValueError("page_size, first_wave and growth must be at least 1")
    is_full = F.coalesce(F.array_size("elements") >= page_size, F.lit(False))
    wave_dfs = []
    start_page = 1
    num_pages = first_wave
    # A site can only have more pages if its last page was full, and checking that needs no shuffle.
    while (
        not wave_dfs
        or not wave_dfs[-1].where(is_full & (F.col("arg") == start_page - 1)).isEmpty()
    ):
        wave_df = written(
            client.send(
                endpoint, _build_page_requests(sites_df, start_page, num_pages)
            ),
            "api-pages",
        )
        wave_dfs.append(wave_df)
        sites_df = (
            wave_df.groupBy("site_id")
            .agg(F.bool_and(is_full).alias("open"))
            .where("open")
        )
        start_page = start_page + num_pages
        num_pages = num_pages * growth

    responses_df = union_by_name(wave_dfs)
    last_pages_df = (
        responses_df.where(~is_full)
        .groupBy("site_id")
        .agg(F.min("arg").alias("last_page"))
    )
    joined_df = spread_join(
        responses_df,
        materialize_for_stats(last_pages_df, "last-pages"),
        "site_id",
        right_is_unique=True,
    )
    return joined_df.where("arg <= last_page").drop("last_page")


def _build_page_requests(
    sites_df: DataFrame, start_page: int, num_pages: int
) -> DataFrame:
    end_page = F.lit(start_page + num_pages - 1).cast("bigint")
    chunk_starts = F.sequence(F.lit(start_page), end_page, F.lit(_PAGES_PER_CHUNK))
    chunks_df = sites_df.select("site_id", F.explode(chunk_starts).alias("start"))
    if num_pages > _PAGES_PER_CHUNK:
        chunks_df = chunks_df.repartition(
            get_shuffle_partitions(sites_df.sparkSession), "site_id", "start"
        )
    pages = F.sequence(
        "start", F.least(F.col("start") + (_PAGES_PER_CHUNK - 1), end_page)
    )
    return chunks_df.select("site_id", F.explode(pages).alias("arg")).where(
        F.col("arg").between(start_page, end_page)
    )


def explode_responses(responses_df: DataFrame) -> DataFrame:
    """Explode each response into one row per ``element``, with its 1-based ``position``."""
    return explode_with_position(responses_df, "elements", "position", "element")


def get_failed_requests(responses_df: DataFrame) -> DataFrame:
    """Return the requests that failed on every attempt."""
    return responses_df.where(F.isnull("elements")).select(*REQUEST_KEY)
