"""Find exact similarity links in groups of any size, without listing pairs or collecting a group in one task.

Each group is keyed by its central document's id (``home``) and is partitioned into tiles of bounded size,
each with a copy of that document. A task compares the texts in its tile and returns one link per document.
Most groups fit in a single tile. Larger groups are pruned in two ways: members already connected to the
centre are not compared with each other, and members with too many shingles unique to them are dropped, as
they cannot reach the threshold. The rest are compared with the whole group, tile by tile, so no link is missed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import to_list_array, flatten_lists, run_start_mask
from tillhouse.llm.darts import count_shingles, pairwise_weighted_jaccard
from tillhouse.llm.tables import stored
from tillhouse.operators.joins import spread_join
from tillhouse.runtime import register_pickle_by_value, get_shuffle_partitions

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings. A tile holds about ``tile_documents`` or ``tile_shingles``, whichever is reached first."""

    threshold: float = 0.8
    shingle_words: int = 5
    tile_documents: int = 500
    tile_shingles: int = 500_000


def find_verified_links(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return (``doc_id``, ``link``) edges that connect all similar members of each group, and no others.

    ``members`` is a materialized table of ``home``, ``doc_id``, ``text`` and its ``load`` in shingles.
    """
    groups = stored(
        members.groupBy("home").agg(
            _partition_count(F.col("load"), config).alias("parts")
        ),
        "homes",
    )

    def assign_tiles(groups: DataFrame) -> DataFrame:
        all_partitions = F.sequence(F.lit(0), F.col("parts") - 1)
        tile_ids = F.when(F.col("doc_id") == F.col("home"), all_partitions).otherwise(
            F.array(_hash_partition_id("parts"))
        )
        return spread_join(members, groups, "home", right_is_unique=True).withColumn(
            "tile", F.explode(tile_ids)
        )

    local_links = stored(
        _compare_within_tiles(assign_tiles(groups), config), "tile-links"
    )
    multi_tile_groups = groups.where("parts > 1")
    if multi_tile_groups.isEmpty():
        return local_links.select("doc_id", "link")
    member_status = local_links.groupBy("home", "doc_id").agg(
        F.bool_or("settled").alias("settled")
    )
    candidates = _filter_candidate_members(
        assign_tiles(multi_tile_groups), config
    ).join(member_status, ["home", "doc_id"])
    cross_links = _compare_within_tiles(
        _build_cross_partition_tiles(stored(candidates, "contenders"), config), config
    )
    return local_links.union(cross_links).select("doc_id", "link")


def _partition_count(load: Column, config: SimilarityConfig) -> Column:
    return F.ceil(
        F.sum(F.least(load, F.lit(config.tile_shingles))) / config.tile_shingles
    )


def _hash_partition_id(count_column: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), count_column)


def _apply_per_tile(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    # An explicit partition count stops Spark from coalescing these small but expensive partitions.
    partitioned = df.repartition(
        get_shuffle_partitions(df.sparkSession), "home", "tile"
    )
    return partitioned.groupBy("home", "tile").applyInArrow(func, schema)


def _compare_within_tiles(
    tiled_members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Link each document to the smallest id in its connected component within the tile.

    ``settled`` is true if that component contains the central document.
    """

    def find_components(tile: pa.Table) -> pa.Table:
        ids = labels = tile["doc_id"].to_numpy()
        shingle_sets = count_shingles(
            tile["text"].combine_chunks(), config.shingle_words
        )
        adjacency = pairwise_weighted_jaccard(shingle_sets) >= config.threshold
        while not np.array_equal(
            next_labels := np.where(adjacency, labels, ids.max()).min(axis=1), labels
        ):
            labels = next_labels
        in_centre_component = np.isin(labels, labels[ids == tile["home"][0].as_py()])
        return pa.table(
            {
                "home": tile["home"],
                "doc_id": ids,
                "link": labels,
                "settled": in_centre_component,
            }
        )

    texts = tiled_members.select("home", "tile", "doc_id", "text")
    return _apply_per_tile(
        texts,
        find_components,
        "home bigint, doc_id bigint, link bigint, settled boolean",
    )


def _filter_candidate_members(
    tiled_members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep members that share enough shingles with their group as a whole to possibly match another member.

    Each tile hash-partitions its distinct shingles across the group's partitions. A shingle that
    appears once in its partition, and comes from a single text, is unique to that text.
    """

    def partition_shingles(tile: pa.Table) -> pa.Table:
        regions = count_shingles(
            tile["text"].combine_chunks(), config.shingle_words
        ).regions()
        shingles, first_idx, counts = np.unique(
            regions.elements.view(np.int64), True, return_counts=True
        )
        text_idx = regions.owners[first_idx]
        partition_ids = shingles % tile["parts"][0].as_py()
        fractions = (counts == 1) / np.bincount(regions.owners)[text_idx]
        order = np.argsort(partition_ids)
        offsets = np.append(
            np.flatnonzero(run_start_mask(partition_ids[order])), len(order)
        )
        list_columns = {
            "shingles": shingles,
            "members": tile["member"].to_numpy()[text_idx],
            "shares": fractions,
        }
        key_columns = {
            "home": pa.repeat(tile["home"][0], len(offsets) - 1),
            "tile": partition_ids[order[offsets[:-1]]],
        }
        return pa.table(
            key_columns
            | {
                name: to_list_array(values[order], offsets)
                for name, values in list_columns.items()
            }
        )

    def sum_unique_fractions(partition: pa.Table) -> pa.Table:
        shingles, members, fractions = (
            flatten_lists(column.combine_chunks())[0]
            for column in partition.columns[2:]
        )
        _, first_idx, counts = np.unique(shingles, True, return_counts=True)
        unique_idx = first_idx[counts == 1]
        member_ids, inverse = np.unique(members[unique_idx], return_inverse=True)
        totals = np.bincount(inverse, fractions[unique_idx]).astype(np.float64)
        return pa.table(
            {
                "home": pa.repeat(partition["home"][0], len(member_ids)),
                "member": member_ids,
                "private": totals,
            }
        )

    tiled_members = tiled_members.withColumn("member", F.xxhash64("doc_id", "text"))
    shingle_schema = "home bigint, tile bigint, shingles array<bigint>, members array<bigint>, shares array<double>"
    unique_fractions = _apply_per_tile(
        _apply_per_tile(tiled_members, partition_shingles, shingle_schema),
        sum_unique_fractions,
        "home bigint, member bigint, private double",
    )
    shared_fractions = unique_fractions.groupBy("home", "member").agg(
        F.round(1 - F.sum("private"), 9).alias("shared")
    )
    below_threshold = shared_fractions.where(F.col("shared") < config.threshold)
    deduplicated = tiled_members.where("doc_id <> home OR tile = 0")
    return deduplicated.join(below_threshold, ["home", "member"], "left_anti").select(
        "home", "doc_id", "text", "load"
    )


def _build_cross_partition_tiles(
    members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Pair partitions into tiles so each member not yet ``settled`` is compared with all other partitions."""
    is_settled = F.col("settled")
    pending_partitions = F.col("open_parts")
    partition_counts = members.groupBy("home").agg(
        _partition_count(F.when(~is_settled, F.col("load")).otherwise(0), config).alias(
            "open_parts"
        ),
        _partition_count(F.when(is_settled, F.col("load")).otherwise(0), config).alias(
            "settled_parts"
        ),
    )
    # Pending partitions are numbered first. A partition is paired with itself only if it is the only one.
    partition_id = F.when(
        is_settled, pending_partitions + _hash_partition_id("settled_parts")
    ).otherwise(_hash_partition_id("open_parts"))
    pair_count = pending_partitions + F.when(is_settled, 0).otherwise(
        F.col("settled_parts")
    )
    return (
        spread_join(
            members,
            partition_counts.where(pending_partitions > 0),
            "home",
            right_is_unique=True,
        )
        .select(
            "*",
            partition_id.alias("part"),
            F.explode(F.sequence(F.lit(0), pair_count - 1)).alias("partner"),
        )
        .where("part <> partner OR open_parts + settled_parts = 1")
        .withColumn(
            "tile",
            F.shiftleft(F.least("part", "partner"), 32) + F.greatest("part", "partner"),
        )
    )
