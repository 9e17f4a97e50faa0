"""Near-duplicate clustering: DartMinHash LSH generates candidates, which are verified by exact similarity.

1. Documents with identical shingles are linked directly and reduced to one representative.
2. Representatives that share a signature band form a bucket. Overlapping buckets are merged into
   candidate groups, so that each text is shuffled roughly once instead of once per band.
3. Each candidate group is compared exactly, in tiles of bounded size; see :mod:`tillhouse.llm.tiles`.
4. The clusters are the connected components of the links.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import matrix_to_list_array, slice_batches
from tillhouse.llm.components import connected_components
from tillhouse.llm.darts import (
    compute_band_keys,
    compute_dart_signatures,
    compute_fingerprints,
    count_shingles,
)
from tillhouse.llm.tables import (
    join_to_texts,
    split_by_bitmap_filter,
    stored,
    select_texts,
    exclude_documents,
)
from tillhouse.llm.tiles import SimilarityConfig, find_verified_links
from tillhouse.operators.joins import spread_join
from tillhouse.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class NearDuplicateSettings(SimilarityConfig):
    """LSH settings. With 32 bands of 6 hashes, a pair at similarity 0.8 shares a band with probability 0.99994."""

    bands: int = 32
    band_size: int = 6


def find_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return ``class_id`` (the smallest id in the cluster), ``class_size`` and ``kept`` for each ``doc_id``.

    Two documents are linked if the weighted Jaccard similarity of their word shingles, each weighted
    by its count in the full ``text``, is at least the threshold. A text shorter than a shingle only
    matches texts with the same words. A text with no words only matches exact copies, and null is
    treated as empty. Rows that share an id count as one document, which is linked to every document
    that any of those rows matches. Rows with a null id are dropped. Empty input returns no rows.
    """
    texts = select_texts(docs).where(F.col("doc_id").isNotNull())
    schema = "doc_id bigint, fingerprint binary, load bigint, buckets array<bigint>"
    sketches = stored(
        texts.mapInArrow(partial(_compute_sketches, settings=settings), schema),
        "sketches",
    )
    first_doc = F.min(F.struct("doc_id", "load", "buckets")).alias("first")
    representatives = stored(
        sketches.groupBy("fingerprint").agg(first_doc), "originals"
    )
    first_ids = representatives.select(
        "fingerprint", F.col("first.doc_id").alias("link")
    )
    exact_links = spread_join(
        sketches.select("fingerprint", "doc_id"),
        first_ids,
        "fingerprint",
        right_is_unique=True,
    )

    candidates = _build_candidate_groups(representatives.select("first.*"))
    links = find_verified_links(
        stored(join_to_texts(texts, candidates, "doc_id", "inner"), "neighbours"),
        settings,
    )
    components = connected_components(
        links.unionByName(exact_links.select("doc_id", "link"))
    ).toDF("doc_id", "class_id")

    cluster_sizes = components.groupBy("class_id").agg(
        (F.count("*") + 1).alias("class_size")
    )
    clustered_docs = spread_join(
        components, cluster_sizes, "class_id", right_is_unique=True
    ).unionByName(cluster_sizes.withColumn("doc_id", F.col("class_id")))
    all_docs = (
        sketches.select("doc_id").distinct().join(clustered_docs, "doc_id", "left")
    )
    class_id = F.coalesce("class_id", "doc_id")
    return all_docs.select(
        "doc_id",
        class_id.alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (class_id == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Deduplicate ``docs``, keeping rows with the smallest id in their cluster and rows with a null id."""
    return exclude_documents(
        docs, find_near_duplicates(docs, settings).where("NOT kept")
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], settings: NearDuplicateSettings
) -> Iterator[pa.RecordBatch]:
    min_load = settings.tile_shingles // settings.tile_documents
    for batch in slice_batches(batches):
        shingles = count_shingles(batch["text"], settings.shingle_words)
        signatures = compute_dart_signatures(
            shingles, settings.bands * settings.band_size
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "fingerprint": pa.array(compute_fingerprints(shingles), pa.binary()),
                "load": np.maximum(
                    np.bincount(shingles.owners, shingles.weights), min_load
                ).astype(np.int64),
                "buckets": matrix_to_list_array(
                    compute_band_keys(signatures, settings.bands)
                ),
            }
        )


def _build_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return ``home`` (group id), ``doc_id`` and ``load`` such that each shared bucket is contained in one group.

    A group takes the id of its centre: the document within two bucket hops that has the largest total
    bucket size. Any choice would be correct; this heuristic reduces the overlap between groups.
    """
    doc_window = Window.partitionBy("doc_id")
    banded = sketches.select("doc_id", "load", F.explode("buckets").alias("bucket"))
    shared_buckets = stored(
        banded.groupBy("bucket")
        .agg(F.count("*").alias("company"))
        .where("company > 1"),
        "buckets",
    )
    prefiltered, _ = split_by_bitmap_filter(banded, shared_buckets, "bucket")
    entries = spread_join(prefiltered, shared_buckets, "bucket", right_is_unique=True)
    centrality_label = F.struct(
        F.sum("company").over(doc_window).alias("company"), "doc_id", "load"
    )
    first_hop = _with_max_bucket_label(entries.withColumn("label", centrality_label))
    second_hop = _with_max_bucket_label(
        first_hop.withColumn("label", F.max("centre").over(doc_window)).drop("centre")
    )
    doc_and_centre = F.array(
        F.struct("doc_id", "load"), F.struct("centre.doc_id", "centre.load")
    )
    members = second_hop.select(
        F.col("centre.doc_id").alias("home"), F.inline(doc_and_centre)
    )
    return stored(
        members.groupBy("home", "doc_id").agg(F.max("load").alias("load")),
        "neighbourhoods",
    )


def _with_max_bucket_label(entries: DataFrame) -> DataFrame:
    """Add the bucket's maximum ``label`` to each entry as ``centre``, without shuffling a whole bucket to one task."""
    entries = stored(entries, "labels")
    centres = entries.groupBy("bucket").agg(F.max("label").alias("centre"))
    return spread_join(entries, centres, "bucket", right_is_unique=True)
