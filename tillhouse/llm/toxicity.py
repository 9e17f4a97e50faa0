"""Toxicity scoring with a convolutional network and per-language rejection thresholds.

The network is trained on a bounded sample of the labelled texts and then scores every text in full. Its
only input is the text. The thresholds are calibrated on all labelled documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import slice_batches
from tillhouse.llm.convnet import EncodedTexts, NetworkSettings, TextNetwork, train
from tillhouse.llm.tables import null_safe_key, null_to_empty, stored, exclude_documents
from tillhouse.operators.joins import spread_join
from tillhouse.runtime import broadcast_with_code, repartition_small_input

DEFAULT_THRESHOLD = 0.5
FOLDS = 5

_THRESHOLD_STEPS = 100
_EXTRA_SAMPLES = 100


@dataclass(frozen=True)
class TrainingSampleLimits:
    """Per-label limits on the training sample: the number of distinct texts and their total bytes."""

    texts: int = 4000
    text_bytes: int = 12_000_000


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are reserved for evaluation."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_limits: TrainingSampleLimits = TrainingSampleLimits(),
    settings: NetworkSettings = NetworkSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``threshold`` and ``rejected`` for each row of ``docs``.

    ``docs`` has ``doc_id``, ``text`` and ``lang``. ``labels`` has ``doc_id`` and ``toxic``, and none of
    it is held out. Labels other than 0 and 1, or without a matching document, are ignored, and
    conflicting labels resolve to 1. Unless both classes are present, every text gets the same score:
    0.99 if all labels are 1, otherwise 0.01.

    Null text is scored as an empty string, and long texts are not truncated. A null ``lang`` is treated
    as a separate language. A score equal to the threshold is rejected. Duplicate rows and rows with a
    null id are scored too. Empty input returns no rows.
    """
    texts = repartition_small_input(
        docs.select(F.col("doc_id").cast("bigint"), null_to_empty("text"), "lang")
    )
    valid_labels = (
        labels.where(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    network = fit_network(texts, valid_labels, sample_limits, settings)
    scored = stored(
        _score_rows(texts.withColumn("lang", null_safe_key("lang")), network),
        "toxicity",
    )
    thresholds = stored(
        calibrate_thresholds(scored.join(valid_labels, "doc_id")), "thresholds"
    )
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    return spread_join(scored, thresholds, "lang", "left", right_is_unique=True).select(
        "doc_id",
        "score",
        threshold.alias("threshold"),
        (F.col("score") >= threshold).alias("rejected"),
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose id is rejected by :func:`score_toxicity`."""
    return exclude_documents(docs, score_toxicity(docs, labels).where("rejected"))


def fit_network(
    texts: DataFrame,
    labels: DataFrame,
    sample_limits: TrainingSampleLimits,
    settings: NetworkSettings,
) -> TextNetwork:
    """Train on a stratified hash sample of distinct, untruncated texts, then restore the class priors."""
    hashed = texts.select("doc_id", "text", F.xxhash64("text").alias("draw"))
    labelled = hashed.select(
        "doc_id", "draw", F.octet_length("text").alias("size")
    ).join(labels, "doc_id")
    deduped = labelled.groupBy("draw", "toxic").agg(
        F.min("doc_id").alias("doc_id"), F.max("size").alias("size")
    )
    deduped = stored(
        deduped.where(F.col("size") <= sample_limits.text_bytes), "labelled"
    )
    label_counts = dict(deduped.groupBy("toxic").count().collect())
    if len(label_counts) < 2:
        return TextNetwork.untrained(
            settings, math.log(99 if 1 in label_counts else 1 / 99)
        )

    def sample_class(label: int) -> DataFrame:
        # Prefilter by hash so that only about twice the sample size is sorted, regardless of input size.
        is_candidate = (F.col("draw") / 2.0**64 + 0.5) * label_counts[
            label
        ] <= 2 * sample_limits.texts + _EXTRA_SAMPLES
        candidates = (
            deduped.where((F.col("toxic") == label) & is_candidate)
            .orderBy("draw")
            .limit(sample_limits.texts)
        )
        cumulative = candidates.withColumn(
            "size", F.sum("size").over(Window.partitionBy("toxic").orderBy("draw"))
        )
        return cumulative.where(F.col("size") <= sample_limits.text_bytes)

    sampled = hashed.join(
        F.broadcast(sample_class(0).union(sample_class(1))), ["doc_id", "draw"]
    )
    examples = sampled.select("draw", "toxic", "text").distinct().toArrow()
    examples = examples.sort_by([("draw", "ascending"), ("toxic", "ascending")])
    targets = examples["toxic"].to_numpy().astype(np.int64)
    encoded = EncodedTexts.joined(
        [
            EncodedTexts.of(batch["text"], settings)
            for batch in slice_batches(examples.to_batches())
        ]
    )
    network = train(encoded, targets, settings)
    sampling_rates = np.bincount(targets) / [label_counts[0], label_counts[1]]
    network.output_bias += np.float32(np.log(sampling_rates[0] / sampling_rates[1]))
    network.round_weights()
    return network


def calibrate_thresholds(labelled: DataFrame, min_examples: int = 20) -> DataFrame:
    """Find the ``threshold`` on ``score``, in steps of 0.01, that best predicts ``toxic`` per ``lang``.

    Error counts within one standard error of the minimum are ties, broken in favour of the threshold
    nearest the default. Languages with fewer than ``min_examples`` of either label are omitted.
    """
    score_bin = F.floor(F.col("score") * _THRESHOLD_STEPS).alias("step")
    histogram = labelled.groupBy("lang", score_bin).agg(
        F.count_if(F.col("toxic") == 1).alias("toxic"),
        F.count_if(F.col("toxic") == 0).alias("clean"),
    )
    candidates = histogram.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
    )
    error_counts = candidates.groupBy("lang", "cut").agg(
        F.sum(
            F.when(F.col("step") >= F.col("cut"), F.col("clean")).otherwise(
                F.col("toxic")
            )
        ).alias("errors"),
        F.least(F.sum("toxic"), F.sum("clean")).alias("examples"),
    )
    error_counts = error_counts.withColumn(
        "least", F.min("errors").over(Window.partitionBy("lang"))
    )
    near_optimal = error_counts.where(F.col("examples") >= min_examples).where(
        "errors <= least + sqrt(least + 1)"
    )
    distance = F.struct(
        F.abs(F.col("cut") - DEFAULT_THRESHOLD * _THRESHOLD_STEPS), "cut"
    )
    return near_optimal.groupBy("lang").agg(
        (F.min_by("cut", distance) / _THRESHOLD_STEPS).alias("threshold")
    )


def _score_rows(df: DataFrame, network: TextNetwork) -> DataFrame:
    network_bc = broadcast_with_code(df.sparkSession, network)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield batch.drop_columns("text").append_column(
                "score", pa.array(network_bc.value.scores(batch["text"]))
            )

    return df.mapInArrow(score_batches, "doc_id bigint, lang string, score double")
