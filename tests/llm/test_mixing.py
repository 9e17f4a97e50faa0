import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import generate_text, uses_python_worker
from tests.support import assert_rows, max_partition_fraction, get_physical_plan
from tillhouse.llm.mixing import (
    mix_sources,
    repeat_documents,
    weights_by_name,
    weights_round_robin,
)

SCHEMA = "doc_id bigint, text string, source string"


def compute_capped_targets(sizes, weights, total, cap):
    capped = set()
    while True:
        scale = (total - cap * sum(sizes[name] for name in capped)) / sum(
            weights[n] for n in sizes.keys() - capped
        )
        over_cap = {
            name
            for name in sizes.keys() - capped
            if scale * weights[name] > cap * sizes[name]
        }
        if not over_cap:
            return {
                name: cap * sizes[name] if name in capped else scale * weights[name]
                for name in sizes
            }
        capped |= over_cap


def test_sampled_source_sizes_approximate_capped_targets(
    docs, stored_plans, no_broadcast
):
    rng = random.Random(1)
    weights = {"": 3, "B": 1, "a": 2, "é": 3, None: 1}
    sources = rng.choices(list(weights), [1, 8, 4, 3, 4], k=1500)
    rows = [
        (n, generate_text(n, int(rng.lognormvariate(3.5, 1))), source)
        for n, source in enumerate(sources)
    ]
    rows += [
        (2000, None, "a"),
        (2001, " \t", "a"),
        (2002, generate_text(0, 3000), "B"),
        (None, "no id", "a"),
        rows[0],
    ]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    targets = compute_capped_targets(sizes, weights, 1.5 * sizes.total(), 2)

    mix_df = mix_sources(docs(rows, SCHEMA), weights_round_robin([3, 1, 2]), 1.5)
    mix_rows = mix_df.collect()
    source_by_id = {doc_id: source for doc_id, _, source in rows}
    sampled_sizes = Counter()
    assert len(mix_rows) == len(rows)
    for row in mix_rows:
        source = source_by_id[row.doc_id]
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert (
            abs(row.copies - row.target / row.source_size) < 1
            if row.size
            else row.copies == 0
        )
        sampled_sizes[source] += row.size * row.copies
    assert sampled_sizes == pytest.approx(targets, rel=0.02)
    assert not uses_python_worker([*stored_plans, get_physical_plan(mix_df)])
    assert_rows(
        mix_sources(
            docs(rows[::-1], SCHEMA).repartition(5), weights_round_robin([3, 1, 2]), 1.5
        ),
        mix_rows,
    )


def test_sample_has_fixed_size_and_matches_inclusion_probabilities(spark):
    df = spark.range(8000).select(
        F.col("id").alias("doc_id"),
        F.lit("a b").alias("text"),
        F.lit("s").alias("source"),
    )
    mix_df = mix_sources(
        df, weights_by_name({"s": 1}), 1.4, preference=F.col("doc_id") % 2
    )
    rates = dict(
        mix_df.groupBy(F.round("inclusion", 6)).agg(F.avg("copies") - 1).collect()
    )
    assert rates == pytest.approx({0.2: 0.2, 0.6: 0.6}, abs=0.02)
    assert sum(rates.values()) * 4000 == pytest.approx(3200)


def test_low_sampling_rate_does_not_cause_partition_skew(
    spark, no_broadcast, many_partitions
):
    df = spark.range(8000).selectExpr("id AS doc_id", "'a b' AS text", "'s' AS source")
    mix_df = mix_sources(df, weights_by_name({"s": 1}), 0.001)
    assert max_partition_fraction(mix_df) < 1 / 3
    assert mix_df.where("copies = 1").count() == 8


def test_explodes_copies_and_excludes_unweighted_sources(docs):
    df = docs(
        [(1, "a b", "kept"), (2, "c", None), (3, "d e f", "other"), (4, "", "blank")],
        SCHEMA,
    )
    mix_df = mix_sources(
        df, weights_by_name({"kept": 1, None: 5, "blank": 1}), budget=3
    )
    assert_rows(
        repeat_documents(df, mix_df).select("doc_id", "copy"),
        [(1, 1), (1, 2), (2, 1), (2, 2)],
    )


def test_handles_empty_input(docs):
    assert mix_sources(docs([], SCHEMA), weights_round_robin([1])).count() == 0
