import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows
from tillhouse.llm import tables


@pytest.fixture
def texts(spark):
    ids = F.nullif(F.col("id"), F.lit(7)).cast("int").alias("doc_id")
    return spark.range(1000, numPartitions=2).select(
        ids, F.hex("id").alias("word"), F.lit(0).alias("bits")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("found", [40, 100])
def test_saturated_or_skipped_bitmap_filter_preserves_join_results(
    spark, texts, monkeypatch, how, found
):
    monkeypatch.setattr(tables, "SIEVE_WORDS", 1)
    findings = spark.range(found, numPartitions=1).selectExpr(
        "id * 3 AS doc_id", "id AS finding"
    )
    assert_rows(
        tables.join_to_texts(texts, findings, "doc_id", how),
        texts.join(findings, "doc_id", how),
    )


def test_sparse_bitmap_filter_separates_unmatched_rows(spark, texts):
    candidates, unmatched = tables.split_by_bitmap_filter(
        texts, spark.range(10, 60).toDF("doc_id"), "doc_id"
    )
    assert (candidates.count(), unmatched.count()) == (50, 950)
