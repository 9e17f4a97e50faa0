"""Five-stage pipeline that turns raw documents into a training mix. Each stage reads the previous stage's output.

The four filter stages select by ``doc_id`` and return the retained rows unchanged, including extra columns.
Null text is treated as empty, long texts are not truncated, and ties between duplicates go to the smaller id.
Rows with the same id are kept or dropped together. Rows with a null id pass the filters but are excluded from
the mix, as are texts without words. A null language or source is its own group. Empty input gives empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.exact_duplicates import drop_exact_duplicates
from tillhouse.llm.mixing import repeat_documents
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.queries import build_standard_mix, training_labels
from tillhouse.llm.tables import read_table
from tillhouse.llm.toxicity import drop_toxic
from tillhouse.runtime import new_scratch_folder, tidy_scratch
from tillhouse.sources.parquet_files import publish


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that score at or above the toxicity threshold of their language."""
    return drop_toxic(docs, training_labels(spark, sf_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that quote or paraphrase a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights, returning one row per ``copy`` of a document."""
    return repeat_documents(docs, build_standard_mix(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with tidy_scratch():
            docs = publish(stage(spark, docs, sf_dir), new_scratch_folder(spark, name))
    return docs
