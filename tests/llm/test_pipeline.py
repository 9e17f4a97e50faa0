"""Tests for the pipeline stages and reports on a small corpus. Its toxic terms and benchmark items are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

import corpus_pipeline
from tests.llm.corpus import (
    generate_text,
    replace_random_words,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows, get_test_data_dir
from tillhouse.llm import queries
from tillhouse.llm.__main__ import main
from tillhouse.llm.tables import SCHEMAS, read_table, stored
from tillhouse.sources.literals import as_schema

BENCHMARK_TEXT = generate_text(9000, 30)
TOXIC_IDS = set(range(0, 300, 6))
INJECTED_DOCS = {
    301: generate_text(1, 80).replace(" ", "\n"),
    302: replace_random_words(generate_text(2, 80), 0, 1),
    303: f"{generate_text(303, 50)} {BENCHMARK_TEXT}",
    304: None,
    305: "",
    306: generate_text(306, 50_000),
    None: generate_text(307, 80),
}
DROPPED_IDS_BY_STAGE = {
    "toxicity": TOXIC_IDS,
    "exact_dedup": {301, 305},
    "near_dedup": {302},
    "decontamination": {303},
}


def write_corpus(output_dir, **tables):
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(as_schema(ddl))
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture
def data_dir(spark, tmp_path):
    texts = {
        n: generate_text(n, 80) + " grumbok snarfle" * (n in TOXIC_IDS)
        for n in range(300)
    } | INJECTED_DOCS
    documents = [
        (*row, ("aa", None)[n % 2], ("a", "b", None)[n % 3])
        for n, row in enumerate(texts.items())
    ]
    labels = [(n, None, int(n in TOXIC_IDS)) for n in range(250)]
    return write_corpus(
        tmp_path,
        documents=documents + documents[3:4],
        labels=labels,
        benchmark=[(1, BENCHMARK_TEXT)],
    )


def test_each_stage_drops_expected_rows_and_preserves_the_rest(spark, data_dir):
    docs = with_conflicting_columns(read_table(spark, data_dir, "documents"))
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        expected = [
            row
            for row in docs.collect()
            if row.doc_id not in DROPPED_IDS_BY_STAGE[name]
        ]
        docs = stored(stage(spark, docs, data_dir), name)
        assert_rows(docs, expected)
    filtered_rows = docs.drop("copy").collect()
    mix_rows = mix_stage(spark, docs, data_dir).collect()
    assert {row[:-1] for row in mix_rows} <= set(map(tuple, filtered_rows))
    assert {row.copy for row in mix_rows} == {1, 2} and len(mix_rows) > len(
        filtered_rows
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    mix_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert (mix_df.columns, mix_df.count()) == (
        [*as_schema(SCHEMAS["documents"]).names, "copy"],
        0,
    )


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        (queries.archive_round_trip, queries.ARCHIVE_ROUND_TRIP_SQL),
        (queries.exact_duplicate_groups, queries.EXACT_DUPLICATE_GROUPS_SQL),
    ],
    ids=["archives", "duplicates"],
)
def test_reports_match_reference_sql(spark, report, sql):
    assert_matches_sql(
        report(spark, get_test_data_dir("sf0.01")),
        sql,
        get_test_data_dir("sf0.01"),
        tables=SCHEMAS,
    )


def test_toxicity_precision_and_recall_on_holdout_set(spark):
    data_dir = get_test_data_dir("sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    assert queries.training_labels(spark, data_dir).join(scored_df, "doc_id").isEmpty()
    labeled = scored_df.join(read_table(spark, data_dir, "labels"), "doc_id").collect()
    true_positives = sum(row.predicted & row.toxic for row in labeled)
    assert true_positives >= 0.85 * max(
        sum(row.toxic for row in labeled), sum(row.predicted for row in labeled)
    )


def test_cli_writes_deduplicated_output(spark, data_dir):
    main(
        f"drop-copies --docs {data_dir}/documents.parquet --output {data_dir}/kept".split()
    )
    output_df = spark.read.parquet(f"{data_dir}/kept")
    assert_rows(
        output_df,
        read_table(spark, data_dir, "documents").where(
            "(doc_id IN (301, 305)) IS NOT TRUE"
        ),
    )
