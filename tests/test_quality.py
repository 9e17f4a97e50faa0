import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from tests.awkward_data import NAN
from tests.support import assert_rows, get_physical_plan
from tillhouse.jobs.dead_letters import route_dead_letters
from tillhouse.jobs.log_report import summarise_logs
from tillhouse.jobs.quality_run import publish_assessment
from tillhouse.quality import rules
from tillhouse.quality.assessment import assess
from tillhouse.quality.service_levels import ServiceLevel
from tillhouse.quality.suite import TableRules, evaluate
from tillhouse.retail.standards import customer_rules, load_tables_with_rules
from tillhouse.sources.dataset import SCHEMAS, read_table

NOW = datetime(2025, 6, 1)


def test_null_and_blank_handling_per_rule(table):
    texts = [
        None,
        None,
        "",
        " ",
        "5",
        "5x",
        "x5",
        "2025-06-01",
        "2025-06-02",
        "2999-02-30",
    ]
    df = table(
        [(text, NAN if text else 1.0) for text in texts], "text string, number double"
    )
    expected = [
        (rules.NotNull("text"), 4),
        (rules.NotNull("number"), 7),
        (rules.Unique("text"), 2),
        (rules.InRange("text", high=5), 9),
        (rules.InRange("number", low=1), 7),
        (rules.HasFormat("text", r"\d"), 1),
        (rules.OneOf("text", ["", "5"]), 8),
        (
            rules.ForeignKey(
                "text", table([("5",), ("5",), (None,)], "code string"), "code"
            ),
            9,
        ),
        (rules.NotInFuture("text", date(2025, 6, 1)), 1),
        (rules.NoDuplicateRows(), 2),
        (rules.RowCount(maximum=9), 1),
    ]
    results_df = evaluate([TableRules("t", df, [rule for rule, _ in expected])])
    assert_rows(
        results_df.select("rule", "column_name", "fails"),
        [(rule.name, rule.column, failure_count) for rule, failure_count in expected],
    )


def test_rule_detail_is_ok_on_pass_and_truncated_on_failure(table):
    df = table([(f"{n:04}" + "x" * 500,) for n in range(300)], "code string")
    suite = [TableRules("t", df, [rules.NotNull("code"), rules.OneOf("code", ["a"])])]
    details = {row.rule: row.detail for row in evaluate(suite).collect()}
    assert details["not_null"] == "OK"
    assert details["values"].startswith("300 rows") and "0299x" in details["values"]
    assert len(details["values"]) < 200


def test_row_rules_share_one_scan(spark, awkward_dir):
    row_rules = [
        rule
        for rule in customer_rules(NOW.date())
        if not isinstance(rule, rules.Unique)
    ]
    suite = [
        TableRules("c", read_table(spark, awkward_dir, "retail_customers"), row_rules)
    ]
    assert get_physical_plan(evaluate(suite)).count("FileScan") == 1


def test_standard_suite_scans_orders_three_times(spark, awkward_dir, setting):
    setting("spark.sql.maxMetadataStringLength", "1000")
    plan = get_physical_plan(
        evaluate(load_tables_with_rules(spark, awkward_dir, NOW.date()))
    )
    assert (
        plan.count("retail_orders.parquet"),
        plan.count("retail_customers.parquet"),
    ) == (3, 2)


@pytest.fixture
def assessment(table):
    """Assess two tables: ``edge`` is exactly at every SLA threshold; ``bare`` has no rows, rules or metrics."""
    df = table([(1,), (1,)], "id int")
    loaded_at = NOW - timedelta(hours=6)
    points = [
        ("load_success", 1.0, loaded_at),
        ("load_duration", 60.0, loaded_at),
        ("load_duration", 9.0, loaded_at),
    ]
    points.append(("load_duration", 999.0, loaded_at - timedelta(seconds=1)))
    metrics_df = table(
        [("edge", *point[:2], None, point[2], NOW) for point in points],
        SCHEMAS["job_metrics"],
    )
    suite = [
        TableRules("edge", df, [rules.NotNull("id"), rules.Unique("id")]),
        TableRules("bare", df.limit(0), []),
    ]
    return assess(
        suite,
        dict.fromkeys(["edge", "bare"], ServiceLevel(6, 50, 2, 60)),
        metrics_df,
        NOW,
    )


def test_sla_thresholds_are_inclusive_and_missing_metrics_fail(assessment):
    checks = ("freshness", "pass_rate", "volume", "latency")
    expected = [("edge", *pair, True) for pair in zip(checks, (6.0, 50.0, 2.0, 60.0))]
    expected += [("bare", *pair, False) for pair in zip(checks, (None, 0.0, 0.0, None))]
    assert_rows(assessment.service_levels.drop("threshold"), expected)


def test_publish_assessment_writes_report_and_two_logs(spark, assessment, tmp_path):
    run = publish_assessment(assessment, str(tmp_path))
    report = json.loads(Path(run.report_path.removeprefix("file:")).read_text())
    assert report.keys() == {"run_at", "summary", "rules", "service_levels"}
    assert sorted(result["passed"] for result in report["rules"]) == [False, True]
    assert_rows(run.summary.where("scope = 'all'"), [("all", 2, 1, 1, 50, 8, 4, 4)])
    assert run.alerts.count() == 5
    for log_name, pass_count in (("results", 5), ("alerts", 0)):
        level_counts = dict(
            summarise_logs(spark, f"{tmp_path}/logs/{log_name}_*").levels.collect()
        )
        assert (level_counts["INFO"], level_counts["WARNING"]) == (pass_count, 5)


def test_every_row_is_routed_to_clean_or_dead_letter_output(table, tmp_path):
    rows = [(1, "a"), (None, "a"), (None, "a"), (-1, None), (None, ""), (None, None)]
    checks = [
        rules.NotNull("id"),
        rules.InRange("id", 0),
        rules.Unique("id"),
        rules.NotNull("tag"),
    ]
    result = route_dead_letters(
        table(rows, "id int, tag string"), checks, "orders", str(tmp_path)
    )
    dead_letters = result.dead_letters.collect()
    messages = [json.loads(record.body) for record in dead_letters]
    assert_rows(result.clean, rows[:1])
    assert_rows([message["extra"].values() for message in messages], rows[1:])
    assert len({message["message_id"] for message in messages}) == 4
    assert {tuple(record.failed_columns) for record in dead_letters} == {
        ("id",),
        ("id", "tag"),
    }
