"""Run data quality rules against tables. Failures are reported as results and do not stop other rules."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.sets import union_by_name
from tillhouse.quality.rules import (
    ForeignKey,
    RowCount,
    RowRule,
    Rule,
    Unique,
    ValueRule,
)
from tillhouse.sources.literals import literal_table

EXAMPLE_LENGTH = 60

_RULE_SCHEMA = (
    "rule_no int, table_name string, rule string, column_name string, problem string"
)
_RESULT_COLUMNS = ("rule_no", "fails", "rows", "examples")


@dataclass(frozen=True)
class TableRules:
    """A named table and the rules to validate it against."""

    name: str
    rows: DataFrame
    rules: Sequence[Rule]


def evaluate(tables: Iterable[TableRules]) -> DataFrame:
    """Return one row per rule: ``table_name``, ``rule``, ``column_name``, ``passed``, ``fails``, ``detail``.

    ``detail`` is either ``OK`` or a failure message with up to two example invalid values.
    """
    metadata, results, grouped_rules = [], [], {}
    for table in tables:
        rules = dict(enumerate(table.rules, start=len(metadata)))
        metadata += [
            (rule_no, table.name, rule.name, rule.column, rule.problem)
            for rule_no, rule in rules.items()
        ]
        scan_rules = {
            rule_no: rule
            for rule_no, rule in rules.items()
            if isinstance(rule, RowRule | RowCount)
        }
        if scan_rules:
            results.append(_evaluate_single_pass_rules(table.rows, scan_rules))
        grouped_rules |= {
            rule_no: (rule, table.rows)
            for rule_no, rule in rules.items()
            if rule_no not in scan_rules
        }
    results += _group(grouped_rules)
    if not results:
        raise ValueError("there are no rules to evaluate")

    passed = F.col("fails") == 0
    examples = F.array_distinct(F.array_compact("examples"))
    truncated_examples = F.transform(
        examples, lambda example: example.substr(1, EXAMPLE_LENGTH)
    )
    examples_json = F.when(F.size(examples) > 0, F.to_json(truncated_examples))
    failure_message = F.concat_ws(
        ", such as ", F.format_string("%d rows %s", "rows", "problem"), examples_json
    )
    metadata_df = literal_table(results[0].sparkSession, metadata, _RULE_SCHEMA)
    return (
        union_by_name(results)
        .join(F.broadcast(metadata_df), "rule_no")
        .select(
            "table_name",
            "rule",
            "column_name",
            passed.alias("passed"),
            "fails",
            F.when(passed, "OK").otherwise(failure_message).alias("detail"),
        )
    )


def find_invalid_values(
    tables: Iterable[TableRules], rule_types: type | tuple = ValueRule
) -> DataFrame:
    """Return each distinct value that violates a rule of the given types, with its row count."""
    return union_by_name(
        rule.offenders(table.rows).select(
            *_rule_metadata_columns(table, rule), "bad_value", "row_count"
        )
        for table in tables
        for rule in table.rules
        if isinstance(rule, rule_types)
    )


def with_failed_columns(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add a ``failed_columns`` array naming the columns that fail row-level rules, in rule order."""
    row_rules = [rule for rule in rules if isinstance(rule, RowRule | ForeignKey)]
    flagged_df = df
    for index, rule in enumerate(row_rules):
        flagged_df = rule.flag(flagged_df, f"_broken_{index}")
    column_names = (
        F.when(F.col(f"_broken_{index}"), rule.column)
        for index, rule in enumerate(row_rules)
    )
    failed_columns = F.array_except(
        F.array(*column_names), F.array(F.lit(None).cast("string"))
    )
    return flagged_df.select(*df.columns, failed_columns.alias("failed_columns"))


def _evaluate_single_pass_rules(
    df: DataFrame, rules: Mapping[int, RowRule | RowCount]
) -> DataFrame:
    """Evaluate row-level and row count rules in a single scan of ``df``."""
    flags, results = {}, []
    for rule_no, rule in rules.items():
        if isinstance(rule, RowCount):
            count = F.count("*")
            results.append(
                _build_rule_result(
                    rule_no, rule.is_broken_by(count).cast("bigint"), count, F.lit(None)
                )
            )
        else:
            flag_name = f"_broken_{rule_no}"
            flags[flag_name] = rule.is_broken(df)
            failures = F.count_if(flag_name)
            results.append(
                _build_rule_result(
                    rule_no,
                    failures,
                    failures,
                    F.when(F.col(flag_name), F.col(rule.column)),
                )
            )
    results_df = df.withColumns(flags).agg(F.array(*results).alias("findings"))
    return results_df.select(F.inline("findings")).toDF(*_RESULT_COLUMNS)


def _group(rules: Mapping[int, tuple[ValueRule, DataFrame]]) -> Iterator[DataFrame]:
    """Yield results for the rules that require a shuffle.

    A foreign key check shares its shuffle with the uniqueness check on the parent key.
    """
    pending = dict(rules)
    for rule_no, (rule, df) in rules.items():
        if isinstance(rule, ForeignKey):
            failure_counts = {rule_no: F.when(F.col("is_orphan"), F.col("lefts"))}
            for other_no, (other_rule, other_df) in pending.items():
                if other_rule == Unique(rule.parent_key) and other_df is rule.parent:
                    if (
                        other_df.schema[other_rule.column].dataType
                        == df.schema[rule.column].dataType
                    ):
                        failure_counts[other_no] = F.when(
                            F.col("rights") > 1, F.col("rights")
                        )
            pending = {
                key: entry
                for key, entry in pending.items()
                if key not in failure_counts
            }
            yield _aggregate_value_failures(
                rule.key_counts(df), F.col(rule.column).cast("string"), failure_counts
            )
    for rule_no, (rule, df) in pending.items():
        yield _aggregate_value_failures(
            rule.offenders(df), F.col("bad_value"), {rule_no: F.col("row_count")}
        )


def _aggregate_value_failures(
    counts_df: DataFrame, value: Column, failure_counts: Mapping[int, Column]
) -> DataFrame:
    """Aggregate a DataFrame with one row per value into one result per rule.

    ``failure_counts`` maps each rule number to the value's failing row count, or null if it passes.
    """

    def build_result(rule_no: int, row_count: Column) -> Column:
        failures = F.coalesce(F.sum(row_count), F.lit(0))
        return _build_rule_result(
            rule_no, failures, failures, F.when(row_count.isNotNull(), value)
        )

    results_df = counts_df.agg(
        F.array(*(build_result(*entry) for entry in failure_counts.items())).alias(
            "findings"
        )
    )
    return results_df.select(F.inline("findings")).toDF(*_RESULT_COLUMNS)


def _build_rule_result(
    rule_no: int, failures: Column, row_count: Column, invalid_value: Column
) -> Column:
    # Use min and max as the examples because they are deterministic and need constant memory.
    examples = F.array(F.min(invalid_value), F.max(invalid_value)).cast("array<string>")
    return F.struct(F.lit(rule_no), failures, row_count, examples)


def _rule_metadata_columns(table: TableRules, rule: Rule) -> list[Column]:
    return [
        F.lit(table.name).alias("table_name"),
        F.lit(rule.name).alias("rule"),
        F.lit(rule.column).alias("column_name"),
    ]
