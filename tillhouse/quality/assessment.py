"""Combined evaluation of data quality rules and SLAs, with a summary and alerts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import percentage
from tillhouse.operators.sets import union_with_source
from tillhouse.quality.rules import WHOLE_TABLE
from tillhouse.quality.service_levels import ServiceLevel, check_service_levels
from tillhouse.quality.suite import TableRules, evaluate
from tillhouse.sources.literals import literal_table

ALL_TABLES = "all"


@dataclass(frozen=True)
class Assessment:
    """Results of the data quality rules and SLA checks."""

    rules: DataFrame
    service_levels: DataFrame

    def summary(self) -> DataFrame:
        """Return pass and fail counts and the rule pass rate, per table and overall (``all``)."""
        is_rule = F.col("kind") == "rule"
        passed = F.col("passed")
        scopes = F.explode(F.array("table_name", F.lit(ALL_TABLES))).alias("scope")
        counts = (
            self._results()
            .select(scopes, "kind", "passed")
            .groupBy("scope")
            .agg(
                F.count_if(is_rule).alias("rules_total"),
                F.count_if(is_rule & passed).alias("rules_passed"),
                F.count_if(is_rule & ~passed).alias("rules_failed"),
                F.count_if(~is_rule).alias("sla_total"),
                F.count_if(~is_rule & passed).alias("sla_passed"),
                F.count_if(~is_rule & ~passed).alias("sla_failed"),
            )
        )
        overall_rate, table_rate = (
            percentage("rules_passed", "rules_total", scale) for scale in (0, 1)
        )
        pass_rate = F.when(F.col("scope") == ALL_TABLES, overall_rate).otherwise(
            table_rate
        )
        return counts.select(
            *counts.columns[:4],
            pass_rate.cast("decimal(4,1)").alias("pass_rate"),
            *counts.columns[4:],
        )

    def alerts(self) -> DataFrame:
        """Return failed rules and SLA breaches in a single DataFrame."""
        return self._results().where(~F.col("passed")).drop("passed")

    def _results(self) -> DataFrame:
        rule_results = self.rules.select(
            "table_name",
            F.col("rule").alias("check_name"),
            "column_name",
            F.col("fails").cast("double").alias("observed"),
            F.lit(0).cast("bigint").alias("threshold"),
            "passed",
        )
        sla_results = self.service_levels.withColumn("column_name", F.lit(WHOLE_TABLE))
        return union_with_source({"rule": rule_results, "sla": sla_results}, "kind")


def assess(
    tables: Sequence[TableRules],
    slas: Mapping[str, ServiceLevel],
    metrics: DataFrame,
    now: datetime,
) -> Assessment:
    """Evaluate the rules and then the SLAs, materializing the results to avoid recomputation."""
    rule_results = _materialize_results(evaluate(tables))
    table_dfs = {table.name: table.rows for table in tables}
    return Assessment(
        rule_results,
        _materialize_results(
            check_service_levels(slas, table_dfs, rule_results, metrics, now)
        ),
    )


def _materialize_results(results: DataFrame) -> DataFrame:
    # Safe to collect: there is one row per configured rule or check, regardless of table size.
    return literal_table(results.sparkSession, results.collect(), results.schema)
