"""Schema evolution for stored tables without rewriting existing data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StructType

from tillhouse.operators.cleaning import require_unique_names
from tillhouse.sources.literals import as_schema, literal_table
from tillhouse.sources.stored_tables import StateLog, StoredTable

_WIDENING_CHAINS = (["tinyint", "smallint", "int", "bigint"], ["float", "double"])


class EvolvingTable:
    """A table that keeps rows in the schema they were written with and applies schema changes on read."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._history = _get_schema_history(spark, path)
        if self._history.latest() is None:
            raise FileNotFoundError(f"there is no table at {path}")

    @classmethod
    def create(
        cls, spark: SparkSession, path: str, schema: StructType | str
    ) -> EvolvingTable:
        """Create an empty table."""
        history = _get_schema_history(spark, path)
        if history.latest() is not None:
            raise FileExistsError(f"there is a table at {path} already")
        history.add({"generation": 1, "schema": as_schema(schema).jsonValue()})
        return cls(spark, path)

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append rows using the current schema."""
        self._generation(self._history.latest()).append(df, label)

    def alter(
        self,
        drop: Sequence[str] = (),
        rename: Mapping[str, str] | None = None,
        widen: Mapping[str, str] | None = None,
        add: Mapping[str, str] | None = None,
    ) -> None:
        """Drop, rename, widen and add columns, in that order. This is a metadata-only operation."""
        change = {
            "drop": list(drop),
            "rename": dict(rename or {}),
            "widen": dict(widen or {}),
            "add": dict(add or {}),
        }
        latest_version = self._history.latest()
        schema = _apply_schema_change(
            literal_table(self._spark, [], self._generation(latest_version).schema),
            change,
        ).schema
        self._history.add(
            {
                "generation": latest_version["generation"] + 1,
                "schema": schema.jsonValue(),
                "change": change,
            }
        )

    def read(self) -> DataFrame:
        """Read all rows with the current schema. Added columns are null in rows that predate them."""
        first_version, *later_versions = self._history.records()
        df = self._generation(first_version).read()
        for version in later_versions:
            df = _apply_schema_change(df, version["change"]).unionByName(
                self._generation(version).read()
            )
        return df

    def _generation(self, version: dict) -> StoredTable:
        path = f"{self._path}/generation-{version['generation']}"
        return StoredTable(self._spark, path, StructType.fromJson(version["schema"]))


def _get_schema_history(spark: SparkSession, path: str) -> StateLog:
    return StateLog(spark, f"{path}/schemas")


def _apply_schema_change(df: DataFrame, change: dict) -> DataFrame:
    unknown_cols = {*change["drop"], *change["rename"]} - set(df.columns)
    if unknown_cols:
        raise ValueError(f"the table has no column {', '.join(sorted(unknown_cols))}")
    df = df.drop(*change["drop"])
    column_names = [change["rename"].get(name, name) for name in df.columns]
    require_unique_names([*column_names, *change["add"]])
    df = df.toDF(*column_names)
    for name, target_type in change["widen"].items():
        if not _can_widen_to(DataType.fromDDL(target_type), df.schema[name].dataType):
            raise ValueError(f"{target_type} cannot hold every value of {name}")
    widened_cols = {
        name: F.col(name).cast(target_type)
        for name, target_type in change["widen"].items()
    }
    added_cols = {
        name: F.lit(None).cast(data_type) for name, data_type in change["add"].items()
    }
    return df.withColumns(widened_cols | added_cols)


def _can_widen_to(target: DataType, source: DataType) -> bool:
    if isinstance(target, DecimalType) and isinstance(source, DecimalType):
        return (
            target.scale >= source.scale
            and target.precision - target.scale >= source.precision - source.scale
        )
    for chain in _WIDENING_CHAINS:
        if source.simpleString() in chain:
            return target.simpleString() in chain[chain.index(source.simpleString()) :]
    return target == source
