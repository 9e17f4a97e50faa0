"""Backfill new and late-arriving rows into a partitioned table, rewriting only the affected partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.runtime import limit_listing_parallelism
from tillhouse.sources.folders import Folder, ManagedFolder, escape_glob_path
from tillhouse.sources.stored_tables import StateLog


class PartitionedStore:
    """A Parquet table with Hive-style ``column=value`` partitions, including one for nulls.

    In addition to ``schema``, each row has ``delivered_in`` (the run that loaded it) and ``run_no`` (the
    run that last wrote its partition). The partition column should have low cardinality.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, column: str
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = (
            schema.toNullable().add("delivered_in", "integer").add("run_no", "integer")
        )
        self._column = column
        self._log = StateLog(spark, f"{path}/_runs")

    def read(self) -> DataFrame:
        """Read all rows in the table."""
        self._folder.create()
        return self._read(self._folder.path)

    def backfill(self, batch_df: DataFrame, run_no: int) -> DataFrame:
        """Load a batch and return the ``rows_written`` count for each affected partition.

        Reruns are idempotent: the batch replaces any rows previously loaded with the same ``run_no``.
        The new partition data is fully staged and logged before any partition is overwritten, so the
        next run can complete an interrupted overwrite.
        """
        self._finish_pending()
        partition_col = F.col(self._column)
        affected_values = [
            row[0] for row in batch_df.select(partition_col).distinct().collect()
        ]
        is_affected = partition_col.isin(affected_values) | (
            partition_col.isNull() & F.lit(None in affected_values)
        )
        if affected_values:
            existing_df = (
                self.read()
                .where(is_affected & (F.col("delivered_in") != run_no))
                .drop("run_no")
            )
            merged_df = existing_df.unionByName(
                batch_df.withColumn("delivered_in", F.lit(run_no))
            )
            staging_dir = ManagedFolder(self._spark, self._folder.path, "_draft")
            merged_df.withColumn("run_no", F.lit(run_no)).write.parquet(
                f"{staging_dir.path}/rows"
            )
            self._log.add({"run_no": run_no, "pending": f"{staging_dir.name}/rows"})
            self._finish_pending()
            staging_dir.remove()
        return (
            self.read()
            .where(is_affected)
            .groupBy(partition_col)
            .agg(F.count("*").alias("rows_written"))
        )

    def _finish_pending(self) -> None:
        state = self._log.latest()
        if state and state["pending"]:
            staged_df = self._read(f"{self._folder.path}/{state['pending']}").hint(
                "rebalance", self._column
            )
            writer = staged_df.write.option("partitionOverwriteMode", "dynamic")
            writer.parquet(self._folder.path, "overwrite", partitionBy=self._column)
            self._log.add(state | {"pending": None})

    def _read(self, path: str) -> DataFrame:
        with limit_listing_parallelism(self._spark):
            return (
                self._spark.read.schema(self._schema)
                .parquet(escape_glob_path(path))
                .select(*self._schema.names)
            )
