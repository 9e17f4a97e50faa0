"""Named CSV formats for lossless reads and writes."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.sources.file_sets import (
    FileSet,
    parse_chunk_uri,
    build_chunk_key,
    stage_files,
)
from tillhouse.sources.folders import create_safe_writer

# A Unicode noncharacter. Using it as nullValue lets Spark distinguish an empty field from "".
_SENTINEL_CHAR = chr(0xFFFF)


@dataclass(frozen=True)
class CsvFormat:
    """Format options for a set of CSV files. An empty field is null and ``""`` is an empty string.

    ``multi_line`` allows line breaks in quoted values, but limits parallelism to one task per file.
    ``compression``, such as ``gzip``, applies to writes; reads infer the codec from the file extension.
    """

    header: bool = True
    delimiter: str = ","
    quote: str = '"'
    empty_text_is_null: bool = False
    multi_line: bool = False
    compression: str = "none"

    @property
    def options(self) -> dict[str, str]:
        """The Spark options shared by the reader and writer."""
        return {
            "sep": self.delimiter,
            "quote": self.quote,
            "escape": self.quote,
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
        }

    def read(
        self,
        spark: SparkSession,
        path: str | list[str],
        schema: StructType | str | None = None,
    ) -> DataFrame:
        """Read CSV files with the given schema, failing on malformed records.

        Without a schema, types are inferred from all values, which requires a second pass.
        """
        return self._load(spark.read, path, schema)

    def read_tagged(self, files: FileSet, schema: str, file_name_col: str) -> DataFrame:
        """Read a non-empty file set, adding each record's source file name as ``file_name_col``."""
        file_name, _ = parse_chunk_uri(F.col("_metadata.file_path"), files.folder)

        def load_chunks(
            reader: DataFrameReader, paths: list[str], is_first_chunk: bool
        ) -> DataFrame:
            return (
                replace(self, header=self.header and is_first_chunk)
                ._load(reader, paths, schema)
                .withColumn(file_name_col, file_name)
            )

        return files.read(load_chunks)

    def stage(self, df: DataFrame, folder: str, file_name_col: str) -> None:
        """Stage rows as CSV files; the inverse of :meth:`read_tagged`.

        Row order is not preserved, and Spark splits large files.
        """
        chunks_df = df.withColumn(
            "piece", build_chunk_key(F.col(file_name_col), F.lit(1))
        ).drop(file_name_col)
        stage_files(chunks_df.hint("rebalance", "piece"), folder, self._save)

    def write(
        self,
        df: DataFrame,
        path: str,
        mode: str = "overwrite",
        single_file: bool = False,
    ) -> None:
        """Write one file per partition, or one file in total with ``single_file`` (small exports only)."""
        if single_file:
            # Shuffled partitions may be read in any order, so record each row's position first.
            indexed_df = df.withColumn("_place", F.monotonically_increasing_id())
            df = indexed_df.repartition(1).sortWithinPartitions("_place").drop("_place")
        self._save(create_safe_writer(df, path, mode), path)

    def _load(
        self,
        reader: DataFrameReader,
        path: str | list[str],
        schema: StructType | str | None,
    ) -> DataFrame:
        reader = reader.options(**self.options, header=self.header, mode="FAILFAST")
        if self.multi_line:
            reader = reader.options(multiLine=True)
        if not self.empty_text_is_null:
            reader = reader.options(nullValue=_SENTINEL_CHAR)
        return reader.csv(path, schema=schema, inferSchema=schema is None)

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        writer.options(**self.options).csv(
            path, header=self.header, compression=self.compression
        )


PLAIN_CSV = CsvFormat()
FREE_TEXT_CSV = CsvFormat(multi_line=True)
