"""I/O for JSON Lines files and JSON files containing a single top-level array."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.json_values import extract_array
from tillhouse.functions.text import is_blank
from tillhouse.operators.documents import with_parsed_json
from tillhouse.sources.folders import create_safe_writer


def read_records(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    arrays: bool = False,
) -> DataFrame:
    """Read JSON records with an explicit or inferred schema, failing on malformed records.

    JSON Lines files are split across tasks. With ``arrays``, each file is read by a single task.
    """
    return spark.read.json(path, schema=schema, multiLine=arrays, mode="FAILFAST")


def read_documents(spark: SparkSession, path: str, arrays: bool = False) -> DataFrame:
    """Read one variant ``document`` per line, or per top-level array element if ``arrays`` is set.

    No schema is required and all fields are preserved. Invalid JSON raises an error with the file path.
    """
    raw_df = spark.read.text(path, wholetext=arrays).where(~is_blank("value"))
    with_path_df = raw_df.select("value", F.col("_metadata.file_path").alias("address"))
    parsed_df = with_parsed_json(
        with_path_df, "value", kind="array" if arrays else "object"
    )
    document = F.when(F.isnotnull("document"), F.col("document")).otherwise(
        F.raise_error(F.concat(F.lit("invalid JSON in "), "address"))
    )
    return parsed_df.select(
        (F.explode(extract_array(document)) if arrays else document).alias("document")
    )


def write_records(rows: DataFrame, path: str) -> None:
    """Write rows as JSON Lines, overwriting any previous output. Null fields are omitted."""
    create_safe_writer(rows, path).option(
        "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    ).json(path)
