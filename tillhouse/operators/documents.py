"""Strict parsing of JSON strings into variant columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.cleaning import compute_once
from tillhouse.runtime import session_setting

_OPENING_PATTERNS = {"object": r"\{", "array": r"\["}
_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_parsed_json(
    df: DataFrame, json_col: str, name: str = "document", kind: str = "object"
) -> DataFrame:
    """Parse ``json_col`` into a variant column, null unless it is exactly one valid JSON ``kind``.

    The string is parsed once, regardless of how many paths are read from the document. JSON allows
    duplicate object keys; the last value is kept.
    """
    # Spark's parser ignores trailing content after the first value. To detect it, parse the input as
    # "[text,checksum]": the checksum is the second element only if the text was exactly one value.
    checksum = F.xxhash64(json_col)
    wrapped_json = F.concat(
        F.lit("["), json_col, F.lit(","), checksum.cast("string"), F.lit("]")
    )
    has_valid_prefix = F.col(json_col).rlike(rf"\A[ \t\r\n]*{_OPENING_PATTERNS[kind]}")
    # from_json captures this setting when the plan is built, so it can be restored before execution.
    with session_setting(df.sparkSession, _DUPLICATE_KEYS_SETTING, "true"):
        parsed_df = df.withColumn(
            "_sealed", F.when(has_valid_prefix, _parse_array(wrapped_json))
        )
    checksum_matches = F.try_variant_get("_sealed", "$[1]", "bigint") == checksum
    document = F.when(checksum_matches, F.try_variant_get("_sealed", "$[0]", "variant"))
    return compute_once(parsed_df, name, document).drop("_sealed")


def _parse_array(array_text: Column) -> Column:
    """Parse a JSON array (null if invalid), retrying with duplicate keys allowed if the fast parser fails."""
    is_valid = F.from_json(
        array_text, "array<string>", _STRICT_JSON_OPTIONS
    ).isNotNull()
    return F.coalesce(
        F.try_parse_json(array_text),
        F.when(is_valid, F.from_json(array_text, "variant")),
    )


def explode_with_position(
    df: DataFrame, array_col: str, position_col: str, element_col: str
) -> DataFrame:
    """Explode an array column into one row per element, with its 1-based position."""
    exploded_df = df.select(
        "*", F.posexplode(array_col).alias(position_col, element_col)
    ).drop(array_col)
    return exploded_df.withColumn(position_col, F.col(position_col) + 1)
