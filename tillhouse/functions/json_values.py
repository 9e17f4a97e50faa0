"""Extract typed values from parsed JSON (variant) columns.

Paths such as ``$.customer.id`` are case-sensitive. A value that is missing, null or cannot be
cast is returned as null without affecting other values in the document.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
)

from tillhouse.functions.columns import ColumnOrName
from tillhouse.functions.parsing import parse_date, parse_matching

# Matches a numeric string. Spark formats very large and very small JSON numbers in scientific notation.
_NUMBER_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+(?:E-?[0-9]+)?)?"


def extract_text(document: ColumnOrName, path: str) -> Column:
    """Extract an unescaped string. Numbers and booleans are cast to string; objects and arrays return null."""
    text = _extract_as_string(document, path)
    return F.when(
        ~(text.startswith("{") | text.startswith("[")) | _is_string(document, path),
        text,
    )


def _extract_as_string(document: ColumnOrName, path: str) -> Column:
    return F.try_variant_get(document, path, "string")


def _is_string(document: ColumnOrName, path: str) -> Column:
    return F.to_json(F.try_variant_get(document, path, "variant")).startswith('"')


def _extract_number_text(document: ColumnOrName, path: str) -> Column:
    """Extract a value as a string. Only JSON numbers may have an exponent; JSON strings with one return null."""
    text = _extract_as_string(document, path)
    return F.when(~text.contains("E") | ~_is_string(document, path), text)


def integer_at(document: ColumnOrName, path: str, data_type: str = "bigint") -> Column:
    """Extract an integer from a JSON number or numeric string. Fractions return null instead of being truncated."""
    text = _extract_as_string(document, path)
    as_decimal = _extract_number_text(document, path).try_cast("decimal(38,18)")
    normalized = F.when(text.contains("E"), as_decimal.cast("string")).otherwise(text)
    return F.regexp_extract(normalized, r"\A([+-]?[0-9]+)(?:\.0+)?\z", 1).try_cast(
        data_type
    )


def decimal_at(
    document: ColumnOrName, path: str, data_type: str = "decimal(10,2)"
) -> Column:
    """Extract a decimal from a JSON number or numeric string, rounded half away from zero to the target scale."""
    return parse_matching(
        _extract_number_text(document, path), _NUMBER_PATTERN, data_type
    )


def extract_date(document: ColumnOrName, path: str) -> Column:
    """Extract a valid ``yyyy-MM-dd`` date."""
    return parse_date(_extract_as_string(document, path))


def extract_array(document: ColumnOrName, path: str = "$") -> Column:
    """Extract a JSON array as ``array<variant>``, or null if the value is not an array."""
    return F.try_variant_get(document, path, "array<variant>")


def extract_strict_string(document: ColumnOrName, path: str) -> Column:
    """Like :func:`extract_text`, but return null unless the value is a JSON string."""
    return F.when(_is_string(document, path), _extract_as_string(document, path))


def to_scalar_map(document: ColumnOrName) -> Column:
    """Convert a JSON object's string, integer and boolean fields to a string map. Null becomes an empty map."""
    # Integers that exceed 64 bits are stored as decimals with a precision of at least 19.
    scalar_type_pattern = r"\A(?:STRING|BOOLEAN|BIGINT|DECIMAL\((?:19|[23][0-9]),0\))\z"
    entries = F.map_filter(
        F.try_variant_get(document, "$", "map<string,variant>"),
        lambda _, value: F.schema_of_variant(value).rlike(scalar_type_pattern),
    )
    string_map = F.transform_values(
        entries, lambda _, value: _extract_as_string(value, "$")
    )
    return F.coalesce(string_map, F.create_map())


def extract_value(document: ColumnOrName, path: str, data_type: DataType) -> Column:
    """Extract the value at ``path`` as ``data_type``. Structs are extracted field by field."""
    if isinstance(data_type, StructType):
        return F.struct(*extract_fields(document, data_type, path))
    if isinstance(data_type, IntegralType):
        return integer_at(document, path, data_type.simpleString())
    if isinstance(data_type, DecimalType):
        return decimal_at(document, path, data_type.simpleString())
    if isinstance(data_type, DateType):
        return extract_date(document, path)
    if isinstance(data_type, StringType):
        return extract_text(document, path)
    return F.try_variant_get(document, path, data_type.simpleString())


def extract_fields(
    document: ColumnOrName, schema: StructType | str, path: str = "$"
) -> list[Column]:
    """Extract one typed column per field in ``schema`` from the object at ``path``."""
    fields = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    return [
        extract_value(document, f"{path}['{field.name}']", field.dataType).alias(
            field.name
        )
        for field in fields
    ]
