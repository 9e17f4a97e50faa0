"""DuckDB SQL fragments shared by the report queries."""

from __future__ import annotations

from tillhouse.functions.text import WHITE_SPACE

SPACE_SQL = (
    "[" + "".join(f"\\x{{{ord(character):x}}}" for character in WHITE_SPACE) + "]"
)

AMOUNT_SQL = "CAST(CAST(quantity AS DECIMAL(20, 0)) * price AS DECIMAL(38, 2))"

ORDERS_SQL = f"(SELECT *, {AMOUNT_SQL} AS amount FROM retail_orders)"

SALES_FACT_SQL = f"""(
    SELECT *, {AMOUNT_SQL} AS total_amount
    FROM (SELECT * EXCLUDE (price) FROM retail_orders)
    JOIN (SELECT product_id, price FROM retail_products) USING (product_id)
)"""

PRODUCT_DIMENSION_SQL = (
    "(SELECT DISTINCT product_id, product_name, category, price FROM retail_products)"
)


def strip_whitespace(text: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{SPACE_SQL}+|{SPACE_SQL}+$', '', 'g')"


def cast_if_matches(text: str, pattern: str, data_type: str) -> str:
    """Return SQL that casts ``text`` to ``data_type``, yielding null unless it fully matches ``pattern``."""
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS {data_type}) END"


def strict_timestamp(text: str, fmt: str = "%Y-%m-%d %H:%M:%S") -> str:
    """Return SQL that parses a timestamp, yielding null unless it round-trips to the same text."""
    parsed = f"try_strptime({text}, '{fmt}')"
    return f"CASE WHEN strftime({parsed}, '{fmt}') = {text} AND year({parsed}) > 0 THEN {parsed} END"


def strict_date(text: str) -> str:
    """Return SQL that parses a date, yielding null unless it round-trips to the same text."""
    return f"CAST({strict_timestamp(text, '%Y-%m-%d')} AS DATE)"


def strict_json(text: str, json_type: str) -> str:
    """Return SQL that parses JSON of the given type, rejecting the trailing commas and NaNs DuckDB accepts."""
    strings_blanked = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '""', 'g')"""
    is_nonstandard = rf"regexp_matches({strings_blanked}, '(?i),\s*[\]}}]|nan|inf')"
    valid_json = f"CASE WHEN json_valid({text}) AND NOT {is_nonstandard} THEN CAST({text} AS JSON) END"
    return f"CASE WHEN json_type({valid_json}) = '{json_type}' THEN CAST({text} AS JSON) END"


def json_text(document: str, path: str) -> str:
    """Return SQL that extracts the text at a JSON path, yielding null for objects and arrays."""
    is_scalar = f"json_type({document}, '{path}') NOT IN ('OBJECT', 'ARRAY')"
    return f"CASE WHEN {is_scalar} THEN json_extract_string({document}, '{path}') END"


def json_integer(document: str, path: str, data_type: str = "BIGINT") -> str:
    """Return SQL that extracts the integer at a JSON path."""
    return cast_if_matches(json_text(document, path), r"[+-]?[0-9]+(\.0+)?", data_type)


def json_money(document: str, path: str) -> str:
    """Return SQL that extracts the number at a JSON path, rounded to two decimal places."""
    return cast_if_matches(
        json_text(document, path), r"[+-]?[0-9]+(\.[0-9]+)?", "DECIMAL(10, 2)"
    )


def csv_fields(line: str) -> str:
    """Return SQL that splits a CSV line into unquoted fields, yielding null if it is malformed."""
    field_pattern = '"(?:[^"]|"")*"|[^",]*'
    return f"""CASE WHEN regexp_full_match({line}, '({field_pattern})(,({field_pattern}))*') THEN [
        CASE WHEN starts_with(part, '"') THEN replace(part[2:-2], '""', '"') ELSE part END
        FOR part IN regexp_extract_all({line} || ',', '({field_pattern}),', 1)
    ] END"""


def order_records(fields: str = "string_split(line, ',')") -> str:
    """Return SQL for typed order file records, with ``readable`` true if every non-empty value parses."""
    return f"""(
        SELECT *, coalesce(len(f) = 8
            AND (f[1] = '' OR order_id IS NOT NULL) AND (f[6] = '' OR quantity IS NOT NULL)
            AND (f[7] = '' OR amount IS NOT NULL) AND (f[8] = '' OR updated_at IS NOT NULL),
            false) AS readable
        FROM (
            SELECT *,
                {cast_if_matches("f[1]", "-?[0-9]{1,18}", "BIGINT")} AS order_id,
                nullif(f[2], '') AS customer_id, nullif(f[3], '') AS customer_name,
                nullif(f[4], '') AS product, nullif(f[5], '') AS category,
                {cast_if_matches("f[6]", "-?[0-9]{1,9}", "INTEGER")} AS quantity,
                {cast_if_matches("f[7]", "-?[0-9]{1,8}([.][0-9]{1,2})?", "DECIMAL(10, 2)")} AS amount,
                {strict_timestamp("f[8]")} AS updated_at
            FROM (SELECT *, {fields} AS f FROM order_update_lines
                  WHERE ends_with(file_name, '.csv') AND line_no > 1)
        )
    )"""
