"""Validate and profile incoming files line by line without loading them into target tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.headers import infer_columns
from tillhouse.operators.records import find_record_errors, validate_records
from tillhouse.plans.sql_parts import (
    SPACE_SQL,
    cast_if_matches,
    csv_fields,
    order_records,
    strict_date,
    strip_whitespace,
)
from tillhouse.retail.order_files import (
    KEYED_ORDER_LAYOUT,
    skip_header,
    filter_csv_lines,
)
from tillhouse.retail.sales_exports import derive_sales_quantity, parse_sales
from tillhouse.sources.dataset import read_table


def load_validation_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all validation errors from a dry run of the order file load. Nothing is written."""
    lines = read_table(spark, data_dir, "order_update_lines")
    return find_record_errors(skip_header(filter_csv_lines(lines)), KEYED_ORDER_LAYOUT)


LOAD_VALIDATION_ERRORS_SQL = f"""
    WITH records AS {order_records()}
    SELECT file_name, line_no, '*' AS column_name, 'field_count' AS problem, line AS raw_value
    FROM records WHERE len(f) <> 8
    UNION ALL
    SELECT file_name, line_no, 'order_id', 'missing', '' FROM records WHERE len(f) = 8 AND f[1] = ''
""" + "".join(
    f"""
    UNION ALL SELECT file_name, line_no, '{name}', 'bad_value', f[{position}] FROM records
    WHERE len(f) = 8 AND f[{position}] <> '' AND {name} IS NULL
    """
    for name, position in {
        "order_id": 1,
        "quantity": 6,
        "amount": 7,
        "updated_at": 8,
    }.items()
)


def text_record_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the field count and quantity of every line in the order files."""
    field_names = KEYED_ORDER_LAYOUT.names
    lines = read_table(spark, data_dir, "order_update_lines")
    validated_df = validate_records(
        lines,
        len(field_names),
        field_names.index("quantity") + 1,
        "quantity",
        minimum=1,
    )
    return validated_df.drop("line")


TEXT_RECORD_SCREENING_SQL = f"""
    SELECT file_name, line_no, CAST(len(f) AS INTEGER) AS field_count,
           CASE WHEN len(f) = 8
                THEN {cast_if_matches(strip_whitespace("f[6]"), "[+-]?[0-9]{1,18}", "BIGINT")} END AS quantity,
           CASE WHEN len(f) <> 8 THEN 'field_count' WHEN quantity IS NULL THEN 'not_integer'
                WHEN quantity < 1 THEN 'below_minimum' ELSE 'ok' END AS verdict
    FROM (SELECT *, string_split({strip_whitespace("line")}, ',') AS f FROM order_update_lines)
"""

_LANDING_CELLS_SQL = f"""
    cells AS (
        SELECT file_name, line_no, CAST(generate_subscripts(f, 1) AS INTEGER) AS position,
               unnest(f) AS raw, nullif({strip_whitespace("unnest(f)")}, '') AS value
        FROM (SELECT *, {csv_fields("line")} AS f FROM landing_lines WHERE ends_with(file_name, '.csv'))
    ), headers AS (
        SELECT file_name, position, raw AS raw_name,
               regexp_replace(lower(coalesce(value, '')), '{SPACE_SQL}+', '_', 'g') AS name
        FROM cells WHERE line_no = 1
    )
"""


def landing_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalised name and inferred type of each column in each sales export."""
    return infer_columns(filter_csv_lines(read_table(spark, data_dir, "landing_lines")))


LANDING_SCHEMA_INFERENCE_SQL = f"""
    WITH {_LANDING_CELLS_SQL}
    SELECT file_name, position, raw_name, translate(name, '-()', '_') AS column_name,
           CASE WHEN count(value) = 0 THEN 'string'
                WHEN bool_and(regexp_full_match(value, '-?[0-9]{{1,18}}')) THEN 'bigint'
                WHEN bool_and(regexp_full_match(value, '-?[0-9]+([.][0-9]+)?')) THEN 'double'
                WHEN count({strict_date("value")}) = count(value) THEN 'date'
                ELSE 'string' END AS inferred_type,
           count(value) AS value_count
    FROM headers LEFT JOIN (FROM cells WHERE line_no > 1) USING (file_name, position)
    GROUP BY file_name, position, raw_name, name
"""


def _landing_field_sql(name: str) -> str:
    return f"min(value) FILTER (name = '{name}')"


def _landing_id_sql(name: str) -> str:
    return f"{cast_if_matches(_landing_field_sql(name), '[+-]?[0-9]+', 'BIGINT')} AS {name}"


def _landing_number_sql(name: str) -> str:
    decimal_sql = cast_if_matches(
        _landing_field_sql(name), "-?[0-9]{1,10}([.][0-9]{1,4})?", "DECIMAL(14, 4)"
    )
    return f"{decimal_sql} AS {name}"


LANDED_SALES_SQL = f"""
    WITH {_LANDING_CELLS_SQL}
    SELECT file_name, {_landing_id_sql("order_id")}, {_landing_id_sql("customer_id")}, {_landing_id_sql("product_id")},
           {strict_date(_landing_field_sql("order_date"))} AS order_date, {_landing_number_sql("quantity")},
           {_landing_field_sql("product_name")} AS product_name, upper({_landing_field_sql("category")}) AS category,
           {_landing_number_sql("price")}, {_landing_number_sql("total_amount")}
    FROM cells
    JOIN (SELECT file_name, name, min(position) AS position FROM headers GROUP BY ALL)
    USING (file_name, position)
    WHERE line_no > 1 GROUP BY file_name, line_no
"""


def landing_sales_implied_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated sales from all exports, deriving quantity from total amount and price."""
    lines = filter_csv_lines(read_table(spark, data_dir, "landing_lines"))
    return derive_sales_quantity(parse_sales(lines))


LANDING_SALES_IMPLIED_QUANTITY_SQL = f"""
    SELECT DISTINCT * EXCLUDE (file_name, quantity), CAST(year(order_date) AS INTEGER) AS year,
           CAST(month(order_date) AS INTEGER) AS month,
           CAST(total_amount AS DOUBLE) / CAST(nullif(price, 0) AS DOUBLE) AS quantity
    FROM ({LANDED_SALES_SQL}) WHERE order_date IS NOT NULL
"""
