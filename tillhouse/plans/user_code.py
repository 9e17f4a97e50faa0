"""Reports built on user-defined Python functions like those a caller would supply."""

from __future__ import annotations

import io
import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.text import WHITE_SPACE
from tillhouse.operators.user_code import Reducer, expand_rows, reduce_groups
from tillhouse.plans.sql_parts import strip_whitespace
from tillhouse.runtime import register_pickle_by_value
from tillhouse.sources.dataset import read_table

register_pickle_by_value(__name__)


def user_reduce_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's total quantity and pack size (the GCD of its order quantities)."""
    reducers = {
        "total_quantity": Reducer(sum, "bigint", merge=sum),
        "pack_size": Reducer(
            _greatest_common_divisor, "bigint", merge=_greatest_common_divisor
        ),
    }
    return reduce_groups(
        read_table(spark, data_dir, "retail_orders"),
        ["product_id"],
        "quantity",
        reducers,
    )


def _greatest_common_divisor(numbers: list[int]) -> int:
    return math.gcd(*numbers)


USER_REDUCE_PER_PRODUCT_SQL = """
    SELECT product_id, count(quantity) AS value_count, CAST(sum(quantity) AS BIGINT) AS total_quantity,
           list_reduce(list(abs(CAST(quantity AS BIGINT))) FILTER (quantity IS NOT NULL),
                       lambda a, b: gcd(a, b)) AS pack_size
    FROM retail_orders GROUP BY product_id
"""


def user_generator_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each distinct error message into one row per line, stripping surrounding whitespace."""
    errors = read_table(spark, data_dir, "error_events").select(
        "message_id", "source", "error_message"
    )
    lines = expand_rows(
        errors.distinct(),
        "error_message",
        _iter_stripped_lines,
        "string",
        "line_no",
        "line",
    )
    return lines.select("message_id", "line_no", "source", "line")


def _iter_stripped_lines(text: str | None) -> Iterator[str]:
    for line in io.StringIO(text, newline=None):
        yield line.strip(WHITE_SPACE)


USER_GENERATOR_LINES_SQL = rf"""
    SELECT message_id, CAST(generate_subscripts(lines, 1) AS INTEGER) AS line_no, source,
           {strip_whitespace("unnest(lines)")} AS line
    FROM (SELECT DISTINCT message_id, source, regexp_split_to_array(
              regexp_replace(error_message, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS lines
          FROM error_events WHERE error_message <> '')
"""
