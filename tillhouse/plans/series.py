"""Reports on numeric arrays: hourly weather readings and embedding vectors."""

from __future__ import annotations

import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.arrays import (
    slice_columns,
    elementwise,
    filter_valid_numbers,
    array_sum,
)
from tillhouse.jobs.weather import publish_weather
from tillhouse.operators.matrices import axis_totals, matrix_cells
from tillhouse.runtime import new_scratch_folder
from tillhouse.sources.dataset import read_table

WARM_ABOVE_CELSIUS = 18


def weather_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weather job with monitoring and return the published hourly readings."""
    output_dir = new_scratch_folder(spark, "weather")
    return publish_weather(
        spark, lambda: read_table(spark, data_dir, "weather_payloads"), output_dir
    )


WEATHER_HOURLY_LOAD_SQL = """
    SELECT * FROM (
        SELECT payload_id, CAST(generate_subscripts(hourly.time, 1) AS INTEGER) AS position,
               unnest(hourly.time) AS time, unnest(hourly.temperature_2m) AS temp_c,
               unnest(hourly.relative_humidity_2m) AS humidity_pct,
               unnest(hourly.wind_speed_10m) AS wind_kmh
        FROM weather_payloads
        WHERE len(hourly.time) = len(hourly.temperature_2m)
          AND len(hourly.time) = len(hourly.relative_humidity_2m)
          AND len(hourly.time) = len(hourly.wind_speed_10m)
    ) WHERE NOT isnan(temp_c)
"""


def weather_series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each payload's temperatures: count, first and max in Fahrenheit, and warm degree-hours."""
    payloads = read_table(spark, data_dir, "weather_payloads")
    readings = payloads.select(
        "payload_id", filter_valid_numbers("hourly.temperature_2m").alias("celsius")
    )
    warm_readings = F.filter("celsius", lambda reading: reading > WARM_ABOVE_CELSIUS)
    return readings.select(
        "payload_id",
        F.size("celsius").alias("reading_count"),
        _to_fahrenheit(F.get("celsius", 0)).alias("first_f"),
        _to_fahrenheit(F.array_max("celsius")).alias("max_f"),
        F.size(warm_readings).alias("warm_hours"),
        array_sum(
            F.transform(warm_readings, lambda reading: reading - WARM_ABOVE_CELSIUS)
        ).alias("degree_hours"),
    )


def _to_fahrenheit(celsius: Column) -> Column:
    return celsius * 9 / 5 + 32


WEATHER_SERIES_SUMMARY_SQL = """
    SELECT payload_id, CAST(len(r) AS INTEGER) AS reading_count, r[1] * 9 / 5 + 32 AS first_f,
           list_max(r) * 9 / 5 + 32 AS max_f, CAST(len([t FOR t IN r IF t > 18]) AS INTEGER) AS warm_hours,
           coalesce(list_sum([t - 18 FOR t IN r IF t > 18]), 0) AS degree_hours
    FROM (SELECT payload_id, coalesce([t FOR t IN hourly.temperature_2m IF NOT isnan(t)], []) AS r
          FROM weather_payloads)
"""


def hourly_list_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add and multiply temperature and wind speed element-wise, and compute hourly temperature deltas."""
    temperature = "hourly.temperature_2m"
    wind = "hourly.wind_speed_10m"
    next_temps = slice_columns(temperature, 1)
    zipped = F.arrays_zip(
        elementwise(temperature, wind, operator.add).alias("added"),
        elementwise(temperature, wind, operator.mul).alias("multiplied"),
        next_temps.alias("sliced"),
        elementwise(
            next_temps, slice_columns(temperature, stop=-1), operator.sub
        ).alias("temp_change"),
    )
    payloads = read_table(spark, data_dir, "weather_payloads")
    aligned = payloads.where(F.array_size(temperature) == F.array_size(wind))
    exploded = aligned.select(
        "payload_id", F.posexplode(zipped).alias("col_no", "cell")
    )
    return exploded.select("payload_id", "col_no", "cell.*")


HOURLY_LIST_ARITHMETIC_SQL = """
    SELECT payload_id, CAST(place - 1 AS INTEGER) AS col_no, a[place] + b[place] AS added,
           a[place] * b[place] AS multiplied, a[place + 1] AS sliced, sliced - a[place] AS temp_change
    FROM (SELECT payload_id, hourly.temperature_2m AS a, hourly.wind_speed_10m AS b,
                 generate_subscripts(hourly.temperature_2m, 1) AS place
          FROM weather_payloads)
    WHERE len(a) = len(b)
"""


def matrix_axis_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treat the embeddings as rows of one matrix and aggregate by row, by column and overall."""
    return axis_totals(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")


_CELLS_SQL = """(
    SELECT vec_id, embedding, generate_subscripts(embedding, 1) - 1 AS place,
           CAST(unnest(embedding) AS DOUBLE) AS x
    FROM embeddings
)"""

MATRIX_AXIS_TOTALS_SQL = f"""
    WITH cells AS (SELECT vec_id, place, CASE WHEN NOT isnan(x) THEN x END AS x FROM {_CELLS_SQL})
    SELECT 'row' AS axis, vec_id AS axis_index, count(x) AS cell_count, sum(x) AS total,
           min(x) AS minimum, max(x) AS maximum
    FROM embeddings LEFT JOIN cells USING (vec_id) GROUP BY vec_id
    UNION ALL SELECT 'column', place, count(x), sum(x), min(x), max(x) FROM cells GROUP BY place
    UNION ALL SELECT 'all', 0, count(x), sum(x), min(x), max(x) FROM cells
"""


def vector_arithmetic(spark: SparkSession, data_dir: str, width: int = 8) -> DataFrame:
    """Reshape each vector into a matrix and combine it with its first column, a scalar and a scaled identity."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    value = F.col("value")
    first_in_row = F.col("matrix_row")[0]
    on_diagonal = F.col("row_no") == F.col("col_no")
    return matrix_cells(vectors, "embedding", width).select(
        "vec_id",
        "row_no",
        "col_no",
        (value + first_in_row).alias("added"),
        (value * first_in_row).alias("multiplied"),
        (value + 10).alias("shifted"),
        F.when(on_diagonal, value + 5).otherwise(value).alias("plus_identity"),
    )


VECTOR_ARITHMETIC_SQL = f"""
    SELECT vec_id, CAST(place // 8 AS INTEGER) AS row_no, CAST(place % 8 AS INTEGER) AS col_no,
           x + embedding[8 * row_no + 1] AS added, x * embedding[8 * row_no + 1] AS multiplied,
           x + 10 AS shifted, CASE WHEN row_no = col_no THEN x + 5 ELSE x END AS plus_identity
    FROM {_CELLS_SQL} WHERE len(embedding) % 8 = 0
"""
