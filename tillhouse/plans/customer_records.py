"""Customer table reports: pagination, deduplication, null handling and text normalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import substring_after_last, index_of, occurrences, strip
from tillhouse.operators.cleaning import drop_missing, with_missing_count
from tillhouse.operators.ordering import ascending, page
from tillhouse.operators.sets import deduplicate_by_key
from tillhouse.plans.sql_parts import strip_whitespace
from tillhouse.sources.dataset import read_table

# Fill values for nulls, by column.
DEFAULTS = {"age": 0, "city": "No City", "region": "NA"}


def customer_directory_page(
    spark: SparkSession, data_dir: str, offset: int = 100, limit: int = 50
) -> DataFrame:
    """Return one page of customers, sorted case-insensitively by name."""
    customers = read_table(spark, data_dir, "retail_customers").select(
        "customer_id", "name", "city"
    )
    order_by = ascending(
        F.lower("name"), F.length("city"), "name", "city", "customer_id"
    )
    return page(customers, order_by, offset, limit)


CUSTOMER_DIRECTORY_PAGE_SQL = """
    SELECT row_number() OVER (ORDER BY lower(name), length(city), name, city, customer_id) AS position,
           customer_id, name, city
    FROM retail_customers ORDER BY position LIMIT 50 OFFSET 100
"""


def customer_dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate customers by ID, keeping one full row and the original row count for each."""
    return deduplicate_by_key(
        read_table(spark, data_dir, "retail_customers"), ["customer_id"]
    )


CUSTOMER_DEDUP_BY_KEY_SQL = """
    SELECT customer_id, count(*) OVER (PARTITION BY customer_id) AS copies, * EXCLUDE (customer_id)
    FROM retail_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY name DESC, email DESC, age DESC,
        city DESC, region DESC, country DESC, tier DESC, signup_date DESC) = 1
"""


def customer_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop customers missing an ID or email, flag incomplete rows, then fill in default values."""
    customers = read_table(spark, data_dir, "retail_customers")
    valid_customers = with_missing_count(
        drop_missing(customers, "any", ["customer_id", "email"])
    )
    return valid_customers.fillna(DEFAULTS).select(
        "customer_id",
        F.coalesce("name", "email").alias("display_name"),
        "email",
        *DEFAULTS,
        "null_count",
        (F.col("null_count") == 0).alias("is_complete"),
    )


CUSTOMER_MISSING_VALUES_SQL = """
    SELECT customer_id, coalesce(name, email) AS display_name, email, coalesce(age, 0) AS age,
           coalesce(city, 'No City') AS city, coalesce(region, 'NA') AS region,
           CAST(nulls AS INTEGER) AS null_count, nulls = 0 AS is_complete
    FROM (SELECT *, 7 - list_count([name, age::VARCHAR, city, region, country, tier, signup_date])
                        AS nulls
          FROM retail_customers WHERE customer_id IS NOT NULL AND email IS NOT NULL)
"""


def customer_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each customer's name and email address and derive fields from them."""
    cleaned_df = read_table(spark, data_dir, "retail_customers").withColumns(
        {"clean_name": strip("name"), "clean_email": F.lower(strip("email"))}
    )
    name = F.col("clean_name")
    email = F.col("clean_email")
    return cleaned_df.select(
        "customer_id",
        name,
        F.concat(
            F.lit("Cust_"), F.col("customer_id").cast("string"), F.lit(" "), name
        ).alias("label"),
        F.upper(name).alias("name_upper"),
        F.length(name).alias("name_length"),
        name.substr(1, 3).alias("name_start"),
        F.replace(name, F.lit(" "), F.lit("_")).alias("name_slug"),
        email,
        index_of(email, "@").alias("at_index"),
        occurrences(email, ".").alias("dot_count"),
        substring_after_last(email, "@").alias("email_domain"),
    )


CUSTOMER_TEXT_FIELDS_SQL = f"""
    SELECT customer_id, n AS clean_name, 'Cust_' || customer_id || ' ' || n AS label,
           upper(n) AS name_upper, CAST(length(n) AS INTEGER) AS name_length, n[1:3] AS name_start,
           replace(n, ' ', '_') AS name_slug, e AS clean_email,
           CAST(strpos(e, '@') - 1 AS INTEGER) AS at_index,
           CAST(len(string_split(e, '.')) - 1 AS INTEGER) AS dot_count,
           CASE WHEN contains(e, '@') THEN string_split(e, '@')[-1] END AS email_domain
    FROM (SELECT customer_id, {strip_whitespace("name")} AS n, lower({strip_whitespace("email")}) AS e
          FROM retail_customers)
"""
