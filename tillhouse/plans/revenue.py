"""Revenue reports by product, geography and date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_name
from tillhouse.functions.numbers import (
    MONEY_TYPE,
    line_amount,
    money_sum,
    unrounded_mean,
)
from tillhouse.jobs.regional_leaders import report_regional_leaders
from tillhouse.operators.joins import spread_join
from tillhouse.operators.sets import union_with_source
from tillhouse.plans.sql_parts import ORDERS_SQL, PRODUCT_DIMENSION_SQL, SALES_FACT_SQL
from tillhouse.retail import star
from tillhouse.runtime import new_scratch_folder
from tillhouse.sources.dataset import read_table
from tillhouse.sources.literals import literal_table

# Country-to-continent lookup for the countries that the business reports on.
CONTINENTS = {
    "US": "North America",
    "CA": "North America",
    "IN": "Asia",
    "UK": "Europe",
    "AU": "Oceania",
}


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five product names by revenue at list price."""
    products = read_table(spark, data_dir, "retail_products")
    units = star.sum_units_by_product(read_table(spark, data_dir, "retail_orders"))
    revenue = star.compute_revenue_by_product(units, products)
    return star.get_top_product_names(revenue, star.build_product_dimension(products))


TOP_PRODUCTS_SQL = f"""
    SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_name) AS INTEGER) AS position, *
    FROM (SELECT product_name, sum(total_amount) AS revenue
          FROM {SALES_FACT_SQL} JOIN {PRODUCT_DIMENSION_SQL} USING (product_id) GROUP BY ALL)
    ORDER BY position LIMIT 5
"""


def revenue_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue at list price overall and by product name, category and customer region."""
    orders = read_table(spark, data_dir, "retail_orders")
    products = read_table(spark, data_dir, "retail_products")
    product_dim = star.build_product_dimension(products)
    customer_dim = star.build_customer_dimension(
        read_table(spark, data_dir, "retail_customers")
    )

    per_product = star.compute_revenue_by_product(
        star.sum_units_by_product(orders), products
    )
    order_lines = orders.select("customer_id", "product_id", "quantity")
    per_customer = (
        spread_join(
            order_lines,
            star.compute_unit_revenue(products),
            "product_id",
            right_is_unique=True,
        )
        .groupBy("customer_id")
        .agg(money_sum(line_amount("quantity", "worth")).alias("revenue"))
    )
    reports = {
        "total": per_product.agg(F.lit(None).cast("string"), money_sum("revenue")),
        "product": star.roll_up_revenue(
            per_product, product_dim, "product_id", "product_name"
        ),
        "category": star.roll_up_revenue(
            per_product, product_dim, "product_id", "category"
        ),
        "region": star.roll_up_revenue(
            per_customer, customer_dim, "customer_id", "region"
        ),
    }
    labelled = {
        name: report.toDF("label", "revenue") for name, report in reports.items()
    }
    return union_with_source(labelled, "dimension")


REVENUE_BY_DIMENSION_SQL = f"""
    WITH fact AS {SALES_FACT_SQL}, items AS {PRODUCT_DIMENSION_SQL}
    SELECT 'total' AS dimension, CAST(NULL AS VARCHAR) AS label, sum(total_amount) AS revenue FROM fact
    UNION ALL
    SELECT 'product', product_name, sum(total_amount) FROM fact JOIN items USING (product_id) GROUP BY 2
    UNION ALL
    SELECT 'category', category, sum(total_amount) FROM fact JOIN items USING (product_id) GROUP BY 2
    UNION ALL
    SELECT 'region', c.region, sum(total_amount)
    FROM fact JOIN (SELECT DISTINCT customer_id, name, region FROM retail_customers) c
    USING (customer_id) GROUP BY 2
"""


def revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue at the prices charged and the row count for each order date."""
    return (
        read_table(spark, data_dir, "retail_orders")
        .groupBy("order_date")
        .agg(
            money_sum(line_amount()).alias("revenue"), F.count("*").alias("order_rows")
        )
    )


REVENUE_DAILY_SQL = f"""
    SELECT order_date, sum(amount) AS revenue, count(*) AS order_rows FROM {ORDERS_SQL} GROUP BY ALL
"""


def revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue with the total for the same month across all years."""
    monthly_revenue = (
        read_table(spark, data_dir, "retail_orders")
        .groupBy(F.trunc("order_date", "month").alias("month_start"))
        .agg(money_sum(line_amount()).alias("revenue"))
    )
    month_of_year_window = Window.partitionBy(F.month("month_start"))
    return monthly_revenue.select(
        "month_start",
        F.month("month_start").alias("month_number"),
        month_name("month_start").alias("month_name"),
        "revenue",
        F.sum("revenue")
        .over(month_of_year_window)
        .cast(MONEY_TYPE)
        .alias("all_years_revenue"),
    )


REVENUE_MONTHLY_SQL = f"""
    SELECT month_start, CAST(month(month_start) AS INTEGER) AS month_number,
           monthname(month_start) AS month_name, revenue,
           sum(revenue) OVER (PARTITION BY month(month_start)) AS all_years_revenue
    FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, sum(amount) AS revenue
          FROM {ORDERS_SQL} GROUP BY ALL)
"""


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the first order date to the last, flagging dates with orders."""
    order_dates = (
        read_table(spark, data_dir, "retail_orders")
        .select("order_date")
        .dropna()
        .distinct()
    )
    bounds = order_dates.agg(
        F.min("order_date").alias("first"), F.max("order_date").alias("last")
    )
    calendar = star.build_calendar_from_bounds(bounds, F.col("first"), F.col("last"))
    joined = calendar.join(
        order_dates, F.col("calendar_date") == F.col("order_date"), "left"
    )
    return joined.select(*calendar.columns, F.isnotnull("order_date").alias("observed"))


CALENDAR_DIMENSION_SQL = """
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, d AS calendar_date,
           CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
           monthname(d) AS month_name, CAST(day(d) AS INTEGER) AS day,
           CAST(quarter(d) AS INTEGER) AS quarter,
           EXISTS (FROM retail_orders WHERE order_date = d) AS observed
    FROM (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))
                 AS DATE) AS d
          FROM retail_orders)
"""


def completed_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics for all orders and for completed orders."""
    is_completed = F.col("status") == "completed"
    completed_amount = F.when(is_completed, line_amount())
    return read_table(spark, data_dir, "retail_orders").agg(
        F.count("*").alias("row_count"),
        F.count("order_id").alias("order_id_count"),
        F.sum("quantity").alias("quantity_sum"),
        unrounded_mean("quantity").alias("quantity_avg"),
        F.min("quantity").alias("quantity_min"),
        F.max("quantity").alias("quantity_max"),
        money_sum(line_amount()).alias("revenue"),
        money_sum(completed_amount).alias("completed_revenue"),
        unrounded_mean(completed_amount).alias("completed_avg"),
        F.count_if(is_completed & F.isnotnull("order_id")).alias("completed_orders"),
    )


COMPLETED_ORDER_TOTALS_SQL = f"""
    SELECT count(*) AS row_count, count(order_id) AS order_id_count,
           CAST(sum(quantity) AS BIGINT) AS quantity_sum, avg(quantity) AS quantity_avg,
           min(quantity) AS quantity_min, max(quantity) AS quantity_max, sum(amount) AS revenue,
           sum(amount) FILTER (status = 'completed') AS completed_revenue,
           CAST(completed_revenue AS DOUBLE) / count(amount) FILTER (status = 'completed')
               AS completed_avg,
           count(order_id) FILTER (status = 'completed') AS completed_orders
    FROM {ORDERS_SQL}
"""


def continent_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order rows and revenue by customer country and add each country's continent."""
    per_customer = (
        read_table(spark, data_dir, "retail_orders")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_rows"), money_sum(line_amount()).alias("revenue")
        )
    )
    customer_countries = (
        read_table(spark, data_dir, "retail_customers")
        .select("customer_id", "country")
        .distinct()
    )
    per_country = (
        spread_join(
            customer_countries, per_customer, "customer_id", right_is_unique=True
        )
        .groupBy("country")
        .agg(
            F.sum("order_rows").alias("order_rows"),
            money_sum("revenue").alias("revenue"),
        )
    )
    continents = literal_table(
        spark, CONTINENTS.items(), "country string, continent string"
    )
    with_continent = per_country.join(F.broadcast(continents), "country", "left")
    return with_continent.select("country", "continent", "order_rows", "revenue")


CONTINENT_REVENUE_SQL = f"""
    SELECT country, continent, count(*) AS order_rows, sum(amount) AS revenue
    FROM {ORDERS_SQL}
    JOIN (SELECT DISTINCT customer_id, country FROM retail_customers) USING (customer_id)
    LEFT JOIN (VALUES ('US', 'North America'), ('CA', 'North America'), ('IN', 'Asia'),
                      ('UK', 'Europe'), ('AU', 'Oceania')) places (country, continent) USING (country)
    GROUP BY ALL
"""


def regional_sales_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by revenue and return the top three customers in each."""
    reports = report_regional_leaders(
        read_table(spark, data_dir, "retail_orders"),
        read_table(spark, data_dir, "retail_customers"),
        new_scratch_folder(spark, "regional-leaders"),
    )
    return reports["leaders"]


REGIONAL_SALES_LEADERS_SQL = f"""
    WITH regions AS (
        SELECT region, sum(amount) AS region_revenue,
               row_number() OVER (ORDER BY sum(amount) DESC, region) AS place
        FROM {ORDERS_SQL} GROUP BY region
    ), buyers AS (
        SELECT region, customer_id, sum(amount) AS total_amount,
               row_number() OVER (PARTITION BY region ORDER BY sum(amount) DESC, customer_id) AS place
        FROM {ORDERS_SQL} WHERE customer_id IS NOT NULL GROUP BY region, customer_id
    )
    SELECT b.region, CAST(b.place AS INTEGER) AS customer_position, customer_id,
           (SELECT min(name) FROM retail_customers c WHERE c.customer_id = b.customer_id)
               AS customer_name,
           total_amount, region_revenue, CAST(r.place AS INTEGER) AS region_position
    FROM buyers b JOIN regions r ON b.region IS NOT DISTINCT FROM r.region WHERE b.place <= 3
"""
