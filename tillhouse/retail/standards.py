"""Data quality rules and SLAs for the customer, order and payment tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.quality.rules import (
    ForeignKey,
    HasFormat,
    InRange,
    NoDuplicateRows,
    NotInFuture,
    NotNull,
    OneOf,
    RowCount,
    Rule,
    Unique,
)
from tillhouse.quality.service_levels import ServiceLevel
from tillhouse.quality.suite import TableRules
from tillhouse.sources.dataset import read_table

# Email format and allowed values for categorical columns.
EMAIL_PATTERN = r"[\w.-]+@[\w.-]+\.\w{2,}\z"
COUNTRIES = ("US", "UK", "CA", "AU", "DE", "FR", "JP", "IN")
ORDER_STATUSES = ("completed", "shipped", "pending", "cancelled")
PAYMENT_METHODS = ("credit_card", "debit_card", "paypal", "bank_transfer")

# Per table: max hours since the last load, min rule pass rate (%), max rows and max load seconds.
SERVICE_LEVELS = {
    "retail_customers": ServiceLevel(24, 90, 1_000_000, 300),
    "retail_orders": ServiceLevel(6, 95, 5_000_000, 600),
    "payment_txns": ServiceLevel(1, 98, 50_000_000, 120),
}


def customer_rules(today: date) -> list[Rule]:
    """Return the data quality rules for customers."""
    return [
        *map(NotNull, ("customer_id", "name", "email")),
        Unique("customer_id"),
        InRange("age", 0, 120),
        HasFormat("email", EMAIL_PATTERN),
        NotInFuture("signup_date", today),
        OneOf("country", COUNTRIES),
        RowCount(),
    ]


def order_rules(customers: DataFrame) -> list[Rule]:
    """Return the data quality rules for orders."""
    return [
        *map(NotNull, ("order_id", "product_id")),
        Unique("order_id"),
        InRange("price", 0.01, 50_000),
        InRange("quantity", 1, 9_999),
        OneOf("status", ORDER_STATUSES),
        ForeignKey("customer_id", customers),
    ]


def payment_rules(orders: DataFrame) -> list[Rule]:
    """Return the data quality rules for payment transactions."""
    return [
        *map(NotNull, ("txn_id", "payment")),
        Unique("txn_id"),
        NoDuplicateRows(),
        InRange("amount", 0.01, 100_000),
        OneOf("payment", PAYMENT_METHODS),
        ForeignKey("order_id", orders),
    ]


def load_tables_with_rules(
    spark: SparkSession, data_dir: str, today: date
) -> list[TableRules]:
    """Read the customer, order and payment tables from ``data_dir`` and pair each with its rules."""
    customers, orders, payments = (
        read_table(spark, data_dir, name)
        for name in ("retail_customers", "retail_orders", "payment_txns")
    )
    return [
        TableRules("retail_customers", customers, customer_rules(today)),
        TableRules("retail_orders", orders, order_rules(customers)),
        TableRules("payment_txns", payments, payment_rules(orders)),
    ]
