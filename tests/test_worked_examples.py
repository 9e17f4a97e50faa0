"""Boundary-value tests for reports, using small inputs and hand-calculated expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.awkward_data import write_tables
from tests.support import assert_rows
from tillhouse.plans import customers, orders, revenue, series
from tillhouse.sources.dataset import SCHEMAS
from tillhouse.sources.literals import as_schema


@pytest.fixture
def data(spark, tmp_path):
    """Build a data directory from tables given as column names followed by rows. Omitted columns are null."""

    def write_dataset(**tables):
        rows_by_table = {
            name: [
                tuple(
                    map(
                        dict(zip(columns.split(), row)).get,
                        as_schema(SCHEMAS[name]).names,
                    )
                )
                for row in rows
            ]
            for name, (columns, *rows) in tables.items()
        }
        return spark, write_tables(tmp_path, rows_by_table)

    return write_dataset


def to_money_decimals(*amounts):
    return [
        None if amount is None else Decimal(amount).quantize(Decimal("0.01"))
        for amount in amounts
    ]


def test_top_products(data):
    names = [
        "Lamp",
        "Lamp",
        "Lamp",
        "lamp",
        "Desk",
        None,
        "Unpriced",
        "Vague",
        "Unsold",
    ]
    product_rows = zip(
        [1, 1, 2, 3, 4, 5, 6, 7, 8],
        names,
        to_money_decimals(10, 10, 1, 7, 7, 7, None, 3, 99),
    )
    order_rows = [
        (1, 2),
        (2, 5),
        (3, 1),
        (4, 1),
        (5, 1),
        (6, 1),
        (7, None),
        (9, 50),
        (None, 50),
    ]
    report_args = data(
        retail_products=["product_id product_name price", *product_rows],
        retail_orders=["product_id quantity", *order_rows],
    )
    # The duplicate product row doubles product 1's revenue of 20 but is deduplicated in the dimension.
    expected = zip(
        range(1, 6),
        ["Lamp", "Desk", "lamp", None, "Unpriced"],
        to_money_decimals(45, 7, 7, 7, None),
    )
    assert_rows(revenue.top_products(*report_args), expected)


def test_customer_tiers(data):
    order_rows = zip(
        [1, 2, 2, 3, 4, 4, 5, None],
        to_money_decimals("299.99", 150, 150, 500, 600, "-99.99", None, 900),
    )
    customer_rows = [
        (customer_id, "Ann") for customer_id in (1, 2, 2, 3, 4, 5, 6, None)
    ]
    report_args = data(
        retail_orders=["customer_id price", *order_rows],
        retail_customers=["customer_id name", *customer_rows],
    )
    tiers = ["STANDARD", "GOLD", "GOLD", "PREMIUM", "STANDARD"]
    high_value_flags = [False, False, True, True, False]
    expected = zip(
        range(1, 6),
        ["Ann"] * 5,
        to_money_decimals("299.99", 300, 500, "500.01", None),
        tiers,
        high_value_flags,
    )
    assert_rows(customers.customer_tiers(*report_args), expected)


@pytest.mark.parametrize(
    ("buyers", "expected"),
    [
        (
            [],
            [(1, False, True, True), (2, False, True, True), (None, False, True, True)],
        ),
        (
            [1, 1],
            [
                (1, True, False, False),
                (2, False, True, True),
                (None, False, None, None),
            ],
        ),
        (
            [1, None],
            [
                (1, True, False, False),
                (2, False, None, True),
                (None, False, None, None),
            ],
        ),
        (
            [None],
            [(1, False, None, True), (2, False, None, True), (None, False, None, True)],
        ),
    ],
)
def test_customer_order_presence(data, buyers, expected):
    report_args = data(
        retail_orders=["customer_id", *zip(buyers)],
        retail_customers=["customer_id", (1,), (2,), (None,)],
    )
    assert_rows(customers.customer_order_presence(*report_args).drop("name"), expected)


def test_order_pricing_bands(data):
    order_rows = zip(
        range(6),
        [2, 1, 25, 1, -1, None],
        to_money_decimals(5000, "10000.01", 2000, "50000.01", "0.25", 1),
    )
    result_df = orders.order_pricing_bands(
        *data(retail_orders=["order_id quantity price", *order_rows])
    )
    expected = {
        "order_id": range(6),
        "order_amount": to_money_decimals(
            10_000, "10000.01", 50_000, "50000.01", "-0.25", None
        ),
        "discounted_amount": to_money_decimals(
            9000, "9000.01", 45_000, "45000.01", "-0.22", None
        ),
        "tax": to_money_decimals(1800, 1800, 9000, 9000, "-0.04", None),
        "order_type": ["Basic", "Standard", "Standard", "Premium", "Basic", "Basic"],
        "absolute_amount": to_money_decimals(
            10_000, "10000.01", 50_000, "50000.01", "0.25", None
        ),
        "whole_amount": [10_000, 10_000, 50_000, 50_000, -1, None],
        "payable": to_money_decimals(10_000, "10000.01", 50_000, "50000.01", 0, None),
        "dozens": [0, 0, 2, 0, -1, None],
        "loose": [2, 1, 1, 1, 11, None],
        "quantity_squared": [4, 1, 625, 1, 1, None],
    }
    assert result_df.columns == list(expected)
    assert_rows(result_df, zip(*expected.values()))


def test_order_times_from_parts(data):
    expected = [
        (
            "10/03/2024T02:30",
            date(2024, 3, 10),
            "02:30:00",
            datetime(2024, 3, 10, 2, 30),
            "2024_03_10_02_30_00",
        ),
        ("2024-02-30 10:00:00", None, "10:00:00", None, None),
        ("2024-02-29 23:59:60", date(2024, 2, 29), None, None, None),
        (" 2024-02-29 10:00", None, None, None, None),
    ]
    result_df = orders.order_times_from_parts(
        *data(retail_orders=["order_timestamp", *(row[:1] for row in expected)])
    )
    assert_rows(result_df.drop("order_id", "day_stamp"), expected)


def test_hourly_list_arithmetic(data):
    array_pairs = [
        ([1.0, 4.0, None], [2.0, None, 3.0]),
        ([1.0], [1.0, 2.0]),
        ([], []),
        (None, None),
    ]
    payloads = [
        (n, {"temperature_2m": a, "wind_speed_10m": b})
        for n, (a, b) in enumerate(array_pairs)
    ]
    result_df = series.hourly_list_arithmetic(
        *data(weather_payloads=["payload_id hourly", *payloads])
    )
    assert_rows(
        result_df,
        [(0, 0, 3.0, 2.0, 4.0, 3.0), (0, 1, *[None] * 4), (0, 2, *[None] * 4)],
    )
