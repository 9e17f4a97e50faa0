"""A small test dataset of edge cases and malformed records.

All names, addresses, log lines and corrupted documents are synthetic.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.sources.dataset import SCHEMAS
from tillhouse.sources.literals import as_schema

NAN = float("nan")
NO_BREAK_SPACE = chr(0xA0)
WIDE_SPACE = chr(0x3000)
LINE_SEPARATOR = chr(0x2028)
DOUBLE_UNSAFE_INT = 2**53 + 1

TEXTS = [
    None,
    "",
    " ",
    "Ada",
    "ada",
    " Ada\t",
    f"{NO_BREAK_SPACE}Åsa{WIDE_SPACE}",
    'say "hi", twice',
    "two\nlines",
    "cr\rand\r\ncrlf",
    "back\\slash\\",
    "\\N",
    "null",
    "#hash",
    '"',
    "🌿 leaf",
    "ﾟhigh",
]
DATE_STRINGS = [
    None,
    "",
    "2020-02-29",
    "2023-02-29",
    "2026-01-01",
    "2026-01-02",
    "2026-1-3",
    " 2027-01-01",
]
CUSTOMER_IDS = [None, 1, 2, 3, 4, 5, -6, DOUBLE_UNSAFE_INT]
# File names that Spark's readers would skip, fail on or interpret as a partition.
EDGE_CASE_FILE_NAMES = ["_b.csv", ".c.csv", "_x/d.csv", "b_10:30.csv", "_day=1.csv"]
ORDER_HEADER = (
    "order_id,customer_id,customer_name,product,category,quantity,amount,updated_at"
)


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table in ``SCHEMAS`` as Parquet and return the directory. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(as_schema(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def to_numbered_lines(files: dict[str, list[str]]) -> list[tuple]:
    """Flatten files into (file name, line number, line) rows."""
    return [
        (name, *entry)
        for name, lines in files.items()
        for entry in enumerate(lines, start=1)
    ]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Return the edge-case rows for every table, keyed by table name."""
    return {
        "retail_orders": _build_orders(),
        "retail_customers": _build_customers(),
        "retail_products": _build_products(),
        "payment_txns": _build_payments(),
        "order_update_lines": to_numbered_lines(_build_order_files()),
        "landing_lines": to_numbered_lines(_build_sales_exports()),
        "log_lines": to_numbered_lines({"a/run.log": _log(), "b.log": _log()[:3]}),
        "order_documents": list(enumerate(_build_documents())),
        "api_responses": _build_api_responses(),
        "weather_payloads": _build_weather_payloads(),
        "job_metrics": _build_metrics(),
        "error_events": _build_errors(),
        "customer": [
            (key, None, None, None, None)
            for key in (-40, -1, *range(40), DOUBLE_UNSAFE_INT)
        ],
        "embeddings": [
            (index, vector, None) for index, vector in enumerate(_build_vectors())
        ],
    }


def _generate_random_rows(count: int, *column_values: list) -> list[tuple]:
    """Generate ``count`` random rows from each column's values, then append duplicates of the first 10%."""
    rng = random.Random(count)
    rows = [tuple(map(rng.choice, column_values)) for _ in range(count)]
    return rows + rows[: count // 10]


def _to_nullable_decimals(*amounts: str) -> list[Decimal | None]:
    return [None, *map(Decimal, amounts)]


def _build_orders() -> list[tuple]:
    order_dates = [
        date(2023, 12, 31) + timedelta(days)
        for days in (0, 1, 60, 61, 90, 366, 367, 430, 731, 732)
    ]
    timestamps = [
        None,
        "",
        "2024-03-10 02:30:00",
        "2025-12-31 23:00:01",
        "2026-01-01 01:30:00",
        "2024-02-30 10:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01T10:00:00",
        "2024-01-01 10:00:00\n",
        "29/02/2024T23:59",
        "31/04/2024 10:00:60",
        "0000-01-01 00:00",
    ]
    rows = _generate_random_rows(
        400,
        [None, DOUBLE_UNSAFE_INT, *range(600)],
        [*CUSTOMER_IDS, 1, 1, 1, 1, 20, 21, 99],
        [None, 1, 1, 2, 3, 4, 5, 20, 99],
        [None, None, *order_dates],
        timestamps,
        [None, -13, -1, 0, 1, 1, 2, 3, 12, 9999, 10_000, 2_000_000_000],
        _to_nullable_decimals(
            "-5.25",
            "0.00",
            "0.01",
            "0.25",
            "0.05",
            "100.00",
            "500.00",
            "50000.00",
            "9999999.99",
        ),
        [
            None,
            "",
            "completed",
            "Completed",
            "cancelled",
            "cancelled ",
            "pending",
            "on_hold",
            "a\nb",
        ],
        [None, "", "North", "north", "Côte", "South"],
    )
    rng = random.Random(1)
    arrival_dates = [
        (row[3] or order_dates[1]) + timedelta(rng.choice([0, 0, 40])) for row in rows
    ]
    file_names = [f"orders_{day:%Y%m%d}.csv" for day in arrival_dates]
    null_row = (None,) * 9 + ("orders_20240101.csv",)
    unpriced_row = (
        700,
        22,
        21,
        order_dates[2],
        None,
        None,
        None,
        None,
        "Empty",
        "orders_20240301.csv",
    )
    edge_case_file_rows = [
        (800 + n, 22, 20, date(2023, 12, 1 + n), None, 1, None, None, None, name)
        for n, name in enumerate(sorted(EDGE_CASE_FILE_NAMES))
    ]
    return (
        [(*row, name) for row, name in zip(rows, file_names)]
        + [null_row, unpriced_row] * 2
        + edge_case_file_rows
    )


def _build_customers() -> list[tuple]:
    emails = [
        None,
        "",
        " ",
        "a@b.example",
        "ÅSA@x.y.example ",
        "åsa@b.example",
        "a@@b.c",
        "no-at",
    ]
    attributes = (
        TEXTS,
        emails,
        [None, -1, 0, 120, 121],
        TEXTS,
        [None, "", "North"],
        [None, "US", "us", "CA", "UK", "DE"],
        [None, "", "Gold"],
        DATE_STRINGS,
    )
    unique_rows = [
        (key, *row)
        for key, row in zip(range(20, 170), _generate_random_rows(150, *attributes))
        if key != 99
    ]
    return (
        _generate_random_rows(20, CUSTOMER_IDS, *attributes)
        + unique_rows
        + [(None,) * 9]
    )


def _build_products() -> list[tuple]:
    categories = [None, "", " ", "Décor", "A/V & more", "50%=half", "7", "toys", "Toys"]
    rows = _generate_random_rows(
        20,
        [None, 1, 2, 3, 4, 5, 6, 7],
        TEXTS,
        categories,
        _to_nullable_decimals("0.00", "9.99"),
        [None, 1],
    )
    return [
        *rows,
        (20, "Lamp", "Toys", Decimal("3.50"), 4),
        (21, "Unpriced", None, None, None),
    ]


def _build_payments() -> list[tuple]:
    versions = [
        None,
        "",
        "2024-02-30 10:00",
        "2024-06-23 12:00",
        "2024-06-23 12:01",
        "2024-06-30 12:00",
        "2024-05-01 08:00:00",
        "2024-01-01 00:00",
    ]
    commit_times = [
        datetime(2024, 6, 30),
        datetime(2024, 7, 1),
        datetime(2025, 2, 1),
        datetime(2025, 8, 1),
    ]
    rows = _generate_random_rows(
        120,
        [DOUBLE_UNSAFE_INT, *range(50)],
        [None, 1000, 1001, *range(30)],
        CUSTOMER_IDS,
        TEXTS,
        [None, "", NO_BREAK_SPACE, "paypal", "PayPal"],
        [None, NAN, -1.0, 0.0, 0.01, 0.254, 100.0, 200.0, 200.01, 100_000.5],
        [None, "", "pending", "completed"],
        DATE_STRINGS,
        versions,
        commit_times,
    )
    incremental_rows = [
        (
            60 + index,
            1,
            1,
            "x",
            "paypal",
            1.0,
            "ok",
            None,
            f"{committed_at:%Y-%m-%d} 00:00",
            committed_at,
        )
        for index, committed_at in enumerate(commit_times)
    ]
    return rows + incremental_rows


def _build_order_files() -> dict[str, list[str]]:
    def to_csv(
        order_id: object,
        name: str,
        day: object,
        quantity: str = "1",
        amount: str = "2.5",
    ) -> str:
        updated_at = f"2025-01-0{day} 10:00:00" if isinstance(day, int) else day
        return f"{order_id},C1,{name},Lamp,,{quantity},{amount},{updated_at}"

    return {
        "B first.csv": [
            ORDER_HEADER,
            to_csv(1, "old", 1),
            to_csv(2, "no version", ""),
            to_csv(3, "tie a", 2),
            to_csv(3, "tie b", 2),
            to_csv(4, "unversioned", ""),
            to_csv(4, " versioned ", 1),
        ],
        "a+[1]{x}%20.csv": [
            ORDER_HEADER,
            to_csv(1, "newer", 3),
            to_csv(2, "blocked", 5),
            to_csv(3, "tie c", 2),
            to_csv(4, "ignored", ""),
            to_csv(-5, '"quoted"', 1, "", ""),
            to_csv(6, 'in"side', 1, "-0", "-0.01"),
        ],
        "c/é.csv": [
            ORDER_HEADER,
            to_csv(1, "in a bad file", 9),
            "",
            ORDER_HEADER,
            to_csv("", "no id", 1),
            to_csv(" 7", "x", "2025-02-30 10:00:00", "1.0", "1.234"),
            to_csv(8, '"a, ""b"""', 1),
            to_csv(9, '"open', 1),
            to_csv(10, '""', 1, '"3"'),
            to_csv(11, "x", 1, " +4 "),
            ",,,,,,,",
            to_csv("1" * 19, "x", 1, "0", "123456789"),
            to_csv(12, "x", 1) + "\r",
        ],
        "d.csv": [ORDER_HEADER],
        "d.csv.from-line-7": ["no part of d.csv"],
        **{
            name: [ORDER_HEADER, to_csv(20 + n, "oddly named", 1)]
            for n, name in enumerate(EDGE_CASE_FILE_NAMES)
        },
        "e.CSV": [ORDER_HEADER, to_csv(1, "wrong ending", 9)],
        "f.csv.tmp": [ORDER_HEADER, to_csv(1, "wrong ending", 9)],
        "g.csv": [
            "",
            to_csv(1, "stale", 2),
            to_csv(DOUBLE_UNSAFE_INT, "after a blank header", 1),
        ],
    }


def _build_sales_exports() -> dict[str, list[str]]:
    header = "order_id,customer_id,product_id,order_date,quantity,product_name,category,price,total_amount"
    sale = "1,2,3,2024-02-29,1,Lamp,Toys,0.125,0.125"
    return {
        "x/1.csv": [
            header,
            sale,
            sale,
            "1,2,3,2024-02-29,1.0, lamp ,TOYS,0.1250,0.125,surplus",
            "",
            "1,2",
            '2,x,9223372036854775808,2024-01-01,3,"A ""27"", wide",,0.125,0',
            '3,2,3,2024-01-01,1,"open',
            '4,2,3,2024-01-01,1,"a"b,c,1,1',
            "5,2,3,2023-02-29,1,a,b,1,1",
            "6,2.0,,2024-01-01,1,a,b,0,1",
            f"7,2,3,{NO_BREAK_SPACE}2024-12-31 ,-1,é,b,0.135,1e3",
            "8,2,3,2024-01-01,-1,a,b,0.135,1",
            "9,2,3,2024-01-01,9999999999.9999,a,b,9999999999.9999,1.00001",
        ],
        "x/y/2.csv": [
            ' PRICE ,"Order  Date",price,Total\tAmount,QUANTITY,Sales-Channel,Discount(pct),',
            "2.50,2024-05-05,9,5,2,web,1.5,",
            "1,2024-05-06,1234567890123456789,1,1,2024-01-01,,",
        ],
        "3.csv": [header, sale],
        "4.csv": [header],
        **dict.fromkeys(EDGE_CASE_FILE_NAMES, [header, sale]),
        "5.csv": ['order_id,"broken', sale],
        "6.csv.bak": [header, sale.replace("1,", "77,", 1)],
    }


def _log() -> list[str]:
    timestamp = "2025-12-01 03:15:05,638"
    return [
        f"{timestamp} - INFO - rows=007 Upper_case=1 a=b=2 x=1y=2",
        f"\t{timestamp} - ERROR -  padded {LINE_SEPARATOR} inside {NO_BREAK_SPACE}",
        f"{timestamp} - WARNING - {timestamp} - CRITICAL - nested",
        f"2025-12-01{NO_BREAK_SPACE}03:15:05,001 - INFO - other space",
        "2025-02-30 25:00:00,000 - INFO - impossible",
        f"{timestamp} - INFO - ",
        f"{timestamp} - info - lower",
        f"{timestamp} - TRACE - unknown n=1",
        f"app {timestamp} - INFO - prefixed k=3",
        "2025-12-01 03:15:05 - INFO - short",
        "",
        "  at line=12",
        "a" * 20_000 + " end=1",
    ]


def _build_documents() -> list[str]:
    def build_items(*names: object) -> list[dict]:
        return [{"product_name": name, "quantity": 1, "price": 1.005} for name in names]

    valid = [
        {
            "order_id": DOUBLE_UNSAFE_INT,
            "customer": {"id": "12", "name": 'É "q"\n🌿', "email": None},
            "order_date": "2024-02-29",
            "items": build_items("b", "a", "Box", "b", "c", "b"),
            "total_amount": "-2.675",
            "payment_method": " Card",
        },
        {
            "Order_ID": 1,
            "customer": "nobody",
            "order_date": "2023-02-29",
            "items": build_items("Card"),
        },
        {
            "order_id": 1.5,
            "total_amount": 123456789.0,
            "items": [None, 7, {}, *build_items(5, None, "")],
        },
        {
            "order_id": True,
            "items": [{"quantity": "2", "price": "on request"}, {"quantity": 2**31}],
        },
        {"order_id": 2.0, "items": {"product_name": "not a list"}},
        {"items": []},
        {"items": None},
        {},
    ]
    malformed = [
        '{"order_id": 1,}',
        '{"order_id": 1},',
        '{"a": 1} {"a": 2}',
        '{"a": 1}]',
        '{"a": NaN}',
    ]
    other_invalid = [
        "{'a': 1}",
        '{"items": [1,]}',
        '{"order_id": 1',
        "",
        "null",
        "[{}]",
        '"{}"',
        '{"a": 01}',
    ]
    return (
        [json.dumps(body, indent=index % 2 or None) for index, body in enumerate(valid)]
        + malformed
        + other_invalid
    )


def _build_api_responses() -> list[tuple]:
    def build_posts(first_id: int, count: int) -> str:
        ids = range(first_id, first_id + count)
        return json.dumps(
            [
                {"id": post_id, "userId": str(post_id), "title": f"t\n{post_id}"}
                for post_id in ids
            ]
        )

    users = json.dumps(
        [
            {
                "id": 1,
                "name": "Ada",
                "email": "",
                "address": {"city": "É"},
                "company": {"name": "Co"},
            },
            {"id": "x", "Name": "other case", "address": None, "company": "flat"},
            None,
        ]
    )
    paginated_responses = [
        (1, "/posts", page, 1, 200, build_posts(page * 9, 10)) for page in range(1, 21)
    ]
    return paginated_responses + [
        (2, "/posts", 1, 1, 500, "[]"),
        (2, "/posts", 1, 2, 200, "[{"),
        (2, "/posts", 1, 3, 200, build_posts(1, 11)),
        (2, "/posts", 2, 1, 200, '[null, {"title": "no id"}]'),
        (2, "/posts", 2, 2, 200, build_posts(50, 10)),
        (2, "/posts", 3, 1, 200, build_posts(70, 10)),
        (3, "/posts", 1, 1, None, None),
        (3, "/posts", 1, 4, 200, build_posts(1, 3)),
        (3, "/posts", 1, 0, 200, "[1]"),
        (4, "/posts", 0, 1, 200, build_posts(1, 10)),
        (4, "/posts", 2, 1, 200, build_posts(1, 10)),
        (5, "/posts", 1, 1, 200, build_posts(1, 10)),
        (5, "/posts", 2, 1, 200, " [ ] "),
        (1, "/comments", 18, 2, 200, users),
        (2, "/comments", 70, 1, 200, users),
        (2, "/comments", 1, 1, 200, '{"error": "slow down"}'),
        (5, "/comments", 1, 1, 200, users + ","),
        (1, "/users", 0, 1, 200, users),
        (1, "/users", 7, 3, 200, users),
        (6, "/users", 0, 1, 404, users),
    ]


def _build_weather_payloads() -> list[tuple]:
    def build_hourly(*series: list | None) -> dict:
        return dict(
            zip(
                ["time", "temperature_2m", "relative_humidity_2m", "wind_speed_10m"],
                series,
            )
        )

    payloads = [
        build_hourly(
            ["t0", None, "", "t3", "t4"],
            [None, 18.0, 18.5, NAN, -3.0],
            [1, None, 3, 4, 5],
            [NAN] * 5,
        ),
        build_hourly(["t0"], [20.0, 30.0], [1], [1.0]),
        build_hourly(["t0"], [20.0], None, [1.0]),
        build_hourly(["t0"], [None], [1], [None]),
        build_hourly([], [], [], []),
        build_hourly(None, None, None, None),
        None,
    ]
    return [
        (index, datetime(2025, 1, 1), 0.0, None, payload)
        for index, payload in enumerate(payloads)
    ]


def _build_metrics() -> list[tuple]:
    names = [
        "load_success",
        "load_duration",
        "load_failure",
        "load_failure",
        "a_b_failure",
        "_failure",
        "x_failure_success",
        "x_Failure",
        "x_failure ",
        "RunSuccess",
        "RunFailure",
        "RowsLoaded",
        "other",
    ]
    timestamps = [
        datetime(2025, 12, 31, 18) + timedelta(seconds=s)
        for s in (0, -0.001, -300, -86_400)
    ]
    jobs = ["retail_orders", "retail_customers", "", "j"]
    return _generate_random_rows(
        300,
        jobs,
        names,
        [0.0, 0.5, 1.0, -1.0, 600.0],
        [None, "Count"],
        timestamps,
        timestamps,
    )


def _build_errors() -> list[tuple]:
    extras = [
        None,
        "",
        "{}",
        "[1]",
        '{"a": 1,}',
        '{"host": "h", "Host": "H", "source": "s", "retries": 3}',
        '{"retries": null, "ok": false, "ratio": 1.5, "deep": {"a": 1}, "a.b": "\\u00e9\\n", "": -7}',
    ]
    messages = [*TEXTS, "ends\n", "\n\n", f"a{LINE_SEPARATOR}b\x0cc\r"]
    timestamps = [
        datetime(2025, 3, 9, 2, 30, microsecond=micros) for micros in (0, 120, 500_000)
    ]
    sources = ["job", "a/b=c", "", "007", "é"]
    events = _generate_random_rows(
        60, timestamps, [None, "", "warn ", "Error"], sources, ["T"], messages, extras
    )
    events_with_ids = [(f"id-{index}", *event) for index, event in enumerate(events)]
    return events_with_ids + events_with_ids[::3]


def _build_vectors() -> list[list | None]:
    values = [index / 3 for index in range(80)]
    return [
        None,
        [],
        [None],
        [NAN, 1.5],
        values,
        [None, *values[:14], NAN],
        [NAN, *values[:7]],
        [*values, None],
    ]
