"""Small input tables for tests. All names, ids and malformed lines are synthetic."""

import random
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillsight.schemas import TABLES

NOON = datetime(2025, 1, 15, 12, tzinfo=UTC)

EDGE_CASE_TEXTS = (
    "",
    " padded ",
    "NULL",
    "a, b",
    'say "hi"',
    '"',
    "back\\slash\\",
    "two\nlines",
    "dos\r\nlines",
    "lone\rreturn",
    "#hash",
    "Café",
    "Café",
    "\U0001f6d2",
    "x" * 1500,
)


def make_payment(
    number: int,
    customer="C1",
    amount: float | None = 10.0,
    day=date(2024, 1, 1),
    **overrides,
) -> dict:
    """Build a completed payment record; keyword arguments override any column."""
    calendar = (
        {"year": day.year, "month": day.month, "day_of_week": f"{day:%A}"}
        if day
        else {}
    )
    return {
        "transaction_id": f"T{number}",
        "customer_id": customer,
        "product_id": "P1",
        "transaction_date": day,
        "quantity": 1,
        "payment_method": "Credit Card",
        "status": "Completed",
        "unit_price": 10.0,
        "category": "Books",
        "merchant": "Alpha",
        "total_amount": amount,
        "anomaly_injected": 0,
        **calendar,
        **overrides,
    }


def make_purchase(number: int, customer="C1", minutes: float = 0, **overrides) -> dict:
    """Build a completed purchase record received ``minutes`` after ``NOON``."""
    return {
        "transaction_id": f"T{number}",
        "customer_id": customer,
        "product_id": "P1",
        "transaction_date": "2025-01-15",
        "quantity": 1,
        "payment_method": "Credit Card",
        "status": "Completed",
        "received_at": NOON + timedelta(minutes=minutes),
        **overrides,
    }


def update(
    update_id: int,
    payment_number: int,
    status: str | None,
    minutes: float = 0,
    delay: float = 0,
) -> dict:
    changed_at = NOON + timedelta(minutes=minutes)
    return {
        "update_id": update_id,
        "transaction_id": f"T{payment_number}",
        "status": status,
        "changed_at": changed_at,
        "received_at": changed_at + timedelta(minutes=delay),
    }


def make_product(
    number: int = 1, price: float | None = 10.0, category="Books", merchant="Alpha"
) -> dict:
    return {
        "product_id": f"P{number}",
        "category": category,
        "unit_price": price,
        "merchant": merchant,
    }


def make_customer(
    number: int = 1, country="Canada", tier="Gold", join_date=date(2022, 1, 1)
) -> dict:
    return {
        "customer_id": f"C{number}",
        "country": country,
        "customer_tier": tier,
        "join_date": join_date,
    }


def csv_lines(feed: str, texts: Sequence[str], first_id: int = 0) -> list[dict]:
    return [
        {
            "line_id": first_id + index,
            "feed": feed,
            "file_name": f"{feed}_{index // 100}.csv",
            "line_text": text,
        }
        for index, text in enumerate(texts)
    ]


def _to_arrow(table_name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table_name]))


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Sequence[dict]
) -> DataFrame:
    return spark.createDataFrame(_to_arrow(table_name, rows), TABLES[table_name])


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written with no rows."""
    folder.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            _to_arrow(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_messy_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Build tables with nulls, ties, duplicates, orphan keys and edge-case text, skewed to one customer and product."""
    rng = random.Random(seed)
    statuses = ["Completed"] * 9 + [
        "Failed",
        "Failed",
        "Refunded",
        "Pending",
        "completed",
        "Completed ",
        "",
    ]
    new_statuses = ("Completed", "Refunded", "void")
    countries = ("Canada", "Japan", "canada", "")
    tiers = ("Gold", "Silver", "Bronze", "gold")

    def pick_or_null(*options):
        return None if rng.random() < 0.08 else rng.choice(options)

    def pick_skewed_id(prefix: str, count: int) -> str | None:
        return pick_or_null(
            f"{prefix}1",
            f"{prefix}{rng.randrange(count)}",
            f"{prefix}{rng.randrange(count)}",
        )

    def pick_date() -> date | None:
        return pick_or_null(
            date(2024, 2, 29), date(2022, 11, 1) + timedelta(days=rng.randrange(700))
        )

    def make_common_fields() -> dict:
        return {
            "customer": pick_skewed_id("C", 130),
            "product_id": pick_skewed_id("P", 24),
            "quantity": pick_or_null(1, 1, 1, 2, 3, 0, -1, 90),
            "payment_method": pick_or_null(
                "Credit Card", "Debit Card", "credit card", ""
            ),
            "status": pick_or_null(*statuses),
        }

    categories = ("Books", "Toys", "books", "", "Café", "Café")
    amounts = (
        10.0,
        10.0,
        10.005,
        10.006,
        0.0,
        -10.0,
        0.1,
        0.2,
        -0.3,
        44.625,
        19.99,
        1.005,
        30.123456,
    )
    dates = (
        "2025-01-15",
        "2024-02-29 23:59:59",
        "2023-03-01",
        "2025-02-30",
        "2025-1-7",
        " 2025-03-02",
        "",
    )
    payments = [
        make_payment(
            number,
            amount=(
                rng.choice((1, -1, 1)) * rng.randrange(100, 4000)
                if number % 37 == 0
                else pick_or_null(*amounts)
            ),
            day=pick_date(),
            unit_price=pick_or_null(10.0, 1.99, 999.99),
            category=pick_or_null(*categories),
            merchant=pick_or_null("Alpha", "Alpha", *EDGE_CASE_TEXTS),
            anomaly_injected=int(number % 74 == 0),
            **make_common_fields(),
            **(
                {"year": pick_or_null(1999), "month": pick_or_null(13)}
                if number % 41 == 0
                else {}
            ),
        )
        for number in range(900)
    ]
    payments += [
        make_payment(number, "C5", payment_method=None)
        for number in (9999, 10_000, 10_001)
    ]
    purchases = [
        make_purchase(
            number,
            minutes=5 * rng.randrange(400),
            transaction_date=pick_or_null(*dates),
            **make_common_fields(),
        )
        for number in range(840, 1140)
    ]
    updates = [
        update(
            number,
            rng.randrange(800, 930),
            pick_or_null(*new_statuses),
            rng.randrange(4),
            rng.randrange(999),
        )
        for number in range(300)
    ]
    return {
        "payments": payments,
        "customers": [
            make_customer(
                number, pick_or_null(*countries), pick_or_null(*tiers), pick_date()
            )
            for number in range(1, 120)
        ],
        "products": [
            make_product(
                number,
                pick_or_null(10.0, 0.0, -5.0, 1.99, 999.99, 2500.0, 19.99),
                pick_or_null(*categories),
                pick_or_null(*EDGE_CASE_TEXTS),
            )
            for number in range(1, 21)
        ],
        "purchases": purchases + rng.choices(purchases, k=40) + purchases[:1] * 150,
        "status_updates": updates + rng.choices(updates, k=40),
        "csv_lines": _make_messy_lines(rng),
    }


def _make_messy_lines(rng: random.Random) -> list[dict]:
    valid_templates = {
        "payments": "T{},C1,P1,2025-04-01,2,Credit Card,Completed,14.48,Books,Alpha,28.96,0,2025,4,Tuesday",
        "customers": "C{},Canada,Gold,2022-01-01",
        "products": "P{},Books,10.0,Alpha",
        "other": "X{},1",
    }
    edge_case_values = (
        *(
            "",
            '""',
            '""""',
            '"a,b"',
            '"a""b"',
            '"open',
            'in"side',
            '"a"b',
            ' "a"',
            "a,b",
            "\\",
            '"\\"',
            " 1",
            "NULL",
        ),
        *(
            "-3",
            "+3",
            "007",
            "1.",
            ".5",
            "1e3",
            "NaN",
            "0.5",
            '"5000"',
            "٣",
            "2147483648",
            "9" * 19,
        ),
        *("2024-02-29", "2025-02-29", "2025-1-1", "0000-01-01", "2025-04-01 10:00:00"),
    )
    lines = []
    for feed, template in valid_templates.items():
        header = ",".join(TABLES[feed].names) if feed in TABLES else "id,value"
        texts = [header, "", " ", header.upper(), header]
        for _ in range(400):
            fields = template.format(rng.randrange(10, 160)).split(",")
            for _ in range(rng.randrange(3)):
                fields[rng.randrange(len(fields))] = rng.choice(edge_case_values)
            texts.append(",".join(fields))
        lines += csv_lines(feed, texts, len(lines))
    return lines
