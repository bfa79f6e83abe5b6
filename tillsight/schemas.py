"""Schemas of the input tables and exports, and constants used by business rules."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Payment statuses. Matching is exact and case-sensitive: "completed" does not match "Completed".
COMPLETED = "Completed"
FAILED = "Failed"
REFUNDED = "Refunded"
PENDING = "Pending"
UNSUCCESSFUL = (FAILED, REFUNDED, PENDING)
STATUSES = (COMPLETED, *UNSUCCESSFUL)

# Loyalty tiers, from highest to lowest.
TIERS = ("Gold", "Silver", "Bronze")

# List prices are clamped to this range before charges are calculated.
MIN_PRICE = 1.99
MAX_PRICE = 999.99


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


PAYMENTS = _build_schema(
    transaction_id=StringType(),
    customer_id=StringType(),
    product_id=StringType(),
    transaction_date=DateType(),
    quantity=LongType(),
    payment_method=StringType(),
    status=StringType(),
    unit_price=DoubleType(),
    category=StringType(),
    merchant=StringType(),
    total_amount=DoubleType(),
    anomaly_injected=IntegerType(),
    year=IntegerType(),
    month=IntegerType(),
    day_of_week=StringType(),
)

CUSTOMERS = _build_schema(
    customer_id=StringType(),
    country=StringType(),
    customer_tier=StringType(),
    join_date=DateType(),
)

PRODUCTS = _build_schema(
    product_id=StringType(),
    category=StringType(),
    unit_price=DoubleType(),
    merchant=StringType(),
)

PURCHASES = _build_schema(
    transaction_id=StringType(),
    customer_id=StringType(),
    product_id=StringType(),
    transaction_date=StringType(),
    quantity=LongType(),
    payment_method=StringType(),
    status=StringType(),
    received_at=TimestampType(),
)

STATUS_UPDATES = _build_schema(
    update_id=LongType(),
    transaction_id=StringType(),
    status=StringType(),
    changed_at=TimestampType(),
    received_at=TimestampType(),
)

CSV_LINES = _build_schema(
    line_id=LongType(),
    feed=StringType(),
    file_name=StringType(),
    line_text=StringType(),
)

TABLES = {
    "payments": PAYMENTS,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "purchases": PURCHASES,
    "status_updates": STATUS_UPDATES,
    "csv_lines": CSV_LINES,
}

# Stored payments are partitioned by these columns, so a merge rewrites only the affected months.
MONTH_COLUMNS = ("year", "month")

ANOMALY_RESULTS = _build_schema(
    transaction_id=StringType(),
    customer_id=StringType(),
    total_amount=DoubleType(),
    quantity=LongType(),
    anomaly_injected=IntegerType(),
    customer_avg_amount=DoubleType(),
    customer_txn_count=LongType(),
    customer_total_spend=DoubleType(),
    amount_vs_customer_avg=DoubleType(),
    anomaly_score=IntegerType(),
    anomaly_raw_score=DoubleType(),
    is_anomaly=IntegerType(),
    product_id=StringType(),
    category=StringType(),
    merchant=StringType(),
    payment_method=StringType(),
    transaction_date=DateType(),
)

CUSTOMER_SEGMENTS = _build_schema(
    customer_id=StringType(),
    recency=IntegerType(),
    frequency=LongType(),
    monetary=DoubleType(),
    avg_order=DoubleType(),
    categories_purchased=LongType(),
    customer_tier=StringType(),
    country=StringType(),
    cluster=IntegerType(),
    segment=StringType(),
)

DASHBOARD = StructType(
    [
        *PAYMENTS,
        *(
            CUSTOMER_SEGMENTS[name]
            for name in ("segment", "recency", "frequency", "monetary")
        ),
        *(ANOMALY_RESULTS[name] for name in ("is_anomaly", "anomaly_raw_score")),
    ]
)

EXPORTS = {
    "anomaly_results": ANOMALY_RESULTS,
    "customer_segments": CUSTOMER_SEGMENTS,
    "dashboard": DASHBOARD,
}
