"""Declared schemas of the order-event tables.

Schemas are declared, never inferred: inference from rows fails on empty
input and on all-NULL columns, and reading a Parquet folder with no files
needs an explicit schema.
"""

from pyspark.sql import types as T

EVENT_COLUMNS = (
    "event_id",
    "order_id",
    "customer_id",
    "status",
    "amount",
    "business_date",
    "ingested_at",
    "source_file",
)

# The feed as delivered: dates and times are text.
RAW_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("business_date", T.StringType()),
        T.StructField("ingested_at", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)

# Typed events; also the schema of the latest-state detail table.
TYPED_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("business_date", T.DateType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)

DETAIL = TYPED_EVENTS

MART_COLUMNS = ("business_date", "status", "orders_count", "customers_count", "total_amount")

MART = T.StructType(
    [
        T.StructField("business_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("orders_count", T.LongType()),
        T.StructField("customers_count", T.LongType()),
        T.StructField("total_amount", T.DoubleType()),
    ]
)

QUARANTINE = T.StructType(RAW_EVENTS.fields + [T.StructField("reason", T.StringType())])

SCHEDULED_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("lookback_days", T.IntegerType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("run_type", T.StringType()),
        T.StructField("queued_at", T.TimestampType()),
    ]
)

STATUS_SYNONYMS = T.StructType([T.StructField("spelling", T.StringType()), T.StructField("status", T.StringType())])
