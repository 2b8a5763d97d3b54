"""Typing and validation of the raw order-event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.parsing import clean_amount, parse_business_date, parse_ingested_at
from daybook.schemas import EVENT_COLUMNS, RAW_EVENTS

# Quarantine reasons, in the order the checks are applied.
QUARANTINE_REASONS = (
    "null_event_id",
    "null_order_id",
    "bad_business_date",
    "bad_ingested_at",
    "null_status",
    "bad_amount",
)


def bind_raw(df: DataFrame) -> DataFrame:
    """Bind any input to the declared raw schema, matching columns by name."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_EVENTS.fields])


def normalize_events(raw: DataFrame) -> DataFrame:
    """Type the raw feed, keeping every row.

    business_date and ingested_at are parsed strictly (bad text becomes NULL,
    never an error), a NaN amount becomes NULL, and every other column is
    copied unchanged.
    """
    return raw.select(
        "event_id",
        "order_id",
        "customer_id",
        "status",
        clean_amount("amount").alias("amount"),
        parse_business_date("business_date").alias("business_date"),
        parse_ingested_at("ingested_at").alias("ingested_at"),
        "source_file",
    )


def with_quarantine_reason(raw: DataFrame) -> DataFrame:
    """Raw rows plus their typed values and the first failed check (NULL when valid).

    Typed values are in columns prefixed with 'typed_'.
    """
    typed_date = parse_business_date("business_date")
    typed_time = parse_ingested_at("ingested_at")
    typed_amount = clean_amount("amount")
    reason = (
        F.when(F.col("event_id").isNull(), "null_event_id")
        .when(F.col("order_id").isNull(), "null_order_id")
        .when(F.col("typed_business_date").isNull(), "bad_business_date")
        .when(F.col("typed_ingested_at").isNull(), "bad_ingested_at")
        .when(F.col("status").isNull(), "null_status")
        .when(F.col("typed_amount").isNull(), "bad_amount")
    )
    return raw.withColumns(
        {
            "typed_business_date": typed_date,
            "typed_ingested_at": typed_time,
            "typed_amount": typed_amount,
        }
    ).withColumn("reason", reason)


def valid_events(checked: DataFrame) -> DataFrame:
    """Typed rows that passed every check (input from with_quarantine_reason)."""
    return checked.where(F.col("reason").isNull()).select(
        "event_id",
        "order_id",
        "customer_id",
        "status",
        F.col("typed_amount").alias("amount"),
        F.col("typed_business_date").alias("business_date"),
        F.col("typed_ingested_at").alias("ingested_at"),
        "source_file",
    )


def quarantined_events(checked: DataFrame) -> DataFrame:
    """Rows that failed a check, exactly as stored, with the reason."""
    return checked.where(F.col("reason").isNotNull()).select(*EVENT_COLUMNS, "reason")
