"""Column expressions: parsing of delivered text, money rounding, window bounds."""

from daybook.functions.money import exact_amount, money_total
from daybook.functions.parsing import (
    clean_amount,
    normalized_status,
    parse_business_date,
    parse_ingested_at,
    utc_date,
)
from daybook.functions.window import RunWindow

__all__ = [
    "RunWindow",
    "clean_amount",
    "exact_amount",
    "money_total",
    "normalized_status",
    "parse_business_date",
    "parse_ingested_at",
    "utc_date",
]
