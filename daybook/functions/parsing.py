"""Typing of the delivered text columns.

All parsing is built from Spark's own expressions so it stays inside
whole-stage code generation. Nothing here depends on the session time
zone: text without a zone is read as UTC by giving it an explicit 'Z',
and dates of instants are taken from epoch microseconds.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII spaces and control characters around a date or time do not count. Anything else does, such as a no-break space.
PADDING = r"[\x00-\x20\x7F]*"

# A business date is exactly yyyy-MM-dd.
BUSINESS_DATE_TEXT = rf"^{PADDING}(\d{{4}}-\d{{2}}-\d{{2}}){PADDING}\z"

# An arrival time is yyyy-MM-dd, a space or 'T', HH:mm:ss with hour 00-23,
# an optional fraction of 1 to 6 digits, and an optional 'Z' or +hh:mm / -hh:mm.
INGESTED_AT_TEXT = (
    rf"^{PADDING}" r"(\d{4}-\d{2}-\d{2}[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)"
    r"(Z|[+-]\d{2}:\d{2})?" rf"{PADDING}\z"
)

# The usual arrival time has neither padding nor a zone, and is recognised at once.
PLAIN_INGESTED_AT_TEXT = r"^\d{4}-\d{2}-\d{2}[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?\z"

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_business_date(text) -> Column:
    """Date of a yyyy-MM-dd text naming a real calendar day, else NULL.

    The pattern fixes the shape; the cast then rejects impossible days
    (2025-02-30) and yields NULL for the empty text of a non-match.
    """
    core = F.regexp_extract(_col(text), BUSINESS_DATE_TEXT, 1)
    return core.try_cast("date")


def parse_ingested_at(text) -> Column:
    """UTC instant of an arrival-time text, else NULL.

    Text without a zone is a UTC wall time; an offset is applied to give UTC
    (10:00+03:00 is 07:00 UTC). Impossible instants such as 2025-02-30 give NULL.
    """
    t = _col(text)
    wall = F.regexp_extract(t, INGESTED_AT_TEXT, 1)
    zone = F.regexp_extract(t, INGESTED_AT_TEXT, 2)
    plain = F.when(t.rlike(PLAIN_INGESTED_AT_TEXT), F.concat(t, F.lit("Z")).try_cast("timestamp"))
    return plain.when(wall != "", F.concat(wall, F.when(zone == "", "Z").otherwise(zone)).try_cast("timestamp"))


def clean_amount(amount) -> Column:
    """The amount with NaN turned into NULL."""
    a = _col(amount)
    return F.when(~F.isnan(a), a)


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def normalized_status(status) -> Column:
    """Status with Unicode white space trimmed at both ends and lower-cased."""
    trimmed = F.regexp_replace(_col(status), r"^[\s\p{Z}\x85]+|[\s\p{Z}\x85]+\z", "")
    return F.lower(trimmed)
