"""Rules of the published mart, checked before anything is written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.schemas import MART_COLUMNS

MART_KEY = ("business_date", "status")


class ConstraintViolation(RuntimeError):
    """Rows to publish break the target's rules; nothing was written."""

    def __init__(self, violations: dict[str, int]):
        self.violations = violations
        broken = ", ".join(f"{k}={v}" for k, v in violations.items() if v)
        super().__init__(f"rows to publish break the table rules: {broken}")


def mart_violations(mart: DataFrame) -> DataFrame:
    """Six (rule, violations) rows: a NULL count per column and the number of repeated keys."""
    null_rules = [f"null_{c}" for c in MART_COLUMNS]
    nulls = mart.agg(*[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in MART_COLUMNS]).unpivot(
        [], null_rules, "rule", "violations"
    )
    dups = (
        mart.groupBy(*MART_KEY).count().where(F.col("count") > 1)
        .agg(F.lit("duplicate_key").alias("rule"), F.count(F.lit(1)).alias("violations"))
    )
    return nulls.unionByName(dups)


def collect_violations(violations: DataFrame) -> dict[str, int]:
    """The handful of (rule, violations) rows as a dict; bounded by the number of rules."""
    return {r["rule"]: int(r["violations"]) for r in violations.collect()}


def require_clean(violations: DataFrame) -> dict[str, int]:
    """Raise ConstraintViolation if any rule is broken."""
    found = collect_violations(violations)
    if any(found.values()):
        raise ConstraintViolation(found)
    return found
