"""Check the published tables against a full recompute, and rewrite only the dates that differ.

Each date is first compared by a digest of its rows, so only differing dates are compared row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.operators import checks, marts, scope
from daybook.operators.dedup import consolidate
from daybook.plans.daily_run import RunTables
from daybook.sources.tables import lit_dates, stage

DATE = "business_date"


def date_digests(rows: DataFrame) -> DataFrame:
    """Per date the number of rows and a digest that does not depend on their order; repeated rows count."""
    missing = F.concat(*(F.col(c).isNull().cast("int").cast("string") for c in rows.columns))  # a hash passes over NULL
    digest = F.sum(F.xxhash64(missing, *rows.columns).cast("decimal(38,0)"))
    return rows.groupBy(DATE).agg(F.struct(F.count("*"), digest).alias("digest"))


def differing_dates(stored: DataFrame, right: DataFrame) -> DataFrame:
    """Dates whose rows are not the same in both, those found in one only included."""
    a, b = date_digests(stored), date_digests(right).withColumnRenamed("digest", "right_digest")
    return a.join(b, DATE, "full").where(~F.col("digest").eqNullSafe(F.col("right_digest"))).select(DATE)


def row_differences(stored: DataFrame, right: DataFrame, name: str) -> DataFrame:
    """Per date: {name}_removed stored rows without an equal right row, and {name}_added the other way round; each row matches one other at most."""
    columns = stored.columns
    sides = stored.withColumn("__side", F.lit(-1)).unionByName(right.select(*columns).withColumn("__side", F.lit(1)))
    left_over = sides.groupBy(*columns).agg(F.sum("__side").alias("n"))

    def total(count: Column, kind: str) -> Column:
        return F.sum(F.greatest(count, F.lit(0))).cast("long").alias(f"{name}_{kind}")

    return left_over.groupBy(DATE).agg(total(-F.col("n"), "removed"), total(F.col("n"), "added"))


def repair_published(events: DataFrame, tables: RunTables) -> DataFrame:
    """Make the detail and the mart what all valid `events` say, on every date that one of them carries.

    Returns one row per date that differed: detail_removed, detail_added, mart_removed, mart_added. Other dates keep their rows and files.
    A date without right rows ends empty. Rows that break the mart's rules stop the repair before any write. A
    second repair returns no rows and writes nothing; a stopped one is finished by running it again.
    """
    judged = stage(events.select(DATE).distinct())
    detail = stage(consolidate(events))
    pairs = {"detail": (tables.detail.ensure(), detail), "mart": (tables.mart.ensure(), stage(marts.daily_mart(detail)))}
    differing = [differing_dates(scope.on_dates(table.read(), judged), right.select(*table.columns)) for table, right in pairs.values()]
    dates = stage(differing[0].union(differing[1]).distinct())
    found = dates
    for name, (table, right) in pairs.items():
        found = found.join(row_differences(scope.on_dates(table.read(), dates), scope.on_dates(right, dates), name), DATE, "left")
    counts = [c for c in found.columns if c != DATE]
    found = stage(found.na.fill(0, counts).where(" + ".join(counts) + " > 0"))
    changed = sorted(r[0] for r in found.select(DATE).collect())
    if changed:
        rows = {name: stage(scope.on_dates(right, lit_dates(events.sparkSession, changed))) for name, (_, right) in pairs.items()}
        checks.require_clean(checks.mart_violations(rows["mart"]))
        for name, (table, _) in pairs.items():
            table.replace_dates(rows[name], changed)
    return found
