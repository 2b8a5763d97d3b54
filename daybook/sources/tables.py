"""Date-partitioned Parquet tables that support safe republishing.

A table is a folder with one sub-folder per business date. Replacing a set
of dates writes the new rows with dynamic partition overwrite, so dates not
among them keep their files untouched, and empties every replaced date that
has no new row with a static partition overwrite from an empty query; Spark
removes those files itself. A NULL date is kept in its own partition and
reads back as NULL.

Parquet has no commit across partitions: a failure between partition
writes can leave some dates replaced. Rows computed from a feed can be
computed again, so rerunning the same job repairs that. Rows that exist
nowhere but in the table go through swap_dates, which saves them beside it
first. One writer per table at a time.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from contextlib import contextmanager
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from daybook.sources.workspace import checkpoint_root, new_workspace, remove_workspace


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _sql_type(dtype: T.DataType) -> str:
    return dtype.simpleString()


class SavedRows:
    """Rows and partition keys of a replacement, kept until the replacement is complete."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.rows_path, self.keys_path = f"{path}/rows", f"{path}/keys"
        self.schema = schema

    def _write_keys(self, keys: Iterable[str]) -> None:
        # One file, so that either all keys are there or none.
        self.spark.createDataFrame([(k,) for k in keys], "key string").coalesce(1).write.mode("overwrite").parquet(self.keys_path)

    def save(self, df: DataFrame, keys: Iterable[str]) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").option("compression", "zstd").parquet(self.rows_path)
        self._write_keys(sorted(keys))

    def load(self) -> tuple[DataFrame, list[str]] | None:
        """The saved rows and keys, or None if no replacement is due."""
        if not path_exists(self.spark, self.keys_path):
            return None
        keys = [r.key for r in self.spark.read.schema("key string").parquet(self.keys_path).collect()]
        return (self.spark.read.schema(self.schema).parquet(self.rows_path), keys) if keys else None

    def done(self) -> None:
        self._write_keys([])


class DateTable:
    """A Parquet table partitioned by a date column, and within it by the columns `within`, the schema's last."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, date_col: str = "business_date", within: tuple[str, ...] = ()):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.date_col = date_col
        self.columns = [f.name for f in schema.fields]
        self.partitions = (date_col, *within)
        self.saved = SavedRows(spark, f"{path.rstrip('/')}_replacement", schema)

    # -- reading -----------------------------------------------------------
    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """The table under its declared schema; the date comes from the folder names."""
        return self.spark.read.schema(self.schema).parquet(self.path).select(*self.columns)

    # -- writing -----------------------------------------------------------
    def _writer(self, df: DataFrame, gathered: bool = False):
        """A partitioned writer; rows are first rebalanced by date, unless they are `gathered` by date already.

        The rebalance lets adaptive execution gather each date's rows into
        few tasks (splitting a date that is too large, merging small ones), so
        a date gets a few reasonably sized files instead of one per task.
        """
        rows = df.select(*self.columns)
        return (rows if gathered else rows.hint("rebalance", self.date_col)).write.partitionBy(*self.partitions)

    def ensure(self) -> "DateTable":
        """Create the table empty if it does not exist, and complete a swap of dates that was stopped."""
        if not self.exists():
            self._writer(self.spark.createDataFrame([], self.schema)).mode("errorifexists").parquet(self.path)
        self._complete_swap()
        return self

    def overwrite(self, df: DataFrame) -> None:
        """Replace the whole table: dates absent from `df` lose their rows."""
        self._writer(df).mode("overwrite").option("partitionOverwriteMode", "static").parquet(self.path)

    def append(self, df: DataFrame) -> None:
        self._writer(df).mode("append").parquet(self.path)

    def replace_partitions(self, df: DataFrame, gathered: bool = False) -> None:
        """Make `df` the content of every partition it carries; all others are untouched."""
        self._writer(df, gathered).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(self.path)

    def replace_dates(self, df: DataFrame, dates: Iterable[dt.date], gathered: bool = False) -> None:
        """Make `df` the content of every date it carries and of every date in `dates`.

        Dates in `dates` without rows in `df` end empty; all other dates are untouched.
        `df` must not be computed from this table (stage it first). Rows that another table by date was read from are `gathered`.
        """
        dates = set(dates)
        carried = {r[0] for r in df.select(self.date_col).distinct().collect()}
        self.replace_partitions(df, gathered)
        self.clear_dates(d for d in dates if d not in carried and d is not None)

    def swap_dates(self, df: DataFrame, dates: Iterable[dt.date]) -> None:
        """Make `df` the content of `dates`; safe for rows that can be read from nowhere but this table.

        If the job stops on the way, the next ensure() completes the swap. `df` may be computed from this table.
        """
        self.saved.save(df, {d.isoformat() for d in dates})
        self._complete_swap()

    def _complete_swap(self) -> None:
        due = self.saved.load()
        if due is None:
            return
        rows, keys = due
        dates = [dt.date.fromisoformat(k) for k in keys]
        if len(self.partitions) > 1:  # the new rows need not reach every partition within a date
            self.clear_dates(dates)
        self.replace_dates(rows, dates)
        self.saved.done()

    def clear_dates(self, dates: Iterable[dt.date]) -> None:
        """Remove every row of the given dates (a static overwrite with no rows)."""
        dates = sorted(set(dates))
        if not dates:
            return
        empty = ", ".join(
            f"CAST(NULL AS {_sql_type(f.dataType)}) AS `{f.name}`" for f in self.schema.fields if f.name != self.date_col
        )
        within = "".join(f", `{c}`" for c in self.partitions[1:])
        with self._as_catalog_table() as name:
            for d in dates:
                self.spark.sql(
                    f"INSERT OVERWRITE TABLE {name} PARTITION (`{self.date_col}` = DATE'{d.isoformat()}'{within}) "
                    f"SELECT {empty} WHERE false"
                )

    @contextmanager
    def _as_catalog_table(self):
        """Register the folder as an external table for the duration of a partition overwrite.

        Dropping an external table afterwards removes only the catalog entry, never the files,
        so no entry is left behind in a shared metastore.
        """
        name = "daybook_" + hashlib.sha1(self.path.encode()).hexdigest()[:16]
        cols = ", ".join(f"`{f.name}` {_sql_type(f.dataType)}" for f in self.schema.fields if f.name != self.date_col)
        date_type = _sql_type(self.schema[self.date_col].dataType)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({cols}, `{self.date_col}` {date_type}) "
            f"USING parquet PARTITIONED BY ({', '.join(f'`{c}`' for c in self.partitions)}) LOCATION '{self.path}'"
        )
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def dates(self) -> list[dt.date]:
        """Dates present in the table (bounded by the calendar span)."""
        return sorted(r[0] for r in self.read().select(self.date_col).distinct().collect() if r[0] is not None)


def copy_table(src: DataFrame, table: DateTable) -> DateTable:
    """Initialise `table` with the rows of `src` (a snapshot), replacing anything there."""
    table.overwrite(src)
    return table


def stage(df: DataFrame) -> DataFrame:
    """Materialise `df` in the checkpoint directory and cut its lineage.

    Used before overwriting a table the rows were computed from, and to run
    one computation once for several outputs.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def written(df: DataFrame, name: str):
    """The rows of `df` read back from files, which are removed at the end.

    Spark then knows their size when it plans a join, so it sends a small table to all tasks and leaves the large one where it lies.
    """
    spark, path = df.sparkSession, new_workspace(df.sparkSession, name)
    try:
        df.write.option("compression", "zstd").parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        remove_workspace(spark, path)


def nonempty(df: DataFrame) -> bool:
    return not df.isEmpty()


def lit_dates(spark: SparkSession, dates: Iterable[dt.date], col: str = "business_date") -> DataFrame:
    """A small one-column DataFrame of dates."""
    rows = [(d,) for d in sorted(set(dates))]
    return spark.createDataFrame(rows, T.StructType([T.StructField(col, T.DateType())]))

