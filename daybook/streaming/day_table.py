"""Day-partitioned state tables for the streaming jobs.

Like sources.tables.DateTable, but the partition column is a text key of
the date, with a fixed key for a missing date, so a NULL date is a
partition like any other and can be emptied by the same static overwrite.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.sources.tables import DateTable

DAY = "day"
NO_DATE = "none"


def day_key(date_col: str = "business_date") -> Column:
    return F.coalesce(F.col(date_col).cast("string"), F.lit(NO_DATE))


class DayTable(DateTable):
    """A table partitioned by the text key of its date column.

    With `gathered`, the rows given to replace_days lie together by day already.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, date_col: str = "business_date", gathered: bool = False):
        stored = T.StructType(schema.fields + [T.StructField(DAY, T.StringType())])
        super().__init__(spark, path, stored, DAY)
        self.visible = [f.name for f in schema.fields]
        self.source_date = date_col
        self.gathered = gathered

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path).select(*self.visible)

    def read_days(self, keys: list[str]) -> DataFrame:
        """Rows of the given day keys only; the filter prunes partitions."""
        return (
            self.spark.read.schema(self.schema).parquet(self.path)
            .where(F.col(DAY).isin(keys)).select(*self.visible)
        )

    def _writer(self, df: DataFrame, gathered: bool = False):
        keyed = df.select(*self.visible).withColumn(DAY, day_key(self.source_date))
        return (keyed if gathered else keyed.hint("rebalance", DAY)).write.option("compression", "zstd").partitionBy(DAY)

    def replace_days(self, df: DataFrame, keys: Iterable[str]) -> None:
        """Make `df` the content of the given day keys (and of any day it carries)."""
        keys = set(keys)
        carried = {r[0] for r in df.select(day_key(self.source_date)).distinct().collect()}
        self._writer(df, self.gathered).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(self.path)
        self.clear_keys(k for k in keys if k not in carried)

    def clear_keys(self, keys: Iterable[str]) -> None:
        keys = sorted(set(keys))
        if not keys:
            return
        empty = ", ".join(
            f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in self.schema.fields if f.name != DAY
        )
        with self._as_catalog_table() as name:
            for k in keys:
                self.spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{DAY}` = '{k}') SELECT {empty} WHERE false")
