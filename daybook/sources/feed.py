"""Reading the order-event tables under their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from daybook import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table `name` inside a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_raw_events(spark: SparkSession, path: str) -> DataFrame:
    """The raw feed under the declared raw schema (dates and times as text)."""
    return spark.read.schema(schemas.RAW_EVENTS).parquet(path)


def read_detail(spark: SparkSession, path: str) -> DataFrame:
    """A latest-state detail table, typed."""
    return spark.read.schema(schemas.DETAIL).parquet(path)


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.MART).parquet(path)


def read_scheduled_runs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.SCHEDULED_RUNS).parquet(path)


class OrderTables:
    """The order tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    def raw_events(self) -> DataFrame:
        return read_raw_events(self.spark, self.path("order_events"))

    def published_detail(self) -> DataFrame:
        return read_detail(self.spark, self.path("published_order_detail"))

    def published_mart(self) -> DataFrame:
        return read_mart(self.spark, self.path("published_daily_mart"))

    def status_synonyms(self) -> DataFrame:
        return self.spark.read.schema(schemas.STATUS_SYNONYMS).parquet(self.path("status_synonyms"))

    def scheduled_runs(self) -> DataFrame:
        return read_scheduled_runs(self.spark, self.path("scheduled_runs"))
