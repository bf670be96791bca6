"""Load the billing tables from a folder of Parquet files, one file per table."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from billforge.sources.schemas import RAW_SCHEMAS

TABLE_NAMES = tuple(RAW_SCHEMAS)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its fixed schema (no inference)."""
    if name not in RAW_SCHEMAS:
        raise KeyError(f"unknown billing table {name!r}")
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessors for the billing tables of one folder.

    Each property is a DataFrame over the raw export; nothing is read until an
    action runs, and Catalyst prunes columns and pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def prices(self) -> DataFrame:
        return self.table("prices")

    @cached_property
    def feed_replies(self) -> DataFrame:
        return self.table("feed_replies")

    @cached_property
    def consumers(self) -> DataFrame:
        return self.table("consumers")

    @cached_property
    def request_log(self) -> DataFrame:
        return self.table("request_log")

    @cached_property
    def upstream_calls(self) -> DataFrame:
        return self.table("upstream_calls")

    @cached_property
    def purchases(self) -> DataFrame:
        return self.table("purchases")

    @cached_property
    def entitlements(self) -> DataFrame:
        return self.table("entitlements")

    @cached_property
    def subscriptions(self) -> DataFrame:
        return self.table("subscriptions")

    @cached_property
    def usage_records(self) -> DataFrame:
        return self.table("usage_records")

    @cached_property
    def invoices(self) -> DataFrame:
        return self.table("invoices")

    @cached_property
    def outbox(self) -> DataFrame:
        return self.table("outbox")
