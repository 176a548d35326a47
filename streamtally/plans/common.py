"""Loading the tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamtally.sources.tables import (
    read_cells,
    read_ledger,
    read_log,
    read_outgoing,
    read_subscriptions,
    table_path,
)


def log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed log of a data folder."""
    return read_log(spark, table_path(base_dir, "log_records"))


def ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """The append-only offset ledger of a data folder."""
    return read_ledger(spark, table_path(base_dir, "offset_ledger"))


def cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide-column offset cells of a data folder."""
    return read_cells(spark, table_path(base_dir, "offset_cells"))


def outgoing(spark: SparkSession, base_dir: str) -> DataFrame:
    """The messages waiting to be published."""
    return read_outgoing(spark, table_path(base_dir, "outgoing_messages"))


def subscriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The consumer settings: start rule, rate cap and interval per group."""
    return read_subscriptions(spark, table_path(base_dir, "subscriptions"))
