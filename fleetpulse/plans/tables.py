"""Where the input tables live inside a data folder, and how each is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators.cleaning import clean_orders
from fleetpulse.operators.prepare import prepare_orders
from fleetpulse.sources.orders import read_raw_orders, read_raw_table

RAW_ORDERS = "delivery_orders"
ORDER_MESSAGES = "order_messages"
MONITOR_HISTORY = "monitor_history"


def table_path(data_dir: str, name: str) -> str:
    """Path of one table in a data folder laid out as ``<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw order export exactly as given."""
    return read_raw_table(spark, table_path(data_dir, RAW_ORDERS))


def raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw order export with missing-value tokens nulled."""
    return read_raw_orders(spark, table_path(data_dir, RAW_ORDERS))


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean orders, derived lazily from the raw export."""
    return clean_orders(raw_orders(spark, data_dir))


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared orders, derived lazily from the raw export."""
    return prepare_orders(clean(spark, data_dir))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order topic as a static table of messages."""
    return spark.read.parquet(table_path(data_dir, ORDER_MESSAGES))


def history_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monitor's history log, one row per line."""
    return spark.read.parquet(table_path(data_dir, MONITOR_HISTORY))
