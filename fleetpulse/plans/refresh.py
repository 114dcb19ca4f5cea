"""Queries that land the order topic and bring the clean orders table up to date with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators.prepare import prepare_orders
from fleetpulse.operators.refresh import compare_factor_levels, order_changes
from fleetpulse.operators.reports import duration_by_factor
from fleetpulse.plans import tables
from fleetpulse.plans.jobs import read_factor_levels, refresh_clean_table, run_batch_reports, run_cleaning_job
from fleetpulse.plans.live import topic_stream
from fleetpulse.session import fresh_run_dir
from fleetpulse.sources.orders import read_clean_orders, write_clean_orders
from fleetpulse.sources.work_tables import stored
from fleetpulse.streaming.jobs import AVAILABLE_NOW
from fleetpulse.streaming.landing import read_landed_orders, run_order_landing


def ingest_order_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the whole topic: the order table, each order once; other messages go to quarantine."""
    root = fresh_run_dir(spark, "order-landing")
    run_order_landing(topic_stream(spark, data_dir), root, trigger=AVAILABLE_NOW).awaitTermination()
    write_clean_orders(read_landed_orders(spark, root), f"{root}/orders")
    return read_clean_orders(spark, f"{root}/orders")


def _clean_table(spark: SparkSession, data_dir: str) -> str:
    """Clean the raw export into a new clean orders table; returns its path."""
    path = f"{fresh_run_dir(spark, 'clean-orders')}/orders"
    run_cleaning_job(spark, tables.table_path(data_dir, tables.RAW_ORDERS), path)
    return path


def refresh_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean orders table after each order of the topic has replaced all rows of its id."""
    path = _clean_table(spark, data_dir)
    refresh_clean_table(spark, path, ingest_order_topic(spark, data_dir))
    return read_clean_orders(spark, path)


def clean_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order of the topic: the clean rows that a refresh would replace, and the columns that would change."""
    return order_changes(tables.clean(spark, data_dir), ingest_order_topic(spark, data_dir))


def refresh_batch_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topic, refresh the clean table, rewrite all reports, and compare factor levels before and after."""
    path, run = _clean_table(spark, data_dir), fresh_run_dir(spark, "refreshed-reports")
    before = stored(duration_by_factor(prepare_orders(read_clean_orders(spark, path))), "factor-levels")
    refresh_clean_table(spark, path, ingest_order_topic(spark, data_dir))
    run_batch_reports(spark, path, f"{run}/reports", run)
    after = read_factor_levels(spark, run)  # the reports are cut from the same levels
    return compare_factor_levels(before, after).orderBy("factor", "level")
