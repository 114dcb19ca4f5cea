"""Queries over the monitor's history log (one JSON entry per line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import history as hist
from fleetpulse.plans import tables
from fleetpulse.sources.monitor_files import parse_history_lines


def read_monitor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed history entries, one per non-blank line; a malformed line fails the job."""
    return parse_history_lines(tables.history_lines(spark, data_dir))


def history_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, rate estimate and mean per micro-batch, a replayed batch's last line winning."""
    return hist.history_trend(read_monitor_history(spark, data_dir))


def history_latest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every history field, one entry per batch id, newest batch first."""
    return hist.history_latest_first(read_monitor_history(spark, data_dir))


def history_new_orders_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """New orders per micro-batch, from the cumulative totals."""
    return hist.history_new_orders(hist.latest_entry_per_batch(read_monitor_history(spark, data_dir)))


def history_replayed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch ids written on more than one line, and whether the copies agree."""
    return hist.history_replayed_batches(read_monitor_history(spark, data_dir))
