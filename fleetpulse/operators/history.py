"""Views over the monitor's history entries: the trend, replays, per-batch deltas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.sequence import global_position, previous_row

ENTRY_FIELDS = ("updated_at", "total_orders", "orders_per_min", "avg_delivery_min", "weather_totals")


def latest_entry_per_batch(entries: DataFrame) -> DataFrame:
    """One entry per batch id: its line with the highest ``line_no`` (a replay wins)."""
    newest = F.max_by(F.struct(*[F.col(c) for c in ENTRY_FIELDS]), F.col("line_no"))
    return entries.groupBy("batch_id").agg(newest.alias("_e")).select(
        "batch_id", *[F.col(f"_e.{c}").alias(c) for c in ENTRY_FIELDS]
    )


def history_trend(entries: DataFrame) -> DataFrame:
    """The series ``(batch_id, total_orders, orders_per_min, avg_delivery_min)``."""
    return (
        latest_entry_per_batch(entries)
        .select("batch_id", "total_orders", "orders_per_min", "avg_delivery_min")
        .orderBy("batch_id")
    )


def history_latest_first(entries: DataFrame) -> DataFrame:
    """All fields, one entry per batch id, with ``position`` 1 for the newest batch."""
    latest = latest_entry_per_batch(entries)
    return global_position(latest, "batch_id", descending=True).select(
        "batch_id", *ENTRY_FIELDS, "position"
    ).orderBy("position")


def history_new_orders(trend: DataFrame) -> DataFrame:
    """New orders per batch: the total minus that of the next lower batch id present."""
    with_prev = previous_row(trend.select("batch_id", "total_orders"), "batch_id", ["total_orders"])
    return with_prev.select(
        "batch_id",
        "total_orders",
        (F.col("total_orders") - F.col("prev_total_orders")).alias("new_orders"),
    ).orderBy("batch_id")


def history_replayed_batches(entries: DataFrame) -> DataFrame:
    """Batch ids written on more than one line, and whether the copies agree.

    Copies agree when every field but ``updated_at`` is equal, nulls equal to
    nulls and maps compared entry by entry regardless of key order.
    """
    signature = F.to_json(
        F.struct(
            F.col("total_orders"),
            F.col("orders_per_min"),
            F.col("avg_delivery_min"),
            F.array_sort(F.map_entries(F.col("weather_totals"))).alias("weather_totals"),
            F.col("weather_totals").isNull().alias("no_totals"),
        ),
        {"ignoreNullFields": "false"},
    )
    return (
        entries.groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.min_by("updated_at", "line_no").alias("first_updated_at"),
            F.max_by("updated_at", "line_no").alias("last_updated_at"),
            F.count_distinct(signature).alias("_versions"),
        )
        .where(F.col("entries") > 1)
        .select("batch_id", "entries", "first_updated_at", "last_updated_at", (F.col("_versions") == 1).alias("same_values"))
    )
