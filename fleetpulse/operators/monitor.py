"""The live monitor's roll-ups: per-weather state, snapshot, history entry, KPIs.

The state is one row per weather value (null and the empty string being
groups of their own), so every roll-up here works on a handful of rows. All
of them are DataFrame functions, so they run on a streaming micro-batch and
on a static table alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions import mean_of_parts, mean_parts, rounded_mean

# The monitor's trigger interval; the "orders per minute" figure scales the
# cumulative total by 60 / this.
TRIGGER_SECONDS = 10


def running_weather_totals(events: DataFrame) -> DataFrame:
    """Per weather: event count and the parts of the mean duration (the streaming state)."""
    return events.groupBy("weather").agg(
        F.count(F.lit(1)).alias("count"), mean_parts(F.col("delivery_time_min")).alias("durations")
    )


def weather_stats(totals: DataFrame) -> DataFrame:
    """``(weather, count, avg_delivery_min)`` from the running totals, by weather."""
    return totals.select(
        "weather",
        F.col("count").cast("long"),
        mean_of_parts(F.col("durations")).alias("avg_delivery_min"),
    ).orderBy(F.col("weather").asc_nulls_first())


def running_weather_stats(events: DataFrame) -> DataFrame:
    """Per-weather event count and mean duration (half up to 2 places) over all events."""
    return weather_stats(running_weather_totals(events))


def order_rate_estimate(total: Column, trigger_seconds: int = TRIGGER_SECONDS) -> Column:
    """The cumulative total scaled to a per-minute figure.

    Kept as the dashboard has always shown it: the total since the stream
    began times 60 / trigger seconds. It is not a rate and never falls; the
    event-time windows give the true orders per minute.
    """
    return F.round(total * F.lit(60) / F.lit(trigger_seconds)).cast("long")


def _rollup(state: DataFrame) -> DataFrame:
    """One row of everything the snapshot and the history entry need."""
    named = (F.col("weather").isNotNull()) & (F.col("weather") != "")
    return state.agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col("weather").alias("Weather_conditions"),
                    F.col("count").cast("long").alias("count"),
                    F.col("avg_delivery_min").alias("avg_delivery_min"),
                )
            )
        ).alias("rows"),
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("total"),
        rounded_mean(F.col("avg_delivery_min")).alias("mean_of_means"),
        F.map_from_entries(
            F.sort_array(F.collect_list(F.when(named, F.struct(F.col("weather"), F.col("count").cast("long")))))
        ).alias("weather_totals"),
    )


def running_total_orders(state: DataFrame) -> DataFrame:
    """One row, ``total_orders``: the sum of all group counts, 0 with no groups."""
    return _rollup(state).select(F.col("total").alias("total_orders"))


def mean_of_group_means(state: DataFrame) -> DataFrame:
    """One row: the unweighted mean of the non-null group means, half up; null with none."""
    return _rollup(state).select(F.col("mean_of_means").alias("current_avg_delivery_min"))


def build_snapshot(state: DataFrame, batch_id: int, updated_at: str) -> DataFrame:
    """The dashboard snapshot of one micro-batch, as one row.

    ``rows`` holds every group sorted by weather (null first);
    ``current_avg_delivery_min`` is the unweighted mean of the group means.
    ``total_orders_this_batch`` is, as the dashboard names it, the running total.
    """
    r = _rollup(state)
    return r.select(
        F.lit(batch_id).cast("long").alias("batch_id"),
        F.lit(updated_at).alias("updated_at"),
        "rows",
        order_rate_estimate(F.col("total")).alias("orders_per_minute"),
        F.col("mean_of_means").alias("current_avg_delivery_min"),
        F.col("total").alias("total_orders_this_batch"),
    )


def build_history_entry(state: DataFrame, batch_id: int, updated_at: str) -> DataFrame:
    """The history line of one micro-batch, as one row.

    ``weather_totals`` leaves out null and empty weather, so it can sum to less
    than ``total_orders``.
    """
    r = _rollup(state)
    return r.select(
        F.lit(batch_id).cast("long").alias("batch_id"),
        F.lit(updated_at).alias("updated_at"),
        F.col("total").alias("total_orders"),
        order_rate_estimate(F.col("total")).alias("orders_per_min"),
        F.col("mean_of_means").alias("avg_delivery_min"),
        F.col("weather_totals"),
    )


def flatten_snapshot(snapshot: DataFrame) -> DataFrame:
    """The snapshot's ``rows`` as ``(weather, count, avg_delivery_min)``."""
    return snapshot.select(F.inline(F.col("rows"))).select(
        F.col("Weather_conditions").alias("weather"), "count", "avg_delivery_min"
    )


def snapshot_rows(snapshot: DataFrame) -> DataFrame:
    """The snapshot's ``rows``, each with the figures of the whole document."""
    whole = snapshot.select(
        "batch_id",
        "updated_at",
        "orders_per_minute",
        "current_avg_delivery_min",
        F.col("total_orders_this_batch").alias("total_orders"),
        F.inline("rows"),
    )
    return whole.select(F.col("Weather_conditions").alias("weather"), "count", "avg_delivery_min", *whole.columns[:5])


def snapshot_kpis(snapshot: DataFrame) -> DataFrame:
    """The dashboard's headline figures; the total is summed again from ``rows``."""
    total = F.aggregate(F.col("rows"), F.lit(0).cast("long"), lambda acc, r: acc + r["count"])
    return snapshot.select(
        total.alias("total_orders"),
        F.col("orders_per_minute"),
        F.col("current_avg_delivery_min"),
        F.col("batch_id"),
        F.col("updated_at"),
    )


def kpis_or_zero(snapshot: DataFrame) -> DataFrame:
    """``snapshot_kpis``, or one row with no orders when nothing was counted yet."""
    kpis = snapshot_kpis(snapshot)
    one = snapshot.sparkSession.range(1).select(F.lit(True).alias("_one"))
    found = one.join(kpis.withColumn("_one", F.lit(True)), "_one", "left")
    return found.select(
        F.coalesce("total_orders", F.lit(0)).alias("total_orders"),
        F.coalesce("orders_per_minute", F.lit(0).cast(kpis.schema["orders_per_minute"].dataType)).alias("orders_per_minute"),
        *kpis.columns[2:],
    )


def weather_totals(history_entry: DataFrame) -> DataFrame:
    """``(weather, count)`` for each named weather of a history entry."""
    return history_entry.select(F.explode(F.col("weather_totals")).alias("weather", "count"))


def weather_by_volume(stats: DataFrame) -> DataFrame:
    """Weather groups ranked by count, largest first, ties by weather (null first)."""
    w = Window.orderBy(F.col("count").desc(), F.col("weather").asc_nulls_first())
    return stats.withColumn("position", F.row_number().over(w).cast("int")).orderBy("position")


def weather_by_duration(stats: DataFrame) -> DataFrame:
    """Weather groups ranked by rounded mean duration, slowest first."""
    w = Window.orderBy(F.col("avg_delivery_min").desc_nulls_last(), F.col("weather").asc_nulls_first())
    return stats.withColumn("position", F.row_number().over(w).cast("int")).orderBy("position")
