"""Couriers' working shifts, reconstructed from single deliveries.

Orders carry clock times by the minute, so a courier has at most 1440 different
pickups a day however many rows there are. Rows are first reduced to one per
courier and pickup; a running maximum over these finds the breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions import minute_of_day

LONGEST_DELIVERY_MIN = 1440
BREAK_MIN = 120


def pickup_second() -> Column:
    """Second since 1970 (UTC) of the pickup: the moment with its clock time nearest to the order, the later of two."""
    ordered = minute_of_day(F.col("time_ordered"))
    delay = F.pmod(minute_of_day(F.col("time_picked")) - ordered + 719, F.lit(1440)) - 719
    return (F.unix_date("order_date").cast("long") * 1440 + ordered + delay) * 60


def courier_shifts(orders: DataFrame, break_min: int = BREAK_MIN) -> DataFrame:
    """``(courier_id, shift_start, shift_end, orders, busy_min)``, one row per shift.

    ``orders`` holds prepared orders with their clock times. A delivery is under way
    from pickup for ``delivery_time_min``, cut to whole seconds; times above a day are
    errors and left out. A shift ends where more than ``break_min`` minutes pass
    without a delivery under way. ``busy_min`` counts overlapping deliveries once.
    """
    seconds = F.floor(F.col("delivery_time_min").cast("decimal(20,12)") * 60).cast("long")
    pickups = (
        orders.where(F.col("delivery_time_min") <= LONGEST_DELIVERY_MIN)
        .select("courier_id", pickup_second().alias("start"), seconds.alias("seconds"))
        .groupBy("courier_id", "start")
        .agg((F.col("start") + F.max("seconds")).alias("end"), F.count(F.lit(1)).alias("orders"))
    )
    in_order = Window.partitionBy("courier_id").orderBy("start")
    before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    breaks = F.coalesce(F.col("start") - F.col("before") > break_min * 60, F.lit(False))
    busy = F.greatest(F.col("end") - F.greatest("start", "before"), F.lit(0))
    shifts = pickups.withColumn("before", before).withColumn("shift", F.sum(breaks.cast("long")).over(in_order))
    return (
        shifts.groupBy("courier_id", "shift")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("orders").alias("orders"), F.sum(busy).alias("busy"))
        .select(
            "courier_id",
            F.timestamp_seconds("start").alias("shift_start"),
            F.timestamp_seconds("end").alias("shift_end"),
            "orders",
            (F.col("busy") / 60).alias("busy_min"),
        )
    )
