"""How many orders each coming hour brings.

An hour of the day is expected to bring what it brought on average over the last
weeks, times a factor for the weekday. Weekdays differ by chance too, so their
factors count only as far as the differences exceed those that chance makes.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions import minute_of_day

WEEKS = 8


def hourly_order_forecast(clean: DataFrame, start: date, end: date, weeks: int = WEEKS) -> DataFrame:
    """``(hour_start, orders, predicted_orders)`` for every hour from ``start`` until ``end``, excluded.

    Learned from the ``weeks`` weeks before ``start`` alone. Whole weeks hold each
    hour of each weekday equally often; hours without orders count as such.
    """
    now, until = ((day - date(1970, 1, 1)).days * 24 for day in (start, end))
    since = now - weeks * 168
    hour = F.unix_date("order_date").cast("long") * 24 + F.floor(minute_of_day(F.col("time_ordered")) / 60)
    counts = clean.select(hour.alias("id")).where(F.col("id").between(since, until - 1)).groupBy("id").agg(F.count(F.lit(1)).alias("orders"))
    # From here on there is one row per hour of the calendar, however many orders there are.
    hours = clean.sparkSession.range(since, until).join(counts, "id", "left").select("id", F.coalesce("orders", F.lit(0)).alias("orders"))
    known = F.when(F.col("id") < now, F.col("orders"))
    by_hour, by_day = (Window.partitionBy(c) for c in (F.pmod("id", F.lit(24)), F.pmod(F.floor(F.col("id") / 24), F.lit(7))))
    hours = hours.select("id", "orders", F.avg(known).over(by_hour).alias("usual"), F.sum(known).over(by_day).alias("day_total"))

    everything = Window.partitionBy(F.lit(0))
    past = F.when(F.col("id") < now, F.col("day_total"))
    mean, spread = F.avg(past).over(everything), F.var_pop(past).over(everything) * 7 / 6
    hours = hours.withColumns({"mean": mean, "spread": spread})
    # Counts vary by chance with a variance as large as their mean.
    real = F.greatest(1 - F.try_divide(F.col("mean"), F.col("spread")), F.lit(0.0))
    weekday = 1 + F.coalesce(real * (F.try_divide(F.col("day_total"), F.col("mean")) - 1), F.lit(0.0))
    return hours.where(F.col("id") >= now).select(
        F.timestamp_seconds(F.col("id") * 3600).alias("hour_start"), "orders", (F.col("usual") * weekday).alias("predicted_orders")
    )
