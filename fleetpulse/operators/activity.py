"""How many deliveries are under way at each minute.

Deliveries are never spread out over their minutes. Each gives a step up where it
starts and a step down where it ends; steps are summed per minute, and a running
sum over the minutes of a day gives the number under way. A delivery that is under
way at midnight steps up again there, so days are worked on independently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions import half_up_mean
from fleetpulse.functions.numbers import SUM_TYPE

MINUTES_PER_DAY = 1440
_MICROS = 60_000_000


def _minute_from(micros: Column) -> Column:
    """Number of the first whole minute at or after an instant, given in microseconds since 1970."""
    return F.call_function("div", micros + F.pmod(-micros, F.lit(_MICROS)), F.lit(_MICROS))


def active_by_minute(deliveries: DataFrame) -> DataFrame:
    """``(minute, active, avg_delivery_min)`` for each whole minute with a delivery under way.

    ``deliveries`` holds ``event_time`` and ``minutes``. A delivery is under way from
    its event time, included, until that many minutes later, excluded. Rows without
    an event time, and durations that are not above 0 and at most one day, are left
    out. The mean is that of the full durations, rounded half up to 2 places.
    """
    start = F.unix_micros("event_time")
    end = start + F.ceil(F.col("minutes").cast("decimal(20,10)") * _MICROS).cast("long")
    usable = deliveries.where(F.col("event_time").isNotNull() & (F.col("minutes") > 0) & (F.col("minutes") <= MINUTES_PER_DAY))
    spans = usable.select(
        _minute_from(start).alias("first"), _minute_from(end).alias("after"), F.col("minutes").cast(SUM_TYPE).alias("minutes")
    )
    midnight = (F.floor(F.col("first") / MINUTES_PER_DAY) + 1) * MINUTES_PER_DAY
    step = lambda at, by: F.struct(at.cast("long").alias("minute"), F.lit(by).cast("long").alias("by"))
    steps = F.array(
        step(F.col("first"), 1),
        F.when(F.col("after") > midnight, step(midnight, 1)),
        F.when(F.col("after") != midnight, step(F.col("after"), -1)),
    )
    changes = (
        spans.where(F.col("after") > F.col("first"))
        .select(F.explode(steps).alias("step"), "minutes")
        .where(F.col("step").isNotNull())
        .groupBy("step.minute")
        .agg(F.sum("step.by").alias("by"), F.sum(F.col("step.by") * F.col("minutes")).cast("decimal(38,6)").alias("minutes"))
    )
    day = F.floor(F.col("minute") / MINUTES_PER_DAY)
    in_day = Window.partitionBy(day).orderBy("minute")
    running = changes.select(
        "minute",
        F.coalesce(F.lead("minute").over(in_day), (day + 1) * MINUTES_PER_DAY).alias("until"),
        F.sum("by").over(in_day).alias("active"),
        F.sum("minutes").over(in_day).alias("total"),
    )
    minutes = running.where(F.col("active") > 0).select(
        F.explode(F.sequence(F.col("minute"), F.col("until") - 1)).alias("minute"),
        "active",
        half_up_mean(F.col("total"), F.col("active")).alias("avg_delivery_min"),
    )
    return minutes.withColumn("minute", F.timestamp_seconds(F.col("minute") * 60))
