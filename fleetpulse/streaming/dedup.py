"""Per-weather live statistics with every order counted once, resends included.

A resent message carries the same order ``ID`` as the original. Among the
messages of one ID the one with the earliest broker timestamp counts (ties:
lower partition, then lower offset), and it can arrive after another copy
was already counted. ``run_earliest_copy_log`` keeps each order's earliest copy
with a built-in streaming aggregation and logs the ids that each micro-batch
changes; totals are computed when read, in one pass over the ids.

State grows with the distinct order ids; use the RocksDB state store provider
for large topics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.functions import duration_minutes, one_json_object, rounded_mean, strip_spaces, utc_seconds_timestamp
from fleetpulse.streaming.jobs import DEFAULT_TRIGGER

# The event fields the choice among copies needs, all read as text.
_CANDIDATE_SCHEMA = "ID string, Weather_conditions string, `Time_taken (min)` string, event_timestamp string"


def candidate_events(messages: DataFrame) -> DataFrame:
    """Decoded messages with their order ID, broker position and monitor fields.

    The duration may be null here: the choice among copies comes first.
    """
    # Parse each value once into a struct, then read its fields.
    parsed = messages.select(
        F.when(
            F.is_valid_utf8(F.col("value")), one_json_object(F.col("value").cast("string"), _CANDIDATE_SCHEMA)
        ).alias("_e"),
        F.unix_micros(F.col("timestamp")).alias("ts_us"),
        F.col("partition").alias("part"),
        F.col("offset").alias("off"),
    )
    return parsed.select(
        F.col("_e.ID").alias("order_key"),
        "ts_us",
        "part",
        "off",
        strip_spaces(F.col("_e.Weather_conditions")).alias("weather"),
        duration_minutes(F.col("_e").getField("Time_taken (min)")).alias("minutes"),
        utc_seconds_timestamp(F.col("_e.event_timestamp")).alias("event_time"),
    )


def run_earliest_copy_log(
    messages: DataFrame,
    root: str,
    checkpoint: str | None = None,
    trigger: str = DEFAULT_TRIGGER,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep each order's earliest message in JVM state, as an update-mode change log.

    The earliest copy is the minimum of ``(timestamp, partition, offset,
    weather, minutes, event_time)`` per order id, a combinable aggregate: copies of a hot
    id are reduced map-side before the shuffle. Each micro-batch logs only
    the ids whose earliest copy it changed. Per-weather totals are computed
    when read (``read_stats_from_earliest_copies``): per-trigger cost stays
    proportional to the batch, reads cost one pass over the ids, bounded by
    ``compact_change_log``.
    """
    from fleetpulse.streaming.jobs import run_keyed_aggregate

    events = candidate_events(messages)
    own_key = F.concat(F.lit("\u0000"), F.col("part").cast("string"), F.lit(":"), F.col("off").cast("string"))
    keyed = events.where(F.col("order_key").isNotNull() | F.col("minutes").isNotNull()).select(
        F.coalesce(F.col("order_key"), own_key).alias("order_key"),
        F.struct("ts_us", "part", "off", "weather", "minutes", "event_time").alias("copy"),
    )
    earliest = keyed.groupBy("order_key").agg(F.min("copy").alias("earliest"))
    return run_keyed_aggregate(earliest, root, checkpoint, trigger, state_partitions)


def read_earliest_copies(spark: SparkSession, root: str) -> DataFrame:
    """``(weather, minutes, event_time)`` of the earliest copy of every order with a readable duration."""
    from fleetpulse.streaming.jobs import read_latest_values

    schema = (
        "order_key string, earliest struct<ts_us: bigint, part: int, off: bigint, weather: string, minutes: double,"
        " event_time: timestamp>"
    )
    latest = read_latest_values(spark, root, ["order_key"], schema)
    return latest.select("earliest.weather", "earliest.minutes", "earliest.event_time").where(F.col("minutes").isNotNull())


def read_stats_from_earliest_copies(spark: SparkSession, root: str) -> DataFrame:
    """``(weather, count, avg_delivery_min)`` over the earliest copy of every order."""
    return read_earliest_copies(spark, root).groupBy("weather").agg(
        F.count(F.lit(1)).alias("count"), rounded_mean(F.col("minutes")).alias("avg_delivery_min")
    )
