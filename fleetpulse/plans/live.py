"""Queries over the order topic: decoding, the live monitor and its views.

The streaming queries run their Structured Streaming job over the topic
table as a file source with ``availableNow``, so they process every message
present and stop; the same jobs run with a 10-second processing-time trigger
against Kafka in production. Each run gets a fresh output and checkpoint
folder under the session's shared work root, and its result is read back
from what the job wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions import (
    MEAN_PARTS,
    duration_minutes,
    half_up_ratio,
    mean_of_parts,
    mean_parts,
    merged_parts,
    one_json_object,
    rounded_mean,
    utc_seconds_timestamp,
)
from fleetpulse.operators import events as ev
from fleetpulse.operators import monitor as mon
from fleetpulse.operators.activity import active_by_minute
from fleetpulse.operators.sequence import late_events
from fleetpulse.plans import tables
from fleetpulse.session import fresh_run_dir
from fleetpulse.sources.monitor_files import read_history, read_snapshot, read_snapshot_file, write_snapshot_file
from fleetpulse.sources.topic import publish_events
from fleetpulse.sources.work_tables import stored
from fleetpulse.streaming import dedup
from fleetpulse.streaming.jobs import (
    AVAILABLE_NOW,
    read_latest_values,
    read_order_stream,
    run_keyed_aggregate,
    run_weather_monitor,
)


# The event fields the per-date view reads, as text.
_DATED_EVENT = "Order_Date string, `Time_taken (min)` string"


def topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order topic table read as a stream from its first message."""
    # As a pattern the path stands for a single file and for a folder of part files alike.
    return read_order_stream(spark, fmt="parquet", path=f"{data_dir}/{tables.ORDER_MESSAGES}.parque[t]")


def _state_partitions(spark: SparkSession) -> int:
    """State partitions for keyed streams: one per core the cluster offers."""
    return spark.sparkContext.defaultParallelism


def monitor_run(spark: SparkSession, data_dir: str) -> str:
    """Run the weather monitor over every message present; returns its output folder."""
    root = fresh_run_dir(spark, "weather-monitor")
    query = run_weather_monitor(topic_stream(spark, data_dir), root, trigger=AVAILABLE_NOW)
    query.awaitTermination()
    return root


def _latest_history_entry(spark: SparkSession, root: str) -> DataFrame:
    history = read_history(spark, root)
    newest = history.agg(F.max("batch_id").alias("_newest"))
    return history.join(F.broadcast(newest), F.col("batch_id") == F.col("_newest")).drop("_newest")


def decode_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's partition, offset and the ten event strings the monitor reads."""
    return ev.decode_events(tables.messages(spark, data_dir))


def undecodable_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that cannot count in the live monitor, with the reason."""
    return ev.undecodable_messages(tables.messages(spark, data_dir))


def publish_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean orders encoded as keyed JSON order events."""
    return ev.encode_clean_orders(tables.clean(spark, data_dir))


def live_weather_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final per-weather counts and means, read back from the monitor's snapshot."""
    return mon.flatten_snapshot(read_snapshot(spark, monitor_run(spark, data_dir)))


def final_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot document the monitor wrote for its final state."""
    return read_snapshot(spark, monitor_run(spark, data_dir))


def final_history_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history entry the monitor wrote for its final micro-batch."""
    return _latest_history_entry(spark, monitor_run(spark, data_dir))


def read_monitor_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final snapshot kept as one indented JSON document, read back as typed rows."""
    path = f"{fresh_run_dir(spark, 'snapshot-file')}/latest.json"
    write_snapshot_file(final_snapshot(spark, data_dir), path)
    return mon.snapshot_rows(read_snapshot_file(spark, path))


def replay_orders_to_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all clean orders, run the monitor on that topic, and hold its figures against the orders sent.

    ``counted`` falls short of ``sent`` by the orders without a readable delivery
    time, which the monitor leaves out.
    """
    clean, root = tables.clean(spark, data_dir), fresh_run_dir(spark, "replay")
    publish_events(ev.encode_clean_orders(clean), "parquet", target=f"{root}/topic")
    replayed = read_order_stream(spark, fmt="parquet", path=f"{root}/topic")
    run_weather_monitor(replayed, f"{root}/monitor", trigger=AVAILABLE_NOW).awaitTermination()
    sent = clean.groupBy(ev.strip_white(F.col("weather")).alias("weather")).agg(F.count(F.lit(1)).alias("sent"))
    counted = mon.flatten_snapshot(read_snapshot(spark, f"{root}/monitor")).withColumnRenamed("weather", "group")
    return sent.join(counted, F.col("weather").eqNullSafe(F.col("group")), "left").select(
        "weather", "sent", F.coalesce("count", F.lit(0)).alias("counted"), "avg_delivery_min"
    )


def live_dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total orders, the per-minute estimate and the mean of weather means; zeros before the first message."""
    return mon.kpis_or_zero(read_snapshot(spark, monitor_run(spark, data_dir)))


def weather_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of each named weather, as the final history entry stores it."""
    return mon.weather_totals(_latest_history_entry(spark, monitor_run(spark, data_dir)))


def weather_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live weather groups ranked by order count."""
    return mon.weather_by_volume(live_weather_monitor(spark, data_dir))


def weather_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live weather groups ranked by mean minutes, slowest first."""
    return mon.weather_by_duration(live_weather_monitor(spark, data_dir))


def _timed_events(messages: DataFrame) -> DataFrame:
    decoded = ev.decode_events(messages, keep=())
    return decoded.withColumn("event_time", utc_seconds_timestamp(F.col("event_timestamp"))).where(
        F.col("event_time").isNotNull()
    )


def orders_per_minute_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order events per whole minute of event time: the true orders-per-minute rate.

    No watermark: late events always count, so window state is kept for the
    life of the query (one row per minute that saw an event).
    """
    root = fresh_run_dir(spark, "minute-windows")
    counts = (
        _timed_events(topic_stream(spark, data_dir))
        .groupBy(F.window("event_time", "1 minute").alias("w"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .select(F.col("w.start").alias("window_start"), "orders")
    )
    run_keyed_aggregate(counts, root, trigger=AVAILABLE_NOW, state_partitions=_state_partitions(spark)).awaitTermination()
    return read_latest_values(spark, root, ["window_start"], "window_start timestamp, orders long").orderBy(
        "window_start"
    )


def recent_weighted_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-weighted mean minutes over sliding 5-minute windows starting every minute.

    The stream keeps one state per minute, so an event updates one and not five;
    five minutes are put together when read.
    """
    root = fresh_run_dir(spark, "sliding-mean")
    minutes = (
        _timed_events(topic_stream(spark, data_dir))
        .transform(ev.monitor_events)
        .groupBy(F.window("event_time", "1 minute").alias("w"))
        .agg(mean_parts(F.col("delivery_time_min")).alias("durations"))
        .select(F.col("w.start").alias("minute"), "durations")
    )
    run_keyed_aggregate(minutes, root, trigger=AVAILABLE_NOW, state_partitions=_state_partitions(spark)).awaitTermination()
    latest = read_latest_values(spark, root, ["minute"], f"minute timestamp, durations {MEAN_PARTS}")
    start = F.unix_seconds("minute")
    windows = latest.select(F.explode(F.sequence(start - 240, start, F.lit(60))).alias("start"), "durations")
    merged = windows.groupBy("start").agg(merged_parts(F.col("durations")).alias("durations"))
    return merged.select(
        F.timestamp_seconds("start").alias("window_start"),
        F.timestamp_seconds(F.col("start") + 300).alias("window_end"),
        F.col("durations.n").alias("orders"),
        mean_of_parts(F.col("durations")).alias("avg_delivery_min"),
    ).orderBy("window_start")


def active_deliveries_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries under way at each minute and their mean minutes, every order counted once."""
    root = fresh_run_dir(spark, "active-deliveries")
    dedup.run_earliest_copy_log(
        topic_stream(spark, data_dir), root, trigger=AVAILABLE_NOW, state_partitions=_state_partitions(spark)
    ).awaitTermination()
    return active_by_minute(dedup.read_earliest_copies(spark, root)).orderBy("minute")


def courier_live_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running order count and mean minutes per courier over the topic."""
    root = fresh_run_dir(spark, "courier-live")
    per_courier = (
        ev.decode_events(topic_stream(spark, data_dir), keep=())
        .transform(ev.monitor_events)
        .groupBy("courier_id")
        .agg(F.count(F.lit(1)).alias("orders"), mean_parts(F.col("delivery_time_min")).alias("durations"))
    )
    run_keyed_aggregate(per_courier, root, trigger=AVAILABLE_NOW, state_partitions=_state_partitions(spark)).awaitTermination()
    latest = read_latest_values(spark, root, ["courier_id"], f"courier_id string, orders long, durations {MEAN_PARTS}")
    return latest.select("courier_id", "orders", mean_of_parts(F.col("durations")).alias("avg_delivery_min"))


def deduplicated_weather_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-weather counts and means with every order id counted once.

    The stream keeps each order's earliest copy in JVM state and logs the
    changes; the totals are taken over the newest copy per id when read.
    """
    root = fresh_run_dir(spark, "dedup-weather")
    dedup.run_earliest_copy_log(
        topic_stream(spark, data_dir), root, trigger=AVAILABLE_NOW, state_partitions=_state_partitions(spark)
    ).awaitTermination()
    return dedup.read_stats_from_earliest_copies(spark, root)


def live_orders_by_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running order count and mean minutes per order date over the topic.

    Events are filtered as in the weather monitor (no readable duration:
    dropped; zero and negative durations stay). The date is the event's
    ``Order_Date`` as yyyy-MM-dd; a missing or unreadable one is its own group.
    """
    root = fresh_run_dir(spark, "orders-by-date")
    value = F.col("value")
    parsed = topic_stream(spark, data_dir).select(
        F.when(F.is_valid_utf8(value), one_json_object(value.cast("string"), _DATED_EVENT)).alias("_e")
    )
    date_text = F.col("_e.Order_Date")
    shaped = F.coalesce(date_text.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.lit(False))
    per_date = (
        parsed.select(
            F.when(shaped, F.try_to_date(date_text, "yyyy-MM-dd")).alias("order_date"),
            duration_minutes(F.col("_e").getField("Time_taken (min)")).alias("delivery_time_min"),
        )
        .where(F.col("delivery_time_min").isNotNull())
        .groupBy("order_date")
        .agg(F.count(F.lit(1)).alias("orders"), mean_parts(F.col("delivery_time_min")).alias("durations"))
    )
    run_keyed_aggregate(per_date, root, trigger=AVAILABLE_NOW, state_partitions=_state_partitions(spark)).awaitTermination()
    latest = read_latest_values(spark, root, ["order_date"], f"order_date date, orders long, durations {MEAN_PARTS}")
    return latest.select(
        "order_date", "orders", mean_of_parts(F.col("durations")).alias("avg_delivery_min")
    ).orderBy(F.col("order_date").asc_nulls_first())


def late_event_audit(spark: SparkSession, data_dir: str, lag_seconds: int = 600) -> DataFrame:
    """Messages whose event time lags the partition's running maximum by over ``lag_seconds``.

    The audit goes over the event times twice, so they are read from the messages
    once and kept as a narrow table in the shared work folder.
    """
    event = ev.decoded_struct(F.col("value"))
    time = ev.known(event, lambda e: utc_seconds_timestamp(e["event_timestamp"]))
    timed = tables.messages(spark, data_dir).select("partition", "offset", time.alias("event_time"))
    return late_events(stored(timed, "event-times"), lag_seconds)


def batch_live_mean_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live monitor's mean of weather means against the batch mean."""
    batch_mean = tables.prepared(spark, data_dir).agg(rounded_mean(F.col("delivery_time_min")).alias("batch_mean"))
    live = mon.snapshot_kpis(read_snapshot(spark, monitor_run(spark, data_dir))).select(
        F.col("current_avg_delivery_min").alias("live_mean")
    )
    # At most one snapshot row: its mean, or null when the monitor wrote none.
    live_value = live.agg(F.max("live_mean").alias("live_mean"))
    both = batch_mean.withColumn("live_mean", live_value.scalar())
    exact = F.col("live_mean").try_cast("decimal(16,2)") - F.col("batch_mean").try_cast("decimal(16,2)")
    difference = F.coalesce(half_up_ratio(exact, F.lit(1), 2), F.col("live_mean") - F.col("batch_mean"))
    return both.select("batch_mean", "live_mean", difference.alias("difference"))
