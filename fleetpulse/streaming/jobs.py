"""Structured Streaming jobs over the order topic.

Sources are Kafka in production and any file source with the same message
columns offline. Every job checkpoints its offsets and state under a folder
the caller names, so a restart resumes where the last committed micro-batch
ended and no message is counted twice. Sinks are idempotent per batch id:
each micro-batch overwrites only its own output, so a batch replayed after a
crash replaces what it wrote before.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.operators.events import decode_events, monitor_events, undecodable_messages
from fleetpulse.operators.monitor import (
    TRIGGER_SECONDS,
    build_history_entry,
    build_snapshot,
    running_weather_totals,
    weather_stats,
)
from fleetpulse.schema import MESSAGE_SCHEMA
from fleetpulse.sources.monitor_files import append_history, write_snapshot

AVAILABLE_NOW = "available-now"
# The weather monitor's state is one row per weather value: a handful of
# partitions holds it, whatever the session's shuffle setting.
WEATHER_STATE_PARTITIONS = 4
DEFAULT_TRIGGER = f"{TRIGGER_SECONDS} seconds"

Clock = Callable[[], datetime]


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


def read_order_stream(
    spark: SparkSession,
    fmt: str = "kafka",
    options: Mapping[str, str] | None = None,
    path: str | None = None,
    path_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to the order topic from the earliest offset.

    With ``fmt="kafka"`` pass ``kafka.bootstrap.servers`` and ``subscribe`` in
    ``options``; ``max_offsets_per_trigger`` caps how many messages one
    micro-batch takes, so a backlog is worked off in bounded batches. Any
    other format reads message files with the Kafka columns from ``path``
    (optionally filtered by ``path_glob``), oldest first.
    """
    reader = spark.readStream.format(fmt)
    if fmt == "kafka":
        reader = reader.option("startingOffsets", "earliest")
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    else:
        reader = reader.schema(MESSAGE_SCHEMA).option("latestFirst", "false")
        if path_glob:
            reader = reader.option("pathGlobFilter", path_glob)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if options:
        reader = reader.options(**options)
    return reader.load(path) if path else reader.load()


def start_query(
    writer, checkpoint: str, trigger: str, spark: SparkSession | None = None, state_partitions: int | None = None
) -> StreamingQuery:
    """Start a query; ``state_partitions`` sets its state partition count on first start.

    Spark fixes a stateful query's partition count from the session setting
    when the query first starts and keeps it in the checkpoint, so the
    setting is applied only around ``start()`` and restored at once.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger == AVAILABLE_NOW:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    if spark is None or state_partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def run_weather_monitor(
    messages: DataFrame,
    root: str,
    checkpoint: str | None = None,
    trigger: str = DEFAULT_TRIGGER,
    clock: Clock = utc_now,
    state_partitions: int | None = WEATHER_STATE_PARTITIONS,
) -> StreamingQuery:
    """Keep per-weather counts and mean minutes over the topic; publish each batch.

    The aggregation state is the count and exact duration sum per weather
    value, held in the state store and restored from the checkpoint. After
    each micro-batch the whole state (a handful of rows) is rolled up into a
    history entry for that batch id, written first, and then the snapshot.
    """
    totals = running_weather_totals(monitor_events(decode_events(messages)))

    def publish(state_batch: DataFrame, batch_id: int) -> None:
        at = clock().astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        state = weather_stats(state_batch).persist()
        try:
            append_history(build_history_entry(state, batch_id, at), root, batch_id)
            write_snapshot(build_snapshot(state, batch_id, at), root, batch_id)
        finally:
            state.unpersist()

    writer = totals.writeStream.outputMode("complete").foreachBatch(publish)
    return start_query(
        writer, checkpoint or f"{root.rstrip('/')}/_checkpoint", trigger, messages.sparkSession, state_partitions
    )


def changes_path(root: str, batch_id: int | None = None) -> str:
    base = f"{root.rstrip('/')}/changes"
    return base if batch_id is None else f"{base}/batch={batch_id}"


def run_keyed_aggregate(
    aggregated: DataFrame,
    root: str,
    checkpoint: str | None = None,
    trigger: str = DEFAULT_TRIGGER,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Run a streaming aggregation in update mode into a per-batch change log.

    Each micro-batch writes only the keys it changed, with their new running
    values, to its own folder (overwritten on replay). The current table is
    the newest change of every key; see ``read_latest_values``. Work per batch
    grows with the keys a batch touches, not with the whole state.
    """

    def publish(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(changes_path(root, batch_id))

    writer = aggregated.writeStream.outputMode("update").foreachBatch(publish)
    return start_query(
        writer, checkpoint or f"{root.rstrip('/')}/_checkpoint", trigger, aggregated.sparkSession, state_partitions
    )


def compacted_path(root: str, upto: int | None = None) -> str:
    base = f"{root.rstrip('/')}/compacted"
    return base if upto is None else f"{base}/upto={upto}"


def _change_log(spark: SparkSession, root: str, keys: list[str]) -> DataFrame | None:
    """Changes after the newest compaction, plus that compaction, as one log."""
    try:
        changes = spark.read.parquet(changes_path(root))
    except AnalysisException:
        changes = None
    try:
        compacted = spark.read.parquet(compacted_path(root))
    except AnalysisException:
        return changes
    newest = compacted.agg(F.max("upto")).scalar()
    base = compacted.where(F.col("upto") == newest).withColumnRenamed("upto", "batch")
    if changes is None:
        return base
    return base.unionByName(changes.where(F.col("batch") > newest))


def newest(row: Column) -> Column:
    """Aggregate: of the rows of a key, the one that was logged last."""
    return F.max_by(row, F.col("batch"))


def _folded(log: DataFrame, keys: list[str], pick: Callable[[Column], Column]) -> DataFrame:
    """One row per key of a log, the one that ``pick`` chooses."""
    values = [c for c in log.columns if c not in keys and c != "batch"]
    picked = log.groupBy(*keys).agg(pick(F.struct(*values)).alias("_v"))
    return picked.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def read_latest_values(
    spark: SparkSession, root: str, keys: list[str], schema: str, pick: Callable[[Column], Column] = newest
) -> DataFrame:
    """The current table of a change log: the newest value of every key, or the one that ``pick`` chooses.

    Reads the newest compaction (if any) and only the changes logged after it.
    ``schema`` is the DDL of the logged rows, used when nothing was logged.
    """
    log = _change_log(spark, root, keys)
    return spark.createDataFrame([], schema) if log is None else _folded(log, keys, pick)


def compact_change_log(
    spark: SparkSession, root: str, keys: list[str], upto: int, pick: Callable[[Column], Column] = newest
) -> str:
    """Fold the log up to micro-batch ``upto`` into one table and return its folder.

    ``upto`` must be a committed batch id (for example the query's last
    progress). Readers then skip every change folder up to it; the folders
    themselves are left for the operator's retention policy to remove.
    Writing the same ``upto`` again replaces that compaction.
    """
    log = _change_log(spark, root, keys)
    if log is None:
        raise ValueError(f"nothing logged under {root}")
    target = compacted_path(root, upto)
    _folded(log.where(F.col("batch") <= upto), keys, pick).write.mode("overwrite").parquet(target)
    return target


def run_quarantine(
    messages: DataFrame, target: str, checkpoint: str | None = None, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Write the messages the monitor cannot count, with the reason, apart from its output.

    A stateless append stream into Parquet files under ``target``; the file
    sink's own log makes each micro-batch's files appear exactly once.
    """
    writer = (
        undecodable_messages(messages)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", target)
    )
    return start_query(writer, checkpoint or f"{target.rstrip('/')}_checkpoint", trigger)
