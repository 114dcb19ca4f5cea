"""Landing the order topic as an order table: each order once, incomplete messages apart.

Each micro-batch writes two things to its own folders, overwritten when the batch
is replayed: the earliest message of every complete order in it, and the messages
that are no complete orders, with the reason. The order table is the earliest
landed message of each order id, whichever batch it came in, so a copy that
arrives late but was sent first still wins. Nothing is held in streaming state, and
lateness drops nothing. ``compact_change_log`` with ``earliest`` folds the log up.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.functions import finite_number, missing_to_null, one_json_object
from fleetpulse.schema import CLEAN_SCHEMA, EVENT_FIELDS, REQUIRED_COLUMNS
from fleetpulse.streaming.jobs import DEFAULT_TRIGGER, changes_path, read_latest_values, start_query

_EVENT = T.StructType([T.StructField(field, T.StringType()) for field, _ in EVENT_FIELDS])
_CLOCK = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_LANDED = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in CLEAN_SCHEMA)}, place struct<timestamp: timestamp, partition: int, offset: bigint>"


def earliest(row: Column) -> Column:
    """Aggregate: of the rows of an order, the one whose message is the earliest."""
    return F.min_by(row, row["place"])


def _order_or_reason(event: Column) -> Column:
    """A struct of the clean order that an event holds, and of the rule that it breaks, if any."""
    values = {column: missing_to_null(event[field]) for field, column in EVENT_FIELDS}
    complete = F.lit(True)
    for column in REQUIRED_COLUMNS:
        complete = complete & values[column].isNotNull()
    timed = values["time_ordered"].rlike(_CLOCK) & values["time_picked"].rlike(_CLOCK)
    day = F.when(values["order_date"].rlike(_DAY), F.try_to_date(values["order_date"], "yyyy-MM-dd"))
    typed = values | {"order_date": day, "rating": finite_number(values["rating"])}
    reason = (
        F.when(event.isNull(), "malformed")
        .when(~complete, "incomplete")
        .when(~timed, "bad_time")
        .when(typed["order_date"].isNull(), "bad_date")
        .when(typed["rating"].isNull(), "bad_rating")
    )
    return F.struct(reason.alias("reason"), F.struct(*[typed[c].alias(c) for c in CLEAN_SCHEMA.names]).alias("order"))


def checked_orders(messages: DataFrame) -> DataFrame:
    """Each message's ``place``, ``value``, ``order`` (columns of the clean table) and ``reason``, null for complete orders.

    A complete order is one UTF-8 JSON object with every required column filled, a
    real date, two clock times and a finite rating. Missing-value tokens count as
    missing. All text is kept exactly; the delivery time may be unreadable.
    """
    value = F.col("value")
    event = F.when(F.is_valid_utf8(value), one_json_object(value.cast("string"), _EVENT))
    checked = F.transform(F.array(event), _order_or_reason)[0]
    parsed = messages.select(F.struct("timestamp", "partition", "offset").alias("place"), "value", checked.alias("checked"))
    return parsed.select("place", "value", "checked.order", "checked.reason")


def quarantine_path(root: str, batch_id: int | None = None) -> str:
    base = f"{root.rstrip('/')}/quarantine"
    return base if batch_id is None else f"{base}/batch={batch_id}"


def run_order_landing(
    messages: DataFrame, root: str, checkpoint: str | None = None, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Land the topic under ``root``; ``read_landed_orders`` and ``read_quarantine`` read what has arrived."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)  # parsed once for both outputs
        try:
            orders = batch.where("reason IS NULL").select("order.*", "place")
            first = orders.groupBy("order_id").agg(earliest(F.struct(*orders.columns)).alias("first")).select("first.*")
            first.write.mode("overwrite").parquet(changes_path(root, batch_id))
            rejected = batch.where("reason IS NOT NULL").select("place.partition", "place.offset", "reason", "value")
            rejected.write.mode("overwrite").parquet(quarantine_path(root, batch_id))
        finally:
            batch.unpersist()

    writer = checked_orders(messages).writeStream.outputMode("append").foreachBatch(publish)
    return start_query(writer, checkpoint or f"{root.rstrip('/')}/_checkpoint", trigger)


def read_landed_orders(spark: SparkSession, root: str) -> DataFrame:
    """The landed orders with the columns of the clean table, one row per order id."""
    return read_latest_values(spark, root, ["order_id"], _LANDED, earliest).select(*CLEAN_SCHEMA.names)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """``(partition, offset, reason, value)`` of every message that is no complete order."""
    return spark.read.schema("partition int, offset long, reason string, value binary").parquet(f"{quarantine_path(root)}/*")
