"""The order topic as a batch source and as a sink for keyed order events."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.schema import MESSAGE_SCHEMA

DEFAULT_TOPIC = "delivery-orders"


def publish_events(
    events: DataFrame,
    fmt: str = "kafka",
    options: Mapping[str, str] | None = None,
    target: str | None = None,
    topic: str = DEFAULT_TOPIC,
) -> None:
    """Write ``(key, value)`` events to the order topic.

    With Kafka every write waits for full acknowledgement from the replicas
    (``acks=all``). Any other format writes ``(key, value, topic)`` message
    files to ``target``.
    """
    messages = events.select("key", "value", F.lit(topic).alias("topic"))
    if fmt == "kafka":
        writer = messages.write.format("kafka").option("kafka.acks", "all").option("topic", topic)
        if options:
            writer = writer.options(**options)
        writer.save()
    else:
        messages.write.mode("overwrite").format(fmt).save(target)


def read_order_messages(
    spark: SparkSession,
    fmt: str = "kafka",
    options: Mapping[str, str] | None = None,
    path: str | None = None,
) -> DataFrame:
    """Every message of the order topic as a static table, for audits.

    With Kafka it reads from the earliest to the latest offsets (pass
    ``kafka.bootstrap.servers`` and ``subscribe`` in ``options``); any other
    format reads message files with the same columns from ``path``.
    """
    if fmt == "kafka":
        reader = spark.read.format("kafka").option("startingOffsets", "earliest").option("endingOffsets", "latest")
        return reader.options(**(options or {})).load()
    reader = spark.read.format(fmt).options(**(options or {}))
    df = reader.load(path)
    return df.select([F.col(f.name).cast(f.dataType) for f in MESSAGE_SCHEMA.fields])
