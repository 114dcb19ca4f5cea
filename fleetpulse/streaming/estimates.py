"""Delivery times estimated for orders as they arrive on the topic.

The job loads a saved model and scores each event by itself, so it holds no state.
Spark's file sink records which files belong to which micro-batch: after a stop the
job goes on behind the last finished one, and no message is estimated twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.functions import duration_minutes, finite_number, one_json_object
from fleetpulse.operators.model import CATEGORIES, load_delivery_time_model, model_features
from fleetpulse.operators.prepare import trim_dimensions
from fleetpulse.schema import EVENT_FIELDS
from fleetpulse.streaming.jobs import DEFAULT_TRIGGER, start_query

SHORTEST_MIN = 1.0
ESTIMATE_SCHEMA = "partition int, offset long, order_id string, predicted_min double, delivery_time_min double"
_USED = {column: field for field, column in EVENT_FIELDS if column in (*CATEGORIES, "order_id", "rating", "time_taken")}
_EVENT = T.StructType([T.StructField(field, T.StringType()) for field in _USED.values()])


def order_conditions(messages: DataFrame) -> DataFrame:
    """What the model reads of each event, with ``partition``, ``offset``, ``order_id`` and ``delivery_time_min``.

    Messages that are not one UTF-8 JSON object are left out.
    """
    event = F.when(F.is_valid_utf8("value"), one_json_object(F.col("value").cast("string"), _EVENT))
    # Unlike a filter on the parsed event, this leaves no condition that would parse the message again.
    events = messages.select("partition", "offset", F.explode(F.filter(F.array(event), lambda e: e.isNotNull())).alias("event"))
    columns = events.select("partition", "offset", *[F.col("event")[field].alias(column) for column, field in _USED.items()])
    typed = columns.withColumns({"rating": finite_number(F.col("rating")), "delivery_time_min": duration_minutes(F.col("time_taken"))})
    return trim_dimensions(typed.drop("time_taken"), CATEGORIES)


def run_delivery_estimates(
    messages: DataFrame, model_path: str, root: str, checkpoint: str | None = None, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Estimate every event of the topic with the saved model; ``read_delivery_estimates`` reads what has arrived.

    No estimate is below ``SHORTEST_MIN`` minutes.
    """
    model, ratings = load_delivery_time_model(messages.sparkSession, model_path)
    scored = model.transform(model_features(order_conditions(messages), ratings.middle, ratings))
    minutes = F.greatest(F.col("prediction"), F.lit(SHORTEST_MIN)).alias("predicted_min")
    estimates = scored.select("partition", "offset", "order_id", minutes, "delivery_time_min")
    writer = estimates.writeStream.outputMode("append").format("parquet").option("path", f"{root.rstrip('/')}/estimates")
    return start_query(writer, checkpoint or f"{root.rstrip('/')}/_checkpoint", trigger)


def read_delivery_estimates(spark: SparkSession, root: str) -> DataFrame:
    """``(partition, offset, order_id, predicted_min, delivery_time_min)`` of every event estimated so far."""
    return spark.read.schema(ESTIMATE_SCHEMA).parquet(f"{root.rstrip('/')}/estimates")
