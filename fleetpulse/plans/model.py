"""The delivery-time model as queries: learn from earlier orders, estimate later ones, in a table or on the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators.model import (
    fit_delivery_time_model,
    predict_delivery_minutes,
    save_delivery_time_model,
    split_by_date,
)
from fleetpulse.plans import tables
from fleetpulse.plans.live import topic_stream
from fleetpulse.session import fresh_run_dir
from fleetpulse.streaming.estimates import read_delivery_estimates, run_delivery_estimates
from fleetpulse.streaming.jobs import AVAILABLE_NOW

CUTOFF = "2024-03-01"


def delivery_time_model(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Predicted minutes for every prepared order on or after ``cutoff``.

    The model learns only from orders dated before the cutoff.
    """
    train, test = split_by_date(tables.prepared(spark, data_dir), cutoff)
    model, ratings = fit_delivery_time_model(train)
    return predict_delivery_minutes(model, ratings, test)


def live_delivery_estimates(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Estimated minutes for every order event of the topic, by a model learned from the orders before ``cutoff``."""
    root = fresh_run_dir(spark, "delivery-estimates")
    train, _ = split_by_date(tables.prepared(spark, data_dir), cutoff)
    save_delivery_time_model(*fit_delivery_time_model(train), f"{root}/model")
    run_delivery_estimates(topic_stream(spark, data_dir), f"{root}/model", root, trigger=AVAILABLE_NOW).awaitTermination()
    return read_delivery_estimates(spark, root)
