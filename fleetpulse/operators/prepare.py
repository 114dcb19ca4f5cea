"""Preparation of clean orders for the batch reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import duration_minutes, strip_spaces
from fleetpulse.schema import REPORT_DIMENSIONS

PREPARED_COLUMNS: tuple[str, ...] = (
    "order_id",
    "courier_id",
    "rating",
    "order_date",
    "weather",
    "traffic",
    "order_type",
    "vehicle",
    "festival",
    "city",
    "delivery_time_min",
)


def parse_duration(df: DataFrame, source: str = "time_taken", strict: bool = False) -> DataFrame:
    """Add ``delivery_time_min`` parsed from the duration text."""
    return df.withColumn("delivery_time_min", duration_minutes(F.col(source), strict))


def trim_dimensions(df: DataFrame, columns: Sequence[str] = REPORT_DIMENSIONS) -> DataFrame:
    """Strip U+0020 spaces around the category columns that are present."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: strip_spaces(F.col(c)) for c in present})


def positive_duration(c: Column) -> Column:
    """The batch rule: a known duration above zero (false, never null, otherwise)."""
    return F.coalesce(c > 0, F.lit(False))


def filter_positive_duration(df: DataFrame) -> DataFrame:
    """Batch rule: keep rows whose duration is known and above zero."""
    return df.where(positive_duration(F.col("delivery_time_min")))


def filter_known_duration(df: DataFrame) -> DataFrame:
    """Stream rule: keep rows whose duration is known; zero and negatives stay."""
    return df.where(F.col("delivery_time_min").isNotNull())


def prepare_orders(clean: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The batch reports' valid records: positive duration, trimmed categories.

    ``keep`` names clean-order columns to carry along, such as the clock times.
    """
    return (
        clean.transform(parse_duration)
        .transform(trim_dimensions)
        .transform(filter_positive_duration)
        .select(*PREPARED_COLUMNS, *[c for c in keep if c not in PREPARED_COLUMNS])
    )
