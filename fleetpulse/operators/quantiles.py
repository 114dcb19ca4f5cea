"""Exact quantiles without one task that sees all values.

Rows are first counted per distinct value. The values fall into bands by their
order of magnitude, a few hundred thousand at most, whose totals tell in which
band each wanted rank lies. Only the values of these few bands are then counted up
in order, each band by itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bands per factor of e, so a band spans a thousandth of its values; the
# logarithms of all doubles lie within 746 of zero.
_BANDS = 1000
_MIDDLE = 800 * _BANDS


def _band(value: Column) -> Column:
    """A number that never falls as the value rises."""
    size = F.floor(F.ln(F.abs(value)) * _BANDS) + _MIDDLE
    return F.when(value > 0, size).when(value < 0, -size).otherwise(F.lit(0)).cast("int")


def nearest_rank_quantiles(df: DataFrame, column: str, quantiles: Sequence[float]) -> DataFrame:
    """One row with the array ``quantiles``: each the smallest value with at least ``q * n`` values at or below it.

    Nulls are left out; without values the array holds nulls. Quantiles count to
    six decimal places.
    """
    value = F.col(column).cast("double")
    counts = df.select(value.alias("value")).where("value IS NOT NULL").groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    banded = counts.withColumn("band", _band(F.col("value")))
    parts = [round(q * 1_000_000) for q in quantiles]
    ranks = [F.greatest(F.ceil(F.col("total").cast("decimal(20,0)") * part / 1_000_000).cast("long"), F.lit(1)) for part in parts]
    holds = [(rank > F.col("below")) & (rank <= F.col("below") + F.col("n")) for rank in ranks]

    in_order = Window.orderBy("band")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    everything = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bands = banded.groupBy("band").agg(F.sum("n").alias("n")).select(
        "band", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("below"), F.sum("n").over(everything).alias("total")
    )
    # At most as many bands as quantiles are left.
    chosen = bands.where(reduce(or_, holds)).select("band", "below", "total")
    inside = Window.partitionBy("band").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    placed = banded.join(F.broadcast(chosen), "band").select(
        "value", "n", "total", (F.col("below") + F.coalesce(F.sum("n").over(inside), F.lit(0))).alias("below")
    )
    return placed.agg(F.array(*[F.min(F.when(here, F.col("value"))) for here in holds]).alias("quantiles"))
