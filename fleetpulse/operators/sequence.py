"""Order-dependent operators over long sequences, without a single-task window.

A window ordered over a whole topic partition or a whole log would sort every
row in one task. These operators split the sequence into blocks of the order
key (``key div block_size``), solve each block with a window partitioned by
block, and carry what earlier blocks contribute through a small per-block
table: one row per block, so it is ``block_size`` times smaller than the
input and is itself windowed per sequence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1_000_000


def _block(order_col: str, block_size: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(block_size)).cast("long")


def running_max_before(
    df: DataFrame,
    sequence_cols: Sequence[str],
    order_col: str,
    value_col: str,
    out_col: str = "prior_max",
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add the greatest ``value_col`` among earlier rows of the same sequence.

    Earlier means a lower ``order_col`` within the same ``sequence_cols``; null
    values never raise the maximum, and the first row gets null. The input is
    read twice: once into a per-block maximum (combined map-side, so only one
    row per block and task is shuffled) and once for the ordered window.
    """
    keyed = df.withColumn("_block", _block(order_col, block_size))
    seq = list(sequence_cols)
    per_block = keyed.groupBy(*seq, "_block").agg(F.max(value_col).alias("_block_max"))
    carried = per_block.withColumn(
        "_carry",
        F.max("_block_max").over(
            Window.partitionBy(*seq).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).drop("_block_max")
    inside = Window.partitionBy(*seq, "_block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (
        keyed.join(carried, [*seq, "_block"], "left")
        .withColumn(out_col, F.greatest(F.col("_carry"), F.max(value_col).over(inside)))
        .drop("_block", "_carry")
    )


def previous_row(
    df: DataFrame,
    order_col: str,
    value_cols: Sequence[str],
    prefix: str = "prev_",
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add the values of the row with the next lower ``order_col`` (keys unique).

    Gaps in the order key are skipped over; the lowest row gets nulls.
    """
    keyed = df.withColumn("_block", _block(order_col, block_size))
    payload = F.struct(*[F.col(c) for c in value_cols])
    last_of_block = keyed.groupBy("_block").agg(F.max_by(payload, F.col(order_col)).alias("_last"))
    carried = last_of_block.withColumn("_carry", F.lag("_last").over(Window.orderBy("_block"))).drop("_last")
    inside = Window.partitionBy("_block").orderBy(order_col)
    prev = F.coalesce(F.lag(payload).over(inside), F.col("_carry"))
    out = keyed.join(carried, ["_block"], "left").withColumn("_prev", prev)
    return out.select(
        *df.columns, *[F.col(f"_prev.{c}").alias(f"{prefix}{c}") for c in value_cols]
    )


def global_position(
    df: DataFrame,
    order_col: str,
    descending: bool = False,
    out_col: str = "position",
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add a 1-based position in ``order_col`` order (keys unique) across all rows."""
    keyed = df.withColumn("_block", _block(order_col, block_size))
    counts = keyed.groupBy("_block").agg(F.count(F.lit(1)).alias("_n"))
    block_order = F.col("_block").desc() if descending else F.col("_block").asc()
    before = counts.withColumn(
        "_before",
        F.coalesce(
            F.sum("_n").over(Window.orderBy(block_order).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop("_n")
    row_order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    inside = F.row_number().over(Window.partitionBy("_block").orderBy(row_order))
    return (
        keyed.join(before, ["_block"], "left")
        .withColumn(out_col, (F.col("_before") + inside).cast("long"))
        .drop("_block", "_before")
    )


def late_events(timed: DataFrame, lag_seconds: int = 600, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Messages whose event time is over ``lag_seconds`` behind their partition so far.

    ``timed`` holds ``partition``, ``offset`` and a non-null ``event_time``.
    Returns ``(partition, offset, event_time, behind_seconds)``.
    """
    with_max = running_max_before(timed, ["partition"], "offset", "event_time", block_size=block_size)
    behind = F.unix_seconds(F.col("prior_max")) - F.unix_seconds(F.col("event_time"))
    return (
        with_max.withColumn("behind_seconds", behind.cast("long"))
        .where(F.col("behind_seconds") > lag_seconds)
        .select("partition", "offset", "event_time", "behind_seconds")
    )
