"""Bringing the clean orders table up to date with orders that arrived later."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import duration_minutes
from fleetpulse.operators.events import strip_white
from fleetpulse.schema import CLEAN_COLUMNS


def replace_orders(clean: DataFrame, arrived: DataFrame) -> DataFrame:
    """The clean orders after the refresh: an arrived order replaces all rows of its id.

    All other rows stay as they are, repeats included. ``arrived`` has one row per
    order id, so a second refresh with the same orders changes nothing.
    """
    # Ids alone look small enough to broadcast, but then every task would hold all of them.
    kept = clean.join(arrived.select("order_id").hint("merge"), "order_id", "left_anti")
    return kept.select(*CLEAN_COLUMNS).unionByName(arrived.select(*CLEAN_COLUMNS))


def _compared(column: str) -> Column:
    """A value as far as a change of it matters: without outer white space, durations as minutes."""
    if column == "time_taken":
        return duration_minutes(F.col(column))
    return F.col(column) if column in ("rating", "order_date") else strip_white(F.col(column))


def order_changes(clean: DataFrame, arrived: DataFrame) -> DataFrame:
    """What a refresh would do: ``(order_id, replaced_rows, changed)`` per arrived order.

    ``changed`` names the columns in which a replaced row differs from the new one,
    in table order; it is empty for new orders. Null equals only null.
    """
    others = [c for c in CLEAN_COLUMNS if c != "order_id"]
    side = lambda df, name: df.select("order_id", F.struct(*[_compared(c).alias(c) for c in others]).alias(name))
    pairs = side(arrived, "new").join(side(clean, "old"), "order_id", "left")
    differs = [F.max(F.col("old").isNotNull() & ~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}"))).alias(c) for c in others]
    compared = pairs.groupBy("order_id").agg(F.count("old").alias("replaced_rows"), *differs)
    changed = F.array_compact(F.array(*[F.when(F.col(c), F.lit(c)) for c in others]))
    return compared.select("order_id", "replaced_rows", changed.alias("changed"))


def compare_factor_levels(before: DataFrame, after: DataFrame) -> DataFrame:
    """Orders and mean minutes of every factor level before and after a refresh, side by side.

    Both are results of ``duration_by_factor``. A level that one side lacks has 0
    orders and a null mean there; the null level is a level like others.
    """
    named = lambda df, when: df.select("factor", "level", F.col("orders").alias(f"orders_{when}"), F.col("avg_min").alias(f"avg_min_{when}"))
    sides = named(before, "before").unionByName(named(after, "after"), allowMissingColumns=True)
    both = lambda name: F.max(name).alias(name)
    orders = lambda when: F.coalesce(F.max(f"orders_{when}"), F.lit(0)).alias(f"orders_{when}")
    return sides.groupBy("factor", "level").agg(orders("before"), both("avg_min_before"), orders("after"), both("avg_min_after"))
