"""Top-k selection with a 1-based position column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int = 10, position: str = "position") -> DataFrame:
    """The first ``k`` rows under ``order`` plus their position, 1 to ``k``.

    ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each task
    keeps only its own top ``k`` and the final merge sees ``k`` rows per task,
    so the numbering window runs over at most ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    numbered = head.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.orderBy(position)
