"""What each condition adds to delivery time when the others are equal.

Delivery time is explained as the overall mean plus one effect per level of each
factor, by least squares. Spark reduces the orders to one row per combination of
levels, then to the number of orders that two levels share. That table grows with
the levels, not with the orders, and the equations are solved from it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONDITIONS: tuple[str, ...] = ("weather", "traffic", "vehicle", "order_type", "festival", "city")
#: Columns with more levels hold free text, not conditions; 4,000 levels take 128 MB as equations.
MOST_LEVELS = 4000
# Smaller eigenvalues of the scaled equations belong to levels that no order tells apart.
_SINGULAR = 1e-10


def least_effects(shared: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """The effects with the least squared errors; of several solutions, the one with the least weighted squares.

    ``shared[i, j]`` counts the orders with both levels, ``sums[i]`` adds up the
    deviations from the overall mean of the orders with level ``i``. The weights are the levels' orders.
    """
    scale = 1 / np.sqrt(np.diag(shared))
    values, vectors = np.linalg.eigh(shared * scale * scale[:, None])
    inverse = np.where(values > _SINGULAR * values.max(), 1 / np.where(values == 0, 1, values), 0)
    return scale * (vectors @ (inverse * (vectors.T @ (scale * sums))))


def condition_effects(orders: DataFrame, factors: Sequence[str] = CONDITIONS, most_levels: int = MOST_LEVELS) -> DataFrame:
    """``(factor, level, orders, avg_min, adjusted_min)`` for every level of every factor.

    ``avg_min`` is the level's plain mean, ``adjusted_min`` the overall mean plus its
    effect. Null is a level of its own. More than ``most_levels`` levels raise an error.
    """
    spark, schema = orders.sparkSession, "factor string, level string, orders long, avg_min double, adjusted_min double"
    minutes = F.col("delivery_time_min")
    level = lambda c: F.struct(F.lit(c).alias("factor"), F.col(c).alias("level"))
    levels = (
        orders.select(minutes, F.explode(F.array(*map(level, factors))).alias("at"))
        .groupBy("at")
        .agg(F.count(F.lit(1)).alias("orders"), F.avg(minutes).alias("avg_min"))
        .select("at.*", "orders", "avg_min")
    )
    rows = levels.limit(most_levels + 1).collect()
    if len(rows) > most_levels:
        raise ValueError(f"the factors {', '.join(factors)} have more than {most_levels} levels")
    if not rows:
        return spark.createDataFrame([], schema)
    place = {(r.factor, r.level): i for i, r in enumerate(rows)}
    counts, means = np.array([r.orders for r in rows], float), np.array([r.avg_min for r in rows])
    first = np.array([r.factor == factors[0] for r in rows])
    overall = float(np.average(means[first], weights=counts[first]))

    combinations = orders.groupBy(*factors).agg(F.count(F.lit(1)).alias("orders"))
    pairs = [F.struct(level(a).alias("a"), level(b).alias("b")) for i, a in enumerate(factors) for b in factors[i + 1 :]]
    shared = np.diag(counts)
    if pairs:
        together = combinations.select("orders", F.explode(F.array(*pairs)).alias("pair")).groupBy("pair").agg(F.sum("orders").alias("orders"))
        for pair, n in together.toLocalIterator():
            i, j = place[tuple(pair.a)], place[tuple(pair.b)]
            shared[i, j] = shared[j, i] = n
    adjusted = overall + least_effects(shared, counts * (means - overall))
    return spark.createDataFrame([(*r, float(x)) for r, x in zip(rows, adjusted)], schema)
