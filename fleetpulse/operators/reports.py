"""The batch reports on prepared orders: grouped summaries, couriers, the distribution.

Every summary is a hash aggregation of a count and an exact decimal sum, so
Spark combines partial results on the map side: a hot courier or a dominant
weather value is reduced inside each task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions import exact_mean, exact_sum, finite_number, half_up_ratio, half_up_round, minute_of_day, rounded_mean
from fleetpulse.functions.numbers import EXACT_BELOW
from fleetpulse.operators.events import strip_white
from fleetpulse.operators.quantiles import nearest_rank_quantiles
from fleetpulse.operators.ranking import top_k
from fleetpulse.schema import FACTORS

MEASURE = "delivery_time_min"
QUANTILES: tuple[float, ...] = (0.25, 0.5, 0.75, 0.9, 0.95)
QUANTILE_NAMES: tuple[str, ...] = ("p25", "p50_median", "p75", "p90", "p95")
# Rank accuracy of the approximate quantile sketch: relative error 1/10000.
SKETCH_ACCURACY = 10000
EARTH_RADIUS_KM = 6371
DISTANCE_BAND_KM = 5
LAST_BAND_KM = 20


def _asc(name: str) -> Column:
    return F.col(name).asc_nulls_first()


def grouped_summary(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys``, ``avg_min`` (mean minutes, half up to 2 places) and ``orders`` per group.

    A null key is its own group; keys compare exactly.
    """
    return df.groupBy(*keys).agg(rounded_mean(F.col(MEASURE)).alias("avg_min"), F.count(F.lit(1)).alias("orders"))


def duration_by_factor(df: DataFrame, factors: Sequence[str] = FACTORS) -> DataFrame:
    """``(factor, level, avg_min, orders)`` for every level of every factor present.

    The factor columns are unpivoted so all factors come from one scan and one
    shuffle. Rows are listed by factor, slowest level first.
    """
    present = [f for f in factors if f in df.columns]
    long_form = df.select(*present, MEASURE).unpivot([MEASURE], present, "factor", "level")
    return grouped_summary(long_form, ["factor", "level"]).orderBy(
        "factor", F.col("avg_min").desc(), _asc("level")
    )


def duration_by_order_type(df: DataFrame) -> DataFrame:
    """Mean minutes and orders per order type, slowest first."""
    return grouped_summary(df, ["order_type"]).orderBy(F.col("avg_min").desc(), _asc("order_type"))


def duration_by_vehicle(df: DataFrame) -> DataFrame:
    """Mean minutes and orders per vehicle type, fastest first."""
    return grouped_summary(df, ["vehicle"]).orderBy(F.col("avg_min").asc(), _asc("vehicle"))


def duration_by_traffic(df: DataFrame) -> DataFrame:
    """Mean minutes and orders per traffic density, slowest first; no baseline subtracted."""
    return grouped_summary(df, ["traffic"]).orderBy(F.col("avg_min").desc(), _asc("traffic"))


def duration_by_festival(df: DataFrame) -> DataFrame:
    """Mean minutes and orders on festival and normal days."""
    return grouped_summary(df, ["festival"])


def duration_by_weather_traffic(df: DataFrame) -> DataFrame:
    """Mean minutes and orders for every observed weather and traffic pair, slowest first."""
    return grouped_summary(df, ["weather", "traffic"]).orderBy(
        F.col("avg_min").desc(), _asc("weather"), _asc("traffic")
    )


def duration_by_order_date(df: DataFrame) -> DataFrame:
    """Mean minutes and orders per order date, in date order."""
    return grouped_summary(df, ["order_date"]).orderBy(_asc("order_date"))


def worst_conditions(pairs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` slowest weather and traffic pairs of ``duration_by_weather_traffic``."""
    return top_k(pairs, [F.col("avg_min").desc(), _asc("weather"), _asc("traffic")], k)


def filter_min_orders(groups: DataFrame, n: int = 5) -> DataFrame:
    """Keep groups with at least ``n`` orders (a HAVING on the ``orders`` column)."""
    return groups.where(F.col("orders") >= n)


def courier_scorecard(df: DataFrame, min_orders: int = 5) -> DataFrame:
    """``(courier_id, avg_rating, avg_min, orders)`` for couriers with ``min_orders`` or more.

    A null rating is left out of the rating mean but its order still counts.
    """
    couriers = df.groupBy("courier_id").agg(
        rounded_mean(F.col("rating")).alias("avg_rating"),
        rounded_mean(F.col(MEASURE)).alias("avg_min"),
        F.count(F.lit(1)).alias("orders"),
    )
    return filter_min_orders(couriers, min_orders)


def top_couriers(scorecard: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` couriers with the highest rounded mean rating; speed plays no part."""
    return top_k(scorecard, [F.col("avg_rating").desc_nulls_last(), F.col("courier_id").asc()], k)


def bottom_couriers(scorecard: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` couriers with the lowest rounded mean rating, a null mean first."""
    return top_k(scorecard, [F.col("avg_rating").asc_nulls_first(), F.col("courier_id").asc()], k)


def busiest_couriers(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` couriers with the most orders, with their mean minutes."""
    summary = grouped_summary(df, ["courier_id"]).select("courier_id", "orders", "avg_min")
    return top_k(summary, [F.col("orders").desc(), _asc("courier_id")], k)


def slowest_couriers_by_traffic(df: DataFrame, k: int = 10, min_orders: int = 5) -> DataFrame:
    """The ``k`` couriers with the highest mean minutes at each traffic level.

    Only couriers with ``min_orders`` orders at that level count, so a slow
    courier is not confused with a slow road. Ties go to the smaller id.
    """
    groups = filter_min_orders(grouped_summary(df, ["traffic", "courier_id"]), min_orders)
    slowest = Window.partitionBy("traffic").orderBy(F.col("avg_min").desc(), F.col("courier_id").asc())
    ranked = groups.withColumn("position", F.row_number().over(slowest)).where(F.col("position") <= k)
    return ranked.select("traffic", "position", "courier_id", "avg_min", "orders")


def courier_vs_conditions(df: DataFrame, min_orders: int = 5) -> DataFrame:
    """Each courier's mean minutes against what is usual under the same conditions.

    The usual time of an order is the mean over all orders with its weather,
    traffic, vehicle and festival. A ``ratio`` above 1 means slower than usual.
    Orders are first summed per courier and conditions; only these sums meet the
    means again, so no order row is joined.
    """
    conditions = ["weather", "traffic", "vehicle", "festival"]
    sums = df.groupBy("courier_id", *conditions).agg(F.sum(MEASURE).alias("minutes"), F.count(F.lit(1)).alias("orders"))
    usual = sums.groupBy(*[F.col(c).alias(f"_{c}") for c in conditions]).agg((F.sum("minutes") / F.sum("orders")).alias("usual"))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in conditions])
    couriers = sums.join(usual, same).groupBy("courier_id").agg(
        F.sum("orders").alias("orders"),
        (F.sum("minutes") / F.sum("orders")).alias("avg_min"),
        (F.sum(F.col("usual") * F.col("orders")) / F.sum("orders")).alias("expected_min"),
    )
    return filter_min_orders(couriers, min_orders).withColumn("ratio", F.col("avg_min") / F.col("expected_min"))


def _known_degrees(text: Column, most: float) -> Column:
    degrees = finite_number(strip_white(text))
    return F.when(F.abs(degrees) <= most, degrees)


def known_place(name: str) -> tuple[Column, Column]:
    """Latitude and longitude in degrees of a place given as text; both null if one is missing or impossible.

    The point 0, 0 stands for an unknown place.
    """
    lat, lon = _known_degrees(F.col(f"{name}_lat"), 90), _known_degrees(F.col(f"{name}_lon"), 180)
    known = ~((lat == 0) & (lon == 0))
    return F.when(known, lat), F.when(known, lon)


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Kilometres between two places given in degrees."""
    lat1, lon1, lat2, lon2 = map(F.radians, (lat1, lon1, lat2, lon2))
    half = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(half > 1, 1.0).otherwise(half)))


def duration_by_distance(df: DataFrame) -> DataFrame:
    """Orders, mean kilometres and mean minutes per band of five kilometres, the last one open-ended.

    ``df`` holds prepared orders with their four coordinates as text. Orders of
    unknown distance are a band of their own, without bounds.
    """
    km = F.col("km")
    band = F.least(F.floor(km / DISTANCE_BAND_KM) * DISTANCE_BAND_KM, F.lit(LAST_BAND_KM)).cast("int")
    bands = df.select(MEASURE, great_circle_km(*known_place("restaurant"), *known_place("drop")).alias("km")).groupBy(F.when(km.isNotNull(), band).alias("from_km"))
    return bands.agg(
        F.count(F.lit(1)).alias("orders"), F.avg("km").alias("avg_km"), rounded_mean(F.col(MEASURE)).alias("avg_min")
    ).orderBy(_asc("from_km"))


def courier_cohort_gap(top: DataFrame, bottom: DataFrame) -> DataFrame:
    """Unweighted mean of ``avg_min`` over the top and over the bottom courier lists."""

    def cohort(name: str, listed: DataFrame) -> DataFrame:
        return listed.agg(
            F.count(F.lit(1)).alias("couriers"),
            rounded_mean(F.col("avg_min")).alias("avg_min"),
        ).select(F.lit(name).alias("cohort"), "couriers", "avg_min")

    return cohort("top", top).unionByName(cohort("bottom", bottom))


def rating_speed_correlation(df: DataFrame, min_orders: int = 5) -> DataFrame:
    """Pearson correlation of courier mean rating against courier mean minutes.

    Over couriers with ``min_orders`` or more orders and a known mean rating;
    null with fewer than two such couriers or when either mean has no variance.
    """
    per_courier = (
        df.groupBy("courier_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            # exact means: equal ones must not differ in their last digit
            exact_mean(F.col("rating")).alias("mean_rating"),
            exact_mean(F.col(MEASURE)).alias("mean_min"),
        )
        .where((F.col("orders") >= min_orders) & F.col("mean_rating").isNotNull())
    )
    stats = per_courier.agg(
        F.count(F.lit(1)).alias("couriers"),
        F.try_divide(
            F.covar_pop("mean_rating", "mean_min"), F.stddev_pop("mean_rating") * F.stddev_pop("mean_min")
        ).alias("_r"),
        (F.max("mean_rating") > F.min("mean_rating")).alias("_vr"),
        (F.max("mean_min") > F.min("mean_min")).alias("_vm"),
    )
    defined = (F.col("couriers") >= 2) & F.col("_vr") & F.col("_vm") & ~F.isnan("_r")
    return stats.select("couriers", F.when(defined, F.col("_r")).alias("correlation"))


def festival_gap(df: DataFrame) -> DataFrame:
    """Mean minutes on festival (``Yes``) and normal (``No``) days, and their gap."""
    yes = F.col("festival") == "Yes"
    no = F.col("festival") == "No"
    sums = df.agg(
        exact_sum(F.when(yes, F.col(MEASURE))).alias("_sy"),
        F.count(F.when(yes, F.col(MEASURE))).alias("_ny"),
        exact_sum(F.when(no, F.col(MEASURE))).alias("_sn"),
        F.count(F.when(no, F.col(MEASURE))).alias("_nn"),
        rounded_mean(F.when(yes, F.col(MEASURE))).alias("yes_avg_min"),
        rounded_mean(F.when(no, F.col(MEASURE))).alias("no_avg_min"),
        F.max(F.when(yes | no, F.abs(F.col(MEASURE)))).alias("_largest"),
    )
    # yes mean - no mean = (Sy * nn - Sn * ny) / (ny * nn), rounded once, exactly.
    gap_num = F.col("_sy") * F.col("_nn").cast("decimal(20,0)") - F.col("_sn") * F.col("_ny").cast(
        "decimal(20,0)"
    )
    gap_den = F.col("_ny").cast("decimal(19,0)") * F.col("_nn")
    exact = (F.col("_ny") > 0) & (F.col("_nn") > 0) & (F.col("_largest") < EXACT_BELOW)
    gap = F.when(exact, half_up_ratio(gap_num, gap_den, 2)).otherwise(F.col("yes_avg_min") - F.col("no_avg_min"))
    return sums.select("yes_avg_min", "no_avg_min", gap.alias("gap_min"))


def factor_spread_ranking(factor_summary: DataFrame) -> DataFrame:
    """Rank factors by the spread between their slowest and fastest level.

    Ties between levels go to the smallest level text, a null level last; ties
    in spread go to the smaller factor name. Works on the small per-level
    summary, never on order rows.
    """
    level_last = F.col("level").isNull()
    mean = F.col("avg_min")
    per_factor = factor_summary.groupBy("factor").agg(
        F.count(F.lit(1)).alias("levels"),
        F.min_by("level", F.struct(-mean, level_last, F.col("level"))).alias("slowest_level"),
        F.min_by("level", F.struct(mean, level_last, F.col("level"))).alias("fastest_level"),
        (F.max(mean) - F.min(mean)).alias("_spread"),
    )
    ranked = per_factor.withColumn("spread", half_up_round(F.col("_spread"), 2)).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("spread").desc(), F.col("factor").asc())).cast("int")
    )
    return ranked.select("factor", "levels", "slowest_level", "fastest_level", "spread", "rank").orderBy("rank")


def duration_distribution(df: DataFrame, exact: bool = False) -> DataFrame:
    """One row: mean, sample deviation, extremes, five quantiles and the row count.

    The approximate quantiles come from one sketch per task, merged once; the
    exact ones are nearest-rank quantiles (the smallest value with at least
    ``q * n`` rows at or below it). No rows give a count of 0 and nulls.
    """
    x = F.col(MEASURE)
    if exact:
        values = nearest_rank_quantiles(df, MEASURE, QUANTILES).scalar()
    else:
        values = F.percentile_approx(x, list(QUANTILES), SKETCH_ACCURACY)
    stats = df.agg(
        rounded_mean(x).alias("mean"),
        F.stddev_samp(x).alias("_sd"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
        values.alias("_quantiles"),
        F.count(F.lit(1)).alias("total_orders"),
    )
    return stats.select(
        "mean",
        half_up_round(F.col("_sd"), 2).alias("std_dev"),
        F.col("min").cast("double"),
        F.col("max").cast("double"),
        *[F.get("_quantiles", F.lit(i)).cast("double").alias(n) for i, n in enumerate(QUANTILE_NAMES)],
        "total_orders",
    )


def with_p90(df: DataFrame, q: float = 0.9, exact: bool = True) -> DataFrame:
    """Attach the ``q`` quantile of delivery time to every row, as column ``p90``.

    Exact is the nearest-rank quantile; ``exact=False`` takes the sketch's
    approximate value instead. The threshold is a scalar subquery: one
    aggregation job whose single value every task then reads, with no join
    against the rows.
    """
    if exact:
        threshold = nearest_rank_quantiles(df, MEASURE, [q]).select(F.col("quantiles")[0])
    else:
        threshold = df.agg(F.percentile_approx(F.col(MEASURE), q, SKETCH_ACCURACY).cast("double"))
    return df.withColumn("p90", threshold.scalar())


def filter_slow_tail(df: DataFrame, q: float = 0.9, exact: bool = True) -> DataFrame:
    """Rows at or above the ``q`` quantile of delivery time, all columns kept, plus ``p90``.

    Ties at the cut all stay, so the share can exceed ``1 - q``.
    """
    return with_p90(df, q, exact).where(F.col(MEASURE) >= F.col("p90"))


def slow_tail_orders(df: DataFrame, q: float = 0.9, exact: bool = True) -> DataFrame:
    """Prepared orders at or above the ``q`` quantile; ties at the cut all stay."""
    return filter_slow_tail(df, q, exact).select(
        "order_id", "courier_id", "weather", "traffic", "vehicle", MEASURE, "p90"
    )


def bottleneck_conditions(slow: DataFrame) -> DataFrame:
    """Slow-tail orders per weather, traffic and vehicle combination, largest first."""
    return (
        slow.groupBy("weather", "traffic", "vehicle")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), _asc("weather"), _asc("traffic"), _asc("vehicle"))
    )


def top_bottlenecks(bottlenecks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` combinations holding the most slow-tail orders."""
    return top_k(bottlenecks, [F.col("count").desc(), _asc("weather"), _asc("traffic"), _asc("vehicle")], k)


def bottleneck_rates(df: DataFrame, q: float = 0.9) -> DataFrame:
    """Per combination: orders, slow orders and the slow share, half up to 4 places."""
    return (
        with_p90(df, q)
        .groupBy("weather", "traffic", "vehicle")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col(MEASURE) >= F.col("p90")).alias("slow_orders"),
        )
        .withColumn("slow_share", half_up_ratio(F.col("slow_orders"), F.col("orders"), 4))
    )


def duration_quantiles_by_traffic(df: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of delivery time per traffic level.

    Each group keeps a bounded quantile sketch, so a dominant traffic level
    costs no more memory than a rare one.
    """
    sketch = F.percentile_approx(F.col(MEASURE), [0.5, 0.9], SKETCH_ACCURACY)
    return (
        df.groupBy("traffic")
        .agg(F.count(F.lit(1)).alias("orders"), sketch.alias("_q"))
        .select("traffic", "orders", F.col("_q")[0].cast("double").alias("p50"), F.col("_q")[1].cast("double").alias("p90"))
    )


def pickup_delay(ordered: Column, picked: Column) -> Column:
    """Signed minutes from order to pickup, taken the short way round midnight.

    A pickup at 00:05 of an order placed at 23:55 is 10 minutes; a pickup
    clocked before its order gives a negative delay.
    """
    diff = minute_of_day(picked) - minute_of_day(ordered)
    return F.pmod(diff + F.lit(720), F.lit(1440)) - F.lit(720)


def pickup_delay_by_traffic(clean: DataFrame) -> DataFrame:
    """Per traffic level (spaces trimmed): orders, mean and largest pickup delay.

    Over every clean order, whatever its delivery time; the mean is rounded
    half up to 2 places. Slowest pickup first.
    """
    delays = clean.select(
        F.trim(F.col("traffic")).alias("traffic"),
        pickup_delay(F.col("time_ordered"), F.col("time_picked")).alias("delay"),
    )
    return (
        delays.groupBy("traffic")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            rounded_mean(F.col("delay")).alias("avg_pickup_min"),
            F.max("delay").cast("long").alias("max_pickup_min"),
        )
        .orderBy(F.col("avg_pickup_min").desc(), _asc("traffic"))
    )


def duration_by_hour_of_day(prepared_with_times: DataFrame) -> DataFrame:
    """Mean delivery minutes and orders per hour of the order time (0-23), in hour order."""
    with_hour = prepared_with_times.withColumn(
        "hour", F.substring(F.col("time_ordered"), 1, 2).cast("int")
    )
    return grouped_summary(with_hour, ["hour"]).orderBy("hour")


def courier_trend_by_week(df: DataFrame, min_orders: int = 5) -> DataFrame:
    """Per courier and week (starting Monday): orders and mean minutes.

    Only couriers with ``min_orders`` or more orders in total. The weekly
    summary is aggregated first; the courier total is a window over each
    courier's weeks, a handful of rows, so no second pass over orders and
    no join.
    """
    weekly = grouped_summary(
        df.withColumn("week_start", F.date_trunc("week", F.col("order_date")).cast("date")),
        ["courier_id", "week_start"],
    )
    total = F.sum("orders").over(Window.partitionBy("courier_id"))
    return (
        weekly.withColumn("_total", total)
        .where(F.col("_total") >= min_orders)
        .select("courier_id", "week_start", "orders", "avg_min")
        .orderBy(_asc("courier_id"), _asc("week_start"))
    )
