"""Batch queries over the raw order export, one function per report.

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame. Cleaning and preparation are narrow transforms fused into
the report's first stage, so every report is one Parquet scan (pruned to
the columns it needs) followed by one aggregation.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions import duration_minutes
from fleetpulse.operators import cities, cleaning, effects, forecast, reports, shifts
from fleetpulse.operators.prepare import positive_duration, prepare_orders
from fleetpulse.plans import tables


def _raw_valid_duration():
    return positive_duration(duration_minutes(F.col("time_taken")))


def read_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export, 20 string columns, every missing-value token as null."""
    return tables.raw_orders(spark, data_dir)


def clean_delivery_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean orders: complete rows with valid clock times, normalised times and dates."""
    return tables.clean(spark, data_dir)


def prepared_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch reports' valid records."""
    return tables.prepared(spark, data_dir)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per required column before cleaning drops any row."""
    return cleaning.null_profile(tables.raw_orders(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each cleaning and preparation stage."""
    return cleaning.cleaning_funnel(tables.raw_orders(spark, data_dir), _raw_valid_duration())


def rejected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row the reports do not use, with the first rule it fails."""
    return cleaning.rejected_orders(tables.raw_orders(spark, data_dir), _raw_valid_duration())


def order_id_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids on more than one raw row, with copies and distinct versions."""
    return cleaning.order_id_duplicates(tables.raw_table(spark, data_dir))


def category_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw category values outside their documented domains."""
    return cleaning.category_domain_check(tables.raw_table(spark, data_dir))


def duration_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean minutes and orders for every level of weather, traffic, vehicle, city and festival."""
    return reports.duration_by_factor(tables.prepared(spark, data_dir))


def duration_by_order_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean minutes and orders per order type, slowest first."""
    return reports.duration_by_order_type(tables.prepared(spark, data_dir))


def duration_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean minutes and orders per vehicle type, fastest first."""
    return reports.duration_by_vehicle(tables.prepared(spark, data_dir))


def duration_by_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean minutes and orders per traffic density, slowest first."""
    return reports.duration_by_traffic(tables.prepared(spark, data_dir))


def duration_by_festival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean minutes and orders on festival and on normal days."""
    return reports.duration_by_festival(tables.prepared(spark, data_dir))


def duration_by_weather_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean minutes and orders for every observed weather and traffic pair, slowest first."""
    return reports.duration_by_weather_traffic(tables.prepared(spark, data_dir))


def duration_by_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean minutes and orders per order date."""
    return reports.duration_by_order_date(tables.prepared(spark, data_dir))


def worst_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten slowest weather and traffic pairs, with their position."""
    return reports.worst_conditions(reports.duration_by_weather_traffic(tables.prepared(spark, data_dir)))


def courier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating, mean minutes and orders of every courier with at least five orders."""
    return reports.courier_scorecard(tables.prepared(spark, data_dir))


def top_couriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten couriers with the highest mean rating."""
    return reports.top_couriers(reports.courier_scorecard(tables.prepared(spark, data_dir)))


def bottom_couriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten couriers with the lowest mean rating, a missing mean first."""
    return reports.bottom_couriers(reports.courier_scorecard(tables.prepared(spark, data_dir)))


def busiest_couriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten couriers with the most orders, with their mean minutes."""
    return reports.busiest_couriers(tables.prepared(spark, data_dir))


def slowest_couriers_by_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten slowest couriers at each traffic level, among those with five orders there."""
    return reports.slowest_couriers_by_traffic(tables.prepared(spark, data_dir))


def courier_cohort_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean minutes of the top-rated and of the bottom-rated couriers."""
    scorecard = reports.courier_scorecard(tables.prepared(spark, data_dir))
    return reports.courier_cohort_gap(reports.top_couriers(scorecard), reports.bottom_couriers(scorecard))


def rating_speed_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of courier mean rating with courier mean minutes."""
    return reports.rating_speed_correlation(tables.prepared(spark, data_dir))


def festival_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean minutes on festival and normal days, and how much longer festivals take."""
    return reports.festival_gap(tables.prepared(spark, data_dir))


def factor_spread_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factors ranked by the spread between their slowest and fastest levels."""
    return reports.factor_spread_ranking(reports.duration_by_factor(tables.prepared(spark, data_dir)))


def duration_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, deviation, extremes and approximate quantiles of delivery minutes."""
    return reports.duration_distribution(tables.prepared(spark, data_dir))


def duration_distribution_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, deviation, extremes and exact nearest-rank quantiles of delivery minutes."""
    return reports.duration_distribution(tables.prepared(spark, data_dir), exact=True)


def slow_tail_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared orders at or above the 90th percentile of delivery minutes."""
    return reports.slow_tail_orders(tables.prepared(spark, data_dir))


def bottleneck_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slow-tail orders per weather, traffic and vehicle combination, largest first."""
    return reports.bottleneck_conditions(reports.slow_tail_orders(tables.prepared(spark, data_dir)))


def top_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten combinations holding the most slow-tail orders."""
    slow = reports.slow_tail_orders(tables.prepared(spark, data_dir))
    return reports.top_bottlenecks(reports.bottleneck_conditions(slow))


def bottleneck_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each combination's orders that fall in the slow tail."""
    return reports.bottleneck_rates(tables.prepared(spark, data_dir))


def duration_quantiles_by_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery minutes per traffic level."""
    return reports.duration_quantiles_by_traffic(tables.prepared(spark, data_dir))


def pickup_delay_by_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes from order to pickup per traffic level, over the clean orders."""
    return reports.pickup_delay_by_traffic(tables.clean(spark, data_dir))


def duration_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delivery minutes and orders per hour of the order time."""
    prepared = prepare_orders(tables.clean(spark, data_dir), keep=("time_ordered",))
    return reports.duration_by_hour_of_day(prepared)


def courier_trend_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and mean minutes per courier and week, for couriers with at least five orders."""
    return reports.courier_trend_by_week(tables.prepared(spark, data_dir))


def courier_vs_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Couriers' mean minutes against the usual time under the same conditions."""
    return reports.courier_vs_conditions(tables.prepared(spark, data_dir))


def _prepared_with(spark: SparkSession, data_dir: str, *places: str) -> DataFrame:
    """Prepared orders with some coordinates of the raw export."""
    clean = cleaning.clean_orders(tables.raw_orders(spark, data_dir), ("city", *places))
    return prepare_orders(clean, keep=places)


def duration_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean minutes and orders by distance between restaurant and drop-off."""
    return reports.duration_by_distance(_prepared_with(spark, data_dir, "restaurant_lat", "restaurant_lon", "drop_lat", "drop_lon"))


def fill_missing_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prepared order's city; a missing one is that of the nearest restaurant with a known city."""
    return cities.fill_missing_cities(_prepared_with(spark, data_dir, "restaurant_lat", "restaurant_lon"))


def courier_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Couriers' working shifts: start, end, orders and the minutes spent delivering."""
    return shifts.courier_shifts(prepare_orders(tables.clean(spark, data_dir), keep=("time_ordered", "time_picked")))


def condition_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each level of weather, traffic, vehicle, order type, festival and city adds, other conditions being equal."""
    return effects.condition_effects(tables.prepared(spark, data_dir))


def hourly_order_forecast(spark: SparkSession, data_dir: str, start: date = date(2024, 3, 1), end: date = date(2024, 4, 1)) -> DataFrame:
    """Expected and actual orders of every hour from ``start`` until ``end``, learned from the weeks before."""
    return forecast.hourly_order_forecast(tables.clean(spark, data_dir), start, end)
