"""The physical plans have the shape the design relies on at scale."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from fleetpulse.plans import batch, history, live


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


BATCH_REPORTS = [
    "duration_by_factor", "duration_by_traffic", "duration_by_weather_traffic", "courier_scorecard",
    "top_couriers", "bottom_couriers", "busiest_couriers", "duration_distribution",
    "duration_distribution_exact", "slow_tail_orders", "bottleneck_conditions", "bottleneck_rates",
    "festival_gap", "factor_spread_ranking", "cleaning_funnel", "rejected_orders", "order_id_duplicates",
    "category_domain_check", "null_profile", "rating_speed_correlation", "duration_quantiles_by_traffic",
    "pickup_delay_by_traffic", "duration_by_hour_of_day", "courier_trend_by_week",
]


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_batch_plans_stay_in_the_jvm(spark, sf001, name):
    plan = _plan(getattr(batch, name)(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(batch.duration_by_traffic(spark, sf001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    for unused in ("courier_age", "restaurant_lat", "drop_lon", "vehicle_condition", "multiple_deliveries"):
        assert unused not in schema


def test_all_factors_come_from_one_scan(spark, sf001):
    plan = _plan(batch.duration_by_factor(spark, sf001))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.M)) == 1
    assert "Expand" in plan


@pytest.mark.parametrize("name", ["top_couriers", "bottom_couriers", "busiest_couriers", "worst_conditions", "top_bottlenecks"])
def test_top_k_keeps_only_k_rows_per_task(spark, sf001, name):
    assert "TakeOrderedAndProject" in _plan(getattr(batch, name)(spark, sf001))


def test_courier_aggregation_is_partial_before_the_shuffle(spark, sf001):
    plan = _plan(batch.courier_scorecard(spark, sf001))
    assert "partial_count" in plan and "hashpartitioning(courier_id" in plan


def test_slow_tail_threshold_is_a_scalar_subquery_not_a_join(spark, sf001):
    plan = _plan(batch.slow_tail_orders(spark, sf001))
    assert "Subquery" in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_late_audit_windows_by_block_not_by_partition_alone(spark, sf001):
    plan = _plan(live.late_event_audit(spark, sf001))
    assert re.search(r"hashpartitioning\(partition#\d+, _block#\d+", plan)


def test_history_position_windows_by_block(spark, sf001):
    plan = _plan(history.history_latest_first(spark, sf001))
    assert re.search(r"hashpartitioning\(_block#\d+", plan)


def test_weekly_trend_filters_couriers_without_a_join(spark, sf001):
    plan = _plan(batch.courier_trend_by_week(spark, sf001))
    assert "Join" not in plan and "hashpartitioning(courier_id" in plan


@pytest.mark.parametrize("name", ["undecodable_messages", "late_event_audit", "decode_order_events"])
def test_each_message_is_parsed_once(spark, sf001, name):
    assert _plan(getattr(live, name)(spark, sf001)).count("from_json(") <= 4


def test_exact_quantiles_count_values_before_any_task_orders_them(spark, sf001):
    plan = _plan(batch.duration_distribution_exact(spark, sf001))
    assert "percentile" not in plan and "hashpartitioning(band" in plan
