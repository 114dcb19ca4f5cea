"""Invariants that hold whatever the data: totals, ordering, and independence from partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators import reports
from fleetpulse.plans import batch, live, tables
from tests.conftest import normalized_rows


def test_group_counts_sum_to_the_prepared_total(spark, sf001):
    total = tables.prepared(spark, sf001).count()
    for name in ("duration_by_order_type", "duration_by_vehicle", "duration_by_traffic", "duration_by_festival",
                 "duration_by_weather_traffic", "duration_by_order_date"):
        assert getattr(batch, name)(spark, sf001).agg(F.sum("orders")).first()[0] == total, name
    per_factor = batch.duration_by_factor(spark, sf001).groupBy("factor").agg(F.sum("orders").alias("n")).collect()
    assert {r.factor: r.n for r in per_factor} == {f: total for f in ("weather", "traffic", "vehicle", "city", "festival")}


def test_quantiles_never_decrease(spark, sf001):
    for exact in (False, True):
        r = reports.duration_distribution(tables.prepared(spark, sf001), exact=exact).first()
        assert r.min <= r.p25 <= r.p50_median <= r.p75 <= r.p90 <= r.p95 <= r.max


def test_slow_tail_is_consistent_with_the_rates(spark, sf001):
    slow = batch.slow_tail_orders(spark, sf001).count()
    rates = batch.bottleneck_rates(spark, sf001).agg(F.sum("slow_orders"), F.sum("orders")).first()
    assert rates[0] == slow and rates[1] == tables.prepared(spark, sf001).count()
    assert batch.bottleneck_conditions(spark, sf001).agg(F.sum("count")).first()[0] == slow


def test_rejected_plus_prepared_is_raw(spark, sf001):
    raw = tables.raw_orders(spark, sf001).count()
    assert batch.rejected_orders(spark, sf001).count() + tables.prepared(spark, sf001).count() == raw


def test_decoded_and_quarantined_cover_every_message(spark, sf001):
    messages = tables.messages(spark, sf001).count()
    counted = live.live_weather_monitor(spark, sf001).agg(F.sum("count")).first()[0]
    assert counted + live.undecodable_messages(spark, sf001).count() == messages


@pytest.mark.parametrize("report", ["duration_by_factor", "courier_scorecard", "festival_gap", "factor_spread_ranking"])
def test_exact_reports_survive_repartitioning(spark, sf001, report):
    prepared = tables.prepared(spark, sf001)
    operator = getattr(reports, report)
    if report == "factor_spread_ranking":
        base = operator(reports.duration_by_factor(prepared))
        shuffled = operator(reports.duration_by_factor(prepared.repartition(13, "order_id")))
    else:
        base = operator(prepared)
        shuffled = operator(prepared.repartition(13, "order_id"))
    assert normalized_rows(base.collect()) == normalized_rows(shuffled.collect())
