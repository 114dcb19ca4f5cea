"""Write jobs, the event codec round trip, the model's quality law and quantile accuracy."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from fleetpulse.operators import events, reports
from fleetpulse.operators.events import strip_white
from fleetpulse.plans import batch, jobs, model, tables
from fleetpulse.sources.orders import read_clean_orders


def test_cleaning_job_writes_clean_and_rejected(spark, sf001, tmp_path):
    raw_path = tables.table_path(sf001, tables.RAW_ORDERS)
    profile = jobs.run_cleaning_job(spark, raw_path, str(tmp_path / "clean"), str(tmp_path / "rejected"))
    assert profile.count() == 12
    clean = read_clean_orders(spark, str(tmp_path / "clean"))
    funnel = {r.stage: r.n_rows for r in batch.cleaning_funnel(spark, sf001).collect()}
    assert clean.count() == funnel["valid_times"]
    rejected = spark.read.parquet(str(tmp_path / "rejected"))
    assert rejected.count() == funnel["raw"] - funnel["valid_duration"]


def test_clean_csv_round_trip_keeps_text_exactly(spark, sf001, tmp_path):
    clean = batch.clean_delivery_orders(spark, sf001)
    jobs.write_clean_orders(clean, str(tmp_path / "csv"), "csv")
    back = read_clean_orders(spark, str(tmp_path / "csv"), "csv")
    assert back.exceptAll(clean).count() == 0 and clean.exceptAll(back).count() == 0


def test_batch_job_writes_every_report(spark, sf001):
    written = {r.report: r.rows for r in jobs.delivery_batch_reports(spark, sf001).collect()}
    assert set(written) == {
        "b1_weather_conditions", "b1_road_traffic_density", "b1_type_of_vehicle", "b1_city", "b1_festival",
        "b2_top_riders", "b2_bottom_riders", "b3_by_order", "b3_by_vehicle", "b4_by_traffic", "b5_festival",
        "b6_weather_traffic_combo", "b7_distribution", "b7_bottleneck",
    }
    assert written["b2_top_riders"] == 10 and written["b7_distribution"] == 1
    assert written["b7_bottleneck"] == batch.bottleneck_conditions(spark, sf001).count()


def test_encoded_events_decode_to_stripped_clean_values(spark, sf001):
    clean = batch.clean_delivery_orders(spark, sf001)
    encoded = events.encode_clean_orders(clean, at=F.lit("2024-04-01 10:00:00").cast("timestamp"))
    messages = encoded.select(F.col("order_id"), F.col("value").cast("binary").alias("value"), F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"))
    decoded = events.decode_events(messages, keep=("order_id",))
    expected = clean.select(
        "order_id",
        strip_white(F.col("courier_id")).alias("courier_id"),
        F.round("rating", 2).cast("string").alias("rating"),
        strip_white(F.col("weather")).alias("weather"),
        strip_white(F.col("traffic")).alias("traffic"),
        strip_white(F.col("vehicle")).alias("vehicle"),
        strip_white(F.col("order_type")).alias("order_type"),
        strip_white(F.col("festival")).alias("festival"),
        strip_white(F.col("city")).alias("city"),
        strip_white(F.col("time_taken")).alias("time_taken"),
        F.lit("2024-04-01T10:00:00").alias("event_timestamp"),
    )
    assert decoded.exceptAll(expected).count() == 0 and expected.exceptAll(decoded).count() == 0


def test_publish_to_files(spark, sf001, tmp_path):
    clean_path = str(tmp_path / "clean")
    jobs.write_clean_orders(batch.clean_delivery_orders(spark, sf001), clean_path)
    jobs.publish_clean_orders(spark, clean_path, fmt="parquet", target=str(tmp_path / "topic"))
    sent = spark.read.parquet(str(tmp_path / "topic"))
    assert sent.count() == spark.read.parquet(clean_path).count()
    assert sent.where(F.col("topic") != "delivery-orders").count() == 0


def test_model_beats_median_baseline(spark, sf001):
    predicted = model.delivery_time_model(spark, sf001)
    prepared = tables.prepared(spark, sf001)
    train = prepared.where(F.col("order_date") < F.lit("2024-03-01").cast("date"))
    test_rows = prepared.where(F.col("order_date") >= F.lit("2024-03-01").cast("date")).count()
    train_values = sorted(r[0] for r in train.select("delivery_time_min").collect())
    median = train_values[(len(train_values) - 1) // 2]
    rows = predicted.collect()
    assert len(rows) == test_rows
    assert all(math.isfinite(r.predicted_min) for r in rows)
    mae = sum(abs(r.delivery_time_min - r.predicted_min) for r in rows) / len(rows)
    baseline = sum(abs(r.delivery_time_min - median) for r in rows) / len(rows)
    assert mae <= 0.8 * baseline


def _rank_ok(values, v, q, n):
    r = math.ceil(q * n)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return v in values and below < r + 0.001 * n and at_or_below >= r - 0.001 * n


def test_approximate_quantiles_within_rank_error(spark, sf001):
    values = [r[0] for r in tables.prepared(spark, sf001).select("delivery_time_min").collect()]
    d = batch.duration_distribution(spark, sf001).collect()[0]
    for q, name in zip(reports.QUANTILES, reports.QUANTILE_NAMES):
        assert _rank_ok(values, d[name], q, len(values)), name
    by_traffic = batch.duration_quantiles_by_traffic(spark, sf001).collect()
    prepared = tables.prepared(spark, sf001).select("traffic", "delivery_time_min").collect()
    for row in by_traffic:
        group = [p.delivery_time_min for p in prepared if p.traffic == row.traffic]
        assert row.orders == len(group)
        assert _rank_ok(group, row.p50, 0.5, len(group)) and _rank_ok(group, row.p90, 0.9, len(group))
        assert row.p50 <= row.p90


def test_exact_quantiles_are_nearest_rank(spark, sf001):
    values = sorted(r[0] for r in tables.prepared(spark, sf001).select("delivery_time_min").collect())
    d = batch.duration_distribution_exact(spark, sf001).collect()[0]
    for q, name in zip(reports.QUANTILES, reports.QUANTILE_NAMES):
        assert d[name] == values[math.ceil(q * len(values)) - 1]


def test_topic_files_read_back_as_messages(spark, sf001, tmp_path):
    from fleetpulse.sources.topic import read_order_messages

    messages = read_order_messages(spark, "parquet", path=f"{sf001}/order_messages.parquet")
    assert messages.columns == ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
    assert messages.count() == tables.messages(spark, sf001).count()


def test_reports_can_be_written_as_parquet(spark, sf001, tmp_path):
    clean_path = str(tmp_path / "clean")
    jobs.write_clean_orders(batch.clean_delivery_orders(spark, sf001), clean_path)
    written = jobs.run_batch_reports(spark, clean_path, str(tmp_path / "reports"), str(tmp_path / "work"), report_format="parquet")
    traffic = spark.read.parquet(next(p for p in written if p.endswith("b4_by_traffic")))
    assert dict(traffic.dtypes)["avg_min"] == "double"
    assert traffic.count() == batch.duration_by_traffic(spark, sf001).count()
