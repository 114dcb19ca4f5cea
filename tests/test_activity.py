"""Deliveries under way per minute, couriers against conditions, and distances. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators.activity import active_by_minute
from fleetpulse.operators.reports import courier_vs_conditions, duration_by_distance
from fleetpulse.sources.monitor_files import read_snapshot_file, write_snapshot_file
from fleetpulse.schema import SNAPSHOT_SCHEMA

MIDNIGHT = dt.datetime(2024, 1, 2)


def test_active_deliveries_equal_a_plain_count(spark):
    rng = random.Random(6)
    rows = [(MIDNIGHT + dt.timedelta(seconds=rng.randint(-90_000, 90_000)), rng.choice([0.1, 0.5, 1.0, 7.25, 20.1, 60.0, 1439.99, 1440.0])) for _ in range(150)]
    rows += [(MIDNIGHT, 1.0), (MIDNIGHT - dt.timedelta(minutes=1), 1.0), (MIDNIGHT - dt.timedelta(minutes=3), 3.0), (MIDNIGHT, 1440.0)]
    ignored = [(MIDNIGHT, 0.0), (MIDNIGHT, -5.0), (MIDNIGHT, 1440.5), (MIDNIGHT, None), (None, 10.0), (MIDNIGHT, 1e25)]
    expected = defaultdict(list)
    for start, minutes in rows:
        end = start + dt.timedelta(microseconds=int(Decimal(str(minutes)) * 60_000_000))
        minute = start.replace(second=0)
        while minute < end:
            if minute >= start:
                expected[minute].append(Decimal(str(minutes)))
            minute += dt.timedelta(minutes=1)
    found = active_by_minute(spark.createDataFrame(rows + ignored, "event_time timestamp, minutes double")).collect()
    assert len(found) == len(expected)
    for row in found:
        durations = expected[row.minute]
        mean = (sum(durations) / len(durations)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert (row.active, row.avg_delivery_min) == (len(durations), float(mean))


def test_a_courier_alone_under_its_conditions_is_usual(spark):
    rows = [("slow", "Fog", m) for m in (40.0, 50.0, 60.0, 50.0, 50.0)] + [("fast", "Fog", 10.0)] * 5
    rows += [("alone", "Windy", float(m)) for m in (3, 5, 8, 13, 21)] + [("rare", "Fog", 30.0)]
    df = spark.createDataFrame(rows, "courier_id string, weather string, delivery_time_min double").withColumns(
        {"traffic": F.lit("Jam"), "vehicle": F.lit("scooter"), "festival": F.lit(None).cast("string")}
    )
    found = {r.courier_id: r for r in courier_vs_conditions(df).collect()}
    assert set(found) == {"slow", "fast", "alone"}
    assert found["alone"].ratio == pytest.approx(1)
    usual = (250 + 50 + 30) / 11
    assert tuple(found["slow"])[1:] == pytest.approx((5, 50.0, usual, 50 / usual))


def test_distance_bands(spark):
    degree = 111.194926645
    rows = [("10", "10", "10.01", "10"), (" 10 ", "10", "10.05", "10"), ("0", "179.9", "0", "-179.9"), ("1", "1", "-1", "1")]
    rows += [("0.0", "0", "1", "1"), ("x", "1", "1", "1"), ("91", "1", "1", "1"), ("1", "181", "1", "1"), (None, "1", "1", "1"), ("1", "1", "1", "4d")]
    places = "restaurant_lat string, restaurant_lon string, drop_lat string, drop_lon string"
    df = spark.createDataFrame(rows, places).withColumn("delivery_time_min", F.lit(20.0))
    found = {r.from_km: (r.orders, r.avg_km) for r in duration_by_distance(df).collect()}
    assert {k: n for k, (n, _) in found.items()} == {None: 6, 0: 1, 5: 1, 20: 2}
    assert found[0][1] == pytest.approx(degree / 100)
    assert found[20][1] == pytest.approx((0.2 + 2) * degree / 2)


def test_snapshot_file(spark, tmp_path):
    row = (3, "2024-01-01T00:00:00Z", [(None, 1, None), ("", 2, 3.5)], 18, 3.5, 3)
    write_snapshot_file(spark.createDataFrame([row], SNAPSHOT_SCHEMA), str(tmp_path / "latest"))
    text = next((tmp_path / "latest").glob("part-*")).read_text()
    assert text.count("\n") > 10
    (back,) = read_snapshot_file(spark, str(tmp_path / "latest")).collect()
    assert (back.batch_id, back.updated_at, [tuple(r) for r in back["rows"]]) == row[:3]
    assert read_snapshot_file(spark, str(tmp_path / "absent")).collect() == []
    for wrong in ("[]", "{} {}", "text", '{"batch_id": 1'):
        (tmp_path / "wrong.json").write_text(wrong)
        with pytest.raises(Exception):
            read_snapshot_file(spark, str(tmp_path / "wrong.json")).collect()
    (tmp_path / "short.json").write_text('{\n  "batch_id": 1\n}\n')
    assert read_snapshot_file(spark, str(tmp_path / "short.json")).first().batch_id == 1
