"""Shifts, condition effects, forecasts, filled-in cities and live estimates. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetpulse.functions import utc_seconds_timestamp
from fleetpulse.operators.cities import fill_missing_cities, nearest_places
from fleetpulse.operators.effects import CONDITIONS, condition_effects
from fleetpulse.operators.forecast import hourly_order_forecast
from fleetpulse.operators.model import fit_delivery_time_model, save_delivery_time_model
from fleetpulse.operators.shifts import courier_shifts
from fleetpulse.plans import model, tables
from fleetpulse.streaming.estimates import read_delivery_estimates, run_delivery_estimates
from fleetpulse.streaming.jobs import AVAILABLE_NOW, read_order_stream

DAY = dt.date(2024, 1, 10)


def test_shifts_end_after_two_idle_hours(spark):
    rows = [
        ("a", "10:00:00", "10:10:00", 20.0),
        ("a", "10:00:00", "10:10:00", 20.0),  # a repeated row
        ("a", "10:15:00", "10:20:00", 30.0),  # under way until 10:50
        ("a", "12:40:00", "12:50:00", 10.0),  # exactly 120 minutes later: the same shift
        ("a", "15:00:00", "15:00:01", 5.0),  # 15:00, exactly 120 minutes after 13:00
        ("a", "17:05:00", "17:06:00", 0.999),  # a new shift of 59 seconds
        ("a", "17:05:00", "17:06:00", 1441.0),  # an error
        ("b", "23:50:00", "00:10:00", 10.0),  # picked up after midnight
        ("c", "00:05:00", "23:55:00", 10.0),  # picked up the evening before
        ("d", "06:00:00", "18:00:00", 10.0),  # twelve hours either way: the later one
    ]
    df = spark.createDataFrame([(c, DAY, o, p, m) for c, o, p, m in rows], "courier_id string, order_date date, time_ordered string, time_picked string, delivery_time_min double")
    at = lambda text, days=0: int(dt.datetime.fromisoformat(f"{DAY + dt.timedelta(days)}T{text}+00:00").timestamp())
    found = courier_shifts(df).select("courier_id", F.unix_timestamp("shift_start"), F.unix_timestamp("shift_end"), "orders", "busy_min")
    assert sorted(map(tuple, found.collect())) == [
        ("a", at("10:10:00"), at("15:05:00"), 5, 55.0),
        ("a", at("17:06:00"), at("17:06:59"), 1, 59 / 60),
        ("b", at("00:10:00", 1), at("00:20:00", 1), 1, 10.0),
        ("c", at("23:55:00", -1), at("00:05:00"), 1, 10.0),
        ("d", at("18:00:00"), at("18:10:00"), 1, 10.0),
    ]


def test_condition_effects_equal_the_plain_least_squares(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(300):
        weather, traffic, city = rng.choice(["Fog", "Sunny", None]), rng.choice(["Jam", "Low", ""]), rng.choice(["Metro", "Urban"])
        vehicle = "bicycle" if weather == "Fog" else "scooter"  # never apart from the weather
        rows.append((weather, traffic, vehicle, "Meal", "No", city, 20 + 5 * (weather == "Fog") + 9 * (traffic == "Jam") + rng.random()))
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in CONDITIONS) + ", delivery_time_min double")
    levels = sorted({(c, r[i]) for r in rows for i, c in enumerate(CONDITIONS)}, key=str)
    design = np.array([[float(r[CONDITIONS.index(c)] == v) for c, v in levels] for r in rows])
    minutes, weights = np.array([r[-1] for r in rows]), design.sum(axis=0)
    # the least weighted squares are the least plain squares of effects scaled by the root of their weights
    effects = np.linalg.lstsq(design / np.sqrt(weights), minutes - minutes.mean(), rcond=1e-10)[0] / np.sqrt(weights)
    found = {(r.factor, r.level): r for r in condition_effects(df).collect()}
    assert set(found) == set(levels)
    for level, column, effect in zip(levels, design.T, effects):
        assert found[level].orders == column.sum()
        assert found[level].avg_min == pytest.approx(minutes[column > 0].mean())
        assert found[level].adjusted_min == pytest.approx(minutes.mean() + effect)
    assert condition_effects(df.limit(0)).collect() == []
    with pytest.raises(ValueError, match="more than 5 levels"):
        condition_effects(df, most_levels=5)


def test_forecast_learns_hours_and_weekdays_from_the_past_only(spark):
    start, rows = dt.date(2024, 3, 4), []
    for back in range(1, 57):
        day = start - dt.timedelta(back)
        rows += [(day, "12:30:00")] * (60 if day.weekday() == 5 else 20) + [(day, "23:59:00")] * 4
    later = [(start, "00:00:00")] * 3 + [(start + dt.timedelta(7), "00:00:00")]
    forecast = lambda rows: hourly_order_forecast(spark.createDataFrame(rows, "order_date date, time_ordered string"), start, start + dt.timedelta(7))
    found = sorted(forecast(rows + later).select(F.unix_timestamp("hour_start").alias("at"), "orders", "predicted_orders").collect())
    first = int(dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc).timestamp())
    assert [r["at"] for r in found] == [first + 3600 * i for i in range(168)]
    assert [r.orders for r in found] == [3] + [0] * 167
    noons = [found[24 * day + 12].predicted_orders for day in range(7)]
    assert noons[5] == pytest.approx(60, rel=0.1) and noons[0] == pytest.approx(20, rel=0.1)
    without = sorted(r.predicted_orders for r in forecast(rows).collect())
    assert without == sorted(r.predicted_orders for r in found)
    assert {r.predicted_orders for r in forecast(later).collect()} == {0.0}


def test_cities_come_from_the_nearest_place_however_far(spark):
    rows = [
        ("a", "Metro", "10", "10"), ("b", "Urban", "10.0", "10"), ("c", "Urban", "10", " 10"),  # most say Urban
        ("d", "Tie", "20", "179.9"), ("e", "Edge", "20", "179.9"),  # the first by code point
        ("f", None, "10", "10"), ("g", "", "20", "-179.9"), ("h", None, "-89", "3"), ("i", None, "0", "0"), ("j", None, "x", "1"),
        ("k", "Lost", "0", "0"), ("f", None, "10", "10"),
    ]
    df = spark.createDataFrame(rows, "order_id string, city string, restaurant_lat string, restaurant_lon string")
    found = sorted((r.order_id, r.city, None if r.city_km is None else round(r.city_km, 1)) for r in fill_missing_cities(df).collect())
    across = round(2 * 6371 * math.asin(math.cos(math.radians(20)) * math.sin(math.radians(0.1))), 1)
    assert [r for r in found if r[0] < "f" or r[0] == "k"] == [("a", "Metro", None), ("b", "Urban", None), ("c", "Urban", None), ("d", "Tie", None), ("e", "Edge", None), ("k", "Lost", None)]
    assert [r for r in found if "f" <= r[0] < "h"] == [("f", "Urban", 0.0), ("f", "Urban", 0.0), ("g", "Edge", across)]
    assert [r[:2] for r in found if r[0] in "hij"] == [("h", "Urban"), ("i", None), ("j", None)]
    assert {r.city for r in fill_missing_cities(df.where("city is null")).collect()} == {None}


def test_few_cubes_are_compared_for_a_position_among_many_places(spark):
    grid = [(10 + i / 100, 20 + j / 100) for i in range(60) for j in range(60)]
    places = spark.createDataFrame([(lat, lon, f"{lat:.2f} {lon:.2f}") for lat, lon in grid], "lat double, lon double, city string")
    wanted = [(lat + 0.002, lon - 0.003) for lat, lon in grid[::40]]
    near = nearest_places(spark.createDataFrame(wanted, "lat double, lon double"), places)
    assert {(r.lat, r.lon): r.city for r in near.collect()} == {p: f"{lat:.2f} {lon:.2f}" for p, (lat, lon) in zip(wanted, grid[::40])}

    def compared(plan) -> int:
        """The most rows that any join of the plan hands on."""
        name = plan.nodeName()
        inner = [plan.executedPlan()] if name == "AdaptiveSparkPlan" else [plan.plan()] if name.endswith("QueryStage") else []
        children = [plan.children().apply(i) for i in range(plan.children().size())]
        own = plan.metrics().apply("numOutputRows").value() if "Join" in name else 0
        return max([own, *map(compared, inner + children)])

    assert 0 < compared(near._jdf.queryExecution().executedPlan()) < 100 * len(wanted)


def test_estimates_resume_after_a_stop(spark, tmp_path):
    schema = ", ".join(f"{c} string" for c in CONDITIONS) + ", rating double, delivery_time_min double"
    train = spark.createDataFrame([("Fog" if i % 2 else "Sunny", "Low", "scooter", "Meal", "No", "Urban", 4.5, 20.0 + 10 * (i % 2)) for i in range(40)], schema)
    save_delivery_time_model(*fit_delivery_time_model(train), str(tmp_path / "model"))
    event = lambda weather, **more: json.dumps({"Weather_conditions": weather, "Road_traffic_density": "Low", "Type_of_vehicle": "scooter", "Type_of_order": "Meal", "Festival": "No", "City": "Urban"} | more).encode()
    topic = str(tmp_path / "topic")

    def send(first: int, values: list[bytes]) -> None:
        messages = spark.createDataFrame([(bytearray(v), first + i) for i, v in enumerate(values)], "value binary, offset long")
        messages.select("value", F.lit("orders").alias("topic"), F.lit(0).alias("partition"), "offset").write.mode("append").parquet(topic)
        run_delivery_estimates(read_order_stream(spark, "parquet", path=topic), str(tmp_path / "model"), str(tmp_path), trigger=AVAILABLE_NOW).awaitTermination()

    send(0, [event(" Fog ", ID="1", **{"Time_taken (min)": "(min) 24"}), event("Sunny"), b"{", b"[]", b"\xff", b""])
    send(6, [event(None, ID=7), b"{}", event("Hail")])
    found = {r.offset: r for r in read_delivery_estimates(spark, str(tmp_path)).collect()}
    assert read_delivery_estimates(spark, str(tmp_path)).count() == len(found) == 5
    assert (found[0].order_id, found[0].delivery_time_min, found[1].order_id, found[6].order_id) == ("1", 24.0, None, "7")
    assert found[0].predicted_min == pytest.approx(30, abs=0.1) and found[1].predicted_min == pytest.approx(20, abs=0.1)
    assert all(1 <= r.predicted_min < 100 for r in found.values())


def test_live_estimates_beat_the_median(spark, sf001):
    sent = utc_seconds_timestamp(F.get_json_object(F.col("value").cast("string"), "$.event_timestamp"))
    late = tables.messages(spark, sf001).where(sent >= "2024-03-01").select("partition", "offset").distinct()
    rows = model.live_delivery_estimates(spark, sf001).join(late, ["partition", "offset"]).where("delivery_time_min > 0 and delivery_time_min <= 1440").collect()
    usual = median(r[0] for r in tables.prepared(spark, sf001).where("order_date < '2024-03-01'").select("delivery_time_min").collect())
    error = lambda guess: sum(abs(guess(r) - r.delivery_time_min) for r in rows) / len(rows)
    assert len(rows) > 100
    assert error(lambda r: r.predicted_min) <= 0.8 * error(lambda r: usual)


def _scans(plan) -> list[str]:
    """Each file scan of a plan that ran, without those below a step that is used again."""
    name = plan.nodeName()
    if name == "ReusedExchange":
        return []
    inner = [plan.executedPlan()] if name == "AdaptiveSparkPlan" else [plan.plan()] if name.endswith("QueryStage") else []
    children = [plan.children().apply(i) for i in range(plan.children().size())]
    return [name] * name.startswith("Scan parquet") + [scan for p in inner + children for scan in _scans(p)]


def test_places_are_gathered_once_for_all_levels_of_cubes(spark):
    places = spark.createDataFrame([(10 + i / 7, 20 + i / 9, str(i)) for i in range(90)], "lat double, lon double, city string")
    near = nearest_places(spark.createDataFrame([(11.0, 21.0), (-3.0, 170.0)], "lat double, lon double"), places)
    assert len(near.collect()) == 2
    assert len(_scans(near._jdf.queryExecution().executedPlan())) == 2  # for the cubes, and for the places in the last of them


def test_orders_are_read_once_to_fill_in_cities(spark, tmp_path):
    rows = [("a", "Metro", "10", "10"), ("a", "Metro", "10", "10"), ("b", None, "10", "11"), ("b", None, "10", "11"), ("c", "", None, "1"), (None, "Urban", "x", None), (None, None, "0", "0")]
    df = spark.createDataFrame(rows, "order_id string, city string, restaurant_lat string, restaurant_lon string")
    df.write.parquet(str(tmp_path / "orders"))
    filled = fill_missing_cities(spark.read.parquet(str(tmp_path / "orders")))
    assert not [f for f in filled.inputFiles() if str(tmp_path / "orders") in f]
    found = sorted(((r.order_id or "", r.city, r.city_km and round(r.city_km)) for r in filled.collect()), key=str)
    assert found == [("", "Urban", None), ("", None, None), ("a", "Metro", None), ("a", "Metro", None), ("b", "Metro", 110), ("b", "Metro", 110), ("c", None, None)]
    assert fill_missing_cities(df.limit(0)).collect() == []
