"""Landing the topic and refreshing the clean table, on orders made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators.refresh import order_changes, replace_orders
from fleetpulse.plans import jobs, refresh
from fleetpulse.plans.jobs import refresh_clean_table
from fleetpulse.schema import CLEAN_SCHEMA, MESSAGE_SCHEMA
from fleetpulse.sources.orders import read_clean_orders, write_clean_orders
from fleetpulse.streaming.jobs import AVAILABLE_NOW, compact_change_log, read_order_stream
from fleetpulse.streaming.landing import earliest, read_landed_orders, read_quarantine, run_order_landing

START = dt.datetime(2024, 1, 1, 12, 0)
GOOD = {
    "ID": "a", "Delivery_person_ID": "c1", "Delivery_person_Ratings": 4.5, "Order_Date": "2024-01-01",
    "Time_Orderd": "11:00:00", "Time_Order_picked": "11:10:00", "Weather_conditions": " Fog ", "Road_traffic_density": "Jam",
    "Type_of_order": "Meal", "Type_of_vehicle": "scooter", "Festival": "No", "City": None, "Time_taken (min)": "24",
}


def _send(spark, topic, offset, *events):
    """Message files as a topic source delivers them; each event is ``(seconds, fields or bytes)``."""
    rows = []
    for i, (seconds, event) in enumerate(events):
        value = event if isinstance(event, bytes) else json.dumps(GOOD | event).encode()
        rows.append((None, value, "delivery-orders", 0, offset + i, START + dt.timedelta(seconds=seconds), 0))
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(topic)


def _land(spark, topic, root):
    messages = read_order_stream(spark, fmt="parquet", path=topic, max_files_per_trigger=1)
    run_order_landing(messages, root, trigger=AVAILABLE_NOW).awaitTermination()
    return {r.order_id: r for r in read_landed_orders(spark, root).collect()}


def test_earliest_copy_wins_whenever_it_arrives(spark, tmp_path):
    topic, root = str(tmp_path / "topic"), str(tmp_path / "out")
    _send(spark, topic, 0, (50, {"Time_taken (min)": "30"}), (60, {"Time_taken (min)": "31"}), (70, {"ID": "b"}))
    landed = _land(spark, topic, root)
    assert (len(landed), landed["a"].time_taken, landed["a"].weather, landed["a"].city) == (2, "30", " Fog ", None)

    # After a stop the job goes on where it ended; the late message was sent first.
    _send(spark, topic, 3, (10, {"Time_taken (min)": "(min) 10"}), (99, {"ID": "b", "Festival": "Yes"}), (5, {"Festival": "NaN"}))
    landed = _land(spark, topic, root)
    assert (len(landed), landed["a"].time_taken, landed["b"].festival) == (2, "(min) 10", "No")

    compact_change_log(spark, root, ["order_id"], upto=0, pick=earliest)
    assert {i: tuple(r) for i, r in landed.items()} == {r.order_id: tuple(r) for r in read_landed_orders(spark, root).collect()}


def test_incomplete_messages_are_kept_apart(spark, tmp_path):
    topic, root = str(tmp_path / "topic"), str(tmp_path / "out")
    wrong = [
        (b'{"ID": "x"', "malformed"), (b"[1]", "malformed"), (b"\xff", "malformed"), ({"Festival": None}, "incomplete"),
        ({"ID": "NA"}, "incomplete"), ({"Order_Date": "2024-02-30"}, "bad_date"), ({"Order_Date": "1-1-2024"}, "bad_date"),
        ({"Time_Orderd": "9:05:00"}, "bad_time"), ({"Time_Order_picked": "24:00:00"}, "bad_time"),
        ({"Delivery_person_Ratings": "4.5d"}, "bad_rating"), ({"Delivery_person_Ratings": "good"}, "bad_rating"),
    ]
    right = [{"ID": 7}, {"ID": "d", "Time_taken (min)": "abc"}, {"ID": "e", "Delivery_person_Ratings": "6"}]
    _send(spark, topic, 0, *[(0, event) for event, _ in wrong], *[(0, event) for event in right])
    assert set(_land(spark, topic, root)) == {"7", "d", "e"}
    rows = read_quarantine(spark, root).orderBy("offset").collect()
    assert [(r.offset, r.reason) for r in rows] == [(i, reason) for i, (_, reason) in enumerate(wrong)]
    assert bytes(rows[1]["value"]) == b"[1]"


def _orders(spark, *rows):
    plain = ("c1", 4.5, dt.date(2024, 1, 1), "11:00:00", "11:10:00", "Fog", "Jam", "Meal", "scooter", "No")
    return spark.createDataFrame([(order_id, *plain, taken, city) for order_id, taken, city in rows], CLEAN_SCHEMA)


def test_refresh_replaces_all_rows_of_an_order_and_changes_nothing_twice(spark, tmp_path):
    path = str(tmp_path / "orders")
    write_clean_orders(_orders(spark, ("a", "1", "Metro"), ("a", "2", None), ("b", "3", None), ("b", "3", None), ("A", "4", None)), path)
    arrived = _orders(spark, ("a", "9", None), ("new", "5", None))
    expected = [("A", "4"), ("a", "9"), ("b", "3"), ("b", "3"), ("new", "5")]
    for _ in range(2):
        refresh_clean_table(spark, path, arrived)
        assert sorted((r.order_id, r.time_taken) for r in read_clean_orders(spark, path).collect()) == expected


def test_refresh_holds_no_task_to_all_arrived_ids(spark, tmp_path):
    for name in ("clean", "arrived"):
        write_clean_orders(_orders(spark, ("a", "1", None), ("b", "2", None)), str(tmp_path / name))
    clean, arrived = (read_clean_orders(spark, str(tmp_path / name)) for name in ("clean", "arrived"))
    refreshed = replace_orders(clean, arrived)
    assert refreshed.count() == 2
    assert "Broadcast" not in refreshed._jdf.queryExecution().executedPlan().toString()


def test_reports_follow_a_refresh_that_broadcasts_no_ids(spark, tmp_path, monkeypatch):
    plans, path = [], str(tmp_path / "orders")
    write = lambda df, *rest: (plans.append(df._jdf.queryExecution().executedPlan().toString()), write_clean_orders(df, *rest))
    write_clean_orders(_orders(spark, ("a", "1", "Metro"), ("b", "3", None)), path)
    write_clean_orders(_orders(spark, ("a", "9", None)), str(tmp_path / "arrived"))
    monkeypatch.setattr(jobs, "write_clean_orders", write)
    refresh_clean_table(spark, path, read_clean_orders(spark, str(tmp_path / "arrived")))
    jobs.run_batch_reports(spark, path, str(tmp_path / "reports"), str(tmp_path))
    assert len(plans) == 1 and "Broadcast" not in plans[0]
    assert spark.read.parquet(str(tmp_path / "prepared")).count() == 2


def test_a_table_is_computed_once_to_be_written(spark, tmp_path):
    path, seen = str(tmp_path / "orders"), spark.sparkContext.accumulator(0)
    counted = F.udf(lambda text: seen.add(1) or text).asNondeterministic()
    orders = _orders(spark, *[(f"n{i}", "5", None) for i in range(20)]).withColumn("order_id", counted("order_id"))
    write_clean_orders(orders.repartition(3, "order_id"), path)
    assert read_clean_orders(spark, path).count() == seen.value == 20


def test_a_table_without_rows_replaces_the_old_one(spark, tmp_path):
    path = str(tmp_path / "orders")
    for start in (0, 1):
        orders = _orders(spark, ("a", "1", None)).where("order_id = 'b'")
        write_clean_orders(orders, path)
        assert read_clean_orders(spark, path).collect() == []
        write_clean_orders(_orders(spark, ("a", "1", None)), path)
    refresh_clean_table(spark, path, orders)
    assert read_clean_orders(spark, path).count() == 1


def test_levels_after_a_refresh_are_those_of_its_reports(spark, sf0001):
    compared = refresh.refresh_batch_reports(spark, sf0001)
    assert compared.count() > 0
    assert not [f for f in compared.inputFiles() if "/clean-orders/" in f]


def test_a_failed_refresh_leaves_the_old_table(spark, tmp_path):
    path = str(tmp_path / "orders")
    write_clean_orders(_orders(spark, ("a", "1", None), ("b", "2", None)), path)
    failing = F.when(F.col("order_id") == "c", F.raise_error(F.lit("made to fail")).cast("string")).otherwise("1")
    arrived = _orders(spark, *[(f"n{i}", "3", None) for i in range(50)], ("c", "4", None)).withColumn("time_taken", failing)
    with pytest.raises(Exception, match="made to fail"):
        refresh_clean_table(spark, path, arrived)
    assert sorted(r.order_id for r in read_clean_orders(spark, path).collect()) == ["a", "b"]


def test_changes_before_a_refresh(spark):
    clean = _orders(spark, ("a", "(min) 24", "Metro"), ("a", "24", " Metro "), ("b", "abc", None), ("b", "5", "Urban"), ("c", "1", None))
    arrived = _orders(spark, ("a", "24 ", "Metro"), ("b", "x", None), ("new", "1", None))
    changes = {r.order_id: (r.replaced_rows, r.changed) for r in order_changes(clean, arrived).collect()}
    assert changes == {"a": (2, []), "b": (2, ["time_taken", "city"]), "new": (0, [])}
    assert replace_orders(clean, arrived).count() == clean.count() - 4 + 3
