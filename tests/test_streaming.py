"""Streaming jobs over a file source, one file per micro-batch.

Every message here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fleetpulse.operators import monitor
from fleetpulse.sources.monitor_files import read_history, read_snapshot
from fleetpulse.streaming import dedup
from fleetpulse.streaming.jobs import (
    AVAILABLE_NOW,
    read_latest_values,
    read_order_stream,
    run_keyed_aggregate,
    run_weather_monitor,
)
from fleetpulse.operators.events import decode_events, monitor_events
from fleetpulse.functions import exact_sum

FIXED = dt.datetime(2024, 5, 1, 12, 0, 0, tzinfo=dt.timezone.utc)
BASE = dt.datetime(2024, 1, 1, 10, 0, 0)


def _write_batch(folder: Path, index: int, events: list[dict], start_offset: int, seconds: list[int] | None = None):
    rows = {
        "key": [None] * len(events),
        "value": [json.dumps(e).encode() for e in events],
        "topic": ["delivery-orders"] * len(events),
        "partition": [0] * len(events),
        "offset": list(range(start_offset, start_offset + len(events))),
        "timestamp": [BASE + dt.timedelta(seconds=s) for s in (seconds or range(start_offset, start_offset + len(events)))],
        "timestampType": [0] * len(events),
    }
    schema = pa.schema([
        ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
        ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32()),
    ])
    path = folder / f"batch-{index}.parquet"
    pq.write_table(pa.table(rows, schema=schema), path)
    stamp = 1_700_000_000 + index * 100
    os.utime(path, (stamp, stamp))


def _event(weather, minutes, order_id=None):
    e = {"Weather_conditions": weather, "Time_taken (min)": None if minutes is None else str(minutes)}
    if order_id is not None:
        e["ID"] = order_id
    return e


def _three_batches(folder: Path):
    _write_batch(folder, 0, [_event("Fog", 30), _event("Fog", 40), _event("Sunny", 20)], 0)
    _write_batch(folder, 1, [_event("Fog", 50), _event(None, 10), _event("", 0)], 3)
    _write_batch(folder, 2, [_event("Sunny", -4)], 6)


def _run_monitor(spark, source: Path, root: Path):
    stream = read_order_stream(spark, fmt="parquet", path=str(source), max_files_per_trigger=1)
    query = run_weather_monitor(stream, str(root), trigger=AVAILABLE_NOW, clock=lambda: FIXED)
    query.awaitTermination()
    return query


def test_three_batches_restart_and_replay(spark, tmp_path):
    source, root = tmp_path / "topic", tmp_path / "out"
    source.mkdir()
    _three_batches(source)
    _run_monitor(spark, source, root)

    history = {r.batch_id: r for r in read_history(spark, str(root)).collect()}
    assert sorted(history) == [0, 1, 2]
    assert [history[b].total_orders for b in (0, 1, 2)] == [3, 6, 7]
    assert [history[b].avg_delivery_min for b in (0, 1, 2)] == [27.5, 17.5, 14.5]
    assert [history[b].orders_per_min for b in (0, 1, 2)] == [18, 36, 42]
    assert [history[b].weather_totals for b in (0, 1, 2)] == [
        {"Fog": 2, "Sunny": 1}, {"Fog": 3, "Sunny": 1}, {"Fog": 3, "Sunny": 2}
    ]
    assert history[2].updated_at == "2024-05-01T12:00:00Z"

    snapshot = read_snapshot(spark, str(root))
    kpis = monitor.snapshot_kpis(snapshot).collect()[0]
    assert (kpis.total_orders, kpis.orders_per_minute, kpis.current_avg_delivery_min, kpis.batch_id) == (7, 42, 14.5, 2)
    rows = monitor.flatten_snapshot(snapshot).collect()
    assert [(r.weather, r["count"], r.avg_delivery_min) for r in rows] == [
        (None, 1, 10.0), ("", 1, 0.0), ("Fog", 3, 40.0), ("Sunny", 2, 8.0)
    ]

    # A restart with no new file runs no batch.
    again = _run_monitor(spark, source, root)
    assert again.lastProgress is None or again.lastProgress["numInputRows"] == 0
    assert read_history(spark, str(root)).count() == 3

    # Forget that batch 2 was committed: the restart replays it, and the
    # history still holds exactly one entry per batch id.
    for name in ("2", ".2.crc"):
        marker = root / "_checkpoint" / "commits" / name
        if marker.exists():
            marker.unlink()
    _run_monitor(spark, source, root)
    replayed = read_history(spark, str(root)).collect()
    assert sorted(r.batch_id for r in replayed) == [0, 1, 2]
    assert {r.batch_id: r.total_orders for r in replayed}[2] == 7

    # Compacting the history keeps the same entries for readers.
    from fleetpulse.sources.monitor_files import compact_history

    compact_history(spark, str(root), upto=1)
    compacted = sorted((r.batch_id, r.total_orders, r.avg_delivery_min) for r in read_history(spark, str(root)).collect())
    assert compacted == [(0, 3, 27.5), (1, 6, 17.5), (2, 7, 14.5)]


def test_final_state_equals_static_aggregate(spark, tmp_path):
    source, root = tmp_path / "topic", tmp_path / "out"
    source.mkdir()
    _three_batches(source)
    _run_monitor(spark, source, root)
    streamed = {r.weather: tuple(r) for r in monitor.flatten_snapshot(read_snapshot(spark, str(root))).collect()}
    static = spark.read.parquet(str(source))
    expected = monitor.running_weather_stats(monitor_events(decode_events(static)))
    assert streamed == {r.weather: tuple(r) for r in expected.collect()}


def test_keyed_change_log_matches_static(spark, tmp_path):
    source, root = tmp_path / "topic", tmp_path / "out"
    source.mkdir()
    _three_batches(source)
    stream = read_order_stream(spark, fmt="parquet", path=str(source), max_files_per_trigger=1)
    per_weather = monitor_events(decode_events(stream, keep=())).groupBy("weather").agg(
        F.count(F.lit(1)).alias("orders"), exact_sum(F.col("delivery_time_min")).alias("total")
    )
    run_keyed_aggregate(per_weather, str(root), trigger=AVAILABLE_NOW).awaitTermination()
    latest = read_latest_values(spark, str(root), ["weather"], "weather string, orders long, total decimal(38,6)")
    got = {r.weather: r.orders for r in latest.collect()}
    assert got == {"Fog": 3, "Sunny": 2, None: 1, "": 1}


def test_quarantine_stream_writes_undecodable_messages(spark, tmp_path):
    from fleetpulse.streaming.jobs import run_quarantine

    source = tmp_path / "topic"
    source.mkdir()
    _write_batch(source, 0, [_event("Fog", 30), _event("Fog", None), _event("Sunny", "abc")], 0)
    stream = read_order_stream(spark, fmt="parquet", path=str(source))
    run_quarantine(stream, str(tmp_path / "bad"), checkpoint=str(tmp_path / "bad_checkpoint"), trigger=AVAILABLE_NOW).awaitTermination()
    got = sorted((r.offset, r.reason) for r in spark.read.parquet(str(tmp_path / "bad")).collect())
    assert got == [(1, "no_duration"), (2, "no_duration")]


def test_compaction_keeps_the_current_table(spark, tmp_path):
    from fleetpulse.streaming.jobs import compact_change_log

    source, root = tmp_path / "topic", tmp_path / "out"
    source.mkdir()
    _three_batches(source)
    stream = read_order_stream(spark, fmt="parquet", path=str(source), max_files_per_trigger=1)
    per_weather = monitor_events(decode_events(stream, keep=())).groupBy("weather").agg(
        F.count(F.lit(1)).alias("orders"), exact_sum(F.col("delivery_time_min")).alias("total")
    )
    run_keyed_aggregate(per_weather, str(root), trigger=AVAILABLE_NOW).awaitTermination()
    schema = "weather string, orders long, total decimal(38,6)"
    before = {r.weather: (r.orders, r.total) for r in read_latest_values(spark, str(root), ["weather"], schema).collect()}
    compact_change_log(spark, str(root), ["weather"], upto=1)
    after = {r.weather: (r.orders, r.total) for r in read_latest_values(spark, str(root), ["weather"], schema).collect()}
    assert after == before
    assert {w: v[0] for w, v in after.items()} == {"Fog": 3, "Sunny": 2, None: 1, "": 1}
    compact_change_log(spark, str(root), ["weather"], upto=2)
    assert {r.weather: (r.orders, r.total) for r in read_latest_values(spark, str(root), ["weather"], schema).collect()} == before


def test_earliest_copy_log_counts_each_order_once(spark, tmp_path):
    source, root = tmp_path / "topic", tmp_path / "out"
    source.mkdir()
    _write_batch(source, 0, [_event("Fog", 30, "A"), _event("Fog", 20, "B"), _event("Windy", 5)], 0, [100, 101, 102])
    # The copy of A sent later on the wire carries an earlier broker time.
    _write_batch(source, 1, [_event("Sunny", 50, "A"), _event("Fog", 99, "B"), _event("Windy", 7)], 3, [50, 200, 201])
    stream = read_order_stream(spark, fmt="parquet", path=str(source), max_files_per_trigger=1)
    dedup.run_earliest_copy_log(stream, str(root), trigger=AVAILABLE_NOW).awaitTermination()
    got = {r.weather: (r["count"], r.avg_delivery_min) for r in dedup.read_stats_from_earliest_copies(spark, str(root)).collect()}
    assert got == {"Sunny": (1, 50.0), "Fog": (1, 20.0), "Windy": (2, 6.0)}


def test_history_log_file_reads_in_line_order(spark, tmp_path):
    from fleetpulse.operators.history import history_trend
    from fleetpulse.sources.monitor_files import read_history_log

    # Made-up history lines: batch 1 written twice after a restart, and a blank line.
    lines = [
        '{"batch_id": 0, "updated_at": "2024-01-01T00:00:00Z", "total_orders": 3, "orders_per_min": 18, "avg_delivery_min": 27.5, "weather_totals": {"Fog": 2, "Sunny": 1}}',
        '{"batch_id": 1, "updated_at": "2024-01-01T00:00:10Z", "total_orders": 6, "orders_per_min": 36, "avg_delivery_min": 17.5, "weather_totals": {"Fog": 3, "Sunny": 1}}',
        "",
        '{"batch_id": 1, "updated_at": "2024-01-01T00:01:10Z", "total_orders": 6, "orders_per_min": 36, "avg_delivery_min": 17.5, "weather_totals": {"Fog": 3, "Sunny": 1}}',
    ]
    path = tmp_path / "history.jsonl"
    path.write_text("\n".join(lines) + "\n")
    entries = read_history_log(spark, str(path))
    assert entries.count() == 3
    trend = [(r.batch_id, r.total_orders) for r in history_trend(entries).collect()]
    assert trend == [(0, 3), (1, 6)]
    from fleetpulse.operators.history import latest_entry_per_batch

    latest = {r.batch_id: r.updated_at for r in latest_entry_per_batch(entries).collect()}
    assert latest == {0: "2024-01-01T00:00:00Z", 1: "2024-01-01T00:01:10Z"}
