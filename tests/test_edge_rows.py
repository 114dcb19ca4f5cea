"""Operators on small hand-built rows, including odd ones.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Row
from pyspark.sql import functions as F

from fleetpulse.functions import duration_minutes, is_clock_time, normalized_clock
from fleetpulse.operators import cleaning, events, monitor, reports
from fleetpulse.operators.prepare import filter_known_duration, filter_positive_duration
from fleetpulse.schema import RAW_COLUMNS
from fleetpulse.sources.orders import null_missing_tokens


def _raw_row(**values):
    base = {c: "x" for c in RAW_COLUMNS}
    base.update(
        order_id="0x1", courier_id="C1", rating="4.5", order_date="12-02-2024", time_ordered="9:05",
        time_picked="09:15", weather="Fog", traffic="Jam", order_type="Meal", vehicle="scooter",
        festival="No", city="Urban", time_taken="(min) 24",
    )
    base.update(values)
    return base


def _raw_frame(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in RAW_COLUMNS) for r in rows], ", ".join(f"{c} string" for c in RAW_COLUMNS))


def test_clock_times(spark):
    values = ["21:55", "9:05", "9:5", "00:00", "24:00", "24:05", "10:60", "0.458333333", "1", "21:55:00", "009:005", None, " 9:05", "9:05\n"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = df.select("t", is_clock_time(F.col("t")).alias("ok"), normalized_clock(F.col("t")).alias("n")).collect()
    ok = {r.t: (r.ok, r.n if r.ok else None) for r in got}
    assert ok["21:55"] == (True, "21:55:00")
    assert ok["9:05"] == (True, "09:05:00")
    assert ok["9:5"] == (True, "09:05:00")
    assert ok["00:00"] == (True, "00:00:00")
    for bad in ["24:00", "24:05", "10:60", "0.458333333", "1", "21:55:00", "009:005", None, " 9:05", "9:05\n"]:
        assert ok[bad][0] is False


def test_durations(spark):
    values = ["24", "(min) 24", "24 (min)", " 24 ", "abc", "", "NaN", "Infinity", "-4", "0", None]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = {r.t: r.d for r in df.select("t", duration_minutes(F.col("t")).alias("d")).collect()}
    assert got["24"] == got["(min) 24"] == got["24 (min)"] == got[" 24 "] == 24.0
    assert got["abc"] is None and got[""] is None and got["NaN"] is None and got["Infinity"] is None
    assert got["-4"] == -4.0 and got["0"] == 0.0 and got[None] is None


def test_positive_versus_known_duration(spark):
    df = spark.createDataFrame([(0.0,), (-4.0,), (5.0,), (None,)], "delivery_time_min double")
    assert sorted(r[0] for r in filter_positive_duration(df).collect()) == [5.0]
    assert sorted(r[0] for r in filter_known_duration(df).collect()) == [-4.0, 0.0, 5.0]


def test_missing_tokens_are_exact(spark):
    df = spark.createDataFrame([("nan",), ("NaN ",), ("Nan",), ("",), ("NA",), ("ok",)], "v string")
    got = [r.v for r in null_missing_tokens(df).collect()]
    assert got == [None, "NaN ", "Nan", None, None, "ok"]


def test_cleaning_keeps_city_nulls_and_drops_incomplete(spark):
    rows = [
        _raw_row(order_id="a"),
        _raw_row(order_id="b", rating="NaN"),
        _raw_row(order_id="c", city="NaN"),
        _raw_row(order_id="d", time_picked="24:05"),
        _raw_row(order_id="e", order_date="1-3-2022", weather="Fog "),
    ]
    clean = cleaning.clean_orders(null_missing_tokens(_raw_frame(spark, rows)))
    got = {r.order_id: r for r in clean.collect()}
    assert sorted(got) == ["a", "c", "e"]
    assert got["c"].city is None
    assert got["a"].order_date == dt.date(2024, 2, 12) and got["e"].order_date == dt.date(2022, 3, 1)
    assert got["a"].time_ordered == "09:05:00" and got["e"].weather == "Fog "


def test_bad_date_fails_strict_and_drops_lenient(spark):
    rows = [_raw_row(order_id="a"), _raw_row(order_id="b", order_date="31-02-2022")]
    raw = null_missing_tokens(_raw_frame(spark, rows))
    with pytest.raises(PySparkException):
        cleaning.clean_orders(raw).collect()
    lenient = cleaning.clean_orders(raw, strict=False).collect()
    assert [r.order_id for r in lenient] == ["a"]


def _prepared(spark, rows):
    return spark.createDataFrame(rows, "courier_id string, rating double, weather string, traffic string, vehicle string, delivery_time_min double")


def test_half_up_mean_tie(spark):
    rows = [("C", 4.0, "Fog", "Jam", "scooter", 10.0)] * 37 + [("C", 4.0, "Fog", "Jam", "scooter", 11.0)] * 3
    out = reports.duration_by_traffic(_prepared(spark, rows)).collect()
    assert out == [Row(traffic="Jam", avg_min=10.08, orders=40)]


def test_min_orders_and_top_ties(spark):
    rows = [("four", 4.0, "Fog", "Jam", "scooter", 10.0)] * 4 + [("five", 4.0, "Fog", "Jam", "scooter", 10.0)] * 5
    card = reports.courier_scorecard(_prepared(spark, rows)).collect()
    assert [r.courier_id for r in card] == ["five"]
    tied = [(f"C{i:02d}", 4.5, "Fog", "Jam", "scooter", 10.0) for i in range(11) for _ in range(5)]
    top = reports.top_couriers(reports.courier_scorecard(_prepared(spark, tied))).collect()
    assert [r.courier_id for r in top] == [f"C{i:02d}" for i in range(10)]
    assert [r.position for r in top] == list(range(1, 11))


def test_bottom_couriers_null_rating_first(spark):
    rows = [("a", None, "Fog", "Jam", "scooter", 10.0)] * 5 + [("b", 3.0, "Fog", "Jam", "scooter", 10.0)] * 5
    bottom = reports.bottom_couriers(reports.courier_scorecard(_prepared(spark, rows))).collect()
    assert [r.courier_id for r in bottom] == ["a", "b"] and bottom[0].avg_rating is None


@pytest.mark.parametrize("exact", [True, False])
def test_distribution_small(spark, exact):
    rows = [("C", 4.0, "Fog", "Jam", "scooter", float(v)) for v in (10, 20, 30, 40)]
    r = reports.duration_distribution(_prepared(spark, rows), exact=exact).collect()[0]
    assert (r.mean, r.std_dev, r.min, r.max, r.total_orders) == (25.0, 12.91, 10.0, 40.0, 4)
    assert (r.p25, r.p50_median, r.p75, r.p90, r.p95) == (10.0, 20.0, 30.0, 40.0, 40.0)


def test_distribution_one_and_no_rows(spark):
    one = reports.duration_distribution(_prepared(spark, [("C", 4.0, "Fog", "Jam", "scooter", 7.0)]), exact=True).collect()[0]
    assert one.std_dev is None and one.mean == 7.0 and one.total_orders == 1
    empty = reports.duration_distribution(_prepared(spark, []), exact=True).collect()[0]
    assert empty.total_orders == 0 and empty.mean is None and empty.p90 is None and empty.min is None


def test_slow_tail_keeps_ties(spark):
    values = [1, 2, 3, 4, 5, 6, 7, 8, 9, 9, 9]
    rows = [(f"C{i}", 4.0, "Fog", "Jam", "scooter", float(v)) for i, v in enumerate(values)]
    df = _prepared(spark, rows).withColumn("order_id", F.col("courier_id"))
    slow = reports.slow_tail_orders(df).collect()
    assert len(slow) == 3 and {r.p90 for r in slow} == {9.0}
    assert reports.slow_tail_orders(df.limit(0)).count() == 0


def test_event_keys_and_decoding(spark):
    msgs = spark.createDataFrame(
        [
            (0, 1, b"{bad"),
            (0, 2, b'{"Delivery_person_Ratings": 4.9, "Weather_conditions": " Fog ", "Time_taken (min)": "(min) 30"}'),
            (0, 3, None),
            # Made-up corrupt bytes: an object whose text is not valid UTF-8.
            (0, 4, b'{"Weather_conditions": "\xff", "Time_taken (min)": "30"}'),
        ],
        "partition int, offset long, value binary",
    )
    got = {r.offset: r for r in events.decode_events(msgs).collect()}
    assert all(getattr(got[1], c) is None for c in ("courier_id", "rating", "weather", "time_taken"))
    assert got[2].rating == "4.9" and got[2].weather == " Fog "
    bad = {r.offset: r.reason for r in events.undecodable_messages(msgs).collect()}
    assert bad == {1: "malformed", 3: "malformed", 4: "malformed"}
    assert got[4].weather is None and got[4].time_taken is None
    keyed = events.key_events(spark.createDataFrame([("",), (None,), ("C1",)], "Delivery_person_ID string"))
    assert [r.key for r in keyed.collect()] == [None, None, "C1"]


def test_empty_state_snapshot(spark):
    state = spark.createDataFrame([], "weather string, count long, avg_delivery_min double")
    snap = monitor.build_snapshot(state, 0, "2024-01-01T00:00:00Z").collect()[0]
    assert snap.rows == [] and snap.total_orders_this_batch == 0 and snap.orders_per_minute == 0
    assert snap.current_avg_delivery_min is None
    entry = monitor.build_history_entry(state, 0, "2024-01-01T00:00:00Z").collect()[0]
    assert entry.weather_totals == {} and entry.total_orders == 0


def test_running_total_and_mean_of_means(spark):
    state = spark.createDataFrame(
        [("Fog", 3, 40.0), (None, 1, 10.0), ("", 1, 0.0), ("Sunny", 2, 8.0)],
        "weather string, count long, avg_delivery_min double",
    )
    assert monitor.running_total_orders(state).first()[0] == 7
    assert monitor.mean_of_group_means(state).first()[0] == 14.5


def test_approximate_slow_tail_uses_an_observed_value(spark):
    rows = [(f"C{i}", 4.0, "Fog", "Jam", "scooter", float(v)) for i, v in enumerate([10, 20, 30, 40])]
    df = _prepared(spark, rows).withColumn("order_id", F.col("courier_id"))
    slow = reports.slow_tail_orders(df, exact=False).collect()
    assert {r.p90 for r in slow} == {40.0} and len(slow) == 1


def test_rating_parse_lenient_and_strict(spark):
    df = spark.createDataFrame([("4.5",), ("6",), ("abc",)], "rating string")
    assert [r.rating for r in cleaning.parse_rating(df).collect()] == [4.5, 6.0, None]
    with pytest.raises(PySparkException):
        cleaning.parse_rating(df, strict=True).collect()
