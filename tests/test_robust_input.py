"""Hand-made rows with known answers for input that is easy to misread."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from fleetpulse.functions import duration_minutes, one_json_object
from fleetpulse.operators import cleaning, model, monitor, reports
from fleetpulse.plans import jobs, live
from fleetpulse.sources.monitor_files import parse_history_lines, read_snapshot_file
from fleetpulse.sources.orders import read_clean_orders, write_clean_orders


# Made-up values: only the first two are exactly one object.
@pytest.mark.parametrize(
    "text,read",
    [
        ('{"a":"x"}', "x"),
        (' {"a":"x"} ', "x"),
        ('{"a":"x"} tail', None),
        ('{"a":"x"}{"a":"y"}', None),
        ("{'a':'x'}", None),
        ('[{"a":"x"}]', None),
        ('{"a":"x"', None),
        ("", None),
        (None, None),
    ],
)
def test_one_json_object(spark, text, read):
    row = spark.createDataFrame([(text,)], "t string").select(one_json_object(F.col("t"), "a string")["a"]).first()
    assert row[0] == read


@pytest.mark.parametrize("line", ['{"batch_id":1}{"batch_id":2}', "{'batch_id':1}", '{"batch_id":1', "[1]"])
def test_broken_history_line_fails(spark, line):
    with pytest.raises(Exception, match="(?i)json|malformed"):
        parse_history_lines(spark.createDataFrame([(1, line)], "line_no long, value string")).collect()


def test_live_queries_read_a_folder_of_files(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/order_messages.parquet").repartition(4).write.parquet(f"{tmp_path}/order_messages.parquet")
    for query in (live.live_weather_monitor, live.courier_live_stats, live.orders_per_minute_windows):
        whole, parts = (sorted(map(str, query(spark, str(d)).drop("last_updated").collect())) for d in (sf0001, tmp_path))
        assert whole == parts and whole


def test_dashboard_shows_zero_before_the_first_message(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/order_messages.parquet").limit(0).write.parquet(f"{tmp_path}/order_messages.parquet")
    rows = live.live_dashboard_kpis(spark, str(tmp_path)).collect()
    assert len(rows) == 1 and rows[0].total_orders == 0


def test_bad_date_leaves_the_clean_table_alone(spark, sf0001, tmp_path):
    clean = str(tmp_path / "clean")
    jobs.run_cleaning_job(spark, f"{sf0001}/delivery_orders.parquet", clean)
    before = read_clean_orders(spark, clean).count()
    raw = spark.read.parquet(f"{sf0001}/delivery_orders.parquet").withColumn("order_date", F.lit("001-01-2024"))
    raw.write.parquet(str(tmp_path / "raw"))
    with pytest.raises(ValueError, match="invalid order_date"):
        jobs.run_cleaning_job(spark, str(tmp_path / "raw"), clean)
    assert read_clean_orders(spark, clean).count() == before > 0


def test_clean_csv_is_read_by_column_name(spark, sf0001, tmp_path):
    table = cleaning.clean_orders(spark.read.parquet(f"{sf0001}/delivery_orders.parquet").transform(lambda d: d.na.replace("NaN", None)), strict=False)
    write_clean_orders(table.select(*reversed(table.columns)), str(tmp_path / "csv"), "csv")
    back = read_clean_orders(spark, str(tmp_path / "csv"), "csv")
    assert back.select("order_id", "courier_id").exceptAll(table.select("order_id", "courier_id")).isEmpty()


def _orders(spark, rows):
    return spark.createDataFrame(rows, "courier_id string, traffic string, festival string, rating double, delivery_time_min double")


def test_ratings_that_are_no_finite_number_are_null(spark):
    texts = spark.createDataFrame([("4.0",), ("Nan",), ("NaN ",), ("Infinity",), ("x",), (None,)], "rating string")
    assert [r[0] for r in cleaning.parse_rating(texts).collect()] == [4.0, None, None, None, None, None]


def test_equal_mean_ratings_have_no_correlation(spark):
    rows = [(f"c{k}", "Jam", "No", 4.6, float(10 + k)) for k in range(7) for _ in range(5 + k)]
    assert reports.rating_speed_correlation(_orders(spark, rows)).first().correlation is None


def test_slowest_couriers_need_enough_orders_at_the_level(spark):
    rows = [("a", "Jam", "No", 4.0, 30.0)] * 5 + [("b", "Jam", "No", 4.0, 90.0)] * 4 + [("b", "Low", "No", 4.0, 20.0)] * 6
    rows += [("c", "Jam", "No", 4.0, 30.0)] * 5
    got = reports.slowest_couriers_by_traffic(_orders(spark, rows)).collect()
    assert sorted(map(tuple, got)) == [("Jam", 1, "a", 30.0, 5), ("Jam", 2, "c", 30.0, 5), ("Low", 1, "b", 20.0, 6)]


def test_festival_gap(spark):
    rows = [("a", "Jam", "Yes", 4.0, 40.0), ("a", "Jam", "Yes", 4.0, 50.0), ("a", "Jam", "No", 4.0, 20.0)]
    assert tuple(reports.festival_gap(_orders(spark, rows)).first()) == (45.0, 20.0, 25.0)


def test_unknown_category_texts_share_one_level(spark):
    rows = spark.createDataFrame([(f"junk{k}",) * 6 + (4.0,) for k in range(50)], ", ".join(f"{c} string" for c in model.CATEGORIES) + ", rating double")
    assert model.model_features(rows, 4.0).select(*model.CATEGORIES).distinct().count() == 1


def test_every_finite_duration_is_read(spark):
    texts = ["(min) 1e30", "0.00000000001", "24", "-4", "24d", "24f", "0x1p3", "NaN", "Infinity", "1e999", ""]
    read = spark.createDataFrame([(t,) for t in texts], "t string").select(duration_minutes(F.col("t"))).collect()
    assert [r[0] for r in read] == [1e30, 1e-11, 24.0, -4.0] + [None] * 7


def test_huge_durations_stay_in_the_mean(spark):
    rows = [("a", "Jam", "Yes", 4.0, 1e30), ("a", "Jam", "No", 4.0, 20.0), ("b", "Low", "No", 4.0, 10.0)]
    means = {r.traffic: r.avg_min for r in reports.duration_by_traffic(_orders(spark, rows)).collect()}
    assert means == {"Jam": 5e29, "Low": 10.0}
    assert tuple(reports.festival_gap(_orders(spark, rows)).first()) == (1e30, 15.0, 1e30)


def test_failed_write_keeps_the_earlier_clean_table(spark, sf0001, tmp_path):
    for fmt in ("parquet", "csv"):
        path = str(tmp_path / fmt)
        table = cleaning.clean_orders(spark.read.parquet(f"{sf0001}/delivery_orders.parquet").na.replace("NaN", None), strict=False).limit(90)
        write_clean_orders(table, path, fmt)
        failing = table.withColumn("city", F.when(F.monotonically_increasing_id() > 50, F.raise_error(F.lit("made to fail")).cast("string")))
        with pytest.raises(Exception, match="made to fail"):
            write_clean_orders(failing, path, fmt)
        assert read_clean_orders(spark, path, fmt).count() == 90
        write_clean_orders(table.limit(7), path, fmt)
        assert read_clean_orders(spark, path, fmt).count() == 7
    write_clean_orders(table.limit(0), str(tmp_path / "parquet"))
    assert read_clean_orders(spark, str(tmp_path / "parquet")).count() == 0


def test_snapshot_document(spark, tmp_path):
    path = tmp_path / "snapshot.json"
    assert read_snapshot_file(spark, str(path)).count() == 0
    groups = [{"Weather_conditions": "Fog", "count": 3, "avg_delivery_min": 40.0}, {"Weather_conditions": None, "count": 1, "avg_delivery_min": None}]
    path.write_text(json.dumps({"batch_id": 2, "updated_at": "2024-05-01T12:00:00Z", "rows": groups, "orders_per_minute": 24}, indent=2))
    kpis = monitor.snapshot_kpis(read_snapshot_file(spark, str(path))).first()
    assert (kpis.total_orders, kpis.orders_per_minute, kpis.batch_id) == (4, 24, 2)
