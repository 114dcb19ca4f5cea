"""The command-line entry runs a named query and writes its result."""

from __future__ import annotations

from fleetpulse.__main__ import _named_queries, main
from fleetpulse.sources.monitor_files import read_snapshot
from fleetpulse.sources.orders import read_clean_orders
from fleetpulse.streaming.landing import read_landed_orders


def test_query_command_writes_parquet(spark, sf0001, tmp_path):
    out = tmp_path / "traffic"
    assert main(["query", "duration_by_traffic", sf0001, "--out", str(out)]) == 0
    rows = spark.read.parquet(str(out)).collect()
    assert {r.traffic for r in rows} >= {"Jam", "Low"}


def test_unknown_query_is_refused(spark, sf0001):
    assert main(["query", "no_such_query", sf0001]) == 2


def test_clean_command_writes_the_clean_table(spark, sf0001, tmp_path):
    raw = f"{sf0001}/delivery_orders.parquet"
    assert main(["clean", raw, str(tmp_path / "clean"), "--rejected", str(tmp_path / "rejected")]) == 0
    assert spark.read.parquet(str(tmp_path / "clean")).count() > 0
    assert spark.read.parquet(str(tmp_path / "rejected")).count() > 0


def test_landed_orders_refresh_the_clean_table(spark, sf0001, tmp_path):
    clean, root = str(tmp_path / "clean"), str(tmp_path / "landing")
    messages = spark.read.parquet(f"{sf0001}/order_messages.parquet")
    messages.where("offset < 40").write.parquet(str(tmp_path / "messages"))
    assert main(["clean", f"{sf0001}/delivery_orders.parquet", clean]) == 0
    for _ in range(2):  # a second run finds nothing new
        assert main(["land", root, "--messages", str(tmp_path / "messages"), "--trigger", "available-now"]) == 0
    landed = read_landed_orders(spark, root)
    before = read_clean_orders(spark, clean)
    expected = before.join(landed, "order_id", "left_anti").count() + landed.count()
    assert main(["refresh", clean, root]) == 0
    after = read_clean_orders(spark, clean)
    assert after.count() == expected and landed.exceptAll(after).isEmpty() and not landed.isEmpty()


def test_monitor_reads_message_files(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/order_messages.parquet").where("offset < 40").write.parquet(str(tmp_path / "messages"))
    assert main(["monitor", str(tmp_path / "out"), "--messages", str(tmp_path / "messages"), "--trigger", "available-now"]) == 0
    assert not read_snapshot(spark, str(tmp_path / "out")).isEmpty()


def test_every_query_module_can_be_asked():
    assert {"duration_by_traffic", "history_trend", "final_snapshot", "delivery_time_model", "refresh_clean_orders"} <= set(_named_queries())
