"""One absurd value in the input spoils no figure. All rows are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from fleetpulse.functions import finite_number, mean_of_parts, mean_parts, merged_parts, rounded_mean
from fleetpulse.operators.model import fit_delivery_time_model, predict_delivery_minutes
from fleetpulse.operators.monitor import build_snapshot, running_weather_stats
from fleetpulse.operators.quantiles import nearest_rank_quantiles
from fleetpulse.operators.reports import factor_spread_ranking


@pytest.mark.parametrize("large", [1e11, 1e12, 1e20, 1e25, 1e308])
def test_live_means_hold_for_every_finite_duration(spark, large):
    events = spark.createDataFrame([("Fog", large), ("Fog", 20.0), ("Sunny", 10.075), ("Sunny", 10.075)], "weather string, delivery_time_min double")
    stats = running_weather_stats(events)
    means = {r.weather: r.avg_delivery_min for r in stats.collect()}
    assert means["Fog"] == pytest.approx(large / 2 + 10, rel=1e-12)
    assert means["Sunny"] == 10.08
    assert build_snapshot(stats, 0, "now").first().current_avg_delivery_min == pytest.approx(large / 4, rel=1e-9)


def test_parts_of_groups_merge(spark):
    rng = random.Random(4)
    rows = [(g, rng.choice([rng.randint(-50, 99) / 8, None, 1e14 if g == 3 else 0.0])) for g in range(4) for _ in range(30)]
    df = spark.createDataFrame([*rows, (9, None)], "g int, x double")
    parts = df.groupBy("g").agg(mean_parts(F.col("x")).alias("p"))
    for chosen in ([0, 1, 2], [0, 3], [9]):
        merged = parts.where(F.col("g").isin(chosen)).agg(merged_parts(F.col("p")).alias("p")).select(mean_of_parts(F.col("p"))).first()[0]
        assert merged == df.where(F.col("g").isin(chosen)).agg(rounded_mean(F.col("x"))).first()[0]


def test_spread_of_very_large_means(spark):
    levels = [("weather", "Fog", 1e19), ("weather", "Sunny", 5.0), ("city", None, 7.3), ("city", "Metro", 7.1)]
    ranked = factor_spread_ranking(spark.createDataFrame(levels, "factor string, level string, avg_min double")).collect()
    assert [(r.factor, r.slowest_level, r.spread) for r in ranked] == [("weather", "Fog", 1e19), ("city", None, 0.2)]


def test_plain_numbers_only(spark):
    texts = {"4.5": 4.5, " 6 ": 6.0, "1e2": 100.0, "4.5d": None, "24f": None, "NaN": None, "Infinity": None, "0x1F": None, "": None, "1e999": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", finite_number(F.col("t")).alias("n")).collect()
    assert {r.t: r.n for r in rows} == texts


@pytest.mark.parametrize("values", [[], [None], [5.0], [1.0, 2.0], "many", "close", "signs"])
def test_exact_quantiles_equal_sorting(spark, values):
    rng = random.Random(1)
    if values == "many":
        values = [float(rng.randint(1, 90)) for _ in range(997)] + [1e300, 1e-300]
    elif values == "close":
        values = [24 + rng.random() / 1000 for _ in range(1000)]
    elif values == "signs":
        values = [rng.choice([-1, 0, 1]) * rng.random() * 10 ** rng.randint(-5, 5) for _ in range(800)]
    asked = [0.0, 0.05, 0.25, 0.5, 0.9, 0.95, 1.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    known = sorted(v for v in values if v is not None)
    expected = [known[max(-(-round(q * 100) * len(known) // 100), 1) - 1] if known else None for q in asked]
    assert nearest_rank_quantiles(df, "x", asked).first()[0] == expected


def test_one_absurd_order_does_not_bend_the_model(spark):
    rng = random.Random(2)
    usual = {"Fog": 40, "Sunny": 20, "Windy": 30}
    make = lambda weather, extra=0.0, rating=4.5: (weather, "Jam", "scooter", "Meal", "No", "Metro", rating, usual[weather] + rng.random() + extra)
    rows = [make(rng.choice(list(usual))) for _ in range(400)]
    columns = "weather string, traffic string, vehicle string, order_type string, festival string, city string, rating double, delivery_time_min double"
    train = spark.createDataFrame([*rows, make("Fog", 1e12), make("Sunny", 0, 1e300)], columns)
    test = spark.createDataFrame([make(w, 0, r) for w in usual for r in (4.5, None, 1e308)], columns).withColumn("order_id", F.lit("x"))
    model, ratings = fit_delivery_time_model(train)
    for row in predict_delivery_minutes(model, ratings, test).collect():
        assert abs(row.predicted_min - row.delivery_time_min) < 3
