"""Block-wise sequence operators equal a brute-force pass, across many small blocks."""

from __future__ import annotations

import random

import pytest

from fleetpulse.operators.sequence import global_position, late_events, previous_row, running_max_before


def _rows(seed: int, n: int = 60):
    rnd = random.Random(seed)
    offsets = rnd.sample(range(0, 400), n)  # unique offsets with gaps
    return [
        (rnd.choice([0, 1, 2]), off, None if rnd.random() < 0.15 else rnd.randint(0, 1000))
        for off in offsets
    ]


@pytest.mark.parametrize("block_size", [1, 3, 7, 1_000_000])
@pytest.mark.parametrize("seed", [1, 2])
def test_running_max_before_matches_brute_force(spark, seed, block_size):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "part int, off long, v long")
    got = {(r.part, r.off): r.prior_max for r in running_max_before(df, ["part"], "off", "v", block_size=block_size).collect()}
    for part, off, _ in rows:
        earlier = [v for p, o, v in rows if p == part and o < off and v is not None]
        assert got[(part, off)] == (max(earlier) if earlier else None)


@pytest.mark.parametrize("block_size", [1, 4, 1_000_000])
def test_previous_row_and_position_match_brute_force(spark, block_size):
    rnd = random.Random(7)
    keys = sorted(rnd.sample(range(0, 300), 40))
    rows = [(k, None if rnd.random() < 0.2 else rnd.randint(-5, 50)) for k in keys]
    df = spark.createDataFrame(rows, "k long, total long")
    prev = {r.k: r.prev_total for r in previous_row(df, "k", ["total"], block_size=block_size).collect()}
    for i, (k, _) in enumerate(rows):
        assert prev[k] == (rows[i - 1][1] if i > 0 else None)
    pos_desc = {r.k: r.position for r in global_position(df, "k", descending=True, block_size=block_size).collect()}
    pos_asc = {r.k: r.position for r in global_position(df, "k", descending=False, block_size=block_size).collect()}
    for i, (k, _) in enumerate(rows):
        assert pos_asc[k] == i + 1 and pos_desc[k] == len(rows) - i


def test_late_events_across_blocks(spark):
    import datetime as dt

    base = dt.datetime(2024, 1, 1)
    # Made-up partition: times jump ahead, then a message arrives 20 minutes behind.
    times = [0, 60, 3600, 3700, 3600 - 1200, 3800, 3800 - 601, 3800 - 600]
    rows = [(0, i, base + dt.timedelta(seconds=t)) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "partition int, offset long, event_time timestamp")
    got = sorted((r.offset, r.behind_seconds) for r in late_events(df, 600, block_size=2).collect())
    assert got == [(4, 1300), (6, 601)]
