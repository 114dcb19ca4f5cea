"""Runs of repeated words against a plain search. All texts are made up for the tests."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from fleetpulse.llm.repetitions import collapse_repetitions, find_runs
from fleetpulse.llm.words import split_words


def _plain_runs(words, least):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(least, 3 * period) and i > start:
                found.setdefault((start, i + period), period)
            i += i == start
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def _made_up(rng):
    few = int(rng.integers(1, 4))
    part = lambda most: rng.integers(0, few + 1, rng.integers(0, most)).tolist()
    core = part(30) or [0]
    inner = (core[:3] * int(rng.integers(1, 12)) + part(3)) * int(rng.integers(1, 6))
    return [part(120), part(20) + core * int(rng.integers(2, 8)) + part(20), inner][rng.integers(0, 3)]


@pytest.mark.parametrize("least", [3, 7, 24, 50])
def test_runs_equal_a_plain_search(least):
    rng = np.random.default_rng(least)
    for _ in range(250):
        texts = [_made_up(rng) for _ in range(3)]
        words = split_words(pa.array([" ".join(map(str, t)) for t in texts]))
        expected = [(s + first, n, p) for t, first in zip(texts, words.first, strict=False) for s, n, p in _plain_runs(t, least)]
        assert [tuple(r) for r in find_runs(words, least).tolist()] == expected


def test_collapsed_texts(spark):
    ten = " ".join(f"w{k}" for k in range(10))
    long = " ".join(f"v{k}" for k in range(30_000))
    texts = {
        1: None,
        2: " \t\n ",
        3: "no  run\there",
        4: "start " + "again " * 40 + "end",
        5: f"{ten} " * 3,
        6: "a b " * 12 + "x " + "c " * 30,
        7: f"{long} {long} {long}",
        None: "z " * 24,
    }
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in texts.items()] * 2, "doc_id long, text string, runs string, strongest int")
    rows = collapse_repetitions(docs).collect()
    assert len(rows) == 2 * len(texts)
    by_id = {r["doc_id"]: r for r in rows}
    assert [by_id[i]["n_words"] for i in (1, 2, 3, 4)] == [0, 0, 3, 42]
    assert all(by_id[i]["runs"] == [] and by_id[i]["strongest"] is None for i in (1, 2, 3))
    assert [by_id[i]["collapsed"] for i in (1, 2, 3, 4, 5)] == ["", "", "no run here", "start again end", ten]
    assert tuple(by_id[5]["strongest"]) == (0, 30, 10)
    assert [tuple(r) for r in by_id[6]["runs"]] == [(0, 24, 2), (25, 30, 1)]
    assert tuple(by_id[6]["strongest"]) == (25, 30, 1)
    assert by_id[6]["collapsed"] == "a b x c"
    assert by_id[7]["collapsed"] == long
    assert by_id[None]["collapsed"] == "z"


def test_empty_table(spark):
    assert collapse_repetitions(spark.createDataFrame([], "doc_id string, text string")).collect() == []
