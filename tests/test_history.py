"""Periods of equal facts, against a plain loop."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest

from reelhouse.plans import history
from reelhouse.plans.history import periods
from tests.reads import shuffles

START = datetime(2026, 1, 1)


def expected(rows):
    single = sorted({(k, t): (k, t, a, b, v) for k, t, a, b, v in rows}.values(), key=lambda r: r[:2])
    out = []
    for key, mine in groupby(single, key=lambda r: r[0]):
        runs = [list(run) for _, run in groupby(mine, key=lambda r: r[2:4])]
        for run, following in zip(runs, [*runs[1:], None], strict=True):
            out.append((key, *run[0][2:4], run[-1][4], len(run), run[0][1], following and following[0][1]))
    return sorted(out, key=lambda r: (r[0], r[5]))


@pytest.mark.parametrize("stay", [0.5, 0.98])
def test_periods_match_a_plain_loop(spark, stay):
    """One key holds most rows, so its periods cross many partitions."""
    chance = random.Random(8)
    rows, facts = [], ("a", None)
    for i in range(900):
        if chance.random() > stay:
            facts = (chance.choice(["a", "b", None]), chance.choice([1, None]))
        key = "hot" if i % 3 else f"k{i % 7}"
        rows.append((key, START + timedelta(minutes=i), *facts, i))
    rows += chance.sample(rows, 60)  # copies
    chance.shuffle(rows)
    table = spark.createDataFrame(rows, "id string, at timestamp, name string, size int, seen int").repartition(6)
    found = periods(table, "id", "at", ["name", "size"], ["seen"]).collect()
    assert sorted(map(tuple, found), key=lambda r: (r[0], r[5])) == expected(rows)


def test_no_rows_have_no_periods(spark):
    assert periods(spark.createDataFrame([], "id string, at timestamp, name string, seen int"), "id", "at", ["name"], ["seen"]).count() == 0


def test_rows_are_shuffled_once_and_read_in_small_batches(spark, monkeypatch):
    """Copies and periods go on from one batch to the next."""
    rows = [("hot" if i % 4 else "cold", START + timedelta(minutes=i), "ab"[i // 9 % 2], i) for i in range(120)]
    table = spark.createDataFrame(rows + rows[::3] + rows[::3], "id string, at timestamp, name string, seen int")
    stored, freeze = [], history.freeze
    monkeypatch.setattr(history, "freeze", lambda df: stored.append(shuffles(df)) or freeze(df))
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, "5")
    try:
        found = periods(table, "id", "at", ["name"], ["seen"]).collect()
    finally:
        spark.conf.set(setting, usual)
    want = expected([(*r[:3], None, r[3]) for r in rows])
    assert sorted(map(tuple, found), key=lambda r: (r[0], r[4])) == [(r[0], r[1], *r[3:]) for r in want]
    assert stored == [1]
