"""Lab alerts on small results made up here, in any order of arrival."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from carelake.streaming import alerts
from tests.test_corrections_and_patterns import LABS

START = dt.datetime(2015, 12, 20)


def result(row_id, subject, hours, value):
    time = (START + dt.timedelta(hours=hours)).strftime("%Y-%m-%d %H:%M:%S")
    return (row_id, subject, 1, 5, time, str(value), float(value), "mg", None)


def found(spark, target):
    return sorted((r.row_id, r.baseline) for r in alerts.read_alerts(spark, target).collect())


def brute_force(rows):
    out = set()
    for r in rows:
        time = dt.datetime.fromisoformat(r[4])
        before = [e[6] for e in rows if e[1] == r[1] and e[6] > 0
                  and dt.timedelta(0) < time - dt.datetime.fromisoformat(e[4]) <= dt.timedelta(days=7)]
        if before and r[6] >= 2 * min(before):
            out.add((r[0], min(before)))
    return sorted(out)


def test_late_results_count_in_full(spark, tmp_path):
    target = str(tmp_path / "table")
    steps = [
        ([result(1, 1, 300, 10)], []),                        # 1 January: nothing before it
        ([result(2, 1, 132, 5)], [(1, 5.0)]),                 # late, exactly 168 hours before, in December
        ([result(3, 1, 131, 1), result(4, 1, 300, 1)], [(1, 5.0), (2, 1.0)]),  # too old for 1; same time as 1
        # 0 is no baseline, 4 is a lower one, and 6 came 168 hours after 3
        ([result(5, 1, 299, 0), result(6, 1, 299, 4)], [(1, 4.0), (2, 1.0), (6, 1.0)]),
        ([result(5, 1, 299, 0), result(6, 1, 299, 4)], [(1, 4.0), (2, 1.0), (6, 1.0)]),  # replayed
    ]
    assert found(spark, target) == []
    for rows, expected in steps:
        alerts.add_results(spark.createDataFrame(rows, LABS), target)
        assert found(spark, target) == expected


def test_order_and_batches_change_nothing(spark, tmp_path):
    rng = random.Random(6)
    rows = [result(n, rng.randrange(3), rng.randrange(1500), rng.choice([0, 1, 2, 3, 5, 8, 13])) for n in range(150)]
    expected = brute_force(rows)
    assert expected
    for run, size in enumerate((150, 50)):
        rng.shuffle(rows)
        for k in range(0, len(rows), size):
            alerts.add_results(spark.createDataFrame(rows[k:k + size] + rows[k:k + 2], LABS), str(tmp_path / str(run)))
        assert found(spark, str(tmp_path / str(run))) == expected


def test_a_stopped_batch_leaves_the_alerts_as_they_were(spark, tmp_path, monkeypatch):
    target = str(tmp_path / "table")
    alerts.add_results(spark.createDataFrame([result(1, 1, 0, 1), result(2, 1, 5, 2)], LABS), target)
    late = spark.createDataFrame([result(3, 1, 6, 4)], LABS)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr("carelake.sources.store._commit", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            alerts.add_results(late, target)
    assert found(spark, target) == [(2, 1.0)]
    alerts.add_results(late, target)
    assert found(spark, target) == [(2, 1.0), (3, 1.0)]
