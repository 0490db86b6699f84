"""Count windows over streams: any split into micro-batches, stops between steps, replayed batches."""

import os
import random
import tempfile
from datetime import datetime, timedelta, timezone

import pytest

from tessera.plans.count_streams import collect_stream, mean_of_sums_stream
from tessera.plans.stream_windows import event_time_sliding_stream, tumbling_avg_stream
from tessera.streaming.runner import folder_stream
from tests.schemas import NUMBERS, QUOTES
from tests.test_streaming import NUM_SCHEMA, T0, forget_commit, land

QUOTE_SCHEMA = "quote_id long, ts timestamp, symbol string, price double"


def split(rows, pick):
    """Cut rows into parts of random length."""
    while rows:
        size = pick.randint(1, 9)
        yield rows[:size]
        rows = rows[size:]


def test_windows_collect_over_any_split(spark):
    pick = random.Random(1)
    rows = [(i, T0, pick.choice("AB"), pick.choice([None, float(i)])) for i in range(1, 24)]
    landing, out = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="out-")
    schema = spark.createDataFrame([], QUOTE_SCHEMA).schema
    for i, part in enumerate(split(rows, pick)):
        land(landing, "q", part, QUOTES, i)
        if i == 2:  # stopped and started again
            collect_stream(folder_stream(spark, landing, schema, 1), out)
    got = {(r.window_id, r.symbol): r.prices for r in collect_stream(
        folder_stream(spark, landing, schema, 1), out).collect()}
    want = {}
    for window in range(1, 8):
        for _, _, symbol, price in rows[max(0, 3 * window - 6):3 * window]:
            want.setdefault((window, symbol), []).append(price)
    assert got == want


def test_stop_between_sums_and_their_means(spark, monkeypatch):
    from tessera.plans import count_streams
    values = [random.Random(2).randint(-50, 50) for _ in range(157)]
    landing, out = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="out-")
    for i in range(4):
        land(landing, "n", [(j + 1, T0, values[j]) for j in range(i * 45, min(157, i * 45 + 45))], NUMBERS, i)
    stream = lambda: folder_stream(spark, landing, spark.createDataFrame([], NUM_SCHEMA).schema, 1)
    fire = count_streams.fire_windows

    def stop(*args):
        if "/means" in args[6] and args[7] == 2:
            raise RuntimeError("stopped between the steps")
        return fire(*args)

    with monkeypatch.context() as patched, pytest.raises(Exception, match="stopped between"):
        patched.setattr(count_streams, "fire_windows", stop)
        mean_of_sums_stream(stream(), out)
    assert os.path.isdir(f"{out}/sums/windows/batch_id=2") and not os.path.isdir(f"{out}/means/windows/batch_id=2")
    sums = [sum(values[max(0, end - 30):end]) for end in range(10, 158, 10)]
    got = sorted(tuple(r) for r in mean_of_sums_stream(stream(), out).collect())
    assert got == [(i + 1, int(sum(sums[3 * i:3 * i + 3]) / 3)) for i in range(5)]


@pytest.mark.parametrize("seed", [1, 2])
def test_lateness_is_the_same_for_any_split(spark, seed):
    pick = random.Random(seed)
    start = datetime(2026, 3, 1, tzinfo=timezone.utc)
    rows = [(i, start + timedelta(seconds=i + pick.choice([0, 0, -4, -7, -30, 5])), 1) for i in range(1, 41)]
    landing, out = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="out-")
    for i, part in enumerate(split(rows, pick)):
        land(landing, "n", part, NUMBERS, i)
    windows, dropped = event_time_sliding_stream(
        spark, folder_stream(spark, landing, spark.createDataFrame([], NUM_SCHEMA).schema, 1), out)
    kept = [ts for i, (_, ts, _) in enumerate(rows)
            if ts >= max([t for _, t, _ in rows[:i]], default=ts) - timedelta(seconds=5)]
    assert dropped == len(rows) - len(kept) > 0
    want = {}
    for ts in kept:
        second = int(ts.timestamp())
        for window in range(second - second % 3, second - 5, -3):
            want[window] = want.get(window, 0) + 1
    assert {int(r.window_start.timestamp()): r.sum for r in windows.collect()} == want


def test_a_late_value_corrects_its_mean_once(spark):
    landing, out = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="out-")
    schema = spark.createDataFrame([], NUM_SCHEMA).schema
    at = lambda seconds: T0 + timedelta(seconds=seconds)
    run = lambda: [((r.window_start.timestamp() - T0.timestamp()), r.avg_value) for r in tumbling_avg_stream(
        spark, folder_stream(spark, landing, schema, 1), out).orderBy("window_start").collect()]
    land(landing, "n", [(1, at(0), 2), (2, at(4), 500), (3, at(5), 7), (4, at(86_400), 1), (5, at(9), None)], NUMBERS, 0)
    assert run() == [(0, 2), (5, 7), (86_400, 1)]
    land(landing, "n", [(6, at(1), 3), (7, at(20), 0)], NUMBERS, 1)
    assert run() == [(0, 2.5), (5, 7), (86_400, 1)]
    forget_commit(out, 1)
    assert run() == [(0, 2.5), (5, 7), (86_400, 1)]
