"""Aggregates and table functions with bodies in Python."""

import random
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from tessera.functions import quantiles
from tessera.plans.quotes import price_ranges, price_summaries, silence_alerts, silence_stream
from tessera.plans.search import register_word_slips, spelling_fixes, word_slips
from tessera.streaming.runner import run_available
from tests.test_lookups import arrive

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)
TICKS = "quote_id long, ts timestamp, symbol string, price double"


@pytest.mark.parametrize("parts", [1, 7, 500])
def test_quantiles_of_merged_summaries(parts):
    pick = np.random.default_rng(parts)
    values = np.round(pick.lognormal(3, 2, 300_000), 2)
    merged = None
    for part in np.array_split(values, parts):
        summary = quantiles.summarize(part)
        merged = quantiles.merge(summary, merged) if merged else summary
    n, found = quantiles.quantiles(merged, [0, 0.05, 0.5, 0.95, 1])
    assert n == len(values) and len(merged) < 400_000
    for share, value in zip([0, 0.05, 0.5, 0.95, 1], found):
        assert value in values
        assert (values < value).mean() <= share + 0.01 and (values <= value).mean() >= share - 0.01


def test_price_ranges(spark):
    rows = [(i, T0, "A" if i % 10 else "B", float(i)) for i in range(1, 1001)]
    rows += [(1, T0, "A", 1.0)] * 50 + [(2000, T0, "C", None), (2001, T0, "C", float("nan"))]
    ticks = spark.createDataFrame(rows, TICKS)
    halves = [price_summaries(ticks.filter(f"quote_id % 2 = {i}")) for i in (0, 1)]
    got = {r.symbol: tuple(r)[1:] for r in price_ranges(halves[0].unionByName(halves[1])).collect()}
    assert set(got) == {"A", "B"} and got["A"][0] == 900 and got["B"] == (100, 50.0, 500.0, 950.0)


def a_slip_apart(a, b):
    """Whether dropping, adding or replacing a character of ``a``, or swapping two neighbours, can give ``b``."""
    if len(a) == len(b):
        differ = [i for i in range(len(a)) if a[i] != b[i]]
        return len(differ) == 1 or (len(differ) == 2 and differ[1] == differ[0] + 1
                                    and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]])
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_slips_and_fixes(spark):
    pick = random.Random(4)
    words = sorted({"".join(pick.choice("abé") for _ in range(pick.randint(1, 5))) for _ in range(150)} | {"x" * 300})
    slips = {w: list(word_slips(w)) for w in words}
    for a in words:
        offered = {key for key, offers, _ in slips[a] if offers}
        for b in words:
            assert a == b or a_slip_apart(a, b) == any(asks and key in offered for key, _, asks in slips[b])
    users = {w: pick.choice([1, 2, 3, 10, 30, 30, 100]) for w in words}
    want = set()
    for w in words:
        close = [(-users[o], o.encode(), o) for o in words if o != w and a_slip_apart(w, o) and users[o] >= 10 * users[w]]
        if close:
            want.add((w, users[w], min(close)[2], -min(close)[0]))
    got = spelling_fixes(spark, spark.createDataFrame(list(users.items()), "word string, users long"))
    assert set(map(tuple, got.collect())) == want and want


def test_slips_from_sql(spark):
    register_word_slips(spark)
    rows = spark.sql("SELECT key FROM VALUES ('ab'), (NULL) AS w(word), LATERAL word_slips(word) WHERE offers")
    assert {r.key for r in rows.collect()} == {"=ab", "-a", "-b", "0:b", "1:a"}


def test_silences_and_state_that_ends(spark, tmp_path):
    at = lambda minutes: T0 + timedelta(minutes=minutes)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    ticks = lambda *rows: arrive(spark, landing, [(i, at(m), s, None) for i, (s, m) in enumerate(rows)], TICKS)
    found = lambda df: sorted((r.symbol, minute(r.silent_from), minute(r.silent_until)) for r in df.collect())
    minute = lambda ts: -1 if ts is None else round((ts.astimezone(timezone.utc) - T0).total_seconds() / 60)
    alerts_out = f"{out}-alerts"

    def alerts(stream):
        query = run_available(silence_alerts(stream).writeStream.format("parquet").option(
            "path", f"{alerts_out}/rows"), f"{alerts_out}/checkpoint")
        held = [o["numRowsTotal"] for p in query.recentProgress for o in p["stateOperators"]]
        rows = spark.read.schema("symbol string, silent_from timestamp").parquet(f"{alerts_out}/rows").collect()
        return held[-1], sorted((r.symbol, minute(r.silent_from)) for r in rows)

    stream = ticks(("A", 0), ("B", 0), ("A", 10), ("A", 12))
    assert found(silence_stream(spark, stream, out)) == [("B", 0, -1)]
    assert alerts(stream) == (1, [("B", 0)])
    stream = ticks(("A", 30), ("B", 40), ("A", 30))
    assert found(silence_stream(spark, stream, out)) == [("A", 12, 30), ("B", 0, 40)]
    # A late tick splits a silence.
    assert found(silence_stream(spark, ticks(("B", 20), ("B", 29)), out)) == [
        ("A", 12, 30), ("B", 0, 20), ("B", 29, 40)]
