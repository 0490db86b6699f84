"""Count windows, running sums and time windows on rows built here."""

from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.operators.countwindows import window_sum
from tessera.plans import numbers, quotes
from tests.conftest import as_set, plan_text
from tests.schemas import NUMBERS, QUOTES

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def number_rows(values, step_s=1.0, start=T0):
    return [(i + 1, start + timedelta(seconds=i * step_s), v) for i, v in enumerate(values)]


def list_model(values, length, slide):
    """Plain Python statement of the count-window firing rule."""
    out, n = [], len(values)
    for k in range(1, n // slide + 1):
        lo, hi = max(1, k * slide - length + 1), k * slide
        out.append((k, sum(v or 0 for v in values[lo - 1:hi])))
    return out


def test_sliding_sum_fixture(spark, tables):
    f = tables({"number_stream": (number_rows(range(1, 66)), NUMBERS)})
    got = as_set(numbers.count_sliding_sum(spark, f))
    assert [s for _, s in got] == [55, 210, 465, 765, 1065, 1365]
    assert [a for _, a in as_set(numbers.count_tumbling_avg_of_sums(spark, f))] == [243, 1065]


def test_cumulative_fixture(spark, tables):
    f = tables({"number_stream": (number_rows(range(1, 10)), NUMBERS)})
    assert as_set(numbers.count_window_cumulative_sum(spark, f)) == [(1, 6, 6), (2, 20, 26), (3, 35, 61)]


def test_running_sums_fixture(spark, tables):
    f = tables({"number_stream": (number_rows([1, 2, 3, 4]), NUMBERS)})
    assert [r.running_sum for r in numbers.running_sum(spark, f).orderBy("seq").collect()] == [1, 3, 6, 10]
    assert as_set(numbers.chained_running_sum(spark, f)) == [(1, 1, 1), (2, 3, 4), (3, 6, 10), (4, 10, 20)]


def test_copies_take_positions_and_nulls_add_zero(spark, tables):
    rows = [(1, T0, 5), (2, T0, None), (2, T0, None), (3, T0, -7)]
    f = tables({"number_stream": (rows, NUMBERS)})
    assert [(r.seq, r.running_sum) for r in numbers.running_sum(spark, f).orderBy("seq").collect()] == [
        (1, 5), (2, 5), (3, 5), (4, -2)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-1000, 1000)), max_size=60),
       st.integers(1, 7), st.integers(0, 5))
def test_count_windows_match_list_model(spark, values, slide, extra):
    length = slide + extra
    df = spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "seq long, value int")
    got = as_set(window_sum(df, "seq", "value", length, slide, len(values)))
    assert got == list_model(values, length, slide)


def test_event_time_fixture(spark, tables):
    rows = [(1, EPOCH + timedelta(seconds=5), 1), (2, EPOCH + timedelta(seconds=6), 2),
            (3, EPOCH + timedelta(seconds=30), 4), (4, EPOCH + timedelta(seconds=20), 8)]
    f = tables({"number_stream": (rows, NUMBERS)})
    got = {r.window_start.timestamp(): r.sum for r in numbers.event_time_sliding_sum(spark, f).collect()}
    # The row at 20 s arrives after 30 s with 5 s allowed lateness: dropped.
    assert got == {3.0: 3, 6.0: 2, 27.0: 4, 30.0: 4}


def test_tumbling_avg_and_branches(spark, tables):
    rows = [(1, EPOCH, 1), (2, EPOCH + timedelta(seconds=1), 500), (3, EPOCH + timedelta(seconds=2), 4),
            (4, EPOCH + timedelta(seconds=7), -3), (5, EPOCH + timedelta(seconds=8), None),
            (6, EPOCH + timedelta(seconds=9), -4)]
    f = tables({"number_stream": (rows, NUMBERS)})
    assert [(r.window_start.timestamp(), r.avg_value) for r in numbers.tumbling_avg(spark, f).collect()] == [
        (0.0, 2.5)]
    assert as_set(numbers.branch_by_parity(spark, f)) == [(1, 1, "odd"), (2, 500, "even"), (3, 4, "even"),
                                                        (6, -4, "even")]


def test_windowed_join_fixture(spark, tables):
    rows = [(2, EPOCH, 1), (3, EPOCH, 1), (4, EPOCH, 2), (5, EPOCH, 2), (6, EPOCH, 3), (7, EPOCH, 3),
            (9, EPOCH + timedelta(seconds=6), 3)]
    f = tables({"number_stream": (rows, NUMBERS)})
    got = as_set(numbers.windowed_square_cube_join(spark, f).select("key", "left_value", "right_value"))
    assert got == [(1, 1, 1), (2, 4, 8), (3, 9, 27)]


def test_quote_windows_fixture(spark, tables):
    prices = [("A", 100.0), ("B", 50.0), ("C", 10.0), ("A", 105.0), ("B", 51.0), ("C", 11.0),
              ("A", 102.0), ("B", 52.0), ("C", 12.0), ("A", 100.0), ("B", None), ("C", 13.0)]
    rows = [(i + 1, T0, s, p) for i, (s, p) in enumerate(prices)]
    f = tables({"quotes": (rows, QUOTES)})
    lists = {k: v for k, s, v in as_set(quotes.quote_window_collect(spark, f)) if s == "A"}
    assert lists == {1: [100.0], 2: [100.0, 105.0], 3: [105.0, 102.0], 4: [102.0, 100.0]}
    maxima = {k: v for k, s, v in as_set(quotes.quote_window_max(spark, f)) if s == "A"}
    assert maxima == {1: 100.0, 2: 105.0, 3: 105.0, 4: 102.0}
    assert {k: v for k, s, v in as_set(quotes.quote_window_collect(spark, f)) if s == "B"}[4] == [52.0, None]
    before = as_set(quotes.symbol_count_state_query(spark, f).filter("symbol = 'A'"))
    assert before == [(1, "A", 0), (4, "A", 1), (7, "A", 2), (10, "A", 3)]
    means = {s: (n, a) for s, n, a in as_set(quotes.mean_price_per_symbol(spark, f))}
    assert means["B"] == (3, 51.0)


def test_many_copies_are_spread_and_numbered(spark):
    from tessera.operators.sequence import positions
    import pyspark.sql.functions as F
    # One message delivered 400 times among other rows.
    rows = [(5, 1)] * 400 + [(i, 2) for i in range(10)]
    df = spark.createDataFrame(rows, "msg_id long, value int").repartition(8)
    got, n = positions(spark, df, [F.col("msg_id").asc()], "seq", {"cum": "value"})
    ordered = got.orderBy("seq").collect()
    assert n == 410 and [r.seq for r in ordered] == list(range(1, 411))
    assert [r.msg_id for r in ordered] == sorted(r[0] for r in rows)
    assert ordered[-1].cum == 400 + 20


def test_running_sums_need_no_further_shuffle_and_never_wrap(spark):
    from tessera.operators.sequence import order_rows, positions, with_running
    import pyspark.sql.functions as F
    df = spark.range(1000).withColumn("value", F.lit(2**60))
    sums, order = {"cum": "value"}, [F.col("id").asc()]
    plan = plan_text(with_running(order_rows(spark, df.withColumn("value", F.lit(1)), order, sums=sums), "seq", sums))
    rows_side = plan.split("BroadcastExchange")[0]  # the other side holds one row of totals for each task
    assert "Scan parquet" in rows_side and "Exchange" not in rows_side and "Window" not in rows_side
    with pytest.raises(Exception, match="overflow"):
        positions(spark, df, order, "seq", sums)[0].collect()


@settings(max_examples=12, deadline=None)
@given(st.lists(st.integers(0, 25), max_size=30), st.integers(1, 6), st.integers(0, 6))
def test_span_windows_match_token_model(spark, sizes, slide, extra):
    from tessera.operators.countwindows import span_window_counts
    length = slide + extra
    spans, pos = [], 0
    for n in sizes:
        spans.append((pos + 1, pos + n))
        pos += n
    total = pos
    df = spark.createDataFrame(spans or [(1, 0)], "first long, last long")
    got = as_set(span_window_counts(df, "first", "last", length, slide, total))
    want = [(k, min(length, k * slide)) for k in range(1, total // slide + 1)]
    assert got == want


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.one_of(st.none(), st.integers(-50, 50))), max_size=50),
       st.integers(1, 6))
def test_running_sums_match_model(spark, rows, parts):
    from tessera.operators.sequence import positions
    import pyspark.sql.functions as F
    df = spark.createDataFrame(rows or [(0, 0)], "k long, v int").repartition(parts)
    got, n = positions(spark, df, [F.col("k").asc()], "seq", {"cum": "v"}, prior_max={"prev": "k"})
    out = got.orderBy("seq").collect()
    keys = sorted(r[0] for r in (rows or [(0, 0)]))
    assert n == len(keys) and [r.k for r in out] == keys
    running, best = 0, None
    for r in out:
        running += r.v or 0
        assert r.cum == running
        assert r.prev == best
        best = r.k if best is None else max(best, r.k)
