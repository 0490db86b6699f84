"""Jobs on a few made-up rows whose results are worked out by hand."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal

from tessera.plans import county, files, graph, numbers, orders, search, stream_windows, streams
from tests.conftest import as_set
from tests.schemas import COUNTY, FOLLOWS, NUMBERS, ORDERS, PAYMENTS, POSTS, SEARCH, SENTENCES


def at(seconds: float) -> datetime:
    return datetime(2026, 3, 1, tzinfo=timezone.utc) + timedelta(seconds=seconds)


def times(df, *columns):
    """Rows with their times as seconds after the start of the day."""
    return sorted(tuple((v - at(0).replace(tzinfo=None)).total_seconds() if isinstance(v, datetime) else v
                        for v in (r[c] for c in columns)) for r in df.collect())


LINES = ["2026-03-01,Ash,N,1,10,1", "2026-03-03,Ash,N,,25,2", "2026-03-03,Ash,N,1,24,3", "2026-03-02,Ash,S,1,5,0",
         "2026-03-04,Ash,N,20,9", "2026-03-05,Ash,N,1,NA,9"]


def test_county_days(spark, tables):
    folder = tables({"county_lines": ([(i, "f", line) for i, line in enumerate(LINES, 1)], COUNTY)})
    assert as_set(county.county_daily_new_cases(spark, folder), ["state", "date", "cases", "prev_date", "new_cases"]) == [
        ("N", "2026-03-01", 10, None, None), ("N", "2026-03-03", 24, "2026-03-01", 14),
        ("N", "2026-03-04", 20, "2026-03-03", -4), ("S", "2026-03-02", 5, None, None)]
    daily = {tuple(r) for r in county.state_daily_totals(spark, folder).collect()}
    assert ("N", "2026-03-03", 49, 5) in daily and len(daily) == 4
    assert [tuple(r)[:4] for r in county.county_secondary_sort(spark, folder).collect()] == [
        ("N", 1, "Ash", 25), ("N", 2, "Ash", 24), ("N", 3, "Ash", 20), ("N", 4, "Ash", 10), ("S", 1, "Ash", 5)]
    assert as_set(files.seqfile_lines_roundtrip(spark, folder)) == sorted((line,) for line in LINES)


def test_search_log_jobs(spark, tables):
    log = [("u", 0, "[red fox]"), ("u", 1800, "red fox den"), ("u", 3601, "red fox"), ("u", 3601, None), ("v", 5, "red hat"),
           ("v", 4000, "[red"), (None, 6, "red hat"), ("w", 10, "fox den]")]
    rows = [(i, at(s), user, query, 1, 1, "http://a" if i != 4 else None) for i, (user, s, query) in enumerate(log)]
    folder = tables({"search_log": (rows, SEARCH)})
    assert as_set(search.search_next_words(spark, folder)) == [("fox", 1, "den", 2), ("red", 1, "fox", 1), ("red", 2, "hat", 1)]
    # 1800 s after the first search is the same visit; 1801 s after that one is not.
    assert times(search.search_sessions(spark, folder), "user_id", "session_start", "session_end", "rows",
                 "distinct_queries") == [("u", 0, 1800, 2, 2), ("u", 3601, 3601, 2, 1), ("v", 5, 5, 1, 1),
                                         ("v", 4000, 4000, 1, 1), ("w", 10, 10, 1, 1)]
    # The search without a click doesn't count, nor does the unknown user.
    assert times(search.search_clicks_per_hour(spark, folder), "hour_start", "clicks", "users") == [(0, 4, 2), (3600, 3, 2)]


def test_feeds(spark, tables):
    follows = [("p", "me"), ("q", "me"), ("p", "me"), ("me", "me"), ("quiet", "you")]
    posts = [("old", "p", at(1)), ("new", "q", at(9)), ("old", "q", at(5)), ("mine", "me", at(5)), ("when", "p", None)]
    posts += [(f"p{i}", "p", at(-i)) for i in range(20)]
    folder = tables({"follows": (follows, FOLLOWS), "posts": (posts, POSTS)})
    got = graph.follower_feeds(spark, folder).orderBy("follower", "pos").collect()
    assert [(r.follower, r.pos, r.url) for r in got] == [("me", i, u) for i, u in enumerate(
        ["new", "mine", "old", "p0", "p1", "p2", "p3", "p4", "p5", "p6"], 1)]


def test_reconciliation(spark, tables):
    lines = [("1", "g", "1.50"), ("1", "g", "1.50"), ("1", "h", " 2.25\t"), ("1", None, "N/A"), ("2", "g", "1.5"), ("2", "g", None)]
    paid = [f"{i},t,{order},c,,a,b,note, with comma" for i, order in enumerate(["1", "1", "9"])] + ["7,t,1"]
    folder = tables({"order_lines": (lines, ORDERS), "payment_lines": (list(enumerate(paid)), PAYMENTS)})
    assert as_set(orders.order_payment_reconciliation(spark, folder)) == [
        ("1", 3, 1, Decimal("3.75"), 2), ("2", 2, 2, Decimal("0.00"), 0), ("9", 0, 0, Decimal("0.00"), 1)]


def test_windows(spark, tables):
    sentences = [(1, at(0), "a a b"), (2, at(1.9), "a a a"), (3, at(2), "a b"), (4, at(3), None)]
    values = [(1, at(1), 4), (2, at(3), 8), (3, at(3), None)]
    folder = tables({"sentences": (sentences, SENTENCES), "number_stream": (values, NUMBERS)})
    assert times(stream_windows.windowed_word_count(spark, folder), "window_start", "window_end", "word", "count") == [
        (0, 2, "a", 5)]
    assert times(stream_windows.windowed_cumulative_word_count(spark, folder), "window_start", "word", "window_count",
                 "total") == [(0, "a", 5, 5), (0, "b", 1, 1), (2, "a", 1, 6), (2, "b", 1, 2)]
    # Windows of 10 s every 2 s: those from -8 to 0 hold the 4, those from -6 to 2 the 8.
    sliding = times(stream_windows.sliding_avg_with_global(spark, folder), "window_start", "window_avg", "global_avg")
    assert [r[:2] for r in sliding] == [(-8, 4.0), (-6, 6.0), (-4, 6.0), (-2, 6.0), (0, 6.0), (2, 8.0)]
    assert sliding[0][2] == 4.0 and sliding[1][2] == 16 / 3 and sliding[-1][2] == 6.0


def test_time_buckets(spark, tables):
    values = [(i, at(4 * i), i) for i in range(1, 13)]
    folder = tables({"number_stream": (values, NUMBERS)})
    rows = numbers.count_window_time_buckets(spark, folder).collect()
    found = sorted(sorted(next(v for v in r if isinstance(v, list))) for r in rows)
    # The first ten rows come at 4, 8, ... 40 s, so the ten-second buckets hold two or three of them.
    assert found[:5] == [[1, 2], [3, 4], [5, 6, 7], [8, 9], [10]]


def test_word_lookups(spark, tables):
    # Words are counted before noon and looked up after it.
    noon = 12 * 3600
    sentences = [(1, at(0), "a b a"), (2, at(noon), "a c"), (3, at(noon + 1), "b a")]
    folder = tables({"sentences": (sentences, SENTENCES)})
    assert as_set(streams.word_lookup_cells(spark, folder), ["sentence_id", "word", "column_value"]) == [
        (2, "a", 2), (3, "a", 2), (3, "b", 1)]
    assert [tuple(r)[-1] for r in streams.lookup_counter_total(spark, folder).collect()] == [5]
