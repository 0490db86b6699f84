"""Reports over searches, follows and orders on small made-up rows."""

import os
import tempfile
from datetime import datetime, timedelta, timezone

from tessera.plans.graph import suggestions
from tessera.plans.orders import ordered_together
from tessera.plans.search_trends import site_report, trending_stream
from tests.conftest import as_set
from tests.test_lookups import arrive
from tests.test_streaming import forget_commit

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)


def test_late_searches_correct_two_hours_and_replays_change_nothing(spark):
    landing, out = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="out-")
    schema = "ts timestamp, user_id string, query string"
    at = lambda hour: T0 + timedelta(hours=hour)
    run = lambda rows: [(r.hour.hour, r.rank, r.word, r.users, r.prev_users) for r in trending_stream(
        spark, arrive(spark, landing, rows, schema), out, 2).orderBy("hour", "rank").collect()]
    first = run([(at(1), "u", "[b a]"), (at(1), "v", "a"), (at(1), "v", "a a"), (at(2), "u", "c b a"),
                 (at(2), None, "z"), (at(2), "u", None), (at(2), "u", "")])
    assert first == [(1, 1, "a", 2, 0), (1, 2, "b", 1, 0), (2, 1, "c", 1, 0), (2, 2, "b", 1, 1)]
    late = [(1, 1, "c", 3, 0), (1, 2, "a", 2, 0), (2, 1, "b", 1, 1), (2, 2, "a", 1, 2)]
    assert run([(at(1), user, "c") for user in "uvw"]) == late
    # The second batch is delivered once more, first on top of its result, then without it.
    forget_commit(out, 1)
    assert run([(at(1), "u", "c")]) == late
    assert len([name for name in os.listdir(f"{out}/uses") if name.startswith("batch_id=")]) == 3


def test_site_report_of_odd_rows(spark):
    rows = [("http://A.com/x", "u", "[q]", 1), ("http://a.com/x", "u", "q", 4), ("http://a.com/x", None, "[]", None),
            ("https://a.com?y", "v", None, None), ("no site", "u", "q", 1), (None, "u", "q", 1), ("http:///x", "u", "q", 1),
            ("x\n://B#://c", None, "", None)]
    log = spark.createDataFrame(rows, "url string, user_id string, query string, rank int")
    assert as_set(site_report(log)) == [("a.com", 4, 2, 2.5, "http://a.com/x", "q"),
                                        ("b", 1, 0, None, "x\n://B#://c", None)]
    assert site_report(log.limit(0)).count() == 0


def test_suggestions_leave_out_oneself_and_those_already_followed(spark):
    edges = [("b", "a"), ("c", "a"), ("c", "a"), ("d", "b"), ("d", "c"), ("e", "c"), ("c", "b"), ("a", "b"), ("a", "a")]
    follows = spark.createDataFrame(edges, "user_id string, follower string")
    assert as_set(suggestions(spark, follows)) == [("a", 1, "d", 2), ("a", 2, "e", 1), ("b", 1, "e", 1)]
    assert as_set(suggestions(spark, follows, 1)) == [("a", 1, "d", 2), ("b", 1, "e", 1)]


def test_pairs_count_once_an_order(spark):
    rows = [("1", "a"), ("1", "b"), ("1", "b"), ("2", "b"), ("2", "a"), ("2", "c"), ("3", "a"), ("4", "d"), ("5", None)]
    got = as_set(ordered_together(spark, spark.createDataFrame(rows, "order_id string, goods_id string")))
    assert got == [("a", "b", 2, 3, 2, 4 / 3), ("a", "c", 1, 3, 1, 4 / 3), ("b", "c", 1, 2, 1, 2.0)]
