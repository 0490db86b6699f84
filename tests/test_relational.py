"""Joins, lookups, reach and search-log jobs on rows built here."""

import random
import re
from datetime import datetime, timezone

import pyspark.sql.functions as F

from tessera.plans import graph, orders, search
from tests.conftest import as_set, plan_text
from tests.schemas import FOLLOWS, GOODS, ORDERS, POSTS, SEARCH, SENTENCES

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)
T1 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def goods_orders(tables):
    goods = [("g1", "A", "first", T0), ("g1", "B", "second", T1), ("g2", "C", None, None),
             ("g2", "C", None, None)]
    order_lines = [("o1", "g1", "1.50"), ("o2", "g9", "N/A"), ("o3", None, ""), ("o1", "g1", "1.50"),
                   ("10", "g2", " 7")]
    return tables({"goods": (goods, GOODS), "order_lines": (order_lines, ORDERS)})


def test_shuffle_join_keeps_every_pair(spark, tables):
    got = as_set(orders.goods_order_join(spark, goods_orders(tables)))
    assert got == sorted([("g1", "o1", "1.50", "A", "first"), ("g1", "o1", "1.50", "B", "second")] * 2
                         + [("g2", "10", " 7", "C", None)] * 2)


def test_lookup_takes_latest_and_keeps_misses(spark, tables):
    df = orders.order_goods_lookup(spark, goods_orders(tables))
    assert as_set(df) == sorted([("o1", "g1", "1.50", "B", "second")] * 2 + [
        ("o2", "g9", "N/A", None, None), ("o3", None, "", None, None), ("10", "g2", " 7", "C", None)])
    assert "BroadcastHashJoin" in plan_text(df)


def test_sorted_join_orders_as_text(spark, tables):
    got = [r.order_id for r in orders.order_join_sorted(spark, goods_orders(tables)).collect()]
    assert got == sorted(got) and got[0] == "10"


def reach_brute(posts, follows):
    out = {}
    for url in {u for u, _, _ in posts}:
        posters = {p for u, p, _ in posts if u == url}
        out[url] = len({f for user, f in follows if user in posters})
    return sorted(out.items())


def test_reach_against_brute_force(spark, tables):
    # Made-up graph: a celebrity with many followers, a self-follow, repeats, no-follower posters.
    posts = [("u1", "celeb", T0), ("u1", "a", T0), ("u2", "a", T0), ("u2", "a", T0), ("u3", "lonely", T0)]
    follows = [("celeb", f"f{i}") for i in range(40)] + [("a", "f1"), ("a", "a"), ("a", "celeb"),
                                                          ("a", "f1"), ("b", "f2")]
    f = tables({"posts": (posts, POSTS), "follows": (follows, FOLLOWS)})
    assert as_set(graph.reach_per_url(spark, f)) == reach_brute(posts, follows)
    assert as_set(graph.reach_top3_urls(spark, f)) == [(1, "u1", 42), (2, "u2", 3), (3, "u3", 0)]
    assert dict(as_set(graph.follower_counts(spark, f))) == {"celeb": 40, "a": 3, "b": 1}


def search_folder(tables):
    rows = [(1, T0, "u1", "[the cat]", 1, 1, "http://a"), (2, T0, "u1", "the the", 2, 1, "http://a"),
            (3, T0, "u2", None, None, None, None), (4, T0, None, "", 1, 2, "http://b"),
            (5, T0, "u2", "THE straße", 1, 1, "http://b"), (6, T0, "u1", "[the cat]", 1, 1, "http://c")]
    sentences = [(1, T0, "the cat sat"), (2, T0, "The dog"), (2, T0, "The dog"), (3, T0, None)]
    return tables({"search_log": (rows, SEARCH), "sentences": (sentences, SENTENCES)})


def test_search_aggregates(spark, tables):
    f = search_folder(tables)
    assert as_set(search.search_top3_urls(spark, f)) == [(1, "http://a", 2), (2, "http://b", 2),
                                                       (3, "http://c", 1)]
    assert as_set(search.distinct_searchers_per_url(spark, f)) == [("http://a", 1), ("http://b", 1),
                                                                 ("http://c", 1)]
    per_user = {r.user_id: (r.rows, r.distinct_queries) for r in search.queries_per_user(spark, f).collect()}
    assert per_user == {"u1": (3, 2), "u2": (2, 1)}


def test_sessions_of_busy_and_other_users(spark, tables, monkeypatch):
    def at(minute):
        return None if minute is None else datetime.fromtimestamp(T0.timestamp() + 60 * minute, timezone.utc)

    # Made up: equal and missing times, repeated, empty and missing queries, and pauses of exactly 30 minutes and of more.
    log = [("a", 0, "x"), ("a", 30, "x"), ("a", 60, "y"), ("a", 60, "y"), ("a", 91, "x"), ("a", None, "x"), ("a", None, "z"),
           ("b", 10, None), ("b", 12, ""), ("b", 12, "x"), ("b", 45, None), ("c", None, "x"), (None, 5, "x")]
    folder = tables({"search_log": ([(i, at(m), u, q, 1, 1, None) for i, (u, m, q) in enumerate(log)], SEARCH)})
    for busiest in (0, 1, 100):
        monkeypatch.setattr(search, "BUSIEST_USERS", busiest, raising=False)
        got = spark.createDataFrame(search.search_sessions(spark, folder).collect(), "user_id string, session_start timestamp, "
                                    "session_end timestamp, rows long, distinct_queries long")
        minutes = [(F.unix_timestamp(c) - int(T0.timestamp())) / 60 for c in ("session_start", "session_end")]
        assert {tuple(r) for r in got.select("user_id", *minutes, "rows", "distinct_queries").collect()} == {
            ("a", 0, 60, 4, 2), ("a", 91, 91, 1, 1), ("a", None, None, 2, 0), ("b", 10, 12, 3, 2), ("b", 45, 45, 1, 0),
            ("c", None, None, 1, 0)}
    monkeypatch.setattr(search, "BUSIEST_USERS", 0)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan_text(search.search_sessions(spark, folder)))
    assert len([columns for columns in shuffled if "query#" in columns]) == 1  # the log's texts are shuffled once


def test_requests(spark, tables):
    f = search_folder(tables)
    assert as_set(search.exclaim_requests(spark, f).filter(F.col("request_id") <= 3)) == [
        (1, "[the cat]!!!!!!!!@@@@@@@$$$$$$$$$"), (2, "the the!!!!!!!!@@@@@@@$$$$$$$$$"), (3, None)]
    lookup = as_set(search.search_word_lookup(spark, f).filter(F.col("request_id") == 2))
    assert lookup == [(2, 1, "the", 1), (2, 2, "the", 1)]
    unknown = as_set(search.search_word_lookup(spark, f).filter(F.col("request_id") == 1))
    assert unknown == [(1, 1, "[the", None), (1, 2, "cat]", None)]
    # The state counts upper-cased THE: "the" once and "The" twice.
    sums = dict(as_set(search.request_the_sum(spark, f)))
    assert sums == {1: 0, 2: 6, 4: 0, 5: 3, 6: 0}


def test_reach_requests_equal_plain_sets(spark):
    pick = random.Random(3)
    people = [f"p{i}" for i in range(40)]
    # Made up: p0 is followed by nearly everyone, and some posters by nobody.
    edges = [("p0", p) for p in people[:35]] + [(pick.choice(people[:20]), pick.choice(people)) for _ in range(90)]
    posted = [(f"u{pick.randrange(8)}", pick.choice(people)) for _ in range(30)] + [("alone", "p39"), ("hot", "p0")]
    requests = spark.createDataFrame([(i, u) for i, u in enumerate([f"u{i}" for i in range(8)] + ["alone", "hot", "none"])],
                                     "request_id long, url string")
    got = graph.reach_requests(requests, spark.createDataFrame(posted, "url string, user_id string"),
                               spark.createDataFrame(edges, "user_id string, follower string"))
    assert as_set(got) == [(r.request_id, len({f for u, f in edges if (r.url, u) in posted}))
                           for r in requests.orderBy("request_id").collect()]


def test_reach_is_shared_out_by_its_expanded_rows(spark, monkeypatch):
    monkeypatch.setattr(graph, "FOLLOWERS_A_TASK", 5, raising=False)
    monkeypatch.setattr(graph, "FOLLOWERS_A_LIST", 4, raising=False)
    # Made up: two accounts with many followers post the same URLs, with repeated and null ids among the rows.
    posted = [(f"u{i}", p) for i in range(6) for p in ("a", "b")] * 2 + [("u0", "c"), ("u1", None), (None, "b"), ("n", None)]
    edges = [("a", f"f{i}") for i in range(20)] + [("b", f"f{i}") for i in range(12, 30)] * 2 + [
        ("b", None), ("c", None), ("c", "f1"), ("c", "f29"), ("c", "new"), (None, "f3")]
    got = graph.reach(spark.createDataFrame(posted, "url string, user_id string"),
                      spark.createDataFrame(edges, "user_id string, follower string"))
    assert {r.url: r.reach for r in got.collect()} == {
        "u0": 32, "u1": 31, "u2": 31, "u3": 31, "u4": 31, "u5": 31, "n": 0, None: 19}
    # 19 followers for each of six URLs and 4 more for u0 are expanded, about 5 in a task.
    dealt = re.findall(r"hashpartitioning\(user_id#\d+, follower#\d+, (\d+)\)", plan_text(got))
    assert max(map(int, dealt)) >= 20


def test_reach_expands_no_url_text(spark):
    posted = spark.createDataFrame([("u", "a"), ("u", "b")], "url string, user_id string")
    edges = spark.createDataFrame([("a", "x"), ("b", "y")], "user_id string, follower string")
    got = graph.reach(posted, edges)
    assert as_set(got) == [("u", 2)]
    expanded = [x for x in re.findall(r"Input \[\d+\]: \[(.*)\]", plan_text(got)) if "first_id#" in x and "follower#" in x]
    assert expanded and not any("url#" in x for x in expanded)


def test_names_with_hash_are_not_cut(spark, tables):
    goods = [("g1", "A#1", "name # with hash", T0)]
    order_lines = [("o#1", "g1", "1.50#x")]
    f = tables({"goods": (goods, GOODS), "order_lines": (order_lines, ORDERS)})
    assert as_set(orders.goods_order_join(spark, f)) == [("g1", "o#1", "1.50#x", "A#1", "name # with hash")]


def test_sums_do_not_wrap(spark, tables):
    import pytest
    from pyspark.errors import ArithmeticException
    from tests.schemas import COUNTY
    from tessera.plans import county
    big = 9_000_000_000_000_000_000
    rows = [(1, "f", f"d,a,S,1,{big},0"), (2, "f", f"d,b,S,1,{big},0")]
    f = tables({"county_lines": (rows, COUNTY)})
    with pytest.raises(Exception) as err:
        county.county_state_totals(spark, f)
    assert "overflow" in str(err.value).lower() or isinstance(err.value, ArithmeticException)


# Made up: "the" occurs three times in lower case and once as "The".
LOOKUP_SENTENCES = ["the kettle sang", "under the lamp the moth slept", "The lamp hummed"]


def test_word_lookup_and_request_sums(spark):
    from tessera.operators.counting import word_count
    sentences = spark.createDataFrame([(s,) for s in LOOKUP_SENTENCES], "sentence string")
    requests = spark.createDataFrame([(1, "owl the sofa lamp")], "request_id long, argument string")
    got = [(r.word, r["count"]) for r in search.word_lookup(requests, word_count(sentences, "sentence"))
           .orderBy("pos").collect()]
    assert got == [("owl", None), ("the", 3), ("sofa", None), ("lamp", 2)]
    assert as_set(search.request_sum(requests, search.term_state(sentences, "THE"))) == [(1, 4)]


def test_request_sums_with_repeated_ids(spark):
    state = spark.createDataFrame([("THE", 10), ("CAT", 2)], "word string, count bigint")
    requests = spark.createDataFrame([(1, "the cat the"), (1, "the"), (2, ""), (3, "dog"), (4, "Cat"), (5, None)],
                                     "request_id long, argument string")
    assert as_set(search.request_sum(requests, state)) == [(1, 32), (2, 0), (3, 0), (4, 2), (5, 0)]
    assert as_set(search.request_sum(requests, state.limit(0))) == [(i, 0) for i in range(1, 6)]
