"""Jobs over the follower graph: reach of posted URLs and follower counts."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.counting import top_k
from tessera.operators.extend import expand_list
from tessera.operators.ranking import top_n_per_group
from tessera.session import table
from tessera.sources.tables import materialize

REACH_SQL = """
WITH p AS (SELECT DISTINCT url, user_id FROM posts),
f AS (SELECT DISTINCT user_id, follower FROM follows)
SELECT u.url, coalesce(r.reach, 0)::BIGINT AS reach
FROM (SELECT DISTINCT url FROM posts) u
LEFT JOIN (SELECT p.url, count(DISTINCT f.follower) AS reach
           FROM p JOIN f ON p.user_id = f.user_id GROUP BY p.url) r ON u.url = r.url
"""

REACH_TOP3_SQL = f"""
SELECT (row_number() OVER (ORDER BY reach DESC, url))::INTEGER AS rank, url, reach
FROM ({REACH_SQL}) ORDER BY reach DESC, url LIMIT 3
"""

FOLLOWER_COUNTS_SQL = """
SELECT user_id, count(DISTINCT follower)::BIGINT AS followers FROM follows GROUP BY user_id
"""

#: Share of a person's influence that passes on to those they follow.
PASSED_ON = 0.85
#: Largest relative error of an influence score before the scores are divided by their sum.
RANK_ERROR = 0.0004
#: Rounds of passing influence on between two written tables.
ROUNDS_A_TABLE = 4
#: Those whom one person follows are kept in lists of about this many.
EDGES_A_LIST = 100_000
#: Edges that one task passes influence along.
EDGES_A_TASK = 250_000
#: Followers of a URL's posters that one task makes distinct.
FOLLOWERS_A_TASK = 250_000
#: A poster's followers are joined to the URLs in lists of about this many.
FOLLOWERS_A_LIST = 1000


def influence(spark: SparkSession, follows: DataFrame) -> DataFrame:
    """``user_id`` and ``score`` of everybody in the follower graph; the scores add up to 1.

    In each round everybody's score is 1 plus what their followers pass on: a
    share of their own scores, in equal parts to all whom they follow.  What
    people who follow nobody would pass to all only scales the scores, so it
    is left to the final division by their sum.

    Scores only grow, and soon what they gain from table to table shrinks by
    about the same factor everywhere, so all that is still to come is taken to
    be ``ahead`` times the last gain.  The next table shows by how much that
    guess was wrong.  If it was wrong by at most ``miss`` times anybody's
    score, then after ``n`` tables no score is off by more than
    ``(n + 1) * miss`` of itself: a score so far is made up of ``n`` gains and
    the first 1, and what later follows from any of these is at most the whole
    score.  The gains shrink to nothing, so the rounds end on any graph.

    People get numbers, which are cheaper to shuffle and group than their ids.
    The lists of those whom each person follows are dealt out once and stay on
    the executors' disks; only the scores move in a round.  Someone who follows
    very many has several lists.  Lists that a lost executor held are made
    again from the written edges.
    """
    people = materialize(spark, follows.select(F.explode(F.array("user_id", "follower")).alias("user_id")).filter(
        "user_id is not null").distinct().select("user_id", F.monotonically_increasing_id().alias("person")),
        name="influence-people")
    edges = materialize(spark, follows.filter("user_id <> follower").select("user_id", "follower")
                        .join(people.toDF("follower", "from"), "follower").join(people, "user_id")
                        .select("from", "person").distinct(), name="influence-edges")
    followed = materialize(spark, edges.groupBy("from").agg(F.count("*").alias("follows")), name="influence-followers")
    parts = max(spark.sparkContext.defaultParallelism,
                (followed.agg(F.sum("follows")).first()[0] or 0) // EDGES_A_TASK)
    lists = edges.join(followed, "from").select(
        "from", F.pmod(F.hash("person"), _lists()).alias("list"), "person").repartition(
        parts, "from", "list").groupBy("from", "list").agg(F.collect_list("person").alias("people")).persist(
        StorageLevel.DISK_ONLY)
    state = materialize(spark, people.join(followed.withColumnRenamed("from", "person"), "person", "left").select(
        "person", "follows", F.lit(1.0).alias("score"), F.lit(0.0).alias("gain"), F.lit(0.0).alias("gain_before")),
        name="influence")
    tables, ahead = 0, 0.0
    try:
        lists.count()  # Spark knows how the lists are dealt out, and leaves them there, once they are stored
        while True:
            state = materialize(spark, _pass_on(state, lists, parts), name="influence")
            tables += 1
            wrong = F.abs(F.col("gain") * (1 + ahead) - F.col("gain_before") * ahead)
            score, gain, before, miss = state.agg(
                F.sum("score"), F.sum("gain"), F.sum("gain_before"), F.max(wrong / F.col("score"))).first()
            if not gain or (tables + 1) * miss <= RANK_ERROR:
                total = (score or 0.0) + (gain or 0.0) * ahead
                return people.join(state, "person").select(
                    "user_id", ((F.col("score") + F.col("gain") * ahead) / F.lit(total)).alias("score"))
            ahead = gain / (before - gain) if before > gain else 0.0
    finally:
        lists.unpersist()


def _lists() -> Column:
    """Number of lists in which those whom a person follows are kept."""
    return F.ceil(F.col("follows") / EDGES_A_LIST).cast("int")


def _pass_on(state: DataFrame, lists: DataFrame, parts: int) -> DataFrame:
    """The scores some rounds later, with what they gained since ``state`` and what they had gained before it.

    A round reads the one before it once, so none is worked out twice.
    """
    scores = state.select("person", "follows", "score")
    start = state.select("person", "follows", F.lit(1.0).alias("score"))
    for _ in range(ROUNDS_A_TABLE):
        sent = scores.filter("follows > 0").select(
            F.col("person").alias("from"), (F.col("score") * PASSED_ON / F.col("follows")).alias("score"),
            F.explode(F.sequence(F.lit(0), _lists() - 1)).alias("list")).repartition(parts, "from", "list")
        received = lists.join(sent, ["from", "list"]).select(
            F.explode("people").alias("person"), F.lit(None).cast("bigint").alias("follows"), "score")
        scores = start.unionByName(received).groupBy("person").agg(
            F.max("follows").alias("follows"), F.sum("score").alias("score"))
    earlier = state.select("person", F.col("score").alias("earlier"), F.col("gain").alias("gain_before"))
    return scores.join(earlier, "person").select(
        "person", "follows", "score", (F.col("score") - F.col("earlier")).alias("gain"), "gain_before")


def influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Influence of everybody in the follower graph."""
    return influence(spark, table(spark, data_dir, "follows"))


def reach(posts: DataFrame, follows: DataFrame) -> DataFrame:
    """Distinct followers of everyone who posted each URL (0 when none).

    The followers of a URL's most-followed poster are known by their number.
    Only the other posters are expanded, and of their followers those count
    who don't follow the first one.  So a URL with one poster expands nobody,
    and a celebrity's followers are not repeated for every URL they posted.

    The expanded rows can outnumber both tables by far, so they are counted
    beforehand and dealt out to as many tasks as they need.  Dealt out by
    first poster and follower, they stay in place while the first one's
    followers are dropped and the others are made distinct.  A poster with
    many followers has several lists of them, which several tasks expand.
    URLs get numbers, which are smaller to shuffle and keep than their text.
    """
    spark = posts.sparkSession
    edges = follows.select("user_id", "follower").distinct()
    followers = edges.groupBy("user_id").agg(F.count("*").alias("n"))
    known = materialize(spark, posts.select("url", "user_id").distinct().join(followers, "user_id", "left").select(
        "url", "user_id", F.coalesce("n", F.lit(0).cast("bigint")).alias("n")), name="reach-posters")
    first = materialize(spark, known.groupBy("url").agg(
        F.max(F.struct("n", "user_id")).alias("first"), F.sum("n").alias("all")).select(
        F.monotonically_increasing_id().alias("page"), "url", F.col("first.user_id").alias("first_id"),
        F.col("first.n").alias("first_n"), (F.col("all") - F.col("first.n")).alias("rest")), name="reach-urls")
    parts = max(spark.sparkContext.defaultParallelism,
                (first.agg(F.sum("rest")).first()[0] or 0) // FOLLOWERS_A_TASK)
    lists = F.ceil(F.col("n") / FOLLOWERS_A_LIST).cast("int")
    others = known.filter("n > 0").join(first.filter("rest > 0"), "url").filter("user_id <> first_id").select(
        "page", "first_id", "user_id", F.explode(F.sequence(F.lit(0), lists - 1)).alias("list"))
    listed = edges.join(known.filter("n > 0").select("user_id", "n").distinct(), "user_id").select(
        "user_id", F.pmod(F.hash("follower"), lists).alias("list"), "follower")
    expanded = others.repartition(parts, "user_id", "list").join(listed, ["user_id", "list"]).select(
        "page", F.col("first_id").alias("user_id"), "follower")
    more = (expanded.join(follows.select("user_id", "follower").repartition(parts, "user_id", "follower"),
                          ["user_id", "follower"], "left_anti")
            .distinct().groupBy("page").agg(F.count("*").alias("more")))
    return first.join(more, "page", "left").select(
        "url", (F.col("first_n") + F.coalesce("more", F.lit(0))).cast("bigint").alias("reach"))


def reach_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reach of every posted URL."""
    return reach(table(spark, data_dir, "posts"), table(spark, data_dir, "follows"))


def reach_top3_urls(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` URLs with the largest reach; ties by URL."""
    return top_k(reach_per_url(spark, data_dir), k, [F.col("reach").desc(), F.col("url").asc()])


def follower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct followers per followed user.

    The distinct count shuffles on (user_id, follower) first, so the
    celebrity's edges are deduplicated by many tasks before the final count.
    """
    follows = table(spark, data_dir, "follows")
    return follows.groupBy("user_id").agg(F.countDistinct("follower").alias("followers"))


def reach_requests(requests: DataFrame, posts: DataFrame, follows: DataFrame) -> DataFrame:
    """Answer ``request_id, url`` requests with the URL's reach; an unknown URL gets 0."""
    per_url = reach(posts, follows)
    return (requests.join(per_url, "url", "left")
            .select("request_id", F.coalesce(F.col("reach"), F.lit(0)).cast("bigint").alias("reach")))


FOLLOWER_FEEDS_SQL = """
WITH f AS (SELECT DISTINCT follower, user_id FROM follows),
c AS (SELECT f.follower, p.url, max(p.posted_at) AS posted_at
      FROM f JOIN posts p ON f.user_id = p.user_id WHERE p.posted_at IS NOT NULL GROUP BY ALL)
SELECT follower, r::INTEGER AS pos, url, posted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY follower ORDER BY posted_at DESC, url) AS r FROM c) WHERE r <= 10
"""


def following_lists(follows: DataFrame) -> DataFrame:
    """One row per follower with ``following``, the list of everyone they follow."""
    return follows.groupBy("follower").agg(F.collect_set("user_id").alias("following"))


def feeds(lists: DataFrame, posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` newest URLs posted by the people in each follower's list; ties by URL.

    A URL that is not among the ``k`` newest of any of its posters can't be
    among the newest of a feed, so each list entry meets ``k`` posts at most.
    """
    newest = [F.col("posted_at").desc(), F.col("url")]
    latest = (posts.filter("posted_at is not null").groupBy("user_id", "url")
              .agg(F.max("posted_at").alias("posted_at")))
    recent = top_n_per_group(latest, ["user_id"], newest, k).select("user_id", "url", "posted_at")
    candidates = (expand_list(lists, "following", "user_id").join(recent, "user_id")
                  .groupBy("follower", "url").agg(F.max("posted_at").alias("posted_at")))
    return top_n_per_group(candidates, ["follower"], newest, k, "pos").select("follower", "pos", "url", "posted_at")


def follower_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everyone's feed, filled from stored following lists."""
    lists = materialize(spark, following_lists(table(spark, data_dir, "follows")), name="following-lists")
    return feeds(lists, table(spark, data_dir, "posts"))


FOLLOW_SUGGESTIONS_SQL = """
WITH f AS (SELECT DISTINCT follower, user_id FROM follows WHERE follower <> user_id),
c AS (SELECT a.follower AS person, b.user_id AS suggestion, count(*)::BIGINT AS via
      FROM f a JOIN f b ON a.user_id = b.follower WHERE a.follower <> b.user_id GROUP BY ALL)
SELECT person, (row_number() OVER (PARTITION BY person ORDER BY via DESC, suggestion))::INTEGER AS pos, suggestion, via
FROM c ANTI JOIN f ON c.person = f.follower AND c.suggestion = f.user_id QUALIFY pos <= 10
"""


def suggestions(spark: SparkSession, follows: DataFrame, k: int = 10) -> DataFrame:
    """For each person the ``k`` accounts that most of those they follow also follow; ties by account.

    The edges are written once, so both sides of the join are plain shuffles
    and adaptive execution can split an account with very many followers.
    Those whom a person already follows are marked in the grouped sum that
    counts the candidates.
    """
    edges = materialize(spark, follows.filter("user_id <> follower").select("follower", "user_id").distinct(),
                        name="following")
    first = edges.select(F.col("follower").alias("person"), F.col("user_id").alias("follower"))
    found = first.join(edges, "follower").filter("person <> user_id").select(
        "person", F.col("user_id").alias("suggestion"), F.lit(1).alias("via"), F.lit(False).alias("followed"))
    followed = edges.select(F.col("follower").alias("person"), F.col("user_id").alias("suggestion"),
                            F.lit(0).alias("via"), F.lit(True).alias("followed"))
    counted = found.unionByName(followed).groupBy("person", "suggestion").agg(
        F.sum("via").alias("via"), F.max("followed").alias("followed")).filter("not followed")
    return top_n_per_group(counted, ["person"], [F.col("via").desc(), F.col("suggestion")], k, "pos").select(
        "person", "pos", "suggestion", "via")


def follow_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten accounts that each person might want to follow."""
    return suggestions(spark, table(spark, data_dir, "follows"))
