"""Jobs over the search log: clicks, searchers, per-user activity and requests."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import append_suffix, upper_full, whitespace_tokens
from tessera.operators.counting import tokens, top_k, word_count
from tessera.operators.joins import lookup_join
from tessera.operators.ranking import top_n_per_group
from tessera.session import table
from tessera.sources.tables import materialize

# The decoration appended to every request argument.
EXCLAIM_SUFFIX = "!!!!!!!!@@@@@@@$$$$$$$$$"

SEARCH_TOP3_SQL = """
SELECT (row_number() OVER (ORDER BY clicks DESC, url))::INTEGER AS rank, url, clicks FROM (
  SELECT url, count(*)::BIGINT AS clicks FROM search_log WHERE url IS NOT NULL GROUP BY url)
ORDER BY clicks DESC, url LIMIT 3
"""

DISTINCT_SEARCHERS_SQL = """
SELECT url, count(DISTINCT user_id)::BIGINT AS users FROM search_log
WHERE url IS NOT NULL AND user_id IS NOT NULL GROUP BY url
"""

QUERIES_PER_USER_SQL = """
SELECT user_id, count(*)::BIGINT AS rows, count(DISTINCT query)::BIGINT AS distinct_queries,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM search_log WHERE user_id IS NOT NULL GROUP BY user_id
"""

EXCLAIM_REQUESTS_SQL = f"""
SELECT log_id AS request_id, query || '{EXCLAIM_SUFFIX}' AS result FROM search_log
"""

SEARCH_WORD_LOOKUP_SQL = r"""
WITH counts AS (
  SELECT word, count(*)::BIGINT AS c
  FROM (SELECT unnest(regexp_extract_all(sentence, '[^ \t\n\r\f\x0B]+')) AS word FROM sentences)
  GROUP BY word),
req AS (SELECT log_id, regexp_extract_all(query, '[^ \t\n\r\f\x0B]+') AS w
        FROM search_log WHERE query IS NOT NULL),
tok AS (SELECT log_id, i, w[i] AS word FROM req CROSS JOIN LATERAL generate_series(1, len(w)) AS g(i))
SELECT log_id AS request_id, i::INTEGER AS pos, tok.word, counts.c AS "count"
FROM tok LEFT JOIN counts ON tok.word = counts.word
"""

REQUEST_THE_SUM_SQL = r"""
WITH st AS (
  SELECT count(*)::BIGINT AS c
  FROM (SELECT unnest(regexp_extract_all(sentence, '[^ \t\n\r\f\x0B]+')) AS w FROM sentences)
  WHERE upper(w) = 'THE')
SELECT log_id AS request_id,
       (len(list_filter(regexp_extract_all(upper(query), '[^ \t\n\r\f\x0B]+'), lambda x: x = 'THE'))
        * (SELECT c FROM st))::BIGINT AS total
FROM search_log WHERE query IS NOT NULL
"""


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "search_log")


def search_top3_urls(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most clicked URLs; equal click counts order by URL."""
    clicks = (_log(spark, data_dir).filter(F.col("url").isNotNull())
              .groupBy("url").agg(F.count(F.lit(1)).alias("clicks")))
    return top_k(clicks, k, [F.col("clicks").desc(), F.col("url").asc()])


def distinct_searchers_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users per URL.

    The distinct count is planned as a shuffle on (url, user_id) followed by
    a count per url, so a very popular URL is deduplicated by many tasks.
    """
    log = _log(spark, data_dir).filter(F.col("url").isNotNull() & F.col("user_id").isNotNull())
    return log.groupBy("url").agg(F.countDistinct("user_id").alias("users"))


def queries_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct queries and first/last query time per user."""
    log = _log(spark, data_dir).filter(F.col("user_id").isNotNull())
    return log.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("query").alias("distinct_queries"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def exclaim_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's argument with the decoration appended, keyed by request id."""
    return _log(spark, data_dir).select(
        F.col("log_id").alias("request_id"),
        append_suffix("query", EXCLAIM_SUFFIX).alias("result"))


def word_lookup(requests: DataFrame, counts: DataFrame) -> DataFrame:
    """Split each request into words and attach each word's count (null if unknown).

    ``requests`` has ``request_id, argument``; ``counts`` has ``word, count``
    (one row per word).
    """
    toks = tokens(requests, "argument", ["request_id"], with_pos=True)
    return lookup_join(toks, counts, "word").select("request_id", "pos", "word", "count")


def search_word_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of the sentences looked up for every word of every search.

    The counts are written once, so Spark knows their size when it plans the
    join.
    """
    counts = materialize(spark, word_count(table(spark, data_dir, "sentences"), "sentence"),
                         name="sentence-word-counts")
    requests = (_log(spark, data_dir).filter(F.col("query").isNotNull())
                .select(F.col("log_id").alias("request_id"), F.col("query").alias("argument")))
    return word_lookup(requests, counts)


def term_state(sentences: DataFrame, term: str = "THE") -> DataFrame:
    """Count of upper-cased tokens equal to ``term``: one row, or none if absent."""
    toks = tokens(sentences, "sentence").select(upper_full("word").alias("word"))
    return (toks.filter(F.col("word") == F.lit(term))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def request_sum(requests: DataFrame, state: DataFrame) -> DataFrame:
    """Per request id, the summed state counts of its upper-cased words (0 when none match).

    ``state`` holds ``word, count``, one row per tracked word.  Requests that
    share an id are summed together.
    """
    words = requests.select("request_id", F.explode_outer(whitespace_tokens(upper_full("argument"))).alias("word"))
    return words.join(state, "word", "left").groupBy("request_id").agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total"))


def request_the_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper-cased search requests answered from the state that counts only THE."""
    state = term_state(table(spark, data_dir, "sentences"), "THE")
    requests = (_log(spark, data_dir).filter(F.col("query").isNotNull())
                .select(F.col("log_id").alias("request_id"), F.col("query").alias("argument")))
    return request_sum(requests, state)


SEARCH_CLICKS_PER_HOUR_SQL = """
SELECT date_trunc('hour', ts) AS hour_start, count(*)::BIGINT AS clicks,
       count(DISTINCT user_id)::BIGINT AS users
FROM search_log WHERE url IS NOT NULL GROUP BY 1
"""


def search_clicks_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks (rows with a URL) and distinct clicking users per UTC hour.

    The hour is a tumbling one-hour window on ``ts``; the distinct count
    shuffles on (hour, user) first, so the crawler's rows are spread.
    """
    clicks = _log(spark, data_dir).filter(F.col("url").isNotNull())
    return (clicks.groupBy(F.window("ts", "1 hour").start.alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("clicks"), F.countDistinct("user_id").alias("users")))


SEARCH_NEXT_WORDS_SQL = r"""
WITH t AS (SELECT user_id, regexp_extract_all(regexp_replace(regexp_replace(query, '^\[', ''), '\]$', ''),
                                              '[^ \t\n\r\f\x0B]+') AS w
           FROM search_log WHERE user_id IS NOT NULL AND query IS NOT NULL),
p AS (SELECT user_id, w[i] AS word, w[i + 1] AS next_word
      FROM (SELECT user_id, w, unnest(range(1, len(w))) AS i FROM t)),
c AS (SELECT word, next_word, count(DISTINCT user_id)::BIGINT AS users FROM p GROUP BY ALL)
SELECT word, r::INTEGER AS rank, next_word, users FROM (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY users DESC, next_word) AS r FROM c) WHERE r <= 3
"""


def word_pairs(df: DataFrame, text: Column | str, keep: list[str] | None = None) -> DataFrame:
    """``word, next_word`` for every two neighbouring words of a text, next to the ``keep`` columns.

    A text with fewer than two words, or null, gives no rows.
    """
    split = df.select(*(keep or []), whitespace_tokens(text).alias("_words")).filter(F.size("_words") > 1)
    pairs = F.arrays_zip(F.slice("_words", F.lit(1), F.size("_words") - 1).alias("word"),
                         F.slice("_words", F.lit(2), F.size("_words") - 1).alias("next_word"))
    return split.select(*(keep or []), F.inline(pairs))


def bare_query() -> Column:
    """The query without the brackets around it."""
    return F.regexp_replace(F.regexp_replace("query", r"\A\[", ""), r"\]\z", "")


def search_next_words(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """For each searched word, the ``k`` words that most users type after it.

    Pairs are made distinct per user before they are counted, so a user with
    very many searches is reduced in every task.
    """
    log = _log(spark, data_dir).filter("user_id is not null and query is not null")
    users = (word_pairs(log, bare_query(), ["user_id"]).groupBy("word", "next_word")
             .agg(F.countDistinct("user_id").alias("users")))
    return top_n_per_group(users, ["word"], [F.col("users").desc(), F.col("next_word")], k).select(
        "word", "rank", "next_word", "users")


SEARCH_SESSIONS_SQL = """
WITH o AS (SELECT user_id, ts, query, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS before
           FROM search_log WHERE user_id IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN before IS NULL OR ts - before > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY ts) AS n FROM o)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*)::BIGINT AS rows,
       count(DISTINCT query)::BIGINT AS distinct_queries
FROM s GROUP BY user_id, n
"""


#: So many users with the most rows have their visits put together by several tasks each.
BUSIEST_USERS = 100
#: Rows of the other users that one task puts in order.
SEARCHES_A_TASK = 100_000


def _with_session_start(df: DataFrame, order: str, first: str, last: str, gap: int) -> DataFrame:
    """Add ``session_start``, the ``first`` of the row that began the visit: the one after a pause of over ``gap`` µs."""
    in_order = Window.partitionBy("user_id").orderBy(order)
    pause = F.unix_micros(first) - F.unix_micros(F.lag(last).over(in_order))
    started = df.withColumn("start", F.when(F.coalesce(pause > gap, F.lit(True)), F.col(first)))
    return started.withColumn("session_start", F.max("start").over(in_order))


def _visits(rows: DataFrame) -> DataFrame:
    """One row per visit; in rows without a time, queries don't count."""
    return rows.groupBy("user_id", "session_start").agg(
        F.max("ts").alias("session_end"), F.count("*").alias("rows"),
        F.countDistinct(F.when(F.col("ts").isNotNull(), F.col("query"))).alias("distinct_queries"))


def search_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each user's visits: a pause of more than ``gap_minutes`` starts a new one.

    All rows of a user are put in order by one task, so the log is shuffled
    once.  That would be too much for the busiest users, of whom there are
    never more than ``BUSIEST_USERS``.  Their rows are first gathered into
    slots as long as the gap, since rows of one slot always belong together,
    and only the slots are put in order.
    """
    gap = gap_minutes * 60 * 1_000_000
    log = _log(spark, data_dir).filter("user_id is not null").select(
        "user_id", "ts", "query", F.floor(F.unix_micros("ts") / F.lit(gap)).alias("slot"))
    busiest = F.broadcast(log.groupBy("user_id").agg(F.count("*").alias("rows"))
                          .orderBy(F.col("rows").desc(), "user_id").limit(BUSIEST_USERS).select("user_id"))
    parts = max(spark.sparkContext.defaultParallelism, log.count() // SEARCHES_A_TASK)
    others = _with_session_start(log.join(busiest, "user_id", "left_anti").repartition(parts, "user_id"),
                                 "ts", "ts", "ts", gap)
    busy = log.join(busiest, "user_id", "left_semi")
    slots = busy.groupBy("user_id", "slot").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    starts = _with_session_start(slots, "slot", "first", "last", gap).select(
        F.col("user_id").alias("user"), F.col("slot").alias("of_slot"), "session_start")
    placed = busy.join(starts, (F.col("user_id") == F.col("user")) & F.col("slot").eqNullSafe(F.col("of_slot")))
    return _visits(others).unionByName(_visits(placed))


def word_slips(word: str) -> Iterator[tuple[str, bool, bool]]:
    """Keys under which a word meets the words that are one typing slip away: ``key``, ``offers``, ``asks``.

    Two words are a slip apart exactly if one offers a key that the other asks
    for.  All words that offer or ask for a key with a gap are one replaced
    character apart from each other.
    """
    shorter = {word[:i] + word[i + 1:] for i in range(len(word))}
    swapped = {word[:i] + word[i + 1] + word[i] + word[i + 2:] for i in range(len(word) - 1)} - {word}
    yield f"={word}", True, False
    yield f"-{word}", False, True
    yield from ((f"={other}", False, True) for other in shorter | swapped)
    yield from ((f"-{other}", True, False) for other in shorter)
    yield from ((f"{i}:{word[:i]}{word[i + 1:]}", True, True) for i in range(len(word)))


def register_word_slips(spark: SparkSession) -> None:
    """Make ``word_slips`` a table function of SQL; a null word gives no rows."""
    class WordSlips:
        def eval(self, word: str):
            if word is not None:
                yield from word_slips(word)

    spark.udtf.register("word_slips", F.udtf(WordSlips, returnType="key string, offers boolean, asks boolean"))


def spelling_fixes(spark: SparkSession, words: DataFrame, factor: int = 10) -> DataFrame:
    """For each word the one a slip away with the most users, if it has ``factor`` times as many.

    ``words`` has one row per ``word`` with its ``users``.  Of the words that
    offer a key only the most used one can be a fix, so no pairs are formed
    among them.
    """
    register_word_slips(spark)
    slips = materialize(spark, spark.sql(
        "SELECT w.word, w.users, s.* FROM {words} w, LATERAL word_slips(w.word) s", words=words), name="word-slips")
    best = slips.filter("offers").groupBy("key").agg(F.min(F.struct((-F.col("users")).alias("order"), "word")).alias(
        "fix"))
    found = slips.filter("asks").join(best, "key").filter(-F.col("fix.order") >= factor * F.col("users"))
    return found.groupBy("word", "users").agg(F.min("fix").alias("fix")).select(
        "word", "users", F.col("fix.word").alias("fix"), (-F.col("fix.order")).alias("fix_users"))


def search_spelling_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rare search word, the far more common one that was probably meant."""
    log = _log(spark, data_dir).filter("user_id is not null and query is not null")
    words = log.select("user_id", F.explode(whitespace_tokens(bare_query())).alias("word"))
    return spelling_fixes(spark, materialize(spark, words.groupBy("word").agg(
        F.countDistinct("user_id").alias("users")), name="search-words"))
