"""Reports over the search log: how people find each site, and which words suddenly gain users."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import whitespace_tokens
from tessera.operators.ranking import top_n_per_group
from tessera.plans.search import bare_query
from tessera.session import table, work_dir
from tessera.streaming.runner import run_available, table_stream
from tessera.streaming.sinks import write_batch

SITE_SEARCH_REPORT_SQL = rf"""
WITH r AS (SELECT url, user_id, rank, regexp_replace(regexp_replace(query, '^\[', ''), '\]$', '') AS query,
                  translate(regexp_extract(url, '^(?s:.*?)://([^/?#]*)', 1),
                            '{ascii_uppercase}', '{ascii_lowercase}') AS site
           FROM search_log),
u AS (SELECT site, url, count(*) AS n FROM r WHERE site <> '' GROUP BY ALL),
q AS (SELECT site, query, count(*) AS n FROM r WHERE site <> '' AND query <> '' GROUP BY ALL),
tu AS (SELECT site, arg_min(url, (-n, url)) AS top_url FROM u GROUP BY site),
tq AS (SELECT site, arg_min(query, (-n, query)) AS top_query FROM q GROUP BY site),
s AS (SELECT site, count(*)::BIGINT AS clicks, count(DISTINCT user_id)::BIGINT AS users, avg(rank) AS avg_rank
      FROM r WHERE site <> '' GROUP BY site)
SELECT s.*, top_url, top_query FROM s JOIN tu USING (site) LEFT JOIN tq USING (site)
"""


def site_of(url: Column | str) -> Column:
    """The host part of a URL with A-Z in lower case; empty if it has none."""
    return F.translate(F.regexp_extract(url, r"\A(?s:.*?)://([^/?#]*)", 1), ascii_uppercase, ascii_lowercase)


def site_report(log: DataFrame) -> DataFrame:
    """Clicks, searchers, mean position, best page and best search of every site.

    Each click is counted under its page, its search and its searcher at once.
    So one pass over the log gives all columns, and a site with a large part
    of the clicks is spread by those texts before its own row is made.
    """
    clicks = log.withColumn("site", site_of("url")).filter("site <> ''")
    no_rank = F.lit(None).cast("int")
    counted = clicks.select("site", F.inline(F.array(*[
        F.struct(F.lit(kind).alias("kind"), text.alias("text"), rank.alias("rank")) for kind, text, rank in [
            ("url", F.col("url"), F.col("rank")), ("query", F.nullif(bare_query(), F.lit("")), no_rank),
            ("user", F.col("user_id"), no_rank)]]))).filter("text is not null")
    counted = counted.groupBy("site", "kind", "text").agg(
        F.count("*").alias("n"), F.sum("rank").alias("rank_sum"), F.count("rank").alias("ranks"))

    def most_clicked(kind: str) -> Column:
        return F.min(F.when(F.col("kind") == kind, F.struct((-F.col("n")).alias("order"), "text")))["text"]

    return counted.groupBy("site").agg(
        F.sum(F.when(F.col("kind") == "url", F.col("n"))).alias("clicks"),
        F.count_if(F.col("kind") == "user").alias("users"),
        F.try_divide(F.sum("rank_sum"), F.sum("ranks")).alias("avg_rank"),
        most_clicked("url").alias("top_url"), most_clicked("query").alias("top_query"))


def site_search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How people find each site of the search log."""
    return site_report(table(spark, data_dir, "search_log"))


TRENDING_SEARCH_WORDS_SQL = r"""
WITH w AS (SELECT DISTINCT date_trunc('hour', ts) AS hour, user_id, unnest(regexp_extract_all(
             regexp_replace(regexp_replace(query, '^\[', ''), '\]$', ''), '[^ \t\n\r\f\x0B]+')) AS word
           FROM search_log WHERE user_id IS NOT NULL AND query IS NOT NULL),
c AS (SELECT hour, word, count(*)::BIGINT AS users FROM w GROUP BY ALL),
b AS (SELECT c.hour, c.word, c.users, coalesce(p.users, 0)::BIGINT AS prev_users
      FROM c LEFT JOIN c p ON p.word = c.word AND p.hour = c.hour - INTERVAL 1 HOUR)
SELECT hour, (row_number() OVER (PARTITION BY hour ORDER BY users / (prev_users + 1) DESC, users DESC, word))::INTEGER
       AS rank, word, users, prev_users
FROM b QUALIFY rank <= 10
"""


def fastest_growing(uses: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each hour whose users grew most against the hour before.

    ``uses`` has ``hour, word, user_id``, repeats allowed.  Each word's users
    are handed on to the next hour as its earlier users, so hours meet in a
    grouped sum instead of a join.
    """
    users = uses.groupBy("hour", "word").agg(F.countDistinct("user_id").alias("n"))
    none = F.lit(0).cast("bigint")
    both = users.select("word", F.inline(F.array(
        F.struct("hour", F.col("n").alias("users"), none.alias("prev_users")),
        F.struct((F.col("hour") + F.expr("interval 1 hour")).alias("hour"), none.alias("users"),
                 F.col("n").alias("prev_users")))))
    grown = both.groupBy("hour", "word").agg(F.sum("users").alias("users"), F.sum("prev_users").alias("prev_users"))
    growth = F.col("users") / (F.col("prev_users") + 1)
    return top_n_per_group(grown.filter("users > 0"), ["hour"], [growth.desc(), F.col("users").desc(), F.col("word")],
                           k).select("hour", "rank", "word", "users", "prev_users")


def trending_stream(spark: SparkSession, log: DataFrame, out: str, k: int = 10) -> DataFrame:
    """Follow a stream of searches; return the fastest growing words of every hour so far.

    Each micro-batch stores who used which word in which hour, once.  So a
    late search corrects its hour and the next however late it comes, and
    repeated ones change nothing.  Running again with the same ``out`` goes on
    after the last batch.
    """
    words = log.filter("user_id is not null and query is not null").select(
        F.window("ts", "1 hour").start.alias("hour"), "user_id", F.explode(whitespace_tokens(bare_query())).alias("word"))

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.distinct(), f"{out}/uses", batch_id)

    run_available(words.writeStream.foreachBatch(store), f"{out}/checkpoint")
    return fastest_growing(spark.read.parquet(f"{out}/uses"), k)


def trending_search_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten search words of each hour whose number of users grew most."""
    return trending_stream(spark, table_stream(spark, data_dir, "search_log"), work_dir(spark, "trending-words"))
