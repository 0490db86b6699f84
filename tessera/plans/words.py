"""Word-count jobs over the sentence lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import append_suffix, single_space_tokens, whitespace_tokens
from tessera.operators.counting import count_with_counters, tokens, top_k, word_count
from tessera.operators.countwindows import span_window_counts
from tessera.operators.sequence import positions, running_sum_per_key
from tessera.session import table, work_dir
from tessera.sources.text import read_delimited, replace_text, text_sink

# Reference SQL (DuckDB) for the word counts: maximal runs of characters
# other than the six ASCII white-space characters, case kept.
WORD_COUNT_SQL = r"""
SELECT word, count(*)::BIGINT AS "count"
FROM (SELECT unnest(regexp_extract_all(sentence, '[^ \t\n\r\f\x0B]+')) AS word FROM sentences)
GROUP BY word
"""

WORD_COUNT_TOP3_SQL = f"""
SELECT (row_number() OVER (ORDER BY "count" DESC, word))::INTEGER AS rank, word, "count"
FROM ({WORD_COUNT_SQL}) ORDER BY "count" DESC, word LIMIT 3
"""

WORD_COUNT_COUNTERS_SQL = r"""
WITH t AS (SELECT unnest(regexp_extract_all(sentence, '[^ \t\n\r\f\x0B]+')) AS word FROM sentences)
SELECT 'term_count' AS counter_name, count(*) FILTER (WHERE word = 'the')::BIGINT AS value FROM t
UNION ALL
SELECT 'tokens', count(*)::BIGINT FROM t
"""

EXCLAMATION_WORDS_SQL = r"""
SELECT sentence_id, (i)::INTEGER AS pos, w[i] AS word, w[i] || '!!!!!!' AS exclaimed
FROM (SELECT sentence_id, regexp_extract_all(sentence, '[^ \t\n\r\f\x0B]+') AS w FROM sentences)
CROSS JOIN LATERAL generate_series(1, len(w)) AS g(i)
"""


def word_count_from_lines(spark: SparkSession, lines: DataFrame, column: str,
                          output: str) -> DataFrame:
    """Count the words of ``lines.column``; write ``word TAB count`` to ``output``.

    The lines replace those of earlier runs as the output's newest version.
    The returned frame reads them back, so it shows exactly what the job wrote.
    """
    written = replace_text(word_count(lines, column), output, ["word", "count"])
    return read_delimited(spark, written, ["word", "count"], ["string", "bigint"])


def word_count_text_files(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """The word-count job over a folder of text files (one line per row)."""
    return word_count_from_lines(spark, spark.read.text(input_path), "value", output)


def word_count_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of the ``sentences`` table, written as text."""
    return word_count_from_lines(spark, table(spark, data_dir, "sentences"), "sentence",
                                 work_dir(spark, "word-count"))


def word_count_top3(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most frequent words; equal counts order by the word's code points."""
    counts = word_count(table(spark, data_dir, "sentences"), "sentence")
    return top_k(counts, k, [F.col("count").desc(), F.col("word").asc()])


def word_count_with_term_counter(spark: SparkSession, data_dir: str,
                                 term: str = "the") -> DataFrame:
    """Write the word counts and report, from the same run, two job counters.

    ``term_count`` is the number of tokens equal to ``term`` and ``tokens``
    the total number of tokens.
    """
    counts, obs = count_with_counters(table(spark, data_dir, "sentences"), "sentence", term)
    text_sink(counts, work_dir(spark, "word-count-counters"), ["word", "count"])
    got = obs.get
    return spark.createDataFrame(
        [("term_count", int(got["term_count"])), ("tokens", int(got["tokens"]))],
        "counter_name string, value bigint")


def exclamation_words(spark: SparkSession, data_dir: str, suffix: str = "!!!",
                      stages: int = 2) -> DataFrame:
    """Every token of every sentence with ``suffix`` appended in ``stages`` chained steps."""
    toks = tokens(table(spark, data_dir, "sentences"), "sentence", ["sentence_id"], with_pos=True)
    return toks.select("sentence_id", "pos", "word",
                       append_suffix("word", suffix, stages).alias("exclaimed"))


def sample_sentences(spark: SparkSession, data_dir: str, fraction: float = 0.004,
                     seed: int = 7) -> DataFrame:
    """Each sentence row kept independently with probability ``fraction``.

    Bernoulli sampling runs inside each task; for the same input files and
    seed the same rows are chosen.
    """
    return table(spark, data_dir, "sentences").sample(withReplacement=False,
                                                     fraction=fraction, seed=seed)


WINDOWED_WORD_COUNT_SQL = """
SELECT to_timestamp(floor((epoch_us(ts) // 1000) / 2000) * 2) AS window_start,
       to_timestamp(floor((epoch_us(ts) // 1000) / 2000) * 2 + 2) AS window_end,
       word, count(*)::BIGINT AS "count"
FROM (SELECT ts, unnest(string_split(sentence, ' ')) AS word FROM sentences)
WHERE word <> '' GROUP BY 1, 2, 3 HAVING count(*) >= 5
"""

WINDOWED_CUMULATIVE_WORD_COUNT_SQL = r"""
WITH c AS (
  SELECT to_timestamp(floor((epoch_us(ts) // 1000) / 2000) * 2) AS window_start, word,
         count(*)::BIGINT AS window_count
  FROM (SELECT ts, unnest(regexp_extract_all(sentence, '[^ \t\n\r\f\x0B]+')) AS word FROM sentences)
  GROUP BY 1, 2)
SELECT window_start, word, window_count,
       sum(window_count) OVER (PARTITION BY word ORDER BY window_start ROWS UNBOUNDED PRECEDING)::BIGINT
         AS total
FROM c
"""

TOKEN_COUNT_WINDOWS_SQL = r"""
WITH t AS (SELECT coalesce(len(regexp_extract_all(sentence, '[^ \t\n\r\f\x0B]+')), 0) AS n
           FROM sentences),
total AS (SELECT sum(n)::BIGINT AS tt FROM t),
shapes AS (SELECT 'sliding' AS shape, 1000 AS l, 100 AS s UNION ALL SELECT 'tumbling', 1000, 1000)
SELECT shape, k::BIGINT AS window_id, least(l, k * s)::BIGINT AS tokens
FROM shapes, total, LATERAL (SELECT range AS k FROM range(1, tt // s + 1)) r
"""


def windowed_word_count(spark: SparkSession, data_dir: str, size: str = "2 seconds",
                        min_count: int = 5) -> DataFrame:
    """Per tumbling window, words split on single spaces that occur at least ``min_count`` times."""
    src = table(spark, data_dir, "sentences").select(
        "ts", F.explode(single_space_tokens("sentence")).alias("word"))
    return (src.groupBy(F.window("ts", size).alias("w"), "word")
            .agg(F.count(F.lit(1)).alias("count"))
            .filter(F.col("count") >= min_count)
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "word", "count"))


def windowed_cumulative_word_count(spark: SparkSession, data_dir: str,
                                   size: str = "2 seconds") -> DataFrame:
    """Each window's word counts and each word's total over all windows so far."""
    src = table(spark, data_dir, "sentences").select(
        "ts", F.explode(whitespace_tokens("sentence")).alias("word"))
    per_window = (src.groupBy(F.window("ts", size).start.alias("window_start"), "word")
                  .agg(F.count(F.lit(1)).alias("window_count")))
    cum = running_sum_per_key(spark, per_window, ["word"], "window_start", "window_count", "total")
    return cum.select("window_start", "word", "window_count", "total")


# The two window shapes of the token-count job: (name, length, slide).
TOKEN_WINDOW_SHAPES = [("sliding", 1000, 100), ("tumbling", 1000, 1000)]


def token_count_windows(spark: SparkSession, data_dir: str,
                        shapes: list[tuple[str, int, int]] | None = None) -> DataFrame:
    """Tokens per count window over the token sequence of all sentences.

    Each sentence row covers a run of token positions (running sum of token
    counts in sentence_id order); a row is assigned to the windows its run
    overlaps with the size of the overlap, so tokens are never exploded.
    """
    shapes = shapes or TOKEN_WINDOW_SHAPES
    rows = table(spark, data_dir, "sentences").select(
        "sentence_id", F.coalesce(F.size(whitespace_tokens("sentence")), F.lit(0)).alias("n"))
    rows = rows.withColumn("n", F.greatest(F.col("n"), F.lit(0)))
    cum, _ = positions(spark, rows, [F.col("sentence_id").asc()], "_seq", {"last": "n"})
    spans = cum.select((F.col("last") - F.col("n") + 1).alias("first"), "last")
    total = spans.agg(F.max("last")).first()[0] or 0
    out = None
    for name, length, slide in shapes:
        part = span_window_counts(spans, "first", "last", length, slide, total).select(
            F.lit(name).alias("shape"), "window_id", "tokens")
        out = part if out is None else out.unionByName(part)
    return out
