"""Token counting, top-k and job-wide counters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tessera.functions.text import whitespace_tokens


def tokens(df: DataFrame, column: str, keep: list[str] | None = None,
           with_pos: bool = False, tokenizer=whitespace_tokens) -> DataFrame:
    """One row per token occurrence of ``column`` (``word``), plus ``keep`` columns.

    With ``with_pos`` a 1-based ``pos`` gives the token's place in its row.
    """
    keep = keep or []
    arr = tokenizer(column)
    if with_pos:
        return (df.select(*keep, F.posexplode(arr).alias("pos", "word"))
                .withColumn("pos", (F.col("pos") + 1).cast("int")))
    return df.select(*keep, F.explode(arr).alias("word"))


def word_count(df: DataFrame, column: str, tokenizer=whitespace_tokens) -> DataFrame:
    """``word, count`` over every row of ``df``.

    The aggregate is planned as partial (map-side) counts, a shuffle on the
    word and a final merge, so a very frequent word costs one partial row per
    task rather than one shuffled row per occurrence.
    """
    return (tokens(df, column, tokenizer=tokenizer)
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with a 1-based ``rank``.

    ``orderBy(..).limit(k)`` is planned as TakeOrderedAndProject: every task
    keeps its own best ``k`` rows and only those reach the final merge.  The
    rank is numbered over at most ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return best.select(F.row_number().over(w).cast("int").alias(rank_col), *df.columns)


def count_with_counters(df: DataFrame, column: str, term: str,
                        name: str = "term_counters") -> tuple[DataFrame, Observation]:
    """Word counts plus an Observation of job-wide counters.

    The counters (``term_count`` = tokens equal to ``term``, ``tokens`` = all
    tokens) are computed by the same job that produces the counts and are
    available from the returned Observation once an action has run.
    """
    obs = Observation(name)
    toks = tokens(df, column).observe(
        obs,
        F.count_if(F.col("word") == F.lit(term)).alias("term_count"),
        F.count(F.lit(1)).alias("tokens"),
    )
    counts = toks.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return counts, obs
