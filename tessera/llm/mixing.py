"""Mix sources to target weights by systematic sampling.

Each source gets a share of the mix by its weight.  A document is expected to
appear ``target / source size`` times; the expected copies are summed up along
the source's documents, a random offset is added, and a document is emitted
once for every whole number that the running sum crosses at it.  Documents are
taken in the order of their size, so every size is drawn evenly and the mix
comes within about one document of its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.sequence import positions
from tessera.session import table
from tessera.sources.tables import materialize

#: Weights of the sources in name order, repeating.
WEIGHTS = (5, 2, 1)
#: A source is repeated this many times at most.
MAX_REPEATS = 3
SEED = 17


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add each source's ``target``; together the targets make up the sum of all sizes.

    ``sources`` has one row per source: ``source`` and ``source_size``.
    Weights go to the sources in code-point order, null last, and repeat.  No
    target is above ``max_repeats`` times the source's size; what a source
    can't take goes to the others by weight.

    With sources ordered by limit per unit of weight, those that reach their
    limit come first.  What is left for the others, per unit of their weight,
    is largest exactly when all sources that reach their limit are set aside.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    from_here = by_limit.rowsBetween(0, Window.unboundedFollowing)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    return (sources.select("source", "source_size", weight.alias("weight"),
                           (F.col("source_size") * F.lit(float(max_repeats))).alias("limit"))
            .withColumn("level", left / F.sum("weight").over(from_here))
            .withColumn("target", F.least("limit", F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_size", "target"))


def draw_copies(spark: SparkSession, docs: DataFrame, source_col: str = "source", text_col: str = "text",
                id_col: str = "doc_id", carry: Sequence[str] = ("doc_id",), weights: Sequence[float] = WEIGHTS,
                max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """One row per document with the number of ``copies`` the mix takes.

    Returns ``row`` (a struct of the ``carry`` columns), ``size``,
    ``source_size``, ``target`` and ``copies``.  Null is a source of its own;
    documents without words have size 0 and are drawn like the others of
    their source, unless the whole source is without words.
    """
    sized = docs.select(F.struct(*carry).alias("row"), F.col(source_col).alias("source"),
                        F.col(id_col).alias("id"), word_count(F.col(text_col)).alias("size"))
    order = [F.col("source").asc_nulls_last(), F.col("size"), F.xxhash64("id", F.lit(seed)), F.col("id")]
    placed, _ = positions(spark, sized, order, "position")
    sources = placed.groupBy("source").agg(F.sum("size").alias("source_size"),
                                           (F.min("position") - 1).alias("before"))
    targets = materialize(spark, source_targets(sources, weights, max_repeats)
                          .withColumnRenamed("source", "name")
                          .join(sources.select("source", "before"), F.expr("name <=> source"))
                          .select("name", "source_size", "target", "before"), name="source-targets")
    # A 16-bit offset keeps the running sums exact to the last whole number.
    offset = F.pmod(F.xxhash64("name", F.lit(seed)), F.lit(1 << 16)) / F.lit(float(1 << 16))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    place = F.col("position") - F.col("before")
    crossed = F.floor(expected * place + offset) - F.floor(expected * (place - 1) + offset)
    return placed.join(targets, F.expr("source <=> name")).select(
        "row", "size", "source_size", "target", F.least(crossed, F.ceil(expected)).alias("copies"))


def mix_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The mixed documents themselves: each row as often as it is drawn, with the columns of ``docs``."""
    drawn = draw_copies(spark, docs, carry=docs.columns).filter("copies > 0")
    return drawn.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(
        *[F.col("row").getField(c).alias(c) for c in docs.columns])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    drawn = draw_copies(spark, table(spark, folder, "documents"), carry=["doc_id"])
    return drawn.select("row.doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"))
