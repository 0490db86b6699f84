"""Exact duplicates: documents whose texts are equal byte for byte.

Texts are grouped by a 128-bit content hash, and inside a hash by the bytes
themselves, so two different texts with one hash stay apart.  Copies collapse
before the shuffle, which makes a text shared by a large part of the corpus
as cheap as any other.

A null text counts as an empty one.  Repeated rows (the same id and text
twice) are copies like any others.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import table
from tessera.sources.tables import materialize


def content_hash(text: Column) -> Column:
    """The 16 bytes of the text's MD5."""
    return F.unhex(F.md5(text))


def copy_groups(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                keep: str = "smallest", carry: Sequence[str] = (),
                hashed: Callable[[Column], Column] = content_hash) -> DataFrame:
    """One row per document with the id that stands for its text.

    Returns the id, the ``carry`` columns, ``keep_id`` (the smallest or
    largest id among equal texts), ``group_size`` and ``kept``, which is true
    for rows with that id.  A null id only stands for a text when no copy has
    an id.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = (docs.select(F.col(id_col).alias("id"), hashed(text).alias("hash"), text.alias("text"))
             .groupBy("hash", "text").agg(pick("id").alias("keep_id"), F.count("*").alias("group_size")))
    hashes = materialize(spark, texts.groupBy("hash").agg(
        F.count("*").alias("texts"), F.first("keep_id").alias("keep_id"),
        F.first("group_size").alias("group_size")), name="text-hashes")

    rows = docs.select(F.struct(F.col(id_col), *carry).alias("row"), F.col(id_col).alias("id"),
                       hashed(text).alias("hash"), text.alias("text"))
    out = ["row.*", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept")]
    found = rows.join(hashes.filter("texts = 1"), "hash").select(*out)
    shared = hashes.filter("texts > 1").select("hash")
    if shared.isEmpty():  # no two texts have one hash
        return found
    return found.unionByName(rows.join(shared, "hash", "left_semi").join(texts, ["hash", "text"]).select(*out))


def keep_one_copy(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without their further copies: of equal texts the row with the smallest id stays.

    Rows with the same id are told apart by their other columns, which must
    have types that can be ordered.  A row without an id goes first.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    others = [c for c in docs.columns if c not in (id_col, text_col)]
    row = F.struct(F.col(id_col).alias("id"), F.col(text_col).isNull().alias("no_text"),
                   (F.struct(*others) if others else F.lit(0)).alias("others"))
    kept = (docs.select(content_hash(text).alias("hash"), text.alias("text"), row.alias("row"))
            .groupBy("hash", "text").agg(F.min("row").alias("row")))
    columns = {id_col: F.col("row.id"), text_col: F.when(~F.col("row.no_text"), F.col("text"))}
    return kept.select(*[columns.get(c, F.col("row.others").getField(c)).alias(c) for c in docs.columns])


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its text's SHA-256 and the copy that stays, the one with the largest id."""
    docs = table(spark, folder, "documents").select(
        "doc_id", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    return copy_groups(spark, docs, keep="largest", carry=["text_sha256"]).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")
