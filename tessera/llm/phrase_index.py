"""Find test items in training text by an inverted index of word positions.

The index has one row per word of the training documents: the word's hash, the
document and the position.  Every task writes the postings of its own
documents, sorted by word, so building it moves no rows between machines and a
frequent word's list is spread over all parts.  It is written once and
searched for any number of benchmarks.

A phrase is found by its rarest words: their lists, each moved back by the
word's offset in the phrase, are intersected, which leaves the places where
the phrase may start.  The words of the documents then confirm each place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import table
from tessera.sources.tables import materialize

#: Words of a window: so many consecutive words shared with a test item count as leaked.
WINDOW_WORDS = 10
#: Lists that are intersected for a phrase, from the rarest word on.
RAREST_LISTS = 2
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: ASCII characters that part words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and all other characters as they are."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def words(text: Column) -> Column:
    """The words of a text: runs of letters, digits and characters beyond ASCII."""
    return F.array_remove(F.split(text, BETWEEN_WORDS), "")


def build_index(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                path: str | None = None) -> DataFrame:
    """Write and return the postings of all documents: ``word`` hash, ``doc`` id and ``position`` from 0."""
    postings = docs.select(F.col(id_col).alias("doc"), F.posexplode(words(F.col(text_col))).alias("position", "text"))
    return materialize(spark, postings.select(F.xxhash64(lower_ascii(F.col("text"))).alias("word"), "doc", "position")
                       .sortWithinPartitions("word"), path, name="phrase-index")


def windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """``phrase`` and ``item`` for every ``size`` consecutive words of an item; a shorter item is one phrase.

    An item without words has none.  The words of a phrase are joined by spaces.
    """
    split = items.select(F.col(id_col).alias("item"), words(lower_ascii(F.col(text_col))).alias("words")).filter(
        "size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return split.select(F.explode(F.transform(starts, lambda at: F.concat_ws(
        " ", F.slice("words", at, size)))).alias("phrase"), "item").distinct()


def rarest_words(index: DataFrame, phrases: DataFrame, lists: int) -> DataFrame:
    """The ``lists`` rarest words of each phrase: ``phrase``, ``word``, ``offset`` and the number of ``lists``.

    A phrase with a word that the index lacks occurs nowhere and gives no row.
    """
    terms = phrases.select("phrase", F.posexplode(F.split("phrase", " ")).alias("offset", "text")).select(
        "phrase", "offset", F.xxhash64("text").alias("word"))
    # Counted before the join, so that no task receives all postings of a frequent word.
    counts = index.groupBy("word").agg(F.count("*").alias("postings"))
    by_count = Window.partitionBy("phrase").orderBy(F.col("postings").asc_nulls_first(), "offset")
    ranked = terms.join(counts, "word", "left").select(
        "phrase", "word", "offset", F.row_number().over(by_count).alias("rank"),
        F.count("*").over(Window.partitionBy("phrase")).alias("words"),
        F.count("postings").over(Window.partitionBy("phrase")).alias("known"))
    return ranked.filter((F.col("known") == F.col("words")) & (F.col("rank") <= lists)).select(
        "phrase", "word", "offset", F.least("words", F.lit(lists)).alias("lists"))


def phrase_candidates(index: DataFrame, phrases: DataFrame, lists: int = RAREST_LISTS) -> DataFrame:
    """``phrase``, ``doc`` and ``start`` where the rarest words of a phrase stand at their distances.

    Every place where the phrase occurs is among them.
    """
    rarest = materialize(index.sparkSession, rarest_words(index, phrases, lists).withColumn(
        "phrase", F.xxhash64("phrase")), name="rarest-words")
    moved = index.join(rarest, "word").select("phrase", "doc", (F.col("position") - F.col("offset")).alias("start"),
                                              "lists")
    met = moved.groupBy("doc", "start", "phrase", "lists").agg(F.count("*").alias("found")).filter(
        "found >= lists and start >= 0")
    named = phrases.select("phrase", F.xxhash64("phrase").alias("hash"))
    return met.withColumnRenamed("phrase", "hash").join(named, "hash").select("phrase", "doc", "start")


def find_phrases(docs: DataFrame, index: DataFrame, phrases: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text", lists: int = RAREST_LISTS) -> DataFrame:
    """Each document's id, ``n_words`` and ``places``: an array of the ``start`` and ``phrase`` of each occurrence.

    ``docs`` are those of the index.  ``places`` are sorted by start, then
    phrase.  A null text has no words.  Rows that share an id, or have none,
    are each searched on their own.
    """
    places = phrase_candidates(index, phrases, lists).groupBy("doc").agg(
        F.sort_array(F.collect_list(F.struct("start", "phrase"))).alias("places")).withColumnRenamed("doc", "found_in")
    joined = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).join(
        places, F.col("doc").eqNullSafe(F.col("found_in")), "left")
    # Only texts with a place to confirm need to be in lower case.
    split = words(F.when(F.col("places").isNull(), F.col("text")).otherwise(lower_ascii(F.col("text"))))
    confirmed = F.filter("places", lambda p: F.concat_ws(" ", F.slice(
        "words", p["start"] + 1, F.size(F.split(p["phrase"], " ")))) == p["phrase"])
    return joined.select("doc", "places", F.coalesce(split, F.array().cast("array<string>")).alias("words")).select(
        F.col("doc").alias(id_col), F.size("words").alias("n_words"),
        F.coalesce(confirmed, F.array().cast(places.schema["places"].dataType)).alias("places"))


def find_near(index: DataFrame, phrases: DataFrame, within: int) -> DataFrame:
    """``phrase``, ``doc`` and ``position`` where all words of a phrase stand close together, in any order.

    The position is that of the phrase's rarest word; each of its other words
    stands at most ``within`` words before or after it.  A word that the
    phrase repeats needs to occur once.
    """
    terms = phrases.select("phrase", F.explode(F.array_distinct(F.split("phrase", " "))).alias("text")).select(
        "phrase", F.xxhash64("text").alias("word"))
    anchors = index.join(rarest_words(index, phrases, 1).select("phrase", "word"), "word").select(
        "phrase", "doc", F.col("position").alias("anchor"))
    # Words within reach lie in the anchor's own cell of positions or one beside it.
    cell = F.explode(F.array(*[F.floor(F.col("anchor") / (within + 1)) + i for i in (-1, 0, 1)]))
    wanted = anchors.select("*", cell.alias("cell")).join(terms, "phrase")
    listed = index.withColumn("cell", F.floor(F.col("position") / (within + 1)))
    near = wanted.join(listed, ["doc", "word", "cell"]).filter(F.abs(F.col("position") - F.col("anchor")) <= within)
    met = near.groupBy("phrase", "doc", "anchor").agg(F.countDistinct("word").alias("found"))
    return met.join(terms.groupBy("phrase").agg(F.count("*").alias("found")), ["phrase", "found"]).select(
        "phrase", "doc", F.col("anchor").alias("position"))


def covered_words(places: Column) -> Column:
    """How many words lie in at least one of the places, which are sorted by start."""
    def add(so_far: Column, place: Column) -> Column:
        end = place["start"] + F.size(F.split(place["phrase"], " "))
        return F.struct((so_far["words"] + F.greatest(F.lit(0), end - F.greatest(so_far["end"], place["start"]))).alias(
            "words"), F.greatest(so_far["end"], end).alias("end"))

    return F.aggregate(places, F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")), add)["words"]


def leaked_items(spark: SparkSession, docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """How much of each document consists of passages of ``items``, and of which ones.

    ``n_hit`` of the ``n_words`` words lie in some window of ``size`` words that
    an item has too; ``items_sha256`` covers the ids of these items, sorted as
    strings and joined by commas.  An item without an id counts as one named
    by an empty string.
    """
    leaks = materialize(spark, windows(items, size=size), name="item-windows")
    found = find_phrases(docs, build_index(spark, docs), leaks.select("phrase").distinct())
    phrases = F.array_sort(F.array_distinct("places.phrase"))
    hits = materialize(spark, found.select(
        "doc_id", F.col("n_words").cast("bigint").alias("n_words"), covered_words(F.col("places")).cast("bigint").alias(
            "n_hit"), phrases.alias("phrases"), F.sha2(F.concat_ws("\n", phrases), 256).alias("passage")), name="hits")
    # Documents with the same windows have the same items, so copies are looked up once.
    passages = hits.filter("n_hit > 0").groupBy("passage").agg(F.first("phrases").alias("phrases"))
    names = (passages.select("passage", F.explode("phrases").alias("phrase")).join(leaks, "phrase")
             .select("passage", F.coalesce(F.col("item").cast("string"), F.lit("")).alias("item")).distinct())
    listed = names.groupBy("passage").agg(F.sort_array(F.collect_list("item")).alias("items"))
    # Clean documents need no lookup, and would all meet in one task.
    none = F.array().cast("array<string>").alias("items")
    looked_up = hits.filter("n_hit > 0").join(listed, "passage").select("doc_id", "n_words", "n_hit", "items")
    rows = looked_up.unionByName(hits.filter("n_hit = 0").select("doc_id", "n_words", "n_hit", none))
    return rows.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Search all documents for passages of the benchmark."""
    return leaked_items(spark, table(spark, folder, "documents"), table(spark, folder, "benchmark"))
