"""Toxicity scores from a linear classifier over character n-grams.

A text's features are the distinct character n-grams of its lower-cased form.
Each feature is scaled by its naive Bayes log-count ratio (how much likelier
it is in toxic than in other texts) and a logistic regression is fitted on the
scaled features.  Only the label and the text are used.

The fit reads a bounded sample of labelled rows (``max_rows``); its result is
one weight per hash slot, so it has the same size for any corpus.  Scoring is
one narrow pass over the documents, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import table
from tessera.sources.tables import materialize

NGRAM = 5
SLOT_BITS = 20
#: Odd multipliers that mix the code points of one n-gram into a 32-bit hash.
MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1], dtype=np.uint32)
#: Labelled rows read by the fit.
MAX_TRAINING_ROWS = 8000
THRESHOLD = 0.3


@dataclass
class ToxicityModel:
    """The n-gram slots that carry a weight, their weights, and the intercept."""

    slots: np.ndarray
    weights: np.ndarray
    intercept: float


def ngram_slots(text: str | None) -> np.ndarray:
    """The hash slot of every character n-gram, repeats included.

    Spaces are put around the text, so a word at either end has the same
    n-grams as one in the middle; a null or empty text has none.
    """
    if not text:
        return np.empty(0, dtype=np.uint32)
    padded = f"  {text.lower()}  "
    points = np.frombuffer(padded.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    count = len(points) - NGRAM + 1
    mixed = points[:count] * MULTIPLIERS[0]
    for i in range(1, NGRAM):
        mixed += points[i:i + count] * MULTIPLIERS[i]
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x2C1B3C6D)
    return mixed >> np.uint32(32 - SLOT_BITS)


def log_count_ratios(seen: np.ndarray, seen_toxic: np.ndarray, texts: int, toxic: int,
                     smoothing: float = 1.0) -> np.ndarray:
    """How much likelier each n-gram is in a toxic text than in another, as a logarithm."""
    return np.log((seen_toxic + smoothing) / (toxic + 2 * smoothing)) \
        - np.log((seen - seen_toxic + smoothing) / (texts - toxic + 2 * smoothing))


def fit(ratios: np.ndarray, features: list[np.ndarray], labels: np.ndarray, penalty: float = 1e-3,
        steps: int = 200) -> tuple[np.ndarray, float]:
    """Logistic regression on features with the value ``ratios``; returns their weights and the intercept.

    ``features`` holds each text's distinct features as positions in
    ``ratios``.  Nesterov's accelerated gradient is used; its step comes from
    the largest eigenvalue of the features' Gram matrix, found by iteration.
    """
    texts = len(labels)
    if not texts:
        return np.zeros(len(ratios)), 0.0
    rows = np.repeat(np.arange(texts), [len(f) for f in features])
    cols = np.concatenate([*features, np.empty(0)]).astype(np.int64)
    values = ratios[cols]
    direction = np.ones(texts)
    for _ in range(20):
        gram = direction.sum() + np.bincount(rows, weights=values * np.bincount(
            cols, weights=values * direction[rows], minlength=len(ratios))[cols], minlength=texts)
        largest = np.linalg.norm(gram) / np.linalg.norm(direction)
        direction = gram / np.linalg.norm(gram)
    step = 1 / (0.3 * largest + penalty * texts)
    weights = np.zeros(len(ratios) + 1)
    share = (labels.sum() + 1) / (texts + 2)
    weights[-1] = np.log(share / (1 - share))
    previous = weights
    for t in range(steps):
        ahead = weights + t / (t + 3) * (weights - previous)
        margin = ahead[-1] + np.bincount(rows, weights=values * ahead[cols], minlength=texts)
        error = 1 / (1 + np.exp(-margin)) - labels
        slope = np.append(np.bincount(cols, weights=values * error[rows], minlength=len(ratios)), error.sum())
        slope[:-1] += penalty * texts * ahead[:-1]
        previous, weights = weights, ahead - step * slope
    return weights[:-1] * ratios, float(weights[-1])


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "toxic", least_texts: int = 10,
          strong: float = 1.0) -> ToxicityModel:
    """Fit on at most ``max_rows`` labelled documents, chosen by a hash of their id.

    Labels other than 0 and 1 (null included) are ignored, as are labels of
    documents that ``docs`` lacks.  The chosen ids are bounded by
    ``max_rows``, so they are broadcast, and only their texts are shuffled and
    written, in one pass over ``docs``.  An id that repeats counts once, with
    its first text in code-point order, and as toxic if any of its labels says
    so.

    N-grams found in fewer than ``least_texts`` texts, or with a log-count
    ratio nearer to 0 than ``strong``, tell the classes apart too poorly and
    are left out.  They are counted on the executors, and only what is left
    of each text is gathered for the fit.  Without labels of both kinds every
    text gets the same score.
    """
    chosen = (labels.filter(F.col(label_col).isin(0, 1))
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(max_rows))
    sample = materialize(docs.sparkSession, docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                         .join(F.broadcast(chosen), "id").groupBy("id")
                         .agg(F.min("text").alias("text"), F.max("label").alias("label")), name="labelled-texts")

    def count_slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, 1 << SLOT_BITS), dtype=np.int64)
        for rows in batches:
            for text, label in zip(rows["text"], rows["label"]):
                counts[label, np.unique(ngram_slots(text))] += 1
        slots = np.flatnonzero(counts.any(axis=0))
        yield pd.DataFrame({"slot": slots, "seen": counts[:, slots].sum(axis=0), "seen_toxic": counts[1, slots]})

    sizes = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    counts = (sample.select("text", "label").mapInPandas(count_slots, "slot bigint, seen bigint, seen_toxic bigint")
              .groupBy("slot").agg(F.sum("seen").alias("seen"), F.sum("seen_toxic").alias("seen_toxic"))
              .filter(F.col("seen") >= least_texts).toPandas().sort_values("slot"))
    ratios = log_count_ratios(counts["seen"].to_numpy(), counts["seen_toxic"].to_numpy(), *sizes)
    telling = np.abs(ratios) >= (strong if 0 < sizes[1] < sizes[0] else np.inf)
    slots, ratios = counts["slot"].to_numpy()[telling], ratios[telling]

    def find_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"id": rows["id"], "label": rows["label"], "features": [
                np.flatnonzero(np.isin(slots, ngram_slots(t))).astype(np.int32) for t in rows["text"]]})

    id_type = sample.schema["id"].dataType.simpleString()
    texts = (sample.mapInPandas(find_features, f"id {id_type}, label int, features array<int>")
             .toPandas().sort_values("id", kind="stable"))
    return ToxicityModel(slots, *fit(ratios, list(texts["features"]), texts["label"].to_numpy(dtype=np.float64)))


def toxicity_score(model: ToxicityModel):
    """A column function: text to a score from 0 to 1, higher when likelier toxic.

    A null or empty text has no n-grams and gets the score of the intercept.
    """
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = np.zeros(1 << SLOT_BITS)
        weights[model.slots] = model.weights

        def margin(text: str | None) -> float:
            slots = ngram_slots(text)
            return weights[np.unique(slots[weights[slots] != 0])].sum()

        for texts in batches:
            margins = np.array([margin(t) for t in texts], dtype=np.float64) + model.intercept
            yield pd.Series(1 / (1 + np.exp(-np.clip(margins, -700, 700))))

    return score


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a quarter of the ids is held out of the fit to measure it.

    An id is held out when the CRC-32 of its decimal text leaves 2 on
    division by 4.  ``predicted`` is 1 from a score of ``THRESHOLD`` on.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = table(spark, folder, "documents")
    model = train(docs, table(spark, folder, "labels").filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity_score(model)("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
