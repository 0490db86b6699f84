"""Find secrets in texts: known formats, and strings that look randomly made.

Three formats are found by patterns: values assigned to names such as
``password``, access keys with a fixed prefix, and long hexadecimal numbers.
Other secrets have no format, but their characters follow one another at
random.  Two character Markov models, one of random strings and one of
ordinary identifiers, are trained on labelled samples; a long word that is
much likelier under the first is reported as ``random``.  Paths and settings
join a secret to ordinary names, so the parts of such a word are judged too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import table

ASSIGNED = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEXADECIMAL = re.compile(r"[0-9a-f]{16,}")
LEAST_ASSIGNED, LEAST_ACCESS_KEY = 12, 18
KINDS = ("assign", "access", "hex", "random")
#: Every assigned value follows one of these.
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")

#: Words that are long enough to be told apart by their characters.  Long hexadecimal numbers lie in such words.
LONG_WORD = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: What lies between the characters that join names in such a word.
PART = re.compile(r"[A-Za-z0-9]+")
#: The characters that the models know; all others count as one more.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
STATES = len(ALPHABET) + 1
#: Mean log-likelihood ratio per character from which a word counts as random.
THRESHOLD = 1.8
#: Rulers and padding use fewer different characters than any random string.
LEAST_CHARACTERS = 8

#: Share of equally likely characters that each model is mixed with: a random string may use any character.
RANDOM_UNIFORM, ORDINARY_UNIFORM = 0.5, 0.01
#: How many transitions the overall frequencies of the characters count for.
BACKING = 20

Span = tuple[int, int, int]


def known_spans(text: str, long_words: list[re.Match]) -> list[Span]:
    """The secrets with a known format, as start, place in ``KINDS`` and end."""
    spans = [(w.start() + m.start(), 2, w.start() + m.end()) for w in long_words for m in HEXADECIMAL.finditer(w[0])]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= LEAST_ACCESS_KEY]
    lowered = text.lower()
    if any(name in lowered for name in NAMES):
        spans += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    return spans


def transitions(text: str) -> np.ndarray:
    """Each pair of neighbouring characters as a number; pairs with a character outside the alphabet are left out."""
    states = np.full(256, STATES - 1, dtype=np.int64)
    states[np.frombuffer(ALPHABET.encode(), dtype=np.uint8)] = np.arange(len(ALPHABET))
    found = states[np.frombuffer(text.encode("latin-1", "replace"), dtype=np.uint8)]
    known = (found[:-1] < STATES - 1) & (found[1:] < STATES - 1)
    return (found[:-1] * STATES + found[1:])[known]


def log_likelihood_ratios(random_counts: np.ndarray, ordinary_counts: np.ndarray) -> np.ndarray:
    """For each transition, how much likelier it is in random strings than in ordinary ones, as a logarithm.

    After a character that was hardly seen, a model goes by how frequent the
    next one is at all.
    """
    def model(counts: np.ndarray, uniform: float) -> np.ndarray:
        pairs = counts.reshape(STATES, STATES)[:-1, :-1].astype(np.float64)
        overall = (pairs.sum(axis=0) + 1) / (pairs.sum() + len(ALPHABET))
        seen = (pairs + BACKING * overall) / (pairs.sum(axis=1, keepdims=True) + BACKING)
        return np.pad(np.log((1 - uniform) * seen + uniform / len(ALPHABET)), (0, 1)).ravel()

    return model(random_counts, RANDOM_UNIFORM) - model(ordinary_counts, ORDINARY_UNIFORM)


def train(samples: DataFrame, text_col: str = "text") -> np.ndarray:
    """Train both models on all texts: what has a known secret format is random, the rest ordinary.

    Only the counts of character pairs are gathered, whose number is fixed.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, STATES * STATES), dtype=np.int64)
        for texts in batches:
            for text in texts["text"].dropna():
                counts[0] += np.bincount(transitions(text), minlength=STATES * STATES)
                secret = "\n".join(text[a:b] for a, _, b in known_spans(text, list(LONG_WORD.finditer(text))))
                if secret:
                    pairs = np.bincount(transitions(secret), minlength=STATES * STATES)
                    counts += np.stack([-pairs, pairs])
        label, pair = counts.nonzero()
        yield pd.DataFrame({"label": label, "pair": pair, "n": counts[label, pair]})

    counted = (samples.select(F.col(text_col).alias("text")).mapInPandas(count, "label int, pair int, n bigint")
               .groupBy("label", "pair").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros((2, STATES * STATES))
    counts[counted["label"], counted["pair"]] = np.maximum(counted["n"], 0)
    return log_likelihood_ratios(counts[1], counts[0])


def best_stretches(scores: list[float]) -> list[tuple[int, int]]:
    """The stretches with the highest sums, as first and last place, that don't touch: all maximal ones, in one pass."""
    done, open_ones, total, lowest = [], [], 0.0, 0.0
    for i, score in enumerate(scores):
        before, total = total, total + score
        if total <= lowest:  # no later stretch gains by starting before this point
            done.extend(open_ones)
            open_ones, lowest = [], total
        if score <= 0:
            continue
        first = i
        while True:
            j = next((j for j in range(len(open_ones) - 1, -1, -1) if open_ones[j][2] < before), None)
            if j is None or open_ones[j][3] >= total:
                break
            first, before = open_ones[j][0], open_ones[j][2]
            del open_ones[j:]
        open_ones.append((first, i, before, total))
    return [(first, last) for first, last, _, _ in done + open_ones]


def random_stretches(word: str, ratios: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Start and end of those runs of the word's parts that are most clearly random, each as long as a long word."""
    parts = [m.span() for m in PART.finditer(word)]
    if len(parts) < 2 and (not parts or parts[0] == (0, len(word))):
        return []
    above = np.concatenate([[0.0], np.cumsum(ratios[transitions(word)] - threshold)])
    ends = [0] + [end - 1 for _, end in parts]
    runs = [(parts[i][0], parts[j][1]) for i, j in best_stretches(np.diff(above[ends]).tolist())]
    return [(a, b) for a, b in runs if LONG_WORD.fullmatch(word, a, b) and len(set(word[a:b])) >= LEAST_CHARACTERS
            and above[b - 1] >= above[a]]


def find_spans(text: str, ratios: np.ndarray, threshold: float = THRESHOLD) -> list[Span]:
    """All secrets of a text in order; random words that touch a known format add nothing to it."""
    long_words = list(LONG_WORD.finditer(text))
    spans = known_spans(text, long_words)
    known = list(spans)
    for word in long_words:
        random = len(set(word[0])) >= LEAST_CHARACTERS and ratios[transitions(word[0])].mean() >= threshold
        for start, end in [(0, len(word[0]))] if random else random_stretches(word[0], ratios, threshold):
            start, end = word.start() + start, word.start() + end
            if not any(a < end and start < b for a, _, b in known):
                spans.append((start, 3, end))
    return sorted(spans)


def find_secrets(docs: DataFrame, ratios: np.ndarray, id_col: str = "doc_id", text_col: str = "text",
                 threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: its id and ``spans``, an array of ``kind``, ``start`` and ``end``.

    Places count code points, the end is exclusive, and spans are in order.
    A null or empty text has no spans.
    """
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"id": rows["id"], "spans": [
                [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_spans(t or "", ratios, threshold)]
                for t in rows["text"]]})

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(find, f"id {id_type}, spans array<struct<kind: string, start: bigint, end: bigint>>")
            .withColumnRenamed("id", id_col))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: how many of each known format, a digest of those, and all spans as text."""
    docs = table(spark, folder, "documents")
    found = find_secrets(docs, train(docs))

    def number(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def joined(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))

    known = F.filter("spans", lambda s: s["kind"] != KINDS[3])
    return found.select("doc_id", *map(number, KINDS[:3]), F.sha2(joined(known), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
