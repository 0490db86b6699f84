"""Small document tables with the odd rows that every operator must handle."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, first=0):
    """Documents with the given texts; sources ``a``, ``b`` and null take turns."""
    rows = [(first + i, t, "en", ("a", "b", None)[i % 3], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(words: int, seed: int = 0) -> str:
    """Invented words, the same for the same seed."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("bdfklmnrst") + pick.choice("aeiou") for _ in range(pick.randint(1, 4)))
                    for _ in range(words))


def clashing(df):
    """The table with more columns, under names that operators could use for themselves."""
    from pyspark.sql import functions as F

    names = ["id", "row", "hash", "size", "kept", "label", "score", "fingerprint", "copies", "position", "target",
             "others", "row_hash", "end", "value"]
    return df.select("*", *[F.lit(i).alias(n) for i, n in enumerate(names)])
