"""Text column expressions: tokenizers and string decorations.

All of these are built-in Spark SQL expressions, so they run inside the JVM
and take part in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's ``\S`` is any character other than the six ASCII white-space
# characters (space, tab, line feed, vertical tab, form feed, carriage return).
# A token is a maximal run of such characters.
_TOKEN = r"\S+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_tokens(text: Column | str) -> Column:
    """Array of the maximal runs of non-ASCII-white-space characters.

    Empty tokens never appear; a null text gives null (and so no rows once
    exploded).  No case folding or normalisation is applied.
    """
    return F.regexp_extract_all(_col(text), F.lit(_TOKEN), 0)


def single_space_tokens(text: Column | str) -> Column:
    """Split on the single space character only and drop empty tokens.

    Tabs and other white space stay inside tokens.
    """
    return F.filter(F.split(_col(text), " ", -1), lambda t: t != F.lit(""))


def upper_full(text: Column | str) -> Column:
    """Locale-independent full Unicode upper-casing (``straße`` -> ``STRASSE``)."""
    return F.upper(_col(text))


def append_suffix(text: Column | str, suffix: str, times: int = 1) -> Column:
    """Append ``suffix`` ``times`` times, as chained decoration stages do."""
    out = _col(text)
    for _ in range(times):
        out = F.concat(out, F.lit(suffix))
    return out


def wrap_first_segment(text: Column | str, sep: str, prefix: str, suffix: str) -> Column:
    """``prefix`` + the text before the first ``sep`` (all of it if absent) + ``suffix``."""
    return F.concat(F.lit(prefix), F.substring_index(_col(text), sep, 1), F.lit(suffix))


def java_split(text: Column | str, pattern: str = r"\s+") -> Column:
    """Split the way Java's ``String.split`` does, keeping empty tokens.

    A leading empty token is kept, trailing empty tokens are dropped, an
    empty text gives one empty token and a text made only of separators
    gives none.
    """
    t = _col(text)
    stripped = F.regexp_replace(t, f"(?:{pattern})$", "")
    return (F.when(t == F.lit(""), F.array(F.lit("")))
            .when(stripped == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, pattern, -1)))
