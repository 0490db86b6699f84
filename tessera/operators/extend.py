"""Extension points for user logic: scalar, aggregate and table functions.

Built-in expressions are preferred wherever they exist; these wrappers are
for bodies that only Python can express, and they run vectorised over Arrow
batches rather than row by row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def expand_list(df: DataFrame, column: str, name: str = "element",
                keep: list[str] | None = None) -> DataFrame:
    """One row per element of the array ``column``; a null or empty list gives no rows."""
    keep = keep if keep is not None else [c for c in df.columns if c != column]
    return df.select(*keep, F.explode(column).alias(name))


def register_scalar(spark: SparkSession, name: str, body: Callable[[pd.Series], pd.Series],
                    return_type: str) -> Callable[..., Column]:
    """Register a vectorised Python scalar ``name`` for SQL and return it for DataFrames.

    ``body`` receives and returns pandas Series (one Arrow batch at a time).
    For bodies that SQL can express, prefer ``CREATE TEMPORARY FUNCTION ...
    RETURN`` (see :func:`tessera.plans.messages.register_time_function`).
    """
    fn = F.pandas_udf(body, return_type)
    spark.udf.register(name, fn)
    return fn


def table_function(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
                   schema: str) -> DataFrame:
    """Apply ``fn`` to every Arrow batch of rows; it may emit any number of rows per row.

    ``fn`` receives a pandas DataFrame of input rows and returns the output
    rows (with ``schema``), so input columns can be carried, replaced or
    dropped.  Runs in each task on its own partition; nothing is shuffled.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)
    return df.mapInPandas(run, schema)


def mergeable_aggregate(df: DataFrame, keys: list[str], partials: dict[str, Column],
                        finish: Column, name: str) -> DataFrame:
    """A user aggregate from mergeable partial aggregates and a finishing expression.

    ``partials`` are built-in aggregates (sum, count, min, max, ...) that
    Spark computes partially in every task and merges after the shuffle;
    ``finish`` combines their results (by name) into the final value.
    """
    parts = df.groupBy(*keys).agg(*[agg.alias(n) for n, agg in partials.items()])
    return parts.select(*keys, finish.alias(name))


def partial_states(df: DataFrame, key: str, value: str, make: Callable[[np.ndarray], bytes],
                   merge: Callable[[bytes, bytes], bytes], held: int = 10_000) -> DataFrame:
    """User-made states ``key``, ``state`` of the values that each task has seen; a key can have several.

    ``make`` turns some values of a key into a state, ``merge`` joins two
    states.  A task holds the states of at most about ``held`` keys.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict = {}
        for batch in batches:
            for name, values in batch.groupby(key, dropna=False)[value]:
                name, state = None if pd.isna(name) else name, make(values.to_numpy())
                states[name] = merge(states[name], state) if name in states else state
            if len(states) > held:
                yield pd.DataFrame(list(states.items()), columns=[key, "state"])
                states = {}
        yield pd.DataFrame(list(states.items()), columns=[key, "state"])

    return df.select(key, value).mapInPandas(run, _state_schema(df, key))


def merge_states(states: DataFrame, key: str, merge: Callable[[bytes, bytes], bytes]) -> DataFrame:
    """One state per key.  A key's states pass by one after the other, so only two are in memory."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now = None
        for batch in batches:
            done = []
            for name, state in zip(batch[key], batch["state"]):
                if now and now[0] == name:
                    now = (name, merge(now[1], state))
                else:
                    done += [now] if now else []
                    now = (name, state)
            yield pd.DataFrame(done, columns=[key, "state"])
        if now:
            yield pd.DataFrame([now], columns=[key, "state"])

    return (states.select(key, "state").repartition(key).sortWithinPartitions(key)
            .mapInPandas(run, _state_schema(states, key)))


def _state_schema(df: DataFrame, key: str) -> str:
    return f"`{key}` {df.schema[key].dataType.simpleString()}, state binary"
