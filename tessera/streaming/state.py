"""Per-key state folded by a user function over a stream.

``keyed_fold`` wraps ``applyInPandasWithState``: for each key present in a
micro-batch, the user's ``step`` folds the key's new rows (given in
Arrow-sized pandas chunks, so a hot key never has to fit in memory at once)
into the stored state, and one output row per updated key is emitted.
State is kept in the query's checkpoint, so a restart continues from it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def keyed_fold(stream: DataFrame, keys: list[str], state_schema: str, output_schema: str,
               initial: tuple, step: Callable[[tuple, pd.DataFrame], tuple],
               emit: Callable[[tuple, tuple], tuple], salts: int = 1) -> DataFrame:
    """Fold each key's rows into state with ``step`` and emit ``emit(key, state)``.

    ``step(state, chunk)`` must give the same final state for any split of
    the rows into chunks and batches (an associative, order-free fold).
    With ``salts > 1`` each key's rows are spread over that many sub-keys by
    a hash of the row, so a hot key is folded by several tasks; the key
    passed to ``emit`` then ends with the salt, and readers merge the
    sub-key states.
    """
    columns = [f.strip().split(" ")[0] for f in output_schema.split(",")]
    if salts > 1:
        stream = stream.withColumn("_salt", F.pmod(F.xxhash64(*stream.columns), F.lit(salts)).cast("int"))
        keys = keys + ["_salt"]

    def fold(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        current = tuple(state.get) if state.exists else initial
        for chunk in chunks:
            current = step(current, chunk)
        state.update(current)
        yield pd.DataFrame([emit(key, current)], columns=columns)

    return stream.groupBy(*keys).applyInPandasWithState(
        fold, output_schema, state_schema, "update", GroupStateTimeout.NoTimeout)


def count_and_max(column: str) -> tuple[tuple, Callable[[tuple, pd.DataFrame], tuple]]:
    """Initial state and step for (row count, largest non-null ``column``)."""
    def step(state: tuple, chunk: pd.DataFrame) -> tuple:
        n, best = state
        n = int(n) + len(chunk)
        top = chunk[column].max(skipna=True)
        if pd.notna(top):
            best = float(top) if best is None or pd.isna(best) else max(float(best), float(top))
        return (n, best)
    return (0, None), step
