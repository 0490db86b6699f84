"""Row sampling for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SCALE = 1 << 30


def sample_by_key(df: DataFrame, keys: list[str], fraction: float, seed: int = 0) -> DataFrame:
    """Keep rows whose key hash falls below ``fraction``; the same rows every run.

    Unlike ``DataFrame.sample`` the choice depends only on the key values
    and the seed, not on how the input is split into files or tasks.  Rows
    with equal keys are kept or dropped together.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(_SCALE))
    return df.filter(bucket < F.lit(int(fraction * _SCALE)))
