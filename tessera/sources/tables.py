"""Written tables in the shared work folder, used to cut lineage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tessera.session import file_system, path_exists, work_dir


def materialize(spark: SparkSession, df: DataFrame, path: str | None = None,
                name: str = "table") -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame reading it back.

    ``path`` defaults to a new folder below the shared work root.  Reading
    the written table cuts the lineage: a lost executor re-reads the files
    instead of recomputing the whole plan.
    """
    path = path or work_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def publish(spark: SparkSession, df: DataFrame, path: str, name: str, partition_by: list[str] | None = None,
            fmt: str = "parquet") -> bool:
    """Write ``df`` to a hidden folder, then make it appear as ``path/name`` in one step.

    Returns False, and writes nothing, when ``path/name`` exists.
    """
    target = f"{path}/{name}"
    if path_exists(target):
        return False
    attempt = f"{path}/_attempts/{name}-{uuid.uuid4().hex[:12]}"
    df.write.partitionBy(*(partition_by or [])).format(fmt).save(attempt)
    system, source = file_system(spark, attempt)
    if not system.rename(source, file_system(spark, target)[1]):
        raise RuntimeError(f"{attempt} could not be renamed to {target}")
    return True


def newest_version(spark: SparkSession, path: str) -> int:
    """The largest n for which ``path/version=<n>`` exists, -1 if there is none."""
    if not path_exists(path):
        return -1
    system, folder = file_system(spark, path)
    names = [status.getPath().getName() for status in system.listStatus(folder)]
    return max([int(name[8:]) for name in names if name.startswith("version=")], default=-1)


def publish_version(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None,
                    fmt: str = "parquet") -> int:
    """Write ``df`` as the next version below ``path``; returns its number."""
    version = newest_version(spark, path) + 1
    while not publish(spark, df, path, f"version={version}", partition_by, fmt):
        version += 1  # another job was faster
    return version


def report_counters(spark: SparkSession, out: str, job: str, counters: dict[str, int]) -> None:
    """Print a job's counters and store them as ``counter_name, value`` rows in ``out``.

    ``out`` is a new folder next to the job's output (for example
    ``<output>-counters``), so the counts stay with the run that made them.
    """
    print(f"{job}: " + " ".join(f"{k}={v}" for k, v in counters.items()))
    rows = [(job, k, int(v)) for k, v in counters.items()]
    spark.createDataFrame(rows, "job string, counter_name string, value bigint") \
        .coalesce(1).write.mode("errorifexists").parquet(out)
