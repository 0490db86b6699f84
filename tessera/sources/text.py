"""Plain text sources and sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import publish_version


def text_scan(spark: SparkSession, path: str, with_file_name: bool = False,
              recursive: bool = True) -> DataFrame:
    """One row per line (``value``) of every file below ``path``; only a newline ends a line.

    With ``with_file_name`` a ``file_name`` column holds the base name of the
    file each line came from (taken from the hidden ``_metadata`` column).
    """
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower()).option("lineSep", "\n")
    df = reader.text(path)
    if with_file_name:
        df = df.select(F.col("_metadata.file_name").alias("file_name"), "value")
    return df


def delimited_line(columns: list[str], sep: str = "\t", null_as: str = "") -> F.Column:
    """Join ``columns`` with ``sep``; nulls become ``null_as`` so fields never shift."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit(null_as)) for c in columns])


def text_sink(df: DataFrame, path: str, columns: list[str] | None = None, sep: str = "\t",
              mode: str = "errorifexists", null_as: str = "", compression: str | None = None) -> None:
    """Write ``columns`` of ``df`` as ``sep``-separated text lines.

    ``mode`` is Spark's save mode: by default the folder must not exist yet;
    ``overwrite`` replaces it and ``append`` adds files.  ``compression`` is
    any Hadoop codec name or class.
    """
    columns = columns or df.columns
    writer = df.select(delimited_line(columns, sep, null_as).alias("value")).write.mode(mode).option("lineSep", "\n")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def replace_text(df: DataFrame, path: str, columns: list[str] | None = None, sep: str = "\t") -> str:
    """Make ``columns`` of ``df`` the text of the output folder ``path``; returns the folder of the new lines.

    Each run's lines appear in one step as ``path/version=<n>``, and the newest
    version is the output.  Nothing is deleted, so readers of an earlier one
    aren't disturbed; let a lifecycle rule of the storage expire those.
    """
    lines = df.select(delimited_line(columns or df.columns, sep).alias("value"))
    return f"{path}/version={publish_version(df.sparkSession, lines, path, fmt='text')}"


def read_delimited(spark: SparkSession, path: str, names: list[str], types: list[str],
                   sep: str = "\t") -> DataFrame:
    """Read lines written by :func:`text_sink` back into typed columns.

    An empty field reads as null in a typed column and as the empty string
    in a string column.
    """
    parts = F.split(F.col("value"), sep, -1)
    return spark.read.option("lineSep", "\n").text(path).select(
        *[(parts.getItem(i) if t == "string" else parts.getItem(i).try_cast(t)).alias(n)
          for i, (n, t) in enumerate(zip(names, types))])


def tagged_scan(spark: SparkSession, folder: str, rules: list[tuple[str, str]], default: str,
                sep: str = "|", fields: int = 3) -> DataFrame:
    """Read a mixed folder and tag each line by the name of the file it came from.

    ``rules`` are ``(substring, tag)`` pairs tried in order against the file's
    base name; files matching none get ``default``.  Each line is split on
    ``sep`` (keeping empty fields) into ``f1 .. f<fields>``.
    """
    lines = text_scan(spark, folder, with_file_name=True)
    tag = F.lit(default)
    for needle, name in reversed(rules):
        tag = F.when(F.col("file_name").contains(needle), F.lit(name)).otherwise(tag)
    parts = F.split(F.col("value"), "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep, -1)
    return lines.select(tag.alias("tag"), *[parts.getItem(i).alias(f"f{i + 1}") for i in range(fields)])


def timestamped_path(base: str, when=None) -> str:
    """``base/<yyyyMMdd-HHmmss-ffffff>``: a new output folder per run (UTC)."""
    import datetime as dt

    stamp = (when or dt.datetime.now(dt.timezone.utc)).strftime("%Y%m%d-%H%M%S-%f")
    return f"{base.rstrip('/')}/{stamp}"
