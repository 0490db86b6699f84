"""Session helpers: a configured SparkSession and shared work folders.

Jobs that write intermediate or final files put them below the folder named
by ``spark.checkpoint.dir``, which on a cluster is a shared file system that
every executor can reach.  A machine-local folder is used only when the
session runs in local mode and no checkpoint folder was configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = "local[*]", app_name: str = "tessera",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    ``master`` None leaves the master to ``spark-submit``.  The shuffle
    partition count is set only when given; on a cluster size it so a
    shuffle partition holds 100-200 MB.  Extra settings are passed as
    keyword arguments with dots written as double underscores.
    """
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    builder = (
        builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")  # an overflow is an error, not a wrapped value
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output and streaming checkpoints.

    Read from ``spark.checkpoint.dir``.  When that is unset and the session is
    local, a fresh temporary folder is created and registered as the
    checkpoint folder; on a cluster an unset value is an error, because a
    folder on the driver's disk is not visible to executors.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder when running on a cluster")
    root = tempfile.mkdtemp(prefix="tessera-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(_CHECKPOINT_KEY, root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the shared root for one job run."""
    return f"{shared_root(spark)}/tessera-work/{name}-{uuid.uuid4().hex[:12]}"


def table(spark: SparkSession, folder: str, name: str):
    """Read the Parquet table ``name`` stored as ``folder/name.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system for ``path`` and the path in it, so every scheme that Spark reads works."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as a URI with its scheme; one without a scheme is on the default file system."""
    system, hadoop_path = file_system(spark, path)
    uri = system.makeQualified(hadoop_path).toString()
    return uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and "://" not in uri else uri


def path_exists(path: str) -> bool:
    """Whether ``path`` exists, without a Spark job; one without a scheme is on the default file system."""
    system, hadoop_path = file_system(SparkSession.getActiveSession(), path)
    return system.exists(hadoop_path)


def is_folder(path: str) -> bool:
    """Whether ``path`` is a folder, such as a table stored as many files."""
    system, hadoop_path = file_system(SparkSession.getActiveSession(), path)
    return system.exists(hadoop_path) and system.getFileStatus(hadoop_path).isDirectory()
