"""Sinks: full-refresh table writes, stored check failures and SQL views.

There is no transactional table format here, so every write goes to a path
that this run owns and replaces it whole (``mode("overwrite")``), which is the
full-refresh behaviour of the warehouse.
"""

from __future__ import annotations

import atexit
import hashlib
import re
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def require_shared(folder: str, master: str) -> str:
    """``folder``, unless it lies on one machine's disk while ``master`` runs tasks on others."""
    if folder.startswith("file:") and not re.match(r"local(\[|$)", master):
        raise ValueError(f"{folder} is local to each machine: set spark.checkpoint.dir to a folder that all executors share")
    return folder


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder for this session.

    ``spark.checkpoint.dir`` names it on a cluster (also when it was set on
    the SparkContext); without it the session's warehouse folder
    (``spark.sql.warehouse.dir``) is used. That is a local folder by default,
    which only a session on a single machine may use.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    try:
        checkpoint = spark.sparkContext.getCheckpointDir()
    except Exception:  # sessions without a local SparkContext (Spark Connect)
        checkpoint = None
    if checkpoint:
        return checkpoint.rstrip("/")
    return require_shared(spark.conf.get("spark.sql.warehouse.dir").rstrip("/"), spark.conf.get("spark.master", "local"))


def run_folder(spark: SparkSession, purpose: str, *parts: str) -> str:
    """A folder under the shared dir for ``purpose``, keyed by the given inputs."""
    digest = hashlib.sha1("|".join(parts).encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/paylake/{purpose}/{digest}"


_SCRATCH: list[tuple[SparkSession, str]] = []


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared dir for intermediate tables of this process.

    The folder is removed by :func:`release_scratch`, which also runs when the
    process exits; DataFrames read from it stay usable until then.
    """
    path = run_folder(spark, purpose, uuid.uuid4().hex)
    if not _SCRATCH:
        atexit.register(release_scratch)
    _SCRATCH.append((spark, path))
    return path


def release_scratch() -> None:
    """Delete the scratch folders made by this process (best effort).

    PySpark has no file-system API, so the deletion goes through Hadoop's
    ``FileSystem`` in the session's JVM, which reaches any storage the
    cluster writes to.
    """
    while _SCRATCH:
        spark, path = _SCRATCH.pop()
        try:
            jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
            jpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jpath, True)
        except Exception:  # the session is already gone, or has no local JVM (Spark Connect)
            continue


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Full-refresh write of ``df`` as Parquet at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_counted(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Full-refresh write that returns the number of rows written, counted by the write job itself."""
    observation = Observation(f"rows_written_{uuid.uuid4().hex}")
    write_table(df.observe(observation, F.count(F.lit(1)).alias("rows")), path, partition_by)
    return int(observation.get["rows"])


def reload(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """The table written from ``df`` at ``path``, read with ``df``'s schema (no footer inference)."""
    return spark.read.schema(df.schema).parquet(path)


def write_and_reload(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and return the written table, which cuts the lineage."""
    write_table(df, path)
    return reload(spark, df, path)


def store_failures(failures: Mapping[str, DataFrame], location: str, parallelism: int = 16) -> dict[str, int]:
    """Write each check's failing rows to ``location/<check name>``, replacing earlier runs.

    Returns the number of failing rows per check, counted while writing. The
    writes are independent Spark jobs; submitting several at once keeps the
    cluster busy while each small job schedules.
    """
    names = list(failures)
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        counts = pool.map(lambda name: write_counted(failures[name], f"{location.rstrip('/')}/{name}"), names)
        return dict(zip(names, counts))


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Expose DataFrames to ``spark.sql`` under their model names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
