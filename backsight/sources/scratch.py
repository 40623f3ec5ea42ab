"""Staging of intermediate results on shared storage, so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from backsight.sources.files import resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_staged_paths: ContextVar[list[str]] = ContextVar("staged_paths")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="backsight-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subdirectory of the checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/backsight-{app_id}/{prefix}-{uuid4().hex}"


def stage(
    df: DataFrame,
    prefix: str,
    session: SparkSession | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Materialize `df` as Parquet on shared storage and read it back in `session` (by default, its own).

    This avoids recomputation across consumers and truncates lineage. It also enables column
    pruning and gives the planner accurate size statistics. Filters on `partition_by`, which must
    be a low-cardinality column, benefit from partition pruning.
    """
    spark = session or df.sparkSession
    path = new_folder(spark, prefix)
    df.write.parquet(path, partitionBy=partition_by)
    _staged_paths.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def discarding_staged(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories that `stage` created inside the `with` block.

    Write out results inside the block, because DataFrames backed by staged data are invalid after it.
    """
    paths: list[str] = []
    token = _staged_paths.set(paths)
    try:
        yield
    finally:
        _staged_paths.reset(token)
        for path in paths:
            file_system, hadoop_path = resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)
