"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tripmart.sources.filesystem import FileSystem, escape_glob

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripmart-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder, deleted when the enclosing ``scratch_scope`` ends or Spark exits."""
    path = f"{get_checkpoint_root(spark).rstrip('/')}/tripmart-{purpose}-{uuid.uuid4().hex}"
    folder = FileSystem(spark, path).make_temporary_folder(path)
    if (scope := _scope.get()) is not None:
        scope.enter_context(folder)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit. Jobs must write their output inside the block."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(
    df: DataFrame, folder: str | None = None, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back, so it is computed only once.

    All consumers then see the same rows and benefit from column pruning, and Spark knows the
    actual size when it chooses a join strategy. To keep the table beyond the current scope, pass
    a ``folder`` created by ``new_folder`` before entering that scope.
    """
    path = f"{folder or new_folder(df.sparkSession, 'rows')}/data"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Checkpoint eagerly to truncate lineage; cheaper than ``materialize`` for narrow tables."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_root(df.sparkSession))
    return df.checkpoint()
