"""Scratch directories and intermediate tables on shared storage that survives executor loss."""

import atexit
import functools
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyworks.session import default_settings, is_local_mode
from tallyworks.sources.folders import Folder
from tallyworks.sources.tables import store_table

# Without this, Spark keeps a query's shuffle files until its plan is garbage-collected.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path below the shared folder that ``spark.checkpoint.dir`` names."""
    return Folder(spark, f"{_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}").uri


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows`` by writing them to a table that is kept until the application exits.

    The table survives executor loss and gives the planner accurate sizes for choosing join strategies.
    """
    folder = Folder(
        rows.sparkSession, new_scratch_path(rows.sparkSession, "intermediate")
    )
    materialized_df = store_table(rows, folder.uri)
    folder.remove_on_exit()
    return materialized_df


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the table when the context exits, e.g. at the end of a micro-batch."""
    folder = Folder(
        rows.sparkSession, new_scratch_path(rows.sparkSession, "intermediate")
    )
    try:
        yield store_table(rows, folder.uri)
    finally:
        folder.remove()


class Workspace:
    """Context manager that tracks a multi-step computation's intermediate tables and deletes them on exit.

    A step's shuffle files are deleted once its table is written, so only data that later steps read stays on disk.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._tables: list[tuple[DataFrame, Folder]] = []

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.release(*(table for table, _ in self._tables))

    def store(self, rows: DataFrame) -> DataFrame:
        """Truncate the lineage of ``rows`` by writing them to shared storage."""
        folder = Folder(self._spark, new_scratch_path(self._spark, "intermediate"))
        with default_settings(self._spark, _SHUFFLE_CLEANUP_CONF):
            table = store_table(rows, folder.uri)
        self._tables.append((table, folder))
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`store` that later steps no longer need."""
        for table, folder in self._tables:
            if any(table is released for released in tables):
                folder.remove()
        self._tables = [
            entry
            for entry in self._tables
            if all(entry[0] is not released for released in tables)
        ]

    def result(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a table that outlives the workspace and is kept until the application exits."""
        with default_settings(self._spark, _SHUFFLE_CLEANUP_CONF):
            return materialize(rows)


def _shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _local_root()


@functools.cache
def _local_root() -> str:
    root = tempfile.mkdtemp(prefix="tallyworks-")
    atexit.register(shutil.rmtree, root, ignore_errors=True)
    return f"file:{root}"
