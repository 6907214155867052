"""A Parquet-backed table that applies batches of upserts exactly once, based on their batch IDs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyworks.sources.folders import Folder
from tallyworks.sources.tables import read_folders

_FULL_SUFFIX = ".full"
_CHANGES_SUFFIX = ".changes"


class UpsertTable:
    """A merge-on-read table with one subfolder per applied batch, each committed by a single rename.

    ``merge`` reduces any union of stored rows and changes to the table's rows. It must be associative: the
    result cannot depend on how earlier merges grouped the input. Up to ``max_pending`` batches are stored as
    deltas and merged on read, so write cost is proportional to batch size; the next batch compacts them into
    a full snapshot. With the default of 0, every batch writes a snapshot, which suits small tables.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame],
        max_pending: int = 0,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._merge = merge
        self._max_pending = max_pending
        self._written: set[str] = set()

    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        parts = self._live_parts()
        return self._merge(self._load(parts)) if len(parts) > 1 else self._load(parts)

    def superseded(self) -> list[str]:
        """Return the URIs of obsolete subfolders. The table's owner must expire those left by earlier runs."""
        live_parts = self._live_parts()
        return [
            (self._folder / name).uri
            for name in self._folder.names()
            if name not in live_parts
        ]

    def upsert(
        self,
        changes_df: DataFrame,
        batch_id: int | None = None,
        *,
        merged: bool = False,
    ) -> bool:
        """Upsert a batch. Return False without writing if ``batch_id`` was already applied.

        ``batch_id`` defaults to the next ID. Set ``merged`` if the rows within ``changes_df`` are already merged.
        """
        if batch_id is None:
            batch_id = self._next_batch_id()
        elif batch_id < self._next_batch_id():
            return False
        parts = self._live_parts()
        if len(parts) <= self._max_pending:
            self._publish(
                changes_df if merged else self._merge(changes_df),
                batch_id,
                _CHANGES_SUFFIX if parts else _FULL_SUFFIX,
            )
        else:
            self._publish(
                self._merge(changes_df.unionByName(self._load(parts))),
                batch_id,
                _FULL_SUFFIX,
            )
            self._remove_own_parts(before=parts[0])
        return True

    def _next_batch_id(self) -> int:
        parts = self._live_parts()
        return int(parts[-1].partition(".")[0]) + 1 if parts else 0

    def _live_parts(self) -> list[str]:
        names = self._folder.names()
        latest_snapshot = max(
            (name for name in names if name.endswith(_FULL_SUFFIX)), default=""
        )
        return [name for name in names if name >= latest_snapshot]

    def _load(self, parts: list[str]) -> DataFrame:
        return read_folders(
            self._spark, ((self._folder / part).uri for part in parts), self._schema
        )

    def _publish(self, df: DataFrame, batch_id: int, suffix: str) -> None:
        name = f"{batch_id:012d}{suffix}"
        if self._folder.publish(name, df.write.parquet):
            self._written.add(name)

    def _remove_own_parts(self, before: str) -> None:
        """Delete this writer's parts older than the previous snapshot, which is kept for in-flight readers."""
        for name in sorted(name for name in self._written if name < before):
            (self._folder / name).remove()
            self._written.remove(name)
