"""A copy-on-write table that rewrites only the partitions affected by a change."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession

from tallyworks.session import default_settings, file_listing_settings
from tallyworks.sources.folders import Folder

# A partition with at least this many files is compacted on its next update.
_FILES_BEFORE_PACKING = 8


class VersionedPartitionTable:
    """A table stored as numbered versions, each holding the partitions it replaces and committed by an atomic rename.

    Reads use the latest version of each partition. ``partition_expr`` maps a row to a partition ID in a bounded range
    and must never change for a given path. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_expr: Column,
        file_format: str,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._part = partition_expr
        self._format = file_format
        self._written: set[str] = set()

    def versions(self) -> int:
        """Return the number of committed writes."""
        names = self._folder.names()
        return int(names[-1]) + 1 if names else 0

    def parts_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition IDs of the rows in ``df``."""
        return {
            partition for (partition,) in df.select(self._part).distinct().collect()
        }

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions, or all partitions by default."""
        latest_paths = [
            folders[-1].uri
            for partition, folders in self._copies().items()
            if partitions is None or partition in partitions
        ]
        with default_settings(self._spark, file_listing_settings(self._spark)):
            return (
                self._spark.read.format(self._format)
                .schema(self._schema)
                .load(latest_paths)
            )

    def replace_parts(self, df: DataFrame) -> None:
        """Overwrite every partition that has rows in ``df``.

        Older versions created by this writer are then deleted, except the one just replaced, which may still be in use.
        """
        self._publish(self._gathered(df))

    def amend_parts(
        self,
        partitions: set[int],
        filter_existing: Callable[[DataFrame], DataFrame],
        new_rows: DataFrame,
    ) -> None:
        """Rewrite ``partitions`` with ``new_rows`` and the rows kept by ``filter_existing``; see :meth:`replace_parts`.

        Existing rows are already partitioned, so they are copied file by file without a shuffle or sort. New rows
        are written to separate files until a partition reaches the compaction threshold.
        """
        file_counts = {
            partition: len(folders[-1].names())
            for partition, folders in self._copies().items()
            if partition in partitions
        }
        partitions_to_compact = {
            partition
            for partition, count in file_counts.items()
            if count >= _FILES_BEFORE_PACKING
        }
        rows_to_shuffle = (
            new_rows.union(filter_existing(self.read(partitions_to_compact)))
            if partitions_to_compact
            else new_rows
        )
        rows_to_copy = filter_existing(
            self.read(partitions - partitions_to_compact)
        ).withColumn("part", self._part)
        # Each task reads a single file, and the writer falls back to sorting only if it sees a second partition.
        file_per_task_settings = {
            "spark.sql.files.openCostInBytes": self._spark.conf.get(
                "spark.sql.files.maxPartitionBytes"
            ),
            "spark.sql.maxConcurrentOutputFileWriters": "2",
        }
        with default_settings(self._spark, file_per_task_settings):
            self._publish(self._gathered(rows_to_shuffle).union(rows_to_copy))

    def superseded(self) -> list[str]:
        """Return the paths of superseded partition versions. The table owner must expire those from earlier runs."""
        return sorted(
            folder.uri for folders in self._copies().values() for folder in folders[:-1]
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        return df.withColumn("part", self._part).hint("rebalance", "part")

    def _publish(self, df: DataFrame) -> None:
        version = f"{self.versions():012d}"
        self._folder.publish(
            version, df.write.partitionBy("part").format(self._format).save
        )
        self._written.update(
            (self._folder / version / name).uri
            for name in (self._folder / version).names()
        )
        for folders in self._copies().values():
            for folder in folders[:-2]:
                if folder.uri in self._written:
                    folder.remove()

    def _copies(self) -> dict[int, list[Folder]]:
        """Return the folder for each version of each partition, oldest first."""
        folders_by_partition: dict[int, list[Folder]] = {}
        for version in self._folder.names():
            for name in (self._folder / version).names():
                folders_by_partition.setdefault(
                    int(name.removeprefix("part=")), []
                ).append(self._folder / version / name)
        return folders_by_partition
