"""The transformed layer: one CSV folder per entity and run date, deduplicated by id."""

import datetime
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from tallyworks.operators.selection import first_per_key
from tallyworks.playlists.flatten import Entity
from tallyworks.sources.csv_files import WRITE_OPTIONS, read_csv, stream_csv
from tallyworks.sources.folders import Folder


@dataclass(frozen=True)
class DatePartitionedFolders:
    """The date partitions of an entity E, stored at ``base/transformed/E/E_transformed_yyyy-MM-dd``."""

    spark: SparkSession
    base: str
    entity: Entity

    def read(self, dates: set[datetime.date] | None = None) -> DataFrame:
        """Read the partitions for ``dates`` (all by default), adding a ``run_date`` column."""
        selected_dates = (
            self._stored_dates() if dates is None else dates & self._stored_dates()
        )
        paths = [
            f"{self._root}/{self._prefix}{date}" for date in sorted(selected_dates)
        ]
        return read_csv(self.spark, paths, self.entity.schema).withColumn(
            "run_date", _folder_date()
        )

    def stream(self) -> DataFrame:
        """Stream records as files arrive, with the same columns as :meth:`read`."""
        Folder(self.spark, self._root).create()
        records = stream_csv(self.spark, self._root, self.entity.schema)
        return records.withColumn("run_date", _folder_date())

    def extend(self, playlists: DataFrame) -> None:
        """Append one record for each id in ``playlists`` (``run_date``, ``tracks``) not yet in its date partition.

        Writes are append-only, and each complete file is committed with a single rename. An interrupted call can
        therefore be retried without creating duplicates, and readers never see a file change.
        """
        flattened = self.entity.flatten(playlists, "run_date").select(
            "run_date", *self.entity.columns
        )
        records = first_per_key(flattened, ["run_date", self.entity.key])
        if self._stored_dates():
            dates = {
                row.run_date
                for row in playlists.select("run_date").distinct().collect()
            }
            existing_keys = (
                self.read(dates)
                .select("run_date", self.entity.key)
                .toDF("stored_date", "stored_id")
            )
            join_condition = (col("run_date") == col("stored_date")) & col(
                self.entity.key
            ).eqNullSafe(col("stored_id"))
            records = records.join(existing_keys, join_condition, "left_anti")

        root = Folder(self.spark, self._root)
        staging = root.pending_child()
        try:
            writer = records.hint("rebalance", "run_date").write.partitionBy("run_date")
            writer.options(**WRITE_OPTIONS).csv(staging.uri)
            for partition in staging.names():
                (staging / partition).move_files_to(
                    root / partition.replace("run_date=", self._prefix)
                )
        finally:
            staging.remove()

    @property
    def _root(self) -> str:
        return f"{self.base}/transformed/{self.entity.name}"

    @property
    def _prefix(self) -> str:
        return f"{self.entity.name}_transformed_"

    def _stored_dates(self) -> set[datetime.date]:
        names = (
            name
            for name in Folder(self.spark, self._root).names()
            if name.startswith(self._prefix)
        )
        return {
            datetime.date.fromisoformat(name.removeprefix(self._prefix))
            for name in names
        }


def _folder_date() -> Column:
    folder = substring_index(substring_index("_metadata.file_path", "/", -2), "/", 1)
    return substring_index(folder, "_", -1).cast("date")
