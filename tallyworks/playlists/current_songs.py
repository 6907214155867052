"""An upsert table that keeps the latest record for each song."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tallyworks.plans.workspace import Workspace
from tallyworks.playlists.documents import SUFFIX, parse_playlists
from tallyworks.playlists.flatten import songs
from tallyworks.sources import objects
from tallyworks.sources.upsert_table import UpsertTable
from tallyworks.streaming.runner import poll

_VALUE_COLUMNS = ["song_name", "song_duration", "song_popularity", "album_id"]
_SCHEMA = """
    song_id string, first_seen timestamp_ntz, last_seen timestamp_ntz, object_key string, precedence int,
    song_name string, song_duration bigint, song_popularity bigint, album_id string"""


class CurrentSongsTable:
    """A song table stored in ``folder`` and loaded from landed files (``object_key``, ``landed_at``, ``body``).

    A song's values come from the latest file, with ties broken by greatest object key, then earliest position in the
    file. Each row stores these ordering columns, so upserts are idempotent and batches may arrive out of order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._table = UpsertTable(
            spark, f"{folder}/songs", _SCHEMA, _latest_song_records, max_pending=8
        )

    def merge(self, files: DataFrame) -> None:
        """Upsert the songs from one batch of files."""
        self._table.upsert(_extract_song_records(files))

    def follow(self, source_dir: str, poll_interval: str | None = None) -> None:
        """Ingest the files under ``source_dir`` that no earlier run has processed, once or at an interval."""
        processed_files = UpsertTable(
            self._spark,
            f"{self._folder}/applied",
            objects.LISTING_SCHEMA,
            lambda df: df,
            max_pending=8,
        )

        def process_new_files() -> None:
            with Workspace(self._spark) as workspace:
                all_files = objects.list_files(
                    self._spark, workspace, source_dir, SUFFIX
                )
                new_files = workspace.store(
                    all_files.join(
                        processed_files.read(), objects.IDENTITY_COLUMNS, "left_anti"
                    )
                )
                if not new_files.isEmpty():
                    self.merge(objects.read_files(new_files, source_dir))
                    processed_files.upsert(new_files)

        poll(self._spark, process_new_files, f"{self._folder}/watch", poll_interval)

    def read(self) -> DataFrame:
        """Return one row per song, with the earliest and latest landing times of the files that contained it."""
        return self._table.read().select(
            "song_id", *_VALUE_COLUMNS, "first_seen", "last_seen"
        )


def _extract_song_records(files: DataFrame) -> DataFrame:
    songs_df = songs(parse_playlists(files), "landed_at", "object_key").filter(
        col("song_id").isNotNull()
    )
    return songs_df.select(
        "song_id",
        col("landed_at").alias("first_seen"),
        col("landed_at").alias("last_seen"),
        "object_key",
        (-col("entry_no")).alias("precedence"),
        *_VALUE_COLUMNS,
    )


def _latest_song_records(sightings: DataFrame) -> DataFrame:
    latest_record = F.max(
        struct("last_seen", "object_key", "precedence", *_VALUE_COLUMNS)
    )
    merged_df = sightings.groupBy("song_id").agg(
        F.min("first_seen").alias("first_seen"), latest_record.alias("winner")
    )
    return merged_df.select("song_id", "first_seen", "winner.*")
