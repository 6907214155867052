"""Playlist warehouse: album, song and artist tables loaded from date-partitioned folders, plus the song mart."""

from collections import Counter
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tallyworks.functions.nulls import all_not_null
from tallyworks.functions.temporal import partial_date
from tallyworks.operators.skew import salted_join
from tallyworks.plans.concurrency import run_concurrently
from tallyworks.plans.workspace import materialized
from tallyworks.playlists.dated_folders import DatePartitionedFolders
from tallyworks.playlists.documents import LINK_FIELD
from tallyworks.playlists.etl import run_on_arrival
from tallyworks.playlists.flatten import ENTITIES, Entity
from tallyworks.sources.folders import Folder
from tallyworks.sources.named_tables import register_external_table, table_name
from tallyworks.streaming.runner import build_counting_writer, run_stream

SONG_MART = "song_mart"


def load_warehouse(
    spark: SparkSession, base_dir: str, warehouse_dir: str, database: str | None = None
) -> Counter[str]:
    """Append new transformed files to ``warehouse_dir/<entity>`` and return the number of rows added per table.

    If ``database`` is given, register the tables in it as ``album``, ``songs`` and ``artist``.
    """

    def load_entity(entity: Entity) -> int:
        records = DatePartitionedFolders(spark, base_dir, entity).stream()
        path = f"{warehouse_dir}/{entity.name}"
        writer = build_counting_writer(records).format("parquet").option("path", path)
        rows_added = run_stream(
            spark, writer, f"{warehouse_dir}/progress/{entity.name}"
        )
        if database:
            register_external_table(
                spark, table_name(spark, database, entity.name), path, records.schema
            )
        return rows_added

    row_counts = run_concurrently(
        spark, *(partial(load_entity, entity) for entity in ENTITIES)
    )
    return Counter({entity.name: count for entity, count in zip(ENTITIES, row_counts)})


def read_warehouse(
    spark: SparkSession, warehouse_dir: str, entity: Entity
) -> DataFrame:
    """Read an entity's warehouse table, with all entity columns plus ``run_date``."""
    return spark.read.schema(f"{entity.schema}, run_date date").parquet(
        f"{warehouse_dir}/{entity.name}"
    )


def refresh_song_mart(
    spark: SparkSession,
    base_dir: str,
    database: str,
    arrivals: DataFrame | None = None,
    link_member: str = LINK_FIELD,
) -> DataFrame:
    """Load newly landed files into the warehouse at ``base_dir/warehouse`` and return the ``song_mart`` table.

    The mart holds the latest record for each song, enriched with the latest names of its album and that album's first
    artist (null if unmatched). A new version is written alongside the previous one only if the warehouse has new rows.
    """
    warehouse_dir = f"{base_dir}/warehouse"
    run_on_arrival(spark, base_dir, arrivals, link_member=link_member)
    load_warehouse(spark, base_dir, warehouse_dir, database)
    tables = [
        spark.table(table_name(spark, database, entity.name)) for entity in ENTITIES
    ]
    albums, songs, artists = (
        _latest_rows(table, entity.key) for table, entity in zip(tables, ENTITIES)
    )

    def write_mart(path: str) -> None:
        with materialized(songs) as materialized_songs:
            _join_song_mart(materialized_songs, albums, artists).write.parquet(path)

    # The warehouse is append-only, so its total row count identifies a version.
    mart_dir = Folder(spark, f"{warehouse_dir}/{SONG_MART}")
    version = f"rows-{sum(table.count() for table in tables):015d}"
    mart_dir.publish(version, write_mart)
    schema = _join_song_mart(songs, albums, artists).schema
    return register_external_table(
        spark, table_name(spark, database, SONG_MART), (mart_dir / version).uri, schema
    )


def _latest_rows(df: DataFrame, key: str) -> DataFrame:
    """Return the latest row per key by ``run_date``, with ``days_loaded``. Assumes one row per key and date."""
    latest = F.max(struct("run_date", *df.drop(key, "run_date").columns)).alias(
        "latest"
    )
    grouped = (
        df.filter(all_not_null(key))
        .groupBy(key)
        .agg(latest, F.count("*").alias("days_loaded"))
    )
    return grouped.select(key, "days_loaded", "latest.*")


def _join_song_mart(
    songs: DataFrame, albums: DataFrame, artists: DataFrame
) -> DataFrame:
    album_dim = albums.select(
        "album_id",
        "album_name",
        partial_date(col("album_release_date")).alias("release_date"),
    )
    with_albums = salted_join(songs, album_dim, "album_id", "left")
    artist_dim = artists.select("artist_id", "artist_name")
    enriched = salted_join(
        with_albums, artist_dim, "artist_id", "left", hot_keys_from=songs
    )
    song_cols = (
        "song_id",
        "run_date",
        "days_loaded",
        "song_name",
        "song_duration",
        "song_url",
        "song_popularity",
    )
    return enriched.select(
        *song_cols, "album_id", "album_name", "release_date", "artist_id", "artist_name"
    )
