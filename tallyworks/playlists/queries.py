"""Playlist jobs and reports, run over the staged tables in the folder ``sf_dir``."""

import datetime
import logging
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    create_map,
    exists,
    explode,
    format_string,
    lit,
    octet_length,
    sha2,
    split,
    substr,
    when,
)

from tallyworks.functions.temporal import epoch_seconds
from tallyworks.functions.text import last_path_segment
from tallyworks.plans.workspace import new_scratch_path
from tallyworks.playlists import (
    artists,
    catalog,
    discovery,
    etl,
    flatten,
    history,
    warehouse,
)
from tallyworks.playlists.current_songs import CurrentSongsTable
from tallyworks.playlists.dated_folders import DatePartitionedFolders
from tallyworks.playlists.documents import SUFFIX, audit_files, parse_playlists
from tallyworks.playlists.flatten import Entity
from tallyworks.sources import objects
from tallyworks.sources.tables import read_table, store_table
from tallyworks.streaming.replay import split_by_range

logger = logging.getLogger(__name__)


def _read_fetches(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "playlist_snapshots")


def _files(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "playlist_files")


def _last_landing_date(files: DataFrame) -> datetime.date | None:
    return files.agg(F.max("landed_at").cast("date")).first()[0]


def _restore_landing_folder(files: DataFrame, base: str) -> DataFrame:
    """Restore files to the landing folder and return them keyed by relative path, with the original ``stored_key``.

    A key is replaced by its SHA-256 digest only if it is not a valid path in that folder: it is outside the folder,
    contains a NUL, or has a segment that is empty, ``.``, ``..`` or longer than 255 bytes.
    """
    key = col("stored_key")
    path = substr(key, lit(len(etl.LANDING) + 2))
    has_invalid_segment = exists(
        split(path, "/"),
        lambda part: part.isin("", ".", "..") | (octet_length(part) > 255),
    )
    digest = concat(sha2(key, 256), when(key.endswith(SUFFIX), SUFFIX).otherwise(""))
    safe_path = when(
        key.startswith(f"{etl.LANDING}/") & ~has_invalid_segment & ~key.contains("\0"),
        path,
    ).otherwise(digest)
    sanitized_files = files.withColumnRenamed("object_key", "stored_key").withColumn(
        "object_key", safe_path
    )
    objects.restore_files(sanitized_files, f"{base}/{etl.LANDING}")
    return sanitized_files


def _run_streaming_transform(spark: SparkSession, sf_dir: str) -> str:
    base = new_scratch_path(spark, "playlists")
    etl.run_on_arrival(
        spark, base, arrivals=_restore_landing_folder(_files(spark, sf_dir), base)
    )
    return base


def _export_entity(spark: SparkSession, sf_dir: str, entity: Entity) -> DataFrame:
    files = _files(spark, sf_dir)
    folders = DatePartitionedFolders(
        spark, new_scratch_path(spark, "playlists"), entity
    )
    folders.extend(
        parse_playlists(files).withColumn(
            "run_date", lit(_last_landing_date(files)).cast("date")
        )
    )
    return folders.read().drop("run_date")


def _union_entity_ids(read_entity: Callable[[Entity], DataFrame]) -> DataFrame:
    ids = (
        read_entity(entity).select(
            "run_date", lit(entity.name).alias("entity"), col(entity.key).alias("id")
        )
        for entity in flatten.ENTITIES
    )
    return reduce(DataFrame.union, ids)


def playlist_etl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the daily job once and return the location of every output record and input file."""
    base = new_scratch_path(spark, "playlists")
    files = _restore_landing_folder(_files(spark, sf_dir), base)
    etl.run_daily(spark, base, _last_landing_date(files))

    records = _union_entity_ids(
        lambda entity: DatePartitionedFolders(spark, base, entity).read()
    )
    folder = format_string(
        "transformed/%1$s/%1$s_transformed_%2$s",
        "entity",
        col("run_date").cast("string"),
    )
    key = col("object_key")
    paths_by_location = create_map(
        lit(etl.LANDING), key, lit(etl.ARCHIVE), last_path_segment(key)
    )
    candidates = files.select(
        "stored_key", explode(paths_by_location).alias("location", "name")
    )
    candidates = candidates.withColumn("object_key", concat_ws("/", "location", "name"))
    existing_files = candidates.join(
        objects.find_existing_files(candidates, base), "object_key", "left_semi"
    )
    return records.select(folder.alias("location"), "id").union(
        existing_files.select("location", "stored_key")
    )


def playlist_albums_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the deduplicated albums from the landed files to date-partitioned CSV."""
    return _export_entity(spark, sf_dir, flatten.ALBUM)


def playlist_songs_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the landed files' songs to date-partitioned CSV, each with its album and that album's first artist."""
    return _export_entity(spark, sf_dir, flatten.SONGS)


def playlist_artists_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the deduplicated track artists from the landed files to date-partitioned CSV."""
    return _export_entity(spark, sf_dir, flatten.ARTIST)


def playlist_etl_on_arrival(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the streaming transform and return the ids in each landing date's partitions."""
    base = _run_streaming_transform(spark, sf_dir)
    return _union_entity_ids(
        lambda entity: DatePartitionedFolders(spark, base, entity).read()
    )


def playlist_warehouse_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the warehouse and return the row count and first and last run date of each album, song and artist."""
    warehouse_path = new_scratch_path(spark, "playlist-warehouse")
    warehouse.load_warehouse(
        spark, _run_streaming_transform(spark, sf_dir), warehouse_path
    )
    loaded_ids = _union_entity_ids(
        lambda entity: warehouse.read_warehouse(spark, warehouse_path, entity)
    )
    return loaded_ids.groupBy("entity", "id").agg(
        count("*").alias("loaded_rows"),
        F.min("run_date").alias("first_run_date"),
        F.max("run_date").alias("last_run_date"),
    )


def playlist_song_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each song's current row joined with its album and artist from the named warehouse tables."""
    base = new_scratch_path(spark, "playlists")
    arrivals = _restore_landing_folder(_files(spark, sf_dir), base)
    return warehouse.refresh_song_mart(
        spark, base, f"music_{uuid.uuid4().hex}", arrivals
    )


def playlist_songs_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert all landed files into the current-songs table in three batches and return the table."""
    table = CurrentSongsTable(spark, new_scratch_path(spark, "current-songs"))
    for files in split_by_range(
        _files(spark, sf_dir), epoch_seconds(col("landed_at")), 3
    ):
        table.merge(files)
    return table.read()


def playlist_file_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each landed file's status, playlist id and number of entries without a song."""
    return audit_files(_files(spark, sf_dir))


def song_entries_typed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one typed song row per entry of each fetch."""
    fetches = _read_fetches(spark, sf_dir)
    logger.info(
        "%d added_at values are unreadable", catalog.count_invalid_added_at(fetches)
    )
    return catalog.typed_songs(fetches)


def entry_albums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one album row per entry of each fetch."""
    return flatten.albums(_read_fetches(spark, sf_dir), "fetch_id")


def entry_songs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one song row per entry of each fetch, with the export's column names and no type conversion."""
    return flatten.songs(_read_fetches(spark, sf_dir), "fetch_id")


def entry_artist_credits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the bridge table linking entries, with their songs and albums, to their track artists."""
    field_paths = {
        "song_id": "track.id",
        "album_id": "track.album.id",
        "album_name": "track.album.name",
    }
    return flatten.artist_credits(
        _read_fetches(spark, sf_dir), "fetch_id", **field_paths
    )


def albums_first_seen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the album table from each album's first occurrence."""
    return catalog.first_seen_albums(_read_fetches(spark, sf_dir))


def songs_first_seen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the song table from each song's first occurrence."""
    return catalog.first_seen_songs(_read_fetches(spark, sf_dir))


def artists_first_seen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the artist table from each track artist's first credit."""
    return catalog.first_seen_artists(_read_fetches(spark, sf_dir))


def catalog_integrity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find album artists missing from the artist table and ids with conflicting names."""
    return catalog.find_integrity_problems(_read_fetches(spark, sf_dir))


def playlist_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the songs added to or removed from each playlist between consecutive fetches."""
    return history.changes(_read_fetches(spark, sf_dir))


def song_popularity_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store and return each song's popularity history, with one row per period of unchanged popularity."""
    return store_table(
        history.popularity_periods(_read_fetches(spark, sf_dir)),
        new_scratch_path(spark, "popularity-history"),
    )


def approx_heavy_songs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the songs that account for at least 0.2% of all entries."""
    return history.heavy_hitter_songs(_read_fetches(spark, sf_dir))


def artist_dashboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each artist's current playlist reach, catalogue size and popularity."""
    return artists.build_dashboard(_read_fetches(spark, sf_dir))


def artist_collaboration_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the connected components of artists linked by shared tracks."""
    return artists.find_collaboration_groups(_read_fetches(spark, sf_dir))


def artist_influence_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each artist's PageRank in the graph of shared tracks."""
    return artists.rank_by_influence(_read_fetches(spark, sf_dir))


def artist_scenes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect communities (scenes) of artists who co-occur in playlists, as a proxy for genres."""
    members, modularity = artists.detect_scenes(_read_fetches(spark, sf_dir))
    logger.info("The scenes have a modularity of %.3f", modularity)
    return members


def similar_playlists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all playlist pairs whose song sets have a Jaccard similarity of at least 0.6."""
    return discovery.find_similar_playlists(_read_fetches(spark, sf_dir))


def playlist_song_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend ten songs per playlist, holding out the last song of playlists with at least five."""
    recommendations, metric = discovery.recommend_with_holdout(
        _read_fetches(spark, sf_dir)
    )
    logger.info("Recommendations: %s", metric)
    return recommendations
