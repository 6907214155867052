"""Flatten the nested ``tracks`` of playlists into album, song and artist rows.

Every element of ``tracks.items`` is an entry, including null elements. A null struct yields null fields.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_zip,
    col,
    get,
    lit,
    posexplode,
)


def entries(playlists: DataFrame, *carried: str, **paths: str) -> DataFrame:
    """Return one row per entry with the ``carried`` columns, a 1-based ``entry_no`` and the fields in ``paths``.

    The fields are selected before the array is exploded so that a columnar scan can prune the other nested columns.
    """
    projected = playlists.select(
        *carried,
        *(col(f"tracks.items.{path}").alias(name) for name, path in paths.items()),
    )
    exploded = projected.select(
        *carried, posexplode(arrays_zip(*paths)).alias("position", "entry")
    )
    return exploded.select(*carried, (col("position") + 1).alias("entry_no"), "entry.*")


def albums(playlists: DataFrame, *carried: str) -> DataFrame:
    """Return one album row per entry."""
    return entries(
        playlists,
        *carried,
        album_id="track.album.id",
        album_name="track.album.name",
        album_release_date="track.album.release_date",
        album_total_tracks="track.album.total_tracks",
        album_url="track.album.external_urls.web",
    )


def songs(playlists: DataFrame, *carried: str) -> DataFrame:
    """Return one song row per entry. ``artist_id`` is the first artist of the album, not of the track."""
    rows = entries(
        playlists,
        *carried,
        song_id="track.id",
        song_name="track.name",
        song_duration="track.duration_ms",
        song_url="track.external_urls.web",
        song_popularity="track.popularity",
        song_added="added_at",
        album_id="track.album.id",
        album_artists="track.album.artists",
    )
    return rows.withColumn("artist_id", get("album_artists", 0)["id"]).drop(
        "album_artists"
    )


def artist_credits(playlists: DataFrame, *carried: str, **paths: str) -> DataFrame:
    """Return one row per track artist of each entry, numbered by ``credit_no``. See :func:`entries` for ``paths``."""
    entry_columns = [*carried, "entry_no"]
    exploded = entries(playlists, *carried, **paths, artists="track.artists").select(
        *entry_columns, *paths, posexplode("artists").alias("position", "artist")
    )
    return exploded.select(
        *entry_columns,
        (col("position") + 1).alias("credit_no"),
        *paths,
        col("artist.id").alias("artist_id"),
        col("artist.name").alias("artist_name"),
        col("artist.href").alias("external_url"),
    )


def distinct_ids(ids: str) -> Column:
    """Return the distinct non-null values of the array column ``ids``, in order of first occurrence."""
    return array_except(ids, array(lit(None).cast("string")))


def song_ids() -> Column:
    """Return a playlist's distinct song ids, or null if ``tracks.items`` is null."""
    return distinct_ids("tracks.items.track.id")


@dataclass(frozen=True)
class Entity:
    """One of the three outputs of the playlist job. The first column of its schema is the key."""

    name: str
    flatten: Callable[..., DataFrame]
    schema: str

    @property
    def columns(self) -> list[str]:
        return [column.split()[0] for column in self.schema.split(",")]

    @property
    def key(self) -> str:
        return self.columns[0]


ALBUM = Entity(
    "album",
    albums,
    "album_id string, album_name string, album_release_date string, album_total_tracks bigint, album_url string",
)
SONGS = Entity(
    "songs",
    songs,
    "song_id string, song_name string, song_duration bigint, song_url string, song_popularity bigint, "
    "song_added string, album_id string, artist_id string",
)
ARTIST = Entity(
    "artist",
    artist_credits,
    "artist_id string, artist_name string, external_url string",
)
ENTITIES = [ALBUM, SONGS, ARTIST]
