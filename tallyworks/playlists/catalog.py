"""Build typed album, song and artist tables from parsed fetches with the ``playlist_snapshots`` schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, get, lit

from tallyworks.functions.nulls import all_not_null
from tallyworks.functions.temporal import partial_date, utc_timestamp
from tallyworks.operators.selection import first_per_key
from tallyworks.playlists import flatten

_ENTRY_ORDER = ["fetch_id", "entry_no"]


def typed_songs(fetches: DataFrame) -> DataFrame:
    """Return one song per entry, including duplicates, with ``song_added`` as a timestamp or null if unparseable."""
    column_mapping = {
        "song_duration": "duration_ms",
        "song_url": "url",
        "song_popularity": "popularity",
    }
    typed_df = flatten.songs(fetches, "fetch_id").withColumn(
        "song_added", utc_timestamp(col("song_added"))
    )
    return typed_df.withColumnsRenamed(column_mapping)


def count_invalid_added_at(fetches: DataFrame) -> int:
    """Count the non-null ``added_at`` values that :func:`typed_songs` cannot parse."""
    added_at = col("added_at")
    entries = flatten.entries(fetches, added_at="added_at")
    return entries.filter(
        added_at.isNotNull() & utc_timestamp(added_at).isNull()
    ).count()


def first_seen_albums(fetches: DataFrame) -> DataFrame:
    """Return the first record for each album, expanding a release year or month to a full date."""
    deduplicated_df = first_per_key(
        flatten.albums(fetches, "fetch_id"), ["album_id"], _ENTRY_ORDER
    )
    return deduplicated_df.select(
        "album_id",
        col("album_name").alias("name"),
        partial_date(col("album_release_date")).alias("release_date"),
        col("album_total_tracks").alias("total_tracks"),
        col("album_url").alias("url"),
    )


def first_seen_songs(fetches: DataFrame) -> DataFrame:
    """Return the first record for each song, typed as in :func:`typed_songs`."""
    return first_per_key(typed_songs(fetches), ["song_id"], _ENTRY_ORDER).drop(
        *_ENTRY_ORDER
    )


def first_seen_artists(fetches: DataFrame) -> DataFrame:
    """Return the first credited record for each track artist."""
    order_columns = [*_ENTRY_ORDER, "credit_no"]
    return first_per_key(
        flatten.artist_credits(fetches, "fetch_id"), ["artist_id"], order_columns
    ).drop(*order_columns)


def find_integrity_problems(fetches: DataFrame) -> DataFrame:
    """Report name conflicts that deduplicating by id would hide, and orphaned artist references.

    ``song_names``, ``album_names`` and ``artist_names`` flag ids with multiple names, counted in
    ``distinct_values``. An ``orphan_artist`` is an album's primary artist who has no track credit and is therefore
    missing from the artist table; ``distinct_values`` counts the songs that reference them.
    """
    artist_credits = flatten.artist_credits(fetches).withColumnsRenamed(
        {"artist_id": "id", "artist_name": "value"}
    )
    name_counts = (
        _count_distinct_values(
            "song_names", flatten.entries(fetches, id="track.id", value="track.name")
        )
        .union(
            _count_distinct_values(
                "album_names",
                flatten.entries(fetches, id="track.album.id", value="track.album.name"),
            )
        )
        .union(_count_distinct_values("artist_names", artist_credits))
    )
    album_artists = flatten.entries(
        fetches, leaders="track.album.artists", value="track.id"
    )
    primary_artists = _count_distinct_values(
        "orphan_artist", album_artists.withColumn("id", get("leaders", 0)["id"])
    )
    orphan_artists = primary_artists.join(
        artist_credits.select("id").distinct(), "id", "left_anti"
    )
    return name_counts.filter(col("distinct_values") > 1).unionByName(orphan_artists)


def _count_distinct_values(problem_type: str, df: DataFrame) -> DataFrame:
    counts = (
        df.filter(all_not_null("id"))
        .groupBy("id")
        .agg(count_distinct("value").alias("distinct_values"))
    )
    return counts.select(lit(problem_type).alias("problem"), "id", "distinct_values")
