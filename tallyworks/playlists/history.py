"""Change history and song statistics across repeated fetches of the same playlists."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    count_if,
    create_map,
    explode,
    lag,
    lead,
    lit,
    struct,
)

from tallyworks.functions.nulls import all_not_null
from tallyworks.operators.heavy_hitters import heavy_hitters
from tallyworks.operators.running import with_prefix_maxima
from tallyworks.operators.selection import last_per_key
from tallyworks.plans.barriers import with_columns_evaluated_once
from tallyworks.playlists import flatten

_FETCH_ORDER = ["fetched_at", "fetch_id"]


def latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return each playlist's latest fetch, selected from three narrow columns to avoid shuffling the entries."""
    latest = last_per_key(
        fetches.select("playlist_id", *_FETCH_ORDER), ["playlist_id"], _FETCH_ORDER
    )
    return fetches.join(latest.select("fetch_id"), "fetch_id", "left_semi")


def changes(fetches: DataFrame) -> DataFrame:
    """Return the songs ``added`` to or ``removed`` from each playlist between consecutive fetches.

    Fetches with a null entry list are ignored; an empty list counts as an empty playlist.
    """
    order_by = ["playlist_id", *_FETCH_ORDER]
    snapshots = (
        with_columns_evaluated_once(fetches, songs=flatten.song_ids())
        .filter(all_not_null("songs"))
        .select(*order_by, "songs")
    )
    # The maximum over preceding rows is the previous row, as with lag(). This avoids skew: a frequently fetched
    # playlist is spread over many tasks, whereas a window partitioned by playlist would put it in a single task.
    with_previous = with_prefix_maxima(
        snapshots, order_by, previous=struct(*order_by, "songs")
    )
    differences = create_map(
        lit("added"),
        array_except("songs", "previous.songs"),
        lit("removed"),
        array_except("previous.songs", "songs"),
    )
    fetch_columns = ["playlist_id", "fetch_id", "fetched_at"]
    return (
        with_previous.filter(col("previous.playlist_id") == col("playlist_id"))
        .select(*fetch_columns, explode(differences).alias("change", "song_ids"))
        .select(*fetch_columns, explode("song_ids").alias("song_id"), "change")
    )


def popularity_periods(fetches: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per song and period of unchanged daily maximum popularity.

    A period lasts from ``valid_from`` until the next one starts; ``valid_to`` is null for the current one.
    Entries are aggregated by day first, so each song's window partition has one row per date.
    """
    entries = flatten.entries(
        fetches, "fetched_at", song_id="track.id", popularity="track.popularity"
    )
    daily_popularity = (
        entries.filter(all_not_null("song_id", "popularity"))
        .groupBy("song_id", col("fetched_at").cast("date").alias("day"))
        .agg(F.max("popularity").alias("popularity"))
    )
    song_window = Window.partitionBy("song_id").orderBy("day")
    periods = (
        daily_popularity.withColumn(
            "changed", col("popularity") != lag("popularity").over(song_window)
        )
        .withColumn("period", count_if("changed").over(song_window))
        .groupBy("song_id", "period", "popularity")
        .agg(F.min("day").alias("valid_from"), count("*").alias("days_observed"))
    )
    valid_to = lead("valid_from").over(Window.partitionBy("song_id").orderBy("period"))
    return periods.select(
        "song_id",
        "valid_from",
        valid_to.alias("valid_to"),
        "popularity",
        "days_observed",
    )


def heavy_hitter_songs(fetches: DataFrame, inverse_support: int = 500) -> DataFrame:
    """Return the songs that account for at least ``1 / inverse_support`` of the entries across all fetches."""
    frequent_songs = heavy_hitters(
        flatten.entries(fetches, song_id="track.id"), "song_id", inverse_support
    )
    return frequent_songs.withColumnsRenamed(
        {"count": "approx_entries", "total": "total_entries"}
    )
