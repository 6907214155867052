"""Artist reach metrics and graph analysis based on shared tracks and shared playlists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    explode,
    get,
    min_by,
    sort_array,
    struct,
)

from tallyworks.operators.communities import detect_communities
from tallyworks.operators.components import connected_components
from tallyworks.operators.pagerank import pagerank
from tallyworks.operators.skew import with_group_totals
from tallyworks.playlists import flatten
from tallyworks.playlists.history import latest_fetches


def build_dashboard(fetches: DataFrame) -> DataFrame:
    """Aggregate entries, playlists, songs, albums, popularity and duration per track artist in the current playlists."""
    artist_credits = _current_credits(
        fetches,
        song_id="track.id",
        album_id="track.album.id",
        popularity="track.popularity",
        duration_ms="track.duration_ms",
    )
    return artist_credits.groupBy("artist_id").agg(
        count("*").alias("entries"),
        count_distinct("playlist_id").alias("playlists"),
        count_distinct("song_id").alias("songs"),
        count_distinct("album_id").alias("albums"),
        avg("popularity").alias("avg_popularity"),
        F.sum("duration_ms").alias("total_duration_ms"),
    )


def find_collaboration_groups(fetches: DataFrame) -> DataFrame:
    """Find connected components of artists linked by shared tracks; ``group_id`` is the smallest artist id in each."""
    # Linking a track's artists to the first one gives the same components as linking every pair.
    star_edges = _distinct_artist_sets(fetches).select(
        explode("line_up").alias("source"), get("line_up", 0).alias("target")
    )
    members = with_group_totals(
        connected_components(star_edges),
        "root",
        group_id=F.min("node"),
        group_size=count("*"),
    )
    return members.select(col("node").alias("artist_id"), "group_id", "group_size")


def rank_by_influence(fetches: DataFrame) -> DataFrame:
    """Compute each artist's PageRank ``score`` in the graph whose edges connect artists who share a track."""
    return pagerank(_distinct_artist_sets(fetches).toDF("members")).withColumnRenamed(
        "node", "artist_id"
    )


def detect_scenes(fetches: DataFrame) -> tuple[DataFrame, float]:
    """Detect communities (scenes) of artists who share current playlists. Return the assignments and modularity.

    ``scene_id`` is the id of the scene's artist on the most playlists. ``scene_share`` is the fraction of an artist's
    ``playlists`` within their scene: near 1 for core members, and low for artists who span many scenes.
    """
    edges = _current_credits(fetches).select(
        col("playlist_id").alias("holder"), col("artist_id").alias("item")
    )
    communities = detect_communities(edges.distinct())
    highest_degree_artist = min_by("item", struct(-col("degree"), "item"))
    members = with_group_totals(
        communities.items,
        "community",
        scene_id=highest_degree_artist,
        scene_size=count("*"),
    ).select(
        col("item").alias("artist_id"),
        "scene_id",
        "scene_size",
        col("degree").alias("playlists"),
        (col("inside") / col("degree")).alias("scene_share"),
    )
    return members, communities.modularity


def _current_credits(fetches: DataFrame, **field_paths: str) -> DataFrame:
    """Return one row per entry and distinct track artist in each playlist's latest fetch."""
    entries = flatten.entries(
        latest_fetches(fetches), "playlist_id", **field_paths, artists="track.artists"
    )
    return entries.withColumn("artist_id", explode(flatten.distinct_ids("artists.id")))


def _distinct_artist_sets(fetches: DataFrame) -> DataFrame:
    """Return the distinct sets of artists credited together on a track. There are far fewer sets than entries."""
    entries = flatten.entries(fetches, artists="track.artists")
    return entries.select(
        sort_array(flatten.distinct_ids("artists.id")).alias("line_up")
    ).distinct()
