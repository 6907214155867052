"""Near-duplicate detection and song recommendations for the current playlists."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    asc_nulls_first,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from tallyworks.operators.communities import detect_communities
from tallyworks.operators.evaluation import HoldoutMetric
from tallyworks.operators.running import with_prefix_sums
from tallyworks.operators.similarity import find_similar_sets
from tallyworks.operators.skew import salted_join
from tallyworks.plans.barriers import with_columns_evaluated_once
from tallyworks.plans.workspace import materialize
from tallyworks.playlists import flatten
from tallyworks.playlists.history import latest_fetches

_MIN_SONGS_FOR_HOLDOUT = 5


def current_playlists(fetches: DataFrame) -> DataFrame:
    """Return the distinct ``songs`` of each playlist's latest fetch in playlist order, skipping empty playlists."""
    playlists = with_columns_evaluated_once(
        latest_fetches(fetches), songs=flatten.song_ids()
    )
    return playlists.filter(size("songs") > 0).select("playlist_id", "songs")


def find_similar_playlists(
    fetches: DataFrame, threshold: Fraction = Fraction(3, 5)
) -> DataFrame:
    """Return all playlist pairs whose song sets have a Jaccard similarity of at least ``threshold``."""
    pairs = find_similar_sets(current_playlists(fetches).toDF("id", "items"), threshold)
    return pairs.toDF("playlist_a", "playlist_b", "shared_songs", "similarity")


def recommend_songs(playlists: DataFrame, top_k: int = 10) -> DataFrame:
    """Add each playlist's ``top_k`` ``suggested`` and ``popular`` songs, best first, excluding songs it already has.

    Playlists are clustered into communities by their shared songs. Suggestions come from the community's popularity
    ranking, falling back to the global ranking when that is exhausted. Only the first ``top_k`` ranks, plus one for
    each song already in the playlist, can affect the result, so the cost scales with the number of playlist entries
    rather than with playlists times songs.
    """
    edges = playlists.select(
        col("playlist_id").alias("holder"), explode("songs").alias("item")
    )
    clustering = detect_communities(edges)
    communities = clustering.holders.select("holder", "community")
    song_counts = clustering.items.select("item", col("degree").alias("overall"))
    rankings = _popularity_rankings(
        edges.join(communities, "holder", "left"), song_counts
    )
    position_ranges = rankings.groupBy("community").agg(
        F.min("position").alias("first"), count("*").alias("length")
    )
    num_songs = clustering.items.count()

    members = clustering.holders.select(
        col("holder").alias("playlist_id"), "community", "degree"
    )
    max_candidates = col("degree") + top_k
    community_positions = sequence(
        col("first"), col("first") + least(max_candidates, "length") - 1
    )
    global_positions = sequence(lit(0), least(max_candidates, lit(num_songs)) - 1)
    member_ranges = materialize(
        salted_join(
            members, position_ranges, "community", "left", hot_keys_from=communities
        )
    )
    positions = member_ranges.select(
        "playlist_id",
        explode(concat(community_positions, global_positions)).alias("position"),
    )
    candidate = struct(
        col("community").isNull().alias("is_overall"), "position", "item"
    )
    # Salt the join: every playlist looks up the top of the global ranking, so those positions are hot keys.
    candidates = (
        salted_join(positions, rankings, "position", "left")
        .groupBy("playlist_id")
        .agg(sort_array(collect_list(candidate)).alias("offers"))
    )
    global_candidates = F.filter("offers", lambda entry: entry.is_overall)
    return playlists.join(candidates, "playlist_id").select(
        *playlists.columns,
        F.slice(array_except("offers.item", "songs"), 1, top_k).alias("suggested"),
        F.slice(array_except(global_candidates["item"], "songs"), 1, top_k).alias(
            "popular"
        ),
    )


def recommend_with_holdout(
    fetches: DataFrame, top_k: int = 10
) -> tuple[DataFrame, HoldoutMetric]:
    """Hold out the last song of each playlist with at least five, recommend from the rest and count the hits.

    The baseline recommends the songs that appear in the most playlists.
    """
    has_holdout = size("songs") >= _MIN_SONGS_FOR_HOLDOUT
    training = current_playlists(fetches).withColumns(
        {
            "hidden": when(has_holdout, try_element_at("songs", lit(-1))),
            "songs": F.slice("songs", 1, size("songs") - has_holdout.cast("int")),
        }
    )
    recommendations = materialize(
        recommend_songs(materialize(training), top_k).drop("songs")
    )
    hits = recommendations.agg(
        count_if(array_contains("suggested", col("hidden"))),
        count_if(array_contains("popular", col("hidden"))),
        count("hidden"),
    )
    ranked = recommendations.select(
        "playlist_id", posexplode("suggested").alias("place", "song_id")
    )
    return ranked.withColumn("place", col("place") + 1), HoldoutMetric(
        "hits", *hits.first()
    )


def _popularity_rankings(edges: DataFrame, song_counts: DataFrame) -> DataFrame:
    """Rank songs globally (null ``community``) and then per community, in one continuous ``position`` sequence."""
    community_counts = edges.groupBy("community", "item").agg(
        count("*").alias("holders")
    )
    global_counts = song_counts.withColumn("holders", col("overall"))
    counts = community_counts.join(song_counts, "item").unionByName(
        global_counts, allowMissingColumns=True
    )
    order_by = [asc_nulls_first("community"), desc("holders"), desc("overall"), "item"]
    return materialize(
        with_prefix_sums(counts, order_by, position=lit(1)).select(
            "community", "position", "item"
        )
    )
