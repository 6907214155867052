"""Typed and flattened views of the staged tables, for ad hoc Spark SQL queries."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.desk.loading import type_logins, type_performance
from tallyworks.orders import messages
from tallyworks.playlists import flatten
from tallyworks.sources.folders import Folder
from tallyworks.sources.registry import get_latest_schema
from tallyworks.sources.tables import SCHEMAS, read_table, table_path

_FETCH_COLUMNS = ["playlist_id", "fetch_id", "fetched_at"]


def register_views(spark: SparkSession, tables_dir: str) -> list[str]:
    """Register the tables in ``tables_dir`` and their derived views as temp views, and return the view names."""
    existing_tables = (
        name for name in SCHEMAS if Folder(spark, table_path(tables_dir, name)).exists()
    )
    views: dict[str, DataFrame] = {
        name: read_table(spark, tables_dir, name) for name in existing_tables
    }
    if "agent_logins" in views:
        views["logins"] = type_logins(views["agent_logins"])
    if "agent_performance" in views:
        views["performance"] = type_performance(views["agent_performance"])
    if "order_topic" in views and "schema_registry" in views:
        schema = get_latest_schema(views["schema_registry"], messages.SUBJECT)
        views["order_lines"] = messages.decode(views["order_topic"], schema)
    if "playlist_snapshots" in views:
        views["albums"] = flatten.albums(views["playlist_snapshots"], *_FETCH_COLUMNS)
        views["songs"] = flatten.songs(views["playlist_snapshots"], *_FETCH_COLUMNS)
        views["artist_credits"] = flatten.artist_credits(
            views["playlist_snapshots"], *_FETCH_COLUMNS
        )
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
