"""Parse and audit landed playlist files (``object_key``, ``landed_at``, ``body``)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, array_size, col, when, zeroifnull

from tallyworks.functions.text import last_path_segment
from tallyworks.operators.strict_json import with_parsed_document
from tallyworks.sources.tables import PLAYLIST_TRACKS_SCHEMA

SUFFIX = ".json"

# The field of ``external_urls`` that holds the URL in parsed tracks and, by default, in landed files.
LINK_FIELD = "web"

_AUDITED_FIELDS = "external_urls: struct<web: string>, tracks: struct<items: array<struct<track: struct<id: string>>>>"


def parse_playlists(files: DataFrame, link_field: str = LINK_FIELD) -> DataFrame:
    """Replace each ``.json`` file's body with its parsed ``tracks``, or null if it is not a single valid JSON object."""
    schema = _with_link_field(f"tracks: {PLAYLIST_TRACKS_SCHEMA}", link_field)
    parsed = with_parsed_document(files.filter(_is_json_file()), col("body"), schema)
    return parsed.withColumn(
        "tracks", col("document.tracks").cast(PLAYLIST_TRACKS_SCHEMA)
    ).drop("body", "document")


def audit_files(files: DataFrame, link_field: str = LINK_FIELD) -> DataFrame:
    """Classify each file as ``skipped``, ``malformed``, ``no_entries`` or ``ok``.

    For valid files, also report the playlist id (extracted from its URL) and the entry counts.
    """
    schema = _with_link_field(_AUDITED_FIELDS, link_field)
    parsed = with_parsed_document(files, when(_is_json_file(), col("body")), schema)
    is_valid = col("document").isNotNull()
    song_ids = col("document.tracks.items.track.id")
    entry_count = zeroifnull(array_size(song_ids))
    song_count = zeroifnull(array_size(array_compact(song_ids)))
    status = (
        when(~_is_json_file(), "skipped")
        .when(~is_valid, "malformed")
        .when(entry_count == 0, "no_entries")
    )
    return parsed.select(
        "object_key",
        last_path_segment(col("object_key")).alias("file_name"),
        status.otherwise("ok").alias("status"),
        last_path_segment(col("document.external_urls")[link_field]).alias(
            "playlist_id"
        ),
        when(is_valid, entry_count).alias("entries"),
        when(is_valid, entry_count - song_count).alias("entries_without_song"),
    )


def _with_link_field(schema: str, link_field: str) -> str:
    return schema.replace(f"<{LINK_FIELD}:", f"<`{link_field.replace('`', '``')}`:")


def _is_json_file() -> Column:
    return col("object_key").endswith(SUFFIX)
