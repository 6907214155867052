"""DuckDB SQL that states the result of each playlist query independently; the tests compare the two."""

from tallyworks.operators.expected_sql import is_strict_json

_ITEMS_SCHEMA = """[{"added_at": "VARCHAR", "track": {
    "id": "VARCHAR", "name": "VARCHAR", "duration_ms": "BIGINT", "popularity": "BIGINT",
    "external_urls": {"web": "VARCHAR"},
    "artists": [{"id": "VARCHAR", "name": "VARCHAR", "href": "VARCHAR"}],
    "album": {"id": "VARCHAR", "name": "VARCHAR", "release_date": "VARCHAR", "total_tracks": "BIGINT",
        "external_urls": {"web": "VARCHAR"}, "artists": [{"id": "VARCHAR"}]}}}]"""

_FLATTEN_CTES = """
    entries AS (
        SELECT * EXCLUDE (entry), entry.added_at, entry.track
        FROM (SELECT * EXCLUDE (items), unnest(items) AS entry, generate_subscripts(items, 1)::INTEGER AS entry_no
            FROM lists)),
    credits AS (
        SELECT *, unnest(track.artists) AS artist, generate_subscripts(track.artists, 1)::INTEGER AS credit_no
        FROM entries)"""

_FILES_CTES = f"""
    valid AS MATERIALIZED (
        SELECT object_key, landed_at, ends_with(object_key, '.json') AS wanted,
            CASE WHEN wanted AND {is_strict_json("body")} THEN body END AS content
        FROM playlist_files),
    documents AS (SELECT *, CASE WHEN json_type(content) = 'OBJECT' THEN content END AS document FROM valid),
    lists AS (
        SELECT object_key, landed_at, from_json(document -> '$.tracks.items', '{_ITEMS_SCHEMA}') AS items FROM documents),
    {_FLATTEN_CTES},
    ids AS (
        SELECT landed_at::DATE AS run_date, 'album' AS entity, track.album.id AS id FROM entries
        UNION SELECT landed_at::DATE, 'songs', track.id FROM entries
        UNION SELECT landed_at::DATE, 'artist', artist.id FROM credits)"""

_FETCHES_CTES = f"""
    lists AS (
        SELECT fetch_id, playlist_id, fetched_at, tracks.items,
            row_number() OVER (PARTITION BY playlist_id ORDER BY fetched_at DESC, fetch_id DESC) = 1 AS is_latest
        FROM playlist_snapshots),
    {_FLATTEN_CTES}"""

_ALBUM_COLUMNS = """track.album.id AS album_id, track.album.name AS album_name, track.album.release_date AS album_release_date,
    track.album.total_tracks AS album_total_tracks, track.album.external_urls.web AS album_url"""
_SONG_COLUMNS = """track.id AS song_id, track.name AS song_name, track.duration_ms AS song_duration,
    track.external_urls.web AS song_url, track.popularity AS song_popularity, added_at AS song_added,
    track.album.id AS album_id, track.album.artists[1].id AS artist_id"""
_RELEASE_DATE = r"""CASE WHEN regexp_full_match(album_release_date, '\d\d\d\d(-\d\d)?(-\d\d)?')
    AND album_release_date NOT LIKE '0000%' THEN TRY_CAST((album_release_date || '-01-01')[:10] AS DATE) END"""
_ARTIST_COLUMNS = (
    "artist.id AS artist_id, artist.name AS artist_name, artist.href AS external_url"
)


def _export(columns: str, source: str, key: str) -> str:
    """Of the records with one id, an export keeps the least."""
    return f"WITH {_FILES_CTES} SELECT DISTINCT ON ({key}) * FROM (SELECT {columns} FROM {source}) ORDER BY ALL NULLS FIRST"


def _latest_records_sql(columns: str, source: str, key: str) -> str:
    """Of the records with one id on its latest date, the least."""
    return f"""
        SELECT DISTINCT ON ({key}) * FROM (
            SELECT *, count(DISTINCT run_date) OVER same_id AS days_loaded
            FROM (SELECT {columns}, landed_at::DATE AS run_date FROM {source})
            WINDOW same_id AS (PARTITION BY {key}) QUALIFY run_date = max(run_date) OVER same_id)
        ORDER BY ALL NULLS FIRST"""


PLAYLIST_ALBUMS_EXPORT = _export(_ALBUM_COLUMNS, "entries", "album_id")

PLAYLIST_SONGS_EXPORT = _export(_SONG_COLUMNS, "entries", "song_id")

PLAYLIST_ARTISTS_EXPORT = _export(_ARTIST_COLUMNS, "credits", "artist_id")

PLAYLIST_ETL = f"""
    WITH {_FILES_CTES}
    SELECT DISTINCT
        format('transformed/{{0}}/{{0}}_transformed_{{1}}', entity, (SELECT max(landed_at)::DATE FROM playlist_files))
            AS location, id
    FROM ids
    UNION ALL SELECT CASE WHEN wanted THEN 'raw/processed' ELSE 'raw/to_process' END, object_key FROM valid"""

PLAYLIST_ETL_ON_ARRIVAL = f"WITH {_FILES_CTES} SELECT * FROM ids"

PLAYLIST_WAREHOUSE_LOAD = f"""
    WITH {_FILES_CTES}
    SELECT entity, id, count(*) AS loaded_rows, min(run_date) AS first_run_date, max(run_date) AS last_run_date
    FROM ids GROUP BY ALL"""

PLAYLIST_SONG_MART = f"""
    WITH {_FILES_CTES}
    SELECT song_id, s.run_date, s.days_loaded, song_name, song_duration, song_url, song_popularity,
        s.album_id, album_name, {_RELEASE_DATE} AS release_date, s.artist_id, artist_name
    FROM ({_latest_records_sql(_SONG_COLUMNS, "entries", "song_id")}) s
    LEFT JOIN ({_latest_records_sql(_ALBUM_COLUMNS, "entries", "album_id")}) b ON s.album_id = b.album_id
    LEFT JOIN ({_latest_records_sql(_ARTIST_COLUMNS, "credits", "artist_id")}) a ON s.artist_id = a.artist_id
    WHERE song_id IS NOT NULL"""

PLAYLIST_SONGS_UPSERT = f"""
    WITH {_FILES_CTES}
    SELECT track.id AS song_id, track.name AS song_name, track.duration_ms AS song_duration,
        track.popularity AS song_popularity, track.album.id AS album_id,
        min(landed_at) OVER (PARTITION BY track.id) AS first_seen, landed_at AS last_seen
    FROM entries WHERE track.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY track.id ORDER BY landed_at DESC, object_key DESC, entry_no) = 1"""

PLAYLIST_FILE_AUDIT = f"""
    WITH {_FILES_CTES}
    SELECT object_key, split_part(object_key, '/', -1) AS file_name,
        CASE WHEN NOT wanted THEN 'skipped' WHEN document IS NULL THEN 'malformed'
            WHEN count(entry_no) = 0 THEN 'no_entries' ELSE 'ok' END AS status,
        string_split(document ->> '$.external_urls.web', '/')[-1] AS playlist_id,
        CASE WHEN document IS NOT NULL THEN count(entry_no)::INTEGER END AS entries,
        CASE WHEN document IS NOT NULL THEN (count(entry_no) - count(track.id))::INTEGER END AS entries_without_song
    FROM documents LEFT JOIN entries USING (object_key) GROUP BY object_key, wanted, document"""

SONG_ENTRIES_TYPED = rf"""
    WITH {_FETCHES_CTES}
    SELECT fetch_id, entry_no, track.id AS song_id, track.name AS song_name, track.duration_ms,
        track.external_urls.web AS url, track.popularity,
        CASE WHEN regexp_full_match(added_at, '\d\d\d\d-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
            AND added_at NOT LIKE '0000%' THEN try_strptime(added_at, '%Y-%m-%dT%H:%M:%SZ') END AS song_added,
        track.album.id AS album_id, track.album.artists[1].id AS artist_id
    FROM entries"""

ENTRY_ALBUMS = (
    f"WITH {_FETCHES_CTES} SELECT fetch_id, entry_no, {_ALBUM_COLUMNS} FROM entries"
)

ENTRY_SONGS = (
    f"WITH {_FETCHES_CTES} SELECT fetch_id, entry_no, {_SONG_COLUMNS} FROM entries"
)

ENTRY_ARTIST_CREDITS = f"""
    WITH {_FETCHES_CTES}
    SELECT fetch_id, entry_no, credit_no, track.id AS song_id, track.album.id AS album_id,
        track.album.name AS album_name, {_ARTIST_COLUMNS}
    FROM credits"""

ALBUMS_FIRST_SEEN = f"""
    SELECT DISTINCT ON (album_id) album_id, album_name AS name, {_RELEASE_DATE} AS release_date,
        album_total_tracks AS total_tracks, album_url AS url
    FROM ({ENTRY_ALBUMS}) ORDER BY fetch_id, entry_no"""

SONGS_FIRST_SEEN = f"""
    SELECT DISTINCT ON (song_id) * EXCLUDE (fetch_id, entry_no)
    FROM ({SONG_ENTRIES_TYPED}) ORDER BY fetch_id, entry_no"""

ARTISTS_FIRST_SEEN = f"""
    WITH {_FETCHES_CTES} SELECT DISTINCT ON (artist.id) {_ARTIST_COLUMNS} FROM credits ORDER BY fetch_id, entry_no, credit_no"""

CATALOG_INTEGRITY = f"""
    WITH {_FETCHES_CTES},
    named AS (
        SELECT 'song_names' AS problem, track.id, track.name FROM entries
        UNION SELECT 'album_names', track.album.id, track.album.name FROM entries
        UNION SELECT 'artist_names', artist.id, artist.name FROM credits)
    SELECT problem, id, count(name) AS distinct_values
    FROM named WHERE id IS NOT NULL GROUP BY ALL HAVING count(name) > 1
    UNION ALL
    SELECT 'orphan_artist', track.album.artists[1].id AS leader, count(DISTINCT track.id) FROM entries
    WHERE leader IS NOT NULL AND leader NOT IN (SELECT artist.id FROM credits WHERE artist.id IS NOT NULL)
    GROUP BY ALL"""

ARTIST_DASHBOARD = f"""
    WITH {_FETCHES_CTES}
    SELECT artist_id, count(*) AS entries, count(DISTINCT playlist_id) AS playlists, count(DISTINCT track.id) AS songs,
        count(DISTINCT track.album.id) AS albums, avg(track.popularity) AS avg_popularity,
        sum(track.duration_ms)::BIGINT AS total_duration_ms
    FROM (SELECT DISTINCT playlist_id, entry_no, track, artist.id AS artist_id FROM credits WHERE is_latest)
    WHERE artist_id IS NOT NULL GROUP BY ALL"""

PLAYLIST_CHANGES = f"""
    WITH {_FETCHES_CTES},
    held AS (SELECT fetch_id AS holder, track.id AS song_id FROM entries WHERE track.id IS NOT NULL),
    steps AS (
        SELECT playlist_id, fetch_id, fetched_at,
            lag(fetch_id) OVER (PARTITION BY playlist_id ORDER BY fetched_at, fetch_id) AS previous_id
        FROM lists WHERE items IS NOT NULL QUALIFY previous_id IS NOT NULL),
    later AS (SELECT playlist_id, fetch_id, fetched_at, song_id FROM steps JOIN held ON holder = fetch_id),
    earlier AS (SELECT playlist_id, fetch_id, fetched_at, song_id FROM steps JOIN held ON holder = previous_id)
    SELECT *, 'added' AS change FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
    UNION ALL SELECT *, 'removed' FROM (SELECT * FROM earlier EXCEPT SELECT * FROM later)"""

SONG_POPULARITY_HISTORY = f"""
    WITH {_FETCHES_CTES},
    days AS (
        SELECT track.id AS song_id, fetched_at::DATE AS day, max(track.popularity) AS popularity FROM entries
        WHERE track.id IS NOT NULL AND track.popularity IS NOT NULL GROUP BY ALL),
    runs AS (
        SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY day)
            - row_number() OVER (PARTITION BY song_id, popularity ORDER BY day) AS run
        FROM days)
    SELECT song_id, min(day) AS valid_from, lead(min(day)) OVER (PARTITION BY song_id ORDER BY min(day)) AS valid_to,
        popularity, count(*) AS days_observed
    FROM runs GROUP BY song_id, popularity, run"""

APPROX_HEAVY_SONGS = f"""
    WITH {_FETCHES_CTES}
    SELECT track.id AS song_id, count(*) AS approx_entries, (sum(count(*)) OVER ())::BIGINT AS total_entries
    FROM entries WHERE track.id IS NOT NULL GROUP BY track.id QUALIFY approx_entries * 500 >= total_entries"""

ARTIST_COLLABORATION_GROUPS = f"""
    WITH RECURSIVE {_FETCHES_CTES},
    neighbours AS (
        SELECT DISTINCT a.artist.id AS artist_id, b.artist.id AS other_id
        FROM credits a JOIN credits b USING (fetch_id, entry_no)
        WHERE a.artist.id IS NOT NULL AND b.artist.id IS NOT NULL),
    reached AS (
        SELECT artist_id, artist_id AS origin FROM neighbours
        UNION SELECT other_id, origin FROM reached JOIN neighbours USING (artist_id) WHERE origin < other_id)
    SELECT artist_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
    FROM reached GROUP BY artist_id"""

SIMILAR_PLAYLISTS = f"""
    WITH {_FETCHES_CTES},
    held AS (
        SELECT playlist_id, track.id AS song_id, count(*) OVER (PARTITION BY playlist_id) AS songs
        FROM entries WHERE is_latest AND track.id IS NOT NULL GROUP BY playlist_id, track.id)
    SELECT a.playlist_id AS playlist_a, b.playlist_id AS playlist_b, count(*) AS shared_songs,
        count(*) / (a.songs + b.songs - count(*)) AS similarity
    FROM held a JOIN held b ON a.song_id = b.song_id AND a.playlist_id < b.playlist_id
    GROUP BY a.playlist_id, b.playlist_id, a.songs, b.songs HAVING 5 * count(*) >= 3 * (a.songs + b.songs - count(*))"""
