"""Playlist job tests that SQL comparisons cannot cover: failure recovery, graph algorithms and recommendations."""

import itertools
import os
from collections import Counter, defaultdict
from datetime import date, datetime, timezone

import pytest

from tallyworks.playlists import artists, catalog, etl, expected_sql, queries
from tallyworks.playlists.current_songs import CurrentSongsTable
from tallyworks.playlists.dated_folders import DatePartitionedFolders
from tallyworks.playlists.flatten import ARTIST, SONGS
from tallyworks.playlists.warehouse import (
    load_warehouse,
    read_warehouse,
    refresh_song_mart,
)
from tallyworks.sources import objects, scans
from tallyworks.sources.tables import read_table
from tests import brute_force
from tests.awkward_rows import START, entry, make_playlist_body
from tests.support import (
    assert_same_rows,
    get_data_file_mtimes,
    remove_last_commit,
    create_df,
    fetch_sql_rows,
)

JANUARY = date(2024, 1, 5)
MARCH = date(2024, 3, 9)


def write_landing_file(base_dir, name, *songs, on=MARCH, body=None):
    path = base_dir / etl.LANDING / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(make_playlist_body(*map(entry, songs)) if body is None else body)
    mtime = datetime(on.year, on.month, on.day, 12, tzinfo=timezone.utc).timestamp()
    os.utime(path, (mtime, mtime))


def list_file_names(base_dir, folder):
    return sorted(path.name for path in (base_dir / folder).glob("*"))


def read_stored_songs(spark, base_dir):
    return (
        DatePartitionedFolders(spark, str(base_dir), SONGS)
        .read()
        .select("run_date", "song_id")
    )


def get_latest_playlist_tracks(tables):
    latest_snapshot_sql = """SELECT playlist_id, [item.track FOR item IN tracks.items IF item.track IS NOT NULL]
        FROM playlist_snapshots
        QUALIFY row_number() OVER (PARTITION BY playlist_id ORDER BY fetched_at DESC, fetch_id DESC) = 1"""
    return {
        playlist: tracks or []
        for playlist, tracks in fetch_sql_rows(tables, latest_snapshot_sql)
    }


def extract_artist_ids(tracks):
    return {
        credit["id"] for track in tracks for credit in track["artists"] or [] if credit
    } - {None}


def test_daily_job_archives_processed_files_and_is_idempotent(spark, tmp_path):
    assert etl.run_daily(spark, str(tmp_path), MARCH) == 0
    write_landing_file(tmp_path, "a.json", "s1", "s2", "s1")
    write_landing_file(tmp_path, "cut.json", body='{"tracks":')
    write_landing_file(tmp_path, "empty.json", body="")
    write_landing_file(tmp_path, "upload.tmp", "s9")
    assert etl.run_daily(spark, str(tmp_path), MARCH) == 3
    paths_before = sorted(tmp_path.rglob("*"))
    assert etl.run_daily(spark, str(tmp_path), MARCH) == 0
    assert sorted(tmp_path.rglob("*")) == paths_before

    assert list_file_names(tmp_path, etl.ARCHIVE) == [
        "a.json",
        "cut.json",
        "empty.json",
    ]
    assert list_file_names(tmp_path, etl.LANDING) == ["upload.tmp"]
    assert_same_rows(read_stored_songs(spark, tmp_path), [(MARCH, "s1"), (MARCH, "s2")])
    (artist_file,) = tmp_path.glob(
        "transformed/artist/artist_transformed_2024-03-09/*.csv"
    )
    assert artist_file.read_text() == "artist_id,artist_name,external_url\na1,,\n"


PARAMETRIZE_JOBS = pytest.mark.parametrize("job", [etl.run_daily, etl.run_on_arrival])


@PARAMETRIZE_JOBS
def test_archived_file_names_are_preserved_and_can_be_reused(spark, tmp_path, job):
    names = ["raw_2024-03-09 12:00:00.123456.json", "_x.json", "Zoë 50%41 [1]*.json"]
    for name in names:
        write_landing_file(tmp_path, name, name)
    assert job(spark, str(tmp_path)) == 3
    assert list_file_names(tmp_path, etl.ARCHIVE) == sorted(names)
    write_landing_file(tmp_path, "_x.json", "_y.json")
    assert job(spark, str(tmp_path)) == 1
    assert_same_rows(
        read_stored_songs(spark, tmp_path).select("song_id"),
        [(song,) for song in [*names, "_y.json"]],
    )


@PARAMETRIZE_JOBS
def test_files_created_or_modified_mid_run_are_deferred_to_next_run(
    spark, tmp_path, monkeypatch, job
):
    original_extend = DatePartitionedFolders.extend

    def extend_with_concurrent_upload(folders, playlists):
        write_landing_file(tmp_path, "opened.json", body="")
        write_landing_file(tmp_path, "growing.json", "s2")
        original_extend(folders, playlists)

    write_landing_file(tmp_path, "a.json", "s1")
    write_landing_file(tmp_path, "growing.json", body="")
    with monkeypatch.context() as patch:
        patch.setattr(DatePartitionedFolders, "extend", extend_with_concurrent_upload)
        assert job(spark, str(tmp_path)) == 1
    assert list_file_names(tmp_path, etl.LANDING) == ["growing.json", "opened.json"]
    write_landing_file(tmp_path, "opened.json", "s3")
    assert job(spark, str(tmp_path)) == 2
    assert_same_rows(
        read_stored_songs(spark, tmp_path).select("song_id"),
        [("s1",), ("s2",), ("s3",)],
    )


def test_files_processed_before_failure_are_archived_without_reprocessing(
    spark, tmp_path, monkeypatch
):
    def simulate_failure(*_args):
        raise OSError("stopped")

    write_landing_file(tmp_path, "a.json", "s1")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(objects, "archive_files", simulate_failure)
        etl.run_daily(spark, str(tmp_path), JANUARY)
    assert etl.run_daily(spark, str(tmp_path), MARCH) == 1
    assert_same_rows(read_stored_songs(spark, tmp_path), [(JANUARY, "s1")])


def test_landing_files_are_archived_on_every_trigger(spark, tmp_path, monkeypatch):
    original_list_files = objects.list_files
    pending_files = {"a.json": None, "empty.json": ""}

    def write_next_file_and_list(*args):
        if not pending_files:
            raise OSError("stopped")
        name, body = pending_files.popitem()
        write_landing_file(tmp_path, name, "s1", body=body)
        return original_list_files(*args)

    monkeypatch.setattr(objects, "list_files", write_next_file_and_list)
    with pytest.raises(Exception, match="stopped"):
        etl.run_on_arrival(spark, str(tmp_path), every="1 second")
    assert list_file_names(tmp_path, etl.ARCHIVE) == ["a.json", "empty.json"]


def test_song_mart_refreshes_incrementally_with_custom_link_field(spark, tmp_path):
    def refresh():
        refresh_song_mart(spark, str(tmp_path), "music", link_member="page")
        return spark.sql(
            "SELECT song_id, run_date, days_loaded, song_url FROM music.song_mart"
        )

    write_landing_file(tmp_path, "a.json", "s1", on=JANUARY)
    assert_same_rows(refresh(), [("s1", JANUARY, 1, None)])
    write_landing_file(
        tmp_path,
        "b.json",
        body=make_playlist_body(entry("s1"), entry(None)).replace('"web"', '"page"'),
    )
    expected = [("s1", MARCH, 2, "https://music.example/track/s1")]
    assert_same_rows(refresh(), expected)
    mtimes_before = get_data_file_mtimes(tmp_path)
    assert_same_rows(refresh(), expected)
    assert (
        get_data_file_mtimes(tmp_path) == mtimes_before
        and spark.table("music.songs").count() == 3
    )


def test_nothing_is_archived_until_all_three_outputs_are_written(
    spark, tmp_path, monkeypatch
):
    original_extend = DatePartitionedFolders.extend

    def fail_for_artists(folders, playlists):
        if folders.entity is ARTIST:
            raise OSError("disk full")
        original_extend(folders, playlists)

    write_landing_file(tmp_path, "a.json", "s1")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(DatePartitionedFolders, "extend", fail_for_artists)
        etl.run_daily(spark, str(tmp_path), MARCH)
    assert list_file_names(tmp_path, etl.LANDING) == ["a.json"]

    assert etl.run_daily(spark, str(tmp_path), MARCH) == 1
    write_landing_file(tmp_path, "b.json", "s1", "s2")
    assert etl.run_daily(spark, str(tmp_path), MARCH) == 1
    assert_same_rows(read_stored_songs(spark, tmp_path), [(MARCH, "s1"), (MARCH, "s2")])
    assert DatePartitionedFolders(spark, str(tmp_path), ARTIST).read().count() == 1


def test_late_files_append_to_their_date_partition_and_load_into_warehouse_once(
    spark, tmp_path
):
    base_dir = str(tmp_path)
    warehouse = f"{tmp_path}/warehouse"
    write_landing_file(tmp_path, "a.json", "s1", None, "", on=JANUARY)
    write_landing_file(tmp_path, "b.json", "s1")
    assert etl.run_on_arrival(spark, base_dir) == 2
    assert load_warehouse(spark, base_dir, warehouse) == {
        "album": 2,
        "songs": 4,
        "artist": 2,
    }

    remove_last_commit(f"{warehouse}/progress/songs")
    write_landing_file(tmp_path, "late.json", "s1", None, "", "s2", on=JANUARY)
    assert etl.run_on_arrival(spark, base_dir) == 1
    assert load_warehouse(spark, base_dir, warehouse) == {
        "album": 0,
        "songs": 1,
        "artist": 0,
    }
    assert load_warehouse(spark, base_dir, warehouse).total() == 0

    expected = [(MARCH, "s1"), *((JANUARY, song) for song in ("s1", None, "", "s2"))]
    assert_same_rows(read_stored_songs(spark, tmp_path), expected)
    assert_same_rows(
        read_warehouse(spark, warehouse, SONGS),
        DatePartitionedFolders(spark, base_dir, SONGS).read(),
    )
    assert list_file_names(tmp_path, etl.LANDING) == []


def test_backlog_is_processed_in_multiple_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scans, "_BATCH_BYTES_PER_CORE", 1)
    for i in range(3):
        write_landing_file(tmp_path, f"{i}.json", "shared", f"s{i}")
    write_landing_file(tmp_path, "empty.json", body="")
    assert etl.run_on_arrival(spark, str(tmp_path)) == 4
    assert len(list(tmp_path.glob("progress/files/*.archived"))) >= 3
    assert_same_rows(
        read_stored_songs(spark, tmp_path),
        [(MARCH, song) for song in ("shared", "s0", "s1", "s2")],
    )

    orphaned_staging_dir = (
        tmp_path / "transformed/songs/_pending-of-a-killed-run/run_date=2024-03-09"
    )
    orphaned_staging_dir.mkdir(parents=True)
    (orphaned_staging_dir / "part-0.csv").write_text("song_id\nhalf-written\n")
    assert load_warehouse(spark, str(tmp_path), f"{tmp_path}/warehouse")["songs"] == 4


def test_current_songs_upsert_is_order_independent_and_idempotent(
    spark, awkward_tables, tmp_path
):
    files_df = read_table(spark, awkward_tables, "playlist_files")
    for hour in (1, 22, 0, 1, 23, 22):
        CurrentSongsTable(spark, str(tmp_path)).merge(
            files_df.filter(f"hour(landed_at) = {hour}")
        )
    expected = fetch_sql_rows(awkward_tables, expected_sql.PLAYLIST_SONGS_UPSERT)
    assert_same_rows(CurrentSongsTable(spark, str(tmp_path)).read(), expected)


def test_invalid_added_at_count_excludes_nulls(spark):
    items = [
        entry("s1"),
        entry("s2", added=None),
        entry("s3", added=""),
        entry("s4", added="yesterday"),
        None,
    ]
    snapshots_df = create_df(
        spark, [(1, "p", START, {"items": items})], "playlist_snapshots"
    )
    assert catalog.count_invalid_added_at(snapshots_df) == 2


def test_artist_influence_matches_reference_pagerank(spark, tables):
    neighbours = defaultdict(set)
    track_artists_sql = """SELECT [artist.id FOR artist IN item.track.artists]
        FROM (SELECT unnest(tracks.items) AS item FROM playlist_snapshots)"""
    for (artist_ids,) in fetch_sql_rows(tables, track_artists_sql):
        for artist in set(artist_ids or []) - {None}:
            neighbours[artist] |= set(artist_ids) - {None, artist}
    ranked = queries.artist_influence_rank(spark, tables).collect()
    assert_same_rows(
        [row[:2] for row in ranked],
        [(artist, len(adjacent)) for artist, adjacent in neighbours.items()],
    )
    assert {row.artist_id: row.score for row in ranked} == pytest.approx(
        brute_force.pagerank(neighbours), rel=1e-3
    )


def test_each_current_artist_belongs_to_one_scene_labelled_by_member_id(spark, tables):
    playlist_counts = Counter(
        artist
        for tracks in get_latest_playlist_tracks(tables).values()
        for artist in extract_artist_ids(tracks)
    )
    members = queries.artist_scenes(spark, tables).collect()
    assert_same_rows(
        [(row.artist_id, row.playlists) for row in members], playlist_counts.items()
    )
    scene_by_artist = {row.artist_id: row.scene_id for row in members}
    scene_sizes = Counter(scene_by_artist.values())
    for row in members:
        assert (
            scene_by_artist[row.scene_id] == row.scene_id
            and scene_sizes[row.scene_id] == row.scene_size
        )
        assert 0 < row.scene_share <= 1


def test_detected_scenes_have_high_modularity(spark, large_tables):
    members_df, reported_modularity = artists.detect_scenes(
        read_table(spark, large_tables, "playlist_snapshots")
    )
    scene_by_artist = dict(members_df.select("artist_id", "scene_id").collect())
    playlist_scene_counts = [
        Counter(map(scene_by_artist.get, extract_artist_ids(tracks)))
        for tracks in get_latest_playlist_tracks(large_tables).values()
    ]
    volumes = sum(playlist_scene_counts, Counter())
    edge_count = volumes.total()
    modularity_terms = (
        max(
            (
                observed - counts.total() * volumes[scene] / edge_count
                for scene, observed in counts.items()
            ),
            default=0,
        )
        for counts in playlist_scene_counts
    )
    modularity = sum(modularity_terms) / edge_count
    assert modularity > 0.5 and reported_modularity == pytest.approx(modularity)
    assert members_df.filter("scene_size < 5").count() < 0.05 * members_df.count()


def test_recommends_up_to_ten_known_songs_not_already_in_playlist(spark, tables):
    train_songs = {}
    for playlist, tracks in get_latest_playlist_tracks(tables).items():
        if songs := list(
            dict.fromkeys(track["id"] for track in tracks if track["id"] is not None)
        ):
            train_songs[playlist] = set(songs[:-1] if len(songs) >= 5 else songs)
    recs = defaultdict(list)
    for playlist, rank, song in sorted(
        queries.playlist_song_recommendations(spark, tables).collect()
    ):
        recs[playlist].append(song)
        assert rank == len(recs[playlist])
    assert set(recs) <= set(train_songs)
    for playlist, songs in train_songs.items():
        candidates = set().union(*train_songs.values()) - songs
        assert (
            len(recs[playlist])
            == len(candidates.intersection(recs[playlist]))
            == min(10, len(candidates))
        )


def test_recommendations_beat_popularity_baseline_on_holdout_songs(spark, large_tables):
    train_songs, holdout_songs = {}, {}
    for playlist, tracks in get_latest_playlist_tracks(large_tables).items():
        train_songs[playlist] = list(
            dict.fromkeys(track["id"] for track in tracks if track["id"] is not None)
        )
        if len(train_songs[playlist]) >= 5:
            holdout_songs[playlist] = train_songs[playlist].pop()
    playlist_counts = Counter(itertools.chain(*train_songs.values()))
    songs_by_popularity = sorted(
        playlist_counts, key=lambda song: (-playlist_counts[song], song)
    )
    baseline_hits = sum(
        song
        in itertools.islice(
            (
                other
                for other in songs_by_popularity
                if other not in train_songs[playlist]
            ),
            10,
        )
        for playlist, song in holdout_songs.items()
    )
    recs = queries.playlist_song_recommendations(spark, large_tables).collect()
    hits = sum(holdout_songs.get(playlist) == song for playlist, _, song in recs)
    assert len(holdout_songs) >= 500 and hits >= 1.25 * baseline_hits > 0
