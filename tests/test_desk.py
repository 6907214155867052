"""Desk job tests not covered by reference SQL: restarts, table layouts, clustering, approximations and models."""

import itertools
import math
import re
from collections import Counter
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, pmod, when

from tallyworks.desk import (
    expected_sql,
    joins,
    layouts,
    models,
    presence,
    quality,
    queries,
)
from tallyworks.desk.job import repair_desk_dates, run_desk_job
from tallyworks.desk.loading import LOGINS, PERFORMANCE
from tallyworks.session import session_settings
from tallyworks.sources.csv_files import stream_csv
from tallyworks.sources.folders import Folder
from tallyworks.sources.tables import SCHEMAS, read_table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    get_data_file_mtimes,
    get_executed_plan,
    remove_last_commit,
    create_df,
    fetch_sql_rows,
    write_tables,
)


def write_staging_file(directory, filename, *lines):
    directory.mkdir(parents=True, exist_ok=True)
    (directory / filename).write_text("\n".join(["any,header", *lines]))


def test_desk_job_is_idempotent(spark, tmp_path):
    staging_dir = tmp_path / "staged"
    output_dir = str(tmp_path / "output")
    write_staging_file(
        staging_dir / "agent_logins", "1.csv", "1,Ada,7-Jan-24,9:00:00,10:00:00,1:00:00"
    )
    write_staging_file(
        staging_dir / "agent_performance",
        "1.csv",
        "1,1/7/2024,Ada,5,0:01:00,0:09:00,4.5,many",
    )
    run_desk_job(spark, str(staging_dir), output_dir, "desk_logins")
    first_batch_mtimes = get_data_file_mtimes(f"{output_dir}/logins_by_agent")
    remove_last_commit(f"{output_dir}/progress/agent_logins")
    write_staging_file(
        staging_dir / "agent_logins", "2.csv", "2,Ada,07-JAN-24,,,", "3,Bo,,,,"
    )

    scorecard = run_desk_job(spark, str(staging_dir), output_dir, "desk_logins")
    assert_same_rows(
        scorecard, [("Ada", 2, 1, 5, None, 4.5), ("Bo", 1, 0, None, None, None)]
    )
    assert_same_rows(
        spark.table("desk_logins").select("slno", "agent"),
        [(1, "Ada"), (2, "Ada"), (3, "Bo")],
    )
    assert_same_rows(
        spark.read.csv(f"{output_dir}/joined_names/left", header=True),
        [("left", "Ada"), ("left", "Bo")],
    )

    mtimes = get_data_file_mtimes(output_dir)
    assert first_batch_mtimes and first_batch_mtimes < mtimes
    assert_same_rows(
        run_desk_job(spark, str(staging_dir), output_dir, "desk_logins"), scorecard
    )
    assert get_data_file_mtimes(output_dir) == mtimes


def test_dates_are_parsed_and_repaired_with_custom_formats(
    spark, tmp_path, monkeypatch
):
    def failing_rename(*_args):
        raise OSError("stopped")

    staging_dir = tmp_path / "staged"
    output_dir = str(tmp_path / "output")
    long_name = "é" * 150
    write_staging_file(
        staging_dir / "agent_logins",
        "1.csv",
        f"1,{long_name},2024-01-07,9:00:00,,",
        "2,Bo,7-Jan-24,,,",
        "3,Bo,soon,,,",
    )
    write_staging_file(
        staging_dir / "agent_performance", "1.csv", "1,2/1/2024,Bo,5,0:01:00,,,"
    )
    run_desk_job(
        spark,
        str(staging_dir),
        output_dir,
        database="desk",
        date_formats={PERFORMANCE.name: ["d/M/yyyy"]},
    )
    formats = {LOGINS.name: ["yyyy-MM-dd"], PERFORMANCE.name: ["M/d/yyyy"]}
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "rename", failing_rename)
        repair_desk_dates(spark, output_dir, formats, "desk")
    assert_same_rows(
        spark.sql("SELECT count(*), count(login_date) FROM desk.agentlogin"), [(3, 1)]
    )

    assert repair_desk_dates(spark, output_dir, formats, "desk")[
        LOGINS.name
    ] == Counter(repaired=1, undated=1)
    mtimes = get_data_file_mtimes(output_dir)
    assert repair_desk_dates(spark, output_dir, formats, "desk")[
        LOGINS.name
    ] == Counter(repaired=0, undated=1)
    assert get_data_file_mtimes(output_dir) == mtimes
    expected_logins = [(long_name, datetime(2024, 1, 7, 9)), ("Bo", None), ("Bo", None)]
    assert_same_rows(
        spark.sql("SELECT agent, login_time FROM desk.agentlogin"), expected_logins
    )
    assert_same_rows(
        spark.sql("SELECT report_date FROM desk.agentperformance"),
        [(date(2024, 1, 2),)],
    )
    run_desk_job(spark, str(staging_dir), output_dir, "desk.by_agent")
    assert_same_rows(
        spark.sql("SELECT agent, login_time FROM desk.by_agent"), expected_logins
    )


def test_export_overwrites_previous_output(spark, awkward_tables, tmp_path):
    logins, performance = (
        dataset.typed(read_table(spark, awkward_tables, dataset.name))
        for dataset in (LOGINS, PERFORMANCE)
    )
    joins.export_joined_rows(logins, performance, "left", str(tmp_path))
    exported_df = joins.export_joined_rows(logins, performance, "inner", str(tmp_path))
    assert_same_rows(
        exported_df, joins.join_sessions_with_reports(logins, performance, "inner")
    )


def test_logins_are_bucketed_by_date(spark, tables):
    stored_df = queries.logins_partitioned_bucketed(spark, tables)
    assert_same_rows(
        stored_df.drop("bucket"),
        fetch_sql_rows(tables, expected_sql.LOGINS_PARTITIONED_BY_AGENT),
    )
    assert stored_df.where("NOT bucket <=> pmod(hash(login_date), 4)").count() == 0


def test_layout_is_registered_in_catalog_and_enables_partition_pruning(
    spark, awkward_tables, tmp_path
):
    logins = LOGINS.typed(read_table(spark, awkward_tables, LOGINS.name))
    stored_df = layouts.write_partitioned_by_agent(
        logins, str(tmp_path), "laid_out", date_buckets=4, rows_per_task=10
    )
    columns = spark.catalog.listColumns("laid_out")
    assert [column.name for column in columns if column.isPartition] == ["agent"]
    assert [column.name for column in columns if column.isBucket] == ["login_date"]
    single_agent_df = stored_df.where(col("agent") == "a/b=c")
    assert "InMemoryFileIndex(1 paths)" in get_executed_plan(single_agent_df)
    assert single_agent_df.count() == logins.where(col("agent") == "a/b=c").count() > 0


def test_local_table_has_one_file_per_agent_and_bucket(spark, tmp_path):
    staging_dir = tmp_path / "staged"
    output_dir = tmp_path / "output"
    sessions = [
        f"{day},{agent},{day}-Jan-24,,,"
        for agent in ("Ada", "Bo")
        for day in range(1, 29)
    ]
    write_staging_file(staging_dir / "agent_logins", "1.csv", *sessions)
    write_staging_file(staging_dir / "agent_performance", "1.csv")
    run_desk_job(spark, str(staging_dir), str(output_dir), "few_files")
    assert (
        sum(path.is_file() for path in (output_dir / "logins_by_agent").rglob("*"))
        == 2 * layouts.DATE_BUCKETS
    )
    with session_settings(
        spark, {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}
    ):
        single_day_df = (
            spark.table("few_files")
            .where(col("login_date") == date(2024, 1, 7))
            .select("agent", "slno")
        )
        assert "SelectedBucketsCount: 1 out of 4" in get_executed_plan(single_day_df)
        assert_same_rows(single_day_df, [("Ada", 7), ("Bo", 7)])


@pytest.mark.parametrize(
    "writers", [[layouts._write_with_hadoop], [layouts._write_with_arrow] * 2]
)
def test_writers_preserve_names_and_buckets_without_duplicates_on_retry(
    spark, tmp_path, monkeypatch, writers
):
    monkeypatch.setattr(
        layouts, "_write_with_arrow", lambda *args: [write(*args) for write in writers]
    )
    names = [
        "Ada",
        "ada",
        " Bo ",
        "a/b=c",
        "%41+",
        "../up",
        "é?#[*]{'\"}^\\:\t\n",
        "é" * 150,
        "",
        None,
    ]
    days = ["7-Jan-24", "8-Jan-24", "9-Jan-24", None] * 2
    rows = [
        (1, name, day, "9:00:00", None, "1:00:00") for name in names for day in days
    ]
    logins = LOGINS.typed(create_df(spark, rows, LOGINS.name))
    stored_df = layouts.write_partitioned_by_agent(
        logins, str(tmp_path / "a b"), date_buckets=4, rows_per_task=5
    )
    expected_df = logins.withColumn("agent", nullif("agent", lit(""))).select(
        *stored_df.columns
    )
    bucket = pmod(F.hash("login_date"), lit(4))
    assert_same_rows(
        stored_df.withColumn("bucket", layouts.bucket_id_from_file_name()),
        expected_df.withColumn("bucket", bucket),
    )


@pytest.mark.parametrize(
    "query", [queries.logins_partitioned_by_agent, queries.logins_partitioned_bucketed]
)
def test_full_scan_does_not_launch_one_task_per_agent(spark, tmp_path, query):
    rows = [
        (agent, f"Agent {agent}", f"{day}-Jan-24", None, None, None)
        for agent in range(200)
        for day in range(1, 9)
    ]
    tables = write_tables(tmp_path, agent_logins=rows)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", tables)
    try:
        assert len(query(spark.newSession(), tables).collect()) == len(rows)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(tables))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) <= 2 * sc.defaultParallelism


def test_rows_with_unparseable_values_are_quarantined_unchanged(spark, tmp_path):
    valid_rows = [
        (1, "Ada", "7-Jan-24", "9:00:00", None, "30:00:00"),
        (2, None, None, None, None, None),
    ]
    invalid_rows = [
        (3, "Ada", "", "9:00:00", None, None),
        (4, " Bo", None, "24:00:00", None, "1:00:00"),
    ] * 2
    quality.quarantine_unreadable(
        LOGINS, create_df(spark, valid_rows + invalid_rows, LOGINS.name), str(tmp_path)
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/agent_logins"), invalid_rows)


def test_late_arriving_session_merges_two_stored_shifts(spark, tmp_path):
    def run_shift_tracking():
        login_stream = LOGINS.typed(
            stream_csv(spark, f"{tmp_path}/logins", SCHEMAS[LOGINS.name])
        )
        return presence.track_shifts(spark, login_stream, f"{tmp_path}/job")

    write_staging_file(
        tmp_path / "logins",
        "1.csv",
        "1,Ada,7-Jan-24,8:00:00,,1:00:00",
        "2,Ada,7-Jan-24,10:00:00,,1:00:00",
    )
    assert run_shift_tracking().count() == 2
    write_staging_file(
        tmp_path / "logins",
        "2.csv",
        "3,Ada,7-Jan-24,9:30:00,,0:00:00",
        "4,Ada,7-Jan-24,11:30:01,,0:00:00",
    )
    run_shift_tracking()
    remove_last_commit(f"{tmp_path}/job/progress")
    just_past_max_gap = datetime(2024, 1, 7, 11, 30, 1)
    merged_shift = ("Ada", datetime(2024, 1, 7, 8), datetime(2024, 1, 7, 11), 3)
    assert_same_rows(
        run_shift_tracking(),
        [merged_shift, ("Ada", just_past_max_gap, just_past_max_gap, 1)],
    )


def test_name_clusters_match_brute_force(spark, tables):
    name_rows = fetch_sql_rows(
        tables,
        "SELECT agent FROM agent_logins UNION ALL SELECT agent FROM agent_performance",
    )
    counts = Counter(name for (name,) in name_rows if name is not None)
    normalized = {
        name: re.sub(" +", " ", name.encode().lower().decode()).strip(" ")
        for name in counts
    }
    edges = [
        (a, b)
        for a, b in itertools.combinations(counts, 2)
        if brute_force.edit_distance(normalized[a], normalized[b]) <= 1
    ]
    expected = [
        (
            name,
            counts[name],
            min(cluster, key=lambda candidate: (-counts[candidate], candidate)),
            len(cluster),
        )
        for cluster in brute_force.components(counts, edges)
        for name in cluster
    ]
    assert_same_rows(queries.agent_name_clusters(spark, tables), expected)


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, tables):
    values_by_week = dict(
        fetch_sql_rows(
            tables,
            f"""SELECT date_trunc('week', report_date)::DATE, list(resolution_seconds ORDER BY resolution_seconds)
            FROM ({expected_sql.AGENT_PERFORMANCE_LOAD})
            WHERE total_chats > 0 AND report_date IS NOT NULL AND resolution_seconds IS NOT NULL GROUP BY ALL""",
        )
    )
    actual = queries.approx_resolution_percentiles(spark, tables).collect()
    assert_same_rows(
        [row[:2] for row in actual],
        [(week, len(values)) for week, values in values_by_week.items()],
    )
    for week, count, *estimates in actual:
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert estimate in values_by_week[week][min_rank - 1 : max_rank]


def test_every_holdout_report_gets_a_prediction_in_range(spark, tables):
    predictions = queries.agent_rating_model(spark, tables).collect()
    holdout_rows = fetch_sql_rows(
        tables,
        f"""SELECT slno, agent, report_date, rating FROM ({expected_sql.AGENT_PERFORMANCE_LOAD})
        WHERE feedback > 0 AND rating BETWEEN 1 AND 5
            AND total_chats + response_seconds + resolution_seconds IS NOT NULL
        QUALIFY report_date > max(report_date) OVER () - 14""",
    )
    assert_same_rows([row[:-1] for row in predictions], holdout_rows)
    assert all(1 <= row.predicted_rating <= 5 for row in predictions)


def test_saved_rating_model_beats_mean_baseline_without_label_leakage(
    spark, large_tables, tmp_path
):
    performance = PERFORMANCE.typed(read_table(spark, large_tables, PERFORMANCE.name))
    predictions_df, _ = models.predict_latest_ratings(performance, f"{tmp_path}/model")
    holdout = predictions_df.toPandas()
    baseline_sql = f"""SELECT avg(rating) FROM ({expected_sql.AGENT_PERFORMANCE_LOAD})
        WHERE feedback > 0 AND rating BETWEEN 1 AND 5 AND report_date < DATE '{holdout.report_date.min()}'"""
    ((mean,),) = fetch_sql_rows(large_tables, baseline_sql)
    assert np.linalg.norm(
        holdout.rating - holdout.predicted_rating
    ) <= 0.8 * np.linalg.norm(holdout.rating - mean)

    is_holdout = (
        col("report_date") >= predictions_df.agg(F.min("report_date")).first()[0]
    )
    flipped_df = performance.withColumn(
        "rating", when(is_holdout, 6 - col("rating")).otherwise(col("rating"))
    )
    models.predict_latest_ratings(flipped_df, f"{tmp_path}/blind")
    rescored_df = PipelineModel.load(f"{tmp_path}/blind").transform(
        models.filter_rated_reports(performance).where(is_holdout)
    )
    assert_same_rows(rescored_df.select(predictions_df.columns), predictions_df)


def test_every_active_agent_is_assigned_a_segment(spark, tables):
    agents = queries.agent_segments(spark, tables).collect()
    expected_means = fetch_sql_rows(
        tables,
        f"""SELECT agent, avg(total_chats), avg(response_seconds), avg(resolution_seconds)
        FROM ({expected_sql.AGENT_PERFORMANCE_LOAD})
        WHERE agent IS NOT NULL AND total_chats > 0 AND response_seconds + resolution_seconds IS NOT NULL
        GROUP BY ALL""",
    )
    assert_same_rows([row[:-1] for row in agents], expected_means)
    assert {row.segment for row in agents} <= {0, 1, 2, 3}


def test_segments_have_low_within_cluster_variance(spark, large_tables):
    agents = queries.agent_segments(spark, large_tables).collect()
    features, segments = np.log1p([row[1:4] for row in agents]), np.array(
        [row.segment for row in agents]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(4)]
    )
    assert ((features - centroids[segments]) ** 2).sum() <= 0.4 * (features**2).sum()
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() >= 0.95


@pytest.mark.parametrize("chats", [[3], [3, 3, 3], [3, 9], [3, 3, 9, 9, 20]])
def test_agents_with_identical_features_share_a_segment(spark, chats):
    rows = [
        (1, None, f"Agent {n}", count, "0:01:00", "0:09:00", None, None)
        for n, count in enumerate(chats)
    ]
    agents = models.segment_agents(
        PERFORMANCE.typed(create_df(spark, rows, PERFORMANCE.name))
    ).collect()
    assert len(agents) == len(chats)
    assert len({(row.avg_chats, row.segment) for row in agents}) == len(set(chats))
    assert len({row.segment for row in agents}) == len(set(chats))


@pytest.mark.parametrize(
    ("earlier", "expected"), [([], 3.0), ([4.0], 4.0), ([2.0, 5.0], 3.5)]
)
def test_rating_model_handles_little_or_no_training_data(
    spark, tmp_path, earlier, expected
):
    dated_ratings = [("1/1/2024", rating) for rating in earlier] + [("3/1/2024", 1.0)]
    rows = [
        (1, day, "Ada", 3, "0:01:00", "0:09:00", rating, 1)
        for day, rating in dated_ratings
    ]
    performance = PERFORMANCE.typed(create_df(spark, rows, PERFORMANCE.name))
    predictions_df, _ = models.predict_latest_ratings(performance, f"{tmp_path}/model")
    assert predictions_df.first().predicted_rating == pytest.approx(expected)
