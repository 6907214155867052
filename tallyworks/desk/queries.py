"""Support-desk jobs and reports that run on the staged tables in ``sf_dir``."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, hour, lit

from tallyworks.desk import joins, layouts, models, presence, quality, reports
from tallyworks.desk.job import load_desk_tables, repair_desk_dates, run_desk_job
from tallyworks.desk.loading import LOGINS, PERFORMANCE, ExportSpec
from tallyworks.desk.typed_tables import TypedTable
from tallyworks.plans.concurrency import run_concurrently
from tallyworks.plans.workspace import new_scratch_path
from tallyworks.sources.csv_files import write_csv
from tallyworks.sources.tables import read_table, stream_table

logger = logging.getLogger(__name__)

# Date formats the desk exports have used over time, in order of parsing precedence.
KNOWN_DATE_FORMATS = {
    LOGINS.name: ["d-MMM-yy", "d MMM yy", "yyyy-MM-dd"],
    PERFORMANCE.name: ["M/d/yyyy", "d/M/yyyy", "yyyy-MM-dd"],
}


def _read_logins(spark: SparkSession, sf_dir: str) -> DataFrame:
    return LOGINS.typed(read_table(spark, sf_dir, LOGINS.name))


def _read_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    return PERFORMANCE.typed(read_table(spark, sf_dir, PERFORMANCE.name))


def _stage_as_csv(spark: SparkSession, sf_dir: str, *exports: ExportSpec) -> str:
    staging_dir = new_scratch_path(spark, "desk-staged")
    tables = {export.name: read_table(spark, sf_dir, export.name) for export in exports}
    run_concurrently(
        spark,
        *(
            partial(write_csv, df, f"{staging_dir}/{name}")
            for name, df in tables.items()
        ),
    )
    return staging_dir


def _load_typed_table(
    spark: SparkSession, sf_dir: str, export: ExportSpec
) -> DataFrame:
    table = TypedTable(spark, export, new_scratch_path(spark, "desk"))
    table.load_new_files(_stage_as_csv(spark, sf_dir, export))
    return table.read()


def _run_join_export(spark: SparkSession, sf_dir: str, how: str) -> DataFrame:
    output_dir = new_scratch_path(spark, f"desk-{how}-join")
    return joins.export_joined_rows(
        _read_logins(spark, sf_dir), _read_performance(spark, sf_dir), how, output_dir
    )


def agent_logins_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the login export as CSV files and load it into a typed table."""
    return _load_typed_table(spark, sf_dir, LOGINS)


def agent_performance_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the performance export as CSV files and load it into a typed table."""
    return _load_typed_table(spark, sf_dir, PERFORMANCE)


def support_desk_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the desk job end to end and return each agent's working days, chats, feedback and rating."""
    return run_desk_job(
        spark,
        _stage_as_csv(spark, sf_dir, LOGINS, PERFORMANCE),
        new_scratch_path(spark, "desk"),
    )


def desk_dates_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill unparsed dates using all known formats and return every row of both tables with its date."""
    output_dir = new_scratch_path(spark, "desk")
    logins, performance = load_desk_tables(
        spark, _stage_as_csv(spark, sf_dir, LOGINS, PERFORMANCE), output_dir
    )
    for name, counts in repair_desk_dates(
        spark, output_dir, KNOWN_DATE_FORMATS
    ).items():
        logger.info(
            "%s: %d rows repaired, %d still undated",
            name,
            counts["repaired"],
            counts["undated"],
        )

    def select_dates(table: TypedTable, export: ExportSpec, time_col: str) -> DataFrame:
        return table.read_with_formats().select(
            lit(export.name).alias("source_table"),
            "slno",
            "agent",
            col(export.date_column).alias("work_date"),
            "date_format",
            col(time_col).alias("typed_time"),
        )

    return select_dates(logins, LOGINS, "login_time").union(
        select_dates(performance, PERFORMANCE, "response_time")
    )


def agent_join_names_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the login-side agent names from the inner, left and right joins of logins with reports."""
    output_dir = new_scratch_path(spark, "desk-joined-names")
    return joins.export_joined_names(
        _read_logins(spark, sf_dir), _read_performance(spark, sf_dir), output_dir
    )


def agent_inner_join_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the inner join of sessions and reports on agent."""
    return _run_join_export(spark, sf_dir, "inner")


def agent_left_join_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the left join of sessions and reports on agent, including unmatched sessions."""
    return _run_join_export(spark, sf_dir, "left")


def agent_right_join_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the right join of sessions and reports on agent, including unmatched reports."""
    return _run_join_export(spark, sf_dir, "right")


def logins_partitioned_by_agent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the typed logins partitioned by agent and read them back."""
    partitioned = layouts.write_partitioned_by_agent(
        _read_logins(spark, sf_dir), new_scratch_path(spark, "logins-by-agent")
    )
    return layouts.read_all_agents(partitioned)


def logins_partitioned_bucketed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the typed logins partitioned by agent with four date buckets, and return each row with its bucket ID."""
    output_dir = new_scratch_path(spark, "logins-bucketed")
    bucketed = layouts.write_partitioned_by_agent(
        _read_logins(spark, sf_dir), output_dir, date_buckets=layouts.DATE_BUCKETS
    )
    return layouts.read_all_agents(
        bucketed.withColumn("bucket", layouts.bucket_id_from_file_name())
    )


def agent_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct agent names in the login table."""
    return _read_logins(spark, sf_dir).select("agent").distinct()


def login_duration_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each session's agent and the hour component of its parsed duration."""
    return _read_logins(spark, sf_dir).select(
        "agent", hour("duration").alias("duration_hour")
    )


def desk_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the overall mean rating, total feedback, and total chats from reports with feedback."""
    return reports.totals(_read_performance(spark, sf_dir))


def agent_rating_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Band agents by mean rating: below 3.5, from 3.5 to 4, or above 4.5."""
    return reports.assign_rating_bands(_read_performance(spark, sf_dir))


def extreme_rating_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the daily reports rated below 3.5 or above 4.5."""
    return reports.filter_extreme_ratings(_read_performance(spark, sf_dir))


def top_rated_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the reports for each agent with a mean rating above 4.5."""
    return reports.count_top_rated_reports(_read_performance(spark, sf_dir))


def top_rated_feedback_total(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum the feedback received by agents with a mean rating above 4.5."""
    return reports.sum_top_rated_feedback(_read_performance(spark, sf_dir))


def agent_times_as_written(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the legacy weekly metrics: each agent's mean response and resolution timestamp divided by seven."""
    return reports.compute_legacy_weekly_times(_read_performance(spark, sf_dir))


def agent_weekly_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each agent's mean response and resolution time per week."""
    return reports.compute_weekly_times(_read_performance(spark, sf_dir))


def agent_weekly_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each agent's logged-in hours per week."""
    return reports.compute_weekly_hours(_read_logins(spark, sf_dir))


def agent_weekly_leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each agent's weekly rank by chat count, along with the previous week's rank."""
    return reports.build_weekly_leaderboard(_read_performance(spark, sf_dir))


def agent_daily_productivity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return chats per logged-in hour for each agent and day."""
    return reports.compute_daily_productivity(
        _read_logins(spark, sf_dir), _read_performance(spark, sf_dir)
    )


def approx_resolution_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return approximate p50, p90 and p99 resolution times per week."""
    return reports.estimate_resolution_percentiles(_read_performance(spark, sf_dir))


def desk_quality_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count null, parseable and unparseable values per date or time column, and quarantine unparseable rows."""
    quarantine_dir = new_scratch_path(spark, "desk-quarantine")
    logins, performance = (
        (export, read_table(spark, sf_dir, export.name))
        for export in (LOGINS, PERFORMANCE)
    )
    run_concurrently(
        spark,
        partial(quality.quarantine_unreadable, *logins, quarantine_dir),
        partial(quality.quarantine_unreadable, *performance, quarantine_dir),
    )
    return quality.audit_temporal_columns(*logins).union(
        quality.audit_temporal_columns(*performance)
    )


def agent_name_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each spelling of an agent's name to the most frequent one."""
    return quality.cluster_names(
        _read_logins(spark, sf_dir), _read_performance(spark, sf_dir)
    )


def desk_hourly_staffing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of agents online and their logged-in seconds per clock hour."""
    return presence.compute_hourly_staffing(_read_logins(spark, sf_dir))


def stream_agent_shifts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the login stream into work shifts, allowing gaps of up to 30 minutes."""
    login_stream = LOGINS.typed(stream_table(spark, sf_dir, LOGINS.name))
    return presence.track_shifts(
        spark, login_stream, new_scratch_path(spark, "desk-shifts")
    )


def agent_rating_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest two weeks' ratings with predictions from chat volume, response time and resolution time."""
    predictions, holdout_metric = models.predict_latest_ratings(
        _read_performance(spark, sf_dir), new_scratch_path(spark, "rating-model")
    )
    logger.info("Ratings: %s", holdout_metric)
    return predictions


def agent_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster agents into four segments by chat volume, response time and resolution time."""
    return models.segment_agents(_read_performance(spark, sf_dir))
