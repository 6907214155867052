"""Join logins with performance reports on agent name and export the results as CSV."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit, when

from tallyworks.operators.skew import grid_join
from tallyworks.plans.concurrency import run_concurrently
from tallyworks.plans.workspace import materialized
from tallyworks.sources.csv_files import read_csv, write_csv


def join_sessions_with_reports(
    logins: DataFrame, performance: DataFrame, how: str
) -> DataFrame:
    """Join typed sessions and reports many-to-many on ``agent``. ``how`` is ``inner``, ``left`` or ``right``."""
    return grid_join(
        _select_login_columns(logins),
        _select_performance_columns(performance),
        "agent",
        how,
    )


def export_joined_rows(
    logins: DataFrame, performance: DataFrame, how: str, folder: str
) -> DataFrame:
    """Overwrite ``folder/HOW`` with the result of :func:`join_sessions_with_reports` and read it back."""
    inputs = _select_login_columns(logins), _select_performance_columns(performance)
    # Cast to string before the join so that values are formatted once per input row, not once per joined row.
    sessions, reports = (
        df.select(*(col(name).cast("string") for name in df.columns)) for df in inputs
    )
    write_csv(
        grid_join(sessions, reports, "agent", how), f"{folder}/{how}", "overwrite"
    )
    return read_csv(
        logins.sparkSession,
        f"{folder}/{how}",
        inputs[0].join(inputs[1], "agent").schema,
    )


def export_joined_names(
    logins: DataFrame, performance: DataFrame, folder: str
) -> DataFrame:
    """Overwrite ``folder/HOW`` with the distinct login-side agent names for each join type and read them back.

    The result depends only on which tables contain each name, so the many-to-many join is never computed.
    In the right join, all unmatched reports collapse into a single null name.
    """
    spark = logins.sparkSession
    agents = logins.select("agent", lit(True).alias("is_login")).union(
        performance.select("agent", lit(False))
    )
    presence_flags = agents.groupBy("agent").agg(
        bool_or("is_login").alias("logged_in"),
        bool_or(~col("is_login")).alias("reported"),
    )
    is_matched = col("agent").isNotNull() & col("logged_in") & col("reported")
    with materialized(presence_flags) as names:
        names_by_join_type = {
            "inner": names.filter(is_matched),
            "left": names.filter("logged_in"),
            "right": names.filter("reported")
            .select(when(is_matched, col("agent")).alias("agent"))
            .distinct(),
        }
        # Without the join_kind column, a null name would be written as an empty line, which CSV readers skip.
        labelled = {
            how: df.select(lit(how).alias("join_kind"), "agent")
            for how, df in names_by_join_type.items()
        }
        write_tasks = (
            partial(write_csv, df, f"{folder}/{how}", "overwrite")
            for how, df in labelled.items()
        )
        run_concurrently(spark, *write_tasks)
    return read_csv(
        spark,
        [f"{folder}/{how}" for how in names_by_join_type],
        "join_kind string, agent string",
    )


def _select_login_columns(logins: DataFrame) -> DataFrame:
    return logins.select(
        "agent",
        col("slno").alias("login_slno"),
        "login_date",
        "login_time",
        "logout_time",
        "duration_seconds",
    )


def _select_performance_columns(performance: DataFrame) -> DataFrame:
    metric_cols = [
        "total_chats",
        "response_seconds",
        "resolution_seconds",
        "rating",
        "feedback",
    ]
    return performance.select(
        "agent", col("slno").alias("perf_slno"), "report_date", *metric_cols
    )
