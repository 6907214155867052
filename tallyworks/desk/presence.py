"""Hourly staffing and work shifts derived from agent login sessions.

A session ends at its login time plus its duration; the logout time is ignored.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
)

from tallyworks.functions.nulls import all_not_null
from tallyworks.functions.temporal import (
    epoch_seconds,
    from_epoch_seconds,
    seconds_between,
)
from tallyworks.plans.barriers import with_columns_evaluated_once
from tallyworks.sources.upsert_table import UpsertTable
from tallyworks.streaming.upserts import upsert_stream

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MAX_BREAK_SECONDS = 30 * 60


def compute_hourly_staffing(logins: DataFrame) -> DataFrame:
    """Compute the number of agents online and their logged-in seconds per clock hour, counting overlaps once.

    Overlaps are removed per agent and day after merging sessions that start in the same second, so a window
    partition has at most 86,400 rows, even for a shared account.
    """
    per_start = (
        _split_intervals(_get_session_intervals(logins), SECONDS_PER_DAY, "day")
        .groupBy("agent", "day", "start")
        .agg(F.max("end").alias("end"))
    )
    preceding_window = (
        Window.partitionBy("agent", "day")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    disjoint_intervals = per_start.withColumn(
        "start", greatest("start", F.max("end").over(preceding_window))
    )
    per_agent = (
        _split_intervals(disjoint_intervals, SECONDS_PER_HOUR, "hour")
        .groupBy("agent", "day", "hour")
        .agg(F.sum(col("end") - col("start")).alias("seconds"))
    )
    hourly = per_agent.groupBy("hour").agg(
        count("*").alias("agents_online"), F.sum("seconds").alias("agent_seconds")
    )
    return hourly.select(
        from_epoch_seconds(col("hour") * SECONDS_PER_HOUR).alias("hour_start"),
        "agents_online",
        "agent_seconds",
    )


def sessions_to_shifts(logins: DataFrame) -> DataFrame:
    """Convert each valid session to a single-session shift, as input for :func:`merge_shifts`."""
    return _get_session_intervals(logins).select(
        "agent",
        from_epoch_seconds(col("start")).alias("shift_start"),
        from_epoch_seconds(col("end")).alias("shift_end"),
        lit(1).cast("bigint").alias("sessions"),
    )


def merge_shifts(
    shifts: DataFrame, longest_break: int = MAX_BREAK_SECONDS
) -> DataFrame:
    """Merge each agent's shifts that overlap or are at most ``longest_break`` seconds apart.

    Shifts that start in the same time slot of that length always merge, so they are pre-aggregated before the
    shuffle. This limits an agent's window partition to one row per slot, regardless of the session count.
    """
    agg_exprs = [
        F.min("shift_start").alias("shift_start"),
        F.max("shift_end").alias("shift_end"),
        F.sum("sessions").alias("sessions"),
    ]
    slot = floor(epoch_seconds(col("shift_start")) / longest_break)
    agent_window = Window.partitionBy("agent").orderBy("slot")
    latest_end = F.max("shift_end").over(
        agent_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        shifts.groupBy("agent", slot.alias("slot"))
        .agg(*agg_exprs)
        .withColumn(
            "after_break",
            seconds_between(latest_end, col("shift_start")) > longest_break,
        )
        .withColumn(
            "shift",
            count_if("after_break").over(
                agent_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("agent", "shift")
        .agg(*agg_exprs)
        .drop("shift")
    )


def track_shifts(
    spark: SparkSession,
    login_stream: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Upsert a stream of typed logins into the shift table in ``output_dir`` and return that table.

    A session can arrive arbitrarily late and bridge two stored shifts, so a watermark cannot finalise a shift.
    The table itself therefore holds the state, and each micro-batch adds only its own shifts.
    """
    shifts = sessions_to_shifts(login_stream)
    table = UpsertTable(
        spark, f"{output_dir}/shifts", shifts.schema, merge_shifts, max_pending=16
    )
    upsert_stream(shifts, table, f"{output_dir}/progress", trigger_interval)
    return table.read()


def _get_session_intervals(logins: DataFrame) -> DataFrame:
    """Return each session's ``agent`` with ``start`` and ``end`` in epoch seconds, dropping rows where any is null."""
    intervals = with_columns_evaluated_once(
        logins,
        start=epoch_seconds(col("login_time")),
        end=col("start") + col("duration_seconds"),
    )
    return intervals.filter(all_not_null("agent", "end")).select(
        "agent", "start", "end"
    )


def _split_intervals(
    intervals: DataFrame, period_seconds: int, period_col: str
) -> DataFrame:
    """Split non-empty intervals at multiples of ``period_seconds``, adding the period index as ``period_col``."""
    periods = sequence(
        floor(col("start") / period_seconds), floor((col("end") - 1) / period_seconds)
    )
    exploded = intervals.filter(col("end") > col("start")).withColumn(
        period_col, explode(periods)
    )
    return exploded.withColumns(
        {
            "start": greatest("start", col(period_col) * period_seconds),
            "end": least("end", (col(period_col) + 1) * period_seconds),
        }
    )
