"""Reports over the typed login and performance tables.

Unless noted otherwise, names are matched exactly, duplicate rows are counted, and null names are grouped as one agent.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    dense_rank,
    desc,
    get,
    lit,
    percentile_approx,
    struct,
    try_divide,
    unix_date,
    when,
)

from tallyworks.functions.nulls import all_not_null, sum_or_zero
from tallyworks.functions.temporal import epoch_seconds, week_start
from tallyworks.operators.skew import salted_join
from tallyworks.plans.barriers import with_columns_evaluated_once

# The desk's rating bands: low is below the middle band, and there is a gap between middle and high.
MIDDLE_BAND = (3.5, 4.0)
HIGH_RATING_THRESHOLD = 4.5


def totals(performance: DataFrame) -> DataFrame:
    """Compute the overall mean rating, total feedback, and total chats from reports with feedback."""
    return performance.agg(
        avg("rating").alias("average_rating"),
        F.sum("feedback").alias("total_feedback"),
        F.sum(when(col("feedback") > 0, col("total_chats"))).alias(
            "chats_with_feedback"
        ),
    )


def build_scorecard(logins: DataFrame, performance: DataFrame) -> DataFrame:
    """Aggregate sessions, working days, chats, feedback and mean rating for each agent in either table."""
    login_metrics = logins.groupBy("agent").agg(
        count("*").alias("login_rows"),
        count_distinct("login_date").alias("working_days"),
    )
    performance_metrics = performance.select(
        "agent", "total_chats", "feedback", "rating"
    )
    return (
        login_metrics.unionByName(performance_metrics, allowMissingColumns=True)
        .groupBy("agent")
        .agg(
            sum_or_zero("login_rows").alias("login_rows"),
            sum_or_zero("working_days").alias("working_days"),
            F.sum("total_chats").alias("total_chats"),
            F.sum("feedback").alias("total_feedback"),
            avg("rating").alias("avg_rating"),
        )
    )


def assign_rating_bands(performance: DataFrame) -> DataFrame:
    """Label each agent's mean rating as ``low``, ``middle`` or ``high``, dropping agents that fall between bands."""
    mean = col("avg_rating")
    band = (
        when(mean < MIDDLE_BAND[0], "low")
        .when(mean <= MIDDLE_BAND[1], "middle")
        .when(mean > HIGH_RATING_THRESHOLD, "high")
    )
    return (
        _aggregate_by_agent(performance)
        .select("agent", mean, band.alias("band"))
        .filter(all_not_null("band"))
    )


def filter_extreme_ratings(performance: DataFrame) -> DataFrame:
    """Return the individual reports whose rating is in the ``low`` or ``high`` band."""
    is_low = col("rating") < MIDDLE_BAND[0]
    is_high = col("rating") > HIGH_RATING_THRESHOLD
    return performance.filter(is_low | is_high).select(
        "agent", "rating", when(is_low, "low").otherwise("high").alias("band")
    )


def count_top_rated_reports(performance: DataFrame) -> DataFrame:
    """Count the reports for each agent with a high mean rating, omitting the agent column."""
    return _get_top_rated_agents(performance).select("report_rows")


def sum_top_rated_feedback(performance: DataFrame) -> DataFrame:
    """Count the agents with a high mean rating and sum their feedback."""
    return _get_top_rated_agents(performance).agg(
        count("*").alias("agents"), sum_or_zero("feedback").alias("total_feedback")
    )


def _aggregate_by_agent(performance: DataFrame) -> DataFrame:
    return performance.groupBy("agent").agg(
        avg("rating").alias("avg_rating"),
        count("*").alias("report_rows"),
        F.sum("feedback").alias("feedback"),
    )


def _get_top_rated_agents(performance: DataFrame) -> DataFrame:
    return _aggregate_by_agent(performance).filter(
        col("avg_rating") > HIGH_RATING_THRESHOLD
    )


def compute_legacy_weekly_times(performance: DataFrame) -> DataFrame:
    """Compute each agent's mean response and resolution timestamp, in epoch seconds, divided by seven.

    These values are neither durations nor grouped by week. They exist for reconciliation with legacy reports
    that used this formula; use :func:`compute_weekly_times` for actual weekly averages.
    """
    return performance.groupBy("agent").agg(
        (avg(epoch_seconds(col("response_time"))) / 7).alias("weekly_response_time"),
        (avg(epoch_seconds(col("resolution_time"))) / 7).alias(
            "weekly_resolution_time"
        ),
    )


def compute_weekly_times(performance: DataFrame) -> DataFrame:
    """Compute each agent's mean response and resolution time per week, in seconds."""
    return (
        with_week_start(performance, "report_date")
        .groupBy("agent", "week_start")
        .agg(
            avg("response_seconds").alias("avg_response_seconds"),
            avg("resolution_seconds").alias("avg_resolution_seconds"),
        )
    )


def compute_weekly_hours(logins: DataFrame) -> DataFrame:
    """Compute each agent's logged-in hours per week, attributing each session entirely to its login week."""
    hours = F.sum("duration_seconds") / 3600
    return (
        with_week_start(logins, "login_date")
        .groupBy("agent", "week_start")
        .agg(hours.alias("hours"))
    )


def build_weekly_leaderboard(performance: DataFrame) -> DataFrame:
    """Rank non-null agents by weekly chat count and include their rank for the previous week.

    Ranking each week's distinct totals instead of its agents keeps the window partitions small at any scale:
    n distinct totals require about n^2 / 2 chats.
    """
    weekly_totals = (
        with_week_start(
            performance.filter(all_not_null("agent", "total_chats")), "report_date"
        )
        .groupBy("week_start", "agent")
        .agg(F.sum("total_chats").alias("chats"))
        .withColumn("total", struct("week_start", "chats"))
    )
    rank = dense_rank().over(Window.partitionBy("week_start").orderBy(desc("chats")))
    ranked_totals = (
        weekly_totals.drop("agent").distinct().select("total", rank.alias("place"))
    )
    previous_week_window = (
        Window.partitionBy("agent")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return salted_join(weekly_totals, ranked_totals, "total").select(
        "week_start",
        "agent",
        "chats",
        "place",
        F.max("place").over(previous_week_window).alias("previous_place"),
    )


def estimate_resolution_percentiles(
    performance: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate weekly p50, p90 and p99 resolution times, with a relative rank error of 1 / ``accuracy``."""
    reports_with_chats = with_week_start(
        performance.filter(col("total_chats") > 0), "report_date"
    )
    weekly_stats = reports_with_chats.groupBy("week_start").agg(
        count("resolution_seconds").alias("reports"),
        percentile_approx("resolution_seconds", [0.5, 0.9, 0.99], accuracy).alias(
            "estimates"
        ),
    )
    percentile_cols = ["p50_seconds", "p90_seconds", "p99_seconds"]
    return weekly_stats.filter(col("reports") > 0).select(
        "week_start",
        "reports",
        *(
            get("estimates", index).alias(name)
            for index, name in enumerate(percentile_cols)
        )
    )


def compute_daily_productivity(logins: DataFrame, performance: DataFrame) -> DataFrame:
    """Compute chats per logged-in hour for each non-null agent and day, including days present in only one table."""
    sessions = logins.select(
        "agent",
        col("login_date").alias("work_date"),
        "duration_seconds",
        lit(True).alias("is_login"),
    )
    reports = performance.select(
        "agent",
        col("report_date").alias("work_date"),
        "total_chats",
        lit(False).alias("is_login"),
    )
    combined = sessions.unionByName(reports, allowMissingColumns=True)
    daily_totals = (
        with_columns_evaluated_once(combined, work_date=col("work_date"))
        .filter(all_not_null("agent", "work_date"))
        .groupBy("agent", "work_date")
        .agg(
            count_if("is_login").alias("login_rows"),
            count_if(~col("is_login")).alias("report_rows"),
            F.sum("duration_seconds").alias("logged_seconds"),
            F.sum("total_chats").alias("chats"),
        )
    )
    return daily_totals.withColumn(
        "chats_per_hour", try_divide(col("chats") * 3600.0, "logged_seconds")
    )


def with_week_start(df: DataFrame, date_col: str) -> DataFrame:
    """Add ``week_start``, the Monday on or before ``date_col``, and drop rows with a null date."""
    return with_columns_evaluated_once(df, week_start=week_start(col(date_col))).filter(
        all_not_null("week_start")
    )
