"""Define the two staged support desk exports and parse their string columns into typed tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyworks.functions.temporal import (
    MONTH_FIRST_FORMAT,
    NAMED_MONTH_FORMAT,
    combine_date_and_time,
    clock_seconds,
    month_first_date,
    named_month_date,
    span_seconds,
)

TextParser = Callable[[Column], Column]


def type_logins(
    staged: DataFrame, read_date: TextParser = named_month_date, *carried: str
) -> DataFrame:
    """Parse a login export, passing ``carried`` columns through. Unparseable values become null; no rows are dropped.

    ``login_time``, ``logout_time`` and ``duration`` are timestamps on the login date, so ``duration`` cannot
    represent 24 hours or more. ``duration_seconds`` holds the actual session duration.
    """
    with_date = staged.withColumn("login_date", read_date(col("login_date")))
    time_cols = ["login_time", "logout_time", "duration"]
    return with_date.select(
        "slno",
        "agent",
        "login_date",
        *(
            combine_date_and_time(col("login_date"), col(name)).alias(name)
            for name in time_cols
        ),
        span_seconds(col("duration")).alias("duration_seconds"),
        *carried,
    )


def type_performance(
    staged: DataFrame, read_date: TextParser = month_first_date, *carried: str
) -> DataFrame:
    """Parse a performance export, keeping each duration both as a timestamp on the report date and in seconds."""
    with_date = staged.withColumn("report_date", read_date(col("report_date")))
    time_cols = ["response_time", "resolution_time"]
    return with_date.select(
        "slno",
        "report_date",
        "agent",
        "total_chats",
        *(
            combine_date_and_time(col("report_date"), col(name)).alias(name)
            for name in time_cols
        ),
        "rating",
        "feedback",
        span_seconds(col("response_time")).alias("response_seconds"),
        span_seconds(col("resolution_time")).alias("resolution_seconds"),
        *carried,
    )


@dataclass(frozen=True)
class ExportSpec:
    """A staged export's names, default date format, type conversion function and per-column date and time parsers."""

    name: str
    sql_name: str
    date_column: str
    date_format: str
    typed: Callable[..., DataFrame]
    readers: Mapping[str, TextParser]


LOGINS = ExportSpec(
    "agent_logins",
    "agentlogin",
    "login_date",
    NAMED_MONTH_FORMAT,
    type_logins,
    {
        "login_date": named_month_date,
        "login_time": clock_seconds,
        "logout_time": clock_seconds,
        "duration": span_seconds,
    },
)
PERFORMANCE = ExportSpec(
    "agent_performance",
    "agentperformance",
    "report_date",
    MONTH_FIRST_FORMAT,
    type_performance,
    {
        "report_date": month_first_date,
        "response_time": span_seconds,
        "resolution_time": span_seconds,
    },
)
EXPORTS = [LOGINS, PERFORMANCE]
