"""DuckDB SQL that states the result of each desk query independently; the tests compare the two."""


def _seconds_sql(column: str, hours: str) -> str:
    parts = (
        f"TRY_CAST(split_part({column}, ':', {n}) AS BIGINT) * {60 ** (3 - n)}"
        for n in (1, 2, 3)
    )
    return rf"CASE WHEN regexp_full_match({column}, '({hours}):[0-5]\d:[0-5]\d') THEN {' + '.join(parts)} END"


def _time_of_day_seconds_sql(column: str) -> str:
    return _seconds_sql(column, r"[01]?\d|2[0-3]")


def _duration_seconds_sql(column: str) -> str:
    return _seconds_sql(column, r"\d{1,3}")


def _timestamp_sql(date: str, column: str) -> str:
    return f"({date})::TIMESTAMP + to_seconds({_time_of_day_seconds_sql(column)}) AS {column}"


def _agent_join_sql(how: str) -> str:
    return f"""
        SELECT agent, l.slno AS login_slno, login_date, login_time, logout_time, duration_seconds,
            p.slno AS perf_slno, report_date, total_chats, response_seconds, resolution_seconds, rating, feedback
        FROM ({AGENT_LOGINS_LOAD}) l {how} JOIN ({AGENT_PERFORMANCE_LOAD}) p USING (agent)"""


def _column_audit_sql(table: str, column: str, value: str) -> str:
    return f"""
        SELECT '{table}' AS source_table, '{column}' AS column_name, count(*) - count({column}) AS null_cells,
            count({value}) AS readable_cells, count({column}) - count({value}) AS unreadable_cells
        FROM {table}"""


def _date_backfill_sql(table: str, time: str, readings: dict[str, str]) -> str:
    work_date = f"coalesce({', '.join(readings.values())})"
    winner = " ".join(
        f"WHEN ({date}) IS NOT NULL THEN '{name}'" for name, date in readings.items()
    )
    return f"""
        SELECT '{table}' AS source_table, slno, agent, {work_date} AS work_date, CASE {winner} END AS date_format,
            work_date::TIMESTAMP + to_seconds({_time_of_day_seconds_sql(time)}) AS typed_time
        FROM {table}"""


def _iso_date_sql(column: str) -> str:
    return rf"""CASE WHEN regexp_full_match({column}, '\d\d\d\d-\d\d-\d\d') AND {column} NOT LIKE '0000%'
        THEN TRY_CAST({column} AS DATE) END"""


_LOGIN_DATE = r"""CASE WHEN regexp_full_match(login_date, '\d{1,2}-[A-Za-z]{3}-\d\d')
    THEN try_strptime(login_date[:-3] || '20' || login_date[-2:], '%d-%b-%Y')::DATE END"""
_REPORT_DATE = r"""CASE WHEN regexp_full_match(report_date, '\d{1,2}/\d{1,2}/\d{4}') AND report_date NOT LIKE '%0000'
    THEN try_strptime(report_date, '%m/%d/%Y')::DATE END"""
_TOP_RATED = "FROM agent_performance GROUP BY agent HAVING avg(rating::DOUBLE) > 4.5"

AGENT_LOGINS_LOAD = f"""
    SELECT slno, agent, {_LOGIN_DATE} AS login_date, {_timestamp_sql(_LOGIN_DATE, "login_time")},
        {_timestamp_sql(_LOGIN_DATE, "logout_time")}, {_timestamp_sql(_LOGIN_DATE, "duration")}, {_duration_seconds_sql("duration")} AS duration_seconds
    FROM agent_logins"""

AGENT_PERFORMANCE_LOAD = f"""
    SELECT slno, {_REPORT_DATE} AS report_date, agent, total_chats,
        {_timestamp_sql(_REPORT_DATE, "response_time")}, {_timestamp_sql(_REPORT_DATE, "resolution_time")}, rating, feedback,
        {_duration_seconds_sql("response_time")} AS response_seconds, {_duration_seconds_sql("resolution_time")} AS resolution_seconds
    FROM agent_performance"""

_LOGIN_DATE_SQL_BY_FORMAT = {
    "d-MMM-yy": _LOGIN_DATE,
    "d MMM yy": r"""CASE WHEN regexp_full_match(login_date, '\d{1,2} [A-Za-z]{3} \d\d')
        THEN try_strptime(login_date[:-3] || '20' || login_date[-2:], '%d %b %Y')::DATE END""",
    "yyyy-MM-dd": _iso_date_sql("login_date"),
}
_REPORT_DATE_SQL_BY_FORMAT = {
    "M/d/yyyy": _REPORT_DATE,
    "d/M/yyyy": _REPORT_DATE.replace("%m/%d", "%d/%m"),
    "yyyy-MM-dd": _iso_date_sql("report_date"),
}

DESK_DATES_BACKFILL = f"""
    {_date_backfill_sql("agent_logins", "login_time", _LOGIN_DATE_SQL_BY_FORMAT)}
    UNION ALL {_date_backfill_sql("agent_performance", "response_time", _REPORT_DATE_SQL_BY_FORMAT)}"""

_SESSIONS = f"""
    SELECT agent, login_time AS began, login_time + to_seconds(duration_seconds) AS ended FROM ({AGENT_LOGINS_LOAD})
    WHERE agent IS NOT NULL AND login_time IS NOT NULL AND duration_seconds IS NOT NULL"""

SUPPORT_DESK_REPORT = f"""
    SELECT coalesce(l.agent, p.agent) AS agent, coalesce(login_rows, 0) AS login_rows,
        coalesce(working_days, 0) AS working_days, total_chats, total_feedback, avg_rating
    FROM (
        SELECT agent, count(*) AS login_rows, count(DISTINCT login_date) AS working_days
        FROM ({AGENT_LOGINS_LOAD}) GROUP BY ALL) l
    FULL JOIN (
        SELECT agent, sum(total_chats)::BIGINT AS total_chats, sum(feedback)::BIGINT AS total_feedback,
            avg(rating::DOUBLE) AS avg_rating
        FROM agent_performance GROUP BY ALL) p ON l.agent IS NOT DISTINCT FROM p.agent"""

AGENT_JOIN_NAMES_EXPORT = " UNION ALL ".join(
    f"""SELECT DISTINCT '{how}' AS join_kind, l.agent
        FROM agent_logins l {how} JOIN agent_performance p ON l.agent = p.agent"""
    for how in ("inner", "left", "right")
)

AGENT_INNER_JOIN_EXPORT = _agent_join_sql("INNER")

AGENT_LEFT_JOIN_EXPORT = _agent_join_sql("LEFT")

AGENT_RIGHT_JOIN_EXPORT = _agent_join_sql("RIGHT")

LOGINS_PARTITIONED_BY_AGENT = f"""
    SELECT nullif(agent, '') AS agent, slno, login_date, login_time, logout_time, duration FROM ({AGENT_LOGINS_LOAD})"""

AGENT_NAMES = "SELECT DISTINCT agent FROM agent_logins"

LOGIN_DURATION_HOURS = (
    f"SELECT agent, hour(duration)::INTEGER AS duration_hour FROM ({AGENT_LOGINS_LOAD})"
)

DESK_TOTALS = """
    SELECT avg(rating::DOUBLE) AS average_rating, sum(feedback)::BIGINT AS total_feedback,
        (sum(total_chats) FILTER (feedback > 0))::BIGINT AS chats_with_feedback
    FROM agent_performance"""

AGENT_RATING_BANDS = """
    SELECT agent, avg(rating::DOUBLE) AS avg_rating,
        CASE WHEN avg_rating < 3.5 THEN 'low' WHEN avg_rating > 4.5 THEN 'high' ELSE 'middle' END AS band
    FROM agent_performance GROUP BY agent HAVING avg_rating <= 4 OR avg_rating > 4.5"""

EXTREME_RATING_ROWS = """
    SELECT agent, rating, 'low' AS band FROM agent_performance WHERE rating < 3.5
    UNION ALL SELECT agent, rating, 'high' FROM agent_performance WHERE rating > 4.5"""

TOP_RATED_ROW_COUNTS = f"SELECT count(*) AS report_rows {_TOP_RATED}"

TOP_RATED_FEEDBACK_TOTAL = f"""
    SELECT count(*) AS agents, coalesce(sum(received), 0)::BIGINT AS total_feedback
    FROM (SELECT sum(feedback) AS received {_TOP_RATED})"""

AGENT_TIMES_AS_WRITTEN = f"""
    SELECT agent, avg(epoch(response_time)) / 7 AS weekly_response_time,
        avg(epoch(resolution_time)) / 7 AS weekly_resolution_time
    FROM ({AGENT_PERFORMANCE_LOAD}) GROUP BY ALL"""

AGENT_WEEKLY_TIMES = f"""
    SELECT agent, date_trunc('week', report_date)::DATE AS week_start,
        avg(response_seconds) AS avg_response_seconds, avg(resolution_seconds) AS avg_resolution_seconds
    FROM ({AGENT_PERFORMANCE_LOAD}) WHERE report_date IS NOT NULL GROUP BY ALL"""

AGENT_WEEKLY_HOURS = f"""
    SELECT agent, date_trunc('week', login_date)::DATE AS week_start, sum(duration_seconds) / 3600 AS hours
    FROM ({AGENT_LOGINS_LOAD}) WHERE login_date IS NOT NULL GROUP BY ALL"""

AGENT_WEEKLY_LEADERBOARD = f"""
    WITH weeks AS (
        SELECT date_trunc('week', report_date)::DATE AS week_start, agent, sum(total_chats)::BIGINT AS chats
        FROM ({AGENT_PERFORMANCE_LOAD})
        WHERE agent IS NOT NULL AND total_chats IS NOT NULL AND report_date IS NOT NULL GROUP BY ALL),
    ranked AS (SELECT *, dense_rank() OVER (PARTITION BY week_start ORDER BY chats DESC)::INTEGER AS place FROM weeks)
    SELECT r.*, p.place AS previous_place
    FROM ranked r LEFT JOIN ranked p ON p.agent = r.agent AND p.week_start = r.week_start - 7"""

AGENT_DAILY_PRODUCTIVITY = f"""
    SELECT agent, work_date, coalesce(login_rows, 0) AS login_rows, coalesce(report_rows, 0) AS report_rows,
        logged_seconds, chats, chats * 3600 / nullif(logged_seconds, 0) AS chats_per_hour
    FROM (
        SELECT agent, login_date AS work_date, count(*) AS login_rows, sum(duration_seconds)::BIGINT AS logged_seconds
        FROM ({AGENT_LOGINS_LOAD}) GROUP BY ALL)
    FULL JOIN (
        SELECT agent, report_date AS work_date, count(*) AS report_rows, sum(total_chats)::BIGINT AS chats
        FROM ({AGENT_PERFORMANCE_LOAD}) GROUP BY ALL) USING (agent, work_date)
    WHERE agent IS NOT NULL AND work_date IS NOT NULL"""

DESK_QUALITY_AUDIT = " UNION ALL ".join(
    [
        _column_audit_sql("agent_logins", "login_date", _LOGIN_DATE),
        _column_audit_sql(
            "agent_logins", "login_time", _time_of_day_seconds_sql("login_time")
        ),
        _column_audit_sql(
            "agent_logins", "logout_time", _time_of_day_seconds_sql("logout_time")
        ),
        _column_audit_sql(
            "agent_logins", "duration", _duration_seconds_sql("duration")
        ),
        _column_audit_sql("agent_performance", "report_date", _REPORT_DATE),
        _column_audit_sql(
            "agent_performance", "response_time", _duration_seconds_sql("response_time")
        ),
        _column_audit_sql(
            "agent_performance",
            "resolution_time",
            _duration_seconds_sql("resolution_time"),
        ),
    ]
)

# Counts each agent's open sessions from one login or logout to the next.
DESK_HOURLY_STAFFING = f"""
    WITH sessions AS ({_SESSIONS}),
    events AS (SELECT agent, began AS moment, 1 AS step FROM sessions UNION ALL SELECT agent, ended, -1 FROM sessions),
    stretches AS (
        SELECT agent, moment AS began, lead(moment) OVER in_order AS ended FROM events GROUP BY agent, moment
        WINDOW in_order AS (PARTITION BY agent ORDER BY moment) QUALIFY sum(sum(step)) OVER in_order > 0),
    hours AS (SELECT *, unnest(range(date_trunc('hour', began), ended, INTERVAL 1 HOUR)) AS hour_start FROM stretches)
    SELECT hour_start, count(DISTINCT agent) AS agents_online,
        sum(epoch(least(ended, hour_start + INTERVAL 1 HOUR) - greatest(began, hour_start)))::BIGINT AS agent_seconds
    FROM hours GROUP BY ALL"""

STREAM_AGENT_SHIFTS = f"""
    WITH marked AS (
        SELECT *, coalesce(began > INTERVAL 30 MINUTE + max(ended) OVER (
            PARTITION BY agent ORDER BY began ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
        FROM ({_SESSIONS})),
    numbered AS (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY agent ORDER BY began) AS shift FROM marked)
    SELECT agent, min(began) AS shift_start, max(ended) AS shift_end, count(*) AS sessions
    FROM numbered GROUP BY agent, shift"""
