"""Independent DuckDB reference queries that the tests compare with the monitoring query results."""

from tallyworks.desk import expected_sql as desk
from tallyworks.sales import expected_sql as sales


def _profile_sql(table: str, source_sql: str) -> str:
    counts = "{'cells': count(*), 'filled': count(COLUMNS(*)), 'different': count(DISTINCT COLUMNS(*))}"
    return f"""
        SELECT '{table}' AS table_name, column_name, counts.cells AS row_count,
            counts.cells - counts.filled AS null_count, counts.different AS distinct_count
        FROM (UNPIVOT (SELECT {counts} FROM ({source_sql})) ON COLUMNS(*) INTO NAME column_name VALUE counts)"""


NAMED_TABLES_PROFILE = f"""
    {_profile_sql("agentlogin", desk.AGENT_LOGINS_LOAD)}
    UNION ALL {_profile_sql("agentperformance", desk.AGENT_PERFORMANCE_LOAD)}
    UNION ALL {_profile_sql("sales_order_orc", sales.SALES_CSV_TO_ORC)}"""
