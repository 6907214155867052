"""Support desk job: load staged CSV files into typed tables, then build the exports and the scorecard."""

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyworks.desk.joins import export_joined_names
from tallyworks.desk.layouts import append_by_agent
from tallyworks.desk.loading import EXPORTS
from tallyworks.desk.reports import build_scorecard
from tallyworks.desk.typed_tables import TypedTable
from tallyworks.plans.concurrency import run_concurrently
from tallyworks.sources.folders import Folder
from tallyworks.sources.named_tables import table_name

# Maps each export name to the date formats to try, in order.
DateFormats = Mapping[str, Sequence[str] | None]


def load_desk_tables(
    spark: SparkSession,
    staged: str,
    output: str,
    database: str | None = None,
    date_formats: DateFormats | None = None,
    line_breaks: bool = True,
) -> list[TypedTable]:
    """Load the new files of ``staged/agent_logins`` and ``staged/agent_performance``; returns the two tables.

    In a ``database``, SQL can then query them as ``agentlogin`` and ``agentperformance``.
    """
    tables = {export.name: TypedTable(spark, export, output) for export in EXPORTS}
    formats = date_formats or {}
    load_tasks = (
        partial(table.load_new_files, staged, formats.get(name), line_breaks)
        for name, table in tables.items()
    )
    run_concurrently(spark, *load_tasks)
    _register_tables(spark, tables, database)
    return list(tables.values())


def run_desk_job(
    spark: SparkSession,
    staged: str,
    output: str,
    table: str | None = None,
    database: str | None = None,
    date_formats: DateFormats | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Run :func:`load_desk_tables`, refresh the outputs and return the scorecard.

    ``output`` contains the two typed tables, the agent name lists in ``joined_names`` and the partitioned, bucketed
    catalog table ``table`` in ``logins_by_agent``. Only new batches are appended to that table, and the lists are
    overwritten only if a typed table has changed. A run with no new files writes nothing, and an interrupted run
    is safe to retry.
    """
    logins, performance = load_desk_tables(
        spark, staged, output, database, date_formats, line_breaks
    )

    def export_names() -> None:
        state_key = "_".join(
            f"{source.version}-{len(source.batches())}"
            for source in (logins, performance)
        )
        success_marker = Folder(spark, f"{output}/progress/joined_names/{state_key}")
        if not success_marker.exists():
            export_joined_names(
                logins.read(), performance.read(), f"{output}/joined_names"
            )
            success_marker.create()

    by_agent_path = f"{output}/logins_by_agent/{logins.version}"
    run_concurrently(
        spark,
        export_names,
        partial(append_by_agent, spark, logins.batches(), by_agent_path, table),
    )
    return build_scorecard(logins.read(), performance.read())


def repair_desk_dates(
    spark: SparkSession,
    output: str,
    date_formats: DateFormats,
    database: str | None = None,
) -> dict[str, Counter[str]]:
    """Backfill dates that earlier loads into ``output`` failed to parse, along with their derived timestamps.

    Returns ``repaired`` and still ``undated`` row counts per table. The next desk job run rebuilds downstream outputs.
    """
    tables = {export.name: TypedTable(spark, export, output) for export in EXPORTS}
    formats = {
        export.name: date_formats.get(export.name) or [export.date_format]
        for export in EXPORTS
    }
    counts = run_concurrently(
        spark,
        *(partial(table.repair_dates, formats[name]) for name, table in tables.items()),
    )
    _register_tables(spark, tables, database)
    return dict(zip(tables, counts))


def _register_tables(
    spark: SparkSession, tables: Mapping[str, TypedTable], database: str | None
) -> None:
    for export in EXPORTS if database else []:
        tables[export.name].register(table_name(spark, database, export.sql_name))
