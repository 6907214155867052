"""Register data folders as external tables in the Spark catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyworks.session import default_settings, file_listing_settings
from tallyworks.sources.folders import Folder


def table_name(spark: SparkSession, database: str, table: str) -> str:
    """Return the quoted, qualified table name, creating ``database`` if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    return f"{_quote_identifier(database)}.{_quote_identifier(table)}"


def register_external_table(
    spark: SparkSession,
    name: str,
    folder: str,
    schema: StructType,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    bucketing: str = "",
) -> DataFrame:
    """Register the files currently under ``folder`` as the external table ``name`` and return it.

    No files are written or deleted. An existing external table is replaced; a managed table raises an error, since
    dropping it would delete its data. ``bucketing`` is a ``CLUSTERED BY`` clause matching the existing file layout.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"The name {name} is taken by a managed table or a view.")
        spark.sql(f"DROP TABLE {name}")
    layout = (
        f"PARTITIONED BY ({', '.join(partition_by)})"
        if partition_by
        else "OPTIONS (recursiveFileLookup true)"
    )
    location = sql_string_literal(Folder(spark, folder).create().uri)
    columns_ddl = schema.toNullable().toDDL()
    spark.sql(
        f"CREATE TABLE {name} ({columns_ddl}) USING {file_format} {layout} {bucketing} LOCATION {location}"
    )
    if partition_by:
        with default_settings(
            spark,
            file_listing_settings(spark) | {"spark.sql.hive.gatherFastStats": "false"},
        ):
            spark.catalog.recoverPartitions(name)
    return spark.table(name)


def sql_string_literal(text: str) -> str:
    """Build a SQL string literal for clauses that cannot be parameterized, escaping all but ASCII alphanumerics."""
    return (
        "'"
        + "".join(
            c if c.isascii() and c.isalnum() else f"\\U{ord(c):08x}" for c in text
        )
        + "'"
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
