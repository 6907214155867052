"""Monitoring jobs that run on the staged tables in ``sf_dir``."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyworks.desk.loading import EXPORTS
from tallyworks.monitoring import profiles
from tallyworks.plans.workspace import new_scratch_path
from tallyworks.sales.loading import write_landing_files
from tallyworks.sources.csv_files import write_csv
from tallyworks.sources.tables import read_table


def named_tables_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return row, null and distinct counts for every column of the desk and sales catalog tables."""
    root = new_scratch_path(spark, "named-tables")
    database = f"loaded_{uuid.uuid4().hex}"
    for export in EXPORTS:
        write_csv(
            read_table(spark, sf_dir, export.name), f"{root}/staged/{export.name}"
        )
    write_landing_files(read_table(spark, sf_dir, "sales_csv_lines"), f"{root}/landing")
    tables = profiles.load_catalog_tables(
        spark, f"{root}/staged", f"{root}/landing", f"{root}/tables", database
    )
    return profiles.profile_tables(spark, database, tables)
