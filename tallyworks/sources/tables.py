"""Staged input tables, each stored as a ``NAME.parquet`` file or folder under a common base path."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyworks.sources.scans import stream_parquet

PLAYLIST_TRACKS_SCHEMA = """struct<items: array<struct<
    added_at: string,
    track: struct<
        id: string, name: string, duration_ms: bigint, popularity: bigint,
        external_urls: struct<web: string>,
        artists: array<struct<id: string, name: string, href: string>>,
        album: struct<
            id: string, name: string, release_date: string, total_tracks: bigint,
            external_urls: struct<web: string>,
            artists: array<struct<id: string>>>>>>>"""

SCHEMAS = {
    "agent_logins": """
        slno bigint, agent string, login_date string, login_time string, logout_time string, duration string""",
    "agent_performance": """
        slno bigint, report_date string, agent string, total_chats int,
        response_time string, resolution_time string, rating float, feedback int""",
    "sales_orders": """
        ordernumber bigint, quantityordered int, priceeach float, orderlinenumber int, sales float,
        status string, qtr_id int, month_id int, year_id int, productline string, msrp int, productcode string,
        phone string, city string, state string, postalcode int, country string, territory string,
        contactlastname string, contactfirstname string, dealsize string""",
    "sales_csv_lines": "file_name string, line_no bigint, line_text string",
    "takeaway_orders": """
        order_number bigint, order_date string, item_name string,
        quantity string, product_price string, total_products int""",
    "order_topic": "msg_offset bigint, partition_id int, msg_time timestamp_ntz, msg_key binary, msg_value binary",
    "schema_registry": "schema_id bigint, subject string, schema_version int, schema_text string",
    "playlist_snapshots": f"fetch_id bigint, playlist_id string, fetched_at timestamp_ntz, tracks {PLAYLIST_TRACKS_SCHEMA}",
    "playlist_files": "object_key string, landed_at timestamp_ntz, body string",
}


def table_path(base_path: str, name: str) -> str:
    return f"{base_path}/{name}.parquet"


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read an input table from ``base_path`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_path, name))


def read_folders(
    spark: SparkSession, folders: Iterable[str], schema: StructType | str
) -> DataFrame:
    """Read the Parquet files in ``folders``. Returns an empty DataFrame if no folders are given."""
    return spark.read.format("parquet").schema(schema).load(list(folders))


def stream_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read an input table as a file stream."""
    return stream_parquet(spark, table_path(base_path, name), SCHEMAS[name])


def store_table(df: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as Parquet to ``folder``, which must not exist yet, and return the stored table."""
    df.write.parquet(folder, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
