"""Sales ETL job: stage landed CSV files, load them into an ORC table and build the sales report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, floor, greatest, lit, sha1

from tallyworks.sales.lines import order_schema, parse_delimited
from tallyworks.sales.reports import build_sales_report
from tallyworks.session import get_shuffle_parallelism
from tallyworks.sources.folders import Folder
from tallyworks.sources.named_tables import register_external_table, table_name
from tallyworks.sources.text_lines import (
    POSITIONED_LINES_SCHEMA,
    is_first_line,
    add_line_positions,
    stream_text,
)
from tallyworks.streaming.runner import run_stream

ORDERS_TABLE = "sales_order_orc"


def write_landing_files(
    lines: DataFrame, landing: str, lines_per_file: int = 100_000
) -> None:
    """Write stored lines back to text files under ``landing``, one subdirectory per file.

    A source file longer than ``lines_per_file`` is split into chunks, each with its own header,
    so that no single task has to write all of it.
    """
    chunk_id = greatest(floor((col("line_no") - 2) / lines_per_file), lit(0))
    chunks = lines.select(
        concat_ws("-", sha1("file_name"), chunk_id).alias("delivery"),
        "line_no",
        "line_text",
    )
    added_headers = (
        chunks.groupBy("delivery")
        .agg(F.min("line_no").alias("first_line"))
        .filter(col("first_line") > 1)
        .select("delivery", lit(1), lit(",".join(order_schema().names)))
    )
    (
        chunks.union(added_headers)
        .repartition(get_shuffle_parallelism(lines.sparkSession), "delivery")
        .sortWithinPartitions("delivery", "line_no")
        .drop("line_no")
        .write.mode("append")
        .partitionBy("delivery")
        .text(landing)
    )


def load_new_files(
    spark: SparkSession, landing: str, output: str, database: str | None = None
) -> DataFrame:
    """Incrementally load new files from ``landing`` and return the full ORC table.

    ``output/staging`` holds each non-header line with its source file and position; the files are read once, without
    a shuffle. ``output/orders`` is the typed ORC table, registered as ``sales_order_orc`` if ``database`` is given.
    Both are partitioned by ``batch``, the ID of the micro-batch that loaded them.
    """
    staging_dir = Folder(spark, f"{output}/staging")
    orders_dir = Folder(spark, f"{output}/orders").create()

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        partition = f"batch={batch_id}"
        staging_dir.publish(partition, data_lines(batch_df).write.parquet)
        staged = spark.read.schema(POSITIONED_LINES_SCHEMA).parquet(
            (staging_dir / partition).uri
        )
        orders_dir.publish(partition, parse_delimited(staged).write.orc)

    run_stream(
        spark,
        stream_text(spark, landing).writeStream.foreachBatch(load_batch),
        f"{output}/progress",
    )
    if database:
        return register_external_table(
            spark,
            table_name(spark, database, ORDERS_TABLE),
            orders_dir.uri,
            order_schema(),
            "orc",
        )
    return spark.read.schema(order_schema()).orc(orders_dir.uri).drop("batch")


def data_lines(batch_df: DataFrame) -> DataFrame:
    """Add line positions to a text micro-batch and drop the first line of each file, regardless of its content."""
    return add_line_positions(batch_df).filter(~is_first_line())


def run_sales_job(
    spark: SparkSession, landing: str, output: str, database: str | None = None
) -> DataFrame:
    """Load newly landed files and build the sales report from the ORC table."""
    return build_sales_report(load_new_files(spark, landing, output, database))
