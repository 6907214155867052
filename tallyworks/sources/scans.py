"""Shared settings for file scans and file streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallyworks.sources.folders import Folder

_BATCH_BYTES_PER_CORE = 512 * 1024 * 1024


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum number of input bytes to process per batch."""
    return _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def build_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Build a file stream reader that processes a backlog in bounded batches, regardless of file age."""
    limits = {"maxBytesPerTrigger": get_max_batch_bytes(spark), "maxFileAge": "36500d"}
    return spark.readStream.options(recursiveFileLookup=True, **limits)


def stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream existing and newly arriving Parquet files at or under ``path``."""
    parent, _, name = path.rpartition("/")
    # The file source accepts directories and glob patterns, but not a plain file path.
    pattern = f"{parent}/{{{name}}}" if Folder(spark, path).is_file() else path
    return build_file_stream_reader(spark).schema(schema).parquet(pattern)
