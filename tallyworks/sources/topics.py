"""Topics of keyed binary messages, backed by Kafka or a folder.

Both backends return records with the ``order_topic`` schema. A streaming query's checkpoint acts as a consumer group:
a new checkpoint starts at the earliest offsets, and partitions are distributed across the query's tasks.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    pmod,
)

from tallyworks.functions.temporal import to_utc_timestamp_ntz
from tallyworks.sources.folders import Folder
from tallyworks.sources.scans import stream_parquet
from tallyworks.sources.tables import SCHEMAS

NUM_PARTITIONS = 3
_BATCH_RECORDS_PER_CORE = 2_000_000
_RECORD_SCHEMA = SCHEMAS["order_topic"]


class Topic(Protocol):
    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream records from the earliest retained offset."""

    def send(self, messages: DataFrame, delivery_id: str) -> bool:
        """Send ``msg_key`` and ``msg_value``. Returns False if ``delivery_id`` is known to have been sent already."""


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic for one producer at a time. Each delivery is atomic and idempotent."""

    path: str
    partitions: int = NUM_PARTITIONS

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the topic."""
        return spark.read.schema(_RECORD_SCHEMA).parquet(
            self._existing_path(spark), recursiveFileLookup=True
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_parquet(spark, self._existing_path(spark), _RECORD_SCHEMA)

    def send(self, messages: DataFrame, delivery_id: str) -> bool:
        next_offset = self._next_offset(messages.sparkSession)
        # Offsets are increasing but not consecutive, so each task can assign its own without a shuffle.
        records = messages.select(
            (monotonically_increasing_id() + next_offset).alias("msg_offset"),
            pmod(F.hash("msg_key"), lit(self.partitions)).alias("partition_id"),
            to_utc_timestamp_ntz(current_timestamp()).alias("msg_time"),
            "msg_key",
            "msg_value",
        )
        return self.append(records, delivery_id)

    def append(self, records: DataFrame, delivery_id: str) -> bool:
        """Append records that already have a partition, offset and timestamp, such as when mirroring a topic."""
        folder = Folder(records.sparkSession, self.path)
        committed_ids = [name.partition("-")[2] for name in folder.names()]
        return delivery_id not in committed_ids and folder.publish(
            f"{len(committed_ids):09d}-{delivery_id}", records.write.parquet
        )

    def _next_offset(self, spark: SparkSession) -> int:
        for name in reversed(Folder(spark, self.path).names()):
            max_offset = (
                spark.read.schema(_RECORD_SCHEMA)
                .parquet(f"{self.path}/{name}")
                .agg(F.max("msg_offset"))
                .first()[0]
            )
            if max_offset is not None:
                return max_offset + 1
        return 0

    def _existing_path(self, spark: SparkSession) -> str:
        folder = Folder(spark, self.path)
        return (folder if folder.exists() else folder.create()).uri


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once writes. Requires Spark's Kafka connector on the classpath.

    ``options`` are passed to the connector unchanged: ``kafka.bootstrap.servers`` and any security settings.
    """

    name: str
    options: Mapping[str, str] = field(repr=False)

    def stream(self, spark: SparkSession) -> DataFrame:
        cores = spark.sparkContext.defaultParallelism
        defaults = {
            "startingOffsets": "earliest",
            # Read with all cores, even if the topic has fewer partitions.
            "minPartitions": str(cores),
            "maxOffsetsPerTrigger": str(cores * _BATCH_RECORDS_PER_CORE),
        }
        reader = spark.readStream.format("kafka").options(
            **defaults | dict(self.options)
        )
        return from_kafka_columns(reader.option("subscribe", self.name).load())

    def send(self, messages: DataFrame, delivery_id: str) -> bool:
        kafka_records = messages.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        kafka_records.write.format("kafka").options(**self.options).option(
            "topic", self.name
        ).save()
        return True


def from_kafka_columns(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the topic record schema."""
    return records.select(
        col("offset").alias("msg_offset"),
        col("partition").alias("partition_id"),
        to_utc_timestamp_ntz(col("timestamp")).alias("msg_time"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )
