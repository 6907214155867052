"""Consumers of the order topic."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, to_json
from pyspark.sql.streaming import DataStreamWriter

from tallyworks.orders import messages
from tallyworks.sources.csv_files import read_csv, write_csv
from tallyworks.sources.folders import Folder
from tallyworks.sources.registry import MessageSchema, get_latest_schema
from tallyworks.sources.topics import Topic
from tallyworks.streaming.runner import build_counting_writer, run_stream
from tallyworks.streaming.upserts import upsert_aggregates


@dataclass(frozen=True)
class Consumed:
    """A consumer's full output and the number of ``records`` added by the latest run."""

    output: DataFrame
    records: int


@dataclass(frozen=True)
class ConsumerGroup:
    """A consumer of ``topic`` that stores its checkpoint and output in ``folder``.

    Groups in different folders each read the whole topic. Within a group, Spark tasks share the partitions
    and each record is processed once, even across restarts. Use a separate folder for each query.
    A run stops once it has caught up, unless ``every`` sets a trigger interval at which to keep polling.
    """

    spark: SparkSession
    topic: Topic
    registry: DataFrame
    folder: str
    every: str | None = None

    def inspected_records(self) -> DataFrame:
        """Return a stream of all records with their validation outcome under the latest schema."""
        return messages.validate_records(self.topic.stream(self.spark), self.schema())

    def order_lines(self) -> DataFrame:
        """Return a stream of valid records, decoded with the latest schema."""
        return messages.decode(self.topic.stream(self.spark), self.schema())

    def append(self, df: DataFrame, settings: dict[str, str] | None = None) -> Consumed:
        """Append a stream to the group's Parquet output with exactly-once semantics."""
        num_written = self.run(
            build_counting_writer(df).format("parquet").option("path", self.output),
            settings,
        )
        return Consumed(
            self.spark.read.schema(df.schema).parquet(self.output), num_written
        )

    def serve(
        self, aggregates: DataFrame, keys: list[str], growing: bool = False
    ) -> DataFrame:
        """Upsert streaming ``aggregates`` into the group's table and return the table."""
        return upsert_aggregates(aggregates, keys, self.folder, self.every, growing)

    def run(
        self, writer: DataStreamWriter, settings: dict[str, str] | None = None
    ) -> int:
        """Run ``writer`` from the group's checkpoint using :func:`run_stream`."""
        return run_stream(
            self.spark, writer, f"{self.folder}/progress", self.every, settings
        )

    @property
    def output(self) -> str:
        return f"{self.folder}/output"

    def schema(self) -> MessageSchema:
        """Return the latest schema currently in the registry."""
        return get_latest_schema(self.registry, messages.SUBJECT)


def consume_to_table(group: ConsumerGroup) -> Consumed:
    """Store each valid record's partition, offset, key and registered fields. New fields are null in older rows."""
    return group.append(_keyed_lines(group))


def consume_to_console(group: ConsumerGroup) -> int:
    """Print every valid record as a line of JSON, and return the number consumed."""
    num_consumed = 0

    # Spark's console sink collects the whole batch to the driver. This fetches one partition at a time.
    def print_batch(batch_df: DataFrame, _batch_id: int) -> None:
        nonlocal num_consumed
        for (record,) in batch_df.select(to_json(struct("*"))).toLocalIterator():
            print(record)
            num_consumed += 1

    group.run(_keyed_lines(group).writeStream.foreachBatch(print_batch))
    return num_consumed


def consume_to_csv(group: ConsumerGroup) -> Consumed:
    """Append the order line of each valid record to CSV files with fixed columns and a header row.

    Each batch is published as one complete subfolder. Spark's file sink would leave uncommitted files from a
    killed run alongside committed ones, and non-Spark readers cannot tell them apart.
    """
    output = Folder(group.spark, group.output).create()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        output.publish(f"batch-{batch_id:09d}", partial(write_csv, batch_df))

    num_written = group.run(
        build_counting_writer(
            group.order_lines().select(*messages.LINE_COLUMNS)
        ).foreachBatch(write_batch)
    )
    return Consumed(
        read_csv(
            group.spark, output.uri, messages.LINE_SCHEMA, recursiveFileLookup="true"
        ),
        num_written,
    )


def quarantine_rejects(group: ConsumerGroup) -> Consumed:
    """Store the raw bytes of each record that fails decoding or schema validation, with the ``reason``."""
    rejects = group.inspected_records().filter(messages.is_rejected())
    record_columns = ["partition_id", "msg_offset", "msg_time", "msg_key", "msg_value"]
    return group.append(rejects.select(*record_columns, col("outcome").alias("reason")))


def tally_partitions(group: ConsumerGroup) -> DataFrame:
    """Return each partition's record counts across all of the group's runs, and the next offset to read."""
    partition_stats = (
        group.inspected_records()
        .groupBy("partition_id")
        .agg(
            count("*").alias("records"),
            count_if(messages.is_valid()).alias("consumed"),
            count_if(messages.is_tombstone()).alias("tombstones"),
            count_if(messages.is_rejected()).alias("rejected"),
            (F.max("msg_offset") + 1).alias("next_offset"),
        )
    )
    return group.serve(partition_stats, ["partition_id"])


def _keyed_lines(group: ConsumerGroup) -> DataFrame:
    key = messages.decode_key().alias("msg_key")
    schema = group.schema()
    columns = (field.column for field in messages.get_message_fields(schema))
    return messages.decode(group.topic.stream(group.spark), schema).select(
        "partition_id", "msg_offset", key, *columns
    )
