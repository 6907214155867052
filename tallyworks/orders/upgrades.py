"""A consumer that handles schema evolution by quarantining rejected records and replaying them under newer versions."""

from collections import Counter

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if, when

from tallyworks.orders import messages
from tallyworks.orders.consumers import ConsumerGroup
from tallyworks.plans.workspace import materialized
from tallyworks.sources.folders import Folder
from tallyworks.sources.registry import MessageSchema
from tallyworks.sources.tables import SCHEMAS, read_folders

_RECORD_COLUMNS = ["msg_offset", "partition_id", "msg_time", "msg_key", "msg_value"]
_STORED, _QUARANTINED = "stored", "quarantined"
_REPLAY = "replay"


class OrderStore:
    """A table of a consumer group's decoded records and a quarantine of rejected ones. Tombstones are skipped.

    Each batch or replay commits both its stored and its quarantined records with a single atomic rename. The table
    is read from all commits, and the quarantine from the last replay onward. Each record is therefore in exactly
    one of the two, even if a run is interrupted.
    """

    def __init__(self, group: ConsumerGroup):
        self._group = group
        self._steps = Folder(group.spark, group.output)

    def consume(self) -> None:
        """Ingest the topic's new records using the latest schema."""
        schema = self._group.schema()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if f"batch-{batch_id}" not in (
                name.partition("-")[2] for name in self._steps.names()
            ):
                self._add_step(f"batch-{batch_id}", _route_records(batch_df, schema))

        self._group.run(
            self._group.topic.stream(self._group.spark).writeStream.foreachBatch(
                process_batch
            )
        )

    def replay(self) -> Counter[str]:
        """Move quarantined records that are valid under the latest schema to the table.

        Returns the ``recovered`` count and the resulting ``stored`` and ``quarantined`` totals.
        """
        observation = Observation()
        routed_df = _route_records(self.quarantined(), self._group.schema())
        with materialized(
            routed_df.observe(
                observation, count_if(col("place") == _STORED).alias("recovered")
            )
        ) as records:
            if observation.get["recovered"]:
                self._add_step(_REPLAY, records)
        return Counter(
            stored=self.stored().count(),
            quarantined=self.quarantined().count(),
            **observation.get,
        )

    def stored(self) -> DataFrame:
        """Read the table, with a column per field of the latest schema and the ``schema_version`` that accepted each row.

        Fields registered after a row was stored are null. Rows are retained even if a newer version would reject them.
        """
        column_ddls = (
            f"{field.column} {field.column_type}"
            for field in messages.get_message_fields(self._group.schema())
        )
        return self._read(
            _STORED,
            self._steps.names(),
            f"schema_version int, {', '.join(column_ddls)}",
        )

    def with_conformance(self) -> DataFrame:
        """Return :meth:`stored` with a ``conforms`` flag for whether each row is valid under the latest schema."""
        stored_df = self.stored()
        return messages.validate_records(stored_df, self._group.schema()).select(
            *stored_df.columns, messages.is_valid().alias("conforms")
        )

    def quarantined(self) -> DataFrame:
        """Read the raw records that no schema version has accepted yet, with the latest rejection ``reason``."""
        commits = self._steps.names()
        last_replay = max(
            (name for name in commits if name.endswith(_REPLAY)), default=""
        )
        return self._read(
            _QUARANTINED,
            [name for name in commits if name >= last_replay],
            "reason string",
        )

    def _add_step(self, label: str, records: DataFrame) -> None:
        self._steps.publish(
            f"{len(self._steps.names()):09d}-{label}",
            records.write.partitionBy("place").parquet,
        )

    def _read(
        self, partition_value: str, commits: list[str], extra_columns_ddl: str
    ) -> DataFrame:
        folders = (
            self._steps / commit / f"place={partition_value}" for commit in commits
        )
        schema = f"{SCHEMAS['order_topic']}, {extra_columns_ddl}"
        return read_folders(
            self._group.spark,
            (folder.uri for folder in folders if folder.exists()),
            schema,
        )


def consume_and_replay(group: ConsumerGroup) -> Counter[str]:
    """Consume new records into the group's :class:`OrderStore`, then replay its quarantine with the latest schema."""
    store = OrderStore(group)
    store.consume()
    return store.replay()


def _route_records(records: DataFrame, schema: MessageSchema) -> DataFrame:
    is_valid = messages.is_valid()
    validated_df = messages.validate_records(
        records.select(*_RECORD_COLUMNS), schema
    ).filter(~messages.is_tombstone())
    return messages.select_fields(
        validated_df,
        schema,
        *_RECORD_COLUMNS,
        when(is_valid, _STORED).otherwise(_QUARANTINED).alias("place"),
        when(~is_valid, col("outcome")).alias("reason"),
        when(is_valid, schema.version).alias("schema_version"),
    )
