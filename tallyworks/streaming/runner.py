"""Run a streaming query from its checkpoint until it terminates, and report the number of rows written."""

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor, wait

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyworks.session import session_settings

logger = logging.getLogger(__name__)

_OBSERVATION_NAME = "written"
_POLL_SECONDS = 5


def build_counting_writer(stream_df: DataFrame) -> DataStreamWriter:
    """Return a writer with an observed row count, so :func:`run_stream` can report it without an extra pass."""
    return stream_df.observe(_OBSERVATION_NAME, count("*").alias("rows")).writeStream


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    trigger_interval: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> int:
    """Resume ``writer`` from its checkpoint. For a :func:`build_counting_writer` writer, return this run's row count.

    By default, the query stops after processing all available data. With a ``trigger_interval`` such as
    ``"10 seconds"``, it keeps running and an interrupt is treated as a normal shutdown. ``settings`` are
    Spark config overrides for this query's operators.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with session_settings(spark, settings or {}):
        query = (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )
    tracker = _RowCountTracker()
    # Wait in a separate thread: an interrupt during a JVM call would break the Py4J connection.
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(tracker.follow, query)
        try:
            future.result()
        except KeyboardInterrupt:
            query.stop()
            wait([future])
            logger.info("Interrupted with %d rows counted", tracker.rows)
            if not trigger_interval:
                raise
        finally:
            query.stop()
    return tracker.rows


def poll(
    spark: SparkSession,
    process_new_data: Callable[[], None],
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> None:
    """Call ``process_new_data`` once or, if ``trigger_interval`` is set, on every trigger until interrupted.

    Use this for inputs that Spark's streaming sources do not support. The callback must track its own progress.
    """
    if not trigger_interval:
        process_new_data()
        return
    rate_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    run_stream(
        spark,
        rate_df.writeStream.foreachBatch(
            lambda _batch_df, _batch_id: process_new_data()
        ),
        checkpoint_path,
        trigger_interval,
    )


def get_running_query_id(spark: SparkSession) -> str:
    """Return the query ID from within ``foreachBatch``. It has the same lifetime as the checkpoint and batch IDs."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


class _RowCountTracker:
    """Accumulates row counts while a query runs, since Spark only retains progress for recent batches."""

    def __init__(self) -> None:
        self.rows = 0
        self._last_batch = -1

    def follow(self, query: StreamingQuery) -> None:
        try:
            while not query.awaitTermination(_POLL_SECONDS):
                self._catch_up(query)
        finally:
            self._catch_up(query)

    def _catch_up(self, query: StreamingQuery) -> None:
        for progress in query.recentProgress:
            if (
                progress.batchId > self._last_batch
                and _OBSERVATION_NAME in progress.observedMetrics
            ):
                self.rows += progress.observedMetrics[_OBSERVATION_NAME]["rows"]
                self._last_batch = progress.batchId
