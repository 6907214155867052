"""Spark session creation and temporary configuration overrides."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site costs several JVM calls per column, in every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_settings_lock = threading.RLock()
_default_ref_counts: Counter[tuple[int, str]] = Counter()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings; the master is left to ``spark-submit``."""
    spark = (
        SparkSession.builder.appName("tallyworks")
        .config(map=SESSION_SETTINGS | dict(settings or {}))
        .getOrCreate()
    )
    for key, value in get_unset_defaults(spark, file_listing_settings(spark)).items():
        spark.conf.set(key, value)
    return spark


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session with one shuffle partition per core."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.showConsoleProgress": "false",
        # On a local disk the default manager spawns several processes for each checkpoint file it renames.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
    }
    return build_session(local_settings | dict(settings or {}))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` within the context and restore the previous values on exit."""
    with _settings_lock:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``defaults`` that are not explicitly set on the session."""
    with _settings_lock:
        return {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        }


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``defaults`` for unset config keys until the last context using them exits.

    Unlike :func:`session_settings`, this allows contexts in multiple threads to run concurrently.
    """
    session_id = spark._jsparkSession.hashCode()
    with _settings_lock:
        acquired_keys = [
            key
            for key in defaults
            if _default_ref_counts[session_id, key] or spark.conf.get(key, None) is None
        ]
        for key in acquired_keys:
            spark.conf.set(key, defaults[key])
            _default_ref_counts[session_id, key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            for key in acquired_keys:
                _default_ref_counts[session_id, key] -= 1
                if not _default_ref_counts[session_id, key]:
                    del _default_ref_counts[session_id, key]
                    spark.conf.unset(key)


def file_listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return the setting that limits parallel file listing to one task per core instead of one per path."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the task count for stages that adaptive execution cannot size, such as those dominated by output cost.

    Uses the session's shuffle partition count, with a minimum of one per core. In local mode, Spark's
    default of 200 is ignored.
    """
    key = "spark.sql.shuffle.partitions"
    with _settings_lock:
        num_partitions = (
            spark.conf.get(key, "1") if is_local_mode(spark) else spark.conf.get(key)
        )
    return max(int(num_partitions), spark.sparkContext.defaultParallelism)
