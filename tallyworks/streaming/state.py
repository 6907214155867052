"""Spark settings for stateful queries, by state size. They cannot be changed after a query first starts."""

from pyspark.sql import SparkSession

from tallyworks.session import get_shuffle_parallelism, get_unset_defaults

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_PARTITIONS_PER_SMALL_STORE = 16
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def small_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings with fewer partitions for low-cardinality aggregations, such as totals by hour or dish.

    Partial aggregation leaves little data per batch, and each state store adds commit overhead. The partition
    count is derived from the shuffle partitions, not from the executors available when the query first starts.
    """
    return {
        _SHUFFLE_PARTITIONS_KEY: str(
            max(2, get_shuffle_parallelism(spark) // _PARTITIONS_PER_SMALL_STORE)
        )
    }


def large_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for state that grows with the data: RocksDB on executor disks, with changelog checkpointing."""
    return get_unset_defaults(spark, _ROCKSDB_SETTINGS) | {
        _SHUFFLE_PARTITIONS_KEY: str(get_shuffle_parallelism(spark))
    }
