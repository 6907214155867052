"""Store the typed logins partitioned by agent, so that single-agent queries can prune partitions.

A typical agent is written by one task, producing one file per bucket. Skewed keys such as shared accounts are salted
into multiple slices. Null and empty names share Spark's default partition and both read back as null. If a name is
too long for a folder name, its hash is used for the partition location.

With several small files per agent, file creation dominates the write cost. Without its native library, Hadoop forks
``chmod`` for every file, checksum and folder on a local or mounted disk, so tasks write with Arrow on those disks.
"""

import hashlib
import re
import uuid
from collections.abc import Mapping
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    sha2,
    when,
)
from pyspark.sql.types import StructType

from tallyworks.operators.skew import with_salt_buckets
from tallyworks.plans.workspace import materialize
from tallyworks.session import (
    default_settings,
    file_listing_settings,
    get_shuffle_parallelism,
)
from tallyworks.sources.folders import Folder
from tallyworks.sources.named_tables import register_external_table, sql_string_literal

DATE_BUCKETS = 4

_SESSION_SCHEMA = "slno bigint, login_date date, login_time timestamp_ntz, logout_time timestamp_ntz, duration timestamp_ntz"
_COLUMNS = ["agent", "slno", "login_date", "login_time", "logout_time", "duration"]
_ROWS_PER_TASK = 25_000
# A name of this length fits the 255-byte folder name limit even if every byte is percent-encoded.
_MAX_NAME_LENGTH = 80
_LONG_NAMES_DIR = "long_names"
# Spark's default open cost of 4 MB per file would pack only a few small files into each task.
_SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": "128k"}
_LOCAL_FS_SCHEME = "file:"
# Hive-style partition paths use this placeholder for nulls and escape the reserved characters as %XX.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_RESERVED_CHARS_RE = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def write_partitioned_by_agent(
    logins: DataFrame,
    folder: str,
    table: str | None = None,
    date_buckets: int | None = None,
    rows_per_task: int = _ROWS_PER_TASK,
) -> DataFrame:
    """Overwrite the catalog table ``table`` with ``logins``, partitioned by agent, and return it.

    If ``date_buckets`` is set, each partition is also bucketed by ``login_date``. Files are written to a new subfolder
    of ``folder/logins_by_agent``, and the table location is switched only after the write completes. If ``table`` is
    omitted, the table name is derived from ``folder``.
    """
    versions_dir = Folder(logins.sparkSession, f"{folder}/logins_by_agent")
    version = f"copy-{uuid.uuid4().hex}"
    versions_dir.publish(
        version, partial(_write_partitions, logins, date_buckets, rows_per_task)
    )
    return _register_table(
        logins.sparkSession,
        table or _default_table_name(folder),
        versions_dir / version,
        date_buckets,
    )


def append_by_agent(
    spark: SparkSession,
    batches: Mapping[str, DataFrame],
    folder: str,
    table: str | None = None,
) -> DataFrame:
    """Append to the table in ``folder``, partitioned by batch and agent and bucketed by date, and return it.

    ``batches`` maps names of the form ``batch=N`` to logins. Batches already in the table are skipped.
    """
    root = Folder(spark, folder)
    for name, logins in batches.items():
        root.publish(
            name, partial(_write_partitions, logins, DATE_BUCKETS, _ROWS_PER_TASK)
        )
    return _register_table(
        spark, table or _default_table_name(folder), root, DATE_BUCKETS, by_batch=True
    )


def bucket_id_from_file_name() -> Column:
    """Extract a row's bucket ID, which Spark encodes in the file names of a bucketed table."""
    return regexp_extract("_metadata.file_name", r"_([0-9]+)\.c[0-9]+\.", 1).cast("int")


def read_all_agents(stored: DataFrame) -> DataFrame:
    """Scan all partitions of a stored table, with many folders and files per task, and materialize a compact copy.

    Otherwise, every action on the table would launch one listing task per folder and reopen every file.
    """
    spark = stored.sparkSession
    with default_settings(spark, file_listing_settings(spark) | _SMALL_FILES_CONF):
        return materialize(stored)


def _write_partitions(
    logins: DataFrame, date_buckets: int | None, rows_per_task: int, path: str
) -> None:
    """Write one partition per agent. Long names are stored under ``long_names`` with a name-to-digest index."""
    spark = logins.sparkSession
    is_long_name = octet_length("agent") > _MAX_NAME_LENGTH
    # The digest is longer than any unhashed name, so the two cannot collide.
    digest = sha2("agent", 384)
    partition_key = when(is_long_name, digest).when(col("agent") != "", col("agent"))
    salted = with_salt_buckets(
        logins.select(*_COLUMNS[1:], partition_key.alias("agent")),
        "agent",
        rows_per_task,
    )
    output_dir = Folder(spark, path).create()
    write_files = (
        _write_with_arrow
        if output_dir.uri.startswith(_LOCAL_FS_SCHEME)
        else _write_with_hadoop
    )
    write_files(
        salted.repartition(get_shuffle_parallelism(spark), "agent", "slice"),
        date_buckets,
        output_dir,
    )

    long_names = (
        logins.filter(is_long_name).select("agent", digest.alias("digest")).distinct()
    )
    for row in long_names.collect():
        (output_dir / f"agent={row.digest}").rename(
            (output_dir / _LONG_NAMES_DIR).create() / row.digest
        )
    if (output_dir / _LONG_NAMES_DIR).exists():
        long_names.write.parquet((output_dir / _LONG_NAMES_DIR / "index").uri)


def _write_with_hadoop(rows: DataFrame, date_buckets: int | None, root: Folder) -> None:
    # Spark only supports bucketed writes to catalog tables.
    staging_table = f"pending_{uuid.uuid4().hex}"
    _register_table(rows.sparkSession, staging_table, root, date_buckets)
    try:
        rows.drop("slice", "slices").write.insertInto(staging_table)
    finally:
        rows.sparkSession.sql(f"DROP TABLE {staging_table}")


def _write_with_arrow(rows: DataFrame, date_buckets: int | None, root: Folder) -> None:
    # Must match the bucket ID that Spark expects when scanning a table CLUSTERED BY (login_date).
    bucketed = rows.withColumn(
        "bucket", pmod(F.hash("login_date"), lit(date_buckets or 1))
    )
    write_slice = partial(_write_slice, Path(root.uri.removeprefix(_LOCAL_FS_SCHEME)))
    file_counts = bucketed.groupBy("agent", "slice").applyInArrow(
        lambda sessions: write_slice(sessions), "files bigint"
    )
    file_counts.write.format("noop").mode("append").save()


def _write_slice(root: Path, sessions: pa.Table) -> pa.Table:
    """Write one slice of an agent's sessions as one date-sorted file per bucket and return the count as ``files``.

    Files are written atomically and named only by slice and bucket, so task retries are idempotent.
    """
    agent, slice_id = (sessions[name][0].as_py() for name in ("agent", "slice"))
    folder = root / (
        "agent="
        + _RESERVED_CHARS_RE.sub(
            lambda match: f"%{ord(match[0]):02X}", agent or _HIVE_DEFAULT_PARTITION
        )
    )
    folder.mkdir(exist_ok=True)
    sorted_sessions = sessions.sort_by("login_date", null_placement="at_start")
    buckets = sorted_sessions["bucket"].unique()
    temp_path = folder / f"_pending-{uuid.uuid4().hex}"
    for bucket in buckets:
        bucket_rows = sorted_sessions.select(_COLUMNS[1:]).filter(
            pc.equal(sorted_sessions["bucket"], bucket)
        )
        with temp_path.open("wb") as file:
            pq.write_table(bucket_rows, file, store_schema=False)
        temp_path.replace(
            folder / f"part-{slice_id:05}_{bucket.as_py():05}.c000.snappy.parquet"
        )
    return pa.table({"files": [len(buckets)]})


def _register_table(
    spark: SparkSession,
    table: str,
    root: Folder,
    date_buckets: int | None,
    by_batch: bool = False,
) -> DataFrame:
    partition_cols = (
        {"batch": "bigint", "agent": "string"} if by_batch else {"agent": "string"}
    )
    schema = StructType.fromDDL(
        ", ".join(
            [
                _SESSION_SCHEMA,
                *(f"{name} {dtype}" for name, dtype in partition_cols.items()),
            ]
        )
    )
    bucketing = (
        f"CLUSTERED BY (login_date) SORTED BY (login_date) INTO {date_buckets} BUCKETS"
        if date_buckets
        else ""
    )
    register_external_table(
        spark,
        table,
        root.uri,
        schema,
        partition_by=list(partition_cols),
        bucketing=bucketing,
    )
    parent_dirs = (
        {f"{batch}, ": root / batch for batch in root.names()}
        if by_batch
        else {"": root}
    )
    for spec_prefix, parent_dir in parent_dirs.items():
        if (parent_dir / _LONG_NAMES_DIR).exists():
            for agent, digest in spark.read.parquet(
                (parent_dir / _LONG_NAMES_DIR / "index").uri
            ).collect():
                location = sql_string_literal(
                    (parent_dir / _LONG_NAMES_DIR / digest).uri
                )
                spark.sql(
                    f"ALTER TABLE {table} ADD PARTITION ({spec_prefix}agent={sql_string_literal(agent)}) LOCATION {location}"
                )
    return spark.table(table).select(*_COLUMNS)


def _default_table_name(folder: str) -> str:
    return f"logins_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"
