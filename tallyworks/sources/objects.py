"""List, read, restore and archive whole files in a landing folder.

All operations run in Spark tasks and access storage through Arrow file systems. Spark's built-in readers are
unsuitable: they skip empty files and names starting with ``_`` or ``.``, and fail on the colons in timestamped names.
A file is identified by its ``object_key`` (its relative path), ``size`` and ``landed_at`` time, so a file that
reuses an earlier name is treated as new. Files must arrive atomically, by upload or rename.
"""

import itertools
import posixpath
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit, substring_index, try_validate_utf8

from tallyworks.plans.workspace import Workspace
from tallyworks.session import get_shuffle_parallelism
from tallyworks.sources.folders import Folder

IDENTITY_COLUMNS = ["object_key", "size", "landed_at"]
LISTING_SCHEMA = "object_key string, size bigint, landed_at timestamp_ntz"

# A task flushes its buffered file contents to Spark once they reach this size.
_BYTES_PER_BATCH = 16 * 1024 * 1024

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def list_files(
    spark: SparkSession, work: Workspace, folder: str, suffix: str
) -> DataFrame:
    """Return a materialized listing of files under ``folder`` ending in ``suffix``. Tasks traverse it breadth-first."""
    fs, root = _resolve_filesystem(spark, Folder(spark, folder).create().uri)

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parent in (
            key for batch in batches for key in batch["object_key"].to_pylist()
        ):
            children = fs.get_file_info(
                FileSelector(f"{root}/{parent}".rstrip("/"), allow_not_found=True)
            )
            matches = [info for info in children if info.type == FileType.Directory]
            matches += [
                info for info in children if info.is_file and info.path.endswith(suffix)
            ]
            columns = [
                pa.array([info.path[len(root) + 1 :] for info in matches], pa.string()),
                pa.array([info.size for info in matches], pa.int64()),
                pa.array(list(map(_mtime_micros, matches)), pa.timestamp("us")),
            ]
            yield pa.record_batch(columns, IDENTITY_COLUMNS)

    is_folder = col("size").isNull()
    folders = spark.range(0, 1, 1, 1).select(lit("").alias("object_key"))
    listing = None
    while True:
        observation = Observation()
        entries = folders.mapInArrow(list_children, LISTING_SCHEMA)
        level = work.store(
            entries.observe(observation, count_if(is_folder).alias("folders"))
        )
        listing = level if listing is None else listing.union(level)
        if not observation.get["folders"]:
            return listing.filter(~is_folder)
        folders = level.filter(is_folder).repartition(
            get_shuffle_parallelism(spark), "object_key"
        )


def read_files(listing: DataFrame, folder: str) -> DataFrame:
    """Add each listed file's contents as ``body`` (null if invalid UTF-8), skipping missing or modified files."""
    fs, root = _resolve_filesystem(listing.sparkSession, folder)

    def read_bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, bodies, buffered_bytes = [], [], 0
            for row_index, (object_key, size, landed_at) in enumerate(
                _iter_rows(batch.select(IDENTITY_COLUMNS))
            ):
                if _matches_listing(fs, f"{root}/{object_key}", size, landed_at):
                    with fs.open_input_file(f"{root}/{object_key}") as file:
                        bodies.append(file.read())
                    row_indices.append(row_index)
                    buffered_bytes += size
                if row_indices and (
                    buffered_bytes >= _BYTES_PER_BATCH
                    or row_index == batch.num_rows - 1
                ):
                    yield batch.take(row_indices).append_column(
                        "body", pa.array(bodies, pa.binary())
                    )
                    row_indices, bodies, buffered_bytes = [], [], 0

    repartitioned = listing.repartition(
        get_shuffle_parallelism(listing.sparkSession), "object_key"
    )
    files = repartitioned.mapInArrow(
        read_bodies, listing.schema.toNullable().add("body", "binary")
    )
    return files.withColumn("body", try_validate_utf8(col("body").cast("string")))


def restore_files(objects: DataFrame, folder: str) -> int:
    """Write each ``body`` to ``folder/object_key`` and return the number of files written."""
    fs, root = _resolve_filesystem(
        objects.sparkSession, Folder(objects.sparkSession, folder).create().uri
    )

    def write_file(object_key: str, body: str) -> bool:
        if "/" in object_key:
            fs.create_dir(f"{root}/{posixpath.dirname(object_key)}")
        with fs.open_output_stream(f"{root}/{object_key}", compression=None) as file:
            file.write(body.encode())
        return True

    return _for_each_file(objects.select("object_key", "body"), write_file).count()


def archive_files(listing: DataFrame, folder: str, archive: str) -> int:
    """Move listed files from ``folder`` to ``archive`` under their base names and return the number moved.

    Files deleted or modified since listing are skipped, so the operation is idempotent.
    Archived files are never overwritten: name collisions get a numeric suffix.
    """
    spark = listing.sparkSession
    fs, root = _resolve_filesystem(spark, folder)
    _, archive_root = _resolve_filesystem(spark, Folder(spark, archive).create().uri)

    def move_file(object_key: str, size: int, landed_at: int) -> bool:
        source = f"{root}/{object_key}"
        if not _matches_listing(fs, source, size, landed_at):
            return False
        stem, extension = posixpath.splitext(
            f"{archive_root}/{posixpath.basename(object_key)}"
        )
        targets = (
            f"{stem}.{number}{extension}" if number else stem + extension
            for number in itertools.count()
        )
        fs.move(
            source,
            next(target for target in targets if not fs.get_file_info(target).is_file),
        )
        return True

    return _for_each_file(listing.select(*IDENTITY_COLUMNS), move_file).count()


def find_existing_files(objects: DataFrame, folder: str) -> DataFrame:
    """Return the ``object_key`` values that exist as files in ``folder``."""
    fs, root = _resolve_filesystem(objects.sparkSession, folder)
    return _for_each_file(
        objects.select("object_key"),
        lambda object_key: fs.get_file_info(f"{root}/{object_key}").is_file,
    )


def _resolve_filesystem(spark: SparkSession, folder: str) -> tuple[FileSystem, str]:
    scheme, _, location = Folder(spark, folder).uri.partition(":")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"
    )


def _mtime_micros(info: FileInfo) -> int:
    return (info.mtime_ns or 0) // 1000


def _matches_listing(fs: FileSystem, path: str, size: int, landed_at: int) -> bool:
    info = fs.get_file_info(path)
    return (info.size, _mtime_micros(info)) == (size, landed_at)


def _iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over the rows as tuples, with timestamps in microseconds."""
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in batch.columns
    )
    return zip(*(column.to_pylist() for column in columns))


def _for_each_file(objects: DataFrame, action: Callable[..., bool]) -> DataFrame:
    """Call ``action`` with each row's values and return ``object_key`` (the first column) where it returns True."""

    def apply_action(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [row[0] for row in _iter_rows(batch) if action(*row)]
            yield pa.record_batch({"object_key": pa.array(keys, pa.string())})

    # Partition by base name so that tasks cannot race for the same archive path.
    repartitioned = objects.repartition(
        get_shuffle_parallelism(objects.sparkSession),
        substring_index("object_key", "/", -1),
    )
    return repartitioned.mapInArrow(apply_action, "object_key string")
