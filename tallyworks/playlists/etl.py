"""Playlist ETL: transform landed JSON files into date-partitioned album, song and artist folders.

Under the base folder, input files land in ``raw/to_process``, records are written to ``transformed``, and inputs are
archived to ``raw/processed``. ``link_member`` names the field of ``external_urls`` that holds a song or album URL.
"""

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, floor, lit

from tallyworks.operators.running import with_prefix_sums
from tallyworks.plans.concurrency import run_concurrently
from tallyworks.plans.workspace import Workspace
from tallyworks.playlists.dated_folders import DatePartitionedFolders
from tallyworks.playlists.documents import LINK_FIELD, SUFFIX, parse_playlists
from tallyworks.playlists.flatten import ENTITIES
from tallyworks.sources import objects
from tallyworks.sources.folders import Folder
from tallyworks.sources.scans import get_max_batch_bytes
from tallyworks.streaming.runner import poll

LANDING = "raw/to_process"
ARCHIVE = "raw/processed"

_TRANSFORMED, _ARCHIVED = ".transformed", ".archived"


def run_daily(
    spark: SparkSession,
    base: str,
    run_date: datetime.date | None = None,
    link_member: str = LINK_FIELD,
) -> int:
    """Transform all landed ``.json`` files under one run date (today by default) and return the number archived.

    The landing folder is listed once. A listed file is archived only if it was read and has not changed since, and
    only after all three outputs are written. The job is idempotent: a rerun resumes an interrupted run and is a
    no-op after a completed one.
    """
    run_date = run_date or datetime.datetime.now(datetime.timezone.utc).date()
    archived_count = _archive_transformed(spark, base)
    with Workspace(spark) as workspace:
        listing = objects.list_files(spark, workspace, f"{base}/{LANDING}", SUFFIX)
        if not listing.isEmpty():
            archived_count += _transform(
                listing.withColumn("run_date", lit(run_date)), base, link_member
            )
    return archived_count


def run_on_arrival(
    spark: SparkSession,
    base: str,
    arrivals: DataFrame | None = None,
    every: str | None = None,
    link_member: str = LINK_FIELD,
) -> int:
    """Transform and archive files as they arrive, using each file's landing date as its run date.

    The landing time is the file's modification time unless ``arrivals`` (``object_key``, ``landed_at``) overrides it,
    which is required for restored or copied files. Late-arriving files are appended to their own date's partitions,
    and a backlog is processed oldest first in bounded batches. If ``every`` is set, the folder is polled at that
    interval until the job is interrupted. Returns the number of files archived by this run.
    """
    archived_count = _archive_transformed(spark, base)

    def process_backlog() -> None:
        nonlocal archived_count
        with Workspace(spark) as workspace:
            listing = objects.list_files(spark, workspace, f"{base}/{LANDING}", SUFFIX)
            if listing.isEmpty():
                return
            queue = with_prefix_sums(
                listing, ["landed_at", "object_key"], workspace, bytes_ahead=col("size")
            )
            batch_col = floor(col("bytes_ahead") / get_max_batch_bytes(spark)).alias(
                "batch"
            )
            queue = workspace.store(
                _with_run_dates(queue, arrivals).select(
                    *objects.IDENTITY_COLUMNS, "run_date", batch_col
                )
            )
            for (batch_id,) in sorted(queue.select("batch").distinct().collect()):
                archived_count += _transform(
                    queue.filter(col("batch") == batch_id), base, link_member
                )

    poll(spark, process_backlog, f"{base}/progress/watch", every)
    return archived_count


def _with_run_dates(listing: DataFrame, arrivals: DataFrame | None) -> DataFrame:
    if arrivals is None:
        return listing.withColumn("run_date", col("landed_at").cast("date"))
    joined = listing.join(
        arrivals.select("object_key", col("landed_at").alias("recorded_at")),
        "object_key",
        "left",
    )
    return joined.withColumn(
        "run_date", coalesce("recorded_at", "landed_at").cast("date")
    )


def _transform(listing: DataFrame, base: str, link_member: str) -> int:
    """Write the three outputs for the listed files, publish a manifest of the files read, and archive those files."""
    spark = listing.sparkSession
    with Workspace(spark) as workspace:
        playlists = workspace.store(
            parse_playlists(
                objects.read_files(listing, f"{base}/{LANDING}"), link_member
            )
        )
        run_concurrently(
            spark,
            *(
                partial(DatePartitionedFolders(spark, base, entity).extend, playlists)
                for entity in ENTITIES
            ),
        )
        manifests = _processed_files_folder(spark, base)
        manifests.publish(
            f"{len(manifests.names()):09d}{_TRANSFORMED}",
            playlists.select(*objects.IDENTITY_COLUMNS).write.parquet,
        )
    return _archive_transformed(spark, base)


def _archive_transformed(spark: SparkSession, base: str) -> int:
    """Archive the input files of every fully written batch, including batches left by an interrupted run."""
    manifests = _processed_files_folder(spark, base)
    archived_count = 0
    for name in (name for name in manifests.names() if name.endswith(_TRANSFORMED)):
        files = spark.read.schema(objects.LISTING_SCHEMA).parquet(
            (manifests / name).uri
        )
        archived_count += objects.archive_files(
            files, f"{base}/{LANDING}", f"{base}/{ARCHIVE}"
        )
        (manifests / name).rename(manifests / name.replace(_TRANSFORMED, _ARCHIVED))
    return archived_count


def _processed_files_folder(spark: SparkSession, base: str) -> Folder:
    return Folder(spark, f"{base}/progress/files")
