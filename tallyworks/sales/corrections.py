"""Validate landed sales lines and upsert the valid ones into the sales history."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    floor,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tallyworks.functions.nulls import all_not_null
from tallyworks.operators.prefilter import with_may_match
from tallyworks.operators.selection import last_per_key
from tallyworks.operators.skew import salted_join
from tallyworks.plans.workspace import materialized
from tallyworks.sales.lines import order_schema, validate, drop_headers
from tallyworks.sources.parted_table import VersionedPartitionTable
from tallyworks.sources.tables import SCHEMAS, store_table
from tallyworks.sources.text_lines import (
    assign_line_numbers,
    add_line_positions,
    stream_text,
)
from tallyworks.sources.upsert_table import UpsertTable
from tallyworks.streaming.runner import run_stream

LINE_KEY = ["ordernumber", "orderlinenumber"]
HISTORY_SCHEMA = f"{SCHEMAS['sales_orders']}, source_file string, source_line bigint"

# Order number ranges are assigned to buckets round-robin. Existing tables depend on the range size and bucket count.
ORDERS_PER_RUN = 10_000
_NUM_BUCKETS = 4096
_NULL_KEY_BUCKET = -1

_QUARANTINE_SCHEMA = f"{SCHEMAS['sales_csv_lines']}, verdict string, bad_column string"


def validate_and_quarantine(lines: DataFrame, output: str) -> DataFrame:
    """Split raw lines into accepted and quarantined rows in one pass, and return each line's verdict.

    In the new directory ``output``, partition ``outcome=accepted`` holds the parsed rows and ``outcome=quarantined``
    holds the raw text and verdict of lines that an unvalidated load would corrupt.
    """
    is_valid = col("verdict") == "ok"
    validated = validate(drop_headers(lines)).select(
        "file_name",
        "line_no",
        "verdict",
        "bad_column",
        when(~is_valid, col("line_text")).alias("line_text"),
        *(when(is_valid, col(name)).alias(name) for name in order_schema().names),
        when(is_valid, "accepted").otherwise("quarantined").alias("outcome"),
    )
    return store_table(validated, output, "outcome").select(
        "file_name", "line_no", "verdict", "bad_column"
    )


def validate_for_merge(lines: DataFrame) -> DataFrame:
    """Validate raw lines for merging, marking otherwise valid lines with a null key column as ``keyless``."""
    is_missing_key = (col("verdict") == "ok") & ~all_not_null(*LINE_KEY)
    verdict = when(is_missing_key, "keyless").otherwise(col("verdict"))
    return validate(drop_headers(lines)).withColumn("verdict", verdict)


def to_change_records(validated: DataFrame) -> DataFrame:
    """Filter to valid lines and project them to the history schema."""
    source_cols = col("file_name").alias("source_file"), col("line_no").alias(
        "source_line"
    )
    return validated.filter(col("verdict") == "ok").select(
        *order_schema().names, *source_cols
    )


def latest_deliveries(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate materialized ``rows`` by ``keys``, keeping the latest delivery. Most unique rows skip the shuffle."""
    hashed = rows.withColumn("key", xxhash64(*keys))
    flagged = with_may_match(
        hashed, hashed.groupBy("key").count().filter(col("count") > 1), "key"
    )
    candidates, unique = (
        flagged.filter(col("may_match") == flag).select(rows.columns)
        for flag in (True, False)
    )
    return last_per_key(candidates, keys, ["source_file", "source_line"]).union(unique)


def process_new_files(
    spark: SparkSession,
    landing: str,
    apply: Callable[[DataFrame], None],
    checkpoint: str,
) -> None:
    """Call ``apply`` on each micro-batch of numbered lines from ``landing`` files not yet in ``checkpoint``."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with materialized(add_line_positions(batch_df)) as positioned_lines:
            apply(assign_line_numbers(positioned_lines))

    run_stream(
        spark,
        stream_text(spark, landing).writeStream.foreachBatch(process_batch),
        checkpoint,
    )


class SalesHistory:
    """Sales history stored as an ORC table in ``folder/orders`` and updated by merging landed lines.

    The table is partitioned by order number. A merge writes only the affected partitions, as a new version, so an
    interrupted merge leaves the previous version readable. Rows track their source file and line, so replayed or
    out-of-order files never overwrite a later correction.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        order_bucket = pmod(
            floor(col("ordernumber") / ORDERS_PER_RUN), lit(_NUM_BUCKETS)
        )
        partition_expr = when(all_not_null(*LINE_KEY), order_bucket).otherwise(
            _NULL_KEY_BUCKET
        )
        self._table = VersionedPartitionTable(
            spark, f"{folder}/orders", HISTORY_SCHEMA, partition_expr, "orc"
        )
        self._set_aside = UpsertTable(
            spark,
            f"{folder}/set_aside",
            _QUARANTINE_SCHEMA,
            DataFrame.distinct,
            max_pending=8,
        )

    def start_from(self, orders: DataFrame) -> None:
        """Write ``orders`` as the initial version if the table has no versions yet."""
        null_source_cols = {
            "source_file": lit(None).cast("string"),
            "source_line": lit(None).cast("bigint"),
        }
        if not self._table.versions():
            self._table.replace_parts(orders.withColumns(null_source_cols))

    def merge(self, lines: DataFrame) -> None:
        """Upsert valid lines and quarantine those that are invalid or ``keyless``."""
        is_valid = col("verdict") == "ok"
        with materialized(
            validate_for_merge(lines).withColumn(
                "line_text", when(~is_valid, col("line_text"))
            )
        ) as validated:
            self._set_aside.upsert(
                validated.filter(~is_valid).select(
                    *lines.columns, "verdict", "bad_column"
                ),
                merged=True,
            )
            self.apply_changes(to_change_records(validated))

    def merge_new_files(self, landing: str) -> None:
        """Merge the files in ``landing`` that have not been processed yet."""
        process_new_files(self._spark, landing, self.merge, f"{self._folder}/progress")

    def apply_changes(self, changes: DataFrame) -> None:
        """Upsert ``changes``, keeping only the latest delivery for each affected order line key.

        Nearly all unchanged rows are copied to the new version without a shuffle.
        """
        partitions = self._table.parts_of(changes)
        if not partitions:
            return
        join_key = struct(*LINE_KEY).alias("key")
        changed_keys = changes.select(join_key, lit(True).alias("corrected")).distinct()

        def flag_candidates(existing: DataFrame) -> DataFrame:
            return with_may_match(
                existing.withColumn("key", join_key), changes.select(join_key), "key"
            )

        def get_passthrough_rows(existing: DataFrame) -> DataFrame:
            return (
                flag_candidates(existing)
                .filter(~col("may_match"))
                .select(changes.columns)
            )

        joined = salted_join(
            flag_candidates(self._table.read(partitions)).filter("may_match"),
            changed_keys,
            "key",
            "left",
        )
        with materialized(joined.select(*changes.columns, "corrected")) as candidates:
            # Rows from the initial load have a null source, so any matching change supersedes them.
            row_versions = (
                candidates.filter(col("corrected") & isnotnull("source_line"))
                .drop("corrected")
                .union(changes)
            )
            unmatched = candidates.filter(isnull("corrected")).drop("corrected")
            self._table.amend_parts(
                partitions,
                get_passthrough_rows,
                latest_deliveries(row_versions, LINE_KEY).union(unmatched),
            )

    def rows_near(self, changes: DataFrame) -> DataFrame:
        """Read the partitions affected by ``changes``, which include every row with a matching key."""
        return self._table.read(self._table.parts_of(changes))

    def read(self) -> DataFrame:
        """Read the current history; ``source_file`` identifies the file that updated or inserted a row."""
        return self._table.read().drop("source_line")

    def read_set_aside(self) -> DataFrame:
        """Read the deduplicated quarantined lines with their raw text and verdict."""
        return self._set_aside.read()

    def superseded(self) -> list[str]:
        """List obsolete subdirectories that can be expired. A run only deletes those it wrote itself."""
        return self._table.superseded() + self._set_aside.superseded()
