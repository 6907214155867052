"""Incremental monthly sales totals, with a log of how each delivered file restates each month."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    count,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from tallyworks.functions.nulls import sum_or_zero
from tallyworks.operators.prefilter import with_may_match
from tallyworks.operators.selection import last_per_key
from tallyworks.plans.workspace import Workspace
from tallyworks.sales.corrections import (
    HISTORY_SCHEMA,
    LINE_KEY,
    SalesHistory,
    to_change_records,
    process_new_files,
    validate_for_merge,
    latest_deliveries,
)
from tallyworks.sources.folders import Folder
from tallyworks.sources.tables import read_folders

_MONTH_KEY = ["year_id", "month_id"]
_TOTALS_SCHEMA = "year_id int, month_id int, line_count bigint, priced_lines bigint, total_sales double"
_LOG_SCHEMA = """
    file_name string, year_id int, month_id int, rows_added bigint, rows_removed bigint,
    line_count bigint, total_sales double"""
_RUNNING_TOTAL_COLUMNS = ["line_count", "priced_lines", "total_sales"]


class MonthlySales:
    """Monthly totals and a restatement log stored in ``folder``, backed by a dedicated sales history.

    Each run that finds new files commits one step containing the file names, log rows, updated totals and change
    records. The step is committed with an atomic rename and then merged into the history, so the next run can
    complete an interrupted one. Only the history partitions affected by the files are read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._history = SalesHistory(spark, f"{folder}/history")
        self._steps = Folder(spark, f"{folder}/steps")

    def start_from(self, orders: DataFrame) -> None:
        """Initialize the history and totals from ``orders``, unless already initialized."""
        if not self._steps.names():
            self._history.start_from(orders)
            totals = _tallies(orders, *_MONTH_KEY)
            self._steps.publish(
                f"{0:09d}",
                lambda step_path: totals.write.parquet(f"{step_path}/totals"),
            )

    def apply(self, lines: DataFrame) -> None:
        """Apply the unprocessed files in ``lines``, in file name order.

        Lines already superseded by a later delivery are ignored.
        """
        self._merge_last_step()
        # The right side has one row per file, so Spark either broadcasts it or splits skewed files across tasks.
        new_lines = lines.join(
            self._read("files", "file_name string"), "file_name", "left_anti"
        )
        with Workspace(self._spark) as workspace:
            new_files = workspace.store(new_lines.select("file_name").distinct())
            if new_files.isEmpty():
                return
            valid_changes = workspace.store(
                to_change_records(validate_for_merge(new_lines))
            )
            changes = workspace.store(
                latest_deliveries(valid_changes, [*LINE_KEY, "source_file"])
            )
            workspace.release(valid_changes)
            before = self._read("totals", _TOTALS_SCHEMA, last_only=True)
            log = workspace.store(
                _compute_restated_totals(
                    before,
                    _compute_monthly_deltas(changes, self._history.rows_near(changes)),
                )
            )
            outputs = {
                "files": new_files,
                "changes": changes,
                "log": log.filter(col("file_name").isNotNull()),
                "totals": last_per_key(log, _MONTH_KEY, ["file_name"]).select(
                    before.columns
                ),
            }

            def write_step(step_path: str) -> None:
                for name, df in outputs.items():
                    df.write.parquet(f"{step_path}/{name}")

            self._steps.publish(f"{len(self._steps.names()):09d}", write_step)
        self._merge_last_step()

    def apply_new_files(self, landing: str) -> None:
        """Apply the files in ``landing`` that no earlier run has applied."""
        process_new_files(self._spark, landing, self.apply, f"{self._folder}/progress")

    def totals(self) -> DataFrame:
        """Return each month's current ``line_count`` and ``total_sales``. A null year or month forms its own group."""
        return self._read("totals", _TOTALS_SCHEMA, last_only=True).drop("priced_lines")

    def log(self) -> DataFrame:
        """Return the added and removed row counts and the resulting totals for each file and affected month."""
        return self._read("log", _LOG_SCHEMA)

    def _merge_last_step(self) -> None:
        for step in (self._steps / name for name in self._steps.names()[-1:]):
            if (step / "changes").exists() and not (step / "merged").exists():
                self._history.apply_changes(
                    self._read("changes", HISTORY_SCHEMA, last_only=True)
                )
                (step / "merged").create()

    def _read(self, output: str, schema: str, last_only: bool = False) -> DataFrame:
        folders = (
            self._steps / step / output
            for step in self._steps.names()[-1 if last_only else 0 :]
        )
        return read_folders(
            self._spark, (folder.uri for folder in folders if folder.exists()), schema
        )


def _tallies(rows: DataFrame, *keys: str) -> DataFrame:
    sales = sum_or_zero(col("sales").cast("double")).alias("total_sales")
    return rows.groupBy(*keys).agg(
        count("*").alias("line_count"), count("sales").alias("priced_lines"), sales
    )


def _compute_monthly_deltas(changes: DataFrame, history: DataFrame) -> DataFrame:
    """Compute each file's monthly deltas: positive for added rows, negative for replaced rows.

    Rows with duplicate keys are pre-aggregated to one row per key, month and file.
    Before that, a prefilter drops nearly all unaffected history rows during the scan.
    """
    version_key = [*LINE_KEY, "source_file", *_MONTH_KEY]
    key = struct(*LINE_KEY).alias("key")
    candidates = with_may_match(
        history.withColumn("key", key), changes.select(key), "key"
    ).filter("may_match")
    existing = (
        _tallies(candidates, *version_key)
        .join(changes, LINE_KEY, "left_semi")
        .withColumn("is_new", lit(False))
    )
    versions = existing.union(
        _tallies(changes, *version_key).withColumn("is_new", lit(True))
    )
    is_new = col("is_new")
    source_file = col("source_file")
    key_window = Window.partitionBy(*LINE_KEY)
    is_outdated = is_new & (
        source_file < F.max(when(~is_new, source_file)).over(key_window)
    )
    current = versions.withColumn("outdated", is_outdated).filter(
        ~col("outdated").eqNullSafe(True)
    )
    later_files_window = key_window.orderBy(source_file.desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    with_replacements = current.withColumn(
        "replaced_by", F.min(when(is_new, source_file)).over(later_files_window)
    )

    def build_delta(file_name: Column, sign: int) -> Column:
        return struct(
            file_name.alias("file_name"),
            *((col(name) * sign).alias(name) for name in _RUNNING_TOTAL_COLUMNS),
        )

    deltas = inline(
        array(
            build_delta(when(is_new, source_file), 1),
            build_delta(col("replaced_by"), -1),
        )
    )
    return with_replacements.select(*_MONTH_KEY, deltas).filter(
        col("file_name").isNotNull()
    )


def _compute_restated_totals(before: DataFrame, deltas: DataFrame) -> DataFrame:
    """Compute monthly running totals after each file. Opening totals (``before``) sort first, with a null file name."""
    line_delta = col("line_count")
    by_file = deltas.unionByName(before, allowMissingColumns=True).groupBy(
        "file_name", *_MONTH_KEY
    )
    net_deltas = by_file.agg(
        F.sum(greatest(line_delta, lit(0))).alias("rows_added"),
        F.sum(greatest(-line_delta, lit(0))).alias("rows_removed"),
        *(F.sum(name).alias(name) for name in _RUNNING_TOTAL_COLUMNS),
    )
    cumulative_window = Window.partitionBy(*_MONTH_KEY).orderBy(
        asc_nulls_first("file_name")
    )
    running_totals = net_deltas.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in _RUNNING_TOTAL_COLUMNS}
    )
    # Set months with no remaining priced lines to exactly 0 to avoid residual floating-point error.
    return running_totals.withColumn(
        "total_sales", when(col("priced_lines") > 0, col("total_sales")).otherwise(0.0)
    )
