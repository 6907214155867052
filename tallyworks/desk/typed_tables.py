"""Storage for the desk's typed tables, with incremental loading and backfill of unparsed dates."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, struct, when

from tallyworks.desk.loading import ExportSpec
from tallyworks.functions.temporal import parse_date_with_formats
from tallyworks.plans.barriers import with_columns_evaluated_once
from tallyworks.sources.csv_files import stream_export
from tallyworks.sources.folders import Folder
from tallyworks.sources.named_tables import register_external_table
from tallyworks.sources.tables import SCHEMAS, read_folders
from tallyworks.streaming.runner import run_stream

_LINEAGE_COLUMNS = ["date_format", "undated"]


class TypedTable:
    """A versioned table of one export's typed rows, stored in ``output/NAME`` and partitioned by batch.

    Each row records the ``date_format`` that parsed its date or, if parsing failed, the raw row in ``undated``.
    A repair writes a new table version; the previous version stays readable until the new one is complete.
    """

    def __init__(self, spark: SparkSession, export: ExportSpec, output: str):
        self._spark = spark
        self._export = export
        self._output = output
        self._versions = Folder(spark, f"{output}/{export.name}")
        empty_df = read_folders(spark, [], SCHEMAS[export.name])
        self._schema = self._typed(empty_df, [export.date_format]).schema

    @property
    def version(self) -> str:
        """The name of the current version, which only a repair changes."""
        return max(self._versions.names(), default=_version_name(0))

    def load_new_files(
        self,
        staging_dir: str,
        date_formats: Sequence[str] | None = None,
        multiline: bool = True,
    ) -> None:
        """Append the CSV files in ``staging_dir/NAME`` that have not been loaded yet.

        ``date_formats`` are tried in order and default to the export's standard format. Disable ``multiline``
        if no value contains a line break, so that large files can be split across tasks.
        """
        name = self._export.name
        version_dir = (self._versions / self.version).create()
        raw_stream = stream_export(
            self._spark, f"{staging_dir}/{name}", SCHEMAS[name], multiline
        )
        typed_stream = self._typed(
            raw_stream, date_formats or [self._export.date_format]
        )

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            version_dir.publish(f"batch={batch_id}", batch_df.write.parquet)

        run_stream(
            self._spark,
            typed_stream.writeStream.foreachBatch(append_batch),
            f"{self._output}/progress/{name}",
        )

    def repair_dates(self, date_formats: Sequence[str]) -> Counter[str]:
        """Reparse undated rows with ``date_formats`` and return the ``repaired`` and remaining ``undated`` counts.

        Previously parsed dates never change, and nothing is written unless a row is repaired.
        """
        stored_df = self._stored()
        is_undated = col("undated").isNotNull()
        reparsed_df = self._typed(
            stored_df.filter(is_undated).select("undated.*", "batch"),
            date_formats,
            "batch",
        )
        counts = reparsed_df.agg(
            count("date_format").alias("repaired"), count("undated").alias("undated")
        ).first()
        if counts.repaired:
            next_version = _version_name(int(self.version.partition("-")[2]) + 1)
            updated_df = stored_df.filter(~is_undated).unionByName(reparsed_df)
            self._versions.publish(
                next_version, updated_df.write.partitionBy("batch").parquet
            )
        return Counter(counts.asDict())

    def batches(self) -> dict[str, DataFrame]:
        """Return the typed rows of each batch, keyed by partition directory name."""
        stored_df = self._stored()
        partition_names = (self._versions / self.version).names()
        return {
            name: stored_df.filter(name).drop("batch", *_LINEAGE_COLUMNS)
            for name in partition_names
        }

    def read(self) -> DataFrame:
        """Return all typed rows."""
        return self.read_with_formats().drop("date_format")

    def read_with_formats(self) -> DataFrame:
        """Return all typed rows, each with the ``date_format`` that parsed its date."""
        return self._stored().drop("batch", "undated")

    def register(self, name: str) -> DataFrame:
        """Register the rows loaded so far as the external table ``name``."""
        return register_external_table(
            self._spark, name, (self._versions / self.version).uri, self.read().schema
        )

    def _stored(self) -> DataFrame:
        version_dir = (self._versions / self.version).create()
        return self._spark.read.schema(
            f"{self._schema.toNullable().toDDL()}, batch bigint"
        ).parquet(version_dir.uri)

    def _typed(
        self, staged: DataFrame, date_formats: Sequence[str], *passthrough_cols: str
    ) -> DataFrame:
        parse_result = parse_date_with_formats(
            col(self._export.date_column), date_formats
        )
        lineage_exprs = {
            "date_format": col("reading.format"),
            "undated": when(
                col("reading").isNull(), struct(staged.drop(*passthrough_cols).columns)
            ),
        }
        parsed_df = with_columns_evaluated_once(
            staged, reading=parse_result
        ).withColumns(lineage_exprs)
        return self._export.typed(
            parsed_df,
            lambda _text: col("reading.date"),
            *_LINEAGE_COLUMNS,
            *passthrough_cols,
        )


def _version_name(number: int) -> str:
    return f"version-{number:06d}"
