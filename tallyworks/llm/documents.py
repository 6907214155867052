"""Helpers for reading corpus tables, building document keys and joining per-document results."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, isnull, lit, struct, xxhash64

from tallyworks.operators.prefilter import bitmap_filtered_join
from tallyworks.plans.barriers import with_columns_evaluated_once
from tallyworks.sources.tables import table_path


def read_corpus_table(
    spark: SparkSession, tables_dir: str, table_name: str
) -> DataFrame:
    """Read all columns of the ``documents``, ``labels`` or ``benchmark`` table from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, table_name))


def body() -> Column:
    """Return the document text, replacing null with an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def identity() -> Column:
    """Return the composite key that identifies a document. It is never null and sorts in order of precedence."""
    return struct(
        isnull("doc_id").alias("lacks_id"),
        col("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(docs: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each field of a struct as a column, evaluating the struct once per row."""
    temp_col = temp_column_name()
    return _flatten_struct(
        with_columns_evaluated_once(docs, **{temp_col: struct_expr}), temp_col
    )


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    join_key: Column | None = None,
    few: bool = False,
) -> DataFrame:
    """Left join ``results``, which must have at most one row per ``document``, onto ``docs``.

    ``join_key`` defaults to :func:`identity`. Set ``few`` when only a few documents have results, to avoid
    shuffling the rest.
    """
    key_col = temp_column_name()
    struct_col = temp_column_name()
    join_key = identity() if join_key is None else join_key
    packed = results.select(
        "document", struct(*results.drop("document").columns).alias(struct_col)
    )
    if few:
        return _flatten_struct(
            bitmap_filtered_join(
                _key_by_document(docs, join_key), packed, "document", "left"
            ).select("row.*", struct_col),
            struct_col,
        )
    # Results grow with the corpus, so use a sort-merge join even if their files look small enough to broadcast.
    joined = docs.withColumn(key_col, join_key).join(
        packed.toDF(key_col, struct_col).hint("merge"), key_col, "left"
    )
    return _flatten_struct(joined.drop(key_col), struct_col)


def drop_documents(docs: DataFrame, few: DataFrame) -> DataFrame:
    """Drop rows whose ``document`` key is in ``few``. A bitmap prefilter keeps most other rows out of the shuffle."""
    return bitmap_filtered_join(
        _key_by_document(docs, identity()), few, "document", "left_anti"
    ).select("row.*")


def select_distinct_documents(docs: DataFrame, few: DataFrame) -> DataFrame:
    """Return one row per ``document`` key in ``few``. Rows are first deduplicated within each partition."""
    return (
        bitmap_filtered_join(
            _key_by_document(docs, identity()), few, "document", "left_semi"
        )
        .dropDuplicates(["document"])
        .select("row.*")
    )


def _key_by_document(docs: DataFrame, join_key: Column) -> DataFrame:
    return docs.select(join_key.alias("document"), struct("*").alias("row"))


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    return df.withColumns(
        {
            field: col(struct_col)[field]
            for field in df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)
