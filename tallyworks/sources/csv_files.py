"""CSV readers and writers that round-trip data losslessly.

The dialect is RFC 4180 with a header in each file. Null is an empty field and the empty string is ``""``; whitespace,
quotes and line breaks inside values are preserved. Columns are matched by position, not by header name.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyworks.session import (
    default_settings,
    file_listing_settings,
    get_shuffle_parallelism,
)
from tallyworks.sources.scans import build_file_stream_reader

_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable, so cap the number of records per file.
WRITE_OPTIONS = _DIALECT | {"lineSep": "\n", "maxRecordsPerFile": "1000000"}

# With the default nullValue (the empty string), Spark also reads "" as null. A sentinel that never occurs
# in the data ensures that only unquoted empty fields become null.
READ_OPTIONS = _DIALECT | {"multiLine": "true", "nullValue": uuid.uuid4().hex}


def write_csv(rows: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    """Write ``rows`` as CSV to ``folder`` using the given Spark save mode."""
    rows.write.mode(mode).options(**WRITE_OPTIONS).csv(folder)


def read_csv(
    spark: SparkSession,
    folders: str | list[str],
    schema: StructType | str,
    **options: str
) -> DataFrame:
    """Read CSV files with an explicit schema. Malformed numbers become null and their rows are kept."""
    with default_settings(spark, file_listing_settings(spark)):
        return spark.read.schema(schema).options(**READ_OPTIONS | options).csv(folders)


def stream_csv(
    spark: SparkSession, folder: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Stream CSV files as they arrive under ``folder``, parsing them like :func:`read_csv`."""
    return (
        build_file_stream_reader(spark)
        .schema(schema)
        .options(**READ_OPTIONS | options)
        .csv(folder)
    )


def stream_export(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    multiline: bool = True,
    **options: str
) -> DataFrame:
    """Stream external CSV exports that may be too large for one task per file, using :func:`stream_csv`.

    If ``multiline`` is False, values must not contain line breaks and files can be split across tasks. Otherwise
    a single task must parse each file, so records are repartitioned before further processing.
    """
    if not multiline:
        return stream_csv(spark, folder, schema, multiLine="false", **options)
    return stream_csv(spark, folder, schema, **options).repartition(
        get_shuffle_parallelism(spark)
    )
