"""Data quality checks for unparseable values and misspelt names in the staged exports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    lit,
    min_by,
    struct,
)

from tallyworks.desk.loading import ExportSpec
from tallyworks.functions.nulls import all_not_null
from tallyworks.functions.text import plain_form
from tallyworks.operators.components import connected_components
from tallyworks.operators.skew import salted_join, with_group_totals
from tallyworks.operators.spelling import single_edit_edges
from tallyworks.plans.workspace import materialize


def audit_temporal_columns(export: ExportSpec, staged: DataFrame) -> DataFrame:
    """Count the null, parseable and unparseable values in each date or time column of an export."""
    count_exprs = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("filled"),
            count(parse(col(name))).alias("readable_cells"),
        )
        for name, parse in export.readers.items()
    ]
    column_stats = staged.agg(
        count("*").alias("cells"), array(*count_exprs).alias("tallies")
    )
    return column_stats.select("cells", inline("tallies")).select(
        lit(export.name).alias("source_table"),
        "column_name",
        (col("cells") - col("filled")).alias("null_cells"),
        "readable_cells",
        (col("filled") - col("readable_cells")).alias("unreadable_cells"),
    )


def quarantine_unreadable(
    export: ExportSpec, staged: DataFrame, quarantine: str
) -> None:
    """Write rows with an unparseable date or time, unchanged, to the new directory ``quarantine/NAME``."""
    parse_failures = [
        col(name).isNotNull() & parse(col(name)).isNull()
        for name, parse in export.readers.items()
    ]
    staged.filter(greatest(*parse_failures)).write.parquet(
        f"{quarantine}/{export.name}"
    )


def cluster_names(logins: DataFrame, performance: DataFrame) -> DataFrame:
    """Map each agent name to the most frequent spelling in its cluster.

    Names are linked if their edit distance is at most one after normalising case and spacing. The clusters are
    the connected components of the resulting graph.
    """
    raw_names = (
        logins.select("agent")
        .union(performance.select("agent"))
        .filter(all_not_null("agent"))
    )
    name_counts = raw_names.groupBy("agent").agg(count("*").alias("row_count"))
    names = materialize(name_counts.withColumn("node", plain_form(col("agent"))))
    components = connected_components(
        single_edit_edges(names.select(col("node").alias("text")).distinct())
    )
    clustered = salted_join(names, components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    most_frequent_name = min_by("agent", struct(-col("row_count"), "agent"))
    name_mapping = with_group_totals(
        clustered, "root", canonical_agent=most_frequent_name, spellings=count("*")
    )
    return name_mapping.select("agent", "row_count", "canonical_agent", "spellings")
