"""Find the most frequent values in a column without shuffling the rare ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, explode, inline, struct


def heavy_hitters(df: DataFrame, column: str, one_in: int) -> DataFrame:
    """Return values making up at least ``1 / one_in`` of the non-null rows of ``column``, with ``count`` and ``total``.

    The first pass builds a Misra-Gries summary with ``2 * one_in`` counters per task, which has no false negatives
    at that frequency. The second pass counts the candidates exactly and all other values as a single group.
    """
    values = df.select(column).filter(col(column).isNotNull())
    candidates = values.stat.freqItems([column], support=1 / (2 * one_in)).toDF(
        "values"
    )
    candidates = broadcast(candidates.select(explode("values").alias("candidate")))
    counts = (
        values.join(candidates, col(column) == col("candidate"), "left")
        .groupBy("candidate")
        .count()
    )
    summary = counts.agg(
        F.sum("count").alias("total"),
        collect_list(struct("candidate", "count")).alias("counts"),
    )
    return (
        summary.select(inline("counts"), "total")
        .filter(col("candidate").isNotNull() & (col("count") * one_in >= col("total")))
        .withColumnRenamed("candidate", column)
    )
