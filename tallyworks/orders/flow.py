"""End-to-end order pipeline: CSV export, topic, streaming consumer, CSV output."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from tallyworks.orders.consumers import ConsumerGroup, consume_to_csv
from tallyworks.orders.publisher import publish
from tallyworks.sources.topics import Topic


def run_order_flow(
    spark: SparkSession,
    export_dir: str,
    topic: Topic,
    registry: DataFrame,
    output_dir: str,
    line_breaks: bool = True,
) -> tuple[DataFrame, Counter[str]]:
    """Publish new files in ``export_dir`` and append the topic's new records to ``output_dir/consumer/output``.

    The publisher and consumer both checkpoint under ``output_dir``, so the pipeline can be restarted at any point.
    Returns all rows of the CSV output and this run's ``published``, ``rejected`` and ``consumed`` counts.
    """
    counts = publish(
        spark,
        export_dir,
        topic,
        registry,
        f"{output_dir}/publisher",
        line_breaks=line_breaks,
    )
    consumed = consume_to_csv(
        ConsumerGroup(spark, topic, registry, f"{output_dir}/consumer")
    )
    counts["consumed"] = consumed.records
    return consumed.output, counts
