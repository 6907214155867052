"""Near-duplicate document detection using SuperMinHash signatures, LSH banding, exact verification and union-find."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyworks.llm.documents import (
    body,
    identity,
    select_distinct_documents,
    join_document_results,
    drop_documents,
)
from tallyworks.llm.linking import cluster_similar_texts
from tallyworks.llm.shingles import SimilarityConfig
from tallyworks.llm.signatures import superminhash, tune_banding


def find_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-5,
    max_signature_size: int = 256,
) -> DataFrame:
    """Cluster documents by linking pairs whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    The LSH bands are tuned so that a pair exactly at the threshold fails to collide with probability ``miss_rate``;
    more similar pairs are missed far less often. Every match is verified on the full shingle sets.

    Returns one row per ``document`` with ``n_rows``, ``n_shingles``, ``component_id`` (the cluster's smallest
    ``doc_id``, null only if all its IDs are null), ``has_duplicates`` and ``kept`` (true for each cluster's first
    document). A text without words has no shingles and forms a singleton cluster. A text shorter than
    ``shingle_words`` words is treated as one shingle.
    """
    items = docs.select(identity().alias("place"), body().alias("text"))
    similarity = SimilarityConfig(shingle_words, threshold)
    clusters = cluster_similar_texts(
        items,
        similarity,
        superminhash,
        tune_banding(threshold, miss_rate, max_signature_size),
    )
    return clusters.select(
        col("place").alias("document"),
        "n_rows",
        "n_shingles",
        col("first_place.doc_id").alias("component_id"),
        (col("first_place") != col("last_place")).alias("has_duplicates"),
        (col("place") == col("first_place")).alias("kept"),
    )


def with_duplicate_groups(docs: DataFrame, **options: float) -> DataFrame:
    """Add the columns of :func:`find_duplicate_groups` to every row."""
    return join_document_results(docs, find_duplicate_groups(docs, **options))


def without_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Deduplicate ``docs``, keeping one unmodified row per cluster found by :func:`find_duplicate_groups`."""
    clusters = find_duplicate_groups(docs, **options)
    is_canonical = col("kept")
    has_duplicate_rows = col("n_rows") > 1
    single_row_docs = drop_documents(
        docs, clusters.filter(~is_canonical | has_duplicate_rows)
    )
    return single_row_docs.union(
        select_distinct_documents(
            docs, clusters.filter(is_canonical & has_duplicate_rows)
        )
    )
