"""Connected components of an undirected graph, computed by iterative contraction."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, xxhash64

from tallyworks.operators.skew import salted_join
from tallyworks.plans.workspace import Workspace

# Target number of edges per task. Smaller partitions would leave each task little to merge.
_EDGES_PER_TASK = 250_000

# Limits how many edges a task merges at a time, regardless of partition size.
_EDGES_IN_MEMORY = 1_000_000


def connected_components(edges: DataFrame, into: Workspace | None = None) -> DataFrame:
    """Label each ``node`` in ``edges`` (``source``, ``target``) with its component's representative, ``root``.

    Each task runs union-find on its edges to get local roots. When a node gets different roots in different tasks,
    edges between those roots form the contracted graph for the next pass. Roots are chosen by a hash reseeded on
    each pass, so the number of passes is logarithmic in the graph's size rather than proportional to its diameter.
    The result is stored in the workspace ``into`` if given, and otherwise kept until the application ends.
    """
    with Workspace(edges.sparkSession) as work:
        edges = work.store(edges.select("source", "target"))
        edge_count = edges.count()
        levels: list[DataFrame] = []
        for seed in itertools.count():
            # Each node has at most one row per batch of edges here, regardless of its degree.
            local_roots = _find_local_roots(
                edges, 1 + edge_count // _EDGES_PER_TASK, seed
            )
            rooted = local_roots.withColumn(
                "root", F.min("local_root").over(Window.partitionBy("node"))
            )
            needs_merge = col("local_root") != col("root")
            observation = Observation()
            rooted = work.store(
                rooted.distinct().observe(
                    observation, count_if(needs_merge).alias("links")
                )
            )
            levels.append(rooted.filter(~needs_merge).select("node", "root"))
            edge_count = observation.get["links"]
            if not edge_count:
                break
            edges = rooted.filter(needs_merge).select(
                col("local_root").alias("source"), col("root").alias("target")
            )

        roots = levels.pop()
        while levels:
            resolved = salted_join(
                levels.pop(), roots.toDF("root", "final_root"), "root", "left"
            )
            roots = resolved.select(
                "node", coalesce("final_root", "root").alias("root")
            )
        return into.store(roots) if into else work.result(roots)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _EDGES_IN_MEMORY:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _union_find(held: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node in a batch of edges to the node with the lowest hash in its component."""
    encoded = pa.concat_arrays([held["source"], held["target"]]).dictionary_encode()
    codes = encoded.indices.to_numpy()
    nodes = encoded.dictionary
    hashes = np.empty(len(nodes), np.int64)
    hashes[codes] = np.concatenate([held["source_draw"], held["target_draw"]])
    hash_order = np.argsort(hashes, kind="stable")
    nodes = nodes.take(hash_order)
    endpoints = np.argsort(hash_order)[codes].reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"node": nodes, "local_root": nodes.take(parent)})


def _find_local_roots(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    # Any partitioning is correct. Rebalancing co-locates most nodes' edges while splitting skewed hub partitions.
    partitioned = edges.hint("rebalance", "source").coalesce(num_partitions)
    hashed = partitioned.withColumns(
        {f"{end}_draw": xxhash64(end, lit(seed)) for end in ("source", "target")}
    )
    schema = partitioned.toDF("node", "local_root").schema.toNullable()
    return hashed.mapInArrow(
        lambda batches: map(_union_find, _coalesce_batches(batches)), schema
    )
