"""PageRank on a group co-membership graph, with a guaranteed relative error bound for every node."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    explode,
    greatest,
    isnull,
    lit,
    size,
    try_divide,
    when,
)

from tallyworks.operators.crowds import LargeCliques
from tallyworks.operators.skew import with_salt_buckets
from tallyworks.plans.workspace import Workspace

_TARGETS_PER_ROW = 1024


def pagerank(
    groups: DataFrame,
    damping: float = 0.85,
    tolerance: float = 5e-4,
    crowd_above: int = 64,
) -> DataFrame:
    """Return each ``node`` in ``groups`` with its degree (``neighbours``) and PageRank ``score``. Scores sum to 1.

    Each group is an array ``members`` of distinct nodes, and two nodes are neighbours if they share a group.
    Isolated nodes distribute their score over all nodes. Only small groups are expanded into edges; those with more
    than ``crowd_above`` members propagate their scores as sums, with the same result. Every step is the same with or
    without such groups, which only add their own rows to it.

    The scores are proportional to the solution of x = 1 + damping * (sum of x / degree over the neighbours).
    Since the graph is undirected, that system has real eigenvalues and Chebyshev acceleration solves it in
    under a third of the steps of power iteration.
    """
    is_large = size("members") > crowd_above
    with Workspace(groups.sparkSession) as work:
        groups = work.store(groups)
        cliques = LargeCliques(groups.filter(is_large), work)
        adjacency = _build_adjacency(work, groups, is_large, cliques)

        edge_counts = adjacency.select("node", "slices", size("targets").alias("value"))
        member_counts = cliques.sum_over_fellows(
            cliques.members.select("node", lit(1).alias("value"))
        )
        counts = edge_counts.unionByName(
            member_counts.withColumn("value", col("value") - 1),
            allowMissingColumns=True,
        )
        degrees = counts.groupBy("node").agg(
            F.max("slices").alias("slices"),
            (F.sum("value") - 1).alias("degree"),
            bool_or(isnull("slices")).alias("in_crowd"),
        )
        initial_score = when(col("degree") > 0, 1 / (1 - damping)).otherwise(1.0)
        state = work.store(
            degrees.withColumns({"current": initial_score, "previous": initial_score})
        )

        metrics = _error_bound(damping).alias("error"), F.sum("previous").alias("total")
        weights = _chebyshev_weights(damping)
        while True:
            observation = Observation()
            updated = _update_scores(
                _propagate_scores(state, adjacency, cliques), damping, next(weights)
            )
            state, previous_state = (
                work.store(updated.observe(observation, *metrics)),
                state,
            )
            work.release(previous_state)
            if (observation.get["error"] or 0.0) <= tolerance:
                score = col("previous") / lit(observation.get["total"])
                return work.result(
                    state.select(
                        "node", col("degree").alias("neighbours"), score.alias("score")
                    )
                )


def _build_adjacency(
    work: Workspace, groups: DataFrame, is_large: Column, cliques: LargeCliques
) -> DataFrame:
    """Build each node's adjacency list (``targets``), including a self-loop. Hub lists are split into salt buckets."""
    targets = when(is_large, array("source")).otherwise(col("members"))
    edges = groups.withColumn("source", explode("members")).select(
        "source", explode(targets).alias("target")
    )
    distinct_edges = work.store(edges.distinct())
    explicit_edges = work.store(
        cliques.without_fellows(distinct_edges).withColumnRenamed("source", "node")
    )
    salted = with_salt_buckets(explicit_edges, "node", _TARGETS_PER_ROW).groupBy(
        "node", "slice", "slices"
    )
    adjacency = work.store(salted.agg(collect_list("target").alias("targets")))
    work.release(groups, distinct_edges, explicit_edges)
    return adjacency


def _propagate_scores(
    state: DataFrame, adjacency: DataFrame, cliques: LargeCliques
) -> DataFrame:
    """Add ``inflow``, the sum of the contributions from each node's neighbours.

    A node's self-loop carries its state, which avoids joining it back, and subtracts the node's own contribution
    from the sum over its large cliques.
    """
    state_cols = ["slices", "degree", "in_crowd", "current", "previous"]
    contributions = state.withColumn("value", try_divide("current", "degree"))
    edge_messages = (
        contributions.selectExpr(
            "node", *state_cols, "value", "explode(sequence(0, slices - 1)) AS slice"
        )
        .join(adjacency.drop("slices"), ["node", "slice"])
        .selectExpr("node AS source", *state_cols, "value", "explode(targets) AS node")
        .selectExpr(
            "node",
            "CASE WHEN source != node THEN value WHEN in_crowd THEN -value ELSE 0 END AS value",
            *(f"if(source = node, {name}, NULL) AS {name}" for name in state_cols),
        )
    )
    clique_messages = cliques.sum_over_fellows(
        contributions.filter("in_crowd").select("node", "value")
    )
    by_node = edge_messages.unionByName(
        clique_messages, allowMissingColumns=True
    ).groupBy("node")
    return by_node.agg(
        F.sum("value").alias("inflow"),
        *(F.max(name).alias(name) for name in state_cols),
    )


def _update_scores(state: DataFrame, damping: float, weight: float) -> DataFrame:
    """Apply a Chebyshev step to ``current``, keeping the old score as ``previous`` along with its ``residual``."""
    power_step = f"(1 + {damping}D * inflow)"
    return state.selectExpr(
        "node",
        "slices",
        "degree",
        "in_crowd",
        f"previous + {weight}D * ({power_step} - previous) AS current",
        "current AS previous",
        f"{power_step} - current AS residual",
    )


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        yield weight


def _error_bound(damping: float) -> Column:
    """Return an upper bound on the relative error of ``previous`` across all nodes.

    The degree vector is a fixed point of score propagation. So if no residual exceeds e times its
    node's degree, no error exceeds e / (1 - damping) times that degree.
    """
    residual_per_edge = F.max(try_divide(F.abs("residual"), "degree"))
    return (
        residual_per_edge
        / (1 - damping)
        * F.max(col("degree") / greatest("previous", lit(1.0)))
    )
