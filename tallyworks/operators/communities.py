"""Community detection by label propagation in a bipartite graph, such as playlists and their items."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyworks.operators.running import with_prefix_sums
from tallyworks.operators.skew import with_group_totals
from tallyworks.plans.workspace import Workspace
from tallyworks.session import get_shuffle_parallelism

# Target number of edges per salt bucket (slice), so that a hub's join is spread across tasks.
_LINKS_PER_SLICE = 1000

# Modularity gains up to this value are treated as floating-point summation error.
_MIN_MODULARITY_GAIN = 1e-12


@dataclass(frozen=True)
class CommunityResult:
    """The ``community`` and ``degree`` of each ``holder`` and ``item``, and the final modularity.

    ``inside`` is the number of edges from a node into its community at the time it was assigned.
    """

    holders: DataFrame
    items: DataFrame
    modularity: float


def detect_communities(links: DataFrame) -> CommunityResult:
    """Detect communities in a bipartite graph given by its distinct edges ``links`` (``holder``, ``item``).

    Each item starts in its own community. Holders and items then alternately move to the community where their
    edge count most exceeds the count expected by chance. This increases bipartite modularity (Barber and Clark,
    2009) and keeps a very common item from absorbing the other communities. Each iteration makes two passes over
    the edges and never generates item pairs. Iteration stops when modularity no longer improves.

    Iterations use integer node IDs and pre-partitioned edges, so a pass shuffles one small vote record per edge,
    regardless of the length of the node names.
    """
    with Workspace(links.sparkSession) as work:
        links = _index_edges(work, links)
        link_count = max(links.count(), 1)
        items = _select_nodes(links, "item").select(
            "node", "degree", col("node").alias("community")
        )
        modularity = 0.0
        with _partition_edges(links, "item", "holder") as to_holders, _partition_edges(
            links, "holder", "item"
        ) as to_items:
            while True:
                holders, _ = _follow(work, to_holders, items, link_count)
                work.release(items)
                items, new_modularity = _follow(work, to_items, holders, link_count)
                if new_modularity - modularity <= _MIN_MODULARITY_GAIN:
                    break
                work.release(holders)
                modularity = new_modularity

        def restore_names(nodes: DataFrame, side: str) -> DataFrame:
            names = _select_nodes(links, side).drop("degree").hint("merge")
            return work.result(
                nodes.join(names, "node", "left").select(
                    side, "degree", "community", "inside"
                )
            )

        return CommunityResult(
            restore_names(holders, "holder"),
            restore_names(items, "item"),
            new_modularity,
        )


def _index_edges(work: Workspace, links: DataFrame) -> DataFrame:
    """Add an edge ID (``link``) and the degree and node ID of both endpoints. Null endpoints get no ID.

    A node's ID is its lowest edge ID. Item IDs are assigned in hash order, which determines how ties between
    communities are broken.
    """
    stored = work.store(links.select("holder", "item"))
    links = with_prefix_sums(
        stored, [xxhash64("item"), "item", "holder"], work, link=lit(1)
    )
    for side in ("item", "holder"):
        stored, previous = work.store(links), stored
        work.release(previous)
        node_id = F.min(when(col(side).isNotNull(), col("link")))
        links = with_group_totals(
            stored, side, **{f"{side}_degree": count("*"), f"{side}_number": node_id}
        )
    links = work.store(links)
    work.release(stored)
    return links


def _select_nodes(links: DataFrame, side: str) -> DataFrame:
    """Return the name, ID (``node``) and ``degree`` of each non-null node on one side of the graph."""
    first_edges = links.filter(col("link") == col(f"{side}_number"))
    return first_edges.select(
        side, col("link").alias("node"), col(f"{side}_degree").alias("degree")
    )


@contextmanager
def _partition_edges(links: DataFrame, leader: str, side: str) -> Iterator[DataFrame]:
    """Yield the edges from each ``leader`` to a ``node`` of ``side``, partitioned by salted join key and cached."""
    routes = links.select(
        col(f"{leader}_number").alias("leader"),
        pmod(xxhash64("link"), _slices(f"{leader}_degree")).alias("slice"),
        col(f"{side}_number").alias("node"),
        col(f"{side}_degree").alias("degree"),
    )
    partitioned = routes.repartition(
        get_shuffle_parallelism(links.sparkSession), "leader", "slice"
    )
    cached = partitioned.sortWithinPartitions("leader", "slice").persist()
    try:
        yield cached
    finally:
        cached.unpersist()


def _slices(degree_col: str) -> Column:
    return ceil(col(degree_col) / _LINKS_PER_SLICE)


def _follow(
    work: Workspace, routes: DataFrame, leaders: DataFrame, link_count: int
) -> tuple[DataFrame, float]:
    """Assign each node in ``routes`` the best community of its adjacent ``leaders``; return nodes and modularity."""

    def select_best(votes: DataFrame) -> DataFrame:
        excess_edges = col("inside") - col("degree") / link_count * col("volume")
        return (
            votes.groupBy("node", "degree", "community", "volume")
            .agg(count("*").alias("inside"))
            .groupBy("node", "degree")
            .agg(
                F.max(
                    struct(excess_edges.alias("surplus"), "community", "inside")
                ).alias("best")
            )
            .select("node", "degree", "best.*")
        )

    with_volume = with_group_totals(
        leaders.drop("inside"), "community", volume=F.sum("degree")
    )
    salts = explode(sequence(lit(0), _slices("degree") - 1))
    replicated = with_volume.select(
        col("node").alias("leader"), "community", "volume", salts.alias("slice")
    )
    votes = routes.join(replicated.hint("merge"), ["leader", "slice"]).drop(
        "leader", "slice"
    )
    # Votes for a low-degree node need one shuffle. Votes for a hub are pre-aggregated in each task, which needs two.
    is_hub = col("degree") > _LINKS_PER_SLICE
    best = select_best(votes.filter(~is_hub).repartition("node")).union(
        select_best(votes.filter(is_hub))
    )
    observation = Observation()
    assignments = work.store(
        best.observe(observation, F.sum("surplus").alias("surplus")).drop("surplus")
    )
    return assignments, (observation.get["surplus"] or 0.0) / link_count
