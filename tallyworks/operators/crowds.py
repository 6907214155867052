"""Neighbour aggregation over very large cliques, without expanding them into pairwise edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_remove,
    arrays_overlap,
    col,
    collect_list,
    explode,
    floor,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
)

from tallyworks.operators.skew import grid_join, salted_join
from tallyworks.plans.workspace import Workspace

_MEMBERSHIP_CLASSES_PER_ROW = 1024


class LargeCliques:
    """Large, possibly overlapping cliques, each given as an array ``members`` of distinct nodes.

    Nodes in exactly the same cliques (``crowds``) form a membership class (``circle``) and share a neighbourhood.
    A class's sum is the total of its largest clique plus the totals of the adjacent classes outside that clique.
    Each neighbour is therefore counted once, however many cliques it shares, and only classes in multiple cliques
    are paired with other classes.
    """

    def __init__(self, cliques: DataFrame, work: Workspace):
        # Cliques get odd IDs and classes even IDs, so either can key a partial sum without colliding.
        even_id = 2 * monotonically_increasing_id()
        cliques = work.store(cliques.select((even_id + 1).alias("crowd"), "members"))
        by_size = struct(size("members").alias("size"), "crowd").alias("by_size")
        memberships = cliques.select(by_size, explode("members").alias("node")).groupBy(
            "node"
        )
        largest_first = sort_array(collect_list("by_size"), asc=False)["crowd"].alias(
            "crowds"
        )
        # A class is a subset of a clique, so its array is no longer than the largest input array.
        classes = (
            memberships.agg(largest_first)
            .groupBy("crowds")
            .agg(collect_list("node").alias("nodes"))
        )
        self._circles = work.store(classes.withColumn("circle", even_id))
        self.members = self._circles.select(
            explode("nodes").alias("node"), "circle", "crowds"
        )

        with_largest = self._circles.select(
            "circle", col("crowds")[0].alias("largest"), "crowds"
        )
        smaller = with_largest.withColumn(
            "crowd", explode(array_remove("crowds", col("largest")))
        ).drop("crowds")
        class_cliques = self._circles.select(
            col("circle").alias("part"), "crowds", explode("crowds").alias("crowd")
        )
        outside_largest = grid_join(smaller, class_cliques, "crowd").filter(
            ~array_contains("crowds", col("largest"))
        )
        terms = (
            outside_largest.select("circle", "part")
            .distinct()
            .union(with_largest.select("circle", "largest"))
        )
        batched = terms.groupBy(
            "part", floor(col("circle") / (2 * _MEMBERSHIP_CLASSES_PER_ROW))
        )
        self._listeners = work.store(
            batched.agg(collect_list("circle").alias("circles")).select(
                "part", "circles"
            )
        )

    def sum_over_fellows(self, values: DataFrame) -> DataFrame:
        """For each member in ``values`` (``node``, ``value``), sum ``value`` over itself and its clique neighbours."""
        contributions = values.join(self.members, "node").select(
            explode(array_append("crowds", col("circle"))).alias("part"), "value"
        )
        total = F.sum("value").alias("value")
        partial_sums = (
            contributions.groupBy("part").agg(total).join(self._listeners, "part")
        )
        class_sums = (
            partial_sums.select(explode("circles").alias("circle"), "value")
            .groupBy("circle")
            .agg(total)
        )
        return class_sums.join(self._circles, "circle").select(
            explode("nodes").alias("node"), "value"
        )

    def without_fellows(self, edges: DataFrame) -> DataFrame:
        """Drop edges (``source``, ``target``) between members of the same clique, keeping self-loops."""
        joined = edges
        for end in ("source", "target"):
            memberships = self.members.select(
                col("node").alias(end), col("crowds").alias(f"{end}_crowds")
            )
            joined = salted_join(joined, memberships, end, "left", hot_keys_from=edges)
        is_clique_edge = arrays_overlap("source_crowds", "target_crowds") & (
            col("source") != col("target")
        )
        return joined.filter(~is_clique_edge.eqNullSafe(True)).select(
            "source", "target"
        )
