"""Clustering of similar texts using LSH banding, without all-pairs comparison within buckets.

1. Identical texts are deduplicated into one node.
2. Each node with a bucket collision is compared with one partner: the most central node in its buckets. This links
   most of a near-duplicate cluster with one comparison per member.
3. Buckets that still span several components are resolved exactly. A prefix filter on their members' rarest shingles
   and a bitmap filter (Sandes et al., 2020) produce candidate pairs, and the pairs that cross components are
   verified.

Every edge is verified on the full shingle sets, and similar texts that collide always end up in the same cluster.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from tallyworks.llm.batches import as_lists, as_struct, limit_arrow_batch_size, text_udf
from tallyworks.llm.documents import with_struct_fields
from tallyworks.llm.shingles import SimilarityConfig
from tallyworks.llm.signatures import LshBanding
from tallyworks.operators.components import connected_components
from tallyworks.operators.prefilter import bitmap_filtered_join
from tallyworks.operators.skew import grid_join, salted_join, with_group_totals
from tallyworks.plans.workspace import Workspace

SignatureFunction = Callable[[np.ndarray, np.ndarray, int, int], np.ndarray]

# Fraction of nodes sampled to detect hot buckets. Affects only partitioning, not the result.
_SAMPLE_FRACTION = 0.02
# Pair budget per prefix shingle in the first round of step 3, and its growth factor for each later round.
_FIRST_TRIES, _GROWTH = 64, 16
_HASH_RANGE = 1 << 40
_POSTINGS_PER_SLICE = 64
_BITMAP_WORDS = 16


def cluster_similar_texts(
    items: DataFrame,
    similarity: SimilarityConfig,
    signature_fn: SignatureFunction,
    banding: LshBanding,
    *,
    items_near: Callable[[DataFrame], DataFrame] | None = None,
    keep_alone: bool = True,
) -> DataFrame:
    """Cluster ``items``, keyed by a sortable ``place``, into connected components by ``text`` similarity.

    Returns one row per distinct key with its ``n_shingles``, its input row count ``n_rows``, and the ``first_place``
    and ``last_place`` of its cluster. If ``keep_alone`` is false, singleton clusters are omitted.

    Texts with a bucket collision are read a second time. If ``items`` is expensive to recompute, pass ``items_near``:
    a function that maps a DataFrame of ``place`` keys to a subset of ``items`` containing at least those keys.
    """
    with Workspace(items.sparkSession) as workspace, limit_arrow_batch_size(
        items.sparkSession
    ):
        sketches = _compute_sketches(items, similarity, signature_fn, banding)
        sketches = workspace.store(
            sketches if keep_alone else sketches.filter(col("n_shingles") > 0)
        )
        counted = with_group_totals(
            sketches, "digest", first_row=F.min("row"), copies=count("*")
        )
        node_id = when(col("n_shingles") > 0, col("first_row")).otherwise(col("row"))
        buckets = when(col("row") == node_id, col("buckets")).alias("buckets")
        nodes = workspace.store(
            counted.select(
                "place", "n_shingles", "copies", node_id.alias("node"), buckets
            )
        )
        workspace.release(sketches)

        distinct_nodes = nodes.filter(col("buckets").isNotNull())
        members = workspace.store(_find_bucket_collisions(distinct_nodes))
        candidate_keys = workspace.store(
            bitmap_filtered_join(
                distinct_nodes, members.select("node").distinct(), "node"
            ).select("place", "node")
        )
        pruned_items = items_near(candidate_keys) if items_near else items
        texts = workspace.store(
            bitmap_filtered_join(pruned_items, candidate_keys, "place")
            .dropDuplicates(["place"])
            .select("node", "text")
        )
        # Tables joined to the texts grow with the corpus, so avoid a broadcast join however small their files look.
        texts = texts.hint("merge")
        edges, roots, unresolved = _link_to_centres(
            workspace, members, texts, similarity
        )
        if not unresolved.isEmpty():
            prefixes = _select_prefix_shingles(
                workspace, texts.join(unresolved, "node"), similarity
            )
            roots = _resolve_components(
                workspace, prefixes, texts, edges, roots, similarity
            )
        return workspace.result(
            _assign_groups(workspace, nodes.drop("buckets"), roots, keep_alone)
        )


def _assign_groups(
    workspace: Workspace, nodes: DataFrame, roots: DataFrame, keep_alone: bool
) -> DataFrame:
    """Add the first and last ``place`` of each item's cluster. Most items are singletons and are not shuffled."""
    unique = nodes.filter(col("copies") == 1)
    duplicated = nodes.filter(col("copies") > 1)
    labelled = bitmap_filtered_join(unique, roots, "node").unionByName(
        salted_join(duplicated, roots.hint("merge"), "node", "left")
    )
    by_key = labelled.groupBy(
        "place", "n_shingles", coalesce("root", "node").alias("root")
    )
    row_counts = workspace.store(by_key.agg(count("*").alias("n_rows")))
    clustered = with_group_totals(
        row_counts, "root", first_place=F.min("place"), last_place=F.max("place")
    )
    if not keep_alone:
        return clustered.drop("root").filter(col("first_place") != col("last_place"))
    singletons = bitmap_filtered_join(unique, roots, "node", "left_anti")
    return clustered.drop("root").union(
        singletons.select("place", "n_shingles", "copies", "place", "place")
    )


def _compute_sketches(
    items: DataFrame,
    similarity: SimilarityConfig,
    signature_fn: SignatureFunction,
    banding: LshBanding,
) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> pa.Array:
        row_indices, hashes = similarity.hashed_sets(texts)
        sizes = np.bincount(row_indices, minlength=len(texts))
        non_empty_rows = np.flatnonzero(sizes)
        buckets = banding.buckets(
            signature_fn(row_indices, hashes, len(texts), banding.bands * banding.rows)[
                non_empty_rows
            ]
        )
        return as_struct(
            n_shingles=sizes,
            buckets=as_lists(
                buckets.ravel(), non_empty_rows.repeat(banding.bands), len(texts)
            ),
        )

    hashed = items.withColumn("digest", unhex(sha2("text", 256)))
    sketches = with_struct_fields(
        hashed,
        text_udf(sketch_batch, "struct<n_shingles: bigint, buckets: array<bigint>>")(
            "text"
        ),
    )
    return sketches.drop("text").withColumn("row", monotonically_increasing_id())


def _find_bucket_collisions(nodes: DataFrame) -> DataFrame:
    """Return members of buckets whose size (``crowd``) is at least two. ``centrality`` sums a node's bucket sizes."""
    member_cols = "node", explode("buckets").alias("bucket")
    sample = nodes.filter(
        pmod(xxhash64("node"), lit(_HASH_RANGE)) < _SAMPLE_FRACTION * _HASH_RANGE
    ).select(*member_cols)
    counted = with_group_totals(
        nodes.select(*member_cols), "bucket", hot_keys_from=sample, crowd=count("*")
    )
    return counted.filter(col("crowd") > 1).withColumn(
        "centrality", F.sum("crowd").over(Window.partitionBy("node"))
    )


def _link_to_centres(
    workspace: Workspace,
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Run step 2 and return the verified edges, their component roots, and the nodes in unresolved buckets."""
    with_leaders = with_group_totals(
        members, "bucket", leader=F.max(struct("centrality", "node"))
    )
    partner = F.max("leader").over(Window.partitionBy("node"))["node"]
    with_leaders = workspace.store(
        with_leaders.withColumn("partner", partner).withColumn(
            "leader", col("leader.node")
        )
    )
    pairs = (
        with_leaders.filter(col("node") != col("partner"))
        .select("node", "partner")
        .distinct()
    )
    edges = _verify_pairs(workspace, pairs.toDF("source", "target"), texts, similarity)
    roots = connected_components(edges, workspace)

    already_compared = (
        (col("crowd") == 2)
        & (col("leader") == col("partner"))
        & (col("node") != col("leader"))
    )
    labelled = _with_roots(
        with_leaders.filter(~already_compared).select("node", "bucket", "centrality"),
        roots,
    )
    root_ranges = with_group_totals(
        labelled, "bucket", least=F.min("root"), greatest=F.max("root")
    )
    unresolved = (
        root_ranges.filter(col("least") != col("greatest"))
        .select("node", "centrality")
        .distinct()
    )
    return edges, roots, workspace.store(unresolved)


def _select_prefix_shingles(
    workspace: Workspace, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each text's prefix: the shingles that could be the rarest one it shares with a similar text.

    ``rest`` counts a shingle and all more frequent ones in its text. Each shingle also flips one bit of the text's
    ``bitmap``.
    """

    def build_sets_and_bitmaps(batch: pa.Array) -> pa.Array:
        row_indices, hashes = similarity.hashed_sets(batch)
        bitmaps = np.zeros(len(batch) * _BITMAP_WORDS, np.int64)
        word, bit = np.divmod(hashes.view(np.int64) % (64 * _BITMAP_WORDS), 64)
        np.bitwise_xor.at(bitmaps, row_indices * _BITMAP_WORDS + word, 1 << bit)
        return as_struct(
            set=as_lists(hashes.view(np.int64), row_indices, len(batch)),
            bitmap=as_lists(
                bitmaps, np.arange(len(bitmaps)) // _BITMAP_WORDS, len(batch)
            ),
        )

    set_and_bitmap = text_udf(
        build_sets_and_bitmaps, "struct<set: array<bigint>, bitmap: array<bigint>>"
    )("text")
    shingle_sets = workspace.store(
        with_struct_fields(texts, set_and_bitmap).drop("text")
    )
    size = F.size("set").cast("long").alias("size")
    postings = shingle_sets.select(
        "node", "centrality", size, explode("set").alias("shingle")
    )
    rarity_rank = (
        row_number().over(Window.partitionBy("node").orderBy("holders", "shingle")) - 1
    )
    ranked = with_group_totals(postings, "shingle", holders=count("*")).withColumn(
        "rest", col("size") - rarity_rank
    )
    in_prefix = similarity.reached(col("rest"), col("size"), col("rest"))
    shared_prefixes = ranked.filter(in_prefix & (col("holders") > 1)).drop("holders")
    return workspace.store(
        shared_prefixes.join(shingle_sets.select("node", "bitmap"), "node")
    )


def _resolve_components(
    workspace: Workspace,
    prefixes: DataFrame,
    texts: DataFrame,
    edges: DataFrame,
    roots: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the component roots once every pair sharing a prefix shingle is connected or known to be dissimilar.

    If two nodes in different components share a shingle, at least one is outside the component of that shingle's most
    central node. These outliers are compared with the shingle's posting list in batches of increasing size, and drop
    out as soon as they join that component.
    """
    node_hash = pmod(xxhash64("node"), lit(_HASH_RANGE))
    range_start = 0
    pair_budget = _FIRST_TRIES
    while range_start < _HASH_RANGE:
        centre = F.max(struct("centrality", "node", "root"))
        postings = with_group_totals(
            _with_roots(prefixes, roots),
            "shingle",
            centre=centre,
            smallest=F.min("size"),
        )
        postings = postings.filter(
            similarity.reached(col("rest"), col("size"), col("smallest"))
        )
        is_outlier = (col("root") != col("centre.root")).alias("outside")
        postings = workspace.store(
            postings.select(
                "shingle", "node", "root", "size", "rest", "bitmap", is_outlier
            )
        )
        posting_counts = postings.groupBy("shingle").agg(
            count("*").alias("all"), count_if("outside").alias("outside")
        )
        n_postings, remaining_pairs = posting_counts.agg(
            F.sum("all"), F.sum(col("all").cast("double") * col("outside"))
        ).first()
        if not remaining_pairs:
            break

        range_end = min(
            range_start
            + 1
            + int(_HASH_RANGE * pair_budget * n_postings / remaining_pairs),
            _HASH_RANGE,
        )
        pairs = _generate_candidate_pairs(
            postings.filter("outside"),
            postings.filter(node_hash.between(range_start, range_end - 1)),
            similarity,
        )
        new_edges = _verify_pairs(workspace, pairs, texts, similarity)
        workspace.release(postings)
        if not new_edges.isEmpty():
            edges = edges.union(new_edges)
            workspace.release(roots)
            roots = connected_components(edges, workspace)
        range_start = range_end
        pair_budget = pair_budget * _GROWTH
    return roots


def _generate_candidate_pairs(
    outliers: DataFrame, holders: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return distinct cross-component pairs, pruned by two upper bounds on their shingle overlap.

    The overlap is at most the smaller ``rest``, and each bit that differs between the bitmaps implies an unshared shingle.
    """

    def flatten_with_prefix(rows: DataFrame, prefix: str) -> DataFrame:
        # Flatten before the join to avoid a nested lookup for every pair and bitmap word.
        scalar_cols = (
            col(name).alias(f"{prefix}_{name}")
            for name in ("node", "root", "size", "rest")
        )
        bitmap_cols = (
            col("bitmap")[n].alias(f"{prefix}_bits_{n}") for n in range(_BITMAP_WORDS)
        )
        return rows.select("shingle", *scalar_cols, *bitmap_cols)

    joined = grid_join(
        flatten_with_prefix(outliers, "a"),
        flatten_with_prefix(holders, "b"),
        "shingle",
        rows_per_slice=_POSTINGS_PER_SLICE,
    )
    a_size, b_size = col("a_size"), col("b_size")
    hamming_distance = sum(
        bit_count(col(f"a_bits_{n}").bitwiseXOR(col(f"b_bits_{n}")))
        for n in range(_BITMAP_WORDS)
    )
    is_candidate = similarity.reached(
        least("a_rest", "b_rest", (a_size + b_size - hamming_distance) / 2),
        a_size,
        b_size,
    )
    endpoints = least("a_node", "b_node").alias("source"), greatest(
        "a_node", "b_node"
    ).alias("target")
    return (
        joined.filter((col("a_root") != col("b_root")) & is_candidate)
        .select(*endpoints)
        .distinct()
    )


def _verify_pairs(
    workspace: Workspace,
    pairs: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the (``source``, ``target``) node pairs whose texts meet the similarity threshold."""
    joined = pairs = workspace.store(pairs)
    for endpoint in pairs.columns:
        joined = salted_join(
            joined,
            texts.toDF(endpoint, f"{endpoint}_text"),
            endpoint,
            hot_keys_from=pairs,
        )
    is_similar = text_udf(similarity.confirm, "boolean")("source_text", "target_text")
    return workspace.store(joined.filter(is_similar).select("source", "target"))


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots.hint("merge"), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
