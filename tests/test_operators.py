"""Test the shared operators against brute-force references. All inputs, including the corrupted JSON, are synthetic."""

import itertools
import json
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    explode,
    floor,
    greatest,
    lit,
    map_keys,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from tallyworks.operators import communities, components
from tallyworks.operators.communities import detect_communities
from tallyworks.operators.components import connected_components
from tallyworks.operators.crowds import LargeCliques
from tallyworks.operators.heavy_hitters import heavy_hitters
from tallyworks.operators.itemsets import frequent_itemsets
from tallyworks.operators.pagerank import pagerank
from tallyworks.operators.prefilter import bitmap_filtered_join, with_may_match
from tallyworks.operators.running import with_prefix_maxima, with_prefix_sums
from tallyworks.operators.selection import first_per_key, last_per_key
from tallyworks.operators.similarity import find_similar_sets
from tallyworks.operators.skew import (
    grid_join,
    salted_join,
    with_group_totals,
    with_salt_buckets,
)
from tallyworks.operators.spelling import single_edit_edges
from tallyworks.operators.strict_json import with_parsed_document, with_json_fields
from tallyworks.plans.workspace import Workspace
from tallyworks.session import session_settings
from tests import brute_force
from tests.support import assert_same_rows, create_df


@pytest.fixture(autouse=True)
def as_on_large_data(spark):
    """Disable automatic broadcast joins and partition coalescing so small inputs are planned like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def draw():
    return random.Random(3)


def test_deduplication_keeps_one_whole_row_per_key(spark):
    versions = [(None, 2, "b"), (None, 1, None), ("", 1, "y"), ("", 1, "x")]
    df = create_df(spark, versions, "id string, seen int, name string")
    assert_same_rows(
        first_per_key(df, ["id"], ["seen"]), [(None, 1, None), ("", 1, "x")]
    )
    assert_same_rows(last_per_key(df, ["id"], ["seen"]), [(None, 2, "b"), ("", 1, "y")])


def test_prefix_aggregates_carry_across_range_partitions(spark, draw):
    values = [None] * 130 + [draw.choice([None, *range(-50, 50)]) for _ in range(270)]
    df = create_df(spark, list(enumerate(values)), "position int, value bigint")
    prefixes = [
        [value for value in values[:position] if value is not None]
        for position in range(len(values))
    ]
    sums = with_prefix_sums(df, ["position"], total=col("value"), earlier=lit(1)).drop(
        "value"
    )
    assert_same_rows(sums, [(n, sum(prefix), n) for n, prefix in enumerate(prefixes)])
    maxima = with_prefix_maxima(df, ["position"], highest=col("value")).drop("value")
    assert_same_rows(
        maxima, [(n, max(prefix, default=None)) for n, prefix in enumerate(prefixes)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "right"])
def test_grid_join_matches_regular_join(spark, how):
    def create_join_input(value_col, **key_counts):
        rows = [
            (key, 0 if key == "copies" else n)
            for key, count in key_counts.items()
            for n in range(count)
        ]
        return create_df(
            spark, rows + [(None, n) for n in range(20)], f"key string, {value_col} int"
        )

    left = create_join_input(
        "a", hot=40, copies=30, tall=30, wide=1, plain=2, left_only=25
    )
    right = create_join_input(
        "b", hot=30, copies=30, tall=1, wide=30, plain=2, right_only=25
    )
    joined_df = grid_join(left, right, "key", how, rows_per_slice=4)
    assert joined_df.columns == ["key", "a", "b"]
    assert_same_rows(joined_df, left.join(right, "key", how))


def test_grid_join_distributes_hot_key_across_partitions(spark):
    left, right = (
        spark.range(300).select(lit("hot").alias("key"), col("id").alias(name))
        for name in "ab"
    )
    partition_counts = (
        grid_join(left, right, "key", rows_per_slice=20)
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(row["count"] for row in partition_counts.collect()) < 0.35 * 300 * 300


@pytest.mark.parametrize(("tall", "wide"), [(200_000, 2), (1500, 1500)])
def test_grid_join_is_exact_when_salt_bucket_size_must_grow(spark, tall, wide):
    left = spark.range(tall).selectExpr("'hot' AS key", "id AS a")
    right = spark.range(wide).selectExpr("'hot' AS key", "id AS b")
    pair_counts = grid_join(left, right, "key", "left", rows_per_slice=1).agg(
        F.count("*"), count_distinct("a", "b")
    )
    assert tuple(pair_counts.first()) == (tall * wide, tall * wide)


def test_only_hot_keys_are_salted(spark):
    df = create_df(
        spark,
        [(None, n) for n in range(1000)] + [("rare", 1), ("rare", 2)],
        "key string, n int",
    )
    bucket_sizes = Counter(
        (row.key, row.slice) for row in with_salt_buckets(df, "key", 100).collect()
    )
    assert (
        bucket_sizes["rare", 0] == 2
        and len(bucket_sizes) == 11
        and max(bucket_sizes.values()) < 150
    )


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where 90% of rows have key 0 and some have a null key."""
    key = when(col("id") >= 300, greatest(floor((col("id") - 9300) / 2), lit(0)))
    return spark.range(0, 10_000, 1, 8).select(key.alias("key"), "id")


def largest_task_share(df):
    partition_counts = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_counts.values()) / partition_counts.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_regular_join_and_splits_hot_key_without_aqe(
    spark, skewed, how
):
    lookup_df = spark.range(0, 500, 3).select(
        col("id").alias("key"), explode(lit(["a", "b"])).alias("name")
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(skewed, lookup_df, "key", how)
        assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
        assert largest_task_share(joined_df) < 0.6


@pytest.mark.parametrize("sampled", [None, 0.01, 0.0])
def test_group_totals_match_window_aggregates_for_any_hot_key_sample(skewed, sampled):
    aggregates = {"rows": F.count("*"), "first": F.min(struct("id"))}
    sample_df = None if sampled is None else skewed.sample(sampled, seed=1)
    actual = with_group_totals(skewed, "key", hot_keys_from=sample_df, **aggregates)
    assert_same_rows(
        actual,
        skewed.select(
            "*", *(agg.over(Window.partitionBy("key")) for agg in aggregates.values())
        ),
    )
    assert sampled == 0 or largest_task_share(actual) < 0.3


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    large_df = spark.range(50_000)
    small_df = spark.range(0, 60_000, 20).withColumn("found", lit(True))
    for how in ("inner", "left", "left_anti"):
        assert_same_rows(
            bitmap_filtered_join(large_df, small_df, "id", how),
            large_df.join(small_df, "id", how),
        )
    assert with_may_match(large_df, small_df, "id").filter("may_match").count() < 2520


def test_connected_components_are_independent_of_in_memory_edge_limit(
    spark, draw, monkeypatch
):
    monkeypatch.setattr(components, "_EDGES_IN_MEMORY", 20)
    edges = [(draw.randrange(400), draw.randrange(400)) for _ in range(300)]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        roots = connected_components(create_df(spark, edges, "source int, target int"))
    actual = {
        frozenset(nodes)
        for _, nodes in roots.groupBy("root").agg(collect_list("node")).collect()
    }
    assert actual == brute_force.components(set(itertools.chain(*edges)), edges)


def test_connected_components_handle_long_chains_hubs_and_isolated_nodes(
    spark, draw, monkeypatch
):
    monkeypatch.setattr(components, "_EDGES_PER_TASK", 10)
    chain = [(n, n + 1) for n in range(300)]
    hub = [(400, n) for n in range(401, 600)]
    random_edges = [
        (draw.randrange(600, 900), draw.randrange(600, 900)) for _ in range(200)
    ]
    edges = [
        (f"{a:04}", f"{b:04}") for a, b in chain + hub + random_edges + hub[:5]
    ] + [("", ""), ("😀", "é"), ("x\0a", "x")]
    edges += [("x\0b", "x\0b")]
    rows = connected_components(
        create_df(spark, edges, "source string, target string")
    ).collect()
    nodes_by_root = defaultdict(set)
    for node, root in rows:
        nodes_by_root[root].add(node)
    nodes = set(itertools.chain(*edges))
    assert len(rows) == len(nodes)
    assert set(map(frozenset, nodes_by_root.values())) == brute_force.components(
        nodes, edges
    )
    assert all(root in members for root, members in nodes_by_root.items())


@pytest.mark.parametrize("crowd_above", [64, 10], ids=["edges", "crowds"])
def test_pagerank_is_close_to_the_exact_solution_for_every_node(
    spark, draw, crowd_above
):
    hub = [[0, n] for n in range(1, 1200)]
    chain = [[n, n + 1] for n in range(1199, 1265)]
    overlapping = [list(range(start, start + 30)) for start in (1260, 1275, 1285, 1420)]
    random_groups = [draw.sample(range(1280, 1400), 3) for _ in range(40)]
    groups = (
        hub + chain + overlapping + random_groups + [[n] for n in range(1390, 1420)]
    )
    neighbours = defaultdict(set)
    for members in groups:
        for node in members:
            neighbours[node] |= set(members) - {node}
    df = create_df(
        spark, [(members,) for members in [*groups, [], None]], "members array<int>"
    )
    ranks = pagerank(df, crowd_above=crowd_above).collect()
    assert {row.node: row.neighbours for row in ranks} == {
        node: len(adjacent) for node, adjacent in neighbours.items()
    }
    assert {row.node: row.score for row in ranks} == pytest.approx(
        brute_force.pagerank(neighbours), rel=5e-4
    )


def test_overlapping_cliques_count_each_member_once(spark, draw):
    groups = [draw.sample(range(300), size) for size in range(100, 220, 10)] + [
        [300, 301],
        [300, 301],
    ]
    with Workspace(spark) as workspace:
        cliques = LargeCliques(
            create_df(spark, [(members,) for members in groups], "members array<int>"),
            workspace,
        )
        sums = cliques.sum_over_fellows(
            spark.range(400).selectExpr("int(id) AS node", "id AS value")
        )
        neighbourhoods = {
            node: set().union(*(group for group in groups if node in group))
            for node in set().union(*groups)
        }
        assert_same_rows(
            sums, [(node, sum(members)) for node, members in neighbourhoods.items()]
        )


def test_single_edit_edges_yield_same_components_as_brute_force(spark, draw):
    texts = {
        "".join(draw.choices("ab😀é ", k=draw.randrange(4, 8))) for _ in range(300)
    } | {"", "q", "xy", "yx"}
    edges = single_edit_edges(
        create_df(spark, [(text,) for text in texts], "text string")
    ).collect()
    reference_edges = [
        pair
        for pair in itertools.combinations(texts, 2)
        if brute_force.edit_distance(*pair) == 1
    ]
    assert all(brute_force.edit_distance(*edge) == 1 for edge in edges)
    assert brute_force.components(texts, edges) == brute_force.components(
        texts, reference_edges
    )


@pytest.mark.parametrize("threshold", [Fraction(3, 5), Fraction(1, 3), Fraction(1)])
def test_similarity_join_finds_all_pairs_meeting_jaccard_threshold(
    spark, draw, threshold
):
    sets = {
        n: {"everywhere", *draw.sample("abcdefghijkl", draw.randrange(8))}
        for n in range(150)
    }
    sets |= {
        200: set(),
        201: set(),
        202: {""},
        203: {""},
        204: {"a,b"},
        205: {"a", "b"},
    }
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in itertools.combinations(sets, 2)
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    df = create_df(
        spark,
        [(n, list(items)) for n, items in sets.items()],
        "id int, items array<string>",
    )
    assert_same_rows(find_similar_sets(df, threshold), expected)


def test_every_subset_of_a_frequent_itemset_is_frequent(spark):
    baskets = [
        (list("abcdefghij"), 3),
        (list("abcdefghijk"), 2),
        (list("k"), 2),
        ([], 9),
    ]
    subsets = (
        list(items)
        for size in range(1, 11)
        for items in itertools.combinations("abcdefghij", size)
    )
    actual = frequent_itemsets(
        create_df(spark, baskets, "items array<string>, copies bigint"), min_baskets=5
    )
    assert_same_rows(actual, [(items, 5) for items in subsets])


def test_heavy_hitters_are_detected_in_long_tailed_data(spark, draw):
    values = (
        ["hot"] * 1000
        + ["borderline"] * 150
        + ["just short"] * 149
        + [f"rare {n}" for n in range(1701)]
    )
    draw.shuffle(values)
    df = create_df(spark, [(value,) for value in values + [None] * 500], "song string")
    assert_same_rows(
        heavy_hitters(df, "song", one_in=20),
        [("hot", 1000, 3000), ("borderline", 150, 3000)],
    )


def test_planted_communities_are_detected_despite_a_shared_hub_item(spark, draw):
    planted_communities = [[f"{letter}{n}" for n in range(8)] for letter in "abcde"]
    edges = [
        (holder, item)
        for holder in range(200)
        for item in ["star", *draw.sample(planted_communities[holder // 40], 6)]
    ]
    result = detect_communities(create_df(spark, edges, "holder int, item string"))
    groups = (
        result.items.filter("item != 'star'")
        .groupBy("community")
        .agg(sort_array(collect_list("item")))
    )
    assert sorted(members for _, members in groups.collect()) == planted_communities
    assert result.modularity == pytest.approx(6 / 7 - 1 / 5 + 1 / 35)


def test_community_detection_converges_to_local_modularity_optimum(
    spark, draw, monkeypatch
):
    calls, original_follow = [], communities._follow
    monkeypatch.setattr(
        communities, "_follow", lambda *args: calls.append(1) or original_follow(*args)
    )
    edges = [
        (holder, item) for holder in range(300) for item in draw.sample(range(200), 14)
    ]
    result = detect_communities(create_df(spark, edges, "holder int, item int"))
    assert len(calls) > 2 * 6

    labels = [
        dict(df.select(df.columns[0], "community").collect())
        for df in (result.holders, result.items)
    ]
    for side, other_side in [(0, 1), (1, 0)]:
        degrees = Counter(edge[side] for edge in edges)
        volumes = Counter(labels[other_side][edge[other_side]] for edge in edges)
        edge_counts = Counter(
            (edge[side], labels[other_side][edge[other_side]]) for edge in edges
        )
        for node, community in labels[side].items():
            gains = {
                candidate: edge_counts[node, candidate] * len(edges)
                - degrees[node] * volumes[candidate]
                for candidate in volumes
            }
            assert gains[community] == max(gains.values())


def test_community_detection_uses_integer_ids_and_is_unaffected_by_hub_splitting(
    spark, draw, monkeypatch
):
    def follow_spy(*args):
        captured_dfs.extend(arg for arg in args if isinstance(arg, DataFrame))
        assert any(df.is_cached for df in captured_dfs[-2:])
        return original_follow(*args)

    captured_dfs = []
    original_follow = communities._follow
    monkeypatch.setattr(communities, "_follow", follow_spy)
    edges = [
        (f"list {n}", f"song {n % 2}{song}")
        for n in range(12)
        for song in draw.sample(range(6), 3 + n % 3)
    ]
    edges_df = create_df(
        spark,
        [*edges, (None, "song 00"), ("list 0", None)],
        "holder string, item string",
    )
    result = detect_communities(edges_df)
    assert {dtype for df in captured_dfs for _, dtype in df.dtypes} == {"bigint"}
    assert not any(df.is_cached for df in captured_dfs)

    monkeypatch.setattr(communities, "_LINKS_PER_SLICE", 3)
    split_result = detect_communities(edges_df)
    for side, nodes, split_nodes in [
        ("holder", result.holders, split_result.holders),
        ("item", result.items, split_result.items),
    ]:
        assert_same_rows(nodes.select(side, "degree"), edges_df.groupBy(side).count())
        assert_same_rows(split_nodes, nodes)


def generate_corrupted_documents(rng):
    valid_documents = [
        '{"a":1,"s":{"t":[1,2]},"u":[{"v":"x\\n"},null,true,-0.5e3]}',
        '{"u":"é"}',
        "{}",
        "[1]",
        '"x"',
    ]
    mutation_tokens = ["", "NaN", "{}", "/**/", *"{}[],:\"'\\ \n\t\f01.e-+"]
    documents = set(valid_documents)
    while len(documents) < 6000:
        chars = list(rng.choice(valid_documents))
        for _ in range(rng.randrange(1, 3)):
            start = rng.randrange(len(chars) + 1)
            chars[start : start + rng.randrange(2)] = rng.choice(mutation_tokens)
        documents.add("".join(chars))
    return sorted(documents)


def parse_strict_json(document):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return True, json.loads(document, parse_constant=reject_constant)
    except ValueError:
        return False, None


def test_strict_json_accepts_valid_and_rejects_malformed_documents(spark, draw):
    df = create_df(
        spark,
        [(document,) for document in generate_corrupted_documents(draw)],
        "text string",
    )
    fields_df = with_json_fields(df, col("text").cast("binary")).select(
        "text", "well_formed", map_keys("members")
    )
    for text, well_formed, field_names in fields_df.collect():
        expected, value = parse_strict_json(text)
        assert well_formed == expected, text
        assert (field_names and sorted(field_names)) == (
            sorted(value) if isinstance(value, dict) else None
        ), text
    for text, document in with_parsed_document(
        df, col("text"), "a: bigint, s: struct<t: array<bigint>>"
    ).collect():
        assert (document is not None) == isinstance(
            parse_strict_json(text)[1], dict
        ), text
