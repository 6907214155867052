"""Test source mixing against iterative redistribution of excess budget, on the sample corpus and synthetic sizes."""

import itertools
import math
from collections import Counter, defaultdict

import pytest

from tallyworks.llm import queries
from tallyworks.llm.mixing import assign_cyclic_weights, explode_copies, with_mix_copies
from tallyworks.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_checked_edge_case_rows,
    blank_separated,
    collect_by_id,
)
from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def expected_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)),
            itertools.cycle([3, 1, 2]),
        )
    )
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = 1.5 * sizes.total() - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source, share in shares.items()
            if share > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def compute_source_sizes(source_text_pairs):
    sizes = Counter()
    for source, text in source_text_pairs:
        sizes[source] += len(blank_separated(text))
    return sizes


def test_sampled_size_per_source_is_close_to_target(
    spark, sample_tables, sample_documents
):
    sizes = compute_source_sizes(
        (document["source"], document["text"]) for document in sample_documents.values()
    )
    targets = expected_targets(sizes)
    sampled_sizes = Counter()
    actual = collect_by_id(queries.source_mix(spark, sample_tables))
    for doc_id, document in sample_documents.items():
        row, source = actual[doc_id], document["source"]
        assert (row.size, row.source_size) == (
            len(blank_separated(document["text"])),
            sizes[source],
        )
        assert row.target == pytest.approx(targets[source]) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        sampled_sizes[source] += row.taken
    assert sampled_sizes == pytest.approx(targets, rel=0.01)


def test_sampling_rates_are_exponentially_tilted_and_meet_targets(spark, draw):
    rows = [
        (n, "w " * int(draw.paretovariate(1.2) * 5), "abcd"[n % 4]) for n in range(800)
    ]
    weights = create_df(
        spark, [("a", 10.0), ("b", 6.0), ("c", 0.5), ("unused", 9.0)], WEIGHTS_SCHEMA
    )
    by_source = defaultdict(list)
    for row in with_mix_copies(
        create_df(spark, rows, DOCUMENTS_SCHEMA),
        weights,
        budget_share=0.9,
        max_copies=3,
    ).collect():
        by_source[row.source].append(row)
        assert math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
    assert {(row.target, row.copies) for row in by_source.pop("d")} == {(0, 0)}
    for source_rows in by_source.values():
        tilts = [
            math.log(row.rate) / row.size for row in source_rows if 0 < row.rate < 3
        ]
        assert tilts == pytest.approx([tilts[0]] * len(tilts))
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            source_rows[0].target, abs=1
        )


def test_tie_breaking_is_independent_of_partitioning(spark, as_on_large_data):
    docs = create_df(
        spark,
        [(n, "all the same", "hot" if n % 4 else None) for n in range(2000)],
        DOCUMENTS_SCHEMA,
    )
    weights = create_df(spark, [("hot", 1.0), (None, 1.0)], WEIGHTS_SCHEMA)
    baseline_df = with_mix_copies(docs, weights, budget_share=0.7, length_tilt=0)
    assert dict(explode_copies(baseline_df).groupBy("source").count().collect()) == {
        "hot": 700,
        None: 700,
    }
    with session_settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert collect_by_id(
            with_mix_copies(
                docs.repartition(5), weights, budget_share=0.7, length_tilt=0
            )
        ) == collect_by_id(baseline_df)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    actual = collect_checked_edge_case_rows(
        with_mix_copies(
            odd_docs, assign_cyclic_weights(odd_docs, queries.SOURCE_WEIGHTS)
        )
    )
    targets = expected_targets(
        compute_source_sizes((row[3], row[1]) for row in EDGE_CASE_ROWS)
    )
    assert {row.source: row.target for row in actual.values()} == pytest.approx(targets)
    assert [actual[n].copies for n in (1, 2, 3, 6, 7, None)] == [0, 0, 0, 2, 2, 2]
    assert (
        with_mix_copies(
            no_docs, assign_cyclic_weights(no_docs, queries.SOURCE_WEIGHTS)
        ).collect()
        == []
    )
