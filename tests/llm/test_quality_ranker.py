"""Test quality scores learned from pairwise preferences. The short texts are synthetic."""

import shutil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyworks.llm import quality_ranker as ranker
from tallyworks.llm import queries
from tests.llm.corpus import (
    collect_checked_edge_case_rows,
    collect_by_id,
    assign_fold,
    generate_random_words,
    create_documents_df,
)
from tests.support import create_df

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_predicts_held_out_labels_without_leakage(
    spark, sample_tables, sample_documents, sample_quality, tmp_path
):
    actual = collect_by_id(queries.document_quality_scores(spark, sample_tables))
    assert {doc_id: row.held_out for doc_id, row in actual.items()} == {
        n: assign_fold(n, 4) == 2 for n in sample_documents
    }
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in actual.values()
    )
    for label in (0, 1):
        held_out = [
            actual[n]
            for n, quality in sample_quality.items()
            if quality == label and actual[n].held_out
        ]
        assert np.mean([row.predicted == label for row in held_out]) >= 0.9

    flipped_labels = [
        {"doc_id": n, "quality": quality ^ actual[n].held_out}
        for n, quality in sample_quality.items()
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    shutil.copyfile(
        f"{sample_tables}/documents.parquet", tmp_path / "documents.parquet"
    )
    assert (
        collect_by_id(queries.document_quality_scores(spark, str(tmp_path))) == actual
    )


def test_learned_ranking_generalizes_to_unseen_texts(spark, draw):
    texts = [
        " ".join(
            generate_random_words(draw, 40 - 4 * (n % 3)) + ["splendid"] * 4 * (n % 3)
        )
        for n in range(330)
    ]
    pairs = [
        (a, b)
        for a, b in (draw.sample(range(300), 2) for _ in range(4000))
        if a % 3 > b % 3
    ]
    docs = create_documents_df(spark, texts)
    weights = ranker.fit_ranker(
        docs,
        create_df(spark, [*pairs, (1, 999), (None, 2)], "winner bigint, loser bigint"),
    )
    unseen = sorted(
        ranker.with_utility(docs.filter("doc_id >= 300"), weights).collect(),
        key=lambda row: row.utility,
    )
    assert [row.doc_id % 3 for row in unseen] == [0] * 10 + [1] * 10 + [2] * 10


def test_preference_pairs_are_capped_and_have_opposite_labels(spark):
    labels = create_df(
        spark,
        [(n, int(n >= 20)) for n in range(300)] + [(None, 0), (400, None), (401, 7)],
        LABELS_SCHEMA,
    )
    pairs = ranker.preferences_from_labels(labels, max_pairs=100).collect()
    assert len(pairs) == 100 and all(
        20 <= winner < 300 and loser < 20 for winner, loser in pairs
    )
    assert ranker.preferences_from_labels(labels.filter("quality = 1")).count() == 0


def test_threshold_uses_global_quantile_without_splitting_ties(spark):
    scored_df = create_df(
        spark, [(n, float(n // 2)) for n in range(100)], "doc_id bigint, utility double"
    )
    for quantile, num_rejected in [(0.0, 0), (0.3, 30), (0.31, 30), (1.0, 100)]:
        threshold = ranker.compute_quantile_threshold(scored_df, quantile)
        assert threshold.quantile == pytest.approx(num_rejected / 100)
        assert (
            scored_df.filter(ranker.win_probability(threshold, 0.7) < 0.7).count()
            == num_rejected
        )
    assert (
        ranker.find_best_quantile(
            scored_df,
            create_df(spark, [(3, 0), (39, 0), (40, 1), (90, 1)], LABELS_SCHEMA),
        )
        == 0.4
    )


def test_handles_edge_cases(spark, odd_docs):
    labels = create_df(
        spark,
        [(6, 1), (6, 1), (8, 1), (1, 0), (4, 0), (9, 0), (77, 0), (5, None)],
        LABELS_SCHEMA,
    )
    weights = ranker.fit_ranker(odd_docs, ranker.preferences_from_labels(labels))
    actual = collect_checked_edge_case_rows(ranker.with_utility(odd_docs, weights))
    assert (
        actual[1].utility == actual[2].utility < actual[6].utility == actual[7].utility
    )


def test_keeps_all_documents_when_labels_are_empty(spark, odd_docs, no_docs):
    labels = create_df(spark, [], LABELS_SCHEMA)
    weights = ranker.fit_ranker(no_docs, ranker.preferences_from_labels(labels))
    for docs in (no_docs, odd_docs):
        scored_df = ranker.with_utility(docs, weights)
        threshold = ranker.compute_quantile_threshold(
            scored_df, ranker.find_best_quantile(scored_df, labels)
        )
        assert (
            scored_df.filter(ranker.win_probability(threshold) >= 0.5).count()
            == docs.count()
        )
