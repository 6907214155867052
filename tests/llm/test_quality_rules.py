"""Test quality rules against pure-Python counts and the quality labels. The noisy texts are synthetic."""

import re
from collections import Counter

import numpy as np
from pyspark.sql.functions import lit

from tallyworks.llm import queries
from tallyworks.llm.quality_rules import fit_log_ratios, with_quality_verdicts
from tests.llm.corpus import (
    collect_checked_edge_case_rows,
    blank_separated,
    collect_by_id,
    ngrams,
    create_documents_df,
)
from tests.support import get_executed_plan

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def assert_quality_metrics(row, text):
    words = blank_separated(text)
    lines = [line for line in (text or "").split("\n") if blank_separated(line)]
    ngram_counts = Counter(ngrams(words, 5))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams(words, 5))
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    expected = [
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    ]
    assert [row[name] for name in METRIC_COLUMNS] == expected and not (
        failed and row.kept
    )


def test_sample_corpus_metrics_are_exact_without_shuffle_or_udfs(
    spark, sample_tables, sample_documents
):
    result_df = queries.document_quality_rules(spark, sample_tables)
    actual = collect_by_id(result_df)
    for doc_id, document in sample_documents.items():
        assert_quality_metrics(actual[doc_id], document["text"])
    assert not re.search("Exchange|Python|Arrow|Pandas", get_executed_plan(result_df))


def test_predictions_match_labels_outside_trusted_set(
    spark, sample_tables, sample_quality
):
    docs = spark.read.parquet(f"{sample_tables}/documents.parquet")
    is_trusted = docs.doc_id.isin(
        [n for n, quality in sample_quality.items() if quality and n % 2]
    )
    actual = collect_by_id(
        with_quality_verdicts(docs, fit_log_ratios(docs, is_trusted))
    )
    for label, min_recall in [(1, 0.98), (0, 0.9)]:
        rows = [
            actual[n]
            for n, quality in sample_quality.items()
            if quality == label and not n % 2
        ]
        assert (
            np.mean([row.kept == label for row in rows if not row.base_failed])
            >= min_recall
        )


def test_overlapping_and_adjacent_repeats_are_counted_once(spark, draw):
    fragments = ["a ", "a ", "b ", "A\n", "\n", " \n", "é|\U0001f600\t"]
    texts = ["".join(draw.choices(fragments, k=draw.randrange(70))) for _ in range(400)]
    texts += ["a " * length for length in (4, 5, 6, 100_000)]
    docs = create_documents_df(spark, texts)
    for row in with_quality_verdicts(docs, fit_log_ratios(docs, lit(True))).collect():
        assert_quality_metrics(row, row.text)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    for row in collect_checked_edge_case_rows(
        with_quality_verdicts(odd_docs, fit_log_ratios(odd_docs, lit(False)))
    ).values():
        assert_quality_metrics(row, row.text)
        assert row.log_ratio == 0 and row.kept != row.base_failed
    assert (
        with_quality_verdicts(no_docs, fit_log_ratios(no_docs, lit(True))).collect()
        == []
    )
