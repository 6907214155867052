"""Test language model scores against exact token counts and on held-out texts. The short texts are synthetic."""

import math
from collections import Counter

import numpy as np
import pytest

from tallyworks.llm import maxent, queries
from tallyworks.llm.language_model import fit_language_model, with_log_probabilities
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_checked_edge_case_rows,
    blank_separated,
    collect_by_id,
    assign_fold,
    generate_random_words,
    ascii_lower,
    create_documents_df,
)


def tokenize(text):
    return [*blank_separated(ascii_lower(text)), None]


def compute_unigram_score(text, token_counts):
    """Return the token count, in-vocabulary token count and smoothed unigram score."""
    tokens = tokenize(text)
    smoothed_total = token_counts.total() + 0.5 * (len(token_counts) + 1)
    score = sum(
        math.log10((token_counts[token] + 0.5) / smoothed_total) for token in tokens
    )
    return (
        len(tokens),
        sum(token in token_counts for token in tokens),
        pytest.approx(score, rel=1e-9),
    )


def test_counts_are_exact_and_model_beats_unigram_baseline_on_held_out_texts(
    spark, sample_tables, sample_documents
):
    train_texts = (
        document["text"]
        for doc_id, document in sample_documents.items()
        if assign_fold(doc_id, 5) != 1
    )
    token_counts = Counter(token for text in train_texts for token in tokenize(text))
    rows_by_id = collect_by_id(queries.document_log_probabilities(spark, sample_tables))
    assert rows_by_id.keys() == sample_documents.keys()
    for doc_id, row in rows_by_id.items():
        assert (row.held_out, row.train_tokens) == (
            assign_fold(doc_id, 5) == 1,
            token_counts.total(),
        )
        assert (row.n_tokens, row.n_known, row.base_score) == compute_unigram_score(
            sample_documents[doc_id]["text"], token_counts
        )
    held_out_rows = [row for row in rows_by_id.values() if row.held_out]
    assert sum(row.score - row.base_score for row in held_out_rows) > 0.15 * sum(
        row.n_tokens for row in held_out_rows
    )


def test_next_symbol_probabilities_sum_to_one_after_training():
    symbols = np.random.default_rng(2).integers(0, 40, 20_000) * 25
    weights = maxent.init_unigram_weights(
        np.bincount(symbols, minlength=maxent.NUM_SYMBOLS) + 0.5
    )
    maxent.train_epoch(weights, symbols, np.array([len(symbols)]))
    trigrams = np.array(
        [(25, 50, symbol) for symbol in range(maxent.NUM_SYMBOLS)]
    ).ravel()
    log_probs = maxent.log10_probabilities(
        weights, trigrams, np.full(maxent.NUM_SYMBOLS, 3)
    )
    assert (10 ** log_probs[2::3]).sum() == pytest.approx(1, abs=1e-5)


def test_sharded_model_learns_word_order_and_skip_grams_and_joins_rare_token_counts(
    spark, draw, as_on_large_data
):
    def generate_text(close_offset=0):
        samples = zip(draw.choices(range(5), k=40), draw.choices(rare_words, k=40))
        return " ".join(
            f"open{n} {word} close{(n + close_offset) % 5}" for n, word in samples
        )

    rare_words = generate_random_words(draw, 3000)
    train_texts = [generate_text() for _ in range(900)]
    model = fit_language_model(
        create_documents_df(spark, train_texts),
        tokens_per_shard=15_000,
        frequent_tokens=20,
    )
    assert 10 <= len(model.frequent.tokens) <= 20
    eval_texts = [generate_text(), generate_text(close_offset=1), "never seen"]
    rows_by_id = collect_by_id(
        with_log_probabilities(create_documents_df(spark, eval_texts), model)
    )
    token_counts = Counter(token for text in train_texts for token in tokenize(text))
    for doc_id, row in rows_by_id.items():
        assert (row.n_tokens, row.n_known, row.unigram_score) == compute_unigram_score(
            eval_texts[doc_id], token_counts
        )
    assert (
        rows_by_id[0].score > rows_by_id[0].unigram_score + 40
        and rows_by_id[0].score > rows_by_id[1].score + 20
    )


def test_handles_edge_case_rows(odd_docs):
    rows_by_id = collect_checked_edge_case_rows(
        with_log_probabilities(odd_docs, fit_language_model(odd_docs, rounds=1))
    )
    token_counts = Counter(
        token for row in EDGE_CASE_ROWS for token in tokenize(row[1])
    )
    for row in rows_by_id.values():
        assert (row.n_tokens, row.n_known, row.unigram_score) == compute_unigram_score(
            row.text, token_counts
        )
        assert -math.inf < row.score < 0
    assert rows_by_id[1].score == rows_by_id[2].score == rows_by_id[3].score


def test_empty_training_set_yields_uniform_distribution(spark, no_docs):
    model = fit_language_model(no_docs, rounds=1)
    assert with_log_probabilities(no_docs, model).collect() == []
    (row,) = with_log_probabilities(
        create_documents_df(spark, ["two words"]), model
    ).collect()
    assert (row.n_known, row.unigram_score, row.perplexity) == pytest.approx(
        (0, 0, maxent.NUM_SYMBOLS)
    )
