"""Test language identification. The two toy languages defined here are synthetic."""

import itertools

import numpy as np
import pytest

from tallyworks.llm import queries
from tallyworks.llm.crf import forward_backward
from tallyworks.llm.language_id import (
    MAX_LANGUAGES,
    fit_language_tagger,
    with_languages,
)
from tests.llm.corpus import (
    collect_checked_edge_case_rows,
    collect_by_id,
    assign_fold,
    generate_random_words,
    create_documents_df,
)
from tests.support import create_df

LETTERS_BY_LANGUAGE = {"north": "aeklmnt", "south": "aéoprsü"}


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    lengths = np.array([2, 0, 5, 1, 5])
    emissions = rng.normal(size=(lengths.sum(), 3)) * 3
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(emissions)
    transition_counts = np.zeros_like(transitions)
    for start, length in zip(np.cumsum(lengths) - lengths, lengths):
        positions = np.arange(start, start + length)
        paths = [
            np.array(path, int) for path in itertools.product(range(3), repeat=length)
        ]
        path_weights = np.exp(
            [
                emissions[positions, path].sum()
                + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        for path, probability in zip(paths, path_weights / path_weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(emissions, transitions, lengths)
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        transition_counts
    )


def test_predicts_language_of_held_out_documents(
    spark, sample_tables, sample_documents
):
    rows_by_id = collect_by_id(queries.document_languages(spark, sample_tables))
    assert {doc_id: row.held_out for doc_id, row in rows_by_id.items()} == {
        doc_id: assign_fold(doc_id, 3) == 1 for doc_id in sample_documents
    }
    is_correct = [
        row.lang_pred == sample_documents[doc_id]["lang"]
        for doc_id, row in rows_by_id.items()
        if row.held_out
    ]
    assert np.mean(is_correct) >= 0.98
    assert all(0 <= row.score <= 1 for row in rows_by_id.values())


def test_detects_language_boundary_and_tags_ambiguous_words_from_context(spark, draw):
    def generate_text(lang, num_words):
        return " ".join(
            generate_random_words(draw, num_words, LETTERS_BY_LANGUAGE[lang])
        )

    train_rows = [
        (f"{generate_text(lang, 30)} aaa {generate_text(lang, 30)}", lang)
        for lang in LETTERS_BY_LANGUAGE
        for _ in range(40)
    ]
    tagger = fit_language_tagger(
        create_df(spark, train_rows, "text string, lang string")
    )
    south_text = f"{generate_text('south', 10)} aaa {generate_text('south', 9)} sürpo"
    north_text = f"klmnt {generate_text('north', 200)} aaa nelt"
    mostly_south_text = f"{generate_text('north', 5000)} {generate_text('south', 6000)}"
    rows_by_id = collect_by_id(
        with_languages(
            create_documents_df(
                spark, [f"{south_text}, {north_text}.", mostly_south_text]
            ),
            tagger,
        )
    )
    assert rows_by_id[0].spans == [
        ("south", 0, len(south_text)),
        ("north", len(south_text) + 2, len(south_text) + 2 + len(north_text)),
    ]
    assert (rows_by_id[0].lang_pred, rows_by_id[0].score) == (
        "north",
        pytest.approx(203 / 224, abs=0.01),
    )
    assert (rows_by_id[1].lang_pred, rows_by_id[1].n_words) == ("south", 11_000)


def test_learns_language_when_all_training_texts_are_duplicates(spark, draw):
    text_by_lang = {
        lang: " ".join(generate_random_words(draw, 20, alphabet))
        for lang, alphabet in LETTERS_BY_LANGUAGE.items()
    }
    train_df = create_df(
        spark,
        [(text, lang) for lang, text in text_by_lang.items()] * 3000,
        "text string, lang string",
    )
    tagged_df = with_languages(
        train_df.distinct(), fit_language_tagger(train_df, passages_per_language=5)
    )
    assert all(
        row.lang_pred == row.lang and row.score > 0.9 for row in tagged_df.collect()
    )


def test_handles_edge_case_rows(odd_docs):
    rows_by_id = collect_checked_edge_case_rows(
        with_languages(odd_docs, fit_language_tagger(odd_docs))
    )
    assert all(
        (
            rows_by_id[doc_id].lang_pred,
            rows_by_id[doc_id].score,
            rows_by_id[doc_id].spans,
        )
        == ("und", 0.0, [])
        for doc_id in (1, 2, 3, 4)
    )
    assert [rows_by_id[doc_id].lang_pred for doc_id in (5, 6, 7, None, 8)] == [
        "en",
        "en",
        "en",
        "en",
        "de",
    ]


def test_empty_training_set_yields_undetermined_language(odd_docs, no_docs):
    tagger = fit_language_tagger(no_docs)
    assert with_languages(no_docs, tagger).collect() == []
    assert {
        (row.lang_pred, row.score) for row in with_languages(odd_docs, tagger).collect()
    } == {("und", 0.0)}


def test_rejects_too_many_distinct_languages(spark):
    with pytest.raises(ValueError, match="more than"):
        fit_language_tagger(
            spark.range(MAX_LANGUAGES + 1).selectExpr(
                "'a' AS text", "string(id) AS lang"
            )
        )
