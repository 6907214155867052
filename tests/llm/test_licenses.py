"""Test licence detection against a brute-force search at every word position, using synthetic notices."""

import pytest

from tallyworks.llm import queries
from tallyworks.llm.licenses import NOTICES, build_license_index, with_license_notices
from tests.llm.corpus import (
    collect_checked_edge_case_rows,
    alphanumeric,
    collect_by_id,
    ngrams,
    create_documents_df,
)

LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def test_index_finds_all_license_phrase_occurrences(
    spark, sample_documents, draw, tmp_path
):
    fragments = [
        *LICENSE_PHRASES,
        "CC",
        "by-NC",
        "Under the",
        "MIT",
        "license,",
        "version 20",
        "é",
        "cc by",
        "\n",
    ]
    texts = [document["text"] for document in sample_documents.values()] + [
        None,
        "",
        "cc by",
        "nc",
    ]
    texts += [
        draw.choice([" ", "_", ""]).join(draw.choices(fragments, k=draw.randrange(8)))
        for _ in range(500)
    ]
    create_documents_df(spark, texts).orderBy("doc_id").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = collect_by_id(queries.document_licenses(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        words, row = alphanumeric(text), actual[doc_id]
        matches = [
            (start, label)
            for phrase, label in LICENSE_PHRASES.items()
            for start, ngram in enumerate(ngrams(words, phrase.count(" ") + 1))
            if " ".join(ngram) == phrase
        ]
        starts = [start for start, _ in matches]
        labels = {label for _, label in matches}
        first = min(starts, default=None)
        last = max(starts, default=None)
        assert row[1:6] == (
            len(words),
            len(matches),
            first,
            last,
            ",".join(sorted(labels)),
        )
        assert labels <= set(row.labels.split(",")) and (
            0 < row.score <= 1 if row.labels else row.score == 0
        )
    assert {"gpl-3", "all-rights-reserved"} <= {row.labels for row in actual.values()}


def test_each_template_matches_itself_with_full_score(spark):
    docs = create_documents_df(spark, [template for _, template in NOTICES])
    for row in with_license_notices(docs, build_license_index(docs)).collect():
        assert (row.doc_id, 1.0) in [
            (notice.template, notice.score) for notice in row.notices
        ]
        assert {notice.label for notice in row.notices} == {NOTICES[row.doc_id][0]}


def test_key_phrases_are_required_near_expected_offsets(spark):
    texts = [
        "x given under the Pond Licence, edition 7",
        "Pond licence in its new edition 7",
        "Pond licence in its very new edition 7",
        "given under the Pond Licence, edition 8",
        "edition 7 of the Pond licence",
    ]
    docs = create_documents_df(spark, texts)
    index = build_license_index(
        docs, [("pond-7", "given under the [Pond Licence], [edition 7]")]
    )
    actual = collect_by_id(with_license_notices(docs, index))
    assert actual[0].notices == [(0, "pond-7", 4, 7, 1.0)]
    assert actual[1].notices[0][2:4] == (0, 6) and 0 < actual[1].notices[0].score < 1
    assert [actual[n].notices for n in (2, 3, 4)] == [[], [], []]
    with pytest.raises(ValueError, match="key phrases"):
        build_license_index(docs, [("none", "nothing is mandatory")])


def test_indexes_least_frequent_corpus_words(spark):
    docs = create_documents_df(spark, ["free for all", "free for", "for ever"])
    index = build_license_index(docs, [("free", "[free for all]")], words_per_phrase=1)
    assert index.vocabulary.take(index.postings[:, 0]).to_pylist() == ["all"]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    actual = collect_checked_edge_case_rows(
        with_license_notices(odd_docs, build_license_index(odd_docs))
    )
    assert all(
        (row.n_words, row.notices) == (len(alphanumeric(row.text)), [])
        for row in actual.values()
    )
    assert with_license_notices(no_docs, build_license_index(no_docs)).collect() == []
