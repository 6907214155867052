"""Test benchmark decontamination against reference SQL and a brute-force n-gram search, using synthetic items."""

import pytest

from tallyworks.llm import expected_sql, queries
from tallyworks.llm.decontamination import with_contamination
from tallyworks.operators import prefilter
from tests.llm.corpus import (
    LONG_TEXT,
    collect_checked_edge_case_rows,
    alphanumeric,
    collect_by_id,
    ngrams,
    create_documents_df,
)
from tests.support import assert_same_rows, create_df, run_sql

ITEMS_SCHEMA = "item_id bigint, text string"


def test_query_matches_reference_sql(spark, sample_tables):
    expected_columns, expected_rows = run_sql(
        sample_tables, expected_sql.BENCHMARK_CONTAMINATION
    )
    result_df = queries.benchmark_contamination(spark, sample_tables)
    assert result_df.columns == expected_columns and any(
        row[-1] for row in expected_rows
    )
    assert_same_rows(result_df, expected_rows)


@pytest.mark.parametrize(
    "filter_words", [prefilter.FILTER_WORDS, 1], ids=["sparse filter", "full filter"]
)
def test_finds_all_benchmark_ngram_matches(
    spark, draw, as_on_large_data, monkeypatch, filter_words
):
    def generate_text(num_words):
        return "".join(
            draw.choice(["a", "B", "b", "é", "É"]) + draw.choice([" ", ", ", "\n"])
            for _ in range(num_words)
        )

    monkeypatch.setattr(prefilter, "FILTER_WORDS", filter_words)
    items = [
        (n, generate_text(length)) for n, length in enumerate([3, 4, 5, 6, 9, 30, 30])
    ]
    items += [
        (7, "Rare"),
        (8, "rare pair"),
        (9, None),
        (10, "..."),
        (None, "no id"),
        (4, generate_text(8)),
        items[0],
    ]
    texts = [generate_text(draw.randrange(60)) for _ in range(200)] + [
        "a rare pair",
        "rare",
        "no id",
        "no",
        None,
    ]
    texts += [f"{generate_text(2)} {items[5][1]}" for _ in range(150)]
    rows_by_id = collect_by_id(
        with_contamination(
            create_documents_df(spark, texts),
            create_df(spark, items, ITEMS_SCHEMA),
            window_words=6,
        )
    )
    for doc_id, text in enumerate(texts):
        words, hit_positions, matched_item_ids = alphanumeric(text), set(), set()
        for item_id, item_text in items:
            ngram_size = min(len(alphanumeric(item_text)), 6)
            item_ngrams = (
                set(ngrams(alphanumeric(item_text), ngram_size))
                if ngram_size
                else set()
            )
            for start in (
                start
                for start, ngram in enumerate(ngrams(words, ngram_size))
                if ngram in item_ngrams
            ):
                hit_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
        row = rows_by_id[doc_id]
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(hit_positions),
            sorted(matched_item_ids - {None}),
        )
        assert [
            position
            for first, last in row.hit_spans
            for position in range(first, last + 1)
        ] == sorted(hit_positions)
        assert row.contaminated == (
            0 < len(hit_positions) and 20 * len(hit_positions) >= len(words)
        )


def test_flags_contamination_at_five_percent_overlap(spark):
    item_text = " ".join(f"q{n}" for n in range(13))
    docs_df = create_documents_df(
        spark,
        [
            f"{'x ' * 247}{item_text}",
            f"{'x ' * 248}{item_text}",
            item_text.rpartition(" ")[0],
        ],
    )
    rows_by_id = collect_by_id(
        with_contamination(docs_df, create_df(spark, [(1, item_text)], ITEMS_SCHEMA))
    )
    assert [
        (rows_by_id[doc_id].n_hit, rows_by_id[doc_id].contaminated)
        for doc_id in range(3)
    ] == [(13, True), (13, False), (0, False)]


def test_handles_edge_case_rows(spark, odd_docs, no_docs):
    benchmark_df = create_df(spark, [(1, LONG_TEXT.rpartition("\n")[2])], ITEMS_SCHEMA)
    rows_by_id = collect_checked_edge_case_rows(
        with_contamination(odd_docs, benchmark_df)
    )
    assert all(
        row.n_words == len(alphanumeric(row.text)) and not row.contaminated
        for row in rows_by_id.values()
    )
    assert rows_by_id[5].hit_spans == [(89_940, 89_999)]
    assert with_contamination(no_docs, benchmark_df).collect() == []
    assert not any(
        row.n_hit
        for row in collect_checked_edge_case_rows(
            with_contamination(odd_docs, benchmark_df.limit(0))
        ).values()
    )
