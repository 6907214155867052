"""Test line chunk deduplication on synthetic texts and the sample corpus."""

import re
from collections import Counter
from functools import partial

import pytest
from pyspark.sql.functions import col, lit, transform

from tallyworks.llm import line_dedup, queries
from tallyworks.llm.line_dedup import remove_repeated_chunks
from tests.llm.corpus import (
    LONG_TEXT,
    REPEATED_TEXT,
    collect_checked_edge_case_rows,
    collect_by_id,
    generate_random_words,
    create_documents_df,
)
from tests.support import get_executed_plan


def test_matches_in_memory_deduplication(spark, sample_tables, sample_documents):
    docs = spark.read.parquet(f"{sample_tables}/documents.parquet")
    chunks_by_id = dict(
        docs.select("doc_id", line_dedup.line_chunks(col("text"))).collect()
    )
    result_df = queries.documents_without_repeated_lines(spark, sample_tables)
    actual, seen = collect_by_id(result_df), {}
    for doc_id, document in sorted(sample_documents.items()):
        lines, removed = document["text"].split("\n"), []
        spans = [
            range(first, first + size) for first, size, _ in chunks_by_id[doc_id] or []
        ]
        assert len(lines) == 1 or [
            line_idx for span in spans for line_idx in span
        ] == list(range(len(lines)))
        line_pairs = [
            range(line_idx, line_idx + 2) for line_idx in range(len(lines) - 1)
        ]
        for span in sorted(spans + line_pairs, key=min):
            content = tuple(lines[span.start : span.stop])
            assert len(content) >= 2
            if seen.setdefault(content, (doc_id, span.stop)) <= (doc_id, span.start):
                removed = sorted({*removed, *span})
        text = "\n".join(
            line for line_idx, line in enumerate(lines) if line_idx not in removed
        )
        assert actual[doc_id] == (doc_id, text, len(lines), len(removed), removed)
    assert sum(row.n_removed > 0 for row in actual.values()) > 50
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))


@pytest.mark.parametrize("min_lines", [2, 4])
def test_removes_only_duplicate_block_lines_at_any_offset(
    spark, draw, as_on_large_data, min_lines
):
    block = [f"shared {n}" for n in range(80)]
    texts = [
        "\n".join([*generate_random_words(draw, shift % 9), *block, f"own {shift}"])
        for shift in range(300)
    ]
    actual = collect_by_id(
        remove_repeated_chunks(create_documents_df(spark, texts), min_lines=min_lines)
    )
    assert actual[0].text == texts[0]
    # These chunk boundaries depend only on the block's content, so every line between them must be removed.
    chunks = (
        create_documents_df(spark, ["\n".join(block)])
        .select(line_dedup.line_chunks(col("text"), min_lines))
        .first()[0]
    )
    boundaries = [chunk.first_line for chunk in chunks[1:]]
    interior_lines = set(block[boundaries[0] : boundaries[-1]])
    assert len(interior_lines) > len(block) / 2
    for doc_id in range(1, len(texts)):
        removed = Counter(texts[doc_id].split("\n")) - Counter(
            actual[doc_id].text.split("\n")
        )
        assert interior_lines <= set(removed) <= set(block)


def test_fully_removes_short_duplicate_blocks_regardless_of_context(
    spark, draw, as_on_large_data
):
    blocks = [[f"block {size} line {n}" for n in range(size)] for size in (2, 3, 4, 9)]
    contexts = [
        (generate_random_words(draw, n % 5), [f"own {n}", f"end {n}"])
        for n in range(80)
    ]
    texts = [
        "\n".join(prefix + blocks[n % 4] + suffix)
        for n, (prefix, suffix) in enumerate(contexts)
    ]
    actual = collect_by_id(
        remove_repeated_chunks(create_documents_df(spark, [*texts, "\n".join("xxxxx")]))
    )
    deduped_texts = ["\n".join(prefix + suffix) for prefix, suffix in contexts[4:]]
    assert [actual[n].text for n in range(81)] == [*texts[:4], *deduped_texts, "x\nx"]


def test_fingerprint_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    def force_collisions(chunk_fn, *args):
        return transform(
            chunk_fn(*args), lambda chunk: chunk.withField("fingerprint", lit(0))
        )

    for name in ("line_chunks", "line_runs"):
        monkeypatch.setattr(
            line_dedup, name, partial(force_collisions, getattr(line_dedup, name))
        )
    texts = ["a\nb", "a\nB", "a\nb", "a\nb ", "\n ", "\n ", "one line", "one line"]
    actual = collect_by_id(remove_repeated_chunks(create_documents_df(spark, texts)))
    assert [actual[n].text for n in range(len(texts))] == [*texts[:2], "", *texts[3:]]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    actual = collect_checked_edge_case_rows(remove_repeated_chunks(odd_docs))
    assert [(actual[n].text, actual[n].n_lines) for n in (1, 2, 5)] == [
        (None, 0),
        ("", 1),
        (LONG_TEXT, 1500),
    ]
    assert (actual[6].text, actual[6].removed_lines) == (REPEATED_TEXT, [])
    assert all(
        (actual[n].text, actual[n].removed_lines) == ("", [0, 1, 2, 3])
        for n in (7, None)
    )
    assert remove_repeated_chunks(no_docs).collect() == []
