"""Test near-duplicate document and paragraph detection against an all-pairs comparison, using synthetic texts."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyworks.llm import expected_sql, linking, paragraph_dedup, queries
from tallyworks.llm.batches import splitmix64
from tallyworks.llm.near_duplicates import with_duplicate_groups
from tallyworks.llm.paragraph_dedup import remove_repeated_paragraphs
from tallyworks.llm.passages import find_repeated_passages
from tallyworks.llm.shingles import SimilarityConfig
from tallyworks.llm.signatures import minhash, superminhash, tune_banding
from tallyworks.operators.skew import with_group_totals
from tallyworks.session import session_settings
from tests import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    REPEATED_TEXT,
    collect_checked_edge_case_rows,
    blank_separated,
    collect_by_id,
    generate_random_words,
    ascii_lower,
    ngrams,
    create_documents_df,
)
from tests.support import assert_same_rows, get_executed_plan, create_df, run_sql


def shingles(text, size):
    words = blank_separated(ascii_lower(text))
    return set(ngrams(words, min(size, len(words)))) if words else set()


def is_near_duplicate(left, right):
    return bool(left) and 100 * len(left & right) >= 80 * len(left | right)


def find_cluster_representatives(texts, shingle_size):
    """Map each key of ``texts`` to the smallest key in its near-duplicate cluster."""
    shingle_sets = {key: shingles(text, shingle_size) for key, text in texts.items()}
    edges = [
        (a, b)
        for a, b in itertools.combinations(shingle_sets, 2)
        if is_near_duplicate(shingle_sets[a], shingle_sets[b])
    ]
    return {
        key: min(component)
        for component in brute_force.components(shingle_sets, edges)
        for key in component
    }


def find_duplicate_word_positions(documents):
    """Return the word positions covered by duplicate passages in each document, given as a list of lines."""
    seen = {}
    duplicate_positions = [set() for _ in documents]
    for doc_id, lines in enumerate(documents):
        words = blank_separated(ascii_lower("\n".join(lines)))
        offsets = sorted(
            {0, *itertools.accumulate(len(blank_separated(line)) for line in lines)}
        )
        blocks = [
            (offsets[first], tuple(words[offsets[first] : offsets[end]]))
            for first, end in itertools.combinations(range(len(offsets)), 2)
            if end - first > 1
            and offsets[end] - offsets[first]
            >= 25
            > min(offsets[end - 1] - offsets[first], offsets[end] - offsets[first + 1])
        ]
        for kind, candidates in enumerate([enumerate(ngrams(words, 51)), blocks]):
            for start, passage in candidates:
                if seen.setdefault((kind, passage), (doc_id, start + len(passage))) <= (
                    doc_id,
                    start,
                ):
                    duplicate_positions[doc_id].update(
                        range(start, start + len(passage))
                    )
    return duplicate_positions


def split_paragraphs(lines):
    """Yield (first line index, text) for each long or blank line and each group of consecutive short lines."""
    for _, group in itertools.groupby(
        range(len(lines)), lambda n: None if 0 < len(lines[n].split()) < 25 else n
    ):
        line_indices = list(group)
        yield line_indices[0], "\n".join(lines[n] for n in line_indices)


def find_overlapping_lines(text, reference_text):
    tokens = [
        (line_idx, word)
        for line_idx, line in enumerate(ascii_lower(text).split("\n"))
        for word in line.split()
    ]
    reference_shingles = shingles(reference_text, 5)
    return sorted(
        {
            line_idx
            for ngram in ngrams(tokens, 5)
            if tuple(word for _, word in ngram) in reference_shingles
            for line_idx, _ in ngram
        }
    )


def remaining_lines(lines, duplicate_positions, removed_lines=()):
    """Return the remaining words of each retained line, keyed by line index."""
    remaining, end = {}, 0
    for line_idx, words in enumerate(map(blank_separated, lines)):
        start, end = end, end + len(words)
        if line_idx not in removed_lines and not duplicate_positions.issuperset(
            range(start, end) or (start - 1, start)
        ):
            remaining[line_idx] = [
                word
                for pos, word in enumerate(words, start)
                if pos not in duplicate_positions
            ]
    return remaining


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = generate_random_words(rng, rng.randrange(3))
    return words


def test_superminhash_early_termination_matches_full_permutations():
    size = 16
    sets = [range(0), range(1), range(5, 8), range(300)]
    expected = np.full((len(sets), size), 2**64 - 1, np.uint64)
    for set_id, elements in enumerate(sets):
        for element in elements:
            slots = list(range(size))
            rng_state = np.array([element], np.uint64)
            for rank in range(size):
                rng_state = splitmix64(rng_state)
                high, low = divmod(int(rng_state[0]), 2**32)
                swap_idx = rank + high * (size - rank) // 2**32
                slots[rank], slots[swap_idx] = slots[swap_idx], slots[rank]
                expected[set_id, slots[rank]] = min(
                    expected[set_id, slots[rank]], rank * 2**32 + low
                )
    set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    assert (
        superminhash(
            set_ids, np.fromiter(itertools.chain(*sets), np.uint64), len(sets), size
        )
        == expected
    ).all()


def test_both_signatures_estimate_jaccard_and_superminhash_has_lower_variance():
    pairs = splitmix64(np.arange(1000 * 40, dtype=np.uint64)).reshape(1000, 40)
    elements = np.hstack([pairs[:, :30], pairs[:, 10:]]).ravel()
    set_ids = np.repeat(np.arange(2000), 30)
    minhash_scores, superminhash_scores = (
        (signatures[0::2] == signatures[1::2]).mean(axis=1)
        for signatures in (
            signature_fn(set_ids, elements, 2000, 128)
            for signature_fn in (minhash, superminhash)
        )
    )
    assert (minhash_scores.mean(), superminhash_scores.mean()) == pytest.approx(
        (0.5, 0.5), abs=0.01
    )
    assert (
        minhash_scores.var() == pytest.approx(0.25 / 128, rel=0.2)
        and superminhash_scores.var() < 0.7 * minhash_scores.var()
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95, 1.0])
def test_tuned_banding_bounds_false_negative_rate(threshold):
    banding = tune_banding(threshold, 1e-5, 256)
    assert (
        banding.bands * banding.rows <= 256
        and (1 - threshold**banding.rows) ** banding.bands <= 1e-5
    )


@pytest.mark.parametrize("size", [1, 2, 5])
def test_pair_verification_matches_exact_jaccard(draw, size):
    texts = [" ".join(draw.choices("aAbé", k=draw.randrange(12))) for _ in range(60)]
    pairs = list(itertools.product(texts, repeat=2))
    confirmed = SimilarityConfig(size).confirm(*map(pa.array, zip(*pairs)))
    assert confirmed.to_pylist() == [
        is_near_duplicate(shingles(left, size), shingles(right, size))
        for left, right in pairs
    ]


def test_query_matches_reference_sql(spark, sample_tables):
    columns, expected = run_sql(sample_tables, expected_sql.NEAR_DUPLICATE_GROUPS)
    result_df = queries.near_duplicate_groups(spark, sample_tables)
    assert result_df.columns == columns and not all(row[-1] for row in expected)
    assert_same_rows(result_df, expected)


def test_skewed_buckets_preserve_connected_components(
    spark, draw, as_on_large_data, monkeypatch
):
    monkeypatch.setattr(linking, "_FIRST_TRIES", 2)
    original = generate_random_words(draw, 100)
    boilerplate = generate_random_words(draw, 70)
    near_threshold = [
        apply_random_edits(draw, original, draw.randrange(1, 5)) for _ in range(400)
    ]
    edit_chain = list(
        itertools.accumulate(
            range(60),
            lambda words, _: apply_random_edits(draw, words, 1),
            initial=boilerplate[::-1],
        )
    )
    templated = [
        boilerplate + generate_random_words(draw, draw.randrange(4, 30))
        for _ in range(150)
    ]
    texts = [
        " ".join(words)
        for words in near_threshold + edit_chain + templated + [edit_chain[30]] * 250
    ]
    draw.shuffle(texts)
    expected = find_cluster_representatives(dict(enumerate(texts)), 5)
    actual = collect_by_id(with_duplicate_groups(create_documents_df(spark, texts)))
    assert {doc_id: row.component_id for doc_id, row in actual.items()} == expected
    assert {doc_id for doc_id, row in actual.items() if row.kept} == set(
        expected.values()
    )
    assert len(set(expected.values())) > 100


def test_bitmaps_are_unpacked_before_candidate_join(spark):
    near, far = [0] * 15 + [1], [0] * 15 + [-1]
    rows = [
        (7, 1, 1, 50, 50, [0] * 16),
        (7, 2, 2, 50, 50, near),
        (7, 3, 2, 50, 50, near),
        (7, 4, 4, 50, 50, far),
    ]
    schema = "shingle bigint, node bigint, root bigint, size bigint, rest bigint, bitmap array<bigint>"
    pairs = linking._generate_candidate_pairs(
        create_df(spark, rows, schema),
        create_df(spark, rows, schema),
        SimilarityConfig(),
    )
    (join_node,) = [
        line for line in get_executed_plan(pairs).splitlines() if "bit_count" in line
    ]
    assert "bitmap" not in join_node
    assert_same_rows(pairs, [(1, 2), (1, 3)])


def test_document_dedup_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    actual = collect_checked_edge_case_rows(with_duplicate_groups(odd_docs))
    assert all(row.n_shingles == len(shingles(row.text, 5)) for row in actual.values())
    assert {n: row.component_id for n, row in actual.items() if not row.kept} == {
        7: 6,
        None: 6,
    }
    assert {n for n, row in actual.items() if row.has_duplicates} == {6, 7, None}
    assert with_duplicate_groups(no_docs).collect() == []


def test_keeps_only_first_paragraph_per_cluster(spark, draw):
    passages = [generate_random_words(draw, length) for length in (24, 25, 60, 60, 120)]

    def generate_paragraph():
        repeated = apply_random_edits(
            draw, draw.choice(passages), draw.choice([0, 0, 1, 3])
        )
        return " ".join(
            draw.choice(
                [repeated, generate_random_words(draw, 40), ["A", "heading"], []]
            )
        )

    documents = [
        [generate_paragraph() for _ in range(draw.randrange(1, 8))] for _ in range(150)
    ]
    paragraphs = {
        (n, line_idx): text
        for n, lines in enumerate(documents)
        for line_idx, text in split_paragraphs(lines)
    }
    representatives = find_cluster_representatives(
        {key: text for key, text in paragraphs.items() if len(text.split()) >= 25}, 5
    )
    clusters = {
        representative
        for key, representative in representatives.items()
        if key != representative
    }
    actual = collect_by_id(
        remove_repeated_paragraphs(
            create_documents_df(spark, ["\n".join(lines) for lines in documents])
        )
    )
    for n, (lines, duplicate_positions) in enumerate(
        zip(documents, find_duplicate_word_positions(documents))
    ):
        members = [
            (line_idx, offset)
            for line_idx in range(len(lines))
            if representatives.get((n, line_idx)) in clusters
            for offset in find_overlapping_lines(
                paragraphs[n, line_idx], paragraphs[representatives[n, line_idx]]
            )
        ]
        repeats = [
            (line_idx + offset, *representatives[n, line_idx])
            for line_idx, offset in members
        ]
        remaining = remaining_lines(
            lines,
            duplicate_positions,
            [
                line_idx + offset
                for line_idx, offset in members
                if (n, line_idx) not in clusters
            ],
        )
        removed = [
            line_idx for line_idx in range(len(lines)) if line_idx not in remaining
        ]
        assert (actual[n].repeats, actual[n].removed_lines) == (repeats, removed)
        assert actual[n].text == "\n".join(map(" ".join, remaining.values()))
    assert len(clusters) >= 4


def test_resplits_only_documents_with_similar_paragraphs(spark, draw, monkeypatch):
    def paragraphs_spy(texts, min_words):
        split_doc_ids.append(
            {doc_id for (doc_id,) in texts.select("document.doc_id").collect()}
        )
        return original_paragraphs(texts, min_words)

    split_doc_ids = []
    original_paragraphs = paragraph_dedup._paragraphs
    monkeypatch.setattr(paragraph_dedup, "_paragraphs", paragraphs_spy)
    shared, unique = (
        "\n".join(" ".join(generate_random_words(draw, 15)) for _ in range(2))
        for _ in range(2)
    )
    too_short = " ".join(generate_random_words(draw, 24))
    rows = [
        (1, shared),
        (2, shared),
        (2, shared),
        (None, shared),
        (3, unique),
        (3, unique),
        (4, None),
        (5, ""),
    ]
    rows += [(6, too_short), (7, too_short)]
    result_df = remove_repeated_paragraphs(
        create_df(spark, rows, "doc_id bigint, text string")
    )
    assert split_doc_ids == [{doc_id for doc_id, _ in rows}, set(), {1, 2, None}]
    expected = [
        (n, "" if n in (2, None) else text, 2 if text == shared else 0)
        for n, text in rows
    ]
    assert_same_rows(result_df.select("doc_id", "text", F.size("repeats")), expected)


def test_deduplicates_all_long_lines_in_sample_corpus(
    spark, sample_tables, sample_documents
):
    def get_long_lines(texts):
        return [
            line
            for text in texts
            for line in text.split("\n")
            if len(blank_separated(line)) >= 25
        ]

    actual = collect_by_id(
        queries.documents_without_repeated_paragraphs(spark, sample_tables)
    )
    before = get_long_lines(row["text"] for row in sample_documents.values())
    after = get_long_lines(row.text for row in actual.values())
    assert actual.keys() == sample_documents.keys()
    assert 0.9 * len(set(before)) < len(after) == len(set(after)) < len(set(before))
    documents = [row["text"].split("\n") for _, row in sorted(sample_documents.items())]
    for (_, row), lines, duplicate_positions in zip(
        sorted(actual.items()), documents, find_duplicate_word_positions(documents)
    ):
        remaining = remaining_lines(lines, duplicate_positions, row.removed_lines)
        assert list(map(blank_separated, row.text.split("\n"))) == (
            list(remaining.values()) or [[]]
        )
        assert row.n_removed == len(lines) - len(remaining) <= row.n_repeated


def test_removes_duplicate_passages_within_and_across_lines(
    spark, draw, as_on_large_data
):
    def generate_text(num_words=90):
        return " ".join(generate_random_words(draw, num_words))

    words = [*generate_random_words(draw, 50), "grün"]
    passage = " ".join(words)
    reformatted = " ".join(words[:20]).upper() + "\n\n" + "\t ".join(words[20:])
    contexts = [(generate_text(60 + shift), generate_text()) for shift in range(60)]
    texts = [
        f"{prefix} {reformatted if n % 2 else passage} {suffix}"
        for n, (prefix, suffix) in enumerate(contexts)
    ]
    too_short = " ".join([generate_text(), *words[:50], generate_text()])
    actual = collect_by_id(
        remove_repeated_paragraphs(
            create_documents_df(spark, [*texts, too_short, "la " * 200])
        )
    )
    assert (actual[0].text, actual[0].repeated_lines, actual[0].removed_spans) == (
        texts[0],
        [0],
        [],
    )
    for n in range(1, len(texts)):
        assert (actual[n].text, actual[n].removed_spans) == (
            ("\n" if n % 2 else " ").join(contexts[n]),
            [(60 + n, 51)],
        )
        assert (actual[n].repeated_lines, actual[n].removed_lines) == (
            ([0, 1, 2], [1]) if n % 2 else ([0], [])
        )
    assert (actual[60].text, actual[60].repeated_lines, actual[61].text) == (
        too_short,
        [],
        "la " * 51,
    )


def test_removes_line_wrapped_duplicates_and_keeps_adjacent_lines(spark, draw):
    def wrap_words(words, width):
        return "\n".join(
            " ".join(words[start : start + width])
            for start in range(0, len(words), width)
        )

    essay = generate_random_words(draw, 100)
    block = wrap_words(generate_random_words(draw, 27), 5)
    unique = [wrap_words(generate_random_words(draw, 30), 6) for _ in range(4)]
    near_duplicate = "Its own heading\n" + wrap_words([*essay[:70], *essay[71:]], 9)
    texts = [
        wrap_words(essay, 7),
        f"{unique[0]}\n{block}\n{unique[1]}",
        f"{unique[2]}\n{block}\n{unique[3]}",
        block,
        near_duplicate,
    ]
    actual = collect_by_id(
        remove_repeated_paragraphs(create_documents_df(spark, texts))
    )
    assert [actual[n].text for n in range(5)] == [
        *texts[:2],
        f"{unique[2]}\n{unique[3]}",
        "",
        "Its own heading",
    ]
    assert (
        actual[1].repeated_lines
        == actual[2].repeated_lines
        == actual[2].removed_lines
        == list(range(5, 11))
    )


def test_passage_matching_uses_flat_schema_and_covers_document_boundaries(
    spark, draw, monkeypatch
):
    def group_totals_spy(df, key, **totals):
        if key == "digest":
            captured_dtypes.update(dtype for _, dtype in df.dtypes)
        return with_group_totals(df, key, **totals)

    captured_dtypes = set()
    monkeypatch.setattr("tallyworks.llm.passages.with_group_totals", group_totals_spy)
    prefix, passage, suffix = (
        " ".join(generate_random_words(draw, count)) for count in (70, 51, 70)
    )
    texts = [f"{prefix} {passage}", passage, f"{passage} {suffix}"]
    result_df = find_repeated_passages(
        create_documents_df(spark, texts), 51, 25
    ).select("document.doc_id", "removed_spans")
    assert dict(result_df.collect()) == {0: [], 1: [(0, 51)], 2: [(0, 51)]}
    assert captured_dtypes == {"bigint", "binary"}


@pytest.mark.parametrize("texts_per_batch", [1, 100])
def test_anchor_counts_use_narrow_schema_and_map_back_to_segments(
    spark, draw, monkeypatch, texts_per_batch
):
    def group_totals_spy(df, key, **totals):
        captured_dtypes.append([dtype for _, dtype in df.dtypes])
        return with_group_totals(df, key, **totals)

    captured_dtypes = []
    monkeypatch.setattr("tallyworks.llm.passages.with_group_totals", group_totals_spy)
    prefix, passage, suffix, unique = (
        " ".join(generate_random_words(draw, count)) for count in (70, 60, 80, 200)
    )
    rows = [
        (0, None),
        (0, ""),
        (1, unique),
        (1, unique),
        (2, "few words"),
        (2, f"{passage} {suffix}"),
        (None, passage),
    ]
    docs = create_df(
        spark, rows + [(3, f"{prefix} {passage}")] * 2, "doc_id bigint, text string"
    ).coalesce(1)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(texts_per_batch)}
    ):
        result_df = find_repeated_passages(docs, 51, 25).select(
            "document.doc_id", "removed_spans"
        )
    assert_same_rows(result_df, [(2, []), (3, [(70, 60)]), (None, [(0, 60)])])
    assert captured_dtypes[0] == ["bigint", "int", "bigint"]


def test_paragraph_dedup_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    actual = collect_checked_edge_case_rows(remove_repeated_paragraphs(odd_docs))
    assert [actual[n].text for n in (1, 2, 5, 6, 7, None)] == [
        None,
        "",
        LONG_TEXT,
        REPEATED_TEXT,
        "",
        "",
    ]
    assert (
        actual[None].repeats
        == actual[6].repeats
        == [(line_idx, 6, line_idx) for line_idx in range(4)]
    )
    assert remove_repeated_paragraphs(no_docs).collect() == []
