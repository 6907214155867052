"""Test the array-based and SQL tokenizers against reference regular expressions."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyworks.llm.batches import splitmix64, slices, split_words
from tallyworks.llm.expressions import (
    ASCII_WHITESPACE,
    NON_ALPHANUMERIC,
    alphanumeric_words,
    whitespace_separated_words,
)
from tests.llm.corpus import alphanumeric, blank_separated, create_documents_df

TEXTS = st.lists(
    st.text("aZ9 \n\t\x0b\x00\x1c.é \u0085\U0001f600", max_size=40),
    min_size=1,
    max_size=6,
)


def group_words_by_text(words):
    flat_words = words.strings().to_pylist()
    return [flat_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@settings(database=None, deadline=None)
@given(TEXTS)
def test_split_words_matches_reference_regexes(texts):
    column = pa.array(["left out", *texts])[1:]
    assert group_words_by_text(split_words(column, ASCII_WHITESPACE)) == list(
        map(blank_separated, texts)
    )
    assert group_words_by_text(
        split_words(column, ASCII_WHITESPACE).with_end_marks()
    ) == [[*blank_separated(text), ""] for text in texts]
    assert group_words_by_text(
        split_words(pc.ascii_lower(column), NON_ALPHANUMERIC)
    ) == list(map(alphanumeric, texts))


def test_word_hashes_are_consistent_and_do_not_collide():
    stems = ["a" * length for length in range(1, 30)] + [
        "12345678abcdefgh",
        "abcdefgh12345678",
    ]
    vocabulary = [
        prefix + stem + suffix
        for stem in stems
        for prefix in ("", "\x00")
        for suffix in ("", "\x00", "b")
    ]
    hashes = (
        split_words(
            pa.array([" ".join(vocabulary), "\n".join(vocabulary)]), ASCII_WHITESPACE
        )
        .hashes()
        .reshape(2, -1)
    )
    assert (hashes[0] == hashes[1]).all() and len(np.unique(hashes)) == len(vocabulary)


def test_slices_cover_all_rows_within_size_limit():
    texts = pa.array([""] * 10_000 + ["x" * 2_000_000] + ["y" * 1000] * 2000)
    row_slices = list(slices(texts))
    assert [
        i for row_slice in row_slices for i in range(len(texts))[row_slice]
    ] == list(range(len(texts)))
    assert max(row_slice.stop - row_slice.start for row_slice in row_slices) <= 4096


def test_sql_tokenizers_match_reference_for_every_ascii_character(spark):
    texts = [
        f"A{character}b{character}{character}É{character}"
        for character in map(chr, [*range(0x100), 0x2003])
    ]
    token_cols = whitespace_separated_words(col("text")), alphanumeric_words(
        col("text")
    )
    for text, whitespace_tokens, alphanumeric_tokens in (
        create_documents_df(spark, texts).select("text", *token_cols).collect()
    ):
        assert (whitespace_tokens, alphanumeric_tokens) == (
            blank_separated(text),
            alphanumeric(text),
        )


def test_word_hash_equals_sum_of_chunk_hashes_at_every_length():
    def compute_reference_hash(word):
        offsets = np.arange(0, len(word), 8)
        chunks = [
            int.from_bytes(word[offset : offset + 8].rjust(8, b"\0"), "little")
            for offset in offsets
        ]
        return splitmix64(
            splitmix64(np.array(chunks, np.uint64))
            + (len(word) - offsets).astype(np.uint64)
        ).sum()

    vocabulary = ["abcdefghijklmnopqrstuvwxyzé"[:length] for length in range(1, 28)]
    words = split_words(
        pa.array([" ".join(vocabulary), ""]), ASCII_WHITESPACE
    ).with_end_marks()
    assert words.hashes().tolist() == [
        compute_reference_hash(word.encode()) for word in [*vocabulary, "", ""]
    ]
