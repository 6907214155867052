"""Licence notice detection using a positional inverted index.

The index maps the highest-IDF words of each key phrase to that phrase and their position in it. Each occurrence of an
indexed word votes for a phrase start position, and only candidates that get every vote are verified word by word.
Every occurrence of a phrase contains its rarest words, so the index has no false negatives.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.batches import (
    Words,
    as_lists,
    as_struct,
    count_codes_by_row,
    expand_counts,
    slices,
    split_words,
    text_udf,
)
from tallyworks.llm.documents import body, with_struct_fields
from tallyworks.llm.expressions import NON_ALPHANUMERIC

# (label, notice text) pairs. Key phrases in brackets are required; other words only raise the score.
SHORT_NOTICES = (
    ("mit", "[under the MIT license]"),
    ("apache-2", "[Apache License, Version 2]"),
    ("cc-by-nc", "[CC BY-NC]"),
)
NOTICES = (
    *SHORT_NOTICES,
    (
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of [this software]",
    ),
    ("mit", "[SPDX-License-Identifier: MIT]"),
    ("apache-2", "[SPDX-License-Identifier: Apache-2.0]"),
    ("gpl-2", "licensed under the [GNU General Public License], [version 2]"),
    (
        "gpl-2",
        "[GNU General Public License] as published by the Free Software Foundation; either [version 2]",
    ),
    ("gpl-3", "licensed under the [GNU General Public License], [version 3]"),
    (
        "gpl-3",
        "[GNU General Public License] as published by the Free Software Foundation, either [version 3]",
    ),
    ("lgpl", "under the terms of the [GNU Lesser General Public License]"),
    ("agpl", "under the terms of the [GNU Affero General Public License]"),
    ("mpl-2", "subject to the terms of the [Mozilla Public License], v. [2.0]"),
    (
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted]",
    ),
    (
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with or without fee]",
    ),
    (
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    ("cc-by", "licensed under [CC BY 4.0]"),
    ("cc-by", "[Creative Commons Attribution 4.0] International"),
    ("cc-by-sa", "licensed under [CC BY-SA]"),
    ("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    ("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    ("cc0", "[CC0 1.0] Universal"),
    ("all-rights-reserved", "[All rights reserved]"),
)

_SCAN_RESULT_SCHEMA = """struct<n_words: bigint, notices: array<struct<
    template: bigint, label: string, first_word: bigint, last_word: bigint, score: double>>>"""


@dataclass(frozen=True)
class NoticeTemplate:
    """A notice encoded as word IDs, with the IDs of its key ``phrases`` and their start ``offsets``."""

    label: str
    words: np.ndarray
    phrases: list[int]
    offsets: list[int]


@dataclass(frozen=True)
class LicenseIndex:
    """Inverted index of key phrases. ``postings`` holds (word ID, phrase ID, offset) rows, sorted by word ID."""

    vocabulary: pa.Array
    idf: np.ndarray
    templates: list[NoticeTemplate]
    phrases: list[np.ndarray]
    postings: np.ndarray


def build_license_index(
    docs: DataFrame,
    notices: Sequence[tuple[str, str]] = NOTICES,
    *,
    words_per_phrase: int = 2,
) -> LicenseIndex:
    """Index each key phrase by its ``words_per_phrase`` words with the lowest document frequency in ``docs``.

    The index size depends only on the notices. Ties go to the earlier word.
    """
    vocabulary = (
        _tokenize(pa.array([notice_text for _, notice_text in notices], pa.string()))
        .strings()
        .unique()
    )
    idf = _compute_idf(docs, vocabulary)
    templates, phrases, postings = [], [], []
    for label, notice_text in notices:
        segments = _tokenize(pa.array(re.split(r"[\[\]]", notice_text)))
        word_ids = _lookup_word_ids(segments, vocabulary)
        phrase_spans = list(
            zip(segments.bounds[1::2].tolist(), segments.bounds[2::2].tolist())
        )
        if not phrase_spans or any(start == end for start, end in phrase_spans):
            raise ValueError(
                f"A notice needs key phrases in brackets, each with a word: {notice_text}"
            )
        phrase_ids = list(range(len(phrases), len(phrases) + len(phrase_spans)))
        templates.append(
            NoticeTemplate(
                label, word_ids, phrase_ids, [start for start, _ in phrase_spans]
            )
        )
        phrases += [word_ids[start:end] for start, end in phrase_spans]
    for phrase_id, phrase in enumerate(phrases):
        rarest_offsets = np.argsort(-idf[phrase], kind="stable")[:words_per_phrase]
        postings += [(phrase[offset], phrase_id, offset) for offset in rarest_offsets]
    return LicenseIndex(
        vocabulary,
        idf,
        templates,
        phrases,
        np.array(sorted(postings), np.int64).reshape(-1, 3),
    )


def with_license_notices(
    docs: DataFrame, index: LicenseIndex, *, slack: int = 3
) -> DataFrame:
    """Add ``n_words`` and ``notices``, which lists every match of all of a template's key phrases in text order.

    Matching ignores ASCII case and punctuation. Each phrase after the first may be up to ``slack`` words from its
    expected position. A notice has its ``template`` ID and ``label``, the zero-based ``first_word`` and ``last_word``
    of its key phrases, and a ``score``: the IDF-weighted fraction of template words found at their expected positions.
    Null and empty texts have no words and no notices.
    """
    return with_struct_fields(
        docs,
        text_udf(lambda texts: _scan_notices(index, texts, slack), _SCAN_RESULT_SCHEMA)(
            body()
        ),
    )


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), NON_ALPHANUMERIC)


def _lookup_word_ids(words: Words, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's vocabulary index, or -1 if it is out of vocabulary."""
    return pc.index_in(words.strings(), vocabulary).fill_null(-1).to_numpy()


def _compute_idf(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra last entry holds the total document count.
        doc_freqs = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            doc_freqs[-1] += batch.num_rows
            for row_slice in slices(batch["text"]):
                words = _tokenize(batch["text"][row_slice])
                word_ids = _lookup_word_ids(words, vocabulary)
                _, doc_word_ids, _ = count_codes_by_row(
                    words.owners()[word_ids >= 0], word_ids[word_ids >= 0]
                )
                doc_freqs += np.bincount(
                    doc_word_ids.astype(np.intp), minlength=len(doc_freqs)
                )
        yield pa.record_batch({"word": np.arange(len(doc_freqs)), "users": doc_freqs})

    partial_counts = docs.select(body().alias("text")).mapInArrow(
        count_doc_freqs, "word bigint, users bigint"
    )
    doc_freqs = np.zeros(len(vocabulary) + 1)
    for word_id, count in partial_counts.groupBy("word").agg(F.sum("users")).collect():
        doc_freqs[word_id] = count
    return 1 + np.log((doc_freqs[-1] + 1) / (doc_freqs[:-1] + 1))


def _scan_notices(index: LicenseIndex, texts: pa.Array, slack: int) -> pa.Array:
    words = _tokenize(texts)
    # Concatenate the texts with enough padding that no match can span two of them.
    padding = max(
        (
            len(template.words) + slack * len(template.phrases)
            for template in index.templates
        ),
        default=0,
    )
    text_offsets = words.bounds[:-1] + padding * np.arange(1, len(texts) + 1)
    tokens = np.full(len(words.starts) + padding * (len(texts) + 1), -1)
    tokens[np.arange(len(words.starts)) + padding * (words.owners() + 1)] = (
        _lookup_word_ids(words, index.vocabulary)
    )

    phrase_starts = _find_phrase_starts(index, tokens)
    matches = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0),)]
    for template_id, template in enumerate(index.templates):
        if all(phrase_id in phrase_starts for phrase_id in template.phrases):
            first_positions, last_positions, scores = _match_template(
                index, template, tokens, phrase_starts, slack
            )
            matches.append(
                (
                    np.full(len(first_positions), template_id),
                    first_positions,
                    last_positions,
                    scores,
                )
            )
    columns = list(map(np.concatenate, zip(*matches)))
    sort_order = np.argsort(columns[1], kind="stable")
    template_ids, first_positions, last_positions, scores = (
        column[sort_order] for column in columns
    )
    row_indices = np.searchsorted(text_offsets, first_positions, side="right") - 1
    notices = as_struct(
        template=template_ids,
        label=pa.array(
            [template.label for template in index.templates], pa.string()
        ).take(template_ids),
        first_word=first_positions - text_offsets[row_indices],
        last_word=last_positions - text_offsets[row_indices],
        score=scores,
    )
    return as_struct(
        n_words=words.counts, notices=as_lists(notices, row_indices, len(texts))
    )


def _find_phrase_starts(
    index: LicenseIndex, tokens: np.ndarray
) -> dict[int, np.ndarray]:
    """Map the ID of each key phrase found in ``tokens`` to its sorted start positions."""
    posting_words, posting_phrases, posting_offsets = index.postings.T
    postings_per_word = np.bincount(posting_words, minlength=len(index.vocabulary) + 1)
    hit_positions = np.flatnonzero(postings_per_word[tokens])
    hit_indices, ordinals = expand_counts(postings_per_word[tokens[hit_positions]])
    posting_ids = (
        np.searchsorted(posting_words, tokens[hit_positions])[hit_indices] + ordinals
    )
    vote_keys = (
        posting_phrases[posting_ids] * len(tokens)
        + hit_positions[hit_indices]
        - posting_offsets[posting_ids]
    )
    candidate_keys, vote_counts = np.unique(vote_keys, return_counts=True)
    phrase_ids, start_positions = np.divmod(candidate_keys, max(len(tokens), 1))
    has_all_votes = vote_counts == np.bincount(posting_phrases)[phrase_ids]

    phrase_starts = {}
    for phrase_id in np.unique(phrase_ids[has_all_votes]).tolist():
        phrase = index.phrases[phrase_id]
        candidates = start_positions[has_all_votes & (phrase_ids == phrase_id)]
        verified = candidates[
            (tokens[candidates[:, None] + np.arange(len(phrase))] == phrase).all(axis=1)
        ]
        if len(verified):
            phrase_starts[phrase_id] = verified
    return phrase_starts


def _match_template(
    index: LicenseIndex,
    template: NoticeTemplate,
    tokens: np.ndarray,
    phrase_starts: dict[int, np.ndarray],
    slack: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first and last word positions and the score of each in-order match of the template's phrases."""
    matches = phrase_starts[template.phrases[0]][:, None]
    for prev_id, next_id, distance in zip(
        template.phrases, template.phrases[1:], np.diff(template.offsets)
    ):
        min_starts = matches[:, -1] + max(distance - slack, len(index.phrases[prev_id]))
        next_starts = phrase_starts[next_id].take(
            np.searchsorted(phrase_starts[next_id], min_starts), mode="clip"
        )
        in_range = (next_starts >= min_starts) & (
            next_starts <= matches[:, -1] + distance + slack
        )
        matches = np.column_stack([matches, next_starts])[in_range]

    # Check each template word at its offset from the nearest preceding key phrase.
    positions = np.arange(len(template.words))
    anchors = np.maximum(
        np.searchsorted(template.offsets, positions, side="right") - 1, 0
    )
    is_mismatch = (
        tokens[matches[:, anchors] + positions - np.take(template.offsets, anchors)]
        != template.words
    )
    weights = index.idf[template.words]
    scores = 1 - (is_mismatch * weights).sum(axis=1) / weights.sum()
    return (
        matches[:, 0],
        matches[:, -1] + len(index.phrases[template.phrases[-1]]) - 1,
        scores,
    )
