"""Word shingling of texts and exact Jaccard comparison of shingle sets."""

from dataclasses import dataclass
from fractions import Fraction
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tallyworks.llm.batches import (
    Words,
    count_codes_by_row,
    expand_counts,
    splitmix64,
    split_words,
)
from tallyworks.llm.expressions import ASCII_WHITESPACE

Counts = TypeVar("Counts", Column, np.ndarray)


@dataclass(frozen=True)
class SimilarityConfig:
    """Text similarity settings: two texts match if their shingle sets have Jaccard similarity >= ``threshold``.

    A shingle is ``shingle_words`` consecutive whitespace-separated words, ASCII-lowercased; a shorter text forms a
    single shingle. A text with fewer than ``min_words`` words has no shingles and never matches.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    min_words: int = 1

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.min_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles and texts need at least one word, and the threshold lies above 0 and up to 1."
            )

    def reached(self, overlap: Counts, left_size: Counts, right_size: Counts) -> Counts:
        """Check whether two sets with ``overlap`` common elements meet the threshold, using integer arithmetic."""
        ratio = Fraction(str(self.threshold)).limit_denominator()
        return (
            overlap * ratio.denominator
            >= (left_size + right_size - overlap) * ratio.numerator
        )

    def hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as parallel arrays of sorted text indices and shingle hashes."""
        words = split_words(pc.ascii_lower(texts), ASCII_WHITESPACE)
        text_ids, columns = self._shingles(words, words.hashes())
        hashes = np.zeros(len(text_ids), np.uint64)
        for column in columns:
            hashes = splitmix64(hashes + column)
        return count_codes_by_row(text_ids, hashes)[:2]

    def confirm(self, texts: pa.Array, other_texts: pa.Array) -> pa.Array:
        """Check each row's pair of texts against the threshold, comparing full shingle sets without hashing."""
        words = split_words(
            pc.ascii_lower(pa.concat_arrays([texts, other_texts])), ASCII_WHITESPACE
        )
        text_ids, columns = self._shingles(
            words, words.strings().dictionary_encode().indices.to_numpy() + 1
        )
        packed = np.column_stack(columns)
        row_type = pa.binary(packed.itemsize * len(columns))
        codes = (
            pa.Array.from_buffers(row_type, len(packed), [None, pa.py_buffer(packed)])
            .dictionary_encode()
            .indices
        )
        # Encode the side in the lowest bit, so a shingle found in both texts of a pair sorts into adjacent entries.
        side, row = np.divmod(text_ids, len(texts))
        row, tagged_codes, _ = count_codes_by_row(
            row, 2 * codes.to_numpy().astype(np.int64) + side
        )
        sizes = (
            np.bincount(row[tagged_codes % 2 == side_bit], minlength=len(texts))
            for side_bit in (0, 1)
        )
        on_both_sides = (row[1:] == row[:-1]) & (
            tagged_codes[1:] // 2 == tagged_codes[:-1] // 2
        )
        overlap = np.bincount(row[1:][on_both_sides], minlength=len(texts))
        return pa.array((overlap > 0) & self.reached(overlap, *sizes))

    def _shingles(
        self, words: Words, values: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each shingle's text index and one array of values per word position, zero-padded for short texts."""
        counts = np.where(
            words.counts >= self.min_words,
            np.maximum(words.counts - self.shingle_words + 1, 1),
            0,
        )
        text_ids, position = expand_counts(counts)
        starts = words.bounds[text_ids] + position
        remaining = words.counts[text_ids] - position
        return text_ids, [
            values.take(starts + i, mode="clip") * (i < remaining)
            for i in range(self.shingle_words)
        ]
