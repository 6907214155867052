"""Tokenized text batches stored as flat NumPy arrays for vectorized processing."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tallyworks.session import default_settings

# Approximate bytes of text a task processes at a time. Bounds memory usage and keeps arrays in the CPU cache.
SLICE_BYTES = 1 << 19

# Rows per slice are capped so that a row index and a code of this many bits can be packed into one 64-bit integer.
CODE_BITS = 52
_MAX_SLICE_ROWS = 1 << (64 - CODE_BITS)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to a few MiB in this context, as the JVM and Python each hold several batch-sized buffers."""
    return default_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4000k"}
    )


def slices(*texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices covering about ``size`` bytes of the given columns each. Rows are never split."""
    row_bytes = sum(
        pc.binary_length(column).to_numpy().astype(np.int64) for column in texts
    )
    slice_ids = np.cumsum(np.maximum(row_bytes, size // _MAX_SLICE_ROWS)) // size
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(slice_ids)]
    return map(slice, boundaries, boundaries[1:])


def text_udf(
    func: Callable[..., pa.Array], return_type: str, size: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to non-null text columns, one slice of rows at a time."""

    def apply_to_slices(*texts: pa.Array) -> pa.Array:
        results = [
            func(*(column[rows].cast(pa.string()) for column in texts))
            for rows in slices(*texts, size=size)
        ]
        return pa.concat_arrays(results)

    return arrow_udf(apply_to_slices, return_type)


def as_struct(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def as_lists(
    values: pa.Array | np.ndarray, row_ids: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group ``values`` into one list per row. The values must already be sorted by ``row_ids``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_ids, np.arange(num_rows + 1)).astype(np.int32), values
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand consecutive group sizes into each element's group index and position within its group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )


def count_codes_by_row(
    row_ids: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a slice's sorted distinct (row, code) pairs and their counts, using the low ``CODE_BITS`` of each code."""
    bits = np.uint64(CODE_BITS)
    mask = np.uint64((1 << CODE_BITS) - 1)
    pairs, counts = np.unique(
        (row_ids.astype(np.uint64) << bits) | (codes.astype(np.uint64) & mask),
        return_counts=True,
    )
    return (pairs >> bits).astype(np.intp), pairs & mask, counts


def concat_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the texts as space-terminated UTF-8 bytes, and their start offsets followed by the total length."""
    terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    offsets = np.frombuffer(terminated.buffers()[1], np.int32, len(terminated) + 1)
    return terminated.buffers()[2].to_pybytes()[: offsets[-1]], offsets


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has the words ``bounds[t]`` up to ``bounds[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def strings(self) -> pa.Array:
        offsets = np.zeros(2 * len(self.starts) + 1, np.int32)
        offsets[1::2], offsets[2::2] = self.starts, self.ends
        separators_and_words = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        return separators_and_words.take(np.arange(1, len(offsets), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes in 8-byte chunks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            chunks = uint64_view[starts] << (8 * np.maximum(8 - remaining, 0)).astype(
                np.uint64
            )
            return splitmix64(splitmix64(chunks) + remaining.astype(np.uint64))

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        hashes[lengths == 0] = 0
        # Most words fit in one chunk, so only the longer ones are split.
        long_word_ids = np.flatnonzero(lengths > 8)
        group_ids, chunk_ids = expand_counts((lengths[long_word_ids] - 1) // 8)
        word_ids = long_word_ids[group_ids]
        offsets = 8 * (chunk_ids + 1)
        np.add.at(
            hashes,
            word_ids,
            hash_chunks(self.starts[word_ids] + offsets, lengths[word_ids] - offsets),
        )
        return hashes

    def with_end_marks(self) -> "Words":
        """Return a copy with an empty word appended to each text as an end-of-text marker."""
        text_ends = self.text_starts[1:] - 1
        return replace(
            self,
            starts=np.insert(self.starts, self.bounds[1:], text_ends),
            ends=np.insert(self.ends, self.bounds[1:], text_ends),
            bounds=self.bounds + np.arange(len(self.bounds)),
        )


def split_words(texts: pa.Array, separators: str) -> Words:
    """Split non-null texts on the given ASCII separators, which must include the space character."""
    data, text_starts = concat_utf8(texts)
    is_word_byte = bytes(chr(byte) not in separators for byte in range(256))
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data.translate(is_word_byte), bool), prepend=False)
    )
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    # Pad the buffer so that 8-byte reads of the last word stay in bounds.
    padded = np.frombuffer(data + b" " * 8, np.uint8)
    return Words(
        padded, starts, ends, np.searchsorted(starts, text_starts), text_starts
    )
