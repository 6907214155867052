"""Exact duplicate passage detection, independent of start position and line breaks.

A passage is covered by sliding windows of words. Comparing every window would shuffle one row per word, so instead:

1. Each window uses its minimum n-gram hash as its anchor (winnowing; Schleimer et al., 2003). Adjacent windows with
   the same anchor form a segment. Identical windows have identical anchors, so a segment with a unique anchor
   contains no duplicates.
2. The remaining segments are compared by the SHA-256 of their words. This resolves the interior of long duplicates.
3. Segments that differ but still share an anchor are compared window by window to find exact duplicate boundaries.

Overlapping blocks of whole lines go through the same steps, each as a single-window segment.

Step 1 shuffles only anchors; step 2 recomputes candidate segment boundaries from the text. Between the two, words in
the remaining documents are assigned increasing global offsets in order of precedence. A document is then keyed by its
``origin``, the offset of its first word, and any position in the corpus is a single integer.
"""

import re
from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sort_array,
    struct,
    udf,
    when,
    xxhash64,
)

from tallyworks.llm.batches import (
    Words,
    as_lists,
    as_struct,
    expand_counts,
    concat_utf8,
    splitmix64,
    slices,
    limit_arrow_batch_size,
    split_words,
    text_udf,
)
from tallyworks.llm.documents import body, identity, with_struct_fields
from tallyworks.llm.expressions import ASCII_WHITESPACE
from tallyworks.operators.prefilter import bitmap_filtered_join
from tallyworks.operators.running import with_prefix_sums
from tallyworks.operators.skew import with_group_totals
from tallyworks.plans.barriers import with_columns_evaluated_once
from tallyworks.plans.workspace import Workspace
from tallyworks.session import get_shuffle_parallelism

_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_MASK = np.uint64((1 << 32) - 1)
# Hot keys are detected from a 1-in-N sample of segments. This affects only partitioning, not results.
_SAMPLE_MODULUS = 50
_WORD_RE = re.compile(rb"(\S+)")

_SEGMENTS_SCHEMA = "origin bigint, first_word bigint, n_words bigint, width bigint, anchor bigint, digest binary"
_WINDOWS_SCHEMA = (
    "origin bigint, first_word bigint, width bigint, to_last bigint, digest binary"
)
_EDITS_SCHEMA = (
    "struct<trimmed: string, emptied_lines: array<int>, touched_lines: array<int>>"
)


def find_repeated_passages(
    docs: DataFrame, passage_words: int, block_words: int
) -> DataFrame:
    """Return one row per ``document`` containing a run of ``passage_words`` words that also occurs elsewhere.

    A run that spans two or more whole lines in both occurrences needs only ``block_words`` words.

    Text is ASCII-lowercased and split on whitespace. A run is a duplicate if it starts after its first occurrence ends.
    ``removed_spans`` lists the 0-based ``first_word`` and ``n_words`` of the spans covered by duplicates, and
    ``emptied_lines`` lists the lines they fully cover. ``trimmed`` is the text with duplicate words removed from all
    other lines, or null if unchanged. ``touched_lines`` lists lines overlapping any occurrence, including the first.
    """
    if passage_words < 1 or block_words < 1:
        raise ValueError("A passage has at least one word.")
    texts = with_columns_evaluated_once(
        docs.select("doc_id", "text"), document=identity()
    ).select("document", body().alias("text"))
    digest_segments = partial(
        _digest_segments, width=passage_words, block_words=block_words
    )
    with Workspace(docs.sparkSession) as workspace, limit_arrow_batch_size(
        docs.sparkSession
    ):
        candidates = _find_candidate_segments(
            workspace, texts, passage_words, block_words
        )
        # Word count never exceeds byte count, so the offset ranges of two documents cannot overlap.
        doc_offsets = workspace.store(
            with_prefix_sums(
                candidates, ["document"], workspace, origin=col("n_bytes")
            ).drop("n_bytes")
        )
        texts = workspace.store(
            bitmap_filtered_join(texts, doc_offsets, "document").dropDuplicates(
                ["origin"]
            )
        )

        segment_digests = workspace.store(
            texts.drop("document").mapInArrow(digest_segments, _SEGMENTS_SCHEMA)
        )
        flagged_segments = workspace.store(
            _flag_duplicate_runs(
                segment_digests.withColumn("to_last", lit(0).cast("bigint"))
            )
        )
        workspace.release(candidates, segment_digests)
        texts = texts.drop("suspects").hint("merge")
        unresolved_segments = _filter_shared_anchors(
            flagged_segments.filter(~col("later")).drop("repeated", "later")
        )
        flagged_windows = _flag_duplicate_runs(
            workspace.store(_compute_window_digests(texts, unresolved_segments))
        ).withColumn("n_words", col("width"))
        spans = _merge_spans(
            flagged_segments.drop("anchor")
            .unionByName(flagged_windows)
            .filter("repeated")
        )
        edits = udf(_apply_span_edits, _EDITS_SCHEMA, useArrow=True)(
            "text", "removed_spans", "kept_spans"
        )
        return workspace.result(
            with_struct_fields(texts.join(spans, "origin"), edits).drop(
                "origin", "text", "kept_spans"
            )
        )


def _find_candidate_segments(
    workspace: Workspace, texts: DataFrame, width: int, block_words: int
) -> DataFrame:
    """Return each ``document`` with shared-anchor segments, their indices (``suspects``) and its ``n_bytes``."""

    def compute_anchors(batch: pa.Array) -> pa.Array:
        segments = _build_segments(
            split_words(pc.ascii_lower(batch), ASCII_WHITESPACE), width, block_words
        )
        return pa.ListArray.from_arrays(
            segments.offsets, segments.values.field("anchor")
        )

    derived_columns = {
        "n_bytes": octet_length("text"),
        "anchors": text_udf(compute_anchors, "array<bigint>")("text"),
    }
    doc_anchors = workspace.store(
        texts.withColumns(derived_columns)
        .drop("text")
        .withColumn("row", monotonically_increasing_id())
    )
    shared_anchors = _filter_shared_anchors(
        doc_anchors.select("row", posexplode("anchors").alias("segment", "anchor"))
    )
    # A document's segments are spread across all partitions by now, so map-side aggregation would not help.
    repartitioned = shared_anchors.repartition(
        get_shuffle_parallelism(texts.sparkSession), "row"
    )
    segments_by_row = repartitioned.groupBy("row").agg(
        collect_list("segment").alias("suspects")
    )
    segments_by_doc = segments_by_row.join(
        doc_anchors.drop("anchors").hint("merge"), "row"
    ).drop("row")
    candidates = workspace.store(segments_by_doc.dropDuplicates(["document"]))
    workspace.release(doc_anchors)
    return candidates


def _build_segments(words: Words, width: int, block_words: int) -> pa.ListArray:
    """Build each text's segments: runs of ``width``-word windows with the same anchor, plus its line blocks.

    The result for a text does not depend on the other texts in the batch.
    """
    hashes = words.hashes()
    powers, inverse_powers = (
        np.cumprod(np.full(len(hashes), pow(_HASH_BASE, n, 1 << 64), np.uint64))
        for n in (1, -1)
    )
    prefix_sums = np.cumulative_sum(hashes * powers, include_initial=True)

    anchor_words = (width + 2) // 3
    ngram_sums = prefix_sums[anchor_words:] - prefix_sums[:-anchor_words]
    ngram_hashes = splitmix64(ngram_sums * inverse_powers[: len(ngram_sums)])
    packed_keys = ngram_hashes & ~_POSITION_MASK | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    text_indices, window_offsets = expand_counts(
        np.maximum(words.counts - width + 1, 0)
    )
    min_keys = _sliding_minimum(packed_keys, width - anchor_words + 1)[
        words.bounds[text_indices] + window_offsets
    ]
    anchor_positions = (min_keys & _POSITION_MASK).astype(np.int64)
    segment_starts = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
    block_text_indices, block_starts, block_sizes = _find_line_blocks(
        words, block_words
    )
    block_hashes = splitmix64(
        (prefix_sums[block_starts + block_sizes] - prefix_sums[block_starts])
        * inverse_powers[block_starts]
    )
    segments = as_struct(
        first_word=np.append(
            window_offsets[segment_starts],
            block_starts - words.bounds[block_text_indices],
        ),
        n_words=np.append(
            np.diff(segment_starts, append=len(anchor_positions)) + width - 1,
            block_sizes,
        ),
        width=np.append(np.full(len(segment_starts), width), block_sizes),
        anchor=np.append(
            ngram_hashes[anchor_positions[segment_starts]], block_hashes
        ).view(np.int64),
    )
    text_indices = np.append(text_indices[segment_starts], block_text_indices)
    order = np.argsort(text_indices, kind="stable")
    return as_lists(segments.take(order), text_indices[order], len(words.counts))


def _find_line_blocks(
    words: Words, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the shortest blocks of lines with at least ``min_words`` words that start or end at each line.

    Returns each block's text index, first word and word count. Single lines are excluded because they are paragraphs.
    """
    line_bounds = np.union1d(
        words.bounds,
        np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n"))),
    )
    line_indices = np.arange(len(line_bounds) - 1)
    starts = np.append(
        line_indices,
        np.searchsorted(line_bounds, line_bounds[1:] - min_words, side="right") - 1,
    )
    ends = np.append(
        np.searchsorted(line_bounds, line_bounds[:-1] + min_words), line_indices + 1
    )
    is_multiline = (starts >= 0) & (ends < len(line_bounds)) & (ends - starts > 1)
    starts, ends = (
        line_bounds[indices]
        for indices in np.divmod(
            np.unique((starts * len(line_bounds) + ends)[is_multiline]),
            len(line_bounds),
        )
    )
    text_indices = np.searchsorted(words.bounds, starts, side="right") - 1
    in_one_text = ends <= words.bounds[text_indices + 1]
    return text_indices[in_one_text], starts[in_one_text], (ends - starts)[in_one_text]


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    covered = 1
    while covered < size:
        step = min(covered, size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _filter_shared_anchors(segments: DataFrame) -> DataFrame:
    with_counts = with_group_totals(
        segments, "anchor", hot_keys_from=_sample_spans(segments), holders=F.count("*")
    )
    return with_counts.filter(col("holders") > 1).drop("holders")


def _sample_spans(spans: DataFrame) -> DataFrame:
    return spans.filter(pmod(xxhash64(*spans.columns), lit(_SAMPLE_MODULUS)) == 0)


def _digest_segments(
    batches: Iterator[pa.RecordBatch], width: int, block_words: int
) -> Iterator[pa.RecordBatch]:
    for docs, words in _iter_tokenized_slices(batches):
        segments = _build_segments(words, width, block_words)
        text_indices = expand_counts(docs["suspects"].value_lengths().to_numpy())[0]
        candidates = segments.values.take(
            segments.offsets.to_numpy()[text_indices]
            + docs["suspects"].flatten().to_numpy()
        )
        runs = {
            field.name: candidates.field(field.name).to_numpy()
            for field in candidates.type
        }
        digests = _digest_runs(
            words, words.bounds[text_indices] + runs["first_word"], runs["n_words"]
        )
        yield pa.record_batch(
            {"origin": docs["origin"].take(text_indices), **runs, "digest": digests}
        )


def _compute_window_digests(texts: DataFrame, segments: DataFrame) -> DataFrame:
    """Expand ``segments`` into one row per window, with its ``first_word`` and ``digest``."""
    segment = struct("first_word", "n_words", "width", "to_last")
    segments_by_doc = segments.groupBy("origin").agg(
        collect_list(segment).alias("segments")
    )
    return (
        texts.join(segments_by_doc, "origin")
        .select("origin", "text", "segments")
        .mapInArrow(_digest_windows, _WINDOWS_SCHEMA)
    )


def _digest_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs, words in _iter_tokenized_slices(batches):
        segments = pa.RecordBatch.from_struct_array(docs["segments"].flatten())
        segment_indices, window_offsets = expand_counts(
            segments["n_words"].to_numpy() - segments["width"].to_numpy() + 1
        )
        text_indices = expand_counts(docs["segments"].value_lengths().to_numpy())[0][
            segment_indices
        ]
        runs = {
            name: segments[name].to_numpy()[segment_indices]
            for name in ("first_word", "width", "to_last")
        }
        runs["first_word"] += window_offsets
        digests = _digest_runs(
            words, words.bounds[text_indices] + runs["first_word"], runs["width"]
        )
        yield pa.record_batch(
            {"origin": docs["origin"].take(text_indices), **runs, "digest": digests}
        )


def _iter_tokenized_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for docs in (batch[rows] for batch in batches for rows in slices(batch["text"])):
        yield docs, split_words(pc.ascii_lower(docs["text"]), ASCII_WHITESPACE)


def _digest_runs(words: Words, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Compute the SHA-256 of each run of words, ignoring differences in whitespace."""
    buffer, byte_offsets = concat_utf8(words.strings())
    byte_ranges = zip(
        byte_offsets[starts].tolist(), byte_offsets[starts + sizes].tolist()
    )
    return pa.array(
        [sha256(buffer[start:end]).digest() for start, end in byte_ranges], pa.binary()
    )


def _flag_duplicate_runs(runs: DataFrame) -> DataFrame:
    """Flag whether each run's words are ``repeated`` and whether it is a ``later`` occurrence.

    Also updates ``to_last``, the distance in words to the last known occurrence.
    """
    position = col("origin") + col("first_word")
    earliest = col("earliest")
    latest = col("latest")
    aggregations = {
        "earliest": F.min(position),
        "latest": F.max(position + col("to_last")),
    }
    # Runs never cross document boundaries, so an occurrence in a later document cannot overlap.
    flags = {
        "repeated": latest - earliest >= col("width"),
        "later": position - earliest >= col("width"),
    }
    with_bounds = with_group_totals(
        runs, "digest", hot_keys_from=_sample_spans(runs), **aggregations
    )
    return with_bounds.withColumns(flags | {"to_last": latest - position}).drop(
        "digest", *aggregations
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into each document's ``removed_spans`` and ``kept_spans``."""
    start = col("first_word")
    end = col("first_word") + col("n_words")
    window_spec = Window.partitionBy("origin", "later").orderBy("first_word", "n_words")
    previous_max_end = F.max(end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = spans.repartition("origin").withColumn("after_gap", start > previous_max_end)
    islands = gaps.withColumn("stretch", count_if("after_gap").over(window_spec))
    span = struct(
        F.min(start).alias("first_word"), (F.max(end) - F.min(start)).alias("n_words")
    )
    merged = islands.groupBy("origin", "later", "stretch").agg(span.alias("span"))
    return merged.groupBy("origin").agg(
        sort_array(collect_list(when(col("later"), col("span")))).alias(
            "removed_spans"
        ),
        collect_list(when(~col("later"), col("span"))).alias("kept_spans"),
    )


def _apply_span_edits(
    text: str, removed_spans: list, kept_spans: list
) -> tuple[str | None, list[int], list[int]]:
    lines = text.encode().split(b"\n")
    word_counts = [len(line.split()) for line in lines]
    removed_mask = _build_coverage_mask(removed_spans, sum(word_counts))
    kept_mask = _build_coverage_mask(kept_spans, sum(word_counts))
    emptied_lines = []
    touched_lines = []
    changed = False
    end = 0
    for index, count in enumerate(word_counts):
        start, end = end, end + count
        line_mask = removed_mask[start:end]
        # Remove a blank line if the words on both sides of it are removed.
        fully_removed = (
            0 not in line_mask
            if count
            else 0 < start < len(removed_mask)
            and removed_mask[start - 1]
            and removed_mask[start]
        )
        if fully_removed:
            emptied_lines.append(index)
        elif 1 in line_mask:
            lines[index], changed = _remove_words(lines[index], line_mask), True
        if fully_removed or 1 in line_mask or 1 in kept_mask[start:end]:
            touched_lines.append(index)
    return b"\n".join(lines).decode() if changed else None, emptied_lines, touched_lines


def _build_coverage_mask(spans: list, n_words: int) -> bytearray:
    mask = bytearray(n_words)
    for span in spans:
        mask[span["first_word"] : span["first_word"] + span["n_words"]] = (
            b"\1" * span["n_words"]
        )
    return mask


def _remove_words(line: bytes, removed_mask: bytearray) -> bytes:
    """Remove masked words, preserving outer whitespace and the separator after each remaining word but the last."""
    indent, *pieces = _WORD_RE.split(line)
    remaining = [
        piece for index, piece in enumerate(pieces) if not removed_mask[index // 2]
    ]
    return b"".join([indent, *remaining[:-1], pieces[-1]])
