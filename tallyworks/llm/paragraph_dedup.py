"""Corpus-wide deduplication of near-duplicate paragraphs (MinHash LSH) and exact duplicate passages."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    inline,
    lit,
    octet_length,
    sort_array,
    struct,
    transform,
    udf,
    when,
)

from tallyworks.llm.batches import limit_arrow_batch_size
from tallyworks.llm.documents import (
    body,
    identity,
    temp_column_name,
    join_document_results,
)
from tallyworks.llm.expressions import let, index_range
from tallyworks.llm.lines import lines, with_lines_removed
from tallyworks.llm.linking import cluster_similar_texts
from tallyworks.llm.passages import find_repeated_passages
from tallyworks.llm.shingles import SimilarityConfig
from tallyworks.llm.signatures import minhash, tune_banding
from tallyworks.operators.prefilter import bitmap_filtered_join, with_may_match
from tallyworks.operators.skew import salted_join
from tallyworks.plans.barriers import with_columns_evaluated_once
from tallyworks.plans.workspace import Workspace


def remove_repeated_paragraphs(
    docs: DataFrame,
    *,
    min_words: int = 25,
    passage_words: int = 51,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-3,
    max_signature_size: int = 128,
) -> DataFrame:
    """Remove near-duplicate paragraphs and repeated passages, keeping the first occurrence by document and position.

    A paragraph has at least ``min_words`` words. It is either one long line or a run of shorter lines delimited by long
    or blank lines. Paragraphs are clustered by linking pairs whose word shingle sets have a Jaccard similarity of at
    least ``threshold``. The LSH bands are tuned so that a pair exactly at the threshold is missed with probability
    ``miss_rate``. In a multi-line duplicate, a line is kept if it overlaps no shingle shared with the cluster's first
    paragraph.

    A repeated passage is an exact word-level match of at least ``passage_words`` words, ignoring line breaks, or of
    whole lines totalling at least ``min_words`` words. Passage detection has no false negatives. Duplicate words are
    removed from their lines, and lines left without words are dropped.

    Rewrites ``text`` and adds these columns, whose line and word indices are 0-based and refer to the original text:

    * ``n_lines`` and ``removed_lines``: the line count and the sorted indices of fully removed lines.
    * ``removed_spans``: the ``first_word`` and ``n_words`` of each span removed as a repeated passage.
    * ``repeated_lines``: lines that belong to a cluster or overlap a repeated passage, whether or not removed.
    * ``repeats``: each clustered ``line``, with the ``kept_doc_id`` and ``kept_line`` where the cluster's first
      paragraph starts.

    Null text stays null and has no lines. Text with all its lines removed becomes an empty string.
    """
    texts = with_columns_evaluated_once(
        docs.select("doc_id", "text"), document=identity()
    ).select("document", body().alias("text"))
    similarity_config = SimilarityConfig(shingle_words, threshold, min_words)
    banding = tune_banding(threshold, miss_rate, max_signature_size)
    extract_candidates = partial(_extract_candidate_paragraphs, texts, min_words)
    members = cluster_similar_texts(
        _paragraphs(texts, min_words),
        similarity_config,
        minhash,
        banding,
        items_near=extract_candidates,
        keep_alone=False,
    )
    passages = find_repeated_passages(docs, passage_words, min_words)
    trimmed_col = temp_column_name()
    with Workspace(docs.sparkSession) as workspace, limit_arrow_batch_size(
        docs.sparkSession
    ):
        duplicate_lines = _find_duplicate_lines(
            workspace, texts, members, similarity_config
        )
        edits = duplicate_lines.join(passages, "document", "full").select(
            "document",
            _sorted_array_union("later_lines", "emptied_lines").alias("removed_lines"),
            "removed_spans",
            _sorted_array_union("repeats.line", "touched_lines").alias(
                "repeated_lines"
            ),
            "repeats",
            col("trimmed").alias(trimmed_col),
        )
        annotated = join_document_results(docs, workspace.result(edits), few=True)
    annotated = annotated.withColumn(
        "text", coalesce(trimmed_col, col("text").cast("string"))
    ).drop(trimmed_col)
    array_columns = {
        name: coalesce(name, array())
        for name in ("removed_spans", "repeated_lines", "repeats")
    }
    return with_lines_removed(annotated).withColumns(array_columns)


def _paragraphs(texts: DataFrame, min_words: int) -> DataFrame:
    """Return the ``place`` and ``text`` of each long line and each run of consecutive short lines."""
    short_line_pattern = rf"\A\s*+(?=\S)(?!(?:\S++\s++){{{min_words - 1}}}\S)"

    def find_boundaries(is_short: Column) -> Column:
        def is_boundary(line_index: Column) -> Column:
            return ~coalesce(
                get(is_short, line_index - 1) & get(is_short, line_index), lit(False)
            )

        return F.filter(index_range(F.size(is_short) + 1), is_boundary)

    def split_at_boundaries(doc_lines: Column, boundaries: Column) -> Column:
        def build_paragraph(index: Column) -> Column:
            start = boundaries[index]
            size = boundaries[index + 1] - boundaries[index]
            text = array_join(
                transform(index_range(size), lambda offset: doc_lines[start + offset]),
                "\n",
            )
            return struct(
                start.alias("line"), size.alias("n_lines"), text.alias("text")
            )

        return transform(index_range(F.size(boundaries) - 1), build_paragraph)

    def group_into_paragraphs(doc_lines: Column) -> Column:
        is_short = transform(doc_lines, lambda line: line.rlike(short_line_pattern))
        return let(
            let(is_short, find_boundaries),
            lambda boundaries: split_at_boundaries(doc_lines, boundaries),
        )

    paragraphs = texts.select(
        "document", inline(let(lines(col("text")), group_into_paragraphs))
    )
    long_enough = paragraphs.filter(octet_length("text") >= 2 * min_words - 1)
    return long_enough.select(
        struct("document", "line", "n_lines").alias("place"), "text"
    )


def _extract_candidate_paragraphs(
    texts: DataFrame, min_words: int, places: DataFrame
) -> DataFrame:
    """Extract paragraphs from the documents referenced by ``places``, plus a few prefilter false positives."""
    candidate_docs = with_may_match(
        texts, places.select("place.document"), "document"
    ).filter("may_match")
    return _paragraphs(candidate_docs, min_words)


def _find_duplicate_lines(
    workspace: Workspace,
    texts: DataFrame,
    members: DataFrame,
    similarity_config: SimilarityConfig,
) -> DataFrame:
    """Return the ``repeats`` and the lines to remove (``later_lines``) for each ``document`` in ``members``."""
    place = col("place")
    first_place = col("first_place")
    line = col("line")
    multiline_duplicates = members.filter(
        (place != first_place) & (place["n_lines"] > 1)
    ).select(place, first_place)
    lookup_keys = workspace.store(
        multiline_duplicates.select(
            explode(array(place, first_place)).alias("place")
        ).distinct()
    )
    candidates = _extract_candidate_paragraphs(
        texts, similarity_config.min_words, lookup_keys
    )
    paragraph_texts = workspace.store(
        bitmap_filtered_join(candidates, lookup_keys, "place").dropDuplicates(["place"])
    ).hint("merge")
    first_texts = paragraph_texts.toDF("first_place", "first_text")
    text_pairs = salted_join(
        multiline_duplicates.join(paragraph_texts, "place"),
        first_texts,
        "first_place",
        hot_keys_from=multiline_duplicates,
    )
    unique_offsets = udf(_find_unique_lines, "array<int>", useArrow=True)(
        "text", "first_text", lit(similarity_config.shingle_words)
    )
    unique_lines = text_pairs.select(
        place, explode(unique_offsets).alias("offset")
    ).hint("merge")

    member_lines = members.select(
        place, first_place, explode(index_range(place["n_lines"])).alias("offset")
    )
    shared_lines = member_lines.join(unique_lines, ["place", "offset"], "left_anti")
    repeat = struct(
        line,
        first_place["document"]["doc_id"].alias("kept_doc_id"),
        first_place["line"].alias("kept_line"),
    )
    indexed_lines = shared_lines.withColumns(
        {"document": place["document"], "line": place["line"] + col("offset")}
    )
    return indexed_lines.groupBy("document").agg(
        collect_list(when(place != first_place, line)).alias("later_lines"),
        sort_array(collect_list(repeat)).alias("repeats"),
    )


def _find_unique_lines(text: str, other: str, shingle_words: int) -> list[int]:
    """Return the indices of non-blank lines in ``text`` that overlap no shingle shared with ``other``."""
    words, other_words = (value.encode().lower().split() for value in (text, other))
    shingle_size = min(shingle_words, len(words))
    other_shingles = set(zip(*(other_words[offset:] for offset in range(shingle_size))))
    word_to_line = [
        index
        for index, line in enumerate(text.encode().split(b"\n"))
        for _ in line.split()
    ]
    unique_lines = set(word_to_line)
    for start, shingle in enumerate(
        zip(*(words[offset:] for offset in range(shingle_size)))
    ):
        if shingle in other_shingles:
            unique_lines.difference_update(word_to_line[start : start + shingle_size])
    return sorted(unique_lines)


def _sorted_array_union(left_col: str, right_col: str) -> Column:
    return sort_array(
        array_union(coalesce(left_col, array()), coalesce(right_col, array()))
    )
