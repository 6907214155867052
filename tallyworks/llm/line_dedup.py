"""Removing blocks of lines that repeat across the corpus, by content-defined chunking. Built-in functions only.

A rolling hash runs over the hashes of a text's lines, and the text is cut where that hash has a local minimum.
A cut depends only on the lines around it, so a copied block is cut alike wherever it stands. Short blocks and
the edges of long ones share a chunk with their surroundings, so the overlapping runs of a few lines are compared too.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    get,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyworks.llm.documents import body, identity, join_document_results
from tallyworks.llm.expressions import let, index_range
from tallyworks.llm.lines import lines, with_lines_removed
from tallyworks.operators.prefilter import bitmap_filtered_join
from tallyworks.operators.skew import with_group_totals
from tallyworks.plans.workspace import Workspace
from tallyworks.session import get_shuffle_parallelism


def remove_repeated_chunks(
    docs: DataFrame, *, min_lines: int = 2, window: int = 2
) -> DataFrame:
    """Remove every block of ``min_lines`` lines or more that stands earlier in the corpus, byte for byte.

    Chunks have at least ``min_lines`` lines and about twice as many on average; the rolling hash covers ``window``
    lines. The first occurrence, by document and then by line, stays, as does a copy that overlaps it. Texts of fewer
    lines, and chunks and runs of nothing but white space, are left alone.

    Rewrites ``text`` and adds ``n_lines`` (before) and ``removed_lines`` (their sorted numbers, from 0). A null text
    stays null and has no lines; a text that loses all its lines becomes empty.
    """
    longer = F.filter(
        line_chunks(body(), min_lines, window),
        lambda chunk: chunk["n_lines"] > min_lines,
    )
    chunks = inline(concat(longer, line_runs(body(), min_lines)))
    with Workspace(docs.sparkSession) as work:
        # Only fingerprints are shuffled to find the suspects, and only the suspects' bytes to compare them.
        placed = work.store(
            docs.select(identity().alias("document"), "text").select("document", chunks)
        )
        suspects = with_group_totals(placed, "fingerprint", copies=F.count("*")).filter(
            col("copies") > 1
        )
        chunk = struct("first_line", "n_lines", "fingerprint")
        suspects = work.store(
            suspects.groupBy("document").agg(collect_set(chunk).alias("suspects"))
        )
        work.release(placed)
        numbers = sequence("first_line", col("first_line") + col("n_lines") - 1)
        removed = sort_array(array_distinct(flatten(collect_set(numbers)))).alias(
            "removed_lines"
        )
        removals = work.result(
            _find_duplicate_chunks(_with_chunk_content(docs, suspects))
            .groupBy("document")
            .agg(removed)
        )
    return with_lines_removed(join_document_results(docs, removals, few=True))


def line_chunks(text: Column, min_lines: int = 2, window: int = 2) -> Column:
    """An array with the ``first_line``, ``n_lines`` and ``fingerprint`` of each chunk; null for too few lines."""
    if min_lines < 2 or window < 1:
        raise ValueError(
            "A chunk has at least two lines, and the rolling hash covers at least one."
        )
    return let(
        lines(text), lambda own_lines: _split_into_chunks(own_lines, min_lines, window)
    )


def line_runs(text: Column, size: int) -> Column:
    """Like :func:`line_chunks`, for every run of ``size`` consecutive lines; empty for too few lines."""

    def of_hashes(hashes: Column) -> Column:
        return transform(
            index_range(F.size(hashes) - size + 1),
            lambda first: _build_chunk(hashes, first, lit(size)),
        )

    return let(transform(lines(text), lambda line: xxhash64(line)), of_hashes)


def _build_chunk(hashes: Column, first: Column, size: Column) -> Column:
    fingerprint = xxhash64(F.slice(hashes, first + 1, size))
    return struct(
        first.alias("first_line"),
        size.alias("n_lines"),
        fingerprint.alias("fingerprint"),
    )


def _split_into_chunks(own_lines: Column, min_lines: int, window: int) -> Column:
    count = F.size(own_lines)

    def rolling(hashes: Column) -> Column:
        def ending_at(line_hash: Column, line: Column) -> Column:
            for back in range(1, window):
                earlier = coalesce(get(hashes, line - back), lit(0))
                turned = shiftleft(earlier, back).bitwiseOR(
                    shiftrightunsigned(earlier, 64 - back)
                )
                line_hash = line_hash.bitwiseXOR(turned)
            return xxhash64(line_hash)

        return transform(hashes, ending_at)

    def edges(rolled: Column) -> Column:
        def starts_chunk(line: Column) -> Column:
            lowest = line.between(min_lines, count - min_lines)
            for away in range(1, min_lines):
                lowest &= rolled[line] < least(
                    get(rolled, line - away), get(rolled, line + away)
                )
            return lowest

        return concat(
            array(lit(0)), F.filter(index_range(count), starts_chunk), array(count)
        )

    def between(hashes: Column, cuts: Column) -> Column:
        def chunk(number: Column) -> Column:
            return _build_chunk(hashes, cuts[number], cuts[number + 1] - cuts[number])

        return transform(index_range(F.size(cuts) - 1), chunk)

    def of_hashes(hashes: Column) -> Column:
        return let(let(rolling(hashes), edges), lambda cuts: between(hashes, cuts))

    return when(
        count >= min_lines,
        let(transform(own_lines, lambda line: xxhash64(line)), of_hashes),
    )


def _with_chunk_content(docs: DataFrame, suspects: DataFrame) -> DataFrame:
    def cut_out(own_lines: Column) -> Column:
        def with_content(chunk: Column) -> Column:
            content = array_join(
                F.slice(own_lines, chunk["first_line"] + 1, chunk["n_lines"]), "\n"
            )
            return chunk.withField("content", content)

        return transform("suspects", with_content)

    texts = bitmap_filtered_join(
        docs.select(identity().alias("document"), body().alias("text")),
        suspects,
        "document",
    )
    chunks = texts.select("document", inline(let(lines(col("text")), cut_out)))
    return chunks.filter(col("content").rlike(r"\S"))


def _find_duplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Chunks that start after the first of their content ends. Only those unbeaten in their lane meet the rest."""
    place = ["document", "first_line"]
    laned = chunks.withColumn(
        "lane",
        pmod(xxhash64(*place), lit(get_shuffle_parallelism(chunks.sparkSession))),
    )
    in_lane = Window.partitionBy("fingerprint", "lane", "content").orderBy(*place)
    document, line = (F.first(name).over(in_lane) for name in place)
    after_first = (col("document") != document) | (
        col("first_line") >= line + col("n_lines")
    )
    judged = laned.withColumn("beaten", after_first)
    beaten = col("beaten")
    merged = judged.withColumns(
        {"lane": when(beaten, col("lane")), "content": when(~beaten, col("content"))}
    )
    return merged.withColumn("beaten", beaten | after_first).filter(beaten)
