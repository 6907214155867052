"""Finding benchmark passages in a corpus, by a prefix-filtered set join. Built-in functions only.

A document contains a window of a benchmark item only if it has all of the window's shingles. With shingles ordered
by their rarity in the corpus, the prefix that such a document must share is the single rarest one. Only those are
joined; bounds on length and position then drop what cannot fit, and the rest is compared word by word.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tallyworks.llm.documents import (
    body,
    identity,
    join_document_results,
    drop_documents,
)
from tallyworks.llm.expressions import alphanumeric_words, let, index_range
from tallyworks.operators.prefilter import with_may_match
from tallyworks.operators.skew import salted_join
from tallyworks.plans.barriers import with_columns_evaluated_once
from tallyworks.plans.workspace import Workspace

_SHINGLE_WORDS = 3


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 13,
    min_hit_share: float = 0.05
) -> DataFrame:
    """Find every occurrence of a window of ``benchmark`` (``item_id``, ``text``) in every document.

    A window is ``window_words`` consecutive words of an item, or all the words of a shorter one. Case of A to Z and
    ASCII punctuation do not matter. Gives each ``document`` its ``n_words``; ``n_hit``, the words inside any
    occurrence; ``hit_spans``, their runs as ``first_word`` and ``last_word`` from 0; ``item_ids``, the sorted distinct
    items that occur; and ``contaminated``, true if some words and at least ``min_hit_share`` of them are hit.

    Null and empty texts have no words on either side. An item with a null id hits words but is not listed.
    """
    with Workspace(docs.sparkSession) as work:
        windows = work.store(_build_window_shingles(benchmark, window_words))
        # Items shorter than a shingle have a shorter one, so there are at most as many sizes as words in a shingle.
        sizes = [row.size for row in windows.select("size").distinct().collect()] or [
            _SHINGLE_WORDS
        ]
        shingles = _build_document_shingles(docs, sizes)
        prefixes = work.store(_select_rarest_shingles(windows, shingles))
        probes = work.store(_find_candidate_positions(shingles, prefixes, window_words))

        start = col("at") - col("offset")
        length = size("window")
        fits = (length <= col("n_words")) & start.between(0, col("n_words") - length)
        contained = when(
            fits, F.slice("nearby", start - col("origin") + 1, length) == col("window")
        )
        occurrences = salted_join(
            probes.filter("may_match"), prefixes, "shingle"
        ).filter(contained)
        hits = occurrences.groupBy("document").agg(
            collect_set(
                struct(start.alias("first"), (start + length - 1).alias("last"))
            ).alias("occurrences"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        lengths = probes.groupBy("document").agg(
            F.max("n_words").cast("long").alias("n_words")
        )
        return work.result(
            _summarise_matches(lengths.join(hits, "document", "left"), min_hit_share)
        )


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Add the columns of :func:`find_contamination` to every row."""
    return join_document_results(docs, find_contamination(docs, benchmark, **options))


def without_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """The rows, unchanged, that :func:`find_contamination` does not find contaminated."""
    return drop_documents(
        docs, find_contamination(docs, benchmark, **options).filter("contaminated")
    )


def _hash_shingle(words: str, at: str) -> Column:
    """The hash of the ``size`` words from position ``at``."""
    parts = (
        when(col("size") > step, get(words, col(at) + step))
        for step in range(_SHINGLE_WORDS)
    )
    return xxhash64("size", *parts)


def _build_window_shingles(benchmark: DataFrame, window_words: int) -> DataFrame:
    def windows_of(words: Column) -> Column:
        starts = index_range(
            greatest(size(words) - window_words + 1, least(size(words), lit(1)))
        )
        return transform(starts, lambda start: F.slice(words, start + 1, window_words))

    windows = benchmark.select(
        "item_id", explode(let(alphanumeric_words(body()), windows_of)).alias("window")
    )
    return (
        windows.distinct()
        .withColumn("size", least(size("window"), lit(_SHINGLE_WORDS)))
        .withColumn("offset", explode(index_range(size("window") - col("size") + 1)))
        .withColumn("shingle", _hash_shingle("window", "offset"))
    )


def _build_document_shingles(docs: DataFrame, sizes: list[int]) -> DataFrame:
    """A row per word and shingle size, and one for a text without words. Rows share their text's array of words."""
    worded = with_columns_evaluated_once(
        docs.select("doc_id", "text"),
        document=identity(),
        words=alphanumeric_words(body()),
    )
    return (
        worded.withColumn("size", explode(lit(sizes)))
        .withColumn(
            "at", explode(sequence(lit(0), greatest(size("words") - 1, lit(0))))
        )
        .select(
            "document", "words", "at", _hash_shingle("words", "at").alias("shingle")
        )
    )


def _select_rarest_shingles(windows: DataFrame, shingles: DataFrame) -> DataFrame:
    """Each window's prefix: its shingle with the fewest uses in the corpus. Without a use, it cannot occur."""
    used = with_may_match(shingles.select("shingle"), windows, "shingle").filter(
        "may_match"
    )
    uses = used.groupBy("shingle").agg(count("*").alias("uses"))
    rarest = F.min(struct(zeroifnull("uses").alias("uses"), "shingle", "offset")).alias(
        "rarest"
    )
    chosen = (
        salted_join(windows, uses, "shingle", "left")
        .groupBy("item_id", "window")
        .agg(rarest)
    )
    return chosen.filter(col("rarest.uses") > 0).select(
        "item_id", "window", "rarest.shingle", "rarest.offset"
    )


def _find_candidate_positions(
    shingles: DataFrame, prefixes: DataFrame, window_words: int
) -> DataFrame:
    """The places that may hold a prefix, with the words ``nearby``; and each text's first place, for its length."""
    origin = greatest(col("at") - window_words + 1, lit(0))
    nearby = when(col("may_match"), F.slice("words", origin + 1, 2 * window_words - 1))
    places = with_may_match(shingles, prefixes, "shingle").filter(
        col("may_match") | (col("at") == 0)
    )
    return places.withColumns(
        {"n_words": size("words"), "origin": origin, "nearby": nearby}
    ).drop("words")


def _summarise_matches(found: DataFrame, min_hit_share: float) -> DataFrame:
    share = Fraction(str(min_hit_share))
    covered = transform(
        "occurrences", lambda span: sequence(span["first"], span["last"])
    )
    hit = col("hit")
    n_hit = size(hit).cast("long")

    def run_ends(step: int) -> Column:
        return F.filter(
            hit, lambda word, index: ~get(hit, index + step).eqNullSafe(word + step)
        )

    return with_columns_evaluated_once(
        found, hit=coalesce(sort_array(array_distinct(flatten(covered))), array())
    ).select(
        "document",
        "n_words",
        n_hit.alias("n_hit"),
        arrays_zip(
            run_ends(-1).alias("first_word"), run_ends(1).alias("last_word")
        ).alias("hit_spans"),
        coalesce("item_ids", array()).alias("item_ids"),
        (
            (n_hit > 0)
            & (n_hit * share.denominator >= col("n_words") * share.numerator)
        ).alias("contaminated"),
    )
