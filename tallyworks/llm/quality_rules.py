"""Rule-based quality filtering using text statistics and a hashed n-gram likelihood ratio. Uses only Spark built-ins.

Two multinomials over hashed n-grams are estimated, one from trusted texts and one from the raw corpus. A text is
considered out of distribution if its n-grams are on average much less likely under the trusted model than the raw one.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    bitwise_not,
    call_function,
    col,
    concat_ws,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    posexplode,
    regexp_count,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyworks.llm.documents import body, with_struct_fields
from tallyworks.llm.expressions import whitespace_separated_words, let, index_range
from tallyworks.llm.lines import lines
from tallyworks.plans.barriers import with_columns_evaluated_once

# Limits the size of the counts collected to the driver and the ratio lookup table sent to every task.
BUCKETS = 1 << 14

_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_WORDS = 5
_NGRAMS_PER_WORD = 3
# Total pseudo-count, distributed like the raw corpus, used to smooth the trusted counts.
_PRIOR_NGRAMS = 2_000


def fit_log_ratios(
    docs: DataFrame, is_trusted: Column, is_raw: Column | None = None
) -> list[float]:
    """Return each bucket's log-likelihood ratio of trusted to raw texts.

    ``is_trusted`` and ``is_raw`` are predicates on ``docs``; by default all rows are raw. The n-grams are unigrams,
    bigrams and two-character word suffixes, without normalisation. All ratios are 0 if there are no trusted words.
    """
    trusted_counts, raw_counts = _count_ngrams(
        docs, is_trusted, lit(True) if is_raw is None else is_raw
    )
    trusted_total = sum(trusted_counts) + _PRIOR_NGRAMS
    raw_total = sum(raw_counts) + BUCKETS
    return [
        math.log(
            (trusted_count * raw_total / (raw_count + 1) + _PRIOR_NGRAMS)
            / trusted_total
        )
        for trusted_count, raw_count in zip(trusted_counts, raw_counts)
    ]


def with_quality_verdicts(
    docs: DataFrame,
    log_ratios: Sequence[float],
    *,
    min_log_ratio: float = -0.5,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Compute quality metrics and pass/fail flags over each document's full text, without a shuffle.

    Adds ``n_words`` (whitespace-separated), ``word_chars`` (their total length), ``n_symbols`` (any of ``#*$%&|<>``),
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line), ``n_repeat_words`` (words covered by a 5-gram that
    repeats within the text) and ``log_ratio`` (the mean over its n-grams). ``base_failed`` is true if the text has
    fewer than ``min_words`` words or more than ``max_repeat_percent`` percent repeated words. ``kept`` is true if it
    passes those checks and its ratio is at least ``min_log_ratio``. All metrics are 0 for null or empty text.
    """
    text = body()
    # One string literal is much faster to pass to Spark than thousands of numbers; the parsing is constant-folded.
    ratios = split(lit(",".join(f"{ratio:.4f}" for ratio in log_ratios)), ",").cast(
        "array<double>"
    )

    def build_metrics(words: Column, hashes: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let(
                F.filter(lines(text), lambda line: line.rlike(r"\S")),
                lambda non_blank_lines: size(non_blank_lines)
                - size(array_distinct(non_blank_lines)),
            ),
            "n_repeat_words": _count_repeated_words(words, hashes),
        }
        ratio = _mean_log_ratio(words, hashes, ratios).alias("log_ratio")
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items()), ratio
        )

    def compute_metrics(words: Column) -> Column:
        return let(
            transform(words, lambda word: F.hash(word)),
            lambda hashes: build_metrics(words, hashes),
        )

    n_words = col("n_words")
    failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    flags = {
        "base_failed": failed,
        "kept": ~failed & (col("log_ratio") >= min_log_ratio),
    }
    return with_struct_fields(
        docs, let(whitespace_separated_words(text), compute_metrics)
    ).withColumns(flags)


def _ngram_buckets(
    word: Column, word_hash: Column, previous_hash: Column
) -> list[Column]:
    """Return the hash buckets of the n-grams ending at ``word``. ``previous_hash`` is null for a text's first word."""
    ngrams = (
        word_hash,
        F.hash(previous_hash, word_hash),
        bitwise_not(F.hash(substring(word, -2, 2))),
    )
    return [ngram.bitwiseAND(BUCKETS - 1) for ngram in ngrams]


def _count_ngrams(
    docs: DataFrame, is_trusted: Column, is_raw: Column
) -> tuple[list[int], list[int]]:
    """Count n-grams per bucket for trusted and raw texts in a single pass with map-side aggregation."""
    flagged = docs.select("text", is_trusted.alias("trusted"), is_raw.alias("raw"))
    tokenized = with_columns_evaluated_once(
        flagged, words=whitespace_separated_words(body())
    )
    exploded = tokenized.select(
        "trusted", "raw", "words", posexplode("words").alias("at", "word")
    )
    previous_hash = when(col("at") > 0, F.hash(get("words", col("at") - 1)))
    ngrams = exploded.withColumn(
        "bucket",
        explode(array(_ngram_buckets(col("word"), F.hash("word"), previous_hash))),
    )
    trusted_counts = [0] * BUCKETS
    raw_counts = [0] * BUCKETS
    for bucket, *counts in (
        ngrams.groupBy("bucket").agg(count_if("trusted"), count_if("raw")).collect()
    ):
        trusted_counts[bucket], raw_counts[bucket] = counts
    return trusted_counts, raw_counts


def _mean_log_ratio(words: Column, hashes: Column, ratios: Column) -> Column:
    def sum_word_ratios(word_hash: Column, index: Column) -> Column:
        first, *rest = (
            get(ratios, bucket)
            for bucket in _ngram_buckets(
                words[index], word_hash, get(hashes, index - 1)
            )
        )
        return sum(rest, first)

    total = aggregate(
        transform(hashes, sum_word_ratios), lit(0.0), lambda acc, ratio: acc + ratio
    )
    return total / _NGRAMS_PER_WORD / greatest(size(words), lit(1))


def _count_repeated_words(words: Column, hashes: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Most texts short-circuit because all their n-gram hashes are distinct. Otherwise, each n-gram gets an integer sort
    key: its hash rounded down to a multiple of the word count, plus its position. Sorting makes identical n-grams
    adjacent, so words are compared only for neighbours with equal hashes.
    """
    n_words = size(words)

    def build_sort_key(ngram_hash: Column, index: Column) -> Column:
        return (
            call_function("div", shiftrightunsigned(ngram_hash, 2), n_words) * n_words
            + index
        )

    def get_ngram(key: Column) -> Column:
        return F.slice(words, (key % n_words).cast("int") + 1, _REPEAT_WORDS)

    def find_repeated_starts(keys: Column) -> Column:
        def get_starts_if_equal(key: Column, next_key: Column) -> Column:
            is_match = (next_key - key < n_words) & (
                get_ngram(key) == get_ngram(next_key)
            )
            return when(is_match, array(key % n_words, next_key % n_words))

        return flatten(
            array_compact(
                zip_with(keys, F.slice(keys, 2, n_words), get_starts_if_equal)
            )
        )

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, index: least(
                start - get(starts, index - 1), lit(_REPEAT_WORDS)
            ),
        )
        return aggregate(
            new_word_counts, lit(0).cast("long"), lambda acc, count: acc + count
        )

    def count_from_hashes(ngram_hashes: Column) -> Column:
        starts = sort_array(
            let(
                sort_array(transform(ngram_hashes, build_sort_key)),
                find_repeated_starts,
            )
        )
        return when(
            size(array_distinct(ngram_hashes)) == size(ngram_hashes), 0
        ).otherwise(let(starts, count_covered_words))

    ngram_starts = index_range(n_words - _REPEAT_WORDS + 1)
    return let(
        transform(
            ngram_starts,
            lambda start: xxhash64(F.slice(hashes, start + 1, _REPEAT_WORDS)),
        ),
        count_from_hashes,
    )
