"""Text scoring with a hashed maximum-entropy language model trained on the whole corpus.

Texts are ASCII-lowercased, split on whitespace and terminated with an end-of-text marker. The most frequent tokens
have dedicated symbols, and all others are hashed to shared symbols by prefix and suffix. The maximum-entropy model
predicts each symbol from the preceding ones; a symbol's probability is divided among its tokens in proportion to
their smoothed counts. The vocabulary is therefore never truncated, and remains a table that grows with the corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)

from tallyworks.llm import maxent
from tallyworks.llm.batches import (
    as_lists,
    as_struct,
    concat_utf8,
    splitmix64,
    slices,
    limit_arrow_batch_size,
    split_words,
    text_udf,
)
from tallyworks.llm.documents import (
    body,
    identity,
    with_struct_fields,
    join_document_results,
)
from tallyworks.llm.expressions import ASCII_WHITESPACE
from tallyworks.operators.skew import salted_join
from tallyworks.plans.workspace import Workspace

# Additive smoothing constant, applied to every count including that of the unknown token.
SMOOTHING = 0.5

_DEDICATED_SYMBOLS = maxent.NUM_SYMBOLS // 2
_ROWS_PER_BLOCK = 256
# Looking up frequent tokens has a fixed cost per slice, so slices are larger here than elsewhere.
_SLICE_BYTES = 1 << 21

_BLOCK_SCHEMA = "block bigint, change binary, uses binary"
_SCORES_SCHEMA = "struct<n_tokens: bigint, n_known: bigint, log_counts: double, log_symbols: double, rare: array<string>>"


@dataclass(frozen=True)
class FrequentTokens:
    """Lookup table of frequent tokens and their counts, sorted by descending count and sent to every task."""

    tokens: pa.Array
    uses: np.ndarray

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's frequency rank (-1 if it is not in the table) and its symbol."""
        encoded = tokens.dictionary_encode()
        vocabulary = encoded.dictionary
        vocab_ids = encoded.indices.to_numpy()
        ranks = pc.index_in(vocabulary, self.tokens).fill_null(-1).to_numpy()
        symbols = np.where(
            (ranks >= 0) & (ranks < _DEDICATED_SYMBOLS),
            ranks,
            _assign_shared_symbols(vocabulary),
        )
        return ranks.take(vocab_ids), symbols.take(vocab_ids)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` holds each training ``token`` and its count (``uses``); end-of-text is ``""``."""

    counts: DataFrame
    total_tokens: int
    distinct_tokens: int
    frequent: FrequentTokens
    symbol_mass: np.ndarray
    weights: maxent.Weights


def fit_language_model(
    docs: DataFrame,
    *,
    rounds: int = 3,
    tokens_per_shard: int = 3_000_000,
    frequent_tokens: int = 200_000,
) -> LanguageModel:
    """Count all tokens in ``docs`` and train the model on them for one epoch.

    The documents are split by hash into ``rounds`` subsets. In each round, tasks start from the current weights and
    train on a shard of about ``tokens_per_shard`` tokens each; their weight deltas are then averaged. The counts of
    at most ``frequent_tokens`` tokens are sent to every task, and the rest are joined in at scoring time.
    Empty input gives a model with an empty vocabulary and a uniform distribution over symbols.
    """
    texts = docs.select(xxhash64("doc_id", "text").alias("draw"), body().alias("text"))
    with Workspace(docs.sparkSession) as workspace, limit_arrow_batch_size(
        docs.sparkSession
    ):
        partial_counts = texts.select("text").mapInArrow(
            _count_tokens, "token string, uses bigint"
        )
        counts = workspace.result(
            partial_counts.groupBy("token").agg(F.sum("uses").alias("uses"))
        )
        total_tokens, distinct_tokens, frequent = _summarise_counts(
            counts, frequent_tokens
        )
        dedicated_tokens = FrequentTokens(
            pa.concat_arrays([frequent.tokens[:_DEDICATED_SYMBOLS]]),
            frequent.uses[:_DEDICATED_SYMBOLS],
        )
        symbol_mass = _compute_symbol_mass(counts, dedicated_tokens)
        weights = maxent.init_unigram_weights(symbol_mass)
        num_shards = max(math.ceil(total_tokens / rounds / tokens_per_shard), 1)
        shard_id = pmod(xxhash64("draw"), lit(num_shards)).cast("int")
        for round_index in range(rounds):
            shards = texts.filter(
                pmod("draw", lit(rounds)) == round_index
            ).repartitionById(num_shards, shard_id)
            _train_round(
                workspace,
                shards.sortWithinPartitions("draw").select("text"),
                dedicated_tokens,
                weights,
            )
    return LanguageModel(
        counts, total_tokens, distinct_tokens, frequent, symbol_mass, weights
    )


def with_log_probabilities(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each text's log10 probability under the full model (``score``) and its unigram counts (``unigram_score``).

    Also adds ``n_tokens``, ``n_known`` (the number of those tokens seen in training) and the model's
    ``perplexity``. A null or empty text is scored as a single end-of-text marker.
    """
    frequent = model.frequent
    weights = model.weights
    log_mass = np.log10(model.symbol_mass)
    log_counts_by_rank = np.append(
        np.log10(frequent.uses + SMOOTHING), math.log10(SMOOTHING)
    )

    def score_without_rare_counts(texts: pa.Array) -> pa.Array:
        tokens, lengths = _tokenize(texts)
        ranks, symbols = frequent.look_up(tokens)
        row_ids = np.repeat(np.arange(len(texts)), lengths)
        rare_indices = np.flatnonzero(ranks < 0)
        return as_struct(
            n_tokens=lengths,
            n_known=lengths - np.bincount(row_ids[rare_indices], minlength=len(texts)),
            log_counts=np.bincount(row_ids, log_counts_by_rank[ranks]),
            log_symbols=np.bincount(
                row_ids,
                maxent.log10_probabilities(weights, symbols, lengths)
                - log_mass[symbols],
            ),
            rare=as_lists(tokens.take(rare_indices), row_ids[rare_indices], len(texts)),
        )

    texts = docs.select(identity().alias("document"), body().alias("text"))
    scored = with_struct_fields(
        texts, text_udf(score_without_rare_counts, _SCORES_SCHEMA, _SLICE_BYTES)("text")
    ).drop("text")
    with Workspace(docs.sparkSession) as workspace, limit_arrow_batch_size(
        docs.sparkSession
    ):
        scored = workspace.store(
            scored.withColumn("row", monotonically_increasing_id())
        )
        # Rare tokens were scored as unknown, so correct the scores of those seen in training.
        known_rare_tokens = salted_join(
            scored.select("row", explode("rare").alias("token")), model.counts, "token"
        )
        correction = F.sum(log10(1 + col("uses") / SMOOTHING))
        corrections = known_rare_tokens.groupBy("row").agg(
            count("*").alias("n_rare_known"), correction.alias("gain")
        )
        log_counts = col("log_counts") + zeroifnull("gain")
        log_total = math.log10(
            model.total_tokens + SMOOTHING * (model.distinct_tokens + 1)
        )
        results = scored.join(corrections, "row", "left").select(
            "document",
            "n_tokens",
            (col("n_known") + zeroifnull("n_rare_known")).alias("n_known"),
            (log_counts - col("n_tokens") * log_total).alias("unigram_score"),
            (log_counts + col("log_symbols")).alias("score"),
        )
        results = results.withColumn(
            "perplexity", F.pow(10, -col("score") / col("n_tokens"))
        )
        return join_document_results(
            docs, workspace.result(results.dropDuplicates(["document"]))
        )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all tokens and the token count of each text."""
    words = split_words(pc.ascii_lower(texts), ASCII_WHITESPACE).with_end_marks()
    return words.strings(), words.counts


def _assign_shared_symbols(tokens: pa.Array) -> np.ndarray:
    """Hash each token's first two bytes to a symbol class, and its last two bytes to an index within that class."""
    data, starts = concat_utf8(tokens)
    preceding_byte_pairs = np.ndarray(
        len(data) + 2, "<u2", b"  " + data + b" ", strides=(1,)
    )
    affixes = np.array(
        [preceding_byte_pairs[starts[:-1] + 2], preceding_byte_pairs[starts[1:] - 1]],
        np.uint64,
    )
    prefix_hashes, suffix_hashes = splitmix64(affixes * (np.diff(starts) > 1))
    num_classes = (maxent.NUM_SYMBOLS - _DEDICATED_SYMBOLS) // maxent.WIDTH
    return _DEDICATED_SYMBOLS + (
        prefix_hashes % num_classes * maxent.WIDTH + suffix_hashes % maxent.WIDTH
    ).astype(np.int64)


def _iter_token_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    return (
        _tokenize(batch["text"][rows])
        for batch in batches
        for rows in slices(batch["text"], size=_SLICE_BYTES)
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(tokens.value_counts().flatten(), ["token", "uses"])
        for tokens, _ in _iter_token_slices(batches)
    )


def _summarise_counts(
    counts: DataFrame, max_frequent: int
) -> tuple[int, int, FrequentTokens]:
    """Return the total and distinct token counts, and the frequent tokens selected using a log-scale histogram."""
    bins = counts.groupBy(floor(8 * log2("uses")).alias("bin"))
    histogram = bins.agg(
        count("*").alias("tokens"),
        F.sum("uses").alias("uses"),
        F.max("uses").alias("most"),
    )
    total_tokens = distinct_tokens = count_threshold = 0
    for row in sorted(histogram.collect(), reverse=True):
        total_tokens = total_tokens + row.uses
        distinct_tokens = distinct_tokens + row.tokens
        if distinct_tokens > max_frequent:
            count_threshold = max(count_threshold, row.most)
    frequent = (
        counts.filter(col("uses") > count_threshold)
        .toArrow()
        .sort_by([("uses", "descending"), ("token", "ascending")])
    )
    return (
        total_tokens,
        distinct_tokens,
        FrequentTokens(frequent["token"].combine_chunks(), frequent["uses"].to_numpy()),
    )


def _compute_symbol_mass(counts: DataFrame, frequent: FrequentTokens) -> np.ndarray:
    """Sum the smoothed token counts for each symbol, including one unknown token per symbol."""
    symbol = text_udf(lambda tokens: pa.array(frequent.look_up(tokens)[1]), "bigint")(
        "token"
    )
    symbol_mass = np.full(maxent.NUM_SYMBOLS, SMOOTHING)
    for symbol_id, smoothed_count in (
        counts.groupBy(symbol).agg(F.sum(col("uses") + SMOOTHING)).collect()
    ):
        symbol_mass[symbol_id] += smoothed_count
    return symbol_mass


def _train_round(
    workspace: Workspace,
    shards: DataFrame,
    frequent: FrequentTokens,
    weights: maxent.Weights,
) -> None:
    """Train a copy of ``weights`` on each partition of ``shards``, then apply the averaged deltas in place."""
    num_blocks = maxent.BUCKETS // _ROWS_PER_BLOCK

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_weights = maxent.Weights(
            weights.bias, weights.rows.copy(), weights.uses.copy()
        )
        for tokens, lengths in _iter_token_slices(batches):
            maxent.train_epoch(local_weights, frequent.look_up(tokens)[1], lengths)
        for block_id in range(num_blocks):
            rows = slice(block_id * _ROWS_PER_BLOCK, (block_id + 1) * _ROWS_PER_BLOCK)
            yield _serialize_block(
                block_id,
                local_weights.rows[rows] - weights.rows[rows],
                local_weights.uses[rows] - weights.uses[rows],
            )

    deltas = (
        shards.mapInArrow(train_shard, _BLOCK_SCHEMA)
        .groupBy("block")
        .applyInArrow(_average_weight_deltas, _BLOCK_SCHEMA)
    )
    for block_id, delta, usage_counts in workspace.store(deltas).collect():
        weights.rows.reshape(num_blocks, -1)[block_id] += np.frombuffer(
            delta, np.float16
        )
        weights.uses.reshape(num_blocks, -1)[block_id] += np.frombuffer(usage_counts)


def _average_weight_deltas(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Average one block's deltas across shards, weighting each row by its usage count in the shard."""
    weighted_sum = np.zeros((_ROWS_PER_BLOCK, maxent.WIDTH))
    total_counts = np.zeros((_ROWS_PER_BLOCK, 1))
    num_shards = 0
    for batch in batches:
        for delta, usage_counts in zip(
            batch["change"].to_pylist(), batch["uses"].to_pylist()
        ):
            shard_counts = np.frombuffer(usage_counts).reshape(total_counts.shape)
            weighted_sum += (
                np.frombuffer(delta, np.float16).reshape(weighted_sum.shape)
                * shard_counts
            )
            total_counts += shard_counts
            num_shards += 1
    yield _serialize_block(
        key[0].as_py(),
        weighted_sum / np.maximum(total_counts, 1),
        total_counts // num_shards,
    )


def _serialize_block(
    block_id: int, delta: np.ndarray, usage_counts: np.ndarray
) -> pa.RecordBatch:
    delta_fp16 = delta.astype(np.float16)
    return pa.record_batch(
        {
            "block": [block_id],
            "change": [delta_fp16.tobytes()],
            "uses": [usage_counts.tobytes()],
        }
    )
