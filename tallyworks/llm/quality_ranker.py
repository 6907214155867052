"""Quality scores learned from pairwise document preferences using the Bradley-Terry model.

Each text has a utility, a linear function of its hashed features, and the probability that one text is preferred
to another is the logistic function of the difference. Utilities only rank texts, so the threshold between good and
bad is set at a quantile of the corpus.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    exp,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    stack,
    xxhash64,
)

from tallyworks.llm.batches import (
    count_codes_by_row,
    concat_utf8,
    splitmix64,
    slices,
    split_words,
    text_udf,
)
from tallyworks.llm.documents import body
from tallyworks.llm.expressions import ASCII_WHITESPACE
from tallyworks.plans.workspace import Workspace

# Maximum number of preference pairs used for training. Limits the size of the id broadcast.
MAX_PAIRS = 12_000

_NUM_BUCKETS = 1 << 17
_PAIRS_PER_SHARD = 1_000
_GRADIENT_STEPS = 150
_REG_PARAM = 1e-4
# Resolution and clipping bound of the histogram of all utilities used to compute quantiles.
_BINS_PER_UNIT = 100
_MAX_UTILITY = 100


@dataclass(frozen=True)
class Threshold:
    """The minimum ``utility`` required to keep a text, and the fraction of the corpus below it."""

    utility: float
    quantile: float


def preferences_from_labels(
    labels: DataFrame, *, pairs_per_doc: int = 4, max_pairs: int = MAX_PAIRS
) -> DataFrame:
    """Build ``doc_id`` pairs of a ``winner`` (``quality`` 1) and a ``loser`` (``quality`` 0).

    Each majority-class document appears in about ``pairs_per_doc`` pairs, up to ``max_pairs`` pairs in total.
    Rows with a null id or any other quality are ignored. Returns no pairs if either class is empty.
    """

    def sample_indexed_ids(quality: int, role: str) -> DataFrame:
        ids = (
            labels.filter(col("quality") == quality)
            .select(col("doc_id").alias(role))
            .dropna()
        )
        sampled = ids.distinct().orderBy(xxhash64(role), role).limit(max_pairs)
        return sampled.withColumn(
            f"{role}_number",
            row_number().over(Window.orderBy(xxhash64(role), role)) - 1,
        )

    winners = sample_indexed_ids(1, "winner")
    losers = sample_indexed_ids(0, "loser")
    class_sizes = {"winner": winners.count(), "loser": losers.count()}
    minority, majority = sorted(class_sizes, key=class_sizes.get)
    index_pairs = labels.sparkSession.range(
        min(pairs_per_doc * class_sizes[majority], max_pairs)
        if class_sizes[minority]
        else 0
    ).select(
        (col("id") % max(class_sizes[majority], 1)).alias(f"{majority}_number"),
        pmod(xxhash64("id"), lit(max(class_sizes[minority], 1))).alias(
            f"{minority}_number"
        ),
    )
    pairs = index_pairs.join(broadcast(winners), "winner_number").join(
        broadcast(losers), "loser_number"
    )
    return pairs.select("winner", "loser")


def fit_ranker(
    docs: DataFrame, preferences: DataFrame, *, max_pairs: int = MAX_PAIRS
) -> np.ndarray:
    """Fit feature weights on a sample of at most ``max_pairs`` (``winner``, ``loser``) id pairs.

    Each shard of about 1,000 pairs minimises the logistic loss on its feature differences, and the weights are averaged
    across shards. Pairs referencing a missing document are skipped. If an id has several texts, the lexicographically
    smallest is used. All weights are 0 if there are no pairs.
    """
    with Workspace(docs.sparkSession) as workspace:
        distinct_pairs = preferences.select(
            "winner", "loser", xxhash64("winner", "loser").alias("pair")
        ).distinct()
        pairs = workspace.store(distinct_pairs.orderBy("pair").limit(max_pairs))
        n_shards = max(-(-pairs.count() // _PAIRS_PER_SHARD), 1)
        pair_members = pairs.select(
            "pair",
            stack(lit(2), "winner", lit(1), "loser", lit(-1)).alias("doc_id", "sign"),
        )
        training_docs = docs.select("doc_id", body().alias("text")).join(
            broadcast(pair_members), "doc_id", "left_semi"
        )
        texts = (
            training_docs.groupBy("doc_id")
            .agg(F.min("text").alias("text"))
            .join(broadcast(pair_members), "doc_id")
        )
        sharded = texts.withColumn(
            "shard", pmod("pair", lit(n_shards)).cast("int")
        ).repartitionById(n_shards, "shard")
        shard_weights = sharded.groupBy("shard").applyInArrow(
            _fit_shard, "feature bigint, weight float"
        )
        mean_weights = (
            shard_weights.groupBy("feature")
            .agg((F.sum("weight") / n_shards).alias("weight"))
            .toArrow()
        )
    weights = np.zeros(_NUM_BUCKETS, np.float32)
    weights[mean_weights["feature"].to_numpy()] = mean_weights["weight"].to_numpy()
    return weights


def with_utility(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add a ``utility`` column computed over the full text. Null text is treated as empty."""

    def compute_utilities(texts: pa.Array) -> pa.Array:
        text_indices, features, values = _features(texts)
        return pa.array(
            np.bincount(text_indices, weights[features] * values, len(texts)),
            pa.float64(),
        )

    return docs.withColumn("utility", text_udf(compute_utilities, "double")(body()))


def compute_quantile_threshold(scored: DataFrame, quantile: float) -> Threshold:
    """Return the highest threshold with at most a ``quantile`` fraction of rows below it. Ties are never split."""
    thresholds, stats = _compute_candidate_thresholds(scored, rows=lit(True))
    quantiles = stats["rows"] / max(stats["rows"][-1], 1)
    index = np.searchsorted(quantiles, quantile, side="right") - 1
    return Threshold(float(thresholds[index]), float(quantiles[index]))


def find_best_quantile(scored: DataFrame, labels: DataFrame) -> float:
    """Return the fraction of ``scored`` rows to reject that minimises classification errors on ``labels``.

    Ties are broken by the widest gap between utilities. Returns 0 if there are no negative labels.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    labelled = scored.select("doc_id", "utility").join(valid_labels, "doc_id", "left")
    thresholds, stats = _compute_candidate_thresholds(
        labelled, rows=lit(True), good=col("quality") == 1, bad=col("quality") == 0
    )
    if not stats["bad"][-1]:
        return 0.0
    error_counts = stats["good"] + stats["bad"][-1] - stats["bad"]
    best_index = np.lexsort((-stats["gap"], error_counts))[0]
    return float(stats["rows"][best_index] / stats["rows"][-1])


def win_probability(threshold: Threshold, score_at_threshold: float = 0.5) -> Column:
    """Map ``utility`` to a logistic score from 0 to 1 that equals ``score_at_threshold`` at the threshold."""
    odds_against = (
        exp(threshold.utility - col("utility"))
        * (1 - score_at_threshold)
        / score_at_threshold
    )
    return 1 / (1 + odds_against)


def _compute_candidate_thresholds(
    scored: DataFrame, **conditions: Column
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return the midpoints between non-empty bins, with each one's ``gap`` and per-condition row counts below it."""
    clipped = greatest(least("utility", lit(_MAX_UTILITY)), lit(-_MAX_UTILITY))
    bins = scored.groupBy(floor(clipped * _BINS_PER_UNIT).alias("bin"))
    histogram = (
        bins.agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
        .toArrow()
        .sort_by("bin")
    )
    centres = (histogram["bin"].to_numpy() + 0.5) / _BINS_PER_UNIT
    padded = np.concatenate(
        [[centres.min(initial=0) - 2], centres, [centres.max(initial=0) + 2]]
    )
    cumulative_counts = {
        name: np.cumulative_sum(histogram[name].to_numpy(), include_initial=True)
        for name in conditions
    }
    return (padded[:-1] + padded[1:]) / 2, cumulative_counts | {"gap": np.diff(padded)}


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse COO matrix (rows, features, values) of square-rooted relative frequencies per feature group."""
    words = split_words(pc.ascii_lower(texts), ASCII_WHITESPACE)
    text_indices = words.owners()
    hashes = words.hashes()
    rows = np.arange(len(texts))
    buffer, byte_offsets = concat_utf8(texts)
    same_text = text_indices[1:] == text_indices[:-1]
    bigram_rows, _, bigram_counts = count_codes_by_row(
        text_indices[1:][same_text], (splitmix64(hashes[:-1]) + hashes[1:])[same_text]
    )
    feature_groups = [
        (text_indices, hashes),
        (text_indices, np.minimum(words.ends - words.starts, 30)),
        (np.repeat(rows, np.diff(byte_offsets)), np.frombuffer(buffer, np.uint8)),
        # Bigram repetition counts and text length, both log-scaled.
        (
            np.repeat(bigram_rows, bigram_counts),
            np.repeat(np.log2(bigram_counts), bigram_counts),
        ),
        (rows, np.log2(words.counts + 1)),
    ]
    entries = []
    for group_index, (group_rows, codes) in enumerate(feature_groups):
        entry_rows, entry_codes, counts = count_codes_by_row(group_rows, codes)
        features = splitmix64(
            entry_codes * np.uint64(len(feature_groups)) + np.uint64(group_index)
        ) & np.uint64(_NUM_BUCKETS - 1)
        entries.append(
            (
                entry_rows,
                features.astype(np.intp),
                np.sqrt(counts / np.bincount(entry_rows, counts)[entry_rows]),
            )
        )
    return tuple(map(np.concatenate, zip(*entries)))


def _fit_shard(shard: pa.Table) -> pa.Table:
    """Minimise the L2-regularised logistic loss on one shard's pairs using Nesterov accelerated gradient descent."""
    shard = shard.sort_by([("pair", "ascending"), ("sign", "ascending")])
    _, row_to_pair, pair_sizes = np.unique(
        shard["pair"].to_numpy(), return_inverse=True, return_counts=True
    )
    signs = shard["sign"].to_numpy() * (pair_sizes[row_to_pair] == 2)
    texts = shard["text"].combine_chunks()
    entries = []
    for rows in slices(texts):
        text_indices, features, values = _features(texts[rows])
        entries.append(
            (
                row_to_pair[rows][text_indices],
                features,
                values * signs[rows][text_indices],
            )
        )
    pairs, features, values = map(np.concatenate, zip(*entries))

    # The curvature of the loss is bounded by a quarter of the mean squared norm of the feature differences.
    step_size = 1 / (np.square(values).sum() / len(pair_sizes) / 4 + _REG_PARAM)
    weights = lookahead = np.zeros(_NUM_BUCKETS)
    for iteration in range(_GRADIENT_STEPS):
        margins = np.bincount(pairs, lookahead.take(features) * values, len(pair_sizes))
        residuals = (1 - np.tanh(margins / 2)) / 2
        gradient = _REG_PARAM * lookahead - np.bincount(
            features, residuals.take(pairs) * values, _NUM_BUCKETS
        ) / len(pair_sizes)
        weights, previous_weights = lookahead - step_size * gradient, weights
        lookahead = weights + iteration / (iteration + 3) * (weights - previous_weights)
    nonzero_features = np.flatnonzero(weights)
    return pa.table(
        {
            "feature": nonzero_features,
            "weight": weights[nonzero_features].astype(np.float32),
        }
    )
