"""Word-level language identification with a linear-chain conditional random field.

A word's features are its affixes, character n-grams and lexicon membership. Learned transitions encourage adjacent
words to share a label, so code-switched text is segmented into spans instead of getting a single ambiguous label.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    create_map,
    explode,
    length,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    sequence,
    substring,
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
from tallyworks.llm.crf import forward_backward
from tallyworks.llm.documents import body, with_struct_fields
from tallyworks.llm.expressions import NON_ALPHANUMERIC
from tallyworks.plans.barriers import with_columns_evaluated_once
from tallyworks.plans.workspace import Workspace

UNDETERMINED = "und"

# Limits the size of the training sample and of the model, which is sent to every task.
MAX_LANGUAGES = 200

_SEPARATORS = NON_ALPHANUMERIC + string.digits
_NUM_BUCKETS = 1 << 16
_MAX_NGRAM_LENGTH = 3
_PASSAGE_CHARACTERS = 200
_CHAINS_PER_UPDATE = 64
_FEATURE_RATE, _TRANSITION_RATE = 0.1, 1.0
# Texts are tagged in consecutive sequences of this many words, which caps the inference steps for long texts.
_CHAIN_WORDS = 128

_TAGS_SCHEMA = """struct<
    lang_pred: string, score: double, n_words: bigint,
    spans: array<struct<lang: string, start: bigint, end: bigint>>>"""


@dataclass(frozen=True)
class LanguageTagger:
    """CRF parameters. ``weights`` has a row per language: one value per hashed feature, then one per lexicon."""

    languages: list[str]
    lexicons: list[pa.Array]
    weights: np.ndarray
    transitions: np.ndarray


def fit_language_tagger(
    labelled_docs: DataFrame,
    *,
    passages_per_language: int = 1000,
    lexicon_size: int = 10_000,
    epochs: int = 3,
) -> LanguageTagger:
    """Train a tagger on the ``text`` and ``lang`` columns, ignoring rows with a null ``lang`` or no letters.

    Lexicons are built from all rows: each holds the words with a relative frequency of at least ``1 / lexicon_size``
    in its language. The weights are fitted on a sample of at most ``passages_per_language`` passages of 200
    characters, drawn uniformly from across all texts. Passages are randomly concatenated into code-switched
    sequences, so document-level labels are enough to learn the transitions.
    """
    texts = labelled_docs.select(
        col("lang").cast("string"), make_valid_utf8(body()).alias("text")
    )
    texts = texts.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    text_sizes = texts.select(
        "lang",
        xxhash64("text"),
        ceil(length("text") / _PASSAGE_CHARACTERS).alias("passages"),
    )
    passage_counts = dict(
        text_sizes.distinct()
        .groupBy("lang")
        .agg(F.sum("passages"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(passage_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")

    languages = sorted(passage_counts)
    weights = np.zeros((len(languages), _NUM_BUCKETS + len(languages)), np.float32)
    lexicons = _build_lexicons(texts, languages, lexicon_size)
    tagger = LanguageTagger(
        languages, lexicons, weights, np.zeros((len(languages), len(languages)))
    )
    if len(languages) > 1:
        sample = _sample_passages(texts, passage_counts, passages_per_language)
        labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()
        _fit_weights(tagger, sample["passage"].combine_chunks(), labels, epochs)
    return tagger


def with_languages(docs: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """Predict the language of every word in each document. Only the ``text`` column is read.

    Adds ``lang_pred``, the language with the largest expected fraction of the words (ties are broken by name);
    that fraction as ``score``; ``n_words``, the number of words containing a letter; and ``spans``, the
    single-language segments as zero-based, end-exclusive character offsets. A text that is null or has no letters
    is ``und`` with score 0 and no spans, as is every text if the tagger has no languages.
    """
    return with_struct_fields(
        docs,
        text_udf(lambda texts: _tag_languages(tagger, texts), _TAGS_SCHEMA)(
            make_valid_utf8(body())
        ),
    )


def _build_lexicons(
    texts: DataFrame, languages: list[str], lexicon_size: int
) -> list[pa.Array]:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                lang_texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for rows in slices(lang_texts, size=1 << 21):
                    partial_counts = pc.utf8_lower(
                        split_words(lang_texts[rows], _SEPARATORS).strings()
                    ).value_counts()
                    yield pa.record_batch(
                        [
                            pa.repeat(lang, len(partial_counts)),
                            *partial_counts.flatten(),
                        ],
                        ["lang", "word", "uses"],
                    )

    counts = texts.mapInArrow(count_words, "lang string, word string, uses bigint")
    with Workspace(texts.sparkSession) as workspace, limit_arrow_batch_size(
        texts.sparkSession
    ):
        # Exclude words seen only once or twice, which would just leak the labels of the training passages.
        counts = workspace.store(
            counts.groupBy("lang", "word")
            .agg(F.sum("uses").alias("uses"))
            .filter(col("uses") > 2)
        )
        totals = broadcast(counts.groupBy("lang").agg(F.sum("uses").alias("total")))
        frequent = counts.join(totals, "lang").filter(
            col("uses") >= col("total") / lexicon_size
        )
        lexicon_table = frequent.select("lang", "word").toArrow()
    return [
        lexicon_table["word"]
        .filter(pc.equal(lexicon_table["lang"], lang))
        .combine_chunks()
        for lang in languages
    ]


def _sample_passages(
    texts: DataFrame, passage_counts: dict[str, int], sample_size: int
) -> pa.Table:
    """Select the ``sample_size`` passages with the lowest hash in each language. Duplicate texts count once."""
    starts = explode(sequence(lit(1), length("text"), lit(_PASSAGE_CHARACTERS)))
    sample_key = pmod(xxhash64("text_hash", "start"), lit(1 << 53)) / (1 << 53)
    candidates = (
        with_columns_evaluated_once(texts, text_hash=xxhash64("text"))
        .withColumn("start", starts)
        .withColumn("draw", sample_key)
    )
    sample_rates = create_map(
        *(
            lit(item)
            for lang, count in passage_counts.items()
            for item in (lang, 2 * sample_size / count)
        )
    )
    oversampled = candidates.filter(col("draw") < sample_rates[col("lang")])
    passages = oversampled.select(
        "lang",
        "draw",
        substring("text", col("start"), _PASSAGE_CHARACTERS).alias("passage"),
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw", "passage"))
    sample = (
        passages.distinct().withColumn("rank", rank).filter(col("rank") <= sample_size)
    )
    return sample.toArrow().sort_by([("lang", "ascending"), ("rank", "ascending")])


def _fit_weights(
    tagger: LanguageTagger, passages: pa.Array, labels: np.ndarray, epochs: int
) -> None:
    """Fit ``tagger`` in place with AdaGrad, maximizing conditional likelihood on sequences of about two passages."""
    rng = np.random.default_rng(0)
    param_groups = (tagger.weights, _FEATURE_RATE), (
        tagger.transitions,
        _TRANSITION_RATE,
    )
    optimizer_state = [
        (params, np.ones_like(params), learning_rate)
        for params, learning_rate in param_groups
    ]
    for _ in range(epochs):
        num_batches = max(len(passages) // (2 * _CHAINS_PER_UPDATE), 8)
        for batch_indices in filter(
            len, np.array_split(rng.permutation(len(passages)), num_batches)
        ):
            tokens = _Tokens(tagger, passages.take(batch_indices))
            targets = labels[batch_indices][tokens.owners]
            sequence_ids = np.cumsum(rng.random(len(batch_indices)) < 0.5)[
                tokens.owners
            ]
            marginals, expected = forward_backward(
                tokens.scores(), tagger.transitions, np.bincount(sequence_ids)
            )
            same_sequence = sequence_ids[1:] == sequence_ids[:-1]
            observed = np.zeros_like(expected)
            np.add.at(
                observed, (targets[:-1][same_sequence], targets[1:][same_sequence]), 1
            )
            gradients = (
                tokens.by_feature(np.eye(len(expected))[targets] - marginals),
                observed - expected,
            )
            for (params, squared_grad_sum, learning_rate), gradient in zip(
                optimizer_state, gradients
            ):
                squared_grad_sum += gradient**2
                params += learning_rate * gradient / np.sqrt(squared_grad_sum)


class _Tokens:
    """The words in a batch of texts that contain a letter, with features extracted once per distinct word."""

    def __init__(self, tagger: LanguageTagger, texts: pa.Array):
        self._weights = tagger.weights
        self.words: Words = split_words(texts, _SEPARATORS)
        encoded = self.words.strings().dictionary_encode()
        vocabulary = pc.utf8_lower(encoded.dictionary)
        vocab_ids = encoded.indices.to_numpy()
        self._distinct = len(vocabulary)
        self._holders, self._features, has_letter = _extract_word_features(
            vocabulary, tagger.lexicons
        )
        self.places = np.flatnonzero(has_letter[vocab_ids])
        self.owners = self.words.owners()[self.places]
        self._entries = vocab_ids[self.places]

    def scores(self) -> np.ndarray:
        """Return each token's emission score for each language."""
        word_scores = [
            np.bincount(self._holders, row.take(self._features), self._distinct)
            for row in self._weights
        ]
        return np.array(word_scores, float).take(self._entries, axis=1).T

    def by_feature(self, errors: np.ndarray) -> np.ndarray:
        """Sum per-token errors by language and feature."""
        word_errors = (
            np.bincount(self._entries, column, self._distinct) for column in errors.T
        )
        return np.array(
            [
                np.bincount(self._features, sums[self._holders], self._weights.shape[1])
                for sums in word_errors
            ]
        )


def _extract_word_features(
    vocabulary: pa.Array, lexicons: list[pa.Array]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of word indices and feature indices, and a mask of the words containing a letter."""
    code_points = np.frombuffer(
        concat_utf8(vocabulary)[0].replace(b" ", b"").decode().encode("utf-32-le"),
        "<u4",
    )
    lengths = pc.utf8_length(vocabulary).to_numpy()
    word_ids, positions = expand_counts(lengths)
    remaining = lengths[word_ids] - positions
    feature_word_ids, feature_ids = [], []
    ngram_hashes = np.zeros(len(code_points), np.uint64)
    for size in range(1, _MAX_NGRAM_LENGTH + 1):
        ngram_hashes = splitmix64(ngram_hashes + np.roll(code_points, 1 - size))
        is_ngram = remaining >= size
        is_prefix = (remaining >= size) & (positions == 0)
        is_suffix = remaining == size
        for feature_type, indices in enumerate(
            map(np.flatnonzero, (is_ngram, is_prefix, is_suffix))
        ):
            feature_word_ids.append(word_ids[indices])
            feature_ids.append(
                (
                    (ngram_hashes[indices] >> np.uint64(20 * feature_type))
                    & np.uint64(_NUM_BUCKETS - 1)
                ).astype(np.intp)
            )
    for lexicon_id, lexicon in enumerate(lexicons):
        feature_word_ids.append(
            np.flatnonzero(pc.is_in(vocabulary, lexicon).to_numpy(zero_copy_only=False))
        )
        feature_ids.append(
            np.full(len(feature_word_ids[-1]), _NUM_BUCKETS + lexicon_id)
        )
    has_letter = (
        np.bincount(
            word_ids[np.strings.isalpha(code_points.view("<U1"))],
            minlength=len(vocabulary),
        )
        > 0
    )
    return np.concatenate(feature_word_ids), np.concatenate(feature_ids), has_letter


def _tag_languages(tagger: LanguageTagger, texts: pa.Array) -> pa.Array:
    tokens = _Tokens(tagger, texts)
    label_names = pa.array([*tagger.languages, UNDETERMINED])
    word_counts = np.bincount(tokens.owners, minlength=len(texts))
    if tagger.languages:
        row_ids, sequence_indices = expand_counts(-(-word_counts // _CHAIN_WORDS))
        lengths = np.minimum(
            word_counts[row_ids] - sequence_indices * _CHAIN_WORDS, _CHAIN_WORDS
        )
        marginals, _ = forward_backward(tokens.scores(), tagger.transitions, lengths)
        labels = marginals.argmax(axis=1)
    else:
        marginals, labels = np.zeros((len(tokens.owners), 1)), np.zeros(0, np.intp)
    expected_counts = np.array(
        [np.bincount(tokens.owners, column, len(texts)) for column in marginals.T]
    )
    lang_fractions = expected_counts / np.maximum(word_counts, 1)
    return as_struct(
        lang_pred=label_names.take(
            np.where(
                word_counts > 0, lang_fractions.argmax(axis=0), len(label_names) - 1
            )
        ),
        # Round off floating-point noise, which depends on the other texts in the slice.
        score=lang_fractions.max(axis=0).round(9),
        n_words=word_counts,
        spans=_build_spans(tokens, labels, label_names, len(texts)),
    )


def _build_spans(
    tokens: _Tokens, labels: np.ndarray, label_names: pa.Array, num_rows: int
) -> pa.Array:
    span_keys = tokens.owners[: len(labels)] * len(label_names) + labels
    first_tokens = np.flatnonzero(np.diff(span_keys, prepend=-1))
    last_tokens = np.flatnonzero(np.diff(span_keys, append=-1))
    row_ids = tokens.owners[first_tokens]
    words = tokens.words
    continuation_offsets = np.flatnonzero(words.data & 0xC0 == 0x80)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    text_offsets = to_char_offsets(words.text_starts[row_ids])
    starts = words.starts[tokens.places[first_tokens]]
    ends = words.ends[tokens.places[last_tokens]]
    spans = as_struct(
        lang=label_names.take(labels[first_tokens]),
        start=to_char_offsets(starts) - text_offsets,
        end=to_char_offsets(ends) - text_offsets,
    )
    return as_lists(spans, row_ids, num_rows)
