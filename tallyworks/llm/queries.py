"""Queries that run each corpus operator on the tables in a directory and summarise the results per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    lit,
    sha2,
    size,
    sort_array,
    zeroifnull,
)

from tallyworks.llm import quality_ranker
from tallyworks.llm.decontamination import with_contamination
from tallyworks.llm.documents import in_fold, read_corpus_table
from tallyworks.llm.language_id import fit_language_tagger, with_languages
from tallyworks.llm.language_model import fit_language_model, with_log_probabilities
from tallyworks.llm.licenses import (
    SHORT_NOTICES,
    build_license_index,
    with_license_notices,
)
from tallyworks.llm.line_dedup import remove_repeated_chunks
from tallyworks.llm.mixing import assign_cyclic_weights, with_mix_copies
from tallyworks.llm.near_duplicates import with_duplicate_groups
from tallyworks.llm.paragraph_dedup import remove_repeated_paragraphs
from tallyworks.llm.quality_rules import fit_log_ratios, with_quality_verdicts
from tallyworks.operators.prefilter import bitmap_filtered_join
from tallyworks.plans.workspace import materialize

# Mixing weights, assigned cyclically to sources sorted by name.
SOURCE_WEIGHTS = (3, 1, 2)

# Minimum quality score for a document to be classified as good.
GOOD_SCORE = 0.7


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of each document and its spans. A third of the documents are held out from training."""
    docs = _documents(spark, sf_dir).withColumn("held_out", in_fold(3, 1))
    tagger = fit_language_tagger(docs.filter(~col("held_out")))
    return with_languages(docs, tagger).select(
        "doc_id", "held_out", "lang_pred", "score", "n_words", "spans"
    )


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove chunks of lines that occur earlier in the corpus from each document."""
    cleaned = remove_repeated_chunks(_documents(spark, sf_dir))
    return cleaned.select(
        "doc_id",
        "text",
        "n_lines",
        _array_size("removed_lines").alias("n_removed"),
        "removed_lines",
    )


def document_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score how likely each document is to be labelled good. Labels for a quarter of the documents are held out."""
    docs = _documents(spark, sf_dir)
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~in_fold(4, 2))
    weights = quality_ranker.fit_ranker(
        docs, quality_ranker.preferences_from_labels(labels)
    )
    scored = materialize(
        quality_ranker.with_utility(docs, weights).select("doc_id", "utility")
    )
    threshold = quality_ranker.compute_quantile_threshold(
        scored, quality_ranker.find_best_quantile(scored, labels)
    )
    score = quality_ranker.win_probability(threshold, GOOD_SCORE)
    predicted = (score >= GOOD_SCORE).cast("int")
    return scored.select(
        "doc_id",
        in_fold(4, 2).alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
        "utility",
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect license notices in each document. The base columns cover only the three short notices."""
    docs = _documents(spark, sf_dir)
    base_notices = F.filter(
        "notices", lambda notice: notice["template"] < len(SHORT_NOTICES)
    )

    def format_labels(notices: Column) -> Column:
        return array_join(sort_array(array_distinct(notices["label"])), ",")

    return with_license_notices(docs, build_license_index(docs)).select(
        "doc_id",
        "n_words",
        _array_size(base_notices).alias("n_base"),
        array_min(base_notices["first_word"]).alias("first_word"),
        array_max(base_notices["first_word"]).alias("last_word"),
        format_labels(base_notices).alias("base_labels"),
        format_labels(col("notices")).alias("labels"),
        zeroifnull(array_max("notices.score")).alias("score"),
        "notices",
    )


def document_log_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a language model, holding out a fifth from training."""
    docs = _documents(spark, sf_dir).withColumn("held_out", in_fold(5, 1))
    model = fit_language_model(docs.filter(~col("held_out")))
    return with_log_probabilities(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(model.total_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a weighted mix 1.5 times the size of the corpus."""
    docs = _documents(spark, sf_dir)
    mixed = with_mix_copies(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    sampled_words = col("size") * col("copies")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "rate",
        "copies",
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarise the matching items."""
    contamination = with_contamination(
        _documents(spark, sf_dir), read_corpus_table(spark, sf_dir, "benchmark")
    )
    items = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        sha2(items, 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles and flag each group's representative."""
    groups = with_duplicate_groups(_documents(spark, sf_dir), shingle_words=2)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def documents_without_repeated_paragraphs(
    spark: SparkSession, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate paragraphs and exact duplicate passages, keeping the first occurrence of each."""
    cleaned = remove_repeated_paragraphs(_documents(spark, sf_dir))
    counts = _array_size("removed_lines").alias("n_removed"), _array_size(
        "repeated_lines"
    ).alias("n_repeated")
    return cleaned.select(
        "doc_id", "text", "n_lines", *counts, "removed_lines", "removed_spans"
    )


def document_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's text statistics and quality flags, using documents labelled good as the trusted set."""
    docs = _documents(spark, sf_dir).select("doc_id", "text")
    is_good = col("quality") == 1
    good_labels = (
        read_corpus_table(spark, sf_dir, "labels")
        .filter(is_good)
        .select("doc_id", "quality")
        .distinct()
    )
    scored = with_quality_verdicts(
        docs,
        fit_log_ratios(
            bitmap_filtered_join(docs, good_labels, "doc_id", "left"), is_good
        ),
    )
    counts = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return scored.select("doc_id", *counts, "base_failed", "kept", "log_ratio")


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_corpus_table(spark, sf_dir, "documents")


def _array_size(array: Column | str) -> Column:
    return size(array).cast("long")
