"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input schema, passing extra columns through unchanged even if their names collide with an operator's
output columns. Every stage returns an empty DataFrame for empty input.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, struct, when

from tallyworks.llm.batches import limit_arrow_batch_size
from tallyworks.llm.decontamination import without_contaminated
from tallyworks.llm.documents import identity, read_corpus_table, drop_documents
from tallyworks.llm.language_id import fit_language_tagger, with_languages
from tallyworks.llm.line_dedup import remove_repeated_chunks
from tallyworks.llm.mixing import assign_cyclic_weights, explode_copies, with_mix_copies
from tallyworks.llm.near_duplicates import without_near_duplicates
from tallyworks.llm.queries import SOURCE_WEIGHTS
from tallyworks.plans.workspace import Workspace

# Set below 0.5 so that bilingual documents are kept.
MIN_LANGUAGE_SHARE = 0.4


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no language covering at least 40% of its words.

    The tagger is trained on rows with a ``lang`` label. If there are none, every text containing a letter is kept.
    """
    tagger = fit_language_tagger(docs)
    min_score = MIN_LANGUAGE_SHARE if tagger.languages else 0.0
    tagged = with_languages(docs.select(identity().alias("document"), "text"), tagger)
    rejected = tagged.filter((col("n_words") == 0) | (col("score") < min_score)).select(
        "document"
    )
    with Workspace(spark) as workspace, limit_arrow_batch_size(spark):
        return drop_documents(docs, workspace.result(rejected))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line chunks that duplicate earlier ones in the corpus, and update ``n_chars`` for modified texts.

    Documents left with only whitespace are dropped. Null and empty texts pass through unchanged.
    """
    is_modified = size("removed_lines") > 0
    cleaned = remove_repeated_chunks(_pack_row(docs)).filter(
        ~is_modified | col("text").rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        length = when(
            is_modified, F.length("text").cast(docs.schema["n_chars"].dataType)
        ).otherwise(col("row.n_chars"))
        cleaned = cleaned.withColumn("row", col("row").withField("n_chars", length))
    return _unpack_row(cleaned)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that share 80% of their 5-word shingles, keeping one row with the lowest ``doc_id`` per group.

    Texts without words never match other texts, so one row is kept for each of their IDs.
    """
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in ``benchmark`` passages. Texts without words are kept."""
    return without_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to match the target source weights. Texts without words are dropped.

    Adds ``copy``, a zero-based index of each document's copies, overwriting any existing column of that name.
    """
    mixed = with_mix_copies(
        _pack_row(docs, "source"), assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )
    return _unpack_row(
        explode_copies(mixed).withColumn(
            "row", col("row").withField("copy", col("copy"))
        )
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the ``documents`` table in ``sf_dir``, materializing each stage as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with Workspace(spark) as workspace:
        for stage in intermediate_stages:
            docs, previous_docs = workspace.store(stage(spark, docs, sf_dir)), docs
            workspace.release(previous_docs)
        return workspace.result(final_stage(spark, docs, sf_dir))


def _pack_row(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select an operator's input columns and pack the rest into a ``row`` struct to avoid output name collisions."""
    return docs.select(
        "doc_id",
        "text",
        *required_cols,
        struct("*").withField("text", lit("")).alias("row")
    )


def _unpack_row(packed: DataFrame) -> DataFrame:
    return packed.select(col("row").withField("text", col("text")).alias("row")).select(
        "row.*"
    )
