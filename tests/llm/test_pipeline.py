"""Test the corpus pipeline per stage and end to end. The injected texts are synthetic."""

import shutil
from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tallyworks.plans.workspace import materialize
from tests.llm.corpus import CLASHING_COLUMNS, collect_by_id
from tests.support import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def iter_stage_outputs(spark, docs, tables_dir):
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
        yield name, docs


def test_each_stage_removes_expected_content(
    spark, sample_tables, sample_documents, draw
):
    english_words = [
        word
        for row in sample_documents.values()
        if row["lang"] == "en"
        for word in row["text"].split()
    ]

    def generate_text(num_words):
        return " ".join(draw.choices(english_words, k=num_words))

    block = "\n".join(generate_text(12) for _ in range(30))
    essay = generate_text(300)
    benchmark_text = pq.read_table(f"{sample_tables}/benchmark.parquet")["text"][
        2
    ].as_py()
    injected = {
        5001: "404 - 500",
        5002: f"{generate_text(80)}\n{block}",
        5003: f"{generate_text(40)}\n{generate_text(40)}\n{block}\n{generate_text(20)}",
        5004: essay,
        5005: f"{essay} {generate_text(5)}",
        5006: f"{generate_text(100)} {benchmark_text}",
    }
    injected_df = create_df(
        spark,
        [(n, text, "en", "src1", len(text)) for n, text in injected.items()],
        DOCUMENTS_SCHEMA,
    )
    docs = spark.read.parquet(f"{sample_tables}/documents.parquet").union(injected_df)
    *filter_outputs, (_, mixed_df) = iter_stage_outputs(spark, docs, sample_tables)
    assert all(df.dtypes == docs.dtypes for _, df in filter_outputs)
    lang_filtered, line_deduped, doc_deduped, decontaminated = (
        collect_by_id(df) for _, df in filter_outputs
    )

    assert (
        injected.keys() - lang_filtered.keys() == {5001}
        and len(sample_documents.keys() - lang_filtered.keys()) <= 2
    )
    assert (
        line_deduped[5002].text == injected[5002]
        and line_deduped[5003].text.count("\n") < 15
    )
    assert all(row.n_chars == len(row.text) for row in line_deduped.values())
    assert injected.keys() - doc_deduped.keys() == {5001, 5005}
    assert injected.keys() - decontaminated.keys() == {5001, 5005, 5006} and len(
        decontaminated
    ) > 0.85 * len(sample_documents)
    sampled_rows = mixed_df.collect()
    assert all(
        row[:-1] == decontaminated[row.doc_id] and row.copy in (0, 1)
        for row in sampled_rows
    )
    word_counts = [
        sum(len(row.text.split()) for row in rows)
        for rows in (sampled_rows, decontaminated.values())
    ]
    assert abs(word_counts[0] / word_counts[1] - 1.5) < 0.005


def test_stages_handle_edge_cases_and_preserve_extra_columns(
    spark, odd_docs, sample_tables
):
    ids_by_stage = []
    for name, docs in iter_stage_outputs(spark, odd_docs, sample_tables):
        rows = docs.collect()
        unchanged = [
            column
            for column in CLASHING_COLUMNS
            if (name, column) != ("source_mixing", "copy")
        ]
        assert docs.columns == odd_docs.columns and all(
            row[column] == column for row in rows for column in unchanged
        )
        ids_by_stage.append(Counter(row.doc_id for row in rows))
    assert ids_by_stage[0] == Counter([5, 6, 6, 7, None, 8, 8, 9])
    assert ids_by_stage[1] == Counter([5, 6, 6, 8, 8, 9])
    assert ids_by_stage[2] == ids_by_stage[3] == Counter([5, 6, 8, 8, 9])
    assert ids_by_stage[4].keys() == {5, 6, 8, 9}


def test_language_filter_without_labels_keeps_texts_with_letters(spark, sample_tables):
    docs = create_df(
        spark,
        [(1, "word", None, None, None), (2, "42", None, None, None)],
        DOCUMENTS_SCHEMA,
    )
    assert collect_by_id(
        corpus_pipeline.keep_identified_languages(spark, docs, sample_tables)
    ).keys() == {1}


def test_empty_corpus_produces_empty_output(spark, no_docs, sample_tables, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    shutil.copyfile(
        f"{sample_tables}/benchmark.parquet", tmp_path / "benchmark.parquet"
    )
    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed_df.columns == no_docs.columns and mixed_df.count() == 0
