"""Tests for the corpus queries and pipeline on the sample tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kerbline.llm import queries, sql
from kerbline.llm.__main__ import main
from kerbline.llm.queries import read_corpus_table
from kerbline.runtime.scratch import materialize_result
from tests.llm.support import (
    TextGenerator,
    assert_extra_columns_preserved,
    to_multiset,
    table,
)
from tests.support.compare import assert_matches_sql

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.archive_round_trip, sql.ARCHIVED_PAYLOADS),
        (queries.near_duplicate_documents, sql.SHINGLE_COMPONENTS),
        (queries.url_verdicts, sql.URL_VERDICTS),
    ],
    ids=["archives", "near duplicates", "urls"],
)
def test_query_matches_reference_sql(spark, sample, query, statement):
    assert_matches_sql(query(spark, sample).toArrow(), statement, sample)


def test_predicts_quality_of_held_out_documents(spark, sample):
    scored_df = queries.quality_scores(spark, sample).where("held_out")
    labelled_df = scored_df.join(read_corpus_table(spark, sample, "labels"), "doc_id")
    pass_rates = dict(labelled_df.groupBy("quality").avg("predicted").collect())
    assert pass_rates[1] >= 0.97 and pass_rates[0] <= 0.1


def test_predicts_language_of_held_out_documents(spark, sample):
    predicted_df = queries.document_languages(spark, sample).where("held_out")
    labelled_df = predicted_df.join(
        read_corpus_table(spark, sample, "documents"), "doc_id"
    )
    assert labelled_df.agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0] >= 0.98


def test_flags_all_verbatim_benchmark_matches(spark, sample):
    items = [
        item.text for item in read_corpus_table(spark, sample, "benchmark").collect()
    ]
    documents = read_corpus_table(spark, sample, "documents").collect()
    verbatim_ids = {
        row.doc_id for row in documents if any(item in row.text for item in items)
    }
    flags = queries.benchmark_contamination(spark, sample).collect()
    flagged_ids = {row.doc_id for row in flags if row.contaminated}
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(verbatim_ids)
    )


def write_folder(spark, data_dir, documents, labels, items):
    table(spark, documents, DOCUMENT_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_expected_content(spark, tmp_path):
    generator = TextGenerator(1)
    benchmark_item = generator.sentence(30)
    original = generator.text(30)
    long_text = generator.text(5000)
    # The spam is synthetic test data.
    low_quality = {n: " $$$ ".join(generator.words(60)) for n in range(200, 230)} | {
        230: None,
        231: "",
    }
    duplicates = {301: original, 302: f"{original} Kari."}
    texts = {
        n: f"{generator.text(5 + n % 40)}\nAll rights reserved." for n in range(150)
    }
    texts |= (
        low_quality
        | duplicates
        | {
            300: original,
            400: f"{generator.text(12)} {benchmark_item}",
            None: long_text,
        }
    )
    rows = [
        (n, text, None, [None, "a"][len(text or "") % 2], None)
        for n, text in texts.items()
    ]
    labels = [(n, 1) for n in range(0, 150, 2)] + [(None, 1), (1, None), (200, 0)]
    data_dir = write_folder(
        spark, tmp_path, [*rows, rows[7]], labels, [(1, benchmark_item), (None, None)]
    )

    documents, removed_ids = read_corpus_table(spark, data_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize_result(stage(spark, documents, data_dir))
        assert output_df.dtypes == documents.dtypes
        assert_extra_columns_preserved(output_df)
        removed_ids.append(
            {
                doc_id
                for (doc_id,) in to_multiset(documents, "doc_id")
                - to_multiset(output_df, "doc_id")
            }
        )
        documents = output_df

    assert removed_ids == [low_quality.keys(), set(), {7, *duplicates}, {400}]
    assert to_multiset(
        documents.where(F.col("text").contains("rights")), "doc_id"
    ) == Counter([(0,)])
    assert documents.where("n_chars <=> length(text)").count() == documents.count()
    mixed_pieces = corpus_pipeline.STAGES[-1][1](spark, documents, data_dir).collect()
    word_count = sum(len(row.text.split()) for row in documents.collect())
    assert sum(len(piece.text.split()) for piece in mixed_pieces) == pytest.approx(
        1.5 * word_count, abs=2
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_folder(spark, tmp_path, [], [], [])
    ).isEmpty()


def test_cli_writes_query_result(spark, sample, tmp_path):
    main(["url_verdicts", "--data", sample, "--output", str(tmp_path / "out")])
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert to_multiset(output_df) == to_multiset(queries.url_verdicts(spark, sample))
