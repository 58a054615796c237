"""Build a training mix from raw documents: filter, clean, deduplicate, decontaminate and mix.

Each stage takes the Spark session, the previous stage's output and the data directory, which also
contains ``labels`` and ``benchmark``. All stages except the last preserve the document schema.
Every stage handles nulls, duplicate rows and empty input, as documented by its operator.
"""

from __future__ import annotations

import argparse
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm.decontamination import drop_contaminated
from kerbline.llm.jaccard_join import drop_near_duplicates
from kerbline.llm.line_dedup import drop_recurring_lines
from kerbline.llm.mixing import extract_mix_texts
from kerbline.llm.queries import (
    QUALITY_THRESHOLD,
    read_corpus_table,
    build_default_mix,
    fit_default_quality_model,
)
from kerbline.llm.words import WORD_PATTERN
from kerbline.runtime.scratch import ScratchSpace, released_afterwards
from kerbline.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold, including null and blank texts."""
    model = fit_default_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return docs.where(model.score() >= QUALITY_THRESHOLD)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines, drop documents left with no words, and recompute ``n_chars``.

    Each recurring line is kept in the first document that contains it. Otherwise, text with many
    near-duplicates would be removed from every copy before the next stage could keep one.
    """
    cleaned_df = drop_recurring_lines(docs, keep_first=True, report_as=None)
    if "n_chars" in docs.columns:
        cleaned_df = cleaned_df.withColumn("n_chars", F.length("text").cast("long"))
    return cleaned_df.where(F.col("text").rlike(WORD_PATTERN))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near-duplicate documents, keeping the smallest ID in each cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or edited."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix as text segments, to be read in ``slot``, ``position`` order."""
    return extract_mix_texts(build_default_mix(docs), docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    input_scratch = nullcontext()
    for _, stage in STAGES:
        output_scratch = ScratchSpace(spark)
        # Delete a stage's input and intermediate tables as soon as its output is written.
        with input_scratch, released_afterwards():
            docs = output_scratch.save(stage(spark, docs, sf_dir))
        input_scratch = output_scratch
    return docs


def main() -> None:
    """Build the training mix of a data folder and write it as Parquet, in reading order."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder of documents, labels, benchmark"
    )
    parser.add_argument("--output", required=True, help="a new folder for the mix")
    options = parser.parse_args()
    with released_afterwards():
        run(build_session(), options.data).orderBy("slot", "position").write.parquet(
            options.output
        )


if __name__ == "__main__":
    main()
