"""Queries that run the corpus operators on a data directory's tables with production settings."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm.decontamination import flag_contamination
from kerbline.llm.embedding_dedup import embedding_components
from kerbline.llm.jaccard_join import jaccard_components
from kerbline.llm.language import fit_language_model, identify_languages
from kerbline.llm.line_dedup import drop_recurring_lines
from kerbline.llm.mixing import Mix, Source, Weights, mix_sources
from kerbline.llm.quality import QualityModel, fit_quality_model
from kerbline.llm.span_dedup import drop_repeated_spans
from kerbline.llm.url_filter import UrlRule, apply_url_rules
from kerbline.llm.warc.reader import read_archives, with_revisited
from kerbline.llm.warc.writer import PAGE_ID_FIELD, write_archives
from kerbline.runtime.scratch import ScratchSpace, materialize_result
from kerbline.runtime.sizing import repartition_for_parallelism

QUALITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    "allow com/",
    "block example.com/en/",
    "allow www.example.com/en/",
    "block net/es/",
    "block net/fr/",
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_default_mix(documents: DataFrame) -> Mix:
    """Build a mix 1.5 times the corpus size, capped at two epochs, with weights cycling 5, 2, 1."""

    def assign_weights(sources: Sequence[Source]) -> Weights:
        return dict(zip(sources, cycle(SOURCE_WEIGHTS)))

    return mix_sources(documents, assign_weights, budget=1.5, max_epochs=2)


def fit_default_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a model with ``quality = 1`` documents as positives, holding out one of four folds."""
    return fit_quality_model(
        documents.where(~_in_fold(2, of=4)), labels.where("quality = 1")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, along with its source's target."""
    return build_default_mix(_read_documents(spark, data_dir)).documents


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    documents = _read_documents(spark, data_dir)
    model = fit_default_quality_model(
        documents, read_corpus_table(spark, data_dir, "labels")
    )
    held_out = _in_fold(2, of=4).alias("held_out")
    scored = documents.select("doc_id", held_out, model.score().alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count, component and keep flag at a cosine similarity of 0.9."""
    return embedding_components(read_corpus_table(spark, data_dir, "embeddings"))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through WARC, returning payload metadata and each revisit's original page."""
    with ScratchSpace(spark) as scratch:
        archive_dir = scratch.new_path()
        write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
        records = materialize_result(
            read_archives(spark, archive_dir).select(
                F.col("fields")[PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
                F.length("payload").cast("long").alias("payload_bytes"),
                *("payload_digest", "record_type", "record_id", "refers_to"),
            )
        )
    payload_columns = ("payload_bytes", "payload_digest")
    return with_revisited(records, ["page_id", *payload_columns]).select(
        "page_id",
        *(
            F.coalesce(name, f"revisited.{name}").alias(name)
            for name in payload_columns
        ),
        "record_type",
        F.col("revisited.page_id").alias("refers_to"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and its probability, holding out one of five folds."""
    documents = _read_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    predictions = identify_languages(
        documents, fit_language_model(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, with the matched item and its position."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contamination(_read_documents(spark, data_dir), benchmark)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's link count and component at Jaccard 0.8 on five-word shingles."""
    return jaccard_components(_read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages from each document and report what was removed."""
    return drop_repeated_spans(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict and the matching rule for each page's URL."""
    verdicts = apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), map(UrlRule.parse, URL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines with a recurring template from each document and report their line numbers."""
    return drop_recurring_lines(
        repartition_for_parallelism(
            _read_documents(spark, data_dir).select("doc_id", "text")
        )
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` modulo ``of`` is ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
