"""Deduplicate repeated passages using sliding windows of sentences."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.llm.documents import (
    select_keyed_texts,
    map_text_chunks,
    make_text_udf,
    with_result_columns,
)
from kerbline.llm.words import Words, enumerate_runs, range_hashes, split_words
from kerbline.runtime.scratch import ScratchSpace, materialize_result

_IS_SENTENCE_TERMINATOR = np.isin(np.arange(256), list(b".!?"))
_IS_CLOSING_PUNCTUATION = np.isin(np.arange(256), list(b"\"')]"))
_WHITESPACE = " \t\n\v\f\r"
_MAX_DOC_ID = 2**63 - 1


@dataclass(frozen=True)
class SpanConfig:
    """Length thresholds for span deduplication.

    A span needs ``sentences`` complete sentences and ``min_words`` words, since very short
    sentences recur by chance. A span of ``ample_words`` words qualifies at any sentence count.

    Sentences longer than ``clause_words`` words are split into clauses of at most that length at
    content-defined boundaries, where spans may also start or end. A duplicate of
    ``ample_words + 2 * clause_words`` words with the same line breaks is therefore always detected,
    even if it was pasted into the middle of a sentence or has no punctuation.
    """

    sentences: int = 3
    min_words: int = 20
    ample_words: int = 25
    clause_words: int = 13

    def __post_init__(self) -> None:
        sizes = (self.sentences, self.min_words, self.clause_words)
        if min(sizes) < 1 or self.ample_words < self.min_words:
            raise ValueError(f"Invalid {self}")


def drop_repeated_spans(
    documents: DataFrame, config: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove duplicate spans from ``text`` and add ``removed`` and ``removed_chars`` columns.

    A sentence ends at a line feed, or at a word ending in ``.``, ``!`` or ``?`` with an optional
    closing quote or bracket. The shortest qualifying spans starting and ending at each sentence or
    clause are compared across the corpus, ignoring whitespace and ASCII case. A sentence or clause
    is removed if any occurrence other than the first covers it. Occurrences are ordered by
    ``doc_id`` (nulls last, ties broken by a hash of the text) and position, so duplicates within a
    document count too. ``removed`` lists the ``(start, end)`` character offsets of each removed
    range in the original text.

    Null text stays null, and fully removed text becomes empty. Rows with the same ID and text are
    treated as one document and get the same result. Empty input produces empty output.
    """
    spans = map_text_chunks(
        select_keyed_texts(documents).fillna({"doc_id": _MAX_DOC_ID}),
        lambda chunk: _extract_spans(chunk, config),
        "span long, doc_id long, row_key long, start int, end int",
    )
    with ScratchSpace(documents.sparkSession) as scratch:
        # Most spans are unique, so count the hashes alone before shuffling any positions.
        duplicate_hashes = scratch.save(
            spans.groupBy("span").count().where("count > 1").select("span")
        )
        occurrences = scratch.save(
            spans.join(duplicate_hashes.hint("shuffle_hash"), "span", "left_semi")
        )
        cuts = materialize_result(
            _merge_overlapping_spans(_find_duplicate_occurrences(occurrences, scratch))
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        removed = F.coalesce(
            result.cuts, F.array().cast("array<struct<start:int,end:int>>")
        )
        return {
            "text": make_text_udf(_remove_spans_batch, "string")("text", result.cuts),
            "removed": removed,
            "removed_chars": F.coalesce(result.chars, F.lit(0)),
        }

    return with_result_columns(documents, cuts, build_output_columns)


def _sentence_bounds(words: Words) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    last_byte = words.data[words.ends - 1]
    penultimate_byte = words.data[words.ends - 2]
    sentence_ends = (
        np.flatnonzero(
            _IS_SENTENCE_TERMINATOR[last_byte]
            | (
                _IS_CLOSING_PUNCTUATION[last_byte]
                & _IS_SENTENCE_TERMINATOR[penultimate_byte]
            )
        )
        + 1
    )
    line_starts = np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    is_boundary = np.zeros(len(words.starts) + 1, bool)
    is_boundary[0] = is_boundary[sentence_ends] = is_boundary[line_starts] = True
    return np.flatnonzero(is_boundary)


def _clause_bounds(
    words: Words, sentence_bounds: np.ndarray, max_words: int
) -> np.ndarray:
    """Add split points to ``sentence_bounds`` so that no clause exceeds ``max_words`` words.

    In each window of ``max_words`` words after a sentence's first word, the word with the smallest
    hash starts a clause (winnowing: Schleimer, Wilkerson and Aiken, SIGMOD 2003).
    """
    sentence_idx, offsets = enumerate_runs(
        np.maximum(np.diff(sentence_bounds) - max_words, 0)
    )
    window_starts = sentence_bounds[sentence_idx] + 1 + offsets
    split_points = window_starts + words.hashes[
        window_starts[:, None] + np.arange(max_words)
    ].argmin(axis=1)
    return np.union1d(sentence_bounds, split_points)


def _min_span_ends(
    clause_bounds: np.ndarray, sentence_bounds: np.ndarray, config: SpanConfig
) -> np.ndarray:
    """Return the end boundary index of the shortest qualifying span starting at each clause."""
    starts = clause_bounds[:-1]
    end_bound_idx = np.minimum(
        np.searchsorted(sentence_bounds, starts) + config.sentences,
        len(sentence_bounds),
    )
    sentence_ends = np.append(sentence_bounds, sentence_bounds[-1] + 1)[end_bound_idx]
    min_ends = np.clip(
        sentence_ends, starts + config.min_words, starts + config.ample_words
    )
    return np.searchsorted(clause_bounds, min_ends)


def _extract_spans(chunk: pa.RecordBatch, config: SpanConfig) -> list:
    words = split_words(chunk["text"])
    sentence_bounds = _sentence_bounds(words)
    clause_bounds = _clause_bounds(words, sentence_bounds, config.clause_words)
    clause_idx = np.arange(len(clause_bounds) - 1)
    forward_ends = _min_span_ends(clause_bounds, sentence_bounds, config)
    backward_starts = (
        len(clause_idx)
        - _min_span_ends(-clause_bounds[::-1], -sentence_bounds[::-1], config)[::-1]
    )
    is_new = (backward_starts >= 0) & (
        forward_ends[np.maximum(backward_starts, 0)] != clause_idx + 1
    )
    is_complete = forward_ends <= len(clause_idx)
    starts = clause_bounds[
        np.concatenate([clause_idx[is_complete], backward_starts[is_new]])
    ]
    ends = clause_bounds[
        np.concatenate([forward_ends[is_complete], clause_idx[is_new] + 1])
    ]

    text_idx = np.searchsorted(words.bounds, starts, side="right") - 1
    within_text = ends <= words.bounds[text_idx + 1]
    text_idx = text_idx[within_text]
    starts = starts[within_text]
    ends = ends[within_text]
    continuation_offsets = np.flatnonzero(words.data & 0xC0 == 0x80)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    text_offsets = to_char_offsets(words.origins)[text_idx]
    return [
        range_hashes(words.hashes, starts, ends),
        chunk["doc_id"].take(text_idx),
        chunk["row_key"].take(text_idx),
        to_char_offsets(words.starts[starts]) - text_offsets,
        to_char_offsets(words.ends[ends - 1]) - text_offsets,
    ]


def _find_duplicate_occurrences(
    occurrences: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return every occurrence of each span except the first.

    Skewed span keys are aggregated map-side and split in the join.
    """
    position = F.struct("doc_id", "row_key", "start")
    first_occurrences = scratch.save(
        occurrences.groupBy("span").agg(F.min(position).alias("first"))
    )
    return occurrences.join(first_occurrences.hint("shuffle_hash"), "span").where(
        position != F.col("first")
    )


def _merge_overlapping_spans(occurrences: DataFrame) -> DataFrame:
    """Merge overlapping ranges into ``cuts`` and sum their lengths for each ``row_key``."""
    window = Window.partitionBy("row_key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        occurrences.select("row_key", "start", "end")
        .distinct()
        .withColumn("opens", F.col("start") > F.coalesce(prev_max_end, F.lit(-1)))
        .withColumn("cut", F.count_if("opens").over(window))
        .groupBy("row_key", "cut")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("row_key")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts"),
            F.sum(F.col("end") - F.col("start")).alias("chars"),
        )
    )


def _remove_spans_batch(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    pairs = zip(texts.to_pylist(), cuts.to_pylist())
    return pa.array(
        [_remove_spans(text, ranges) if ranges else text for text, ranges in pairs],
        pa.string(),
    )


def _remove_spans(text: str, cuts: list[dict[str, int]]) -> str:
    """Remove ``cuts`` from the text, keeping the whitespace on the side with more line breaks."""
    offsets = [
        0,
        *(offset for cut in cuts for offset in (cut["start"], cut["end"])),
        len(text),
    ]
    parts, separator = [], ""
    for start, end in zip(offsets[0::2], offsets[1::2]):
        fragment = text[start:end]
        if content := fragment.strip(_WHITESPACE):
            leading, _, trailing = fragment.partition(content)
            if parts:
                leading = max(
                    separator, leading, key=lambda whitespace: whitespace.count("\n")
                )
            parts.append(leading + content if parts or not start else content)
            separator = trailing
    return "".join(parts) + (separator if content else "")
