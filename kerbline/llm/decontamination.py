"""Detect verbatim or edited benchmark items in training text using seeded local alignment.

Every n-gram of an item is a seed. Passages around seed matches are extracted from the corpus and
joined to the items by seed, and each candidate pair is scored by local alignment. Only one
fixed-size lookup table is broadcast, so the benchmark can be arbitrarily large.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.alignment import MATCH, Alignment, align
from kerbline.llm.documents import (
    filter_by_row_key,
    select_keyed_texts,
    map_text_chunks,
)
from kerbline.llm.words import ngrams, split_normalized_words
from kerbline.runtime.scratch import ScratchSpace, materialize_result

_SEED_BUCKETS = 2**24
# As in a Bloom filter, each seed maps to two buckets, read from these bit offsets of its hash.
_SEED_SHIFTS = (0, 32)


@dataclass(frozen=True)
class ContaminationConfig:
    """Seed length and score thresholds for contamination detection.

    An item is aligned wherever a document shares ``seed_words`` consecutive words with it. Text
    shared by several items counts toward each of them, with no frequency cap.

    Alignments are scored in words: +1 per match and -0.5 per substitution, insertion or deletion.
    A leak must score at least ``min_share`` of the item's length and at least ``min_words`` (or
    the full length of a shorter item). The threshold is capped at ``ample_words``.
    """

    seed_words: int = 3
    min_share: float = 0.5
    min_words: int = 8
    ample_words: int = 13

    def __post_init__(self) -> None:
        sizes = (self.seed_words, self.min_words)
        if (
            min(sizes) < 1
            or not 0 < self.min_share <= 1
            or self.ample_words < self.min_words
        ):
            raise ValueError(f"Invalid {self}")

    def words_needed(self, item_length: int) -> float:
        """Return the alignment score threshold, in words, for an item of the given length."""
        threshold = max(self.min_share * item_length, min(self.min_words, item_length))
        return min(threshold, self.ample_words)


def find_leaks(
    docs: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return a row for each passage that leaks an item of ``benchmark_df`` (``item_id``, ``text``).

    Columns are ``doc_id``, ``row_key``, ``item_id``, ``score`` (the alignment score normalized by
    item length) and the word span ``start:end`` in the document. Case and punctuation are ignored.

    Null texts, blank texts and items shorter than a seed never match. Items with identical words
    are reported under their smallest ID, and duplicate document rows are reported once. The result
    is empty if either input is empty.
    """
    texts_df = select_keyed_texts(docs)
    with ScratchSpace(docs.sparkSession) as scratch:
        items_df = scratch.save(_tokenize_benchmark(benchmark_df, config.seed_words))
        seeds_df = scratch.save(_extract_seeds(items_df))
        passages_df = scratch.save(
            _extract_candidate_passages(
                texts_df, _build_margin_table(seeds_df), config.seed_words
            )
        )
        pairs_df = _build_candidate_pairs(passages_df, seeds_df, scratch)
        # Join items first so pairs end up partitioned by passage, avoiding skew from common items.
        candidates_df = pairs_df.join(
            items_df.drop("runs").hint("shuffle_hash"), "item"
        ).join(passages_df.drop("seeds").hint("merge"), ["row_key", "offset"])
        return materialize_result(_align_candidates(candidates_df, config))


def flag_contamination(
    docs: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``contaminated`` and its top-scoring leak.

    Leaks come from :func:`find_leaks`. Ties are broken by smallest item ID, then earliest position.
    Clean documents have ``score`` 0 and null ``item_id``, ``start`` and ``end``.
    """
    leak = F.struct((-F.col("score")).alias("rank"), "item_id", "start", "end", "score")
    top_leaks_df = (
        find_leaks(docs, benchmark_df, config)
        .groupBy("row_key")
        .agg(F.min(leak).alias("leak"))
    )
    return (
        select_keyed_texts(docs)
        .join(top_leaks_df.hint("shuffle_hash"), "row_key", "left")
        .select(
            "doc_id",
            F.col("leak").isNotNull().alias("contaminated"),
            F.coalesce("leak.score", F.lit(0.0)).alias("score"),
            *("leak.item_id", "leak.start", "leak.end"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the documents flagged by :func:`find_leaks`, preserving all columns."""
    contaminated_keys_df = (
        find_leaks(docs, benchmark_df, config).select("row_key").distinct()
    )
    return filter_by_row_key(docs, contaminated_keys_df, "left_anti")


def _tokenize_benchmark(benchmark_df: DataFrame, seed_words: int) -> DataFrame:
    """Return each distinct ``item`` with its word hashes and n-gram hashes (``runs``)."""

    def tokenize_chunk(chunk: pa.RecordBatch) -> list:
        words = split_normalized_words(chunk["text"])
        word_ngrams = ngrams(words, seed_words)
        offsets = np.searchsorted(word_ngrams.text, np.arange(len(chunk) + 1))
        return [
            chunk["item_id"],
            pa.ListArray.from_arrays(words.bounds, words.hashes),
            pa.ListArray.from_arrays(offsets, word_ngrams.hashes),
        ]

    tokenized_df = map_text_chunks(
        benchmark_df.select(F.col("item_id").cast("long"), "text"),
        tokenize_chunk,
        "item_id long, item_words array<long>, runs array<long>",
    )
    return tokenized_df.groupBy(F.xxhash64("item_words").alias("item")).agg(
        F.min("item_id").alias("item_id"),
        F.first("item_words").alias("item_words"),
        F.first("runs").alias("runs"),
    )


def _extract_seeds(items_df: DataFrame) -> DataFrame:
    """Return one row per distinct ``seed`` of each ``item``, with the item's ``length``."""
    seed = F.explode(F.array_distinct("runs")).alias("seed")
    return items_df.withColumn("length", F.size("item_words")).select(
        seed, "item", "length"
    )


def _build_margin_table(seeds_df: DataFrame) -> np.ndarray:
    """Map each bucket to ``k`` such that a match ends within ``2**k`` words, or 0 if no seed."""
    buckets = [
        F.pmod(F.shiftright("seed", shift), F.lit(_SEED_BUCKETS))
        for shift in _SEED_SHIFTS
    ]
    bucket_margins = (
        seeds_df.select(
            F.explode(F.array(*buckets).cast("array<int>")).alias("slot"), "length"
        )
        .groupBy("slot")
        .agg(F.ceil(F.log2(F.max("length") * 1.5)).cast("byte").alias("bits"))
        .toArrow()
    )
    margin_table = np.zeros(_SEED_BUCKETS, np.int8)
    margin_table[bucket_margins["slot"].to_numpy()] = bucket_margins["bits"].to_numpy()
    return margin_table


def _extract_candidate_passages(
    texts_df: DataFrame, margin_table: np.ndarray, seed_words: int
) -> DataFrame:
    """Extract the passages around possible seed matches in each document, merging overlaps."""
    broadcast_margins = texts_df.sparkSession.sparkContext.broadcast(margin_table)

    def extract_passages(chunk: pa.RecordBatch) -> list:
        words = split_normalized_words(chunk["text"])
        word_ngrams = ngrams(words, seed_words)
        hits = np.arange(len(word_ngrams.hashes))
        margin_bits = np.iinfo(np.int8).max
        for shift in _SEED_SHIFTS:
            buckets = (word_ngrams.hashes[hits] >> shift) & (_SEED_BUCKETS - 1)
            margin_bits = np.minimum(margin_bits, broadcast_margins.value[buckets])
            hits = hits[margin_bits > 0]
            margin_bits = margin_bits[margin_bits > 0]
        doc_idx = word_ngrams.text[hits]
        seed_pos = word_ngrams.first[hits]
        margin = 1 << margin_bits.astype(np.int64)
        starts = np.minimum.accumulate(
            np.maximum(seed_pos - margin, words.bounds[doc_idx])[::-1]
        )[::-1]
        ends = np.maximum.accumulate(
            np.minimum(seed_pos + margin, words.bounds[doc_idx + 1])
        )
        group_starts = np.flatnonzero(starts >= np.concatenate([[0], ends[:-1]]))
        offsets = np.append(group_starts, len(hits))
        doc_idx, starts, ends = (
            doc_idx[group_starts],
            starts[group_starts],
            ends[offsets[1:] - 1],
        )
        return [
            chunk["row_key"].take(doc_idx),
            chunk["doc_id"].take(doc_idx),
            starts - words.bounds[doc_idx],
            [words.hashes[start:end] for start, end in zip(starts, ends)],
            pa.ListArray.from_arrays(offsets, word_ngrams.hashes[hits]),
        ]

    schema = (
        "row_key long, doc_id long, offset long, words array<long>, seeds array<long>"
    )
    return map_text_chunks(texts_df, extract_passages, schema).dropDuplicates(
        ["row_key", "offset"]
    )


def _build_candidate_pairs(
    passages_df: DataFrame, seeds_df: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Pair each passage with every ``item`` that shares a seed with it.

    Seeds that occur in the same set of items share a group key, ``stretch``. A passage is joined
    to those items once per group rather than once per seed.
    """
    seed_groups_df = scratch.save(
        seeds_df.groupBy("seed").agg(F.bit_xor("item").alias("stretch"))
    )
    group_items_df = scratch.save(
        seeds_df.join(seed_groups_df.hint("shuffle_hash"), "seed")
        .select("stretch", "item")
        .distinct()
    )
    return (
        passages_df.select("row_key", "offset", F.explode("seeds").alias("seed"))
        .join(seed_groups_df.hint("shuffle_hash"), "seed")
        .select("row_key", "offset", "stretch")
        .distinct()
        .join(group_items_df.hint("shuffle_hash"), "stretch")
        .select("row_key", "offset", "item")
        .distinct()
    )


def _align_candidates(
    candidates_df: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Align candidate item-passage pairs and keep those that meet the score threshold."""
    leak_schema = pa.schema(
        {"score": pa.float64(), "start": pa.int64(), "end": pa.int64()}
    )
    key_columns = ["doc_id", "row_key", "item_id"]

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leak_indices, leaks = [], []
            passage_keys = list(
                zip(batch["row_key"].to_pylist(), batch["offset"].to_pylist())
            )
            for (_, offset), group in groupby(
                range(len(batch)), passage_keys.__getitem__
            ):
                row_indices = list(group)
                passage = _Passage(
                    batch["words"][row_indices[0]].values.to_numpy(), offset
                )
                for row_idx in row_indices:
                    if leak := passage.leak(
                        batch["item_words"][row_idx].values.to_numpy(), config
                    ):
                        leak_indices.append(row_idx)
                        leaks.append(leak)
            if leak_indices:
                columns = batch.select(key_columns).take(leak_indices).columns
                columns += pa.RecordBatch.from_pylist(leaks, leak_schema).columns
                yield pa.record_batch(columns, names=[*key_columns, *leak_schema.names])

    schema = (
        "doc_id long, row_key long, item_id long, score double, start long, end long"
    )
    return candidates_df.mapInArrow(align_batches, schema)


class _Passage:
    """A document's word span starting at ``offset``. Caches alignments of text shared by items."""

    def __init__(self, words: np.ndarray, offset: int):
        self._words, self._offset = words, offset
        self._present = set(words.tolist())
        self._alignments: dict[tuple[bytes, bytes], Alignment] = {}

    def leak(self, item: np.ndarray, config: ContaminationConfig) -> dict | None:
        """Return the alignment's ``score``, ``start`` and ``end``, or None if below threshold."""
        threshold = config.words_needed(len(item))
        match_positions = np.flatnonzero(
            [word in self._present for word in item.tolist()]
        )
        if len(match_positions) < threshold:
            return None
        # Words absent from the passage never match, so the cache key can omit their values.
        first = match_positions[0]
        last = match_positions[-1]
        cache_key = (
            (match_positions - first).tobytes(),
            item[match_positions].tobytes(),
        )
        if cache_key not in self._alignments:
            self._alignments[cache_key] = align(item[first : last + 1], self._words)
        best = self._alignments[cache_key]
        if best.points < MATCH * threshold:
            return None
        score = best.points / (MATCH * len(item))
        return {
            "score": score,
            "start": self._offset + best.start,
            "end": self._offset + best.end,
        }
