"""Near-duplicate detection for embeddings: join on spherical-cap filters, then verify by cosine.

Each vector matches dozens of filters, so the first pass shuffles only a compact sign-bit sketch.
The full vector is shuffled only to filters that contain another similar sketch.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.linking import LINK_SUMMARY_SCHEMA, summarize_links, with_components
from kerbline.llm.product_code import ProductCode, design_code, normalize_vectors
from kerbline.operators.joins import lookup_join
from kerbline.runtime.scratch import ScratchSpace, materialize_result

_DECODE_BATCH_SIZE = 1024
_SKETCH_BITS = 256
# Hamming distance margin in standard deviations. About 1 in 30,000 pairs at the threshold exceed it.
_SKETCH_DEVIATIONS = 4.2


def embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    tile_vectors: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Takes ``vec_id`` and ``embedding`` columns and returns ``vec_id``, ``n_links``, ``component_id``
    and ``kept`` for each input row.

    Two vectors are linked if they share a filter and their double-precision cosine similarity is
    at least ``threshold``. Pairs exactly at the threshold are found with probability ``recall``,
    closer pairs with higher probability, and identical vectors always. ``component_id`` is the
    smallest id in the component, and the row with that id is marked ``kept``. Filters with more
    than ``tile_vectors`` vectors are compared in tiles of that size, which bounds the work per task
    without affecting the result.

    Null, empty and zero vectors, and vectors with null or non-finite elements, have no links.
    Vectors of different dimensions are never linked. Duplicate rows are linked to each other. Rows
    with a null id are linked as usual but never kept. Empty input returns an empty result.
    """
    if not 0 < threshold <= 1 or not 0 < recall < 1:
        raise ValueError("The threshold must lie in (0, 1] and the recall in (0, 1)")
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & F.exists(vector, lambda value: value != 0)
    item = F.when(is_valid, F.xxhash64(vector)).alias("item")
    hashed_vectors = embeddings.select(F.col("vec_id").alias("id"), item, vector)

    with ScratchSpace(embeddings.sparkSession) as scratch:
        members = scratch.save(
            hashed_vectors.select("id", "item", F.size(vector).alias("dimension"))
        )
        # Safe to collect: one row per distinct dimension, regardless of the number of vectors.
        dimension_counts = (
            members.where(F.col("item").isNotNull()).groupBy("dimension").count()
        )
        codes = {
            dimension: design_code(dimension, num_vectors, threshold, recall, seed)
            for dimension, num_vectors in sorted(
                dimension_counts.where(F.col("count") > 1).collect()
            )
        }
        distinct_vectors = scratch.save(
            hashed_vectors.where(
                F.col("item").isNotNull() & F.size(vector).isin(list(codes))
            )
            .groupBy("item")
            .agg(F.count("*").alias("copies"), F.first(vector).alias("embedding"))
            .withColumn("coded", _encode_vector_column(vector, codes))
            .select("item", "copies", "embedding", "coded.*")
        )
        summaries = _join_on_filters(distinct_vectors, threshold, tile_vectors, scratch)
        labelled = with_components(members, summaries, scratch).withColumnRenamed(
            "id", "vec_id"
        )
        is_kept = F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))
        return materialize_result(
            labelled.select("vec_id", "n_links", "component_id", is_kept.alias("kept"))
        )


def _encode_vector_column(vector: Column, codes: Mapping[int, ProductCode]) -> Column:
    """Encode a vector as a struct of ``filters`` (ids unique across codes) and ``sketch``."""

    @F.arrow_udf("filters array<long>, sketch binary")
    def encode(vectors: pa.Array) -> pa.Array:
        dimensions = vectors.value_lengths().to_numpy()
        batch_indices, results, filter_offset = [], [], 0
        for code in codes.values():
            matching_rows = np.flatnonzero(dimensions == code.dimension)
            for start in range(0, len(matching_rows), _DECODE_BATCH_SIZE):
                batch_indices.append(matching_rows[start : start + _DECODE_BATCH_SIZE])
                results.append(
                    _encode_batch(
                        _to_unit_vectors(vectors.take(batch_indices[-1])),
                        code,
                        filter_offset,
                    )
                )
            filter_offset += code.directions**code.blocks
        return pa.concat_arrays(results).take(np.argsort(np.concatenate(batch_indices)))

    return encode(vector)


def _encode_batch(
    unit_vectors: np.ndarray, code: ProductCode, filter_offset: int
) -> pa.Array:
    row_indices, filters = code.decode(unit_vectors)
    offsets = np.searchsorted(row_indices, np.arange(len(unit_vectors) + 1))
    hyperplanes = np.random.default_rng(code.seed).standard_normal(
        (code.dimension, _SKETCH_BITS)
    )
    sketches = pa.array(
        map(bytes, np.packbits(unit_vectors @ hyperplanes > 0, axis=1)), pa.binary()
    )
    filter_lists = pa.ListArray.from_arrays(offsets, filter_offset + filters)
    return pa.StructArray.from_arrays([filter_lists, sketches], ["filters", "sketch"])


def _to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    return normalize_vectors(vectors.flatten().to_numpy().reshape(len(vectors), -1))


def _join_on_filters(
    distinct_vectors: DataFrame,
    threshold: float,
    tile_vectors: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Summarize links between distinct vectors, counting each pair in its first shared filter."""
    sketches = distinct_vectors.select(
        "item", "sketch", F.explode("filters").alias("filter")
    )
    part_counts = sketches.groupBy("filter").agg(
        F.ceil(F.count("*") / tile_vectors).alias("parts")
    )
    oversized_filters = scratch.save(part_counts.where(F.col("parts") > 1))

    def apply_per_tile(
        postings: DataFrame, compare: Callable, schema: str
    ) -> DataFrame:
        """Hash oversized filters into parts and run ``compare`` on each pair of parts (a tile)."""
        num_parts = F.coalesce("parts", F.lit(1))
        return (
            lookup_join(postings, oversized_filters, "filter", key_rows="parts")
            .withColumn("part", F.pmod(F.xxhash64("filter", "item"), num_parts))
            .withColumn("other", F.explode(F.sequence(F.lit(0), num_parts - 1)))
            .withColumns(
                {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
            )
            .drop("parts", "other")
            .groupBy("filter", "low", "high")
            .applyInArrow(lambda tile: compare(tile, threshold), schema)
        )

    candidates_by_item = apply_per_tile(
        sketches, _prefilter_by_sketch, "item long, filter long"
    ).groupBy("item")
    candidate_filters = candidates_by_item.agg(
        F.sort_array(F.collect_set("filter")).alias("needed")
    )
    candidate_vectors = (
        distinct_vectors.join(candidate_filters.hint("shuffle_hash"), "item")
        .select("*", F.posexplode("needed").alias("place", "filter"))
        .withColumn("before", F.slice("needed", 1, F.col("place")))
        .select("filter", "before", "item", "copies", "embedding")
    )
    return apply_per_tile(candidate_vectors, _find_tile_links, LINK_SUMMARY_SCHEMA)


def _find_similar_pairs(
    tile: pa.Table, vectors: np.ndarray, min_dot_product: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices of the tile's pairs with a dot product of at least ``min_dot_product``."""
    part, low, high = (tile[name].to_numpy() for name in ("part", "low", "high"))
    low_rows = np.flatnonzero(part == low)
    high_rows = np.flatnonzero(part == high)
    left, right = np.nonzero(
        vectors[low_rows] @ vectors[high_rows].T >= min_dot_product
    )
    is_unique_pair = (left < right) | (low[0] != high[0])
    return low_rows[left[is_unique_pair]], high_rows[right[is_unique_pair]]


def _prefilter_by_sketch(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the postings that may have a link, based on the Hamming distance between sketches.

    The expected distance is proportional to the angle between the two vectors.
    """
    mismatch_prob = math.acos(threshold) / math.pi
    margin = _SKETCH_DEVIATIONS * math.sqrt(
        _SKETCH_BITS * mismatch_prob * (1 - mismatch_prob)
    )
    max_hamming_distance = _SKETCH_BITS * mismatch_prob + margin + 2
    bits = np.unpackbits(np.frombuffer(b"".join(tile["sketch"].to_numpy()), np.uint8))
    signs = bits.reshape(-1, _SKETCH_BITS).astype(np.float32) * 2 - 1
    pairs = _find_similar_pairs(tile, signs, _SKETCH_BITS - 2 * max_hamming_distance)
    return tile.select(["item", "filter"]).take(np.union1d(*pairs))


def _find_tile_links(tile: pa.Table, threshold: float) -> pa.Table:
    left, right = _find_similar_pairs(
        tile, _to_unit_vectors(tile["embedding"].combine_chunks()), threshold
    )
    for earlier_filters in _build_bit_masks(tile["before"].combine_chunks()):
        is_new_pair = earlier_filters[left] & earlier_filters[right] == 0
        left = left[is_new_pair]
        right = right[is_new_pair]
    return summarize_links(
        tile["item"].to_numpy(), tile["copies"].to_numpy(), left, right
    )


def _build_bit_masks(lists: pa.Array) -> np.ndarray:
    """Build membership bitmasks, with one row per 64 distinct values and one column per list."""
    values, bit_index = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    masks = np.zeros((math.ceil(len(values) / 64), len(lists)), np.int64)
    np.bitwise_or.at(
        masks,
        (bit_index // 64, lists.value_parent_indices().to_numpy()),
        1 << bit_index % 64,
    )
    return masks
