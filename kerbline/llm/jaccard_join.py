"""Exact Jaccard similarity self-join on word shingles, using prefix trees.

1. Prune documents that have too many exclusive shingles to reach the threshold.
2. Deduplicate identical sets, and merge shingles that occur in exactly the same sets into one
   weighted token. Order tokens globally, rarest first.
3. Pack similar sets into blocks of bounded size. Each set probes the blocks it shares a prefix
   token with; two sets with no common prefix token cannot be linked.
4. In each task, index one block in a prefix tree and probe it with a bounded batch of sets.

No step drops a pair that could be linked or materializes one row per pair.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.llm.documents import (
    filter_by_row_key,
    select_keyed_texts,
    map_text_chunks,
)
from kerbline.llm.linking import LINK_SUMMARY_SCHEMA, summarize_links, with_components
from kerbline.llm.prefix_tree import OrderedSet, PrefixTree
from kerbline.llm.words import distinct_per_text, ngrams, range_hashes, split_words
from kerbline.operators.joins import lookup_join
from kerbline.runtime.scratch import ScratchSpace, materialize_result

# Fixed per-set overhead in a block, in tokens. This also bounds the number of sets per block.
_SET_TOKENS = 128


def jaccard_components(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_tokens: int = 2**17,
) -> DataFrame:
    """Group near-duplicate documents into connected components by Jaccard similarity.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A document's shingle set is
    its distinct n-grams of ``shingle_words`` words, or the whole word sequence if it is shorter.
    Two documents are linked if their exact Jaccard similarity is at least ``threshold``.
    ``n_links`` counts directly linked rows, and ``component_id`` is the smallest id in the
    component. ``block_tokens`` bounds the work per task without affecting the result.

    Null and blank texts have an empty set and no links. Duplicate rows are linked to each other.
    Rows with a null id are linked as usual but never supply the ``component_id``. Empty input
    returns an empty result.
    """
    labelled = _compute_components(documents, shingle_words, threshold, block_tokens)
    return labelled.select("doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_tokens: int = 2**17,
) -> DataFrame:
    """Keep one document per component of :func:`jaccard_components`, preserving all columns.

    The row with the smallest id is kept, with ties between equal or null ids broken by a hash of
    the text. Rows with the same id and text are deduplicated. All documents without words are kept.
    """
    linked = _compute_components(
        documents, shingle_words, threshold, block_tokens
    ).where("n_links > 0")
    sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    canonical_keys = linked.groupBy("component").agg(
        F.min_by("row_key", sort_key).alias("row_key")
    )
    duplicate_keys = materialize_result(
        linked.groupBy("row_key")
        .agg(F.count("*").alias("rows"))
        .join(
            canonical_keys.select("row_key", F.lit(True).alias("wins")),
            "row_key",
            "left",
        )
        .where("wins IS NULL OR rows > 1")
    )
    retained_docs = filter_by_row_key(documents, duplicate_keys, "left_anti")
    duplicate_canonical_keys = duplicate_keys.where("wins")
    if duplicate_canonical_keys.isEmpty():
        return retained_docs
    canonical_copies = filter_by_row_key(
        documents, duplicate_canonical_keys, "left_semi"
    )
    return retained_docs.unionByName(
        canonical_copies.dropDuplicates(["doc_id", "text"])
    )


def _compute_components(
    documents: DataFrame, shingle_words: int, threshold: float, block_tokens: int
) -> DataFrame:
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must lie in (0, 1] and a shingle needs at least one word"
        )
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    with ScratchSpace(documents.sparkSession) as scratch:
        texts = select_keyed_texts(documents)
        exclusive_counts = scratch.save(
            _count_exclusive_shingles(texts, shingle_words, min_jaccard)
        )
        members = scratch.save(
            _build_shingle_sets(texts, exclusive_counts, shingle_words, min_jaccard)
        )
        ordered_sets = scratch.save(_build_ordered_sets(members, min_jaccard))
        blocks = scratch.save(_assign_blocks(ordered_sets, block_tokens, scratch))
        probes = _split_groups_by_load(
            scratch.save(_find_candidate_blocks(blocks)), "block", block_tokens, scratch
        )
        summaries = _join_blocks(blocks, probes, min_jaccard)
        labelled = with_components(members.drop("shingles"), summaries, scratch)
        return materialize_result(labelled.withColumnRenamed("id", "doc_id"))


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    return distinct_per_text(
        ngrams(split_words(texts), shingle_words, keep_short=True), len(texts)
    )


def _count_exclusive_shingles(
    texts: DataFrame, shingle_words: int, min_jaccard: Fraction
) -> DataFrame:
    """Compute a lower bound on the number of shingles that occur only in each document.

    A document cannot have links if more than ``1 - threshold`` of its shingles are exclusive.
    Counting a somewhat larger fraction of the hash range across all documents detects nearly all
    such documents. The rest go through the full join.
    """
    max_hash = min(int(Fraction(3, 2) * (1 - min_jaccard) * 2**64), 2**64 - 1)

    def sample_shingles(chunk: pa.RecordBatch) -> list:
        shingles, offsets = _hash_shingles(chunk["text"], shingle_words)
        in_sample = shingles.view(np.uint64) <= max_hash
        return [
            shingles[in_sample],
            np.repeat(chunk["row_key"].to_numpy(), np.diff(offsets))[in_sample],
        ]

    return (
        map_text_chunks(texts, sample_shingles, "shingle long, row_key long")
        .groupBy("shingle")
        .agg(F.count("*").alias("rows"), F.min("row_key").alias("row_key"))
        .where(F.col("rows") == 1)
        .groupBy("row_key")
        .agg(F.count("*").alias("private"))
    )


def _build_shingle_sets(
    texts: DataFrame,
    exclusive_counts: DataFrame,
    shingle_words: int,
    min_jaccard: Fraction,
) -> DataFrame:
    """Return each row's set size, plus ``shingles`` and their hash ``item`` for link candidates."""

    def build_sets(chunk: pa.RecordBatch) -> list:
        shingles, offsets = _hash_shingles(chunk["text"], shingle_words)
        sizes = np.diff(offsets)
        max_overlap = sizes - chunk["private"].fill_null(0).to_numpy()
        is_candidate = (sizes > 0) & (
            max_overlap * min_jaccard.denominator >= sizes * min_jaccard.numerator
        )
        candidate_offsets = np.concatenate([[0], np.cumsum(sizes * is_candidate)])
        return [
            chunk["doc_id"],
            chunk["row_key"],
            sizes,
            pa.array(
                range_hashes(shingles, offsets[:-1], offsets[1:]), mask=~is_candidate
            ),
            pa.ListArray.from_arrays(
                candidate_offsets, shingles[np.repeat(is_candidate, sizes)]
            ),
        ]

    return map_text_chunks(
        texts.join(exclusive_counts.hint("shuffle_hash"), "row_key", "left"),
        build_sets,
        "id long, row_key long, n_shingles long, item long, shingles array<long>",
    )


def _build_ordered_sets(members: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return globally ordered ``tokens`` for each distinct set that could reach the threshold."""
    sets = (
        members.where(F.col("item").isNotNull())
        .groupBy("item")
        .agg(
            F.max("n_shingles").alias("size"),
            F.count("*").alias("copies"),
            F.first("shingles").alias("shingles"),
        )
    )
    postings = sets.select("item", F.explode("shingles").alias("shingle"))
    # A token's high bits order it by frequency; the low bits identify the sets that contain it.
    frequency_bits = F.shiftleft(F.floor(F.log2("sets")), 57)
    tokens = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("sets"), F.bit_xor("item").alias("holders"))
        .where(F.col("sets") > 1)
        .groupBy((frequency_bits + F.shiftrightunsigned("holders", 7)).alias("token"))
        .agg(F.count("*").alias("weight"), F.min("shingle").alias("shingle"))
    )
    # Adaptive query execution splits partitions skewed by frequent shingles.
    token_postings = postings.join(tokens.hint("shuffle_hash"), "shingle").join(
        sets.drop("shingles").hint("shuffle_hash"), "item"
    )

    suffix_window = Window.partitionBy("item").orderBy(F.desc("token"))
    suffix_weight = F.sum("weight").over(
        suffix_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    multiplier = min_jaccard.numerator + min_jaccard.denominator
    divisor = min_jaccard.numerator
    # Positional filter: the largest size a matching set can have if this is the first shared token.
    max_match_size = F.call_function(
        "div", F.col("remaining") * multiplier, F.lit(divisor)
    ) - F.col("size")
    in_prefix = _meets_threshold(F.col("remaining"), min_jaccard)
    at_or_after_prefix_end = ~_meets_threshold(
        F.col("remaining") - F.col("weight"), min_jaccard
    )
    return (
        token_postings.withColumn("remaining", suffix_weight)
        .groupBy("item", "size", "copies")
        .agg(
            F.sort_array(F.collect_list(F.struct("token", "weight"))).alias("tokens"),
            F.collect_list(
                F.when(in_prefix, F.struct("token", max_match_size.alias("reach")))
            ).alias("early"),
            F.min(F.when(at_or_after_prefix_end, F.col("shingle"))).alias("min_hash"),
        )
        .where(F.size("early") > 0)
    )


def _meets_threshold(num_shingles: Column, min_jaccard: Fraction) -> Column:
    return (
        num_shingles * min_jaccard.denominator >= F.col("size") * min_jaccard.numerator
    )


def _assign_blocks(
    ordered_sets: DataFrame, block_tokens: int, scratch: ScratchSpace
) -> DataFrame:
    """Assign each set to a ``block``, co-locating similar sets to reduce the number of probes.

    Sets are bucketed by MinHash, which near duplicates usually share. Buckets too large for one
    block are split by hash. The assignment does not affect correctness.
    """
    sets_with_load = ordered_sets.withColumn("load", F.size("tokens") + _SET_TOKENS)
    num_buckets = (
        1 + 2 * (sets_with_load.agg(F.sum("load")).first()[0] or 0) // block_tokens
    )
    bucketed = sets_with_load.withColumn(
        "lane", F.pmod(F.xxhash64("min_hash"), F.lit(num_buckets))
    )
    partitioned = _split_groups_by_load(bucketed, "lane", block_tokens, scratch)
    block = F.xxhash64("lane", "part").alias("block")
    return partitioned.select(
        block, "item", "size", "copies", "load", "tokens", "early"
    )


def _split_groups_by_load(
    sets: DataFrame, group_col: str, block_tokens: int, scratch: ScratchSpace
) -> DataFrame:
    """Hash-partition each group's sets into as many parts as its total ``load`` requires."""
    part_counts = sets.groupBy(group_col).agg(
        F.ceil(F.sum("load") / block_tokens).alias("parts")
    )
    oversized_groups = scratch.save(part_counts.where(F.col("parts") > 1))
    part = F.coalesce(F.pmod(F.xxhash64(group_col, "item"), "parts"), F.lit(0))
    return lookup_join(sets, oversized_groups, group_col, key_rows="parts").withColumn(
        "part", part
    )


def _find_candidate_blocks(blocks: DataFrame) -> DataFrame:
    """For each set, find the lower-numbered blocks that may contain a match."""
    prefix_postings = blocks.select(
        "item", "size", "load", F.col("block").alias("home"), F.inline("early")
    )
    block_bounds = prefix_postings.groupBy("token", F.col("home").alias("block")).agg(
        F.min("size").alias("least_size"), F.max("reach").alias("most_reach")
    )
    return (
        prefix_postings.join(block_bounds.hint("shuffle_hash"), "token")
        .where("block < home AND least_size <= reach AND size <= most_reach")
        .select("item", "load", "block")
        .distinct()
    )


def _join_blocks(
    blocks: DataFrame, probes: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Join each block with itself (as part -1) and with each part of its probe sets."""
    sets = blocks.select("block", "item", "size", "copies", "tokens")
    probe_keys = probes.select("item", "block", "part")

    def with_role_flags(df: DataFrame, stored: bool, probing: bool) -> DataFrame:
        return df.withColumns({"stored": F.lit(stored), "probing": F.lit(probing)})

    def join_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, min_jaccard)

    self_join_rows = with_role_flags(
        sets.withColumn("part", F.lit(-1)), stored=True, probing=True
    )
    build_rows = with_role_flags(
        sets.join(probe_keys.drop("item").distinct(), "block"),
        stored=True,
        probing=False,
    )
    probe_rows = with_role_flags(
        sets.drop("block").join(probe_keys, "item"), stored=False, probing=True
    )
    tiles = (
        self_join_rows.unionByName(build_rows)
        .unionByName(probe_rows)
        .groupBy("block", "part")
    )
    return tiles.applyInArrow(join_tile, LINK_SUMMARY_SCHEMA)


def _find_tile_links(tile: pa.Table, min_jaccard: Fraction) -> pa.Table:
    items, sizes, copies, stored, probing = (
        tile[name].to_numpy()
        for name in ("item", "size", "copies", "stored", "probing")
    )
    token_lists = tile["tokens"].combine_chunks()
    tokens, weights = (field.to_numpy() for field in token_lists.flatten().flatten())
    _, first_indices, ranks = np.unique(tokens, return_index=True, return_inverse=True)
    ranks_by_set = np.split(ranks, np.cumsum(token_lists.value_lengths())[:-1])
    sets = [
        OrderedSet(row, int(sizes[row]), set_ranks)
        for row, set_ranks in enumerate(ranks_by_set)
    ]

    tree = PrefixTree(weights[first_indices], min_jaccard)
    for row in np.flatnonzero(stored):
        tree.add(sets[row])
    adjacency = np.zeros((len(sets), len(sets)), bool)
    for row, matched_rows in tree.matches(
        [sets[row] for row in np.flatnonzero(probing)]
    ):
        adjacency[row, matched_rows] = True
    return summarize_links(
        items, copies, *np.nonzero(np.triu(adjacency | adjacency.T, 1))
    )
