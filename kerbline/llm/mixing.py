"""Mix sources to target weights, interleaved so that any contiguous range follows those weights.

Each source's documents are shuffled, repeated as needed to reach its target, and split into blocks
with a fixed word count. Slot ``k`` of the mix is assigned to the source whose cumulative weight
interval contains the ``k``-th van der Corput point. A source's ``r``-th slot then gets the
``r``-th of its shuffled blocks. Over any ``n`` consecutive slots, a source deviates from its share
by about ``log n`` blocks, compared with ``sqrt n`` for random sampling.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.llm.documents import select_keyed_texts, row_key
from kerbline.llm.words import WORD_PATTERN
from kerbline.runtime.literal import literal_table
from kerbline.runtime.scratch import ScratchSpace, materialize_result

Source = str | None
Weights = Mapping[Source, float]

_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2
_WORD_WITH_WHITESPACE_PATTERN = rf"[\x20\x09-\x0D]*+{WORD_PATTERN}[\x20\x09-\x0D]*+"
_PLAN_SCHEMA = (
    "source string, source_no int, documents long, source_size long, target double, "
    "quota long, blocks long, blocks_before long, stride long"
)


@dataclass(frozen=True)
class Mix:
    """The contents and ordering of a source mix.

    ``documents`` has one row per input row: ``doc_id``, ``size``, ``source_size``, its source's
    ``target``, the number of words ``taken`` (including repeats) and ``source``. ``pieces`` has one
    row per document span of ``words`` words starting at ``first_word``. Sort these rows by ``slot``
    and ``position`` to get the mix order. Slot numbers are not contiguous.
    """

    documents: DataFrame
    pieces: DataFrame


def mix_sources(
    documents: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    budget: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = 2048,
    seed: int = 0,
    max_sources: int = 100_000,
) -> Mix:
    """Mix documents by ``source``, targeting ``budget`` times their total word count.

    ``weights`` maps sources to weights, or is a function that builds that mapping from the sorted
    sources (nulls last). Sources without a weight are excluded. Targets come from
    :func:`allocate_capped_targets` and are met to the word, so one document per source may be
    truncated. The result is deterministic regardless of input partitioning. To bound the plan
    size, more than ``max_sources`` sources raise ``ValueError``.

    Null is treated as a regular source. Null or blank texts have size 0 and are never selected.
    Duplicate rows count as separate documents. Empty input produces an empty mix.
    """
    if budget < 0 or max_epochs <= 0 or block_words < 1:
        raise ValueError(
            "The budget must not be negative; epochs and block size must be positive"
        )
    spark = documents.sparkSession
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    with ScratchSpace(spark) as scratch:
        doc_sizes = scratch.save(
            documents.select(
                "doc_id", "source", row_key().alias("row_key"), word_count.alias("size")
            )
        )
        source_stats = (
            doc_sizes.groupBy("source")
            .agg(F.count("*"), F.sum("size"))
            .take(max_sources + 1)
        )
        if len(source_stats) > max_sources:
            raise ValueError(f"There are more than {max_sources} sources")
        source_stats.sort(key=lambda row: (row.source is None, row.source))
        sizes = {source: words for source, _, words in source_stats}
        weights = weights(list(sizes)) if callable(weights) else weights
        targets = allocate_capped_targets(
            sizes, weights, budget * sum(sizes.values()), max_epochs
        )
        plan_rows, total_blocks = _build_plan_rows(source_stats, targets, block_words)
        plan = literal_table(spark, plan_rows, _PLAN_SCHEMA)

        slots = _schedule_blocks(plan, total_blocks, len(plan_rows))
        block_pieces = _split_into_blocks(
            _shuffle_documents(doc_sizes, plan, seed), block_words
        )
        scheduled = materialize_result(
            block_pieces.join(
                slots.hint("shuffle_hash"), ["source_no", "block"], "left"
            )
        )

    words_taken = F.sum(
        F.when(F.col("slot").isNotNull(), F.col("words")).otherwise(0)
    ).alias("taken")
    doc_columns = ["doc_id", "size", "source_size", "target"]
    doc_totals = scheduled.groupBy("row_no", "source", *doc_columns).agg(words_taken)
    pieces = scheduled.where(F.col("slot").isNotNull()).select(
        "slot",
        "position",
        "doc_id",
        "source",
        "epoch",
        "first_word",
        "words",
        "size",
        "row_key",
    )
    return Mix(doc_totals.select(*doc_columns, "taken", "source"), pieces)


def extract_mix_texts(mix: Mix, documents: DataFrame) -> DataFrame:
    """Return the mix's pieces with their ``text`` from ``documents``, preserving whitespace."""
    piece_columns = [
        "slot",
        "position",
        "doc_id",
        "source",
        "epoch",
        "first_word",
        "words",
    ]
    piece_range = F.struct("first_word", "words")
    doc_ranges = mix.pieces.groupBy("row_key").agg(
        F.collect_set(piece_range).alias("ranges"),
        F.bool_and(F.col("words") == F.col("size")).alias("whole"),
    )
    # Tokenize each text once for all of its pieces, skipping texts that are only used in full.
    tokens = F.regexp_extract_all("text", F.lit(_WORD_WITH_WHITESPACE_PATTERN), 0)
    parts = F.when(F.col("whole"), F.array("text")).otherwise(tokens)

    def map_ranges_to_texts(words: Column) -> Column:
        def extract_piece(word_range: Column) -> Column:
            return F.array_join(
                F.slice(words, word_range.first_word + 1, word_range.words), ""
            )

        return F.map_from_arrays("ranges", F.transform("ranges", extract_piece))

    # Every step is keyed by row_key alone, so the texts are shuffled only once.
    return (
        select_keyed_texts(documents)
        .dropDuplicates(["row_key"])
        .join(doc_ranges.hint("merge"), "row_key")
        .select(
            "row_key",
            F.transform(F.array(parts), map_ranges_to_texts)[0].alias("texts"),
        )
        .join(mix.pieces.hint("merge"), "row_key")
        .select(*piece_columns, F.col("texts")[piece_range].alias("text"))
    )


def allocate_capped_targets(
    sizes: Mapping[Source, int], weights: Weights, total: float, max_epochs: float
) -> dict[Source, float]:
    """Allocate ``total`` by weight, capping each source at ``max_epochs`` times its size.

    Any excess is redistributed among the other sources.
    """
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative")
    targets = dict.fromkeys(sizes, 0.0)
    weighted_sources = [source for source in sizes if weights.get(source)]
    remaining_weight = math.fsum(weights[source] for source in weighted_sources)
    # Visit sources in the order they reach their caps, so one pass redistributes all the excess.
    for source in sorted(
        weighted_sources, key=lambda source: sizes[source] / weights[source]
    ):
        share = total * weights[source] / max(remaining_weight, weights[source])
        targets[source] = min(share, float(max_epochs * sizes[source]))
        total = max(total - targets[source], 0.0)
        remaining_weight -= weights[source]
    return targets


def _build_plan_rows(
    source_stats: Sequence[tuple], targets: Mapping[Source, float], block_words: int
) -> tuple[list[tuple], int]:
    """Return one plan row per source, and the total number of blocks."""
    rows, blocks_before = [], 0
    for source_no, (source, num_documents, size) in enumerate(source_stats):
        quota = math.floor(targets[source])
        num_blocks = -(-quota // block_words)
        size_fields = (
            num_documents,
            size,
            targets[source],
            quota,
            num_blocks,
            blocks_before,
        )
        rows.append((source, source_no, *size_fields, _coprime_stride(num_blocks)))
        blocks_before += num_blocks
    return rows, blocks_before


def _coprime_stride(num_blocks: int) -> int:
    """Return an overflow-safe stride that visits each block once and separates adjacent blocks."""
    start = int(_INVERSE_GOLDEN_RATIO * min(num_blocks, 2**62 // max(num_blocks, 1)))
    return next(stride for stride in count(start) if math.gcd(stride, num_blocks) == 1)


def _schedule_blocks(plan: DataFrame, total_blocks: int, num_sources: int) -> DataFrame:
    """Assign a ``slot`` to each ``block`` of each source.

    The first ``2**bits`` van der Corput points are all multiples of ``2**-bits``. Each source's
    interval spans one such step per block, so it gets exactly one slot per block. The remaining
    slots stay empty.
    """
    bits = max(total_blocks - 1, 1).bit_length()
    point = F.conv(F.reverse(F.lpad(F.bin("id"), bits, "0")), 2, 10).cast("long")
    points = (
        plan.sparkSession.range(2**bits)
        .withColumn("point", point)
        .toDF("slot", "point")
    )

    # Binned range join: split the unit interval into equal-width cells, about one per source.
    cell_width = total_blocks // max(num_sources, 1) + 1
    low = F.col("blocks_before")
    high = F.col("blocks_before") + F.col("blocks") - 1
    cells = F.explode(F.sequence(_div(low, cell_width), _div(high, cell_width)))
    intervals = F.broadcast(plan.where(F.col("blocks") > 0).withColumn("cell", cells))
    slots = (
        points.withColumn("cell", _div(F.col("point"), cell_width))
        .join(intervals, "cell")
        .where(F.col("point").between(low, high))
        .withColumn("lane", F.shiftright("slot", bits // 2))
    )
    ranked = _with_running_total(slots, "slot", F.lit(1), "rank")
    block = F.pmod((F.col("rank") + 1) * F.col("stride"), "blocks")
    return ranked.select("source_no", block.alias("block"), "slot")


def _shuffle_documents(doc_sizes: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Join documents to the plan and add each one's word ``offset`` within its shuffled source."""
    with_plan = doc_sizes.join(
        F.broadcast(plan), doc_sizes.source.eqNullSafe(plan.source)
    ).drop(plan.source)
    hashed = with_plan.withColumn("draw", F.xxhash64("row_key", F.lit(seed)))
    bucketed = hashed.withColumn("lane", F.pmod("draw", F.ceil(F.sqrt("documents"))))
    row_number = F.row_number().over(
        Window.partitionBy("source_no", "lane").orderBy("draw")
    )
    numbered = bucketed.withColumn(
        "row_no", F.struct("lane", row_number.alias("place"))
    )
    return _with_running_total(numbered, "draw", F.col("size"), "offset")


def _with_running_total(
    df: DataFrame, order_col: str, amount: Column, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``amount`` per source, ordered by ``lane`` and ``order_col``.

    One window runs within each ``lane`` bucket and another over the bucket totals, so a source
    with ``n`` rows has about ``sqrt n`` rows per window partition.
    """

    def sum_preceding(window: Window, value: Column) -> Column:
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    keys = ["source_no", "lane"]
    lane_totals = df.groupBy(*keys).agg(F.sum(amount).alias("total"))
    lane_start = sum_preceding(
        Window.partitionBy("source_no").orderBy("lane"), F.col("total")
    )
    lane_starts = lane_totals.select(*keys, lane_start.alias("lane_start")).hint(
        "shuffle_hash"
    )
    offset_in_lane = sum_preceding(Window.partitionBy(*keys).orderBy(order_col), amount)
    return df.join(lane_starts, keys).withColumn(
        output_col, F.col("lane_start") + offset_in_lane
    )


def _split_into_blocks(shuffled: DataFrame, block_words: int) -> DataFrame:
    """Split documents at block boundaries; unselected documents get one row with a null block."""
    offset = F.col("offset")
    size = F.col("size")
    quota = F.col("quota")
    start = F.col("start")
    end = F.col("end")
    block_start = F.col("block") * block_words
    last_epoch = _div(quota - 1 - offset, F.col("source_size"))
    epochs = F.when((size > 0) & (offset < quota), F.sequence(F.lit(0), last_epoch))
    blocks = F.sequence(_div(start, block_words), _div(end - 1, block_words))
    piece_start = F.greatest(start, block_start)
    return (
        shuffled.withColumn("epoch", F.explode_outer(epochs))
        .withColumn("start", F.col("epoch") * F.col("source_size") + offset)
        .withColumn("end", F.least(start + size, quota))
        .withColumn("block", F.explode_outer(blocks))
        .select(
            *(
                "row_no",
                "row_key",
                "doc_id",
                "size",
                "source",
                "source_no",
                "source_size",
            ),
            *("target", "epoch", "block"),
            (piece_start - block_start).cast("int").alias("position"),
            (piece_start - start).cast("int").alias("first_word"),
            (F.least(end, block_start + block_words) - piece_start)
            .cast("int")
            .alias("words"),
        )
    )


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
