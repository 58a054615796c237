"""Template-based removal of boilerplate lines, using only built-in Spark functions.

Lines are parsed with the fixed-depth tree from Drain (He, Zhu, Zheng and Lyu, ICWS 2017): tokens
that look like variables are masked, and each line is routed to a leaf by its token count and
leading tokens. Drain then merges lines in arrival order. Here, all variants (distinct masked lines)
in a leaf instead vote on which fields are constant, which needs only aggregations and makes the
templates independent of input order.

A line's template consists of its own highest-voted fields, so a leaf can contain any number of
templates. Because a frequent value can outvote the constants of a rare template, each leaf is also
split into branches on the non-leading tokens, and voting is repeated within each branch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.llm.documents import select_keyed_texts, with_result_columns
from kerbline.runtime.scratch import ScratchSpace, materialize_result
from kerbline.runtime.sizing import shuffle_partitions

_WILDCARD = "<*>"
# Numbers, dates, versions and email addresses: any token with a digit or an at sign.
_VARIABLE_CHAR_PATTERN = r"[0-9@]"
_VARIABLE_TOKEN_PATTERN = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*"
_CONSTANT_TOKEN_PATTERN = r"(?<!\S)[^\s0-9@]++(?!\S)"
# Maximum text size of a node counted in one task. Fields of larger nodes are spread across tasks.
_NODE_BYTES = 2**20


@dataclass(frozen=True)
class TemplateConfig:
    """Settings for grouping lines into templates and classifying templates as boilerplate.

    ``leading_tokens`` is the tree depth below the token count level. ``similarity`` is the fraction
    of a line's remaining tokens treated as constants, taking those shared by the most variants
    first; the rest are variable fields. A template is boilerplate if it occurs in at least
    ``min_documents`` distinct texts.
    """

    leading_tokens: int = 2
    similarity: float = 0.6
    min_documents: int = 5

    def __post_init__(self) -> None:
        if (
            self.leading_tokens < 0
            or not 0 < self.similarity <= 1
            or self.min_documents < 2
        ):
            raise ValueError(f"Invalid {self}")


def drop_recurring_lines(
    documents: DataFrame,
    config: TemplateConfig = TemplateConfig(),
    keep_first: bool = False,
    report_as: str | None = "dropped_lines",
) -> DataFrame:
    """Remove boilerplate lines from each document's ``text``.

    Text is split on line feeds. If ``report_as`` is set, that column lists the zero-based numbers
    of the dropped lines. Identical texts count once, so a document is not emptied just because it
    has exact duplicates. With ``keep_first``, a template's lines are kept in the text with the
    smallest ``doc_id`` that contains it (nulls last, ties broken by a hash of the text).

    Blank lines are always kept, and lines with only variable tokens match only lines with the same
    values. Null text stays null, and a text with every line removed becomes empty. Duplicate rows
    all get the same result. Empty input returns an empty result.
    """
    with ScratchSpace(documents.sparkSession) as scratch:
        texts = select_keyed_texts(documents)
        uses = scratch.save(_extract_line_occurrences(texts, config.leading_tokens))
        # Materialize aggregates before joining them back. Otherwise adaptive query execution
        # cannot split partitions skewed by a hot leaf or template.
        leaves = scratch.save(_find_frequent_leaves(uses, config.min_documents))
        variants = scratch.save(_extract_variants(texts, uses, leaves))
        votes = scratch.save(_vote_on_templates(variants, config, scratch))
        line_templates = scratch.save(
            _join_lines_to_templates(
                uses, scratch.save(_resolve_templates(variants, votes))
            )
        )
        recurring = scratch.save(
            _find_recurring_templates(line_templates, config.min_documents)
        )

        branches = scratch.save(_find_unresolved_branches(votes, recurring))
        branch_variants = scratch.save(_get_branch_variants(variants, votes, branches))
        branch_votes = scratch.save(
            _vote_on_templates(branch_variants, config, scratch).drop("branches")
        )
        branch_line_templates = scratch.save(
            _join_lines_to_templates(uses, branch_votes)
        )
        recurring = recurring.union(
            scratch.save(
                _find_recurring_templates(branch_line_templates, config.min_documents)
            )
        )
        line_templates = line_templates.union(branch_line_templates)
        lines_to_drop = materialize_result(
            _find_lines_to_drop(line_templates, recurring, keep_first)
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        text = F.when(result.isNull(), F.col("text")).otherwise(
            _remove_lines(result.line_numbers)
        )
        line_numbers = F.coalesce(result.line_numbers, F.array().cast("array<int>"))
        return {"text": text, report_as: line_numbers} if report_as else {"text": text}

    return with_result_columns(documents, lines_to_drop, build_output_columns)


def _mask_and_tokenize(line: Column) -> Column:
    masked = F.when(
        line.rlike(_VARIABLE_CHAR_PATTERN) & line.rlike(_CONSTANT_TOKEN_PATTERN),
        F.regexp_replace(line, _VARIABLE_TOKEN_PATTERN, _WILDCARD),
    ).otherwise(line)
    return F.regexp_extract_all(masked, F.lit(r"\S+"), 0)


def _extract_line_occurrences(texts: DataFrame, leading_tokens: int) -> DataFrame:
    """Return one row per non-blank line, with its ``leaf`` and its token hash as ``variant``."""
    key_cols = ["row_key", "doc_id", "text_key"]
    line = F.col("line")
    leaf = F.xxhash64(F.size("tokens"), F.slice("tokens", 1, leading_tokens))
    return (
        texts.withColumn("text_key", F.xxhash64("text"))
        .select(*key_cols, F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .where(line.rlike(r"\S"))
        .withColumn("tokens", _mask_and_tokenize(line))
        .select(
            *key_cols,
            "line_no",
            F.xxhash64("tokens").alias("variant"),
            leaf.alias("leaf"),
        )
    )


def _find_frequent_leaves(uses: DataFrame, min_lines: int) -> DataFrame:
    """Return each ``leaf`` with enough lines to contain a recurring template."""
    return (
        uses.groupBy("leaf").count().where(F.col("count") >= min_lines).select("leaf")
    )


def _extract_variants(
    texts: DataFrame, uses: DataFrame, leaves: DataFrame
) -> DataFrame:
    """Return each variant in ``leaves`` with its masked ``line``, ``uses`` count and leaf ``node``.

    Each variant is read from a single document, so frequent lines do not skew the join.
    """
    variant_sources = uses.groupBy("leaf", "variant").agg(
        F.min("row_key").alias("row_key"),
        F.min_by("line_no", "row_key").alias("line_no"),
        F.count("*").alias("uses"),
    )
    variant_cols = ["leaf", "variant", "uses"]
    lines_to_fetch = (
        variant_sources.join(leaves.hint("shuffle_hash"), "leaf")
        .groupBy("row_key")
        .agg(F.collect_list(F.struct("line_no", *variant_cols)).alias("wanted"))
    )
    line = F.array_join(_mask_and_tokenize(F.get("lines", F.col("line_no"))), " ")
    return (
        texts.join(lines_to_fetch.hint("shuffle_hash"), "row_key")
        .select("row_key", "wanted", F.split("text", "\n").alias("lines"))
        .select("row_key", "lines", F.inline("wanted"))
        .select(
            "row_key",
            F.col("leaf").alias("node"),
            "variant",
            "uses",
            line.alias("line"),
        )
        # The join co-locates duplicate rows, so keeping the join key here avoids another shuffle.
        .distinct()
        .drop("row_key")
    )


def _explode_fields(variants: DataFrame, config: TemplateConfig) -> DataFrame:
    """Explode non-leading tokens into ``field`` rows; ``needed`` is the line's constant count."""
    num_fields = F.size("tokens") - config.leading_tokens
    key_cols = ["node", "variant", "uses", "needed"]
    return (
        variants.withColumn("tokens", F.split("line", " "))
        .withColumn("needed", F.ceil(num_fields * config.similarity).cast("int"))
        .select(*key_cols, F.posexplode("tokens").alias("place", "token"))
        .where(F.col("place") >= config.leading_tokens)
        .select(*key_cols, "place", F.xxhash64("node", "place", "token").alias("field"))
    )


def _vote_on_templates(
    variants: DataFrame, config: TemplateConfig, scratch: ScratchSpace
) -> DataFrame:
    """Compute ``template`` and ``branches`` for variants that share enough fields in their node.

    A branch id is derived from the variants that contain a field, so fields that always co-occur
    form one branch. Whichever fields are a line's constants, the last one has rank ``needed`` or
    later. The line is assigned to the branches of all such fields, so lines with the same template
    share a branch. Fields in too few lines for a template to recur do not create a branch.
    """
    oversized_nodes = scratch.save(_find_oversized_nodes(variants))
    small_node_variants = variants.join(
        F.broadcast(oversized_nodes), "node", "left_anti"
    )
    votes = _select_templates_by_votes(
        _find_shared_fields_by_node(small_node_variants, config)
    )
    if oversized_nodes.isEmpty():
        return votes
    large_node_variants = variants.join(
        F.broadcast(oversized_nodes), "node", "left_semi"
    )
    return votes.union(
        _select_templates_by_votes(
            _find_shared_fields_distributed(large_node_variants, config, scratch)
        )
    )


def _find_oversized_nodes(variants: DataFrame) -> DataFrame:
    """Return each ``node`` too large for one task (at most one per ``_NODE_BYTES`` of text)."""
    node_sizes = variants.groupBy("node").agg(
        F.sum(F.octet_length("line")).alias("size")
    )
    return node_sizes.where(F.col("size") > _NODE_BYTES).select("node")


def _find_shared_fields_by_node(
    variants: DataFrame, config: TemplateConfig
) -> DataFrame:
    """Return the fields shared by multiple variants, with their ``votes`` and ``branch``.

    Lines are shuffled before they are exploded, because one row per token is many times larger.
    For the same reason, the partition count is set explicitly to stop Spark coalescing partitions.
    """
    fields = _explode_fields(
        variants.repartition(shuffle_partitions(variants.sparkSession), "node"), config
    )
    field_window = Window.partitionBy("field", "node")
    can_recur = F.sum("uses").over(field_window) >= config.min_documents
    branch = F.when(can_recur, F.bit_xor("variant").over(field_window))
    field_votes = fields.withColumns(
        {"votes": F.count("*").over(field_window), "branch": branch}
    )
    return field_votes.where(F.col("votes") > 1)


def _find_shared_fields_distributed(
    variants: DataFrame, config: TemplateConfig, scratch: ScratchSpace
) -> DataFrame:
    """Like :func:`_find_shared_fields_by_node`, but shuffles tokens to handle nodes of any size."""
    fields = _explode_fields(variants, config)
    branch = F.when(F.sum("uses") >= config.min_documents, F.bit_xor("variant"))
    shared_fields = scratch.save(
        fields.groupBy("field")
        .agg(F.count("*").alias("votes"), branch.alias("branch"))
        .where(F.col("votes") > 1)
    )
    return fields.join(shared_fields.hint("shuffle_hash"), "field")


def _select_templates_by_votes(shared_fields: DataFrame) -> DataFrame:
    """Rank each variant's shared fields by votes to derive its ``template`` and ``branches``."""
    ranked_fields = F.sort_array(
        F.collect_list(F.struct(-F.col("votes"), "place", "field", "branch"))
    )
    template = F.xxhash64(F.slice("ranked.field", 1, "needed"))
    branches = F.array_distinct(F.slice("ranked.branch", "needed", F.size("ranked")))
    return (
        shared_fields.groupBy("variant", "node", "needed")
        .agg(ranked_fields.alias("ranked"))
        .where(F.size("ranked") >= F.col("needed"))
        .select(
            "variant",
            template.alias("template"),
            F.array_compact(branches).alias("branches"),
        )
    )


def _resolve_templates(variants: DataFrame, votes: DataFrame) -> DataFrame:
    """Map each ``variant`` to its voted leaf ``template``, falling back to the variant itself."""
    variants_with_votes = variants.join(votes.hint("shuffle_hash"), "variant", "left")
    return variants_with_votes.select(
        "variant", F.coalesce("template", "variant").alias("template")
    )


def _join_lines_to_templates(uses: DataFrame, templates: DataFrame) -> DataFrame:
    """Return one row per line occurrence and ``template`` of its variant."""
    return uses.drop("leaf").join(templates.hint("shuffle_hash"), "variant")


def _find_unresolved_branches(votes: DataFrame, recurring: DataFrame) -> DataFrame:
    """Return, as ``node``, each branch containing a variant whose leaf template does not recur."""
    unmatched = votes.join(recurring.hint("shuffle_hash"), "template", "left_anti")
    return unmatched.select(F.explode("branches").alias("node")).distinct()


def _get_branch_variants(
    variants: DataFrame, votes: DataFrame, branches: DataFrame
) -> DataFrame:
    """Return all variants in ``branches``.

    Already matched variants are included because their votes support others of the same template.
    """
    return (
        votes.select("variant", F.explode("branches").alias("node"))
        .join(branches.hint("shuffle_hash"), "node")
        .hint("shuffle_hash")
        .join(variants.drop("node"), "variant")
    )


def _find_recurring_templates(
    line_templates: DataFrame, min_documents: int
) -> DataFrame:
    """Return templates in at least ``min_documents`` distinct texts, each with its ``first_text``."""
    first_text_key = F.min(
        F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    ).text_key
    return (
        line_templates.groupBy("template", "text_key")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("template")
        .agg(F.count("*").alias("texts"), first_text_key.alias("first_text"))
        .where(F.col("texts") >= min_documents)
    )


def _find_lines_to_drop(
    line_templates: DataFrame, recurring: DataFrame, keep_first: bool
) -> DataFrame:
    """Return the sorted ``line_numbers`` to drop for each affected ``row_key``."""
    boilerplate_lines = line_templates.join(recurring.hint("shuffle_hash"), "template")
    if keep_first:
        boilerplate_lines = boilerplate_lines.where(
            F.col("text_key") != F.col("first_text")
        )
    line_numbers = F.sort_array(F.collect_set("line_no")).alias("line_numbers")
    return boilerplate_lines.groupBy("row_key").agg(line_numbers)


def _remove_lines(numbers: Column) -> Column:
    """Remove the given lines from ``text`` in linear time. ``numbers`` must be sorted ascending."""
    prev_numbers = F.slice(F.array_prepend(numbers, -1), 1, F.size(numbers))

    def build_keep_flags(line_no: Column, prev_line_no: Column) -> Column:
        return F.array_append(
            F.array_repeat(F.lit(True), line_no - prev_line_no - 1), False
        )

    def null_if_dropped(line: Column, keep: Column) -> Column:
        return F.when(F.coalesce(keep, F.lit(True)), line)

    keep_flags = F.flatten(F.zip_with(numbers, prev_numbers, build_keep_flags))
    return F.array_join(
        F.zip_with(F.split("text", "\n"), keep_flags, null_if_dropped), "\n"
    )
