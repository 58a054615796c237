"""Dimension lookups by natural key and surrogate key assignment for new members.

A *member* is one distinct natural key. It is encoded as a single string column, ``member``, so
that aggregations and joins on it share a partitioning and need no null-safe comparisons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.reuse import built_once
from kerbline.functions.text import match_key
from kerbline.operators.joins import lookup_join, prefilter_by_keys
from kerbline.operators.numbering import distinct_key_id
from kerbline.runtime.sizing import is_small
from kerbline.schema import Dimension


@built_once
def member_of(dimension: Dimension) -> Column:
    """Build the member key expression from the dimension's natural key fields."""
    return match_key(dimension.text_fields, dimension.exact_fields)


def stored_members(stored: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the lowest id and row count (``copies``) for each ``member`` of a dimension table."""
    return stored.groupBy(member_of(dimension).alias("member")).agg(
        F.min(dimension.id_column).alias(dimension.id_column),
        F.count("*").alias("copies"),
    )


def resolve_members(
    rows: DataFrame, stored: DataFrame, dimension: Dimension, *earliest: str
) -> DataFrame:
    """Resolve each member in ``rows`` to an existing or new surrogate key.

    Returns one row per member with its id, the spelling that sorts first, its row count (``uses``)
    and ``is_new``. Existing members get their lowest stored id; new members get an id above the
    stored maximum. Columns in ``earliest`` are aggregated to their minimum per member. ``stored``
    must contain the id column and either the dimension's fields or ``member``.
    """
    id_column = dimension.id_column
    member = member_of(dimension).alias("member")
    # Hash-aggregate identical spellings first, so only distinct ones are normalized and sorted.
    incoming = (
        rows.groupBy(*dimension.fields)
        .agg(
            F.count("*").alias("uses"),
            *(F.min(column).alias(column) for column in earliest),
        )
        .select(
            member, F.struct(*dimension.fields).alias("spelling"), "uses", *earliest
        )
    )
    stored_keys = stored.select(
        "member" if "member" in stored.columns else member, id_column
    )
    existing = prefilter_by_keys(stored_keys, incoming, ["member"])
    max_id = stored.agg(F.greatest(F.max(id_column), F.lit(0))).scalar()
    new_id = max_id + distinct_key_id(rows.sparkSession, "member", "is_new")
    return (
        incoming.unionByName(existing, allowMissingColumns=True)
        .groupBy("member")
        .agg(
            F.sum("uses").alias("uses"),
            *(
                F.min(column).alias(column)
                for column in (id_column, "spelling", *earliest)
            ),
        )
        .where(F.col("uses") > 0)
        .withColumn("is_new", F.col(id_column).isNull())
        .withColumn(id_column, F.coalesce(id_column, new_id))
        .select("member", id_column, "spelling.*", *earliest, "uses", "is_new")
    )


def with_member_id(
    rows: DataFrame, members: DataFrame, dimension: Dimension
) -> DataFrame:
    """Replace the natural key fields of ``rows`` with the surrogate key from resolved ``members``.

    ``members`` must cover every row, so a hash with no collisions among them resolves to the same
    id as the full string. That hash is used as a smaller join key when a shuffle may be needed.
    """
    keyed = rows.withColumn("member", member_of(dimension)).drop(*dimension.fields)
    id_lookup = members.select("member", dimension.id_column, "uses")
    if (
        not is_small(id_lookup)
        and _hashed(id_lookup).groupBy("member").count().where("count > 1").isEmpty()
    ):
        keyed = _hashed(keyed)
        id_lookup = _hashed(id_lookup)
    return lookup_join(keyed, id_lookup, "member", key_rows="uses").drop(
        "member", "uses"
    )


def _hashed(rows: DataFrame) -> DataFrame:
    return rows.withColumn("member", F.xxhash64("member"))


def merge_members(
    rows: DataFrame, stored: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the stored rows unchanged plus one row per new member, flagged by ``is_new``."""
    columns = (dimension.id_column, *dimension.fields)
    inserts = (
        resolve_members(rows, stored, dimension)
        .where("is_new")
        .select(*columns, "is_new")
    )
    return stored.select(*columns, F.lit(False).alias("is_new")).unionByName(inserts)


def superseded_ids(stored: DataFrame, dimension: Dimension) -> DataFrame:
    """Map each duplicate row's id to the lowest id for the same member (``survivor_id``)."""
    id_column = dimension.id_column
    survivors = (
        stored_members(stored, dimension)
        .where(F.col("copies") > 1)
        .select("member", F.col(id_column).alias("survivor_id"))
    )
    members = stored.select(member_of(dimension).alias("member"), id_column)
    return (
        lookup_join(members, survivors, "member", "inner")
        .where(F.col(id_column) != F.col("survivor_id"))
        .select(id_column, "survivor_id")
    )
