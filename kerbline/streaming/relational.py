"""Insert-only streaming load from the request feed into the relational tables.

The stream keeps no high-water mark: a request is new if its ID is not already stored. It therefore
also picks up late-arriving keys below the batch loader's high-water mark.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbline.functions.text import fold
from kerbline.loading.agencies import (
    collect_agency_names,
    build_agency_merge_plan,
    with_name_check,
)
from kerbline.loading.normalize import (
    is_valid_row,
    validate_rows,
    write_agencies,
    write_requests,
)
from kerbline.loading.warehouse import create_tables
from kerbline.operators.dimensions import member_of
from kerbline.operators.joins import prefilter_by_keys, build_key_range_filter
from kerbline.runtime.parallel import run_concurrently
from kerbline.runtime.scratch import ScratchSpace
from kerbline.schema import LOCATION
from kerbline.sources.store import BATCH_NO, TableStore
from kerbline.streaming.sinks import Changes, start_sink

_ARRIVAL_ORDER = ("arrived_at", "arrival_id")


def start_relational_load(
    feed: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Insert the first valid record of each new request, adding dimension rows as needed.

    A new agency takes its name from its first valid record. Records that fail validation or have a
    conflicting agency name go to ``feed_quarantine``, and ``request_arrival`` maps each request
    to its source record. Files must be delivered in arrival order.
    """
    with store.writing(wait=True):
        create_tables(store, "feed_quarantine", "request_arrival", "location_member")
    return start_sink(
        feed, store, "relational_load", partial(_write_batch, store), interval
    )


def _first_arrivals(df: DataFrame, key: Column) -> DataFrame:
    """Return the earliest record per key, using an aggregate to deduplicate before the shuffle."""
    earliest = F.min_by(F.struct(*df.columns), F.struct(*_ARRIVAL_ORDER))
    return df.groupBy(key).agg(earliest.alias("earliest")).select("earliest.*")


def _write_batch(store: TableStore, arrivals: DataFrame, batch_id: int) -> Changes:
    with ScratchSpace(store.spark) as scratch:
        batch_no = F.lit(batch_id + 1).alias(BATCH_NO)
        batch_df = scratch.save(
            validate_rows(arrivals, F.lit(False), *_ARRIVAL_ORDER, batch_no)
        )
        names_df = batch_df.where(is_valid_row()).select(
            "agency_code", "agency_name", BATCH_NO, *_ARRIVAL_ORDER
        )
        earliest_names_df = _first_arrivals(names_df, fold("agency_code"))
        agency_plan_df = scratch.save(
            build_agency_merge_plan(
                collect_agency_names(earliest_names_df, store.read("agency"))
            )
        )
        batch_df = with_name_check(batch_df, agency_plan_df)

        in_range_df = store.read("service_request").where(
            build_key_range_filter(batch_df, "request_id")
        )
        existing_df = prefilter_by_keys(in_range_df, batch_df, ["request_id"])
        deduplicated_df = _first_arrivals(
            batch_df.where(is_valid_row()), F.col("request_id")
        )
        inserts_df = scratch.save(
            deduplicated_df.join(existing_df, "request_id", "left_anti")
        )
        rejected_df = scratch.save_if_large(
            batch_df.where(~is_valid_row()).select("arrival_id", "reasons")
        )
        audit_tables = {
            "feed_quarantine": rejected_df.join(arrivals, "arrival_id"),
            "request_arrival": inserts_df.select("request_id", "arrival_id"),
        }
        index_part = _index_new_locations(store)
        members_df = store.read("location_member").unionByName(
            store.read_parts(index_part)
        )
        results = run_concurrently(
            store.spark,
            {
                "requests": lambda: write_requests(
                    store, inserts_df, scratch, {LOCATION: members_df}
                ),
                "expected": inserts_df.count,
                "logs": lambda: store.write_all(audit_tables),
                "agency": lambda: write_agencies(store, agency_plan_df),
            },
        )
    store.require_rows(results["expected"], results["requests"]["service_request"])
    appended_parts = (
        results["requests"] | results["logs"] | {"location_member": index_part}
    )
    return Changes(appended_parts, {"agency": results["agency"]})


def _index_new_locations(store: TableStore) -> Part:
    """Write ``location_member`` rows for the locations added since the last batch.

    IDs increase monotonically, so each stored location is normalized only once.
    """
    locations_df = store.read("incident_location")
    [max_indexed_id] = store.read("location_member").agg(F.max("location_id")).first()
    if max_indexed_id is not None:
        locations_df = locations_df.where(F.col("location_id") > max_indexed_id)
    members_df = locations_df.select(member_of(LOCATION).alias("member"), "location_id")
    return store.write("location_member", members_df)
