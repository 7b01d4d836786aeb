"""Validate prepared records for loading and assign rejection reasons.

A record is *valid* if it has an id and its text and numeric values fit the target schema. The first valid record for
each id is *accepted*. Records with unparseable prices or dates or with suspicious values are still loaded, and flagged.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.amounts import round_to_cents, line_total, abs_quantity
from tillhouse.functions.sql import (
    with_sql_columns,
    alias_expressions,
    sum_sales,
    struct_of,
)
from tillhouse.operators.grouping import (
    first_per_key,
    last_per_key,
    with_group_aggregates,
)
from tillhouse.operators.lookups import split_by_keys
from tillhouse.schemas import FEED_ORDER, TEXT_WIDTHS
from tillhouse.sources.scratch import stage

REJECTION_REASONS = (
    "missing_id",
    "too_long",
    "out_of_range",
    "duplicate_id",
    "already_stored",
)

# The bounds are the overflow thresholds for int, and for decimal(10,2) and decimal(12,2) after rounding.
# Up to 100 units at an in-range price cannot overflow the total, so most rows skip computing it here.
OUT_OF_RANGE = """(quantity NOT BETWEEN -2147483647 AND 2147483647
    OR abs(price) >= 99999999.995
    OR quantity NOT BETWEEN -100 AND 100 AND abs(signed_total) >= 9999999999.995)"""


def too_long(columns: Iterable[str] = TEXT_WIDTHS) -> str:
    """Return a SQL predicate for any text column exceeding its maximum width. The cheap byte-length test runs first."""
    widths = {name: TEXT_WIDTHS[name] for name in columns if name in TEXT_WIDTHS}
    conditions = (
        f"octet_length({name}) > {width} AND length({name}) > {width}"
        for name, width in widths.items()
    )
    return f"({' OR '.join(conditions)})"


def with_validation_reason(records: DataFrame) -> DataFrame:
    """Add ``reason``: the first row-level validation rule that the record fails, or null if it is valid."""
    return with_sql_columns(
        records,
        reason=f"""CASE WHEN transaction_id IS NULL THEN 'missing_id'
                        WHEN {too_long()} THEN 'too_long'
                        WHEN {OUT_OF_RANGE} THEN 'out_of_range' END""",
    )


def with_rejection_reason(
    records: DataFrame,
    order: Sequence[str] = FEED_ORDER,
    stored: DataFrame | None = None,
    scratch_dir: str | None = None,
) -> DataFrame:
    """Add ``reason``: the first of ``REJECTION_REASONS`` that applies, or null for an accepted record.

    ``order`` determines the first record for each id. ``stored`` holds the transactions already in the target.
    Duplicate and already stored ids are found by counting only the ids, and are staged under ``scratch_dir``. Records
    that definitely have no such id are not shuffled. Also adds the ``duplicate_transactions`` check column.
    """
    ids = records.selectExpr("transaction_id", "false AS is_stored")
    if stored is not None:
        # The star schema soon grows much larger than one batch, so filter out most stored ids during the scan.
        stored_candidates, _ = split_by_keys(stored, ids, "transaction_id")
        ids = ids.union(stored_candidates.selectExpr("transaction_id", "true"))
    counts = ids.groupBy("transaction_id").agg(
        *alias_expressions(copies="count(*)", stored="count_if(is_stored)")
    )
    conflicting_ids = stage(
        counts.filter("copies > 1 AND copies > stored"), scratch_dir
    )
    candidates, conflict_free = split_by_keys(
        with_validation_reason(records), conflicting_ids, "transaction_id"
    )
    resolved = _with_id_conflicts(
        candidates, order, conflicting_ids.filter("stored > 0").select("transaction_id")
    )
    return resolved.unionByName(
        with_sql_columns(conflict_free, duplicate_transactions="false")
    )


def _with_id_conflicts(
    records: DataFrame, order: Sequence[str], stored_ids: DataFrame
) -> DataFrame:
    """Set ``reason`` on valid records whose id arrived earlier or is already stored, and flag all duplicate ids."""
    arrival_order = struct_of(order)
    aggregates = {
        "_first": "min(_arrival) FILTER (WHERE reason IS NULL)",
        "_delivered": "count(_arrival)",
        "_stored": "count_if(_arrival IS NULL)",
    }
    with_id_stats = with_group_aggregates(
        with_sql_columns(records, _arrival=arrival_order),
        ["transaction_id"],
        aggregates,
        spread_by=order,
        having="_delivered > 0 AND _delivered + _stored > 1",
        others=stored_ids,
    )
    conflict = f"CASE WHEN {arrival_order} > _first THEN 'duplicate_id' WHEN _stored > 0 THEN 'already_stored' END"
    updates = {
        "reason": f"coalesce(reason, {conflict})",
        "duplicate_transactions": "coalesce(_delivered > 1, false)",
    }
    return with_sql_columns(with_id_stats, **updates).drop("_arrival", *aggregates)


def drop_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows with a null ``reason``, dropping that column."""
    return validated.filter("reason IS NULL").drop("reason")


def get_latest_versions(
    validated: DataFrame, order: Sequence[str] = FEED_ORDER
) -> DataFrame:
    """Return the latest valid row per id from the output of ``with_validation_reason``, for use in a merge."""
    return last_per_key(drop_rejected(validated), ["transaction_id"], order)


def reconcile(validated: DataFrame) -> DataFrame:
    """Summarize the received, rejected and loaded records per batch from the output of ``with_rejection_reason``."""
    return validated.groupBy("batch_id").agg(
        *alias_expressions(
            records="count(*)",
            **{
                reason: f"count_if(reason = '{reason}')" for reason in REJECTION_REASONS
            },
            loaded="count_if(reason IS NULL)",
            loaded_total=sum_sales(
                round_to_cents("signed_total"), where="reason IS NULL", or_zero=True
            ),
        )
    )


def compare_profiles(
    records: DataFrame, order: Sequence[str] = FEED_ORDER
) -> DataFrame:
    """Compare the sales per region that the basic and advanced profiles would report for the accepted records."""
    valid = with_sql_columns(
        drop_rejected(with_validation_reason(records)),
        total=line_total(abs_quantity("quantity"), "price"),
    )
    totals = with_sql_columns(
        valid, basic=round_to_cents("total"), net=round_to_cents("signed_total")
    )
    return (
        first_per_key(totals, ["transaction_id"], order)
        .groupBy("region")
        .agg(
            *alias_expressions(
                transactions="count(*)",
                basic_sales=sum_sales("basic", or_zero=True),
                net_sales=sum_sales("net", or_zero=True),
                positive_sales=sum_sales("net", where="net > 0", or_zero=True),
                differing="count_if(basic != net)",
            )
        )
    )
