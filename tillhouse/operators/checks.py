"""The eight data quality checks on prepared records. Checks flag and count rows but never drop them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame

from tillhouse.functions.amounts import abs_quantity
from tillhouse.functions.draws import RandomSampler
from tillhouse.functions.sql import with_sql_columns, alias_expressions
from tillhouse.operators.grouping import top_per_key, with_group_aggregates
from tillhouse.schemas import UNKNOWN
from tillhouse.sources.scratch import stage

CHECKS = (
    "missing_customer",
    "negative_quantities",
    "duplicate_transactions",
    "missing_product_info",
    "invalid_prices",
    "date_issues",
    "missing_transaction_ids",
    "suspicious_values",
)


@dataclass(frozen=True)
class Limits:
    """Business limits for flagging suspicious sales. A value exactly at a limit is not flagged."""

    max_quantity: int = 1000
    min_price: Decimal = Decimal("0.01")
    max_total: Decimal = Decimal("100000")

    def breaches(self) -> dict[str, str]:
        """Return a SQL predicate for each limit breach. Nulls and large negative totals do not count as breaches."""
        return {
            "high_quantity": f"coalesce({abs_quantity('quantity')} > {self.max_quantity}, false)",
            "low_price": f"coalesce(price < {self.min_price}, false)",
            "high_total": f"coalesce(signed_total > {self.max_total}, false)",
        }


DEFAULT_LIMITS = Limits()


def build_row_checks(limits: Limits = DEFAULT_LIMITS) -> dict[str, str]:
    """Return a SQL predicate for each of the seven row-level checks. Each is true on failure and never null."""
    return {
        "missing_customer": "customer_id IS NULL",
        "negative_quantities": "coalesce(quantity < 0, false)",
        "missing_product_info": "product_id IS NULL OR product_name IS NULL OR price IS NULL",
        "invalid_prices": "coalesce(price <= 0, true)",
        "date_issues": "date IS NOT NULL AND date_std IS NULL",
        "missing_transaction_ids": "transaction_id IS NULL",
        "suspicious_values": " OR ".join(limits.breaches().values()),
    }


def run_checks(
    records: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    record_key: Sequence[str] = ("record_id",),
) -> DataFrame:
    """Add one boolean column per check, then fill null customer ids with 'Unknown'.

    Every occurrence of a repeated transaction id is flagged as a duplicate, and null ids are treated as equal.
    """
    with_counts = with_group_aggregates(
        with_sql_columns(records, **build_row_checks(limits)),
        ["transaction_id"],
        {"_copies": "count(*)"},
        spread_by=record_key,
        having="_copies > 1",
    )
    return with_sql_columns(
        with_counts,
        duplicate_transactions="_copies IS NOT NULL",
        customer_id=f"coalesce(customer_id, '{UNKNOWN}')",
    ).drop("_copies")


def check_counts(
    records: DataFrame, limits: Limits = DEFAULT_LIMITS, per: Sequence[str] = ()
) -> DataFrame:
    """Return the failure counts for all eight checks as (issue, records), including zero counts.

    With ``per``, each group is checked independently. Only the ids are shuffled. Without ``per``, that shuffle is
    skipped if the records already have a ``duplicate_transactions`` column.
    """
    checks = build_row_checks(limits)
    if "duplicate_transactions" in records.columns and not per:
        checks["duplicate_transactions"] = "duplicate_transactions"
    row_check_counts = (
        records.groupBy(*per)
        .agg(
            *alias_expressions(
                **{name: f"count_if({predicate})" for name, predicate in checks.items()}
            )
        )
        .unpivot(list(per), list(checks), "issue", "records")
    )
    if len(checks) == len(CHECKS):
        return row_check_counts
    duplicate_counts = (
        records.groupBy(*per, "transaction_id")
        .agg(*alias_expressions(copies="count(*)"))
        .groupBy(*per)
        .agg(
            *alias_expressions(
                issue="'duplicate_transactions'",
                records="coalesce(sum(copies) FILTER (WHERE copies > 1), 0)",
            )
        )
    )
    return row_check_counts.unionByName(duplicate_counts)


def summarize_issues(counts: DataFrame) -> DataFrame:
    """Filter the output of ``check_counts`` to checks with failures and convert their names to title case."""
    return with_sql_columns(
        counts.filter("records > 0"), issue="initcap(replace(issue, '_', ' '))"
    )


def suspicious_sales(records: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Return the records that breach a limit, with the absolute quantity, the signed total and a flag per limit."""
    breaches = limits.breaches()
    flagged = with_sql_columns(
        records,
        **breaches,
        quantity=abs_quantity("quantity"),
        total_value="signed_total",
    )
    return flagged.filter(" OR ".join(breaches)).select(
        "record_id",
        "transaction_id",
        "product_id",
        "quantity",
        "price",
        "total_value",
        *breaches,
    )


def build_batch_scorecard(checked: DataFrame) -> DataFrame:
    """Aggregate the output of ``run_checks`` per batch to identify sources that send bad data."""
    counts = checked.groupBy("batch_id").agg(
        *alias_expressions(
            first_day="cast(min(received_at) AS date)",
            records="count(*)",
            **{name: f"count_if({name})" for name in CHECKS},
            failing_records=f"count_if({' OR '.join(CHECKS)})",
        )
    )
    return with_sql_columns(counts, failing_share="failing_records / records")


def sample_check_failures(
    checked: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` failing records per check from the output of ``run_checks``.

    Failures with the lowest seeded random keys are selected, so a seed gives the same sample under any partitioning.
    """
    issue_exprs = ", ".join(f"CASE WHEN {name} THEN '{name}' END" for name in CHECKS)
    failures = stage(
        checked.selectExpr(
            "record_id", f"explode(array({issue_exprs})) AS issue"
        ).filter("issue IS NOT NULL")
    )
    random_key = RandomSampler("issue, record_id", seed).ticket("audit")
    sampled = top_per_key(
        failures, ["issue"], [random_key, "record_id"], sample_size, "draw"
    )
    numbered = sampled.selectExpr(
        "issue",
        "row_number() OVER (PARTITION BY issue ORDER BY record_id) AS slot",
        "record_id",
    )
    return numbered.join(
        failures.groupBy("issue").agg(*alias_expressions(population="count(*)")),
        "issue",
    )
