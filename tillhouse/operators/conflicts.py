"""Detect conflicting versions of a transaction that arrive within a time window."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.dates import epoch_micros
from tillhouse.functions.identifiers import content_digest
from tillhouse.functions.sql import with_sql_columns, alias_expressions
from tillhouse.operators.cleaning import flatten_product
from tillhouse.operators.grouping import get_salt_count, with_group_aggregates
from tillhouse.schemas import RECORD_FIELDS
from tillhouse.sources.scratch import stage

_OBSERVATIONS_PER_SALT = 16


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of an observation's ``arrival``."""
    return duration // timedelta(microseconds=1)


def extract_observations(feed: DataFrame) -> DataFrame:
    """Return the ids, arrival time in microseconds and content hash of each record with a non-empty transaction id."""
    return flatten_product(feed.filter("transaction_id != ''")).select(
        "transaction_id",
        "record_id",
        epoch_micros("received_at").alias("arrival"),
        content_digest(RECORD_FIELDS).alias("version"),
    )


def find_conflicting_pairs(
    incoming: DataFrame,
    history: DataFrame,
    max_gap: timedelta,
    scratch_dir: str | None = None,
) -> DataFrame:
    """Return pairs of observations with the same id and different content that arrived at most ``max_gap`` apart.

    At least one observation in each pair comes from ``incoming``. Only duplicate ids are considered. To avoid an
    all-pairs comparison, observations are grouped by arrival time bucket and version. Groups match only if they are in
    the same or adjacent buckets, differ in version and are close enough in time, so exact duplicates produce no
    candidates. To handle skew, the versions of a hot id are salted on one side of the join and replicated across all
    salts on the other, which distributes its pairs over many tasks.
    """
    gap_micros = to_microseconds(max_gap)
    observations = with_sql_columns(incoming, is_new="true").unionByName(
        with_sql_columns(history, is_new="false")
    )
    with_counts = with_group_aggregates(
        observations,
        ["transaction_id"],
        {"n": "count(*)"},
        spread_by=["record_id"],
        having="n > 1",
    )
    duplicates = stage(with_counts.filter("n > 1"), scratch_dir)
    salt_count = f"least(ceil(max(n) / {_OBSERVATIONS_PER_SALT}), {get_salt_count(incoming.sparkSession)})"
    records = with_sql_columns(
        duplicates, period=f"(arrival - pmod(arrival, {gap_micros})) DIV {gap_micros}"
    )
    groups = records.groupBy("transaction_id", "period", "version", "is_new").agg(
        *alias_expressions(
            soonest="min(arrival)", latest="max(arrival)", salts=salt_count
        )
    )

    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        return df.toDF(
            *(
                column if column == "transaction_id" else f"{prefix}_{column}"
                for column in df.columns
            )
        )

    def get_join_keys(prefix: str) -> list[str]:
        return [
            "transaction_id",
            f"{prefix}_period",
            f"{prefix}_version",
            f"{prefix}_is_new",
        ]

    replicated = prefix_columns(groups, "second").selectExpr(
        "*", "explode(sequence(0, second_salts - 1)) AS salt"
    )
    group_pairs = (
        with_sql_columns(
            prefix_columns(groups, "first"),
            salt="pmod(xxhash64(first_version), first_salts)",
        )
        .withColumn(
            "second_period", expr("explode(array(first_period, first_period + 1))")
        )
        .join(replicated, ["transaction_id", "second_period", "salt"])
        .filter("first_version != second_version AND (first_is_new OR second_is_new)")
        .filter(
            f"first_soonest <= second_latest AND second_soonest - first_latest <= {gap_micros}"
        )
    )
    return (
        group_pairs.join(prefix_columns(records, "first"), get_join_keys("first"))
        .filter(
            f"first_arrival BETWEEN second_soonest - {gap_micros} AND second_latest"
        )
        .join(prefix_columns(records, "second"), get_join_keys("second"))
        .filter(
            f"second_arrival - first_arrival BETWEEN int(first_record_id > second_record_id) AND {gap_micros}"
        )
        .selectExpr(
            "first_record_id",
            "second_record_id",
            "transaction_id",
            "(second_arrival - first_arrival) DIV 1000000 AS seconds_apart",
        )
    )
