"""Ingestion steps shared by all loads: read the input, validate it and quarantine rejected records."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation

from tillhouse.errors import InputError
from tillhouse.functions.dates import DATE_FORMATS
from tillhouse.functions.sql import with_sql_columns, alias_expressions, quoted
from tillhouse.operators.checks import (
    DEFAULT_LIMITS,
    Limits,
    check_counts,
    summarize_issues,
)
from tillhouse.operators.cleaning import (
    advanced_transform,
    fill_missing_customers,
    prepare,
)
from tillhouse.operators.date_repair import with_recovered_dates
from tillhouse.schemas import (
    FEED_ORDER,
    FILE_ORDER,
    GUEST,
    LINE_ORDER,
    MALFORMED_LINES,
    QUALITY_COUNTS,
    QUARANTINE,
    RAW_RECORD,
    RECOVERED_DATES,
    UNREADABLE_FILES,
    Table,
)
from tillhouse.session import SMALL_FILE_SETTINGS, run_together, temporary_defaults
from tillhouse.sources import json_files, json_lines
from tillhouse.sources.scratch import stage
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadSettings:
    """Settings for reading, validating and writing a feed.

    ``order`` lists the columns that identify records and sort them by arrival. ``guest`` replaces missing customer
    ids before validation; if None, they are flagged instead. ``batch_size`` is the maximum rows per database insert
    (1000 by default) or Parquet file (unlimited by default). ``recover_dates`` also parses free text, partial dates
    and two-digit years, and lists the affected sales in the ``recovered_dates`` table.
    """

    order: Sequence[str] = FEED_ORDER
    date_forms: Sequence[str] = DATE_FORMATS
    limits: Limits = DEFAULT_LIMITS
    guest: str | None = GUEST
    batch_size: int | None = None
    recover_dates: bool = False

    def __post_init__(self) -> None:
        if self.batch_size is not None and self.batch_size < 1:
            raise ValueError("batch_size must be at least 1")

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        prepared_df = prepare(raw_df, self.date_forms)
        return with_recovered_dates(prepared_df) if self.recover_dates else prepared_df

    def clean_for_star(
        self, df: DataFrame, only_unreadable_dates: Column | None = None
    ) -> DataFrame:
        return advanced_transform(
            df,
            guest=self.guest,
            limits=self.limits,
            only_unreadable_dates=only_unreadable_dates,
        )

    def check_counts(self, df: DataFrame, per: Sequence[str] = ()) -> DataFrame:
        return check_counts(
            df if self.guest is None else fill_missing_customers(df, self.guest),
            self.limits,
            per,
        )


DEFAULT_SETTINGS = LoadSettings()


@dataclass(frozen=True)
class LoadReport:
    """Counts of a load's accepted and rejected records, quality issues and rows ``written`` to each table.

    ``load_id`` identifies the load's rows in the audit tables.
    """

    load_id: str
    accepted: int
    refused: Mapping[str, int]
    issues: Mapping[str, int] = field(default_factory=dict)
    written: Mapping[str, int] = field(default_factory=dict)

    @property
    def records(self) -> int:
        return self.accepted + sum(self.refused.values())


def ingest_files(
    path: str, audit: Warehouse, scratch_dir: str | None = None
) -> DataFrame:
    """Parse the JSON array files at ``path`` once, record unreadable files in ``audit`` and return the raw feed."""
    with temporary_defaults(audit.spark, SMALL_FILE_SETTINGS):
        parsed_df, empty_files = run_together(
            audit.spark,
            lambda: stage(
                json_files.parse_files(json_files.read_files(audit.spark, path)),
                scratch_dir,
            ),
            lambda: stage(
                json_files.find_zero_byte_files(audit.spark, path).hint("rebalance"),
                scratch_dir,
            ),
        )
    _write_skipped_input(
        json_files.find_unreadable_files(parsed_df).unionByName(empty_files),
        UNREADABLE_FILES,
        audit,
    )
    return json_files.extract_raw_records(parsed_df)


def ingest_lines(
    lines: DataFrame, audit: Warehouse, scratch_dir: str | None = None
) -> DataFrame:
    """Parse the lines once, write malformed ones with their payload to ``audit`` and return all with their status."""
    parsed_df = stage(json_lines.parse_lines(lines), scratch_dir)
    _write_skipped_input(json_lines.malformed_lines(parsed_df), MALFORMED_LINES, audit)
    return parsed_df.drop("payload")


def _write_skipped_input(skipped_df: DataFrame, table: Table, audit: Warehouse) -> None:
    observation = Observation()
    audit.append(
        table,
        skipped_df.hint("rebalance").observe(
            observation, *alias_expressions(rows="count(*)")
        ),
    )
    if count := observation.get["rows"]:
        log.warning(
            "skipped %d %s; see the table %s",
            count,
            table.name.replace("_", " "),
            table.name,
        )


@dataclass(frozen=True)
class Delivery:
    """A JSON sales file or directory, with one array per file or, if ``lines`` is set, one record per line."""

    path: str
    lines: bool = False

    @property
    def order(self) -> Sequence[str]:
        return LINE_ORDER if self.lines else FILE_ORDER

    def ingest(self, audit: Warehouse, scratch_dir: str | None = None) -> DataFrame:
        """Return the raw feed with its ``order`` columns, recording unreadable input in ``audit``.

        Raises an error if the input is missing or contains no records.
        """
        if self.lines:
            parsed_df = ingest_lines(
                json_files.read_line_files(audit.spark, self.path), audit, scratch_dir
            )
            raw_df = parsed_df.filter("status = 'record'").select(
                *LINE_ORDER, *RAW_RECORD
            )
        else:
            raw_df = ingest_files(self.path, audit, scratch_dir)
        if raw_df.isEmpty():
            raise InputError(f"{self.path} holds no records")
        return raw_df


def prepare_for_staging(validated_df: DataFrame) -> DataFrame:
    """Null out the nested product on accepted records, since downstream steps need it only for rejected ones."""
    return with_sql_columns(
        validated_df, product="CASE WHEN reason IS NOT NULL THEN product END"
    )


def quarantine_rejected_records(
    validated_df: DataFrame, feed_columns: Sequence[str], audit: Warehouse, load_id: str
) -> None:
    """Quarantine rejected records in their raw form with the rejection reason. Idempotent per load id."""
    rejected_df = validated_df.filter("reason IS NOT NULL").select(
        *feed_columns, "reason"
    )
    audit.append(
        QUARANTINE,
        with_sql_columns(rejected_df, load_id=quoted(load_id)),
        batch=load_id,
    )


def record_recovered_dates(
    sales: DataFrame, settings: LoadSettings, audit: Warehouse, load_id: str
) -> None:
    """Record how sale dates were recovered, if date recovery is enabled. Idempotent per load id."""
    if settings.recover_dates:
        audit.append(
            RECOVERED_DATES,
            sales.filter("date_source NOT IN ('standard', 'none')"),
            batch=load_id,
        )


def record_quality_counts(counts: DataFrame, audit: Warehouse, load_id: str) -> None:
    """Write the per-file quality check counts to ``audit``. Idempotent per load id."""
    audit.append(
        QUALITY_COUNTS, with_sql_columns(counts, load_id=quoted(load_id)), batch=load_id
    )


def record_issues(counts: DataFrame, audit: Warehouse, load_id: str) -> dict[str, int]:
    """Write the eight load-level quality check counts to ``audit``, then log and return the non-zero ones."""
    record_quality_counts(with_sql_columns(counts, file_id="NULL"), audit, load_id)
    issues = dict(
        summarize_issues(audit.read(QUALITY_COUNTS, load_id))
        .select("issue", "records")
        .collect()
    )
    log.info("load %s has these quality issues: %s", load_id, issues or "none")
    return issues


def build_load_report(validated_df: DataFrame, load_id: str) -> LoadReport:
    """Count records by validation outcome, log the counts and return them as a report."""
    counts_by_reason = dict(validated_df.groupBy("reason").count().collect())
    report = LoadReport(load_id, counts_by_reason.pop(None, 0), counts_by_reason)
    log.info(
        "load %s accepts %d of %d records; refused: %s",
        load_id,
        report.accepted,
        report.records,
        report.refused,
    )
    return report
