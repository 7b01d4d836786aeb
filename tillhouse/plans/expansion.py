"""Write a copy of a sample feed expanded with synthetic records."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation

from tillhouse.functions.sql import alias_expressions
from tillhouse.operators.expansion import (
    DEFAULT_GENERATOR_SETTINGS,
    Recipe,
    generate_records,
)
from tillhouse.operators.profiling import RAW_PROFILE_METRICS
from tillhouse.schemas import PRODUCTS
from tillhouse.sources.folders import HadoopFileSystem
from tillhouse.sources.json_lines import write_compressed_feed

DEFAULT_TARGET = 500
# Feed readers skip files whose names start with an underscore.
REPORT_FILE = "_expansion.json"


@dataclass(frozen=True)
class ExpansionReport:
    """Record counts and data quality metrics for the entire output feed."""

    original_records: int
    new_records: int
    total_records: int
    missing_customers: int
    negative_quantities: int
    non_standard_dates: int


def expand_feed(
    raw_df: DataFrame,
    output_dir: str,
    target: int | Callable[[int], int] = DEFAULT_TARGET,
    extra_products: DataFrame | None = None,
    settings: Recipe = DEFAULT_GENERATOR_SETTINGS,
    write_feed: Callable[[DataFrame, str], None] = write_compressed_feed,
) -> ExpansionReport:
    """Write the feed with enough synthetic records to reach ``target``. A larger feed is never truncated.

    ``target`` is a record count or a function of the input count. New records use the feed's products and any
    ``extra_products``. The report is also saved to ``output_dir`` as ``REPORT_FILE``.

    ``write_feed`` is the sink, gzipped JSON Lines by default. Columns outside the raw schema are null in new records.
    """
    original_count = raw_df.count()
    new_count = max(
        0, (target(original_count) if callable(target) else target) - original_count
    )
    if new_count:
        extra_df = (
            PRODUCTS.without_rows(raw_df.sparkSession)
            if extra_products is None
            else extra_products
        )
        raw_df = raw_df.unionByName(
            generate_records(raw_df, extra_df, new_count, settings),
            allowMissingColumns=True,
        )
    observation = Observation()
    write_feed(
        raw_df.observe(observation, *alias_expressions(**RAW_PROFILE_METRICS)),
        output_dir,
    )
    report = ExpansionReport(original_count, new_count, **observation.get)
    HadoopFileSystem(raw_df.sparkSession, output_dir).write_file(
        f"{output_dir}/{REPORT_FILE}", json.dumps(asdict(report)).encode()
    )
    return report
