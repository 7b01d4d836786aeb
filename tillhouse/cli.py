"""The command line: ``python -m tillhouse <job> ...``, or the same arguments after ``spark-submit``."""

from __future__ import annotations

import argparse
import csv
import inspect
import logging
import os
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import InputError, TillhouseError
from tillhouse.operators.expansion import Recipe
from tillhouse.operators.reports import standard_reports
from tillhouse.plans import loads, merges, models, publishing
from tillhouse.plans.expansion import DEFAULT_TARGET, expand_feed
from tillhouse.plans.intake import Delivery, LoadReport, LoadSettings
from tillhouse.plans.key_repair import repair_star
from tillhouse.plans.migration import migrate_to_star
from tillhouse.plans.resumable_load import ResumableLoad
from tillhouse.plans.scheduled_loads import LOAD_LEDGER, run_scheduled_load
from tillhouse.queries.catalogue import discover_queries
from tillhouse.schemas import PRODUCTS, RAW_RECORD, REPORTS, SALES, TRANSACTIONS, Table
from tillhouse.session import build_session
from tillhouse.sources.database import DEFAULT_BATCH_SIZE, Database
from tillhouse.sources.datasets import read_dataset, stream_dataset
from tillhouse.sources.json_files import write_array_files
from tillhouse.sources.json_lines import write_feed
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.stored_star import require_transactions
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import ingest, monitors, reports

Arguments = argparse.Namespace

# The continuous jobs, each with the dataset that it follows.
_STREAMS = {
    "clean-lines": ("feed_lines", ingest.clean_lines),
    "drop-resends": ("sale_feed", ingest.drop_resends),
    "upsert-star": ("sale_feed", ingest.upsert_star),
    "hourly-quality": ("sale_feed", monitors.count_faults_hourly),
    "conflict-alerts": ("sale_feed", monitors.alert_on_conflicts),
    "monthly-sales": ("sale_feed", reports.track_monthly_region_sales),
    "top-products": ("sale_feed", reports.track_top_products),
}


def load_wide(spark: SparkSession, args: Arguments) -> None:
    """Clean JSON sales files and replace the wide table with them."""
    audit = _open_audit_warehouse(spark, args)
    target = _open_target(spark, args.target)
    _print_write_counts(
        loads.run_basic_etl(
            _build_delivery(args), target, args.table, _settings(args), audit
        )
    )


def load_star(spark: SparkSession, args: Arguments) -> None:
    """Clean and check JSON sales files, add their new sales to the star and report on it."""
    audit = _open_audit_warehouse(spark, args)
    target = _open_target(spark, args.target)
    _print_write_counts(
        loads.run_advanced_etl(
            _build_delivery(args), target, _settings(args), audit, reports=args.reports
        )
    )
    if args.reports:
        _print_rows(audit.read(REPORTS).orderBy("report", "position"))


def load_batches(spark: SparkSession, args: Arguments) -> None:
    """Add JSON sales files to the star in committed batches; run it again with the same load id to resume."""
    warehouse = Warehouse(spark, args.warehouse)
    load = ResumableLoad(warehouse, args.load_id, _settings(args))
    if not load.is_prepared():
        load.prepare(_build_delivery(args).ingest(warehouse), args.rows_per_batch)
    print(f"batches left: {load.commit(args.max_batches)}")


def load_scheduled(spark: SparkSession, args: Arguments) -> None:
    """Add JSON sales files to the star as one named run, at most once, and print the ledger of all runs."""
    warehouse = Warehouse(spark, args.warehouse)
    run_scheduled_load(
        _build_delivery(args).ingest(warehouse), args.run, warehouse, _settings(args)
    )
    _print_rows(warehouse.read(LOAD_LEDGER).orderBy("run", "table_name"))


def merge(spark: SparkSession, args: Arguments) -> None:
    """Merge the new sales, corrections and product changes in JSON sales files into the star."""
    warehouse = Warehouse(spark, args.warehouse)
    feed = _build_delivery(args).ingest(warehouse)
    if args.reissue:
        _print_rows(
            merges.merge_and_reissue(feed, warehouse, _settings(args)).orderBy(
                "month", "report", "position"
            )
        )
    else:
        _print_rows(
            merges.upsert_transactions(feed, warehouse, _settings(args))
            .groupBy("action")
            .count()
        )
    merges.upsert_products(feed, warehouse, _settings(args))


def repair(spark: SparkSession, args: Arguments) -> None:
    """Make the star's foreign keys hold and give each region one spelling, without losing a sale."""
    warehouse = Warehouse(spark, args.warehouse)
    _require_rows(warehouse.read(TRANSACTIONS), "the star")
    repair_star(warehouse)


def migrate(spark: SparkSession, args: Arguments) -> None:
    """Normalise the wide table into customers, products and transactions."""
    wide = _open_target(spark, args.source).read(
        Table(args.table, SALES.columns, SALES.key)
    )
    migrate_to_star(
        _require_rows(wide, f"table {args.table}"),
        _open_target(spark, args.target),
        _open_audit_warehouse(spark, args),
    )


def report(spark: SparkSession, args: Arguments) -> None:
    """Print or store sales by region, the top five products and the monthly trend of a stored star."""
    star = _open_target(spark, args.star)
    transactions = require_transactions(star, args.month)
    _write_or_print(
        standard_reports(
            transactions, star.read(PRODUCTS), positive_regions=not args.all_totals
        ).stacked(),
        args,
    )


def publish(spark: SparkSession, args: Arguments) -> None:
    """Copy a stored star into a relational database with enforced keys, and verify it."""
    star = _open_target(spark, args.warehouse)
    tables = {TRANSACTIONS: require_transactions(star)} | {
        table: star.read(table) for table in TRANSACTIONS.parents
    }
    _print_rows(
        publishing.publish_star(
            tables,
            _open_database(spark, args.url),
            loads.audit_for(star, None),
            args.batch_size,
        )
    )


def lay_out(spark: SparkSession, args: Arguments) -> None:
    """Write the fact table divided by month and sorted by region and product, for filtered reports."""
    publishing.write_report_layout(
        require_transactions(_open_target(spark, args.star)), args.output
    )


def extract(spark: SparkSession, args: Arguments) -> None:
    """Write transactions and their products as one flat table for a dashboard tool."""
    star = _open_target(spark, args.star)
    publishing.write_dashboard_extract(
        require_transactions(star), star.read(PRODUCTS), args.output
    )


def categorize(spark: SparkSession, args: Arguments) -> None:
    """Store a proposed category for every product, and print the accuracy on held-out products."""
    warehouse = Warehouse(spark, args.warehouse)
    models.propose_categories(
        _require_rows(warehouse.read(PRODUCTS), "the star"), warehouse
    )
    _print_rows(warehouse.read(models.CATEGORY_ACCURACY))


def forecast(spark: SparkSession, args: Arguments) -> None:
    """Store four weeks of forecast sales per region, and print their errors where the sales are known."""
    warehouse = Warehouse(spark, args.warehouse)
    models.forecast_sales(
        require_transactions(warehouse), args.first_day, args.last_day, warehouse
    )
    _print_rows(warehouse.read(models.FORECAST_ERRORS))


def expand(spark: SparkSession, args: Arguments) -> None:
    """Grow a sample of JSON sales files to a given number of records, with planted defects."""
    sample = _build_delivery(args).ingest(
        Warehouse(spark, create_scratch_folder(spark))
    )
    sink = write_feed if args.lines else write_array_files
    extra = spark.read.parquet(args.extra_products) if args.extra_products else None
    print(
        expand_feed(
            sample.select(*RAW_RECORD),
            args.output,
            args.count,
            extra,
            Recipe(seed=args.seed),
            sink,
        )
    )


def watch(spark: SparkSession, args: Arguments) -> None:
    """Clean and check each JSON sales file once as it lands in a folder."""
    ingest.check_files(
        args.input, Warehouse(spark, args.warehouse), args.interval
    ).awaitTermination()


def stream(spark: SparkSession, args: Arguments) -> None:
    """Keep a warehouse's tables current from the files that are added to a dataset of a data folder."""
    dataset, start = _STREAMS[args.name]
    inputs = [stream_dataset(spark, args.data_dir, dataset)]
    if start is reports.track_top_products:
        inputs.append(read_dataset(spark, args.data_dir, "star_products"))
    start(*inputs, Warehouse(spark, args.warehouse), args.interval).awaitTermination()


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query on a data folder, and print or store its result."""
    _write_or_print(discover_queries()[args.name](spark, args.data_dir), args)


def _open_database(spark: SparkSession, url: str) -> Database:
    login = {
        name: os.environ.get(f"TILLHOUSE_DB_{name.upper()}")
        for name in ("user", "password")
    }
    return Database(
        spark, url, {name: value for name, value in login.items() if value is not None}
    )


def _open_target(spark: SparkSession, location: str) -> loads.Target:
    return (
        _open_database(spark, location)
        if location.startswith("jdbc:")
        else Warehouse(spark, location)
    )


def _open_audit_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    if args.audit is None and args.target.startswith("jdbc:"):
        raise InputError(
            "a database target needs --audit, a folder for refused records and quality counts"
        )
    return Warehouse(spark, args.audit or args.target)


def _build_delivery(args: Arguments) -> Delivery:
    return Delivery(args.input, args.lines)


def _settings(args: Arguments) -> LoadSettings:
    return LoadSettings(
        order=_build_delivery(args).order,
        batch_size=args.batch_size,
        recover_dates=args.recover_dates,
    )


def _require_rows(rows: DataFrame, source: str) -> DataFrame:
    if rows.isEmpty():
        raise InputError(f"{source} holds no records")
    return rows


def _write_or_print(rows: DataFrame, args: Arguments) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        _print_rows(rows)


def _print_rows(rows: DataFrame) -> None:
    """Print every row, with tabs between the fields, fetching one partition at a time."""
    table = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    table.writerow(rows.columns)
    table.writerows(rows.toLocalIterator())


def _print_write_counts(outcome: LoadReport) -> None:
    print(
        "rows written:",
        ", ".join(f"{count} {table}" for table, count in outcome.written.items()),
    )


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError("must be a whole number from 1 up")
    return int(text)


_ARGUMENTS = {
    "input": {"help": "a JSON file of sales, or a folder of them"},
    "--lines": {
        "action": "store_true",
        "help": "the files hold one record per line instead of one array",
    },
    "output": {"help": "the folder to write; its contents are replaced"},
    "source": {"help": "the warehouse folder or JDBC URL that holds the wide table"},
    "target": {"help": "a warehouse folder or a JDBC URL"},
    "star": {"help": "the warehouse folder or JDBC URL that holds the star"},
    "warehouse": {"help": "a warehouse folder"},
    "data_dir": {"help": "the folder that holds the datasets"},
    "--interval": {
        "help": "such as '1 minute'; without it, stop once everything present is processed"
    },
    "--table": {
        "default": SALES.name,
        "help": "the name of the wide table (default: %(default)s)",
    },
    "--batch-size": {
        "type": _positive,
        "help": "the most rows in one database insert or Parquet file",
    },
    "--audit": {
        "help": "the warehouse folder for refused records and quality counts (default: the target)"
    },
    "--recover-dates": {
        "action": "store_true",
        "help": "also read days from prose, partial dates and two-digit years",
    },
    "--output": {
        "help": "a new folder for the result as Parquet; without it, every row is printed"
    },
}
_LOAD_OPTIONS = ("--lines", "--batch-size", "--recover-dates")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Sales ETL, data quality and reporting on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, where spark-submit does not set it"
    )
    jobs = parser.add_subparsers(required=True, metavar="job")

    def add(
        job: Callable[..., None], *shared: str, names: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(job)
        options = jobs.add_parser(
            job.__name__.replace("_", "-"), help=summary, description=summary
        )
        options.set_defaults(job=job)
        if names:
            options.add_argument(
                "name", choices=names, metavar="name", help="one of %(choices)s"
            )
        for name in shared:
            options.add_argument(name, **_ARGUMENTS[name])
        return options

    add(load_wide, "input", "target", *_LOAD_OPTIONS, "--table", "--audit")

    options = add(load_star, "input", "target", *_LOAD_OPTIONS, "--audit")
    options.add_argument(
        "--no-reports",
        dest="reports",
        action="store_false",
        help="load without reporting",
    )

    options = add(load_batches, "input", "warehouse", *_LOAD_OPTIONS)
    options.add_argument(
        "--load-id", required=True, help="names the load across its runs"
    )
    options.add_argument(
        "--rows-per-batch",
        type=_positive,
        default=10**9,
        help="about how many rows in one commit",
    )
    options.add_argument(
        "--max-batches", type=_positive, help="stop after committing this many batches"
    )

    options = add(load_scheduled, "input", "warehouse", *_LOAD_OPTIONS)
    options.add_argument(
        "--run", required=True, help="names the run in the ledger, such as 2023-06"
    )

    options = add(merge, "input", "warehouse", *_LOAD_OPTIONS)
    options.add_argument(
        "--reissue",
        action="store_true",
        help="print the reports of the months that change",
    )

    add(repair, "warehouse")
    add(migrate, "source", "target", "--table", "--audit")

    options = add(report, "star", "--output")
    options.add_argument(
        "--all-totals",
        action="store_true",
        help="count returns against their region as well",
    )
    options.add_argument(
        "--month", help="report on one month, such as 2023-06, and read no other"
    )

    options = add(publish, "warehouse")
    options.add_argument("url", help="the JDBC URL of the database")
    options.add_argument(
        "--batch-size",
        type=_positive,
        default=DEFAULT_BATCH_SIZE,
        help="the most rows in one insert",
    )

    add(lay_out, "star", "output")
    add(extract, "star", "output")
    add(categorize, "warehouse")

    options = add(forecast, "warehouse")
    options.add_argument(
        "first_day",
        type=date.fromisoformat,
        help="the first day of the history to learn from",
    )
    options.add_argument(
        "last_day",
        type=date.fromisoformat,
        help="its last day; the forecast begins after it",
    )

    options = add(expand, "input", "output", "--lines")
    options.add_argument(
        "--count",
        type=_positive,
        default=DEFAULT_TARGET,
        help="how many records in all",
    )
    options.add_argument(
        "--extra-products",
        help="a Parquet table of more products to draw, laid out like the star's",
    )
    options.add_argument(
        "--seed", type=int, default=0, help="one seed always gives the same records"
    )

    add(watch, "input", "warehouse", "--interval")
    add(stream, "data_dir", "warehouse", "--interval", names=list(_STREAMS))

    add(query, "data_dir", "--output", names=sorted(discover_queries()))
    return parser


def _create_spark_session(master: str | None) -> SparkSession:
    spark = build_session(master)
    # Spark warns of every unpartitioned window. Those of the jobs run over short lists, such as the top five.
    logs = spark.sparkContext._jvm.org.apache.logging.log4j.core.config.Configurator
    logs.setLevel("org.apache.spark.sql.execution.window.WindowExec", "ERROR")
    return spark


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        args.job(
            SparkSession.getActiveSession() or _create_spark_session(args.master), args
        )
    except TillhouseError as error:
        print(f"tillhouse: {error}", file=sys.stderr)
        return 1
    return 0
