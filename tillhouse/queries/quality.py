"""Queries that check data quality and key integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import admission, checks, duplicates, keys, prices
from tillhouse.operators.cleaning import flatten_product, prepare
from tillhouse.operators.star import get_product_versions
from tillhouse.plans.intake import DEFAULT_SETTINGS, quarantine_rejected_records
from tillhouse.queries.workspace import (
    create_temp_warehouse,
    read_prepared_feed,
    read_raw_feed,
    read_sales_and_products,
    read_star_table,
)
from tillhouse.schemas import CUSTOMERS, PRODUCTS, QUARANTINE, TRANSACTIONS
from tillhouse.sources.warehouse import generate_batch_name


def quality_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return which of the eight checks each record fails. Missing customers are flagged and set to 'Unknown'."""
    return checks.run_checks(read_prepared_feed(spark, data_dir)).select(
        "record_id", "customer_id", *checks.CHECKS
    )


def quality_issue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per check after mapping missing customers to guests, as a star schema load does."""
    return checks.summarize_issues(
        DEFAULT_SETTINGS.check_counts(read_prepared_feed(spark, data_dir))
    )


def batch_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's failure count per check and the share of its records that fail any check."""
    return checks.build_batch_scorecard(
        checks.run_checks(read_prepared_feed(spark, data_dir))
    )


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of twenty failing records per check for manual review."""
    return checks.sample_check_failures(
        checks.run_checks(read_prepared_feed(spark, data_dir))
    )


def suspicious_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose quantity, price or total violates a business threshold, with the threshold violated."""
    return checks.suspicious_sales(read_prepared_feed(spark, data_dir))


def load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the records that a load would reject and return them with their rejection reasons."""
    feed = read_raw_feed(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    quarantine_rejected_records(
        admission.with_rejection_reason(prepare(feed)),
        feed.columns,
        warehouse,
        generate_batch_name(),
    )
    return warehouse.read(QUARANTINE).select("record_id", "transaction_id", "reason")


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records per batch that an append to the star schema would load, reject or skip as already loaded."""
    existing_transactions = read_star_table(spark, data_dir, TRANSACTIONS)
    return admission.reconcile(
        admission.with_rejection_reason(
            read_prepared_feed(spark, data_dir), stored=existing_transactions
        )
    )


def profile_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's sales under the basic and advanced profiles."""
    return admission.compare_profiles(read_prepared_feed(spark, data_dir))


def duplicate_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate transaction ids with their record, distinct version and batch counts."""
    return duplicates.find_duplicate_ids(read_raw_feed(spark, data_dir))


def duplicate_sale_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster records linked transitively by shared ids or identical content, and pick a survivor per cluster."""
    return duplicates.cluster_duplicate_sales(read_raw_feed(spark, data_dir))


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group product ids that refer to the same product across renames and relistings."""
    return duplicates.group_products_by_name(
        read_raw_feed(spark, data_dir), read_star_table(spark, data_dir, PRODUCTS)
    )


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the transaction and product primary key violations that loading the feed as is would cause."""
    records = read_prepared_feed(spark, data_dir)
    product_violations = keys.find_primary_key_violations(
        get_product_versions(records), PRODUCTS
    )
    return keys.find_primary_key_violations(records, TRANSACTIONS).unionByName(
        product_violations
    )


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored transactions whose customer or product is missing from its dimension table."""
    transactions, products = read_sales_and_products(spark, data_dir)
    return keys.find_foreign_key_violations(
        transactions, read_star_table(spark, data_dir, CUSTOMERS), products
    )


def case_blind_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids and regions that differ only in case, accents or padding, with the most common spelling of each."""
    records = flatten_product(read_raw_feed(spark, data_dir))
    return keys.find_spelling_collisions(
        records, ("transaction_id", "customer_id", "product_id", "region")
    )


def transaction_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction id ranges missing from both the fact table and the feed, which may indicate lost records."""
    existing_ids = read_star_table(spark, data_dir, TRANSACTIONS).select(
        "transaction_id"
    )
    return keys.transaction_id_gaps(
        existing_ids.union(read_raw_feed(spark, data_dir).select("transaction_id"))
    )


def stored_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's stored totals with quantity times its single list price."""
    return prices.audit_stored_totals(*read_sales_and_products(spark, data_dir))
