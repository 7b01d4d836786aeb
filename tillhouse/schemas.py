"""Schemas for the raw feed and the stored tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

GUEST = "GUEST"
UNKNOWN = "Unknown"

# Keep price as a string in the raw feed so that unparseable values reach the quality checks.
PRODUCT_STRUCT = "struct<id: string, name: string, category: string, price: string>"
RAW_RECORD = {
    "transaction_id": "string",
    "customer_id": "string",
    "product": PRODUCT_STRUCT,
    "quantity": "bigint",
    "date": "string",
    "region": "string",
}
PRODUCT_FIELDS = {
    "product_id": "id",
    "product_name": "name",
    "category": "category",
    "price": "price",
}
PRODUCT_ATTRIBUTES = ("product_name", "category", "price")
RECORD_FIELDS = (
    "transaction_id",
    "customer_id",
    *PRODUCT_FIELDS,
    "quantity",
    "date",
    "region",
)

# Sort keys that identify a record and define arrival order.
FEED_ORDER = ("received_at", "record_id")
FILE_ORDER = ("received_at", "file_id", "path_hash", "position")
LINE_ORDER = ("received_at", "file_id", "path_hash", "block", "line_id")

BASIC_FLAGS = ("has_missing_customer", "had_negative_quantity", "had_date_format_issue")
FLAGS = (*BASIC_FLAGS, "has_suspicious_values")

# Maximum length of each stored string column, in code points.
TEXT_WIDTHS = {
    "transaction_id": 50,
    "customer_id": 50,
    "product_id": 30,
    "product_name": 150,
    "category": 100,
    "date": 100,
    "region": 100,
}
STORED_TYPES = {
    **dict.fromkeys(TEXT_WIDTHS, "string"),
    "price": "decimal(10,2)",
    "quantity": "int",
    "date_std": "date",
    "total_value": "decimal(12,2)",
    **dict.fromkeys(FLAGS, "boolean"),
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def get_stored_columns(*names: str) -> dict[str, str]:
    """Map the given sales columns to their stored data types."""
    return {name: STORED_TYPES[name] for name in names}


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. If no columns are declared, no schema is enforced.

    Each table in ``parents`` is referenced by a foreign key with the same name as its primary key. A database indexes
    the ``indexed`` columns. A warehouse partitions by the month of ``dated_by`` and sorts each partition by the other
    indexed columns.
    """

    name: str
    columns: Mapping[str, str] = field(default_factory=dict)
    key: tuple[str, ...] = ()
    parents: tuple[Table, ...] = ()
    indexed: tuple[str, ...] = ()
    dated_by: str | None = None

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns and cast them to their stored types. Monetary values are rounded to cents here."""
        if not self.columns:
            return df
        return df.selectExpr(
            *(
                f"cast(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )

    def without_rows(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the table's schema. The optimizer eliminates joins against it."""
        null_columns = ", ".join(
            f"cast(NULL AS {dtype}) AS `{name}`" for name, dtype in self.columns.items()
        )
        return spark.sql(f"SELECT {null_columns} WHERE false")


SALES = Table(
    "sales",
    get_stored_columns(
        "transaction_id",
        "customer_id",
        *PRODUCT_FIELDS,
        "quantity",
        "date",
        "date_std",
        "region",
        "total_value",
        *BASIC_FLAGS,
    ),
    key=("transaction_id",),
)
CUSTOMERS = Table("customers", get_stored_columns("customer_id"), key=("customer_id",))
PRODUCTS = Table("products", get_stored_columns(*PRODUCT_FIELDS), key=("product_id",))

# The fact table as derived from the wide table, which has no flag for suspicious values.
BASIC_TRANSACTIONS = Table(
    "transactions",
    get_stored_columns(
        *(name for name in SALES.columns if name not in PRODUCT_ATTRIBUTES)
    ),
    key=("transaction_id",),
    parents=(CUSTOMERS, PRODUCTS),
    indexed=("region", "date_std", "product_id"),
    dated_by="date_std",
)
TRANSACTIONS = replace(
    BASIC_TRANSACTIONS,
    columns=get_stored_columns(*BASIC_TRANSACTIONS.columns, "has_suspicious_values"),
)

# Load order: dimensions come before the fact table that references them.
STAR_TABLES = (CUSTOMERS, PRODUCTS, TRANSACTIONS)

REPORTS = Table(
    "reports",
    {
        "report": "string",
        "position": "int",
        "label": "string",
        "product_name": "string",
        "total_sales": "decimal(22,2)",
    },
)

# Audit tables that loads write for data stewards.
QUARANTINE = Table("quarantine")
# file_id is null for load-level counts.
QUALITY_COUNTS = Table(
    "quality_counts",
    {"load_id": "string", "file_id": "bigint", "issue": "string", "records": "bigint"},
)
UNREADABLE_FILES = Table(
    "unreadable_files", {"file_id": "bigint", "file_path": "string", "bytes": "bigint"}
)
MALFORMED_LINES = Table("malformed_lines")
RECOVERED_DATES = Table(
    "recovered_dates", {"transaction_id": "string", "date_source": "string"}
)
