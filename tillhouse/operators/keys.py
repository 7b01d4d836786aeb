"""Primary and foreign key constraints that Parquet cannot enforce, and other data quality checks on identifiers."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lower, trim

from tillhouse.errors import KeyViolationError
from tillhouse.functions.identifiers import extract_transaction_number, strip_accents
from tillhouse.functions.sql import with_sql_columns, alias_expressions, quoted
from tillhouse.operators.lookups import join_lookups
from tillhouse.operators.ordering import with_preceding_value
from tillhouse.schemas import Table

_MAX_ERROR_EXAMPLES = 10
_NUMBERS_PER_BLOCK = 4096


def find_primary_key_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return the null or duplicate values of the table's single-column primary key, with their row counts."""
    (key,) = table.key
    counts = df.groupBy(*alias_expressions(key_value=key)).agg(
        *alias_expressions(staged_rows="count(*)")
    )
    return counts.filter("key_value IS NULL OR staged_rows > 1").selectExpr(
        f"{quoted(table.name)} AS table_name",
        "key_value",
        "if(key_value IS NULL, 'null_key', 'repeated_key') AS problem",
        "staged_rows",
    )


def find_foreign_key_violations(
    transactions: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per transaction and orphaned non-null foreign key, with the transaction's total value."""

    def find_orphans(key: str, parents: DataFrame) -> DataFrame:
        children = transactions.filter(f"{key} IS NOT NULL")
        orphans = join_lookups(
            children,
            (parents.select(key), [key]),
            spread_by=["transaction_id"],
            how="left_anti",
        )
        return orphans.selectExpr(
            "transaction_id",
            f"'{key}' AS key_column",
            f"{key} AS key_value",
            "total_value",
        )

    return find_orphans("customer_id", customers).unionByName(
        find_orphans("product_id", products)
    )


def require_valid_keys(
    incoming: Mapping[Table, DataFrame], stored: Mapping[Table, DataFrame] | None = None
) -> None:
    """Raise ``KeyViolationError`` with example keys if adding ``incoming`` to ``stored`` violates a key constraint.

    Primary keys and foreign key references are unioned and counted in a single aggregation. This avoids a join,
    and partial aggregation reduces a hot foreign key to one row per task before the shuffle.
    """

    def select_keys(df: DataFrame, table: Table, is_primary: bool) -> DataFrame:
        (key,) = table.key
        return df.selectExpr(
            f"{quoted(table.name)} AS table_name",
            f"{key} AS key_value",
            f"{is_primary} AS defines",
        )

    key_dfs = [
        select_keys(df, table, True)
        for table, df in (*incoming.items(), *(stored or {}).items())
    ]
    key_dfs += [
        select_keys(df, parent, False)
        for table, df in incoming.items()
        for parent in table.parents
    ]
    problem_expr = """CASE WHEN key_value IS NULL THEN if(count_if(defines) > 0, 'null_key', NULL)
                      WHEN count_if(defines) > 1 THEN 'repeated_key'
                      WHEN count_if(defines) = 0 THEN 'missing_key' END"""
    checked = (
        reduce(DataFrame.union, key_dfs)
        .groupBy("table_name", "key_value")
        .agg(*alias_expressions(problem=problem_expr))
    )
    if (
        violations := checked.filter("problem IS NOT NULL")
        .orderBy("table_name", "key_value")
        .take(_MAX_ERROR_EXAMPLES)
    ):
        raise KeyViolationError(
            "; ".join(
                f"{row.table_name}: {row.problem} {row.key_value!r}"
                for row in violations
            )
        )


def _with_normalized_spelling(
    filter_spellings: Callable[[str], DataFrame],
) -> DataFrame:
    """Add ``folded``: the ``spelling`` trimmed, lowercased and stripped of accents. Null spellings are dropped.

    ``filter_spellings`` returns the rows matching a SQL condition, so only non-ASCII values are sent to Python.
    """
    is_ascii = "octet_length(spelling) = length(spelling)"
    non_ascii = with_sql_columns(
        filter_spellings(f"NOT {is_ascii}"),
        folded=lower(strip_accents(trim("spelling"))),
    )
    return with_sql_columns(
        filter_spellings(is_ascii), folded="lower(trim(spelling))"
    ).unionByName(non_ascii)


def find_spelling_collisions(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Find values within each field that differ only in case, accents or leading and trailing spaces.

    Rows are first counted per exact spelling, so the window runs over distinct spellings instead of all sales.
    """
    counts = (
        records.unpivot([], list(fields), "field", "spelling")
        .groupBy("field", "spelling")
        .count()
    )
    window = """(PARTITION BY field, folded ORDER BY records DESC, spelling
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""
    normalized = _with_normalized_spelling(
        counts.withColumnRenamed("count", "records").where
    )
    variants = with_sql_columns(
        normalized,
        spellings=f"count(*) OVER {window}",
        usual_spelling=f"first(spelling) OVER {window}",
    )
    return variants.filter("spellings > 1").drop("folded")


def resolve_orphan_keys(
    transactions: DataFrame, parents: DataFrame, key: str
) -> DataFrame:
    """Map each orphaned foreign key value (``spelling``) to a ``parent`` key and a ``repair`` action.

    An orphan is 'matched' to the lowest parent key that differs only in case, accents or leading and trailing
    spaces. If there is none, the lowest spelling among equivalent orphans is marked to be 'added' as their parent.
    """
    parent_keys = parents.selectExpr(f"{key} AS spelling")
    orphans = _with_normalized_spelling(
        transactions.selectExpr(f"{key} AS spelling")
        .distinct()
        .subtract(parent_keys)
        .where
    )
    matches = (
        _with_normalized_spelling(parent_keys.where)
        .groupBy("folded")
        .agg(*alias_expressions(match="min(spelling)"))
    )
    return orphans.join(matches, "folded", "left").selectExpr(
        "spelling",
        "coalesce(match, min(spelling) OVER (PARTITION BY folded)) AS parent",
        "if(match IS NULL, 'added', 'matched') AS repair",
    )


def transaction_id_gaps(transactions: DataFrame) -> DataFrame:
    """Return the ranges of missing sequence numbers between the lowest and highest transaction IDs.

    Numbers are grouped into blocks of bounded size. Gaps within a block are found locally, so only one row per
    block needs a global sort to find the gaps between blocks.
    """
    numbers = transactions.select(
        extract_transaction_number("transaction_id").alias("number")
    )
    blocks = (
        numbers.groupBy(*alias_expressions(block=f"number DIV {_NUMBERS_PER_BLOCK}"))
        .agg(*alias_expressions(present="sort_array(collect_set(number))"))
        .filter("size(present) > 0")
        .select(
            *alias_expressions(
                lowest="present[0]",
                highest="element_at(present, -1)",
                gaps="""filter(
                    transform(present, (number, i) -> struct(get(present, i - 1) AS below, number AS above)),
                    pair -> pair.above - pair.below > 1)""",
            )
        )
    )
    with_previous = with_preceding_value(blocks, ["lowest"], "highest", "previous")
    bounds = with_previous.selectExpr(
        "inline(array_append(gaps, struct(previous AS below, lowest AS above)))"
    )
    gaps = bounds.select(
        *alias_expressions(
            gap_start="below + 1", gap_end="above - 1", missing="above - below - 1"
        )
    )
    return gaps.filter("missing > 0")
