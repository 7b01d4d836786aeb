"""Predict product categories from name tokens and log-scale price buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tillhouse.functions.sql import with_sql_columns, alias_expressions, quoted
from tillhouse.operators.lookups import join_lookups
from tillhouse.sources.scratch import stage

_WORD = quoted(r"[\p{L}\p{M}\p{N}]+")
_FEATURES = f"""array_distinct(array_append(
    regexp_extract_all(upper(coalesce(product_name, '')), {_WORD}, 0), '$' || floor(ln(price))))"""


def with_split_role(products: DataFrame) -> DataFrame:
    """Add ``role``: 'unlabelled' if the category is null, 'test' for ids ending in 0 or 5, otherwise 'train'."""
    is_holdout = "right(product_id, 1) IN ('0', '5')"
    return with_sql_columns(
        products,
        role=f"if(category IS NULL, 'unlabelled', if({is_holdout}, 'test', 'train'))",
    )


def _extract_features(products: DataFrame, key_column: str) -> DataFrame:
    return products.selectExpr(key_column, f"explode({_FEATURES}) AS feature").filter(
        "feature IS NOT NULL"
    )


def with_predicted_category(products: DataFrame, training_set: DataFrame) -> DataFrame:
    """Add ``predicted_category`` to the products, using only the category labels in ``training_set``.

    Each feature votes for every category with the square of that category's smoothed share among the training examples
    with that feature. Squaring lets one discriminative token ('kettle') outweigh several common ones (brand, style),
    which is more robust than naive Bayes on small catalogues. Votes are integers, so their sum does not depend on
    summation order. A product with no known features falls back to the most frequent category.
    """
    counts = (
        _extract_features(training_set, "category")
        .groupBy("feature", "category")
        .agg(*alias_expressions(examples="count(*)"))
    )
    share = "examples / (sum(examples) OVER (PARTITION BY feature) + 0.5D)"
    votes = stage(
        counts.selectExpr(
            "feature", "category", f"bigint(1e9 * power({share}, 2)) AS vote"
        )
    )
    top_categories = (
        join_lookups(
            _extract_features(products, "product_id"),
            (votes, ["feature"]),
            spread_by=["product_id"],
            how="inner",
        )
        .groupBy("product_id", "category")
        .agg(*alias_expressions(votes="sum(vote)"))
        .groupBy("product_id")
        .agg(*alias_expressions(winner="min_by(category, struct(-votes, category))"))
    )
    most_frequent = (
        training_set.groupBy("category")
        .count()
        .selectExpr("min_by(category, struct(-count, category))")
    )
    prediction = coalesce("winner", most_frequent.scalar())
    return (
        products.join(top_categories, "product_id", "left")
        .withColumn("predicted_category", prediction)
        .drop("winner")
    )


def compute_holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the count and prediction accuracy of the test products that have a name."""
    return predictions.filter("role = 'test' AND product_name IS NOT NULL").agg(
        *alias_expressions(
            tested="count(*)", accuracy="avg(double(predicted_category <=> category))"
        )
    )
