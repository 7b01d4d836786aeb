"""Detect outliers and anomalies in sales using statistics from the data instead of fixed business limits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.identifiers import IS_KNOWN_CUSTOMER
from tillhouse.functions.sql import with_sql_columns, alias_expressions
from tillhouse.operators.checks import DEFAULT_LIMITS, Limits, build_row_checks
from tillhouse.operators.lookups import join_lookups
from tillhouse.operators.reports import positive_sales
from tillhouse.operators.star import with_products
from tillhouse.session import run_together
from tillhouse.sources.scratch import create_scratch_folder, stage

_PASSES_PER_WRITE = 4
# Keeps a value exactly on a limit from being dropped because of floating-point error.
_TOLERANCE = 1e-12

# Prior standard deviations on the log scale, and the prior's weight as an equivalent number of sales.
_PRIOR_PRICE_SPREAD = 0.15
_PRIOR_QUANTITY_SPREAD = 0.8
_PRIOR_WEIGHT = 3
# Minimum number of other sales a product or customer needs before a sale is scored against them.
_MIN_PEERS = 3
# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_SIGMA = 1.349

DEFAULT_THRESHOLD = 4.0
# A region where a customer buys this many times less often than in their top region is an anomaly by itself.
_UNUSUAL_REGION_RATIO = 50
# A trimmed region is never a single space, so a space can represent a null region in a join key.
_REGION_SENTINEL = "' '"


def compute_outlier_limits(
    transactions: DataFrame, products: DataFrame, sigmas: float = 3.0
) -> DataFrame:
    """Compute the normal range of sale totals per category by sigma clipping until convergence.

    Each pass permanently removes the positive totals whose logarithm is more than ``sigmas`` standard deviations
    from the mean of the remaining values. Those always form an interval, so each pass keeps only one state row per
    category and rereads a table of distinct totals that is staged once.
    """
    scratch = create_scratch_folder(transactions.sparkSession)
    totals = (
        with_products(positive_sales(transactions), products)
        .groupBy("category", "total_value")
        .agg(*alias_expressions(sales="count(*)"))
        .select(
            *alias_expressions(of_category="category", x="ln(total_value)"), "sales"
        )
    )
    totals = stage(totals, scratch)
    pending = totals.groupBy(*alias_expressions(category="of_category")).agg(
        *alias_expressions(
            total="sum(sales)",
            kept="sum(sales)",
            rounds="0",
            low="min(x)",
            high="max(x)",
            mean="avg(x)",
        )
    )
    converged = None
    while True:
        for _ in range(_PASSES_PER_WRITE):
            pending = _sigma_clip(pending, totals, sigmas)
        state = stage(pending, scratch)
        newly_converged = state.filter("settled")
        pending = state.filter("NOT settled")
        converged = (
            newly_converged if converged is None else converged.union(newly_converged)
        )
        if pending.isEmpty():
            return converged.selectExpr(
                "category",
                "kept",
                "total - kept AS removed",
                "rounds",
                "exp(mean - reach) AS lower_limit",
                "exp(mean + reach) AS upper_limit",
            )


def _sigma_clip(state: DataFrame, totals: DataFrame, sigmas: float) -> DataFrame:
    """Run one sigma-clipping pass: recompute the statistics within each category's interval, then narrow it."""
    inliers = totals.join(
        state, F.expr("of_category <=> category AND x BETWEEN low AND high")
    )
    # Compute moments around the previous mean to avoid catastrophic cancellation in the variance.
    moments = inliers.groupBy("category", "total", "kept", "rounds", "mean").agg(
        *alias_expressions(
            remaining="sum(sales)",
            lowest="min(x)",
            highest="max(x)",
            shift="sum(sales * (x - mean)) / sum(sales)",
            square="sum(sales * (x - mean) * (x - mean)) / sum(sales)",
        )
    )
    stats = with_sql_columns(
        moments,
        kept="remaining",
        rounds="rounds + int(remaining != kept)",
        mean="if(lowest = highest, lowest, mean + shift)",
        reach=f"if(lowest = highest, 0, {sigmas}D * sqrt(greatest(square - shift * shift, 0)))",
    )
    narrowed = with_sql_columns(
        stats,
        low=f"greatest(lowest, mean - reach - {_TOLERANCE})",
        high=f"least(highest, mean + reach + {_TOLERANCE})",
    )
    return with_sql_columns(narrowed, settled="low = lowest AND high = highest")


def compute_anomaly_scores(
    records: DataFrame,
    history: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Compute an anomaly score for each prepared record relative to both stored and incoming sales.

    The three component scores are on the scale of standard deviations, and are 0 when there is too little data.
    Price and quantity scores use medians and quartiles, so repeated outliers do not mask each other.

    - ``price_score``: the log price compared with the product's other sales;
    - ``quantity_score``: the log quantity compared with the product's or the customer's other sales,
      whichever gives the lower score, so a wholesaler's large order is not flagged;
    - ``region_score``: how much more often the customer buys in their top region; a ratio of 50 scores 4.

    ``anomaly_score`` is their Euclidean norm. At or above ``threshold``, ``main_reason`` names the largest component.
    ``breaks_fixed_limits`` indicates whether the business limits would also have flagged the record.
    """
    region_key = f"coalesce(lower(trim(region)), {_REGION_SENTINEL})"
    log_quantity = "ln(abs(double(quantity)))"
    features = {
        "buyer": f"CASE WHEN {IS_KNOWN_CUSTOMER} THEN customer_id END",
        "log_quantity": log_quantity,
    }
    incoming = with_sql_columns(records, **features, log_price="ln(price)")
    stored = with_sql_columns(
        history,
        **features,
        log_price="ln(abs(try_divide(double(total_value), quantity)))",
    )
    columns = [
        "product_id",
        "log_price",
        *features,
        *alias_expressions(place=region_key),
    ]
    product_profiles, customer_profiles = _build_peer_profiles(
        incoming.select(columns).union(stored.select(columns))
    )

    # Each join to a large profile table shuffles the sales, so keep only the columns needed for scoring or output.
    id_cols = ("record_id", "transaction_id", "customer_id", "product_id")
    sales = records.select(
        *id_cols,
        "price",
        "quantity",
        *alias_expressions(
            place=region_key,
            breaks_fixed_limits=build_row_checks(limits)["suspicious_values"],
        ),
    )
    enriched = join_lookups(
        sales,
        (
            customer_profiles.withColumnRenamed("buyer", "customer_id"),
            ["customer_id", "place"],
        ),
        (product_profiles, ["product_id"]),
        spread_by=["record_id"],
    )
    components = {
        "price_score": _deviation_sql("price", "ln(price)"),
        "quantity_score": f"least({_deviation_sql('sold', log_quantity)}, {_deviation_sql('bought', log_quantity)})",
        "region_score": "region_score",
    }
    scored = with_sql_columns(
        with_sql_columns(
            enriched,
            **{
                name: f"round(coalesce({score}, 0), 3)"
                for name, score in components.items()
            },
        ),
        anomaly_score="round(hypot(hypot(price_score, quantity_score), region_score), 3)",
    )
    return scored.selectExpr(
        *id_cols,
        *components,
        "anomaly_score",
        f"anomaly_score >= {threshold} AS is_anomaly",
        f"""CASE WHEN anomaly_score < {threshold} THEN NULL
                 WHEN price_score >= greatest(quantity_score, region_score) THEN 'price'
                 WHEN quantity_score >= region_score THEN 'quantity'
                 ELSE 'region' END AS main_reason""",
        "breaks_fixed_limits",
    )


def _build_peer_profiles(peers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the baseline statistics used for scoring: one table per product, and one per customer and region."""
    scratch = create_scratch_folder(peers.sparkSession)

    def build_profile(key: str, **measures: tuple[str, float]) -> DataFrame:
        aggregates = (
            column
            for name, (expr, _) in measures.items()
            for column in alias_expressions(**_quartiles_sql(name, expr))
        )
        stats = (
            column
            for name, (_, prior) in measures.items()
            for column in alias_expressions(**_median_and_spread_sql(name, prior))
        )
        return stage(
            peers.dropna(subset=key).groupBy(key).agg(*aggregates).select(key, *stats),
            scratch,
        )

    region_groups = peers.dropna(subset="buyer").groupBy("buyer", "place")
    price = ("log_price", _PRIOR_PRICE_SPREAD)
    quantity = ("log_quantity", _PRIOR_QUANTITY_SPREAD)
    product_profiles, customer_stats, region_counts = run_together(
        peers.sparkSession,
        lambda: build_profile("product_id", price=price, sold=quantity),
        lambda: build_profile("buyer", bought=quantity),
        lambda: stage(
            region_groups.agg(
                *alias_expressions(
                    here=f"if(place = {_REGION_SENTINEL}, NULL, count(*))"
                )
            ),
            scratch,
        ),
    )
    customers = customer_stats.join(
        region_counts.groupBy("buyer").agg(*alias_expressions(at_home="max(here)")),
        "buyer",
    )
    customer_profiles = with_sql_columns(
        join_lookups(
            region_counts, (stage(customers, scratch), ["buyer"]), spread_by=["place"]
        ),
        region_score=f"if(at_home >= {_MIN_PEERS}, {DEFAULT_THRESHOLD}D * log({_UNUSUAL_REGION_RATIO}, at_home / here), 0)",
    )
    return product_profiles, stage(customer_profiles.drop("here", "at_home"), scratch)


def _quartiles_sql(prefix: str, expr: str) -> dict[str, str]:
    return {
        f"{prefix}_n": f"count({expr})",
        f"{prefix}_at": f"percentile_approx({expr}, array(0.25, 0.5, 0.75), 1000)",
    }


def _median_and_spread_sql(prefix: str, prior_spread: float) -> dict[str, str]:
    """Return SQL for the peer group's median and spread. For small groups, the spread shrinks towards the prior."""
    observed_variance = (
        f"power(({prefix}_at[2] - {prefix}_at[0]) / {_IQR_PER_SIGMA}D, 2)"
    )
    variance = f"({prefix}_n * {observed_variance} + {_PRIOR_WEIGHT * prior_spread**2}D) / ({prefix}_n + {_PRIOR_WEIGHT})"
    stats = {
        f"{prefix}_median": f"{prefix}_at[1]",
        f"{prefix}_spread": f"greatest(sqrt({variance}), {prior_spread / 2}D)",
    }
    return {
        column: f"CASE WHEN {prefix}_n > {_MIN_PEERS} THEN {expr} END"
        for column, expr in stats.items()
    }


def _deviation_sql(prefix: str, expr: str) -> str:
    """Return SQL for the absolute robust z-score of ``expr`` within its peer group."""
    return f"abs({expr} - {prefix}_median) / {prefix}_spread"
