from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql.functions import expr

from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    generate_prose,
    with_extra_columns,
)
from tillhouse.llm.quality_rules import (
    POLICIES,
    RULES,
    QualityPolicy,
    apply_policy,
    compute_rule_ablations,
    evaluate_rules,
    write_rule_results,
)
from tillhouse.llm.queries import rule_verdicts

LINES = [generate_prose(12, seed) for seed in range(10)]
FAILING_TEXT_BY_RULE = {
    "too_few_words": generate_prose(49, 1),
    "repeated_phrases": " ".join([generate_prose(40, 1)] * 2),
    "odd_word_length": generate_prose(60, 1).replace(" ", "prolongation "),
    "many_symbols": generate_prose(60, 1).replace(" ", "# "),
    "repeated_lines": "\nMenu.\n".join(LINES),
    "shouting": generate_prose(60, 1).upper(),
    "mostly_digits": " ".join(map(str, range(1000, 1060))) + ".",
    "bullet_list": "\n".join(f"• {line}" for line in LINES),
    "trailing_off": "..\n".join(LINES),
    "unfinished_lines": " and\n".join(LINES),
    "too_many_words": generate_prose(100_001, 1),
}


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    docs = with_extra_columns(
        documents(spark, [*FAILING_TEXT_BY_RULE.values(), generate_prose(50, 1), None]),
        "words",
        "lines",
        "failure_bits",
    )
    return write_rule_results(docs, str(tmp_path_factory.mktemp("rules") / "ledger"))


def test_each_rule_sets_its_own_bit(ledger):
    rows = collect_by_doc_id(apply_policy(ledger))
    assert [rows[bit]["failed_rules"] for bit in range(len(RULES))] == [
        [name] for name in RULES
    ]
    assert [rows[doc_id]["failure_bits"] for doc_id in range(13)] == [
        *(1 << bit for bit in range(11)),
        0,
        1,
    ]


def test_policies_filter_same_rule_results_differently(ledger):
    assert [
        apply_policy(ledger, policy).filter("kept").count() for policy in POLICIES
    ] == [10, 6, 1]
    with pytest.raises(ValueError, match="unknown rules"):
        QualityPolicy("4", fatal=("no_such_rule",))


def test_ablations_match_reapplying_policy_without_rule(spark):
    def count_accepted(policy: QualityPolicy) -> int:
        failure_sets = [
            {name for bit, name in enumerate(RULES) if bitmask >> bit & 1}
            for bitmask in range(2048)
        ]
        return sum(
            not failed_rules & {*policy.fatal}
            and len(failed_rules & {*policy.minor}) <= policy.tolerance
            for failed_rules in failure_sets
        )

    rows = compute_rule_ablations(
        spark.range(2048).selectExpr("id AS failure_bits", "7 AS n_words")
    ).collect()
    assert len(rows) == len(POLICIES) * len(RULES)
    for row in rows:
        policy = next(policy for policy in POLICIES if policy.version == row.policy)
        ablated_policy = replace(
            policy,
            fatal=tuple({*policy.fatal} - {row.rule}),
            minor=tuple({*policy.minor} - {row.rule}),
        )
        assert (row.documents_kept, row.documents_failing) == (
            count_accepted(policy),
            1024,
        )
        assert (
            row.regained_if_dropped
            == count_accepted(ablated_policy) - count_accepted(policy)
            == row.words_regained_if_dropped / 7
        )
        assert row.lost_if_fatal == count_accepted(policy) - count_accepted(
            replace(policy, fatal=(*policy.fatal, row.rule))
        )


def test_row_counts_are_preserved_for_duplicate_rows_and_empty_input(spark):
    assert (
        evaluate_rules(documents(spark, ["same"] * 3, [1, 1, None]))
        .filter("n_words = 1")
        .count()
        == 3
    )
    assert compute_rule_ablations(evaluate_rules(documents(spark, []))).count() == 0


def test_standard_policy_accepts_high_quality_and_rejects_low_quality_documents(
    spark, medium_dir
):
    results_df = rule_verdicts(spark, medium_dir).join(
        spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id"
    )
    acceptance_rates = dict(
        results_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(expr("avg(int(kept))"))
        .collect()
    )
    assert acceptance_rates[1] >= 0.99 and acceptance_rates[0] <= 0.05
