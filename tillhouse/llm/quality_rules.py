"""Heuristic quality rules, with failures stored as a bitmask per document.

Scanning the texts is the expensive step, so it runs once: the rule results hold each document's metrics and one bit
per failed rule. A policy is a mask over those bits. Applying a new policy or running a rule ablation reads only the
stored results. This module uses only built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.sql import with_sql_columns, alias_expressions, quoted

# Failure condition for each rule, in bit order. Stored results depend on this order, so only append new rules.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "shouting": "100 * n_capitals > 30 * word_chars",
    "mostly_digits": "100 * n_digits > 30 * word_chars",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_off": "100 * n_ellipsis_lines > 30 * n_lines",
    "unfinished_lines": "100 * n_finished_lines < 50 * n_lines",
    "too_many_words": "n_words > 100000",
}
_RULE_BITS = {name: 1 << bit for bit, name in enumerate(RULES)}

_WORD = quoted(r"[^\x20\x09-\x0D]+")
_CHARACTER_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"[0-9]",
}
_LINE_PATTERNS = {
    "n_bullet_lines": r"^\s*+[-*•‣◦]\s",
    "n_ellipsis_lines": r"(\.\.\.|…)\s*+\z",
    "n_finished_lines": r"""[.!?"'”。]\s*+\z""",
}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned filter policy: a document may fail no ``fatal`` rules and at most ``tolerance`` ``minor`` rules."""

    version: str
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerance: int = 0

    def __post_init__(self) -> None:
        if unknown := {*self.fatal, *self.minor} - set(RULES):
            raise ValueError(
                f"policy {self.version} names unknown rules: {sorted(unknown)}"
            )

    def keeps(self, bits_expr: str = "failure_bits") -> str:
        """Return a SQL predicate that is true if the failure bitmask ``bits_expr`` passes this policy."""
        fatal_mask, minor_mask = (
            sum(_RULE_BITS[name] for name in set(rules))
            for rules in (self.fatal, self.minor)
        )
        return f"((({bits_expr}) & {fatal_mask}L) = 0 AND bit_count(({bits_expr}) & {minor_mask}L) <= {self.tolerance:d})"


BASE_POLICY = QualityPolicy("1-base", fatal=("too_few_words", "repeated_phrases"))
STANDARD_POLICY = QualityPolicy(
    "2-standard",
    fatal=(
        *BASE_POLICY.fatal,
        "odd_word_length",
        "many_symbols",
        "shouting",
        "mostly_digits",
    ),
    minor=("repeated_lines", "bullet_list", "trailing_off", "unfinished_lines"),
    tolerance=1,
)
STRICT_POLICY = QualityPolicy("3-strict", fatal=tuple(RULES)[:11])
POLICIES = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Return doc_id, the document-level metrics and ``failure_bits`` for each input row.

    Words are split on ASCII whitespace, and lines with no words are ignored. ``n_repeat_words`` counts the words
    covered by a repeated trigram. A null or empty text has 0 for every metric and fails 'too_few_words'.
    """
    tokenized = with_sql_columns(
        docs.selectExpr("doc_id", "coalesce(text, '') AS text"),
        words=f"regexp_extract_all(text, {_WORD}, 0)",
        lines=f"filter(split(text, '\\n'), line -> line RLIKE {_WORD})",
    )
    metric_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": "size(array_distinct(flatten(transform(repeats, at -> array(at, at + 1, at + 2)))))",
        **{
            name: f"regexp_count(text, {quoted(pattern)})"
            for name, pattern in _CHARACTER_PATTERNS.items()
        },
        **{
            name: f"size(filter(lines, line -> line RLIKE {quoted(pattern)}))"
            for name, pattern in _LINE_PATTERNS.items()
        },
    }
    # A generator blocks predicate pushdown on its output columns, which would recompute the metrics inside each lambda.
    fields = ", ".join(
        f"bigint({expr}) AS {name}" for name, expr in metric_exprs.items()
    )
    metrics = _with_repeated_windows(tokenized).selectExpr(
        "doc_id", f"inline(array(struct({fields})))"
    )
    return with_sql_columns(
        metrics,
        failure_bits=" | ".join(
            f"if({RULES[name]}, {bit}L, 0L)" for name, bit in _RULE_BITS.items()
        ),
    )


def _with_repeated_windows(tokenized: DataFrame) -> DataFrame:
    """Add ``repeats``, the start positions of the trigrams that occur more than once in ``words``.

    Candidates are found cheaply by sorting integers that pack a trigram's hash (high bits) and position (low bits).
    Sorting the candidates by their text then eliminates hash collisions, so the result is exact.
    """

    def adjacent_duplicates_sql(array: str, key_template: str) -> str:
        key, prev_key, next_key = (
            key_template.format(item)
            for item in ("item", f"get({array}, i - 1)", f"get({array}, i + 1)")
        )
        return f"filter({array}, (item, i) -> {key} = {prev_key} OR {key} = {next_key})"

    packed_hash = "shiftleft(xxhash64(word, words[at + 1], words[at + 2]), 31) | at"
    first_words = "slice(words, 1, greatest(size(words) - 2, 0))"
    hashed = with_sql_columns(
        tokenized,
        hashed=f"sort_array(transform({first_words}, (word, at) -> {packed_hash}))",
    )
    positions = f"transform({adjacent_duplicates_sql('hashed', 'shiftright({}, 31)')}, item -> int(item & {2**31 - 1}))"
    trigram_struct = "struct(concat_ws(' ', words[at], words[at + 1], words[at + 2]) AS phrase, at AS at)"
    candidates = with_sql_columns(
        hashed, suspects=f"sort_array(transform({positions}, at -> {trigram_struct}))"
    )
    return with_sql_columns(
        candidates,
        repeats=f"transform({adjacent_duplicates_sql('suspects', '{}.phrase')}, item -> item.at)",
    )


def write_rule_results(docs: DataFrame, folder: str) -> DataFrame:
    """Evaluate the rules, write the results to a new folder as Parquet, and read them back."""
    evaluate_rules(docs).write.parquet(folder)
    return read_rule_results(docs.sparkSession, folder)


def read_rule_results(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(folder)


def apply_policy(
    rule_results: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the ``kept`` flag, the ``policy`` version applied, and the names of all ``failed_rules``."""
    failed = ", ".join(
        f"if((failure_bits & {bit}L) != 0, {quoted(name)}, NULL)"
        for name, bit in _RULE_BITS.items()
    )
    return with_sql_columns(
        rule_results,
        kept=policy.keeps(),
        policy=quoted(policy.version),
        failed_rules=f"array_compact(array({failed}))",
    )


def compute_rule_ablations(
    rule_results: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """For each policy and rule, report the failure count and the effect of dropping the rule or making it fatal.

    The results are pre-aggregated to one row per distinct bitmask, so extra policies and rules add negligible cost.
    """
    mask_counts = rule_results.groupBy("failure_bits").agg(
        *alias_expressions(documents="count(*)", words="sum(n_words)")
    )
    rule_args = ", ".join(f"{quoted(name)}, {bit}L" for name, bit in _RULE_BITS.items())
    policy_args = ", ".join(
        f"{quoted(p.version)}, {p.keeps()}, {p.keeps('failure_bits & ~bit')}"
        for p in policies
    )
    cases = mask_counts.selectExpr(
        "*", f"stack({len(_RULE_BITS)}, {rule_args}) AS (rule, bit)"
    ).selectExpr(
        "*",
        "(failure_bits & bit) != 0 AS fails",
        f"stack({len(policies)}, {policy_args}) AS (policy, kept, kept_without)",
    )
    return cases.groupBy("policy", "rule").agg(
        *alias_expressions(
            documents_kept="sum(if(kept, documents, 0))",
            documents_failing="sum(if(fails, documents, 0))",
            regained_if_dropped="sum(if(kept_without AND NOT kept, documents, 0))",
            words_regained_if_dropped="sum(if(kept_without AND NOT kept, words, 0))",
            lost_if_fatal="sum(if(kept AND fails, documents, 0))",
            bits_always_set_with_it="bit_and(failure_bits) FILTER (WHERE fails)",
        )
    )
