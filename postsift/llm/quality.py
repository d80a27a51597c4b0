"""Quality filtering based on a ledger table of rule failures.

Each rule is evaluated once per document, and the ledger stores a bitmask of failed rules alongside
the measurements. A policy is a versioned set of rules. Applying a policy, comparing policies and
running rule ablations only need bitwise operations on the ledger, and never rescan the text.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.llm.measurements import with_measurements
from postsift.session import new_work_dir
from postsift.sources import files

# Each rule's failure condition, as a SQL predicate over the measurements. A rule's index is its bit
# in stored ledgers, so append new rules and changed thresholds. Most follow Rae et al. (2021).
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "too_many_words": "n_words > 100000",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 10 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "ellipses": "100 * n_ellipses > 10 * n_words",
    "few_letters": "100 * n_letter_words < 80 * n_words",
    "dominant_word": "100 * top_word_count > 30 * n_words",
    "shouting": "100 * n_upper > 40 * word_chars",
    "digits": "100 * n_digits > 30 * word_chars",
    "braces": "100 * n_braces > 3 * word_chars",
    "broken_encoding": "100 * n_replacements > word_chars",
    "placeholder_text": "n_placeholders > 0",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "repeated_line_text": "100 * dup_line_bytes > 30 * line_bytes",
    "bullet_lines": "100 * n_bullet_lines > 90 * n_lines",
    "ellipsis_lines": "100 * n_ellipsis_lines > 30 * n_lines",
    "unfinished_lines": "100 * n_finished_lines < 12 * n_lines",
}
RULE_BITS = {name: 1 << idx for idx, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of ``rules`` that a document must all pass to be kept."""

    version: int
    rules: frozenset[str]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in self.rules)

    def failures(self) -> Column:
        """Return the ledger's ``failed_bits`` masked to this policy's rules."""
        return F.col("failed_bits").bitwiseAND(self.mask)

    def keeps(self) -> Column:
        return self.failures() == 0


MINIMAL_POLICY = Policy(1, frozenset({"too_few_words", "repeated_windows"}))
STRICT_POLICY = Policy(2, frozenset(RULES))
# Allows books, short texts with a repeated heading, and single-line texts that end in an address.
CURRENT_POLICY = Policy(
    3, STRICT_POLICY.rules - {"too_many_words", "repeated_lines", "unfinished_lines"}
)
POLICIES = {
    policy.version: policy for policy in (MINIMAL_POLICY, STRICT_POLICY, CURRENT_POLICY)
}


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Add the measurements of each full text and ``failed_bits``, a bitmask of the failed rules.

    Null and empty texts fail only ``too_few_words``, and a value equal to a threshold passes. All
    rows are preserved, including duplicates. Existing output columns are overwritten, and other
    columns pass through.
    """
    return with_measurements(docs).withColumn("failed_bits", _failed_bits())


def write_ledger(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``doc_id``, measurements and ``failed_bits`` to a new Parquet table and read it back.

    ``n_rules`` records the number of rules at write time. ``path`` defaults to a new directory in
    the session's shared work directory.
    """
    path = path or new_work_dir(docs.sparkSession)
    ledger = evaluate_rules(docs.select("doc_id", "text")).drop("text")
    ledger.withColumn("n_rules", F.lit(len(RULES))).write.parquet(path)
    return read_ledger(docs.sparkSession, path)


def ledger_exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a fully written ledger."""
    return files.exists(spark, f"{path}/_SUCCESS")


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read a ledger, backfilling the bits of any newer rules from its stored measurements."""
    failed_bits = F.col("failed_bits").bitwiseOR(_failed_bits(first="n_rules"))
    return spark.read.parquet(path).withColumn("failed_bits", failed_bits)


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add ``kept``, ``failed_rules`` (names of the policy's failed rules) and ``policy_version``.

    Only ``failed_bits`` is read; if it is null, ``kept`` is null. All rows are preserved, including
    duplicates. Existing output columns are overwritten, and empty input produces empty output.
    """
    failed_names = [
        F.when(policy.failures().bitwiseAND(bit) != 0, name)
        for name, bit in RULE_BITS.items()
    ]
    return ledger.withColumns(
        {
            "kept": policy.keeps(),
            "failed_rules": F.array_compact(F.array(*failed_names)),
            "policy_version": F.lit(policy.version),
        }
    )


def filter_by_policy(docs: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Return the rows of ``docs`` that pass the policy, unchanged and without a shuffle."""
    evaluated_df = evaluate_rules(docs.select(F.struct("*").alias("row"), "text"))
    return evaluated_df.filter(policy.keeps()).select("row.*")


def ablate_rules(
    ledger: DataFrame, policies: Sequence[Policy] = (CURRENT_POLICY,)
) -> DataFrame:
    """Return ablation statistics, with one row per ``policy_version`` and ``rule``.

    ``n_kept`` counts documents that pass the policy, and ``n_failed`` those that fail the rule.
    ``n_regained`` and ``words_regained`` count the additional documents and words that would be
    kept without the rule. ``always_with`` is a bitmask of the policy's other rules that fail on
    every document this rule fails on. An empty ledger produces no rows.
    """
    bitmask_counts_df = ledger.groupBy("failed_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rule_structs_sql = ", ".join(
        f"({policy.version}, '{name}', {policy.mask}L, {RULE_BITS[name]}L)"
        for policy in policies
        for name in sorted(policy.rules)
    )
    agg_exprs = {
        "n_kept": "sum(IF(failed_bits & mask = 0, documents, 0))",
        "n_failed": "sum(IF(failed_bits & flag = flag, documents, 0))",
        "n_regained": "sum(IF(failed_bits & mask = flag, documents, 0))",
        "words_regained": "sum(IF(failed_bits & mask = flag, words, 0))",
        "always_with": "bit_and(failed_bits & mask & ~flag) FILTER (WHERE failed_bits & flag != 0)",
    }
    return (
        bitmask_counts_df.selectExpr(
            "*",
            f"inline(array({rule_structs_sql})) AS (policy_version, rule, mask, flag)",
        )
        .groupBy("policy_version", "rule")
        .agg(*(F.expr(expr).alias(name) for name, expr in agg_exprs.items()))
    )


def _failed_bits(first: str = "0") -> Column:
    """Build the failure bitmask, starting at the rule index given by SQL expression ``first``."""
    bits = (
        F.expr(f"IF({first} <= {idx} AND ({predicate}), {1 << idx}L, 0L)")
        for idx, predicate in enumerate(RULES.values())
    )
    return reduce(operator.add, bits)
