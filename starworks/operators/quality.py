"""Generic quality-rule plumbing: rule rows, row accounting and the blocking gate.

A rule is a one-row DataFrame (rule, rule_order, passed, failed_rows).  The
counts of all rules over a table come from one aggregation; the report is the union of the rule rows,
so evaluating every rule costs one job and brings at most one row per rule to the
driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class QualityGateError(RuntimeError):
    """Raised when a batch fails one or more blocking rules; names every failed rule."""

    def __init__(self, failed: Sequence[str]):
        self.failed = list(failed)
        super().__init__("quality gate failed: " + ", ".join(self.failed))


def rule_rows(counts: DataFrame, rules: Sequence[tuple[str, int, Column]]) -> DataFrame:
    """One row per rule from one row of ``counts``; a rule passes when its failed-row count
    is 0."""
    failed = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    rows = [
        F.struct(
            F.lit(name).alias("rule"), F.lit(order).cast("int").alias("rule_order"),
            (failed(c) == 0).alias("passed"), failed(c).alias("failed_rows"),
        )
        for name, order, c in rules
    ]
    return counts.select(F.inline(F.array(*rows)))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def row_accounting(inputs: Sequence[DataFrame], rejects: Sequence[DataFrame]) -> DataFrame:
    """input_rows (all input rows), rejected_rows (quarantined rows), accepted_rows =
    input - rejected, and reject_ratio = rejected / input, 0 for empty input."""
    counted = [
        f.agg(F.count(F.lit(1)).alias("n")).select(F.lit(kind).alias("kind"), "n")
        for kind, frames in (("input", inputs), ("rejected", rejects))
        for f in frames
    ]
    both = union_all(counted).agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "input", F.col("n"))), F.lit(0))
        .cast("bigint").alias("input_rows"),
        F.coalesce(F.sum(F.when(F.col("kind") == "rejected", F.col("n"))), F.lit(0))
        .cast("bigint").alias("rejected_rows"),
    )
    return both.select(
        "input_rows",
        (F.col("input_rows") - F.col("rejected_rows")).alias("accepted_rows"),
        "rejected_rows",
        F.coalesce(
            F.try_divide(F.col("rejected_rows").cast("double"), F.col("input_rows").cast("double")),
            F.lit(0.0),
        ).alias("reject_ratio"),
    )


def threshold_rule(accounting: DataFrame, name: str, order: int, threshold: float) -> DataFrame:
    """Passes when the unrounded reject ratio is strictly below ``threshold``;
    failed_rows is the rejected count on failure, else 0."""
    passed = F.col("reject_ratio") < F.lit(float(threshold))
    return accounting.select(
        F.lit(name).alias("rule"),
        F.lit(order).cast("int").alias("rule_order"),
        passed.alias("passed"),
        F.when(passed, F.lit(0)).otherwise(F.col("rejected_rows")).cast("bigint").alias("failed_rows"),
    )


def failed_rules(report: DataFrame) -> DataFrame:
    return report.filter(~F.col("passed")).select("rule", "rule_order")


def enforce(report: DataFrame) -> DataFrame:
    """Raise ``QualityGateError`` naming every failed rule (in rule order); otherwise
    return the empty frame of failed rules.  At most one row per rule is collected."""
    failed = failed_rules(report)
    names = [r["rule"] for r in failed.orderBy("rule_order").collect()]
    if names:
        raise QualityGateError(names)
    return failed.select("rule")
