"""The six blocking quality rules of the construction warehouse, the report and the gate.

Rules, in order:

1. unique_project_date: surplus progress rows per (project_key, date_key).
2. progress_in_range: planned and actual progress *cells* that are NULL or out of bounds.
3. costs_non_negative: cost rows with a negative planned or actual cost (NULL passes).
4. equipment_hours_in_range: usage rows whose operating hours are NULL or out of bounds.
5. required_foreign_keys_present: NULL key cells over the four facts, ignoring
   material_key and worker_key.
6. reject_ratio_below_threshold: the reject ratio is strictly below the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starworks.operators.quality import (
    enforce,
    row_accounting,
    rule_rows,
    threshold_rule,
    union_all,
)
from starworks.plans.access import fact_rows
from starworks.plans.warehouse import StarSchema, load_star_schema, with_star_schema
from starworks.sources.schemas import FACTS


@dataclass(frozen=True)
class QualitySettings:
    progress_min: float = 0.0
    progress_max: float = 100.0
    hours_min: float = 0.0
    hours_max: float = 24.0
    reject_threshold: float = 0.05


RULE_DESCRIPTIONS = {
    "unique_project_date": "At most one progress row per project and date.",
    "progress_in_range": "Planned and actual progress are present and within the progress bounds.",
    "costs_non_negative": "Planned and actual costs are not negative.",
    "equipment_hours_in_range": "Operating hours are present and within the hour bounds.",
    "required_foreign_keys_present": "Every required dimension key of the four facts is present.",
    "reject_ratio_below_threshold": "The share of quarantined input rows is below the threshold.",
}
RULE_NAMES = tuple(RULE_DESCRIPTIONS)

# Required keys checked by rule 5 (material_key and worker_key are optional here).
GATE_KEYS = {
    "fact_project_progress": ("project_key", "date_key"),
    "fact_project_costs": ("project_key", "date_key", "contractor_key"),
    "fact_equipment_usage": ("project_key", "equipment_key", "date_key"),
    "fact_safety_incidents": ("project_key", "site_key", "contractor_key", "date_key"),
}


def _out_of(c: str, lo: float, hi: float):
    return F.col(c).isNull() | ~F.coalesce(F.col(c).between(lo, hi), F.lit(False))


def batch_accounting(star: StarSchema) -> DataFrame:
    """Input, accepted and rejected rows of the batch and the reject ratio."""
    return row_accounting(list(star.sources.values()), [star.rejected(f) for f in FACTS])


def evaluate_rules(star: StarSchema, settings: QualitySettings = QualitySettings()) -> DataFrame:
    """The six rule rows (rule, rule_order, passed, failed_rows) for one batch."""
    s = settings
    out_of = lambda bounds, *columns: sum(F.count_if(_out_of(c, *bounds)) for c in columns)
    negative = F.coalesce(F.col("planned_cost_myr") < 0, F.lit(False)) | F.coalesce(F.col("actual_cost_myr") < 0, F.lit(False))
    progress = (s.progress_min, s.progress_max), "planned_progress_pct", "actual_progress_pct"
    counts = {
        "fact_project_progress": {"out_of_range": out_of(*progress)},
        "fact_project_costs": {"negative": F.count_if(negative)},
        "fact_equipment_usage": {"hours": out_of((s.hours_min, s.hours_max), "operating_hours")},
        "fact_safety_incidents": {},
    }
    parts = []
    for fact, own in counts.items():
        nulls = sum(F.count_if(F.col(k).isNull()) for k in GATE_KEYS[fact])
        rows = fact_rows(star, fact, resolve=True)
        if fact == "fact_project_progress":  # surplus rows of a grain, with its other counts
            rows = rows.groupBy("project_key", "date_key").agg(
                (F.count(F.lit(1)) - 1).alias("surplus"), own["out_of_range"].alias("out_of_range"), nulls.alias("nulls")
            )
            own, nulls = {"surplus": F.sum("surplus"), "out_of_range": F.sum("out_of_range")}, F.sum("nulls")
        entries = [F.struct(F.lit(n).alias("name"), F.coalesce(c, F.lit(0)).cast("bigint").alias("n")) for n, c in {**own, "nulls": nulls}.items()]
        parts.append(rows.agg(F.array(*entries).alias("counts")).select(F.inline("counts")))
    total = lambda name: F.sum(F.when(F.col("name") == name, F.col("n"))).alias(name)
    one_row = union_all(parts).agg(*[total(n) for n in ("surplus", "out_of_range", "negative", "hours", "nulls")])
    rules = rule_rows(one_row, [
        ("unique_project_date", 1, F.col("surplus")), ("progress_in_range", 2, F.col("out_of_range")),
        ("costs_non_negative", 3, F.col("negative")), ("equipment_hours_in_range", 4, F.col("hours")),
        ("required_foreign_keys_present", 5, F.col("nulls")),
    ])
    r6 = threshold_rule(batch_accounting(star), "reject_ratio_below_threshold", 6, s.reject_threshold)
    return union_all([rules, r6])


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The six rule results for the batch at ``root`` with the default bounds."""
    return evaluate_rules(load_star_schema(spark, root))


def row_accounting_query(spark: SparkSession, root: str) -> DataFrame:
    """Input, accepted and rejected rows of the batch and the reject ratio."""
    return batch_accounting(load_star_schema(spark, root))


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Evaluate the rules and raise one error naming every failed rule; otherwise
    return the (empty) list of failed rules."""
    return enforce(evaluate_rules(load_star_schema(spark, root)))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------------------

_SOURCES = (
    "projects", "sites", "contractors", "workers", "equipment", "materials",
    "daily_progress", "project_costs", "equipment_usage", "safety_incidents",
)

ACCOUNTING_CTES = (
    "acct_in AS (SELECT "
    + " + ".join(f"(SELECT count(*) FROM {s})" for s in _SOURCES)
    + " AS input_rows),\n"
    + "acct_rej AS (SELECT "
    + " + ".join(f"(SELECT count(*) FROM kept_{k} WHERE _bad)" for k in ("progress", "costs", "usage", "incidents"))
    + " AS rejected_rows),\n"
    + "accounting AS (SELECT CAST(input_rows AS BIGINT) AS input_rows, "
    + "CAST(input_rows - rejected_rows AS BIGINT) AS accepted_rows, CAST(rejected_rows AS BIGINT) AS rejected_rows, "
    + "CASE WHEN input_rows = 0 THEN 0.0 ELSE rejected_rows::DOUBLE / input_rows END AS reject_ratio "
    + "FROM acct_in, acct_rej)"
)

ROW_ACCOUNTING_SQL = with_star_schema("SELECT * FROM accounting", ctes=ACCOUNTING_CTES)

QUALITY_REPORT_SQL = with_star_schema(
    """
SELECT rule, CAST(rule_order AS INTEGER) AS rule_order, CASE WHEN rule_order = 6 THEN ratio_ok ELSE n = 0 END AS passed,
  CAST(CASE WHEN rule_order = 6 THEN (CASE WHEN ratio_ok THEN 0 ELSE n END) ELSE n END AS BIGINT) AS failed_rows
FROM (
  SELECT 'unique_project_date' AS rule, 1 AS rule_order,
    (SELECT count(*) FROM fact_project_progress) - (SELECT count(*) FROM (SELECT DISTINCT project_key, date_key FROM fact_project_progress)) AS n, NULL::BOOLEAN AS ratio_ok
  UNION ALL SELECT 'progress_in_range', 2,
    (SELECT count(*) FILTER (WHERE planned_progress_pct IS NULL OR NOT planned_progress_pct BETWEEN 0 AND 100)
          + count(*) FILTER (WHERE actual_progress_pct IS NULL OR NOT actual_progress_pct BETWEEN 0 AND 100)
     FROM fact_project_progress), NULL
  UNION ALL SELECT 'costs_non_negative', 3,
    (SELECT count(*) FILTER (WHERE planned_cost_myr < 0 OR actual_cost_myr < 0) FROM fact_project_costs), NULL
  UNION ALL SELECT 'equipment_hours_in_range', 4,
    (SELECT count(*) FILTER (WHERE operating_hours IS NULL OR NOT operating_hours BETWEEN 0 AND 24) FROM fact_equipment_usage), NULL
  UNION ALL SELECT 'required_foreign_keys_present', 5,
    (SELECT count(*) FILTER (WHERE project_key IS NULL) + count(*) FILTER (WHERE date_key IS NULL) FROM fact_project_progress)
    + (SELECT count(*) FILTER (WHERE project_key IS NULL) + count(*) FILTER (WHERE date_key IS NULL) + count(*) FILTER (WHERE contractor_key IS NULL) FROM fact_project_costs)
    + (SELECT count(*) FILTER (WHERE project_key IS NULL) + count(*) FILTER (WHERE equipment_key IS NULL) + count(*) FILTER (WHERE date_key IS NULL) FROM fact_equipment_usage)
    + (SELECT count(*) FILTER (WHERE project_key IS NULL) + count(*) FILTER (WHERE site_key IS NULL) + count(*) FILTER (WHERE contractor_key IS NULL) + count(*) FILTER (WHERE date_key IS NULL) FROM fact_safety_incidents), NULL
  UNION ALL SELECT 'reject_ratio_below_threshold', 6, (SELECT rejected_rows FROM accounting),
    (SELECT reject_ratio < 0.05 FROM accounting)
) r
""",
    ctes=ACCOUNTING_CTES,
)

QUALITY_GATE_SQL = f"SELECT rule FROM ({QUALITY_REPORT_SQL}) q WHERE NOT passed"

QUALITY_SQL = {
    "quality_report": QUALITY_REPORT_SQL,
    "row_accounting": ROW_ACCOUNTING_SQL,
    "quality_gate": QUALITY_GATE_SQL,
}
