"""Post-load audits of the published facts.  Each returns the offending rows and is
empty on a clean batch.  Unlike the quality rules, NULL values are not flagged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starworks.plans.warehouse import StarSchema, load_star_schema, with_star_schema


def duplicate_grain(star: StarSchema) -> DataFrame:
    """Progress (project_key, date_key) groups holding more than one row; NULL keys form
    their own group."""
    return (
        star.table("fact_project_progress")
        .groupBy("project_key", "date_key")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def _outside(c: str, lo: float, hi: float):
    return (F.col(c) < lo) | (F.col(c) > hi)


def progress_range(star: StarSchema) -> DataFrame:
    """Progress rows whose planned or actual progress is below 0 or above 100."""
    return star.table("fact_project_progress").filter(
        F.coalesce(_outside("planned_progress_pct", 0, 100), F.lit(False))
        | F.coalesce(_outside("actual_progress_pct", 0, 100), F.lit(False))
    )


def negative_costs(star: StarSchema) -> DataFrame:
    """Cost rows with a negative planned or actual cost."""
    return star.table("fact_project_costs").filter(
        F.coalesce(F.col("planned_cost_myr") < 0, F.lit(False))
        | F.coalesce(F.col("actual_cost_myr") < 0, F.lit(False))
    )


def equipment_hours(star: StarSchema) -> DataFrame:
    """Usage rows whose operating hours lie outside 0 to 24."""
    return star.table("fact_equipment_usage").filter(
        F.coalesce(_outside("operating_hours", 0, 24), F.lit(False))
    )


def orphan_progress(star: StarSchema) -> DataFrame:
    """Progress rows whose project or date is missing from its dimension, each once.

    Both keys are looked up in one pass; a NULL key matches nothing.
    """
    fact = star.table("fact_project_progress")
    projects = star.table("dim_project").select(F.col("project_key").alias("_project")).distinct()
    dates = star.table("dim_date").select(F.col("date_key").alias("_date")).distinct()
    return (
        fact.join(projects, fact["project_key"] == projects["_project"], "left")
        .join(dates, fact["date_key"] == dates["_date"], "left")
        .filter("_project IS NULL OR _date IS NULL")
        .select(*fact.columns)
    )


AUDITS = {
    "audit_duplicate_grain": duplicate_grain,
    "audit_progress_range": progress_range,
    "audit_negative_costs": negative_costs,
    "audit_equipment_hours": equipment_hours,
    "audit_orphan_progress": orphan_progress,
}


def _query(audit):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return audit(load_star_schema(spark, root))

    run.__name__ = audit.__name__
    run.__doc__ = audit.__doc__
    return run


audit_duplicate_grain = _query(duplicate_grain)
audit_progress_range = _query(progress_range)
audit_negative_costs = _query(negative_costs)
audit_equipment_hours = _query(equipment_hours)
audit_orphan_progress = _query(orphan_progress)


AUDIT_SQL = {
    "audit_duplicate_grain": with_star_schema(
        "SELECT project_key, date_key, CAST(count(*) AS BIGINT) AS row_count FROM fact_project_progress "
        "GROUP BY project_key, date_key HAVING count(*) > 1"
    ),
    "audit_progress_range": with_star_schema(
        "SELECT * FROM fact_project_progress WHERE planned_progress_pct < 0 OR planned_progress_pct > 100 "
        "OR actual_progress_pct < 0 OR actual_progress_pct > 100"
    ),
    "audit_negative_costs": with_star_schema(
        "SELECT * FROM fact_project_costs WHERE planned_cost_myr < 0 OR actual_cost_myr < 0"
    ),
    "audit_equipment_hours": with_star_schema(
        "SELECT * FROM fact_equipment_usage WHERE operating_hours < 0 OR operating_hours > 24"
    ),
    "audit_orphan_progress": with_star_schema(
        "SELECT f.* FROM fact_project_progress f LEFT JOIN dim_project p USING (project_key) "
        "LEFT JOIN dim_date d ON f.date_key = d.date_key WHERE p.project_key IS NULL OR d.date_key IS NULL"
    ),
}
