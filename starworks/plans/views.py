"""The six analytics views over a built (or published) star schema.

Each view aggregates its fact by surrogate key first, so Spark combines rows map-side
and only one partial row per key and task crosses the shuffle, however large a project
is.  Dimension attributes are joined onto the aggregated rows afterwards; views that
group by project *name* then fold the per-key rows, so projects sharing a name merge.
Rounded figures round half away from zero on exact decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starworks.functions.dates import date_from_key
from starworks.functions.measures import delay_risk, ratio_half_up
from starworks.plans.access import dim_key, dim_rows, fact_rows
from starworks.plans.warehouse import StarSchema, load_star_schema


def _dec(c, p: int, s: int):
    return (F.col(c) if isinstance(c, str) else c).cast(T.DecimalType(p, s))


def _progress_with_dates(star: StarSchema) -> DataFrame:
    return fact_rows(star, "fact_project_progress").withColumn("full_date", date_from_key("date_key"))


def project_progress_summary(star: StarSchema) -> DataFrame:
    """Per project: latest report date, peak planned and actual progress (independent
    maxima), their gap, total delay hours and mean crew size."""
    pk = dim_key(star, "dim_project")
    per_key = _progress_with_dates(star).groupBy(pk).agg(
        F.max("full_date").alias("latest_report_date"),
        F.max("planned_progress_pct").alias("_planned"),
        F.max("actual_progress_pct").alias("_actual"),
        F.sum("delay_hours").alias("_delay"),
        F.sum("workers_on_site").alias("_workers"),
        F.count("workers_on_site").alias("_reports"),
    )
    projects = dim_rows(star, "dim_project", "project_id", "project_name", "project_type")
    return per_key.join(projects, pk).select(
        "project_id", "project_name", "project_type", "latest_report_date",
        _dec("_planned", 6, 2).alias("planned_progress_pct"),
        _dec("_actual", 6, 2).alias("actual_progress_pct"),
        _dec(F.col("_actual") - F.col("_planned"), 7, 2).alias("schedule_variance_pct"),
        _dec("_delay", 18, 2).alias("total_delay_hours"),
        ratio_half_up("_workers", "_reports", 0, 12).alias("avg_workers_on_site"),
    )


def budget_vs_actual(star: StarSchema) -> DataFrame:
    """Per project: planned, actual and variance sums and the share of budget consumed."""
    pk = dim_key(star, "dim_project")
    per_key = fact_rows(star, "fact_project_costs").groupBy(pk).agg(
        F.sum("planned_cost_myr").alias("planned_cost_myr"),
        F.sum("actual_cost_myr").alias("actual_cost_myr"),
        F.sum("budget_variance_myr").alias("budget_variance_myr"),
    )
    projects = dim_rows(star, "dim_project", "project_id", "project_name", "budget_myr")
    return per_key.join(projects, pk).select(
        "project_id", "project_name", "budget_myr",
        _dec("planned_cost_myr", 28, 2).alias("planned_cost_myr"),
        _dec("actual_cost_myr", 28, 2).alias("actual_cost_myr"),
        _dec("budget_variance_myr", 28, 2).alias("budget_variance_myr"),
        ratio_half_up(F.col("actual_cost_myr") * 100, F.col("budget_myr"), 2, 20)
        .alias("budget_consumed_pct"),
    )


def equipment_utilization(star: StarSchema) -> DataFrame:
    """Per project name and machine: unweighted mean of daily utilization and totals."""
    pk, ek = dim_key(star, "dim_project"), dim_key(star, "dim_equipment")
    per_key = fact_rows(star, "fact_equipment_usage").groupBy(pk, ek).agg(
        F.sum("utilization_pct").alias("_util"),
        F.count("utilization_pct").alias("_days"),
        F.sum("operating_hours").alias("_op"),
        F.sum("idle_hours").alias("_idle"),
        F.sum("fuel_consumed_litres").alias("_fuel"),
        F.sum("maintenance_cost_myr").alias("_maint"),
    )
    projects = dim_rows(star, "dim_project", "project_name")
    machines = dim_rows(star, "dim_equipment", "equipment_id", "equipment_name", "equipment_type")
    named = per_key.join(projects, pk).join(machines, ek)
    grouped = named.groupBy("project_name", "equipment_id", "equipment_name", "equipment_type").agg(
        F.sum("_util").alias("_util"), F.sum("_days").alias("_days"),
        F.sum("_op").alias("_op"), F.sum("_idle").alias("_idle"),
        F.sum("_fuel").alias("_fuel"), F.sum("_maint").alias("_maint"),
    )
    return grouped.select(
        "project_name", "equipment_id", "equipment_name", "equipment_type",
        ratio_half_up("_util", "_days", 2, 6).alias("avg_utilization_pct"),
        _dec("_op", 18, 2).alias("total_operating_hours"),
        _dec("_idle", 18, 2).alias("total_idle_hours"),
        _dec("_fuel", 22, 2).alias("fuel_consumed_litres"),
        _dec("_maint", 24, 2).alias("maintenance_cost_myr"),
    )


def material_lines(star: StarSchema) -> DataFrame:
    """Cost lines of category exactly 'Material' that name a known material."""
    mk = dim_key(star, "dim_material")
    return fact_rows(star, "fact_project_costs").filter(
        (F.col("cost_category") == "Material") & F.col(mk).isNotNull()
    )


def material_consumption(star: StarSchema) -> DataFrame:
    """Per project name and material: quantity, spend and realized unit cost."""
    pk, mk = dim_key(star, "dim_project"), dim_key(star, "dim_material")
    per_key = material_lines(star).groupBy(pk, mk).agg(
        F.sum("quantity").alias("_qty"), F.sum("actual_cost_myr").alias("_cost")
    )
    projects = dim_rows(star, "dim_project", "project_name")
    materials = dim_rows(star, "dim_material", "material_id", "material_name", "category", "unit")
    named = per_key.join(projects, pk).join(materials, mk)
    grouped = named.groupBy("project_name", "material_id", "material_name", "category", "unit").agg(
        F.sum("_qty").alias("_qty"), F.sum("_cost").alias("_cost")
    )
    return grouped.select(
        "project_name", "material_id", "material_name", "category", "unit",
        _dec("_qty", 26, 2).alias("quantity_consumed"),
        _dec("_cost", 28, 2).alias("actual_material_cost_myr"),
        ratio_half_up("_cost", "_qty", 2, 20).alias("realized_unit_cost_myr"),
    )


def safety_incident_summary(star: StarSchema) -> DataFrame:
    """Per project name and severity: incidents, lost days, medical cost, reportable."""
    pk = dim_key(star, "dim_project")
    per_key = fact_rows(star, "fact_safety_incidents").groupBy(pk, "severity").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("lost_time_days").alias("_lost"),
        F.sum("medical_cost_myr").alias("_med"),
        F.count_if(F.coalesce(F.col("reportable"), F.lit(False))).alias("_rep"),
    )
    projects = dim_rows(star, "dim_project", "project_name")
    grouped = per_key.join(projects, pk).groupBy("project_name", "severity").agg(
        F.sum("_n").alias("_n"), F.sum("_lost").alias("_lost"),
        F.sum("_med").alias("_med"), F.sum("_rep").alias("_rep"),
    )
    return grouped.select(
        "project_name", "severity",
        F.col("_n").cast("bigint").alias("incident_count"),
        F.col("_lost").cast("bigint").alias("lost_time_days"),
        _dec("_med", 24, 2).alias("medical_cost_myr"),
        F.col("_rep").cast("bigint").alias("reportable_incidents"),
    )


def project_delay_risk(star: StarSchema) -> DataFrame:
    """Per project: its latest progress report, all-time delay hours and risk class.

    One aggregation per project finds the latest row (``max_by`` on the date) and the
    delay total together, so the fact is read once.
    """
    latest = F.max_by(
        F.struct("actual_progress_pct", "schedule_variance_pct"), F.col("full_date")
    )
    pk = dim_key(star, "dim_project")
    per_key = _progress_with_dates(star).groupBy(pk).agg(
        F.max("full_date").alias("assessment_date"),
        latest.alias("_latest"),
        F.sum("delay_hours").alias("_delay"),
    )
    projects = dim_rows(star, "dim_project", "project_id", "project_name")
    delay = _dec("_delay", 18, 2)
    return per_key.join(projects, pk).select(
        "project_id", "project_name", "assessment_date",
        F.col("_latest.actual_progress_pct").alias("actual_progress_pct"),
        F.col("_latest.schedule_variance_pct").alias("schedule_variance_pct"),
        delay.alias("delay_hours"),
        delay_risk(F.col("_latest.schedule_variance_pct"), delay).alias("delay_risk"),
    )


VIEWS = {
    "vw_project_progress_summary": project_progress_summary,
    "vw_budget_vs_actual": budget_vs_actual,
    "vw_equipment_utilization": equipment_utilization,
    "vw_material_consumption": material_consumption,
    "vw_safety_incident_summary": safety_incident_summary,
    "vw_project_delay_risk": project_delay_risk,
}


def _query(view):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return view(load_star_schema(spark, root))

    run.__name__ = view.__name__
    run.__doc__ = view.__doc__
    return run


vw_project_progress_summary = _query(project_progress_summary)
vw_budget_vs_actual = _query(budget_vs_actual)
vw_equipment_utilization = _query(equipment_utilization)
vw_material_consumption = _query(material_consumption)
vw_safety_incident_summary = _query(safety_incident_summary)
vw_project_delay_risk = _query(project_delay_risk)


# ---------------------------------------------------------------------------------------
# Rounding for the reference SQL (DuckDB) of reports.
# ---------------------------------------------------------------------------------------


def sql_ratio_half_up(num: str, den: str, scale: int, precision: int = 20, operand_scale: int = 2) -> str:
    """Exact half-away-from-zero rounding of num / den in DuckDB, for operands with at
    most ``operand_scale`` places."""
    unit_in = 10**operand_scale
    n = f"CAST(({num}) * {unit_in} AS HUGEINT)"
    d = f"CAST(NULLIF({den}, 0) * {unit_in} AS HUGEINT)"
    q = f"((2 * abs({n}) * {10**scale} + abs({d})) // (2 * abs({d})))"
    unit = f"CAST({10.0**-scale:.{scale}f} AS DECIMAL({scale + 1},{scale}))" if scale else "1"
    return f"CAST(CAST(sign({n}) * sign({d}) * {q} AS DECIMAL(38,0)) * {unit} AS DECIMAL({precision},{scale}))"
