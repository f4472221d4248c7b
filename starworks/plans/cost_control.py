"""Cost control: overruns of contractors, idle machines and cost forecasts of projects.

Facts are aggregated by their dimension link before attributes are joined on, so a project
or contractor with very many lines is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starworks.functions.dates import date_from_key
from starworks.functions.measures import ratio_half_up
from starworks.plans.access import dim_table, fact_rows
from starworks.plans.warehouse import StarSchema, load_star_schema


def _money(value: Column, precision: int) -> Column:
    return value.cast(T.DecimalType(precision, 2))


def contractor_overruns(star: StarSchema) -> DataFrame:
    """Per contractor, cost lines, those over plan, and the sum by which these exceed it.

    Savings on other lines never reduce the overrun; contractors without lines have zeros.
    """
    over = F.col("actual_cost_myr") > F.col("planned_cost_myr")
    lines = fact_rows(star, "fact_project_costs").groupBy("contractor_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(over).alias("over"),
        F.sum(F.when(over, F.col("actual_cost_myr") - F.col("planned_cost_myr"))).alias("overrun"),
    )
    return dim_table(star, "dim_contractor").join(lines, "contractor_key", "left").select(
        "contractor_id",
        "contractor_name",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("cost_lines"),
        F.coalesce("over", F.lit(0)).cast("bigint").alias("over_plan_lines"),
        _money(F.coalesce("overrun", F.lit(0)), 28).alias("overrun_myr"),
    )


def idle_costs(star: StarSchema) -> DataFrame:
    """Idle hours of each machine at its hourly rate, per project and calendar month."""
    day = date_from_key("date_key")
    hours = (
        fact_rows(star, "fact_equipment_usage")
        .groupBy("project_key", "equipment_key", F.year(day).alias("year"), F.month(day).alias("month"))
        .agg(_money(F.coalesce(F.sum("idle_hours"), F.lit(0)), 18).alias("idle_hours"))
    )
    machines = dim_table(star, "dim_equipment").select("equipment_key", "equipment_id", "hourly_rate_myr")
    projects = dim_table(star, "dim_project").select("project_key", "project_id")
    return hours.join(machines, "equipment_key").join(projects, "project_key").select(
        "project_id",
        "equipment_id",
        F.col("year").cast("smallint").alias("year"),
        F.col("month").cast("smallint").alias("month"),
        "idle_hours",
        _money(F.col("hourly_rate_myr"), 12).alias("hourly_rate_myr"),
        _money(F.col("idle_hours") * F.col("hourly_rate_myr"), 28).alias("idle_cost_myr"),
    )


def cost_forecasts(star: StarSchema) -> DataFrame:
    """Earned value and estimated final cost of each project as of its latest report."""
    latest = fact_rows(star, "fact_project_progress").groupBy("project_key").agg(
        F.max("date_key").alias("status_key"),
        F.max_by("actual_progress_pct", "date_key").alias("actual_progress_pct"),
    )
    spent = (
        fact_rows(star, "fact_project_costs")
        .groupBy("project_key", "date_key")
        .agg(F.sum("actual_cost_myr").alias("spent"))
        .join(latest.select("project_key", "status_key"), "project_key")
        .filter("date_key <= status_key")
        .groupBy("project_key")
        .agg(F.sum("spent").alias("spent"))
    )
    projects = dim_table(star, "dim_project").select("project_key", "project_id", "budget_myr")
    rows = projects.join(latest, "project_key", "left").join(spent, "project_key", "left").select(
        "project_id",
        _money(F.col("budget_myr"), 18).alias("budget_myr"),
        date_from_key("status_key").alias("status_date"),
        _money(F.col("actual_progress_pct"), 6).alias("actual_progress_pct"),
        F.when(F.col("status_key").isNotNull(), _money(F.coalesce("spent", F.lit(0)), 28)).alias("actual_cost_myr"),
    )
    earned = F.col("budget_myr") * F.col("actual_progress_pct") * F.lit("0.01").cast("decimal(3,2)")
    estimate = ratio_half_up(
        F.col("actual_cost_myr").cast("decimal(30,2)") * 100, F.nullif("actual_progress_pct", F.lit(0)), 2, 34
    )
    return (
        rows.withColumn("earned_value_myr", _money(earned, 20))
        .withColumn("cost_performance_index", F.try_divide(earned.cast("double"), F.col("actual_cost_myr").cast("double")))
        .withColumn("estimate_at_completion_myr", F.when(F.col("actual_cost_myr") != 0, estimate))
        .withColumn(
            "variance_at_completion_myr",
            _money(F.col("budget_myr").cast("decimal(34,2)") - F.col("estimate_at_completion_myr"), 35),
        )
    )


def contractor_cost_overrun(spark: SparkSession, root: str) -> DataFrame:
    return contractor_overruns(load_star_schema(spark, root))


def equipment_idle_cost(spark: SparkSession, root: str) -> DataFrame:
    return idle_costs(load_star_schema(spark, root))


def cost_forecast_at_completion(spark: SparkSession, root: str) -> DataFrame:
    return cost_forecasts(load_star_schema(spark, root))
