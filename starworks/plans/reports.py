"""Reporting measures and datasets for dashboards over the star schema.

Every report aggregates its fact by surrogate key (and month or week where it has a time
grain) before joining dimension attributes, so the heavy work is a map-side-combined
aggregation and the joins see one row per key.  Running totals are windows over those
per-project monthly or weekly rows, never over fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starworks.functions.dates import date_from_key, iso_week_start
from starworks.functions.measures import delay_risk, ratio_half_up
from starworks.plans.views import (
    budget_vs_actual,
    material_lines,
    project_delay_risk,
    project_progress_summary,
    sql_ratio_half_up,
)
from starworks.plans.access import dim_table, fact_rows
from starworks.plans.warehouse import StarSchema, load_star_schema, with_star_schema


def _dec(c: Column | str, p: int, s: int) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast(T.DecimalType(p, s))


def _with_dates(star: StarSchema, fact: str, *cols: str, resolve: bool = False) -> DataFrame:
    """Fact rows with parts of their date, which every accepted row carries in its key."""
    day = date_from_key("date_key")
    parts = {"full_date": day, "year": F.year(day).cast("smallint"), "month": F.month(day).cast("smallint")}
    return fact_rows(star, fact, resolve).withColumns({c: parts[c] for c in cols})


def _project_ids(star: StarSchema, *extra: str) -> DataFrame:
    return dim_table(star, "dim_project").select("project_key", "project_id", *extra)


# -- reporting measures -------------------------------------------------------------------


def total_actual_cost() -> Column:
    return F.sum("actual_cost_myr")


def total_planned_cost() -> Column:
    return F.sum("planned_cost_myr")


def cost_measures_by(costs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Actual, planned, variance (planned minus actual) and variance as a fraction of
    plan (NULL for a zero or NULL plan), grouped by any columns of the cost rows."""
    grouped = costs.groupBy(*by).agg(
        total_actual_cost().alias("_actual"), total_planned_cost().alias("_planned")
    )
    variance = F.col("_planned") - F.col("_actual")
    return grouped.select(
        *by,
        _dec("_actual", 28, 2).alias("total_actual_cost"),
        _dec("_planned", 28, 2).alias("total_planned_cost"),
        _dec(variance, 29, 2).alias("cost_variance"),
        F.try_divide(variance.cast("double"), F.nullif(F.col("_planned"), F.lit(0)).cast("double"))
        .alias("cost_variance_pct"),
    )


def peak_progress_by(progress: DataFrame, by: Sequence[str]) -> DataFrame:
    """Maximum actual progress per group (a maximum, not the latest report)."""
    return progress.groupBy(*by).agg(F.max("actual_progress_pct").alias("latest_actual_progress"))


def average_utilization_by(usage: DataFrame, by: Sequence[str]) -> DataFrame:
    """Arithmetic mean of daily utilization per group."""
    return usage.groupBy(*by).agg(F.avg(F.col("utilization_pct").cast("double")).alias("average_utilization"))


def reportable_incidents_by(incidents: DataFrame, by: Sequence[str]) -> DataFrame:
    """Incidents flagged reportable per group (0 where there are none)."""
    return incidents.groupBy(*by).agg(
        F.count_if(F.coalesce(F.col("reportable"), F.lit(False))).cast("bigint").alias("reportable_incidents")
    )


def cost_measures(star: StarSchema) -> DataFrame:
    """Cost measures per project and cost category (category text taken exactly)."""
    per_key = fact_rows(star, "fact_project_costs").groupBy("project_key", "cost_category").agg(
        F.sum("actual_cost_myr").alias("actual_cost_myr"),
        F.sum("planned_cost_myr").alias("planned_cost_myr"),
    )
    named = per_key.join(_project_ids(star), "project_key")
    return cost_measures_by(named, ["project_id", "cost_category"])


def project_kpi_measures(star: StarSchema) -> DataFrame:
    """Per project: peak actual progress, mean utilization and reportable incidents."""
    progress = peak_progress_by(fact_rows(star, "fact_project_progress"), ["project_key"])
    usage = average_utilization_by(fact_rows(star, "fact_equipment_usage"), ["project_key"])
    incidents = reportable_incidents_by(fact_rows(star, "fact_safety_incidents"), ["project_key"]).withColumnRenamed(
        "reportable_incidents", "_rep"
    )
    return (
        _project_ids(star)
        .join(progress, "project_key", "left")
        .join(usage, "project_key", "left")
        .join(incidents, "project_key", "left")
        .select(
            "project_id", "latest_actual_progress", "average_utilization",
            F.coalesce(F.col("_rep"), F.lit(0)).cast("bigint").alias("reportable_incidents"),
        )
    )


# -- datasets -------------------------------------------------------------------------------


def executive_overview(star: StarSchema) -> DataFrame:
    """One row per project: progress against plan, budget use and delay risk."""
    progress = project_progress_summary(star).select(
        "project_id", "actual_progress_pct", "schedule_variance_pct"
    )
    budget = budget_vs_actual(star).select("project_id", "budget_consumed_pct", "budget_variance_myr")
    risk = project_delay_risk(star).select("project_id", "delay_risk")
    return (
        dim_table(star, "dim_project").select("project_id", "project_name")
        .join(progress, "project_id", "left")
        .join(budget, "project_id", "left")
        .join(risk, "project_id", "left")
        .select(
            "project_id", "project_name", "actual_progress_pct", "schedule_variance_pct",
            "budget_consumed_pct", "budget_variance_myr", "delay_risk",
        )
    )


def progress_s_curve(star: StarSchema) -> DataFrame:
    """Planned and actual cumulative progress per project and report date, as stored."""
    return (
        _with_dates(star, "fact_project_progress", "full_date")
        .join(_project_ids(star), "project_key")
        .select("project_id", "full_date", "planned_progress_pct", "actual_progress_pct")
    )


def _monthly(star: StarSchema, fact: str, *aggs: Column) -> DataFrame:
    per_month = _with_dates(star, fact, "year", "month").groupBy("project_key", "year", "month").agg(*aggs)
    return per_month


def monthly_cost(star: StarSchema) -> DataFrame:
    """Planned against actual cost per project and calendar month."""
    per_month = _monthly(
        star, "fact_project_costs",
        F.sum("planned_cost_myr").alias("_planned"), F.sum("actual_cost_myr").alias("_actual"),
    )
    return per_month.join(_project_ids(star), "project_key").select(
        "project_id", "year", "month",
        _dec("_planned", 28, 2).alias("planned_cost_myr"),
        _dec("_actual", 28, 2).alias("actual_cost_myr"),
    )


_MONTH_ORDER = ("year", "month")


def _running(col: str) -> Column:
    w = (
        Window.partitionBy("project_key").orderBy(*_MONTH_ORDER)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(col).over(w)


def delay_waterfall(star: StarSchema) -> DataFrame:
    """Delay hours per project and month with their running total in calendar order."""
    per_month = _monthly(star, "fact_project_progress", F.sum("delay_hours").alias("_delay"))
    per_month = per_month.withColumn("_delay", F.coalesce(F.col("_delay"), F.lit(0)))
    return per_month.join(_project_ids(star), "project_key").select(
        "project_id", "year", "month",
        _dec("_delay", 18, 2).alias("delay_hours"),
        _dec(_running("_delay"), 18, 2).alias("cumulative_delay_hours"),
    )


def budget_burn_curve(star: StarSchema) -> DataFrame:
    """Cumulative actual spend per project and month against its budget."""
    per_month = _monthly(star, "fact_project_costs", F.sum("actual_cost_myr").alias("_actual"))
    per_month = per_month.withColumn("_actual", F.coalesce(F.col("_actual"), F.lit(0)))
    cumulative = _running("_actual")
    return per_month.join(_project_ids(star, "budget_myr"), "project_key").select(
        "project_id", "year", "month",
        _dec("_actual", 28, 2).alias("actual_cost_myr"),
        _dec(cumulative, 28, 2).alias("cumulative_actual_cost_myr"),
        "budget_myr",
        ratio_half_up(cumulative * 100, F.col("budget_myr"), 2, 20).alias("burn_pct"),
    )


def utilization_by_type(star: StarSchema) -> DataFrame:
    """Utilization, idle hours, fuel and maintenance cost per equipment type."""
    per_key = fact_rows(star, "fact_equipment_usage").groupBy("equipment_key").agg(
        F.sum("utilization_pct").alias("_util"), F.count("utilization_pct").alias("_n"),
        F.sum("idle_hours").alias("_idle"), F.sum("fuel_consumed_litres").alias("_fuel"),
        F.sum("maintenance_cost_myr").alias("_maint"),
    )
    types = dim_table(star, "dim_equipment").select("equipment_key", "equipment_type")
    grouped = per_key.join(types, "equipment_key").groupBy("equipment_type").agg(
        F.sum("_util").alias("_util"), F.sum("_n").alias("_n"), F.sum("_idle").alias("_idle"),
        F.sum("_fuel").alias("_fuel"), F.sum("_maint").alias("_maint"),
    )
    return grouped.select(
        "equipment_type",
        ratio_half_up("_util", "_n", 2, 6).alias("avg_utilization_pct"),
        _dec("_idle", 18, 2).alias("total_idle_hours"),
        _dec("_fuel", 22, 2).alias("fuel_consumed_litres"),
        _dec("_maint", 24, 2).alias("maintenance_cost_myr"),
    )


def incidents_by_severity(star: StarSchema) -> DataFrame:
    """Incident count and lost days per severity."""
    return fact_rows(star, "fact_safety_incidents").groupBy("severity").agg(
        F.count(F.lit(1)).cast("bigint").alias("incident_count"),
        F.coalesce(F.sum("lost_time_days"), F.lit(0)).cast("bigint").alias("lost_time_days"),
    )


def reportable_incident_trend(star: StarSchema) -> DataFrame:
    """Reportable incidents per calendar month."""
    return _with_dates(star, "fact_safety_incidents", "year", "month").groupBy("year", "month").agg(
        F.count_if(F.coalesce(F.col("reportable"), F.lit(False))).cast("bigint").alias("reportable_incidents")
    )


def contractor_safety_scorecard(star: StarSchema) -> DataFrame:
    """Per contractor: incidents, reportable incidents, lost days and actual spend."""
    incidents = fact_rows(star, "fact_safety_incidents").groupBy("contractor_key").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.coalesce(F.col("reportable"), F.lit(False))).alias("_rep"),
        F.sum("lost_time_days").alias("_lost"),
    )
    spend = fact_rows(star, "fact_project_costs").groupBy("contractor_key").agg(
        F.sum("actual_cost_myr").alias("_spend")
    )
    zero = F.lit(0)
    return (
        dim_table(star, "dim_contractor").select("contractor_key", "contractor_id", "contractor_name")
        .join(incidents, "contractor_key", "left")
        .join(spend, "contractor_key", "left")
        .select(
            "contractor_id", "contractor_name",
            F.coalesce("_n", zero).cast("bigint").alias("incident_count"),
            F.coalesce("_rep", zero).cast("bigint").alias("reportable_incidents"),
            F.coalesce("_lost", zero).cast("bigint").alias("lost_time_days"),
            _dec(F.coalesce("_spend", zero), 28, 2).alias("actual_cost_myr"),
        )
    )


def incidents_by_trade(star: StarSchema) -> DataFrame:
    """Incidents, lost days and distinct injured workers per worker trade.

    Incidents are first counted per worker, so distinct workers are an exact count of
    per-worker rows rather than a distinct over incident rows.
    """
    per_worker = fact_rows(star, "fact_safety_incidents").groupBy("worker_key").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("lost_time_days").alias("_lost")
    )
    trades = dim_table(star, "dim_worker").select("worker_key", "trade")
    return per_worker.join(trades, "worker_key").groupBy("trade").agg(
        F.sum("_n").cast("bigint").alias("incident_count"),
        F.coalesce(F.sum("_lost"), F.lit(0)).cast("bigint").alias("lost_time_days"),
        F.count("worker_key").cast("bigint").alias("distinct_workers"),
    )


def incidents_by_site(star: StarSchema) -> DataFrame:
    """Incidents, lost days and medical cost per site with its location."""
    per_site = fact_rows(star, "fact_safety_incidents").groupBy("site_key").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("lost_time_days").alias("_lost"),
        F.sum("medical_cost_myr").alias("_med"),
        F.count_if(F.coalesce(F.col("severity") == "Major", F.lit(False))).alias("_major"),
    )
    sites = dim_table(star, "dim_site").select("site_key", "site_id", "project_id", "latitude", "longitude")
    return per_site.join(sites, "site_key").select(
        "site_id", "project_id", "latitude", "longitude",
        F.col("_n").cast("bigint").alias("incident_count"),
        F.coalesce("_lost", F.lit(0)).cast("bigint").alias("lost_time_days"),
        _dec(F.coalesce("_med", F.lit(0)), 24, 2).alias("medical_cost_myr"),
        F.col("_major").cast("bigint").alias("major_incidents"),
    )


def top_delay_projects(star: StarSchema, n: int = 10) -> DataFrame:
    """The ``n`` projects with the most accumulated delay hours; ties by project_id."""
    per_key = fact_rows(star, "fact_project_progress").groupBy("project_key").agg(
        F.sum("delay_hours").alias("_delay")
    )
    named = per_key.join(_project_ids(star, "project_name"), "project_key")
    order = [F.col("_delay").desc_nulls_last(), F.col("project_id").asc_nulls_last()]
    top = named.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "project_id", "project_name", _dec("_delay", 18, 2).alias("total_delay_hours"),
    )


def material_price_deviation(star: StarSchema) -> DataFrame:
    """Per material: realized unit cost across projects against its standard cost."""
    per_material = material_lines(star).groupBy("material_key").agg(
        F.sum("quantity").alias("_qty"), F.sum("actual_cost_myr").alias("_cost")
    )
    materials = dim_table(star, "dim_material").select("material_key", "material_id", "unit_cost_myr")
    std = F.col("unit_cost_myr")
    gap = (F.col("_cost") - std * F.col("_qty")) * 100
    return per_material.join(materials, "material_key").select(
        "material_id",
        _dec("_qty", 26, 2).alias("quantity_consumed"),
        _dec("_cost", 28, 2).alias("actual_cost_myr"),
        ratio_half_up("_cost", "_qty", 2, 20).alias("realized_unit_cost_myr"),
        std.alias("standard_unit_cost_myr"),
        ratio_half_up(gap, std * F.col("_qty"), 2, 20, operand_scale=4).alias("deviation_pct"),
    )


def cost_percentiles_by_category(star: StarSchema, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of actual cost per category.

    ``percentile_approx`` keeps a mergeable quantile sketch per category, combined
    map-side, so a category holding most lines never gathers its values in one task.
    The rank error is at most n / accuracy and every returned value occurs in the data.
    """
    costs = fact_rows(star, "fact_project_costs").filter(F.col("actual_cost_myr").isNotNull())
    q = F.percentile_approx("actual_cost_myr", [0.5, 0.9, 0.99], accuracy)
    agg = costs.groupBy("cost_category").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return agg.select(
        "cost_category", F.col("rows").cast("bigint").alias("rows"),
        *[_dec(F.col("_q")[i], 18, 2).alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def equipment_distinct_per_project_month(star: StarSchema, exact: bool = True) -> DataFrame:
    """Distinct machines and usage rows per project and calendar month.

    The exact form counts (project, month, machine) groups, a two-level aggregation that
    shuffles only distinct triples; ``exact=False`` uses a HyperLogLog sketch instead.
    """
    usage = _with_dates(star, "fact_equipment_usage", "year", "month", resolve=True)
    keys = ["project_key", "year", "month"]
    if exact:
        per_machine = usage.groupBy(*keys, "equipment_key").agg(F.count(F.lit(1)).alias("_n"))
        per_month = per_machine.groupBy(*keys).agg(
            F.sum("_n").alias("usage_rows"), F.count("equipment_key").cast("double").alias("distinct_equipment")
        )
    else:
        per_month = usage.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("usage_rows"),
            F.approx_count_distinct("equipment_key", 0.01).cast("double").alias("distinct_equipment"),
        )
    return per_month.join(_project_ids(star), "project_key").select(
        "project_id", "year", "month", F.col("usage_rows").cast("bigint").alias("usage_rows"),
        "distinct_equipment",
    )


# Forecasts further out than this (about 8,000 years) have no representable date.
_MAX_FORECAST_DAYS = 2_900_000


def completion_date_forecast(star: StarSchema, window_days: int = 60, min_rows: int = 10) -> DataFrame:
    """Forecast completion per project from a least-squares line through its actual
    progress over the ``window_days`` days ending at its latest report.

    The fit is closed-form from five sums per project, computed with days counted from
    the latest report so the sums stay small; only projects with ``min_rows`` rows fit.
    """
    rows = _with_dates(star, "fact_project_progress", "full_date").select(
        "project_key", "full_date", F.col("actual_progress_pct").cast("double").alias("y")
    )
    latest = rows.groupBy("project_key").agg(
        F.max("full_date").alias("latest"),
        F.max_by("y", "full_date").alias("y_latest"),
    )
    recent = rows.join(latest, "project_key").withColumn(
        "x", F.datediff("full_date", "latest").cast("double")
    ).filter(F.col("x") > -window_days)
    sums = recent.groupBy("project_key", "latest", "y_latest").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy"),
    ).filter(F.col("n") >= min_rows)
    n, sx, sy, sxx, sxy = (F.col(c) for c in ("n", "sx", "sy", "sxx", "sxy"))
    slope = F.try_divide(n * sxy - sx * sy, n * sxx - sx * sx)
    intercept = (sy - slope * sx) / n  # fitted progress at the latest report date
    # A tiny tolerance keeps an exact whole number of days from rounding up.
    days_needed = F.greatest(F.ceil((F.lit(100.0) - intercept) / slope - F.lit(1e-9)), F.lit(0))
    forecast = (
        F.when(F.col("y_latest") == 100.0, F.col("latest"))
        .when((slope > 0) & (days_needed <= _MAX_FORECAST_DAYS),
              F.date_add(F.col("latest"), days_needed.cast("int")))
    )
    fitted = sums.select(
        "project_key", F.col("n").cast("bigint").alias("rows_used"),
        slope.alias("slope_pct_per_day"), forecast.alias("forecast_completion_date"),
    )
    return fitted.join(_project_ids(star), "project_key").select(
        "project_id", "rows_used", "slope_pct_per_day", "forecast_completion_date"
    )


def delay_risk_history(star: StarSchema) -> DataFrame:
    """Each project's delay-risk class at the end of every ISO week from its first to its
    last report week, as assessed with the rows dated up to that Sunday."""
    rows = _with_dates(star, "fact_project_progress", "full_date").withColumn(
        "week_start", iso_week_start("full_date")
    )
    weekly = rows.groupBy("project_key", "week_start").agg(
        F.max_by(F.struct("actual_progress_pct", "schedule_variance_pct"), "full_date").alias("_last"),
        F.sum("delay_hours").alias("_delay"),
    )
    span = weekly.groupBy("project_key").agg(
        F.min("week_start").alias("_first"), F.max("week_start").alias("_final")
    )
    spine = span.select(
        "project_key",
        F.explode(F.sequence("_first", "_final", F.expr("INTERVAL 7 DAYS"))).alias("week_start"),
    )
    ordered = Window.partitionBy("project_key").orderBy("week_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled = spine.join(weekly, ["project_key", "week_start"], "left").select(
        "project_key", "week_start",
        F.last("_last", ignorenulls=True).over(ordered).alias("_last"),
        F.sum(F.coalesce(F.col("_delay"), F.lit(0))).over(ordered).alias("_delay"),
    )
    delay = _dec("_delay", 18, 2)
    variance = F.col("_last.schedule_variance_pct")
    return filled.join(_project_ids(star), "project_key").select(
        "project_id", "week_start",
        F.col("_last.actual_progress_pct").alias("actual_progress_pct"),
        variance.alias("schedule_variance_pct"),
        delay.alias("delay_hours"),
        delay_risk(variance, delay).alias("delay_risk"),
    )


REPORTS = {
    "executive_overview": executive_overview,
    "progress_s_curve": progress_s_curve,
    "monthly_cost": monthly_cost,
    "delay_waterfall": delay_waterfall,
    "utilization_by_type": utilization_by_type,
    "incidents_by_severity": incidents_by_severity,
    "reportable_incident_trend": reportable_incident_trend,
    "budget_burn_curve": budget_burn_curve,
    "contractor_safety_scorecard": contractor_safety_scorecard,
    "incidents_by_trade": incidents_by_trade,
    "incidents_by_site": incidents_by_site,
    "cost_measures": cost_measures,
    "project_kpi_measures": project_kpi_measures,
    "top_delay_projects": top_delay_projects,
    "material_price_deviation": material_price_deviation,
    "cost_percentiles_by_category": cost_percentiles_by_category,
    "equipment_distinct_per_project_month": equipment_distinct_per_project_month,
    "completion_date_forecast": completion_date_forecast,
    "delay_risk_history": delay_risk_history,
}


def _query(report):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return report(load_star_schema(spark, root))

    run.__name__ = report.__name__
    run.__doc__ = report.__doc__
    return run


executive_overview_query = _query(executive_overview)
progress_s_curve_query = _query(progress_s_curve)
monthly_cost_query = _query(monthly_cost)
delay_waterfall_query = _query(delay_waterfall)
utilization_by_type_query = _query(utilization_by_type)
incidents_by_severity_query = _query(incidents_by_severity)
reportable_incident_trend_query = _query(reportable_incident_trend)
budget_burn_curve_query = _query(budget_burn_curve)
contractor_safety_scorecard_query = _query(contractor_safety_scorecard)
incidents_by_trade_query = _query(incidents_by_trade)
incidents_by_site_query = _query(incidents_by_site)
cost_measures_query = _query(cost_measures)
project_kpi_measures_query = _query(project_kpi_measures)
top_delay_projects_query = _query(top_delay_projects)
material_price_deviation_query = _query(material_price_deviation)
cost_percentiles_by_category_query = _query(cost_percentiles_by_category)
equipment_distinct_per_project_month_query = _query(equipment_distinct_per_project_month)
completion_date_forecast_query = _query(completion_date_forecast)
delay_risk_history_query = _query(delay_risk_history)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the reports with an exactly stated result.
# ---------------------------------------------------------------------------------------

PROGRESS_S_CURVE_SQL = with_star_schema("""
SELECT p.project_id, d.full_date, f.planned_progress_pct, f.actual_progress_pct
FROM fact_project_progress f JOIN dim_project p USING (project_key) JOIN dim_date d USING (date_key)
""")

MONTHLY_COST_SQL = with_star_schema("""
SELECT p.project_id, d.year, d.month, CAST(sum(f.planned_cost_myr) AS DECIMAL(28,2)) AS planned_cost_myr,
  CAST(sum(f.actual_cost_myr) AS DECIMAL(28,2)) AS actual_cost_myr
FROM fact_project_costs f JOIN dim_project p USING (project_key) JOIN dim_date d USING (date_key)
GROUP BY p.project_id, d.year, d.month
""")

DELAY_WATERFALL_SQL = with_star_schema("""
SELECT project_id, year, month, CAST(delay_hours AS DECIMAL(18,2)) AS delay_hours,
  CAST(sum(delay_hours) OVER (PARTITION BY project_key ORDER BY year, month) AS DECIMAL(18,2)) AS cumulative_delay_hours
FROM (SELECT p.project_key, p.project_id, d.year, d.month, coalesce(sum(f.delay_hours), 0) AS delay_hours
      FROM fact_project_progress f JOIN dim_project p USING (project_key) JOIN dim_date d USING (date_key)
      GROUP BY p.project_key, p.project_id, d.year, d.month)
""")

BUDGET_BURN_CURVE_SQL = with_star_schema(f"""
SELECT project_id, year, month, CAST(actual AS DECIMAL(28,2)) AS actual_cost_myr,
  CAST(cum AS DECIMAL(28,2)) AS cumulative_actual_cost_myr, budget_myr,
  {sql_ratio_half_up('cum * 100', 'budget_myr', 2, 20)} AS burn_pct
FROM (SELECT *, sum(actual) OVER (PARTITION BY project_key ORDER BY year, month) AS cum
      FROM (SELECT p.project_key, p.project_id, p.budget_myr, d.year, d.month, coalesce(sum(f.actual_cost_myr), 0) AS actual
            FROM fact_project_costs f JOIN dim_project p USING (project_key) JOIN dim_date d USING (date_key)
            GROUP BY p.project_key, p.project_id, p.budget_myr, d.year, d.month))
""")

UTILIZATION_BY_TYPE_SQL = with_star_schema(f"""
SELECT e.equipment_type,
  {sql_ratio_half_up('sum(f.utilization_pct)', 'count(f.utilization_pct)', 2, 6)} AS avg_utilization_pct,
  CAST(sum(f.idle_hours) AS DECIMAL(18,2)) AS total_idle_hours,
  CAST(sum(f.fuel_consumed_litres) AS DECIMAL(22,2)) AS fuel_consumed_litres,
  CAST(sum(f.maintenance_cost_myr) AS DECIMAL(24,2)) AS maintenance_cost_myr
FROM fact_equipment_usage f JOIN dim_equipment e USING (equipment_key) GROUP BY e.equipment_type
""")

INCIDENTS_BY_SEVERITY_SQL = with_star_schema("""
SELECT severity, CAST(count(*) AS BIGINT) AS incident_count, CAST(coalesce(sum(lost_time_days), 0) AS BIGINT) AS lost_time_days
FROM fact_safety_incidents GROUP BY severity
""")

REPORTABLE_INCIDENT_TREND_SQL = with_star_schema("""
SELECT d.year, d.month, CAST(count(*) FILTER (WHERE f.reportable) AS BIGINT) AS reportable_incidents
FROM fact_safety_incidents f JOIN dim_date d USING (date_key) GROUP BY d.year, d.month
""")

CONTRACTOR_SAFETY_SCORECARD_SQL = with_star_schema("""
SELECT c.contractor_id, c.contractor_name, CAST(coalesce(i.n, 0) AS BIGINT) AS incident_count,
  CAST(coalesce(i.rep, 0) AS BIGINT) AS reportable_incidents, CAST(coalesce(i.lost, 0) AS BIGINT) AS lost_time_days,
  CAST(coalesce(k.spend, 0) AS DECIMAL(28,2)) AS actual_cost_myr
FROM dim_contractor c
LEFT JOIN (SELECT contractor_key, count(*) AS n, count(*) FILTER (WHERE reportable) AS rep, sum(lost_time_days) AS lost
           FROM fact_safety_incidents GROUP BY contractor_key) i USING (contractor_key)
LEFT JOIN (SELECT contractor_key, sum(actual_cost_myr) AS spend FROM fact_project_costs GROUP BY contractor_key) k USING (contractor_key)
""")

INCIDENTS_BY_TRADE_SQL = with_star_schema("""
SELECT w.trade, CAST(count(*) AS BIGINT) AS incident_count, CAST(coalesce(sum(f.lost_time_days), 0) AS BIGINT) AS lost_time_days,
  CAST(count(DISTINCT f.worker_key) AS BIGINT) AS distinct_workers
FROM fact_safety_incidents f JOIN dim_worker w USING (worker_key) GROUP BY w.trade
""")

INCIDENTS_BY_SITE_SQL = with_star_schema("""
SELECT s.site_id, s.project_id, s.latitude, s.longitude, CAST(count(*) AS BIGINT) AS incident_count,
  CAST(coalesce(sum(f.lost_time_days), 0) AS BIGINT) AS lost_time_days,
  CAST(coalesce(sum(f.medical_cost_myr), 0) AS DECIMAL(24,2)) AS medical_cost_myr,
  CAST(count(*) FILTER (WHERE f.severity = 'Major') AS BIGINT) AS major_incidents
FROM fact_safety_incidents f JOIN dim_site s USING (site_key)
GROUP BY s.site_key, s.site_id, s.project_id, s.latitude, s.longitude
""")

COST_MEASURES_SQL = with_star_schema("""
SELECT p.project_id, f.cost_category, CAST(sum(f.actual_cost_myr) AS DECIMAL(28,2)) AS total_actual_cost,
  CAST(sum(f.planned_cost_myr) AS DECIMAL(28,2)) AS total_planned_cost,
  CAST(sum(f.planned_cost_myr) - sum(f.actual_cost_myr) AS DECIMAL(29,2)) AS cost_variance,
  CAST(sum(f.planned_cost_myr) - sum(f.actual_cost_myr) AS DOUBLE) / NULLIF(CAST(sum(f.planned_cost_myr) AS DOUBLE), 0) AS cost_variance_pct
FROM fact_project_costs f JOIN dim_project p USING (project_key) GROUP BY p.project_id, f.cost_category
""")

PROJECT_KPI_MEASURES_SQL = with_star_schema("""
SELECT p.project_id, g.mx AS latest_actual_progress, u.av AS average_utilization,
  CAST(coalesce(i.rep, 0) AS BIGINT) AS reportable_incidents
FROM dim_project p
LEFT JOIN (SELECT project_key, max(actual_progress_pct) AS mx FROM fact_project_progress GROUP BY project_key) g USING (project_key)
LEFT JOIN (SELECT project_key, avg(CAST(utilization_pct AS DOUBLE)) AS av FROM fact_equipment_usage GROUP BY project_key) u USING (project_key)
LEFT JOIN (SELECT project_key, count(*) FILTER (WHERE reportable) AS rep FROM fact_safety_incidents GROUP BY project_key) i USING (project_key)
""")

TOP_DELAY_PROJECTS_SQL = with_star_schema("""
SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, project_id ASC NULLS LAST) AS INTEGER) AS rank,
  project_id, project_name, CAST(total AS DECIMAL(18,2)) AS total_delay_hours
FROM (SELECT p.project_id, p.project_name, sum(f.delay_hours) AS total
      FROM fact_project_progress f JOIN dim_project p USING (project_key) GROUP BY p.project_key, p.project_id, p.project_name)
ORDER BY total DESC NULLS LAST, project_id ASC NULLS LAST LIMIT 10
""")

MATERIAL_PRICE_DEVIATION_SQL = with_star_schema(f"""
SELECT material_id, CAST(qty AS DECIMAL(26,2)) AS quantity_consumed, CAST(cost AS DECIMAL(28,2)) AS actual_cost_myr,
  {sql_ratio_half_up('cost', 'qty', 2, 20)} AS realized_unit_cost_myr, unit_cost_myr AS standard_unit_cost_myr,
  {sql_ratio_half_up('(cost - unit_cost_myr * qty) * 100', 'unit_cost_myr * qty', 2, 20, 4)} AS deviation_pct
FROM (SELECT m.material_id, m.unit_cost_myr, sum(f.quantity) AS qty, sum(f.actual_cost_myr) AS cost
      FROM fact_project_costs f JOIN dim_material m USING (material_key)
      WHERE f.cost_category = 'Material' AND f.material_key IS NOT NULL
      GROUP BY m.material_key, m.material_id, m.unit_cost_myr)
""")

EQUIPMENT_DISTINCT_PER_PROJECT_MONTH_SQL = with_star_schema("""
SELECT p.project_id, d.year, d.month, CAST(count(*) AS BIGINT) AS usage_rows,
  CAST(count(DISTINCT f.equipment_key) AS DOUBLE) AS distinct_equipment
FROM fact_equipment_usage f JOIN dim_project p USING (project_key) JOIN dim_date d USING (date_key)
GROUP BY p.project_id, d.year, d.month
""")

DELAY_RISK_HISTORY_SQL = with_star_schema("""
SELECT p.project_id, s.week_start,
  last_value(w.actual IGNORE NULLS) OVER win AS actual_progress_pct,
  last_value(w.variance IGNORE NULLS) OVER win AS schedule_variance_pct,
  CAST(sum(coalesce(w.delay, 0)) OVER win AS DECIMAL(18,2)) AS delay_hours,
  CASE WHEN last_value(w.variance IGNORE NULLS) OVER win <= -10 OR sum(coalesce(w.delay, 0)) OVER win >= 500 THEN 'High'
       WHEN last_value(w.variance IGNORE NULLS) OVER win <= -5 OR sum(coalesce(w.delay, 0)) OVER win >= 250 THEN 'Medium'
       ELSE 'Low' END AS delay_risk
FROM spine s LEFT JOIN weekly w USING (project_key, week_start) JOIN dim_project p USING (project_key)
WINDOW win AS (PARTITION BY s.project_key ORDER BY s.week_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
""", ctes="""
wk AS (SELECT f.*, d.full_date, CAST(d.full_date - CAST((dayofweek(d.full_date) + 6) % 7 AS INTEGER) AS DATE) AS week_start
       FROM fact_project_progress f JOIN dim_date d USING (date_key)),
weekly AS (SELECT project_key, week_start, arg_max(actual_progress_pct, full_date) AS actual,
             arg_max(schedule_variance_pct, full_date) AS variance, sum(delay_hours) AS delay
           FROM wk GROUP BY project_key, week_start),
spine AS (SELECT project_key, CAST(unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS DATE) AS week_start
          FROM weekly GROUP BY project_key)
""")

REPORT_SQL = {
    "progress_s_curve": PROGRESS_S_CURVE_SQL,
    "monthly_cost": MONTHLY_COST_SQL,
    "delay_waterfall": DELAY_WATERFALL_SQL,
    "budget_burn_curve": BUDGET_BURN_CURVE_SQL,
    "utilization_by_type": UTILIZATION_BY_TYPE_SQL,
    "incidents_by_severity": INCIDENTS_BY_SEVERITY_SQL,
    "reportable_incident_trend": REPORTABLE_INCIDENT_TREND_SQL,
    "contractor_safety_scorecard": CONTRACTOR_SAFETY_SCORECARD_SQL,
    "incidents_by_trade": INCIDENTS_BY_TRADE_SQL,
    "incidents_by_site": INCIDENTS_BY_SITE_SQL,
    "cost_measures": COST_MEASURES_SQL,
    "project_kpi_measures": PROJECT_KPI_MEASURES_SQL,
    "top_delay_projects": TOP_DELAY_PROJECTS_SQL,
    "material_price_deviation": MATERIAL_PRICE_DEVIATION_SQL,
    "equipment_distinct_per_project_month": EQUIPMENT_DISTINCT_PER_PROJECT_MONTH_SQL,
    "delay_risk_history": DELAY_RISK_HISTORY_SQL,
}
