"""The warehouse as a catalog database: declared tables, stored views and a run table.

Any session on the same catalog can query these objects by name.  The tables point at the
current published batch; the views are stored as SQL over the tables, so they follow it.
After each batch the tables are analyzed, and Spark's planner finds row counts and
per-column statistics in the catalog.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starworks.plans.pipeline import RunSettings
from starworks.plans.quality_rules import batch_accounting
from starworks.plans.warehouse import load_star_schema
from starworks.session import scratch_folder
from starworks.sinks.publish import Warehouse, bind_catalog, create_catalog, publish
from starworks.sinks.runs import RunLog
from starworks.sources.schemas import TABLES

DATABASE = "construction_warehouse"
RUN_TABLE = "etl_run"
RUN_COLUMNS = (
    "run_id string, status string, started_at timestamp, ended_at timestamp, source_rows bigint, "
    "accepted_rows bigint, rejected_rows bigint, reject_ratio decimal(8,6), error_message string, "
    "config_snapshot string"
)


def _ratio(numerator: str, denominator: str, scale: int, precision: int) -> str:
    """numerator / denominator rounded half away from zero on exact decimals; NULL for a
    zero denominator.  The remainder is taken off first, so the division is exact."""
    n, d = f"CAST({numerator} AS DECIMAL(38,2))", f"nullif(CAST({denominator} AS DECIMAL(38,2)), 0)"
    top, bottom = f"(abs({n}) * {2 * 10**scale} + abs({d}))", f"(abs({d}) * 2)"
    whole = f"CAST(({top} - {top} % {bottom}) / {bottom} AS DECIMAL(38,0))"
    sign = f"CAST(sign({n}) * sign({d}) AS DECIMAL(2,0))"
    return f"try_cast({whole} * {sign} / {10**scale} AS DECIMAL({precision},{scale}))"


_REPORT_DAY = "make_date(int(date_key div 10000), int(date_key div 100 % 100), int(date_key % 100))"

#: The six analytics views over the tables of ``{db}``.
VIEW_SQL = {
    "vw_project_progress_summary": f"""
SELECT project_id, project_name, project_type, latest_report_date,
  CAST(planned AS DECIMAL(6,2)) AS planned_progress_pct,
  CAST(actual AS DECIMAL(6,2)) AS actual_progress_pct,
  CAST(actual - planned AS DECIMAL(7,2)) AS schedule_variance_pct,
  CAST(delay AS DECIMAL(18,2)) AS total_delay_hours,
  {_ratio('workers', 'reports', 0, 12)} AS avg_workers_on_site
FROM (SELECT project_key, max({_REPORT_DAY}) AS latest_report_date, max(planned_progress_pct) AS planned,
        max(actual_progress_pct) AS actual, sum(delay_hours) AS delay,
        sum(workers_on_site) AS workers, count(workers_on_site) AS reports
      FROM {{db}}.fact_project_progress GROUP BY project_key)
JOIN {{db}}.dim_project USING (project_key)""",
    "vw_budget_vs_actual": f"""
SELECT project_id, project_name, budget_myr,
  CAST(planned AS DECIMAL(28,2)) AS planned_cost_myr,
  CAST(actual AS DECIMAL(28,2)) AS actual_cost_myr,
  CAST(variance AS DECIMAL(28,2)) AS budget_variance_myr,
  {_ratio('actual * 100', 'budget_myr', 2, 20)} AS budget_consumed_pct
FROM (SELECT project_key, sum(planned_cost_myr) AS planned, sum(actual_cost_myr) AS actual,
        sum(budget_variance_myr) AS variance
      FROM {{db}}.fact_project_costs GROUP BY project_key)
JOIN {{db}}.dim_project USING (project_key)""",
    "vw_equipment_utilization": f"""
SELECT project_name, equipment_id, equipment_name, equipment_type,
  {_ratio('sum(utilization)', 'sum(days)', 2, 6)} AS avg_utilization_pct,
  CAST(sum(operating) AS DECIMAL(18,2)) AS total_operating_hours,
  CAST(sum(idle) AS DECIMAL(18,2)) AS total_idle_hours,
  CAST(sum(fuel) AS DECIMAL(22,2)) AS fuel_consumed_litres,
  CAST(sum(maintenance) AS DECIMAL(24,2)) AS maintenance_cost_myr
FROM (SELECT project_key, equipment_key, sum(utilization_pct) AS utilization, count(utilization_pct) AS days,
        sum(operating_hours) AS operating, sum(idle_hours) AS idle, sum(fuel_consumed_litres) AS fuel,
        sum(maintenance_cost_myr) AS maintenance
      FROM {{db}}.fact_equipment_usage GROUP BY project_key, equipment_key)
JOIN {{db}}.dim_project USING (project_key)
JOIN {{db}}.dim_equipment USING (equipment_key)
GROUP BY project_name, equipment_id, equipment_name, equipment_type""",
    "vw_material_consumption": f"""
SELECT project_name, material_id, material_name, category, unit,
  CAST(sum(used) AS DECIMAL(26,2)) AS quantity_consumed,
  CAST(sum(cost) AS DECIMAL(28,2)) AS actual_material_cost_myr,
  {_ratio('sum(cost)', 'sum(used)', 2, 20)} AS realized_unit_cost_myr
FROM (SELECT project_key, material_key, sum(quantity) AS used, sum(actual_cost_myr) AS cost
      FROM {{db}}.fact_project_costs WHERE cost_category = 'Material' GROUP BY project_key, material_key)
JOIN {{db}}.dim_project USING (project_key)
JOIN {{db}}.dim_material USING (material_key)
GROUP BY project_name, material_id, material_name, category, unit""",
    "vw_safety_incident_summary": """
SELECT project_name, severity, sum(incidents) AS incident_count, sum(lost) AS lost_time_days,
  CAST(sum(medical) AS DECIMAL(24,2)) AS medical_cost_myr, sum(reported) AS reportable_incidents
FROM (SELECT project_key, severity, count(*) AS incidents, sum(lost_time_days) AS lost,
        sum(medical_cost_myr) AS medical, count_if(reportable) AS reported
      FROM {db}.fact_safety_incidents GROUP BY project_key, severity)
JOIN {db}.dim_project USING (project_key)
GROUP BY project_name, severity""",
    "vw_project_delay_risk": f"""
SELECT project_id, project_name, assessment_date, latest.actual_progress_pct, latest.schedule_variance_pct,
  delay_hours,
  CASE WHEN latest.schedule_variance_pct <= -10 OR delay_hours >= 500 THEN 'High'
       WHEN latest.schedule_variance_pct <= -5 OR delay_hours >= 250 THEN 'Medium'
       ELSE 'Low' END AS delay_risk
FROM (SELECT project_key, max({_REPORT_DAY}) AS assessment_date,
        max_by(struct(actual_progress_pct, schedule_variance_pct), date_key) AS latest,
        CAST(sum(delay_hours) AS DECIMAL(18,2)) AS delay_hours
      FROM {{db}}.fact_project_progress GROUP BY project_key)
JOIN {{db}}.dim_project USING (project_key)""",
}


def store_views(spark: SparkSession, database: str) -> None:
    """Create or replace the six views as stored objects of ``database``."""
    for name, sql in VIEW_SQL.items():
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {sql.format(db=f'`{database}`')}")


def analyze_tables(spark: SparkSession, database: str) -> None:
    """Store row counts and column statistics of every warehouse table for the planner."""
    for name in TABLES:
        spark.sql(f"ANALYZE TABLE `{database}`.`{name}` COMPUTE STATISTICS FOR ALL COLUMNS")


def set_up(spark: SparkSession, sources_root: str, database: str = DATABASE, location: str | None = None) -> str:
    """Create what ``database`` lacks, publish the batch at ``sources_root`` into it and
    return the run's id.

    A new database lies at ``location``, by default a new folder under the shared checkpoint
    folder; an existing one keeps its place.  A failed run leaves the previous batch current
    and is kept in the run table as well.
    """
    if not spark.catalog.databaseExists(database):
        create_catalog(spark, database, location or scratch_folder(spark, "catalog"))
    folder = spark.catalog.getDatabase(database).locationUri.rstrip("/")
    create_catalog(spark, database, folder)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{database}`.`{RUN_TABLE}` ({RUN_COLUMNS}) "
        f"USING parquet LOCATION '{folder}/{RUN_TABLE}'"
    )
    run_id, runs = uuid.uuid4().hex, RunLog(spark, f"{folder}/runs")
    runs.start(run_id, {"run_id": run_id, "database": database, **RunSettings().snapshot()})
    try:
        star = load_star_schema(spark, sources_root, staged=True)
        star.stage_outputs()
        star.assert_keys_resolved()
        counts = batch_accounting(star).collect()[0]
        batch, _reconciliation = publish(Warehouse(spark, folder), run_id, star.tables)
        bind_catalog(spark, database, batch)
        store_views(spark, database)
        analyze_tables(spark, database)
        runs.succeed(run_id, counts["input_rows"], counts["accepted_rows"], counts["rejected_rows"], counts["reject_ratio"])
    except Exception as error:
        runs.fail(run_id, f"{type(error).__name__}: {error}")
        raise
    finally:
        runs.latest().filter(F.col("run_id") == run_id).write.insertInto(f"{database}.{RUN_TABLE}")
    return run_id


def describe_objects(session: SparkSession, database: str = DATABASE) -> list[tuple[str, int, int]]:
    """(object_name, column_count, row_count) of the tables, the views and the run table,
    which counts its runs."""
    out = []
    for name in (*TABLES, *VIEW_SQL, RUN_TABLE):
        rows = session.table(f"{database}.{name}")
        n = F.count_distinct("run_id") if name == RUN_TABLE else F.count(F.lit(1))
        out.append((name, len(rows.columns), rows.agg(n).first()[0]))
    return out


def warehouse_setup(spark: SparkSession, root: str) -> DataFrame:
    """Set up the warehouse in the session's catalog and describe its eighteen objects as a
    session sees them that took no part in it."""
    set_up(spark, root)
    seen = describe_objects(spark.newSession())
    return spark.createDataFrame(seen, "object_name string, column_count int, row_count bigint")
