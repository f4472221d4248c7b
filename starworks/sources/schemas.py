"""Declared schemas of the ten raw sources and of the eleven warehouse tables.

Sources are declared with the types they land in (business dates are text, measures
are doubles).  Warehouse columns carry their final Spark type, whether they may hold
NULL, and the declared limits that ``constraint_type_domain`` checks: the maximum
length of a string and the precision and scale of a decimal.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

LANDING_COLUMNS = (
    T.StructField("src_file", T.StringType()),
    T.StructField("src_line", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
)

# Source order: a later (src_file, src_line) is a later version of a row.
SOURCE_ORDER = ("src_file", "src_line")

_S, _D, _I, _B = T.StringType(), T.DoubleType(), T.IntegerType(), T.BooleanType()


def _source(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields] + list(LANDING_COLUMNS))


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "projects": _source(
        ("project_id", _S), ("project_name", _S), ("project_type", _S), ("status", _S),
        ("start_date", _S), ("planned_end_date", _S), ("budget_myr", _D), ("client_name", _S),
    ),
    "sites": _source(
        ("site_id", _S), ("project_id", _S), ("site_name", _S), ("city", _S), ("state", _S),
        ("latitude", _D), ("longitude", _D), ("site_area_hectares", _D),
    ),
    "contractors": _source(
        ("contractor_id", _S), ("contractor_name", _S), ("specialization", _S),
        ("cidb_grade", _S), ("safety_rating", _D),
    ),
    "workers": _source(
        ("worker_id", _S), ("worker_name", _S), ("contractor_id", _S), ("trade", _S),
        ("skill_level", _S), ("employment_type", _S),
    ),
    "equipment": _source(
        ("equipment_id", _S), ("equipment_name", _S), ("equipment_type", _S),
        ("manufacturer", _S), ("model", _S), ("ownership_type", _S), ("status", _S),
        ("hourly_rate_myr", _D),
    ),
    "materials": _source(
        ("material_id", _S), ("material_name", _S), ("category", _S), ("unit", _S),
        ("unit_cost_myr", _D), ("supplier_name", _S),
    ),
    "daily_progress": _source(
        ("report_id", _S), ("project_id", _S), ("report_date", _S),
        ("planned_progress_pct", _D), ("actual_progress_pct", _D), ("work_completed_qty", _D),
        ("workers_on_site", _I), ("weather", _S), ("delay_hours", _D),
    ),
    "project_costs": _source(
        ("cost_id", _S), ("project_id", _S), ("contractor_id", _S), ("material_id", _S),
        ("cost_date", _S), ("cost_category", _S), ("planned_cost_myr", _D),
        ("actual_cost_myr", _D), ("quantity", _D),
    ),
    "equipment_usage": _source(
        ("usage_id", _S), ("project_id", _S), ("equipment_id", _S), ("usage_date", _S),
        ("operating_hours", _D), ("idle_hours", _D), ("available_hours", _D),
        ("fuel_consumed_litres", _D), ("maintenance_cost_myr", _D),
    ),
    "safety_incidents": _source(
        ("incident_id", _S), ("project_id", _S), ("site_id", _S), ("contractor_id", _S),
        ("worker_id", _S), ("incident_date", _S), ("incident_type", _S), ("severity", _S),
        ("lost_time_days", _I), ("medical_cost_myr", _D), ("reportable", _B),
    ),
}

SOURCE_NAMES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)
MASTER_SOURCES = ("projects", "sites", "contractors", "workers", "equipment", "materials")
FACT_SOURCES = ("daily_progress", "project_costs", "equipment_usage", "safety_incidents")


@dataclass(frozen=True)
class Column:
    """One warehouse column: Spark type, nullability and declared limits."""

    name: str
    dtype: T.DataType
    nullable: bool = False
    max_length: int | None = None

    @property
    def precision_scale(self) -> tuple[int, int] | None:
        if isinstance(self.dtype, T.DecimalType):
            return self.dtype.precision, self.dtype.scale
        return None


def _s(name: str, n: int, nullable: bool = False) -> Column:
    return Column(name, T.StringType(), nullable, n)


def _d(name: str, p: int, s: int, nullable: bool = False) -> Column:
    return Column(name, T.DecimalType(p, s), nullable)


def _c(name: str, dtype: T.DataType, nullable: bool = False) -> Column:
    return Column(name, dtype, nullable)


_INT, _LONG, _SHORT = T.IntegerType(), T.LongType(), T.ShortType()

WAREHOUSE: dict[str, tuple[Column, ...]] = {
    "dim_project": (
        _c("project_key", _INT), _s("project_id", 20), _s("project_name", 200),
        _s("project_type", 50), _s("status", 30), _c("start_date", T.DateType()),
        _c("planned_end_date", T.DateType()), _d("budget_myr", 18, 2), _s("client_name", 150),
    ),
    "dim_site": (
        _c("site_key", _INT), _s("site_id", 20), _s("project_id", 20), _s("site_name", 200),
        _s("city", 80), _s("state", 80), _d("latitude", 10, 7, True),
        _d("longitude", 10, 7, True), _d("site_area_hectares", 12, 2, True),
    ),
    "dim_contractor": (
        _c("contractor_key", _INT), _s("contractor_id", 20), _s("contractor_name", 200),
        _s("specialization", 100, True), _s("cidb_grade", 10, True),
        _d("safety_rating", 5, 2, True),
    ),
    "dim_worker": (
        _c("worker_key", _INT), _s("worker_id", 20), _s("worker_name", 150),
        _s("contractor_id", 20), _s("trade", 80), _s("skill_level", 40, True),
        _s("employment_type", 40, True),
    ),
    "dim_equipment": (
        _c("equipment_key", _INT), _s("equipment_id", 20), _s("equipment_name", 150),
        _s("equipment_type", 80), _s("manufacturer", 80, True), _s("model", 50, True),
        _s("ownership_type", 30, True), _s("status", 30, True),
        _d("hourly_rate_myr", 12, 2, True),
    ),
    "dim_material": (
        _c("material_key", _INT), _s("material_id", 20), _s("material_name", 160),
        _s("category", 80, True), _s("unit", 30), _d("unit_cost_myr", 14, 2, True),
        _s("supplier_name", 160, True),
    ),
    "dim_date": (
        _c("date_key", _INT), _c("full_date", T.DateType()), _c("day", _SHORT),
        _c("month", _SHORT), _s("month_name", 15), _c("quarter", _SHORT), _c("year", _SHORT),
        _c("week_of_year", _SHORT), _s("day_of_week", 15), _c("is_weekend", T.BooleanType()),
    ),
    "fact_project_progress": (
        _c("progress_key", _LONG), _c("project_key", _INT), _c("date_key", _INT),
        _d("planned_progress_pct", 6, 2), _d("actual_progress_pct", 6, 2),
        _d("schedule_variance_pct", 7, 2), _d("completion_ratio", 6, 4),
        _d("work_completed_qty", 14, 2), _c("workers_on_site", _INT),
        _s("weather", 30, True), _d("delay_hours", 8, 2),
    ),
    "fact_project_costs": (
        _c("cost_key", _LONG), _c("project_key", _INT), _c("date_key", _INT),
        _c("contractor_key", _INT), _c("material_key", _INT, True), _s("cost_category", 50),
        _d("planned_cost_myr", 18, 2), _d("actual_cost_myr", 18, 2),
        _d("budget_variance_myr", 18, 2), _d("quantity", 16, 2),
    ),
    "fact_equipment_usage": (
        _c("usage_key", _LONG), _c("project_key", _INT), _c("equipment_key", _INT),
        _c("date_key", _INT), _d("operating_hours", 6, 2), _d("idle_hours", 6, 2),
        _d("available_hours", 6, 2), _d("utilization_pct", 6, 2),
        _d("fuel_consumed_litres", 12, 2), _d("maintenance_cost_myr", 14, 2),
    ),
    "fact_safety_incidents": (
        _c("incident_key", _LONG), _c("project_key", _INT), _c("site_key", _INT),
        _c("contractor_key", _INT), _c("worker_key", _INT, True), _c("date_key", _INT),
        _s("incident_type", 80), _s("severity", 30), _c("lost_time_days", _INT),
        _d("medical_cost_myr", 14, 2), _c("reportable", T.BooleanType()),
    ),
}

DIMENSIONS = (
    "dim_project", "dim_site", "dim_contractor", "dim_worker", "dim_equipment",
    "dim_material", "dim_date",
)
FACTS = (
    "fact_project_progress", "fact_project_costs", "fact_equipment_usage",
    "fact_safety_incidents",
)
TABLES = DIMENSIONS + FACTS


def warehouse_schema(table: str) -> T.StructType:
    return T.StructType(
        [T.StructField(c.name, c.dtype, c.nullable) for c in WAREHOUSE[table]]
    )
