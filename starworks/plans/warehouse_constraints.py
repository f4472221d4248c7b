"""The constraints of the construction warehouse, declared once and checked by the
generic validators: required columns, value ranges, unique keys, the fourteen foreign
keys and the declared type limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starworks.operators.constraints import (
    Check,
    check_violations,
    foreign_key_violations,
    not_null_violations,
    type_domain_violations,
    unique_violations,
)
from starworks.plans.warehouse import DIMENSION_SPECS, StarSchema, load_star_schema, with_star_schema
from starworks.sources.schemas import TABLES, WAREHOUSE

REQUIRED_COLUMNS = {t: tuple(c.name for c in WAREHOUSE[t] if not c.nullable) for t in TABLES}

_NON_NEGATIVE = (
    ("dim_project", "budget_myr"), ("dim_equipment", "hourly_rate_myr"),
    ("dim_material", "unit_cost_myr"), ("fact_project_progress", "workers_on_site"),
    ("fact_project_progress", "delay_hours"), ("fact_project_costs", "planned_cost_myr"),
    ("fact_project_costs", "actual_cost_myr"), ("fact_project_costs", "quantity"),
    ("fact_equipment_usage", "fuel_consumed_litres"),
    ("fact_equipment_usage", "maintenance_cost_myr"),
    ("fact_safety_incidents", "lost_time_days"), ("fact_safety_incidents", "medical_cost_myr"),
)
_RANGES = (
    ("dim_contractor", "safety_rating", 0, 100), ("fact_project_progress", "planned_progress_pct", 0, 100),
    ("fact_project_progress", "actual_progress_pct", 0, 100),
    ("fact_equipment_usage", "utilization_pct", 0, 100),
    ("fact_equipment_usage", "operating_hours", 0, 24), ("fact_equipment_usage", "idle_hours", 0, 24),
    ("fact_equipment_usage", "available_hours", 0, 24),
    ("fact_project_progress", "completion_ratio", 0, 1),
)


def warehouse_checks() -> list[Check]:
    checks = [Check(t, c, ">= 0", F.col(c) >= 0) for t, c in _NON_NEGATIVE]
    checks += [
        Check(t, c, f"between {lo} and {hi}", F.col(c).between(lo, hi)) for t, c, lo, hi in _RANGES
    ]
    return checks


def unique_keys() -> list[tuple[str, tuple[str, ...]]]:
    keys = [(t, (WAREHOUSE[t][0].name,)) for t in TABLES]
    keys += [(name, (spec.natural_key,)) for name, spec in DIMENSION_SPECS.items()]
    keys += [
        ("dim_date", ("full_date",)),
        ("fact_project_progress", ("project_key", "date_key")),
        ("fact_equipment_usage", ("equipment_key", "project_key", "date_key")),
    ]
    return keys


FOREIGN_KEYS = (
    ("fact_project_progress", "project_key", "dim_project"),
    ("fact_project_progress", "date_key", "dim_date"),
    ("fact_project_costs", "project_key", "dim_project"),
    ("fact_project_costs", "date_key", "dim_date"),
    ("fact_project_costs", "contractor_key", "dim_contractor"),
    ("fact_project_costs", "material_key", "dim_material"),
    ("fact_equipment_usage", "project_key", "dim_project"),
    ("fact_equipment_usage", "equipment_key", "dim_equipment"),
    ("fact_equipment_usage", "date_key", "dim_date"),
    ("fact_safety_incidents", "project_key", "dim_project"),
    ("fact_safety_incidents", "site_key", "dim_site"),
    ("fact_safety_incidents", "contractor_key", "dim_contractor"),
    ("fact_safety_incidents", "worker_key", "dim_worker"),
    ("fact_safety_incidents", "date_key", "dim_date"),
)

DECLARED_TYPES = {
    t: tuple((c.name, c.dtype, c.max_length) for c in WAREHOUSE[t]) for t in TABLES
}


def not_null(star: StarSchema) -> DataFrame:
    return not_null_violations(star.tables, REQUIRED_COLUMNS)


def check(star: StarSchema) -> DataFrame:
    return check_violations(star.tables, warehouse_checks())


def unique(star: StarSchema) -> DataFrame:
    return unique_violations(star.tables, unique_keys())


def foreign_key(star: StarSchema) -> DataFrame:
    return foreign_key_violations(star.tables, FOREIGN_KEYS)


def type_domain(star: StarSchema) -> DataFrame:
    """Checked on the values before they are narrowed to the declared types, or on those of
    a published batch."""
    values = getattr(star, "domain_rows", star.table)
    rows = {t: values(t) for t in TABLES}
    declared = {t: tuple(c for c in cols if c[0] in rows[t].columns) for t, cols in DECLARED_TYPES.items()}
    return type_domain_violations(rows, declared)


CONSTRAINTS = {
    "constraint_not_null": not_null,
    "constraint_check": check,
    "constraint_unique": unique,
    "constraint_foreign_key": foreign_key,
    "constraint_type_domain": type_domain,
}


def _query(fn, name):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return fn(load_star_schema(spark, root))

    run.__name__ = name
    run.__doc__ = f"Violations of {name.replace('_', ' ')} over the batch at ``root``."
    return run


constraint_not_null = _query(not_null, "constraint_not_null")
constraint_check = _query(check, "constraint_check")
constraint_unique = _query(unique, "constraint_unique")
constraint_foreign_key = _query(foreign_key, "constraint_foreign_key")
constraint_type_domain = _query(type_domain, "constraint_type_domain")


def _sql_union(parts: list[str]) -> str:
    return "\nUNION ALL ".join(parts)


CONSTRAINT_NOT_NULL_SQL = with_star_schema(
    "SELECT * FROM ("
    + _sql_union(
        [
            f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS violations FROM {t}"
            for t, cols in REQUIRED_COLUMNS.items() for c in cols
        ]
    )
    + ") v WHERE violations > 0"
)

CONSTRAINT_CHECK_SQL = with_star_schema(
    "SELECT * FROM ("
    + _sql_union(
        [f"SELECT '{t}' AS table_name, '{c}' AS column_name, '>= 0' AS rule, CAST(count(*) FILTER (WHERE {c} < 0) AS BIGINT) AS violations FROM {t}"
         for t, c in _NON_NEGATIVE]
        + [f"SELECT '{t}', '{c}', 'between {lo} and {hi}', CAST(count(*) FILTER (WHERE NOT {c} BETWEEN {lo} AND {hi}) AS BIGINT) FROM {t}"
           for t, c, lo, hi in _RANGES]
    )
    + ") v WHERE violations > 0"
)

CONSTRAINT_UNIQUE_SQL = with_star_schema(
    "SELECT * FROM ("
    + _sql_union(
        [
            f"SELECT '{t}' AS table_name, '{','.join(cols)}' AS key_columns, "
            f"CAST(count(*) - count(DISTINCT ({', '.join(cols)})) AS BIGINT) AS violations FROM {t} "
            f"WHERE {' AND '.join(c + ' IS NOT NULL' for c in cols)}"
            for t, cols in unique_keys()
        ]
    )
    + ") v WHERE violations > 0"
)

CONSTRAINT_FOREIGN_KEY_SQL = with_star_schema(
    "SELECT * FROM ("
    + _sql_union(
        [
            f"SELECT '{f}' AS table_name, '{k}' AS column_name, CAST(count(*) AS BIGINT) AS violations FROM {f} "
            f"WHERE {k} IS NOT NULL AND {k} NOT IN (SELECT {k} FROM {d} WHERE {k} IS NOT NULL)"
            for f, k, d in FOREIGN_KEYS
        ]
    )
    + ") v WHERE violations > 0"
)

CONSTRAINT_SQL = {
    "constraint_not_null": CONSTRAINT_NOT_NULL_SQL,
    "constraint_check": CONSTRAINT_CHECK_SQL,
    "constraint_unique": CONSTRAINT_UNIQUE_SQL,
    "constraint_foreign_key": CONSTRAINT_FOREIGN_KEY_SQL,
}
