"""Batch diagnostics: what the cleansing did to the raw sources and why.

Each diagnostic is a grouped count over the sources or the transform's intermediate
rows, combined map-side, so none moves a whole key group into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starworks.functions.dates import parse_date, utc_date
from starworks.operators.cleanse import keep_last
from starworks.plans.warehouse import (
    DIMENSION_SPECS,
    EQUIPMENT_STATUS_DEFAULT,
    FACT_DATE_COLUMNS,
    FACT_KEYS,
    FACT_LOOKUPS,
    FACT_SOURCES_BY_TABLE,
    PARSED_DATE,
    PROJECT_NAME_DEFAULT,
    TRADE_DEFAULT,
    WEATHER_DEFAULT,
    StarSchema,
    load_star_schema,
    with_star_schema,
)
from starworks.sources.raw import read_sources
from starworks.sources.schemas import FACTS, SOURCE_NAMES


def _union(frames):
    return reduce(DataFrame.unionByName, frames)


DATE_TEXT_COLUMNS = (
    ("projects", "start_date"), ("projects", "planned_end_date"),
    ("daily_progress", "report_date"), ("project_costs", "cost_date"),
    ("equipment_usage", "usage_date"), ("safety_incidents", "incident_date"),
)


def unparseable_dates(sources: dict[str, DataFrame]) -> DataFrame:
    """Raw date texts that do not parse as exact yyyy-MM-dd real dates, with how many
    rows (repeats included) carry each; empty text counts, NULL does not."""
    parts = []
    for src, col in DATE_TEXT_COLUMNS:
        bad = sources[src].filter(F.col(col).isNotNull() & parse_date(col).isNull())
        parts.append(
            bad.groupBy(F.col(col).alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(src).alias("source"), F.lit(col).alias("column_name"), "raw_value", "rows")
        )
    return _union(parts)


DEFAULTED = (
    ("dim_project", "project_name", PROJECT_NAME_DEFAULT),
    ("dim_worker", "trade", TRADE_DEFAULT),
    ("dim_equipment", "status", EQUIPMENT_STATUS_DEFAULT),
    ("fact_project_progress", "weather", WEATHER_DEFAULT),
)


def defaulted_values(star: StarSchema) -> DataFrame:
    """Per defaulted column, how many output rows had a NULL source value."""
    parts = []
    for table, col, default in DEFAULTED:
        if table in DIMENSION_SPECS:
            spec = DIMENSION_SPECS[table]
            rows = keep_last(star.sources[spec.source].select(spec.natural_key, col, "src_file", "src_line"),
                             [spec.natural_key])
        else:
            rows = star.accepted(table)
        parts.append(
            rows.agg(F.count_if(F.col(col).isNull()).cast("bigint").alias("rows")).select(
                F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                F.lit(default).alias("default_value"), "rows",
            )
        )
    return _union(parts)


def _dedupe_key_columns(source: str) -> list:
    for spec in DIMENSION_SPECS.values():
        if spec.source == source:
            return [F.col(spec.natural_key)]
    fact = next(f for f, (s, _r) in FACT_SOURCES_BY_TABLE.items() if s == source)
    return [
        parse_date(FACT_DATE_COLUMNS[source]).alias(PARSED_DATE) if k == PARSED_DATE else F.col(k)
        for k in FACT_KEYS[fact]
    ]


def duplicate_source_rows(sources: dict[str, DataFrame]) -> DataFrame:
    """Per source: all rows, distinct dedupe keys (NULL is one value) and the rows the
    keep-last dedupe drops."""
    parts = []
    for src in SOURCE_NAMES:
        keys = sources[src].groupBy(*_dedupe_key_columns(src)).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            keys.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("input_rows"),
                F.count(F.lit(1)).cast("bigint").alias("kept_rows"),
            ).select(
                F.lit(src).alias("source"), "input_rows", "kept_rows",
                (F.col("input_rows") - F.col("kept_rows")).alias("dropped_rows"),
            )
        )
    return _union(parts)


def late_arriving_rows(sources: dict[str, DataFrame], late_after_days: int = 2) -> DataFrame:
    """Per fact source: dated rows, rows landing more than ``late_after_days`` days after
    their business date (UTC calendar days), and the largest lateness."""
    parts = []
    for src, col in FACT_DATE_COLUMNS.items():
        d = parse_date(col)
        dated = sources[src].select(F.datediff(utc_date("received_at"), d).alias("days_late")).filter(
            F.col("days_late").isNotNull()
        )
        parts.append(
            dated.agg(
                F.count(F.lit(1)).cast("bigint").alias("dated_rows"),
                F.count_if(F.col("days_late") > late_after_days).cast("bigint").alias("late_rows"),
                F.max("days_late").cast("int").alias("max_days_late"),
            ).select(F.lit(src).alias("source"), "dated_rows", "late_rows", "max_days_late")
        )
    return _union(parts)


def unresolved_fact_keys(star: StarSchema) -> DataFrame:
    """Per fact and reference column, kept rows whose natural key matches no dimension
    row (NULL counts, except for the optional material_id)."""
    parts = []
    for fact in FACTS:
        for column, dim, required in FACT_LOOKUPS[fact]:
            nk = DIMENSION_SPECS[dim].natural_key
            keys = star.wide(dim).select(F.col(nk).alias("_k")).filter(F.col("_k").isNotNull())
            rows = star.accepted(fact).select(column)
            unmatched = rows.filter(F.col(column).isNotNull()).join(
                keys, F.col(column) == F.col("_k"), "left_anti"
            )
            count = unmatched.agg(F.count(F.lit(1)).alias("n"))
            if required:
                nulls = rows.agg(F.count_if(F.col(column).isNull()).alias("n"))
                count = count.unionByName(nulls).agg(F.sum("n").alias("n"))
            parts.append(
                count.select(
                    F.lit(fact).alias("fact"), F.lit(column).alias("key_column"),
                    F.lit(required).alias("required"), F.col("n").cast("bigint").alias("unresolved_rows"),
                )
            )
    return _union(parts)


def quarantine_rows(star: StarSchema) -> DataFrame:
    """Every quarantined row, tagged with its fact and reason."""
    return _union(
        [
            star.rejected(f).select(F.lit(f).alias("fact"), "src_file", "src_line", "reject_reason")
            for f in FACTS
        ]
    )


def _sources_query(fn, name):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return fn(read_sources(spark, root))

    run.__name__ = name
    run.__doc__ = fn.__doc__
    return run


def _star_query(fn, name):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return fn(load_star_schema(spark, root))

    run.__name__ = name
    run.__doc__ = fn.__doc__
    return run


unparseable_dates_query = _sources_query(unparseable_dates, "unparseable_dates")
duplicate_source_rows_query = _sources_query(duplicate_source_rows, "duplicate_source_rows")
late_arriving_rows_query = _sources_query(late_arriving_rows, "late_arriving_rows")
defaulted_values_query = _star_query(defaulted_values, "defaulted_values")
unresolved_fact_keys_query = _star_query(unresolved_fact_keys, "unresolved_fact_keys")
quarantine_rows_query = _star_query(quarantine_rows, "quarantine_rows")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------------------

_DATE_OK = "regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL"

UNPARSEABLE_DATES_SQL = "\nUNION ALL ".join(
    f"SELECT '{s}' AS source, '{c}' AS column_name, {c} AS raw_value, CAST(count(*) AS BIGINT) AS rows "
    f"FROM {s} WHERE {c} IS NOT NULL AND NOT coalesce({_DATE_OK.format(c=c)}, false) GROUP BY {c}"
    for s, c in DATE_TEXT_COLUMNS
)

_SQL_DATE = "CASE WHEN {ok} THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"

_SQL_KEYS = {
    "projects": "project_id", "sites": "site_id", "contractors": "contractor_id",
    "workers": "worker_id", "equipment": "equipment_id", "materials": "material_id",
    "daily_progress": "project_id, " + _SQL_DATE.format(ok=_DATE_OK.format(c="report_date"), c="report_date"),
    "project_costs": "cost_id", "equipment_usage": "usage_id", "safety_incidents": "incident_id",
}

DUPLICATE_SOURCE_ROWS_SQL = "\nUNION ALL ".join(
    f"SELECT '{s}' AS source, CAST((SELECT count(*) FROM {s}) AS BIGINT) AS input_rows, "
    f"CAST((SELECT count(*) FROM (SELECT DISTINCT {k} FROM {s})) AS BIGINT) AS kept_rows, "
    f"CAST((SELECT count(*) FROM {s}) - (SELECT count(*) FROM (SELECT DISTINCT {k} FROM {s})) AS BIGINT) AS dropped_rows"
    for s, k in _SQL_KEYS.items()
)

LATE_ARRIVING_ROWS_SQL = "\nUNION ALL ".join(
    f"SELECT '{s}' AS source, CAST(count(*) AS BIGINT) AS dated_rows, "
    f"CAST(count(*) FILTER (WHERE lateness > 2) AS BIGINT) AS late_rows, CAST(max(lateness) AS INTEGER) AS max_days_late "
    f"FROM (SELECT date_diff('day', {_SQL_DATE.format(ok=_DATE_OK.format(c=c), c=c)}, CAST(timezone('UTC', received_at) AS DATE)) AS lateness FROM {s}) "
    f"WHERE lateness IS NOT NULL"
    for s, c in FACT_DATE_COLUMNS.items()
)

QUARANTINE_ROWS_SQL = with_star_schema(
    "\nUNION ALL ".join(
        f"SELECT '{f}' AS fact, src_file, src_line, '{FACT_SOURCES_BY_TABLE[f][1]}' AS reject_reason FROM kept_{k} WHERE _bad"
        for f, k in zip(FACTS, ("progress", "costs", "usage", "incidents"))
    )
)

_KEPT = dict(zip(FACTS, ("progress", "costs", "usage", "incidents")))

UNRESOLVED_FACT_KEYS_SQL = with_star_schema(
    "\nUNION ALL ".join(
        f"SELECT '{f}' AS fact, '{c}' AS key_column, {str(req).lower()} AS required, CAST(count(*) AS BIGINT) AS unresolved_rows "
        f"FROM kept_{_KEPT[f]} k WHERE NOT k._bad AND "
        + (f"(k.{c} IS NULL OR " if req else "(k.{c} IS NOT NULL AND ".format(c=c))
        + f"k.{c} NOT IN (SELECT {DIMENSION_SPECS[d].natural_key} FROM {d} WHERE {DIMENSION_SPECS[d].natural_key} IS NOT NULL))"
        for f in FACTS for c, d, req in FACT_LOOKUPS[f]
    )
)

DEFAULTED_VALUES_SQL = with_star_schema(
    "SELECT 'dim_project' AS table_name, 'project_name' AS column_name, 'Unknown Project' AS default_value, "
    "CAST(count(*) FILTER (WHERE project_name IS NULL) AS BIGINT) AS rows FROM src_projects "
    "UNION ALL SELECT 'dim_worker', 'trade', 'General Worker', CAST(count(*) FILTER (WHERE trade IS NULL) AS BIGINT) "
    "FROM (SELECT * FROM workers QUALIFY row_number() OVER (PARTITION BY worker_id ORDER BY src_file DESC, src_line DESC) = 1) "
    "UNION ALL SELECT 'dim_equipment', 'status', 'Available', CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) "
    "FROM (SELECT * FROM equipment QUALIFY row_number() OVER (PARTITION BY equipment_id ORDER BY src_file DESC, src_line DESC) = 1) "
    "UNION ALL SELECT 'fact_project_progress', 'weather', 'Unknown', CAST(count(*) FILTER (WHERE weather IS NULL) AS BIGINT) "
    "FROM kept_progress WHERE NOT _bad"
)

DIAGNOSTIC_SQL = {
    "unparseable_dates": UNPARSEABLE_DATES_SQL,
    "duplicate_source_rows": DUPLICATE_SOURCE_ROWS_SQL,
    "late_arriving_rows": LATE_ARRIVING_ROWS_SQL,
    "quarantine_rows": QUARANTINE_ROWS_SQL,
    "unresolved_fact_keys": UNRESOLVED_FACT_KEYS_SQL,
    "defaulted_values": DEFAULTED_VALUES_SQL,
}
