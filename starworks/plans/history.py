"""What was known when: versions of project master data, and costs restated after the close.

Both follow the versions of a key through time.  Rows are first reduced to the last version
per key and moment of arrival, which Spark combines before the shuffle, so that a key with
very many rows keeps only a few.  A running maximum of the source position then tells which
version was current at each moment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starworks.functions.dates import parse_date
from starworks.functions.measures import dec
from starworks.operators.cleanse import conform, fill_defaults, flag_invalid
from starworks.plans.warehouse import DIMENSION_SPECS, PARSED_DATE, _sql_date, costs_invalid
from starworks.sources.raw import read_source
from starworks.sources.schemas import SOURCE_ORDER, warehouse_schema

#: A month closes so many days after its end, at 00:00 UTC.
CLOSING_DAYS = 5


def versions(rows: DataFrame, key: str, moment: Column) -> DataFrame:
    """(moment, row): the row of each ``key`` that is current from each moment at which rows
    of it arrive.  NULL is one key."""
    position = F.struct(*SOURCE_ORDER)
    arrived = rows.groupBy(F.col(key).alias("_key"), moment.alias("moment")).agg(
        F.max(position).alias("position"), F.max_by(F.struct(*rows.columns), position).alias("row")
    )
    so_far = Window.partitionBy("_key").orderBy("moment").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return arrived.select("_key", "moment", F.max_by("row", "position").over(so_far).alias("row"))


def project_versions(projects: DataFrame) -> DataFrame:
    """Every version of each project with the period in which it was valid.

    A period ends when other values arrive; rows that change nothing start none.
    """
    spec = DIMENSION_SPECS["dim_project"]
    schema = T.StructType([f for f in warehouse_schema("dim_project").fields if f.name in spec.columns])
    current = versions(projects, spec.natural_key, F.col("received_at"))
    cleaned = fill_defaults(current.select("moment", "row.*").drop("received_at", *SOURCE_ORDER), spec.defaults)
    for column in spec.dates:
        cleaned = cleaned.withColumn(column, parse_date(column))
    cleaned = conform(cleaned, T.StructType([T.StructField("moment", T.TimestampType()), *schema.fields]))
    in_time = Window.partitionBy("project_id").orderBy("moment")
    values = F.struct(*spec.columns)
    changed = cleaned.withColumn("before", F.lag(values).over(in_time)).filter(~F.col("before").eqNullSafe(values))
    until = F.lead("moment").over(in_time)
    return changed.select(
        "project_id",
        F.row_number().over(in_time).alias("version"),
        F.col("moment").alias("valid_from"),
        until.alias("valid_to"),
        until.isNull().alias("is_current"),
        *[c for c in spec.columns if c != "project_id"],
    )


def project_history(spark: SparkSession, root: str) -> DataFrame:
    return project_versions(read_source(spark, root, "projects"))


def _month(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def restated_costs(cost_lines: DataFrame) -> DataFrame:
    """Each project's monthly cost as known at the month's close and as known now.

    A version is known at the closes from the first one after its arrival until the next
    version's.  It counts in the month of its own cost date, so only that close matters.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    known = versions(cost_lines, "cost_id", _month(F.date_sub(day, CLOSING_DAYS)))
    following = F.lead("moment").over(Window.partitionBy("_key").orderBy("moment"))
    lines = (
        known.select("moment", following.alias("next"), "row.*")
        .withColumn(PARSED_DATE, parse_date("cost_date"))
        .filter(~flag_invalid(costs_invalid()))
        .withColumn("month", _month(F.col(PARSED_DATE)))
        .withColumn("closed", (F.col("moment") <= F.col("month")) & (F.col("next").isNull() | (F.col("month") < F.col("next"))))
        .withColumn("current", F.col("next").isNull())
        .filter("closed OR current")
        .withColumn("cost", dec("actual_cost_myr", 18, 2))
    )
    matched = lines.groupBy("project_id", "month", "cost_id").agg(
        F.max("closed").alias("closed"), F.max("current").alias("current"),
        F.max(F.when(F.col("closed"), F.col("cost"))).alias("then"), F.max(F.when(F.col("current"), F.col("cost"))).alias("now"),
    )
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(T.DecimalType(28, 2))
    both = F.col("closed") & F.col("current")
    return (
        matched.groupBy("project_id", "month")
        .agg(
            total("then").alias("closed_cost_myr"), total("now").alias("current_cost_myr"),
            F.count_if(~F.col("closed")).alias("added_lines"), F.count_if(~F.col("current")).alias("removed_lines"),
            F.count_if(both & ~F.col("then").eqNullSafe(F.col("now"))).alias("changed_lines"),
        )
        .select(
            "project_id", F.floor(F.col("month") / 12).cast("short").alias("year"), (F.col("month") % 12 + 1).cast("short").alias("month"),
            "closed_cost_myr", "current_cost_myr",
            (F.col("current_cost_myr") - F.col("closed_cost_myr")).cast(T.DecimalType(29, 2)).alias("restated_cost_myr"),
            "added_lines", "removed_lines", "changed_lines",
        )
    )


def monthly_cost_restatement(spark: SparkSession, root: str) -> DataFrame:
    return restated_costs(read_source(spark, root, "project_costs"))

# Reference SQL (DuckDB) over the raw sources: the state at every moment of arrival, compared
# with the state before it.
PROJECT_HISTORY_SQL = f"""
WITH moments AS (SELECT DISTINCT project_id, received_at AS t FROM projects),
states AS (
  SELECT m.t, unnest(arg_max(p, (p.src_file, p.src_line)))
  FROM moments m JOIN projects p ON m.project_id IS NOT DISTINCT FROM p.project_id AND p.received_at <= m.t
  GROUP BY m.t, m.project_id),
cleaned AS (
  SELECT t, project_id, {{'name': coalesce(project_name, 'Unknown Project'), 'type': project_type, 'status': status,
    'start': {_sql_date('start_date')}, 'end': {_sql_date('planned_end_date')},
    'budget': TRY_CAST(budget_myr AS DECIMAL(18,2)), 'client': client_name}} AS v
  FROM states),
changed AS (
  SELECT * FROM cleaned
  WINDOW w AS (PARTITION BY project_id ORDER BY t)
  QUALIFY row_number() OVER w = 1 OR lag(v) OVER w IS DISTINCT FROM v)
SELECT project_id, CAST(row_number() OVER w AS INTEGER) AS version, t AS valid_from, lead(t) OVER w AS valid_to,
  lead(t) OVER w IS NULL AS is_current, v.name AS project_name, v.type AS project_type, v.status AS status,
  v.start AS start_date, v.end AS planned_end_date, v.budget AS budget_myr, v.client AS client_name
FROM changed WINDOW w AS (PARTITION BY project_id ORDER BY t)
"""

# The lines known at each close, each month rebuilt on its own, against those known now.
MONTHLY_COST_RESTATEMENT_SQL = f"""
WITH months AS (SELECT DISTINCT date_trunc('month', {_sql_date('cost_date')}) AS m FROM project_costs WHERE {_sql_date('cost_date')} IS NOT NULL),
known AS (
  SELECT months.m, true AS closed, unnest(arg_max(p, (p.src_file, p.src_line)))
  FROM months JOIN project_costs p
    ON p.received_at < CAST(months.m + INTERVAL 1 MONTH + INTERVAL 5 DAY AS TIMESTAMP) AT TIME ZONE 'UTC'
  GROUP BY months.m, p.cost_id
  UNION ALL SELECT NULL, false, unnest(arg_max(p, (p.src_file, p.src_line))) FROM project_costs p GROUP BY p.cost_id),
lines AS (
  SELECT m, closed, project_id, cost_id, date_trunc('month', {_sql_date('cost_date')}) AS d,
    TRY_CAST(actual_cost_myr AS DECIMAL(18,2)) AS cost
  FROM known
  WHERE {_sql_date('cost_date')} IS NOT NULL AND NOT coalesce(planned_cost_myr < 0, false) AND NOT coalesce(actual_cost_myr < 0, false)),
matched AS (
  SELECT coalesce(a.project_id, b.project_id) AS project_id, coalesce(a.d, b.d) AS d,
    a.closed AS was, b.closed AS now, a.cost AS old_cost, b.cost AS new_cost
  FROM (SELECT * FROM lines WHERE closed AND d = m) a FULL JOIN (SELECT * FROM lines WHERE NOT closed) b
    ON a.project_id IS NOT DISTINCT FROM b.project_id AND a.cost_id IS NOT DISTINCT FROM b.cost_id AND a.d = b.d)
SELECT project_id, CAST(year(d) AS SMALLINT) AS year, CAST(month(d) AS SMALLINT) AS month,
  coalesce(sum(old_cost), 0) AS closed_cost_myr, coalesce(sum(new_cost), 0) AS current_cost_myr,
  coalesce(sum(new_cost), 0) - coalesce(sum(old_cost), 0) AS restated_cost_myr,
  count(*) FILTER (was IS NULL) AS added_lines, count(*) FILTER (now IS NULL) AS removed_lines,
  count(*) FILTER (was IS NOT NULL AND now IS NOT NULL AND old_cost IS DISTINCT FROM new_cost) AS changed_lines
FROM matched GROUP BY ALL
"""
