"""Safety figures that compare sites of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starworks.plans.warehouse import PARSED_DATE, StarSchema, load_star_schema, with_star_schema


def frequency_rates(star: StarSchema) -> DataFrame:
    """Lost-time incidents and lost days per 1,000 worker-days, per project and quarter.

    Incidents and progress reports are each totalled first.  A quarter with only one of them
    still has its row.
    """
    quarter = ["project_id", F.year(PARSED_DATE).cast("short").alias("year"), F.quarter(PARSED_DATE).cast("short").alias("quarter")]
    names = ("worker_days", "lost_time_incidents", "lost_time_days")

    def totals(fact: str, **values: Column) -> DataFrame:
        rows = star.accepted(fact).filter("project_id IS NOT NULL").groupBy(*quarter)
        return rows.agg(*[values.get(n, F.lit(0)).cast("long").alias(n) for n in names])

    lost = F.col("lost_time_days") > 0
    both = totals("fact_project_progress", worker_days=F.sum("workers_on_site")).unionByName(
        totals(
            "fact_safety_incidents",
            lost_time_incidents=F.count_if(lost),
            lost_time_days=F.sum(F.when(lost, F.col("lost_time_days"))),
        )
    )
    known = star.sources["projects"].select("project_id").distinct()
    rate = lambda n: F.try_divide(F.col(n) * F.lit(1000.0), F.col("worker_days").cast("double"))
    return (
        both.groupBy("project_id", "year", "quarter")
        .agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names])
        .join(known, "project_id", "left_semi")
        .select("*", rate("lost_time_incidents").alias("frequency_rate"), rate("lost_time_days").alias("severity_rate"))
    )


def incident_frequency_rate(spark: SparkSession, root: str) -> DataFrame:
    return frequency_rates(load_star_schema(spark, root))

# Reference SQL (DuckDB) over the star schema's accepted rows.
INCIDENT_FREQUENCY_RATE_SQL = with_star_schema("""
SELECT project_id, year, quarter, sum(w) AS worker_days, sum(i) AS lost_time_incidents, sum(l) AS lost_time_days,
  CASE WHEN sum(w) <> 0 THEN CAST(sum(i) * 1000 AS DOUBLE) / sum(w) END AS frequency_rate,
  CASE WHEN sum(w) <> 0 THEN CAST(sum(l) * 1000 AS DOUBLE) / sum(w) END AS severity_rate
FROM (
  SELECT project_id, year(_d) AS year, quarter(_d) AS quarter, coalesce(workers_on_site, 0) AS w, 0 AS i, 0 AS l
  FROM kept_progress WHERE NOT _bad
  UNION ALL
  SELECT project_id, year(_d), quarter(_d), 0, CASE WHEN lost_time_days > 0 THEN 1 ELSE 0 END, coalesce(lost_time_days, 0)
  FROM kept_incidents WHERE NOT _bad)
WHERE project_id IN (SELECT project_id FROM projects)
GROUP BY ALL
""")
