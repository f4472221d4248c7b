"""Publishing the part of a batch that satisfies every warehouse constraint.

A row that breaks a constraint would block its whole batch.  Here such rows are taken out
and kept with a reason, facts follow the dimension rows that they refer to, and what remains
passes the quality gate and becomes the current batch.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starworks.operators.cleanse import conform
from starworks.operators.constraints import domain_test
from starworks.operators.quality import enforce
from starworks.plans.quality_rules import QualitySettings, evaluate_rules
from starworks.plans.warehouse import DIMENSION_SPECS, FACT_LOOKUPS, StageWriter, StarSchema, build_star_schema
from starworks.plans.warehouse_constraints import DECLARED_TYPES, FOREIGN_KEYS, REQUIRED_COLUMNS, warehouse_checks
from starworks.session import scratch_folder
from starworks.sinks.publish import PublishedBatch, Warehouse, publish
from starworks.sources.raw import read_sources
from starworks.sources.schemas import DIMENSIONS, FACTS, TABLES, warehouse_schema

REASON = "removal_reason"
USAGE_GRAIN = ("equipment_key", "project_key", "date_key")


def _first(tests: list[tuple[str, Column]]) -> Column:
    """The name of the first test that is true, else NULL."""
    return F.coalesce(*[F.when(test, F.lit(name)) for name, test in tests], F.lit(None).cast("string"))


def judge_rows(star: StarSchema, table: str) -> DataFrame:
    """Rows of a table in their declared types, with the first constraint that each breaks.

    Types are tested before values are narrowed, the other constraints after it.
    """
    types = [(f"type of {c}", test) for c, t, n in DECLARED_TYPES[table] if (test := domain_test(F.col(c), t, n)) is not None]
    links = [DIMENSION_SPECS[dim].surrogate_key for _column, dim, needed in FACT_LOOKUPS.get(table, ()) if needed]
    tests = [(f"unresolved {key}", F.col(key).isNull()) for key in links]
    tests += [(f"missing {c}", F.col(c).isNull()) for c in REQUIRED_COLUMNS[table] if c not in links]
    tests += [(f"{c.column} not {c.rule}", ~c.predicate) for c in warehouse_checks() if c.table == table]
    wide = star.wide(table)
    narrow = conform(wide.withColumn(REASON, _first(types)), warehouse_schema(table).add(REASON, "string"))
    return narrow.withColumn(REASON, F.coalesce(REASON, _first(tests)))


def _without_repeated_usage(rows: DataFrame) -> DataFrame:
    """Of otherwise valid rows for one machine, project and day only the latest stays."""
    latest = rows.filter(F.col(REASON).isNull()).groupBy(*USAGE_GRAIN).agg(F.max("usage_key").alias("_latest"))
    same = reduce(lambda a, b: a & b, [F.col(f"u.{c}") == F.col(f"l.{c}") for c in USAGE_GRAIN])
    repeated = F.when(F.col("usage_key") < F.col("_latest"), F.lit("repeated machine, project and day"))
    return rows.alias("u").join(latest.alias("l"), same, "left").select(
        *[F.col(f"u.{c}") for c in rows.columns if c != REASON], F.coalesce(f"u.{REASON}", repeated).alias(REASON)
    )


def _without_removed_dimensions(rows: DataFrame, fact: str, judged: dict[str, DataFrame]) -> DataFrame:
    for key, dim in [(key, dim) for f, key, dim in FOREIGN_KEYS if f == fact]:
        gone = judged[dim].filter(F.col(REASON).isNotNull()).select(F.col(key).alias("_gone"))
        reason = F.coalesce(REASON, F.when(F.col("_gone").isNotNull(), F.lit(f"removed {dim} row")))
        rows = rows.join(gone, rows[key] == gone["_gone"], "left").withColumn(REASON, reason).drop("_gone")
    return rows


class ValidBatch:
    """The rows of a batch that may be published, with the batch's own row accounting."""

    def __init__(self, star: StarSchema, stage: StageWriter):
        self.sources, self.rejected = star.sources, star.rejected
        self.judged: dict[str, DataFrame] = {}
        for table in (*DIMENSIONS, *FACTS):
            rows = judge_rows(star, table)
            if table == "fact_equipment_usage":
                rows = _without_repeated_usage(rows)
            if table in FACTS:
                rows = _without_removed_dimensions(rows, table, self.judged)
            self.judged[table] = stage(rows, f"judged_{table}")

    def table(self, name: str) -> DataFrame:
        return self.judged[name].filter(F.col(REASON).isNull()).drop(REASON)

    def removed(self, name: str) -> DataFrame:
        return self.judged[name].filter(F.col(REASON).isNotNull())


def publish_valid(
    star: StarSchema, stage: StageWriter, warehouse: Warehouse, batch_id: str, settings: QualitySettings = QualitySettings()
) -> tuple[PublishedBatch, DataFrame]:
    """Publish the valid rows of ``star``; (table_name, built_rows, removed_rows, published_rows).

    Removed rows are kept under the batch's folder in ``removed/<table>``.  If the remaining
    rows fail a quality rule, the job fails and the previous batch stays current.
    """
    valid = ValidBatch(star, stage)
    enforce(evaluate_rules(valid, settings))
    for name in TABLES:
        valid.removed(name).write.parquet(f"{warehouse.batch_folder(batch_id)}/removed/{name}")
    batch, reconciliation = publish(warehouse, batch_id, {name: valid.table(name) for name in TABLES})
    counts = [
        valid.judged[name].agg(F.count(F.lit(1)).alias("built_rows"), F.count(REASON).alias("removed_rows"))
        .select(F.lit(name).alias("table_name"), "built_rows", "removed_rows")
        for name in TABLES
    ]
    published = reconciliation.select("table_name", F.col("loaded_rows").alias("published_rows"))
    return batch, reduce(DataFrame.unionByName, counts).join(published, "table_name")


def publish_valid_rows(spark: SparkSession, root: str) -> DataFrame:
    """Publish the valid part of the batch at ``root`` into a new warehouse."""
    folder = scratch_folder(spark, "valid-rows")
    stage = StageWriter(spark, f"{folder}/stage")
    star = build_star_schema(read_sources(spark, root), stage)
    return publish_valid(star, stage, Warehouse(spark, f"{folder}/warehouse"), uuid.uuid4().hex)[1]
