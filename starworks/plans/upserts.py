"""Merging deliveries into current tables instead of rebuilding them.

A delivery is the set of source rows that landed on one UTC calendar day.  A
``KeepLastStore`` holds, per key, the last version seen in source order, valid or not:
keeping an invalid last version (a tombstone) is what lets a later delivery carrying an
older copy of a row leave the key deleted.  The current table is the valid part of that
state.

Deliveries are appended to a change log and merged when read, so applying one costs as much
as it is large.  A stop leaves the table as it was, a rerun goes on after the last applied
delivery, reapplying a day changes nothing, and a day that gains rows later is applied
again.  Because keep-last is decided by source position alone, applying several days at once
gives exactly the state that applying them one by one gives; ``deliveries_per_merge`` sets
how many days one append takes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starworks.functions.dates import parse_date, utc_date
from starworks.operators.cleanse import flag_invalid, keep_last
from starworks.plans.warehouse import (
    PARSED_DATE,
    PROJECT_NAME_DEFAULT,
    costs_invalid,
    with_star_schema,
)
from starworks.session import scratch_folder
from starworks.sinks.changes import ChangeLog
from starworks.sources.raw import read_source

VALID = "_valid"
ROWS, REJECTS = "rows", "rejects"


def delivery_day() -> Column:
    """The UTC day on which a row landed; rows without a time of receipt form one delivery."""
    return F.coalesce(utc_date("received_at").cast("string"), F.lit("undated"))


class KeepLastStore:
    """A persistent keep-last table under ``root`` keyed by ``keys``, with the invalid rows
    of all deliveries beside it."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
        invalid: Callable[[], Column] | None = None,
    ):
        self.log = ChangeLog(spark, root, {ROWS: list(keys), REJECTS: ["src_file", "src_line", *keys]})
        self.keys = list(keys)
        self.prepare = prepare
        self.invalid = invalid

    def apply(self, rows: DataFrame, deliveries_per_merge: int = 1) -> int:
        """Apply every delivery day of ``rows`` that is new or has gained rows, in day order.
        Returns the number of appends made."""
        pending = self.log.pending({ROWS: rows}, delivery_day())
        valid = ~flag_invalid(self.invalid()) if self.invalid else F.lit(True)
        chunks = [pending[i : i + deliveries_per_merge] for i in range(0, len(pending), deliveries_per_merge)]
        for chunk in chunks:
            delivered = rows.filter(delivery_day().isin([d.name for d in chunk]))
            versions = self.prepare(delivered).withColumn(VALID, valid)
            rejects = versions.filter(~F.col(VALID)).drop(VALID)
            self.log.append(chunk, {ROWS: keep_last(versions, self.keys), REJECTS: rejects})
        return len(chunks)

    def current(self) -> DataFrame | None:
        """Rows whose last version is valid."""
        state = self.log.current(ROWS)
        return None if state is None else state.filter(F.col(VALID)).drop(VALID)

    def rejects(self) -> DataFrame | None:
        """The invalid rows of all deliveries, each once."""
        return self.log.current(REJECTS)


# -- cost lines ------------------------------------------------------------------------------

COST_COLUMNS = (
    "cost_id", "project_id", "contractor_id", "material_id", "cost_date", "cost_category",
    "planned_cost_myr", "actual_cost_myr", "quantity",
)


def _prepare_costs(df: DataFrame) -> DataFrame:
    return df.withColumn(PARSED_DATE, parse_date("cost_date"))


def cost_line_store(spark: SparkSession, root: str) -> KeepLastStore:
    return KeepLastStore(spark, root, ["cost_id"], _prepare_costs, costs_invalid)


def current_cost_lines(store: KeepLastStore) -> DataFrame:
    rows = store.current()
    return rows.select(
        "cost_id", "project_id", "contractor_id", "material_id",
        F.col(PARSED_DATE).alias("cost_date"), "cost_category",
        F.col("planned_cost_myr").try_cast(T.DecimalType(18, 2)).alias("planned_cost_myr"),
        F.col("actual_cost_myr").try_cast(T.DecimalType(18, 2)).alias("actual_cost_myr"),
        F.col("quantity").try_cast(T.DecimalType(16, 2)).alias("quantity"),
    )


def incremental_fact_upsert(spark: SparkSession, root: str, deliveries_per_merge: int = 64) -> DataFrame:
    """Merge every daily delivery of cost lines into a current cost table by cost_id."""
    store = cost_line_store(spark, scratch_folder(spark, "cost-upsert"))
    store.apply(read_source(spark, root, "project_costs"), deliveries_per_merge)
    return current_cost_lines(store)


# -- project master --------------------------------------------------------------------------


def _prepare_projects(df: DataFrame) -> DataFrame:
    return df


def project_store(spark: SparkSession, root: str) -> KeepLastStore:
    return KeepLastStore(spark, root, ["project_id"], _prepare_projects)


def current_projects(store: KeepLastStore) -> DataFrame:
    rows = store.current()
    return rows.select(
        "project_id",
        F.coalesce(F.col("project_name"), F.lit(PROJECT_NAME_DEFAULT)).alias("project_name"),
        "project_type", "status",
        parse_date("start_date").alias("start_date"),
        parse_date("planned_end_date").alias("planned_end_date"),
        F.col("budget_myr").try_cast(T.DecimalType(18, 2)).alias("budget_myr"),
        "client_name",
    )


def dimension_upsert(spark: SparkSession, root: str, deliveries_per_merge: int = 8) -> DataFrame:
    """Merge every daily delivery of project master rows into the current project table."""
    store = project_store(spark, scratch_folder(spark, "project-upsert"))
    store.apply(read_source(spark, root, "projects"), deliveries_per_merge)
    return current_projects(store)


INCREMENTAL_FACT_UPSERT_SQL = with_star_schema("""
SELECT cost_id, project_id, contractor_id, material_id, _d AS cost_date, cost_category,
  TRY_CAST(planned_cost_myr AS DECIMAL(18,2)) AS planned_cost_myr,
  TRY_CAST(actual_cost_myr AS DECIMAL(18,2)) AS actual_cost_myr,
  TRY_CAST(quantity AS DECIMAL(16,2)) AS quantity
FROM kept_costs WHERE NOT _bad
""")

DIMENSION_UPSERT_SQL = with_star_schema("""
SELECT project_id, project_name, project_type, status, start_date, planned_end_date, budget_myr, client_name
FROM dim_project
""")
