"""The warehouse as a catalog database that other sessions read."""

from __future__ import annotations

import tempfile

import pytest

from fixtures import land, working_day, write_sources
from starworks.operators.keys import UnresolvedKeyError
from starworks.plans import catalog
from starworks.plans.views import VIEWS
from starworks.plans.warehouse import load_star_schema


def _set_up(spark, sources, database):
    catalog.set_up(spark, sources, database, tempfile.mkdtemp(prefix="run-") + "/db")
    return {name: (columns, rows) for name, columns, rows in catalog.describe_objects(spark.newSession(), database)}


def test_stored_views_equal_the_views_of_the_batch(spark, sf001):
    objects = _set_up(spark, sf001, "warehouse_views")
    other = spark.newSession()
    star = load_star_schema(spark, sf001)
    for name, view in VIEWS.items():
        stored, built = other.table(f"warehouse_views.{name}"), view(star)
        assert [(f.name, f.dataType) for f in stored.schema] == [(f.name, f.dataType) for f in built.schema], name
        assert sorted(map(tuple, stored.collect()), key=repr) == sorted(map(tuple, built.collect()), key=repr), name
    assert len(objects) == 18 and objects["etl_run"] == (10, 1)


def test_another_run_adds_only_itself(spark):
    sources = write_sources(spark, working_day())
    first = _set_up(spark, sources, "warehouse_again")
    second = _set_up(spark, sources, "warehouse_again")
    assert second == first | {"etl_run": (10, 2)}


def test_failed_run_is_recorded_and_changes_no_table(spark):
    rows = working_day()
    before = _set_up(spark, write_sources(spark, rows), "warehouse_failed")
    land(rows, "project_costs", cost_id="CL-2", project_id="PRJ-UNKNOWN")
    with pytest.raises(UnresolvedKeyError):
        catalog.set_up(spark, write_sources(spark, rows), "warehouse_failed")
    after = {name: (c, n) for name, c, n in catalog.describe_objects(spark, "warehouse_failed")}
    assert after == before | {"etl_run": (10, 2)}
    states = {r["status"] for r in spark.table("warehouse_failed.etl_run").collect()}
    assert states == {"SUCCESS", "FAILED"}


def test_planner_finds_statistics_of_every_column(spark):
    _set_up(spark, write_sources(spark, working_day()), "warehouse_statistics")
    for column in spark.table("warehouse_statistics.fact_project_costs").columns:
        info = {r[0]: r[1] for r in spark.sql(f"DESCRIBE EXTENDED warehouse_statistics.fact_project_costs {column}").collect()}
        assert info["distinct_count"] == "1" and info["num_nulls"] == "0"
