"""The lasting warehouse: any cut into deliveries gives the same tables under lasting keys."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from fixtures import land, working_day, write_sources
from starworks.plans.deliveries import DeliveredWarehouse, project_totals, utc_month
from starworks.plans.history import project_versions
from starworks.plans.warehouse import load_star_schema
from starworks.sources.raw import read_sources


def on(day: int, month: int = 4) -> dict:
    return {"received_at": dt.datetime(2025, month, day, 5, 30, tzinfo=dt.timezone.utc), "src_file": f"zone-2025{month:02}{day:02}.csv"}


def rows_of(df) -> list:
    return sorted(map(tuple, df.collect()), key=repr)


def made_up_deliveries() -> dict:
    """A day, then corrections, a late reference and a new project in later months."""
    rows = working_day()
    land(rows, "project_costs", cost_id="CL-2", contractor_id="CT-8", actual_cost_myr=50.0)  # CT-8 comes in June
    land(rows, "project_costs", actual_cost_myr=7000.5, **on(3, 5))
    land(rows, "daily_progress", delay_hours=9.0, **on(9, 5))
    land(rows, "equipment_usage", operating_hours=40.0, **on(9, 5))  # the latest version is invalid
    land(rows, "contractors", contractor_id="CT-8", **on(2, 6))
    land(rows, "projects", project_id="PRJ-0", project_name=None, **on(2, 6))
    land(rows, "safety_incidents", incident_id=None, **on(2, 6))
    return rows


def test_any_cut_gives_the_same_warehouse(spark):
    sources = read_sources(spark, write_sources(spark, made_up_deliveries()))
    found = []
    for cut in (utc_month("received_at"), F.lit("all"), F.col("received_at").cast("date")):
        warehouse = DeliveredWarehouse(spark, tempfile.mkdtemp(prefix="run-"))
        assert warehouse.apply(sources, cut) >= 1
        assert warehouse.apply(sources, cut) == 0
        found.append(rows_of(project_totals(warehouse.star())))
    assert found[0] == found[1] == found[2]
    totals = {r[0]: [float(v) for v in r[3:]] for r in found[0]}
    assert totals == {"PRJ-A": [9.0, 7050.5, 0.0, 2.0], "PRJ-0": [0.0, 0.0, 0.0, 0.0]}


def test_facts_wait_and_keys_last(spark):
    rows = made_up_deliveries()
    sources = read_sources(spark, write_sources(spark, rows))
    early = {n: df.filter("received_at < '2025-06-01'") for n, df in sources.items()}
    folder = tempfile.mkdtemp(prefix="run-")
    warehouse = DeliveredWarehouse(spark, folder)
    warehouse.apply(early, utc_month("received_at"))
    star = warehouse.star()
    before = {r["project_id"]: r["project_key"] for r in star.table("dim_project").collect()}
    assert (star.table("fact_project_costs").count(), star.waiting("fact_project_costs").count()) == (1, 1)
    assert warehouse.rejects("fact_equipment_usage").count() == 1

    resumed = DeliveredWarehouse(spark, folder)
    assert resumed.apply(sources, utc_month("received_at")) == 1
    star = resumed.star()
    after = {r["project_id"]: r["project_key"] for r in star.table("dim_project").collect()}
    assert before == {"PRJ-A": 1} and after == {"PRJ-A": 1, "PRJ-0": 2}
    assert star.waiting("fact_project_costs").count() == 0

    # A row that lands later on an applied day is not lost.
    land(rows, "project_costs", cost_id="CL-3", src_file="zone-late.csv", received_at=rows["project_costs"][0]["received_at"])
    late = read_sources(spark, write_sources(spark, rows))
    assert resumed.apply(late, utc_month("received_at")) == 1
    resumed.log.compact()
    assert resumed.star().table("fact_project_costs").count() == 3


def test_tables_equal_those_of_a_rebuild(spark, sf001):
    warehouse = DeliveredWarehouse(spark, tempfile.mkdtemp(prefix="run-"))
    warehouse.apply(read_sources(spark, sf001), F.year("received_at"))
    kept, built = warehouse.star(), load_star_schema(spark, sf001)
    for table in ("dim_site", "dim_date", "fact_project_costs", "fact_safety_incidents"):
        keys = [c for c in built.table(table).columns if c.endswith("_key") and c != "date_key"]
        assert rows_of(kept.table(table).drop(*keys)) == rows_of(built.table(table).drop(*keys))


def test_project_versions_have_no_gaps(spark):
    rows = working_day()
    for day, status in ((5, "On Hold"), (8, "On Hold"), (11, "At Risk")):
        land(rows, "projects", status=status, **on(day, 5))
    land(rows, "projects", status="Completed", received_at=on(20, 5)["received_at"], src_file="a-very-early-file.csv")
    found = project_versions(read_sources(spark, write_sources(spark, rows))["projects"]).orderBy("version").collect()
    assert [(r["status"], r["is_current"]) for r in found] == [("At Risk", False), ("On Hold", False), ("At Risk", True)]
    assert [r["valid_to"] for r in found[:-1]] == [r["valid_from"] for r in found[1:]] and found[-1]["valid_to"] is None
