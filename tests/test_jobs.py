"""Jobs without a single stated result: approximate and fitted figures against brute
force, exports as exact round trips, publishing, run history, upserts and plan shape."""

from __future__ import annotations

import json
import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from fixtures import land, working_day, write_sources
from starworks.operators.cleanse import keep_last
from starworks.plans import reports, upserts, views
from starworks.plans.warehouse import build_star_schema, fact_project_costs, load_star_schema
from starworks.sinks.export import export_csv, read_csv, write_csv
from starworks.sinks.runs import RunLog, credential_free
from starworks.sources.csv_files import read_csv_source, read_csv_sources
from starworks.sources.raw import MalformedSourceError, MissingSourceError, read_source, read_sources
from starworks.sources.schemas import SOURCE_SCHEMAS


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")


def test_cost_percentiles_are_values_near_exact_ranks(spark, sf001):
    star = load_star_schema(spark, sf001)
    got = {r["cost_category"]: r for r in reports.cost_percentiles_by_category(star).collect()}
    costs = star.table("fact_project_costs").filter("actual_cost_myr is not null").select(
        "cost_category", "actual_cost_myr").collect()
    by_cat: dict = {}
    for r in costs:
        by_cat.setdefault(r["cost_category"], []).append(r["actual_cost_myr"])
    assert set(got) == set(by_cat)
    for cat, values in by_cat.items():
        values.sort()
        n = len(values)
        assert got[cat]["rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = got[cat][col]
            assert value in values
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_completion_forecast_matches_least_squares(spark, sf001):
    star = load_star_schema(spark, sf001)
    got = {r["project_id"]: r for r in reports.completion_date_forecast(star).collect()}
    rows = reports.progress_s_curve(star).collect()
    by_project: dict = {}
    for r in rows:
        by_project.setdefault(r["project_id"], []).append((r["full_date"], float(r["actual_progress_pct"])))
    for pid, pts in by_project.items():
        latest = max(d for d, _ in pts)
        recent = [(d, y) for d, y in pts if (latest - d).days < 60]
        if len(recent) < 10:
            assert pid not in got
            continue
        x = np.array([(d - latest).days for d, _ in recent], dtype=float)
        y = np.array([v for _, v in recent])
        slope, intercept = np.polyfit(x, y, 1)
        assert got[pid]["rows_used"] == len(recent)
        assert got[pid]["slope_pct_per_day"] == pytest.approx(slope, rel=1e-6, abs=1e-9)
        if slope > 0 and dict(recent)[latest] != 100.0:
            days = max(0, math.ceil((100.0 - intercept) / slope - 1e-9))
            assert (got[pid]["forecast_completion_date"] - latest).days == days


def test_csv_export_round_trip(spark, sf001):
    star = load_star_schema(spark, sf001)
    folder = scratch()
    tables = {"dim_project": star.table("dim_project"), "fact_project_costs": star.table("fact_project_costs")}
    counts = {r["table_name"]: r["rows"] for r in export_csv(spark, tables, folder).collect()}
    for name, df in tables.items():
        back = read_csv(spark, os.path.join(folder, name), df.schema)
        assert counts[name] == df.count()
        assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_empty_quarantine_exports_header(spark):
    star = load_star_schema(spark, write_sources(spark, working_day()))
    folder = scratch()
    counts = {r["fact"]: r["rows"] for r in export_csv(spark, star.quarantine(), folder, label="fact").collect()}
    assert set(counts.values()) == {0}
    part = [f for f in os.listdir(os.path.join(folder, "fact_project_costs_rejects")) if f.endswith(".csv")][0]
    header = open(os.path.join(folder, "fact_project_costs_rejects", part)).readline().strip()
    assert header.startswith("cost_id,project_id") and header.endswith("reject_reason")


def test_fact_with_an_unresolved_required_key_fails(spark):
    rows = working_day()
    land(rows, "project_costs", cost_id="CL-2", material_id="MT-UNKNOWN")
    assert fact_project_costs(spark, write_sources(spark, rows)).count() == 2
    land(rows, "project_costs", cost_id="CL-3", contractor_id="CT-UNKNOWN")
    with pytest.raises(Exception, match="unresolved required dimension key in fact_project_costs"):
        fact_project_costs(spark, write_sources(spark, rows)).collect()


def test_run_log_folds_and_cuts_errors(spark):
    log = RunLog(spark, scratch())
    log.start("r1", {"password": "x", "nested": {"api_key": "y", "keep": 1}})  # made-up credentials
    log.fail("r1", "boom " * 1000)
    log.succeed("r1", 1, 1, 0, 0.0)
    row = log.latest().collect()[0]
    assert row["status"] == "FAILED" and len(row["error_message"]) == 2000
    assert json.loads(row["config_snapshot"]) == {"nested": {"keep": 1}}
    assert credential_free({"secret_token": 1, "host": "h"}) == {"host": "h"}
    # made-up credentials
    addresses = {"targets": [{"password": "x", "url": "jdbc:pg://amy:pw1@db:5432/w?user=amy&password=pw2&ssl=true"}]}
    assert credential_free(addresses) == {"targets": [{"url": "jdbc:pg://db:5432/w?user=amy&&ssl=true"}]}


def test_upsert_laws(spark, sf001):
    rows = read_source(spark, sf001, "project_costs")
    one_by_one = upserts.cost_line_store(spark, scratch())
    one_by_one.apply(rows, deliveries_per_merge=200)
    at_once = upserts.cost_line_store(spark, scratch())
    at_once.apply(rows, deliveries_per_merge=100000)
    a = sorted(map(tuple, upserts.current_cost_lines(one_by_one).collect()), key=repr)
    b = sorted(map(tuple, upserts.current_cost_lines(at_once).collect()), key=repr)
    assert a == b
    records = list(one_by_one.log.records)
    assert one_by_one.apply(rows) == 0 and one_by_one.log.records == records
    assert one_by_one.rejects().count() == at_once.rejects().count() > 0


def test_upsert_takes_rows_that_join_an_applied_day_late(spark):
    rows = working_day()
    store = upserts.cost_line_store(spark, scratch())
    store.apply(read_source(spark, write_sources(spark, rows), "project_costs"))
    land(rows, "project_costs", cost_id="CL-2")
    land(rows, "project_costs", actual_cost_myr=-1.0)
    late = read_source(spark, write_sources(spark, rows), "project_costs")
    assert (store.apply(late), store.apply(late)) == (1, 0)
    assert [r["cost_id"] for r in upserts.current_cost_lines(store).collect()] == ["CL-2"]
    assert [r["cost_id"] for r in store.rejects().collect()] == ["CL-1"]


def test_keys_do_not_depend_on_partition_count(spark, sf001):
    def keys():
        star = load_star_schema(spark, sf001)
        return sorted(map(tuple, star.table("fact_project_costs").select("cost_key", "project_key", "date_key").collect()))

    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        few = keys()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    many = keys()
    assert few == many
    assert [k[0] for k in many] == list(range(1, len(many) + 1))


def test_plans_stay_on_the_jvm_without_cartesian_products(spark, sf001):
    star = load_star_schema(spark, sf001)
    frames = [star.table("fact_project_costs"), views.project_delay_risk(star), reports.delay_risk_history(star)]
    for df in frames:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_measures_group_by_any_columns(spark, sf001):
    star = load_star_schema(spark, sf001)
    by_weather = reports.peak_progress_by(star.table("fact_project_progress"), ["weather"]).collect()
    assert len(by_weather) == star.table("fact_project_progress").select("weather").distinct().count()
    by_sev = {r["severity"]: r["reportable_incidents"]
              for r in reports.reportable_incidents_by(star.table("fact_safety_incidents"), ["severity"]).collect()}
    assert sum(by_sev.values()) == star.table("fact_safety_incidents").filter("reportable").count()


def test_upsert_resumes_after_the_last_applied_delivery(spark, sf001):
    rows = read_source(spark, sf001, "projects")
    days = sorted(r["d"] for r in rows.select(F.to_date("received_at").alias("d")).distinct().collect())
    stopped = upserts.project_store(spark, scratch())
    stopped.apply(rows.filter(F.to_date("received_at") <= days[len(days) // 2]))
    applied = len(stopped.log.applied())
    assert stopped.apply(rows) == len(days) - applied
    fresh = upserts.project_store(spark, scratch())
    fresh.apply(rows, deliveries_per_merge=1000)
    a = sorted(map(tuple, upserts.current_projects(stopped).collect()), key=repr)
    b = sorted(map(tuple, upserts.current_projects(fresh).collect()), key=repr)
    assert a == b


def test_csv_sources_build_the_same_star(spark, sf001):
    parquet = read_sources(spark, sf001)
    folder = scratch()
    for name, df in parquet.items():
        write_csv(df, f"{folder}/{name}.csv")
    a, b = build_star_schema(parquet), build_star_schema(read_sources(spark, folder, "csv"))
    for table in ("dim_project", "fact_project_costs", "fact_safety_incidents", "dim_date"):
        assert sorted(map(tuple, a.table(table).collect()), key=repr) == sorted(
            map(tuple, b.table(table).collect()), key=repr)


def test_any_text_survives_the_csv_round_trip(spark):
    texts = [None, "", " a ", 'q"uo"te', "back\\slash\\", 'both\\"', "a,b", "l\nb", "c\rr", "w\r\nx", '""', "#c", "\n", " "]
    frame = spark.createDataFrame([(k, t, t) for k, t in enumerate(texts)], "k int, a string, b string")
    folder = scratch()
    assert export_csv(spark, {"t": frame}, folder).first()["rows"] == len(texts)
    back = read_csv(spark, f"{folder}/t", frame.schema).orderBy("k").collect()
    assert [tuple(r) for r in back] == [(k, t, t) for k, t in enumerate(texts)]


def test_plain_csv_files_bind_by_name_and_keep_their_order(spark, tmp_path):
    rows = working_day()
    for name, schema in SOURCE_SCHEMAS.items():
        columns = [c for c in reversed(schema.fieldNames()) if c not in ("src_file", "src_line", "received_at")]
        row = rows[name][0]
        frame = spark.createDataFrame([tuple("" if c == "client_name" else str(row[c]) for c in columns)], ", ".join(f"{c} string" for c in columns))
        write_csv(frame.withColumn("unknown", F.lit("a,b")).coalesce(1), str(tmp_path / f"{name}.csv"))
    (tmp_path / "materials.csv").rename(tmp_path / "elsewhere.csv")
    with pytest.raises(MissingSourceError, match="materials"):
        read_csv_sources(spark, str(tmp_path))
    (tmp_path / "elsewhere.csv").rename(tmp_path / "materials.csv")

    versions = tmp_path / "versions"
    (versions / "projects.csv").mkdir(parents=True)
    header = "status,budget_myr,project_id,project_name,project_type,start_date,planned_end_date,client_name"
    (versions / "projects.csv" / "b.csv").write_text(f'{header}\nfirst,1,P,"two\nlines",,,,""\nlast,2.5,P," x ",,,,\n')
    (versions / "projects.csv" / "a.csv").write_text(f"{header}\nolder,3,P,,,,,\n")
    found = keep_last(read_csv_source(spark, str(versions), "projects"), ["project_id"]).first()
    assert (found["status"], found["budget_myr"], found["project_name"], found["client_name"]) == ("last", 2.5, " x ", None)
    (versions / "projects.csv" / "c.csv").write_text(f"{header}\nbad,1o,P,,,,,\n")
    with pytest.raises(MalformedSourceError, match="1 in budget_myr"):
        read_csv_source(spark, str(versions), "projects")

    star, plain = (build_star_schema(read(spark, folder)) for read, folder in (
        (read_sources, write_sources(spark, rows)), (read_csv_sources, str(tmp_path))))
    same = [[tuple(r) for r in reports.executive_overview(s).collect()] for s in (star, plain)]
    assert same[0] == same[1]
