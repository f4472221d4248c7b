"""Hand-computed cases on small built tables."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest

from fixtures import land, working_day, write_sources
from starworks.functions.dates import parse_date
from starworks.operators.cleanse import keep_last
from starworks.operators.keys import UnresolvedKeyError
from starworks.operators.quality import QualityGateError, enforce
from starworks.plans import reports, views
from starworks.plans.quality_rules import QualitySettings, batch_accounting, evaluate_rules
from starworks.plans.warehouse import FACT_ROW_KEYS, load_star_schema
from starworks.sources.raw import MissingSourceError, read_sources


def star_of(spark, rows):
    return load_star_schema(spark, write_sources(spark, rows))


def collect(df):
    return [r.asDict() for r in df.collect()]


FIGURES = [
    ("fact_project_progress", "schedule_variance_pct", "-3.50"),
    ("fact_project_progress", "completion_ratio", "0.3900"),
    ("fact_project_costs", "budget_variance_myr", "449.60"),
    ("fact_equipment_usage", "utilization_pct", "68.75"),
]
VIEW_FIGURES = [
    (views.project_progress_summary, "total_delay_hours", Decimal("4.25")),
    (views.budget_vs_actual, "budget_consumed_pct", Decimal("1.42")),
    (views.equipment_utilization, "total_idle_hours", Decimal("1.50")),
    (views.material_consumption, "realized_unit_cost_myr", Decimal("544.03")),
    (views.safety_incident_summary, "reportable_incidents", 1),
    (views.project_delay_risk, "delay_risk", "Low"),
]


def test_figures_of_a_working_day(spark):
    star = star_of(spark, working_day())
    assert [(t, c, str(star.table(t).first()[c])) for t, c, _ in FIGURES] == FIGURES
    assert [(v, c, v(star).first()[c]) for v, c, _ in VIEW_FIGURES] == VIEW_FIGURES


def test_a_day_that_lands_again_changes_nothing(spark):
    rows = working_day()
    for source in rows:
        rows[source] *= 3
    counts = {r["table_name"]: r["rows"] for r in star_of(spark, rows).checked_counts().collect()}
    assert {n for t, n in counts.items() if t.endswith("_rejects")} == {0}
    assert {n for t, n in counts.items() if not t.endswith("_rejects")} == {1}


def test_each_fact_keeps_its_invalid_rows_apart_with_a_reason(spark):
    rows = working_day()
    land(rows, "daily_progress", report_date="2025-04-18", planned_progress_pct=-0.5)
    land(rows, "project_costs", cost_id="CL-2", planned_cost_myr=-12.0)
    land(rows, "equipment_usage", usage_id="US-2", idle_hours=-0.25)
    land(rows, "safety_incidents", incident_id="IN-2", medical_cost_myr=-0.01)
    star = star_of(spark, rows)
    for fact in FACT_ROW_KEYS:
        rejected = collect(star.rejected(fact))
        assert star.table(fact).count() == 1 and len(rejected) == 1 and rejected[0]["reject_reason"], fact
    accounting = collect(batch_accounting(star))[0]
    assert (accounting["input_rows"], accounting["accepted_rows"], accounting["rejected_rows"]) == (14, 10, 4)


def test_the_gate_names_every_failed_rule(spark):
    report = evaluate_rules(star_of(spark, working_day()), QualitySettings(reject_threshold=0.0))
    with pytest.raises(QualityGateError, match="reject_ratio_below_threshold"):
        enforce(report)


def test_only_a_material_may_be_missing_from_its_dimension(spark):
    rows = working_day()
    rows["project_costs"][0]["material_id"] = "MT-unlisted"
    assert star_of(spark, rows).table("fact_project_costs").first()["material_key"] is None
    rows["project_costs"][0]["contractor_id"] = "CT-unlisted"
    with pytest.raises(UnresolvedKeyError, match="fact_project_costs"):
        star_of(spark, rows).checked_counts()


def test_last_version_decides(spark):
    rows = working_day()
    land(rows, "project_costs", actual_cost_myr=-5.0)  # a later, invalid correction
    star = star_of(spark, rows)
    assert star.table("fact_project_costs").count() == 0 and star.rejected("fact_project_costs").count() == 1
    rows = working_day()
    rows["project_costs"][0]["actual_cost_myr"] = -5.0
    land(rows, "project_costs", actual_cost_myr=900.0)  # a later, valid correction
    star = star_of(spark, rows)
    assert star.table("fact_project_costs").count() == 1 and star.rejected("fact_project_costs").count() == 0
    acct = collect(batch_accounting(star))[0]
    assert acct["accepted_rows"] == 11 and acct["rejected_rows"] == 0


def test_two_bad_dates_of_one_project_give_one_reject(spark):
    rows = working_day()
    rows["daily_progress"][0]["report_date"] = "02/01/2025"
    land(rows, "daily_progress", report_date="2025-02-30")
    star = star_of(spark, rows)
    assert star.rejected("fact_project_progress").count() == 1


def test_progress_bounds(spark):
    rows = working_day()
    rows["daily_progress"] = []
    for i, value in enumerate([0.0, 100.0, 100.004, None], start=1):
        base = working_day()["daily_progress"][0]
        base.update(report_date=f"2025-01-0{i}", actual_progress_pct=value, src_line=i)
        rows["daily_progress"].append(base)
    star = star_of(spark, rows)
    kept = sorted(r["actual_progress_pct"] for r in collect(star.table("fact_project_progress")))
    assert kept == [Decimal("0.00"), Decimal("100.00")]
    assert star.rejected("fact_project_progress").count() == 2


@pytest.mark.parametrize(
    "operating,available,expected",
    [(8.0, 0.0, "0.00"), (8.0, None, "0.00"), (12.0, 8.0, "100.00"), (1.0, 32.0, "3.12")],
)
def test_utilization_edges(spark, operating, available, expected):
    rows = working_day()
    rows["equipment_usage"][0].update(operating_hours=operating, available_hours=available)
    got = collect(star_of(spark, rows).table("fact_equipment_usage"))[0]["utilization_pct"]
    assert got == Decimal(expected)


def test_calendar_and_dates_of_rejected_rows(spark):
    rows = working_day()
    land(rows, "project_costs", cost_id="K2", cost_date="2025-12-29", actual_cost_myr=-1.0)
    star = star_of(spark, rows)
    cal = {r["date_key"]: r for r in collect(star.table("dim_date"))}
    d = cal[20251229]
    assert (d["year"], d["week_of_year"], d["month_name"], d["day_of_week"], d["is_weekend"]) == (
        2025, 1, "December", "Monday", False)
    assert cal[20250416]["full_date"] == dt.date(2025, 4, 16)


def test_each_date_text_is_parsed_once(spark):
    plan = star_of(spark, working_day()).table("dim_date")._jdf.queryExecution().optimizedPlan().toString()
    assert "RLIKE" in plan and "RLIKE" not in plan[plan.rindex("Aggregate"):].split("\n", 1)[1]


def test_only_whole_calendar_dates_parse(spark):
    texts = ["2024-02-29", "2023-02-29", "2024-02-29\n", " 2024-02-29", "2024-2-29", "+2024-02-29", "2024-02-29T00", "", None]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    assert [tuple(r) for r in rows.select("k", parse_date("t")).filter(parse_date("t").isNotNull()).collect()] == [(0, dt.date(2024, 2, 29))]


def test_surrogate_keys_follow_text_order(spark):
    rows = working_day()
    land(rows, "projects", project_id="PRJ-A2")
    land(rows, "projects", project_id="PRJ-A10")
    keys = {r["project_id"]: r["project_key"] for r in collect(star_of(spark, rows).table("dim_project"))}
    assert keys == {"PRJ-A": 1, "PRJ-A10": 2, "PRJ-A2": 3}


def test_peak_versus_latest_progress(spark):
    rows = working_day()
    rows["daily_progress"][0].update(actual_progress_pct=50.0, planned_progress_pct=50.0)
    land(rows, "daily_progress", report_date="2025-04-17", actual_progress_pct=40.0, planned_progress_pct=50.0)
    star = star_of(spark, rows)
    assert collect(views.project_progress_summary(star))[0]["actual_progress_pct"] == Decimal("50.00")
    assert collect(views.project_delay_risk(star))[0]["actual_progress_pct"] == Decimal("40.00")


@pytest.mark.parametrize(
    "planned,delay,risk",
    [(49.0, 0.0, "High"), (44.0, 0.0, "Medium"), (43.99, 0.0, "Low"),
     (39.0, 500.0, "High"), (39.0, 250.0, "Medium"), (39.0, 249.99, "Low")],
)
def test_delay_risk_thresholds(spark, planned, delay, risk):
    rows = working_day()
    rows["daily_progress"][0].update(planned_progress_pct=planned, delay_hours=delay)
    assert collect(views.project_delay_risk(star_of(spark, rows)))[0]["delay_risk"] == risk


def test_zero_budget_and_zero_quantity_give_null(spark):
    rows = working_day()
    rows["projects"][0]["budget_myr"] = 0.0
    rows["project_costs"][0]["quantity"] = 0.0
    star = star_of(spark, rows)
    assert collect(views.budget_vs_actual(star))[0]["budget_consumed_pct"] is None
    assert collect(views.material_consumption(star))[0]["realized_unit_cost_myr"] is None


def test_projects_sharing_a_name_merge_by_name_only(spark):
    rows = working_day()
    land(rows, "projects", project_id="P2")
    for src in ("daily_progress", "equipment_usage", "safety_incidents"):
        land(rows, src, project_id="P2", **({"usage_id": "U2"} if src == "equipment_usage" else {}),
            **({"incident_id": "I2"} if src == "safety_incidents" else {}))
    land(rows, "project_costs", cost_id="K2", project_id="P2")
    star = star_of(spark, rows)
    assert views.project_progress_summary(star).count() == 2
    assert views.budget_vs_actual(star).count() == 2
    assert views.project_delay_risk(star).count() == 2
    assert collect(views.equipment_utilization(star))[0]["total_operating_hours"] == Decimal("11.00")
    assert collect(views.safety_incident_summary(star))[0]["incident_count"] == 2
    assert collect(views.material_consumption(star))[0]["quantity_consumed"] == Decimal("25.00")


def test_one_reject_in_twenty_rows_fails_the_gate(spark):
    rows = working_day()
    for i in range(2, 12):
        land(rows, "workers", worker_id=f"W{i}")
    rows["project_costs"][0]["actual_cost_myr"] = -1.0
    star = star_of(spark, rows)
    acct = collect(batch_accounting(star))[0]
    assert acct["input_rows"] == 20 and acct["rejected_rows"] == 1
    rule = {r["rule"]: r for r in collect(evaluate_rules(star))}["reject_ratio_below_threshold"]
    assert rule["passed"] is False and rule["failed_rows"] == 1


def test_zero_threshold_always_fails(spark):
    rules = {r["rule"]: r for r in collect(evaluate_rules(star_of(spark, working_day()), QualitySettings(reject_threshold=0.0)))}
    assert rules["reject_ratio_below_threshold"]["passed"] is False


class _Tables:
    """A star exposing only finished tables, as a published batch does."""

    def __init__(self, tables):
        self._t = tables

    def table(self, name):
        return self._t[name]


def test_rules_count_cells_and_surplus_rows(spark):
    star = star_of(spark, working_day())
    tables = dict(star.tables)
    bad = tables["fact_project_progress"].selectExpr(
        "progress_key", "project_key", "date_key", "cast(120 as decimal(6,2)) as planned_progress_pct",
        "cast(-1 as decimal(6,2)) as actual_progress_pct", "schedule_variance_pct", "completion_ratio",
        "work_completed_qty", "workers_on_site", "weather", "delay_hours")
    tables["fact_project_progress"] = bad.unionByName(bad)
    shim = _Tables(tables)
    shim.sources = star.sources
    shim.rejected = star.rejected
    rules = {r["rule"]: r for r in collect(evaluate_rules(shim))}
    assert rules["unique_project_date"]["failed_rows"] == 1
    assert rules["progress_in_range"]["failed_rows"] == 4


def test_natural_and_surrogate_paths_agree(spark, sf001):
    star = load_star_schema(spark, sf001)
    published = _Tables(star.tables)
    for view in views.VIEWS.values():
        a = sorted(map(tuple, view(star).collect()), key=repr)
        b = sorted(map(tuple, view(published).collect()), key=repr)
        assert a == b, view.__name__
    for name in ("monthly_cost", "incidents_by_trade", "equipment_distinct_per_project_month", "delay_risk_history"):
        fn = reports.REPORTS[name]
        assert sorted(map(tuple, fn(star).collect()), key=repr) == sorted(map(tuple, fn(published).collect()), key=repr)


def test_missing_sources_are_all_named(spark, tmp_path):
    with pytest.raises(MissingSourceError) as err:
        read_sources(spark, str(tmp_path))
    assert "projects" in str(err.value) and "safety_incidents" in str(err.value)


def test_rows_are_deduplicated_by_the_end_of_their_key_first(spark):
    rows = spark.createDataFrame(
        [("USG-0001-00000001", "a", 1, 10), ("USG-0002-00000001", "a", 2, 20), ("USG-0001-00000001", "b", 1, 30), (None, "a", 3, 40), (None, "a", 4, 50)],
        "id string, src_file string, src_line int, value int")
    last = keep_last(rows, ["id"])
    assert {(r["id"], r["value"]) for r in last.collect()} == {("USG-0001-00000001", 30), ("USG-0002-00000001", 20), (None, 50)}
    plan = last._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Aggregate \[_groupingexpression#\d+, id#|Aggregate \[right\(", plan)
