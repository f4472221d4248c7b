"""Cost control reports on hand-computed rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fixtures import land, working_day, write_sources
from starworks.plans.cost_control import contractor_cost_overrun, cost_forecast_at_completion, equipment_idle_cost


def test_overruns_idle_hours_and_forecasts(spark):
    rows = working_day()
    land(rows, "contractors", contractor_id="CT-8")
    land(rows, "project_costs", cost_id="CL-2", planned_cost_myr=100.0, actual_cost_myr=130.25)
    land(rows, "project_costs", cost_id="CL-3", planned_cost_myr=None, actual_cost_myr=9.0)
    land(rows, "project_costs", cost_id="CL-4", cost_date="2025-04-17", planned_cost_myr=0.0, actual_cost_myr=5.0)
    land(rows, "equipment_usage", usage_id="US-2", idle_hours=0.25)
    land(rows, "equipment_usage", usage_id="US-3", usage_date="2025-05-02", idle_hours=None)
    land(rows, "projects", project_id="PRJ-B", budget_myr=None)
    root = write_sources(spark, rows)

    overruns = {r["contractor_id"]: tuple(r)[2:] for r in contractor_cost_overrun(spark, root).collect()}
    assert overruns == {"CT-7": (4, 2, Decimal("35.25")), "CT-8": (0, 0, Decimal("0.00"))}
    idle = {(r["year"], r["month"]): (r["idle_hours"], r["idle_cost_myr"]) for r in equipment_idle_cost(spark, root).collect()}
    assert idle == {(2025, 4): (Decimal("1.75"), Decimal("371.88")), (2025, 5): (Decimal("0.00"), Decimal("0.00"))}
    found = {r["project_id"]: tuple(r)[1:] for r in cost_forecast_at_completion(spark, root).collect()}
    # Spent by the report's date: 6,800.40 + 130.25 + 9.00 at 39 % of the work.
    assert found["PRJ-A"] == (
        Decimal("480000.00"), dt.date(2025, 4, 16), Decimal("39.00"), Decimal("6939.65"), Decimal("187200.00"),
        187200 / 6939.65, Decimal("17793.97"), Decimal("462206.03"),
    )
    assert found["PRJ-B"] == (None,) * 8
