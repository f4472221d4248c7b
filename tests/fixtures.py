"""One working day on a made-up building site, as source tables.

``working_day()`` has one valid row in each source, and every reference in it resolves.
Tests change or repeat rows of it.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from starworks.sources.schemas import SOURCE_SCHEMAS

#: Business values of each source's row, in the order of its declared columns.
FOOTBRIDGE = {
    "projects": ("PRJ-A", "Harbour Footbridge", "Infrastructure", "At Risk", "2024-03-11", "2025-11-28", 480_000.0, "Port Office"),
    "sites": ("ST-4", "PRJ-A", "North Abutment", "Kuching", "Sarawak", 1.5533, 110.3592, 0.75),
    "contractors": ("CT-7", "Tidewater Piling", "Marine Works", "G5", 71.0),
    "workers": ("WK-31", "Nadia", "CT-7", "Rigger", "Semi-skilled", "Contract"),
    "equipment": ("EQ-9", "Barge Crane", "Crane", "Hoistwell", "BC-40", "Leased", "In Use", 212.5),
    "materials": ("MT-2", "Sheet Pile", "Steel", "piece", 530.0, "Delta Steel"),
    "daily_progress": ("RP-1", "PRJ-A", "2025-04-16", 42.5, 39.0, 6.0, 17, "Windy", 4.25),
    "project_costs": ("CL-1", "PRJ-A", "CT-7", "MT-2", "2025-04-16", "Material", 7_250.0, 6_800.4, 12.5),
    "equipment_usage": ("US-1", "PRJ-A", "EQ-9", "2025-04-16", 5.5, 1.5, 8.0, 33.3, 45.9),
    "safety_incidents": ("IN-1", "PRJ-A", "ST-4", "CT-7", "WK-31", "2025-04-16", "Falling Object", "Moderate", 2, 310.0, True),
}


def _landed(source: str, values: tuple, line: int) -> dict:
    at = dt.datetime(2025, 4, 17, 5, 30, tzinfo=dt.timezone.utc)
    return dict(zip(SOURCE_SCHEMAS[source].fieldNames(), (*values, f"{source}-20250417.csv", line, at)))


def working_day() -> dict[str, list[dict]]:
    return {source: [_landed(source, values, 1)] for source, values in FOOTBRIDGE.items()}


def land(rows: dict, source: str, **changes) -> dict:
    """Append the source's first row with ``changes``, one line after the last."""
    row = rows[source][0] | {"src_line": 1 + max(r["src_line"] for r in rows[source])} | changes
    rows[source].append(row)
    return row


def write_sources(spark, rows: dict[str, list[dict]], folder: str | None = None) -> str:
    """Write each source as ``<folder>/<name>.parquet`` and return the folder."""
    folder = folder or tempfile.mkdtemp(prefix="run-")
    for name, schema in SOURCE_SCHEMAS.items():
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows[name]]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder
