"""Weekly incident counts that become final when a week closes.

A week counts, for each incident, the last version received before the week closed.  A
correction that moves an incident after its old week closed therefore leaves it in both
weeks.  The state store keeps one version per incident and week of arrival: the last one in
source order.  That is enough to state what every week counts, whatever the order and the
micro-batches in which files are read.  State is kept for good, since an incident can be
corrected at any time; it grows with the number of incidents, not of their versions.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from starworks.functions.dates import iso_week_start, parse_date, utc_date
from starworks.operators.cleanse import flag_invalid
from starworks.plans.warehouse import PARSED_DATE, incidents_invalid
from starworks.streaming.keep_last import DeltaSpec

INCIDENT_SPEC = DeltaSpec(
    key="incident_id",
    groups=(("week_start", T.DateType()), ("severity", T.StringType())),
    measures=("reportable",),
)
VERSIONS = T.StructType([T.StructField("versions", T.StringType())])


def timely_versions(rows: DataFrame, lateness_days: int) -> DataFrame:
    """Incident rows received before their own week closed, with the earliest week that was
    still open then (``open_week``).  Rows without a date have no week and stay; rows
    without a time of receipt are left out."""
    open_days = F.make_interval(days=F.lit(7 + lateness_days))
    just_before = F.col("received_at") - open_days - F.expr("INTERVAL '0.000001' SECOND")
    dated = rows.withColumn(PARSED_DATE, parse_date("incident_date"))
    return (
        dated.withColumn("week_start", iso_week_start(PARSED_DATE))
        .withColumn("open_week", F.date_add(iso_week_start(utc_date(just_before)), 7))
        .filter(F.col("open_week").isNotNull() & F.coalesce(F.col("week_start") >= F.col("open_week"), F.lit(True)))
        .select(
            "incident_id", F.coalesce("src_file", F.lit("")).alias("src_file"),
            F.coalesce("src_line", F.lit(0)).alias("src_line"),
            F.col("open_week").cast("string").alias("open_week"), F.col("week_start").cast("string").alias("week_start"),
            (~flag_invalid(incidents_invalid())).alias("valid"), "severity",
            F.coalesce("reportable", F.lit(False)).cast("int").alias("reportable"),
        )
    )


def counted_weeks(versions: dict[str, list]) -> set[tuple]:
    """(week, severity, reportable) for each week that counts the incident.

    ``versions`` maps an open week to the last version that arrived while it was the earliest
    open one: [src_file, src_line, week, valid, severity, reportable].
    """
    counted = set()
    for week in {v[2] for v in versions.values() if v[2]}:
        last = max((v for opened, v in versions.items() if opened <= week), key=lambda v: (v[0], v[1]))
        if last[2] == week and last[3]:
            counted.add((week, last[4], last[5]))
    return counted


def _update(_key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    versions = json.loads(state.get[0]) if state.exists else {}
    before = counted_weeks(versions)
    for batch in batches:
        last = batch.sort_values(["src_file", "src_line"], kind="stable").drop_duplicates("open_week", keep="last")
        for r in last.itertuples(index=False):
            seen = versions.get(r.open_week)
            if seen is None or (seen[0], seen[1]) < (r.src_file, int(r.src_line)):
                week, severity = (None if pd.isna(x) else x for x in (r.week_start, r.severity))
                versions[r.open_week] = [r.src_file, int(r.src_line), week, bool(r.valid), severity, int(r.reportable)]
    state.update((json.dumps(versions),))
    after = counted_weeks(versions)
    changes = [(sign, *c) for sign, some in ((-1, before - after), (1, after - before)) for c in some]
    if changes:
        yield pd.DataFrame(
            [(dt.date.fromisoformat(week), severity, sign, sign * reportable) for sign, week, severity, reportable in changes],
            columns=INCIDENT_SPEC.delta_schema.fieldNames(),
        )


def weekly_changes(stream: DataFrame, lateness_days: int) -> DataFrame:
    """The stream of changes to the weekly counts."""
    return timely_versions(stream, lateness_days).groupBy("incident_id").applyInPandasWithState(
        _update, INCIDENT_SPEC.delta_schema, VERSIONS, "update", GroupStateTimeout.NoTimeout
    )
