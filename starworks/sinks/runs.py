"""Append-only run history.

A run appends one event per state change (RUNNING, then SUCCESS or FAILED) as a new
file in the run log; nothing is ever updated in place.  The latest state of each run
is a fold over its events.  Settings snapshots are stored without credentials and error
text is cut to 2,000 characters.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUNNING, SUCCESS, FAILED = "RUNNING", "SUCCESS", "FAILED"
MAX_ERROR_CHARS = 2000

# Setting names whose values are credentials and never stored.
_SECRET_NAME = r"(?:password|passwd|pwd|secret|token|credential|private[_-]?key|access[_-]?key|api[_-]?key)"
_SECRET = re.compile(_SECRET_NAME, re.I)
# Credentials inside text: the user part of an address, and ``name=value`` options.
_ADDRESS_USER = re.compile(r"(?<=://)[^/?#\s]*@")
_SECRET_OPTION = re.compile(rf"[\w.-]*{_SECRET_NAME}[\w.-]*\s*[=:]\s*[^&;,\s]*", re.I)

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("event_at", T.TimestampType()),
        T.StructField("source_rows", T.LongType()),
        T.StructField("accepted_rows", T.LongType()),
        T.StructField("rejected_rows", T.LongType()),
        T.StructField("reject_ratio", T.DoubleType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("config_snapshot", T.StringType()),
    ]
)


def credential_free(settings: Mapping) -> dict:
    """A copy of nested settings without any value whose name marks a credential, and
    without the credentials that addresses and option texts carry."""
    return {k: _clean(v) for k, v in settings.items() if not _SECRET.search(str(k))}


def _clean(value):
    if isinstance(value, Mapping):
        return credential_free(value)
    if isinstance(value, (list, tuple, set)):
        return [_clean(v) for v in value]
    if isinstance(value, str):
        return _SECRET_OPTION.sub("", _ADDRESS_USER.sub("", value))
    return value


class RunLog:
    """The append-only run log under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _append(self, row: tuple) -> None:
        self.spark.createDataFrame([row], EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(self.folder)

    def start(self, run_id: str, settings: Mapping) -> None:
        snapshot = json.dumps(credential_free(settings), sort_keys=True, default=str)
        self._append((run_id, RUNNING, _now(), None, None, None, None, None, snapshot))

    def succeed(self, run_id: str, source_rows: int, accepted_rows: int, rejected_rows: int, reject_ratio: float) -> None:
        self._append((run_id, SUCCESS, _now(), int(source_rows), int(accepted_rows), int(rejected_rows),
                      float(reject_ratio), None, None))

    def fail(self, run_id: str, message: str) -> None:
        self._append((run_id, FAILED, _now(), None, None, None, None, str(message)[:MAX_ERROR_CHARS], None))

    def events(self) -> DataFrame:
        return self.spark.read.schema(EVENT_SCHEMA).parquet(self.folder)

    def latest(self) -> DataFrame:
        return latest_runs(self.events())


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def latest_runs(events: DataFrame) -> DataFrame:
    """One row per run with its latest state.  The first terminal event (SUCCESS or
    FAILED) is final: a run never leaves it.  A run without one is RUNNING."""
    terminal = F.col("status").isin(SUCCESS, FAILED)
    first_terminal = F.min_by(
        F.struct("status", "event_at", "source_rows", "accepted_rows", "rejected_rows",
                 "reject_ratio", "error_message"),
        F.when(terminal, F.col("event_at")),
    )
    folded = events.groupBy("run_id").agg(
        F.min(F.when(F.col("status") == RUNNING, F.col("event_at"))).alias("started_at"),
        F.max_by("config_snapshot", F.when(F.col("status") == RUNNING, F.col("event_at"))).alias("config_snapshot"),
        F.count_if(terminal).alias("_terminal"),
        first_terminal.alias("_end"),
    )
    ended = F.col("_terminal") > 0
    success = ended & (F.col("_end.status") == SUCCESS)
    return folded.select(
        "run_id",
        F.when(ended, F.col("_end.status")).otherwise(F.lit(RUNNING)).alias("status"),
        "started_at",
        F.when(ended, F.col("_end.event_at")).alias("ended_at"),
        F.when(success, F.col("_end.source_rows")).alias("source_rows"),
        F.when(success, F.col("_end.accepted_rows")).alias("accepted_rows"),
        F.when(success, F.col("_end.rejected_rows")).alias("rejected_rows"),
        F.when(success, F.round(F.col("_end.reject_ratio"), 6).cast(T.DecimalType(8, 6))).alias("reject_ratio"),
        F.when(ended & ~success, F.substring(F.col("_end.error_message"), 1, MAX_ERROR_CHARS)).alias("error_message"),
        "config_snapshot",
    )
