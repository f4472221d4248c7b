"""Keyed tables that grow by appended changes and are merged when read.

A delivery adds one part with the last version of each row it brings, and then one record to
the log.  The record is the commit point: parts without one are never read, so a stopped job
leaves the tables as they were and a rerun goes on after the last recorded delivery.  The
current rows are the last versions by source position over all parts, so neither the cut
into deliveries nor their order matters, and a repeated delivery changes nothing.

Writing costs as much as the delivery is large, not the table.  From time to time the parts
are merged into one (``compact``), so that readers never have many to merge.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starworks.operators.cleanse import keep_last
from starworks.operators.quality import union_all

LOG_SCHEMA = (
    "number int, deliveries array<struct<delivery: string, fingerprint: string>>, part string, "
    "tables array<string>, compacted boolean, committed_at timestamp"
)
#: Parts of a table beyond which a delivery is followed by a merge of them.
COMPACT_AFTER = 40
#: Tables of one part that are written at the same time.
WRITERS = 8


@dataclass(frozen=True)
class Delivery:
    name: str
    fingerprint: str
    tables: tuple[str, ...]


class ChangeLog:
    """Tables under ``root``; ``keys`` has the key columns of each, or none for plain lists."""

    def __init__(self, spark: SparkSession, root: str, keys: Mapping[str, Sequence[str]]):
        self.spark, self.root, self.keys = spark, root.rstrip("/"), keys
        self.records = self._read()

    def _read(self) -> list:
        """All records, oldest first: one per part.  A log has one writer at a time."""
        try:
            log = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/log")
            return sorted(log.collect(), key=lambda r: r["number"])
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def applied(self) -> dict[str, str]:
        """Delivery -> fingerprint of its rows when it was last applied."""
        return {d["delivery"]: d["fingerprint"] for r in self.records for d in r["deliveries"]}

    def _parts(self, table: str) -> list[str]:
        parts: list[str] = []
        for record in self.records:
            if table in record["tables"]:
                parts = [*([] if record["compacted"] else parts), f"{self.root}/parts/{record['part']}/{table}"]
        return parts

    def changes(self, table: str) -> DataFrame | None:
        """Rows of all parts of a table, or None while it has none."""
        parts = self._parts(table)
        return self.spark.read.parquet(*parts) if parts else None

    def current(self, table: str) -> DataFrame | None:
        """The last version of each row; lists are returned whole."""
        rows = self.changes(table)
        return keep_last(rows, self.keys[table]) if rows is not None and self.keys[table] else rows

    def pending(self, sources: Mapping[str, DataFrame], delivery: Column) -> list[Delivery]:
        """The deliveries in ``sources`` whose rows have not been applied as they are now.

        ``delivery`` names the delivery of a row.  One with late additions is pending again.
        """
        counted = union_all([
            df.groupBy(delivery.cast("string").alias("delivery"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64("src_file", "src_line").cast("decimal(38,0)")).alias("sum"))
            .select("delivery", F.lit(name).alias("source"), F.concat_ws(":", "rows", "sum").alias("mark"))
            for name, df in sources.items()
        ])
        merged = counted.groupBy("delivery").agg(F.sort_array(F.collect_list(F.struct("source", "mark"))).alias("found"))
        applied = self.applied()
        found = [
            Delivery(r["delivery"], ",".join(f"{s['source']}={s['mark']}" for s in r["found"]), tuple(s["source"] for s in r["found"]))
            for r in merged.collect()
        ]
        return sorted((d for d in found if applied.get(d.name) != d.fingerprint), key=lambda d: d.name)

    def append(self, deliveries: Sequence[Delivery], tables: Mapping[str, DataFrame], compacted: bool = False) -> None:
        """Write the tables of one part and record it with the deliveries that it holds."""
        part = uuid.uuid4().hex
        write = lambda item: item[1].write.parquet(f"{self.root}/parts/{part}/{item[0]}")
        with ThreadPoolExecutor(WRITERS) as writers:
            list(writers.map(write, tables.items()))
        held = [(d.name, d.fingerprint) for d in deliveries]
        record = (1 + len(self.records), held, part, list(tables), compacted, dt.datetime.now(dt.timezone.utc))
        added = self.spark.createDataFrame([record], LOG_SCHEMA).coalesce(1)
        added.write.mode("append").parquet(f"{self.root}/log")
        self.records = [*self.records, *added.collect()]
        if not compacted and any(len(self._parts(t)) > COMPACT_AFTER for t in tables):
            self.compact()

    def compact(self) -> None:
        """Merge the parts of each table into one."""
        self.append([], {t: rows for t in self.keys if (rows := self.current(t)) is not None}, compacted=True)
