"""A lasting warehouse that takes deliveries of the ten sources instead of being rebuilt.

Each delivery appends the last version of every row it brings to a change log.  What the
warehouse holds is the star schema over the merged changes, with two differences from a
batch: surrogate keys come from a register, which gives each natural key its number once
and for all, and fact rows wait until every required reference has been delivered.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starworks.functions.dates import calendar_columns, parse_date
from starworks.operators.cleanse import flag_invalid, keep_last
from starworks.operators.keys import number_by_key
from starworks.operators.quality import union_all
from starworks.plans.warehouse import (
    DIMENSION_SPECS,
    FACT_DATE_COLUMNS,
    FACT_KEYS,
    FACT_LOOKUPS,
    FACT_RULES,
    FACT_SOURCES_BY_TABLE,
    PARSED_DATE,
    REJECT_FLAG,
    DimensionSpec,
    StarSchema,
    current_dimension_rows,
)
from starworks.session import scratch_folder
from starworks.sinks.changes import ChangeLog, Delivery
from starworks.sources.raw import read_sources
from starworks.sources.schemas import SOURCE_SCHEMAS

REGISTER, DATES = "key_register", "business_dates"
_SOURCE_KEYS = {spec.source: (spec.natural_key,) for spec in DIMENSION_SPECS.values()} | {
    source: FACT_KEYS[fact] for fact, (source, _reason) in FACT_SOURCES_BY_TABLE.items()
}
_FACT_OF = {source: fact for fact, (source, _reason) in FACT_SOURCES_BY_TABLE.items()}


def utc_month(at: Column | str) -> Column:
    """yyyy-MM of an instant in UTC, whatever the session time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col(at) if isinstance(at, str) else at) / 86400).cast("int"))
    return F.date_format(day, "yyyy-MM")


def required_keys(fact: str) -> list[str]:
    return [DIMENSION_SPECS[dim].surrogate_key for _column, dim, required in FACT_LOOKUPS[fact] if required]


def resolved(fact: str) -> Column:
    """Whether every required reference of a fact row is known."""
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in required_keys(fact)])


class DeliveredStar(StarSchema):
    """The star schema of a ``DeliveredWarehouse`` at one moment."""

    def __init__(self, sources: dict[str, DataFrame], register: DataFrame, dates: DataFrame):
        super().__init__(sources)
        self._register, self._dates = register, dates

    def build_dimension(self, spec: DimensionSpec) -> DataFrame:
        keys = self._register.filter(F.col("dimension") == spec.table)
        rows = current_dimension_rows(self.sources[spec.source], spec)
        return rows.join(keys, rows[spec.natural_key].eqNullSafe(keys["natural_key"])).select(
            F.col("number").alias(spec.surrogate_key), *spec.columns
        )

    def build_date_dimension(self) -> DataFrame:
        return self._dates.select("day").distinct().select(*calendar_columns("day"))

    def build_fact(self, fact: str) -> DataFrame:
        return super().build_fact(fact).filter(resolved(fact))

    def waiting(self, fact: str) -> DataFrame:
        """Accepted fact rows that a missing required reference holds back."""
        return super().build_fact(fact).filter(~resolved(fact))

    def analysis_fact(self, fact: str, resolve: bool = False) -> DataFrame:
        return super().analysis_fact(fact, resolve=True).filter(resolved(fact))


class DeliveredWarehouse:
    """The lasting warehouse in the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log = ChangeLog(spark, root, {**_SOURCE_KEYS, REGISTER: (), DATES: ()})

    def apply(self, sources: Mapping[str, DataFrame], delivery: Column) -> int:
        """Apply the deliveries that ``delivery`` cuts ``sources`` into, in the order of their
        names, but for those already applied.  Returns how many were applied."""
        pending = self.log.pending(sources, delivery)
        for one in pending:
            rows = {name: sources[name].filter(delivery.cast("string").eqNullSafe(F.lit(one.name))) for name in one.tables}
            self.log.append([one], self._changes(one, rows))
        return len(pending)

    def _changes(self, delivery: Delivery, rows: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        out, dates = {}, []
        for name, df in rows.items():
            if name in _FACT_OF:
                df = df.withColumn(PARSED_DATE, parse_date(FACT_DATE_COLUMNS[name]))
                dates.append(df.select(F.col(PARSED_DATE).alias("day")).filter("day IS NOT NULL"))
            last = keep_last(df, _SOURCE_KEYS[name])
            out[name] = last.withColumn(REJECT_FLAG, flag_invalid(FACT_RULES[_FACT_OF[name]]())) if name in _FACT_OF else last
        if dates:
            out[DATES] = union_all(dates).distinct()
        masters = [spec for spec in DIMENSION_SPECS.values() if spec.source in rows]
        if masters:
            out[REGISTER] = self._new_keys(masters, rows)
        return out

    def _new_keys(self, masters: list[DimensionSpec], rows: Mapping[str, DataFrame]) -> DataFrame:
        """(dimension, natural_key, number) for natural keys that have no number yet."""
        found = union_all([
            rows[spec.source].select(F.lit(spec.table).alias("dimension"), F.col(spec.natural_key).alias("natural_key")).distinct()
            for spec in masters
        ])
        known, highest = self.log.changes(REGISTER), {}
        if known is not None:
            highest = dict(known.groupBy("dimension").agg(F.max("number")).collect())
            same = (F.col("new.dimension") == F.col("known.dimension")) & F.col("new.natural_key").eqNullSafe(F.col("known.natural_key"))
            found = found.alias("new").join(known.alias("known"), same, "left_anti")
        new = {r["dimension"] for r in found.select("dimension").distinct().collect()}
        numbered = [
            number_by_key(found.filter(F.col("dimension") == table), "natural_key", "number")
            .select("dimension", "natural_key", (F.col("number") + highest.get(table, 0)).cast("int").alias("number"))
            for table in sorted(new)
        ]
        return union_all(numbered) if numbered else found.select("dimension", "natural_key", F.lit(0).alias("number"))

    def rejects(self, fact: str) -> DataFrame | None:
        """The invalid rows of all deliveries, corrected since or not."""
        source, reason = FACT_SOURCES_BY_TABLE[fact]
        rows = self.log.changes(source)
        return None if rows is None else rows.filter(REJECT_FLAG).select(
            *SOURCE_SCHEMAS[source].fieldNames(), F.lit(reason).alias("reject_reason")
        )

    def star(self) -> DeliveredStar:
        """All dimensions and facts after the last applied delivery."""
        empty = lambda schema: self.spark.createDataFrame([], schema)
        table = lambda name, schema: rows if (rows := self.log.current(name)) is not None else empty(schema)
        sources = {name: table(name, schema) for name, schema in SOURCE_SCHEMAS.items()}
        sources = {name: df.select(*SOURCE_SCHEMAS[name].fieldNames()) for name, df in sources.items()}
        return DeliveredStar(sources, table(REGISTER, "dimension string, natural_key string, number int"), table(DATES, "day date"))


def project_totals(star: DeliveredStar) -> DataFrame:
    """Each project with its delays, costs, machine hours and incidents."""

    def total(fact: str, name: str, value: Column) -> DataFrame:
        return star.analysis_fact(fact).groupBy("project_key").agg(value.alias("value")).select("project_key", F.lit(name).alias("name"), "value")

    wide = lambda column: F.sum(column).cast(T.DecimalType(28, 2))
    totals = union_all([
        total("fact_project_progress", "delay_hours", wide("delay_hours")),
        total("fact_project_costs", "actual_cost_myr", wide("actual_cost_myr")),
        total("fact_equipment_usage", "operating_hours", wide("operating_hours")),
        total("fact_safety_incidents", "incident_count", F.count(F.lit(1)).cast(T.DecimalType(28, 2))),
    ])
    types = {"delay_hours": "decimal(18,2)", "actual_cost_myr": "decimal(28,2)", "operating_hours": "decimal(18,2)", "incident_count": "bigint"}
    by_project = totals.groupBy("project_key").agg(*[F.max(F.when(F.col("name") == name, F.col("value"))).alias(name) for name in types])
    projects = star.analysis_dim("dim_project").select("project_key", "project_id", "project_name", "status")
    return projects.join(by_project, "project_key", "left").select(
        "project_id", "project_name", "status", *[F.coalesce(F.col(c).cast(t), F.lit(0).cast(t)).alias(c) for c, t in types.items()]
    )


def warehouse_incremental_run(spark: SparkSession, root: str) -> DataFrame:
    """Apply the rows of each calendar month of arrival to a new lasting warehouse, month by
    month, and total each project's facts."""
    warehouse = DeliveredWarehouse(spark, scratch_folder(spark, "deliveries"))
    warehouse.apply(read_sources(spark, root), utc_month("received_at"))
    return project_totals(warehouse.star())

