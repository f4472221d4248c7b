"""The construction warehouse: ten raw sources -> seven dimensions, four facts and four
quarantine tables.

Every step is a lazy DataFrame plan.  Per fact the order is fixed: parse the business
date, keep the last version per key, quarantine invalid rows, number the accepted rows in
source order, look up the dimension keys, derive measures and narrow to the warehouse
types.  Numbering happens before the lookups, while rows are still ordered by their
unique dedupe key, so the range exchange that numbers them samples a deterministic input.

Two versions of each table exist: ``wide`` holds values before narrowing (doubles for
measures) for the type-domain constraint, ``tables`` holds the narrowed warehouse rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starworks.functions.dates import calendar_columns, date_key, parse_date
from starworks.functions.measures import (
    budget_variance,
    completion_ratio,
    schedule_variance,
    utilization_pct,
)
from starworks.operators.cleanse import conform, fill_defaults, flag_invalid, keep_last
from starworks.operators.keys import (
    UnresolvedKeyError,
    first_unresolved,
    keep_lines,
    last_lines,
    lookup_key,
    number_by_key,
    number_by_source,
)
from starworks.session import scratch_folder
from starworks.sources.raw import read_sources
from starworks.sources.schemas import (
    FACTS,
    SOURCE_SCHEMAS,
    TABLES,
    warehouse_schema,
)


@dataclass(frozen=True)
class DimensionSpec:
    table: str
    source: str
    natural_key: str
    surrogate_key: str
    columns: tuple[str, ...]
    defaults: dict[str, str] = field(default_factory=dict)
    dates: tuple[str, ...] = ()


# Defaults given to NULL values of four nullable columns.
PROJECT_NAME_DEFAULT = "Unknown Project"
TRADE_DEFAULT = "General Worker"
EQUIPMENT_STATUS_DEFAULT = "Available"
WEATHER_DEFAULT = "Unknown"

DIMENSION_SPECS: dict[str, DimensionSpec] = {
    d.table: d
    for d in (
        DimensionSpec(
            "dim_project", "projects", "project_id", "project_key",
            ("project_id", "project_name", "project_type", "status", "start_date",
             "planned_end_date", "budget_myr", "client_name"),
            {"project_name": PROJECT_NAME_DEFAULT}, ("start_date", "planned_end_date"),
        ),
        DimensionSpec(
            "dim_site", "sites", "site_id", "site_key",
            ("site_id", "project_id", "site_name", "city", "state", "latitude", "longitude",
             "site_area_hectares"),
        ),
        DimensionSpec(
            "dim_contractor", "contractors", "contractor_id", "contractor_key",
            ("contractor_id", "contractor_name", "specialization", "cidb_grade", "safety_rating"),
        ),
        DimensionSpec(
            "dim_worker", "workers", "worker_id", "worker_key",
            ("worker_id", "worker_name", "contractor_id", "trade", "skill_level",
             "employment_type"),
            {"trade": TRADE_DEFAULT},
        ),
        DimensionSpec(
            "dim_equipment", "equipment", "equipment_id", "equipment_key",
            ("equipment_id", "equipment_name", "equipment_type", "manufacturer", "model",
             "ownership_type", "status", "hourly_rate_myr"),
            {"status": EQUIPMENT_STATUS_DEFAULT},
        ),
        DimensionSpec(
            "dim_material", "materials", "material_id", "material_key",
            ("material_id", "material_name", "category", "unit", "unit_cost_myr",
             "supplier_name"),
        ),
    )
}

# Business date column of each fact source.
FACT_DATE_COLUMNS = {
    "daily_progress": "report_date",
    "project_costs": "cost_date",
    "equipment_usage": "usage_date",
    "safety_incidents": "incident_date",
}

# Fact table -> (source, reject reason).
FACT_SOURCES_BY_TABLE = {
    "fact_project_progress": ("daily_progress", "invalid_date_progress_or_worker_count"),
    "fact_project_costs": ("project_costs", "invalid_date_or_negative_cost"),
    "fact_equipment_usage": ("equipment_usage", "invalid_date_or_equipment_hours"),
    "fact_safety_incidents": ("safety_incidents", "invalid_date_or_negative_measure"),
}

# Fact table -> [(fact natural-key column, dimension, required)].
FACT_LOOKUPS: dict[str, tuple[tuple[str, str, bool], ...]] = {
    "fact_project_progress": (("project_id", "dim_project", True),),
    "fact_project_costs": (
        ("project_id", "dim_project", True),
        ("contractor_id", "dim_contractor", True),
        ("material_id", "dim_material", False),
    ),
    "fact_equipment_usage": (
        ("project_id", "dim_project", True),
        ("equipment_id", "dim_equipment", True),
    ),
    "fact_safety_incidents": (
        ("project_id", "dim_project", True),
        ("site_id", "dim_site", True),
        ("contractor_id", "dim_contractor", True),
        ("worker_id", "dim_worker", True),
    ),
}

PARSED_DATE = "_business_date"


def _between(c: str, lo: float, hi: float) -> Column:
    return F.col(c).between(lo, hi)


def _neg(c: str) -> Column:
    return F.coalesce(F.col(c) < 0, F.lit(False))


def progress_invalid() -> Column:
    return (
        F.col(PARSED_DATE).isNull()
        | F.col("planned_progress_pct").isNull()
        | ~F.coalesce(_between("planned_progress_pct", 0, 100), F.lit(False))
        | F.col("actual_progress_pct").isNull()
        | ~F.coalesce(_between("actual_progress_pct", 0, 100), F.lit(False))
        | _neg("workers_on_site")
    )


def costs_invalid() -> Column:
    return F.col(PARSED_DATE).isNull() | _neg("planned_cost_myr") | _neg("actual_cost_myr")


def usage_invalid() -> Column:
    return (
        F.col(PARSED_DATE).isNull()
        | F.col("operating_hours").isNull()
        | ~F.coalesce(_between("operating_hours", 0, 24), F.lit(False))
        | _neg("idle_hours")
    )


def incidents_invalid() -> Column:
    return F.col(PARSED_DATE).isNull() | _neg("lost_time_days") | _neg("medical_cost_myr")


FACT_RULES = {
    "fact_project_progress": progress_invalid,
    "fact_project_costs": costs_invalid,
    "fact_equipment_usage": usage_invalid,
    "fact_safety_incidents": incidents_invalid,
}

# Dedupe key of each fact source (the parsed date stands for report_date).
FACT_KEYS = {
    "fact_project_progress": ("project_id", PARSED_DATE),
    "fact_project_costs": ("cost_id",),
    "fact_equipment_usage": ("usage_id",),
    "fact_safety_incidents": ("incident_id",),
}

FACT_ROW_KEYS = {
    "fact_project_progress": "progress_key",
    "fact_project_costs": "cost_key",
    "fact_equipment_usage": "usage_key",
    "fact_safety_incidents": "incident_key",
}


def current_dimension_rows(source: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The last row per natural key of a master source, with defaults and parsed dates."""
    current = keep_last(source, [spec.natural_key])
    current = fill_defaults(current, spec.defaults)
    for d in spec.dates:
        current = current.withColumn(d, parse_date(d))
    return current.select(*spec.columns)


def build_dimension(source: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Current rows of a master source with gapless surrogate keys (wide values)."""
    current = current_dimension_rows(source, spec)
    keyed = number_by_key(current, spec.natural_key, spec.surrogate_key)
    return keyed.select(F.col(spec.surrogate_key).cast("int").alias(spec.surrogate_key), *spec.columns)


def build_date_dimension(sources: dict[str, DataFrame]) -> DataFrame:
    """Every distinct date seen in the four fact sources, before dedupe and quarantine.

    Many rows share a date, so each text is parsed once.  The test on its count keeps Spark
    from moving the filter, and the parsing with it, back to the single rows."""
    texts = reduce(
        DataFrame.unionByName,
        [sources[s].select(F.col(c).alias("text")) for s, c in FACT_DATE_COLUMNS.items()],
    ).groupBy("text").agg(F.count(F.lit(1)).alias("rows"))
    dates = texts.select(F.when(F.col("rows") > 0, parse_date("text")).alias("d"))
    distinct = dates.filter(F.col("d").isNotNull()).distinct()
    return distinct.select(*calendar_columns("d"))


REJECT_FLAG = "_rejected"


def flag_source(source: DataFrame, fact: str) -> DataFrame:
    """Kept rows of a fact source (last version per key) with a never-NULL reject flag.

    Rows carry the source columns and the parsed business date, which is added after the
    dedupe where it is no part of the key.
    """
    src_name, _reason = FACT_SOURCES_BY_TABLE[fact]
    parsed = parse_date(FACT_DATE_COLUMNS[src_name])
    keys = list(FACT_KEYS[fact])
    if PARSED_DATE in keys:
        current = keep_last(source.withColumn(PARSED_DATE, parsed), keys)
    else:
        current = keep_last(source, keys).withColumn(PARSED_DATE, parsed)
    return current.withColumn(REJECT_FLAG, flag_invalid(FACT_RULES[fact]()))


def _fact_measures(fact: str) -> list[Column]:
    dk = date_key(PARSED_DATE).alias("date_key")
    if fact == "fact_project_progress":
        return [
            F.col("progress_key"), F.col("project_key"), dk,
            F.col("planned_progress_pct"), F.col("actual_progress_pct"),
            schedule_variance(F.col("actual_progress_pct"), F.col("planned_progress_pct"))
            .alias("schedule_variance_pct"),
            completion_ratio(F.col("actual_progress_pct")).alias("completion_ratio"),
            F.col("work_completed_qty"), F.col("workers_on_site"),
            F.coalesce(F.col("weather"), F.lit(WEATHER_DEFAULT)).alias("weather"),
            F.col("delay_hours"),
        ]
    if fact == "fact_project_costs":
        return [
            F.col("cost_key"), F.col("project_key"), dk, F.col("contractor_key"),
            F.col("material_key"), F.col("cost_category"), F.col("planned_cost_myr"),
            F.col("actual_cost_myr"),
            budget_variance(F.col("planned_cost_myr"), F.col("actual_cost_myr"))
            .alias("budget_variance_myr"),
            F.col("quantity"),
        ]
    if fact == "fact_equipment_usage":
        return [
            F.col("usage_key"), F.col("project_key"), F.col("equipment_key"), dk,
            F.col("operating_hours"), F.col("idle_hours"), F.col("available_hours"),
            utilization_pct(F.col("operating_hours"), F.col("available_hours"))
            .alias("utilization_pct"),
            F.col("fuel_consumed_litres"), F.col("maintenance_cost_myr"),
        ]
    return [
        F.col("incident_key"), F.col("project_key"), F.col("site_key"),
        F.col("contractor_key"), F.col("worker_key"), dk, F.col("incident_type"),
        F.col("severity"), F.col("lost_time_days"), F.col("medical_cost_myr"),
        F.col("reportable"),
    ]


def _surrogate_to_natural(fact: str) -> dict[str, str]:
    return {DIMENSION_SPECS[d].surrogate_key: c for c, d, _r in FACT_LOOKUPS[fact]}


def analysis_schema(fact: str) -> T.StructType:
    """A fact's warehouse schema without its row key; each dimension link column keeps
    its surrogate-key name but holds the natural key text."""
    links = _surrogate_to_natural(fact)
    return T.StructType(
        [
            T.StructField(f.name, T.StringType(), True) if f.name in links else f
            for f in warehouse_schema(fact).fields
            if f.name != FACT_ROW_KEYS[fact]
        ]
    )


def analysis_fact_rows(accepted: DataFrame, fact: str) -> DataFrame:
    """Accepted fact rows with measures and natural-key links, without numbering or
    lookups."""
    rows = accepted
    for sk, nk in _surrogate_to_natural(fact).items():
        rows = rows.withColumn(sk, F.col(nk))
    rows = rows.withColumn(FACT_ROW_KEYS[fact], F.lit(None).cast("long"))
    return conform(rows.select(*_fact_measures(fact)), analysis_schema(fact))


def build_fact(accepted: DataFrame, fact: str, dims: dict[str, DataFrame], lines: DataFrame | None = None) -> DataFrame:
    """Wide fact rows: numbered accepted rows with dimension keys and measures."""
    numbered = number_by_source(accepted, FACT_ROW_KEYS[fact], lines)
    for column, dim_name, _required in FACT_LOOKUPS[fact]:
        spec = DIMENSION_SPECS[dim_name]
        numbered = lookup_key(numbered, dims[dim_name], spec.natural_key, spec.surrogate_key, column)
    return numbered.select(*_fact_measures(fact))


class StageWriter:
    """Materializes intermediate results as Parquet under one run's stage folder.

    Of a fact source only the places of its last versions are written, one bit for each line:
    every later use (numbering, quarantine, checks) picks these rows from the source instead
    of repeating the dedupe shuffle.  Dimensions are written whole, once they are numbered.  The folder lies under the session's shared checkpoint folder.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or scratch_folder(spark, "stage")

    def __call__(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder.rstrip('/')}/{name}"
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        return self.spark.read.parquet(path)


def _no_stage(df: DataFrame, _name: str) -> DataFrame:
    return df


class StarSchema:
    """Lazy plans for every output of one transform; nothing runs until a table is used.

    A table is built on first use, with what it needs and nothing more, so a report over
    progress never deduplicates the cost lines.  ``stage`` materializes where each source has
    its last versions; pass ``stage=None`` for purely lazy plans.
    """

    def __init__(self, sources: dict[str, DataFrame], stage=None):
        self.sources = sources
        self._stage = stage or _no_stage
        self._wide: dict[str, DataFrame] = {}
        self._tables: dict[str, DataFrame] = {}
        self._flagged: dict[str, DataFrame] = {}
        self._lines: dict[str, DataFrame] = {}
        self._rejected: dict[str, DataFrame] = {}
        self._staged: set[str] = set()

    # -- building blocks -------------------------------------------------------------
    def _flag(self, fact: str) -> DataFrame:
        if fact not in self._flagged:
            src_name, _reason = FACT_SOURCES_BY_TABLE[fact]
            source = self.sources[src_name]
            if self._stage is _no_stage:
                self._flagged[fact] = flag_source(source, fact)
            else:
                rows = source.withColumn(PARSED_DATE, parse_date(FACT_DATE_COLUMNS[src_name]))
                lines = last_lines(rows, FACT_KEYS[fact], ~flag_invalid(FACT_RULES[fact]()))
                self._lines[fact] = self._stage(lines, src_name)
                self._flagged[fact] = keep_lines(rows, self._lines[fact], FACT_KEYS[fact], REJECT_FLAG)
        return self._flagged[fact]

    def accepted(self, fact: str) -> DataFrame:
        """Kept rows of a fact source that pass its rules, before key lookups."""
        return self._flag(fact).filter(~F.col(REJECT_FLAG)).drop(REJECT_FLAG)

    def rejected(self, fact: str) -> DataFrame:
        """Quarantined rows: every source column plus ``reject_reason``."""
        if fact in self._rejected:
            return self._rejected[fact]
        src_name, reason = FACT_SOURCES_BY_TABLE[fact]
        return (
            self._flag(fact).filter(F.col(REJECT_FLAG))
            .select(*SOURCE_SCHEMAS[src_name].fieldNames(), F.lit(reason).alias("reject_reason"))
        )

    def stage_outputs(self) -> None:
        """Write every table (before narrowing) and quarantine once to the stage, so the
        exports, checks and publishing that follow read them instead of recomputing the
        numbering and lookups for each action."""
        for name in TABLES:
            if name not in self._staged:
                self._wide[name] = self._stage(self.wide(name), f"wide_{name}")
                self._staged.add(name)
            self._tables.pop(name, None)
        for fact in FACTS:
            self._rejected[fact] = self._stage(self.rejected(fact), f"{fact}_rejects")

    def wide(self, name: str) -> DataFrame:
        """A warehouse table before narrowing to its declared types."""
        if name not in self._wide:
            if name == "dim_date":
                built = self.build_date_dimension()
            elif name in DIMENSION_SPECS:
                built = self._stage(self.build_dimension(DIMENSION_SPECS[name]), name)
                self._staged.add(name)
            else:
                built = self.build_fact(name)
            self._wide[name] = built
        return self._wide[name]

    def build_dimension(self, spec: DimensionSpec) -> DataFrame:
        return build_dimension(self.sources[spec.source], spec)

    def build_date_dimension(self) -> DataFrame:
        return build_date_dimension(self.sources)

    def build_fact(self, fact: str) -> DataFrame:
        dims = {d: self.wide(d) for _c, d, _r in FACT_LOOKUPS[fact]}
        return build_fact(self.accepted(fact), fact, dims, self._lines.get(fact))

    def domain_rows(self, name: str) -> DataFrame:
        """A table's values before narrowing, for checking them against their declared
        types.  Staged tables are read as written; otherwise keys are left out (they have
        no declared limit), so no numbering or lookup is computed."""
        if name in self._staged or name == "dim_date":
            return self.wide(name)
        if name in DIMENSION_SPECS:
            spec = DIMENSION_SPECS[name]
            return current_dimension_rows(self.sources[spec.source], spec)
        rows = self.accepted(name) if name in self._flagged else flag_source(
            self.sources[FACT_SOURCES_BY_TABLE[name][0]], name).filter(~F.col(REJECT_FLAG))
        keys = [FACT_ROW_KEYS[name]] + [DIMENSION_SPECS[d].surrogate_key for _c, d, _r in FACT_LOOKUPS[name]]
        for k in keys:
            rows = rows.withColumn(k, F.lit(None).cast("long"))
        return rows.select(*_fact_measures(name)).drop(*keys)

    def table(self, name: str) -> DataFrame:
        """A warehouse table with its declared column types."""
        if name not in self._tables:
            self._tables[name] = conform(self.wide(name), warehouse_schema(name))
        return self._tables[name]

    @property
    def tables(self) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in TABLES}

    def quarantine(self) -> dict[str, DataFrame]:
        """The four quarantine tables, named ``<fact>_rejects``."""
        return {f"{fact}_rejects": self.rejected(fact) for fact in FACTS}

    # -- analysis rows -----------------------------------------------------------------
    def analysis_fact(self, fact: str, resolve: bool = False) -> DataFrame:
        """Fact rows for aggregation: narrowed measures and date_key, each dimension link
        holding the natural key, and no row numbering.  With ``resolve`` a link that
        matches no dimension row becomes NULL, as its surrogate key would."""
        src_name, _reason = FACT_SOURCES_BY_TABLE[fact]
        if fact in self._flagged:
            flagged = self._flagged[fact]
        else:
            flagged = flag_source(self.sources[src_name], fact)
        rows = analysis_fact_rows(flagged.filter(~F.col(REJECT_FLAG)), fact)
        if resolve:
            for _column, dim, _req in FACT_LOOKUPS[fact]:
                sk = DIMENSION_SPECS[dim].surrogate_key
                keys = self.analysis_dim(dim).select(F.col(sk).alias("_match"))
                rows = rows.join(keys, rows[sk] == keys["_match"], "left").drop(sk)
                rows = rows.withColumnRenamed("_match", sk)
        return rows

    def analysis_dim(self, name: str) -> DataFrame:
        """Current dimension rows with narrowed values; the surrogate-key column holds the
        natural key text, the link that analysis fact rows carry."""
        if name == "dim_date":
            return self.table(name)
        spec = DIMENSION_SPECS[name]
        rows = current_dimension_rows(self.sources[spec.source], spec)
        rows = rows.withColumn(spec.surrogate_key, F.col(spec.natural_key))
        schema = T.StructType(
            [T.StructField(f.name, T.StringType(), True) if f.name == spec.surrogate_key else f
             for f in warehouse_schema(name).fields]
        )
        return conform(rows, schema)

    # -- checks ----------------------------------------------------------------------
    def required_keys(self) -> dict[str, tuple[DataFrame, tuple[str, ...]]]:
        out = {}
        for fact in FACTS:
            keys = tuple(
                DIMENSION_SPECS[d].surrogate_key for _c, d, req in FACT_LOOKUPS[fact] if req
            )
            out[fact] = (self.table(fact), keys)
        return out

    def assert_keys_resolved(self) -> None:
        """Fail naming the first fact (progress, costs, usage, incidents) that kept a row
        whose required dimension key did not resolve."""
        bad = first_unresolved(self.required_keys())
        if bad is not None:
            raise UnresolvedKeyError(f"unresolved required dimension key in {bad}")

    def checked_counts(self) -> DataFrame:
        """``output_counts`` after the unresolved-key check, both from one job."""
        checks = []
        for i, (fact, (df, keys)) in enumerate(self.required_keys().items()):
            missing = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
            checks.append(df.agg(F.count_if(missing).alias("rows")).select(
                F.lit(f"_unresolved_{i}_{fact}").alias("table_name"), F.col("rows").cast("bigint")))
        rows = reduce(DataFrame.unionByName, [self.output_counts(), *checks]).collect()
        bad = sorted(r["table_name"] for r in rows if r["table_name"].startswith("_unresolved_") and r["rows"] > 0)
        if bad:
            fact = bad[0].split("_", 3)[3]
            raise UnresolvedKeyError(f"unresolved required dimension key in {fact}")
        counts = [(r["table_name"], r["rows"]) for r in rows if not r["table_name"].startswith("_unresolved_")]
        spark = next(iter(self.sources.values())).sparkSession
        return spark.createDataFrame(counts, "table_name string, rows bigint")

    def output_counts(self) -> DataFrame:
        """table_name and rows of the fifteen outputs, counted in one job."""
        frames = dict(self.tables)
        frames.update(self.quarantine())
        parts = [
            df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
            for n, df in frames.items()
        ]
        return reduce(DataFrame.unionByName, parts)


def build_star_schema(sources: dict[str, DataFrame], stage=None) -> StarSchema:
    """Plans of the eleven warehouse tables and four quarantines; inputs are untouched."""
    return StarSchema(sources, stage)


def load_star_schema(
    spark: SparkSession, root: str, fmt: str = "parquet", staged: bool = False
) -> StarSchema:
    """Plans over the sources under ``root``.  ``staged`` writes the keep-last stage of
    each source once, which pays off when many outputs of the batch are computed."""
    stage = StageWriter(spark) if staged else None
    return build_star_schema(read_sources(spark, root, fmt), stage)


def star_schema_transform(spark: SparkSession, root: str) -> DataFrame:
    """Build the star schema, fail on an unresolved required key, and count the fifteen
    output tables.  Counts and key checks run in one job; fifteen counts reach the
    driver."""
    star = load_star_schema(spark, root)
    return star.checked_counts()


def require_keys(rows: DataFrame, fact: str) -> DataFrame:
    """Fact rows whose required dimension keys raise an error where they did not resolve.

    The test is part of the row's own expressions, so it costs no pass over the fact.
    """
    keys = [DIMENSION_SPECS[dim].surrogate_key for _column, dim, needed in FACT_LOOKUPS[fact] if needed]
    error = F.raise_error(F.lit(f"unresolved required dimension key in {fact}"))
    return rows.withColumns({k: F.coalesce(F.col(k), error.cast(rows.schema[k].dataType)) for k in keys})


def table_query(table: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        rows = load_star_schema(spark, root).table(table)
        return require_keys(rows, table) if table in FACTS else rows

    run.__name__ = table
    run.__doc__ = f"The {table} warehouse table as the transform builds it."
    return run


dim_project = table_query("dim_project")
dim_site = table_query("dim_site")
dim_contractor = table_query("dim_contractor")
dim_worker = table_query("dim_worker")
dim_equipment = table_query("dim_equipment")
dim_material = table_query("dim_material")
dim_date = table_query("dim_date")
fact_project_progress = table_query("fact_project_progress")
fact_project_costs = table_query("fact_project_costs")
fact_equipment_usage = table_query("fact_equipment_usage")
fact_safety_incidents = table_query("fact_safety_incidents")



# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the transform returns, over the ten sources
# registered as views under their own names.  Tests compare the Spark plans with it.
# ---------------------------------------------------------------------------------------


def _sql_date(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END"
    )


def _sql_last(table: str, keys: str, extra: str = "") -> str:
    return (
        f"SELECT * FROM (SELECT *{extra} FROM {table}) "
        f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY src_file DESC, src_line DESC) = 1"
    )


def _sql_dkey(col: str) -> str:
    return f"CAST(year({col}) * 10000 + month({col}) * 100 + day({col}) AS INTEGER)"


STAR_SCHEMA_CTES = f"""
src_projects AS ({_sql_last('projects', 'project_id')}),
dim_project AS (
  SELECT CAST(row_number() OVER (ORDER BY project_id ASC NULLS LAST) AS INTEGER) AS project_key,
    project_id, coalesce(project_name, 'Unknown Project') AS project_name, project_type, status,
    {_sql_date('start_date')} AS start_date, {_sql_date('planned_end_date')} AS planned_end_date,
    TRY_CAST(budget_myr AS DECIMAL(18,2)) AS budget_myr, client_name
  FROM src_projects),
dim_site AS (
  SELECT CAST(row_number() OVER (ORDER BY site_id ASC NULLS LAST) AS INTEGER) AS site_key,
    site_id, project_id, site_name, city, state, TRY_CAST(latitude AS DECIMAL(10,7)) AS latitude,
    TRY_CAST(longitude AS DECIMAL(10,7)) AS longitude,
    TRY_CAST(site_area_hectares AS DECIMAL(12,2)) AS site_area_hectares
  FROM ({_sql_last('sites', 'site_id')})),
dim_contractor AS (
  SELECT CAST(row_number() OVER (ORDER BY contractor_id ASC NULLS LAST) AS INTEGER) AS contractor_key,
    contractor_id, contractor_name, specialization, cidb_grade,
    TRY_CAST(safety_rating AS DECIMAL(5,2)) AS safety_rating
  FROM ({_sql_last('contractors', 'contractor_id')})),
dim_worker AS (
  SELECT CAST(row_number() OVER (ORDER BY worker_id ASC NULLS LAST) AS INTEGER) AS worker_key,
    worker_id, worker_name, contractor_id, coalesce(trade, 'General Worker') AS trade,
    skill_level, employment_type
  FROM ({_sql_last('workers', 'worker_id')})),
dim_equipment AS (
  SELECT CAST(row_number() OVER (ORDER BY equipment_id ASC NULLS LAST) AS INTEGER) AS equipment_key,
    equipment_id, equipment_name, equipment_type, manufacturer, model, ownership_type,
    coalesce(status, 'Available') AS status, TRY_CAST(hourly_rate_myr AS DECIMAL(12,2)) AS hourly_rate_myr
  FROM ({_sql_last('equipment', 'equipment_id')})),
dim_material AS (
  SELECT CAST(row_number() OVER (ORDER BY material_id ASC NULLS LAST) AS INTEGER) AS material_key,
    material_id, material_name, category, unit, TRY_CAST(unit_cost_myr AS DECIMAL(14,2)) AS unit_cost_myr,
    supplier_name
  FROM ({_sql_last('materials', 'material_id')})),
all_dates AS (
  SELECT {_sql_date('report_date')} AS d FROM daily_progress
  UNION SELECT {_sql_date('cost_date')} FROM project_costs
  UNION SELECT {_sql_date('usage_date')} FROM equipment_usage
  UNION SELECT {_sql_date('incident_date')} FROM safety_incidents),
dim_date AS (
  SELECT {_sql_dkey('d')} AS date_key, d AS full_date, CAST(day(d) AS SMALLINT) AS day,
    CAST(month(d) AS SMALLINT) AS month, strftime(d, '%B') AS month_name,
    CAST(quarter(d) AS SMALLINT) AS quarter, CAST(year(d) AS SMALLINT) AS year,
    CAST(weekofyear(d) AS SMALLINT) AS week_of_year, strftime(d, '%A') AS day_of_week,
    dayofweek(d) IN (0, 6) AS is_weekend
  FROM all_dates WHERE d IS NOT NULL),
kept_progress AS (
  SELECT *, (_d IS NULL OR planned_progress_pct IS NULL OR NOT (planned_progress_pct BETWEEN 0 AND 100)
    OR actual_progress_pct IS NULL OR NOT (actual_progress_pct BETWEEN 0 AND 100)
    OR coalesce(workers_on_site < 0, false)) AS _bad
  FROM ({_sql_last('daily_progress', 'project_id, _d', ', ' + _sql_date('report_date') + ' AS _d')})),
kept_costs AS (
  SELECT *, (_d IS NULL OR coalesce(planned_cost_myr < 0, false) OR coalesce(actual_cost_myr < 0, false)) AS _bad
  FROM ({_sql_last('project_costs', 'cost_id', ', ' + _sql_date('cost_date') + ' AS _d')})),
kept_usage AS (
  SELECT *, (_d IS NULL OR operating_hours IS NULL OR NOT (operating_hours BETWEEN 0 AND 24)
    OR coalesce(idle_hours < 0, false)) AS _bad
  FROM ({_sql_last('equipment_usage', 'usage_id', ', ' + _sql_date('usage_date') + ' AS _d')})),
kept_incidents AS (
  SELECT *, (_d IS NULL OR coalesce(lost_time_days < 0, false) OR coalesce(medical_cost_myr < 0, false)) AS _bad
  FROM ({_sql_last('safety_incidents', 'incident_id', ', ' + _sql_date('incident_date') + ' AS _d')})),
fact_project_progress AS (
  SELECT CAST(row_number() OVER (ORDER BY k.src_file, k.src_line) AS BIGINT) AS progress_key,
    p.project_key, {_sql_dkey('k._d')} AS date_key,
    TRY_CAST(planned_progress_pct AS DECIMAL(6,2)) AS planned_progress_pct,
    TRY_CAST(actual_progress_pct AS DECIMAL(6,2)) AS actual_progress_pct,
    CAST(TRY_CAST(actual_progress_pct AS DECIMAL(6,2)) - TRY_CAST(planned_progress_pct AS DECIMAL(6,2)) AS DECIMAL(7,2)) AS schedule_variance_pct,
    CAST(CAST(round(TRY_CAST(actual_progress_pct AS DECIMAL(6,2)) * 100) AS BIGINT) / 10000 AS DECIMAL(6,4)) AS completion_ratio,
    TRY_CAST(work_completed_qty AS DECIMAL(14,2)) AS work_completed_qty, workers_on_site,
    coalesce(weather, 'Unknown') AS weather, TRY_CAST(delay_hours AS DECIMAL(8,2)) AS delay_hours
  FROM kept_progress k LEFT JOIN dim_project p ON k.project_id = p.project_id
  WHERE NOT k._bad),
fact_project_costs AS (
  SELECT CAST(row_number() OVER (ORDER BY k.src_file, k.src_line) AS BIGINT) AS cost_key,
    p.project_key, {_sql_dkey('k._d')} AS date_key, c.contractor_key, m.material_key, k.cost_category,
    TRY_CAST(planned_cost_myr AS DECIMAL(18,2)) AS planned_cost_myr,
    TRY_CAST(actual_cost_myr AS DECIMAL(18,2)) AS actual_cost_myr,
    TRY_CAST(TRY_CAST(planned_cost_myr AS DECIMAL(18,2)) - TRY_CAST(actual_cost_myr AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS budget_variance_myr,
    TRY_CAST(quantity AS DECIMAL(16,2)) AS quantity
  FROM kept_costs k LEFT JOIN dim_project p ON k.project_id = p.project_id
    LEFT JOIN dim_contractor c ON k.contractor_id = c.contractor_id
    LEFT JOIN dim_material m ON k.material_id = m.material_id
  WHERE NOT k._bad),
fact_equipment_usage AS (
  SELECT CAST(row_number() OVER (ORDER BY k.src_file, k.src_line) AS BIGINT) AS usage_key,
    p.project_key, e.equipment_key, {_sql_dkey('k._d')} AS date_key,
    TRY_CAST(operating_hours AS DECIMAL(6,2)) AS operating_hours,
    TRY_CAST(idle_hours AS DECIMAL(6,2)) AS idle_hours,
    TRY_CAST(available_hours AS DECIMAL(6,2)) AS available_hours,
    TRY_CAST(CASE WHEN available_hours > 0
      THEN round_even(least(greatest(operating_hours / available_hours * 100, 0), 100) * 100, 0) / 100
      ELSE 0 END AS DECIMAL(6,2)) AS utilization_pct,
    TRY_CAST(fuel_consumed_litres AS DECIMAL(12,2)) AS fuel_consumed_litres,
    TRY_CAST(maintenance_cost_myr AS DECIMAL(14,2)) AS maintenance_cost_myr
  FROM kept_usage k LEFT JOIN dim_project p ON k.project_id = p.project_id
    LEFT JOIN dim_equipment e ON k.equipment_id = e.equipment_id
  WHERE NOT k._bad),
fact_safety_incidents AS (
  SELECT CAST(row_number() OVER (ORDER BY k.src_file, k.src_line) AS BIGINT) AS incident_key,
    p.project_key, s.site_key, c.contractor_key, w.worker_key, {_sql_dkey('k._d')} AS date_key,
    k.incident_type, k.severity, k.lost_time_days,
    TRY_CAST(medical_cost_myr AS DECIMAL(14,2)) AS medical_cost_myr, k.reportable
  FROM kept_incidents k LEFT JOIN dim_project p ON k.project_id = p.project_id
    LEFT JOIN dim_site s ON k.site_id = s.site_id
    LEFT JOIN dim_contractor c ON k.contractor_id = c.contractor_id
    LEFT JOIN dim_worker w ON k.worker_id = w.worker_id
  WHERE NOT k._bad)
"""


def with_star_schema(select: str, ctes: str = "") -> str:
    """A DuckDB query over the star schema's tables, defined as common table expressions;
    ``ctes`` adds further named expressions after them."""
    more = f",\n{ctes.strip()}" if ctes.strip() else ""
    return f"WITH {STAR_SCHEMA_CTES}{more}\n{select}"


TABLE_SQL = {name: with_star_schema(f"SELECT * FROM {name}") for name in TABLES}

STAR_SCHEMA_TRANSFORM_SQL = with_star_schema(
    " UNION ALL ".join(
        [f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM {t}" for t in TABLES]
        + [
            f"SELECT '{f}_rejects', CAST(count(*) AS BIGINT) FROM kept_{k} WHERE _bad"
            for f, k in (
                ("fact_project_progress", "progress"), ("fact_project_costs", "costs"),
                ("fact_equipment_usage", "usage"), ("fact_safety_incidents", "incidents"),
            )
        ]
    )
)
