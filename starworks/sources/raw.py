"""Reading the ten raw sources with declared schemas.

Each source is read by name from a root folder, as Parquet (``<root>/<name>.parquet``)
or as headered CSV (``<root>/<name>.csv``, a file or a folder of part files).  Columns
bind by name, extra columns are dropped and every declared column is cast to its
declared type.  Doubles that hold NaN are read as NULL, so range tests treat them as
missing values.  Existence of every source is checked before anything is read, and one
error names all missing sources.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starworks.sources.schemas import SOURCE_NAMES, SOURCE_SCHEMAS

# Tokens that mean "no value" in landed CSV text, as common CSV readers treat them.
CSV_NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "<NA>", "None")


class MissingSourceError(FileNotFoundError):
    """Raised when one or more raw sources are absent; names all of them."""


class MalformedSourceError(ValueError):
    """Raised when a declared column is absent from a source or holds malformed values."""


def source_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def check_sources_exist(
    spark: SparkSession, root: str, names: tuple[str, ...] = SOURCE_NAMES, fmt: str = "parquet"
) -> None:
    missing = [n for n in names if not _path_exists(spark, source_path(root, n, fmt))]
    if missing:
        raise MissingSourceError(
            f"missing raw sources under {root}: {', '.join(missing)}"
        )


def _bind(df: DataFrame, name: str, schema: T.StructType, from_text: bool) -> DataFrame:
    absent = [f.name for f in schema.fields if f.name not in df.columns]
    if absent:
        raise MalformedSourceError(f"source {name} lacks declared columns: {', '.join(absent)}")
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if from_text and not isinstance(field.dataType, T.StringType):
            c = F.trim(c)
            if isinstance(field.dataType, T.IntegerType):
                # '50.0' must read as 50; integers are parsed through a decimal.
                c = c.try_cast(T.DecimalType(38, 10)).try_cast(T.IntegerType())
            elif isinstance(field.dataType, T.BooleanType):
                c = F.lower(c).try_cast(T.BooleanType())
            else:
                c = c.try_cast(field.dataType)
        elif df.schema[field.name].dataType != field.dataType:
            c = c.try_cast(field.dataType)
        if isinstance(field.dataType, T.DoubleType):
            c = F.nanvl(c, F.lit(None).cast(T.DoubleType()))
        cols.append(c.alias(field.name))
    return df.select(*cols)


def bind_source(df: DataFrame, name: str) -> DataFrame:
    """Bind a frame (batch or stream) of a source's landed Parquet rows to its declared
    schema, with NaN read as NULL."""
    return _bind(df, name, SOURCE_SCHEMAS[name], from_text=False)


def read_source(
    spark: SparkSession, root: str, name: str, fmt: str = "parquet"
) -> DataFrame:
    schema = SOURCE_SCHEMAS[name]
    path = source_path(root, name, fmt)
    if fmt == "parquet":
        return _bind(spark.read.parquet(path), name, schema, from_text=False)
    if fmt == "csv":
        text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
        raw = (
            spark.read.option("header", True).option("mode", "PERMISSIVE")
            .option("enforceSchema", False).schema(text_schema).csv(path)
        )
        raw = raw.select(
            *[
                F.when(F.col(c).isin(list(CSV_NULL_TOKENS)), F.lit(None)).otherwise(F.col(c)).alias(c)
                for c in raw.columns
            ]
        )
        return _bind(raw, name, schema, from_text=True)
    raise ValueError(f"unsupported source format {fmt!r}")


def read_sources(
    spark: SparkSession,
    root: str,
    fmt: str = "parquet",
    names: tuple[str, ...] = SOURCE_NAMES,
) -> dict[str, DataFrame]:
    """All ten sources, bound to their declared schemas; fails first on missing ones."""
    check_sources_exist(spark, root, names, fmt)
    return {n: read_source(spark, root, n, fmt) for n in names}


def source_row_counts(sources: dict[str, DataFrame]) -> DataFrame:
    """One row per source: ``source`` and ``rows`` (all rows, repeats included)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("source"), "rows")
        for n, df in sources.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def source_scan(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Read the ten sources with their declared schemas and count the rows of each."""
    return source_row_counts(read_sources(spark, root, fmt))


# Reference SQL (DuckDB): rows per source, over the sources registered under their names.
SOURCE_SCAN_SQL = "\nUNION ALL ".join(
    f"SELECT '{n}' AS source, CAST(count(*) AS BIGINT) AS rows FROM {n}" for n in SOURCE_NAMES
)
