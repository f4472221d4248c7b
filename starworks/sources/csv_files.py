"""Reading the ten sources from ordinary headered CSV files.

The files hold business columns only, in any order and with others among them.  Columns bind
by header name.  Where a row stands takes the place of the landing columns: the file's name,
then the position in the file, is the source order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starworks.sinks.export import CSV_FIELDS
from starworks.sources.raw import MalformedSourceError, bind_source, check_sources_exist, source_path
from starworks.sources.schemas import LANDING_COLUMNS, SOURCE_NAMES, SOURCE_SCHEMAS

_LANDING = {f.name for f in LANDING_COLUMNS}


def _typed(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.IntegerType):  # 50.0 is 50, but 50.5 is no integer
        number = F.trim(text).try_cast(T.DecimalType(38, 10))
        return F.when(number == F.floor(number), number.try_cast(dtype))
    return text if isinstance(dtype, T.StringType) else F.trim(text).try_cast(dtype)


def read_csv_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One source from ``<root>/<name>.csv``, a file or a folder of files with equal headers.

    An empty field is NULL, quoted or not; other text stays as it is.  A column that the
    header lacks is an error, and so are values that are no numbers, with their count.
    """
    path = source_path(root, name, "csv")
    fields = [f for f in SOURCE_SCHEMAS[name].fields if f.name not in _LANDING]
    header = spark.read.options(**CSV_FIELDS).csv(path).columns
    absent = [f.name for f in fields if f.name not in header]
    if absent:
        raise MalformedSourceError(f"source {name} lacks columns in its header: {', '.join(absent)}")
    text = T.StructType([T.StructField(c, T.StringType()) for c in header])
    # Files are read whole and in order, so ids grow along each file.
    position = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).cast("int")
    raw = spark.read.options(**CSV_FIELDS, enforceSchema=False).schema(text).csv(path).select(
        *[F.nullif(F.col(f"`{f.name}`"), F.lit("")).alias(f.name) for f in fields],
        F.col("_metadata.file_name").alias("src_file"), position.alias("src_line"), F.lit(None).cast("timestamp").alias("received_at"),
    )
    numbers = [f for f in fields if not isinstance(f.dataType, T.StringType)]
    if numbers:
        bad = raw.agg(*[F.count_if(F.col(f.name).isNotNull() & _typed(F.col(f.name), f.dataType).isNull()).alias(f.name) for f in numbers]).first()
        wrong = [f"{bad[f.name]} in {f.name}" for f in numbers if bad[f.name]]
        if wrong:
            raise MalformedSourceError(f"source {name} has values that do not parse: {', '.join(wrong)}")
    typed = reduce(lambda df, f: df.withColumn(f.name, _typed(F.col(f.name), f.dataType)), numbers, raw)
    return bind_source(typed, name)


def read_csv_sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All ten sources; fails first on missing ones, naming all of them."""
    check_sources_exist(spark, root, SOURCE_NAMES, "csv")
    return {name: read_csv_source(spark, root, name) for name in SOURCE_NAMES}
