"""Cleansing operators: keep-last dedupe, quarantine split, default fill, schema conform.

``keep_last`` is an aggregation, not a window: each key keeps the row with the largest
source position as a maximum, which Spark combines map-side before the shuffle.
A key that holds a third of all rows (a NULL key, a mega-project) is therefore reduced
to one row per input task before it moves, instead of landing whole in one task.

Spark sorts rows by key for such an aggregation, and its sort compares the first eight bytes
much faster than the rest.  Keys of a table often begin alike, so their ends lead the sort.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starworks.sources.schemas import SOURCE_ORDER

#: Characters at the end of a key that lead the sort.
KEY_END = 8


def keep_last(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = SOURCE_ORDER
) -> DataFrame:
    """The last row per key in source order; NULL keys form one group.

    Rows that are equal in the ordering columns are copies, so any of them may win.  Each
    value moves once: keys and ordering columns are not repeated in the row that is kept.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    position = F.struct(*[F.col(c) for c in order])
    end = F.right(F.col(keys[0]).cast("string"), F.lit(KEY_END)).alias("_end")
    last = df.groupBy(end, *keys).agg(F.max(F.struct(position.alias("_at"), F.struct(*rest).alias("_row"))).alias("_last"))
    place = {c: F.col(f"_last._at.{c}") for c in order} | {c: F.col(f"_last._row.{c}") for c in rest}
    return last.select(*[F.col(c) if c in keys else place[c].alias(c) for c in df.columns])


def flag_invalid(predicate: Column) -> Column:
    """A reject flag that is never NULL: a test that cannot be decided does not reject."""
    return F.coalesce(predicate, F.lit(False))


def quarantine_split(
    df: DataFrame, invalid: Column, reason: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (accepted, rejected); rejected rows carry ``reject_reason``."""
    flagged = flag_invalid(invalid)
    accepted = df.filter(~flagged)
    rejected = df.filter(flagged).withColumn("reject_reason", F.lit(reason))
    return accepted, rejected


def fill_defaults(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Replace NULL (only NULL: empty or blank text stays) with a default per column."""
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(defaults[c])).alias(c) if c in defaults else F.col(c)
            for c in df.columns
        ]
    )


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project to the schema's columns in order and narrow each to its type.

    A value that does not fit its type becomes NULL rather than failing the cast; the
    type-domain constraint reports such values before a batch is published.
    """
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            c = c.try_cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def null_safe_in(col: Column, values: Iterable) -> Column:
    return F.coalesce(col.isin(list(values)), F.lit(False))
