"""Table constraints as validation jobs.

Parquet tables enforce no NOT NULL, CHECK, UNIQUE or REFERENCES clause, so each is a
job that reports violations and blocks publishing when it returns a row.  NOT NULL,
CHECK and type-domain tests over one table are folded into one aggregation per table;
uniqueness is a grouped count (combined map-side); all foreign keys of a fact are looked up
in one pass over its key columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class ConstraintViolation(RuntimeError):
    """Raised when a batch breaks one or more table constraints."""


@dataclass(frozen=True)
class Check:
    table: str
    column: str
    rule: str
    predicate: Column  # true when the value satisfies the rule


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _per_column_counts(
    df: DataFrame, table: str, counts: Mapping[str, Column], extra: Mapping[str, str] | None = None
) -> DataFrame:
    """One aggregation over ``df``; one (table_name, column_name, violations) row per
    entry of ``counts``."""
    entries = [
        F.struct(
            F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
            *([F.lit(extra[c]).alias("rule")] if extra is not None else []),
            F.coalesce(counted, F.lit(0)).cast("bigint").alias("violations"),
        )
        for c, counted in counts.items()
    ]
    return df.agg(F.array(*entries).alias("counts")).select(F.inline("counts"))


def not_null_violations(tables: Mapping[str, DataFrame], required: Mapping[str, Sequence[str]]) -> DataFrame:
    """(table_name, column_name, violations) for required columns holding NULL."""
    parts = [
        _per_column_counts(tables[t], t, {c: F.count_if(F.col(c).isNull()) for c in cols})
        for t, cols in required.items() if cols
    ]
    return _union(parts).filter(F.col("violations") > 0)


def check_violations(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """(table_name, column_name, rule, violations) for values failing their rule; NULL
    passes."""
    by_table: dict[str, list[Check]] = {}
    for c in checks:
        by_table.setdefault(c.table, []).append(c)
    parts = []
    for t, cs in by_table.items():
        counts = {c.column: F.count_if(~F.coalesce(c.predicate, F.lit(True))) for c in cs}
        parts.append(_per_column_counts(tables[t], t, counts, {c.column: c.rule for c in cs}))
    return _union(parts).filter(F.col("violations") > 0)


def unique_violations(tables: Mapping[str, DataFrame], keys: Sequence[tuple[str, Sequence[str]]]) -> DataFrame:
    """(table_name, key_columns, violations): rows minus distinct key values, ignoring
    rows with a NULL key column."""
    parts = []
    for t, cols in keys:
        present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        grouped = tables[t].filter(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            grouped.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("violations"))
            .select(F.lit(t).alias("table_name"), F.lit(",".join(cols)).alias("key_columns"), "violations")
        )
    return _union(parts).filter(F.col("violations") > 0)


def foreign_key_violations(
    tables: Mapping[str, DataFrame], relationships: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """(table_name, column_name, violations): fact rows whose non-NULL key is absent from
    the referenced table.  Relationships are (fact, key column, dimension)."""
    parts = []
    for fact in dict.fromkeys(f for f, _key, _dim in relationships):
        rows, counts = tables[fact], {}
        keys = [(key, dim) for f, key, dim in relationships if f == fact]
        rows = rows.select(*[key for key, _dim in keys])
        for key, dim in keys:
            known = tables[dim].select(F.col(key).alias(f"_{key}")).distinct()
            rows = rows.join(known, rows[key] == known[f"_{key}"], "left")
            counts[key] = F.count_if(F.col(key).isNotNull() & F.col(f"_{key}").isNull())
        parts.append(_per_column_counts(rows, fact, counts))
    return _union(parts).filter(F.col("violations") > 0)


def domain_test(column: Column, dtype: T.DataType, max_length: int | None) -> Column | None:
    """True when a non-NULL value does not fit its declared type: a string longer than
    ``max_length`` characters, or a number that, rounded to the declared scale, needs
    more integer digits than precision minus scale."""
    if max_length is not None:
        return F.length(column) > max_length
    if isinstance(dtype, T.DecimalType):
        limit = 10 ** (dtype.precision - dtype.scale)
        rounded = F.round(column.cast("double"), dtype.scale)
        return F.abs(rounded) >= F.lit(float(limit))
    return None


def type_domain_violations(
    tables: Mapping[str, DataFrame], declared: Mapping[str, Sequence[tuple[str, T.DataType, int | None]]]
) -> DataFrame:
    """(table_name, column_name, violations) for values outside their declared type."""
    parts = []
    for t, cols in declared.items():
        counts = {}
        for name, dtype, max_length in cols:
            test = domain_test(F.col(name), dtype, max_length)
            if test is not None:
                counts[name] = F.count_if(F.coalesce(test, F.lit(False)))
        if counts:
            parts.append(_per_column_counts(tables[t], t, counts))
    return _union(parts).filter(F.col("violations") > 0)


def raise_on_rows(df: DataFrame, what: str) -> None:
    """Raise ``ConstraintViolation`` listing all violation rows: at most one per column or key."""
    rows = df.collect()
    if rows:
        listed = "; ".join(", ".join(str(v) for v in r) for r in rows)
        raise ConstraintViolation(f"{what} violated: {listed}")
