"""How analytics read a star schema: by natural key during a transform, by surrogate key
over published tables.

Aggregating views need neither row numbers nor surrogate keys, only which dimension row a
fact row belongs to.  Over a freshly built ``StarSchema`` they therefore read accepted fact
rows and current dimension rows linked by natural key, skipping the global numbering sort
and the key lookups; the link columns keep the surrogate-key names.  Over a published
batch (or anything exposing only ``table``) they join on the surrogate keys themselves.
Both give the same rows: dimension natural keys are unique, and a reference that matches
no dimension row drops out of an inner join either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starworks.plans.warehouse import DIMENSION_SPECS


def natural(star) -> bool:
    return hasattr(star, "analysis_fact")


def fact_rows(star, fact: str, resolve: bool = False) -> DataFrame:
    """Fact rows with their dimension links; ``resolve`` makes a link that matches no
    dimension row NULL (surrogate keys are NULL there already)."""
    return star.analysis_fact(fact, resolve) if natural(star) else star.table(fact)


def dim_key(star, dim: str) -> str:
    """The column that links fact rows to ``dim`` rows."""
    return "date_key" if dim == "dim_date" else DIMENSION_SPECS[dim].surrogate_key


def dim_table(star, dim: str) -> DataFrame:
    return star.analysis_dim(dim) if natural(star) else star.table(dim)


def dim_rows(star, dim: str, *attributes: str) -> DataFrame:
    """The link column of ``dim`` followed by the given attributes."""
    key = dim_key(star, dim)
    return dim_table(star, dim).select(key, *[a for a in attributes if a != key])
