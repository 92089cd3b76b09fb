"""Parent/child modelling: splitting, relating and rolling children up to parents.

A flat loan table repeats each customer's attributes on every line. The
split keeps one row per customer (the attribute of its first line) and the
loans without those attributes. Roll-ups join aggregated children to every
parent, giving childless parents 0 counts and sums.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class EntitySet:
    """Two tables and their one-to-many relationship.

    ``parent`` has one row per ``parent_key``; ``child`` has a unique
    ``child_key``, a ``time_index`` and the foreign key ``parent_key``.
    ``logical_types`` overrides the types derived from the Spark schema.
    """

    parent: DataFrame
    child: DataFrame
    parent_key: str = "customer_ID"
    child_key: str = "loan_ID"
    time_index: str = "loan_date"
    parent_name: str = "customers"
    child_name: str = "loans"
    logical_types: dict[str, str] = field(default_factory=dict)


def split_customers(
    loans: DataFrame,
    attributes: Sequence[str] = ("annual_income",),
    key: str = "customer_ID",
    order_col: str = "loan_ID",
) -> tuple[DataFrame, DataFrame]:
    """Split a flat table into (customers, loans).

    Customers: one row per non-null key with each attribute taken from the
    line with the smallest ``order_col`` (even when that value is null) and
    ``first_<order_col>``. Loans: the input without the attributes.
    """
    rows = loans.where(F.col(key).isNotNull())
    customers = rows.groupBy(key).agg(
        *[F.min_by(a, order_col).alias(a) for a in attributes],
        F.min(order_col).alias(f"first_{order_col}"),
    )
    return customers, rows.drop(*attributes)


def roll_up(
    parent: DataFrame,
    child: DataFrame,
    key: str,
    aggregates: Sequence[Column],
    zero_fill: Sequence[str] = (),
) -> DataFrame:
    """Attach child aggregates to every parent row (left join after the aggregate).

    Columns in ``zero_fill`` (counts, sums) become 0 for parents without
    children; the others stay null.
    """
    rolled = child.groupBy(key).agg(*aggregates)
    joined = parent.join(rolled, key, "left")
    for c in zero_fill:
        joined = joined.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast(rolled.schema[c].dataType)))
    return joined


def integrity_problems(parent: DataFrame, child: DataFrame, key: str = "customer_ID") -> DataFrame:
    """Orphans (child keys missing from the parent) and childless parents.

    Keys compare as trimmed text. Orphans carry their child row count;
    childless parents carry 0. One full outer join of two per-key summaries.
    """
    kids = (
        child.select(F.trim(F.col(key)).alias(key))
        .where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    parents = parent.select(F.trim(F.col(key)).alias(key), F.lit(True).alias("_in_parent")).distinct()
    both = kids.join(parents, key, "full_outer")
    problem = (
        F.when(F.col("_in_parent").isNull(), F.lit("orphan"))
        .when(F.col("lines").isNull(), F.lit("childless"))
    )
    return (
        both.withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select(key, "problem", F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"))
    )
