"""DataFrame-to-DataFrame operators shared by the pipelines.

Each operator is a thin, declarative composition of Spark operators, so that
Catalyst keeps full freedom to prune columns, push filters into the scans and
choose join strategies.  The notes on each function say which shuffle it adds.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --------------------------------------------------------------------------
# Projections
# --------------------------------------------------------------------------

def widen_floats(df: DataFrame) -> DataFrame:
    """Cast every top-level single-precision float column to double, keeping the value."""
    floats = {f.name: F.col(f.name).cast("double") for f in df.schema.fields
              if isinstance(f.dataType, T.FloatType)}
    return df.withColumns(floats) if floats else df


def code_equals(c: ColumnOrName, value: str | int) -> Column:
    """Compare a code column with a value as integers, so ``'0427'`` matches ``427``.

    Empty, null or non-numeric codes never match and never fail the query.
    """
    return _col(c).try_cast("bigint") == F.lit(str(value)).try_cast("bigint")


def where_period(df: DataFrame, pa_from: str | None = None, pa_to: str | None = None,
                 column: str = "PA") -> DataFrame:
    """Keep rows whose period lies in the inclusive bounds; absent bounds are open."""
    if pa_from is not None:
        df = df.filter(F.col(column) >= F.lit(pa_from))
    if pa_to is not None:
        df = df.filter(F.col(column) <= F.lit(pa_to))
    return df


# --------------------------------------------------------------------------
# Top-1 per key
# --------------------------------------------------------------------------

def _ascending_nulls_last(cols: Iterable[ColumnOrName]) -> list[Column]:
    return [_col(c).asc_nulls_last() for c in cols]


def latest_per_key(df: DataFrame, keys: Sequence[str], version: ColumnOrName,
                   tiebreak: Sequence[ColumnOrName] = ()) -> DataFrame:
    """One row per key: the row with the greatest ``version``; ties go to the smallest ``tiebreak``.

    Written as ``row_number() == 1`` so that Spark plans a partial
    ``WindowGroupLimit`` before the shuffle: each task keeps only its best row
    per key, which bounds the data a hot key sends to one reducer.
    """
    order = [_col(version).desc_nulls_last(), *_ascending_nulls_last(tiebreak)]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def latest_in_scope(df: DataFrame, keys: Sequence[str], version: ColumnOrName, scope: Column) -> DataFrame:
    """Rank across all rows, then keep the winners that satisfy ``scope``.

    A key whose latest row lies outside the scope drops out, even if an older
    row lies inside it; the filter must stay above the ranking.
    """
    return latest_per_key(df, keys, version).filter(scope)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName] | None = None) -> DataFrame:
    """Keep one whole row per key: the first in ``order`` (ascending, nulls last).

    The default order is all remaining columns, so the choice never depends on
    file listing or partitioning.  Null keys form one group.
    """
    if order is None:
        order = [c for c in df.columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*_ascending_nulls_last(order))
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


# --------------------------------------------------------------------------
# Set operations
# --------------------------------------------------------------------------

def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Positional union of many inputs, duplicates kept."""
    return functools.reduce(DataFrame.union, dfs)


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union aligned by name; columns absent from an input are null there."""
    return functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


# --------------------------------------------------------------------------
# Aggregates
# --------------------------------------------------------------------------

def payment_summary(payments: DataFrame, key: str, date: Column, amount: Column) -> DataFrame:
    """Per payment key: first and last non-null date, count of non-null dates, ``'S'``, total amount.

    Every row counts, exact repeats included; nulls are skipped by the sums
    and the result is null when every amount is null.  All aggregates are
    algebraic, so Spark combines them map-side before the shuffle.
    """
    return (
        payments.select(F.col(key), date.alias("_date"), amount.alias("_amount"))
        .groupBy(key)
        .agg(
            F.min("_date").alias("DT_PRIMEIRO_PAG"),
            F.max("_date").alias("DT_ULTIMO_PAG"),
            F.count("_date").alias("QNT_PAG"),
            F.lit("S").alias("PAGO"),
            F.sum("_amount").alias("valor_total_pago"),
        )
    )


def preview(df: DataFrame, n: int, order: Sequence[ColumnOrName]) -> DataFrame:
    """First ``n`` rows in ``order`` (ascending, nulls last).

    Spark plans this as ``TakeOrderedAndProject``: each task keeps its own top
    ``n`` and only those reach the final merge.
    """
    return df.orderBy(*_ascending_nulls_last(order)).limit(n)
