"""Totals over a long pivot result, in the three flavours the product shows.

* additive: every measure summed (the API's totals; stock and prices summed
  too, kept as the product defines them);
* grid: over the periods where a group appears, last stock, mean price and
  summed units and sales;
* detail: like grid but over every period of the axis, gaps counted as 0.

Null measures count as 0 in all of them.  Each is a grouped aggregation with
partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse.operators.pivot import MEASURE_ORDER

_LONG_TYPES = {"quantity": "bigint", "quantity_sold": "bigint", "avg_price": "double", "estimated_sales": "double"}


def zero(m: str) -> Column:
    """A measure with null as 0, in its output type."""
    return F.coalesce(F.col(m), F.lit(0)).cast(_LONG_TYPES[m])


def measures_of(long: DataFrame) -> list[str]:
    return [m for m in MEASURE_ORDER if m in long.columns]


def _sum(m: str) -> Column:
    return F.sum(zero(m)).cast(_LONG_TYPES[m]).alias(m)


def additive_row_totals(long: DataFrame, rows: list[str]) -> DataFrame:
    """Every measure summed over the group's periods."""
    return long.groupBy(*rows).agg(*[_sum(m) for m in measures_of(long)])


def additive_column_totals(long: DataFrame, period: str = "snapshot_date") -> DataFrame:
    """Every measure summed over the groups present in each period."""
    return long.groupBy(period).agg(*[_sum(m) for m in measures_of(long)])


def _grid_agg(m: str, period: str) -> Column:
    if m == "quantity":
        return F.max_by(zero(m), F.col(period)).alias(m)
    if m == "avg_price":
        return F.avg(zero(m)).alias(m)
    return _sum(m)


def row_totals(long: DataFrame, rows: list[str], period: str = "snapshot_date") -> DataFrame:
    """Grid row totals over the periods where the group appears: stock at
    its latest period, mean of its prices, summed units sold and sales."""
    return long.groupBy(*rows).agg(*[_grid_agg(m, period) for m in measures_of(long)])


def monthly_totals(long: DataFrame, source: str, rows: list[str]) -> DataFrame:
    """Grid row totals of each calendar month, next to the group's sales in
    the month before (null without rows there), and the group's rank by units
    sold among those of the same ``source`` column and month."""
    group = [source, *rows]
    months = row_totals(long.withColumn("_m", F.trunc("snapshot_date", "month")), [*group, "_m"])
    before = F.lag(F.struct("_m", "quantity_sold", "estimated_sales")).over(Window.partitionBy(*group).orderBy("_m"))
    months = months.withColumn("_b", before)
    follows = F.add_months("_b._m", 1) == F.col("_m")
    rank = F.rank().over(Window.partitionBy(source, "_m").orderBy(F.desc("quantity_sold")))
    return months.select(
        *group, F.date_format("_m", "yyyy-MM").alias("month"), *measures_of(months),
        *[F.when(follows, F.col(f"_b.{m}")).alias(f"previous_{m}") for m in ("quantity_sold", "estimated_sales")],
        rank.cast("long").alias("sales_rank"))


def column_totals(long: DataFrame, period: str = "snapshot_date") -> DataFrame:
    """Grid per-period totals: mean price over the groups present, the other
    measures summed."""
    aggs = [F.avg(zero(m)).alias(m) if m == "avg_price" else _sum(m) for m in measures_of(long)]
    return long.groupBy(period).agg(*aggs)


def grand_totals(row_total: DataFrame) -> DataFrame:
    """One row: the row totals summed, their prices averaged; 0 when there
    are no groups."""
    ms = [m for m in MEASURE_ORDER if m in row_total.columns]
    aggs = []
    for m in ms:
        agg = F.avg(F.col(m)) if m == "avg_price" else F.sum(F.col(m))
        aggs.append(F.coalesce(agg, F.lit(0)).cast(_LONG_TYPES[m]).alias(m))
    return row_total.agg(*aggs)


def detail_totals(breakdown: DataFrame, rows: list[str], period: str = "snapshot_date") -> DataFrame:
    """Drill-down totals over a zero-filled breakdown (every axis period per
    group): stock at the last axis period, mean price over all periods, and
    summed units and sales."""
    ms = [m for m in MEASURE_ORDER if m in breakdown.columns]
    return breakdown.groupBy(*rows).agg(*[_grid_agg(m, period) for m in ms])
