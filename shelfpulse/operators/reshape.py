"""Reshaping a long pivot result: the period axis, the nested API form, the
zero-filled drill-down, the wide crosstab and display strings.

The period axis has one entry per snapshot date or time present, so it is
bounded by the calendar, not by the data volume; it is the only thing these
operators bring to the driver, and only where its values must become column
names or literal arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.dates import period_label
from shelfpulse.functions.text import unicode_trim
from shelfpulse.operators.ordering import with_position
from shelfpulse.operators.totals import measures_of, row_totals, zero

# Display labels of the measures.
MEASURE_LABELS = {
    "quantity": "Quantity",
    "avg_price": "Avg Price",
    "quantity_sold": "Qty Sold",
    "estimated_sales": "Estimated Sales",
}
MONEY = {"avg_price", "estimated_sales"}


def period_axis(long: DataFrame, period: str = "snapshot_date") -> DataFrame:
    """Sorted distinct periods present (no calendar filling): period label
    and 1-based position."""
    axis = long.select(F.col(period).alias("_p")).distinct()
    axis = with_position(axis, [F.col("_p").asc()])
    return axis.select(period_label(F.col("_p"), period).alias("period"), "position")


def axis_values(long: DataFrame, period: str = "snapshot_date") -> list:
    """The sorted period values, collected: bounded by the number of
    snapshot dates or times in the result."""
    return [r[0] for r in long.select(period).distinct().orderBy(period).collect()]


def _cell(ms: list[str]) -> Column:
    return F.struct(*[zero(m).alias(m) for m in ms])


def pivot_nested(long: DataFrame, rows: list[str], period: str = "snapshot_date") -> DataFrame:
    """One row per group: a sparse period-label -> measures map (nulls as 0)
    and the additive row totals as ``total_<measure>`` columns."""
    ms = measures_of(long)
    entries = F.collect_list(F.struct(period_label(F.col(period), period).alias("k"), _cell(ms).alias("v")))
    return long.groupBy(*rows).agg(
        F.map_from_entries(F.array_sort(entries)).alias("cells"),
        *[F.sum(zero(m)).cast(_type(m)).alias(f"total_{m}") for m in ms])


def period_breakdown(long: DataFrame, rows: list[str], period: str = "snapshot_date",
                     axis: list | None = None) -> DataFrame:
    """Every group times every period of the axis, zero-filled where the
    group is missing, with ``has_data`` when any measure is non-zero.

    Each group's cells are gathered into one small map (one entry per period
    present), then the literal axis is exploded per group: no join, no
    cross product of tables.
    """
    ms = measures_of(long)
    axis = axis if axis is not None else axis_values(long, period)
    cells = long.groupBy(*rows).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(period), _cell(ms)))).alias("_cells"))
    axis_type = long.schema[period].dataType.simpleString()
    axis_col = F.array(*[F.lit(v) for v in axis]) if axis else F.array().cast(f"array<{axis_type}>")
    out = cells.select(*rows, "_cells", F.explode(axis_col).alias(period))
    got = F.col("_cells")[F.col(period)]
    vals = [F.coalesce(got[m], F.lit(0)).cast(_type(m)).alias(m) for m in ms]
    out = out.select(*rows, period, *vals)
    return out.withColumn("has_data", F.greatest(*[F.col(m) != 0 for m in ms]) if len(ms) > 1 else F.col(ms[0]) != 0)


def drill_down(long: DataFrame, group: dict, period: str = "snapshot_date") -> DataFrame:
    """One group of the pivot at every period of the whole result, zeros where
    it has no row, and a last row with its totals over all of them.

    ``group`` maps dimension names to values, null included.  A group that
    isn't in the pivot gives no rows.
    """
    ms = measures_of(long)
    own = F.lit(True)
    for name, value in group.items():
        own = own & F.col(name).eqNullSafe(F.lit(value))
    names = [F.lit(v).cast(long.schema[n].dataType).alias(n) for n, v in group.items()]
    cells = long.groupBy(period).agg(F.bool_or(own).alias("_own"), *[
        F.coalesce(F.max(F.when(own, zero(m))), F.lit(0)).cast(_type(m)).alias(m) for m in ms])
    has_data = F.lit(False)
    for m in ms:
        has_data = has_data | (F.col(m) != 0)
    rows = cells.select(*names, F.lit(False).alias("is_total"), period_label(F.col(period), period).alias("period"), *ms, has_data.alias("has_data"))
    last = {"quantity": F.max_by("quantity", period), "avg_price": F.avg("avg_price")}
    total = cells.agg(F.bool_or("_own").alias("_own"), *[last.get(m, F.sum(m)).cast(_type(m)).alias(m) for m in ms]).where("_own").select(
        *names, F.lit(True).alias("is_total"), F.lit("Total").alias("period"), *ms, F.lit(None).cast("boolean").alias("has_data"))
    # The total exists only if the group does.
    return rows.join(total.select(F.lit(False).alias("is_total")), "is_total", "left_semi").select(*total.columns).unionByName(total)


def source_label(name: Column, uid: Column) -> Column:
    """``name - uid`` as sources are listed; the uid alone without a name."""
    trimmed = unicode_trim(name)
    return F.when(trimmed != "", F.concat(trimmed, F.lit(" - "), uid)).otherwise(uid)


def pivot_wide(long: DataFrame, rows: list[str], period: str = "snapshot_date",
               axis: list | None = None) -> DataFrame:
    """Crosstab: one column per period and measure (``<label>|<measure>``,
    gaps as 0), grid row totals on the right as ``total|<measure>``, and a
    final row with ``is_total`` set holding the column and grand totals.

    The width is periods times measures; for very many periods the long form
    is the one that scales.
    """
    from shelfpulse.operators.totals import column_totals, grand_totals

    ms = measures_of(long)
    axis = axis if axis is not None else axis_values(long, period)
    labels = {v: _label_text(v, period) for v in axis}
    # One aggregate per (period, measure) under an explicit name: the same
    # work as DataFrame.pivot, without depending on how Spark names columns
    # for timestamp values.
    cells = [F.coalesce(F.first(F.when(F.col(period) == F.lit(v), zero(m)), ignorenulls=True), F.lit(0))
             .cast(_type(m)).alias(f"{labels[v]}|{m}") for v in axis for m in ms]
    body = long.groupBy(*rows).agg(*cells) if cells else long.select(*rows).distinct()
    rt = row_totals(long, rows, period).select(*rows, *[F.col(m).alias(f"total|{m}") for m in ms])
    body = body.join(rt, [body[r].eqNullSafe(rt[r]) for r in rows], "inner").select(
        *[body[r] for r in rows], *[body[f"`{labels[v]}|{m}`"] for v in axis for m in ms],
        *[rt[f"`total|{m}`"] for m in ms]).withColumn("is_total", F.lit(False))
    ct = column_totals(long, period)
    ct_row = ct.agg(*[F.coalesce(F.first(F.when(F.col(period) == F.lit(v), F.col(m)), ignorenulls=True),
                                 F.lit(0)).cast(_type(m)).alias(f"{labels[v]}|{m}") for v in axis for m in ms])
    gt = grand_totals(row_totals(long, rows, period)).select(*[F.col(m).alias(f"total|{m}") for m in ms])
    # Both sides are single rows: stack them and fold into one row.
    stacked = ct_row.unionByName(gt, allowMissingColumns=True)
    total = stacked.agg(*[F.first(F.col(f"`{c}`"), ignorenulls=True).alias(c) for c in ct_row.columns + gt.columns])
    total = total.select(*[F.lit(None).cast("string").alias(r) for r in rows], "*").withColumn("is_total", F.lit(True))
    return body.unionByName(total, allowMissingColumns=True)


def _type(m: str) -> str:
    return "bigint" if m in ("quantity", "quantity_sold") else "double"


def _label_text(v, period: str) -> str:
    if period == "snapshot_time":
        import datetime as dt
        # Collected timestamps are naive local times; astimezone reads them so.
        t = v.astimezone(dt.timezone.utc)
        return t.strftime("%Y-%m-%dT%H:%M:%S.") + f"{t.microsecond // 1000:03d}Z"
    return v.isoformat()


def field_label(name: str) -> str:
    """Title-cased field label: ``product_type`` -> ``Product Type``."""
    return " ".join(w[:1].upper() + w[1:] for w in name.split("_"))


def money_text(c: Column) -> Column:
    """``$1,234.50``: comma groups, two decimals, rounded half up."""
    return F.concat(F.lit("$"), F.format_number(F.round(c, 2), 2))


def integer_text(c: Column) -> Column:
    """``1,234``: an integer with comma groups."""
    return F.format_number(c, 0)


def format_report(long: DataFrame, rows: list[str], period: str = "snapshot_date") -> DataFrame:
    """Display strings for pivot rows; a null measure shows as 0 or $0.00."""
    ms = measures_of(long)
    texts = []
    for m in ms:
        v = F.coalesce(F.col(m), F.lit(0))
        texts.append((money_text(v) if m in MONEY else integer_text(v)).alias(f"{m}_text"))
    return long.select(*rows, period_label(F.col(period), period).alias("period"), *texts)
