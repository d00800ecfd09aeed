"""Named pivot and report jobs over a folder of raw tables.

Each job takes ``(spark, root)`` plus keyword parameters whose defaults are
the standard dashboard view: the largest source (``500000``) pivoted by
manufacturer and product type against snapshot dates with all four
measures.  Every job reads the whole tables and lets Catalyst prune.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.operators import changes
from shelfpulse.operators import dimensions as dims
from shelfpulse.operators import reshape, restated, totals
from shelfpulse.operators.listings import listing_facts
from shelfpulse.operators.ordering import sort_columns, with_position
from shelfpulse.operators.pivot import (
    PivotRequest,
    enrich_facts,
    estimated_sales,
    filter_sitemap,
    period_stock,
    pivot_long,
    quantity_sold,
    resolve_dimensions,
)
from shelfpulse.operators.snapshots import winner_listings
from shelfpulse.plans.pipeline import Pipeline
from shelfpulse.schemas import MEASURES, SNAPSHOT_KEYS
from shelfpulse.session import checkpoint_root, work_folder
from shelfpulse.sources.sinks import export_csv_lines, write_json_objects
from shelfpulse.sources.tables import Tables

DEFAULT_SOURCE = "500000"
DEFAULT_ROWS = ("manufacturer", "product_type")


def run_pivot(spark: SparkSession, root: str, rows=DEFAULT_ROWS, period: str = "snapshot_date",
              measures=tuple(MEASURES), sitemap_uid: str | None = DEFAULT_SOURCE,
              start_date: str | None = None, end_date: str | None = None, month: str | None = None,
              check_source: bool = False) -> DataFrame:
    """The long pivot for one request (see ``PivotRequest``)."""
    p = Pipeline(spark, root)
    req = PivotRequest(rows=tuple(rows), period=period, measures=tuple(measures), sitemap_uid=sitemap_uid,
                       start_date=start_date, end_date=end_date, month=month,
                       require_source=sitemap_uid is not None)
    return pivot_long(p.facts, p.snapshots, req, p.tables.sitemaps if check_source else None)


def settled(long: DataFrame) -> DataFrame:
    """Checkpoint a pivot result that a report reads several times (axis,
    cells, totals), so the facts are computed once.  The long result is
    groups times periods, small next to the facts, and the checkpoint lives
    in the shared checkpoint folder, so it survives a lost executor."""
    checkpoint_root(long.sparkSession)
    return long.checkpoint(eager=True)


def pivot_report(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Flagship pivot: per manufacturer, product type and snapshot date of
    the default source, stock, mean price, units sold and estimated sales."""
    return run_pivot(spark, root, **kw)


def pivot_by_part_number(spark: SparkSession, root: str) -> DataFrame:
    """Product-level stock history by manufacturer and part number."""
    return run_pivot(spark, root, rows=("manufacturer", "part_number"))


def pivot_all_sitemaps(spark: SparkSession, root: str) -> DataFrame:
    """Every source at once by product type, each source its own group."""
    return run_pivot(spark, root, rows=("sitemap_uid", "product_type"), sitemap_uid=None)


def pivot_by_attribute(spark: SparkSession, root: str) -> DataFrame:
    """Pivot on open-ended attributes (housing colour, contact finish)
    against snapshot time."""
    return run_pivot(spark, root, rows=("housing_color", "contact_finish"), period="snapshot_time")


def filter_date_range(spark: SparkSession, root: str, start_date: str = "2024-03-01",
                      end_date: str = "2024-05-31") -> DataFrame:
    """A date window of the flagship pivot, units sold measured against
    history before the window."""
    return run_pivot(spark, root, start_date=start_date, end_date=end_date)


def filter_month(spark: SparkSession, root: str, month: str = "2024-02") -> DataFrame:
    """The dashboard's default view: one calendar month of the flagship
    pivot."""
    return run_pivot(spark, root, month=month)


def order_pivot(spark: SparkSession, root: str) -> DataFrame:
    """The flagship pivot with its 1-based report position."""
    long = run_pivot(spark, root)
    return with_position(long, sort_columns(list(DEFAULT_ROWS), "snapshot_date"))


def filter_sitemap_facts(spark: SparkSession, root: str, sitemap_uid: str = DEFAULT_SOURCE) -> DataFrame:
    """Facts of one source; an uid missing from sitemaps is an error."""
    p = Pipeline(spark, root)
    facts = filter_sitemap(p.facts, sitemap_uid, p.tables.sitemaps)
    return facts.select("snapshot_date", "product_key", "quantity", "price")


def enrich_facts_job(spark: SparkSession, root: str) -> DataFrame:
    """Facts with snapshot time, load job and attribute map (empty when a
    fact has none)."""
    p = Pipeline(spark, root)
    return enrich_facts(p.facts, p.snapshots).select(*SNAPSHOT_KEYS, "product_key", "snapshot_time", "scrape_job_id",
                      "quantity", "price", "attributes")


def period_stock_job(spark: SparkSession, root: str) -> DataFrame:
    """Per source, product type and snapshot: stock and mean price."""
    p = Pipeline(spark, root)
    enriched = enrich_facts(p.facts.select(*SNAPSHOT_KEYS, "product_type", "quantity", "price"), p.snapshots)
    return period_stock(enriched, ["sitemap_uid", "product_type"]).select(
        "sitemap_uid", "product_type", "snapshot_date", "snapshot_time", "quantity", "avg_price")


def quantity_sold_job(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per source, product type and snapshot."""
    group = ["sitemap_uid", "product_type"]
    return quantity_sold(period_stock_job(spark, root), group).select(
        *group, "snapshot_date", "quantity", "quantity_sold")


def estimated_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """Revenue estimate per source, product type and snapshot."""
    group = ["sitemap_uid", "product_type"]
    return estimated_sales(quantity_sold(period_stock_job(spark, root), group)).select(
        *group, "snapshot_date", "avg_price", "estimated_sales")


def resolve_dimensions_job(spark: SparkSession, root: str,
                           names=("manufacturer", "rows", "housing_color", "price", "no_such_key")) -> DataFrame:
    """Requested dimension names read from every fact."""
    return resolve_dimensions(Pipeline(spark, root).facts, list(names))


def populated_dimensions(spark: SparkSession, root: str, sitemap_uid: str = DEFAULT_SOURCE) -> DataFrame:
    return dims.populated_dimensions(Pipeline(spark, root).facts, sitemap_uid=sitemap_uid)


def dynamic_dimensions(spark: SparkSession, root: str, sitemap_uid: str = DEFAULT_SOURCE) -> DataFrame:
    return dims.dynamic_dimensions(Pipeline(spark, root).facts, sitemap_uid=sitemap_uid)


def available_dimensions(spark: SparkSession, root: str, sitemap_uid: str = DEFAULT_SOURCE,
                         start_date: str = "2024-03-01", end_date: str = "2024-05-31") -> DataFrame:
    return dims.available_dimensions(Pipeline(spark, root).facts, sitemap_uid=sitemap_uid,
                                     start_date=start_date, end_date=end_date)


# --- totals and reshapes of the flagship pivot -------------------------------------------

def period_axis(spark: SparkSession, root: str) -> DataFrame:
    return reshape.period_axis(run_pivot(spark, root))


def pivot_nested(spark: SparkSession, root: str) -> DataFrame:
    return reshape.pivot_nested(run_pivot(spark, root), list(DEFAULT_ROWS))


def pivot_wide(spark: SparkSession, root: str) -> DataFrame:
    return reshape.pivot_wide(settled(run_pivot(spark, root)), list(DEFAULT_ROWS))


def period_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return reshape.period_breakdown(settled(run_pivot(spark, root)), list(DEFAULT_ROWS))


def additive_row_totals(spark: SparkSession, root: str) -> DataFrame:
    return totals.additive_row_totals(run_pivot(spark, root), list(DEFAULT_ROWS))


def additive_column_totals(spark: SparkSession, root: str) -> DataFrame:
    return totals.additive_column_totals(run_pivot(spark, root))


def row_totals(spark: SparkSession, root: str) -> DataFrame:
    return totals.row_totals(run_pivot(spark, root), list(DEFAULT_ROWS))


def column_totals(spark: SparkSession, root: str) -> DataFrame:
    return totals.column_totals(run_pivot(spark, root))


def grand_totals(spark: SparkSession, root: str) -> DataFrame:
    return totals.grand_totals(totals.row_totals(run_pivot(spark, root), list(DEFAULT_ROWS)))


def drill_down_group(spark: SparkSession, root: str, group: dict | None = None) -> DataFrame:
    """One group of the flagship pivot opened up: its measures at every period
    and its totals.  Without ``group`` it is the first in report order."""
    rows = list(DEFAULT_ROWS)
    long = settled(run_pivot(spark, root))
    if group is None:
        first = long.select(*rows).orderBy(*sort_columns(rows)).first()
        group = first.asDict() if first else dict.fromkeys(rows)
    return reshape.drill_down(long, group)


def stock_change_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Why each product type's stock changed since its previous snapshot."""
    return changes.stock_change_breakdown(Pipeline(spark, root).facts, ["sitemap_uid", "product_type"])


def field_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Fields that appeared, vanished or thinned out since the source's
    previous snapshot."""
    return changes.field_drift(Pipeline(spark, root).listings)


def price_history(spark: SparkSession, root: str) -> DataFrame:
    """Every product's prices, one row per stretch without a change."""
    return changes.price_history(Pipeline(spark, root).facts)


def monthly_sales_report(spark: SparkSession, root: str) -> DataFrame:
    """Each source's months by manufacturer, ranked by units sold, next to
    the month before."""
    long = run_pivot(spark, root, rows=("sitemap_uid", "manufacturer"), sitemap_uid=None)
    return totals.monthly_totals(long, "sitemap_uid", ["manufacturer"])


def restated_figures(spark: SparkSession, root: str) -> DataFrame:
    """Stock and sales by product type that changed after they were first
    reported, because payloads came late or a source was scraped again."""
    t = Tables(spark, root)
    spans = restated.load_spans(t.payloads)
    facts = listing_facts(winner_listings(spans, t.payload_lines), keep=("scrape_job_id", "snapshot_time"))
    stock = period_stock(facts, ["sitemap_uid", "product_type", "scrape_job_id"]).drop("snapshot_time")
    return restated.restated_figures(settled(stock.join(spans, [*SNAPSHOT_KEYS, "scrape_job_id"])), ["sitemap_uid", "product_type"])


def detail_totals(spark: SparkSession, root: str) -> DataFrame:
    rows = list(DEFAULT_ROWS)
    return totals.detail_totals(reshape.period_breakdown(settled(run_pivot(spark, root)), rows), rows)


def format_report(spark: SparkSession, root: str) -> DataFrame:
    return reshape.format_report(run_pivot(spark, root), list(DEFAULT_ROWS))


def export_pivot_csv(spark: SparkSession, root: str, out_dir: str | None = None, month: str = "2024-02",
                     rows=("manufacturer",), measures=("quantity_sold", "avg_price")) -> DataFrame:
    """The dashboard CSV of a month's pivot, written as one text file and
    returned as (line_no, line) rows."""
    long = settled(run_pivot(spark, root, rows=rows, measures=measures, month=month))
    out_dir = out_dir or os.path.join(work_folder(spark, "export-csv"), "pivot.csv")
    return export_csv_lines(long, list(rows), list(measures), out_dir)


def export_pivot_json_groups(spark: SparkSession, root: str) -> DataFrame:
    """The per-group objects of the JSON export, read back from its files."""
    out_dir = os.path.join(work_folder(spark, "export-json"), "groups")
    export_pivot_json(spark, root, out_dir)
    cell = "struct<quantity: bigint, avg_price: double, quantity_sold: bigint, estimated_sales: double>"
    schema = ", ".join(f"{r} string" for r in DEFAULT_ROWS) + f", values map<string, {cell}>, totals {cell}"
    return spark.read.schema(schema).json(out_dir)


def export_pivot_json(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The API's JSON shape: one object per group written to ``out_dir``,
    and the one-row summary (period list, additive column totals) returned."""
    rows = list(DEFAULT_ROWS)
    long = settled(run_pivot(spark, root))
    out_dir = out_dir or os.path.join(work_folder(spark, "export-json"), "groups")
    nested = reshape.pivot_nested(long, rows)
    groups = nested.select(
        *rows, F.col("cells").alias("values"),
        F.struct(*[F.col(f"total_{m}").alias(m) for m in ["quantity", "avg_price", "quantity_sold", "estimated_sales"]])
        .alias("totals"))
    write_json_objects(groups, out_dir)
    ct = totals.additive_column_totals(long)
    label = F.date_format("snapshot_date", "yyyy-MM-dd")
    cell = F.struct("quantity", "avg_price", "quantity_sold", "estimated_sales")
    return ct.agg(
        F.array_sort(F.collect_list(label)).alias("columns"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct(label.alias("k"), cell.alias("v"))))).alias("column_totals"))
