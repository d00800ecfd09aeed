"""The pivot: any dimensions against time with stock, mean price, units sold
and estimated sales.

Plan shape: facts (pruned to one source and, when given, an upper date
bound) -> join to snapshots for the time -> aggregate per group and snapshot
(partial aggregation before the shuffle) -> one ``lag`` window per group ->
date filters -> projection.  Date filters sit above the window on purpose:
the first visible period is compared with the group's previous snapshot,
however old.  Units sold are computed after grouping, so a coarse pivot is
never derived from a finer one.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse.schemas import FIXED_DIMENSIONS, MEASURES, SNAPSHOT_KEYS, TIME_COLUMNS

_NAME = re.compile(r"^[a-z0-9_]+$")
_DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")
_MONTH = re.compile(r"^\d{4}-\d{2}$")
# Output order of the measure columns.
MEASURE_ORDER = ["quantity", "avg_price", "quantity_sold", "estimated_sales"]


@dataclass(frozen=True)
class PivotRequest:
    """What to pivot.  ``rows`` are dimension names, ``period`` is
    ``snapshot_date`` or ``snapshot_time``.  With ``sitemap_uid=None`` every
    source is covered at once and ``sitemap_uid`` joins the group keys."""

    rows: tuple
    period: str = "snapshot_date"
    measures: tuple = tuple(MEASURES)
    sitemap_uid: str | None = None
    start_date: str | None = None
    end_date: str | None = None
    month: str | None = None
    require_source: bool = True
    extra: dict = field(default_factory=dict)

    def validate(self) -> None:
        if not self.rows:
            raise ValueError("rows must not be empty")
        if not self.measures:
            raise ValueError("measures must not be empty")
        if self.period not in TIME_COLUMNS:
            raise ValueError(f"period must be one of {TIME_COLUMNS}, got {self.period!r}")
        for name in self.rows:
            if not isinstance(name, str) or not _NAME.match(name):
                raise ValueError(f"invalid dimension name {name!r}")
        if len(set(self.rows)) != len(self.rows):
            raise ValueError("a dimension is requested twice")
        taken = set(TIME_COLUMNS) | set(MEASURES)
        clash = [r for r in self.rows if r in taken]
        if clash:
            raise ValueError(f"dimension names clash with output columns: {clash}")
        unknown = [m for m in self.measures if m not in MEASURES]
        if unknown:
            raise ValueError(f"unknown measures: {unknown}")
        if len(set(self.measures)) != len(self.measures):
            raise ValueError("a measure is requested twice")
        for label, value in (("start_date", self.start_date), ("end_date", self.end_date)):
            if value is not None and not _DATE.match(value):
                raise ValueError(f"{label} must be YYYY-MM-DD, got {value!r}")
        if self.month is not None and not _MONTH.match(self.month):
            raise ValueError(f"month must be YYYY-MM, got {self.month!r}")
        if self.require_source and self.sitemap_uid is None:
            raise ValueError("a pivot needs a source (sitemap_uid)")


def filter_sitemap(facts: DataFrame, sitemap_uid: str, sitemaps: DataFrame | None = None) -> DataFrame:
    """Restrict to one source (a partition filter on stored facts).  Given
    the sitemaps table, an unknown uid is an error rather than an empty
    result."""
    if sitemaps is not None:
        known = sitemaps.where(F.col("sitemap_uid") == F.lit(sitemap_uid)).limit(1).count()
        if known == 0:
            raise ValueError(f"unknown sitemap_uid {sitemap_uid!r}")
    return facts.where(F.col("sitemap_uid") == F.lit(sitemap_uid))


def _checked_date(text: str):
    import datetime as dt
    try:
        return dt.date.fromisoformat(text)
    except ValueError as exc:
        raise ValueError(f"invalid date {text!r}") from exc


def filter_date_range(df: DataFrame, start_date: str | None = None, end_date: str | None = None,
                      col: str = "snapshot_date") -> DataFrame:
    """Inclusive bounds on the snapshot date, each optional."""
    if start_date is not None:
        df = df.where(F.col(col) >= F.lit(_checked_date(start_date)))
    if end_date is not None:
        df = df.where(F.col(col) <= F.lit(_checked_date(end_date)))
    return df


def month_bounds(month: str):
    import datetime as dt
    first = _checked_date(month + "-01")
    nxt = dt.date(first.year + (first.month == 12), first.month % 12 + 1, 1)
    return first, nxt - dt.timedelta(days=1)


def filter_month(df: DataFrame, month: str, col: str = "snapshot_date") -> DataFrame:
    """One calendar month (``YYYY-MM``); combines with a date range by AND."""
    first, last = month_bounds(month)
    return df.where((F.col(col) >= F.lit(first)) & (F.col(col) <= F.lit(last)))


def enrich_facts(facts: DataFrame, snapshots: DataFrame, attributes: DataFrame | None = None) -> DataFrame:
    """Attach each fact's snapshot time and load job; with attributes given
    as a per-fact map table, attach them with a left join (facts without any
    keep an empty map)."""
    snaps = snapshots.select(*SNAPSHOT_KEYS, "snapshot_time", "scrape_job_id")
    out = facts.join(snaps, SNAPSHOT_KEYS, "inner")
    if attributes is not None:
        keys = SNAPSHOT_KEYS + ["product_key"]
        out = (out.drop("attributes")
               .join(attributes.select(*keys, F.col("attributes").alias("_attrs")), keys, "left")
               .withColumn("attributes", F.coalesce("_attrs", F.create_map().cast("map<string,string>")))
               .drop("_attrs"))
    return out


def dimension(name: str):
    """Column for a dimension name: a fixed fact column, else the attribute
    of that key (null when absent; unknown names are not an error)."""
    if name in FIXED_DIMENSIONS:
        return F.col(name)
    return F.col("attributes")[name]


def resolve_dimensions(facts: DataFrame, names: list[str], keep: list[str] | None = None) -> DataFrame:
    """Select ``keep`` columns plus one string column per requested name."""
    keep = keep if keep is not None else SNAPSHOT_KEYS + ["product_key"]
    return facts.select(*keep, *[dimension(n).alias(n) for n in names])


def period_stock(enriched: DataFrame, group: list[str]) -> DataFrame:
    """Per group and snapshot: summed quantity and the unweighted mean price
    (nulls skipped; all-null gives null).  The mean is the exact decimal sum
    over the count, so it does not depend on row order.  A sum that is too
    large for a BIGINT is null and leaves the other groups alone."""
    return (enriched.groupBy(*group, "snapshot_date", "snapshot_time")
            .agg(F.try_sum("quantity").alias("quantity"),
                 F.try_divide(F.sum("price").cast("double"), F.count("price")).alias("avg_price")))


def quantity_sold(stock: DataFrame, group: list[str]) -> DataFrame:
    """Stock drop since the group's previous snapshot, floored at 0; 0 for
    the first snapshot, a restock, or a null on either side."""
    w = Window.partitionBy(*group).orderBy("snapshot_time")
    prev = F.lag("quantity").over(w)
    return stock.withColumn("quantity_sold", F.greatest(F.coalesce(prev - F.col("quantity"), F.lit(0)), F.lit(0)))


def estimated_sales(sold: DataFrame) -> DataFrame:
    """Units sold times the current snapshot's mean price (null with it)."""
    return sold.withColumn("estimated_sales", F.col("quantity_sold").cast("double") * F.col("avg_price"))


def pivot_long(facts: DataFrame, snapshots: DataFrame, request: PivotRequest,
               sitemaps: DataFrame | None = None) -> DataFrame:
    """One row per group and period with the requested measures."""
    request.validate()
    rows = list(request.rows)
    group = rows if request.sitemap_uid is not None else ["sitemap_uid"] + [r for r in rows if r != "sitemap_uid"]
    if request.sitemap_uid is not None:
        facts = filter_sitemap(facts, request.sitemap_uid, sitemaps)
        snapshots = snapshots.where(F.col("sitemap_uid") == F.lit(request.sitemap_uid))
    # Later snapshots never change earlier rows, so the upper bound may cut
    # the scan; the lower bound must wait until after the window.
    upper = [d for d in (request.end_date, request.month and str(month_bounds(request.month)[1])) if d]
    if upper:
        bound = min(upper)
        facts = filter_date_range(facts, None, bound)
        snapshots = filter_date_range(snapshots, None, bound)
    needed = set(r for r in rows if r in FIXED_DIMENSIONS)
    needs_attrs = any(r not in FIXED_DIMENSIONS and r != "sitemap_uid" for r in rows)
    cols = SNAPSHOT_KEYS + ["quantity", "price"] + sorted(needed) + (["attributes"] if needs_attrs else [])
    enriched = enrich_facts(facts.select(*cols), snapshots)
    enriched = enriched.select(
        "snapshot_date", "snapshot_time", "quantity", "price",
        *[F.col("sitemap_uid") if g == "sitemap_uid" else dimension(g).alias(g) for g in group])
    out = estimated_sales(quantity_sold(period_stock(enriched, group), group))
    out = filter_date_range(out, request.start_date, request.end_date)
    if request.month:
        out = filter_month(out, request.month)
    measures = [m for m in MEASURE_ORDER if m in request.measures]
    return out.select(*([g for g in group if g not in rows] + rows), request.period, *measures)
