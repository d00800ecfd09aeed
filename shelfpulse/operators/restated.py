"""Figures that changed after they were first reported.

A snapshot's figures depend on which loads had landed: its own load may be
replaced by a later scrape of the day, and its units sold are measured against
an older snapshot that may land or be replaced afterwards.  So every load that
ever counted for its day gets the time span in which it did, and the figures of
any moment follow from the loads whose span covers it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse.operators.pivot import estimated_sales, quantity_sold
from shelfpulse.operators.snapshots import loads
from shelfpulse.schemas import SNAPSHOT_KEYS

FIGURES = ["quantity", "quantity_sold", "estimated_sales"]


def load_spans(payloads: DataFrame) -> DataFrame:
    """The loads that counted for their source and day at some time: from
    ``since``, when they landed, to before ``until``, when a later scrape did
    (null: still counts).  ``reported_at`` is when the day's first load landed."""
    landed = loads(payloads).groupBy(*SNAPSHOT_KEYS, "scrape_job_id").agg(
        F.max("scraped_at").alias("snapshot_time"), F.min("landed_at").alias("since"))
    day = Window.partitionBy(*SNAPSHOT_KEYS)
    as_landed = day.orderBy("since")
    rank = F.struct("snapshot_time", "scrape_job_id")
    # The frame ends with all loads that landed at the same time.
    counted = (landed.withColumn("reported_at", F.min("since").over(day))
               .withColumn("_best", F.max(rank).over(as_landed)).where(F.col("_best") == rank).drop("_best"))
    return counted.withColumn("until", F.lead("since").over(as_landed))


def covers(since: Column, until: Column, moment: Column) -> Column:
    return (since <= moment) & F.coalesce(until > moment, F.lit(True))


def first_figures(stock: DataFrame, group: list[str]) -> DataFrame:
    """Figures of each snapshot as they were when its first load landed.

    The stock before is nearly always that of the row before, in order of date
    and landing.  Only where that row did not count yet, or no longer, the
    group's older rows are searched for the latest one that did.
    """
    moment = F.col("reported_at")
    before = F.lag(F.struct("quantity", "since", "until")).over(Window.partitionBy(*group).orderBy("snapshot_date", "since"))
    first = stock.withColumn("_b", before).where(F.col("since") == moment)
    counted = F.coalesce(covers(F.col("_b.since"), F.col("_b.until"), moment), F.lit(True))
    near = first.where(counted).withColumn("_stock", F.col("_b.quantity"))
    keys = [*group, "snapshot_date"]
    far = first.where(~counted)
    older = stock.select(*[F.col(c).alias(f"_{c}") for c in [*keys, "quantity", "since", "until"]])
    older_ones = [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in group] + [
        F.col("_snapshot_date") < F.col("snapshot_date"), covers(F.col("_since"), F.col("_until"), moment)]
    kept = ["quantity", "avg_price", "reported_at"]
    far = far.join(older, older_ones, "left").groupBy(*keys, *kept).agg(
        F.max(F.struct("_snapshot_date", "_quantity"))["_quantity"].alias("_stock"))
    sold = F.greatest(F.coalesce(F.col("_stock") - F.col("quantity"), F.lit(0)), F.lit(0))
    return estimated_sales(near.select(*keys, *kept, "_stock").unionByName(far).withColumn("quantity_sold", sold))


def restated_figures(stock: DataFrame, group: list[str]) -> DataFrame:
    """Rows of the pivot whose stock or units sold are not what was first
    reported.  ``stock`` has the stock and mean price of each group in each
    load of ``load_spans``, with the columns of that.  A group that is missing
    on one side has null figures there."""
    keys = [*group, "snapshot_date"]
    current = estimated_sales(quantity_sold(stock.where("until IS NULL"), group))
    sides = [df.select(*keys, "reported_at", F.struct(*FIGURES).alias(name))
             for name, df in (("_first", first_figures(stock, group)), ("_now", current))]
    both = sides[0].unionByName(sides[1], allowMissingColumns=True).groupBy(*keys).agg(
        *[F.max(c).alias(c) for c in ("reported_at", "_first", "_now")])
    same = [F.col(f"_first.{m}").eqNullSafe(F.col(f"_now.{m}")) for m in ("quantity", "quantity_sold")]
    return both.where(~(same[0] & same[1])).select(
        *keys, "reported_at", *[c for m in FIGURES for c in (F.col(f"_first.{m}").alias(f"first_{m}"), F.col(f"_now.{m}"))])
