"""What changed between neighbouring snapshots: stock by product, fields, and
prices.

The first two compare each snapshot with the one before it that has rows of the same
group.  Instead of a join of the two, each row is counted twice, once for its
own snapshot and once as the past of the next one, so one grouping brings
both sides together whatever their sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse.functions.text import unicode_trim
from shelfpulse.schemas import SNAPSHOT_KEYS


def now_and_before(rows: DataFrame, group: list[str]) -> DataFrame:
    """Each row at its own ``snapshot_date`` (``past`` false) and at the
    group's next one (``past`` true), with ``previous_date``, the date before
    it.  Dates without a previous one are left out.  Null groups are groups."""
    by_date = Window.partitionBy(*group).orderBy("snapshot_date")
    dates = rows.select(*group, "snapshot_date").distinct().select(
        *[F.col(g).alias(f"_{g}") for g in group], F.col("snapshot_date").alias("_at"),
        F.lag("snapshot_date").over(by_date).alias("_last"), F.lead("snapshot_date").over(by_date).alias("_next"))
    same = [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in group] + [F.col("snapshot_date") == F.col("_at")]
    turn = F.explode(F.array(
        F.struct(F.col("_at").alias("snapshot_date"), F.col("_last").alias("previous_date"), F.lit(False).alias("past")),
        F.struct(F.col("_next").alias("snapshot_date"), F.col("_at").alias("previous_date"), F.lit(True).alias("past"))))
    columns = [c for c in rows.columns if c != "snapshot_date"]
    return (rows.join(dates, same).select(*columns, turn.alias("_t")).select(*columns, "_t.*")
            .where(F.col("snapshot_date").isNotNull() & F.col("previous_date").isNotNull()))


def stock_change_breakdown(facts: DataFrame, group: list[str]) -> DataFrame:
    """Split each group's stock change since its previous snapshot into what
    its products did.

    ``dropped`` and ``restocked`` are falls and rises of products listed both
    times with known quantities, ``added`` and ``delisted`` the stock of those
    listed only now or only then, and ``unclear`` the change of products whose
    quantity is unknown on one side.  They balance: closing_stock =
    opening_stock - dropped + restocked + added - delisted + unclear.
    """
    sided = now_and_before(facts.select(*group, "snapshot_date", "product_key", "quantity"), group)
    past, quantity = F.col("past"), F.col("quantity")
    product = sided.groupBy(*group, "snapshot_date", "product_key").agg(
        F.bool_or(past).alias("was"), F.bool_or(~past).alias("is"),
        F.max(F.when(past, quantity)).alias("then"), F.max(F.when(~past, quantity)).alias("now"))
    now, then = F.col("now"), F.col("then")
    both, known = F.col("was") & F.col("is"), now.isNotNull() & then.isNotNull()

    def total(amount: Column, condition: Column = F.lit(True)) -> Column:
        return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0)).cast("long")

    sold = F.greatest(F.coalesce(F.sum("then") - F.sum("now"), F.lit(0)), F.lit(0)).cast("long")
    return product.groupBy(*group, "snapshot_date").agg(
        total(then).alias("opening_stock"),
        total(then - now, both & known & (then > now)).alias("dropped"),
        total(now - then, both & known & (now > then)).alias("restocked"),
        total(now, ~F.col("was")).alias("added"),
        total(then, ~F.col("is")).alias("delisted"),
        total(F.coalesce(now, F.lit(0)) - F.coalesce(then, F.lit(0)), both & ~known).alias("unclear"),
        total(now).alias("closing_stock"), sold.alias("quantity_sold"))


def field_drift(listings: DataFrame) -> DataFrame:
    """Per snapshot and field as written: how many listings have it filled,
    next to the source's previous snapshot with listings.

    ``change`` tells fields that appeared or vanished from those that were
    kept.  A field is filled when its trimmed text is neither empty nor ``-``.
    """
    filled = F.filter(F.map_entries("fields"), lambda e: ~unicode_trim(e["value"]).isin("", "-"))
    # One nameless entry for the listing itself, so that listings are counted along with their fields.
    names = F.concat(F.transform(filled, lambda e: e["key"]), F.array(F.lit(None).cast("string")))
    counts = listings.select(*SNAPSHOT_KEYS, F.explode(names).alias("field")).groupBy(*SNAPSHOT_KEYS, "field").agg(F.count(F.lit(1)).alias("n"))
    sided = now_and_before(counts, ["sitemap_uid"]).groupBy(*SNAPSHOT_KEYS, "previous_date", "field").agg(
        *[F.coalesce(F.sum(F.when(F.col("past") == was, F.col("n"))), F.lit(0)).alias(name) for was, name in ((False, "filled"), (True, "previous_filled"))])
    every = sided.where("field IS NULL").select(*SNAPSHOT_KEYS, F.col("filled").alias("listings"), F.col("previous_filled").alias("previous_listings"))
    change = F.when(F.col("previous_filled") == 0, "appeared").when(F.col("filled") == 0, "vanished").otherwise("kept")
    return sided.where("field IS NOT NULL").join(every, SNAPSHOT_KEYS).select(
        *SNAPSHOT_KEYS, "field", "previous_date", "filled", "previous_filled", "listings", "previous_listings", change.alias("change"))


def price_history(facts: DataFrame) -> DataFrame:
    """One row per stretch of a product's snapshots at an unchanged price, in
    cents, with the price of the stretch before it.

    Facts without a price neither end nor lengthen a stretch.  The windows and
    the grouping all follow the product, so the facts are shuffled once.
    """
    product = ["sitemap_uid", "product_key"]
    in_order = Window.partitionBy(*product).orderBy("snapshot_date")
    priced = facts.where("price IS NOT NULL").select(*product, "snapshot_date", F.round("price", 2).cast("decimal(18,2)").alias("price"))
    priced = priced.withColumn("_before", F.lag("price").over(in_order))
    starts = F.when(F.col("price").eqNullSafe(F.col("_before")), 0).otherwise(1)
    return priced.withColumn("_stretch", F.sum(starts).over(in_order)).groupBy(*product, "_stretch").agg(
        F.min("snapshot_date").alias("first_date"), F.max("snapshot_date").alias("last_date"), F.count(F.lit(1)).alias("snapshots"),
        F.min("price").alias("price"), F.min_by("_before", "snapshot_date").alias("previous_price")).drop("_stretch")
