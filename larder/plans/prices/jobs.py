"""Price-tracking jobs over the listing feed and the second retailer's offers.

The listing feed repeats a product at every scrape, mostly at an unchanged price. The history
keeps only the changes, each with the time span in which its price was in force, so
that a price at any moment is found by an equality join on the product and its day.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.operators.rows import latest_per_key
from larder.plans.warehouse.jobs import offer_matches
from larder.session import stored
from larder.sources import tables


def _cents(price: Column) -> Column:
    """The price to the cent; null unless it is a finite number above zero."""
    rounded = F.round(price, 2)
    return F.when((rounded > 0) & (rounded < float("inf")), rounded)


def _named(column: str) -> Column:
    return F.col(column).rlike(r"\S")


def _by_day(rows: DataFrame, *figures: Column) -> DataFrame:
    """One row per product and day with `figures`: what a product's other days need to know of that day."""
    return rows.groupBy("product_id", "day").agg(*figures)


def price_changes(listings: DataFrame) -> DataFrame:
    """The opening price and each price change per product, with the time until the next one.

    Prices are compared within a product's day. Days are linked through one row each, so a
    product that holds much of the feed is not sorted in one task.
    """
    priced = listings.where(_named("product_id")).select(
        "product_id", "capture_id", F.col("scraped_at").alias("changed_at"), _cents(F.col("price_cad")).alias("price"))
    seen = latest_per_key(priced.where(F.col("price").isNotNull()), ["product_id", "changed_at"], ["capture_id"])
    seen = stored(seen.withColumn("day", F.to_date("changed_at")), "prices")
    days, in_day = Window.partitionBy("product_id").orderBy("day"), Window.partitionBy("product_id", "day").orderBy("changed_at")

    closing = _by_day(seen, F.max_by("price", "changed_at").alias("closing"))
    opening = closing.select("product_id", "day", F.lag("closing").over(days).alias("opening"))
    compared = seen.withColumn("before", F.lag("price").over(in_day)).join(opening, ["product_id", "day"])
    compared = compared.withColumn("previous_price", F.coalesce("before", "opening"))
    changes = stored(compared.where("previous_price is null or previous_price != price").drop("before", "opening"), "price-changes")

    counted = _by_day(changes, F.count("*").alias("n"), F.min("changed_at").alias("first"))
    earlier = F.coalesce(F.sum("n").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    linked = counted.select("product_id", "day", earlier.alias("earlier"), F.lead("first").over(days).alias("next_day"))
    return changes.withColumn("in_day", F.row_number().over(in_day) - 1).withColumn("next", F.lead("changed_at").over(in_day)).join(
        linked, ["product_id", "day"]).select(
        "product_id", (F.col("earlier") + F.col("in_day")).cast("int").alias("change_no"), "changed_at", "capture_id", "previous_price", "price",
        (100 * (F.col("price") - F.col("previous_price")) / F.col("previous_price")).alias("change_pct"),
        F.coalesce("next", "next_day").alias("valid_until"))


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price change of every listed product."""
    return price_changes(tables.listings(spark, data_dir))


def retailer_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each offer's price against the price that the matching listing had when the offer was seen."""
    listings, offers = tables.listings(spark, data_dir), tables.offers(spark, data_dir)
    matches = offer_matches(listings, offers).select("capture_id", F.col("matched_sku").alias("sku"))
    pairs = (listings.where(_named("product_id")).select("capture_id", "product_id")
             .join(matches.where(F.col("sku").isNotNull()), "capture_id").select("product_id", "sku").distinct())
    seen = offers.select("sku", F.col("scraped_at").alias("observed_at"), _cents(F.col("price").try_cast("double")).alias("offer_price"))
    observed = pairs.join(seen.where(F.col("offer_price").isNotNull()), "sku").withColumn("day", F.to_date("observed_at"))
    observed = stored(observed, "observed-offers")
    history = stored(price_changes(listings).withColumn("day", F.to_date("changed_at")), "price-history")

    # The price at the start of each day with an offer, from the last change on an earlier day.
    closing = _by_day(history, F.max_by("price", "changed_at").alias("closing"))
    days = closing.unionByName(observed.select("product_id", "day").distinct(), allowMissingColumns=True)
    before = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = _by_day(days, F.max("closing").alias("closing")).select(
        "product_id", "day", F.last("closing", ignorenulls=True).over(before).alias("opening"))

    o, h = observed.join(opening, ["product_id", "day"]).alias("o"), history.alias("h")
    in_force = ((F.col("o.product_id") == F.col("h.product_id")) & (F.col("o.day") == F.col("h.day")) & (F.col("h.changed_at") <= F.col("o.observed_at"))
                & (F.col("h.valid_until").isNull() | (F.col("o.observed_at") < F.col("h.valid_until"))))
    listing_price = F.coalesce("h.price", "o.opening")
    return o.join(h, in_force, "left").select(
        "o.product_id", "sku", "observed_at", "offer_price", listing_price.alias("listing_price"),
        F.round(F.col("offer_price") - listing_price, 2).alias("price_gap"))
