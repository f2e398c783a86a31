"""One catalogue of every product that any source holds.

Listings are linked to the second retailer's offers and to the registry. Many listings may share an
offer or a registry row; those that no listing is linked to get a row of their own, so nothing is lost and
nothing unmatched appears twice.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.joins import flag_brand_exact
from larder.operators.rows import current_listings, latest_per_key
from larder.plans.catalogue.jobs import registry_matches
from larder.plans.warehouse.jobs import offer_matches
from larder.session import stored, work_dir
from larder.sources import tables
from larder.sources.tables import PRIMARY_SOURCE, REGISTRY_SOURCE, SECONDARY_SOURCE

COLUMNS = ["source", "source_id", "name", "brand", "offer_sku", "registry_url", "certification", "domestic_brand", "sources"]


def merge_sources(listings: DataFrame, offers: DataFrame, registry: DataFrame, links: DataFrame) -> DataFrame:
    """Rows of current `listings`, current `offers` and `registry`, given links (product_id, offer_sku, registry_url)."""
    text = F.lit(None).cast("string")
    first = listings.join(links, "product_id", "left").select(
        F.lit(PRIMARY_SOURCE).alias("source"), F.col("product_id").alias("source_id"), F.col("product_name").alias("name"), "brand", "offer_sku", "registry_url")
    second = offers.join(links.select(F.col("offer_sku").alias("sku")), "sku", "left_anti").select(
        F.lit(SECONDARY_SOURCE).alias("source"), F.col("sku").alias("source_id"), F.col("product_name").alias("name"), "brand", F.col("sku").alias("offer_sku"), text.alias("registry_url"))
    third = registry.join(links.select(F.col("registry_url").alias("url")), "url", "left_anti").select(
        F.lit(REGISTRY_SOURCE).alias("source"), F.col("url").alias("source_id"), "name", "brand", text.alias("offer_sku"), F.col("url").alias("registry_url"))
    present = [F.when(F.col("source") == PRIMARY_SOURCE, PRIMARY_SOURCE), F.when(F.col("offer_sku").isNotNull(), SECONDARY_SOURCE), F.when(F.col("registry_url").isNotNull(), REGISTRY_SOURCE)]
    certified = registry.select(F.col("url").alias("registry_url"), "certification")
    return first.unionByName(second).unionByName(third).withColumn("sources", F.concat_ws(",", *present)).join(certified, "registry_url", "left")


def multi_source_catalogue_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the catalogue of all sources; returns it.

    Writes under `out_dir`: catalogue, links (product_id, source, source_id, kind, score; the score of exact
    links is 100) and combinations (the number of products per combination of sources).
    """
    out = out_dir or work_dir(spark, "all-sources")
    listings = stored(current_listings(tables.listings(spark, data_dir).select("product_id", "capture_id", "scraped_at", "retailer_product_id", "product_name", "brand")), "current-listings")
    offers = tables.offers(spark, data_dir).where("sku is not null").select("sku", "product_url", "scraped_at", "product_name", "brand")
    registry = tables.registry(spark, data_dir).select("url", "name", "brand", "certification")

    same = offer_matches(listings, offers).join(listings.select("capture_id", "product_id"), "capture_id")
    kind = F.when(F.col("tier") == 1, "id digits").otherwise("exact name")
    to_offers = same.select("product_id", F.lit(SECONDARY_SOURCE).alias("source"), F.col("matched_sku").alias("source_id"), kind.alias("kind"), F.lit(100.0).alias("score"))
    to_registry = registry_matches(spark, data_dir).select("product_id", F.lit(REGISTRY_SOURCE).alias("source"), F.col("registry_url").alias("source_id"), F.lit("similar name").alias("kind"), F.col("match_score").alias("score"))
    to_offers.unionByName(to_registry).write.parquet(f"{out}/links")
    found = spark.read.parquet(f"{out}/links")
    links = found.groupBy("product_id").agg(*[F.max(F.when(F.col("source") == s, F.col("source_id"))).alias(c) for s, c in ((SECONDARY_SOURCE, "offer_sku"), (REGISTRY_SOURCE, "registry_url"))])

    merged = merge_sources(listings, latest_per_key(offers, ["sku"], ["scraped_at", "product_url"]), registry, links)
    flag_brand_exact(merged, tables.brand_directory(spark, data_dir), out="domestic_brand").select(*COLUMNS).write.parquet(f"{out}/catalogue")
    catalogue = spark.read.parquet(f"{out}/catalogue")
    catalogue.groupBy("sources").agg(F.count("*").alias("products")).write.parquet(f"{out}/combinations")
    return catalogue
