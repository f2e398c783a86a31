"""From stored pages to feeds: products, nutrition, registry entries and brand directory.

A product may be seen in the state of listing pages and in the JSON-LD of its detail page. The
latest record of each kind counts, and the two are merged field by field.
"""
from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import trim_ws
from larder.operators.rows import latest_per_key
from larder.plans.pages import jobs
from larder.session import stored, work_dir
from larder.sources import tables

ALL_IDS = 1 << 30


def _filled(c: str) -> Column:
    return F.coalesce(trim_ws(c) != "", F.lit(False))


def merge_products(listed: DataFrame, detailed: DataFrame) -> DataFrame:
    """One row per id of either kind; a name, brand or price that the listing record lacks comes from the detail record."""
    first = listed.select(F.col("retailer_product_id").alias("id"), F.struct("product_id", "product_name", "brand", "price_cad", "size", "category").alias("l"))
    second = detailed.select(F.col("sku").alias("id"), F.struct("name", "brand", "price", "description", "calories").alias("d"))
    both = first.join(second, "id", "full")

    def text(listing: str, detail: str) -> Column:
        return F.when(_filled(f"l.{listing}"), F.col(f"l.{listing}")).otherwise(F.col(f"d.{detail}"))

    return both.select(
        F.col("id").alias("retailer_product_id"), "l.product_id", text("product_name", "name").alias("product_name"), text("brand", "brand").alias("brand"),
        F.coalesce("l.price_cad", "d.price").alias("price_cad"), "l.size", "l.category", "d.description", "d.calories",
        F.col("l").isNotNull().alias("in_listing"), F.col("d").isNotNull().alias("in_detail"))


def _reason() -> Column:
    """Why a page gave no record."""
    return (F.when(~_filled("html"), "empty page")
            .when(F.instr("html", jobs.STATE_MARKER) > 0, "page state without readable products")
            .when(F.lower("html").contains("application/ld+json"), "JSON-LD without a readable product")
            .otherwise("no product data"))


def page_feeds_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all feeds that the stored pages hold; returns the product feed.

    Writes under `out_dir`: products, nutrition (per product id, from tables or JSON-LD), registry, brand_directory,
    unread (page_id, url, reason: pages that gave no record) and missing_entities (ids that a page lists without describing them).
    """
    out = out_dir or work_dir(spark, "page-feeds")
    pages = tables.product_pages(spark, data_dir)
    times = pages.select("page_id", "fetched_at")

    entities = jobs.catalogue_entities(pages, ALL_IDS)
    listed = stored(jobs.listing_rows(entities), "listed-products")
    tabled = stored(jobs.nutrition_tables(pages.select("page_id", "html")), "nutrition-tables")
    blocks = jobs.product_blocks(pages)
    detailed = stored(jobs.product_fields(blocks), "detailed-products")
    described = stored(jobs.nutrition_fields(blocks).drop("sku"), "described-nutrition")

    recent = latest_per_key(listed.where(_filled("retailer_product_id")).join(times, "page_id"), ["retailer_product_id"], ["fetched_at", "page_id", -F.col("position")])
    latest = latest_per_key(detailed.where(_filled("sku")).join(times, "page_id"), ["sku"], ["fetched_at", "page_id", -F.col("block_no")])
    nutrients = [c for c, _ in jobs.JSONLD_NUTRIENTS]
    facts = latest.join(described, ["page_id", "block_no"], "left").join(
        tabled.select("page_id", *[F.col(c).alias(f"t_{c}") for c in nutrients]), "page_id", "left")
    facts = stored(facts.select(*latest.columns, "serving_size", *[F.coalesce(f"t_{c}", c).alias(c) for c in nutrients]), "detail-records")

    merge_products(recent, facts).write.parquet(f"{out}/products")
    facts.where(reduce(Column.__or__, [F.col(c).isNotNull() for c in nutrients])).select(F.col("sku").alias("product_ref"), "serving_size", *nutrients).write.parquet(f"{out}/nutrition")
    jobs.registry_page_products(spark, data_dir).write.parquet(f"{out}/registry")
    jobs.brand_directory_extract(spark, data_dir).write.parquet(f"{out}/brand_directory")
    entities.where("entity is null").select("product_id").distinct().join(listed.select("product_id"), "product_id", "left_anti").write.parquet(f"{out}/missing_entities")

    read = [listed, detailed, tabled, spark.read.parquet(f"{out}/registry"), spark.read.parquet(f"{out}/brand_directory")]
    useful = reduce(DataFrame.union, [r.select("page_id") for r in read]).distinct()
    pages.join(useful, "page_id", "left_anti").select("page_id", "url", _reason().alias("reason")).write.parquet(f"{out}/unread")
    return spark.read.parquet(f"{out}/products")
