"""Warehouse jobs: stage both retailers' feeds, conform them, check quality,
deduplicate, and build the type, variant, source and nutrition marts.

Scale notes. Every "one row per key" step is a partial aggregate
(max_by / min_by over a struct), so a key that holds a third of the rows
sends one candidate per task through the shuffle, never its whole group.
Lookups (offer by sku, offer by name key, listing by retailer id) are first
reduced to one row per key, so the joins that use them cannot fan out. No
join is forced to broadcast: lookup tables grow with the feeds, and adaptive
execution turns a join into a broadcast at run time only when the measured
side is small.
"""
from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions import sizes, text
from larder.functions.names import HOUSE_BRAND, with_type_variant
from larder.operators.joins import nan_to_null
from larder.operators.rows import (
    dense_sequence, feed_order, first_per_key, latest_per_key,
)
from larder.session import checkpoint_root, materialize
from larder.sources import tables
from larder.sources.tables import CORE_NUTRIENTS, NUTRIENTS, PRIMARY_SOURCE, SECONDARY_SOURCE

# The offer feed's product page address, followed by the sku.
OFFER_URL_PREFIX = "https://shop.baymarket.example/p/"

# Declared layout of a listing's raw JSON. Fields whose shape varies between
# deliveries (price, size, category path, availability) are read as VARIANT
# and resolved by shape below.
RAW_LISTING_SCHEMA = (
    "productId string, retailerProductId string, name string, brand string, "
    "price variant, size variant, categoryPath variant, available variant"
)


def _run_dir(spark: SparkSession, job: str) -> str:
    return os.path.join(checkpoint_root(spark), f"{job}-{uuid.uuid4().hex}")


def _nonblank(c) -> Column:
    c = text.col_(c)
    return c.isNotNull() & (text.trim_ws(c) != "")


def _nonempty(c) -> Column:
    c = text.col_(c)
    return c.isNotNull() & (c != "")


def offer_price(c="price") -> Column:
    """Offer price text as a number: '0' is 0; null, '' or non-numeric text is null."""
    return text.col_(c).try_cast("double")


def in_stock(c="availability") -> Column:
    return F.coalesce(text.col_(c).contains("InStock"), F.lit(False))


# ---------------------------------------------------------------- staging

def stage_listings(listings: DataFrame) -> DataFrame:
    """Typed rows from each listing's raw JSON, plus `_staged` (has some identifier)."""
    j = F.from_json("raw_data", RAW_LISTING_SCHEMA)
    p = listings.select("capture_id", "scraped_at", j.alias("j")).select("capture_id", "scraped_at", "j.*")
    size_obj = F.schema_of_variant("size").startswith("OBJECT")
    last = F.try_element_at(F.try_variant_get("categoryPath", "$", "array<variant>"), F.lit(-1))
    last_obj = F.schema_of_variant(last).startswith("OBJECT")
    pid = F.when(_nonblank("productId"), F.col("productId"))
    rid = F.when(_nonblank("retailerProductId"), F.col("retailerProductId"))
    return p.select(
        "capture_id",
        F.col("productId").alias("product_id"),
        F.col("retailerProductId").alias("retailer_product_id"),
        F.col("name").alias("product_name"),
        "brand",
        F.try_variant_get("price", "$.current.amount", "double").alias("price_cad"),
        F.when(size_obj, F.try_variant_get("size", "$.value", "string"))
         .otherwise(F.try_variant_get("size", "$", "string")).alias("size"),
        F.when(last_obj, F.try_variant_get(last, "$.name", "string"))
         .otherwise(F.try_variant_get(last, "$", "string")).alias("category"),
        F.when(F.col("available").isNull(), F.lit(True))
         .when(F.is_variant_null("available"), F.lit(None).cast("boolean"))
         .otherwise(F.try_variant_get("available", "$", "boolean")).alias("is_available"),
        "scraped_at",
        (pid.isNotNull() | rid.isNotNull()).alias("_staged"),
    )


def listing_stage(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage the listing feed: parse raw JSON, quarantine rows without any id, write both.

    Returns the staged table read back from its files.
    """
    out = out_dir or _run_dir(spark, "listing-stage")
    staged = stage_listings(tables.listings(spark, data_dir)).persist()
    (staged.where(~F.col("_staged")).drop("_staged")
     .withColumn("reason", F.lit("no product_id or retailer_product_id"))
     .write.mode("overwrite").parquet(os.path.join(out, "quarantine")))
    staged.where(F.col("_staged")).drop("_staged").write.mode("overwrite").parquet(os.path.join(out, "staged"))
    staged.unpersist()
    return spark.read.parquet(os.path.join(out, "staged"))


def stage_offers(offers: DataFrame) -> DataFrame:
    return offers.select(
        "sku", "product_url", F.coalesce("brand", F.lit(HOUSE_BRAND)).alias("brand"), "product_name",
        "description", offer_price().alias("price"),
        F.coalesce("price_currency", F.lit("CAD")).alias("price_currency"),
        in_stock().alias("in_stock"), "scraped_at",
    )


def offer_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers with a numeric price, brand and currency defaults and an in-stock flag."""
    return stage_offers(tables.offers(spark, data_dir))


def union_nutrition(nutrition: DataFrame) -> DataFrame:
    return nan_to_null(nutrition.select(
        F.col("product_ref").alias("product_id"), "source", "serving_size", *NUTRIENTS, "scraped_at"),
        NUTRIENTS)


def nutrition_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sources' nutrition records on one layout; daily percentages dropped, NaN as null."""
    return union_nutrition(tables.nutrition_facts(spark, data_dir))


def product_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag union of listing and offer rows on shared columns with a source tag."""
    lst = tables.listings(spark, data_dir).select(
        F.lit(PRIMARY_SOURCE).alias("source"), F.col("product_id").alias("id"), "product_name", "brand",
        F.col("price_cad").alias("price"))
    off = tables.offers(spark, data_dir).select(
        F.lit(SECONDARY_SOURCE).alias("source"), F.col("sku").alias("id"), "product_name", "brand",
        offer_price().alias("price"))
    return lst.unionByName(off)


# ---------------------------------------------------------------- conformed products

CONFORMED_COLUMNS = [
    "product_id", "source", "brand", "product_name", "product_type", "variant", "quantity",
    "quantity_unit", "price_cad", "image_url", "category", "is_available", "scraped_at", "raw_size",
    "pack_count",
]


def _with_quantity(df: DataFrame, size_text: Column) -> DataFrame:
    q = sizes.parse_quantity(size_text)
    return df.withColumn("_q", q)


def conform_products(spark: SparkSession, listings: DataFrame, offers: DataFrame) -> DataFrame:
    """Both feeds on one layout, with type/variant split and parsed quantity.

    Quantity is converted to grams or millilitres from the unit as written
    (kg, l, oz, lb scaled); the stated number stays in quantity_raw. Extra
    columns: retailer_product_id (id tier of cross-source matching), quantity_raw,
    and a global feed order (src_rank, ord): listings first by capture_id, then
    offers in file order.
    """
    lst = with_type_variant(listings, "product_name", "_n_")
    lst = _with_quantity(lst, F.coalesce(F.nullif("_n_size_text", F.lit("")), F.nullif("size", F.lit("")), F.lit("")))
    prim = lst.select(
        "product_id", F.lit(PRIMARY_SOURCE).alias("source"),
        F.coalesce("brand", F.lit(HOUSE_BRAND)).alias("brand"), "product_name",
        F.col("_n_product_type").alias("product_type"), F.col("_n_variant").alias("variant"),
        F.coalesce("_q.quantity_g", "_q.quantity_ml", "_q.quantity_raw").alias("quantity"),
        F.col("_q.quantity_unit").alias("quantity_unit"), "price_cad", "image_url", "category",
        F.coalesce("is_available", F.lit(True)).alias("is_available"), "scraped_at",
        F.coalesce(F.nullif("_n_size_text", F.lit("")), "size").alias("raw_size"),
        F.col("_q.pack_count").alias("pack_count"),
        "retailer_product_id", F.col("_q.quantity_raw").alias("quantity_raw"),
        F.lit(0).alias("src_rank"), F.col("capture_id").alias("ord"),
    )
    off = with_type_variant(feed_order(offers), "product_name", "_n_")
    off = _with_quantity(off, F.coalesce("_n_size_text", F.lit("")))
    sec = off.select(
        F.col("sku").alias("product_id"), F.lit(SECONDARY_SOURCE).alias("source"),
        F.coalesce("brand", F.lit(HOUSE_BRAND)).alias("brand"), "product_name",
        F.col("_n_product_type").alias("product_type"), F.col("_n_variant").alias("variant"),
        F.coalesce("_q.quantity_g", "_q.quantity_ml", "_q.quantity_raw").alias("quantity"),
        F.col("_q.quantity_unit").alias("quantity_unit"),
        F.nullif(offer_price(), F.lit(0.0)).alias("price_cad"),
        F.lit(None).cast("string").alias("image_url"), F.lit(None).cast("string").alias("category"),
        in_stock().alias("is_available"), "scraped_at",
        F.col("_n_size_text").alias("raw_size"), F.col("_q.pack_count").alias("pack_count"),
        F.col("sku").alias("retailer_product_id"), F.col("_q.quantity_raw").alias("quantity_raw"),
        F.lit(1).alias("src_rank"), "ord",
    )
    return prim.unionByName(sec)


def product_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both retailers' rows on the fifteen-column product layout (plus order and id columns)."""
    return conform_products(spark, tables.listings(spark, data_dir), tables.offers(spark, data_dir))


def type_variant_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product type, variant and trailing size text of each listing name."""
    lst = tables.listings(spark, data_dir)
    return with_type_variant(lst.select("capture_id", "product_name"), "product_name").select(
        "capture_id", "product_name", "product_type", "variant", "size_text")


# ---------------------------------------------------------------- deduplication and matching

def dedup_key(pid="product_id", name="product_name") -> Column:
    return F.when(_nonempty(pid), text.col_(pid)).otherwise(text.exact_key(name))


def dedup_within_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """First listing (lowest capture_id) per product id, or per exact name key without an id."""
    lst = tables.listings(spark, data_dir).select(
        "capture_id", dedup_key().alias("dedup_key"), "product_id", "product_name", "price_cad")
    keyed = lst.where(_nonempty("dedup_key"))
    return first_per_key(keyed, ["dedup_key"], ["capture_id"]).select(
        "capture_id", "dedup_key", "product_id", "product_name", "price_cad")


def offer_matches(listings: DataFrame, offers: DataFrame) -> DataFrame:
    """At most one offer per listing row: id-digit tier 1, then exact-name tier 2.

    Returns capture_id, matched_sku, matched_url, tier. Among tied offers the
    latest scraped_at wins, then the greatest sku (then product_url).
    """
    order = F.struct("scraped_at", "sku", "product_url")
    by_sku = (offers.where(F.col("sku").isNotNull())
              .groupBy(F.col("sku").alias("k1"))
              .agg(F.max_by(F.struct("sku", "product_url"), order).alias("m1")))
    by_name = (offers.select("sku", "product_url", "scraped_at", text.exact_key("product_name").alias("k2"))
               .where(_nonempty("k2"))
               .groupBy("k2").agg(F.max_by(F.struct("sku", "product_url"), order).alias("m2")))
    lst = listings.select("capture_id", sizes.first_digit_run("retailer_product_id").alias("digits"),
                          text.exact_key("product_name").alias("ek"))
    j = (lst.join(by_sku, lst.digits == by_sku.k1, "left")
         .join(by_name, F.col("ek") == by_name.k2, "left"))
    m = F.coalesce("m1", "m2")
    return j.where(m.isNotNull()).select(
        "capture_id", m.sku.alias("matched_sku"), m.product_url.alias("matched_url"),
        F.when(F.col("m1").isNotNull(), 1).otherwise(2).alias("tier"))


def cross_source_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's matched offer sku and tier (1: id digits, 2: exact name key)."""
    return offer_matches(tables.listings(spark, data_dir), tables.offers(spark, data_dir)).select(
        "capture_id", "matched_sku", "tier")


def dedup_across(listings: DataFrame, offers: DataFrame, matches: DataFrame) -> DataFrame:
    prim = first_per_key(listings.where(_nonempty("product_id")).select("product_id", "capture_id", "product_name"),
                         ["product_id"], ["capture_id"])
    sec = first_per_key(offers.where(_nonempty("sku")).select("sku", "scraped_at", "product_url", "product_name"),
                        ["sku"], ["scraped_at", "product_url"])
    matched = (matches.select("capture_id")
               .join(listings.select("capture_id", "product_id"), "capture_id")
               .select("product_id").where(F.col("product_id").isNotNull()))
    kept = prim.join(matched, "product_id", "left_anti")
    return (kept.select(F.lit(PRIMARY_SOURCE).alias("source"), F.col("product_id").alias("id"), "product_name")
            .unionByName(sec.select(F.lit(SECONDARY_SOURCE).alias("source"), F.col("sku").alias("id"),
                                    "product_name")))


def dedup_across_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (source, id); primary rows with a cross-source match give way to the offer."""
    listings, offers = tables.listings(spark, data_dir), tables.offers(spark, data_dir)
    return dedup_across(listings, offers, offer_matches(listings, offers))


def flag_duplicates(listings: DataFrame, matches: DataFrame) -> DataFrame:
    m = matches.select("capture_id", F.col("matched_sku").alias("deduplicated_to"))
    return (listings.select("capture_id").join(m, "capture_id", "left")
            .select("capture_id", "deduplicated_to", F.col("deduplicated_to").isNotNull().alias("is_duplicate")))


def duplicate_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing row: the offer sku it deduplicates to, and whether it has one."""
    listings = tables.listings(spark, data_dir)
    return flag_duplicates(listings, offer_matches(listings, tables.offers(spark, data_dir)))


# ---------------------------------------------------------------- marts

def current_nonempty(listings: DataFrame) -> DataFrame:
    """Current listing per non-empty product_id: latest scraped_at, ties to higher capture_id."""
    return latest_per_key(listings.where(_nonempty("product_id")), ["product_id"], ["scraped_at", "capture_id"])


def variants_of(listings: DataFrame) -> DataFrame:
    cur = current_nonempty(listings.select("product_id", "capture_id", "scraped_at", "product_name", "size",
                                           "price_cad", "is_available"))
    q = sizes.parse_quantity("size")
    v = cur.select("*", q.alias("q"))
    qty = F.coalesce("q.quantity_raw", F.lit(0.0))
    price = F.nullif("price_cad", F.lit(0.0))
    # Decimal division, so half-up rounding sees 4.05 / 24 as 0.16875, not 0.168749999...
    ratio = F.try_divide(price.try_cast("decimal(24,8)"), qty.try_cast("decimal(24,8)"))
    ppu = F.when(price.isNotNull() & (qty != 0), F.round(ratio, 4).cast("double"))
    return v.select(
        F.concat(F.lit("VAR-"), "product_id").alias("variant_id"), "product_id", "product_name",
        qty.alias("quantity"), F.col("q.quantity_unit").alias("quantity_unit"),
        F.col("q.pack_count").alias("pack_count"), price.alias("price_cad"), ppu.alias("price_per_unit"),
        "is_available")


def variant_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One VAR- row per current listing with parsed quantity and unit price."""
    return variants_of(tables.listings(spark, data_dir))


def facts_of(listings: DataFrame, offers: DataFrame, matches: DataFrame) -> DataFrame:
    cur = current_nonempty(listings.select("product_id", "capture_id", "scraped_at", "retailer_product_id",
                                           "source_url", "price_cad", "is_available", "product_name"))
    m = matches.select("capture_id", "matched_url")
    prim = cur.join(m, "capture_id", "left").select(
        F.lit(PRIMARY_SOURCE).alias("source"), "product_id",
        F.col("retailer_product_id").alias("source_product_id"),
        F.coalesce("matched_url", "source_url").alias("source_url"), "price_cad", "is_available", "scraped_at")
    last = latest_per_key(offers.select("sku", "product_url", "price", "availability", "scraped_at"),
                          ["sku"], ["scraped_at", "product_url"])
    sec = last.select(
        F.lit(SECONDARY_SOURCE).alias("source"), F.col("sku").alias("product_id"),
        F.col("sku").alias("source_product_id"), F.col("product_url").alias("source_url"),
        offer_price().alias("price_cad"), in_stock().alias("is_available"), "scraped_at")
    return prim.unionByName(sec)


def source_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each current product was seen, at what price and when, in both retailers."""
    listings, offers = tables.listings(spark, data_dir), tables.offers(spark, data_dir)
    return facts_of(listings, offers, offer_matches(listings, offers))


def nutrition_dim(nutrition: DataFrame) -> DataFrame:
    return nan_to_null(nutrition.select(
        F.concat(F.lit("NUT-"), "product_ref").alias("nutrition_id"), "source", "serving_size",
        *CORE_NUTRIENTS), CORE_NUTRIENTS)


def nutrition_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """NUT- rows with serving size and thirteen nutrients; orphans and repeats kept."""
    return nutrition_dim(tables.nutrition_facts(spark, data_dir))


def _type_key() -> Column:
    return F.lower(text.trim_ws(F.coalesce("product_type", F.lit(""))))


def type_dim(conformed: DataFrame) -> DataFrame:
    """CMP- rows: one per lowercased type in first-seen order, then one Other row per
    untyped (or 'other'-typed) product row, in feed order.

    Numbering uses dense_sequence: rows are ranged by order key and numbered per
    range plus a running offset, so no step sorts the whole table in one task.
    """
    c = conformed.withColumn("_k", _type_key()).withColumn(
        "_pos", F.col("src_rank").cast("long") * F.lit(1 << 50) + F.col("ord"))
    typed = c.where((F.col("_k") != "") & (F.col("_k") != "other"))
    rep = F.struct((~_nonempty("product_name")).alias("_noname"), "_pos")
    groups = typed.groupBy("_k").agg(
        F.min("_pos").alias("_first"),
        F.min_by(F.struct("product_type", "product_name", "image_url", "category", "source"), rep).alias("b"))
    groups = dense_sequence(groups, ["_first"], "seq")
    n_typed = groups.agg(F.max("seq").alias("n")).select(F.coalesce("n", F.lit(0)).alias("n"))
    typed_rows = groups.select(
        "seq", "_k", F.col("b.product_type").alias("product_type"), F.col("b.product_name").alias("product_name"),
        F.col("b.image_url").alias("image_url"), F.col("b.category").alias("category"),
        F.col("b.source").alias("primary_source"), F.lit(None).cast("string").alias("product_id"),
        F.lit(None).cast("long").alias("_pos"))
    others = dense_sequence(c.where((F.col("_k") == "") | (F.col("_k") == "other")), ["_pos"], "oseq")
    other_rows = others.crossJoin(F.broadcast(n_typed)).select(
        (F.col("n") + F.col("oseq")).alias("seq"), F.lit("other").alias("_k"),
        F.lit("Other").alias("product_type"),
        F.when(_nonempty("product_name"), F.col("product_name")).otherwise(F.col("product_id")).alias("product_name"),
        "image_url", "category", F.col("source").alias("primary_source"), "product_id", "_pos")
    rows = typed_rows.unionByName(other_rows)
    return rows.select(
        F.format_string("CMP-%04d", "seq").alias("canonical_id"), F.lit(HOUSE_BRAND).alias("brand"),
        "product_type", "product_name", F.lit("").alias("description"), "image_url", "category",
        "primary_source", F.lit(True).alias("is_active"), F.current_timestamp().alias("created_at"),
        "_k", "product_id", "_pos")


def type_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One canonical product per lowercased type, plus an Other row per untyped product."""
    dim = type_dim(materialize(product_conform(spark, data_dir)))
    return dim.drop("_k", "_pos").withColumnRenamed("product_id", "other_of_product_id")


def bridge_of(conformed: DataFrame, dim: DataFrame) -> DataFrame:
    """Product -> canonical id by the lowercased type of the product's last row.

    A product whose last row is untyped links to the Other row made for that row.
    """
    c = conformed.where(F.col("product_id").isNotNull()).withColumn("_k", _type_key()).withColumn(
        "_pos", F.col("src_rank").cast("long") * F.lit(1 << 50) + F.col("ord"))
    last = latest_per_key(c.select("source", "product_id", "_k", "_pos", "product_type"),
                          ["source", "product_id"], ["_pos"])
    typed = dim.where(F.col("_pos").isNull()).select("_k", F.col("canonical_id").alias("_typed"))
    other = dim.where(F.col("_pos").isNotNull()).select("_pos", F.col("canonical_id").alias("_other"))
    return (last.join(typed, "_k", "left").join(other, "_pos", "left")
            .select("source", "product_id", F.coalesce("_typed", "_other").alias("canonical_id"), "product_type"))


def canonical_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each conformed product's canonical id by lowercased type; its last row decides."""
    conformed = materialize(product_conform(spark, data_dir))
    return bridge_of(conformed, materialize(type_dim(conformed)))


# ---------------------------------------------------------------- quality checks

def _status_rows(*rows) -> Column:
    return F.inline(F.array(*rows))


def checks_of_products(conformed: DataFrame) -> DataFrame:
    """Checks per source and over all rows, in one rollup aggregate.

    Long output: dataset, check_name, status, value, total. Zero-price,
    negative-price, short-name and multi-brand rows appear only when they occur.
    """
    c = conformed.select(
        "source", "product_id", "brand", "product_name", "price_cad", "product_type", "quantity",
        F.when(_nonempty("product_id"), F.col("product_id")).alias("_id"))
    n = F.count("*")
    agg = c.rollup("source").agg(
        n.alias("total"),
        *[F.count_if(~_nonempty(f)).alias(f"miss_{f}") for f in ["product_id", "brand", "product_name", "source"]],
        F.count("price_cad").alias("with_price"),
        F.count_if(F.col("price_cad") == 0).alias("zero_price"),
        F.count_if(F.col("price_cad") < 0).alias("negative_price"),
        F.count_if(_nonempty("product_name") & (F.length("product_name") < 10)).alias("short_names"),
        F.count_if(_nonempty("product_type")).alias("with_type"),
        F.count("quantity").alias("with_qty"),
        (F.count("_id") - F.count_distinct("_id")).alias("dup_ids"),
        (F.count_distinct("brand") + F.max(F.col("brand").isNull().cast("int"))).alias("brands"),
        F.grouping("source").alias("_all"),
    )
    tot = F.col("total")

    def row(name, status, value):
        return F.struct(F.lit(name).alias("check_name"), status.alias("status"),
                        value.cast("double").alias("value"))

    def null_status(m):
        return F.when(F.col(m) == 0, "PASS").when(F.col(m) < tot * 0.1, "WARN").otherwise("FAIL")

    rows = [row(f"null_{f}", null_status(f"miss_{f}"), F.col(f"miss_{f}"))
            for f in ["product_id", "brand", "product_name", "source"]]
    rows += [
        row("price_present", F.when(F.col("with_price") > tot * 0.8, "PASS").otherwise("WARN"), F.col("with_price")),
        row("zero_price", F.lit("WARN"), F.col("zero_price")),
        row("negative_price", F.lit("FAIL"), F.col("negative_price")),
        row("short_names", F.lit("WARN"), F.col("short_names")),
        row("product_type_parsed", F.when(F.col("with_type") > tot * 0.7, "PASS").otherwise("WARN"), F.col("with_type")),
        row("quantity_parsed", F.when(F.col("with_qty") > tot * 0.7, "PASS").otherwise("WARN"), F.col("with_qty")),
        row("duplicate_ids", F.when(F.col("dup_ids") > 0, "WARN").otherwise("PASS"), F.col("dup_ids")),
        row("multiple_brands", F.when(F.col("brands") < 3, "PASS").otherwise("WARN"), F.col("brands")),
    ]
    dataset = F.when(F.col("_all") == 1, F.lit("all")).otherwise(F.col("source"))
    long = agg.select(dataset.alias("dataset"), "total", _status_rows(*rows))
    occurs_only = {"zero_price", "negative_price", "short_names"}
    long = long.where(~F.col("check_name").isin(*occurs_only) | (F.col("value") > 0))
    long = long.where((F.col("check_name") != "multiple_brands") | (F.col("value") > 1))
    verdict = (long.groupBy("dataset", "total")
               .agg(F.count_if(F.col("status") == "FAIL").alias("fails"))
               .select("dataset", F.lit("dataset").alias("check_name"),
                       F.when((F.col("total") > 0) & (F.col("fails") == 0), "PASS").otherwise("FAIL").alias("status"),
                       F.col("total").cast("double").alias("value"), "total"))
    # Without any row there is no group to judge, yet an empty dataset must fail.
    empty = conformed.limit(1).agg(F.count("*").alias("total")).where("total = 0").select(
        F.lit("all").alias("dataset"), F.lit("dataset").alias("check_name"), F.lit("FAIL").alias("status"), F.lit(0.0).alias("value"), "total")
    return long.select("dataset", "check_name", "status", "value", "total").unionByName(verdict).unionByName(empty)


def product_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness, coverage, price sign, name length, duplicate-id and brand checks per source."""
    return checks_of_products(product_conform(spark, data_dir))


def checks_of_nutrition(nutrition: DataFrame) -> DataFrame:
    nut = nan_to_null(nutrition.select("product_ref", "calories", "fat_g", "sodium_mg", "carbohydrate_g",
                                       "protein_g"), ["calories", "fat_g", "sodium_mg", "carbohydrate_g",
                                                      "protein_g"])
    agg = nut.agg(F.count("*").alias("n"), F.count_if(~_nonblank("product_ref")).alias("missing"),
                  *[F.count(c).alias(c) for c in ["calories", "fat_g", "sodium_mg", "carbohydrate_g", "protein_g"]])
    n = F.col("n")

    def row(name, value, status):
        return F.struct(F.lit(name).alias("check_name"), value.cast("double").alias("value"), status.alias("status"))

    rows = [row("missing_id", F.col("missing"), F.when(F.col("missing") > 0, "FAIL").otherwise("PASS")),
            row("calories_coverage", F.try_divide(F.col("calories"), n),
                F.when(F.try_divide(F.col("calories"), n) > 0.6, "PASS").otherwise("WARN"))]
    rows += [row(f"{c}_coverage", F.try_divide(F.col(c), n), F.when(F.try_divide(F.col(c), n) > 0.5, "PASS").otherwise("WARN"))
             for c in ["fat_g", "sodium_mg", "carbohydrate_g", "protein_g"]]
    rows.append(row("dataset", n, F.when((n > 0) & (F.col("missing") == 0), "PASS").otherwise("FAIL")))
    return agg.select(_status_rows(*rows))


def nutrition_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing ids fail; calorie and macro coverage under thresholds warn; dataset verdict."""
    return checks_of_nutrition(tables.nutrition_facts(spark, data_dir))


def rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts of the declared listing rules (required, unique, min length, min)."""
    lst = tables.listings(spark, data_dir).select(
        "product_id", "retailer_product_id", "brand", "product_name", "is_available", "price_cad")
    dup = (lst.where(F.col("product_id").isNotNull()).groupBy("product_id").count()
           .agg(F.coalesce(F.sum(F.when(F.col("count") > 1, F.col("count"))), F.lit(0)).alias("v")))
    agg = lst.agg(
        *[F.count_if(~_nonblank(c)).alias(f"req_{c}") for c in
          ["product_id", "retailer_product_id", "brand", "product_name"]],
        F.count_if(F.col("is_available").isNull()).alias("req_is_available"),
        F.count_if(F.col("price_cad").isNull()).alias("req_price_cad"),
        F.count_if(F.col("product_name").isNotNull() & (F.length(text.trim_ws("product_name")) < 3)).alias("len_name"),
        F.count_if(F.col("price_cad") < 0).alias("min_price"),
    )

    def row(col, rule, v):
        return F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"), v.cast("long").alias("violations"))

    rows = [row(c, "required", F.col(f"req_{c}")) for c in
            ["product_id", "retailer_product_id", "brand", "product_name", "is_available", "price_cad"]]
    rows += [row("product_id", "unique", F.col("v")), row("product_name", "min_length", F.col("len_name")),
             row("price_cad", "min", F.col("min_price"))]
    return agg.crossJoin(F.broadcast(dup)).select(_status_rows(*rows))


def product_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """A product URL per offer with a non-blank sku, and the number of such URLs."""
    off = tables.offers(spark, data_dir).where(_nonblank("sku"))
    urls = off.select("sku", F.concat(F.lit(OFFER_URL_PREFIX), text.trim_ws("sku")).alias("url"))
    count = off.agg(F.count("*").alias("url_count"))
    return urls.crossJoin(F.broadcast(count))


def nutrition_id_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary nutrition rows with the product id of the last listing carrying their retailer id."""
    nut = tables.nutrition_facts(spark, data_dir).where(F.col("source") == PRIMARY_SOURCE).select(
        "product_ref", "scraped_at")
    last = (tables.listings(spark, data_dir).where(F.col("retailer_product_id").isNotNull())
            .groupBy("retailer_product_id")
            .agg(F.max_by(F.struct("product_id"), "capture_id").alias("p")))
    return (nut.join(last, nut.product_ref == last.retailer_product_id, "left")
            .select("product_ref", "scraped_at", F.col("p.product_id").alias("product_id")))


# ---------------------------------------------------------------- keyed merge of offer updates

UPSERT_CUTOFF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
OFFER_STORE_COLUMNS = ["sku", "product_url", "product_name", "price", "availability", "scraped_at"]


def upsert_by_key(current: DataFrame, updates: DataFrame, key: str, order) -> DataFrame:
    """Merge: a key with updates takes its latest update whole; others keep their row.

    Reapplying the same updates gives the same result (latest-wins is idempotent).
    """
    latest = latest_per_key(updates, [key], order)
    kept = current.join(latest.select(key), key, "left_anti")
    return kept.unionByName(latest.select(*current.columns))


def upsert_latest(spark: SparkSession, data_dir: str, cutoff: dt.datetime = UPSERT_CUTOFF,
                  out_dir: str | None = None) -> DataFrame:
    """Stored offers (latest per sku before cutoff) merged with the later offers as updates.

    The stored table is written as version 0 and the merge as version 1 in a new
    folder; version 0 is never modified, so a failed merge leaves it intact.
    """
    out = out_dir or _run_dir(spark, "offer-store")
    off = tables.offers(spark, data_dir).select(*OFFER_STORE_COLUMNS)
    cut = F.lit(cutoff).cast("timestamp")
    stored = latest_per_key(off.where(F.col("scraped_at") < cut), ["sku"], ["scraped_at", "product_url"])
    stored.select(*OFFER_STORE_COLUMNS).write.mode("overwrite").parquet(os.path.join(out, "v0"))
    current = spark.read.parquet(os.path.join(out, "v0"))
    merged = upsert_by_key(current, off.where(F.col("scraped_at") >= cut), "sku", ["scraped_at", "product_url"])
    merged.write.mode("errorifexists").parquet(os.path.join(out, "v1"))
    return spark.read.parquet(os.path.join(out, "v1"))


# ---------------------------------------------------------------- the whole job

def warehouse_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage, conform, check, deduplicate, build marts and flag duplicates; write every layer.

    Returns a manifest: one row per written layer with its row count. Each layer
    is read back from its files before the next step uses it, which cuts the
    lineage: a lost executor recomputes from the last written layer.
    """
    out = out_dir or _run_dir(spark, "warehouse")

    def write(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(out, name)
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    listings = tables.listings(spark, data_dir)
    offers = tables.offers(spark, data_dir)
    staged = listing_stage(spark, data_dir, os.path.join(out, "stage"))
    stg_offers = write(stage_offers(offers), "stg_offers")
    nutrition = write(union_nutrition(tables.nutrition_facts(spark, data_dir)), "int_nutrition")
    conformed = write(conform_products(spark, listings, offers), "int_products")
    write(checks_of_products(conformed).unionByName(
        checks_of_nutrition(tables.nutrition_facts(spark, data_dir)).select(
            F.lit("nutrition").alias("dataset"), "check_name", "status", "value",
            F.lit(None).cast("long").alias("total"))), "quality_report")
    matches = write(offer_matches(listings, offers), "offer_matches")
    write(dedup_across(listings, offers, matches), "all_products_deduped")
    dim = write(type_dim(conformed), "dim_canonical_products")
    bridge = write(bridge_of(conformed, dim), "bridge")
    variants = variants_of(listings).join(
        bridge.where(F.col("source") == PRIMARY_SOURCE).select("product_id", "canonical_id"), "product_id", "left")
    write(variants, "dim_product_variants")
    facts = facts_of(listings, offers, matches).join(bridge.select("source", "product_id", "canonical_id"),
                                            ["source", "product_id"], "left")
    flags = (matches.join(listings.select("capture_id", "product_id"), "capture_id")
             .groupBy("product_id").agg(F.max_by("matched_sku", "capture_id").alias("deduplicated_to")))
    facts = (facts.join(flags.withColumn("source", F.lit(PRIMARY_SOURCE)), ["source", "product_id"], "left")
             .withColumn("is_duplicate", F.col("deduplicated_to").isNotNull()))
    write(facts, "fct_product_sources")
    write(nutrition_dim(tables.nutrition_facts(spark, data_dir)), "dim_nutrition")
    write(flag_duplicates(listings, matches), "duplicate_flags")
    layers = ["stage/staged", "stage/quarantine", "stg_offers", "int_nutrition", "int_products", "quality_report", "offer_matches",
              "all_products_deduped", "dim_canonical_products", "bridge", "dim_product_variants",
              "fct_product_sources", "dim_nutrition", "duplicate_flags"]
    del staged, stg_offers
    counts = [(name, spark.read.parquet(os.path.join(out, name)).count()) for name in layers]
    schema = T.StructType([T.StructField("layer", T.StringType()), T.StructField("rows", T.LongType())])
    return spark.createDataFrame(counts, schema)
