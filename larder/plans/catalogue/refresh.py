"""Keeping a stored catalogue up to date without building it anew.

The store holds what the catalogue is made of (current listings with their registry match, latest
nutrition records, registry rows) and the catalogue rows themselves. New feed rows are compared with
it, and only products that they can affect are computed again:

- a newer listing of the product: its row, and its match against the whole registry;
- a newer nutrition record under its retailer id: its row;
- new registry rows: these alone are compared with the other products' names, and a match counts if it
  beats the stored one. A registry row that is delivered again changed has its products matched anew.

All tables change in one version of the store, so a reader sees the catalogue before or after an
update. Feed rows that the store has seen change nothing.
"""
from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.operators.joins import latest_primary_nutrition
from larder.operators.rows import current_listings, latest_per_key
from larder.plans.catalogue import jobs
from larder.session import stored, work_dir
from larder.sources import tables
from larder.sources.keyed_store import KeyedStore

CUTOFF = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
REGISTRY_COLUMNS = ["url", "name", "brand", "scraped_at"]
MATCH_COLUMNS = ["registry_url", "registry_name", "match_score"]

_LISTING = T.StructType([tables.LISTINGS[c] for c in jobs.CATALOGUE_SOURCE_COLUMNS])
_MATCH = T.StructType().add("registry_url", "string").add("registry_name", "string").add("match_score", "double")
PRODUCTS = T.StructType(_LISTING.fields + _MATCH.fields)
NUTRITION = T.StructType([tables.NUTRITION_FACTS[c] for c in ["product_ref", "scraped_at", *jobs.ENTITY_NUTRIENTS]])
REGISTRY = T.StructType([tables.REGISTRY[c] for c in REGISTRY_COLUMNS])
CATALOGUE = T.StructType([
    T.StructField(c, {"price_cad": T.DoubleType(), "is_available": T.BooleanType(), "size_value": T.DoubleType(), "match_score": T.DoubleType(),
                      "nutrition_calories": T.DoubleType(), "nutrition_protein_g": T.DoubleType(), "capture_id": T.LongType()}.get(c, T.StringType()))
    for c in [*jobs.CATALOGUE_COLUMNS, "capture_id"]])
CHANGES = "product_id string, action string, changed_columns array<string>, price_cad double, registry_name string, match_score double"


def _newer(rows: DataFrame, old: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The rows whose key `old` lacks or holds with a smaller order."""
    known = old.select(F.col(key).alias("_key"), F.struct(*order).alias("_old"))
    return rows.join(known, F.col(key) == F.col("_key"), "left").where(F.col("_old").isNull() | (F.struct(*order) > F.col("_old"))).drop("_key", "_old")


def _replaced(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    return old.join(new.select(key), key, "left_anti").unionByName(new)


def _changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per catalogue row of `new` that `old` lacks or holds with other values."""
    columns = [c for c in jobs.CATALOGUE_COLUMNS if c != "product_id"]
    before = old.select(F.col("product_id").alias("_id"), F.struct(*columns).alias("_old"))
    both = new.join(before, F.col("product_id") == F.col("_id"), "left")
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"_old.{c}")), F.lit(c)) for c in columns]
    inserted = F.col("_id").isNull()
    changed = F.when(inserted, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    return both.select(
        "product_id", F.when(inserted, "inserted").otherwise("updated").alias("action"), changed.alias("changed_columns"),
        "price_cad", "registry_name", "match_score").where((F.col("action") == "inserted") | (F.size("changed_columns") > 0))


def refresh(store: KeyedStore, listings: DataFrame, nutrition: DataFrame, registry: DataFrame) -> DataFrame:
    """Bring the stored catalogue up to date with feed rows; returns a row per product that was inserted or updated.

    An empty store gets a whole catalogue. Product ids are never null in it; listings without one are ignored.
    """
    spark = store.spark
    old, old_nutrition = store.read("products", PRODUCTS), store.read("nutrition", NUTRITION)
    old_registry, old_catalogue = store.read("registry", REGISTRY), store.read("catalogue", CATALOGUE)

    incoming = current_listings(listings.select(*jobs.CATALOGUE_SOURCE_COLUMNS))
    fresh = stored(_newer(incoming, old, "product_id", ["scraped_at", "capture_id"]), "fresh-listings")
    nutrition_order = ["scraped_at", *jobs.ENTITY_NUTRIENTS]
    records = latest_primary_nutrition(nutrition, jobs.ENTITY_NUTRIENTS).where("product_ref is not null")
    fresh_nutrition = stored(_newer(records, old_nutrition, "product_ref", nutrition_order), "fresh-nutrition")
    entries = latest_per_key(registry.select(*REGISTRY_COLUMNS), ["url"], ["scraped_at", "name", "brand"])
    fresh_registry = stored(_newer(entries, old_registry, "url", ["scraped_at", "name", "brand"]), "fresh-registry")
    if fresh.isEmpty() and fresh_nutrition.isEmpty() and fresh_registry.isEmpty():
        return spark.createDataFrame([], CHANGES)

    # Matches: the whole registry for new or renamed products and for those whose registry row changed, else new rows only.
    rest = old.join(fresh.select("product_id"), "product_id", "left_anti")
    lost = rest.join(fresh_registry.select(F.col("url").alias("registry_url")), "registry_url", "left_semi").select(*old.columns)
    again = fresh.unionByName(lost.drop(*MATCH_COLUMNS))
    matched = again.join(jobs.match_registry(again, _replaced(old_registry, fresh_registry, "url")), "product_id", "left")
    rest = rest.join(lost.select("product_id"), "product_id", "left_anti")
    found = jobs.match_registry(rest, fresh_registry).toDF("product_id", *[f"_{c}" for c in MATCH_COLUMNS])
    better = F.col("match_score").isNull() | (F.col("_match_score") > F.col("match_score")) | (
        (F.col("_match_score") == F.col("match_score")) & (F.col("_registry_url") < F.col("registry_url")))
    won = rest.join(found, "product_id").where(better).drop(*MATCH_COLUMNS).withColumnsRenamed({f"_{c}": c for c in MATCH_COLUMNS})
    products = stored(matched.select(*old.columns).unionByName(won.select(*old.columns)), "changed-products")

    # A new nutrition record changes the row of every product that carries its retailer id.
    fed = _replaced(old, products, "product_id").join(
        fresh_nutrition.select(F.col("product_ref").alias("retailer_product_id")), "retailer_product_id", "left_semi")
    affected = products.unionByName(fed.select(*old.columns).join(products.select("product_id"), "product_id", "left_anti"))
    facts = _replaced(old_nutrition, fresh_nutrition, "product_ref").select(
        "product_ref", *[F.col(n).alias(f"n_{n}") for n in jobs.ENTITY_NUTRIENTS])
    base = affected.join(facts, F.col("retailer_product_id") == F.col("product_ref"), "left")
    rows = stored(jobs.catalogue_rows_of(base).select(*CATALOGUE.names), "changed-rows")
    changes = stored(_changes(old_catalogue, rows), "changes")
    store.update({
        "products": (products, ["product_id"], []), "nutrition": (fresh_nutrition.select(*NUTRITION.names), ["product_ref"], []),
        "registry": (fresh_registry.select(*REGISTRY.names), ["url"], []), "catalogue": (rows, ["product_id"], [])})
    return changes


def stored_catalogue(store: KeyedStore) -> DataFrame:
    return store.read("catalogue", CATALOGUE).select(*jobs.CATALOGUE_COLUMNS)


def catalogue_refresh(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CUTOFF, store: KeyedStore | None = None) -> DataFrame:
    """Store the catalogue of all rows scraped before `cutoff`, then bring it up to date with the others; returns what changed."""
    store = store or KeyedStore(spark, work_dir(spark, "catalogue-store"))
    feeds = [tables.listings(spark, data_dir), tables.nutrition_facts(spark, data_dir), tables.registry(spark, data_dir)]
    refresh(store, *[f.where(F.col("scraped_at") < F.lit(cutoff)) for f in feeds])
    return refresh(store, *[f.where(F.col("scraped_at") >= F.lit(cutoff)) for f in feeds])
