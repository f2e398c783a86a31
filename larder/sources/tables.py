"""Declared schemas of the feed tables and readers that enforce them.

Every feed is read with an explicit StructType, so a drifting file fails loudly
instead of silently changing types, and Parquet column pruning applies.
"""
from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, L, B, TS, I = T.StringType(), T.DoubleType(), T.LongType(), T.BooleanType(), T.TimestampType(), T.IntegerType()


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LISTINGS = _schema(
    ("capture_id", L), ("product_id", S), ("retailer_product_id", S), ("slug", S), ("brand", S),
    ("product_name", S), ("price_cad", D), ("price_currency", S), ("size", S), ("image_url", S),
    ("category", S), ("category_path", T.ArrayType(S)), ("is_available", B), ("source", S),
    ("source_url", S), ("scraped_at", TS), ("raw_data", S),
)

# Nutrient columns of nutrition records, in stored order.
NUTRIENTS = [
    "calories", "fat_g", "saturated_fat_g", "trans_fat_g", "polyunsaturated_fat_g",
    "monounsaturated_fat_g", "omega6_g", "omega3_g", "cholesterol_mg", "sodium_mg", "potassium_mg",
    "carbohydrate_g", "fibre_g", "sugars_g", "sugar_alcohols_g", "protein_g", "calcium_mg", "iron_mg",
]
DAILY_PCT = [
    "fat_daily_pct", "saturated_fat_daily_pct", "carbohydrate_daily_pct", "fibre_daily_pct",
    "sugars_daily_pct", "sodium_daily_pct", "potassium_daily_pct", "calcium_daily_pct", "iron_daily_pct",
]
# The thirteen nutrients both retailers report.
CORE_NUTRIENTS = [
    "calories", "fat_g", "saturated_fat_g", "trans_fat_g", "cholesterol_mg", "sodium_mg",
    "potassium_mg", "carbohydrate_g", "fibre_g", "sugars_g", "protein_g", "calcium_mg", "iron_mg",
]

NUTRITION_FACTS = _schema(
    ("product_ref", S), ("source", S), ("serving_size", S),
    *[(n, D) for n in NUTRIENTS], *[(n, D) for n in DAILY_PCT], ("scraped_at", TS),
)

OFFERS = _schema(
    ("sku", S), ("product_url", S), ("brand", S), ("product_name", S), ("description", S),
    ("price", S), ("price_currency", S), ("availability", S), ("scraped_at", TS),
)

REGISTRY = _schema(
    ("url", S), ("sku", S), ("name", S), ("description", S), ("brand", S), ("price", D),
    ("price_currency", S), ("certification", S), ("subcategory", S), ("formats", T.ArrayType(S)),
    ("scraped_at", TS),
)

BRAND_DIRECTORY = _schema(
    ("brand", S), ("products", S), ("manufactured_in", S), ("category", S), ("section", S),
)

PRODUCT_PAGES = _schema(("page_id", L), ("url", S), ("html", S), ("fetched_at", TS))

CRAWL_QUEUE = _schema(("url", S), ("category", S), ("discovered_at", TS), ("batch_no", I))

SCHEMAS = {
    "listings": LISTINGS,
    "nutrition_facts": NUTRITION_FACTS,
    "offers": OFFERS,
    "registry": REGISTRY,
    "brand_directory": BRAND_DIRECTORY,
    "product_pages": PRODUCT_PAGES,
    "crawl_queue": CRAWL_QUEUE,
}

# Source tags carried by the two retailers' rows.
PRIMARY_SOURCE = "northgrocer"
SECONDARY_SOURCE = "baymarket"
REGISTRY_SOURCE = "registry"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one feed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def table_exists(data_dir: str, name: str) -> bool:
    """Whether the table is there, asked of the file system that holds it."""
    spark = SparkSession.active()
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def listings(spark, data_dir):
    return read_table(spark, data_dir, "listings")


def nutrition_facts(spark, data_dir):
    return read_table(spark, data_dir, "nutrition_facts")


def offers(spark, data_dir):
    return read_table(spark, data_dir, "offers")


def registry(spark, data_dir):
    return read_table(spark, data_dir, "registry")


def brand_directory(spark, data_dir):
    return read_table(spark, data_dir, "brand_directory")


def product_pages(spark, data_dir):
    return read_table(spark, data_dir, "product_pages")


def crawl_queue(spark, data_dir):
    return read_table(spark, data_dir, "crawl_queue")
