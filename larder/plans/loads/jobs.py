"""Loads and sinks: snapshots, full refreshes, exports, typed appends and streaming loads.

Writes go under the shared folder named by spark.checkpoint.dir (or a folder
the caller passes). Nothing is modified in place: a snapshot rewrite replaces
only its own partition (dynamic partition overwrite), a refresh replaces a
table whole, and streaming loads write a new table version per micro-batch.
"""
from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.plans.pages.jobs import product_blocks, product_fields
from larder.plans.warehouse.jobs import in_stock, offer_price
from larder.session import checkpoint_root
from larder.sources import tables
from larder.sources.tables import PRIMARY_SOURCE
from larder.streaming.latest import merge_latest_stream, read_table_stream


def _root(spark: SparkSession, name: str) -> str:
    return os.path.join(checkpoint_root(spark), name)


def _fresh(spark: SparkSession, name: str) -> str:
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


# ---------------------------------------------------------------- snapshots, refresh, export, append

def snapshot_layers(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                    root: str | None = None) -> DataFrame:
    """Write the listings feed unchanged as the snapshot `as_of`, partitioned by source and time.

    Dynamic partition overwrite: rerunning the same as_of replaces that snapshot
    only. Returns one row per source with the rows written.
    """
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
    root = root or _root(spark, "snapshots/listings")
    stamp = as_of.strftime("%Y%m%dT%H%M%S.%f")
    lst = tables.listings(spark, data_dir).withColumn("snapshot_ts", F.lit(stamp))
    (lst.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source", "snapshot_ts").parquet(root))
    written = spark.read.option("basePath", root).parquet(root).where(F.col("snapshot_ts") == stamp)
    return written.groupBy(F.col("source").cast("string").alias("source")).agg(
        F.count("*").alias("row_count")).select(
        "source", F.lit(as_of).cast("timestamp").alias("snapshot_ts"), "row_count")


def refresh_tables(spark: SparkSession, data_dir: str, root: str | None = None,
                   products: str = "products", nutrition: str = "nutrition") -> DataFrame:
    """Replace the products table with the listings and the nutrition table with primary records."""
    root = root or _root(spark, "tables")
    lst = tables.listings(spark, data_dir)
    nut = tables.nutrition_facts(spark, data_dir).where(F.col("source") == PRIMARY_SOURCE)
    for df, name in ((lst, products), (nut, nutrition)):
        df.write.mode("overwrite").option("path", os.path.join(root, name)).saveAsTable(name)
    return spark.sql(
        f"SELECT 'products' AS table_name, count(*) AS row_count FROM {products} "
        f"UNION ALL SELECT 'nutrition' AS table_name, count(*) AS row_count FROM {nutrition}")


EXPORT_COLUMNS = ["capture_id", "product_id", "retailer_product_id", "product_name", "price_cad", "scraped_at", "split"]


def export_dataset(spark: SparkSession, data_dir: str, fmt: str = "parquet", split: str = "train",
                   root: str | None = None) -> DataFrame:
    """Publish the listings without raw_data under `split`, as Parquet or JSON lines; read it back."""
    if fmt not in ("parquet", "jsonl"):
        raise ValueError("format must be parquet or jsonl")
    root = root or _fresh(spark, "export")
    out = tables.listings(spark, data_dir).drop("raw_data").withColumn("split", F.lit(split))
    path = os.path.join(root, split)
    if fmt == "parquet":
        out.write.mode("overwrite").parquet(path)
        back = spark.read.parquet(path)
    else:
        out.write.mode("overwrite").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path)
        back = spark.read.schema(out.schema).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path)
    return back.select(*EXPORT_COLUMNS)


RAW_PRODUCTS_DDL = (
    "id BIGINT, product_id STRING, retailer_product_id STRING, brand STRING, name STRING, available BOOLEAN, "
    "price_value DECIMAL(10,2), price_currency STRING, size_value STRING, image_url STRING, "
    "category_path STRING, source STRING, scraped_at TIMESTAMP, raw_json STRING"
)


def conformed_rows(listings: DataFrame) -> DataFrame:
    """Listing rows under the raw-products names, with safe casts (no failure on bad values)."""
    return listings.select(
        F.col("capture_id").alias("id"), "product_id", "retailer_product_id", "brand",
        F.col("product_name").alias("name"), F.col("is_available").alias("available"),
        F.round(F.col("price_cad").try_cast("decimal(38,10)"), 2).try_cast("decimal(10,2)").alias("price_value"),
        "price_currency", F.col("size").alias("size_value"), "image_url",
        F.array_join("category_path", " > ").alias("category_path"), "source", "scraped_at",
        F.col("raw_data").alias("raw_json"))


def append_conformed(spark: SparkSession, data_dir: str, table: str | None = None,
                     location: str | None = None) -> DataFrame:
    """Create the typed raw-products table if absent and append every listing row by column name."""
    table = table or f"raw_products_{uuid.uuid4().hex[:12]}"
    location = location or _fresh(spark, "raw-products")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({RAW_PRODUCTS_DDL}) USING parquet LOCATION '{location}'")
    conformed_rows(tables.listings(spark, data_dir)).write.mode("append").saveAsTable(table)
    return spark.table(table)


# ---------------------------------------------------------------- streaming loads

LATEST_LISTING_COLUMNS = ["product_id", "capture_id", "product_name", "price_cad", "is_available", "scraped_at"]


def listing_stream_latest(spark: SparkSession, data_dir: str, store: str | None = None,
                          checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest observation per product from the listing feed read as a stream."""
    run = _fresh(spark, "listing-latest")
    stream = read_table_stream(spark, data_dir, "listings", tables.LISTINGS, max_files_per_trigger)
    return merge_latest_stream(
        stream, ["product_id"], ["scraped_at", "capture_id"], store or os.path.join(run, "table"),
        checkpoint or os.path.join(run, "checkpoint"),
        prepare=lambda b: b.where(F.col("product_id").isNotNull()).select(*LATEST_LISTING_COLUMNS),
    ).select(*LATEST_LISTING_COLUMNS)


OFFER_STORE = ["sku", "product_url", "product_name", "price", "availability", "scraped_at"]


def offer_stream_latest(spark: SparkSession, data_dir: str, store: str | None = None,
                        checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Current offer per sku from the offer feed read as a stream, price parsed."""
    run = _fresh(spark, "offer-latest")
    stream = read_table_stream(spark, data_dir, "offers", tables.OFFERS, max_files_per_trigger)
    stored = merge_latest_stream(
        stream, ["sku"], ["scraped_at", "product_url"], store or os.path.join(run, "table"),
        checkpoint or os.path.join(run, "checkpoint"),
        prepare=lambda b: b.where(F.col("sku").isNotNull()).select(*OFFER_STORE))
    return stored.select("sku", "product_url", "product_name", offer_price().alias("price"),
                         in_stock().alias("in_stock"), "scraped_at")


PAGE_PRODUCT_COLUMNS = ["sku", "name", "brand", "price", "currency", "availability", "page_id"]


def _page_products(batch: DataFrame) -> DataFrame:
    prods = product_fields(product_blocks(batch.select("page_id", "html")))
    return (prods.where(F.col("sku").isNotNull())
            .join(batch.select("page_id", "fetched_at"), "page_id")
            .select(*PAGE_PRODUCT_COLUMNS, "fetched_at", "block_no"))


def incremental_page_load(spark: SparkSession, data_dir: str, store: str | None = None,
                          checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """JSON-LD products of stored pages read as a stream; latest page per sku wins, and of its blocks the last."""
    run = _fresh(spark, "page-load")
    stream = read_table_stream(spark, data_dir, "product_pages", tables.PRODUCT_PAGES, max_files_per_trigger)
    empty = T.StructType([T.StructField(c, T.StringType()) for c in ["sku", "name", "brand"]]
                         + [T.StructField("price", T.DoubleType())]
                         + [T.StructField(c, T.StringType()) for c in ["currency", "availability"]]
                         + [T.StructField("page_id", T.LongType()), T.StructField("fetched_at", T.TimestampType()),
                            T.StructField("block_no", T.IntegerType())])
    return merge_latest_stream(
        stream, ["sku"], ["fetched_at", "page_id", "block_no"], store or os.path.join(run, "table"),
        checkpoint or os.path.join(run, "checkpoint"), prepare=_page_products, empty_schema=empty,
    ).select(*PAGE_PRODUCT_COLUMNS)
