"""Landing and profiling of the raw feeds: manifest, field profiles, data dictionary, missing audit.

Profiles are computed from a long (field, value) form of the table. Value
counts are partial aggregates, so a value that fills a third of a column (a
constant currency, the house brand) is combined on each task before the
shuffle. The five most common values per field are picked in two steps,
first within hash buckets of values and then across the bucket winners, so no
task ever sorts all distinct values of a high-cardinality field.
"""
from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.plans.warehouse.jobs import _run_dir
from larder.session import materialize
from larder.sources import tables

RAW_FEEDS = ["listings", "offers", "nutrition_facts", "registry"]
PROFILED_FIELDS = [
    "product_id", "retailer_product_id", "slug", "brand", "product_name", "price_currency", "size",
    "image_url", "category", "source", "source_url",
]
TOP_VALUES = 5
TOP_BUCKETS = 64


def _pct(num, den, places: int):
    """100 * num / den rounded half-up on exact decimals."""
    return F.round(F.lit(100).cast("decimal(38,0)") * num.cast("decimal(38,0)") / F.nullif(den.cast("decimal(38,0)"), F.lit(0)), places).cast("double")


def land_raw_feeds(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   feeds=tuple(RAW_FEEDS)) -> DataFrame:
    """Copy each present feed unchanged into a landing folder; one manifest row per feed."""
    out = out_dir or _run_dir(spark, "landing")
    landed_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = []
    for feed in feeds:
        if not tables.table_exists(data_dir, feed):
            continue
        df = spark.read.parquet(tables.table_path(data_dir, feed))
        path = os.path.join(out, feed)
        df.write.mode("overwrite").parquet(path)
        rows.append((feed, spark.read.parquet(path).count(), len(df.columns), landed_at))
    manifest = spark.createDataFrame(rows, T.StructType([
        T.StructField("feed", T.StringType()), T.StructField("record_count", T.LongType()),
        T.StructField("columns", T.IntegerType()), T.StructField("landed_at", T.TimestampType())]))
    manifest.write.mode("overwrite").parquet(os.path.join(out, "_manifest"))
    return spark.read.parquet(os.path.join(out, "_manifest"))


def profile_fields(df: DataFrame, fields, order: str) -> DataFrame:
    """Per field: totals, missing (null or ''), distinct present values, top five values."""
    long = df.select(order, F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in fields])).alias("kv")
    ).select(order, "kv.field", "kv.value")
    present = F.col("value").isNotNull() & (F.col("value") != "")
    totals = long.groupBy("field").agg(F.count("*").alias("total"), F.count_if(~present).alias("missing"))
    counts = (long.where(present).groupBy("field", "value")
              .agg(F.count("*").alias("n"), F.min(order).alias("first")))
    distinct = counts.groupBy("field").agg(F.count("*").alias("distinct_values"))
    rank = F.row_number().over(Window.partitionBy("field", "_b").orderBy(F.desc("n"), "first"))
    local = (counts.withColumn("_b", F.pmod(F.xxhash64("value"), F.lit(TOP_BUCKETS)))
             .withColumn("_r", rank).where(F.col("_r") <= TOP_VALUES))
    final = F.row_number().over(Window.partitionBy("field").orderBy(F.desc("n"), "first"))
    top = (local.withColumn("_r", final).where(F.col("_r") <= TOP_VALUES)
           .groupBy("field").agg(F.sort_array(F.collect_list(F.struct("_r", "value"))).alias("_t"))
           .select("field", F.transform("_t", lambda s: s["value"]).alias("top_values")))
    return (totals.join(distinct, "field", "left").join(top, "field", "left").select(
        "field", "total", (F.col("total") - F.col("missing")).alias("present"), "missing",
        _pct(F.col("missing"), F.col("total"), 1).alias("missing_pct"),
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
        F.coalesce("top_values", F.array().cast("array<string>")).alias("top_values"),
        (_pct(F.col("missing"), F.col("total"), 1) > 50).alias("high_missing")))


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of each text field of the listings."""
    return profile_fields(tables.listings(spark, data_dir), PROFILED_FIELDS, "capture_id")


FEEDS = ["listings", "offers", "nutrition_facts", "registry", "brand_directory"]


def _as_text(field: T.StructField):
    """The value as text that is equal for equal values only: lists as JSON, -0.0 as 0.0."""
    c = F.col(field.name)
    if isinstance(field.dataType, T.ArrayType):
        return F.to_json(c)
    return (c + 0.0 if isinstance(field.dataType, T.DoubleType) else c).cast("string")


def feed_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every column of all feeds: missing values, distinct values and the five most common ones.

    Null and '' are missing. An empty feed still has a row per column.
    """
    feeds = {name: tables.read_table(spark, data_dir, name) for name in FEEDS}
    fields = spark.createDataFrame([(name, f.name) for name, df in feeds.items() for f in df.schema], "dataset string, field string")
    values = reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("dataset"), F.explode(F.array(*[
            F.struct(F.lit(f.name).alias("field"), F.nullif(_as_text(f), F.lit("")).alias("value")) for f in df.schema])).alias("v"))
        .select("dataset", "v.*") for name, df in feeds.items()])
    key = ["dataset", "field"]
    # Read twice below: totals over all values, ranks over the present ones.
    counts = materialize(values.groupBy(*key, "value").agg(F.count("*").alias("n")))
    totals = counts.groupBy(*key).agg(
        F.sum("n").alias("total"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("missing"),
        F.count("value").alias("distinct_values"))
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(F.desc("n"), "value"))
    top = (counts.where(F.col("value").isNotNull()).withColumn("rank", rank).where(F.col("rank") <= TOP_VALUES)
           .groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("rank", "n", "value"))).alias("top")))
    share = _pct(F.col("missing"), F.col("total"), 1)
    return (fields.join(totals, key, "left").fillna(0, ["total", "missing", "distinct_values"]).join(top, key, "left").select(
        *key, "total", "missing", share.alias("missing_pct"), "distinct_values",
        F.coalesce("top.n", F.array().cast("array<bigint>")).alias("top_counts"),
        F.coalesce("top.value", F.array().cast("array<string>")).alias("top_values"),
        F.coalesce(share > 50, F.lit(False)).alias("high_missing")))


def _missing(field: T.StructField):
    c = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        return c.isNull() | (c == "")
    return c.isNull()


def data_dictionary(spark: SparkSession, data_dir: str, datasets=tuple(RAW_FEEDS)) -> DataFrame:
    """For each field name: the datasets carrying it, its type there and its missing share."""
    parts = []
    for name in datasets:
        if not tables.table_exists(data_dir, name):
            continue
        df = tables.read_table(spark, data_dir, name)
        fields = df.schema.fields
        agg = df.agg(F.count("*").alias("_rows"), *[F.count_if(_missing(f)).alias(f.name) for f in fields])
        long = agg.select("_rows", F.explode(F.array(*[
            F.struct(F.lit(f.name).alias("field"), F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col(f.name).alias("missing")) for f in fields])).alias("kv"))
        parts.append(long.select(F.col("kv.field").alias("field"), F.lit(name).alias("dataset"),
                                 F.col("kv.data_type").alias("data_type"),
                                 _pct(F.col("kv.missing"), F.col("_rows"), 1).alias("missing_pct")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    counts = out.groupBy("field").agg(F.count("*").cast("int").alias("dataset_count"))
    return out.join(counts, "field").select("field", "dataset", "data_type", "missing_pct", "dataset_count")


def missing_audit(spark: SparkSession, data_dir: str, n: int = 2000) -> DataFrame:
    """Per listings column: missing values (null, '' or empty list) among the first n rows by capture_id."""
    df = tables.listings(spark, data_dir)
    first = df.orderBy("capture_id").limit(n)
    fields = df.schema.fields

    def missing(f: T.StructField):
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            return c.isNull() | (c == "")
        if isinstance(f.dataType, T.ArrayType):
            return c.isNull() | (F.size(c) == 0)
        return c.isNull()

    agg = first.agg(F.count("*").alias("_rows"), *[F.count_if(missing(f)).alias(f.name) for f in fields])
    long = agg.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("missing")) for f in fields])).alias("kv"))
    return long.select("kv.column_name", F.col("_rows").alias("rows"), F.col("kv.missing").alias("missing"),
                       F.when(F.col("_rows") > 0, _pct(F.col("kv.missing"), F.col("_rows"), 2)).alias("missing_pct"))
