"""Join helpers: nutrition lookups, directory flags."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.text import trim_ws
from larder.sources.tables import NUTRIENTS, PRIMARY_SOURCE


def nan_to_null(df: DataFrame, cols) -> DataFrame:
    return df.select(*[
        F.when(F.isnan(F.col(c)), F.lit(None)).otherwise(F.col(c)).alias(c) if c in cols else F.col(c)
        for c in df.columns
    ])


def primary_nutrition(nutrition: DataFrame) -> DataFrame:
    """Nutrition records of the primary retailer, NaN turned into null."""
    return nan_to_null(nutrition.where(F.col("source") == PRIMARY_SOURCE), NUTRIENTS)


def latest_primary_nutrition(nutrition: DataFrame, cols) -> DataFrame:
    """Per product_ref, the primary record with the latest scraped_at (one row per ref; ties to the greater values)."""
    from larder.operators.rows import latest_per_key

    recs = primary_nutrition(nutrition).select("product_ref", "scraped_at", *cols)
    return latest_per_key(recs, ["product_ref"], ["scraped_at", *cols])


def directory_keys(directory: DataFrame) -> DataFrame:
    """Distinct trimmed, lowercased, non-empty directory brands."""
    k = trim_ws(F.lower(F.col("brand")))
    return directory.select(k.alias("dir_key")).where(F.col("dir_key") != "").distinct()


def flag_brand_exact(df: DataFrame, directory: DataFrame, brand: str = "brand", out: str = "in_directory") -> DataFrame:
    keys = directory_keys(directory).withColumn("_hit", F.lit(True))
    b = trim_ws(F.lower(F.col(brand)))
    joined = df.withColumn("_bkey", b).join(keys, F.col("_bkey") == F.col("dir_key"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_hit"), F.lit(False))).drop("_bkey", "dir_key", "_hit")


def brand_prefixes(brand_col: str = "brand"):
    """The trimmed lowercased brand and each prefix of it that ends before a space or hyphen."""
    b = trim_ws(F.lower(F.col(brand_col)))
    cuts = F.filter(F.sequence(F.lit(2), F.greatest(F.length(b), F.lit(2))),
                    lambda i: F.substring(b, i, 1).isin(" ", "-"))
    prefixes = F.transform(cuts, lambda i: F.substring(b, 1, i - 1))
    return F.when((b.isNull()) | (b == ""), F.array()).otherwise(F.array_union(F.array(b), prefixes))


def flag_brand_prefix(df: DataFrame, directory: DataFrame, key: str, brand: str = "brand",
                      out: str = "in_directory") -> DataFrame:
    """True iff the brand is a directory entry or starts with one followed by ' ' or '-'.

    A theta join made an equi-join: each brand is exploded into its few
    word-boundary prefixes, which are looked up in the (broadcast) directory.
    """
    keys = directory_keys(directory).withColumn("_hit", F.lit(True))
    exploded = df.select(key, F.explode_outer(brand_prefixes(brand)).alias("_cand"))
    hits = (exploded.join(keys, F.col("_cand") == F.col("dir_key"), "left")
            .groupBy(key).agg(F.coalesce(F.max("_hit"), F.lit(False)).alias(out)))
    return hits
