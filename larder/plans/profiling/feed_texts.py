"""Normalized text beside the raw text of every feed, and the dictionary between them."""
from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import normalize_text
from larder.session import work_dir
from larder.sources import tables

TEXT_FIELDS = {
    "listings": ["product_name", "brand", "category"],
    "offers": ["product_name", "brand", "description"],
    "nutrition_facts": ["serving_size"],
}


def normalized_feed(rows: DataFrame, fields: list[str]) -> DataFrame:
    """The rows with a `<field>_norm` beside each text field. A projection: no value is looked up anywhere."""
    return rows.select("*", *[normalize_text(f).alias(f"{f}_norm") for f in fields])


def text_dictionary(rows: DataFrame, dataset: str, fields: list[str]) -> DataFrame:
    """(dataset, field, value_raw, value_norm, row_count) for every distinct text; null and '' give no row."""
    values = rows.select(F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value_raw")) for f in fields])))
    counted = values.where(F.col("value_raw") != "").groupBy("field", "value_raw").agg(F.count("*").alias("row_count"))
    return counted.select(F.lit(dataset).alias("dataset"), "field", "value_raw", normalize_text("value_raw").alias("value_norm"), "row_count")


def feed_text_normalize(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every feed with normalized text (one table per feed under `out_dir`); returns the dictionary of all of them."""
    out = out_dir or work_dir(spark, "normalized-feeds")
    found = []
    for name, fields in TEXT_FIELDS.items():
        rows = tables.read_table(spark, data_dir, name)
        normalized_feed(rows, fields).write.parquet(f"{out}/{name}")
        found.append(text_dictionary(rows, name, fields))
    return reduce(DataFrame.unionByName, found)
