"""Picking one row per key and numbering rows, without sorting a whole table in one task."""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.session import stored
from larder.sources.tables import PRIMARY_SOURCE


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row with the greatest `order` tuple.

    Written as a hash aggregate of max_by over a struct, so each task keeps one
    candidate per key (partial aggregation before the shuffle). A key that holds a
    third of all rows therefore sends one row per task, not all its rows, across
    the network.
    """
    cols = [c for c in df.columns if c not in keys]
    order_struct = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), order_struct).alias("_row"))
    return picked.select(*keys, "_row.*")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row with the least `order` tuple (see latest_per_key)."""
    cols = [c for c in df.columns if c not in keys]
    order_struct = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*cols), order_struct).alias("_row"))
    return picked.select(*keys, "_row.*")


def current_listings(listings: DataFrame) -> DataFrame:
    """Current observation per product: latest scraped_at, ties to the higher capture_id."""
    return latest_per_key(
        listings.where(F.col("product_id").isNotNull()), ["product_id"], ["scraped_at", "capture_id"]
    )


def current_listings_nonblank(listings: DataFrame) -> DataFrame:
    """As current_listings, for product ids that are also non-empty."""
    return latest_per_key(
        listings.where(F.col("product_id").isNotNull() & (F.col("product_id") != "")),
        ["product_id"], ["scraped_at", "capture_id"],
    )


def dense_sequence(df: DataFrame, order: Sequence[str], out: str = "seq", range_rows: int = 500_000) -> DataFrame:
    """Number rows 1..n in `order` without pulling the table into one task."""
    return running_total(df, F.lit(1), order, out, range_rows)


def running_total(df: DataFrame, value: Column | str, order: Sequence[str], out: str, range_rows: int = 500_000) -> DataFrame:
    """Add the sum of `value` (whole numbers) over all rows up to each one in `order`.

    Spark deals the rows out by range into tasks of about `range_rows` rows, and they are stored with the
    number of their range. Each range is summed (one row per range), a running sum of those gives each range's
    offset, and a window within a range adds the rest. Only the per-range sums meet in one place.
    """
    value = F.col(value) if isinstance(value, str) else value
    ranges = df.count() // range_rows + 1
    rows = stored(df.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("_range").agg(F.sum(value).alias("sum")).select(
        "_range", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(offsets, "_range").withColumn(out, (F.col("_offset") + F.sum(value).over(within)).cast("long")).drop("_range", "_offset")


def canonical_id(source, product_id) -> Column:
    """Deterministic entity id: SHA-256 of 'source:product_id'."""
    src = F.lit(source) if isinstance(source, str) else source
    return F.sha2(F.concat_ws(":", src, F.col(product_id) if isinstance(product_id, str) else product_id), 256)


def primary_canonical_id(product_id: str = "product_id") -> Column:
    return canonical_id(PRIMARY_SOURCE, product_id)


def feed_order(df: DataFrame, out: str = "ord", offset: int | Column = 0) -> DataFrame:
    """Give a table without an order column a stable position: file, then row in file.

    Reads Parquet's hidden `_metadata` (file path and row index). Per-file row
    counts (one row per file) get a running sum on the driver side of a tiny
    table; the offsets are broadcast back, so no task sees more than its split.
    """
    tagged = df.select("*", F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.row_index").alias("_row"))
    files = tagged.groupBy("_file").agg(F.count("*").alias("_n"))
    offsets = files.select(
        "_file",
        F.coalesce(F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_base"))
    off = F.lit(offset) if not isinstance(offset, Column) else offset
    return (tagged.join(F.broadcast(offsets), "_file")
            .withColumn(out, (off + F.col("_base") + F.col("_row")).cast("long"))
            .drop("_file", "_row", "_base"))
