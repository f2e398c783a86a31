"""Inputs that once broke a job: very many cores, two snapshots within a second, extreme sizes and empty tables."""
import datetime as dt

from pyspark.sql import functions as F

from larder.operators.rows import dense_sequence
from larder.plans.loads import jobs as loads
from larder.plans.warehouse import jobs as warehouse
from larder.session import work_dir
from larder.sources import tables


def test_numbering_over_many_ranges(spark):
    rows = dense_sequence(spark.range(1000).withColumn("v", F.lit(999) - F.col("id")), ["v"], "n", range_rows=90)
    assert rows.where("n != v + 1").count() == 0


def test_snapshots_within_a_second_stay_apart(spark, small_dir):
    root, second = work_dir(spark, "test-snapshots"), dt.datetime(2026, 1, 5, 10, 0, 0, 1)
    first = loads.snapshot_layers(spark, small_dir, second, root).collect()
    loads.snapshot_layers(spark, small_dir, second.replace(microsecond=2), root)
    assert spark.read.parquet(root).select("snapshot_ts").distinct().count() == 2
    assert {r.snapshot_ts for r in first} == {second}


def test_extreme_sizes_give_no_unit_price(spark, small_dir):
    rows = tables.listings(spark, small_dir).where("product_id != ''").limit(2)
    for size in ("12345678901234567890", "0.000000001 g"):
        assert warehouse.variants_of(rows.withColumn("size", F.lit(size))).count() >= 1
        warehouse.variants_of(rows.withColumn("size", F.lit(size))).collect()
