"""Streaming loads: several micro-batches and a restart give the single-run result."""
import os
import shutil
import tempfile

import duckdb
import pytest

from larder.plans.loads import jobs
from larder.session import checkpoint_root
from tests.oracle import norm

LATEST = """
SELECT product_id, capture_id FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY scraped_at DESC, capture_id DESC) AS rn
  FROM read_parquet('{path}') WHERE product_id IS NOT NULL) WHERE rn = 1
"""


@pytest.fixture()
def split_feed(spark, odd_dir):
    """The odd-row listings cut into four part files, in a folder of their own."""
    work = tempfile.mkdtemp(prefix="stream-", dir=checkpoint_root(spark))
    src = spark.read.parquet(os.path.join(odd_dir, "listings.parquet"))
    parts = os.path.join(work, "all")
    src.repartition(4, "capture_id").write.parquet(parts)
    files = sorted(f for f in os.listdir(parts) if f.endswith(".parquet"))
    assert len(files) == 4
    return work, parts, files


def _stage(work, parts, files):
    feed_dir = os.path.join(work, "feed", "listings.parquet")
    os.makedirs(feed_dir, exist_ok=True)
    for f in files:
        shutil.copy(os.path.join(parts, f), os.path.join(feed_dir, f))
    return os.path.dirname(feed_dir)


def test_restart_equals_single_run(spark, odd_dir, split_feed):
    work, parts, files = split_feed
    store, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    data_dir = _stage(work, parts, files[:2])
    jobs.listing_stream_latest(spark, data_dir, store, ckpt, max_files_per_trigger=1)
    _stage(work, parts, files[2:])
    got = jobs.listing_stream_latest(spark, data_dir, store, ckpt, max_files_per_trigger=1)
    want = duckdb.sql(LATEST.format(path=os.path.join(odd_dir, "listings.parquet"))).fetchall()
    assert sorted(norm(tuple(r)) for r in got.select("product_id", "capture_id").collect()) == \
        sorted(norm(tuple(r)) for r in want)


def test_replaying_does_not_change_the_table(spark, split_feed):
    work, parts, files = split_feed
    store, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    data_dir = _stage(work, parts, files)
    first = jobs.listing_stream_latest(spark, data_dir, store, ckpt, max_files_per_trigger=2).collect()
    again = jobs.listing_stream_latest(spark, data_dir, store, ckpt, max_files_per_trigger=2).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
