"""Partial updates of stored tables."""
import os

from larder.session import work_dir
from larder.sources.keyed_store import KeyedStore


def _files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path.removeprefix("file:")) for f in names}


def test_an_update_writes_only_the_buckets_it_touches(spark):
    store = KeyedStore(spark, work_dir(spark, "test-store"), buckets=16)
    rows = spark.range(200).selectExpr("id", "id % 7 as seen", "'old' as text")
    assert store.update({"t": (rows, ["id"], ["seen"])}) == 0
    before = _files(store.path)
    news = spark.createDataFrame([(3, 9, "new"), (4, 0, "late"), (1000, 0, "added")], "id long, seen long, text string")
    for _ in range(2):  # repeating an update changes nothing
        store.update({"t": (news, ["id"], ["seen"])}, version=1)
        got = {r.id: r.text for r in store.read("t", rows.schema).collect()}
        assert len(got) == 201 and (got[3], got[4], got[1000]) == ("new", "old", "added")
    after = _files(store.path)
    assert before.items() <= after.items()
    assert len({p.split("bucket=")[1].split("/")[0] for p in after.keys() - before.keys() if "bucket=" in p}) <= 3


def test_an_unfinished_version_is_not_read(spark):
    store = KeyedStore(spark, work_dir(spark, "test-store"), buckets=4)
    rows = spark.range(10).selectExpr("id", "'a' as text")
    assert not store.read("t", rows.schema).count() and store.versions() == []
    store.update({"t": (rows, ["id"], [])})
    rows.selectExpr("id", "'b' as text", "0 as bucket").write.partitionBy("bucket").parquet(f"{store.path}/v{1:012d}/t")  # stopped before its manifest
    assert {r.text for r in store.read("t", rows.schema).collect()} == {"a"} and store.versions() == [0]
