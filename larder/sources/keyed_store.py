"""Stored tables of one row per key that are updated in part.

A table is cut into buckets by a hash of its key. An update reads and writes only the buckets that its rows
fall into; all others keep the files they have. Each version of the store has a manifest that names, for every
table and bucket, the version whose files hold it. The manifest is written last, so readers see either the
old version or the whole new one, and an update that was stopped leaves nothing that anyone reads.

Files of earlier versions are never changed or removed here: a reader may still be using them.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.operators.rows import latest_per_key
from larder.session import stored

MANIFEST = "table string, bucket int, version long"


class KeyedStore:
    """Tables under `path`. `buckets` counts for a new store; an existing one must be opened with the same number."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64) -> None:
        self.spark, self.path, self.buckets = spark, path, buckets

    def _folder(self, version: int) -> str:
        return f"{self.path}/v{version:012d}"

    def versions(self) -> list[int]:
        """The complete versions, oldest first."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.path}/v*/manifest/_SUCCESS")
        found = pattern.getFileSystem(conf).globStatus(pattern)
        return sorted(int(f.getPath().getParent().getParent().getName()[1:]) for f in found or [])

    def _manifest(self, before: int | None = None) -> dict[tuple[str, int], int]:
        """The version that holds each (table, bucket): a row per bucket, whatever the size of the tables."""
        done = [v for v in self.versions() if before is None or v < before]
        if not done:
            return {}
        rows = self.spark.read.schema(MANIFEST).json(f"{self._folder(done[-1])}/manifest").collect()
        return {(r.table, r.bucket): r.version for r in rows}

    def _read(self, table: str, schema: T.StructType, manifest: dict[tuple[str, int], int], only: set[int] | None = None) -> DataFrame:
        paths = [f"{self._folder(v)}/{table}/bucket={b}" for (t, b), v in sorted(manifest.items()) if t == table and (only is None or b in only)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        """The latest complete version of a table; empty if there is none."""
        return self._read(table, schema, self._manifest())

    def update(self, changes: dict[str, tuple[DataFrame, Sequence[str], Sequence[str]]], version: int | None = None) -> int:
        """Merge rows into tables as one new version: {table: (rows, key columns, order columns)}.

        Per key the row with the greatest order stays, whole; on a tie, or without order columns, the
        new one. An update with the number of an existing version starts from the one before it and
        replaces it, so it can be repeated.
        """
        version = (self.versions() or [-1])[-1] + 1 if version is None else version
        manifest = self._manifest(before=version)
        for table, (rows, key, order) in changes.items():
            rows = stored(rows, f"{table}-changes")
            bucket = F.pmod(F.xxhash64(*key), F.lit(self.buckets)).cast("int")
            touched = {r[0] for r in rows.select(bucket).distinct().collect()}
            if not touched:
                continue
            old = self._read(table, rows.schema, manifest, touched)
            both = old.withColumn("_new", F.lit(0)).unionByName(rows.withColumn("_new", F.lit(1)))
            merged = latest_per_key(both, list(key), [*order, "_new"]).drop("_new").select(*rows.columns, bucket.alias("bucket"))
            merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{self._folder(version)}/{table}")
            manifest |= {(table, b): version for b in touched}
        lines = self.spark.createDataFrame([(t, b, v) for (t, b), v in manifest.items()], MANIFEST)
        lines.coalesce(1).write.mode("overwrite").json(f"{self._folder(version)}/manifest")
        return version
