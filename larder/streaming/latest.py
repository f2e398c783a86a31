"""Keep-the-latest-row-per-key tables fed by Structured Streaming.

The stream is read with a declared schema and processed in micro-batches
(trigger availableNow, so a run drains what is there and stops). Each batch
is reduced to its latest row per key (a partial aggregate) and merged into a
keyed store as the version named after the batch id: only the buckets that the
batch touches are read and written. The stream's checkpoint records which input
files each batch consumed, so after a stop the next run resumes with the first
unprocessed file; a replayed batch rewrites its own version from the same base,
so it is harmless.
"""
from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from larder.operators.rows import latest_per_key
from larder.sources.keyed_store import KeyedStore

TABLE = "latest"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def merge_latest_stream(stream: DataFrame, key: Sequence[str], order: Sequence[str], store: str,
                        checkpoint: str, prepare: Callable[[DataFrame], DataFrame] | None = None,
                        empty_schema=None) -> DataFrame:
    """Drain `stream` into a latest-row-per-key table under `store`; return the final version.

    `prepare` turns a micro-batch into the rows to keep (it may filter or
    extract); its output must contain `key` and `order` columns, and match `empty_schema` if that is given.
    """
    spark = stream.sparkSession
    kept = KeyedStore(spark, store)

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch) if prepare is not None else batch
        kept.update({TABLE: (latest_per_key(rows, list(key), list(order)), key, order)}, version=batch_id)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return kept.read(TABLE, empty_schema if empty_schema is not None else stream.schema)


def read_table_stream(spark: SparkSession, data_dir: str, name: str, schema,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over one table of `data_dir` (a single file or a folder of part files)."""
    path = os.path.join(data_dir, f"{name}.parquet")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    fs, p = _fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
