"""Readers of the corpus tables, and column helpers that the corpus jobs share."""
from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import stored


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_file(name: str) -> str:
    """A public vocabulary file in the folder that TOKENIZER_DIR names; executors must have it at the same path."""
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def with_row_ids(docs: DataFrame, name: str = "row_id") -> DataFrame:
    """Number the rows and store them with their numbers.

    Numbers made while reading would depend on how Spark splits the files, which changes with the executors at hand.
    """
    return stored(docs.withColumn(name, F.monotonically_increasing_id()), "numbered")


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo `folds`. A null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def new_name(df: DataFrame, wanted: str) -> str:
    """`wanted`, with underscores added until no column of `df` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def sampled(df: DataFrame, group: str, key: str, most: int) -> DataFrame:
    """About `most` rows of each value of `group` at most, chosen by a hash of `key`, so the same rows each time."""
    sizes = {r[0]: r[1] for r in df.groupBy(group).count().collect()}
    share = F.lit(0.0)
    for value, n in sizes.items():
        share = F.when(F.col(group) == F.lit(value), F.lit(min(1.0, most / n))).otherwise(share)
    return df.where(F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), F.lit(1_000_003)) < share * 1_000_003)
