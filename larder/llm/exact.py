"""Exact deduplication of incoming documents against an immutable snapshot.

Texts are equal when they are identical after each run of ASCII white space became one
space; their SHA-256 digest stands for them. A snapshot keeps one row per distinct text,
in buckets by digest, and for each bucket a static binary-fuse filter of its digests (about
nine bits each). Incoming digests are counted first, so duplicates within the batch meet
there, and then screened: what a filter rejects is new for certain. The few that pass join
the snapshot's buckets, and their texts are compared byte by byte.

Of equal texts the row with the smallest doc_id stays; rows without a doc_id come last.

Cases: a null text counts as empty. Of repeated rows one stays. An empty snapshot or batch is
allowed. Other columns, whatever their names, are not read.
"""
from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.inputs import table, with_row_ids
from larder.session import stored

#: Distinct texts in a bucket of the snapshot, about.
BUCKET_SIZE = 50_000


class FuseFilter:
    """A static three-way binary-fuse filter of 64-bit keys: no false negatives, one false positive in 256.

    A key's fingerprint is the XOR of three cells in neighbouring segments. Cells are solved
    in layers: a cell that only one open key uses is free to take whatever that key needs.
    """

    def __init__(self, seed: int, segment: int, cells: np.ndarray) -> None:
        self.seed, self.segment, self.cells = seed, segment, cells

    def _spots(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Three cells and the fingerprint of each key."""
        mixed = keys.astype(np.int64).view(np.uint64) + np.uint64(self.seed) * np.uint64(0x9E3779B97F4A7C15)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
        mixed ^= mixed >> np.uint64(31)
        first = (mixed >> np.uint64(32)) % np.uint64(len(self.cells) // self.segment - 2)
        within = [(mixed >> np.uint64(s)) % np.uint64(self.segment) for s in (0, 11, 22)]
        spots = np.stack([(first + np.uint64(i)) * np.uint64(self.segment) + w for i, w in enumerate(within)])
        return spots.astype(np.int64), (mixed >> np.uint64(56)).astype(np.uint8)

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        keys = np.unique(keys)
        segment = min(1 << 11, 1 << int(np.log(max(2, len(keys))) / np.log(3.33) + 2.25))
        for seed in range(1, 1000):
            factor = max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(3, len(keys)))) + 0.05 * (seed // 4)
            segments = max(1, int(np.ceil(len(keys) * factor / segment))) + 2
            made = cls(seed, segment, np.zeros(segments * segment, np.uint8))
            if made._solve(keys):
                return made
        raise RuntimeError("no seed gives a filter for these keys")

    def _solve(self, keys: np.ndarray) -> bool:
        spots, prints = self._spots(keys)
        open_keys, layers = np.ones(len(keys), bool), []
        users = np.bincount(spots.ravel(), minlength=len(self.cells))
        user = np.zeros(len(self.cells), np.int64)  # the XOR of the keys that use a cell
        np.bitwise_xor.at(user, spots.ravel(), np.tile(np.arange(len(keys)), 3))
        while open_keys.any():
            free = np.flatnonzero(users == 1)
            solved, at = np.unique(user[free], return_index=True)
            if not len(solved):
                return False
            layers.append((solved, free[at]))
            open_keys[solved] = False
            np.subtract.at(users, spots[:, solved].ravel(), 1)
            np.bitwise_xor.at(user, spots[:, solved].ravel(), np.tile(solved, 3))
        for solved, cells in reversed(layers):
            self.cells[cells] = 0
            self.cells[cells] = prints[solved] ^ np.bitwise_xor.reduce(self.cells[spots[:, solved]])
        return True

    def has(self, keys: np.ndarray) -> np.ndarray:
        spots, prints = self._spots(keys)
        return np.bitwise_xor.reduce(self.cells[spots]) == prints


def plain_text(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def build_filters(digests: DataFrame) -> DataFrame:
    """One filter for each `bucket` of a snapshot's digest keys."""

    def build(keys: pd.DataFrame) -> pd.DataFrame:
        made = FuseFilter.build(keys["key"].to_numpy())
        return pd.DataFrame({"bucket": keys["bucket"][:1], "seed": made.seed, "segment": made.segment, "cells": [made.cells.tobytes()]})

    return digests.select("bucket", "key").groupBy("bucket").applyInPandas(build, "bucket long, seed long, segment long, cells binary")


def screen(incoming: DataFrame, filters: DataFrame) -> DataFrame:
    """The incoming (bucket, digest, key) rows that the snapshot may hold."""

    def pass_on(rows: pd.DataFrame, made: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(made):
            return rows[["digest"]][:0]
        one = made.iloc[0]
        known = FuseFilter(int(one["seed"]), int(one["segment"]), np.frombuffer(one["cells"], np.uint8))
        return rows.loc[known.has(rows["key"].to_numpy()), ["digest"]]

    rows = incoming.select("bucket", "digest", "key")
    return rows.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInPandas(pass_on, "digest binary")


def find_copies(docs: DataFrame, in_snapshot: Column) -> DataFrame:
    """Group equal texts of a snapshot and an incoming batch.

    `docs` has doc_id, text and a unique row_id that is the same at each reading; `in_snapshot`
    says which rows the snapshot holds. Returns row_id, doc_id, keep_id, group_size, kept and
    text_sha256 for every row.
    """
    plain = docs.select("row_id", "doc_id", in_snapshot.alias("old"), plain_text(F.col("text")).alias("plain"))
    plain = plain.withColumn("digest", F.unhex(F.sha2(F.col("plain").cast("binary"), 256)))
    rows = stored(plain.drop("plain"), "digests")
    buckets = rows.count() // BUCKET_SIZE + 1
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_id"))
    groups = rows.groupBy("digest", "old").agg(first.alias("first"), F.count("*").alias("size"))
    groups = stored(groups.withColumn("key", F.xxhash64("digest")).withColumn("bucket", F.pmod("key", F.lit(buckets))), "groups")
    snapshot, batch = groups.where("old"), groups.where("not old")

    possible = screen(batch, build_filters(snapshot))
    both = possible.join(snapshot.select("digest"), "digest")
    texts = plain.groupBy("digest").agg(F.min("plain").alias("least"), F.max("plain").alias("most"))
    same = texts.join(both, "digest").where("least = most").select("digest", F.lit(True).alias("same"))

    # A text that both hold makes one group; all others stay as they are.
    united = groups.join(same, "digest", "left").withColumn("part", F.when(F.col("same"), F.lit(None)).otherwise(F.col("old")))
    whole = united.groupBy("digest", "part").agg(F.min("first").alias("first"), F.sum("size").alias("group_size"), F.collect_set("old").alias("olds"))
    whole = whole.select("digest", "first", "group_size", F.explode("olds").alias("old"))
    return rows.join(whole, ["digest", "old"]).select(
        "row_id", "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row_id") == F.col("first.row_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def earlier_half(docs: DataFrame) -> Column:
    """Whether a document belongs to the earlier half by id, which serves as snapshot when one table is deduplicated."""
    middle = docs.approxQuantile("doc_id", [0.5], 0.01)
    return F.coalesce(F.col("doc_id") <= F.lit(middle[0] if middle else 0), F.lit(False))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which document with an equal text stays: the earlier half is the snapshot, the later half comes in."""
    docs = with_row_ids(table(spark, data_dir, "documents").select("doc_id", "text"))
    found = find_copies(docs, earlier_half(docs.select("doc_id")))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
