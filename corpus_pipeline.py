"""From raw documents to packed training sequences, in five stages.

Each stage gets the stored result of the one before it and returns a table that is stored in
turn. All stages but the last return rows of `documents` as they came. Stages accept any
further columns, null values, repeated rows and empty tables.
"""
from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import exact, jaccard, language, packing, quality
from larder.llm.inputs import new_name, table, vocabulary_file, with_row_ids
from larder.session import stored


#: Documents go whose most likely language has a lower probability than this.
SURE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose language is found; those without a letter go, and those of which no language is SURE."""
    model = language.train(docs.select("doc_id", "text", "lang"), vocabulary_file(language.VOCABULARY))
    found = new_name(docs, "found")
    rows = docs.withColumn(found, language.language_of(model, F.col("text")))
    return rows.where((F.col(f"{found}.lang") != language.UNDETERMINED) & (F.col(f"{found}.score") >= SURE)).drop(found)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that the quality classifier takes for good ones."""
    model = quality.train(docs, table(spark, data_dir, "labels"))
    score = new_name(docs, "score")
    return docs.withColumn(score, quality.quality_of(model, F.col("text"))).where(F.col(score) >= quality.GOOD).drop(score)


def _keep_found(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of `docs` that `find` keeps, given their row_id, doc_id and text."""
    row_id = new_name(docs, "row_id")
    rows = with_row_ids(docs, row_id)
    found = find(rows.select(F.col(row_id).alias("row_id"), "doc_id", "text"))
    return rows.join(found.where("kept").select(F.col("row_id").alias(row_id)), row_id, "left_semi").drop(row_id)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return _keep_found(docs, lambda rows: exact.find_copies(rows, exact.earlier_half(rows)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return _keep_found(docs, jaccard.near_copies)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences."""
    return packing.pack_whole(docs, vocabulary_file(packing.TOKENIZER))


STAGES = [
    ("language identification", identify_language),
    ("quality classifier", keep_good),
    ("exact deduplication", drop_copies),
    ("near-duplicate removal", drop_near_copies),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on `documents`; returns the packed pieces."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
