"""JSON texts as VARIANT values."""
from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def accept_repeated_keys(spark: SparkSession) -> None:
    """Have this session's VARIANT parser take an object with a repeated key; the last value counts.

    By default it rejects the whole text. The setting holds for expressions made afterwards.
    """
    if spark.conf.get(REPEATED_KEYS, "false") != "true":
        spark.conf.set(REPEATED_KEYS, "true")


def whole_json(text: str) -> Column:
    """The value of a text column that is one JSON value and nothing more, else null.

    The parser stops at the end of the first value. Text that follows it can't be valid
    both before a closing bracket and before a closing brace.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit("]")))
    held = F.try_parse_json(F.concat(F.lit('{"value":'), F.col(text), F.lit("}")))
    return F.when(listed.isNotNull(), F.try_variant_get(held, "$.value", "variant"))


def is_object(value: str | Column) -> Column:
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))
