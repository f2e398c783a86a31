"""Amounts, keywords and keys on names made up for the test."""
from pyspark.sql import functions as F

from larder.functions import amounts, text


def test_amounts(spark):
    cases = {
        "6 x 355 ml": (2130.0, "ml", False), "1,5 L": (1.5, "L", False), "1,000 g": (1000.0, "g", False), "8 fl oz": (8.0, "fl oz", False),
        "N/A": (40.0, "sheets", True), "12345678901234567890 g": (12345678901234567890.0, "g", False),
    }
    rows = spark.createDataFrame([(s, "Paper Towels 40 sheets") for s in cases], "size string, name string")
    got = {r["size"]: tuple(r.t) for r in rows.select("size", amounts.total_size("size", "name").alias("t")).collect()}
    assert got == cases


def test_non_breaking_space_is_white_space(spark):
    row = spark.range(1).select(text.exact_key(F.lit("Kelgrodal\u00a0Fromagerie\u00a0")).alias("k"), text.normalize_text(F.lit("\u00a0A \u00a0b")).alias("n")).first()
    assert (row.k, row.n) == ("kelgrodal fromagerie", "a b")
