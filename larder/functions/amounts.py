"""Amounts in free text, such as `500 g`, `1,5 L` or `6 x 355 ml`."""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.text import col_

# English and French unit words, the label they are respelled to, the measure (g, ml or count) and its factor.
UNITS = [
    (["g", "gramme", "grammes"], "g", "g", 1.0),
    (["kg", "kilo", "kilos"], "kg", "g", 1000.0),
    (["oz"], "oz", "g", 28.3495),
    (["lb", "lbs", "livres"], "lb", "g", 453.592),
    (["ml"], "ml", "ml", 1.0),
    (["cl"], "cl", "ml", 10.0),
    (["l", "litre", "litres"], "L", "ml", 1000.0),
    (["fl oz"], "fl oz", "ml", 29.5735),
    (["count", "ct", "ea", "each", "pack", "packs", "pk", "un"], "count", "count", 1.0),
    (["sheet", "sheets", "feuilles"], "sheets", "count", 1.0),
    (["roll", "rolls", "rouleaux"], "rolls", "count", 1.0),
    (["tablet", "tablets"], "tablets", "count", 1.0),
    (["capsule", "capsules"], "capsules", "count", 1.0),
]
_WORDS = sorted((word for words, *_ in UNITS for word in words), key=len, reverse=True)
#: Optional packs, the amount of each and its unit; groups 1 to 3.
AMOUNT = r"(?iU)(?<![\p{L}\p{N}.,])(?:(\d+)\s*x\s*)?(\d+(?:[.,]\d+)*)\s*(" + "|".join(_WORDS) + r")(?![\p{L}\p{N}])"


def _of_unit(unit: Column, field: int) -> Column:
    pairs = [F.lit(x) for row in UNITS for word in row[0] for x in (word, row[field])]
    return F.try_element_at(F.create_map(*pairs), F.lower(unit))


def _number(text: Column) -> Column:
    """A comma before three digits groups thousands; any other comma is a decimal sign."""
    return F.replace(F.regexp_replace(text, r",(?=\d{3}(\D|$))", ""), F.lit(","), F.lit(".")).try_cast("double")


def first_amount(text) -> Column:
    """The first amount as a struct: span, start (from 1), packs, each, label, measure and factor; all null without one."""
    c = col_(text)
    span, unit = F.regexp_extract(c, AMOUNT, 0), F.regexp_extract(c, AMOUNT, 3)
    found = span != ""
    return F.struct(
        F.when(found, span).alias("span"), F.when(found, F.regexp_instr(c, F.lit(AMOUNT))).alias("start"),
        F.when(found, F.regexp_extract(c, AMOUNT, 1).try_cast("double")).alias("packs"),
        F.when(found, _number(F.regexp_extract(c, AMOUNT, 2))).alias("each"),
        _of_unit(unit, 1).alias("label"), _of_unit(unit, 2).alias("measure"), _of_unit(unit, 3).alias("factor"))


def total_size(size, name) -> Column:
    """The whole size of a product, packs times amount, from the size field or else from the name.

    Returns struct(total_value, total_unit, size_from_name); units are respelled, not converted.
    """
    stated, named = first_amount(size), first_amount(name)
    use_name = stated["each"].isNull() & named["each"].isNotNull()

    def whole(amount: Column) -> Column:
        return F.round(F.coalesce(amount["packs"], F.lit(1.0)) * amount["each"], 2)

    return F.struct(
        F.when(use_name, whole(named)).otherwise(whole(stated)).alias("total_value"),
        F.when(use_name, named["label"]).otherwise(F.when(stated["each"].isNotNull(), stated["label"])).alias("total_unit"),
        use_name.alias("size_from_name"))
