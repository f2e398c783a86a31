"""Answering many catalogue searches in one run.

A request has the filters and the page of `jobs.search_products`. Trying every pattern on every name would
multiply requests by products, so each request first gets the products that can answer it by an equality join:

- a pattern with literal text: the names that hold its rarest sequence of three characters (one sequence for
  each alternative of the pattern);
- otherwise a category: the products of that category;
- otherwise all products, dealt over many tasks.

All filters are then applied to what is left. The position of a product in a request's list comes from counts per
range of the stored order, and only ranges that reach into the wanted page are numbered, so a request that
most products answer is not sorted in one task.
"""
from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.text import trim_ws
from larder.session import stored

REQUEST = "request_id int, search string, category string, has_nutrition boolean, is_available boolean, limit int, offset int"
GRAM = 3
#: Tasks over which requests that nothing narrows are dealt, and rows of the catalogue per range of positions.
SPREAD, RANGE_ROWS = 64, 100_000
_SPECIAL = set("()[]{}?*+|^$.\\")


def literals(pattern: str) -> list[list[str]] | None:
    """For each alternative of a regular expression, texts that every match contains; None if one has none.

    Groups, classes and optional characters are skipped; a pattern with flags, quotes or look-around is left alone.
    """
    if "(?" in pattern or "\\Q" in pattern:
        return None
    found, run, depth, at = [[]], "", 0, 0

    def end_run() -> None:
        nonlocal run
        found[-1] += [run] if run and not depth else []
        run = ""

    while at < len(pattern):
        c = pattern[at]
        if c == "\\":
            following = pattern[at + 1:at + 2]
            if following.isalnum() or not following:
                if following not in tuple("bBdDwWsS"):
                    return None  # an escape with an argument, or a back reference
                end_run()
                at += 2
                continue
            c, at = following, at + 1
        elif c == "[":
            end_run()
            if "[" in pattern[at + 1:] and "]" not in pattern[at + 1:pattern.index("[", at + 1)] or "\\" in pattern[at:]:
                return None  # a nested class, or perhaps an escaped bracket
            at = pattern.find("]", at + 2) + 1
            if not at:
                return None
            continue
        elif c in "?*{":
            run = run[:-1]  # the character before may be missing
            end_run()
            at = pattern.find("}", at) + 1 if c == "{" else at + 1
            continue
        elif c in _SPECIAL:
            end_run()
            depth += (c == "(") - (c == ")")
            if c == "|" and not depth:
                found.append([])
            at += 1
            continue
        run += c
        at += 1
    end_run()
    return found if all(any(len(x) >= GRAM for x in texts) for texts in found) else None


def folded(c: str | Column) -> Column:
    """Text in one case. What a pattern matches without regard to case is equal when folded."""
    return F.translate(F.lower(F.upper(c)), "ς̇", "σ")


def grams(c: str | Column) -> Column:
    """The distinct sequences of GRAM characters of a folded text."""
    text = folded(c)
    starts = F.when(F.length(text) >= GRAM, F.sequence(F.lit(1), F.length(text) - (GRAM - 1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, GRAM)))


def _alternatives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        found = [(i, n, text) for i, p in zip(rows["request_id"], rows["search"]) for n, texts in enumerate(literals(p) or []) for text in texts if len(text) >= GRAM]
        yield pd.DataFrame(found, columns=["request_id", "alternative", "text"])


def _access_keys(requests: DataFrame, names: DataFrame) -> DataFrame:
    """(request_id, kind, key): where to look for each request's products."""
    texts = requests.where("search is not null").select("request_id", "search").mapInPandas(_alternatives, "request_id int, alternative int, text string")
    wanted = stored(texts.select("request_id", "alternative", F.explode(grams("text")).alias("key")), "wanted-texts")
    counts = names.join(wanted.select("key").distinct(), "key").groupBy("key").agg(F.count("*").alias("n"))
    rarest = F.min_by("key", F.struct(F.coalesce("n", F.lit(0)), "key"))
    by_text = wanted.join(counts, "key", "left").groupBy("request_id", "alternative").agg(rarest.alias("key"))
    by_text = by_text.select("request_id", F.lit("text").alias("kind"), "key").distinct()
    rest = requests.join(by_text.select("request_id"), "request_id", "left_anti")
    by_category = rest.where("category is not null").select("request_id", F.lit("category"), F.lower(trim_ws("category")))
    others = rest.where("category is null").select("request_id", F.lit("all"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)).cast("array<string>")))
    return by_text.union(by_category).union(others)


def search_batch(catalogue: DataFrame, requests: DataFrame) -> DataFrame:
    """The page of every request: request_id, position, product_id, name, category, price_cad and total.

    `catalogue` has catalogue rows with their capture_id, which is the stored order; `requests` has the columns of
    REQUEST, with unique ids. Null filters are not applied; a null limit is 20 and a null offset 0. A request
    without results gives no row.
    """
    rows = stored(catalogue.select("product_id", "capture_id", "name", "category", "price_cad", "is_available",
                                   F.col("nutrition_calories").isNotNull().alias("has_nutrition")), "searched")
    names = rows.select("product_id", F.explode(grams("name")).alias("key"))
    keys = stored(_access_keys(requests, names), "access-keys")
    kinds = {
        "text": names,
        "category": rows.select("product_id", F.lower(trim_ws("category")).alias("key")),
        "all": rows.select("product_id", F.pmod(F.xxhash64("product_id"), F.lit(SPREAD)).cast("string").alias("key")),
    }
    found = [places.join(keys.where(F.col("kind") == kind).select("request_id", "key"), "key").select("request_id", "product_id") for kind, places in kinds.items()]
    possible = found[0].distinct().union(found[1]).union(found[2])

    asked = requests.select(
        "request_id", F.concat(F.lit("(?iu)"), "search").alias("pattern"), F.lower(trim_ws("category")).alias("in_category"),
        F.col("has_nutrition").alias("fed"), F.col("is_available").alias("available"),
        F.greatest(F.lit(1), F.least(F.lit(100), F.coalesce("limit", F.lit(20)))).alias("limit"), F.greatest(F.lit(0), F.coalesce("offset", F.lit(0))).alias("offset"))
    fits = (F.col("pattern").isNull() | F.expr("name rlike pattern")) & (F.col("in_category").isNull() | (F.lower(trim_ws("category")) == F.col("in_category")))
    fits &= (F.col("fed").isNull() | (F.col("has_nutrition") == F.col("fed"))) & (F.col("available").isNull() | (F.col("is_available") == F.col("available")))
    hits = possible.join(rows, "product_id").join(asked, "request_id").where(fits)

    ends = rows.agg(F.min("capture_id").alias("least"), F.max("capture_id").alias("most"), F.count("*").alias("n")).first()
    width = max(1, ((ends["most"] or 0) - (ends["least"] or 0)) // (ends["n"] // RANGE_ROWS + 1))
    hits = stored(hits.withColumn("range", F.floor(F.col("capture_id") / width)), "hits")
    before = Window.partitionBy("request_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = hits.groupBy("request_id", "range").agg(F.count("*").alias("n"), F.first("limit").alias("limit"), F.first("offset").alias("offset"))
    ranges = ranges.select("*", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"), F.sum("n").over(Window.partitionBy("request_id")).alias("total"))
    reached = ranges.where("earlier < offset + limit and earlier + n > offset").select("request_id", "range", "earlier", "total")
    place = F.row_number().over(Window.partitionBy("request_id", "range").orderBy("capture_id"))
    numbered = hits.join(reached, ["request_id", "range"]).withColumn("position", F.col("earlier") + place - 1)
    return numbered.where("position >= offset and position < offset + limit").select(
        "request_id", "position", "product_id", "name", "category", "price_cad", "total")
