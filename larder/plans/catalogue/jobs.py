"""Catalogue jobs: nutrition and brand enrichment, registry linking, entities and their queries.

Current listing = per non-null product_id, the observation with the latest
scraped_at (ties to the higher capture_id). It is picked with a partial
aggregate (max_by), so a product observed many times, or a brand holding a
third of the feed, never lands in one task.
"""
from __future__ import annotations

import logging
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions import amounts, sizes, text
from larder.operators import fuzzy
from larder.operators.joins import (
    flag_brand_exact, flag_brand_prefix, latest_primary_nutrition, primary_nutrition,
)
from larder.operators.rows import current_listings, primary_canonical_id
from larder.session import checkpoint_root, materialize, stored
from larder.sources import tables
from larder.sources.tables import PRIMARY_SOURCE, REGISTRY_SOURCE

log = logging.getLogger(__name__)

ENTITY_NUTRIENTS = ["calories", "protein_g", "fat_g", "carbohydrate_g", "sodium_mg"]

NUTRITION_STRUCT = T.StructType([T.StructField(n, T.DoubleType()) for n in ENTITY_NUTRIENTS])
REGISTRY_STRUCT = T.StructType([
    T.StructField("matched", T.BooleanType()), T.StructField("name", T.StringType()),
    T.StructField("brand", T.StringType()), T.StructField("certification", T.StringType()),
    T.StructField("subcategory", T.StringType()), T.StructField("match_score", T.DoubleType()),
])


# ---------------------------------------------------------------- enrichment of the listing feed

def nutrition_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings left-joined to primary nutrition records by retailer id (fan-out kept)."""
    lst = tables.listings(spark, data_dir).select("capture_id", "retailer_product_id")
    nut = primary_nutrition(tables.nutrition_facts(spark, data_dir)).select(
        "product_ref", "serving_size", "calories", "fat_g", "sodium_mg", "carbohydrate_g", "protein_g",
        "polyunsaturated_fat_g", "monounsaturated_fat_g", "omega6_g", "omega3_g", "sugar_alcohols_g",
    ).withColumn("_hit", F.lit(True))
    j = lst.join(nut, lst.retailer_product_id == nut.product_ref, "left")
    return j.select(
        "capture_id", "retailer_product_id", F.coalesce("_hit", F.lit(False)).alias("has_nutrition"),
        "serving_size", "calories", "fat_g", "sodium_mg", "carbohydrate_g", "protein_g",
    )


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well nutrition joined onto listings, in one aggregate over the joined rows."""
    lst = tables.listings(spark, data_dir).select("capture_id", "retailer_product_id")
    sparse = ["polyunsaturated_fat_g", "monounsaturated_fat_g", "omega6_g", "omega3_g", "sugar_alcohols_g"]
    nut = primary_nutrition(tables.nutrition_facts(spark, data_dir)).select("product_ref", "calories", *sparse)
    j = lst.join(nut, lst.retailer_product_id == nut.product_ref, "left")
    agg = j.agg(
        F.count("*").alias("rows"),
        F.count("calories").alias("with_calories"),
        *[F.try_divide(100.0 * F.count_if(F.col(c).isNull()), F.count("*")).alias(f"null_pct_{c}") for c in sparse],
    )
    from_name = (tables.listings(spark, data_dir)
                 .select(amounts.total_size("size", "product_name").alias("t"))
                 .agg(F.count_if("t.size_from_name").alias("size_from_name")))
    return _one_row_join(agg, from_name).select(
        "rows", "with_calories", (F.col("rows") - F.col("with_calories")).alias("without_calories"),
        *[f"null_pct_{c}" for c in sparse], "size_from_name",
    )


def _one_row_join(a: DataFrame, b: DataFrame) -> DataFrame:
    """Put two single-row aggregates side by side (equi-join on a constant; b is broadcast)."""
    return a.withColumn("_one", F.lit(1)).join(F.broadcast(b.withColumn("_one", F.lit(1))), "_one").drop("_one")


def category_nutrition_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current products per cleaned category and how many have a primary nutrition record."""
    cur = current_listings(tables.listings(spark, data_dir)).select(
        "retailer_product_id", text.clean_category("category").alias("category"))
    refs = (tables.nutrition_facts(spark, data_dir).where(F.col("source") == PRIMARY_SOURCE)
            .select(F.col("product_ref")).distinct().withColumn("_hit", F.lit(1)))
    j = cur.join(refs, cur.retailer_product_id == refs.product_ref, "left")
    return (j.groupBy("category")
            .agg(F.count("*").alias("products"), F.count("_hit").alias("with_nutrition"))
            .orderBy(F.desc("products"), F.asc_nulls_last("category")))


def brand_flag_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """True iff the trimmed lowercased brand is a directory brand."""
    lst = tables.listings(spark, data_dir).select("capture_id", "brand")
    return flag_brand_exact(lst, tables.brand_directory(spark, data_dir)).select("capture_id", "in_directory")


def brand_flag_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """True iff the brand is a directory brand or starts with one followed by a space or hyphen."""
    lst = tables.listings(spark, data_dir).select("capture_id", "brand")
    return flag_brand_prefix(lst, tables.brand_directory(spark, data_dir), "capture_id")


def enrichment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates of brand match, size, multipack, pack type and missing category; distinct matched brands."""
    lst = tables.listings(spark, data_dir).select("capture_id", "brand", "size", "product_name", "category")
    flagged = flag_brand_exact(lst, tables.brand_directory(spark, data_dir))
    e = flagged.select(
        "in_directory",
        F.when(F.col("in_directory"), text.trim_ws(F.lower("brand"))).alias("matched_brand"),
        sizes.split_multipack("size").alias("m"),
        text.pack_type("product_name").alias("pack_type"),
        (F.col("category").isNull() | (F.col("category") == "")).alias("category_missing"),
    )
    n = F.count("*")
    return e.agg(
        n.alias("rows"),
        F.try_divide(F.count_if("in_directory"), n).alias("brand_match_rate"),
        F.try_divide(F.count("m.size_value"), n).alias("size_rate"),
        F.try_divide(F.count("m.pack_count"), n).alias("multipack_rate"),
        F.try_divide(F.count("pack_type"), n).alias("pack_type_rate"),
        F.try_divide(F.count_if("category_missing"), n).alias("null_category_rate"),
        F.count_distinct("matched_brand").alias("matched_brands"),
    )


def pack_type_counts(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Top pack types by listing count (the report's distribution table)."""
    lst = tables.listings(spark, data_dir)
    return (lst.select(text.pack_type("product_name").alias("pack_type")).where(F.col("pack_type").isNotNull())
            .groupBy("pack_type").count().orderBy(F.desc("count"), "pack_type").limit(top))


def language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    lst = tables.listings(spark, data_dir)
    return lst.select(text.language("product_name").alias("language")).groupBy("language").count()


# ---------------------------------------------------------------- registry linking

def _registry_keys(registry: DataFrame) -> DataFrame:
    return registry.select("url", text.fuzzy_key("name", "brand").alias("fk"))


def _current_keys(spark, data_dir) -> DataFrame:
    cur = current_listings(tables.listings(spark, data_dir).select(
        "product_id", "capture_id", "scraped_at", "product_name", "brand"))
    return cur.select("product_id", text.fuzzy_key("product_name", "brand").alias("fk"))


def attach_registry(left: DataFrame, best: DataFrame, registry: DataFrame) -> DataFrame:
    """(product_id, registry_url, registry_name, match_score) for products (product_id, fk) whose key has a best match."""
    j = left.join(best, left.fk == best.lkey).join(
        registry.select(F.col("url").alias("registry_url"), F.col("name").alias("registry_name")),
        F.col("rid") == F.col("registry_url"))
    return j.select("product_id", "registry_url", "registry_name", F.col("score").alias("match_score"))


def match_registry(products: DataFrame, registry: DataFrame, mode: str = "exact") -> DataFrame:
    """Best registry row per product (product_id, product_name, brand) by token-sort similarity of fuzzy keys."""
    # The keys are read twice, to find matches and to attach them; picking the products and parsing names is done once.
    left = materialize(products.select("product_id", text.fuzzy_key("product_name", "brand").alias("fk")))
    match = fuzzy.exact_best_match if mode == "exact" else fuzzy.blocked_best_match
    return attach_registry(left, match(left, "fk", _registry_keys(registry), "fk", "url"), registry)


def registry_matches(spark: SparkSession, data_dir: str, mode: str = "exact") -> DataFrame:
    """Best registry row per current listing."""
    names = tables.listings(spark, data_dir).select("product_id", "capture_id", "scraped_at", "product_name", "brand")
    return match_registry(current_listings(names), tables.registry(spark, data_dir), mode)


def registry_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact best match per current listing: every key pair that can reach the threshold is scored."""
    return registry_matches(spark, data_dir, "exact")


def registry_match_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scalable best match: candidates share one of each key's rarest tokens; same score and rules."""
    return registry_matches(spark, data_dir, "blocked")


def blocked_match_figures(spark: SparkSession, data_dir: str) -> dict:
    """Candidate pairs of the blocked match and its recall against the exact match."""
    left = _current_keys(spark, data_dir)
    right = _registry_keys(tables.registry(spark, data_dir))
    left_keys, right_keys, candidates = fuzzy.blocked_figures(left, "fk", right, "fk", "url")
    exact = stored(registry_fuzzy_match(spark, data_dir).select("product_id", "registry_url"), "exact-matches")
    blocked = stored(registry_match_blocked(spark, data_dir).select("product_id", "registry_url"), "blocked-matches")
    n_exact = exact.count()
    hit = exact.join(blocked, ["product_id", "registry_url"]).count()
    return {
        "left_keys": left_keys, "right_keys": right_keys, "candidate_pairs": candidates,
        "exact_matches": n_exact, "blocked_matches": blocked.count(),
        "recall": (hit / n_exact) if n_exact else 1.0,
    }


def registry_match_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: distinct keys, candidate pairs, exact and blocked matches, and blocked recall."""
    figures = blocked_match_figures(spark, data_dir)
    cols = ["left_keys", "right_keys", "candidate_pairs", "exact_matches", "blocked_matches"]
    schema = T.StructType([T.StructField(c, T.LongType()) for c in cols] + [T.StructField("recall", T.DoubleType())])
    return spark.createDataFrame([tuple(int(figures[c]) for c in cols) + (float(figures["recall"]),)], schema)


# ---------------------------------------------------------------- entities

def _with_registry_fields(matches: DataFrame, registry: DataFrame) -> DataFrame:
    return matches.join(registry.select(
        F.col("url").alias("registry_url"), F.col("brand").alias("r_brand"),
        F.col("certification").alias("r_certification"), F.col("subcategory").alias("r_subcategory")), "registry_url")


def _with_nutrients(listings: DataFrame, nutrition: DataFrame) -> DataFrame:
    """Current listings with the n_ nutrients of their latest nutrition record."""
    facts = latest_primary_nutrition(nutrition, ENTITY_NUTRIENTS).select("product_ref", *[F.col(n).alias(f"n_{n}") for n in ENTITY_NUTRIENTS])
    return listings.join(facts, F.col("retailer_product_id") == F.col("product_ref"), "left").drop("product_ref")


CATALOGUE_SOURCE_COLUMNS = [
    "product_id", "capture_id", "scraped_at", "retailer_product_id", "product_name", "brand", "price_cad",
    "category", "is_available", "size",
]


def _entity_base(spark, data_dir, mode="exact", with_registry: bool = True) -> DataFrame:
    """Current listings with latest nutrition and registry match columns (flat).

    Without the registry (for queries that never read it) the match columns are
    null and the similarity join is not planned at all.
    """
    # Only the columns the catalogue reads enter the latest-row aggregate, so the scan is pruned.
    cur = current_listings(tables.listings(spark, data_dir).select(*CATALOGUE_SOURCE_COLUMNS))
    if with_registry:
        cur = stored(cur, "current-listings")  # the match and the entities both start from them
    base = _with_nutrients(cur, tables.nutrition_facts(spark, data_dir))
    if not with_registry:
        return base.select("*", *[F.lit(None).cast(t).alias(c) for c, t in [
            ("registry_url", "string"), ("registry_name", "string"), ("match_score", "double"),
            ("r_brand", "string"), ("r_certification", "string"), ("r_subcategory", "string")]])
    registry = tables.registry(spark, data_dir)
    matched = _with_registry_fields(match_registry(cur, registry, mode), registry)
    return base.join(matched, "product_id", "left")


def _sources(matched: Column) -> Column:
    return F.when(matched, F.array(F.lit(PRIMARY_SOURCE), F.lit(REGISTRY_SOURCE))).otherwise(
        F.array(F.lit(PRIMARY_SOURCE)))


def entities(spark: SparkSession, data_dir: str, base: DataFrame | None = None) -> DataFrame:
    """Nested entity per current listing (all columns the catalogue carries)."""
    b = base if base is not None else _entity_base(spark, data_dir)
    matched = F.col("registry_url").isNotNull()
    return b.select(
        primary_canonical_id().alias("canonical_id"),
        "product_id", "capture_id",
        F.col("product_name").alias("name"),
        F.struct(*[F.col(f"n_{n}").alias(n) for n in ENTITY_NUTRIENTS]).alias("nutrition"),
        F.when(matched, F.struct(
            F.lit(True).alias("matched"), F.col("registry_name").alias("name"), F.col("r_brand").alias("brand"),
            F.col("r_certification").alias("certification"), F.col("r_subcategory").alias("subcategory"),
            F.col("match_score").alias("match_score"))).alias("registry"),
        _sources(matched).alias("sources"),
        "brand", "price_cad", "category", "is_available", "size", "product_name",
    )


ENTITY_COLUMNS = ["canonical_id", "product_id", "name", "nutrition", "registry", "sources"]


def entity_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Nested catalogue entity per current listing, written as JSON lines and as a flat table.

    Returns the nested entities read back from the JSON lines with their declared schema.
    """
    out = out_dir or os.path.join(checkpoint_root(spark), f"entities-{uuid.uuid4().hex}")
    nested = entities(spark, data_dir).select(*ENTITY_COLUMNS)
    nested.write.mode("overwrite").json(os.path.join(out, "entities_jsonl"))
    back = spark.read.schema(nested.schema).json(os.path.join(out, "entities_jsonl"))
    flatten_entities(back).write.mode("overwrite").parquet(os.path.join(out, "entities_flat"))
    return back


def flatten_entities(nested: DataFrame) -> DataFrame:
    """Nested entities to flat nutri_ and registry_ columns with comma-joined sources."""
    return nested.select(
        "canonical_id", "name",
        *[F.col(f"nutrition.{n}").alias(f"nutri_{n}") for n in ENTITY_NUTRIENTS],
        F.col("registry").isNotNull().alias("registry_matched"),
        F.col("registry.name").alias("registry_name"), F.col("registry.brand").alias("registry_brand"),
        F.col("registry.certification").alias("registry_certification"),
        F.col("registry.subcategory").alias("registry_subcategory"),
        F.col("registry.match_score").alias("registry_score"),
        F.array_join("sources", ",").alias("sources"),
    )


def nest_entities(flat: DataFrame) -> DataFrame:
    """Flat entity rows back to nested entities; NaN becomes null."""
    def clean(c):
        return F.when(F.isnan(F.col(c)), F.lit(None)).otherwise(F.col(c))
    return flat.select(
        "canonical_id", "name",
        F.struct(*[clean(f"nutri_{n}").alias(n) for n in ENTITY_NUTRIENTS]).alias("nutrition"),
        F.when(F.col("registry_matched"), F.struct(
            F.lit(True).alias("matched"), F.col("registry_name").alias("name"),
            F.col("registry_brand").alias("brand"), F.col("registry_certification").alias("certification"),
            F.col("registry_subcategory").alias("subcategory"),
            clean("registry_score").alias("match_score"))).alias("registry"),
        F.split("sources", ",").alias("sources"),
    )


def entity_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_entities(entity_build(spark, data_dir))


def entity_nest(spark: SparkSession, data_dir: str) -> DataFrame:
    return nest_entities(entity_flatten(spark, data_dir))


def requested_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids asked for in a lookup run: the id of every listing observation (so repeats occur),
    plus ids of the second retailer's skus, which no entity carries."""
    lst = tables.listings(spark, data_dir).where(F.col("product_id").isNotNull())
    off = tables.offers(spark, data_dir).where(F.col("sku").isNotNull())
    return lst.select(primary_canonical_id().alias("canonical_id")).unionByName(
        off.select(F.sha2(F.concat_ws(":", F.lit("baymarket"), "sku"), 256).alias("canonical_id")))


def lookup_products(entities_df: DataFrame, ids: DataFrame) -> DataFrame:
    """Entities whose canonical id was requested; repeats asked once, unknown ids give nothing."""
    return entities_df.join(ids.select("canonical_id"), "canonical_id", "left_semi")


def product_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    ents = entity_build(spark, data_dir).select("canonical_id", "name", "nutrition", "registry", "sources")
    return lookup_products(ents, requested_ids(spark, data_dir))


# ---------------------------------------------------------------- the catalogue table and its queries

def catalogue_rows(spark: SparkSession, data_dir: str, mode: str = "exact",
                   base: DataFrame | None = None) -> DataFrame:
    """One flat catalogue row per current listing (see catalogue_build)."""
    return catalogue_rows_of(base if base is not None else _entity_base(spark, data_dir, mode))


def catalogue_rows_of(base: DataFrame) -> DataFrame:
    """Catalogue rows of current listings with their n_ nutrients and registry match."""
    matched = F.col("registry_url").isNotNull()
    return base.select(
        primary_canonical_id().alias("canonical_id"), "product_id",
        F.col("product_name").alias("name"), "brand", "price_cad",
        text.clean_category("category").alias("category"), "is_available",
        sizes.split_multipack("size").getField("size_value").alias("size_value"),
        text.pack_type("product_name").alias("pack_type"),
        text.language("product_name").alias("language"),
        F.col("n_calories").alias("nutrition_calories"), F.col("n_protein_g").alias("nutrition_protein_g"),
        "registry_name", "match_score",
        F.when(matched, F.lit(f"{PRIMARY_SOURCE},{REGISTRY_SOURCE}")).otherwise(F.lit(PRIMARY_SOURCE)).alias("sources"),
        "capture_id",
    )


CATALOGUE_COLUMNS = [
    "canonical_id", "product_id", "name", "brand", "price_cad", "category", "is_available", "size_value",
    "pack_type", "language", "nutrition_calories", "nutrition_protein_g", "registry_name", "match_score", "sources",
]


def entity_coverage_of(cat: DataFrame) -> DataFrame:
    return cat.agg(
        F.count("*").alias("total"),
        F.count("registry_name").alias("matched"),
        F.count_if(F.col("nutrition_calories").isNotNull() | F.col("nutrition_protein_g").isNotNull()).alias("with_nutrition"),
        F.count_if(F.col("category").isNotNull() & (F.col("category") != "")).alias("with_category"),
        F.count_if(F.col("size_value").isNotNull() & ~F.isnan("size_value")).alias("with_size"),
        F.count_if(F.size(F.split("sources", ",")) > 1).alias("multi_source"),
    )


def build_catalogue(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    match_mode: str = "exact") -> DataFrame:
    """Run the catalogue job end to end and return the written flat entity table.

    Layers go under out_dir (default: a fresh folder under spark.checkpoint.dir):
    quarantine (listings without product_id), normalized (current listings with
    nutrition), enriched (plus sizes, tags, brand flag), entities (nested, JSON
    lines) and catalogue (flat, Parquet). Reading the flat table back cuts the
    lineage, so a lost executor recomputes from files, not from the whole chain.
    """
    out = out_dir or os.path.join(checkpoint_root(spark), f"catalogue-{uuid.uuid4().hex}")
    lst = tables.listings(spark, data_dir)
    lst.where(F.col("product_id").isNull()).withColumn("reason", F.lit("missing product_id")) \
        .write.mode("overwrite").parquet(os.path.join(out, "quarantine"))

    def layer(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(os.path.join(out, name))
        return spark.read.parquet(os.path.join(out, name))

    normalized = layer(_with_nutrients(current_listings(lst.drop("raw_data")), tables.nutrition_facts(spark, data_dir)), "normalized")
    enriched = layer(flag_brand_exact(normalized, tables.brand_directory(spark, data_dir)).select(
        "*", sizes.split_multipack("size").alias("m"),
        text.pack_type("product_name").alias("pack_type"), text.language("product_name").alias("language"),
    ).select("*", "m.size_value", "m.size_unit", "m.pack_count").drop("m"), "enriched")
    # The similarity join runs once; entities and the flat table both read its written result.
    # match_mode "blocked" bounds the candidate pairs for very large feeds (see registry_match_figures).
    registry = tables.registry(spark, data_dir)
    matched = layer(_with_registry_fields(match_registry(normalized, registry, match_mode), registry), "registry_matches")
    base = layer(enriched.join(matched, "product_id", "left"), "entity_base")
    entities(spark, data_dir, base).select("canonical_id", "product_id", "name", "nutrition", "registry", "sources") \
        .write.mode("overwrite").json(os.path.join(out, "entities"))
    catalogue_rows(spark, data_dir, base=base).write.mode("overwrite").parquet(os.path.join(out, "catalogue"))
    cat = spark.read.parquet(os.path.join(out, "catalogue"))
    report = entity_coverage_of(cat).first()
    log.info("catalogue coverage: %s", report.asDict() if report else {})
    print("catalogue coverage:", report.asDict() if report else {})
    return cat.select(*CATALOGUE_COLUMNS)


def catalogue_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole catalogue job; returns the flat catalogue rows it wrote."""
    return build_catalogue(spark, data_dir)


def entity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return entity_coverage_of(catalogue_rows(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue products per non-empty category, largest first (ties by name)."""
    base = _entity_base(spark, data_dir, with_registry=False)
    cat = catalogue_rows(spark, data_dir, base=base).select("category")
    return (cat.where(F.col("category").isNotNull() & (F.col("category") != ""))
            .groupBy("category").agg(F.count("*").alias("products"))
            .orderBy(F.desc("products"), F.asc("category")))


def catalogue_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals over all catalogue rows, unavailable included."""
    cat = catalogue_rows(spark, data_dir)
    mean = F.round(F.avg("price_cad"), 2)
    return cat.agg(
        F.count("*").alias("total"),
        F.count_if(F.col("nutrition_calories").isNotNull() & ~F.isnan("nutrition_calories")).alias("with_calories"),
        F.count_if(F.col("sources").contains(",")).alias("multi_source"),
        F.when(mean == 0, F.lit(None)).otherwise(mean).alias("mean_price"),
        F.count_distinct(F.when(F.col("category") != "", F.col("category"))).alias("categories"),
    )


def search_products(cat: DataFrame, search: str | None = None, category: str | None = None,
                    has_nutrition: bool | None = None, is_available: bool | None = True,
                    limit: int = 20, offset: int = 0) -> DataFrame:
    """One page of filtered catalogue rows in stored order, with the filtered total.

    The page is a top-k (sort + limit plans TakeOrderedAndProject, no full sort);
    the total is a separate global count joined on as one broadcast row.
    """
    limit = max(1, min(int(limit), 100))
    offset = max(0, int(offset))
    cond = F.lit(True)
    if search is not None:
        cond = cond & F.coalesce(F.col("name").rlike("(?iu)" + search), F.lit(False))
    if category is not None:
        cond = cond & F.coalesce(F.lower(text.trim_ws("category")) == category.strip().lower(), F.lit(False))
    if has_nutrition is not None:
        cond = cond & (F.col("nutrition_calories").isNotNull() if has_nutrition else F.col("nutrition_calories").isNull())
    if is_available is not None:
        cond = cond & F.coalesce(F.col("is_available") == F.lit(is_available), F.lit(False))
    hits = cat.where(cond)
    top = hits.orderBy("capture_id").limit(offset + limit)
    page = (top.withColumn("position", (F.row_number().over(Window.orderBy("capture_id")) - 1).cast("long"))
            .where(F.col("position") >= offset))
    total = hits.agg(F.count("*").alias("total"))
    return _one_row_join(page, total).select(
        "position", "canonical_id", "name", "category", "price_cad", "is_available", "total")


def searchable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows for searches, which never read the registry match."""
    return catalogue_rows(spark, data_dir, base=_entity_base(spark, data_dir, with_registry=False))


def product_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """First page of available products (the default search)."""
    return search_products(searchable_rows(spark, data_dir))
