-- Enrichment rates over all listings.
WITH d AS (
  SELECT DISTINCT regexp_replace(lower(brand), '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g') AS k FROM brand_directory
), e AS (
  SELECT l.*,
    coalesce(regexp_replace(lower(l.brand), '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g') IN (SELECT k FROM d WHERE k <> ''), false) AS hit,
    regexp_replace(l.size, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g') AS s
  FROM listings l
), m AS (
  SELECT e.*,
    regexp_matches(s, '^(\d+)\s*x\s*([\d.,]+)\s*(g|kg|ml|l|oz|lb)\b', 'i') AS m1,
    regexp_matches(s, '^([\d.,]+)\s*(g|kg|ml|l|oz|lb|count|each|ea|per\s*pack|pack|sheet|sheets|roll|rolls|piece|pieces|strip|tray|bag|bottle|can|box|tablet|capsule|gummy|serving|wipe|tissue|liner|liners)\b', 'i') AS m2,
    TRY_CAST(replace(regexp_extract(s, '^(\d+)\s*x\s*([\d.,]+)\s*(g|kg|ml|l|oz|lb)\b', 2, 'i'), ',', '') AS DOUBLE) AS v1,
    TRY_CAST(replace(regexp_extract(s, '^([\d.,]+)\s*(g|kg|ml|l|oz|lb|count|each|ea|per\s*pack|pack|sheet|sheets|roll|rolls|piece|pieces|strip|tray|bag|bottle|can|box|tablet|capsule|gummy|serving|wipe|tissue|liner|liners)\b', 1, 'i'), ',', '') AS DOUBLE) AS v2,
    regexp_matches(product_name, '\b(bottl\w*|(?:can|cans|bag|box|boxes|pack|tray|tube|jar|tablet|tablets|capsule|capsules|piece|pieces|ea|each|count|tin|pouch|carton|tub|brick|jug)\b)', 'i') AS has_pack
  FROM e
)
SELECT count(*) AS rows,
  count(*) FILTER (WHERE hit) / count(*) AS brand_match_rate,
  count(*) FILTER (WHERE s <> '' AND CASE WHEN m1 THEN v1 WHEN m2 THEN v2 END IS NOT NULL) / count(*) AS size_rate,
  count(*) FILTER (WHERE s <> '' AND m1 AND v1 IS NOT NULL) / count(*) AS multipack_rate,
  count(*) FILTER (WHERE coalesce(has_pack, false)) / count(*) AS pack_type_rate,
  count(*) FILTER (WHERE category IS NULL OR category = '') / count(*) AS null_category_rate,
  count(DISTINCT CASE WHEN hit THEN regexp_replace(lower(brand), '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g') END) AS matched_brands
FROM m
