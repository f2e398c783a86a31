-- Serving size and the first number of each nutrient text of Product blocks' nutrition objects.
WITH b AS (
  SELECT page_id, regexp_extract_all(html, '(?is)<script[^>]*type\s*=\s*["'']application/ld\+json["''][^>]*>(.*?)</script>', 1) AS blocks
  FROM product_pages
), e AS (
  SELECT page_id, unnest(blocks) AS text, unnest(range(len(blocks))) AS block_no FROM b
), j AS (
  SELECT page_id, block_no, CASE WHEN json_valid(text) THEN CAST(text AS JSON) END AS j FROM e
)
, p AS (
  SELECT page_id, block_no, j FROM j
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_extract_string(j, '$."@type"') = 'Product'
)
SELECT page_id, CAST(block_no AS INTEGER) AS block_no, json_extract_string(j, '$.sku') AS sku,
       json_extract_string(j, '$.nutrition.servingSize') AS serving_size,
       TRY_CAST(nullif(regexp_extract(json_extract_string(j, '$.nutrition.calories'), '(\d+(?:\.\d+)?)', 1), '') AS DOUBLE) AS calories,
       TRY_CAST(nullif(regexp_extract(json_extract_string(j, '$.nutrition.fatContent'), '(\d+(?:\.\d+)?)', 1), '') AS DOUBLE) AS fat_g,
       TRY_CAST(nullif(regexp_extract(json_extract_string(j, '$.nutrition.saturatedFatContent'), '(\d+(?:\.\d+)?)', 1), '') AS DOUBLE) AS saturated_fat_g,
       TRY_CAST(nullif(regexp_extract(json_extract_string(j, '$.nutrition.transFatContent'), '(\d+(?:\.\d+)?)', 1), '') AS DOUBLE) AS trans_fat_g,
       TRY_CAST(nullif(regexp_extract(json_extract_string(j, '$.nutrition.cholesterolContent'), '(\d+(?:\.\d+)?)', 1), '') AS DOUBLE) AS cholesterol_mg,
       TRY_CAST(nullif(regexp_extract(json_extract_string(j, '$.nutrition.sodiumContent'), '(\d+(?:\.\d+)?)', 1), '') AS DOUBLE) AS sodium_mg,
       TRY_CAST(nullif(regexp_extract(json_extract_string(j, '$.nutrition.carbohydrateContent'), '(\d+(?:\.\d+)?)', 1), '') AS DOUBLE) AS carbohydrate_g,
       TRY_CAST(nullif(regexp_extract(json_extract_string(j, '$.nutrition.fiberContent'), '(\d+(?:\.\d+)?)', 1), '') AS DOUBLE) AS fibre_g,
       TRY_CAST(nullif(regexp_extract(json_extract_string(j, '$.nutrition.sugarContent'), '(\d+(?:\.\d+)?)', 1), '') AS DOUBLE) AS sugars_g,
       TRY_CAST(nullif(regexp_extract(json_extract_string(j, '$.nutrition.proteinContent'), '(\d+(?:\.\d+)?)', 1), '') AS DOUBLE) AS protein_g
FROM p
