-- Missing values (null, '' or empty list) per listings column over the first 2000 rows by capture_id.
WITH f AS (SELECT * FROM listings ORDER BY capture_id LIMIT 2000),
a AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE capture_id IS NULL) AS capture_id,
    count(*) FILTER (WHERE product_id IS NULL OR product_id = '') AS product_id,
    count(*) FILTER (WHERE retailer_product_id IS NULL OR retailer_product_id = '') AS retailer_product_id,
    count(*) FILTER (WHERE slug IS NULL OR slug = '') AS slug,
    count(*) FILTER (WHERE brand IS NULL OR brand = '') AS brand,
    count(*) FILTER (WHERE product_name IS NULL OR product_name = '') AS product_name,
    count(*) FILTER (WHERE price_cad IS NULL) AS price_cad,
    count(*) FILTER (WHERE price_currency IS NULL OR price_currency = '') AS price_currency,
    count(*) FILTER (WHERE size IS NULL OR size = '') AS size,
    count(*) FILTER (WHERE image_url IS NULL OR image_url = '') AS image_url,
    count(*) FILTER (WHERE category IS NULL OR category = '') AS category,
    count(*) FILTER (WHERE category_path IS NULL OR len(category_path) = 0) AS category_path,
    count(*) FILTER (WHERE is_available IS NULL) AS is_available,
    count(*) FILTER (WHERE source IS NULL OR source = '') AS source,
    count(*) FILTER (WHERE source_url IS NULL OR source_url = '') AS source_url,
    count(*) FILTER (WHERE scraped_at IS NULL) AS scraped_at,
    count(*) FILTER (WHERE raw_data IS NULL OR raw_data = '') AS raw_data
  FROM f
), u AS (UNPIVOT a ON COLUMNS(* EXCLUDE (n)) INTO NAME column_name VALUE missing)
SELECT column_name, n AS rows, missing,
       CAST(round(CAST(100 * missing AS DECIMAL(38, 10)) / n, 2) AS DOUBLE) AS missing_pct
FROM u
