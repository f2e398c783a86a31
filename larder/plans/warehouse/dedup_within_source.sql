-- First listing per product id, or per exact name key without an id.
WITH k AS (
  SELECT capture_id,
         CASE WHEN product_id IS NOT NULL AND product_id <> '' THEN product_id ELSE regexp_replace(regexp_replace(regexp_replace(lower(product_name), '[^a-z0-9\s\x{A0}]', '', 'g'), '[\s\x{A0}]+', ' ', 'g'), '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g') END AS dedup_key,
         product_id, product_name, price_cad
  FROM listings
)
SELECT capture_id, dedup_key, product_id, product_name, price_cad FROM (
  SELECT *, row_number() OVER (PARTITION BY dedup_key ORDER BY capture_id) AS rn
  FROM k WHERE dedup_key IS NOT NULL AND dedup_key <> '') WHERE rn = 1
