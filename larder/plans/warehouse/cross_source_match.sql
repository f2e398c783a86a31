-- Listing to offer: id digits first, then exact name key; latest offer wins.
WITH o AS (
  SELECT sku, product_url, scraped_at, regexp_replace(regexp_replace(regexp_replace(lower(product_name), '[^a-z0-9\s\x{A0}]', '', 'g'), '[\s\x{A0}]+', ' ', 'g'), '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g') AS ek FROM offers
), t1 AS (
  SELECT sku AS k1, product_url AS u1 FROM (
    SELECT sku, product_url, row_number() OVER (PARTITION BY sku ORDER BY scraped_at DESC, product_url DESC) AS rn
    FROM offers WHERE sku IS NOT NULL) WHERE rn = 1
), t2 AS (
  SELECT ek, sku AS k2, product_url AS u2 FROM (
    SELECT ek, sku, product_url,
           row_number() OVER (PARTITION BY ek ORDER BY scraped_at DESC, sku DESC, product_url DESC) AS rn
    FROM o WHERE ek IS NOT NULL AND ek <> '') WHERE rn = 1
), l AS (
  SELECT capture_id, nullif(regexp_extract(retailer_product_id, '(\d+)', 1), '') AS digits, regexp_replace(regexp_replace(regexp_replace(lower(product_name), '[^a-z0-9\s\x{A0}]', '', 'g'), '[\s\x{A0}]+', ' ', 'g'), '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g') AS ek FROM listings
), m AS (
  SELECT capture_id, coalesce(t1.k1, t2.k2) AS matched_sku, CASE WHEN t1.k1 IS NOT NULL THEN t1.u1 ELSE t2.u2 END AS matched_url,
         CASE WHEN t1.k1 IS NOT NULL THEN 1 ELSE 2 END AS tier
  FROM l LEFT JOIN t1 ON l.digits = t1.k1 LEFT JOIN t2 ON l.ek = t2.ek
  WHERE t1.k1 IS NOT NULL OR t2.k2 IS NOT NULL
)
SELECT capture_id, matched_sku, tier FROM m
