-- Violations of the declared listing rules.
WITH a AS (
  SELECT count(*) FILTER (WHERE product_id IS NULL OR regexp_replace(product_id, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g') = '') AS r_pid, count(*) FILTER (WHERE retailer_product_id IS NULL OR regexp_replace(retailer_product_id, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g') = '') AS r_rid, count(*) FILTER (WHERE brand IS NULL OR regexp_replace(brand, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g') = '') AS r_brand,
         count(*) FILTER (WHERE product_name IS NULL OR regexp_replace(product_name, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g') = '') AS r_name, count(*) FILTER (WHERE is_available IS NULL) AS r_avail,
         count(*) FILTER (WHERE price_cad IS NULL) AS r_price,
         count(*) FILTER (WHERE product_name IS NOT NULL AND length(regexp_replace(product_name, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g')) < 3) AS len_name,
         count(*) FILTER (WHERE price_cad < 0) AS min_price
  FROM listings
), d AS (
  SELECT coalesce(sum(c), 0) AS dup FROM (
    SELECT count(*) AS c FROM listings WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)
)
SELECT 'product_id' AS column_name, 'required' AS rule, r_pid AS violations FROM a
UNION ALL SELECT 'retailer_product_id', 'required', r_rid FROM a
UNION ALL SELECT 'brand', 'required', r_brand FROM a
UNION ALL SELECT 'product_name', 'required', r_name FROM a
UNION ALL SELECT 'is_available', 'required', r_avail FROM a
UNION ALL SELECT 'price_cad', 'required', r_price FROM a
UNION ALL SELECT 'product_id', 'unique', CAST(dup AS BIGINT) FROM d
UNION ALL SELECT 'product_name', 'min_length', len_name FROM a
UNION ALL SELECT 'price_cad', 'min', min_price FROM a
