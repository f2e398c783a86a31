-- Validated listing fields.
SELECT capture_id,
  round(price_cad, 2) AS price,
  nullif(regexp_replace(upper(retailer_product_id), '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g'), '') AS sku,
  CASE WHEN starts_with(image_url, 'http://') OR starts_with(image_url, 'https://') THEN image_url END AS image_url,
  CASE WHEN product_name IS NULL THEN NULL
       WHEN regexp_matches(product_name, '(\d+[\s-]*(?:g|kg|ml|l|oz|lb|count|pack|pieces?))', 'i')
         THEN regexp_extract(product_name, '(\d+[\s-]*(?:g|kg|ml|l|oz|lb|count|pack|pieces?))', 1, 'i')
       WHEN regexp_matches(product_name, '(\d+\s*x\s*\d+\s*g)', 'i')
         THEN regexp_extract(product_name, '(\d+\s*x\s*\d+\s*g)', 1, 'i') END AS name_size,
  nullif(regexp_extract(retailer_product_id, '(\d+)', 1), '') AS id_digits
FROM listings
