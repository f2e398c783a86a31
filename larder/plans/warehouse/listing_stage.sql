-- Typed rows from each listing's raw JSON; rows without any identifier are left out.
WITH j AS (
  SELECT capture_id, scraped_at, CASE WHEN json_valid(raw_data) THEN raw_data END AS r FROM listings
), p AS (
  SELECT capture_id, scraped_at,
         json_extract_string(r, '$.productId') AS product_id,
         json_extract_string(r, '$.retailerProductId') AS retailer_product_id,
         json_extract_string(r, '$.name') AS product_name,
         json_extract_string(r, '$.brand') AS brand,
         TRY_CAST(json_extract_string(r, '$.price.current.amount') AS DOUBLE) AS price_cad,
         CASE WHEN json_type(r, '$.size') = 'OBJECT' THEN json_extract_string(r, '$.size.value')
              WHEN json_type(r, '$.size') = 'NULL' THEN NULL
              ELSE json_extract_string(r, '$.size') END AS size,
         json_extract(r, '$.categoryPath[#-1]') AS last_cat,
         CASE WHEN json_exists(r, '$.available') IS NOT TRUE THEN true
              WHEN json_type(r, '$.available') = 'NULL' THEN NULL
              ELSE TRY_CAST(json_extract_string(r, '$.available') AS BOOLEAN) END AS is_available
  FROM j
)
SELECT capture_id, product_id, retailer_product_id, product_name, brand, price_cad, size,
       CASE WHEN json_type(last_cat) = 'OBJECT' THEN json_extract_string(last_cat, '$.name')
            WHEN json_type(last_cat) = 'NULL' THEN NULL
            ELSE json_extract_string(last_cat, '$') END AS category,
       is_available, scraped_at
FROM p
WHERE (product_id IS NOT NULL AND regexp_replace(product_id, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g') <> '')
   OR (retailer_product_id IS NOT NULL AND regexp_replace(retailer_product_id, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g') <> '')
