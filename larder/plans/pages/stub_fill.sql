-- Listing rows without a name filled from the first matching JSON-LD block of their detail page.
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
, d AS (
  SELECT sku, name, brand, price FROM (
    SELECT p.page_id, p.block_no, json_extract_string(j, '$.sku') AS sku, json_extract_string(j, '$.name') AS name,
           CASE WHEN json_type(j, '$.brand') = 'OBJECT' THEN json_extract_string(j, '$.brand.name')
                ELSE json_extract_string(j, '$.brand') END AS brand,
           TRY_CAST(json_extract_string(j, '$.offers.price') AS DOUBLE) AS price,
           row_number() OVER (PARTITION BY json_extract_string(j, '$.sku') ORDER BY p.page_id, p.block_no) AS rn
    FROM p JOIN product_pages pp ON pp.page_id = p.page_id
    WHERE json_extract_string(j, '$.sku') IS NOT NULL AND ends_with(pp.url, '/' || json_extract_string(j, '$.sku')))
  WHERE rn = 1
), l AS (
  SELECT *, (product_name IS NULL OR regexp_replace(product_name, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g') = '')
            AND product_id IS NOT NULL AND retailer_product_id IS NOT NULL AS stub
  FROM listings
)
SELECT l.capture_id,
       CASE WHEN l.stub AND d.sku IS NOT NULL THEN coalesce(d.name, l.product_name) ELSE l.product_name END AS product_name,
       CASE WHEN l.stub AND d.sku IS NOT NULL THEN coalesce(d.brand, l.brand) ELSE l.brand END AS brand,
       CASE WHEN l.stub AND d.sku IS NOT NULL THEN coalesce(d.price, l.price_cad) ELSE l.price_cad END AS price_cad,
       coalesce(l.stub AND d.sku IS NOT NULL, false) AS filled
FROM l LEFT JOIN d ON l.stub AND d.sku = l.retailer_product_id
