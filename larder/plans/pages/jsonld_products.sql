-- Product records of the ld+json script blocks of stored pages; block_no counts every block.
WITH b AS (
  SELECT page_id, regexp_extract_all(html, '(?is)<script[^>]*type\s*=\s*["'']application/ld\+json["''][^>]*>(.*?)</script>', 1) AS blocks
  FROM product_pages
), e AS (
  SELECT page_id, unnest(blocks) AS text, unnest(range(len(blocks))) AS block_no FROM b
), j AS (
  SELECT page_id, block_no, CASE WHEN json_valid(text) THEN CAST(text AS JSON) END AS j FROM e
)
SELECT page_id, CAST(block_no AS INTEGER) AS block_no,
       json_extract_string(j, '$.sku') AS sku, json_extract_string(j, '$.name') AS name,
       json_extract_string(j, '$.description') AS description,
       CASE WHEN json_type(j, '$.brand') = 'OBJECT' THEN json_extract_string(j, '$.brand.name')
            ELSE json_extract_string(j, '$.brand') END AS brand,
       CASE WHEN json_type(j, '$.image') = 'ARRAY' THEN json_extract_string(j, '$.image[0]')
            ELSE json_extract_string(j, '$.image') END AS image,
       TRY_CAST(json_extract_string(j, '$.offers.price') AS DOUBLE) AS price,
       json_extract_string(j, '$.offers.priceCurrency') AS currency,
       json_extract_string(j, '$.offers.availability') AS availability
FROM j
WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_extract_string(j, '$."@type"') = 'Product'
