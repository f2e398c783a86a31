-- A product URL per offer with a non-blank sku, with the total count.
WITH u AS (
  SELECT sku, 'https://shop.baymarket.example/p/' || regexp_replace(sku, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g') AS url
  FROM offers WHERE sku IS NOT NULL AND regexp_replace(sku, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g') <> ''
)
SELECT sku, url, count(*) OVER () AS url_count FROM u
