-- Current offer per sku: latest scraped_at, ties to the greatest product_url; price parsed.
SELECT sku, product_url, product_name, TRY_CAST(price AS DOUBLE) AS price,
       coalesce(contains(availability, 'InStock'), false) AS in_stock, scraped_at FROM (
  SELECT *, row_number() OVER (PARTITION BY sku ORDER BY scraped_at DESC, product_url DESC) AS rn
  FROM offers WHERE sku IS NOT NULL) WHERE rn = 1
