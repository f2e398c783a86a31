-- The merged offer store equals the latest offer per sku over all rows.
SELECT sku, product_url, product_name, price, availability, scraped_at FROM (
  SELECT *, row_number() OVER (PARTITION BY sku ORDER BY scraped_at DESC, product_url DESC) AS rn FROM offers)
WHERE rn = 1
