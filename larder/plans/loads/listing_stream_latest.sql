-- Latest observation per non-null product id: latest scraped_at, ties to the higher capture_id.
SELECT product_id, capture_id, product_name, price_cad, is_available, scraped_at FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY scraped_at DESC, capture_id DESC) AS rn
  FROM listings WHERE product_id IS NOT NULL) WHERE rn = 1
