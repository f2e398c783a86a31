-- Primary nutrition rows with the product id of the last listing carrying their retailer id.
WITH last AS (
  SELECT retailer_product_id, product_id FROM (
    SELECT retailer_product_id, product_id,
           row_number() OVER (PARTITION BY retailer_product_id ORDER BY capture_id DESC) AS rn
    FROM listings WHERE retailer_product_id IS NOT NULL) WHERE rn = 1
)
SELECT n.product_ref, n.scraped_at, last.product_id
FROM nutrition_facts n LEFT JOIN last ON n.product_ref = last.retailer_product_id
WHERE n.source = 'northgrocer'
