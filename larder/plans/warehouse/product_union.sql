-- Bag union of listings and offers on shared columns.
SELECT 'northgrocer' AS source, product_id AS id, product_name, brand, price_cad AS price FROM listings
UNION ALL
SELECT 'baymarket' AS source, sku AS id, product_name, brand, TRY_CAST(price AS DOUBLE) AS price FROM offers
