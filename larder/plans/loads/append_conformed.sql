-- Listing rows under the typed raw-products names with safe casts.
SELECT capture_id AS id, product_id, retailer_product_id, brand, product_name AS name, is_available AS available,
       TRY_CAST(round(TRY_CAST(price_cad AS DECIMAL(38, 10)), 2) AS DECIMAL(10, 2)) AS price_value,
       price_currency, size AS size_value, image_url,
       array_to_string(list_filter(category_path, lambda x: x IS NOT NULL), ' > ') AS category_path,
       source, scraped_at, raw_data AS raw_json
FROM listings
