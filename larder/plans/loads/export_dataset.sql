-- Every listing row without the raw JSON, tagged with the default split.
SELECT capture_id, product_id, retailer_product_id, product_name, price_cad, scraped_at, 'train' AS split
FROM listings
