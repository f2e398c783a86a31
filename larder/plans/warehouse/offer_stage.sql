-- Offers with numeric price, brand and currency defaults and an in-stock flag.
SELECT sku, product_url, coalesce(brand, 'Northvale') AS brand, product_name, description,
       TRY_CAST(price AS DOUBLE) AS price, coalesce(price_currency, 'CAD') AS price_currency,
       coalesce(contains(availability, 'InStock'), false) AS in_stock, scraped_at
FROM offers
