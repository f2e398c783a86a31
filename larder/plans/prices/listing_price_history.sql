WITH priced AS (
  SELECT product_id, scraped_at, capture_id, round(price_cad::DECIMAL(18, 6), 2)::DOUBLE AS price
  FROM listings
  WHERE regexp_matches(product_id, '\S') AND isfinite(price_cad)
), seen AS (
  SELECT * FROM priced WHERE price > 0
  QUALIFY row_number() OVER (PARTITION BY product_id, scraped_at ORDER BY capture_id DESC) = 1
), compared AS (
  SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY scraped_at) AS previous_price FROM seen
)
SELECT product_id, row_number() OVER w - 1 AS change_no, scraped_at AS changed_at, capture_id, previous_price, price,
       100 * (price - previous_price) / previous_price AS change_pct, lead(scraped_at) OVER w AS valid_until
FROM compared
WHERE previous_price IS NULL OR previous_price <> price
WINDOW w AS (PARTITION BY product_id ORDER BY scraped_at)
