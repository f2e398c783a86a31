-- Per text field of the listings: totals, missing (null or ''), distinct values, five most common values.
WITH u AS (
  UNPIVOT (SELECT capture_id, product_id, retailer_product_id, slug, brand, product_name, price_currency, size,
                  image_url, category, source, source_url FROM listings)
  ON COLUMNS(* EXCLUDE (capture_id)) INTO NAME field VALUE value
), t AS (
  SELECT field, count(*) AS total FROM (
    SELECT 'product_id' AS field UNION ALL SELECT 'retailer_product_id' UNION ALL SELECT 'slug' UNION ALL
    SELECT 'brand' UNION ALL SELECT 'product_name' UNION ALL SELECT 'price_currency' UNION ALL SELECT 'size' UNION ALL
    SELECT 'image_url' UNION ALL SELECT 'category' UNION ALL SELECT 'source' UNION ALL SELECT 'source_url'
  ) f, listings GROUP BY field
), c AS (
  SELECT field, value, count(*) AS n, min(capture_id) AS first FROM u WHERE value <> '' GROUP BY field, value
), r AS (
  SELECT *, row_number() OVER (PARTITION BY field ORDER BY n DESC, first) AS rk FROM c
), p AS (
  SELECT field, sum(n) AS present, count(*) AS distinct_values,
         list(value ORDER BY rk) FILTER (WHERE rk <= 5) AS top_values
  FROM r GROUP BY field
)
SELECT t.field, t.total, coalesce(p.present, 0) AS present, t.total - coalesce(p.present, 0) AS missing,
       CAST(round(CAST(100 * (t.total - coalesce(p.present, 0)) AS DECIMAL(38, 10)) / t.total, 1) AS DOUBLE) AS missing_pct,
       coalesce(p.distinct_values, 0) AS distinct_values, coalesce(p.top_values, []) AS top_values,
       round(CAST(100 * (t.total - coalesce(p.present, 0)) AS DECIMAL(38, 10)) / t.total, 1) > 50 AS high_missing
FROM t LEFT JOIN p USING (field)
