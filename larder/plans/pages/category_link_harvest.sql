-- Distinct product links, advertised total and page count per registry category page.
WITH c AS (
  SELECT page_id, regexp_extract(url, '/categorie/([^?]*)', 1) AS category,
         len(list_distinct(list_filter(regexp_extract_all(html, 'href\s*=\s*["'']([^"'']*)["'']', 1),
                                       lambda h: contains(h, '/produits/')))) AS n,
         TRY_CAST(nullif(regexp_extract(html, 'sur (\d+)', 1), '') AS INTEGER) AS sur
  FROM product_pages WHERE contains(url, '/categorie/')
)
SELECT page_id, category, CAST(n AS INTEGER) AS link_count,
       CAST(coalesce(sur, CASE WHEN n > 0 THEN n END, 12) AS INTEGER) AS advertised_total,
       CAST(ceil(coalesce(sur, CASE WHEN n > 0 THEN n END, 12) / 12.0) AS INTEGER) AS page_count
FROM c
