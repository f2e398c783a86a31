-- New URLs, previously seen slugs and the running distinct-URL total per category page.
WITH c AS (
  SELECT page_id, list_distinct(list_filter(regexp_extract_all(html, 'href\s*=\s*["'']([^"'']*)["'']', 1),
                                            lambda h: contains(h, '/produits/'))) AS links
  FROM product_pages WHERE contains(url, '/categorie/')
), l AS (
  SELECT page_id, unnest(links) AS link FROM c
), s AS (
  SELECT DISTINCT page_id, regexp_extract(link, '([^/]*)$', 1) AS slug FROM l
), fu AS (SELECT link, min(page_id) AS fp FROM l GROUP BY link
), fs AS (SELECT slug, min(page_id) AS sp FROM s GROUP BY slug
), per AS (
  SELECT c.page_id,
         (SELECT count(*) FROM l JOIN fu USING (link) WHERE l.page_id = c.page_id AND fu.fp = c.page_id) AS new_urls,
         (SELECT count(*) FROM s JOIN fs USING (slug) WHERE s.page_id = c.page_id AND fs.sp < c.page_id) AS seen_slugs
  FROM c
)
SELECT page_id, CAST(new_urls AS INTEGER) AS new_urls, CAST(seen_slugs AS INTEGER) AS seen_slugs,
       CAST(sum(new_urls) OVER (ORDER BY page_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_urls
FROM per
