-- Catalogue products per non-empty cleaned category of the current listings.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY scraped_at DESC, capture_id DESC) AS rn
    FROM listings WHERE product_id IS NOT NULL) WHERE rn = 1
), c AS (
  SELECT regexp_replace(category, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g') AS t FROM cur
), cat AS (
  SELECT CASE WHEN t IS NULL OR t = '' THEN NULL
              ELSE array_to_string(list_transform(string_split(lower(t), ''),
                     lambda ch, i: CASE WHEN i = 1 OR NOT regexp_matches(string_split(lower(t), '')[i - 1], '^\pL$')
                                        THEN upper(ch) ELSE ch END), '') END AS category
  FROM c
)
SELECT category, count(*) AS products FROM cat
WHERE category IS NOT NULL AND category <> ''
GROUP BY category ORDER BY products DESC, category
