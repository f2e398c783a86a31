-- Missing flag and trimmed, title-cased category of each listing.
WITH t AS (
  SELECT capture_id, category,
         regexp_replace(category, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g') AS c
  FROM listings
)
SELECT capture_id,
       (category IS NULL OR category = '') AS category_missing,
       CASE WHEN c IS NULL OR c = '' THEN NULL
            ELSE array_to_string(list_transform(string_split(lower(c), ''),
                   lambda ch, i: CASE WHEN i = 1 OR NOT regexp_matches(string_split(lower(c), '')[i - 1], '^\pL$')
                                      THEN upper(ch) ELSE ch END), '')
       END AS category_clean
FROM t
