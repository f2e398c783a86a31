-- Display, exact and fuzzy matching keys of each listing name.
WITH b AS (
  SELECT capture_id, product_name,
         regexp_replace(lower(product_name), '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g') AS n,
         regexp_replace(lower(brand), '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g') AS br
  FROM listings
), s AS (
  SELECT *, regexp_replace(substr(n, length(br) + 1), '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g') AS rest FROM b
), f AS (
  SELECT *,
         CASE WHEN br IS NOT NULL AND starts_with(n, br) AND length(rest) >= 3 THEN rest ELSE n END AS stripped
  FROM s
)
SELECT capture_id,
       regexp_replace(regexp_replace(product_name, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g'), ' +', ' ', 'g') AS display_key,
       regexp_replace(regexp_replace(regexp_replace(lower(product_name), '[^a-z0-9\s\x{A0}]', '', 'g'), '[\s\x{A0}]+', ' ', 'g'),
                      '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g') AS exact_key,
       regexp_replace(regexp_replace(regexp_replace(
           regexp_replace(stripped,
             '\d+(?:[.,]\d+)?\s*(?:g|kg|ml|l|oz|lb|count|each|ea|piece|pieces|sheet|sheets|roll|rolls|tablet|tablets|capsule|capsules|pack|packs|tray|tub|jar|bottle|bag|box|can|pouch)\b',
             '', 'gi'),
           '[^\pL\pN_\s\x{A0}''-]', ' ', 'g'), '[\s\x{A0}]+', ' ', 'g'), '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g') AS fuzzy_key
FROM f
