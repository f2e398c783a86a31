-- Per-item size, unit and pack count read from the start of the size field.
WITH s AS (
  SELECT capture_id, regexp_replace(size, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g') AS s FROM listings
), m AS (
  SELECT capture_id, s,
    regexp_matches(s, '^(\d+)\s*x\s*([\d.,]+)\s*(g|kg|ml|l|oz|lb)\b', 'i') AS m1,
    regexp_matches(s, '^([\d.,]+)\s*(g|kg|ml|l|oz|lb|count|each|ea|per\s*pack|pack|sheet|sheets|roll|rolls|piece|pieces|strip|tray|bag|bottle|can|box|tablet|capsule|gummy|serving|wipe|tissue|liner|liners)\b', 'i') AS m2,
    TRY_CAST(replace(regexp_extract(s, '^(\d+)\s*x\s*([\d.,]+)\s*(g|kg|ml|l|oz|lb)\b', 2, 'i'), ',', '') AS DOUBLE) AS v1,
    TRY_CAST(regexp_extract(s, '^(\d+)\s*x\s*([\d.,]+)\s*(g|kg|ml|l|oz|lb)\b', 1, 'i') AS INTEGER) AS n1,
    lower(regexp_extract(s, '^(\d+)\s*x\s*([\d.,]+)\s*(g|kg|ml|l|oz|lb)\b', 3, 'i')) AS u1,
    TRY_CAST(replace(regexp_extract(s, '^([\d.,]+)\s*(g|kg|ml|l|oz|lb|count|each|ea|per\s*pack|pack|sheet|sheets|roll|rolls|piece|pieces|strip|tray|bag|bottle|can|box|tablet|capsule|gummy|serving|wipe|tissue|liner|liners)\b', 1, 'i'), ',', '') AS DOUBLE) AS v2,
    lower(regexp_extract(s, '^([\d.,]+)\s*(g|kg|ml|l|oz|lb|count|each|ea|per\s*pack|pack|sheet|sheets|roll|rolls|piece|pieces|strip|tray|bag|bottle|can|box|tablet|capsule|gummy|serving|wipe|tissue|liner|liners)\b', 2, 'i')) AS u2
  FROM s
), lab AS (
  SELECT *, CASE WHEN m1 THEN u1 WHEN m2 THEN u2 END AS u, CASE WHEN m1 THEN v1 WHEN m2 THEN v2 END AS v FROM m
)
SELECT capture_id,
       CASE WHEN s IS NULL OR s = '' THEN NULL ELSE v END AS size_value,
       CASE WHEN s IS NULL OR s = '' OR v IS NULL THEN NULL
            WHEN regexp_matches(u, '^per\s*pack$') THEN 'count'
            WHEN u = 'l' THEN 'L'
            WHEN u IN ('count', 'each', 'ea', 'pack', 'bag') THEN 'count'
            WHEN u IN ('sheet', 'sheets') THEN 'sheets'
            WHEN u IN ('roll', 'rolls') THEN 'rolls'
            WHEN u IN ('piece', 'pieces') THEN 'pieces'
            WHEN u IN ('liner', 'liners') THEN 'liners'
            WHEN u = 'box' THEN 'boxes'
            WHEN u = 'gummy' THEN 'gummies'
            WHEN u IN ('strip', 'tray', 'bottle', 'can', 'tablet', 'capsule', 'serving', 'wipe', 'tissue') THEN u || 's'
            ELSE u END AS size_unit,
       CASE WHEN m1 AND v1 IS NOT NULL THEN n1 END AS pack_count
FROM lab
