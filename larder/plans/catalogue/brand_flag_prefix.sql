-- Listing brands equal to a directory brand or starting with one followed by a space or hyphen.
WITH d AS (
  SELECT DISTINCT regexp_replace(lower(brand), '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g') AS k FROM brand_directory
), l AS (
  SELECT capture_id, regexp_replace(lower(brand), '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g') AS b FROM listings
)
SELECT capture_id,
       coalesce(EXISTS (SELECT 1 FROM d WHERE d.k <> '' AND l.b <> '' AND
                 (l.b = d.k OR starts_with(l.b, d.k || ' ') OR starts_with(l.b, d.k || '-'))), false) AS in_directory
FROM l
