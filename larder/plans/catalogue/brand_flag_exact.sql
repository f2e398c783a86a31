-- Listing brands found in the brand directory after trimming and lowercasing.
WITH d AS (
  SELECT DISTINCT regexp_replace(lower(brand), '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g') AS k FROM brand_directory
)
SELECT capture_id,
       coalesce(regexp_replace(lower(brand), '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g') IN (SELECT k FROM d WHERE k <> ''), false) AS in_directory
FROM listings
