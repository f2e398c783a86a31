-- Normalized names and brands with abbreviations expanded.
WITH s AS (
  SELECT capture_id, product_name, brand,
    regexp_replace(regexp_replace(regexp_replace(lower(product_name), '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g'), '[^\pL\pN_\s\x{A0}/\\.-]', '', 'g'), '[\s\x{A0}]+', ' ', 'g') AS n0,
    regexp_replace(regexp_replace(regexp_replace(lower(brand), '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g'), '[^\pL\pN_\s\x{A0}/\\.-]', '', 'g'), '[\s\x{A0}]+', ' ', 'g') AS b0
  FROM listings
)
SELECT capture_id, product_name AS name_raw,
  CASE WHEN product_name IS NULL OR product_name = '' THEN NULL ELSE nullif(regexp_replace(regexp_replace(
    ' ' || replace(replace(replace(replace(replace(replace(replace(replace(
      ' ' || replace(n0, ' ', '  ') || ' ',
      ' unsweetened ', ' no sugar '), ' unsalted ', ' no salt '), ' unsw ', ' no sugar '), ' orig ', ' original '),
      ' w/o ', ' without '), ' org ', ' organic '), ' nat ', ' natural '), ' w/ ', ' with ') || ' ',
    ' w/(\pL)', ' with\1', 'g'), '^[\s\x{A0}]+|[\s\x{A0}]+$|([\s\x{A0}])[\s\x{A0}]+', '\1', 'g'), '') END AS name_norm,
  CASE WHEN brand IS NULL OR brand = '' THEN NULL ELSE nullif(regexp_replace(regexp_replace(
    ' ' || replace(replace(replace(replace(replace(replace(replace(replace(
      ' ' || replace(b0, ' ', '  ') || ' ',
      ' unsweetened ', ' no sugar '), ' unsalted ', ' no salt '), ' unsw ', ' no sugar '), ' orig ', ' original '),
      ' w/o ', ' without '), ' org ', ' organic '), ' nat ', ' natural '), ' w/ ', ' with ') || ' ',
    ' w/(\pL)', ' with\1', 'g'), '^[\s\x{A0}]+|[\s\x{A0}]+$|([\s\x{A0}])[\s\x{A0}]+', '\1', 'g'), '') END AS brand_norm
FROM s
