-- 'fr' when a name holds a precomposed French accented letter.
SELECT capture_id,
       CASE WHEN regexp_matches(product_name, '[éèêàùûîôçÉÈÊÀÙÛÎÔÇ]') THEN 'fr' ELSE 'en' END AS language
FROM listings
