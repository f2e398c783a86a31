-- Listings left-joined to primary nutrition records by retailer id; fan-out kept, NaN as null.
SELECT l.capture_id, l.retailer_product_id, (n.product_ref IS NOT NULL) AS has_nutrition, n.serving_size,
       CASE WHEN isnan(n.calories) THEN NULL ELSE n.calories END AS calories,
       CASE WHEN isnan(n.fat_g) THEN NULL ELSE n.fat_g END AS fat_g,
       CASE WHEN isnan(n.sodium_mg) THEN NULL ELSE n.sodium_mg END AS sodium_mg,
       CASE WHEN isnan(n.carbohydrate_g) THEN NULL ELSE n.carbohydrate_g END AS carbohydrate_g,
       CASE WHEN isnan(n.protein_g) THEN NULL ELSE n.protein_g END AS protein_g
FROM listings l
LEFT JOIN (SELECT * FROM nutrition_facts WHERE source = 'northgrocer') n
  ON l.retailer_product_id = n.product_ref
