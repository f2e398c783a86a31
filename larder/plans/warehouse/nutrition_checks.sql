-- Missing ids fail; calorie and macro coverage under thresholds warn.
WITH a AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE product_ref IS NULL OR regexp_replace(product_ref, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g') = '') AS missing,
         count(*) FILTER (WHERE calories IS NOT NULL AND NOT isnan(calories)) AS cal,
         count(*) FILTER (WHERE fat_g IS NOT NULL AND NOT isnan(fat_g)) AS fat,
         count(*) FILTER (WHERE sodium_mg IS NOT NULL AND NOT isnan(sodium_mg)) AS sod,
         count(*) FILTER (WHERE carbohydrate_g IS NOT NULL AND NOT isnan(carbohydrate_g)) AS carb,
         count(*) FILTER (WHERE protein_g IS NOT NULL AND NOT isnan(protein_g)) AS prot
  FROM nutrition_facts
)
SELECT 'missing_id' AS check_name, CAST(missing AS DOUBLE) AS value, CASE WHEN missing > 0 THEN 'FAIL' ELSE 'PASS' END AS status FROM a
UNION ALL SELECT 'calories_coverage', cal / n, CASE WHEN cal / n > 0.6 THEN 'PASS' ELSE 'WARN' END FROM a
UNION ALL SELECT 'fat_g_coverage', fat / n, CASE WHEN fat / n > 0.5 THEN 'PASS' ELSE 'WARN' END FROM a
UNION ALL SELECT 'sodium_mg_coverage', sod / n, CASE WHEN sod / n > 0.5 THEN 'PASS' ELSE 'WARN' END FROM a
UNION ALL SELECT 'carbohydrate_g_coverage', carb / n, CASE WHEN carb / n > 0.5 THEN 'PASS' ELSE 'WARN' END FROM a
UNION ALL SELECT 'protein_g_coverage', prot / n, CASE WHEN prot / n > 0.5 THEN 'PASS' ELSE 'WARN' END FROM a
UNION ALL SELECT 'dataset', CAST(n AS DOUBLE), CASE WHEN n > 0 AND missing = 0 THEN 'PASS' ELSE 'FAIL' END FROM a
