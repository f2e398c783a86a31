-- For each field of the four feeds: its type there, its missing share, and how many feeds carry it.
WITH d AS (
SELECT 'capture_id' AS field, 'listings' AS dataset, 'bigint' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE capture_id IS NULL) AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM listings
UNION ALL
SELECT 'product_id' AS field, 'listings' AS dataset, 'string' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE product_id IS NULL OR product_id = '') AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM listings
UNION ALL
SELECT 'retailer_product_id' AS field, 'listings' AS dataset, 'string' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE retailer_product_id IS NULL OR retailer_product_id = '') AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM listings
UNION ALL
SELECT 'slug' AS field, 'listings' AS dataset, 'string' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE slug IS NULL OR slug = '') AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM listings
UNION ALL
SELECT 'brand' AS field, 'listings' AS dataset, 'string' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE brand IS NULL OR brand = '') AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM listings
UNION ALL
SELECT 'product_name' AS field, 'listings' AS dataset, 'string' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE product_name IS NULL OR product_name = '') AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM listings
UNION ALL
SELECT 'price_cad' AS field, 'listings' AS dataset, 'double' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE price_cad IS NULL) AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM listings
UNION ALL
SELECT 'price_currency' AS field, 'listings' AS dataset, 'string' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE price_currency IS NULL OR price_currency = '') AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM listings
UNION ALL
SELECT 'size' AS field, 'listings' AS dataset, 'string' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE size IS NULL OR size = '') AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM listings
UNION ALL
SELECT 'image_url' AS field, 'listings' AS dataset, 'string' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE image_url IS NULL OR image_url = '') AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM listings
UNION ALL
SELECT 'category' AS field, 'listings' AS dataset, 'string' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE category IS NULL OR category = '') AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM listings
UNION ALL
SELECT 'category_path' AS field, 'listings' AS dataset, 'array<string>' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE category_path IS NULL) AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM listings
UNION ALL
SELECT 'is_available' AS field, 'listings' AS dataset, 'boolean' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE is_available IS NULL) AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM listings
UNION ALL
SELECT 'source' AS field, 'listings' AS dataset, 'string' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE source IS NULL OR source = '') AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM listings
UNION ALL
SELECT 'source_url' AS field, 'listings' AS dataset, 'string' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE source_url IS NULL OR source_url = '') AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM listings
UNION ALL
SELECT 'scraped_at' AS field, 'listings' AS dataset, 'timestamp' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE scraped_at IS NULL) AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM listings
UNION ALL
SELECT 'raw_data' AS field, 'listings' AS dataset, 'string' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE raw_data IS NULL OR raw_data = '') AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM listings
UNION ALL
SELECT 'sku' AS field, 'offers' AS dataset, 'string' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE sku IS NULL OR sku = '') AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM offers
UNION ALL
SELECT 'product_url' AS field, 'offers' AS dataset, 'string' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE product_url IS NULL OR product_url = '') AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM offers
UNION ALL
SELECT 'brand' AS field, 'offers' AS dataset, 'string' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE brand IS NULL OR brand = '') AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM offers
UNION ALL
SELECT 'product_name' AS field, 'offers' AS dataset, 'string' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE product_name IS NULL OR product_name = '') AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM offers
UNION ALL
SELECT 'description' AS field, 'offers' AS dataset, 'string' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE description IS NULL OR description = '') AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM offers
UNION ALL
SELECT 'price' AS field, 'offers' AS dataset, 'string' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE price IS NULL OR price = '') AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM offers
UNION ALL
SELECT 'price_currency' AS field, 'offers' AS dataset, 'string' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE price_currency IS NULL OR price_currency = '') AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM offers
UNION ALL
SELECT 'availability' AS field, 'offers' AS dataset, 'string' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE availability IS NULL OR availability = '') AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM offers
UNION ALL
SELECT 'scraped_at' AS field, 'offers' AS dataset, 'timestamp' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE scraped_at IS NULL) AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM offers
UNION ALL
SELECT 'url' AS field, 'registry' AS dataset, 'string' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE url IS NULL OR url = '') AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM registry
UNION ALL
SELECT 'sku' AS field, 'registry' AS dataset, 'string' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE sku IS NULL OR sku = '') AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM registry
UNION ALL
SELECT 'name' AS field, 'registry' AS dataset, 'string' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE name IS NULL OR name = '') AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM registry
UNION ALL
SELECT 'description' AS field, 'registry' AS dataset, 'string' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE description IS NULL OR description = '') AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM registry
UNION ALL
SELECT 'brand' AS field, 'registry' AS dataset, 'string' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE brand IS NULL OR brand = '') AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM registry
UNION ALL
SELECT 'price' AS field, 'registry' AS dataset, 'double' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE price IS NULL) AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM registry
UNION ALL
SELECT 'price_currency' AS field, 'registry' AS dataset, 'string' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE price_currency IS NULL OR price_currency = '') AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM registry
UNION ALL
SELECT 'certification' AS field, 'registry' AS dataset, 'string' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE certification IS NULL OR certification = '') AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM registry
UNION ALL
SELECT 'subcategory' AS field, 'registry' AS dataset, 'string' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE subcategory IS NULL OR subcategory = '') AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM registry
UNION ALL
SELECT 'formats' AS field, 'registry' AS dataset, 'array<string>' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE formats IS NULL) AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM registry
UNION ALL
SELECT 'scraped_at' AS field, 'registry' AS dataset, 'timestamp' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE scraped_at IS NULL) AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM registry
UNION ALL
SELECT 'product_ref' AS field, 'nutrition_facts' AS dataset, 'string' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE product_ref IS NULL OR product_ref = '') AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM nutrition_facts
UNION ALL
SELECT 'source' AS field, 'nutrition_facts' AS dataset, 'string' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE source IS NULL OR source = '') AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM nutrition_facts
UNION ALL
SELECT 'serving_size' AS field, 'nutrition_facts' AS dataset, 'string' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE serving_size IS NULL OR serving_size = '') AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM nutrition_facts
UNION ALL
SELECT 'calories' AS field, 'nutrition_facts' AS dataset, 'double' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE calories IS NULL) AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM nutrition_facts
UNION ALL
SELECT 'fat_g' AS field, 'nutrition_facts' AS dataset, 'double' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE fat_g IS NULL) AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM nutrition_facts
UNION ALL
SELECT 'saturated_fat_g' AS field, 'nutrition_facts' AS dataset, 'double' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE saturated_fat_g IS NULL) AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM nutrition_facts
UNION ALL
SELECT 'trans_fat_g' AS field, 'nutrition_facts' AS dataset, 'double' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE trans_fat_g IS NULL) AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM nutrition_facts
UNION ALL
SELECT 'polyunsaturated_fat_g' AS field, 'nutrition_facts' AS dataset, 'double' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE polyunsaturated_fat_g IS NULL) AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM nutrition_facts
UNION ALL
SELECT 'monounsaturated_fat_g' AS field, 'nutrition_facts' AS dataset, 'double' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE monounsaturated_fat_g IS NULL) AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM nutrition_facts
UNION ALL
SELECT 'omega6_g' AS field, 'nutrition_facts' AS dataset, 'double' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE omega6_g IS NULL) AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM nutrition_facts
UNION ALL
SELECT 'omega3_g' AS field, 'nutrition_facts' AS dataset, 'double' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE omega3_g IS NULL) AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM nutrition_facts
UNION ALL
SELECT 'cholesterol_mg' AS field, 'nutrition_facts' AS dataset, 'double' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE cholesterol_mg IS NULL) AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM nutrition_facts
UNION ALL
SELECT 'sodium_mg' AS field, 'nutrition_facts' AS dataset, 'double' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE sodium_mg IS NULL) AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM nutrition_facts
UNION ALL
SELECT 'potassium_mg' AS field, 'nutrition_facts' AS dataset, 'double' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE potassium_mg IS NULL) AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM nutrition_facts
UNION ALL
SELECT 'carbohydrate_g' AS field, 'nutrition_facts' AS dataset, 'double' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE carbohydrate_g IS NULL) AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM nutrition_facts
UNION ALL
SELECT 'fibre_g' AS field, 'nutrition_facts' AS dataset, 'double' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE fibre_g IS NULL) AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM nutrition_facts
UNION ALL
SELECT 'sugars_g' AS field, 'nutrition_facts' AS dataset, 'double' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE sugars_g IS NULL) AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM nutrition_facts
UNION ALL
SELECT 'sugar_alcohols_g' AS field, 'nutrition_facts' AS dataset, 'double' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE sugar_alcohols_g IS NULL) AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM nutrition_facts
UNION ALL
SELECT 'protein_g' AS field, 'nutrition_facts' AS dataset, 'double' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE protein_g IS NULL) AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM nutrition_facts
UNION ALL
SELECT 'calcium_mg' AS field, 'nutrition_facts' AS dataset, 'double' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE calcium_mg IS NULL) AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM nutrition_facts
UNION ALL
SELECT 'iron_mg' AS field, 'nutrition_facts' AS dataset, 'double' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE iron_mg IS NULL) AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM nutrition_facts
UNION ALL
SELECT 'fat_daily_pct' AS field, 'nutrition_facts' AS dataset, 'double' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE fat_daily_pct IS NULL) AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM nutrition_facts
UNION ALL
SELECT 'saturated_fat_daily_pct' AS field, 'nutrition_facts' AS dataset, 'double' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE saturated_fat_daily_pct IS NULL) AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM nutrition_facts
UNION ALL
SELECT 'carbohydrate_daily_pct' AS field, 'nutrition_facts' AS dataset, 'double' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE carbohydrate_daily_pct IS NULL) AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM nutrition_facts
UNION ALL
SELECT 'fibre_daily_pct' AS field, 'nutrition_facts' AS dataset, 'double' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE fibre_daily_pct IS NULL) AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM nutrition_facts
UNION ALL
SELECT 'sugars_daily_pct' AS field, 'nutrition_facts' AS dataset, 'double' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE sugars_daily_pct IS NULL) AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM nutrition_facts
UNION ALL
SELECT 'sodium_daily_pct' AS field, 'nutrition_facts' AS dataset, 'double' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE sodium_daily_pct IS NULL) AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM nutrition_facts
UNION ALL
SELECT 'potassium_daily_pct' AS field, 'nutrition_facts' AS dataset, 'double' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE potassium_daily_pct IS NULL) AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM nutrition_facts
UNION ALL
SELECT 'calcium_daily_pct' AS field, 'nutrition_facts' AS dataset, 'double' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE calcium_daily_pct IS NULL) AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM nutrition_facts
UNION ALL
SELECT 'iron_daily_pct' AS field, 'nutrition_facts' AS dataset, 'double' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE iron_daily_pct IS NULL) AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM nutrition_facts
UNION ALL
SELECT 'scraped_at' AS field, 'nutrition_facts' AS dataset, 'timestamp' AS data_type,
       CAST(round(CAST(100 * count(*) FILTER (WHERE scraped_at IS NULL) AS DECIMAL(38, 10)) / count(*), 1) AS DOUBLE) AS missing_pct
FROM nutrition_facts
)
SELECT field, dataset, data_type, missing_pct, CAST(count(*) OVER (PARTITION BY field) AS INTEGER) AS dataset_count
FROM d
