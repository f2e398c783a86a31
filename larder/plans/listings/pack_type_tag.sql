-- Leftmost container word of each listing name, mapped to a singular label.
WITH m AS (
  SELECT capture_id,
         lower(regexp_extract(product_name, '\b(bottl\w*|(?:can|cans|bag|box|boxes|pack|tray|tube|jar|tablet|tablets|capsule|capsules|piece|pieces|ea|each|count|tin|pouch|carton|tub|brick|jug)\b)', 1, 'i')) AS w
  FROM listings
)
SELECT capture_id,
       CASE WHEN w IS NULL OR w = '' THEN NULL
            WHEN starts_with(w, 'bottl') THEN 'bottle'
            WHEN w = 'cans' THEN 'can' WHEN w = 'boxes' THEN 'box' WHEN w = 'tablets' THEN 'tablet'
            WHEN w = 'capsules' THEN 'capsule' WHEN w = 'pieces' THEN 'piece' WHEN w = 'ea' THEN 'each'
            ELSE w END AS pack_type
FROM m
