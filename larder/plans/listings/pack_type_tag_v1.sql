-- First-version pack type: leftmost whole-word container of fourteen.
SELECT capture_id,
       nullif(lower(regexp_extract(product_name, '\b(bottle|can|bag|box|pack|tray|tube|jar|tub|pouch|carton|tin|brick|jug)\b', 1, 'i')), '') AS pack_type
FROM listings
