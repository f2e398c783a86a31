-- Crawl-queue rows whose URL is not a stored page's URL (exact match).
SELECT url, category, discovered_at, batch_no FROM crawl_queue q
WHERE NOT EXISTS (SELECT 1 FROM product_pages p WHERE p.url = q.url)
