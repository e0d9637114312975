SELECT DISTINCT domain FROM page_creations
WHERE domain IS NOT NULL AND page_id IS NOT NULL
ORDER BY domain
