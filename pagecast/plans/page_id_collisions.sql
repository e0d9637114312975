SELECT page_id, count(DISTINCT domain) AS domain_count, list_sort(list(DISTINCT domain)) AS domains
FROM page_creations
WHERE page_id IS NOT NULL AND domain IS NOT NULL
GROUP BY page_id
HAVING count(DISTINCT domain) >= 2
