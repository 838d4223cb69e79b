WITH log AS (SELECT DISTINCT * FROM fetch_log),
cand AS (
  SELECT run_id, event_id, depth + 1 AS depth, unnest(links) AS url FROM log WHERE links IS NOT NULL
)
SELECT c.run_id, c.url, min(c.depth)::INTEGER AS depth, count(DISTINCT c.event_id) AS n_sources
FROM cand c WHERE c.url IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM fetch_log f WHERE f.run_id = c.run_id AND f.url = c.url)
GROUP BY c.run_id, c.url
