WITH log AS (SELECT DISTINCT * FROM fetch_log),
per_depth AS (
  SELECT run_id, depth, count(*) AS attempts, count(*) FILTER (WHERE error IS NULL) AS pages,
         count(DISTINCT url) FILTER (WHERE error IS NULL) AS unique_pages
  FROM log GROUP BY run_id, depth
),
firsts AS (SELECT run_id, url, min(depth) AS d FROM log WHERE error IS NULL GROUP BY run_id, url)
SELECT p.run_id, p.depth, p.attempts, p.pages, p.unique_pages,
       (SELECT count(*) FROM firsts f WHERE f.run_id = p.run_id AND f.d <= p.depth)::BIGINT AS cum_unique_pages
FROM per_depth p
