WITH log AS (SELECT DISTINCT * FROM fetch_log)
SELECT run_id, count(*) FILTER (WHERE error IS NULL) AS total_visited,
       count(DISTINCT url) FILTER (WHERE error IS NULL) AS unique_urls,
       count(DISTINCT url) FILTER (WHERE exchanged) AS exchanges,
       count(*) FILTER (WHERE error IS NOT NULL) AS errors, min(ts) AS first_ts, max(ts) AS last_ts
FROM log GROUP BY run_id
