WITH log AS (SELECT DISTINCT * FROM fetch_log),
per_run AS (
  SELECT run_id,
         count(*) FILTER (WHERE error IS NULL) AS total_visited,
         count(DISTINCT url) FILTER (WHERE error IS NULL) AS unique_urls,
         count(DISTINCT url) FILTER (WHERE exchanged) AS exchanges,
         count(*) FILTER (WHERE error IS NOT NULL) AS errors,
         min(ts) AS first_ts, max(ts) AS last_ts
  FROM log GROUP BY run_id
),
metrics AS (
  SELECT coalesce(p.run_id, r.run_id) AS run_id, r.workers,
         coalesce(p.total_visited, 0)::BIGINT AS total_visited,
         coalesce(p.unique_urls, 0)::BIGINT AS unique_urls,
         coalesce(p.exchanges, 0)::BIGINT AS exchanges,
         coalesce(p.errors, 0)::BIGINT AS errors,
         coalesce(r.wall_ms, floor((epoch_us(p.last_ts) - epoch_us(p.first_ts)) / 1000)::BIGINT) AS total_time_ms
  FROM per_run p FULL JOIN crawl_runs r ON p.run_id = r.run_id
)
SELECT * FROM metrics
