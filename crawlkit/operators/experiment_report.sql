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
),
base AS (
  SELECT experiment, min(run_id) AS baseline_run FROM crawl_runs WHERE mode = 'serial'
  GROUP BY experiment HAVING count(*) = 1
),
cmp AS (
  SELECT r.run_id, r.experiment, r.mode, r.workers,
         m.total_time_ms::DOUBLE AS T, m.unique_urls::DOUBLE AS U, m.exchanges::DOUBLE AS X,
         bm.total_time_ms::DOUBLE AS Tb, bm.unique_urls::DOUBLE AS Ub,
         b.baseline_run
  FROM crawl_runs r
  LEFT JOIN metrics m ON m.run_id = r.run_id
  LEFT JOIN base b ON b.experiment = r.experiment
  LEFT JOIN metrics bm ON bm.run_id = b.baseline_run
),
ratios AS (
  SELECT *,
         T / greatest(U, 1) AS ms_per_url,
         CASE WHEN Ub = 0 OR T / greatest(U, 1) = 0 THEN NULL ELSE (Tb / Ub) / (T / greatest(U, 1)) END AS work_speedup,
         CASE WHEN Ub = 0 THEN NULL ELSE U / Ub END AS page_ratio,
         CASE WHEN Tb = 0 THEN NULL ELSE T / Tb END AS time_ratio,
         X / greatest(U, 1) AS exchange_ratio,
         CASE WHEN T = 0 THEN NULL ELSE Tb / T END AS speedup,
         CASE WHEN Ub = 0 THEN NULL ELSE 100 * (U - Ub) / Ub END AS coverage_gain_pct
  FROM cmp
),
verdict AS (
  SELECT experiment, bool_or(work_speedup > 1.0) FILTER (WHERE mode <> 'serial') AS any_faster
  FROM ratios GROUP BY experiment
)
SELECT r.run_id, r.experiment, r.workers, r.ms_per_url, r.work_speedup, r.page_ratio, r.time_ratio,
       r.exchange_ratio, r.speedup, CASE WHEN r.workers = 0 THEN NULL ELSE r.speedup / r.workers END AS efficiency,
       r.coverage_gain_pct, v.any_faster
FROM ratios r JOIN verdict v ON v.experiment = r.experiment
WHERE r.baseline_run IS NOT NULL AND r.mode <> 'serial'
