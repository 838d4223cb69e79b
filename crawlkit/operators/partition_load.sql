WITH log AS (SELECT DISTINCT * FROM fetch_log),
used AS (
  SELECT l.run_id, l.partition_id, count(*) AS attempts, count(*) FILTER (WHERE error IS NOT NULL) AS errors,
         coalesce(sum(n_bytes), 0) AS bytes
  FROM log l JOIN crawl_runs r ON r.run_id = l.run_id GROUP BY l.run_id, l.partition_id
),
expected AS (SELECT run_id, unnest(range(0, workers)) AS partition_id FROM crawl_runs WHERE workers > 0),
keys AS (SELECT run_id, partition_id FROM expected UNION SELECT run_id, partition_id FROM used),
rows AS (
  SELECT k.run_id, k.partition_id, coalesce(u.attempts, 0)::BIGINT AS attempts,
         coalesce(u.errors, 0)::BIGINT AS errors, coalesce(u.bytes, 0)::BIGINT AS bytes
  FROM keys k LEFT JOIN used u ON u.run_id = k.run_id AND u.partition_id = k.partition_id
)
SELECT *, CASE WHEN sum(attempts) OVER (PARTITION BY run_id) = 0 THEN NULL
               ELSE attempts::DOUBLE / sum(attempts) OVER (PARTITION BY run_id) END AS share
FROM rows
