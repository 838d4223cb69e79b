WITH log AS (SELECT DISTINCT * FROM fetch_log)
SELECT run_id, partition_id, count(*) AS attempts, count(*) FILTER (WHERE error IS NOT NULL) AS errors,
       coalesce(sum(n_bytes), 0)::BIGINT AS bytes
FROM log GROUP BY run_id, partition_id
