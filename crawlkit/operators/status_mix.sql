WITH log AS (SELECT DISTINCT * FROM fetch_log),
c AS (
  SELECT *, CASE WHEN status IS NULL THEN 'unknown'
                 WHEN status BETWEEN 100 AND 599 THEN CAST(status // 100 AS VARCHAR) || 'xx'
                 ELSE 'other' END AS status_class
  FROM log WHERE error IS NULL
)
SELECT run_id, status_class, count(*) AS pages, count(DISTINCT url) AS unique_urls,
       coalesce(sum(n_bytes), 0)::BIGINT AS bytes
FROM c GROUP BY 1, 2
