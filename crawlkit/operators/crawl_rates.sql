WITH log AS (SELECT DISTINCT * FROM fetch_log)
SELECT run_id, time_bucket(INTERVAL 1 MINUTE, ts) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, ts) + INTERVAL 1 MINUTE AS window_end,
       count(*) AS attempts,
       count(*) FILTER (WHERE error IS NOT NULL)::DOUBLE / count(*) AS error_rate,
       count(*) FILTER (WHERE exchanged)::DOUBLE / count(*) AS exchange_rate
FROM log GROUP BY 1, 2, 3
