WITH log AS (SELECT DISTINCT * FROM fetch_log),
s AS (
  SELECT run_id, ts, max(ts) OVER (PARTITION BY run_id ORDER BY event_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM log
)
SELECT run_id, count(*) AS n_rows, count(*) FILTER (WHERE prev_max > ts) AS n_late,
       max(floor((epoch_us(prev_max) - epoch_us(ts)) / 1000)::BIGINT) FILTER (WHERE prev_max > ts) AS max_lateness_ms
FROM s GROUP BY run_id
