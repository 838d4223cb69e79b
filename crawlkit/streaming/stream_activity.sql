WITH log AS (SELECT DISTINCT * FROM fetch_log),
o AS (SELECT run_id, ts, lag(ts) OVER (PARTITION BY run_id ORDER BY ts) AS prev FROM log),
g AS (
  SELECT run_id, ts, sum(CASE WHEN prev IS NULL OR ts - prev > INTERVAL 5 SECOND THEN 1 ELSE 0 END)
           OVER (PARTITION BY run_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM o
)
SELECT run_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS attempts FROM g GROUP BY run_id, sid
