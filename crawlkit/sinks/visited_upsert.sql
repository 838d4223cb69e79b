SELECT run_id, url, min(depth) AS depth, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT event_id) AS attempts
FROM fetch_log WHERE run_id IS NOT NULL AND url IS NOT NULL GROUP BY run_id, url
