WITH log AS (SELECT DISTINCT * FROM fetch_log),
h AS (SELECT event_id, run_id, ts, regexp_replace(regexp_replace(regexp_replace(regexp_extract(url, '^.*?://([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', ''), '^\[(.*)\]$', '\1') AS hostname FROM log),
s AS (SELECT *, lag(ts) OVER (PARTITION BY run_id, hostname ORDER BY ts, event_id) AS prev_ts FROM h)
SELECT event_id, run_id, hostname, floor((epoch_us(ts) - epoch_us(prev_ts)) / 1000)::BIGINT AS gap_ms
FROM s WHERE prev_ts IS NOT NULL AND epoch_us(ts) - epoch_us(prev_ts) < 200000
