SELECT regexp_replace(regexp_extract(url, '^.*?://([^/?#]*)', 1), '^.*@', '') AS host, count(*) AS pages, count(latency_ms) AS known,
       avg(latency_ms) AS mean_ms, max(latency_ms) AS max_ms,
       count(*) FILTER (WHERE latency_ms > 10000)::DOUBLE / count(*) AS timeout_share
FROM web_snapshot GROUP BY 1
