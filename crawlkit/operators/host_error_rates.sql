WITH log AS (SELECT DISTINCT * FROM fetch_log)
SELECT run_id, regexp_replace(regexp_replace(regexp_replace(regexp_extract(url, '^.*?://([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', ''), '^\[(.*)\]$', '\1') AS hostname, count(*) AS attempts,
       count(*) FILTER (WHERE error = 'timeout') AS timeouts,
       count(*) FILTER (WHERE error = 'transport') AS transports,
       count(*) FILTER (WHERE error = 'bad_request') AS bad_requests,
       count(*) FILTER (WHERE error IS NOT NULL)::DOUBLE / count(*) AS error_rate
FROM log GROUP BY 1, 2
