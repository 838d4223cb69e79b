WITH log AS (SELECT DISTINCT * FROM fetch_log),
h AS (SELECT regexp_replace(regexp_replace(regexp_replace(regexp_extract(url, '^.*?://([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', ''), '^\[(.*)\]$', '\1') AS hostname, count(*) AS attempts FROM log GROUP BY 1)
SELECT row_number() OVER (ORDER BY attempts DESC, hostname)::INTEGER AS rank, hostname, attempts,
       attempts::DOUBLE / (SELECT count(*) FROM log) AS share
FROM h ORDER BY attempts DESC, hostname LIMIT 20
