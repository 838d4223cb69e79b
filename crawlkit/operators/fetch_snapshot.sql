WITH req AS (SELECT DISTINCT url FROM start_urls WHERE url IS NOT NULL),
snap AS (SELECT url, status, latency_ms, coalesce(octet_length(encode(html)), 0) AS nb FROM web_snapshot),
fetched AS (
  SELECT q.*, CASE WHEN NOT (regexp_matches(q.url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?# ]+([/?#].*)?$', 's') AND NOT regexp_matches(q.url, '[\x00-\x1f\x7f]') AND NOT regexp_matches(q.url, '%([^0-9A-Fa-f]|.[^0-9A-Fa-f]|.?$)', 's')) THEN 'bad_request'
                   WHEN s.url IS NULL OR lower(regexp_extract(q.url, '^([^:]*)://', 1)) NOT IN ('http', 'https') THEN 'transport'
                   WHEN s.latency_ms > 10000 THEN 'timeout' END AS error,
         s.status AS s_status, s.nb AS s_nb
  FROM req q LEFT JOIN snap s ON s.url = q.url
)
SELECT url, CASE WHEN error IS NULL THEN s_status END AS status,
       (CASE WHEN error IS NULL THEN s_nb ELSE 0 END)::BIGINT AS n_bytes, error
FROM fetched
