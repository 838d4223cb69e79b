WITH req AS (
  SELECT s.list_id, t.origin IS NOT NULL AS has_token, t.expires_at
  FROM start_urls s
  LEFT JOIN site_tokens t ON t.token IS NOT NULL AND t.token <> ''
       AND t.origin = CASE WHEN contains(s.url, '://') THEN regexp_extract(s.url, '^(.*?://[^/?#]*)', 1, 's') END
)
SELECT list_id, count(*) AS seeds, count(*) FILTER (WHERE has_token) AS with_token,
       count(*) FILTER (WHERE has_token AND expires_at < TIMESTAMPTZ '2026-03-09 00:00:00+00') AS expired
FROM req GROUP BY list_id
