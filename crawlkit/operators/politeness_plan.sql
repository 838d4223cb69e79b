WITH f AS (
  SELECT list_id, url, 0 AS depth, (('0x' || substr(md5(regexp_replace(regexp_replace(regexp_replace(regexp_extract(url, '^.*?://([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', ''), '^\[(.*)\]$', '\1')), 1, 2))::INTEGER % 4) AS partition_id FROM start_urls WHERE url IS NOT NULL
  GROUP BY list_id, url
)
SELECT list_id, url, partition_id,
       (row_number() OVER (PARTITION BY list_id, partition_id ORDER BY depth, url) - 1)::BIGINT AS slot,
       ((row_number() OVER (PARTITION BY list_id, partition_id ORDER BY depth, url) - 1) * 200)::BIGINT AS start_ms
FROM f
