WITH p AS (SELECT start_id, list_id, list_pos, url, (('0x' || substr(md5(regexp_replace(regexp_replace(regexp_replace(regexp_extract(url, '^.*?://([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', ''), '^\[(.*)\]$', '\1')), 1, 2))::INTEGER % 4) AS partition_id FROM start_urls)
SELECT *, count(*) OVER (PARTITION BY list_id, partition_id) AS partition_seeds FROM p
