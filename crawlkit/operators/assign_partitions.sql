SELECT url, regexp_replace(regexp_replace(regexp_replace(regexp_extract(url, '^.*?://([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', ''), '^\[(.*)\]$', '\1') AS hostname, (('0x' || substr(md5(regexp_replace(regexp_replace(regexp_replace(regexp_extract(url, '^.*?://([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', ''), '^\[(.*)\]$', '\1')), 1, 2))::INTEGER % 4) AS partition_id FROM web_snapshot
