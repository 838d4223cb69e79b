SELECT list_id, count(*) AS seeds, count(DISTINCT url) AS distinct_urls,
       count(*) FILTER (WHERE NOT coalesce((regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?# ]+([/?#].*)?$', 's') AND NOT regexp_matches(url, '[\x00-\x1f\x7f]') AND NOT regexp_matches(url, '%([^0-9A-Fa-f]|.[^0-9A-Fa-f]|.?$)', 's')), false)) AS invalid,
       count(*) FILTER (WHERE contains(url, '#')) AS with_fragment,
       count(*) FILTER (WHERE coalesce((regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?# ]+([/?#].*)?$', 's') AND NOT regexp_matches(url, '[\x00-\x1f\x7f]') AND NOT regexp_matches(url, '%([^0-9A-Fa-f]|.[^0-9A-Fa-f]|.?$)', 's')), false) AND url NOT IN (SELECT url FROM web_snapshot)) AS missing,
       count(*) FILTER (WHERE regexp_matches(url, '^\s|\s$', 's')) AS untrimmed
FROM start_urls GROUP BY list_id
