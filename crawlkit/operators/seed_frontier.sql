SELECT list_id, url, 0 AS depth, false AS exchanged, min(list_pos) AS first_pos,
       (regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?# ]+([/?#].*)?$', 's') AND NOT regexp_matches(url, '[\x00-\x1f\x7f]') AND NOT regexp_matches(url, '%([^0-9A-Fa-f]|.[^0-9A-Fa-f]|.?$)', 's')) AS valid
FROM start_urls WHERE url IS NOT NULL GROUP BY list_id, url
