WITH log AS (SELECT DISTINCT * FROM fetch_log),
h AS (SELECT *, regexp_replace(regexp_extract(url, '^.*?://([^/?#]*)', 1), '^.*@', '') AS host FROM log)
SELECT run_id, host, count(*)::BIGINT AS attempts,
       count(*) FILTER (WHERE error IS NULL)::BIGINT AS pages,
       coalesce(sum(n_bytes), 0)::BIGINT AS bytes,
       sum(len(list_filter(coalesce(links, []), lambda l: regexp_replace(regexp_extract(l, '^.*?://([^/?#]*)', 1), '^.*@', '') <> host)))::BIGINT AS cross_links
FROM h GROUP BY run_id, host
