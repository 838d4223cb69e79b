WITH log AS (SELECT DISTINCT * FROM fetch_log),
minutes AS (SELECT DISTINCT run_id, date_trunc('minute', ts) AS minute FROM log),
firsts AS (
  SELECT run_id, date_trunc('minute', min(ts)) AS minute FROM log WHERE error IS NULL GROUP BY run_id, url
),
news AS (SELECT run_id, minute, count(*) AS new_urls FROM firsts GROUP BY 1, 2)
SELECT m.run_id, m.minute, coalesce(n.new_urls, 0)::BIGINT AS new_urls,
       sum(coalesce(n.new_urls, 0)) OVER (PARTITION BY m.run_id ORDER BY m.minute
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS cum_urls
FROM minutes m LEFT JOIN news n ON n.run_id = m.run_id AND n.minute = m.minute
