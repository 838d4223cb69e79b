WITH log AS (SELECT DISTINCT * FROM fetch_log)
SELECT run_id, url, count(*) AS attempts, list_sort(list_distinct(list(depth))) AS depths,
       bool_or(error IS NULL) AS any_success
FROM log GROUP BY run_id, url HAVING count(*) >= 2
