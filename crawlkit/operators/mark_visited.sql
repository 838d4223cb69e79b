SELECT run_id, url, min(depth) AS depth FROM fetch_log GROUP BY run_id, url
