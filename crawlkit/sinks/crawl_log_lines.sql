WITH log AS (SELECT DISTINCT * FROM fetch_log)
SELECT event_id, run_id, depth,
       CASE WHEN error IS NOT NULL
            THEN 'Worker ' || coalesce(CAST(partition_id AS VARCHAR), 'null') || ' error on ' || url || ': ' || error
            ELSE 'Worker ' || coalesce(CAST(partition_id AS VARCHAR), 'null') || ' fetched ' || CAST(n_bytes AS VARCHAR)
                 || ' bytes from ' || url || ' (links: ' || CAST(coalesce(len(links), 0) AS VARCHAR) || ')' END AS line
FROM log
