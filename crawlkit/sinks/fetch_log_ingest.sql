SELECT DISTINCT * FROM fetch_log WHERE event_id IS NOT NULL AND ts IS NOT NULL AND run_id IS NOT NULL AND url IS NOT NULL
  AND depth IS NOT NULL AND depth BETWEEN 0 AND 2 AND n_bytes IS NOT NULL AND n_bytes >= 0
  AND (error IS NULL OR error IN ('bad_request', 'transport', 'timeout'))
