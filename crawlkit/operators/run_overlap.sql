WITH sets AS (
  SELECT DISTINCT f.run_id, f.url, r.experiment FROM fetch_log f JOIN crawl_runs r ON r.run_id = f.run_id
  WHERE f.error IS NULL
),
sizes AS (SELECT run_id, count(*) AS n FROM sets GROUP BY run_id),
pairs AS (
  SELECT a.experiment, a.run_id AS run_a, b.run_id AS run_b FROM crawl_runs a
  JOIN crawl_runs b ON a.experiment = b.experiment AND a.run_id <> b.run_id
),
common AS (
  SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS common FROM sets a
  JOIN sets b ON a.url = b.url AND a.experiment = b.experiment AND a.run_id <> b.run_id GROUP BY 1, 2
)
SELECT p.experiment, p.run_a, p.run_b, coalesce(c.common, 0)::BIGINT AS common,
       (coalesce(sa.n, 0) - coalesce(c.common, 0))::BIGINT AS only_a,
       CASE WHEN coalesce(sa.n, 0) + coalesce(sb.n, 0) - coalesce(c.common, 0) = 0 THEN NULL
            ELSE coalesce(c.common, 0)::DOUBLE / (coalesce(sa.n, 0) + coalesce(sb.n, 0) - coalesce(c.common, 0)) END AS jaccard
FROM pairs p LEFT JOIN common c ON c.run_a = p.run_a AND c.run_b = p.run_b
LEFT JOIN sizes sa ON sa.run_id = p.run_a LEFT JOIN sizes sb ON sb.run_id = p.run_b
