WITH used AS (
  SELECT region, 1 AS s, 0 AS p, 0 AS r FROM stores UNION ALL SELECT region, 0, 1, 0 FROM specialists
  UNION ALL SELECT region, 0, 0, 1 FROM recruitment_requests),
named AS (SELECT *, trim(region, E' \t\n\r') AS t FROM used WHERE trim(region, E' \t\n\r') <> ''),
ranked AS (SELECT t, row_number() OVER (PARTITION BY lower(t) ORDER BY count(*) DESC, t) AS place FROM named GROUP BY t)
SELECT n.region, k.t AS standard_region, CAST(sum(s) AS BIGINT) AS n_stores, CAST(sum(p) AS BIGINT) AS n_specialists,
       CAST(sum(r) AS BIGINT) AS n_requests
FROM named n JOIN ranked k ON lower(k.t) = lower(n.t) AND k.place = 1 GROUP BY ALL
